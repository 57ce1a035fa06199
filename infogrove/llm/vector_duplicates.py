"""Near-duplicate vectors from quantised random projections, each pair checked by its exact cosine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infogrove.llm.shared import components, stored, whole_groups
from infogrove.llm.vectors import matrix, unit_rows, usable_vectors
from infogrove.sources.tables import read_table

MIN_COSINE = 0.98
# Width of a projection's steps, on vectors of length one.
STEP = 2.0
# Share of the pairs exactly at the cosine limit that meet in some table; closer pairs meet more often.
FOUND = 0.9999
# A bucket of more rows is compared in pieces of about this size.
PIECE_ROWS = 2000


def same_step(distance: float, step: float = STEP) -> float:
    """Probability that one random projection puts two points ``distance`` apart into the same step."""
    r = step / distance
    normal = 0.5 * (1 + math.erf(-r / math.sqrt(2)))
    return 1 - 2 * normal - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def plan_tables(rows: int, cosine: float = MIN_COSINE) -> tuple[int, int]:
    """(tables, projections per table) for ``rows`` vectors.

    Enough projections that unrelated vectors (at right angles) rarely share a
    bucket, and enough tables that ``FOUND`` of the pairs at the limit meet.
    """
    near, far = same_step(math.sqrt(2 - 2 * cosine)), same_step(math.sqrt(2))
    projections = max(1, math.ceil(math.log(max(rows, 2)) / -math.log(far)))
    return math.ceil(math.log(1 - FOUND) / math.log(1 - near ** projections)), projections


def bucket_codes(units: np.ndarray, tables: int, projections: int) -> np.ndarray:
    """One 64-bit bucket number per row and table."""
    rng = np.random.default_rng(units.shape[1])
    directions = rng.standard_normal((units.shape[1], tables * projections))
    steps = np.floor((units @ directions) / STEP + rng.random(tables * projections)).astype(np.int64)
    odd = rng.integers(1 << 62, size=projections, dtype=np.int64) | 1
    return (steps.reshape(len(units), tables, projections) * odd).sum(axis=2)


def link_group(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Compare the rows of one bucket (or of two pieces of it) and add up each row's links.

    A pair that shares several buckets counts in the first table where it does,
    so sums over all buckets count it once.  ``linked`` is the smallest node each
    row reaches through the links found here.
    """
    units, codes = unit_rows(matrix(rows["embedding"])), np.stack(rows["codes"].to_numpy())
    node, copies, piece = (rows[c].to_numpy() for c in ("node", "copies", "piece"))
    table, first, second = rows["table"].iloc[0], rows["first"].iloc[0], rows["second"].iloc[0]
    links, pairs = np.zeros(len(rows), np.int64), []
    for i in range(0, len(rows), 512):
        a, b = np.nonzero(units[i:i + 512] @ units.T >= cosine)
        a += i
        keep = a < b
        if first != second:
            keep &= piece[a] != piece[b]
        a, b = a[keep], b[keep]
        # Near copies share most tables, so few pairs are left after the first of them.
        for earlier in codes.T[:table]:
            new = earlier[a] != earlier[b]
            a, b = a[new], b[new]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        pairs.append((a, b))
    a, b = (np.concatenate(x) for x in zip(*pairs))
    linked = node.copy()
    while True:
        least = np.minimum(linked[a], linked[b])
        before = linked.copy()
        np.minimum.at(linked, a, least)
        np.minimum.at(linked, b, least)
        if (linked == before).all():
            break
    some = links > 0
    return pd.DataFrame({"node": node[some], "links": links[some], "linked": linked[some]})


def near_duplicate_vectors(vectors: DataFrame, cosine: float = MIN_COSINE) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least ``cosine``, and the groups they form.

    One row per input row: vec_id, n_links (other rows linked directly),
    component_id (smallest vec_id reachable, its own included), kept (true for
    the one row that stands for its group).  Rows without a usable vector or a
    label link with nothing, and an empty table gives an empty one.  Equal
    vectors are compared once and counted as often as they occur.  Each vector
    falls into one bucket in each of several tables; only vectors that share a
    bucket are compared, and a bucket too large for one task is compared piece
    by piece.
    """
    rows = stored(vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"),
                                 F.col("label").cast("bigint")), "vectors")
    same = ["label", "dims", "embedding"]
    nodes = stored(usable_vectors(rows).where("label is not null").groupBy(same).agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "distinct_vectors")
    tables, projections = plan_tables(nodes.count(), cosine)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby("dims"):
                codes = bucket_codes(unit_rows(matrix(part["embedding"])), tables, projections)
                yield part[["node", "copies", "label", "dims", "embedding"]].assign(codes=list(codes))

    coded = stored(nodes.select("node", "copies", *same).mapInPandas(
        hashed, "node bigint, copies bigint, label bigint, dims int, embedding array<double>, codes array<bigint>"),
        "vector_buckets")
    bucket = ["label", "dims", "table", "code"]
    members = coded.select("node", "label", "dims", F.posexplode("codes").alias("table", "code"))
    pieces = members.groupBy(bucket).count().where("count > 1").withColumn(
        "pieces", F.ceil(F.col("count") / PIECE_ROWS).cast("int")).drop("count")
    # Every two pieces of a bucket meet in one group; a piece joins as many groups as there are pieces.
    own = F.pmod(F.xxhash64("node"), F.col("pieces")).cast("int")
    met = members.join(pieces, bucket).withColumn("piece", own).select(
        "node", "table", "piece", F.xxhash64(*bucket).alias("code"),
        F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("other"))
    met = met.select("node", "table", "piece", F.least("piece", "other").alias("first"),
                     F.greatest("piece", "other").alias("second"), F.xxhash64(
                         "code", F.least("piece", "other"), F.greatest("piece", "other")).alias("group"))
    groups = met.join(coded.select("node", "copies", "embedding", "codes"), "node").repartition(
        "group").sortWithinPartitions("group")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, "group"):
            if len(group) > 1:
                yield link_group(group, cosine)

    found = stored(groups.mapInPandas(compare, "node bigint, links bigint, linked bigint"), "vector_links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("node").alias("a"), F.col("linked").alias("b")), "vector_groups")
    classes = nodes.join(links, "node", "left").join(joined, "node", "left").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    result = rows.withColumn("dims", F.size("embedding")).join(classes, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with equal labels and a cosine of 0.98 or more."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
