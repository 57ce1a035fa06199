"""Nearest neighbours from one-bit codes of randomly rotated vectors, with exact reranking."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from infogrove.llm.shared import stored
from infogrove.llm.vectors import matrix, usable_vectors
from infogrove.sources.tables import read_table

NEIGHBOURS = 10
# Standard errors of an estimated inner product that its bound allows for.
ERRORS_ALLOWED = 4.0
QUERY_BITS = 6
# Rows of a block of coded vectors, and of a block of queries.
CODED_ROWS = 4096
QUERY_ROWS = 1024
# Rows the centre of the codes is averaged from; a worse centre costs time, not results.
CENTRE_ROWS = 10_000


def rotation(dims: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def code_vectors(vectors: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One bit per dimension for each vector, its distance to the centre, and a correction scalar.

    A code is the sign pattern of the rotated offset from the centre; the scalar
    is the inner product of the offset's direction with that pattern's.
    """
    turned = (vectors - centre) @ rotation(vectors.shape[1])
    far = np.linalg.norm(turned, axis=1)
    match = np.abs(turned).sum(axis=1) / (np.where(far > 0, far, 1) * np.sqrt(vectors.shape[1]))
    return pack_bits(turned > 0), far, np.where(far > 0, match, 1)


def estimate(codes: np.ndarray, far: np.ndarray, match: np.ndarray, queries: np.ndarray,
             centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of squared distances, vectors by queries, from packed bits alone.

    Each query is rotated and rounded to a few bits per dimension; its inner
    product with a code is then a weighted count of common bits.
    """
    dims = queries.shape[1]
    turned = (queries - centre) @ rotation(dims)
    away = np.linalg.norm(turned, axis=1)
    turned = turned / np.where(away > 0, away, 1)[:, None]
    low = turned.min(axis=1)
    step = np.maximum((turned.max(axis=1) - low) / ((1 << QUERY_BITS) - 1), 1e-30)
    levels = np.rint((turned - low[:, None]) / step[:, None]).astype(np.int64)
    common = np.zeros((len(codes), len(queries)))
    for bit in range(QUERY_BITS):
        plane = pack_bits((levels >> bit & 1).astype(np.uint8))
        for word in range(codes.shape[1]):
            common += np.bitwise_count(codes[:, word, None] & plane[None, :, word]) * float(1 << bit)
    ones = np.bitwise_count(codes).sum(axis=1, dtype=np.float64)[:, None]
    signed = 2 * (step * common + low * ones) - (step * levels.sum(axis=1) + low * dims)
    cosine = signed / np.sqrt(dims) / match[:, None]
    spread = np.sqrt(np.maximum(1 - match ** 2, 0)) / match / np.sqrt(max(dims - 1, 1))
    # Rounding a query moves each inner product by at most half a step per dimension.
    slack = ERRORS_ALLOWED * spread[:, None] + step * np.sqrt(dims) / 2 / match[:, None]
    scale = 2 * far[:, None] * away
    base = far[:, None] ** 2 + away ** 2
    return base - scale * (cosine + slack), base - scale * (cosine - slack)


def search_block(block: dict, queries: dict, centre: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest vectors of one block, by exact distance.

    Only vectors whose lower bound does not exceed the k-th smallest upper bound
    are compared exactly.
    """
    dims = len(centre)
    ids, vectors = (np.frombuffer(block[c], t) for c, t in (("ids", "<i8"), ("vectors", "<f8")))
    codes, far, match = (np.frombuffer(block[c], t) for c, t in (("codes", "<u8"), ("far", "<f8"), ("match", "<f8")))
    asked, points = np.frombuffer(queries["ids"], "<i8"), np.frombuffer(queries["vectors"], "<f8").reshape(-1, dims)
    vectors = vectors.reshape(-1, dims)
    low, high = estimate(codes.reshape(len(ids), -1), far, match, points, centre)
    own = ids[:, None] == asked[None, :]
    high[own] = np.inf
    limit = np.partition(high, k - 1, axis=0)[k - 1] if len(ids) > k else np.full(len(asked), np.inf)
    query, row = np.nonzero(((low <= limit) & ~own).T)
    score = np.concatenate([np.empty(0), *(np.sqrt(((vectors[row[i:i + 65536]] - points[query[i:i + 65536]]) ** 2)
                                                   .sum(axis=1)) for i in range(0, len(row), 65536))])
    order = np.lexsort((ids[row], score, query))
    query, row, score = query[order], row[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    best = rank < k
    return pd.DataFrame({"query_id": asked[query[best]], "vec_id": ids[row[best]], "score": score[best]})


def build_index(vectors: DataFrame, dims: int) -> tuple[DataFrame, np.ndarray]:
    """Code all vectors of one length, in blocks; returns the stored blocks and the codes' centre."""
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(CENTRE_ROWS).select("embedding").toPandas()["embedding"]
    centre = matrix(sample).mean(axis=0) if len(sample) else np.zeros(dims)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), CODED_ROWS):
                part = batch.iloc[i:i + CODED_ROWS]
                rows = matrix(part["embedding"])
                codes, far, match = code_vectors(rows, centre)
                data = {"ids": part["vec_id"].to_numpy("<i8"), "vectors": rows, "codes": codes, "far": far,
                        "match": match}
                yield pd.DataFrame({name: [np.ascontiguousarray(x).tobytes()] for name, x in data.items()})

    coded = vectors.select("vec_id", "embedding").mapInPandas(
        blocks, "ids binary, vectors binary, codes binary, far binary, match binary")
    return stored(coded, "vector_index"), centre


def query_blocks(queries: DataFrame) -> DataFrame:
    """The queries in numbered blocks: block, ids, vectors."""
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, n = TaskContext.get().partitionId(), 0
        for batch in batches:
            for i in range(0, len(batch), QUERY_ROWS):
                rows = batch.iloc[i:i + QUERY_ROWS]
                yield pd.DataFrame({"part": [part], "nth": [n], "ids": [rows["vec_id"].to_numpy("<i8").tobytes()],
                                    "vectors": [matrix(rows["embedding"]).tobytes()]})
                n += 1

    # One task per few blocks; the coalesce keeps a small query set in one block.
    tasks = max(1, queries.count() // (8 * QUERY_ROWS))
    return stored(queries.select("vec_id", "embedding").repartition(tasks).mapInPandas(
        blocks, "part bigint, nth bigint, ids binary, vectors binary"), "vector_queries")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest vectors (Euclidean) of every query: query_id, rank, vec_id, score.

    Both tables hold vec_id and embedding.  All vectors are coded once.  Every
    block of queries then meets every block of codes, so no task holds more than
    one of each, and each meeting keeps at most ``k`` rows per query.  A query
    never finds the row of its own vec_id; ties go to the smaller vec_id; with
    fewer than ``k`` other vectors all are returned.  Vectors that are null,
    empty, zero, or hold nulls or non-finite values take no part, and vectors are
    compared only with those of their own length.
    """
    vectors, queries = usable_vectors(vectors), usable_vectors(queries)
    spark = vectors.sparkSession
    found = spark.createDataFrame([], "query_id bigint, vec_id bigint, score double")
    for dims in sorted(r[0] for r in queries.select("dims").distinct().collect()):
        index, centre = build_index(vectors.where(F.col("dims") == dims), dims)
        asked = query_blocks(queries.where(F.col("dims") == dims))

        def search(batches: Iterator[pd.DataFrame], centre=centre) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.to_dict("records"):
                    yield search_block(row, {"ids": row["asked"], "vectors": row["points"]}, centre, k)

        numbers = [tuple(r) for r in asked.select("part", "nth").collect()]
        wanted = F.array(*[F.struct(F.lit(p).alias("part"), F.lit(n).alias("nth")) for p, n in numbers])
        meetings = index.withColumn("q", F.explode(wanted)).select("*", "q.part", "q.nth").drop("q").join(
            asked.withColumnsRenamed({"ids": "asked", "vectors": "points"}), ["part", "nth"])
        found = found.union(meetings.mapInPandas(search, "query_id bigint, vec_id bigint, score double"))
    nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one (vec_id divisible by 100), among all others."""
    table = read_table(spark, folder, "embeddings")
    return nearest(table, table.where("vec_id % 100 = 0"))
