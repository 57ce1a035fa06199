"""Helpers the text and vector operators share: stored intermediate tables, sorted groups, components."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infogrove.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor costs a re-read and the lineage stays short.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def map_texts(docs: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInPandas`` over doc_id and text; ``function`` hands doc_id on, before the columns of ``schema``.

    Python sees ids as text: as numbers, one missing id would round all others of its batch.
    """
    mapped = docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string")).mapInPandas(
        function, f"doc_id string, {schema}")
    return mapped.withColumn("doc_id", F.col("doc_id").cast("bigint"))


def whole_groups(batches: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The groups of a partition that is sorted by ``key``, one frame each.

    Only the group being read is held, whatever the size of the partition.
    """
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        keys = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if held and held[-1][key].iloc[-1] != keys[start]:
                yield pd.concat(held, ignore_index=True)
                held = []
            held.append(batch.iloc[start:end])
    if held:
        yield pd.concat(held, ignore_index=True)


def running_starts(totals: DataFrame, order: list[str], count: str) -> DataFrame:
    """Add ``base``: the sum of ``count`` over all rows that come before in ``order``.

    ``totals`` has one row per written part of a table (tens of bytes each), so
    the prefix sum is taken on the driver and handed back as a small table.
    """
    rows = totals.select(*order, count).toPandas().sort_values(order, ignore_index=True)
    rows["base"] = (rows[count].cumsum() - rows[count]).astype("int64")
    schema = ", ".join(f"{c} bigint" for c in [*order, "base"])
    data = [tuple(int(v) for v in r) for r in rows[[*order, "base"]].itertuples(index=False)]
    return totals.sparkSession.createDataFrame(data, schema)


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """Connected components of an undirected graph given as links (``a``, ``b``).

    Returns (``node``, ``component``) for every node that is not the smallest of
    its component; ``component`` is the smallest node reachable.  Each round
    points every node at the smallest neighbour of its neighbours, in two
    aggregate-and-join steps, until nothing moves: the number of rounds grows
    with the logarithm of the longest chain.
    """
    def state(table: DataFrame):
        return table.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first()

    pairs = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"),
                                                F.least("a", "b").alias("component")).distinct(), name)
    before, now = None, state(pairs)
    while now != before and now[0]:
        both = pairs.union(pairs.select("component", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("component")).alias("least"))
        up = both.join(least, "node").where("component > node").select(
            F.col("component").alias("node"), F.col("least").alias("component")).distinct()
        least = up.groupBy("node").agg(F.min("component").alias("least"))
        near = up.join(least, "node")
        down = near.select("node", F.col("least").alias("component")).union(
            near.where("component <> least").select("component", "least"))
        pairs = stored(down.distinct(), name)
        before, now = now, state(pairs)
    return pairs
