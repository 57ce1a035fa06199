"""Trees that can split on the free-text segment of a point."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from infogrove.operators import splits
from infogrove.plans.trainer import fit_trees
from infogrove.plans.training import NODE_COLUMNS, _write_and_read, dataset_specs, store_checked_points
from infogrove.session import run_folder
from infogrove.sources.broadcast import bounded_broadcast
from infogrove.sources.tables import read_table

# Functions of this module run inside Python workers; ship them by value so
# that executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The signs with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0                　"


def segment_key(text: str | None) -> str | None:
    """The same text for segments that differ only in case, outer white space or composed signs."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFD", text.strip(WHITE_SPACE)).casefold()
    return unicodedata.normalize("NFD", folded)


@F.pandas_udf(T.StringType())
def segment_keys(texts: pd.Series) -> pd.Series:
    """``segment_key`` of a column."""
    return texts.map(segment_key)


def segment_shares(clean: DataFrame) -> DataFrame:
    """(dataset, segment, share): how many of the points of a segment, in any spelling, are positive.

    Points are first counted by segment as written, so that only distinct
    spellings are folded.  Null is a segment of its own.
    """
    written = clean.groupBy("dataset", "segment").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("target") == 1).alias("positive"))
    keyed = written.withColumn("key", segment_keys("segment"))
    totals = keyed.groupBy("dataset", F.col("key").alias("same")).agg((F.sum("positive") / F.sum("n")).alias("share"))
    return keyed.withColumnRenamed("dataset", "of").join(
        totals, (F.col("of") == F.col("dataset")) & F.col("key").eqNullSafe(F.col("same"))).select("dataset", "segment", "share")


def with_segment_feature(clean: DataFrame) -> DataFrame:
    """``clean`` with one more feature, after the others: the share of positive points in the point's segment."""
    shares = bounded_broadcast(segment_shares(clean)).select(
        F.col("dataset").alias("of"), F.col("segment").alias("written"), "share")
    joined = clean.join(shares, (F.col("dataset") == F.col("of")) & F.col("segment").eqNullSafe(F.col("written")))
    return joined.withColumn("features", F.array_append("features", F.col("share"))).select(*clean.columns)


def fit_tree_with_segments(spark: SparkSession, folder: str, out: str | None = None,
                           rows_per_bucket: int = splits.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """One depth-4 tree per dataset whose last feature is the label share of the point's segment.

    The node table, with ``on_segment`` for splits on that feature, is written to ``<out>/trees``.
    """
    out = out or run_folder(spark, "fit_tree_with_segments")
    clean, _ = store_checked_points(read_table(spark, folder, "points"), out)
    rows = _write_and_read(with_segment_feature(clean).select("dataset", "features", "target", "weight"), f"{out}/rows")
    specs = dataset_specs(rows)
    nodes = fit_trees(rows, specs, "dataset", f"{out}/fit", rows_per_bucket, rows_are_stored=True)
    added = spark.createDataFrame([(d, s.width - 1) for d, s in specs.items()], "dataset string, added int")
    on_segment = F.coalesce(F.col("feature_index") == F.col("added"), F.lit(False))
    return _write_and_read(nodes.join(F.broadcast(added), "dataset").select(
        "dataset", *[c for c in NODE_COLUMNS if c != "gain"], on_segment.alias("on_segment")), f"{out}/trees")
