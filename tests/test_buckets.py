"""Running sums spread over ranges of values: agreement with one plain window, and even work."""

from __future__ import annotations

from pyspark.sql import functions as F

from infogrove.operators import splits
from infogrove.plans import reports
from tests.helpers import table


def test_spread_candidates_equal_plain_window(spark, small):
    # Without this setting, Spark would put so few values in one range.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spread = [table(f(spark, small, rows_per_bucket=20).collect()) for f in (reports.split_candidates, reports.best_split)]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spread == [table(f(spark, small).collect()) for f in (reports.split_candidates, reports.best_split)]


def test_one_large_group_is_spread(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(4000).select(F.lit("d").alias("dataset"), F.lit(0).alias("feature_index"), (F.col("id") / 7).alias("threshold"))
        parts = splits.in_ranges(rows, ["dataset", "feature_index", "threshold"]).groupBy("part").agg(
            F.count(F.lit(1)).alias("n"), F.min("threshold").alias("low"), F.max("threshold").alias("high")).orderBy("part").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(parts) == 4 and max(p.n for p in parts) < 2000
    assert all(a.high < b.low for a, b in zip(parts, parts[1:]))
