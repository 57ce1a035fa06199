"""Declared schemas and readers for the tables the jobs work on.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Readers pass the
declared schema, so a scan never infers types and a stream can be started on
the same folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINTS_SCHEMA = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("target", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

TSV_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("scored_at", T.TimestampType()),
])

TREES_SCHEMA = T.StructType([
    T.StructField("tree_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("node_id", T.LongType()),
    T.StructField("feature_index", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("value", T.IntegerType()),
])

FIT_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("excluded_features", T.ArrayType(T.IntegerType())),
    T.StructField("requested_at", T.TimestampType()),
])

SCHEMAS = {
    "points": POINTS_SCHEMA,
    "tsv_lines": TSV_LINES_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "trees": TREES_SCHEMA,
    "fit_requests": FIT_REQUESTS_SCHEMA,
}


LIBRARY_FOLDER = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    # Python workers import the library from where the driver did, unless told otherwise.
    spark.sparkContext.environment.setdefault("PYTHONPATH", LIBRARY_FOLDER)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


# Up to this many dataset names are pushed into a scan as an IN filter.
MAX_PUSHED_DATASETS = 10_000


def datasets_of(table: DataFrame, column: str = "dataset") -> list | None:
    """Distinct values of ``column`` in a small table (trees, requests), or None when too many."""
    rows = table.select(column).distinct().limit(MAX_PUSHED_DATASETS + 1).collect()
    return None if len(rows) > MAX_PUSHED_DATASETS else [r[0] for r in rows]


def read_points_of(spark: SparkSession, folder: str, datasets: list | None) -> DataFrame:
    """The points table restricted to ``datasets`` (all of it for None).

    The filter reaches the Parquet scan, so other feeds are never read past
    row-group statistics nor shuffled.  Per-dataset results (widths, clean
    points) are unchanged by it.
    """
    from pyspark.sql import functions as F
    points = read_table(spark, folder, "points")
    return points if datasets is None else points.where(F.col("dataset").isin(datasets))
