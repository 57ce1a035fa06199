"""Writing and reading tree node tables.

A node table is the model format of this library: one row per node, with the
tree's key, ``node_id`` (root 1, children ``2k`` and ``2k+1``), ``depth``, the
split (``feature_index``, ``threshold``) or the leaf ``value``.  It is stored
as Parquet and always read back with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STORED_NODES_SCHEMA = T.StructType([
    T.StructField("tree_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("node_id", T.LongType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("feature_index", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("value", T.IntegerType()),
])


def write_nodes(nodes: DataFrame, path: str) -> None:
    """Write a node table to ``path`` (replacing an earlier copy)."""
    nodes.write.mode("overwrite").parquet(path)


def read_nodes(spark: SparkSession, path: str,
               schema: T.StructType = STORED_NODES_SCHEMA) -> DataFrame:
    """Read a node table written by ``write_nodes`` with a declared schema."""
    return spark.read.schema(schema).parquet(path)
