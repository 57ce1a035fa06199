"""Structural checks and text rendering of stored tree models."""

from __future__ import annotations

import sys

import json

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from infogrove.operators.routing import node_depth

# Functions of this module run inside Python workers; ship them by value so
# that executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TREE_DEFECTS = ("repeated_node", "missing_root", "split_and_value", "empty_node",
                "bad_threshold", "missing_child", "orphan", "feature_out_of_range")


def distinct_nodes(trees: DataFrame) -> DataFrame:
    """One row per (tree_id, node_id); repeated node rows are identical."""
    return trees.dropDuplicates(["tree_id", "node_id"])


def tree_defects(trees: DataFrame, widths: DataFrame) -> DataFrame:
    """``tree_id, node_id, defect`` for every structural defect found.

    ``widths`` holds ``dataset, width`` for the datasets whose feature range can
    be checked (those with clean points).
    """
    nodes = distinct_nodes(trees)
    fi, thr, value = F.col("feature_index"), F.col("threshold"), F.col("value")
    ids = nodes.select("tree_id", F.col("node_id").alias("_id"))

    repeated = (trees.groupBy("tree_id", "node_id").count().where(F.col("count") > 1)
                .select("tree_id", "node_id", F.lit("repeated_node").alias("defect")))
    missing_root = (trees.groupBy("tree_id")
                    .agg(F.count_if(F.col("node_id") == 1).alias("roots"))
                    .where(F.col("roots") == 0)
                    .select("tree_id", F.lit(1).cast("long").alias("node_id"),
                            F.lit("missing_root").alias("defect")))
    local = nodes.select("tree_id", "node_id", F.explode(F.array_compact(F.array(
        F.when(fi.isNotNull() & value.isNotNull(), F.lit("split_and_value")),
        F.when(fi.isNull() & value.isNull(), F.lit("empty_node")),
        F.when(fi.isNotNull() & (thr.isNull() | F.isnan(thr)), F.lit("bad_threshold"))))
    ).alias("defect"))
    left = ids.select("tree_id", F.col("_id").alias("_lid"), F.lit(True).alias("_l"))
    right = ids.select("tree_id", F.col("_id").alias("_rid"), F.lit(True).alias("_r"))
    missing_child = (nodes.where(fi.isNotNull())
                     .select("tree_id", "node_id", (2 * F.col("node_id")).alias("_lid"),
                             (2 * F.col("node_id") + 1).alias("_rid"))
                     .join(left, ["tree_id", "_lid"], "left")
                     .join(right, ["tree_id", "_rid"], "left")
                     .where(F.col("_l").isNull() | F.col("_r").isNull())
                     .select("tree_id", "node_id", F.lit("missing_child").alias("defect")))
    parents = nodes.select("tree_id", F.col("node_id").alias("_parent"),
                           F.col("feature_index").alias("_pfi"), F.lit(True).alias("_p"))
    children = nodes.where(F.col("node_id") != 1).withColumn("_parent", F.expr("node_id div 2"))
    orphan = (children.join(parents, ["tree_id", "_parent"], "left")
              .where(F.col("_p").isNull() | F.col("_pfi").isNull())
              .select("tree_id", "node_id", F.lit("orphan").alias("defect")))
    out_of_range = (nodes.join(widths, "dataset")
                    .where(fi.isNotNull() & ((fi < 0) | (fi >= F.col("width"))))
                    .select("tree_id", "node_id", F.lit("feature_out_of_range").alias("defect")))
    return (repeated.unionByName(missing_root).unionByName(local).unionByName(missing_child)
            .unionByName(orphan).unionByName(out_of_range))


@F.pandas_udf(T.StringType())
def json_number(values: pd.Series) -> pd.Series:
    """JSON text of each number: the shortest form that reads back as the same double."""
    return values.map(lambda v: None if pd.isna(v) else json.dumps(float(v)))


def _indent(child) -> F.Column:
    return F.regexp_replace(child, "\n", "\n  ")


def tree_json(trees: DataFrame, defects: DataFrame, max_depth: int) -> DataFrame:
    """``tree_id, json``: the nested JSON dump of each tree, null for a defective tree.

    Objects are built bottom-up, one level per join: a split is
    ``feature_index, feature_threshold, left_child, right_child`` (sorted keys),
    a leaf is ``value``; two-space indent, no space after separators.
    """
    bad = defects.select("tree_id").distinct().withColumn("_bad", F.lit(True))
    nodes = (distinct_nodes(trees).join(bad, "tree_id", "left").where(F.col("_bad").isNull())
             .withColumn("depth", node_depth(F.col("node_id")))
             .withColumn("thr_text", json_number(F.col("threshold"))))
    leaf_text = F.concat(F.lit('{\n  "value":'), F.col("value").cast("string"), F.lit("\n}"))
    below = None
    for depth in range(max_depth, -1, -1):
        level = nodes.where(F.col("depth") == depth)
        if below is None:
            text = F.when(F.col("feature_index").isNull(), leaf_text)
            level = level.withColumn("json", text)
        else:
            is_right = (F.col("node_id") % 2) == 1
            kids = (below.groupBy("tree_id", F.expr("node_id div 2").alias("node_id"))
                    .agg(F.max(F.when(~is_right, F.col("json"))).alias("_lj"),
                         F.max(F.when(is_right, F.col("json"))).alias("_rj")))
            level = level.join(kids, ["tree_id", "node_id"], "left")
            split_text = F.concat(
                F.lit('{\n  "feature_index":'), F.col("feature_index").cast("string"),
                F.lit(',\n  "feature_threshold":'), F.col("thr_text"),
                F.lit(',\n  "left_child":'), _indent(F.col("_lj")),
                F.lit(',\n  "right_child":'), _indent(F.col("_rj")), F.lit("\n}"))
            level = level.withColumn("json", F.when(F.col("feature_index").isNull(), leaf_text)
                                     .otherwise(split_text))
        below = level.select("tree_id", "node_id", "json")
    roots = below.where(F.col("node_id") == 1).select("tree_id", "json")
    return trees.select("tree_id").distinct().join(roots, "tree_id", "left")


TREE_DEFECTS_SQL_TEMPLATE = """
n AS (SELECT DISTINCT ON (tree_id, node_id) * FROM trees),
cw AS (SELECT dataset, max(len(features)) AS width FROM clean GROUP BY 1),
d AS (
  SELECT tree_id, node_id, 'repeated_node' AS defect FROM trees GROUP BY 1, 2 HAVING count(*) > 1
  UNION ALL
  SELECT tree_id, 1::BIGINT, 'missing_root' FROM trees GROUP BY 1
    HAVING count(*) FILTER (WHERE node_id = 1) = 0
  UNION ALL
  SELECT tree_id, node_id, 'split_and_value' FROM n WHERE feature_index IS NOT NULL AND value IS NOT NULL
  UNION ALL
  SELECT tree_id, node_id, 'empty_node' FROM n WHERE feature_index IS NULL AND value IS NULL
  UNION ALL
  SELECT tree_id, node_id, 'bad_threshold' FROM n
    WHERE feature_index IS NOT NULL AND (threshold IS NULL OR isnan(threshold))
  UNION ALL
  SELECT a.tree_id, a.node_id, 'missing_child' FROM n a
    WHERE a.feature_index IS NOT NULL AND (
      NOT EXISTS (SELECT 1 FROM n b WHERE b.tree_id = a.tree_id AND b.node_id = 2 * a.node_id)
      OR NOT EXISTS (SELECT 1 FROM n b WHERE b.tree_id = a.tree_id AND b.node_id = 2 * a.node_id + 1))
  UNION ALL
  SELECT a.tree_id, a.node_id, 'orphan' FROM n a LEFT JOIN n p
    ON p.tree_id = a.tree_id AND p.node_id = a.node_id // 2
    WHERE a.node_id <> 1 AND (p.node_id IS NULL OR p.feature_index IS NULL)
  UNION ALL
  SELECT n.tree_id, n.node_id, 'feature_out_of_range' FROM n JOIN cw USING (dataset)
    WHERE n.feature_index IS NOT NULL AND (n.feature_index < 0 OR n.feature_index >= cw.width))
"""
