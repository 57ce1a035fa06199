"""Jobs over the stored tree models: checks, export, rendering and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infogrove.operators import metrics, points as pts, routing, treecheck
from infogrove.plans.training import clean_with_widths
from infogrove.session import run_folder
from infogrove.sources.broadcast import bounded_broadcast
from infogrove.sources.models import read_nodes, write_nodes
from infogrove.sources.tables import datasets_of, read_points_of, read_table
from infogrove.sources.text import PARSED_LINES_CTE
from infogrove.operators.points import CLEAN_POINTS_CTE


def _trees(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trees")


def _tree_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points of the datasets that have stored trees (the filter reaches the scan)."""
    return read_points_of(spark, folder, datasets_of(_trees(spark, folder)))


def _distinct_points(spark: SparkSession, folder: str) -> DataFrame:
    return pts.distinct_points(_tree_points(spark, folder))


def _clean_points(spark: SparkSession, folder: str) -> DataFrame:
    return clean_with_widths(_tree_points(spark, folder))[0]


def checked_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Width of each dataset that has clean points (for feature range checks)."""
    return bounded_broadcast(pts.clean_widths(_tree_points(spark, folder)))


def validate_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Structural defects of the stored trees, one row per (tree, node, defect)."""
    return treecheck.tree_defects(_trees(spark, folder), checked_widths(spark, folder))


def tree_json(spark: SparkSession, folder: str) -> DataFrame:
    """Nested JSON text of each defect-free stored tree; null for defective trees."""
    trees = _trees(spark, folder)
    defects = treecheck.tree_defects(trees, checked_widths(spark, folder))
    return treecheck.tree_json(trees, defects, routing.tree_depth(trees))


def tree_nodes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the stored trees as a node table, write it and read it back."""
    out = out or run_folder(spark, "tree_nodes")
    nodes = treecheck.distinct_nodes(_trees(spark, folder)).select(
        "tree_id", "dataset", "node_id", routing.node_depth(F.col("node_id")).alias("depth"),
        "feature_index", "threshold", "value")
    write_nodes(nodes, f"{out}/nodes")
    return read_nodes(spark, f"{out}/nodes")


def predict(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction of every stored tree for every distinct point of its dataset."""
    rows = _distinct_points(spark, folder).select("point_id", "dataset", "features")
    return routing.predict_with_trees(rows, _trees(spark, folder)).select(
        "point_id", "tree_id", "prediction")


def predict_leaf(spark: SparkSession, folder: str) -> DataFrame:
    """The leaf each distinct point reaches in every stored tree of its dataset."""
    rows = _distinct_points(spark, folder).select("point_id", "dataset", "features")
    return routing.predict_with_trees(rows, _trees(spark, folder)).select(
        "point_id", "tree_id", "leaf_id")


def split_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The side of each stored tree's root split that each distinct point goes to."""
    rows = _distinct_points(spark, folder).select("point_id", "dataset", "features")
    return routing.root_sides(rows, _trees(spark, folder)).select("point_id", "tree_id", "side")


def leaf_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, positives and weight of clean points reaching each leaf of each stored tree."""
    rows = _clean_points(spark, folder).select("dataset", "features", "target", "weight")
    routed = routing.predict_with_trees(rows, _trees(spark, folder))
    return routed.groupBy("tree_id", "leaf_id").agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("target") == 1).alias("n_positive"),
        F.sum("weight").alias("weight"))


def evaluate_stored_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts, precision and recall of each stored tree on its dataset's clean points.

    Only answers of 0 or 1 count: a -1 leaf or a route to a missing node is
    not a prediction.  ``n_rows`` counts every clean point the tree scored.
    """
    rows = _clean_points(spark, folder).select("dataset", "features", "target")
    routed = routing.predict_with_trees(rows, _trees(spark, folder))
    counts = metrics.confusion_counts(routed, ["tree_id"], with_rows=True)
    return metrics.precision_recall(counts, ["tree_id"])


def misclassified_points(spark: SparkSession, folder: str) -> DataFrame:
    """Clean points that a stored tree of their dataset labels wrongly (0/1 answers only)."""
    rows = _clean_points(spark, folder).select("point_id", "dataset", "features", "target")
    routed = routing.predict_with_trees(rows, _trees(spark, folder))
    return (routed.where(F.col("prediction").isin(0, 1)
                         & (F.col("prediction") != F.col("target")))
            .select("point_id", "tree_id", "target", "prediction"))


# DuckDB statement routing distinct points through the stored trees.
ROUTE_SQL_CTE = """
tn AS (SELECT DISTINCT ON (tree_id, node_id) * FROM trees),
tl AS (SELECT DISTINCT tree_id, dataset FROM trees),
walk(point_id, tree_id, features, node_id, leaf_id, prediction, done) AS (
  SELECT r.point_id, tl.tree_id, r.features, 1::BIGINT, NULL::BIGINT, NULL::INTEGER, false
  FROM route_rows r JOIN tl USING (dataset)
  UNION ALL
  SELECT w.point_id, w.tree_id, w.features,
    CASE WHEN n.feature_index IS NOT NULL THEN 2 * w.node_id +
      CASE WHEN n.feature_index >= 0 AND coalesce(NOT isnan(w.features[n.feature_index + 1])
                AND w.features[n.feature_index + 1] > n.threshold, false) THEN 1 ELSE 0 END END,
    CASE WHEN n.node_id IS NOT NULL AND n.feature_index IS NULL THEN n.node_id END,
    CASE WHEN n.node_id IS NOT NULL AND n.feature_index IS NULL THEN n.value END,
    n.feature_index IS NULL
  FROM walk w LEFT JOIN tn n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE NOT w.done),
routed AS (SELECT point_id, tree_id, leaf_id, prediction FROM walk WHERE done)
"""

_DISTINCT_ROWS = """
route_rows AS (SELECT DISTINCT ON (point_id) point_id, dataset, features FROM points),"""

PREDICT_SQL = ("WITH RECURSIVE" + _DISTINCT_ROWS + ROUTE_SQL_CTE
               + "SELECT point_id, tree_id, prediction FROM routed")

PREDICT_LEAF_SQL = ("WITH RECURSIVE" + _DISTINCT_ROWS + ROUTE_SQL_CTE
                    + "SELECT point_id, tree_id, leaf_id FROM routed")

SPLIT_ROWS_SQL = """
WITH dp AS (SELECT DISTINCT ON (point_id) point_id, dataset, features FROM points),
r AS (SELECT DISTINCT ON (tree_id) tree_id, dataset, feature_index, threshold FROM trees
      WHERE node_id = 1 AND feature_index IS NOT NULL)
SELECT dp.point_id, r.tree_id,
  CASE WHEN r.feature_index >= 0 AND coalesce(NOT isnan(dp.features[r.feature_index + 1])
            AND dp.features[r.feature_index + 1] > r.threshold, false) THEN 'right' ELSE 'left' END
  AS side
FROM dp JOIN r USING (dataset)"""

_CLEAN_ROWS = ("," + "\nroute_rows AS (SELECT point_id, dataset, features FROM clean),")

LEAF_STATS_SQL = ("WITH RECURSIVE" + CLEAN_POINTS_CTE + _CLEAN_ROWS + ROUTE_SQL_CTE + """
SELECT r.tree_id, r.leaf_id, count(*) AS n_rows, count(*) FILTER (WHERE c.target = 1) AS n_positive,
       sum(c.weight) AS weight
FROM routed r JOIN clean c USING (point_id) GROUP BY 1, 2""")

MISCLASSIFIED_POINTS_SQL = ("WITH RECURSIVE" + CLEAN_POINTS_CTE + _CLEAN_ROWS + ROUTE_SQL_CTE + """
SELECT r.point_id, r.tree_id, c.target, r.prediction
FROM routed r JOIN clean c USING (point_id)
WHERE r.prediction IN (0, 1) AND r.prediction <> c.target""")

SCORE_FEED_LINES_SQL = ("WITH RECURSIVE" + PARSED_LINES_CTE + """,
route_rows AS (SELECT line_id AS point_id, dataset, features FROM parsed
               WHERE NOT blank AND features IS NOT NULL),""" + ROUTE_SQL_CTE + """
SELECT point_id AS line_id, tree_id, prediction FROM routed""")

VALIDATE_TREES_SQL = ("WITH" + CLEAN_POINTS_CTE + "," + treecheck.TREE_DEFECTS_SQL_TEMPLATE
                      + "SELECT tree_id, node_id, defect FROM d")

TREE_NODES_SQL = """
SELECT DISTINCT ON (tree_id, node_id) tree_id, dataset, node_id,
       CAST(floor(log2(node_id)) AS INTEGER) AS depth, feature_index, threshold, value
FROM trees"""

EVALUATE_STORED_TREES_SQL = ("WITH RECURSIVE" + CLEAN_POINTS_CTE + _CLEAN_ROWS + ROUTE_SQL_CTE + """,
c AS (SELECT r.tree_id, count(*) AS n_rows,
        count(*) FILTER (WHERE c.target = 1 AND r.prediction = 1) AS tp,
        count(*) FILTER (WHERE c.target = 0 AND r.prediction = 1) AS fp,
        count(*) FILTER (WHERE c.target = 0 AND r.prediction = 0) AS tn,
        count(*) FILTER (WHERE c.target = 1 AND r.prediction = 0) AS fn
      FROM routed r JOIN clean c USING (point_id) GROUP BY 1)
SELECT tree_id, n_rows, tp, fp, tn, fn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c""")
