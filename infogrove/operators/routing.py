"""Routing rows through binary trees stored as node tables.

A node table has one row per node: ``node_id`` (root 1, children ``2k`` and
``2k+1``), ``feature_index`` and ``threshold`` on splits, ``value`` on leaves,
plus key columns naming the tree.  Routing is a short loop of equi-joins of
the rows' current node against the node table -- one join per tree level, each
against a size-checked broadcast -- so scoring never shuffles the scored rows
and needs no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infogrove.functions.columns import feature_at, go_right
from infogrove.operators.points import majority_label
from infogrove.sources.broadcast import bounded_broadcast


def node_depth(node_id):
    """Depth of a node: ``floor(log2(node_id))``, computed exactly from its bit length."""
    return (F.length(F.bin(node_id)) - 1).cast("int")


def tree_depth(nodes: DataFrame) -> int:
    """Depth of the deepest node in a node table (0 for an empty table)."""
    top = nodes.agg(F.max(node_depth(F.col("node_id")))).first()[0]
    return int(top or 0)


def route(rows: DataFrame, nodes: DataFrame, keys: list[str], steps: int,
          features: str = "features") -> DataFrame:
    """Route ``rows`` through the tree their ``keys`` name.

    Adds ``leaf_id`` -- the first node on the route whose ``feature_index`` is
    null -- and ``prediction`` -- that node's ``value``.  Both are null when the
    route reaches a node that does not exist.  At a split, a value that is
    missing, NaN or equal to the threshold goes left.  ``steps`` must exceed the
    deepest node's depth.  Repeated node rows must be identical.
    """
    table = nodes.select(*keys, F.col("node_id").alias("_node"),
                         F.col("feature_index").alias("_fi"),
                         F.col("threshold").alias("_thr"), F.col("value").alias("_val"),
                         F.lit(True).alias("_hit")).dropDuplicates([*keys, "_node"])
    table = bounded_broadcast(table)
    out_cols = [c for c in rows.columns]
    cur = (rows.withColumn("_node", F.lit(1).cast("long"))
           .withColumn("leaf_id", F.lit(None).cast("long"))
           .withColumn("prediction", F.lit(None).cast("int")))
    for _ in range(steps):
        joined = cur.join(table, [*keys, "_node"], "left")
        hit = F.coalesce(F.col("_hit"), F.lit(False))
        at_leaf = hit & F.col("_fi").isNull()
        at_split = hit & F.col("_fi").isNotNull()
        right = go_right(feature_at(F.col(features), F.col("_fi")), F.col("_thr"))
        cur = joined.select(
            *out_cols,
            F.when(at_leaf, F.col("_node")).otherwise(F.col("leaf_id")).alias("leaf_id"),
            F.when(at_leaf, F.col("_val")).otherwise(F.col("prediction")).alias("prediction"),
            F.when(at_split, 2 * F.col("_node") + F.when(right, 1).otherwise(0)).alias("_node"))
    return cur.drop("_node")


def votes_by_depth(rows: DataFrame, nodes: DataFrame, keys: list[str], max_depth: int) -> DataFrame:
    """Add ``votes``: the answer of each row's tree if it were cut at depth 0, 1, ... ``max_depth``.

    ``nodes`` is a fitted node table with row counts; a cut node answers by the
    majority of its training rows.  Rows without a tree have null votes.
    """
    table = bounded_broadcast(nodes.select(
        *keys, F.col("node_id").alias("_node"), F.col("feature_index").alias("_fi"), F.col("threshold").alias("_thr"),
        majority_label(F.col("n_positive"), F.col("n_rows")).alias("_vote")))
    columns, votes = list(rows.columns), []
    cur = rows.withColumn("_node", F.lit(1).cast("long"))
    for depth in range(max_depth + 1):
        vote = F.coalesce("_vote", votes[-1]) if votes else F.col("_vote")
        right = go_right(feature_at(F.col("features"), F.col("_fi")), F.col("_thr"))
        child = F.when(F.col("_fi").isNotNull(), 2 * F.col("_node") + F.when(right, 1).otherwise(0))
        cur = cur.join(table, [*keys, "_node"], "left").select(*columns, *votes, vote.alias(f"_vote{depth}"), child.alias("_node"))
        votes.append(f"_vote{depth}")
    return cur.select(*columns, F.array(*votes).alias("votes"))


def trees_for_rows(rows: DataFrame, trees: DataFrame, on: str = "dataset",
                   tree_key: str = "tree_id") -> DataFrame:
    """Pair every row with each tree of its ``on`` value (a broadcast of the tree list)."""
    tree_list = bounded_broadcast(trees.select(tree_key, on).dropDuplicates([tree_key]))
    return rows.join(tree_list, on)


def predict_with_trees(rows: DataFrame, trees: DataFrame, on: str = "dataset",
                       tree_key: str = "tree_id", steps: int | None = None) -> DataFrame:
    """Score each row with every tree of its ``on`` value: adds tree, leaf and prediction."""
    if steps is None:
        steps = tree_depth(trees) + 1
    paired = trees_for_rows(rows, trees, on, tree_key)
    return route(paired, trees.select(tree_key, "node_id", "feature_index", "threshold", "value"),
                 [tree_key], steps)


def root_sides(rows: DataFrame, trees: DataFrame, on: str = "dataset",
               tree_key: str = "tree_id") -> DataFrame:
    """The side of each tree's root split that each row of the tree's dataset falls on.

    Trees whose root is missing or a leaf give no rows.
    """
    roots = bounded_broadcast(
        trees.where((F.col("node_id") == 1) & F.col("feature_index").isNotNull())
        .select(tree_key, on, "feature_index", "threshold").dropDuplicates([tree_key]))
    right = go_right(feature_at(F.col("features"), F.col("feature_index")), F.col("threshold"))
    return (rows.join(roots, on)
            .withColumn("side", F.when(right, F.lit("right")).otherwise(F.lit("left"))))
