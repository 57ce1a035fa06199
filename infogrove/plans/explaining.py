"""Why a tree answers as it does: the fewest features that would have to change for the opposite answer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from infogrove.functions.columns import feature_at, go_right
from infogrove.operators import routing, splits
from infogrove.plans.trainer import DEFAULT_MAX_DEPTH
from infogrove.plans.training import _write_and_read, fit_dataset_trees, store_checked_points
from infogrove.session import run_folder
from infogrove.sources.broadcast import bounded_broadcast
from infogrove.sources.tables import read_table


def leaf_paths(nodes: DataFrame) -> DataFrame:
    """One row per dataset with the ``splits`` of its tree, by feature, and its ``leaves``.

    Each split has a ``bit`` of its own, the one at its node id.  A leaf tells by
    these bits which splits lie ``on_way`` to it and where the way goes ``to_right``.
    64 bits serve trees of up to six levels of splits.  A tree that is a single
    leaf has no row.
    """
    bit = F.expr("shiftleft(1L, cast(node_id as int))")
    splits_of = nodes.where("feature_index is not null").groupBy("dataset").agg(
        F.array_sort(F.collect_list(F.struct("feature_index", "threshold", bit.alias("bit")))).alias("splits"))
    # The children of node n are 2n and, to the right, 2n + 1.
    above = nodes.where("feature_index is null and depth > 0").select(
        "dataset", F.col("node_id").alias("leaf_id"), "value", "n_rows", F.explode(F.sequence(F.lit(1), "depth")).alias("up"))
    steps = above.withColumns({"node_id": F.expr("shiftright(leaf_id, up)"), "right": F.expr("shiftright(leaf_id, up - 1) % 2 = 1")})
    leaves = steps.groupBy("dataset", "value", "n_rows", "leaf_id").agg(
        F.bit_or(bit).alias("on_way"), F.bit_or(F.when(F.col("right"), bit).otherwise(F.lit(0))).alias("to_right"))
    return leaves.groupBy("dataset").agg(
        F.collect_list(F.struct("value", "n_rows", "leaf_id", "on_way", "to_right")).alias("leaves")).join(splits_of, "dataset")


def smallest_change(features: Column, prediction: Column, leaves: Column, splits_of: Column) -> Column:
    """The leaf of the opposite answer that needs the fewest changed features, as (leaf_id, changes).

    Each split is compared with the point once, whatever the number of leaves below
    it.  Ties go to the leaf with the most rows, then to the lowest id; null if there is none.
    """
    def with_side(sides: Column, split: Column) -> Column:
        right = go_right(feature_at(features, split["feature_index"]), split["threshold"])
        return F.when(right, sides.bitwiseOR(split["bit"])).otherwise(sides)

    def nearest(sides: Column) -> Column:
        def needed(leaf: Column) -> Column:
            missed = sides.bitwiseXOR(leaf["to_right"]).bitwiseAND(leaf["on_way"])
            return F.struct(F.bit_count(missed).alias("n"), (-leaf["n_rows"]).alias("fewer_rows"), leaf["leaf_id"].alias("leaf_id"),
                            missed.alias("missed"))

        def described(best: Column) -> Column:
            changed = F.filter(splits_of, lambda split: split["bit"].bitwiseAND(best["missed"]) != 0)
            changes = F.transform(changed, lambda split: split["feature_index"])
            return F.when(best.isNotNull(), F.struct(best["leaf_id"].alias("leaf_id"), changes.alias("changes")))

        # As the element of an array, the best leaf is sought once and not again for each split.
        best = F.array_min(F.transform(F.filter(leaves, lambda leaf: leaf["value"] != prediction), needed))
        return F.transform(F.array(best), described)[0]

    return F.aggregate(splits_of, F.lit(0).cast("long"), with_side, nearest)


def explain_predictions(spark: SparkSession, folder: str, out: str | None = None,
                        rows_per_bucket: int = splits.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """For every clean point its leaf, and the fewest features that would have to change for the opposite answer.

    A path uses no feature twice, so changing only these features can flip the
    prediction, and no smaller number can.  Trees are small and are sent to the
    points, which are never shuffled.
    """
    out = out or run_folder(spark, "explain_predictions")
    clean, _ = store_checked_points(read_table(spark, folder, "points"), out)
    nodes = _write_and_read(fit_dataset_trees(spark, clean, out, rows_per_bucket=rows_per_bucket, clean_is_stored=True),
                            f"{out}/trees")
    routed = routing.route(clean.select("point_id", "dataset", "features"), nodes, ["dataset"], DEFAULT_MAX_DEPTH + 1)
    flip = smallest_change(F.col("features"), F.col("prediction"), F.col("leaves"), F.col("splits"))
    return routed.join(bounded_broadcast(leaf_paths(nodes)), "dataset", "left").withColumn("flip", flip).select(
        "point_id", "dataset", "prediction", "leaf_id", F.col("flip.leaf_id").alias("flip_leaf_id"), "flip.changes")
