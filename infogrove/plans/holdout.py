"""Trees judged on points they have not seen: choosing depths, features and models, and finding wrong labels.

Training sets overlap here: a point trains the trees of all folds but its own, or
those of every month after it arrived.  Each tree names the parts of its dataset
that it grows on, so that points are stored and read once for all trees.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from infogrove.operators import metrics, points as pts, routing, splits, treecheck
from infogrove.plans.trainer import DEFAULT_MAX_DEPTH, TreeSpec, fit_trees
from infogrove.plans.training import NODE_COLUMNS, _write_and_read, dataset_specs, store_checked_points
from infogrove.session import run_folder
from infogrove.sources.broadcast import bounded_broadcast
from infogrove.sources.tables import read_table

FOLDS = 5
DEEPEST = 6
PRUNED_DEPTH = 10
# Points observed from here on judge trees that were grown on earlier ones.
CUTOFF = datetime(2026, 5, 1, tzinfo=timezone.utc)
EPOCH = date(1970, 1, 1)
BUCKET = splits.DEFAULT_ROWS_PER_BUCKET


def _tree(part: Column) -> Column:
    """Names the tree of a dataset and one part (a fold, a month) of its points."""
    return F.concat_ws(":", part.cast("string"), "dataset")


def _grow(rows: DataFrame, specs: dict, out: str, rows_per_bucket: int, rows_key: str | None = None) -> DataFrame:
    """Fit trees named by ``tree`` on rows made from a stored table; write and return their nodes."""
    nodes = fit_trees(rows, specs, "tree", f"{out}/fit", rows_per_bucket, rows_are_stored=True, rows_key=rows_key)
    return _write_and_read(nodes, f"{out}/grown")


def fold_trees(clean: DataFrame, out: str, max_depth: int, rows_per_bucket: int = BUCKET) -> tuple[DataFrame, DataFrame]:
    """A tree for each fold of each dataset, grown on the dataset's points outside the fold.

    Returns (the clean points with ``tree``, the name of the tree that has not seen
    them; the node table).  A dataset whose points all lie in one fold has no tree.
    """
    fold = F.pmod("point_id", F.lit(FOLDS))
    held_out = clean.withColumn("tree", _tree(fold))
    found = held_out.groupBy("tree", "dataset", fold.alias("fold")).agg(F.max(F.size("features")).alias("width")).collect()
    specs = {r["tree"]: TreeSpec(max_depth, r["width"], rows=r["dataset"], parts=frozenset(range(FOLDS)) - {r["fold"]})
             for r in found}
    return held_out, _grow(clean.withColumn("part", fold.cast("int")), specs, out, rows_per_bucket, rows_key="dataset")


def choose_tree_depth(spark: SparkSession, folder: str, out: str | None = None,
                      rows_per_bucket: int = BUCKET) -> DataFrame:
    """Right predictions on unseen points for each depth limit from 0 to 6, by five-fold cross-validation.

    A depth limit only cuts a deeper tree, so one tree per fold serves all limits.
    The limit with the most right predictions (the smallest on a tie) is chosen;
    trees refitted with it on all clean points are written to ``<out>/trees``.
    """
    out = out or run_folder(spark, "choose_tree_depth")
    clean, _ = store_checked_points(read_table(spark, folder, "points"), out)
    held_out, nodes = fold_trees(clean, f"{out}/folds", DEEPEST, rows_per_bucket)
    votes = routing.votes_by_depth(held_out.select("dataset", "tree", "features", "target"), nodes, ["tree"], DEEPEST)
    judged = votes.where(F.col("votes")[0].isNotNull()).select("dataset", "target", F.posexplode("votes").alias("max_depth", "vote"))
    counts = judged.groupBy("dataset", "max_depth").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("vote") == F.col("target")).alias("n_correct"))
    best = Window.partitionBy("dataset").orderBy(F.col("n_correct").desc(), "max_depth")
    result = _write_and_read(counts.withColumn("chosen", F.row_number().over(best) == 1), f"{out}/depths")
    widths = dataset_specs(clean)
    specs = {r["dataset"]: TreeSpec(r["max_depth"], widths[r["dataset"]].width) for r in result.where("chosen").collect()}
    refitted = fit_trees(clean, specs, "dataset", f"{out}/refit", rows_per_bucket, rows_are_stored=True)
    refitted.select("dataset", *NODE_COLUMNS).write.mode("overwrite").parquet(f"{out}/trees")
    return result


def month_of(time: Column) -> Column:
    """First day of the UTC calendar month, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")), "month")


def backtest_trees(spark: SparkSession, folder: str, out: str | None = None,
                   rows_per_bucket: int = BUCKET) -> DataFrame:
    """Metrics of trees retrained every month, each on the following month's points.

    A month's tree learns from the points that were both observed and loaded
    before the month began; late points are tested in the month they were
    observed and train only the trees of later months.
    """
    out = out or run_folder(spark, "backtest_trees")
    clean, _ = store_checked_points(read_table(spark, folder, "points"), out)
    tested = clean.select("dataset", "features", "target", month_of(F.col("observed_at")).alias("month"))
    tested = tested.withColumn("tree", _tree(F.col("month")))
    found = tested.groupBy("tree", "dataset", "month").agg(F.max(F.size("features")).alias("width")).collect()
    # Points are parted by the month they arrived in, counted in days like all dates.
    training = clean.withColumn("part", F.unix_date(month_of(F.greatest("observed_at", "loaded_at"))))
    arrived = [r["part"] for r in training.select("part").distinct().collect()]
    specs = {r["tree"]: TreeSpec(DEFAULT_MAX_DEPTH, r["width"], rows=r["dataset"], parts=frozenset(
        part for part in arrived if part < (r["month"] - EPOCH).days)) for r in found}
    nodes = _grow(training, specs, out, rows_per_bucket, rows_key="dataset")
    sizes = bounded_broadcast(nodes.where("node_id = 1").select("tree", F.col("n_rows").alias("n_train")))
    scored = routing.route(tested.join(sizes, "tree"), nodes, ["tree"], DEFAULT_MAX_DEPTH + 1)
    keys = ["dataset", "month", "n_train"]
    counts = metrics.precision_recall(metrics.confusion_counts(scored, keys, with_rows=True), keys)
    return counts.withColumnRenamed("n_rows", "n_test").select(
        *keys, "n_test", "tp", "fp", "tn", "fn", "precision", "recall")


def _before_and_after(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Points observed and loaded before the cutoff, and those observed from it on."""
    cutoff = F.lit(CUTOFF)
    return clean.where((F.col("observed_at") < cutoff) & (F.col("loaded_at") < cutoff)), clean.where(F.col("observed_at") >= cutoff)


def feature_ablation(spark: SparkSession, folder: str, out: str | None = None,
                     rows_per_bucket: int = BUCKET) -> DataFrame:
    """Right predictions on later points with all features, and without each one of them.

    The tree without a feature is searched anew only below the first node that used
    it.  One that the full tree never uses changes nothing, and is not scored again.
    """
    out = out or run_folder(spark, "feature_ablation")
    clean, _ = store_checked_points(read_table(spark, folder, "points"), out)
    training, tested = _before_and_after(clean)
    widths = {d: s.width for d, s in dataset_specs(training).items()}
    specs = {f"{left_out}:{d}": TreeSpec(DEFAULT_MAX_DEPTH, width, frozenset([] if left_out < 0 else [left_out]), rows=d)
             for d, width in widths.items() for left_out in range(-1, width)}
    nodes = _grow(training, specs, out, rows_per_bucket, rows_key="dataset")
    name = F.split("tree", ":", 2)
    nodes = nodes.withColumns({"left_out": name[0].cast("int"), "dataset": name[1]})
    used = nodes.where("left_out = -1 and feature_index is not null").select(
        "dataset", F.col("feature_index").alias("left_out")).distinct()
    wanted = bounded_broadcast(used.union(nodes.where("left_out = -1").select("dataset", "left_out").distinct()))
    scored = routing.predict_with_trees(tested.select("dataset", "features", "target"), nodes.join(wanted, ["dataset", "left_out"]),
                                        tree_key="tree", steps=DEFAULT_MAX_DEPTH + 1)
    counts = scored.groupBy("dataset", F.split("tree", ":", 2)[0].cast("int").alias("left_out")).agg(
        F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("prediction") == F.col("target")).alias("correct"))
    counts = _write_and_read(counts, f"{out}/counts")
    full = counts.where("left_out = -1").select("dataset", "n_test", F.col("correct").alias("full_correct"))
    features = training.groupBy("dataset").agg(F.max(F.size("features")).alias("width")).select(
        "dataset", F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("feature_index"))
    without = counts.select("dataset", F.col("left_out").alias("feature_index"), F.col("correct").alias("without_correct"))
    return full.join(features, "dataset").join(without, ["dataset", "feature_index"], "left").select(
        "dataset", "feature_index", F.col("without_correct").isNotNull().alias("used"), "n_test", "full_correct",
        F.coalesce("without_correct", "full_correct").alias("without_correct"))


def suspect_labels(spark: SparkSession, folder: str, out: str | None = None,
                   rows_per_bucket: int = BUCKET) -> DataFrame:
    """Points whose label is contradicted by a tree that never saw them and by every outside model.

    ``doubt`` is the share of the training rows in the point's leaf that have the
    other label; ``n_models`` counts the outside models with a current answer of 0 or 1.
    """
    out = out or run_folder(spark, "suspect_labels")
    clean, _ = store_checked_points(read_table(spark, folder, "points"), out)
    held_out, nodes = fold_trees(clean, out, DEFAULT_MAX_DEPTH, rows_per_bucket)
    routed = routing.route(held_out.select("point_id", "dataset", "target", "tree", "features"), nodes, ["tree"],
                           DEFAULT_MAX_DEPTH + 1).where("prediction <> target")
    leaves = bounded_broadcast(nodes.select("tree", F.col("node_id").alias("leaf_id"), "n_rows", "n_positive"))
    against = F.when(F.col("target") == 1, F.col("n_rows") - F.col("n_positive")).otherwise(F.col("n_positive"))
    doubted = routed.join(leaves, ["tree", "leaf_id"]).select(
        "point_id", "dataset", "target", (against / F.col("n_rows")).alias("doubt"))
    current = metrics.current_predictions(read_table(spark, folder, "predictions")).where(F.col("prediction").isin(0, 1))
    opinions = current.groupBy("point_id").agg(F.count(F.lit(1)).alias("n_models"), F.min("prediction").alias("lowest"),
                                               F.max("prediction").alias("highest"))
    return doubted.join(opinions, "point_id").where("lowest = highest and lowest <> target").select(
        "point_id", "dataset", "target", "n_models", "doubt")


def choose_alert_cutoff(spark: SparkSession, folder: str, out: str | None = None,
                        rows_per_bucket: int = BUCKET) -> DataFrame:
    """Confusion counts of every cutoff from which a point's score may raise an alert, and the best one.

    A point scores the share of positive training rows in the leaf it reaches, in
    the tree of a fold that never saw it.  The chosen cutoff has the highest F1;
    on a tie, the highest cutoff wins.  A dataset has no more scores than its
    fold trees have leaves, so the running counts stay small.
    """
    out = out or run_folder(spark, "choose_alert_cutoff")
    clean, _ = store_checked_points(read_table(spark, folder, "points"), out)
    held_out, nodes = fold_trees(clean, out, DEFAULT_MAX_DEPTH, rows_per_bucket)
    routed = routing.route(held_out.select("dataset", "target", "tree", "features"), nodes, ["tree"], DEFAULT_MAX_DEPTH + 1)
    shares = bounded_broadcast(nodes.where("feature_index is null").select(
        "tree", F.col("node_id").alias("leaf_id"), (F.col("n_positive") / F.col("n_rows")).alias("cutoff")))
    scores = routed.join(shares, ["tree", "leaf_id"]).groupBy("dataset", "cutoff").agg(
        F.count_if(F.col("target") == 1).alias("ones"), F.count_if(F.col("target") == 0).alias("zeros"))
    whole = Window.partitionBy("dataset")
    above = whole.orderBy(F.col("cutoff").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = scores.select("dataset", "cutoff", F.sum("ones").over(above).alias("tp"), F.sum("zeros").over(above).alias("fp"),
                           F.sum("ones").over(whole).alias("all_ones"), F.sum("zeros").over(whole).alias("all_zeros"))
    counts = counts.withColumns({"tn": F.col("all_zeros") - F.col("fp"), "fn": F.col("all_ones") - F.col("tp")})
    f1 = 2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + F.col("fn"))
    best = F.row_number().over(whole.orderBy(F.col("f1").desc(), F.col("cutoff").desc())) == 1
    judged = counts.withColumn("f1", f1).withColumn("chosen", best)
    return metrics.precision_recall(judged, ["dataset", "cutoff", "chosen"]).select(
        "dataset", "cutoff", "tp", "fp", "tn", "fn", "precision", "recall", "chosen")


def branches_worth_keeping(nodes: DataFrame) -> DataFrame:
    """The nodes left after cutting each split that is no better than a leaf in its place.

    ``nodes`` has, beside each node's training rows, ``zeros`` and ``ones``: the
    held-out points that reach it, by label.  Splits are judged from the deepest
    level up.  Gives dataset, node_id, ``is_leaf`` and ``n_correct``, the held-out
    points that the remaining tree predicts rightly.  One tree is one small group.
    """
    def prune(tree: pd.DataFrame) -> pd.DataFrame:
        rows = {r.node_id: r for r in tree.itertuples()}
        right, leaves = {}, set()
        for at in sorted(rows, reverse=True):
            node = rows[at]
            right[at] = node.ones if 2 * node.n_positive > node.n_rows else node.zeros
            below = -1 if node.is_leaf else right[2 * at] + right[2 * at + 1]
            if right[at] >= below:
                leaves.add(at)
            right[at] = max(right[at], below)
        # A dict keeps the order of its keys: parents come before their children.
        kept = {1: right[1]}
        for at in sorted(rows):
            if at // 2 in kept and at // 2 not in leaves:
                kept[at] = right[at]
        return pd.DataFrame({"dataset": tree["dataset"].iloc[0], "node_id": list(kept),
                             "is_leaf": [at in leaves for at in kept], "n_correct": list(kept.values())})

    return nodes.select("dataset", "node_id", F.col("feature_index").isNull().alias("is_leaf"), "n_rows", "n_positive",
                        "zeros", "ones").groupBy("dataset").applyInPandas(
        prune, "dataset string, node_id bigint, is_leaf boolean, n_correct bigint")


def prune_trees(spark: SparkSession, folder: str, out: str | None = None, rows_per_bucket: int = BUCKET) -> DataFrame:
    """Trees of depth 10 without the branches that do not pay on held-out points (every fifth point_id).

    The pruned trees are written as one node table to ``<out>/trees``, with the
    held-out points that reach each node and those predicted rightly.
    """
    out = out or run_folder(spark, "prune_trees")
    clean, _ = store_checked_points(read_table(spark, folder, "points"), out)
    held_out = F.col("point_id") % 5 == 0
    training = clean.where(~held_out)
    nodes = _write_and_read(fit_trees(training.select("dataset", "features", "target", "weight"), dataset_specs(training, PRUNED_DEPTH),
                                      "dataset", f"{out}/fit", rows_per_bucket, rows_are_stored=True), f"{out}/grown")
    routed = routing.route(clean.where(held_out).select("dataset", "target", "features"), nodes, ["dataset"],
                           routing.tree_depth(nodes) + 1)
    ends = routed.where("leaf_id is not null").groupBy("dataset", "leaf_id").agg(
        F.count_if(F.col("target") == 0).alias("zeros"), F.count_if(F.col("target") == 1).alias("ones"))
    # A point that ends in a leaf also reached every node above it.
    above = F.sequence(F.lit(0), routing.node_depth(F.col("leaf_id")))
    reached = ends.select("*", F.explode(above).alias("up")).groupBy("dataset", F.expr("shiftright(leaf_id, up)").alias("node_id")).agg(
        F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"))
    counted = _write_and_read(nodes.join(reached, ["dataset", "node_id"], "left").fillna(0, ["zeros", "ones"]), f"{out}/counted")
    leaf, majority = F.col("is_leaf"), pts.majority_label(F.col("n_positive"), F.col("n_rows"))
    return _write_and_read(counted.join(branches_worth_keeping(counted), ["dataset", "node_id"]).select(
        "dataset", "node_id", "depth", F.when(~leaf, F.col("feature_index")).alias("feature_index"),
        F.when(~leaf, F.col("threshold")).alias("threshold"), F.when(leaf, majority).alias("value"), "n_rows", "n_positive",
        (F.col("zeros") + F.col("ones")).alias("n_heldout"), "n_correct"), f"{out}/trees")


def promote_trees(spark: SparkSession, folder: str, out: str | None = None,
                  rows_per_bucket: int = BUCKET) -> DataFrame:
    """For each dataset the stored or freshly fitted tree that is right about most recent points.

    Defective stored trees do not compete.  On a tie a stored tree beats the fresh
    one, then the lowest tree_id wins.  The winners are written as one node table
    to ``<out>/winners``.
    """
    out = out or run_folder(spark, "promote_trees")
    clean, _ = store_checked_points(read_table(spark, folder, "points"), out)
    training, tested = _before_and_after(clean)
    fresh = fit_trees(training, dataset_specs(training), "dataset", f"{out}/fit", rows_per_bucket, rows_are_stored=True)
    trees = treecheck.distinct_nodes(read_table(spark, folder, "trees"))
    widths = bounded_broadcast(clean.groupBy("dataset").agg(F.max(F.size("features")).alias("width")))
    defects = treecheck.tree_defects(read_table(spark, folder, "trees"), widths).select("tree_id").distinct()
    homes = trees.where("node_id = 1").select("tree_id", "dataset")
    columns = ["dataset", "tree_id", "node_id", "feature_index", "threshold", "value"]
    sound = trees.drop("dataset").join(homes, "tree_id").join(defects, "tree_id", "left_anti").select(columns)
    nodes = sound.union(fresh.withColumn("tree_id", F.lit(None).cast("bigint")).select(columns))
    nodes = _write_and_read(nodes.withColumn("tree", _tree(F.coalesce(F.col("tree_id").cast("string"), F.lit("fresh")))), f"{out}/candidates")
    scored = routing.predict_with_trees(tested.select("dataset", "features", "target"), nodes, tree_key="tree")
    scores = scored.groupBy("dataset", "tree").agg(
        F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("prediction") == F.col("target")).alias("n_correct"))
    named = scores.join(nodes.select("tree", "tree_id").distinct(), "tree")
    order = F.struct((-F.col("n_correct")).alias("score"), F.col("tree_id").isNull().alias("fresh"), "tree_id")
    result = _write_and_read(named.groupBy("dataset").agg(
        F.min_by(F.struct("tree", "tree_id", "n_correct"), order).alias("best"), F.count(F.lit(1)).alias("n_candidates"),
        F.max("n_test").alias("n_test"), F.max(F.when(F.col("tree_id").isNull(), F.col("n_correct"))).alias("fresh_correct")),
        f"{out}/contest")
    winners = nodes.join(bounded_broadcast(result.select("best.tree")), "tree")
    winners.select(*columns[:3], routing.node_depth(F.col("node_id")).alias("depth"), *columns[3:]) \
        .write.mode("overwrite").parquet(f"{out}/winners")
    return result.select("dataset", "best.tree_id", "n_candidates", "n_test", "best.n_correct", "fresh_correct")
