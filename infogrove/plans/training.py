"""Training jobs: trees per dataset, trees per training request, and their use.

Every job validates the points first and trains on the clean points only.
Outputs are written below the run folder (shared storage named by
``spark.checkpoint.dir``) and returned as read-back DataFrames, so a rerun
after a stop rebuilds exactly the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from infogrove.operators import metrics, points as pts, routing, splits
from infogrove.plans.trainer import DEFAULT_MAX_DEPTH, TreeSpec, fit_trees
from infogrove.session import run_folder
from infogrove.sources.broadcast import bounded_broadcast, local_table
from infogrove.sources.tables import datasets_of, read_points_of, read_table

NODE_COLUMNS = ["node_id", "depth", "feature_index", "threshold", "value", "n_rows",
                "n_positive", "gain"]


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clean_with_widths(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean points, per-dataset widths) with the widths computed once."""
    widths = bounded_broadcast(pts.dataset_widths(points))
    return pts.validate_points(points, widths), widths


def single_by_dataset(points: DataFrame) -> DataFrame:
    """One row per point, the points of a dataset in few partitions, by a single shuffle.

    Copies are sought by ``point_id`` first: a sort compares numbers much faster
    than names that many points share.
    """
    return points.repartitionByRange("dataset", "point_id").dropDuplicates(["point_id", "dataset"])


def store_checked_points(points: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """De-duplicate and check the points once, writing them to ``<out>/checked_points``.

    Returns (clean points, all distinct points with their ``reason``), both
    scans of that one table, and writes the unusable points with their first
    failed rule to ``<out>/quarantine``.  Later passes read the table instead
    of shuffling the raw points again.  The points of a dataset lie together, so
    that a task sums the values of few datasets.  The one shuffle that puts them
    there also brings the copies of a point together, as these share its dataset.
    """
    widths = bounded_broadcast(pts.dataset_widths(points))
    checked = _write_and_read(pts.with_reason(single_by_dataset(points), widths), f"{out}/checked_points")
    reason = F.col("reason")
    (checked.where(reason.isNotNull()).select("point_id", "dataset", "reason")
     .write.mode("overwrite").parquet(f"{out}/quarantine"))
    return checked.where(reason.isNull()).select(*pts.CLEAN_COLUMNS), checked


def dataset_specs(clean: DataFrame, max_depth: int = DEFAULT_MAX_DEPTH) -> dict:
    """One ``TreeSpec`` per dataset with clean points (width from its rows)."""
    rows = clean.groupBy("dataset").agg(F.max(F.size("features")).alias("width")).collect()
    return {r["dataset"]: TreeSpec(max_depth=max_depth, width=int(r["width"])) for r in rows}


def fit_dataset_trees(spark: SparkSession, clean: DataFrame, work: str,
                      max_depth: int = DEFAULT_MAX_DEPTH,
                      rows_per_bucket: int = splits.DEFAULT_ROWS_PER_BUCKET,
                      clean_is_stored: bool = False) -> DataFrame:
    """One tree per dataset of ``clean``: the node table keyed by ``dataset``.

    ``clean_is_stored`` says that ``clean`` was read back from a written table.
    """
    specs = dataset_specs(clean, max_depth)
    return fit_trees(clean.select("dataset", "features", "target", "weight"), specs, "dataset",
                     f"{work}/fit", rows_per_bucket, rows_are_stored=clean_is_stored)


def fit_tree(spark: SparkSession, folder: str, out: str | None = None,
             rows_per_bucket: int = splits.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Grow one depth-4 tree per dataset on its clean points and write the node table.

    Writes ``<out>/checked_points`` (distinct points with their failed rule,
    null for clean ones), ``<out>/quarantine`` and ``<out>/trees``.
    """
    out = out or run_folder(spark, "fit_tree")
    clean, _ = store_checked_points(read_table(spark, folder, "points"), out)
    nodes = fit_dataset_trees(spark, clean, out, rows_per_bucket=rows_per_bucket,
                              clean_is_stored=True)
    return _write_and_read(nodes.select("dataset", *NODE_COLUMNS), f"{out}/trees")


# Reasons a training request is turned down.
REQUEST_REJECTIONS = ("no_clean_points", "excluded_out_of_range")


def checked_requests(requests: DataFrame, widths: DataFrame) -> DataFrame:
    """Distinct requests with their depth limit, exclusion set, width and rejection reason."""
    excluded = F.array_distinct(F.coalesce(F.col("excluded_features"),
                                           F.array().cast("array<int>")))
    width = F.col("width")
    bad_index = F.exists(excluded, lambda i: i.isNull() | (i < 0) | (i >= width))
    depth = F.coalesce(F.col("max_depth"), F.lit(DEFAULT_MAX_DEPTH))
    return (requests.dropDuplicates(["request_id"])
            .join(widths, "dataset", "left")
            .select("request_id", "dataset", depth.alias("depth_limit"),
                    excluded.alias("excluded"), width,
                    F.when(width.isNull(), F.lit("no_clean_points"))
                    .when(bad_index, F.lit("excluded_out_of_range"))
                    .alias("reason")))


def fit_tree_per_request(spark: SparkSession, folder: str, out: str | None = None,
                         rows_per_bucket: int = splits.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """One tree per distinct accepted training request, with its own depth and exclusions.

    Rejected requests are written to ``<out>/rejected`` with their reason; the
    node tables of accepted ones to ``<out>/trees``.  Requests for one dataset
    share its points and the search of every node they have in common.
    """
    return _fit_requests(spark, folder, out or run_folder(spark, "fit_tree_per_request"), rows_per_bucket, None)


def _fit_requests(spark: SparkSession, folder: str, out: str, rows_per_bucket: int, depth: int | None) -> DataFrame:
    """Fit the accepted requests, down to ``depth`` at most if it is given."""
    requested = datasets_of(read_table(spark, folder, "fit_requests"))
    clean, _ = store_checked_points(read_points_of(spark, folder, requested), out)
    widths = bounded_broadcast(clean.groupBy("dataset").agg(F.max(F.size("features")).alias("width")))
    requests = _write_and_read(checked_requests(read_table(spark, folder, "fit_requests"), widths), f"{out}/requests")
    requests.where(F.col("reason").isNotNull()).select("request_id", "dataset", "reason") \
        .write.mode("overwrite").parquet(f"{out}/rejected")
    specs = {r["request_id"]: TreeSpec(max_depth=r["depth_limit"] if depth is None else min(depth, r["depth_limit"]),
                                       width=r["width"], excluded=frozenset(r["excluded"]), rows=r["dataset"])
             for r in requests.where(F.col("reason").isNull()).collect()}
    nodes = fit_trees(clean, specs, "request_id", f"{out}/fit", rows_per_bucket, rows_are_stored=True, rows_key="dataset")
    return _write_and_read(nodes.select("request_id", *NODE_COLUMNS), f"{out}/trees")


def root_split_per_request(spark: SparkSession, folder: str, out: str | None = None,
                           rows_per_bucket: int = splits.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The root split each accepted request would take, given its excluded features.

    Requests whose root is a leaf (pure, zero weight, depth limit 0 or less, or
    every feature excluded) give no row.  Every feature of a dataset is searched
    once, however many requests name the dataset.
    """
    nodes = _fit_requests(spark, folder, out or run_folder(spark, "root_split_per_request"), rows_per_bucket, 1)
    return nodes.where("node_id = 1 and feature_index is not null").select(
        "request_id", "feature_index", "threshold", "gain")


def fit_and_score(spark: SparkSession, folder: str, out: str | None = None,
                  rows_per_bucket: int = splits.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Fit a tree per dataset, score every distinct point of it and write the predictions.

    Points that failed validation are scored too: missing, null or NaN
    features go left.  Datasets without a clean point get no tree and no rows.
    """
    out = out or run_folder(spark, "fit_and_score")
    clean, checked = store_checked_points(read_table(spark, folder, "points"), out)
    nodes = _write_and_read(fit_dataset_trees(spark, clean, out, rows_per_bucket=rows_per_bucket,
                                              clean_is_stored=True), f"{out}/trees")
    steps = routing.tree_depth(nodes) + 1
    fitted = bounded_broadcast(nodes.where("node_id = 1").select("dataset"))
    scored = routing.route(checked.select("point_id", "dataset", "features").join(fitted, "dataset", "left_semi"),
                           nodes, ["dataset"], steps)
    preds = scored.select("point_id", "dataset", "prediction")
    return _write_and_read(preds, f"{out}/predictions")


def fit_and_evaluate_points(spark: SparkSession, folder: str, out: str | None = None,
                            rows_per_bucket: int = splits.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Training-set metrics of each dataset's depth-4 tree on its clean points."""
    out = out or run_folder(spark, "fit_and_evaluate_points")
    clean, _ = store_checked_points(read_table(spark, folder, "points"), out)
    nodes = fit_dataset_trees(spark, clean, out, rows_per_bucket=rows_per_bucket,
                              clean_is_stored=True)
    return evaluate_fitted(clean, nodes, "dataset")


def evaluate_fitted(rows: DataFrame, nodes: DataFrame, key: str) -> DataFrame:
    """Score ``rows`` with their key's tree and report counts, metrics and tree sizes."""
    steps = routing.tree_depth(nodes) + 1
    scored = routing.route(rows.select(key, "features", "target"), nodes, [key], steps)
    counts = metrics.confusion_counts(scored, [key], with_rows=True)
    sizes = bounded_broadcast(nodes.groupBy(key).agg(F.count("*").alias("n_nodes")))
    return (metrics.precision_recall(counts, [key]).join(sizes, key)
            .select(key, "n_rows", "n_nodes", "tp", "fp", "tn", "fn", "precision", "recall"))


def feature_gain_profile(spark: SparkSession, folder: str, out: str | None = None,
                         rows_per_bucket: int = splits.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """How each dataset's fitted depth-4 tree uses its features.

    Per (dataset, feature_index) used by at least one split: ``n_splits``,
    ``total_gain`` (sum of the split gains), ``first_depth`` (the shallowest
    split on it) and ``n_rows_split`` (rows reaching those splits).
    """
    nodes = fit_tree(spark, folder, out, rows_per_bucket)
    return (nodes.where(F.col("feature_index").isNotNull())
            .groupBy("dataset", "feature_index")
            .agg(F.count("*").alias("n_splits"), F.sum("gain").alias("total_gain"),
                 F.min("depth").alias("first_depth"), F.sum("n_rows").alias("n_rows_split")))


def tree_depth_profile(spark: SparkSession, folder: str, out: str | None = None,
                       rows_per_bucket: int = splits.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Nodes, leaves and rows per depth of each dataset's fitted depth-4 tree."""
    nodes = fit_tree(spark, folder, out, rows_per_bucket)
    is_leaf = F.col("feature_index").isNull()
    return (nodes.groupBy("dataset", "depth")
            .agg(F.count("*").alias("n_nodes"), F.count_if(is_leaf).alias("n_leaves"),
                 F.sum("n_rows").alias("n_rows"),
                 F.sum(F.when(is_leaf, F.col("n_rows")).otherwise(F.lit(0))).alias("n_rows_leaf")))


def leaf_purity_report(spark: SparkSession, folder: str, out: str | None = None,
                       rows_per_bucket: int = splits.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each leaf of each dataset's fitted depth-4 tree with its vote margin and purity.

    ``margin`` is ``|2*n_positive - n_rows|``: how many rows would have to
    change for the vote to flip (0 is a tie, decided as 0).  ``purity`` is the
    share of rows in the majority class.
    """
    nodes = fit_tree(spark, folder, out, rows_per_bucket)
    n, pos = F.col("n_rows"), F.col("n_positive")
    return (nodes.where(F.col("feature_index").isNull())
            .select("dataset", F.col("node_id").alias("leaf_id"), "depth", "value", "n_rows",
                    "n_positive", F.abs(2 * pos - n).alias("margin"),
                    F.try_divide(F.greatest(pos, n - pos).cast("double"), n.cast("double"))
                    .alias("purity")))


def stored_vs_fitted_agreement(spark: SparkSession, folder: str, out: str | None = None,
                               rows_per_bucket: int = splits.DEFAULT_ROWS_PER_BUCKET
                               ) -> DataFrame:
    """How often each stored tree agrees with a tree fitted now on its dataset's clean points.

    Per stored tree: ``n_rows`` clean points scored, ``n_compared`` of them on
    which the stored tree answers 0 or 1, ``n_agree`` where that answer equals
    the fitted tree's, and ``agreement = n_agree / n_compared``.  A low value
    flags a stored model that no longer matches its data.
    """
    out = out or run_folder(spark, "stored_vs_fitted_agreement")
    clean, _ = store_checked_points(read_table(spark, folder, "points"), out)
    fitted = _write_and_read(fit_dataset_trees(spark, clean, out, rows_per_bucket=rows_per_bucket,
                                               clean_is_stored=True), f"{out}/trees")
    by_fitted = (routing.route(clean.select("dataset", "features"), fitted, ["dataset"],
                               routing.tree_depth(fitted) + 1)
                 .select("dataset", "features", F.col("prediction").alias("fitted")))
    both = routing.predict_with_trees(by_fitted, read_table(spark, folder, "trees"))
    compared = F.col("prediction").isin(0, 1)
    counts = both.groupBy("tree_id").agg(
        F.count("*").alias("n_rows"), F.count_if(compared).alias("n_compared"),
        F.count_if(compared & (F.col("prediction") == F.col("fitted"))).alias("n_agree"))
    return counts.withColumn("agreement", F.try_divide(F.col("n_agree").cast("double"),
                                                       F.col("n_compared").cast("double")))
