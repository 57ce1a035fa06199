"""Point-table reports: validation, class weights, entropies and the split search.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame.  Reports over the *clean points* validate first (one row per
point, usable rows only), so every figure is over distinct, usable points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infogrove.operators import impurity, points as pts, splits
from infogrove.session import run_folder
from infogrove.sources.broadcast import bounded_broadcast
from infogrove.sources.tables import read_table


def clean_points(spark: SparkSession, folder: str) -> DataFrame:
    """The clean points of the ``points`` table."""
    return pts.validate_points(read_table(spark, folder, "points"))


def search_size(rows: DataFrame, keys: list[str]) -> int:
    """Rows of the largest group: an upper bound on the distinct values one search faces.

    Counting the raw rows (copies and unusable rows included) is a cheap
    partial aggregate and never re-runs validation.
    """
    top = rows.groupBy(*keys).count().agg(F.max("count")).first()[0]
    return int(top or 0)


def _search_args(spark: SparkSession, folder: str, rows_per_bucket: int) -> dict:
    largest = search_size(read_table(spark, folder, "points"), ["dataset"])
    return {"rows_per_bucket": splits.bucket_target(largest, rows_per_bucket)}


def labeled_points(spark: SparkSession, folder: str) -> DataFrame:
    """One row per point in the learner's form (id, features, target, weight), nothing repaired."""
    return pts.labeled_points(read_table(spark, folder, "points"))


def validate_points(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the clean points to ``<out>/clean_points`` and the unusable ones, each with its
    first failed rule, to ``<out>/quarantine``; return the clean points read back.

    The points are de-duplicated and checked once, into ``<out>/checked_points``;
    both outputs are filters of that table."""
    out = out or run_folder(spark, "validate_points")
    points = read_table(spark, folder, "points")
    widths = bounded_broadcast(pts.dataset_widths(points))
    checked_path = f"{out}/checked_points"
    pts.checked_points(points, widths).write.mode("overwrite").parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    reason = F.col("reason")
    (checked.where(reason.isNotNull()).select("point_id", "dataset", "reason")
     .write.mode("overwrite").parquet(f"{out}/quarantine"))
    clean = checked.where(reason.isNull()).select(*pts.CLEAN_COLUMNS)
    clean.write.mode("overwrite").parquet(f"{out}/clean_points")
    return spark.read.schema(clean.schema).parquet(f"{out}/clean_points")


def point_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable points per dataset and first failed rule."""
    return pts.point_error_summary(read_table(spark, folder, "points"))


def feature_width_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct points per dataset and features length, flagging the usual width."""
    return pts.feature_width_profile(read_table(spark, folder, "points"))


def node_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, positive rows and the largest features length per dataset (weights ignored)."""
    return pts.node_stats(read_table(spark, folder, "points"))


def leaf_decision(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each dataset's root would stop as a leaf, and its majority label."""
    return pts.leaf_decision(clean_points(spark, folder))


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Summed weight and row count per dataset and target over clean points."""
    return impurity.class_weights(clean_points(spark, folder))


def class_weights_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Summed weight and row count per dataset, segment (as stored) and target."""
    return impurity.class_weights(clean_points(spark, folder), ["dataset", "segment"])


def class_weights_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Class weights per dataset, UTC month of observation and target: a feed's label mix over time."""
    return impurity.class_weights_by_month(clean_points(spark, folder))


def entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted binary entropy of the target per dataset, in bits."""
    return impurity.entropy(clean_points(spark, folder))


def entropy_all_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted entropy over every observed target code per dataset."""
    return impurity.entropy_all_classes(read_table(spark, folder, "points"))


def branch_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Each segment's share-weighted term of the conditional entropy per dataset."""
    return impurity.branch_entropy(clean_points(spark, folder), "segment")


def conditional_entropy_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Conditional entropy of the target given the segment per dataset."""
    return impurity.conditional_entropy(impurity.branch_entropy(clean_points(spark, folder)))


def information_gain_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Entropy, conditional entropy given the segment, and their difference."""
    return impurity.information_gain(clean_points(spark, folder), "segment")


def feature_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Class weights and rows per distinct value of every feature per dataset."""
    return splits.feature_distribution(clean_points(spark, folder))


def split_candidates(spark: SparkSession, folder: str,
                     rows_per_bucket: int = splits.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Class weights at or below and above every distinct feature value."""
    clean = clean_points(spark, folder)
    args = _search_args(spark, folder, rows_per_bucket)
    return splits.split_candidates(clean, ["dataset"], **args)


def split_gains(spark: SparkSession, folder: str,
                rows_per_bucket: int = splits.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Entropy after each candidate split and its information gain."""
    clean = clean_points(spark, folder)
    return splits.split_gains(clean, ["dataset"], **_search_args(spark, folder, rows_per_bucket))


def best_threshold(spark: SparkSession, folder: str,
                   rows_per_bucket: int = splits.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Highest-gain threshold of each feature per dataset (the largest value included)."""
    clean = clean_points(spark, folder)
    return splits.best_threshold(clean, ["dataset"], **_search_args(spark, folder, rows_per_bucket))


def best_threshold_fixed_parent(spark: SparkSession, folder: str,
                                rows_per_bucket: int = splits.DEFAULT_ROWS_PER_BUCKET
                                ) -> DataFrame:
    """Best threshold per feature with the parent entropy fixed at 1.0."""
    clean = clean_points(spark, folder)
    return splits.best_threshold(clean, ["dataset"], parent_entropy=1.0,
                                 **_search_args(spark, folder, rows_per_bucket)
                                 ).drop("n_candidates")


def best_split(spark: SparkSession, folder: str,
               rows_per_bucket: int = splits.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The split a tree's root takes: best feature and threshold per dataset."""
    clean = clean_points(spark, folder)
    return splits.best_split(clean, ["dataset"], **_search_args(spark, folder, rows_per_bucket))


def root_children_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, positives, weight and entropy of both children of each root split."""
    clean = clean_points(spark, folder)
    root = splits.best_split(clean, ["dataset"], **_search_args(
        spark, folder, splits.DEFAULT_ROWS_PER_BUCKET))
    return splits.children_stats(clean, root, ["dataset"])


def split_candidate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of threshold candidates of each feature per dataset."""
    return splits.candidate_counts(clean_points(spark, folder))


def approx_candidate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of the threshold candidates of each feature per dataset."""
    return splits.approx_candidate_counts(clean_points(spark, folder))


def approx_best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """A threshold per feature whose gain is within 0.01 of the best, with its exact gain."""
    return splits.approx_best_threshold(validate_points(spark, folder))
