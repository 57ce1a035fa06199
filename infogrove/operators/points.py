"""Point shaping and validation.

A *point* is one labeled observation: ``features array<double>``, an integer
``target`` and a case ``weight``.  Raw feeds deliver replayed copies and broken
rows; the functions here keep one row per ``point_id`` and sort the rows a tree
learner can use (the *clean points*) from the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from infogrove.sources.broadcast import bounded_broadcast

# First failed rule of an unusable point, in the order the rules are checked.
POINT_RULES = ("features_missing", "wrong_width", "bad_element", "bad_target", "bad_weight")

CLEAN_COLUMNS = ("point_id", "dataset", "segment", "features", "target", "weight",
                 "observed_at", "loaded_at")


def distinct_points(points: DataFrame) -> DataFrame:
    """One row per ``point_id``.  Copies of a point are identical, so any row serves."""
    return points.dropDuplicates(["point_id"])


def labeled_points(points: DataFrame) -> DataFrame:
    """The learner's point form, one row per point, nothing repaired or filtered."""
    return distinct_points(points).select("point_id", "features", "target", "weight")


def feature_length(features: Column) -> Column:
    """Length of a features array, null for a null array."""
    return F.when(features.isNotNull(), F.size(features))


def width_counts(points: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Number of distinct points per (``keys``, features length), null arrays included."""
    keys = keys or ["dataset"]
    return (points.groupBy(*keys, feature_length(F.col("features")).alias("n_features"))
            .agg(F.count_distinct("point_id").alias("n_points")))


def usual_width(counts: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    """The most common non-null length per key (the smaller one on a tie)."""
    return (counts.where(F.col("n_features").isNotNull())
            .groupBy(*keys)
            .agg(F.min_by("n_features", F.struct((-F.col(count_col)).alias("c"),
                                                 F.col("n_features").alias("n"))).alias("width")))


def dataset_widths(points: DataFrame) -> DataFrame:
    """``dataset, width``: the usual features length of each dataset's distinct points."""
    return usual_width(width_counts(points), ["dataset"], "n_points")


def feature_width_profile(points: DataFrame) -> DataFrame:
    """Distinct points per (dataset, features length), flagging the dataset's width."""
    counts = width_counts(points)
    widths = usual_width(counts, ["dataset"], "n_points")
    return (counts.join(widths, "dataset", "left")
            .select("dataset", "n_features", "n_points",
                    F.coalesce(F.col("n_features") == F.col("width"), F.lit(False))
                    .alias("is_width")))


def failed_rule(width: Column) -> Column:
    """The first rule a point breaks, or null for a clean point."""
    features, target, weight = F.col("features"), F.col("target"), F.col("weight")
    n = F.size(features)
    return (F.when(features.isNull(), F.lit("features_missing"))
            .when(width.isNull() | (n != width) | (n < 1), F.lit("wrong_width"))
            .when(F.exists(features, lambda x: x.isNull() | F.isnan(x)), F.lit("bad_element"))
            .when(~F.coalesce(target.isin(0, 1), F.lit(False)), F.lit("bad_target"))
            .when(weight.isNull() | F.isnan(weight) | (weight < 0)
                  | (weight == F.lit(float("inf"))), F.lit("bad_weight")))


def with_reason(points: DataFrame, widths: DataFrame) -> DataFrame:
    """Adds each point's dataset ``width`` and the first rule it fails, ``reason``."""
    return points.join(widths, "dataset", "left").withColumn("reason", failed_rule(F.col("width")))


def checked_points(points: DataFrame, widths: DataFrame | None = None) -> DataFrame:
    """Distinct points with their dataset ``width`` and first failed ``reason``.

    The rules are checked where the points are read, so a report that needs no
    ``features`` afterwards removes the copies without shuffling them.
    """
    if widths is None:
        widths = bounded_broadcast(dataset_widths(points))
    return distinct_points(with_reason(points, widths))


def validate_points(points: DataFrame, widths: DataFrame | None = None) -> DataFrame:
    """The clean points: one usable training row per point, all columns unchanged."""
    return (checked_points(points, widths).where(F.col("reason").isNull())
            .select(*CLEAN_COLUMNS))


def quarantined_points(points: DataFrame, widths: DataFrame | None = None) -> DataFrame:
    """Unusable points with the first rule they break."""
    return (checked_points(points, widths).where(F.col("reason").isNotNull())
            .select("point_id", "dataset", "reason"))


def clean_widths(points: DataFrame, widths: DataFrame | None = None) -> DataFrame:
    """``dataset, width`` for the datasets that have at least one clean point.

    Copies of a point are identical, so any copy passing the rules shows a
    clean point: this needs no de-duplication shuffle, only a partial
    aggregate.
    """
    if widths is None:
        widths = bounded_broadcast(dataset_widths(points))
    return (points.join(widths, "dataset")
            .where(failed_rule(F.col("width")).isNull())
            .groupBy("dataset").agg(F.first("width").alias("width")))


def point_error_summary(points: DataFrame) -> DataFrame:
    """Unusable points per dataset and first failed rule."""
    return (quarantined_points(points).groupBy("dataset", "reason")
            .agg(F.count("*").alias("n_points")))


def node_stats(points: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows, positive rows (target 1) and the largest features length per group.

    Weights are ignored; every distinct point counts once.
    """
    keys = keys or ["dataset"]
    return (distinct_points(points).groupBy(*keys)
            .agg(F.count("*").alias("n_rows"),
                 F.count_if(F.coalesce(F.col("target") == 1, F.lit(False))).alias("n_positive"),
                 F.max(feature_length(F.col("features"))).cast("int").alias("n_features")))


def majority_label(n_positive: Column, n_rows: Column) -> Column:
    """1 on a strict majority of positive rows, else 0 (a tie gives 0)."""
    return F.when(2 * n_positive > n_rows, F.lit(1)).otherwise(F.lit(0))


def leaf_decision(clean: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Whether each group's root node stops as a leaf, and its majority label.

    A root (depth 0, no feature used) is a leaf when it is pure or its total
    weight is 0.  The vote counts rows, never weights.
    """
    keys = keys or ["dataset"]
    stats = clean.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("target") == 1).alias("n_positive"),
        F.sum("weight").alias("total_weight"))
    n_rows, n_pos = F.col("n_rows"), F.col("n_positive")
    return stats.select(
        *keys, "n_rows", "n_positive",
        ((n_pos == 0) | (n_pos == n_rows) | (F.col("total_weight") == 0)).alias("is_leaf"),
        majority_label(n_pos, n_rows).alias("leaf_value"))


# DuckDB SQL that states the clean points over a ``points`` view; other
# statements build on it as a common table expression.
CLEAN_POINTS_CTE = """
dp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY loaded_at) AS rn FROM points)
  WHERE rn = 1),
lens AS (
  SELECT dataset, len(features) AS n, count(*) AS c FROM dp
  WHERE features IS NOT NULL GROUP BY 1, 2),
widths AS (
  SELECT dataset, n AS width FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY c DESC, n) AS r FROM lens)
  WHERE r = 1),
checked AS (
  SELECT dp.*, w.width,
    CASE
      WHEN features IS NULL THEN 'features_missing'
      WHEN w.width IS NULL OR len(features) <> w.width OR len(features) < 1 THEN 'wrong_width'
      WHEN len(list_filter(features, lambda x: x IS NULL OR isnan(x))) > 0 THEN 'bad_element'
      WHEN target IS NULL OR target NOT IN (0, 1) THEN 'bad_target'
      WHEN weight IS NULL OR isnan(weight) OR weight < 0 OR isinf(weight) THEN 'bad_weight'
    END AS reason
  FROM dp LEFT JOIN widths w USING (dataset)),
clean AS (
  SELECT point_id, dataset, segment, features, target, weight, observed_at, loaded_at
  FROM checked WHERE reason IS NULL)
"""

VALIDATE_POINTS_SQL = "WITH" + CLEAN_POINTS_CTE + "SELECT * FROM clean"

POINT_ERROR_SUMMARY_SQL = ("WITH" + CLEAN_POINTS_CTE + """
SELECT dataset, reason, count(*) AS n_points FROM checked
WHERE reason IS NOT NULL GROUP BY 1, 2""")

LABELED_POINTS_SQL = ("WITH" + CLEAN_POINTS_CTE
                      + "SELECT point_id, features, target, weight FROM dp")

FEATURE_WIDTH_PROFILE_SQL = ("WITH" + CLEAN_POINTS_CTE + """,
prof AS (SELECT dataset, CAST(len(features) AS INTEGER) AS n_features, count(*) AS n_points
         FROM dp GROUP BY 1, 2)
SELECT p.dataset, p.n_features, p.n_points, coalesce(p.n_features = w.width, false) AS is_width
FROM prof p LEFT JOIN widths w USING (dataset)""")

NODE_STATS_SQL = ("WITH" + CLEAN_POINTS_CTE + """
SELECT dataset, count(*) AS n_rows, count(*) FILTER (WHERE target = 1) AS n_positive,
       CAST(max(len(features)) AS INTEGER) AS n_features
FROM dp GROUP BY 1""")

LEAF_DECISION_SQL = ("WITH" + CLEAN_POINTS_CTE + """
SELECT dataset, count(*) AS n_rows, count(*) FILTER (WHERE target = 1) AS n_positive,
       (count(*) FILTER (WHERE target = 1) = 0 OR count(*) FILTER (WHERE target = 1) = count(*)
        OR sum(weight) = 0) AS is_leaf,
       CASE WHEN 2 * count(*) FILTER (WHERE target = 1) > count(*) THEN 1 ELSE 0 END AS leaf_value
FROM clean GROUP BY 1""")
