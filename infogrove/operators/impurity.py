"""Class weights and weighted Shannon entropy (in bits) per group.

All functions aggregate first and only then combine: class sums are partial
aggregates, so a dataset holding a large share of the rows costs no more than
any other group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from infogrove.functions.columns import binary_entropy, plogp
from infogrove.operators.points import CLEAN_POINTS_CTE, distinct_points


def class_weights(clean: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Summed weight and row count per (``keys``, target)."""
    keys = keys or ["dataset"]
    return (clean.groupBy(*keys, "target")
            .agg(F.sum("weight").alias("class_weight"), F.count("*").alias("n_rows")))


def utc_month(ts) -> Column:
    """``yyyy-MM`` of a timestamp in UTC, whatever the session time zone."""
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), ts), "yyyy-MM")


def class_weights_by_month(clean: DataFrame, time_col: str = "observed_at",
                           keys: list[str] | None = None) -> DataFrame:
    """Class weights and rows per (``keys``, UTC month of ``time_col``, target)."""
    keys = keys or ["dataset"]
    return (clean.withColumn("month", utc_month(F.col(time_col)))
            .groupBy(*keys, "month", "target")
            .agg(F.sum("weight").alias("class_weight"), F.count("*").alias("n_rows")))


def class_sums(clean: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: weight of target 0 (``zeros``), of target 1 (``ones``), and row counts."""
    target, weight = F.col("target"), F.col("weight")
    return clean.groupBy(*keys).agg(
        F.sum(F.when(target == 0, weight).otherwise(F.lit(0.0))).alias("zeros"),
        F.sum(F.when(target == 1, weight).otherwise(F.lit(0.0))).alias("ones"),
        F.count("*").alias("n_rows"),
        F.count_if(target == 1).alias("n_positive"))


def entropy(clean: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Weighted binary entropy of the target per group; null when the weight sums to 0."""
    keys = keys or ["dataset"]
    sums = class_sums(clean, keys)
    total = F.col("zeros") + F.col("ones")
    return sums.select(*keys, F.when(total > 0, binary_entropy(F.col("zeros"), F.col("ones")))
                       .alias("entropy"))


def multiclass_entropy(weights: DataFrame, keys: list[str]) -> DataFrame:
    """Entropy over any number of classes from (``keys``, target, class_weight) rows.

    The input is already aggregated, so the window over a group sees one row
    per class.
    """
    group_weight = F.sum("class_weight").over(Window.partitionBy(*keys))
    share = F.try_divide(F.col("class_weight"), group_weight)
    return (weights.withColumn("p", share)
            .groupBy(*keys)
            .agg(F.count("*").cast("int").alias("n_classes"),
                 (-F.sum(plogp(F.col("p"))) + F.lit(0.0)).alias("entropy")))


def entropy_all_classes(points: DataFrame) -> DataFrame:
    """Entropy over every observed target code (not only 0 and 1) per dataset.

    Uses one row per point with a non-null target and a finite, positive weight;
    features are not looked at.
    """
    weight = F.col("weight")
    kept = distinct_points(points).where(
        F.col("target").isNotNull() & weight.isNotNull() & ~F.isnan(weight)
        & (weight > 0) & (weight < F.lit(float("inf"))))
    return multiclass_entropy(class_weights(kept), ["dataset"])


def branch_entropy(clean: DataFrame, branch: str = "segment",
                   keys: list[str] | None = None) -> DataFrame:
    """Each branch's term ``H(branch) * W(branch) / W(group)`` of the conditional entropy.

    Branch values count exactly as stored; null is a branch of its own.
    """
    keys = keys or ["dataset"]
    sums = class_sums(clean, [*keys, branch])
    w_branch = F.col("zeros") + F.col("ones")
    w_group = F.sum(w_branch).over(Window.partitionBy(*keys))
    h = F.when(w_branch > 0, binary_entropy(F.col("zeros"), F.col("ones")))
    return sums.select(
        *keys, branch,
        w_branch.alias("branch_weight"),
        h.alias("entropy"),
        F.try_divide(h * w_branch, w_group).alias("term"))


def conditional_entropy(branches: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Sum of branch terms per group; any null term makes the sum null."""
    keys = keys or ["dataset"]
    return branches.groupBy(*keys).agg(
        F.when(F.count_if(F.col("term").isNull()) == 0, F.sum("term"))
        .alias("conditional_entropy"),
        F.count("*").alias("n_branches"))


def information_gain(clean: DataFrame, branch: str = "segment",
                     keys: list[str] | None = None) -> DataFrame:
    """Entropy, conditional entropy given ``branch``, and their difference per group."""
    keys = keys or ["dataset"]
    cond = conditional_entropy(branch_entropy(clean, branch, keys), keys)
    return (entropy(clean, keys).join(cond, keys)
            .select(*keys, "entropy", "conditional_entropy",
                    (F.col("entropy") - F.col("conditional_entropy")).alias("gain")))


CLASS_WEIGHTS_SQL = ("WITH" + CLEAN_POINTS_CTE + """
SELECT dataset, target, sum(weight) AS class_weight, count(*) AS n_rows
FROM clean GROUP BY 1, 2""")

CLASS_WEIGHTS_BY_SEGMENT_SQL = ("WITH" + CLEAN_POINTS_CTE + """
SELECT dataset, segment, target, sum(weight) AS class_weight, count(*) AS n_rows
FROM clean GROUP BY 1, 2, 3""")

# Binary entropy of class weights z and o, with 0 for an empty side.
_H = """(-(CASE WHEN {z} > 0 THEN ({z}/({z}+{o})) * log2({z}/({z}+{o})) ELSE 0 END
         + CASE WHEN {o} > 0 THEN ({o}/({z}+{o})) * log2({o}/({z}+{o})) ELSE 0 END) + 0.0)"""

ENTROPY_SQL = ("WITH" + CLEAN_POINTS_CTE + """,
s AS (SELECT dataset, sum(CASE WHEN target = 0 THEN weight ELSE 0 END) AS z,
             sum(CASE WHEN target = 1 THEN weight ELSE 0 END) AS o FROM clean GROUP BY 1)
SELECT dataset, CASE WHEN z + o > 0 THEN """ + _H.format(z="z", o="o") + """ END AS entropy
FROM s""")

ENTROPY_ALL_CLASSES_SQL = ("WITH" + CLEAN_POINTS_CTE + """,
k AS (SELECT dataset, target, sum(weight) AS w FROM dp
      WHERE target IS NOT NULL AND weight IS NOT NULL AND isfinite(weight) AND weight > 0
      GROUP BY 1, 2),
p AS (SELECT dataset, w / sum(w) OVER (PARTITION BY dataset) AS p FROM k)
SELECT dataset, CAST(count(*) AS INTEGER) AS n_classes,
       -sum(CASE WHEN p > 0 THEN p * log2(p) ELSE 0 END) + 0.0 AS entropy
FROM p GROUP BY 1""")

BRANCH_ENTROPY_SQL = ("WITH" + CLEAN_POINTS_CTE + """,
s AS (SELECT dataset, segment, sum(CASE WHEN target = 0 THEN weight ELSE 0 END) AS z,
             sum(CASE WHEN target = 1 THEN weight ELSE 0 END) AS o FROM clean GROUP BY 1, 2),
h AS (SELECT dataset, segment, z + o AS branch_weight,
             CASE WHEN z + o > 0 THEN """ + _H.format(z="z", o="o") + """ END AS entropy,
             sum(z + o) OVER (PARTITION BY dataset) AS dw FROM s)
SELECT dataset, segment, branch_weight, entropy,
       CASE WHEN dw <> 0 THEN entropy * branch_weight / dw END AS term FROM h""")

CONDITIONAL_ENTROPY_BY_SEGMENT_SQL = ("WITH b AS (" + BRANCH_ENTROPY_SQL + """)
SELECT dataset, CASE WHEN count(*) FILTER (WHERE term IS NULL) = 0 THEN sum(term) END
       AS conditional_entropy, count(*) AS n_branches FROM b GROUP BY 1""")

INFORMATION_GAIN_BY_SEGMENT_SQL = ("WITH e AS (" + ENTROPY_SQL + "), c AS ("
                                   + CONDITIONAL_ENTROPY_BY_SEGMENT_SQL + """)
SELECT dataset, e.entropy, c.conditional_entropy, e.entropy - c.conditional_entropy AS gain
FROM e JOIN c USING (dataset)""")

CLASS_WEIGHTS_BY_MONTH_SQL = ("WITH" + CLEAN_POINTS_CTE + """
SELECT dataset, strftime(timezone('UTC', observed_at), '%Y-%m') AS month, target,
       sum(weight) AS class_weight, count(*) AS n_rows
FROM clean GROUP BY 1, 2, 3""")
