"""Exact threshold search: value distributions, running class weights, gains, argmax.

Every distinct value of a feature is a candidate threshold; rows with a value
``<= threshold`` go left.  The search is a chain of lazy DataFrame steps:

1. ``feature_distribution``: explode the features and aggregate class weights
   per distinct value (a partial aggregate, so duplicates shrink map-side).
2. ``split_candidates``: running sums of those weights in value order.  A plain
   window would put all values of one (group, feature) in one task, so when a
   group is large, the whole distribution is partitioned by ranges of (group,
   feature, value); the sums run within each range, and the totals of the ranges
   before it are added.  Ranges only balance the work -- the sums are exact
   either way.
3. ``split_gains``: entropy after each split and the information gain.
4. ``best_threshold`` / ``best_split``: argmax with the documented tie-breaks,
   computed as ``min_by`` aggregates (partial, shuffle-light).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from infogrove.functions.columns import (
    binary_entropy,
    gain_key,
    go_right,
    feature_at,
    normalized_value,
    split_entropy,
)
from infogrove.operators.impurity import class_sums
from infogrove.operators.points import CLEAN_POINTS_CTE
from infogrove.session import run_folder
from infogrove.sources.broadcast import bounded_broadcast

# Values of one (group, feature) that a single task may sum; larger groups are spread over ranges.
DEFAULT_ROWS_PER_BUCKET = 2_000_000
# Largest share of a feature's weight between two candidates of the approximate search: the entropy
# of (0.0008, 0.9992) is 0.0094 bits.
BIN_SHARE = 0.0008
BIN_PARTS = 256


def exploded_features(rows: DataFrame, keys: list[str], excluded: str | None = None) -> DataFrame:
    """One row per (row, feature): ``keys, feature_index, value, target, weight``.

    ``-0.0`` is folded into ``0.0``.  When ``excluded`` names an ``array<int>``
    column, the features it lists are skipped.
    """
    extra = [excluded] if excluded else []
    out = rows.select(*keys, "target", "weight", *extra,
                      F.posexplode("features").alias("feature_index", "value"))
    if excluded:
        out = out.where(~F.coalesce(F.array_contains(excluded, F.col("feature_index")),
                                    F.lit(False)))
    return out.select(*keys, "feature_index", normalized_value(F.col("value")).alias("value"),
                      "target", "weight")


def feature_distribution(rows: DataFrame, keys: list[str] | None = None,
                         excluded: str | None = None, with_positives: bool = False) -> DataFrame:
    """Class weights and row count per (``keys``, feature_index, distinct value).

    ``with_positives`` adds ``n_positive``, the rows with target 1 at the value.
    """
    return value_sums(exploded_features(rows, keys or ["dataset"], excluded), keys or ["dataset"], with_positives)


def value_sums(exploded: DataFrame, keys: list[str], with_positives: bool = False) -> DataFrame:
    """``feature_distribution`` of rows that hold one feature value each."""
    target, weight = F.col("target"), F.col("weight")
    aggs = [F.sum(F.when(target == 0, weight).otherwise(F.lit(0.0))).alias("zeros_weight"),
            F.sum(F.when(target == 1, weight).otherwise(F.lit(0.0))).alias("ones_weight"),
            F.count("*").alias("n_rows")]
    if with_positives:
        aggs.append(F.count_if(target == 1).alias("n_positive"))
    return exploded.groupBy(*keys, "feature_index", F.col("value").alias("threshold")).agg(*aggs)


def bucket_target(max_group_rows: int, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
                  ) -> int | None:
    """``rows_per_bucket`` when the largest group has to be spread, else None (one window)."""
    return rows_per_bucket if max_group_rows > rows_per_bucket else None


# Additive columns of a value distribution and the names of their sums.
_SUMMED = {"zeros_weight": "zeros", "ones_weight": "ones", "n_rows": "rows", "n_positive": "pos"}


def _summed(df: DataFrame) -> list[tuple[str, str]]:
    return [(c, n) for c, n in _SUMMED.items() if c in df.columns]


def _running(df: DataFrame, part: list[str], order: str) -> DataFrame:
    w = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding,
                                                             Window.currentRow)
    for col, name in _summed(df):
        df = df.withColumn(f"run_{name}", F.sum(col).over(w))
    return df


def in_ranges(dist: DataFrame, order: list[str]) -> DataFrame:
    """``dist`` with ``part``, the number of the range that holds a row when all rows are put in ``order``.

    Ranges are of similar size, whatever the groups' sizes.  They are written
    before they are used, so that every later step sees the same ones.
    """
    path = run_folder(dist.sparkSession, "value_ranges")
    dist.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).write.parquet(path)
    return dist.sparkSession.read.parquet(path)


def running_class_weights(dist: DataFrame, keys: list[str], spread: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Running class weights at or below each value, plus the group totals.

    Returns ``keys, feature_index, threshold`` with ``left_<x>`` and
    ``total_<x>`` for each summed column (``zeros``, ``ones``, ``rows`` and,
    when present, ``pos``).  With ``spread`` no task sums more than one range of
    values; without, one window covers each (group, feature).  ``carry`` names
    further columns to keep.
    """
    grp = [*keys, "feature_index"]
    summed = _summed(dist)
    whole = Window.partitionBy(*grp)
    if not spread:
        ran = _running(dist, grp, "threshold")
        return ran.select(
            *grp, "threshold", *carry,
            *[F.col(f"run_{n}").alias(f"left_{n}") for _, n in summed],
            *[F.sum(c).over(whole).alias(f"total_{n}") for c, n in summed])

    placed = in_ranges(dist, [*grp, "threshold"])
    per_part = placed.groupBy(*grp, "part").agg(*[F.sum(c).alias(f"p_{n}") for c, n in summed])
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        *grp, "part",
        *[F.coalesce(F.sum(f"p_{n}").over(before), F.lit(0)).alias(f"off_{n}") for _, n in summed],
        *[F.sum(f"p_{n}").over(whole).alias(f"total_{n}") for _, n in summed])
    ran = _running(placed, [*grp, "part"], "threshold")
    return (ran.join(offsets, [*grp, "part"])
            .select(*grp, "threshold", *carry,
                    *[(F.col(f"off_{n}") + F.col(f"run_{n}")).alias(f"left_{n}")
                      for _, n in summed],
                    *[f"total_{n}" for _, n in summed]))


def with_right_side(running: DataFrame) -> DataFrame:
    """Add ``right_<x>``: the totals minus the left side (weights clamped at 0)."""
    out = (running
           .withColumn("right_zeros", F.greatest(F.col("total_zeros") - F.col("left_zeros"),
                                                 F.lit(0.0)))
           .withColumn("right_ones", F.greatest(F.col("total_ones") - F.col("left_ones"),
                                                F.lit(0.0)))
           .withColumn("right_rows", F.col("total_rows") - F.col("left_rows")))
    if "left_pos" in running.columns:
        out = out.withColumn("right_pos", F.col("total_pos") - F.col("left_pos"))
    return out


def candidate_table(rows: DataFrame, keys: list[str], excluded: str | None = None,
                    rows_per_bucket: int | None = None,
                    with_positives: bool = False) -> DataFrame:
    """Distribution plus running sums: the full candidate table of a threshold search.

    With ``rows_per_bucket`` (see ``bucket_target``) the running sums are spread
    over ranges of values; None runs one window per (group, feature).
    """
    dist = feature_distribution(rows, keys, excluded, with_positives)
    return with_right_side(running_class_weights(dist, keys, rows_per_bucket is not None))


def split_candidates(rows: DataFrame, keys: list[str] | None = None,
                     rows_per_bucket: int | None = None) -> DataFrame:
    """Class weights at or below (left) and above (right) every distinct value."""
    keys = keys or ["dataset"]
    return candidate_table(rows, keys, None, rows_per_bucket).select(
        *keys, "feature_index", "threshold", "left_zeros", "left_ones",
        "right_zeros", "right_ones")


def scored(cands: DataFrame, parent: Column | None = None) -> DataFrame:
    """Add ``split_entropy`` and ``gain`` to a candidate table.

    ``parent`` is the entropy before the split; by default the true entropy of
    the group, from its class totals (null when the total weight is 0).
    """
    if parent is None:
        total = F.col("total_zeros") + F.col("total_ones")
        parent = F.when(total > 0, binary_entropy(F.col("total_zeros"), F.col("total_ones")))
    h = split_entropy(F.col("left_zeros"), F.col("left_ones"),
                      F.col("right_zeros"), F.col("right_ones"))
    return cands.withColumn("split_entropy", h).withColumn("gain", parent - h)


def split_gains(rows: DataFrame, keys: list[str] | None = None,
                rows_per_bucket: int | None = None) -> DataFrame:
    """Entropy after each candidate split and its information gain."""
    keys = keys or ["dataset"]
    return scored(candidate_table(rows, keys, None, rows_per_bucket)).select(
        *keys, "feature_index", "threshold", "split_entropy", "gain")


def top_threshold(gains: DataFrame, keys: list[str]) -> DataFrame:
    """Per (``keys``, feature_index): the highest rounded gain, smallest threshold on a tie."""
    best = F.min_by(F.struct("threshold", "gain"),
                    F.struct((-gain_key(F.col("gain"))).alias("g"), F.col("threshold").alias("t")))
    return (gains.groupBy(*keys, "feature_index")
            .agg(best.alias("b"), F.count("*").alias("n_candidates"))
            .select(*keys, "feature_index", F.col("b.threshold").alias("threshold"),
                    F.col("b.gain").alias("gain"), "n_candidates"))


def best_threshold(rows: DataFrame, keys: list[str] | None = None,
                   rows_per_bucket: int | None = None,
                   parent_entropy: float | None = None) -> DataFrame:
    """Best threshold of each feature; the largest value stays a candidate.

    ``parent_entropy`` replaces the true entropy before the split when given.
    """
    keys = keys or ["dataset"]
    parent = None if parent_entropy is None else F.lit(float(parent_entropy))
    gains = scored(candidate_table(rows, keys, None, rows_per_bucket), parent)
    return top_threshold(gains, keys)


def top_split(gains: DataFrame, keys: list[str], carry: tuple[str, ...] = ()) -> DataFrame:
    """Per group: best (feature, threshold) among candidates with a non-empty right side.

    Ties on the rounded gain go to the lowest feature index, then the smallest
    threshold.  A group without such a candidate has no row.  ``carry`` names
    further candidate columns to return for the winner.
    """
    best = F.min_by(F.struct("feature_index", "threshold", "gain", *carry),
                    F.struct((-gain_key(F.col("gain"))).alias("g"),
                             F.col("feature_index").alias("f"), F.col("threshold").alias("t")))
    return (gains.where(F.col("right_rows") > 0)
            .groupBy(*keys).agg(best.alias("b"))
            .select(*keys, F.col("b.feature_index").alias("feature_index"),
                    F.col("b.threshold").alias("threshold"), F.col("b.gain").alias("gain"),
                    *[F.col(f"b.{c}").alias(c) for c in carry]))


# Winner columns that give both children's row counts and class weights.
CHILD_STATS = ("left_rows", "left_pos", "left_zeros", "left_ones",
               "right_rows", "right_pos", "right_zeros", "right_ones")


def best_split(rows: DataFrame, keys: list[str] | None = None, excluded: str | None = None,
               rows_per_bucket: int | None = None, child_stats: bool = False) -> DataFrame:
    """The split a tree node takes: the best over all features not in ``excluded``.

    With ``child_stats`` the winner also carries the row counts, positive rows
    and class weights of both children (``CHILD_STATS``).
    """
    keys = keys or ["dataset"]
    table = candidate_table(rows, keys, excluded, rows_per_bucket, child_stats)
    return top_split(scored(table), keys, CHILD_STATS if child_stats else ())


def best_split_per_variant(rows: DataFrame, keys: list[str], variants: DataFrame, excluded: str | None = None,
                           rows_per_bucket: int | None = None) -> DataFrame:
    """The best split of each group under several sets of excluded features, from one search.

    ``variants`` holds ``keys, variant`` and ``excluded`` (an array) and is small;
    ``excluded`` names a column of ``rows`` with the features that no variant of
    the group may use.  Each feature is searched once; every variant then chooses
    among the winners of its features, as ``best_split`` does.
    """
    return top_split_per_variant(scored(candidate_table(rows, keys, excluded, rows_per_bucket, True)), keys, variants)


def top_split_per_variant(gains: DataFrame, keys: list[str], variants: DataFrame) -> DataFrame:
    """``top_split`` with ``CHILD_STATS`` for each of ``variants``, among the features it does not exclude."""
    carried = ["threshold", "gain", *CHILD_STATS]
    order = F.struct((-gain_key(F.col("gain"))).alias("g"), F.col("threshold").alias("t"))
    per_feature = (gains.where("right_rows > 0").groupBy(*keys, "feature_index").agg(F.min_by(F.struct(*carried), order).alias("b"))
                   .select(*keys, "feature_index", "b.*"))
    allowed = per_feature.join(variants, keys).where(~F.array_contains("excluded", F.col("feature_index")))
    order = F.struct((-gain_key(F.col("gain"))).alias("g"), F.col("feature_index").alias("f"))
    return (allowed.groupBy(*keys, "variant").agg(F.min_by(F.struct("feature_index", *carried), order).alias("b"))
            .select(*keys, "variant", "b.*"))


def candidate_counts(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Exact number of distinct values of each feature, with the group's row count."""
    keys = keys or ["dataset"]
    dist = feature_distribution(rows, keys)
    return (dist.groupBy(*keys, "feature_index")
            .agg(F.count("*").alias("n_candidates"), F.sum("n_rows").alias("n_rows"))
            .withColumn("n_split_candidates", F.col("n_candidates") - 1))


def approx_candidate_counts(rows: DataFrame, keys: list[str] | None = None,
                            log_entries: int = 14) -> DataFrame:
    """Estimated distinct values per feature from a theta sketch (no shuffle of values).

    Up to ``2**log_entries`` distinct values the sketch holds their hashes and
    the count is exact; beyond, its standard error is below one percent.
    """
    keys = keys or ["dataset"]
    return (exploded_features(rows, keys)
            .groupBy(*keys, "feature_index")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("value", log_entries))
                 .cast("double").alias("approx_candidates"),
                 F.count("*").alias("n_rows")))


def approx_best_threshold(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """A threshold per feature whose gain is within 0.01 of the best, with its exact gain.

    Only the ends of bins of neighbouring values are candidates.  Between two
    ends lies at most ``BIN_SHARE`` of the feature's weight, or a single value.
    Moving a share d of the weight to the other side changes the entropy after a
    split by no more than the entropy of (d, 1 - d), which keeps the bound
    whatever the values and labels are.

    Bins start as sixteenths of a power of two.  Those with too much weight are
    cut into ``BIN_PARTS`` parts, again and again, by another pass over the rows.
    A pass sums bins before it shuffles them, so its shuffle and the candidates of
    a feature stay small however many distinct values there are.  ``rows`` is
    read once per pass and should be a stored table.
    """
    keys = keys or ["dataset"]
    grp, value, spark = [*keys, "feature_index"], F.col("value"), rows.sparkSession
    octave = F.floor(F.log2(F.abs(value)) * 16).cast("double") + 20_000
    values = exploded_features(rows, keys).select(
        "*", F.lit(0.0).alias("first"), F.when(value == 0, F.lit(0.0)).otherwise(F.signum(value) * octave).alias("part"))
    target, weight, finished, totals = F.col("target"), F.col("weight"), None, None
    while True:
        path = run_folder(spark, "value_bins")
        values.groupBy(*grp, "first", "part").agg(
            F.min("value").alias("low"), F.max("value").alias("threshold"), F.count("*").alias("n_rows"),
            F.sum("weight").alias("weight"),
            F.sum(F.when(target == 0, weight).otherwise(F.lit(0.0))).alias("zeros_weight"),
            F.sum(F.when(target == 1, weight).otherwise(F.lit(0.0))).alias("ones_weight")).write.parquet(path)
        bins = spark.read.parquet(path)
        if totals is None:
            totals = bins.groupBy(*grp).agg(F.sum("n_rows").alias("all_rows"), F.sum("weight").alias("all_weight"))
        # Rows count like weight, so that features without any weight are cut, too.
        heavy = (F.col("low") < F.col("threshold")) & (
            (F.col("weight") > BIN_SHARE * F.col("all_weight")) | (F.col("n_rows") > BIN_SHARE * F.col("all_rows")))
        judged = bins.join(totals, grp).withColumn("heavy", heavy)
        kept = judged.where("not heavy").select(*grp, "threshold", "zeros_weight", "ones_weight", "n_rows")
        finished = kept if finished is None else finished.unionByName(kept)
        cut = judged.where("heavy").select(*grp, "first", "part", "low", "threshold")
        if cut.isEmpty():
            break
        place = F.floor((value - F.col("low")) / (F.col("threshold") - F.col("low")) * BIN_PARTS).cast("double")
        values = values.join(bounded_broadcast(cut), [*grp, "first", "part"]).select(
            *grp, "value", "target", "weight", F.col("low").alias("first"), place.alias("part"))
    gains = scored(with_right_side(running_class_weights(finished, keys))).where(F.col("right_rows") > 0)
    return top_threshold(gains, keys).drop("n_candidates")


def side_of(features: Column, feature_index: Column, threshold: Column) -> Column:
    """'left' or 'right' for a row at a split; missing, NaN and equal values go left."""
    return F.when(go_right(feature_at(features, feature_index), threshold),
                  F.lit("right")).otherwise(F.lit("left"))


def children_stats(rows: DataFrame, splits: DataFrame, keys: list[str]) -> DataFrame:
    """Rows, positives, weight and entropy of the two sides of each group's split."""
    sided = (rows.join(bounded_broadcast(splits.select(*keys, "feature_index", "threshold")), keys)
             .withColumn("side", side_of(F.col("features"), F.col("feature_index"),
                                         F.col("threshold"))))
    sums = class_sums(sided, [*keys, "side"])
    total = F.col("zeros") + F.col("ones")
    return sums.select(*keys, "side", "n_rows", "n_positive", total.alias("weight"),
                       F.when(total > 0, binary_entropy(F.col("zeros"), F.col("ones")))
                       .alias("entropy"))


# DuckDB statements over the clean points: the exact candidate table and the
# queries derived from it.
_EXPLODED = """
ex AS (
  SELECT dataset, target, weight, CAST(i - 1 AS INTEGER) AS feature_index,
         CASE WHEN features[i] = 0 THEN 0.0 ELSE features[i] END AS v
  FROM clean, range(1, len(features) + 1) AS r(i)),
dist AS (
  SELECT dataset, feature_index, v AS threshold,
         sum(CASE WHEN target = 0 THEN weight ELSE 0 END) AS zeros_weight,
         sum(CASE WHEN target = 1 THEN weight ELSE 0 END) AS ones_weight,
         count(*) AS n_rows
  FROM ex GROUP BY 1, 2, 3),
cand AS (
  SELECT dataset, feature_index, threshold,
    sum(zeros_weight) OVER w AS left_zeros, sum(ones_weight) OVER w AS left_ones,
    sum(n_rows) OVER w AS left_rows,
    sum(zeros_weight) OVER (PARTITION BY dataset, feature_index) AS tz,
    sum(ones_weight) OVER (PARTITION BY dataset, feature_index) AS tot_o,
    sum(n_rows) OVER (PARTITION BY dataset, feature_index) AS tr
  FROM dist
  WINDOW w AS (PARTITION BY dataset, feature_index ORDER BY threshold
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
sides AS (
  SELECT *, greatest(tz - left_zeros, 0.0) AS right_zeros, greatest(tot_o - left_ones, 0.0) AS right_ones,
         tr - left_rows AS right_rows FROM cand),
scored AS (
  SELECT *,
    ((left_zeros + left_ones) * {hl} + (right_zeros + right_ones) * {hr})
      / nullif(left_zeros + left_ones + right_zeros + right_ones, 0) + 0.0 AS split_entropy,
    CASE WHEN tz + tot_o > 0 THEN {hp} END AS parent
  FROM sides)
"""


def _h(z: str, o: str) -> str:
    return (f"(-(CASE WHEN {z} > 0 THEN ({z}/({z}+{o})) * log2({z}/({z}+{o})) ELSE 0 END"
            f" + CASE WHEN {o} > 0 THEN ({o}/({z}+{o})) * log2({o}/({z}+{o})) ELSE 0 END) + 0.0)")


SPLIT_SEARCH_CTE = CLEAN_POINTS_CTE + "," + _EXPLODED.format(
    hl=_h("left_zeros", "left_ones"), hr=_h("right_zeros", "right_ones"), hp=_h("tz", "tot_o"))

FEATURE_DISTRIBUTION_SQL = "WITH" + SPLIT_SEARCH_CTE + "SELECT * FROM dist"

SPLIT_CANDIDATES_SQL = ("WITH" + SPLIT_SEARCH_CTE + """
SELECT dataset, feature_index, threshold, left_zeros, left_ones, right_zeros, right_ones
FROM sides""")

SPLIT_GAINS_SQL = ("WITH" + SPLIT_SEARCH_CTE + """
SELECT dataset, feature_index, threshold, split_entropy, parent - split_entropy AS gain
FROM scored""")

BEST_THRESHOLD_SQL = ("WITH" + SPLIT_SEARCH_CTE + """,
r AS (SELECT *, parent - split_entropy AS gain,
        row_number() OVER (PARTITION BY dataset, feature_index
                           ORDER BY round(parent - split_entropy, 12) DESC NULLS LAST, threshold) AS rk,
        count(*) OVER (PARTITION BY dataset, feature_index) AS n_candidates
      FROM scored)
SELECT dataset, feature_index, threshold, gain, n_candidates FROM r WHERE rk = 1""")

BEST_THRESHOLD_FIXED_PARENT_SQL = ("WITH" + SPLIT_SEARCH_CTE + """,
r AS (SELECT *, 1.0 - split_entropy AS gain,
        row_number() OVER (PARTITION BY dataset, feature_index
                           ORDER BY round(1.0 - split_entropy, 12) DESC NULLS LAST, threshold) AS rk
      FROM scored)
SELECT dataset, feature_index, threshold, gain FROM r WHERE rk = 1""")

BEST_SPLIT_SQL = ("WITH" + SPLIT_SEARCH_CTE + """,
r AS (SELECT *, parent - split_entropy AS gain,
        row_number() OVER (PARTITION BY dataset
                           ORDER BY round(parent - split_entropy, 12) DESC NULLS LAST,
                                    feature_index, threshold) AS rk
      FROM scored WHERE right_rows > 0)
SELECT dataset, feature_index, threshold, gain FROM r WHERE rk = 1""")

SPLIT_CANDIDATE_COUNTS_SQL = ("WITH" + SPLIT_SEARCH_CTE + """
SELECT dataset, feature_index, count(*) AS n_candidates, sum(n_rows) AS n_rows,
       count(*) - 1 AS n_split_candidates
FROM dist GROUP BY 1, 2""")

ROOT_CHILDREN_STATS_SQL = ("WITH b AS (" + BEST_SPLIT_SQL + "), " + CLEAN_POINTS_CTE + """,
s AS (SELECT c.dataset,
        CASE WHEN c.features[b.feature_index + 1] > b.threshold THEN 'right' ELSE 'left' END AS side,
        c.target, c.weight
      FROM clean c JOIN b USING (dataset)),
a AS (SELECT dataset, side, count(*) AS n_rows, count(*) FILTER (WHERE target = 1) AS n_positive,
        sum(weight) AS weight,
        sum(CASE WHEN target = 0 THEN weight ELSE 0 END) AS z,
        sum(CASE WHEN target = 1 THEN weight ELSE 0 END) AS o
      FROM s GROUP BY 1, 2)
SELECT dataset, side, n_rows, n_positive, weight,
       CASE WHEN z + o > 0 THEN """ + _h("z", "o") + """ END AS entropy FROM a""")
