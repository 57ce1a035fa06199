"""Prediction bookkeeping and binary classification metrics.

Labels and predictions are paired by key (never by position).  Only pairs in
which both the target and the prediction are 0 or 1 count; 1 is the positive
class and weights are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from infogrove.operators.points import distinct_points


def _pair(target: Column, prediction: Column, t: int, p: int) -> Column:
    return F.count_if(F.coalesce((target == t) & (prediction == p), F.lit(False)))


def confusion_counts(pairs: DataFrame, keys: list[str], target: str = "target",
                     prediction: str = "prediction", with_rows: bool = False) -> DataFrame:
    """``tp, fp, tn, fn`` per group; one row per group present, counts may be 0.

    ``with_rows`` adds ``n_rows``, every pair of the group, in the same pass.
    """
    t, p = F.col(target), F.col(prediction)
    aggs = [_pair(t, p, 1, 1).alias("tp"), _pair(t, p, 0, 1).alias("fp"),
            _pair(t, p, 0, 0).alias("tn"), _pair(t, p, 1, 0).alias("fn")]
    if with_rows:
        aggs.insert(0, F.count("*").alias("n_rows"))
    return pairs.groupBy(*keys).agg(*aggs)


def precision_recall(counts: DataFrame, keys: list[str], keep_counts: bool = True) -> DataFrame:
    """``precision = tp/(tp+fp)`` and ``recall = tp/(tp+fn)``, null on a zero denominator."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    counted = [c for c in ("n_rows", "tp", "fp", "tn", "fn") if c in counts.columns]
    cols = [*keys, *counted] if keep_counts else [*keys]
    precision = F.try_divide(tp.cast("double"), (tp + fp).cast("double"))
    recall = F.try_divide(tp.cast("double"), (tp + fn).cast("double"))
    return counts.select(*cols, precision.alias("precision"), recall.alias("recall"))


def classification_metrics(pairs: DataFrame, keys: list[str], target: str = "target",
                           prediction: str = "prediction") -> DataFrame:
    """Confusion counts with precision and recall per group."""
    return precision_recall(confusion_counts(pairs, keys, target, prediction), keys)


def metrics_of_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """``classification_metrics`` of pairs that are counted already: ``n`` per target and prediction."""
    def pairs(target: int, prediction: int) -> Column:
        counted = F.when((F.col("target") == target) & (F.col("prediction") == prediction), F.col("n"))
        return F.sum(F.coalesce(counted, F.lit(0)))

    return precision_recall(counts.groupBy(*keys).agg(
        pairs(1, 1).alias("tp"), pairs(0, 1).alias("fp"), pairs(0, 0).alias("tn"), pairs(1, 0).alias("fn")), keys)


def align_predictions(predictions: DataFrame, points: DataFrame) -> DataFrame:
    """Each stored prediction row with its point's target, joined on ``point_id``.

    Predictions without a point are dropped; repeated rows stay.
    """
    labels = distinct_points(points).select("point_id", "target")
    return (predictions.join(labels, "point_id")
            .select("point_id", "model_id", "scored_at", "prediction", "target"))


def current_predictions(predictions: DataFrame) -> DataFrame:
    """One row per (point_id, model_id): the one scored last.

    A null or -1 answer scored last stays current.  Reapplying any of the same
    rows, in any order, gives the same result.
    """
    latest = F.max_by(F.struct("prediction", "scored_at"), F.col("scored_at"))
    return (predictions.groupBy("point_id", "model_id").agg(latest.alias("c"))
            .select("point_id", "model_id", F.col("c.prediction").alias("prediction"),
                    F.col("c.scored_at").alias("scored_at")))


def labeled_current_predictions_from(current: DataFrame, points: DataFrame,
                                     extra: tuple[str, ...] = ()) -> DataFrame:
    """Current predictions joined to their points' target (and ``extra`` point columns).

    Predictions whose point is absent are dropped.
    """
    labels = distinct_points(points).select("point_id", "target", *extra)
    return current.join(labels, "point_id")


def labeled_current_predictions(predictions: DataFrame, points: DataFrame,
                                extra: tuple[str, ...] = ()) -> DataFrame:
    """The current predictions of ``predictions``, labeled from ``points``."""
    return labeled_current_predictions_from(current_predictions(predictions), points, extra)


ALIGN_PREDICTIONS_SQL = """
WITH dp AS (SELECT DISTINCT ON (point_id) point_id, target FROM points)
SELECT p.point_id, p.model_id, p.scored_at, p.prediction, dp.target
FROM predictions p JOIN dp USING (point_id)"""

_COUNTS = """count(*) FILTER (WHERE target = 1 AND prediction = 1) AS tp,
       count(*) FILTER (WHERE target = 0 AND prediction = 1) AS fp,
       count(*) FILTER (WHERE target = 0 AND prediction = 0) AS tn,
       count(*) FILTER (WHERE target = 1 AND prediction = 0) AS fn"""

_RATIOS = """CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall"""

CONFUSION_COUNTS_SQL = ("WITH a AS (" + ALIGN_PREDICTIONS_SQL + ")\nSELECT model_id, "
                        + _COUNTS + " FROM a GROUP BY 1")

PRECISION_RECALL_SQL = ("WITH c AS (" + CONFUSION_COUNTS_SQL + ")\nSELECT model_id, "
                        + _RATIOS + " FROM c")

MERGE_PREDICTIONS_SQL = """
SELECT point_id, model_id, arg_max_null(prediction, scored_at) AS prediction, max(scored_at) AS scored_at
FROM predictions GROUP BY 1, 2"""

_CURRENT_LABELED = """
cur AS (""" + MERGE_PREDICTIONS_SQL + """),
dp AS (SELECT DISTINCT ON (point_id) point_id, target, dataset, segment FROM points),
j AS (SELECT cur.*, dp.target, dp.dataset, dp.segment FROM cur JOIN dp USING (point_id))"""

EVALUATE_PREDICTIONS_SQL = ("WITH" + _CURRENT_LABELED + ", c AS (SELECT model_id, " + _COUNTS
                            + " FROM j GROUP BY 1)\nSELECT model_id, tp, fp, tn, fn, " + _RATIOS
                            + " FROM c")

CONFUSION_BY_DATASET_SQL = ("WITH" + _CURRENT_LABELED + ", c AS (SELECT dataset, " + _COUNTS
                            + " FROM j GROUP BY 1)\nSELECT dataset, tp, fp, tn, fn, " + _RATIOS
                            + " FROM c")

CONFUSION_BY_SEGMENT_SQL = ("WITH" + _CURRENT_LABELED + "\nSELECT model_id, segment, " + _COUNTS
                            + " FROM j GROUP BY 1, 2")
