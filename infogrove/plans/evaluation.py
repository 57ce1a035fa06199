"""Jobs over predictions made by outside models: pairing, upserts and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from infogrove.operators import metrics
from infogrove.plans.training import _write_and_read
from infogrove.session import run_folder
from infogrove.sources.tables import read_table


def align_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored prediction row with its point's label."""
    return metrics.align_predictions(read_table(spark, folder, "predictions"),
                                     read_table(spark, folder, "points"))


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts per model over every stored prediction row."""
    return metrics.confusion_counts(align_predictions(spark, folder), ["model_id"])


def precision_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall per model over every stored prediction row."""
    return metrics.precision_recall(confusion_counts(spark, folder), ["model_id"],
                                    keep_counts=False)


def merge_into_current(spark: SparkSession, updates: DataFrame, current_path: str | None,
                       out_path: str) -> DataFrame:
    """Upsert ``updates`` into the current-predictions table at ``current_path``.

    The result, written to ``out_path``, keeps one row per (point_id, model_id):
    the latest scoring.  Applying the same rows again changes nothing.
    """
    rows = updates.select("point_id", "model_id", "prediction", "scored_at")
    if current_path:
        rows = spark.read.parquet(current_path).unionByName(rows)
    return _write_and_read(metrics.current_predictions(rows), out_path)


def merge_predictions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge all stored predictions into a current-predictions table and return it."""
    out = out or run_folder(spark, "merge_predictions")
    return merge_into_current(spark, read_table(spark, folder, "predictions"), None,
                              f"{out}/current_predictions")


def evaluate_predictions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per-model confusion counts, precision and recall of the current predictions.

    Writes ``<out>/current_predictions`` and the metrics table ``<out>/metrics``.
    """
    out = out or run_folder(spark, "evaluate_predictions")
    current = merge_predictions(spark, folder, out)
    labeled = metrics.labeled_current_predictions_from(current, read_table(spark, folder,
                                                                             "points"))
    return _write_and_read(metrics.classification_metrics(labeled, ["model_id"]),
                           f"{out}/metrics")


def confusion_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics of the current predictions per dataset, all models together."""
    labeled = metrics.labeled_current_predictions(read_table(spark, folder, "predictions"),
                                                  read_table(spark, folder, "points"),
                                                  ("dataset",))
    return metrics.classification_metrics(labeled, ["dataset"])


def confusion_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of each model's current predictions per segment value."""
    labeled = metrics.labeled_current_predictions(read_table(spark, folder, "predictions"),
                                                  read_table(spark, folder, "points"),
                                                  ("segment",))
    return metrics.confusion_counts(labeled, ["model_id", "segment"])
