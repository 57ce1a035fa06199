"""Feed-line jobs: parse, quarantine, load, and the end-to-end train-and-evaluate job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infogrove.operators import metrics, points as pts, routing, splits
from infogrove.plans.trainer import DEFAULT_MAX_DEPTH, TreeSpec, fit_trees
from infogrove.plans.training import _write_and_read
from infogrove.session import run_folder
from infogrove.sources import text
from infogrove.sources.broadcast import bounded_broadcast
from infogrove.sources.tables import datasets_of, read_table


def read_labeled_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank feed line as target, features and weight 1; failures as nulls."""
    return text.read_labeled_tsv(read_table(spark, folder, "tsv_lines"))


def load_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Bad feed lines per file and reason."""
    return text.load_error_summary(text.parse_fields(read_table(spark, folder, "tsv_lines")))


def load_labeled_text(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse all feed lines, write good lines as a points table and bad lines to a quarantine.

    Writes ``<out>/points`` and ``<out>/quarantine`` (overwriting, so a rerun
    writes each good line exactly once) and returns the points read back.
    """
    out = out or run_folder(spark, "load_labeled_text")
    parsed = text.parse_fields(read_table(spark, folder, "tsv_lines"))
    text.bad_lines(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    return _write_and_read(text.good_lines(parsed), f"{out}/points")


def training_lines(good: DataFrame) -> DataFrame:
    """Good lines a tree can learn from: target 0/1, no NaN, the dataset's usual width.

    The usual width is the most common feature count among the dataset's good
    lines (the smaller on a tie); repeated lines count each time.
    """
    counts = (good.groupBy("dataset", F.size("features").alias("n_features"))
              .agg(F.count("*").alias("n_lines")))
    widths = bounded_broadcast(pts.usual_width(counts, ["dataset"], "n_lines"))
    return (good.join(widths, "dataset")
            .where(F.col("target").isin(0, 1)
                   & ~F.exists("features", lambda x: F.isnan(x))
                   & (F.size("features") == F.col("width"))))


def train_and_evaluate(spark: SparkSession, folder: str, out: str | None = None,
                       rows_per_bucket: int = splits.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Parse feed lines, fit a depth-4 tree per dataset, score the same lines, report metrics.

    The metrics are on the training lines themselves; there is no holdout.
    """
    out = out or run_folder(spark, "train_and_evaluate")
    lines = load_labeled_text(spark, folder, f"{out}/load")
    kept = _write_and_read(training_lines(lines).select("line_id", "dataset", "features",
                                                         "target", "weight", "width"),
                           f"{out}/training_lines")
    specs = {r["dataset"]: TreeSpec(max_depth=DEFAULT_MAX_DEPTH, width=int(r["width"]))
             for r in kept.select("dataset", "width").distinct().collect()}
    nodes = fit_trees(kept, specs, "dataset", f"{out}/fit", rows_per_bucket)
    nodes = _write_and_read(nodes, f"{out}/trees")
    scored = routing.route(kept.select("dataset", "features", "target"), nodes, ["dataset"],
                           routing.tree_depth(nodes) + 1)
    counts = metrics.confusion_counts(scored, ["dataset"], with_rows=True)
    return metrics.precision_recall(counts, ["dataset"]).select(
        "dataset", "n_rows", "tp", "fp", "tn", "fn", "precision", "recall")


def score_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Score each parsed feed line with every stored tree of its dataset."""
    trees = read_table(spark, folder, "trees")
    lines = read_table(spark, folder, "tsv_lines")
    datasets = datasets_of(trees)
    if datasets is not None:
        lines = lines.where(F.col("dataset").isin(datasets))
    parsed = (text.parse_fields(lines)
              .where(~F.col("blank") & F.col("features").isNotNull())
              .select("line_id", "dataset", "features"))
    return (routing.predict_with_trees(parsed, trees)
            .select("line_id", "tree_id", "prediction"))
