"""Training on files as their owners sent them: a file is used whole, or refused with its first fault."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infogrove.operators import routing, splits
from infogrove.plans.trainer import DEFAULT_MAX_DEPTH, TreeSpec, fit_trees
from infogrove.plans.training import _write_and_read
from infogrove.session import run_folder
from infogrove.sources import text
from infogrove.sources.tables import read_table

# Trees that grow at once; their nodes pass through the driver.
FILES_AT_ONCE = 2000


def checked_files(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(every file with ``n_rows``, ``width``, ``error`` and ``error_line_no``; its lines with what each breaks).

    The first fault in line order refuses a file.  Beyond the faults of single lines
    these are a target other than 0 and 1, a NaN, and a number of features unlike
    that of the file's first line.  Blank lines are no lines; a file without others
    is ``empty``.
    """
    order = F.struct("line_no", "line_id")
    first = parsed.groupBy("file_name").agg(
        F.count_if(~F.col("blank")).alias("n_rows"),
        F.min_by(F.when(F.col("features").isNotNull(), F.size("features")), F.when(~F.col("blank"), order)).alias("width"))
    fault = (F.when(F.col("reason").isNotNull(), F.col("reason"))
             .when(~F.col("target").isin(0, 1), F.lit("target_not_binary"))
             .when(F.exists("features", lambda x: F.isnan(x)), F.lit("nan_feature"))
             .when(F.size("features") != F.col("width"), F.lit("unequal_width")))
    lines = parsed.where("not blank").join(first, "file_name").withColumn("fault", fault)
    faults = lines.where("fault is not null").groupBy("file_name").agg(
        F.min_by(F.struct("fault", "line_no"), order).alias("first"))
    files = first.join(faults, "file_name", "left").select(
        "file_name", "n_rows", "width", F.when(F.col("n_rows") == 0, F.lit("empty")).otherwise(F.col("first.fault")).alias("error"),
        F.col("first.line_no").alias("error_line_no"))
    return files, lines


def fit_tree_per_file(spark: SparkSession, folder: str, out: str | None = None,
                      rows_per_bucket: int = splits.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """A depth-4 tree for each faultless file, and the first fault of every other one.

    ``n_correct`` counts the lines whose target the file's own tree predicts.  The
    node tables are written to ``<out>/trees``.
    """
    out = out or run_folder(spark, "fit_tree_per_file")
    parsed = _write_and_read(text.parse_fields(read_table(spark, folder, "tsv_lines")).select(
        "file_name", "line_no", "line_id", "target", "features", "reason", "blank"), f"{out}/lines")
    files, _ = checked_files(parsed)
    files = _write_and_read(files, f"{out}/files")
    accepted = files.where("error is null").select("file_name", "width")
    rows = _write_and_read(parsed.where("not blank").join(accepted, "file_name").select(
        "file_name", "features", "target", F.lit(1.0).alias("weight")), f"{out}/rows")
    widths = [(r["file_name"], r["width"]) for r in accepted.toLocalIterator()]
    grown = [fit_trees(rows, {name: TreeSpec(DEFAULT_MAX_DEPTH, width) for name, width in widths[i:i + FILES_AT_ONCE]},
                       "file_name", f"{out}/fit{i}", rows_per_bucket, rows_are_stored=True)
             for i in range(0, max(1, len(widths)), FILES_AT_ONCE)]
    nodes = _write_and_read(reduce(DataFrame.union, grown), f"{out}/trees")
    right = routing.route(rows, nodes, ["file_name"], DEFAULT_MAX_DEPTH + 1).groupBy("file_name").agg(
        F.count_if(F.col("prediction") == F.col("target")).alias("n_correct"))
    sizes = nodes.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_nodes"))
    return files.join(sizes, "file_name", "left").join(right, "file_name", "left").select(
        "file_name", "n_rows", "error", "error_line_no", "n_nodes", "n_correct")
