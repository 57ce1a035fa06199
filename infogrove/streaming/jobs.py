"""Streaming versions of scoring, loading and the running summaries.

Each job reads its table as a file stream with the declared schema, keeps its
progress in ``<out>/checkpoint`` and writes its result below ``<out>``.  Started
again with the same ``out``, a job resumes from the saved progress: sinks are
either Spark's exactly-once file sink or per-batch folders that a replayed
batch overwrites with identical content, so nothing is lost or counted twice.

``run`` processes everything available and stops (``availableNow``); a
service would start the same query with a processing-time trigger instead.
Static reference tables (the whole points table for dataset widths and
labels, the stored trees) come from ``folder``; the stream itself reads
``stream_folder`` when given, else the same folder.

Replayed copies of a point are identical, so de-duplication keys on
``point_id`` alone and keeps that key in the state store for the
life of the query: a copy arriving months later is still recognised, and no
row is ever dropped as late.  State is partitioned by key across the cluster;
large deployments should use the RocksDB state store provider.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from infogrove.functions.columns import binary_entropy
from infogrove.operators import metrics, points as pts, routing
from infogrove.session import run_folder
from infogrove.sources import text
from infogrove.sources.broadcast import bounded_broadcast
from infogrove.sources.tables import SCHEMAS, read_table, table_path

# Functions of this module run inside Python workers; ship them by value so
# that executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _is_folder(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def open_stream(spark: SparkSession, folder: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``folder`` as a file stream with its declared schema.

    ``<folder>/<name>.parquet`` may be one file or a folder of Parquet files
    into which new files keep landing.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(folder, name)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))


def run(writer, checkpoint: str) -> None:
    """Process all available input through ``writer`` and wait for it to finish."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def distinct_stream(points: DataFrame) -> DataFrame:
    """Each point_id once; every key stays in the state store, so no late point is ever dropped."""
    return points.dropDuplicates(["point_id"])


def _clean_stream(spark: SparkSession, folder: str, max_files: int | None,
                  stream_folder: str | None) -> DataFrame:
    """Clean points from the stream, each point_id once; widths come from the whole table."""
    widths = bounded_broadcast(pts.dataset_widths(read_table(spark, folder, "points")))
    stream = open_stream(spark, stream_folder or folder, "points", max_files)
    return distinct_stream(stream.join(widths, "dataset", "left")
                           .where(pts.failed_rule(F.col("width")).isNull()))


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def streaming_score_points(spark: SparkSession, folder: str, out: str | None = None,
                           max_files_per_trigger: int | None = None,
                           stream_folder: str | None = None) -> DataFrame:
    """Score arriving points with the stored trees; append predictions exactly once."""
    out = out or run_folder(spark, "streaming_score_points")
    trees = read_table(spark, folder, "trees")
    steps = routing.tree_depth(trees) + 1
    points = distinct_stream(open_stream(spark, stream_folder or folder, "points",
                                         max_files_per_trigger)
                             ).select("point_id", "dataset", "features")
    scored = routing.predict_with_trees(points, trees, steps=steps).select(
        "point_id", "tree_id", "prediction")
    run(scored.writeStream.format("parquet").option("path", f"{out}/predictions")
        .outputMode("append"), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/predictions")


def streaming_class_weights(spark: SparkSession, folder: str, out: str | None = None,
                            max_files_per_trigger: int | None = None,
                            stream_folder: str | None = None) -> DataFrame:
    """Class weights per (dataset, target) over clean points, kept current as points arrive."""
    out = out or run_folder(spark, "streaming_class_weights")
    weights = (_clean_stream(spark, folder, max_files_per_trigger, stream_folder)
               .groupBy("dataset", "target")
               .agg(F.sum("weight").alias("class_weight"), F.count("*").alias("n_rows")))
    run(weights.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_each_batch(f"{out}/class_weights")), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/class_weights")


def streaming_entropy(spark: SparkSession, folder: str, out: str | None = None,
                      max_files_per_trigger: int | None = None,
                      stream_folder: str | None = None) -> DataFrame:
    """Target entropy per dataset over clean points, kept current as points arrive."""
    out = out or run_folder(spark, "streaming_entropy")
    target, weight = F.col("target"), F.col("weight")
    sums = (_clean_stream(spark, folder, max_files_per_trigger, stream_folder).groupBy("dataset")
            .agg(F.sum(F.when(target == 0, weight).otherwise(F.lit(0.0))).alias("zeros"),
                 F.sum(F.when(target == 1, weight).otherwise(F.lit(0.0))).alias("ones")))
    total = F.col("zeros") + F.col("ones")
    result = sums.select("dataset", F.when(total > 0, binary_entropy(F.col("zeros"),
                                                                     F.col("ones")))
                         .alias("entropy"))
    run(result.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_each_batch(f"{out}/entropy")), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/entropy")


def streaming_load_labeled_text(spark: SparkSession, folder: str, out: str | None = None,
                                max_files_per_trigger: int | None = None,
                                stream_folder: str | None = None) -> DataFrame:
    """Parse arriving feed lines; append good lines to a points table, bad ones to a quarantine.

    Each micro-batch writes into its own ``batch_id=<n>`` folder with
    overwrite, so a batch replayed after a failure replaces its own output.
    """
    out = out or run_folder(spark, "streaming_load_labeled_text")
    parsed = text.parse_fields(open_stream(spark, stream_folder or folder, "tsv_lines",
                                           max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            text.good_lines(batch).write.mode("overwrite").parquet(
                f"{out}/points/batch_id={batch_id}")
            text.bad_lines(batch).write.mode("overwrite").parquet(
                f"{out}/quarantine/batch_id={batch_id}")
        finally:
            batch.unpersist()

    run(parsed.writeStream.foreachBatch(write), f"{out}/checkpoint")
    return spark.read.schema(text_points_schema()).parquet(f"{out}/points").drop("batch_id")


def text_points_schema() -> T.StructType:
    """Schema of the points table written from feed lines."""
    return T.StructType([
        T.StructField("line_id", T.LongType()), T.StructField("dataset", T.StringType()),
        T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("target", T.IntegerType()), T.StructField("weight", T.DoubleType())])


def changed_pairs(points: DataFrame) -> DataFrame:
    """What a batch changes in the counts of (model_id, target, prediction), from its touched points.

    ``points`` holds each touched point's label and every answer it ever got,
    with the time of the batch that brought it.  The answer scored last counts
    (+1); the one that counted before this batch, if any, is taken back (-1).
    """
    earlier = F.col("labeled_before") & (F.col("a.seen") != F.col("now"))
    latest = points.where("target is not null").select("*", F.explode("answers").alias("a")).groupBy(
        "point_id", "a.model_id", "target").agg(
        F.max_by("a.prediction", "a.scored_at").alias("new"),
        F.max_by("a.prediction", F.when(earlier, F.col("a.scored_at"))).alias("old"))
    return latest.select("model_id", "target", F.explode(F.array(
        F.struct(F.col("new").alias("prediction"), F.lit(1).cast("bigint").alias("n")),
        F.struct(F.col("old").alias("prediction"), F.lit(-1).cast("bigint").alias("n")))).alias("p")).select(
        "model_id", "target", "p.*").where("prediction is not null")


PAIR_COUNTS = "model_id bigint, target int, prediction int, n bigint"


def streaming_confusion_counts(spark: SparkSession, folder: str, out: str | None = None,
                               max_files_per_trigger: int | None = None,
                               stream_folder: str | None = None) -> DataFrame:
    """Per-model confusion counts of the current predictions, kept current as they stream in.

    Points and predictions are both read as streams and meet by ``point_id``, so
    a label may come before or after its predictions.  The state keeps each
    point's label and answers.  Each batch adds only its changes to the counts of
    the batch before: its work grows with what arrived, not with history.  Two
    folders below ``<out>/counts`` take turns, so a batch that is replayed after a
    failure starts from the same counts again.
    """
    out = out or run_folder(spark, "streaming_confusion_counts")
    # Missing answers and labels become -1, which counts like any other that is neither 0 nor 1.
    labels = open_stream(spark, folder, "points", max_files_per_trigger).select(
        "point_id", F.coalesce("target", F.lit(-1)).alias("target"))
    arrived = open_stream(spark, stream_folder or folder, "predictions", max_files_per_trigger).select(
        "point_id", "model_id", "scored_at", F.coalesce("prediction", F.lit(-1)).alias("prediction"))
    # All rows of a batch carry the batch's own time, also when it is replayed.
    both = labels.unionByName(arrived, allowMissingColumns=True).where("point_id is not null").withColumn(
        "seen", F.current_timestamp())
    label_seen = F.when(F.col("target").isNotNull(), F.col("seen"))
    answer = F.when(F.col("target").isNull(), F.struct("model_id", "scored_at", "prediction", "seen"))
    now = F.current_timestamp()
    touched = both.groupBy("point_id").agg(
        F.max("target").alias("target"), F.min(label_seen).alias("first_label"), F.max(label_seen).alias("last_label"),
        F.collect_set(answer).alias("answers")).select(
        "point_id", "target", "answers", now.alias("now"),
        ((F.col("first_label") != now) | (F.col("last_label") != now)).alias("labeled_before"))

    def add(batch: DataFrame, batch_id: int) -> None:
        changes = changed_pairs(batch)
        if batch_id:
            changes = changes.unionByName(
                batch.sparkSession.read.schema(PAIR_COUNTS).parquet(f"{out}/counts/turn={(batch_id - 1) % 2}"))
        # One small file, by a shuffle: coalesce(1) would sum all partitions in one task, which holds memory for each.
        (changes.groupBy("model_id", "target", "prediction").agg(F.sum("n").alias("n")).repartition(1)
         .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{out}/counts/turn={batch_id % 2}"))

    run(touched.writeStream.outputMode("update").foreachBatch(add), f"{out}/checkpoint")
    counts = spark.read.schema(f"{PAIR_COUNTS}, batch_id bigint").parquet(f"{out}/counts")
    last = counts.agg(F.max("batch_id")).first()[0]
    return metrics.metrics_of_counts(counts.where(F.col("batch_id") == last), ["model_id"])
