"""Streaming jobs: the final result equals the batch job, across a stop and a restart."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import DataFrameWriter

from infogrove.plans import evaluation, loading, reports, scoring
from infogrove.streaming import jobs
from tests.helpers import table

CASES = [
    ("points", jobs.streaming_class_weights, reports.class_weights),
    ("points", jobs.streaming_entropy, reports.entropy),
    ("points", jobs.streaming_score_points, scoring.predict),
    ("predictions", jobs.streaming_confusion_counts, evaluation.evaluate_predictions),
    ("tsv_lines", jobs.streaming_load_labeled_text, loading.load_labeled_text),
]


def staged_copy(spark, folder: str, name: str, parts: int) -> tuple[str, list[str], str]:
    """Split table ``name`` into ``parts`` files, shuffled so copies land in later files."""
    scratch = tempfile.mkdtemp(prefix="infogrove-stream-")
    whole = f"{scratch}/whole"
    spark.read.parquet(f"{folder}/{name}.parquet").repartition(parts).write.parquet(whole)
    files = sorted(f for f in os.listdir(whole) if f.endswith(".parquet"))
    stage = f"{scratch}/stage/{name}.parquet"
    os.makedirs(stage)
    return scratch, [os.path.join(whole, f) for f in files], stage


@pytest.mark.parametrize("name, job, batch", CASES, ids=[c[1].__name__ for c in CASES])
def test_stream_resumes_to_the_batch_result(spark, odd, name, job, batch):
    scratch, files, stage = staged_copy(spark, odd, name, 4)
    out = f"{scratch}/out"
    stream_folder = os.path.dirname(stage)
    for f in files[:2]:
        shutil.copy(f, stage)
    job(spark, odd, out, max_files_per_trigger=1, stream_folder=stream_folder)
    for f in files[2:]:
        shutil.copy(f, stage)
    result = job(spark, odd, out, max_files_per_trigger=1, stream_folder=stream_folder)
    expected = batch(spark, odd)
    assert table(result.select(*expected.columns).collect()) == table(expected.collect())
    again = job(spark, odd, out, max_files_per_trigger=1, stream_folder=stream_folder)
    assert table(again.select(*expected.columns).collect()) == table(expected.collect())


def test_bounded_copy_state_gives_the_same_result(spark, odd):
    out = tempfile.mkdtemp(prefix="infogrove-horizon-")
    result = jobs.streaming_class_weights(spark, odd, out)
    expected = reports.class_weights(spark, odd)
    assert table(result.select(*expected.columns).collect()) == table(expected.collect())


def test_stream_quarantine_equals_batch(spark, odd):
    from infogrove.sources import text
    from infogrove.sources.tables import read_table
    scratch, files, stage = staged_copy(spark, odd, "tsv_lines", 3)
    out = f"{scratch}/out"
    for f in files:
        shutil.copy(f, stage)
    jobs.streaming_load_labeled_text(spark, odd, out, max_files_per_trigger=1,
                                     stream_folder=os.path.dirname(stage))
    got = spark.read.parquet(f"{out}/quarantine").drop("batch_id")
    expected = text.bad_lines(text.parse_fields(read_table(spark, odd, "tsv_lines")))
    assert table(got.select(*expected.columns).collect()) == table(expected.collect())


def test_counts_of_a_batch_are_not_summed_in_one_task(spark, monkeypatch):
    """One task that sums every partition in turn holds the memory of all of them at once."""
    folder = tempfile.mkdtemp(prefix="infogrove-counts-")
    spark.createDataFrame([(1, 1), (2, 0), (3, 1)], "point_id long, target int").write.parquet(f"{folder}/points.parquet")
    spark.sql("SELECT id AS point_id, 7L AS model_id, 1 AS prediction, timestamp'2026-01-01' AS scored_at FROM range(1, 4)") \
        .write.parquet(f"{folder}/predictions.parquet")
    plans = []
    write = DataFrameWriter.parquet

    def keep_plan(writer, path, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        return write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", keep_plan)
    result = jobs.streaming_confusion_counts(spark, folder, f"{folder}/out")
    assert [tuple(r)[:5] for r in result.collect()] == [(7, 2, 1, 0, 0)]
    repartitions = [line for plan in plans for line in plan.splitlines() if "Repartition 1" in line]
    assert repartitions and all("Repartition 1, true" in line for line in repartitions)
