"""Jobs whose input has odd lines, rare values, no clean rows, or changes between runs."""

from __future__ import annotations

import datetime as dt

from infogrove.operators import splits
from infogrove.plans import evaluation, training
from infogrove.sources.tables import FIT_REQUESTS_SCHEMA, POINTS_SCHEMA, PREDICTIONS_SCHEMA
from infogrove.sources.text import parse_fields
from infogrove.streaming import jobs
from tests.helpers import points_df, table

DAY = dt.datetime(2026, 1, 1)


def write_points(spark, folder, rows, name="points-1"):
    """Rows of (point_id, dataset, features, target) as a points table."""
    data = [(i, d, None, f, t, 1.0, DAY, DAY) for i, d, f, t in rows]
    spark.createDataFrame(data, POINTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/points.parquet")


def test_line_ends_inside_fields_are_bad(spark):
    lines = {"1\t2\u2028": "bad_feature", "1\t2\u0085": "bad_feature", "1\t2\r\r": "bad_feature",
             "1\r\t2": "bad_target", "1\t2\r": None, "\r\r": "bad_target", "1\n\t2": "bad_target"}
    df = spark.createDataFrame([(k,) for k in lines], "line string")
    assert {r["line"]: r["reason"] for r in parse_fields(df).collect()} == lines


def test_datasets_without_clean_points_get_no_predictions(spark, tmp_path):
    rows = [(i, "good", [float(i)], i % 2) for i in range(8)] + [(100, "bad", [float("nan")], 1)]
    write_points(spark, tmp_path, rows)
    scored = training.fit_and_score(spark, str(tmp_path)).collect()
    assert {r["point_id"] for r in scored} == set(range(8))
    assert all(r["prediction"] in (0, 1) for r in scored)


def test_refit_in_the_same_folder_sees_new_rows(spark, tmp_path):
    first, second, out = tmp_path / "a", tmp_path / "b", str(tmp_path / "out")
    write_points(spark, first, [(i, "d", [float(i)], int(i > 4)) for i in range(10)])
    write_points(spark, second, [(i, "d", [float(i)], int(i > 14)) for i in range(20)])
    training.fit_tree(spark, str(first), out)
    again = {r["node_id"]: r for r in training.fit_tree(spark, str(second), out).collect()}
    assert again[1]["n_rows"] == 20 and again[1]["threshold"] == 14.0


def test_deep_requests_are_trained(spark, tmp_path):
    write_points(spark, tmp_path, [(i, "d", [float(i), float(i % 3)], i % 2) for i in range(12)])
    spark.createDataFrame([(1, "d", 63, None, DAY)], FIT_REQUESTS_SCHEMA).write.parquet(
        f"{tmp_path}/fit_requests.parquet")
    nodes = training.fit_tree_per_request(spark, str(tmp_path)).collect()
    assert {r["request_id"] for r in nodes} == {1} and len(nodes) > 1
    assert training.root_split_per_request(spark, str(tmp_path)).count() == 1


def test_rare_and_heavy_values_decide_the_approximate_threshold(spark):
    rows = [([0.0], 1, 1.0)] * 2 + [([1.0], 0, 1.0)] * 500 + [([2.0], 1, 1e6)]
    df = points_df(spark, rows)
    found, best = splits.approx_best_threshold(df).first(), splits.best_threshold(df).first()
    assert abs(found["gain"] - best["gain"]) <= 0.01
    rare = points_df(spark, [([0.0], 1, 1.0)] * 2 + [([1.0], 0, 1.0)] * 500)
    assert splits.approx_best_threshold(rare).first()["threshold"] == 0.0


def test_small_counts_are_exact(spark):
    rows = points_df(spark, [([float(i % n) for n in range(1, 60)], 0, 1.0) for i in range(120)])
    counts = splits.approx_candidate_counts(rows).collect()
    assert {r["feature_index"]: r["approx_candidates"] for r in counts} == {i: i + 1.0 for i in range(59)}


def test_streamed_counts_use_labels_loaded_later(spark, tmp_path):
    folder, out = str(tmp_path / "tables"), str(tmp_path / "out")

    def predict(ids):
        spark.createDataFrame([(i, 1, 1, DAY) for i in ids], PREDICTIONS_SCHEMA).coalesce(1).write.mode(
            "append").parquet(f"{folder}/predictions.parquet")

    write_points(spark, folder, [(i, "d", [1.0], 1) for i in range(5)])
    predict(range(10))
    assert jobs.streaming_confusion_counts(spark, folder, out).first()["tp"] == 5
    write_points(spark, folder, [(i, "d", [1.0], 1) for i in range(5, 15)])
    predict(range(10, 15))
    streamed = jobs.streaming_confusion_counts(spark, folder, out).collect()
    assert streamed[0]["tp"] == 15
    assert streamed == evaluation.evaluate_predictions(spark, folder).select(streamed[0].__fields__).collect()


def test_streamed_counts_follow_answers_that_change(spark, tmp_path):
    """Rescored, repeated and late answers, and labels that come last, over several batches."""
    folder, out = str(tmp_path / "tables"), str(tmp_path / "out")
    hours = [DAY + dt.timedelta(hours=h) for h in range(4)]
    batches = [[(1, 1, 0, hours[1]), (2, 1, 1, hours[1]), (7, 1, 1, hours[0])],
               [(1, 1, 1, hours[2]), (1, 1, 0, hours[1]), (2, 1, 0, hours[0]), (2, 2, None, hours[0])],
               [(1, 1, None, hours[3]), (2, 1, 1, hours[1]), (7, 1, 0, hours[2]), (7, 1, 1, hours[1])]]
    write_points(spark, folder, [(1, "d", [1.0], 1), (2, "d", [1.0], 0)])
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, PREDICTIONS_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{folder}/predictions.parquet")
        if i == 2:
            write_points(spark, folder, [(7, "d", [1.0], 0), (1, "d", [1.0], 1)])
        streamed = jobs.streaming_confusion_counts(spark, folder, out)
        expected = evaluation.evaluate_predictions(spark, folder).select(streamed.columns)
        assert table(streamed.collect()) == table(expected.collect())
