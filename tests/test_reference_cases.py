"""The learner's documented behaviour on tiny hand-written inputs.

Covers prediction with hand-built trees, entropy, the threshold search, tree
growth, metrics, branch entropy and feed-line parsing, plus edge cases:
constant features, zero-gain splits, weights that must not vote, NaN and null
routing, and zero denominators.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from infogrove.operators import impurity, metrics, routing, splits
from infogrove.sources import text
from tests.helpers import fit, points_df, render

SHARED_TREE = [(1, 0, 0.0, None), (2, None, None, -1), (3, None, None, 1)]


def nodes_df(spark, nodes, tree_id=1):
    return spark.createDataFrame(
        [(tree_id, n, f, t, v) for n, f, t, v in nodes],
        "tree_id bigint, node_id bigint, feature_index int, threshold double, value int")


def predict(spark, nodes, features_list):
    rows = spark.createDataFrame([(i, 1, f) for i, f in enumerate(features_list)],
                                 "row_id int, tree_id bigint, features array<double>")
    out = routing.route(rows, nodes_df(spark, nodes), ["tree_id"], 3)
    return [r.prediction for r in out.orderBy("row_id").collect()]


def test_single_leaf_predicts_its_value(spark):
    assert predict(spark, [(1, None, None, -1)], [[5.0], [-5.0]]) == [-1, -1]


def test_hand_built_node(spark):
    assert predict(spark, SHARED_TREE, [[1.0], [2.0], [3.0], [-1.0], [-2.0], [-3.0]]) == \
        [1, 1, 1, -1, -1, -1]


def test_equal_nan_and_null_go_left(spark):
    assert predict(spark, SHARED_TREE, [[0.0], [float("nan")], [None], None, []]) == \
        [-1, -1, -1, -1, -1]


def test_missing_node_predicts_null(spark):
    assert predict(spark, [(1, 0, 0.0, None), (2, None, None, 0)], [[1.0], [0.0]]) == [None, 0]


def entropy_of(spark, pairs):
    df = points_df(spark, [([], t, w) for t, w in pairs])
    return impurity.entropy(df).first()["entropy"]


@pytest.mark.parametrize("pairs, expected", [
    ([(0, 1)] * 7, 0.0),
    ([(1, 1)] * 7, 0.0),
    ([(1, 1), (0, 1), (1, 1), (0, 1)], 1.0),
    ([(1, 1), (0, 1), (1, 1)], 0.9182958),
    ([(1, 1), (0, 2), (1, 1)], 1.0),
    ([(1, 1), (0, 2)], 0.9182958),
])
def test_entropy(spark, pairs, expected):
    got = entropy_of(spark, pairs)
    assert got == pytest.approx(expected, abs=1e-4)
    if expected == 0.0:
        assert str(got) == "0.0"


def test_entropy_of_zero_weight_is_null(spark):
    assert entropy_of(spark, [(0, 0), (1, 0)]) is None


T_CASES = [
    ([([0], 0, 1), ([1], 1, 1), ([0], 0, 1), ([1], 1, 1)], 0.0, 1.0, 1.0),
    ([([1], 0, 1), ([0], 1, 1)], 0.0, 1.0, 1.0),
    ([([0], 0, 1), ([1], 1, 1), ([2], 1, 1)], 0.0, 1.0, 0.918296),
    ([([0], 0, 1), ([1], 0, 1), ([2], 1, 2)], 1.0, 1.0, 1.0),
    ([([0], 0, 1), ([1], 1, 1), ([2], 0, 1)], 0.0, 0.3333, 0.251629),
]


@pytest.mark.parametrize("rows, threshold, fixed_gain, true_gain", T_CASES)
def test_best_threshold(spark, rows, threshold, fixed_gain, true_gain):
    df = points_df(spark, rows)
    fixed = splits.best_threshold(df, ["dataset"], parent_entropy=1.0).first()
    assert fixed.threshold == threshold
    assert fixed.gain == pytest.approx(fixed_gain, abs=1e-4)
    true = splits.best_threshold(df, ["dataset"]).first()
    assert true.threshold == threshold
    assert true.gain == pytest.approx(true_gain, abs=1e-6)


def test_candidate_table_keeps_the_largest_value(spark):
    df = points_df(spark, [([0], 0, 1), ([1], 1, 1), ([2], 0, 1)])
    cands = splits.split_candidates(df).orderBy("threshold").collect()
    assert [(r.threshold, r.left_zeros, r.left_ones, r.right_zeros, r.right_ones)
            for r in cands] == [(0.0, 1, 0, 1, 1), (1.0, 1, 1, 1, 0), (2.0, 2, 1, 0, 0)]
    gains = splits.split_gains(df).orderBy("threshold").collect()
    assert [round(r.split_entropy, 6) for r in gains] == [0.666667, 0.666667, 0.918296]
    assert [round(r.gain, 6) for r in gains] == [0.251629, 0.251629, 0.0]


def test_negative_zero_is_zero(spark):
    df = points_df(spark, [([-0.0], 0, 1), ([0.0], 1, 1), ([1.0], 0, 1)])
    dist = splits.feature_distribution(df).orderBy("threshold").collect()
    assert [(r.threshold, r.n_rows) for r in dist] == [(0.0, 2), (1.0, 1)]
    assert str(dist[0].threshold) == "0.0"


G3 = [([0], 0, 1), ([1], 0, 1), ([2], 1, 1)]
XOR = [([0, 0], 0, 1), ([1, 0], 1, 1), ([0, 1], 1, 1), ([1, 1], 0, 1)]
G8 = [([1, 1, 1, 1], 1, 1), ([1, 1, 0, 1], 1, 1), ([1, 1, 0, 0], 1, 1), ([0, 1, 0, 0], 1, 1),
      ([0, 0, 0, 0], 0, 1), ([0, 1, 0, 1], 1, 1), ([1, 0, 1, 1], 0, 1)]


@pytest.mark.parametrize("rows, depth, excluded, expected", [
    ([([0], 0, 1), ([1], 0, 1), ([2], 0, 1)], 2, (), "0"),
    ([([0], 1, 1), ([1], 1, 1), ([2], 1, 1)], 2, (), "1"),
    (G3, 0, (), "0"),
    ([([0], 0, 1), ([1], 1, 1), ([2], 1, 1)], 0, (), "1"),
    (G3, 1, (0,), "0"),
    (G3, 4, (), "(f0 <= 1 ? 0 : 1)"),
    (XOR, 4, (), "(f0 <= 0 ? (f1 <= 0 ? 0 : 1) : (f1 <= 0 ? 1 : 0))"),
    (G8, 4, (), "(f1 <= 0 ? 0 : 1)"),
    ([([5], 0, 1), ([5], 1, 1)], 4, (), "0"),
    ([([7] + f, t, w) for f, t, w in XOR], 4, (),
     "(f1 <= 0 ? (f2 <= 0 ? 0 : 1) : (f2 <= 0 ? 1 : 0))"),
    ([([0], 0, 1), ([1], 1, 1), ([2], 0, 1)], 4, (), "(f0 <= 0 ? 0 : 0)"),
    ([([0], 0, 1), ([1], 0, 1), ([2], 1, 10)], 0, (), "0"),
    ([([0], 0, 1), ([1], 1, 1), ([2], 0, 5)], 4, (), "(f0 <= 1 ? 0 : 0)"),
])
def test_tree_growth(spark, rows, depth, excluded, expected):
    assert render(fit(spark, rows, depth, excluded)) == expected


def test_tree_statistics(spark):
    nodes = fit(spark, G8)
    assert nodes[1].gain == pytest.approx(0.863121, abs=1e-6)
    assert (nodes[1].n_rows, nodes[1].n_positive, nodes[1].depth) == (7, 5, 0)
    assert nodes[2].value == 0 and nodes[2].gain is None and nodes[2].feature_index is None
    weighted = fit(spark, [([0], 0, 1), ([1], 1, 1), ([2], 0, 5)])
    assert weighted[1].gain == pytest.approx(0.305958, abs=1e-6)


def test_confusion_and_ratios(spark):
    pairs = spark.createDataFrame(
        [(1, t, p) for t, p in [(1, 1), (1, 1), (1, 0), (1, 0), (0, 1), (0, 0), (1, -1)]],
        "m int, target int, prediction int")
    r = metrics.classification_metrics(pairs, ["m"]).first()
    assert (r.tp, r.fp, r.tn, r.fn) == (2, 1, 1, 2)
    assert r.precision == pytest.approx(2 / 3) and r.recall == pytest.approx(0.5)
    none = spark.createDataFrame([(1, 1, 0), (1, 0, 0)], "m int, target int, prediction int")
    r = metrics.classification_metrics(none, ["m"]).first()
    assert r.precision is None and r.recall == 0.0


def test_branch_entropy_terms(spark):
    df = spark.createDataFrame([("d", "a", 0, 1.0), ("d", "b", 1, 1.0), ("d", "b", 0, 1.0)],
                               "dataset string, segment string, target int, weight double")
    got = {r.segment: r.term for r in impurity.branch_entropy(df).collect()}
    assert got["a"] == 0.0 and got["b"] == pytest.approx(2 / 3)
    cond = impurity.conditional_entropy(impurity.branch_entropy(df)).first()
    assert cond.conditional_entropy == pytest.approx(2 / 3) and cond.n_branches == 2


def test_feed_lines_parse(spark):
    lines = spark.createDataFrame(
        [(1, "1\t0.5\t2"), (2, "0\t-1\t3e0"), (3, "1\tabc"), (4, "   "), (5, "﻿1\t+inf\r"),
         (6, "yes\t1"), (7, "1"), (8, "1\t1\t"), (9, "2147483648\t1"), (10, " +1 \t -NaN ")],
        "line_id long, line string").withColumn("dataset", F.lit("d"))
    parsed = {r.line_id: r for r in text.parse_fields(lines).collect()}
    assert (parsed[1].features, parsed[1].target) == ([0.5, 2.0], 1)
    assert (parsed[2].features, parsed[2].target) == ([-1.0, 3.0], 0)
    assert parsed[3].reason == "bad_feature" and parsed[3].features is None
    assert parsed[4].blank and parsed[4].reason is None
    assert parsed[5].features == [float("inf")] and parsed[5].target == 1
    assert parsed[6].reason == "bad_target"
    assert parsed[7].reason == "no_features"
    assert parsed[8].reason == "bad_feature"
    assert parsed[9].reason == "bad_target"
    assert parsed[10].target == 1 and str(parsed[10].features) == "[nan]"
    rows = {r.line_id for r in text.read_labeled_tsv(lines).collect()}
    assert rows == set(range(1, 11)) - {4}


def test_text_files_round_trip(spark):
    import os
    import tempfile
    folder = tempfile.mkdtemp(prefix="infogrove-text-")
    # Made-up feed lines for the test, including a bad one and a blank one.
    with open(os.path.join(folder, "chunk-1.tsv"), "w") as f:
        f.write("1\t0.5\t2\n0\t-1\t3e0\n\n1\tabc\n")
    good, bad = text.points_from_text_files(spark, folder)
    rows = sorted((r.target, r.features, r.weight) for r in good.collect())
    assert rows == [(0, [-1.0, 3.0], 1.0), (1, [0.5, 2.0], 1.0)]
    assert [(r.line, r.reason) for r in bad.collect()] == [("1\tabc", "bad_feature")]
    assert all(r.file_name.endswith("chunk-1.tsv") for r in good.collect())


def test_month_is_utc_whatever_the_session_zone(spark):
    import datetime
    utc = datetime.timezone.utc
    df = spark.createDataFrame(
        [("d", 0, 1.0, datetime.datetime(2026, 1, 31, 23, 30, tzinfo=utc)),
         ("d", 1, 2.0, datetime.datetime(2026, 2, 1, 0, 30, tzinfo=utc))],
        "dataset string, target int, weight double, observed_at timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/New_York", "Asia/Tokyo"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = {(r.month, r.target) for r in impurity.class_weights_by_month(df).collect()}
            assert got == {("2026-01", 0), ("2026-02", 1)}, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
