"""Training requests against the brute-force learner; approximate searches within their bounds."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from infogrove.operators import points as pts, splits
from infogrove.plans import reports, training
from infogrove.sources.tables import read_table
from tests import brute_force


def _clean_by_dataset(spark, folder):
    clean = pts.validate_points(read_table(spark, folder, "points")).collect()
    by_dataset = {}
    for r in clean:
        by_dataset.setdefault(r.dataset, []).append((list(r.features), r.target, r.weight))
    return by_dataset


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_request_trees_match_brute_force(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    by_dataset = _clean_by_dataset(spark, folder)
    requests = {r.request_id: r for r in read_table(spark, folder, "fit_requests").collect()}
    got = {}
    for r in training.fit_tree_per_request(spark, folder).collect():
        got.setdefault(r.request_id, {})[r.node_id] = (
            r.depth, r.feature_index, r.threshold, r.value, r.n_rows, r.n_positive,
            None if r.gain is None else round(r.gain, 9))
    expected = {}
    for rid, req in requests.items():
        rows = by_dataset.get(req.dataset)
        if not rows:
            continue
        width = len(rows[0][0])
        excluded = set(req.excluded_features or [])
        if any(i is None or i < 0 or i >= width for i in excluded):
            continue
        depth = 4 if req.max_depth is None else req.max_depth
        tree = brute_force.fit(rows, depth, excluded)
        expected[rid] = {k: v[:6] + (None if v[6] is None else round(v[6], 9),)
                         for k, v in tree.items()}
    assert got == expected

    roots = {r.request_id: r for r in training.root_split_per_request(spark, folder).collect()}
    split_roots = {rid: t[1] for rid, t in expected.items() if t[1][1] is not None}
    assert set(roots) == set(split_roots)
    for rid, node in split_roots.items():
        assert (roots[rid].feature_index, roots[rid].threshold) == (node[1], node[2])
        assert round(roots[rid].gain, 9) == node[6]


def test_approx_candidates_within_five_percent(spark, small):
    exact = {(r.dataset, r.feature_index): (r.n_candidates, r.n_rows)
             for r in reports.split_candidate_counts(spark, small).collect()}
    approx = reports.approx_candidate_counts(spark, small).collect()
    assert {(r.dataset, r.feature_index) for r in approx} == set(exact)
    for r in approx:
        n, rows = exact[(r.dataset, r.feature_index)]
        assert abs(r.approx_candidates - n) <= 0.05 * n
        assert r.n_rows == rows


def test_approx_best_threshold_within_bound(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    clean = reports.clean_points(spark, folder)
    table = splits.scored(splits.candidate_table(clean, ["dataset"]))
    gains = {(r.dataset, r.feature_index, r.threshold): (r.gain, r.right_rows)
             for r in table.select("dataset", "feature_index", "threshold", "gain",
                                   "right_rows").collect()}
    best = {}
    for (d, f, _), (g, right) in gains.items():
        if right > 0:
            best[(d, f)] = max(best.get((d, f), float("-inf")), g)
    approx = reports.approx_best_threshold(spark, folder).collect()
    assert {(r.dataset, r.feature_index) for r in approx} == set(best)
    for r in approx:
        exact_gain, right = gains[(r.dataset, r.feature_index, r.threshold)]
        assert right > 0
        assert abs(r.gain - exact_gain) <= 1e-6
        assert exact_gain >= best[(r.dataset, r.feature_index)] - 0.01


def test_approx_best_threshold_on_uneven_values(spark):
    """Values across all magnitudes, one crowded spot, heavy single rows, and a feature without weight."""
    draw, rows = random.Random(3), []
    for i in range(6000):
        wide = draw.choice([-1, 1]) * 10.0 ** draw.uniform(-300, 300)
        crowded = 1 + draw.randrange(1 << 20) * 2.0 ** -52 if i % 50 else draw.uniform(-5, 5)
        label = int((crowded > 1 + 2.0 ** -33) != (draw.random() < 0.2))
        rows.append(("a", [wide, crowded, float(i % 2), 7.0], label, 500.0 if i % 997 == 0 else draw.random()))
    rows += [("b", [float(i), 1.0, 0.0, -float(i)], i % 2, 0.0) for i in range(5)]
    points = spark.createDataFrame(rows, "dataset string, features array<double>, target int, weight double")
    exact = {(r.dataset, r.feature_index, r.threshold): r.gain for r in splits.scored(
        splits.candidate_table(points, ["dataset"])).where("right_rows > 0").collect()}
    found = splits.approx_best_threshold(points).collect()
    assert {(r.dataset, r.feature_index) for r in found} == {k[:2] for k in exact}
    for r in found:
        gain = exact[r.dataset, r.feature_index, r.threshold]
        if r.dataset == "b":
            assert r.gain is None and gain is None
        else:
            assert r.gain == pytest.approx(gain, abs=1e-9)
            assert gain >= max(g for k, g in exact.items() if k[:2] == ("a", r.feature_index)) - 0.01


def test_rejected_requests_have_reasons(spark, odd):
    out = f"{spark.conf.get('spark.checkpoint.dir')}/requests-test"
    training.fit_tree_per_request(spark, odd, out)
    rejected = spark.read.parquet(f"{out}/rejected")
    reasons = {r.reason for r in rejected.collect()}
    assert reasons <= set(training.REQUEST_REJECTIONS)
    assert rejected.where(F.col("reason").isNull()).count() == 0
    assert rejected.count() > 0
