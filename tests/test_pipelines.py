"""End-to-end jobs against a plain-Python rerun of the same steps."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from infogrove.operators import points as pts
from infogrove.plans import loading, training
from infogrove.sources.tables import read_table
from tests import brute_force


def route(tree: dict, features) -> int | None:
    node = 1
    while True:
        depth, f, thr, value = tree[node][:4]
        if f is None:
            return value
        x = features[f] if features is not None and 0 <= f < len(features) else None
        go_right = x is not None and not math.isnan(x) and x > thr
        node = 2 * node + (1 if go_right else 0)


def metrics(pairs):
    c = Counter(pairs)
    tp, fp, tn, fn = c[(1, 1)], c[(0, 1)], c[(0, 0)], c[(1, 0)]
    return (tp, fp, tn, fn, tp / (tp + fp) if tp + fp else None, tp / (tp + fn) if tp + fn else None)


def close(a, b):
    return a == b or (a is not None and b is not None and abs(a - b) < 1e-9)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_fit_and_score_and_evaluate(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    points = read_table(spark, folder, "points")
    clean = pts.validate_points(points).collect()
    by_dataset = {}
    for r in clean:
        by_dataset.setdefault(r.dataset, []).append(r)
    trees = {d: brute_force.fit([(list(r.features), r.target, r.weight) for r in rows])
             for d, rows in by_dataset.items()}

    scored = {r.point_id: (r.dataset, r.prediction)
              for r in training.fit_and_score(spark, folder).collect()}
    distinct = pts.distinct_points(points).collect()
    expected = {r.point_id: (r.dataset, route(trees[r.dataset], r.features))
                for r in distinct if r.dataset in trees}
    assert scored == expected

    report = {r.dataset: r for r in training.fit_and_evaluate_points(spark, folder).collect()}
    assert set(report) == set(by_dataset)
    for d, rows in by_dataset.items():
        m = metrics([(r.target, route(trees[d], r.features)) for r in rows])
        got = report[d]
        assert (got.n_rows, got.n_nodes) == (len(rows), len(trees[d]))
        assert (got.tp, got.fp, got.tn, got.fn) == m[:4]
        assert close(got.precision, m[4]) and close(got.recall, m[5])


def test_train_and_evaluate(spark, odd):
    good = loading.load_labeled_text(spark, odd).collect()
    counts = {}
    for r in good:
        counts.setdefault(r.dataset, Counter())[len(r.features)] += 1
    width = {d: min(c, key=lambda n: (-c[n], n)) for d, c in counts.items()}
    kept = {}
    for r in good:
        if r.target in (0, 1) and len(r.features) == width[r.dataset] \
                and not any(math.isnan(x) for x in r.features):
            kept.setdefault(r.dataset, []).append((list(r.features), r.target, 1.0))
    report = {r.dataset: r for r in loading.train_and_evaluate(spark, odd).collect()}
    assert set(report) == set(kept)
    for d, rows in kept.items():
        tree = brute_force.fit(rows)
        m = metrics([(t, route(tree, f)) for f, t, _ in rows])
        got = report[d]
        assert got.n_rows == len(rows)
        assert (got.tp, got.fp, got.tn, got.fn) == m[:4]
        assert close(got.precision, m[4]) and close(got.recall, m[5])


def test_tree_profiles(spark, small):
    clean = pts.validate_points(read_table(spark, small, "points")).collect()
    by_dataset = {}
    for r in clean:
        by_dataset.setdefault(r.dataset, []).append((list(r.features), r.target, r.weight))
    trees = {d: brute_force.fit(rows) for d, rows in by_dataset.items()}
    gains, depths = {}, {}
    for d, tree in trees.items():
        for node_id, (depth, f, _, _, n, _, gain) in tree.items():
            key = (d, depth)
            nodes, leaves, rows, leaf_rows = depths.get(key, (0, 0, 0, 0))
            depths[key] = (nodes + 1, leaves + (f is None), rows + n,
                           leaf_rows + (n if f is None else 0))
            if f is not None:
                k, g, first, split_rows = gains.get((d, f), (0, 0.0, 99, 0))
                gains[(d, f)] = (k + 1, g + gain, min(first, depth), split_rows + n)
    got = {(r.dataset, r.feature_index): (r.n_splits, round(r.total_gain, 9), r.first_depth,
                                          r.n_rows_split)
           for r in training.feature_gain_profile(spark, small).collect()}
    assert got == {k: (v[0], round(v[1], 9), v[2], v[3]) for k, v in gains.items()}
    got = {(r.dataset, r.depth): (r.n_nodes, r.n_leaves, r.n_rows, r.n_rows_leaf)
           for r in training.tree_depth_profile(spark, small).collect()}
    assert got == depths


def test_merge_is_idempotent(spark, odd):
    from infogrove.plans import evaluation
    from infogrove.session import run_folder
    out = run_folder(spark, "merge_test")
    preds = read_table(spark, odd, "predictions")
    first = evaluation.merge_into_current(spark, preds.limit(3000), None, f"{out}/v1")
    second = evaluation.merge_into_current(spark, preds, f"{out}/v1", f"{out}/v2")
    third = evaluation.merge_into_current(spark, preds.orderBy(F.rand(3)), f"{out}/v2", f"{out}/v3")
    whole = evaluation.merge_predictions(spark, odd)
    rows = sorted(map(tuple, whole.collect()))
    assert first.count() <= len(rows)
    assert sorted(map(tuple, second.collect())) == rows
    assert sorted(map(tuple, third.collect())) == rows


def test_validate_points_writes_both_tables(spark, small):
    from infogrove.plans import reports
    from infogrove.session import run_folder
    out = run_folder(spark, "validate_test")
    clean = reports.validate_points(spark, small, out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    distinct = pts.distinct_points(read_table(spark, small, "points")).count()
    assert clean.count() + quarantine.count() == distinct
    assert {r.reason for r in quarantine.collect()} <= set(pts.POINT_RULES)


def test_leaf_purity_and_agreement(spark, small):
    clean = pts.validate_points(read_table(spark, small, "points")).collect()
    by_dataset = {}
    for r in clean:
        by_dataset.setdefault(r.dataset, []).append(r)
    fitted = {d: brute_force.fit([(list(r.features), r.target, r.weight) for r in rows])
              for d, rows in by_dataset.items()}
    leaves = {(d, k): (v[3], v[4], v[5], abs(2 * v[5] - v[4]))
              for d, t in fitted.items() for k, v in t.items() if v[1] is None}
    got = {(r.dataset, r.leaf_id): (r.value, r.n_rows, r.n_positive, r.margin)
           for r in training.leaf_purity_report(spark, small).collect()}
    assert got == leaves

    stored = {}
    for r in read_table(spark, small, "trees").collect():
        stored.setdefault((r.tree_id, r.dataset), {})[r.node_id] = (None, r.feature_index,
                                                                    r.threshold, r.value)
    expected = {}
    for (tree_id, dataset), nodes in stored.items():
        rows = by_dataset.get(dataset, [])
        if not rows:
            continue
        n, compared, agree = 0, 0, 0
        for r in rows:
            n += 1
            p = route_stored(nodes, r.features)
            if p in (0, 1):
                compared += 1
                agree += p == route(fitted[dataset], r.features)
        expected[tree_id] = (n, compared, agree)
    got = {r.tree_id: (r.n_rows, r.n_compared, r.n_agree)
           for r in training.stored_vs_fitted_agreement(spark, small).collect()}
    assert got == expected


def route_stored(nodes: dict, features):
    """Route through a stored tree that may miss nodes (None when the route ends)."""
    node = 1
    while node in nodes:
        _, f, thr, value = nodes[node]
        if f is None:
            return value
        x = features[f] if 0 <= f < len(features) else None
        node = 2 * node + (1 if x is not None and not math.isnan(x) and x > thr else 0)
    return None
