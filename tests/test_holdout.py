"""Trees judged on unseen points, against the plain-Python learner on the same tables."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from infogrove.operators import metrics, points as pts
from infogrove.plans import explaining, holdout, scoring
from infogrove.sources.tables import read_table
from tests import brute_force

CUTOFF = datetime(2026, 5, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def clean(spark, folder):
    by_dataset = defaultdict(list)
    for r in pts.validate_points(read_table(spark, folder, "points")).collect():
        by_dataset[r.dataset].append(r)
    return by_dataset


def grow(points, depth=4, excluded=()):
    return brute_force.fit([(list(p.features), p.target, p.weight) for p in points], depth, excluded) if points else None


def leaf(tree, features, depth=99):
    """(answer, rows, positive rows) of the node that a point reaches, no deeper than ``depth``."""
    at = 1
    while tree[at][1] is not None and tree[at][0] < depth:
        at = 2 * at + (features[tree[at][1]] > tree[at][2])
    n, positive = tree[at][4:6]
    return int(2 * positive > n), n, positive


def right(tree, points, depth=99):
    return sum(leaf(tree, p.features, depth)[0] == p.target for p in points)


def test_choose_tree_depth(spark, folder, clean, tmp_path):
    got = {(r.dataset, r.max_depth): (r.n_rows, r.n_correct, r.chosen) for r in
           holdout.choose_tree_depth(spark, folder, str(tmp_path)).collect()}
    want, chosen = {}, {}
    for dataset, points in clean.items():
        folds = [([p for p in points if p.point_id % 5 == f], grow([p for p in points if p.point_id % 5 != f], 6)) for f in range(5)]
        if any(own and tree is None for own, tree in folds):
            continue
        scores = [sum(right(tree, own, d) for own, tree in folds if own) for d in range(7)]
        chosen[dataset] = scores.index(max(scores))
        want |= {(dataset, d): (len(points), n, d == chosen[dataset]) for d, n in enumerate(scores)}
    assert got == want
    refitted = defaultdict(dict)
    for r in spark.read.parquet(f"{tmp_path}/trees").collect():
        refitted[r.dataset][r.node_id] = (r.depth, r.feature_index, r.threshold, r.value, r.n_rows, r.n_positive)
    assert refitted == {d: {k: v[:6] for k, v in grow(clean[d], depth).items()} for d, depth in chosen.items()}


def test_backtest_trees(spark, folder, clean):
    got = {(r.dataset, r.month): tuple(r)[2:8] for r in holdout.backtest_trees(spark, folder).collect()}
    want = {}
    for dataset, points in clean.items():
        for month in range(1, 8):
            start, end = datetime(2026, month, 1), datetime(2026, month + 1, 1)
            tree = grow([p for p in points if max(p.observed_at, p.loaded_at) < start])
            tested = [p for p in points if start <= p.observed_at < end]
            if tree and tested:
                pairs = [(p.target, leaf(tree, p.features)[0]) for p in tested]
                want[dataset, date(2026, month, 1)] = (tree[1][4], len(tested), *map(pairs.count, [(1, 1), (0, 1), (0, 0), (1, 0)]))
    assert got == want


def halves(points):
    return [p for p in points if max(p.observed_at, p.loaded_at) < CUTOFF], [p for p in points if p.observed_at >= CUTOFF]


def test_feature_ablation(spark, folder, clean):
    got = {(r.dataset, r.feature_index): tuple(r)[2:] for r in holdout.feature_ablation(spark, folder).collect()}
    want = {}
    for dataset, points in clean.items():
        training, tested = halves(points)
        if training and tested:
            full = grow(training)
            used = {node[1] for node in full.values()}
            for f in range(len(training[0].features)):
                without = grow(training, excluded=[f]) if f in used else full
                want[dataset, f] = (f in used, len(tested), right(full, tested), right(without, tested))
    assert got == want


def test_suspect_labels(spark, folder, clean):
    got = {r.point_id: (r.dataset, r.target, r.n_models, round(r.doubt, 9)) for r in holdout.suspect_labels(spark, folder).collect()}
    opinions = defaultdict(list)
    for r in metrics.current_predictions(read_table(spark, folder, "predictions")).collect():
        if r.prediction in (0, 1):
            opinions[r.point_id].append(r.prediction)
    want = {}
    for dataset, points in clean.items():
        for fold in range(5):
            tree = grow([p for p in points if p.point_id % 5 != fold])
            for p in (p for p in points if tree and p.point_id % 5 == fold):
                answer, n, positive = leaf(tree, p.features)
                said = opinions[p.point_id]
                if answer != p.target and said and p.target not in said:
                    want[p.point_id] = (dataset, p.target, len(said), round((n - positive if p.target else positive) / n, 9))
    assert got == want and all(doubt >= 0.5 for *_, doubt in got.values())


def test_promote_trees(spark, folder, clean, tmp_path):
    got = {r.dataset: tuple(r)[1:] for r in holdout.promote_trees(spark, folder, str(tmp_path)).collect()}
    defective = {r.tree_id for r in scoring.validate_trees(spark, folder).collect()}
    stored = defaultdict(dict)
    for r in read_table(spark, folder, "trees").collect():
        stored[r.tree_id][r.node_id] = r

    def answer(tree, features):
        at = 1
        while tree[at].feature_index is not None:
            value = features[tree[at].feature_index]
            at = 2 * at + (value > tree[at].threshold)
        return tree[at].value

    want = {}
    for dataset in {*clean, *(t[1].dataset for t in stored.values() if 1 in t)}:
        training, tested = halves(clean.get(dataset, []))
        scores = [(-sum(answer(t, p.features) == p.target for p in tested), False, k) for k, t in stored.items()
                  if k not in defective and t[1].dataset == dataset]
        fresh = right(grow(training), tested) if training else None
        if fresh is not None:
            scores.append((-fresh, True, None))
        if tested and scores:
            best = min(scores, key=lambda s: s[:2] + (s[2] or 0,))
            want[dataset] = (best[2], len(scores), len(tested), -best[0], fresh)
    assert got == want
    winners = spark.read.parquet(f"{tmp_path}/winners")
    assert {(r.dataset, r.tree_id) for r in winners.where("node_id = 1").collect()} == {(d, w[0]) for d, w in want.items()}


def test_choose_alert_cutoff(spark, folder, clean):
    got = {(r.dataset, r.cutoff): tuple(r)[2:] for r in holdout.choose_alert_cutoff(spark, folder).collect()}
    want = {}
    for dataset, points in clean.items():
        scores = []
        for f in range(5):
            own, tree = [p for p in points if p.point_id % 5 == f], grow([p for p in points if p.point_id % 5 != f])
            for p in own if tree else []:
                _, n, positive = leaf(tree, p.features)
                scores.append((positive / n, p.target))
        rows = {}
        for cutoff in {s for s, _ in scores}:
            tp, fp = (sum(s >= cutoff and t == label for s, t in scores) for label in (1, 0))
            fn, tn = (sum(s < cutoff and t == label for s, t in scores) for label in (1, 0))
            rows[cutoff] = (tp, fp, tn, fn, tp / (tp + fp), tp / (tp + fn) if tp + fn else None)
        best = max(rows, key=lambda c: (2 * rows[c][0] / (2 * rows[c][0] + rows[c][1] + rows[c][3]), c), default=None)
        want |= {(dataset, c): (*row, c == best) for c, row in rows.items()}
    assert got == want


def test_explain_predictions(spark, folder, clean):
    got = {r.point_id: tuple(r)[1:] for r in explaining.explain_predictions(spark, folder).collect()}
    want = {}
    for dataset, points in clean.items():
        tree = grow(points)
        for p in points:
            goes_right = {n: p.features[node[1]] > node[2] for n, node in tree.items() if node[1] is not None}
            own = 1
            while own in goes_right:
                own = 2 * own + goes_right[own]
            options = []
            for end, node in tree.items():
                if node[1] is None and node[3] != tree[own][3]:
                    way = [(end >> up, bool(end >> up - 1 & 1)) for up in range(1, node[0] + 1)]
                    changes = sorted(tree[n][1] for n, to_right in way if goes_right[n] != to_right)
                    options.append((len(changes), -node[4], end, changes))
            _, _, flip, changes = min(options, default=(None,) * 4)
            want[p.point_id] = (dataset, tree[own][3], own, flip, changes)
    assert got == want


def test_each_split_is_compared_once_per_point(spark):
    nodes = spark.createDataFrame(
        [("a", 1, 0, 2, 5.0, None, 9), ("a", 2, 1, 0, 1.0, None, 6), ("a", 3, 1, None, None, 1, 3),
         ("a", 4, 2, None, None, 0, 4), ("a", 5, 2, None, None, 1, 2), ("leaf", 1, 0, None, None, 0, 7)],
        "dataset string, node_id long, depth int, feature_index int, threshold double, value int, n_rows long")
    paths = explaining.leaf_paths(nodes)
    (row,) = paths.collect()
    assert [(s.feature_index, s.threshold) for s in row.splits] == [(0, 1.0), (2, 5.0)]
    points = spark.createDataFrame([(1, [0.0, 0.0, 0.0], 0), (2, [2.0, 0.0, 9.0], 1), (3, [0.0, 0.0, 9.0], 1), (4, [0.0] * 3, None)],
                                   "id int, features array<double>, prediction int").crossJoin(paths)
    flip = explaining.smallest_change(*map(F.col, ("features", "prediction", "leaves", "splits")))
    got = points.withColumn("flip", flip).select("id", "flip.leaf_id", "flip.changes").collect()
    assert sorted(map(tuple, got)) == [(1, 3, [2]), (2, 4, [0, 2]), (3, 4, [2]), (4, None, None)]


def test_prune_trees(spark, folder, clean):
    got = {(r.dataset, r.node_id): tuple(r)[2:] for r in holdout.prune_trees(spark, folder).collect()}
    want = {}
    for dataset, points in clean.items():
        tree = grow([p for p in points if p.point_id % 5], 10)

        def cut(at, tested):
            """Nodes of the pruned branch, and how many of ``tested`` it predicts rightly."""
            depth, feature, threshold, _, n, positive, _ = tree[at]
            answer = int(2 * positive > n)
            correct = sum(p.target == answer for p in tested)
            if feature is not None:
                low, n_low = cut(2 * at, [p for p in tested if p.features[feature] <= threshold])
                high, n_high = cut(2 * at + 1, [p for p in tested if p.features[feature] > threshold])
                if n_low + n_high > correct:
                    own = (depth, feature, threshold, None, n, positive, len(tested), n_low + n_high)
                    return {(dataset, at): own} | low | high, n_low + n_high
            return {(dataset, at): (depth, None, None, answer, n, positive, len(tested), correct)}, correct

        if tree:
            want |= cut(1, [p for p in points if p.point_id % 5 == 0])[0]
    assert got == want
