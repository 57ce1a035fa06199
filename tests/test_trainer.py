"""The Spark learner against a brute-force learner, and its invariances."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from infogrove.operators import points as pts
from infogrove.plans import training
from infogrove.plans.trainer import TreeSpec, fit_trees
from infogrove.session import run_folder
from infogrove.sources.tables import read_table
from tests import brute_force
from tests.helpers import fit, points_df, render


def as_brute(nodes: dict) -> dict:
    return {k: (r.depth, r.feature_index, r.threshold, r.value, r.n_rows, r.n_positive,
                None if r.gain is None else round(r.gain, 9)) for k, r in nodes.items()}


def brute(rows, depth=4, excluded=()):
    out = brute_force.fit(rows, depth, excluded)
    return {k: v[:6] + (None if v[6] is None else round(v[6], 9),) for k, v in out.items()}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_fit_tree_matches_brute_force(spark, data_root, sample):
    folder = f"{data_root}/{sample}"
    nodes = training.fit_tree(spark, folder).collect()
    clean = pts.validate_points(read_table(spark, folder, "points")).collect()
    by_dataset = {}
    for r in clean:
        by_dataset.setdefault(r.dataset, []).append((list(r.features), r.target, r.weight))
    got = {}
    for r in nodes:
        got.setdefault(r.dataset, {})[r.node_id] = r
    assert set(got) == set(by_dataset)
    for dataset, rows in by_dataset.items():
        assert as_brute(got[dataset]) == brute(rows), dataset


# Small random inputs: few distinct values so that ties, constant features and
# duplicate rows are common; weights are whole or half numbers, zero included.
point = st.tuples(st.lists(st.sampled_from([-1.0, 0.0, 0.5, 2.0, 3.0]), min_size=3, max_size=3),
                  st.sampled_from([0, 1]), st.sampled_from([0.0, 0.5, 1.0, 2.0]))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(point, min_size=1, max_size=14), depth=st.integers(0, 3),
       excluded=st.sets(st.integers(0, 2), max_size=2))
def test_random_inputs_match_brute_force(spark, rows, depth, excluded):
    assert as_brute(fit(spark, rows, depth, excluded)) == brute(rows, depth, excluded)


def test_bucketed_search_gives_the_same_tree(spark):
    rng = random.Random(5)
    rows = [([rng.randint(0, 40) / 4, rng.random(), float(rng.randint(0, 3))],
             rng.randint(0, 1), float(rng.randint(1, 3))) for _ in range(300)]
    plain = fit(spark, rows)
    bucketed = fit(spark, rows, rows_per_bucket=10)
    assert as_brute(plain) == as_brute(bucketed) == brute(rows)


def test_invariances(spark):
    rng = random.Random(11)
    rows = [([float(rng.randint(0, 9)), float(rng.randint(0, 5))], int(rng.random() < 0.4), 1.0)
            for _ in range(120)]
    base = fit(spark, rows)
    shuffled = rows[:]
    rng.shuffle(shuffled)
    assert render(fit(spark, shuffled)) == render(base)
    scaled = [(f, t, 4.0 * w) for f, t, w in rows]
    assert render(fit(spark, scaled)) == render(base)
    for node_id, node in base.items():
        if node.feature_index is not None:
            left, right = base[2 * node_id], base[2 * node_id + 1]
            assert left.n_rows + right.n_rows == node.n_rows
            assert left.n_positive + right.n_positive == node.n_positive
        path, k = [], node_id
        while k > 1:
            k //= 2
            path.append(base[k].feature_index)
        assert len(path) == len(set(path))


def test_fit_resumes_from_saved_levels(spark):
    import os
    from infogrove.plans.trainer import TreeSpec, fit_trees
    from infogrove.session import run_folder
    from tests.helpers import points_df
    rng = random.Random(2)
    rows = [([float(rng.randint(0, 6)), float(rng.randint(0, 4)), rng.random()],
             int(rng.random() < 0.5), 1.0) for _ in range(150)]
    df = points_df(spark, rows)
    work = run_folder(spark, "resume_test")
    specs = {"d": TreeSpec(4, 3)}
    full = sorted(map(tuple, fit_trees(df, specs, "dataset", work).collect()))
    saved = sorted(os.listdir(f"{work}/progress".replace("file:", "")))
    assert len([d for d in saved if d.startswith("depth=")]) >= 2
    again = sorted(map(tuple, fit_trees(df, specs, "dataset", work).collect()))
    assert again == full
    other = sorted(map(tuple, fit_trees(df, {"d": TreeSpec(2, 3)}, "dataset", work).collect()))
    assert other != full and max(r[2] for r in other) <= 2


def test_partition_count_does_not_change_the_tree(spark):
    from infogrove.plans.trainer import TreeSpec, fit_trees
    from infogrove.session import run_folder
    from tests.helpers import points_df
    rng = random.Random(9)
    rows = [([float(rng.randint(0, 8)), rng.random(), float(rng.randint(0, 2))],
             int(rng.random() < 0.45), float(rng.randint(0, 2))) for _ in range(200)]
    df = points_df(spark, rows)
    trees = [sorted(map(tuple, fit_trees(df.repartition(n), {"d": TreeSpec(4, 3)}, "dataset",
                                         run_folder(spark, "partitions_test")).collect()))
             for n in (1, 7)]
    assert trees[0] == trees[1]


@pytest.mark.parametrize("rows, excluded, message", [
    ([([1, 2], 1, 1), ([1], 0, 1)], (), "1 to 2 features"),
    ([([1, 2], 1, 1), ([1, None], 0, 1)], (), "bad_element"),
    ([([1, 2], 1, 1), ([1, float("nan")], 0, 1)], (), "bad_element"),
    ([([1, 2], 1, 1), (None, 0, 1)], (), "features_missing"),
    ([([1, 2], 2, 1)], (), "bad_target"),
    ([([1, 2], 1, -1)], (), "bad_weight"),
    ([([1, 2], 1, 1)], (2,), "excluded features"),
    ([([1, 2], 1, 1)], (-1,), "excluded features"),
])
def test_unusable_input_is_named(spark, rows, excluded, message):
    with pytest.raises(ValueError, match=message):
        fit(spark, rows, excluded=excluded)


def test_no_rows_is_an_error(spark):
    with pytest.raises(ValueError, match="no rows"):
        fit_trees(points_df(spark, []), {"d": TreeSpec(4, 2)}, "dataset", run_folder(spark, "test_fit"))
