"""The search that reads single values only where the best split can lie, against the search of all values."""

from __future__ import annotations

import random
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infogrove.operators import narrowing, splits
from infogrove.plans import trainer
from infogrove.session import run_folder
from tests.helpers import points_df, table

INFINITE = float("inf")


def some_rows(n: int) -> list:
    """Labels that lean on the first feature; the others are noise, mostly one value, a flag and extremes."""
    rng = random.Random(3)
    rows = []
    for _ in range(n):
        x = rng.random()
        features = [x, rng.gauss(0, 1), rng.choice([0.0, -0.0, 0.0, rng.random()]), float(rng.randint(0, 1)),
                    rng.choice([-INFINITE, INFINITE, x])]
        rows.append((features, int(rng.random() < 0.3 + 0.4 * (x > 0.62)), rng.choice([0.0, 0.5, 1.0, 2.0])))
    return rows


def test_narrowed_search_finds_the_same_trees(spark, monkeypatch):
    rows = points_df(spark, some_rows(8000))
    specs = {f"{left_out}": trainer.TreeSpec(3, 5, frozenset(left_out), "d") for left_out in [(), (0,), (1, 4)]}

    def grown(direct_rows: int) -> list:
        monkeypatch.setattr(trainer, "DIRECT_ROWS", direct_rows)
        return table(trainer.fit_trees(rows, specs, "tree", run_folder(spark, "test_fit"), rows_key="dataset").collect())

    assert grown(0) == grown(1_000_000)


def test_few_values_are_read_singly(spark, monkeypatch):
    """Most values of a large group stay summed in bins, so what is shuffled hardly grows with the rows."""
    seen = []
    real = narrowing.values_in_bins
    monkeypatch.setattr(narrowing, "values_in_bins", lambda *a: seen.append(real(*a)) or seen[-1])
    rows = points_df(spark, some_rows(40_000)).selectExpr("dataset", "0 as slot", "features", "target", "weight").persist()
    quantiles = narrowing.value_quantiles(rows, "dataset", {"d": 40_000}, {"d": 5})
    regions = narrowing.open_regions([("d", frozenset(), 40_000)], quantiles, {"d": 5})
    best = narrowing.best_splits(rows.drop("dataset"), regions, [(0, [], 0)], 2_000_000).first()
    assert (best.feature_index, round(best.threshold, 2)) == (0, 0.62)
    assert seen[0].count() < 40_000 * 5 / 20
    assert splits.best_split(rows).first()[1:3] == best[2:4]


def test_a_common_value_has_a_bin_of_its_own():
    quantiles = np.array([0.0, 1.0, 1.0, 1.0, 2.0, 3.0, 4.0])
    assert narrowing.bin_ends(quantiles, 8).tolist() == [0.0, np.nextafter(1.0, 0.0), 1.0, 2.0, 3.0, 4.0]
    assert narrowing.bin_ends(None, 8).tolist() == []


def test_trees_on_parts_of_shared_rows(spark, monkeypatch):
    """A tree on some parts of the rows equals one fitted on a copy of just these rows, however they are searched."""
    rows = points_df(spark, some_rows(6000)).withColumn("part", F.pmod(F.hash("features", "weight"), F.lit(3))).persist()
    chosen = {"a": frozenset([0, 1]), "b": frozenset([1, 2]), "c": None, "none": frozenset()}
    specs = {name: trainer.TreeSpec(3, 5, rows="d", parts=parts) for name, parts in chosen.items()}
    copies = [rows.where(F.col("part").isin(list(parts)) if parts is not None else F.lit(True)).withColumn("dataset", F.lit(name))
              for name, parts in chosen.items() if name != "none"]
    alone = {name: trainer.TreeSpec(3, 5) for name in "abc"}
    expected = table(trainer.fit_trees(reduce(DataFrame.union, copies), alone, "dataset", run_folder(spark, "test_fit")).collect())
    for direct_rows in (1_000_000, 0):
        monkeypatch.setattr(trainer, "DIRECT_ROWS", direct_rows)
        assert table(trainer.fit_trees(rows, specs, "tree", run_folder(spark, "test_fit"), rows_key="dataset").collect()) == expected
