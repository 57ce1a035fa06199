"""Vector operators against brute force, with unusable rows, copies and large buckets."""

from __future__ import annotations

import numpy as np
import pytest

from infogrove.llm import vector_duplicates, vector_search

BAD = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8]


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 8))
    rows = np.repeat(centres, 8, axis=0) + rng.standard_normal((320, 8)) * 0.08
    rows[10:14] = rows[9]
    data = [(i, r.tolist(), i % 2, "x") for i, r in enumerate(rows)]
    data += [(1000 + i, bad, 0, "x") for i, bad in enumerate(BAD)] + [(2000, rows[0].tolist(), None, "x")]
    return rows, spark.createDataFrame(data, "vec_id bigint, embedding array<double>, label int, node string")


def test_nearest_matches_brute_force(vectors):
    rows, table = vectors
    found = {}
    for r in vector_search.nearest(table.where("vec_id < 2000"), table.where("vec_id % 10 = 0 and vec_id < 1100")).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert set(found) == set(range(0, 320, 10))
    for query, ranks in found.items():
        away = np.sqrt(((rows - rows[query]) ** 2).sum(axis=1))
        order = [int(i) for i in np.lexsort((np.arange(320), away)) if i != query][:10]
        assert [ranks[k][0] for k in range(1, 11)] == order
        assert [ranks[k][1] for k in range(1, 11)] == pytest.approx(away[order])


@pytest.mark.parametrize("piece_rows", [2000, 3])
def test_links_match_brute_force(vectors, monkeypatch, piece_rows):
    monkeypatch.setattr(vector_duplicates, "PIECE_ROWS", piece_rows)
    rows, table = vectors
    units = rows / np.linalg.norm(rows, axis=1)[:, None]
    near = (units @ units.T >= 0.98 - 1e-12) & (np.arange(320)[:, None] % 2 == np.arange(320) % 2)
    reach = near.copy()
    for _ in range(9):
        reach = reach @ reach
    found = {r["vec_id"]: r for r in vector_duplicates.near_duplicate_vectors(table).collect()}
    assert len(found) == 326
    for i in range(320):
        assert (found[i]["n_links"], found[i]["component_id"]) == (near[i].sum() - 1, np.flatnonzero(reach[i])[0])
    for i in [*range(1000, 1005), 2000]:
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True)


def test_empty_tables_give_no_rows(vectors):
    none = vectors[1].where("vec_id < 0")
    assert vector_duplicates.near_duplicate_vectors(none).collect() == []
    assert vector_search.nearest(none, none).collect() == []
