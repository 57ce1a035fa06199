"""The JSON text of stored trees against Python's own JSON writer."""

from __future__ import annotations

import json

from infogrove.operators import routing, treecheck

TREE_SCHEMA = ("tree_id bigint, dataset string, node_id bigint, feature_index int, "
               "threshold double, value int")


def texts(spark, nodes, defective=()) -> dict:
    """{tree_id: json} of trees given as (tree_id, node_id, feature_index, threshold, value)."""
    trees = spark.createDataFrame([(t, "d", n, f, thr, v) for t, n, f, thr, v in nodes], TREE_SCHEMA)
    defects = spark.createDataFrame([(t, 1, "empty_node") for t in defective],
                                    "tree_id bigint, node_id bigint, defect string")
    rows = treecheck.tree_json(trees, defects, routing.tree_depth(trees)).collect()
    assert len(rows) == len({r.tree_id for r in rows})
    return {r.tree_id: r.json for r in rows}


def expected(tree) -> str:
    """A tree as nested tuples (feature, threshold, left, right) or a leaf value, dumped by ``json``."""
    def form(node):
        if not isinstance(node, tuple):
            return {"value": node}
        feature, threshold, left, right = node
        return {"feature_index": feature, "feature_threshold": threshold,
                "left_child": form(left), "right_child": form(right)}
    return json.dumps(form(tree), indent=2, sort_keys=True, separators=(",", ":"))


def test_single_leaf(spark):
    assert texts(spark, [(1, 1, None, None, -1)]) == {1: '{\n  "value":-1\n}'}


def test_nested_tree_beside_a_defective_one(spark):
    nodes = [(1, 1, 3, 2.0, None), (1, 2, 0, -0.25, None), (1, 3, None, None, 1),
             (1, 4, None, None, 0), (1, 5, None, None, 1),
             (2, 1, None, None, None)]
    assert texts(spark, nodes, defective=[2]) == {1: expected((3, 2.0, (0, -0.25, 0, 1), 1)), 2: None}


def test_thresholds_use_the_shortest_decimal(spark):
    thresholds = [1e-05, 0.0001, 1e16, 9999999999999998.0, -0.0, 0.1 + 0.2, 1.5e300, -7.0]
    nodes = []
    for i, threshold in enumerate(thresholds):
        nodes += [(i, 1, 0, threshold, None), (i, 2, None, None, 0), (i, 3, None, None, 1)]
    assert texts(spark, nodes) == {i: expected((0, t, 0, 1)) for i, t in enumerate(thresholds)}
