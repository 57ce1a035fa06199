"""Small builders shared by the tests."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from infogrove.plans.trainer import TreeSpec, fit_trees
from infogrove.session import run_folder

POINT_SCHEMA = "dataset string, features array<double>, target int, weight double"


def points_df(spark: SparkSession, rows, dataset: str = "d") -> DataFrame:
    """Rows of (features, target, weight) as a points DataFrame of one dataset."""
    data = [(dataset, None if f is None else [None if x is None else float(x) for x in f],
             t, None if w is None else float(w)) for f, t, w in rows]
    return spark.createDataFrame(data, POINT_SCHEMA)


def fit(spark: SparkSession, rows, depth: int = 4, excluded=(), rows_per_bucket=None) -> dict:
    """Fit one tree and return {node_id: Row}."""
    df = points_df(spark, rows)
    width = len(rows[0][0])
    kwargs = {} if rows_per_bucket is None else {"rows_per_bucket": rows_per_bucket}
    nodes = fit_trees(df, {"d": TreeSpec(depth, width, frozenset(excluded))}, "dataset",
                      run_folder(spark, "test_fit"), **kwargs)
    return {r.node_id: r for r in nodes.collect()}


def render(nodes: dict, node_id: int = 1) -> str:
    """A tree in compact form: a leaf value or ``(f<i> <= t ? left : right)``."""
    n = nodes[node_id]
    if n.feature_index is None:
        return str(n.value)
    thr = n.threshold
    t = str(int(thr)) if float(thr).is_integer() else repr(thr)
    return (f"(f{n.feature_index} <= {t} ? {render(nodes, 2 * node_id)} : "
            f"{render(nodes, 2 * node_id + 1)})")


def normalize(value):
    """A comparable form of a result value: rounded floats, NaN as text, lists as tuples."""
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def table(rows) -> list:
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)
