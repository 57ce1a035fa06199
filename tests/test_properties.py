"""Randomized checks of the parser and of tree routing against plain-Python versions."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from infogrove.operators import routing
from infogrove.sources import text

TARGET = re.compile(r"[+-]?[0-9]+")
NUMBER = re.compile(r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)")
SPECIAL = re.compile(r"([+-]?)(nan|inf|infinity)", re.IGNORECASE)


def parse_line(line: str):
    """(blank, target, features, reason) of one feed line, written from the rules."""
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    if line.strip(" ") == "":
        return True, None, None, None
    fields = line.split("\t")
    head = fields[0].strip(" ")
    target = int(head) if TARGET.fullmatch(head) and -2**31 <= int(head) < 2**31 else None
    values = []
    for field in fields[1:]:
        f = field.strip(" ")
        special = SPECIAL.fullmatch(f)
        if special:
            sign = -1.0 if special.group(1) == "-" else 1.0
            values.append(math.nan if special.group(2).lower() == "nan" else sign * math.inf)
        elif NUMBER.fullmatch(f):
            values.append(float(f))
        else:
            values = None
            break
    features = values if values and len(fields) > 1 else None
    reason = ("bad_target" if target is None else "no_features" if len(fields) == 1
              else "bad_feature" if features is None else None)
    return False, target, features, reason


field = st.one_of(
    st.sampled_from(["0", "1", "-1", "+1", " 2 ", "1.0", "yes", "", "abc", "N/A", "1,25",
                     "−0.5", "0x1F", "nan", "-NaN", "inf", "+Infinity", "-inf", "3.5e+01",
                     "1.200E-03", ".5", "5.", "007", "99999999999", " 4 "]),
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(repr))
line = st.tuples(st.booleans(), st.lists(field, min_size=0, max_size=5), st.booleans()).map(
    lambda t: ("﻿" if t[0] else "") + "\t".join(t[1]) + ("\r" if t[2] else ""))


def same(a, b) -> bool:
    if a is None or b is None:
        return a is b
    return len(a) == len(b) and all(x == y or (math.isnan(x) and math.isnan(y))
                                    for x, y in zip(a, b))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=st.lists(line, min_size=1, max_size=60))
def test_parser_follows_the_rules(spark, lines):
    df = spark.createDataFrame([(i, "d", s) for i, s in enumerate(lines)],
                               "line_id long, dataset string, line string")
    got = {r.line_id: r for r in text.parse_fields(df).collect()}
    for i, s in enumerate(lines):
        blank, target, features, reason = parse_line(s)
        r = got[i]
        assert r.blank == blank, s
        assert (r.target, r.reason) == (target, reason), s
        assert same(r.features, features), s


node_strategy = st.dictionaries(
    st.integers(1, 15),
    st.one_of(st.tuples(st.integers(-1, 3), st.sampled_from([-1.0, 0.0, 0.5, 2.0]),
                        st.none()),
              st.tuples(st.none(), st.none(), st.sampled_from([-1, 0, 1]))),
    min_size=0, max_size=12)
features_strategy = st.one_of(st.none(), st.lists(
    st.one_of(st.none(), st.sampled_from([-1.0, 0.0, 0.5, 2.0, 3.0, math.nan])), max_size=4))


def route_python(nodes: dict, features):
    node = 1
    while node in nodes:
        f, thr, value = nodes[node]
        if f is None:
            return node, value
        x = features[f] if features is not None and 0 <= f < len(features) else None
        right = x is not None and not math.isnan(x) and x > thr
        node = 2 * node + (1 if right else 0)
    return None, None


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(nodes=node_strategy, rows=st.lists(features_strategy, min_size=1, max_size=25))
def test_routing_matches_python(spark, nodes, rows):
    tree = spark.createDataFrame(
        [(1, k, f, t, v) for k, (f, t, v) in nodes.items()],
        "tree_id bigint, node_id bigint, feature_index int, threshold double, value int")
    data = spark.createDataFrame([(i, 1, r) for i, r in enumerate(rows)],
                                 "row_id int, tree_id bigint, features array<double>")
    got = {r.row_id: (r.leaf_id, r.prediction)
           for r in routing.route(data, tree, ["tree_id"], 5).collect()}
    assert got == {i: route_python(nodes, r) for i, r in enumerate(rows)}


def best_threshold_python(rows, feature):
    from tests.brute_force import side_entropy
    w_all, h_all = side_entropy(rows)
    best = None
    for v in sorted({r[0][feature] + 0.0 for r in rows}):
        left = [r for r in rows if r[0][feature] <= v]
        right = [r for r in rows if r[0][feature] > v]
        wl, hl = side_entropy(left)
        wr, hr = side_entropy(right)
        gain = h_all - (wl * hl + wr * hr) / (wl + wr) if wl + wr > 0 else None
        key = (-round(gain, 12) if gain is not None else 0.0, v)
        if best is None or key < best[0]:
            best = (key, v, gain)
    return best[1], best[2]


point = st.tuples(st.lists(st.sampled_from([-2.0, -0.0, 0.0, 1.0, 1.5, 4.0]), min_size=2,
                           max_size=2),
                  st.sampled_from([0, 1]), st.sampled_from([0.5, 1.0, 3.0]))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(groups=st.lists(st.lists(point, min_size=1, max_size=12), min_size=1, max_size=3))
def test_best_threshold_matches_python(spark, groups):
    from infogrove.operators import splits
    data = [(f"d{i}", f, t, w) for i, rows in enumerate(groups) for f, t, w in rows]
    df = spark.createDataFrame(data, "dataset string, features array<double>, target int, "
                                     "weight double")
    got = {(r.dataset, r.feature_index): (r.threshold, r.gain)
           for r in splits.best_threshold(df).collect()}
    for i, rows in enumerate(groups):
        for feature in range(2):
            threshold, gain = best_threshold_python(rows, feature)
            g_threshold, g_gain = got[(f"d{i}", feature)]
            assert g_threshold == threshold
            assert (g_gain is None and gain is None) or abs(g_gain - gain) < 1e-9
