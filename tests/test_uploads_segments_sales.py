"""Trees from files as sent, with the segment as a feature, and from the sales tables, against the plain-Python learner."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from datetime import datetime

from infogrove.operators import points as pts
from infogrove.plans import sales, segments, uploads
from infogrove.sources import text
from infogrove.sources.tables import TSV_LINES_SCHEMA, read_table
from tests import brute_force


def test_fit_tree_per_file(spark, tmp_path):
    good = ["1\t1.5\t2", "0\t0.5\t3", "", "1\t1.5\t2", "0\t2.5\t1", "1\t3\t9"]
    # Made-up files, each with a fault of its own kind; some have another fault later.
    files = {"good": good, "empty": ["", "  "], "target": [*good, "x\t1\t2", "1"], "none": [*good, "1", "x"],
             "feature": [*good, "1\t1\tabc"], "binary": [*good, "2\t1\t2", "1\t1"], "nan": [*good, "1\tnan\t2"],
             "width": [*good, "1\t1\t2\t3"], "header": ["label\tf0", *good], "pure": ["1\t1", "1\t2"]}
    lines = [(100 * i + n, "d", name, n + 1, line) for i, (name, own) in enumerate(files.items()) for n, line in enumerate(own)]
    spark.createDataFrame(lines, TSV_LINES_SCHEMA).write.parquet(f"{tmp_path}/tsv_lines.parquet")
    got = {r.file_name: tuple(r)[1:] for r in uploads.fit_tree_per_file(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    rows = [([float(x) for x in line.split("\t")[1:]], int(line[0]), 1.0) for line in good if line]
    tree = brute_force.fit(rows)
    right = sum(spark_leaf(tree, f) == t for f, t, _ in rows)
    assert got == {"good": (5, None, None, len(tree), right), "empty": (0, "empty", None, None, None),
                   "target": (7, "bad_target", 7, None, None), "none": (7, "no_features", 7, None, None),
                   "feature": (6, "bad_feature", 7, None, None), "binary": (7, "target_not_binary", 7, None, None),
                   "nan": (6, "nan_feature", 7, None, None), "width": (6, "unequal_width", 7, None, None),
                   "header": (6, "bad_target", 1, None, None), "pure": (2, None, None, 1, 2)}


def spark_leaf(tree, features):
    at = 1
    while tree[at][1] is not None:
        at = 2 * at + (features[tree[at][1]] > tree[at][2])
    return tree[at][3]


def test_first_faults_of_the_sample_files(spark, odd):
    parsed = text.parse_fields(read_table(spark, odd, "tsv_lines"))
    files, lines = uploads.checked_files(parsed)
    first = {}
    for r in sorted(lines.where("fault is not null").collect(), key=lambda r: (r.line_no, r.line_id)):
        first.setdefault(r.file_name, (r.fault, r.line_no))
    assert {r.file_name: (r.error, r.error_line_no) for r in files.where("n_rows > 0").collect()} == {
        r.file_name: first.get(r.file_name, (None, None)) for r in files.where("n_rows > 0").collect()}


def test_fit_tree_with_segments(spark, small, tmp_path):
    got = segments.fit_tree_with_segments(spark, small).collect()
    by_dataset = defaultdict(list)
    for r in pts.validate_points(read_table(spark, small, "points")).collect():
        by_dataset[r.dataset].append(r)
    key = {s: s if s is None else unicodedata.normalize("NFC", s.strip().casefold()) for p in by_dataset.values() for s in {r.segment for r in p}}
    want = {}
    for dataset, points in by_dataset.items():
        targets = defaultdict(list)
        for p in points:
            targets[key[p.segment]].append(p.target)
        width = len(points[0].features)
        rows = [([*p.features, sum(own := targets[key[p.segment]]) / len(own)], p.target, p.weight) for p in points]
        want |= {(dataset, k): (*v[:6], v[1] == width) for k, v in brute_force.fit(rows).items()}
    assert {(r.dataset, r.node_id): tuple(r)[2:] for r in got} == want


def test_segments_in_any_spelling_are_the_same():
    assert len({segments.segment_key(s) for s in ("São", " SÃO　", "São", "sÃO ")}) == 1
    assert segments.segment_key("straße") == segments.segment_key("STRASSE") != segments.segment_key("strase")
    assert segments.segment_key(" ") == "" and segments.segment_key(None) is None


def test_return_risk_tree(spark, tmp_path):
    day = datetime(2020, 1, 1)
    items = [(i % 7, i % 4, i % 3, float(i % 11), 10.0 * (i % 5), 0.1 * (i % 3), 0.0, "RAN"[i * i % 3], datetime(2020, 1, 1 + i % 20)) for i in range(60)]
    # Repeated rows count; rows with unknown parts do not.
    items += [items[0]] * 3 + [(99, 1, 1, 1.0, 1.0, 0.1, 0.0, "R", day), (1, 1, 1, 1.0, 1.0, 0.1, 0.0, None, day),
                               (1, 1, 1, None, 1.0, 0.1, 0.0, "R", day), (1, 1, 1, 1.0, float("nan"), 0.1, 0.0, "R", day), (1, 1, 3, 1.0, 1.0, 0.1, 0.0, "R", day)]
    orders = [(o, o % 3, datetime(2020, 1, 1 + o)) for o in range(7)]
    parts = [(p, p * 3, 5.0 * p) for p in range(4)]
    suppliers, customers = [(s, s % 2, -1.0 * s) for s in range(3)] + [(3, None, 1.0)], [(c, c % 2, 2.0 * c) for c in range(3)]
    tables = {"lineitem": (items, "l_orderkey long, l_partkey long, l_suppkey long, l_quantity double, l_extendedprice double, "
                                  "l_discount double, l_tax double, l_returnflag string, l_shipdate timestamp"),
              "orders": (orders, "o_orderkey long, o_custkey long, o_orderdate timestamp"),
              "part": (parts, "p_partkey long, p_size int, p_retailprice double"),
              "supplier": (suppliers, "s_suppkey long, s_nationkey int, s_acctbal double"),
              "customer": (customers, "c_custkey long, c_nationkey int, c_acctbal double")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = [([q, price, discount, tax, 3.0 * p, 5.0 * p, -1.0 * s, 2.0 * (o % 3), float((shipped - datetime(2020, 1, 1 + o)).days), float(o % 3 % 2 == s % 2)],
             int(flag == "R"), 1.0) for o, p, s, q, price, discount, tax, flag, shipped in items[:63]]
    want = {k: (v[0], None if v[1] is None else sales.RETURN_FEATURES[v[1]], *v[2:6]) for k, v in brute_force.fit(rows).items()}
    assert {r.node_id: tuple(r)[1:] for r in sales.return_risk_tree(spark, str(tmp_path), f"{tmp_path}/out").collect()} == want
