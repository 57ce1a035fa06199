"""Level-wise learner for binary decision trees by weighted information gain.

Many trees grow at once, one per value of ``tree_key`` (a dataset, a training
request, ...).  Rows are written once to the shared folder and the roots are
counted; then each level costs one small collect: route the rows through the
splits chosen so far (broadcast joins, no shuffle) and, for the nodes that
stay open, run the exact threshold search of ``infogrove.operators.splits``,
leaving out the features already used on each node's path.  Levels with many rows
do so by way of ``infogrove.operators.narrowing``, which finds the same splits but
reads few values singly.  Each winning split
also carries the row counts, positive rows and class weights of its two
children, so the next level's stop rules need no pass of their own.

Trees may share their rows and differ in depth or excluded features.  Nodes of
different trees that are reached by the same splits from the same rows hold the
same rows: they form one *region*, which is routed and searched once.  Trees
that differ in one excluded feature thus cost extra only below the first node
where it matters.  A tree may also grow on some *parts* of its rows, such as all
folds but one; a row is stored and read once, however many trees it trains.

Only per-node summaries reach the driver; the rows never do.

Rules (each tree independently):

* a node is a leaf when its targets are all equal, every feature is used on its
  path (initial exclusions count as used), its depth reached the limit, its
  total weight is 0, or no candidate split has a row on its right side;
* a leaf predicts 1 only on a strict majority of positive *rows* (weights never
  vote); entropy and gain use weights;
* the split with the highest gain (rounded to 12 decimals) wins; ties go to the
  lower feature index, then the smaller threshold; zero-gain splits are taken;
* a feature is used at most once on a path; ``<=`` goes left.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from infogrove.functions.columns import feature_at, go_right
from infogrove.operators import narrowing, points as pts, splits
from infogrove.sources.broadcast import local_table

DEFAULT_MAX_DEPTH = 4
# Node ids are bigint: node k has children 2k and 2k+1.
MAX_SUPPORTED_DEPTH = 62
# Levels with more rows than this first find out which values can win.
DIRECT_ROWS = 1_000_000


@dataclass(frozen=True)
class TreeSpec:
    """Growth settings of one tree.

    ``rows`` names the rows it grows on (by default those of its own key);
    ``parts``, if given, limits them to these values of their column ``part``.
    """

    max_depth: int
    width: int
    excluded: frozenset = field(default_factory=frozenset)
    rows: str | int | None = None
    parts: frozenset | None = None


NODE_FIELDS = [
    T.StructField("node_id", T.LongType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("feature_index", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("n_positive", T.LongType()),
    T.StructField("gain", T.DoubleType()),
]


def _key_type(rows: DataFrame, tree_key: str) -> T.DataType:
    return rows.schema[tree_key].dataType


def _part_sets(specs: dict) -> list:
    """The different ``parts`` of ``specs``: the place of one is the region that its trees start from."""
    return sorted({s.parts for s in specs.values()}, key=lambda parts: (parts is not None, sorted(parts or ())))


def _route_to_level(base: DataFrame, levels: list[list[tuple]], rows_key: str, part_sets: list) -> DataFrame:
    """Rows with the ``region`` they reach after the splits of ``levels``.

    Rows that stopped at a leaf on an earlier level are dropped by the inner joins.
    Where trees split a region differently, its rows go on in the regions of each.
    """
    schema = T.StructType([T.StructField(rows_key, _key_type(base, rows_key)),
                           T.StructField("region", T.LongType()),
                           T.StructField("_fi", T.IntegerType()),
                           T.StructField("_thr", T.DoubleType()),
                           T.StructField("_left", T.LongType())])
    starts = [F.lit(i).cast("long") if parts is None else F.when(F.col("part").isin(list(parts)), F.lit(i).cast("long"))
              for i, parts in enumerate(part_sets)]
    cur = base.withColumn("region", F.explode(F.array_compact(F.array(*starts))) if len(starts) > 1 else starts[0])
    for depth, level in enumerate(levels):
        table = local_table(base.sparkSession, level, schema)
        right = go_right(feature_at(F.col("features"), F.col("_fi")), F.col("_thr"))
        # Below the roots, the number of a region tells whose rows it holds.
        cur = (cur.join(table.drop(rows_key) if depth else table, ["region"] if depth else [rows_key, "region"])
               .withColumn("region", F.col("_left") + F.when(right, 1).otherwise(0))
               .drop("_fi", "_thr", "_left"))
    return cur


def _spec_text(specs: dict) -> str:
    return json.dumps(sorted([str(k), s.max_depth, s.width, sorted(s.excluded), str(s.rows), str(s.parts and sorted(s.parts))]
                             for k, s in specs.items()))


def _counted(base: DataFrame, rows_key: str) -> tuple[dict, str]:
    """(rows, positive rows and weight of each (rows, part); what identifies the rows whatever their order)."""
    part = F.col("part") if "part" in base.columns else F.lit(None)
    found = base.groupBy(rows_key, part.alias("part")).agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("target") == 1).alias("n_positive"), F.sum("weight").alias("weight"),
        F.sum(F.pmod(F.xxhash64(*base.columns), F.lit(1 << 30))).alias("hashes")).collect()
    counts = {(r[rows_key], r["part"]): (r["n_rows"], r["n_positive"], r["weight"]) for r in found}
    return counts, f"{sum(r['n_rows'] for r in found)}-{sum(r['hashes'] for r in found)}"


def _roots(counts: dict, specs: dict) -> dict:
    """Rows, positive rows and weight of each tree that has any rows."""
    by_rows: dict = {}
    for (rows, part), sums in sorted(counts.items(), key=str):
        by_rows.setdefault(rows, []).append((part, sums))
    roots = {}
    for key, spec in specs.items():
        own = [sums for part, sums in by_rows.get(_rows_of(key, spec), []) if spec.parts is None or part in spec.parts]
        if own:
            roots[key] = tuple(map(sum, zip(*own)))
    return roots


def _save_progress(spark: SparkSession, path: str, specs: dict, data: str, depth: int, nodes: list,
                   levels: list, frontier: dict) -> None:
    """Write the learner's driver-side state after a finished level (model-sized)."""
    state = {"specs": _spec_text(specs), "data": data, "depth": depth, "nodes": nodes, "levels": levels,
             "frontier": [[k, n, g, sorted(u), r, p, w] for (k, n), (g, u, r, p, w) in frontier.items()]}
    schema = T.StructType([T.StructField("depth", T.IntegerType()), T.StructField("state", T.StringType())])
    local_table(spark, [(depth, json.dumps(state))], schema) \
        .write.mode("overwrite").parquet(f"{path}/depth={depth}")


def _load_progress(spark: SparkSession, path: str, specs: dict, data: str):
    """The latest saved state for the same ``specs`` and rows, or None."""
    try:
        saved = spark.read.parquet(path).select("state").collect()
    except AnalysisException:
        return None
    wanted = _spec_text(specs)
    states = [json.loads(r["state"]) for r in saved]
    states = [st for st in states if st["specs"] == wanted and st.get("data") == data]
    if not states:
        return None
    state = max(states, key=lambda st: st["depth"])
    frontier = {(k, n): (g, frozenset(u), r, p, w) for k, n, g, u, r, p, w in state["frontier"]}
    nodes = [tuple(x) for x in state["nodes"]]
    levels = [[tuple(x) for x in level] for level in state["levels"]]
    return state["depth"], nodes, levels, frontier


def _check_rows(rows: DataFrame, rows_key: str, specs: dict) -> None:
    """Raise a ValueError that says what is wrong if the learner cannot use ``rows`` or ``specs``."""
    for key, spec in specs.items():
        if any(not 0 <= i < spec.width for i in spec.excluded):
            raise ValueError(f"{key}: excluded features must lie between 0 and {spec.width - 1}")
    width = F.size("features")
    found = {r[rows_key]: r for r in rows.groupBy(rows_key).agg(
        F.min(pts.failed_rule(width)).alias("reason"), F.min(width).alias("least"), F.max(width).alias("most")).collect()}
    if specs and not found:
        raise ValueError("there are no rows to fit trees on")
    for key, r in found.items():
        if r["reason"]:
            raise ValueError(f"{key}: some rows cannot be used ({r['reason']})")
    for key, spec in specs.items():
        r = found.get(_rows_of(key, spec))
        if r and not r["least"] == r["most"] == spec.width:
            raise ValueError(f"{key}: rows have {r['least']} to {r['most']} features, not {spec.width}")


def _rows_of(key, spec: TreeSpec):
    return key if spec.rows is None else spec.rows


def _paths(rows, region: int, levels: list[dict], slots: dict) -> list:
    """The ways from a region to the slots below it, as ``narrowing.OpenRegions`` describes them."""
    if not levels:
        return [slots[rows, region]] if (rows, region) in slots else []
    found = []
    for feature, threshold, left in levels[0].get((rows, region), []):
        sides = [_paths(rows, side, levels[1:], slots) for side in (left, left + 1)]
        if any(sides):
            found.append((feature, threshold, *sides))
    return found


def _search_large(base: DataFrame, levels: list, rows_key: str, part_sets: list, counts: dict, wanted: dict, sizes: dict,
                  widths: dict, quantiles: dict, rows_per_bucket: int) -> dict:
    """``_search`` for levels with many rows; ``sizes`` gives the rows of each (rows, region)."""
    slots = {at: slot for slot, at in enumerate(dict.fromkeys((rows, region) for rows, region, _ in wanted))}
    unusable: dict = {}
    for rows, region, used in wanted:
        unusable[rows, region] = used & unusable.get((rows, region), used)
    by_region: list[dict] = [{} for _ in levels]
    for splits_of, level in zip(by_region, levels):
        for rows, region, *split in level:
            splits_of.setdefault((rows, region), []).append(split)
    # Rows are read once, whatever the number of trees they train: each (rows, part) has its own way to the open regions.
    from_root = {(rows, i): _paths(rows, i, by_region, slots) for rows in {at[0] for at in slots} for i in range(len(part_sets))}
    starts, paths = [], []
    for rows, part in counts:
        own = [path for i, parts in enumerate(part_sets) if parts is None or part in parts for path in from_root.get((rows, i), [])]
        if own:
            starts.append((rows, part, len(paths)))
            paths.append(own)
    parted = "part" in base.columns
    schema = T.StructType([T.StructField(rows_key, _key_type(base, rows_key)), T.StructField("part", T.IntegerType()),
                           T.StructField("slot", T.IntegerType())])
    numbered = local_table(base.sparkSession, starts, schema)
    rows = base.join(numbered if parted else numbered.drop("part"), [rows_key, "part"] if parted else rows_key)
    regions = narrowing.open_regions([(at[0], unusable[at], sizes[at]) for at in slots], quantiles, widths, paths)
    variants = [(slots[rows, region], sorted(used), variant) for (rows, region, used), variant in wanted.items()]
    best = narrowing.best_splits(rows.select("slot", "features", "target", "weight"), regions, variants, rows_per_bucket)
    return {r["variant"]: r for r in best.collect()}


def _search(base: DataFrame, levels: list, rows_key: str, part_sets: list, wanted: dict, rows_per_bucket: int | None) -> dict:
    """The best split of each wanted (rows, region, used features): ``wanted`` maps them to numbers."""
    where = [rows_key, "region"]
    by_region: dict = {}
    for (rows, region, used), variant in wanted.items():
        by_region.setdefault((rows, region), []).append((variant, used))
    schema = T.StructType([T.StructField(rows_key, _key_type(base, rows_key)), T.StructField("region", T.LongType()),
                           T.StructField("used", T.ArrayType(T.IntegerType()))])
    open_regions = local_table(base.sparkSession, [(*at, sorted(frozenset.intersection(*(u for _, u in variants))))
                                                   for at, variants in by_region.items()], schema)
    rows = _route_to_level(base, levels, rows_key, part_sets).join(open_regions, where)
    if len(by_region) == len(wanted):
        best = splits.best_split(rows, where, excluded="used", rows_per_bucket=rows_per_bucket, child_stats=True)
        return {by_region[r[rows_key], r["region"]][0][0]: r for r in best.collect()}
    variants = local_table(base.sparkSession, [(*at, sorted(u), v) for at, own in by_region.items() for v, u in own],
                           T.StructType([*schema.fields[:2], T.StructField("excluded", T.ArrayType(T.IntegerType())),
                                         T.StructField("variant", T.LongType())]))
    best = splits.best_split_per_variant(rows, where, variants, "used", rows_per_bucket)
    return {r["variant"]: r for r in best.collect()}


def fit_trees(rows: DataFrame, specs: dict, tree_key: str, work_folder: str,
              rows_per_bucket: int = splits.DEFAULT_ROWS_PER_BUCKET,
              rows_are_stored: bool = False, rows_key: str | None = None) -> DataFrame:
    """Grow one tree per ``tree_key`` value in ``specs`` on ``rows``.

    ``rows`` holds ``rows_key, features, target, weight``: clean rows (equal
    widths, no null or NaN element, targets 0/1, finite non-negative weights).
    ``specs`` maps each tree's key to its ``TreeSpec``, whose ``rows`` names the
    value of ``rows_key`` it grows on; without ``rows_key``, ``tree_key`` is a
    column of ``rows`` and each tree has its own.  If a spec names ``parts``,
    ``rows`` also has an int column ``part``.  The rows are written below
    ``work_folder`` (shared storage) so that every level re-reads them instead
    of recomputing their lineage; ``rows_are_stored`` says that ``rows`` is
    already a scan of such a table, or cheaply made from one, and needs neither a
    copy nor a check.  Other rows are checked first: a ValueError names the tree
    and the broken rule.

    After each level the driver-side state is saved below ``work_folder``; a
    rerun with the same folder, specs and rows resumes after the last saved level.

    Returns the node table: ``tree_key, node_id, depth, feature_index,
    threshold, value, n_rows, n_positive, gain`` -- leaves carry ``value``,
    splits carry ``feature_index``, ``threshold`` and ``gain``.
    """
    spark: SparkSession = rows.sparkSession
    progress = f"{work_folder}/progress"
    if rows_key is None:
        rows_key, key_type = tree_key, _key_type(rows, tree_key)
    else:
        key_type = T.LongType() if all(isinstance(k, int) for k in specs) else T.StringType()
    part_sets = _part_sets(specs)
    parted = any(parts is not None for parts in part_sets)
    base = (rows.select(rows_key, "features", "target", "weight", *["part"] * parted)
            .where(F.col(rows_key).isin(list({_rows_of(k, s) for k, s in specs.items()}))))
    if not rows_are_stored:
        path = f"{work_folder}/rows-{uuid.uuid4().hex}"
        base.write.parquet(path)
        base = spark.read.parquet(path)
        _check_rows(base, rows_key, specs)
    counts, data = _counted(base, rows_key)
    resumed = _load_progress(spark, progress, specs, data)
    if resumed is not None:
        depth, nodes, levels, frontier = resumed
    else:
        nodes: list[tuple] = []
        levels: list[list[tuple]] = []
        # Open nodes of the current level: (key, node_id) -> (region, used, n_rows, n_positive, weight).
        frontier = {(key, 1): (part_sets.index(specs[key].parts), frozenset(specs[key].excluded), *root)
                    for key, root in _roots(counts, specs).items()}
        depth = 0
    widths = {_rows_of(key, spec): spec.width for key, spec in specs.items()}
    quantiles = None
    while frontier:
        search, wanted, sizes = [], {}, {}
        for (key, node_id), (region, used, n_rows, n_pos, weight) in sorted(
                frontier.items(), key=lambda kv: (str(kv[0][0]), kv[0][1])):
            spec = specs[key]
            if (n_pos == 0 or n_pos == n_rows or depth >= spec.max_depth
                    or len(used) >= spec.width or not weight > 0):
                nodes.append((key, node_id, depth, None, None, int(2 * n_pos > n_rows),
                              n_rows, n_pos, None))
            else:
                variant = wanted.setdefault((_rows_of(key, spec), region, used), len(wanted))
                search.append((key, node_id, region, used, n_rows, n_pos, variant))
                sizes[_rows_of(key, spec), region] = n_rows
        frontier = {}
        if not search:
            break
        if sum(sizes.values()) > min(DIRECT_ROWS, rows_per_bucket):
            if quantiles is None:
                totals: dict = {}
                for (rows_of, _), (n_rows, _, _) in counts.items():
                    totals[rows_of] = totals.get(rows_of, 0) + n_rows
                quantiles = narrowing.value_quantiles(base, rows_key, totals, widths)
            best = _search_large(base, levels, rows_key, part_sets, counts, wanted, sizes, widths, quantiles, rows_per_bucket)
        else:
            best = _search(base, levels, rows_key, part_sets, wanted, splits.bucket_target(max(sizes.values()), rows_per_bucket))
        if depth >= MAX_SUPPORTED_DEPTH and best:
            raise ValueError(f"trees deeper than {MAX_SUPPORTED_DEPTH} splits have no node ids left")
        # Splits of the level: (rows, region, feature, threshold) -> region of the left side; the right one follows.
        level: dict = {}
        for key, node_id, region, used, n_rows, n_pos, variant in search:
            b = best.get(variant)
            if b is None:
                nodes.append((key, node_id, depth, None, None, int(2 * n_pos > n_rows),
                              n_rows, n_pos, None))
                continue
            fi, thr = b["feature_index"], b["threshold"]
            nodes.append((key, node_id, depth, fi, thr, None, n_rows, n_pos, b["gain"]))
            left = level.setdefault((_rows_of(key, specs[key]), region, fi, thr), 2 * len(level))
            child_used = used | {fi}
            frontier[(key, 2 * node_id)] = (left, child_used, b["left_rows"], b["left_pos"],
                                            b["left_zeros"] + b["left_ones"])
            frontier[(key, 2 * node_id + 1)] = (left + 1, child_used, b["right_rows"], b["right_pos"],
                                                b["right_zeros"] + b["right_ones"])
        levels.append([(*at, left) for at, left in level.items()])
        depth += 1
        _save_progress(spark, progress, specs, data, depth, nodes, levels, frontier)

    schema = T.StructType([T.StructField(tree_key, key_type), *NODE_FIELDS])
    return spark.createDataFrame(sorted(nodes, key=lambda r: (str(r[0]), r[1])), schema)
