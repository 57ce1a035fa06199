"""Exact split search that looks at single values only where the best split can lie.

The values of a feature are first summed in bins of neighbouring values, before
anything is shuffled.  The entropy after a split is a concave function of the
class weights on its left side.  Inside a bin these lie between the sums at the
bin's two ends, so no threshold in it can gain more than the best corner of that
rectangle.  Bins whose bound is below a gain that is already certain stay whole;
the values of the others are read in a second pass.  The running sums over both
are exact, and so is the winner, wherever the bins' ends are.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from infogrove.functions.columns import binary_entropy, split_entropy
from infogrove.operators import splits
from infogrove.session import run_folder
from infogrove.sources.broadcast import local_table

# Functions of this module run inside Python workers; ship them by value so
# that executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Most bins of one feature, and the rows below which a group gets none: all its values are searched.
MOST_BINS = 1024
LEAST_ROWS = 5_000
# Rows of a group that place the ends of its bins, and how many such ends there may be in all.
SAMPLE_ROWS = 20_000
MOST_ENDS = 4_000_000
# Gains closer than this may still tie after rounding.
MARGIN = 1e-9
# Bytes of rows that a task looks at together, and of sums that it holds before it passes them on.
BYTES_AT_ONCE = 16 << 20
BYTES_OF_SUMS = 128 << 20

BIN_SCHEMA = ("slot int, feature_index int, threshold double, single boolean, "
              "zeros_weight double, ones_weight double, n_rows bigint, n_positive bigint")
VALUE_SCHEMA = "slot int, feature_index int, value double, target int, weight double"


def bins_for(n_rows: int) -> int:
    """A power of two near the root of ``n_rows``: chance gains shrink with n, the bounds' slack with the square of bins."""
    return min(MOST_BINS, 1 << max(0, round(np.log2(max(n_rows, 1)) / 2)))


def value_quantiles(rows: DataFrame, key: str, sizes: dict, widths: dict) -> dict:
    """For each large group of ``rows`` and feature, ``bins_for(size) - 1`` quantiles of a sample of its values.

    They only place the ends of bins: results do not depend on them.
    """
    wanted, ends = [], 0
    for group, n in sorted(sizes.items(), key=lambda kv: -kv[1]):
        ends += bins_for(n) * widths[group]
        if n < LEAST_ROWS or ends > MOST_ENDS:
            break
        wanted.append((group, SAMPLE_ROWS / n, MOST_BINS // bins_for(n)))
    if not wanted:
        return {}
    schema = T.StructType([T.StructField(key, rows.schema[key].dataType), T.StructField("share", T.DoubleType()),
                           T.StructField("stride", T.IntegerType())])
    sample = rows.join(local_table(rows.sparkSession, wanted, schema), key).where(F.rand(7) < F.col("share"))
    shares = F.array(*[F.lit(i / MOST_BINS) for i in range(1, MOST_BINS)])
    found = (sample.select(key, "stride", F.posexplode("features").alias("feature_index", "value"))
             .groupBy(key, "stride", "feature_index").agg(F.percentile_approx("value", shares, 10_000).alias("q"))
             .select(key, "feature_index", F.filter("q", lambda _, i: (i + 1) % F.col("stride") == 0).alias("q")))
    quantiles: dict = {}
    for r in found.toLocalIterator():
        quantiles.setdefault(r[key], {})[r["feature_index"]] = np.array(r["q"], dtype=float)
    return quantiles


def bin_ends(quantiles: np.ndarray | None, bins: int) -> np.ndarray:
    """The last value of each bin but the last; a value that fills a whole bin gets one of its own."""
    if quantiles is None or not len(quantiles):
        return np.empty(0)
    stride = max(1, (len(quantiles) + 1) // bins)
    values, repeats = np.unique(quantiles[stride - 1::stride] + 0.0, return_counts=True)
    return np.unique(np.concatenate([values, np.nextafter(values[repeats > 1], -np.inf)]))


@dataclass(frozen=True)
class OpenRegions:
    """Where the rows of each numbered region (slot) are summed.

    Regions of the same rows form a group and share bins: ``group`` and ``place``
    give a slot's group and its place there; ``slots``, ``ends`` (per feature) and
    ``allowed`` (place, feature) describe each group.

    Rows are read with a number in place of their slots.  ``paths`` lists for each
    number the ways to the slots that hold its rows: a way is a slot, or a split
    (feature, threshold, ways on the left, ways on the right).
    """

    group: np.ndarray
    place: np.ndarray
    slots: list
    ends: list
    allowed: list
    paths: list


def open_regions(regions: list[tuple], quantiles: dict, widths: dict, paths: list | None = None) -> OpenRegions:
    """``regions`` lists (rows, unusable features, number of rows) in the order of their slots.

    Without ``paths``, rows come with the number of their slot.
    """
    members: dict = {}
    for slot, (rows, _, _) in enumerate(regions):
        members.setdefault(rows, []).append(slot)
    group, place = np.zeros(len(regions), int), np.zeros(len(regions), int)
    ends, allowed = [], []
    for g, (rows, slots) in enumerate(members.items()):
        group[slots], place[slots] = g, np.arange(len(slots))
        bins = bins_for(max(regions[s][2] for s in slots))
        ends.append([bin_ends(quantiles.get(rows, {}).get(f), bins) for f in range(widths[rows])])
        usable = np.ones((len(slots), widths[rows]), bool)
        for at, slot in enumerate(slots):
            usable[at, list(regions[slot][1])] = False
        allowed.append(usable)
    return OpenRegions(group, place, [np.array(s, np.int32) for s in members.values()], ends, allowed,
                       [[slot] for slot in range(len(regions))] if paths is None else paths)


def _arrivals(paths: list, rows: np.ndarray, values: np.ndarray, starts: np.ndarray) -> Iterator[tuple]:
    """(slot, rows that reach it), where the features of a row begin at its place in ``starts``."""
    for way in paths:
        if isinstance(way, int):
            yield way, rows
        elif len(rows):
            feature, threshold, left, right = way
            over = values[starts[rows] + feature] > threshold
            for ways, side in ((left, ~over), (right, over)):
                if ways:
                    yield from _arrivals(ways, rows[side], values, starts)


def _cells(batches: Iterator[pa.RecordBatch], regions: OpenRegions, wanted=None) -> Iterator[tuple]:
    """The values of each group and feature in some rows: group, feature, bin (counted over all places), value, target, weight."""
    def joined() -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size > BYTES_AT_ONCE:
                yield pa.Table.from_batches(held)
                held, size = [], 0
        if held:
            yield pa.Table.from_batches(held)

    for table in joined():
        number, target, weight = (table.column(c).to_numpy() for c in ("slot", "target", "weight"))
        features = pa.concat_arrays(table.column("features").chunks)
        starts, values = features.offsets.to_numpy()[:-1], features.values.to_numpy(zero_copy_only=False)
        for n in np.unique(number):
            own = np.flatnonzero(number == n)
            first = starts[own]
            arrived = list(_arrivals(regions.paths[n], np.arange(len(own)), values, first))
            if not arrived:
                continue
            slots, reached = map(list, zip(*arrived))
            g, places = regions.group[slots[0]], regions.place[slots]
            place, rows = np.repeat(places, [len(r) for r in reached]), np.concatenate(reached)
            row_target, row_weight = target[own[rows]], weight[own[rows]]
            for f, ends in enumerate(regions.ends[g]):
                usable = regions.allowed[g][places, f]
                if not usable.any() or wanted is not None and (g, f) not in wanted:
                    continue
                value = values[first + f] + 0.0
                cell, among = np.searchsorted(ends, value), slice(None)
                if not usable.all():
                    among = np.flatnonzero(regions.allowed[g][place, f])
                at = rows[among]
                yield g, f, place[among] * (len(ends) + 1) + cell[at], value[at], row_target[among], row_weight[among]


def _batch(columns: list[list], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], names)


def bin_sums(rows: DataFrame, regions: OpenRegions) -> DataFrame:
    """Class weights and rows per (slot, feature, bin); ``single`` bins hold one value, their ``threshold``."""
    names = [c.split()[0] for c in BIN_SCHEMA.split(", ")]

    def passed_on(sums: dict) -> Iterator[pa.RecordBatch]:
        columns: list[list] = [[] for _ in names]
        for (g, f), (weights, counts) in sums.items():
            ends = np.append(regions.ends[g][f], np.inf)
            before = np.append(np.nan, ends[:-1])
            single = (before == np.nextafter(ends, -np.inf)) | np.isneginf(ends)
            weights, counts = weights.reshape(-1, 2), counts.reshape(-1, 2)
            filled = np.flatnonzero(counts.any(axis=1))
            place, at = np.divmod(filled, len(ends))
            for column, part in zip(columns, [
                    regions.slots[g][place], np.full(len(filled), f, np.int32), ends[at], single[at],
                    weights[filled, 0], weights[filled, 1], counts[filled].sum(axis=1), counts[filled, 1]]):
                column.append(part)
        if sums:
            yield _batch(columns, names)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        size = 0
        for g, f, at, _, target, weight in _cells(batches, regions):
            length = 2 * len(regions.slots[g]) * (len(regions.ends[g][f]) + 1)
            if (g, f) not in sums:
                size += 16 * length
                if size > BYTES_OF_SUMS:
                    yield from passed_on(sums)
                    sums, size = {}, 16 * length
                sums[g, f] = np.zeros(length), np.zeros(length, np.int64)
            weights, counts = sums[g, f]
            weights += np.bincount(2 * at + target, weight, length)
            counts += np.bincount(2 * at + target, minlength=length)
        yield from passed_on(sums)

    return (rows.mapInArrow(summed, BIN_SCHEMA).groupBy("slot", "feature_index", "threshold", "single")
            .agg(*[F.sum(c).alias(c) for c in names[4:]]))


def values_in_bins(rows: DataFrame, regions: OpenRegions, wanted: dict) -> DataFrame:
    """The single values in the bins that ``wanted`` marks for each (group, feature)."""
    names = [c.split()[0] for c in VALUE_SCHEMA.split(", ")]

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for g, f, at, value, target, weight in _cells(batches, regions, wanted):
            keep = np.flatnonzero(wanted[g, f][at])
            if len(keep):
                slots = regions.slots[g][at[keep] // (len(regions.ends[g][f]) + 1)]
                yield _batch([[slots], [np.full(len(keep), f, np.int32)], [value[keep]], [target[keep]], [weight[keep]]], names)

    return rows.mapInArrow(kept, VALUE_SCHEMA)


def _with_bounds(bins: DataFrame) -> DataFrame:
    """Adds ``gain``, that of a split at the bin's end, and ``bound``, which no split inside the bin exceeds."""
    ran = splits.scored(splits.with_right_side(splits.running_class_weights(bins, ["slot"], carry=tuple(
        c for c in bins.columns if c not in ("slot", "feature_index", "threshold")))))
    zeros, ones = F.col("total_zeros"), F.col("total_ones")

    def left_at(side: str, whole: bool):
        return F.col(f"left_{side}") if whole else F.greatest(F.col(f"left_{side}") - F.col(f"{side}_weight"), F.lit(0.0))

    corners = [(left_at("zeros", a), left_at("ones", b)) for a in (False, True) for b in (False, True)]
    least = F.least(*[split_entropy(z, o, F.greatest(zeros - z, F.lit(0.0)), F.greatest(ones - o, F.lit(0.0)))
                      for z, o in corners])
    return ran.select(*bins.columns, F.when(F.col("right_rows") > 0, F.col("gain")).alias("gain"),
                      (binary_entropy(zeros, ones) - least).alias("bound"))


def best_splits(rows: DataFrame, regions: OpenRegions, variants: list[tuple], rows_per_bucket: int) -> DataFrame:
    """The best split of each variant: a slot with a set of excluded features.

    ``rows`` holds ``slot, features, target, weight`` and is read twice;
    ``variants`` lists (slot, excluded, variant).
    """
    spark = rows.sparkSession
    path = run_folder(spark, "value_bins")
    _with_bounds(bin_sums(rows, regions)).write.parquet(path)
    bins = spark.read.parquet(path)

    certain: dict = {}
    for r in bins.groupBy("slot", "feature_index").agg(F.max("gain").alias("gain")).where("gain is not null").collect():
        certain.setdefault(r["slot"], {})[r["feature_index"]] = r["gain"]
    # Every variant of a region needs its best split, so the least of their certain gains decides.
    needed: dict = {}
    for slot, excluded, _ in variants:
        gain = max((g for f, g in certain.get(slot, {}).items() if f not in excluded), default=-1.0)
        needed[slot] = min(gain, needed.get(slot, gain))
    slot = T.StructField("slot", T.IntegerType())
    least = local_table(spark, list(needed.items()), T.StructType([slot, T.StructField("needed", T.DoubleType())]))
    opened = F.col("bound") >= F.col("needed") - F.lit(MARGIN)
    judged = bins.join(least, "slot").withColumn("opened", ~F.col("single") & opened)
    wanted, largest = {}, 0
    for r in judged.where("opened").groupBy("slot", "feature_index").agg(
            F.collect_list("threshold").alias("ends"), F.sum("n_rows").alias("n_rows")).toLocalIterator():
        g, f = int(regions.group[r["slot"]]), r["feature_index"]
        ends = regions.ends[g][f]
        marks = wanted.setdefault((g, f), np.zeros(len(regions.slots[g]) * (len(ends) + 1), bool))
        marks[regions.place[r["slot"]] * (len(ends) + 1) + np.searchsorted(ends, r["ends"])] = True
        largest = max(largest, r["n_rows"])

    values = splits.value_sums(values_in_bins(rows, regions, wanted), ["slot"], with_positives=True)
    whole = judged.where("not opened").select(*values.columns, F.col("single").alias("candidate"))
    running = splits.running_class_weights(values.withColumn("candidate", F.lit(True)).unionByName(whole), ["slot"],
                                           splits.bucket_target(largest, rows_per_bucket) is not None, ("candidate",))
    gains = splits.scored(splits.with_right_side(running.where("candidate")))
    schema = T.StructType([slot, T.StructField("excluded", T.ArrayType(T.IntegerType())), T.StructField("variant", T.LongType())])
    return splits.top_split_per_variant(gains, ["slot"], local_table(spark, variants, schema))
