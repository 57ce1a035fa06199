"""Remove long passages that occur more than once anywhere in a corpus, byte for byte.

A suffix array finds repeats only within the text it covers, and a corpus needs
many of them. So texts are first cut into overlapping segments in such a way
that two equal passages always lie at the same place of segments that carry the
same anchor:

1. every window of ``length`` bytes belongs to the smallest hash of the short
   grams in it, its anchor; neighbouring windows with one anchor form a segment;
2. equal segments are counted, so a million copies of a passage cost no more
   than one, and all their windows are repeats;
3. different segments around equal anchors meet in a shard; each shard has its own
   suffix array, and common prefixes show its repeats;
4. an anchor with very many different segments is shared out over several shards,
   and the windows left over in each are looked up in the sorted windows of all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from infogrove.llm.shared import stored
from infogrove.sources.tables import read_table

LENGTH = 400
# Bytes of a gram; a window of a text has LENGTH - GRAM + 1 of them.
GRAM = 48
# Windows of a text worked on at once; their places take this many bits of a key.
PLACE_BITS = 19
BASE = 0x9E3779B97F4A7C15
# Bytes of segments in one suffix array, and segments of one anchor that are kept together.
SHARD_BYTES = 2 << 20
SHARE = 3000
# Windows compared in one group when shards are merged.
MERGED = 200_000
# Segments handed over at once.
ROWS = 100_000
# No UTF-8 text holds this byte.
END = b"\xff"


def packed(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place of ``data`` on as one number, in text order; missing ones count as END."""
    padded = np.append(data, np.full(7, END[0], np.uint8))
    return np.lib.stride_tricks.sliding_window_view(padded, 8).copy().view(">u8")[:, 0].astype(np.uint64)


def suffix_array(data: np.ndarray) -> np.ndarray:
    """The suffixes of ``data`` in order, by Larsson and Sadakane's refinement.

    Suffixes are first sorted by eight bytes. Each round then sorts every group of
    equal ones by the rank of the suffix that follows ``sorted_to`` bytes later,
    which doubles the sorted length; groups of one are left alone.
    """
    n = len(data)
    keys = packed(data)
    order = np.argsort(keys, kind="stable").astype(np.int32)
    new = np.append(True, keys[order[1:]] != keys[order[:-1]]) if n else np.empty(0, bool)
    heads = np.maximum.accumulate(np.where(new, np.arange(n, dtype=np.int32), 0)) if n else np.empty(0, np.int32)
    # One more rank, the highest, for what lies beyond the end.
    rank = np.full(n + 1, n, np.int32)
    rank[order] = heads
    open_at = np.flatnonzero(~(new & np.append(new[1:], True)))
    sorted_to = 8
    while len(open_at):
        members = order[open_at]
        group = rank[members].astype(np.int64)
        following = rank[np.minimum(members.astype(np.int64) + sorted_to, n)]
        keys = group << 32 | following
        by = np.argsort(keys, kind="stable")
        keys, members = keys[by], members[by]
        order[open_at] = members
        new = np.append(True, keys[1:] != keys[:-1])
        rank[members] = np.maximum.accumulate(np.where(new, open_at, 0))
        open_at = open_at[~(new & np.append(new[1:], True))]
        sorted_to *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix but the first in ``order``, the length it shares with the one before (the first: 0).

    Kasai's rule: one place further in the text the shared length drops by one at
    most, and by exactly one if the two suffixes follow the same byte. So only
    suffixes whose left neighbours differ are compared, eight bytes a step.
    """
    n = len(data)
    if n < 2:
        return np.zeros(n, np.int64)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    places = np.arange(n)
    follows = (places > 0) & (before > 0)
    follows[follows] = data[places[follows] - 1] == data[before[follows] - 1]
    fresh = np.flatnonzero(~follows & (before >= 0))
    words, shared = packed(data), np.zeros(n, np.int64)
    going, at = fresh, 0
    while len(going):
        a, b = going + at, before[going] + at
        inside = np.maximum(a, b) < n
        going, a, b = going[inside], a[inside], b[inside]
        differs = words[a] ^ words[b]
        same = differs == 0
        # The first differing byte is the highest one that is not zero.
        first = (differs[:, None] >> np.arange(56, -1, -8, dtype=np.uint64) & np.uint64(255) != 0).argmax(axis=1)
        shared[going] = np.minimum(at + np.where(same, 8, first), n - np.maximum(going, before[going]))
        going, at = going[same], at + 8
    reach = np.zeros(n, np.int64)
    reach[fresh] = shared[fresh] + fresh
    return np.where(before >= 0, np.maximum(np.maximum.accumulate(reach) - places, 0), 0)[order]


def minima(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring keys."""
    blocks = -(-len(keys) // width)
    padded = np.append(keys, np.full(blocks * width - len(keys), np.iinfo(np.uint64).max, np.uint64)).reshape(-1, width)
    to_here = np.minimum.accumulate(padded, axis=1).ravel()
    from_here = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    last = len(keys) - width + 1
    return np.minimum(from_here[:last], to_here[width - 1:width - 1 + last])


class Cutter:
    """Cuts texts into segments around anchors."""

    def __init__(self, length: int, gram: int):
        self.length, self.gram = length, min(gram, length)
        places = (1 << PLACE_BITS) + length
        self.power = np.multiply.accumulate(np.array([1, *[BASE] * places], np.uint64))
        self.inverse = np.multiply.accumulate(np.array([1, *[pow(BASE, -1, 1 << 64)] * places], np.uint64))

    def segments(self, text: bytes) -> Iterator[tuple[int, int, int, int]]:
        """(first window, number of windows, hash of the anchor, hash of the segment) for a whole text."""
        data, view = np.frombuffer(text, np.uint8), memoryview(text)
        step = (1 << PLACE_BITS) - self.length
        for begin in range(0, len(data) - self.length + 1, step):
            part = data[begin:begin + step + self.length - 1]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part * self.power[:len(part)], out=sums[1:])
            grams = (sums[self.gram:] - sums[:-self.gram]) * self.inverse[:len(part) - self.gram + 1]
            grams = (grams ^ grams >> np.uint64(32)) * np.uint64(BASE)
            grams ^= grams >> np.uint64(29)
            # The place below the hash makes the first of equal grams the smallest.
            keys = grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
            best = minima(keys, self.length - self.gram + 1)
            first = np.append(0, np.flatnonzero(best[1:] != best[:-1]) + 1)
            anchors = grams[(best[first] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)].view(np.int64)
            windows = np.diff(np.append(first, len(best)))
            for at, n, anchor in zip((first + begin).tolist(), windows.tolist(), anchors.tolist()):
                whole = xxhash.xxh3_64_intdigest(view[at:at + n + self.length - 1])
                yield at, n, anchor, whole - (1 << 64) if whole >> 63 else whole


def text_key() -> Column:
    """Names a text by its content, so that rows need no key of their own."""
    return F.unhex(F.md5(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")))


def cut_texts(docs: DataFrame, length: int) -> DataFrame:
    """The segments of every text: key, first, windows, anchor, whole."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cutter = Cutter(length, GRAM)
        for batch in batches:
            found = ((key, *s) for key, text in zip(batch["key"], batch["text"]) for s in cutter.segments(text))
            while rows := list(islice(found, ROWS)):
                yield pd.DataFrame(rows, columns=["key", "first", "windows", "anchor", "whole"])

    texts = docs.select(text_key().alias("key"), F.col("text").cast("string").cast("binary").alias("text"))
    return texts.where(F.length("text") >= length).mapInPandas(
        cut, "key binary, first bigint, windows bigint, anchor bigint, whole bigint")


def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Segments sorted by anchor and share, in shards of SHARD_BYTES or a little more that keep each share whole."""
    held, size = [], 0
    for batch in batches:
        for i in range(0, len(batch), 500):
            held.append(batch.iloc[i:i + 500])
            size += int(held[-1]["text"].map(len).sum())
            if size >= SHARD_BYTES:
                rows = pd.concat(held, ignore_index=True)
                last = ((rows["anchor"] == rows["anchor"].iloc[-1]) & (rows["share"] == rows["share"].iloc[-1])).to_numpy()
                if not last.all():
                    yield rows[~last].reset_index(drop=True)
                held = [rows[last]]
                size = int(held[0]["text"].map(len).sum()) if not last.all() else 0
    if held:
        yield pd.concat(held, ignore_index=True)


def search_shard(rows: pd.DataFrame, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of a shard's segments: their segment, their place in it, and whether the shard repeats them."""
    sizes = rows["text"].map(len).to_numpy()
    data = np.frombuffer(END.join([*rows["text"], b""]), np.uint8)
    starts = np.cumsum(sizes + 1) - sizes - 1
    windows = sizes - length + 1
    segment = np.repeat(np.arange(len(rows)), windows)
    place = np.arange(len(segment)) - np.repeat(np.cumsum(windows) - windows, windows)
    is_window = np.zeros(len(data), bool)
    is_window[starts[segment] + place] = True
    order = suffix_array(data)
    alike = np.cumsum(common_prefixes(data, order) < length)
    chosen = is_window[order]
    repeated = np.zeros(len(data), bool)
    repeated[order] = chosen & (np.bincount(alike[chosen], minlength=len(data) + 1)[alike] > 1)
    return segment, place, repeated[starts[segment] + place]


def runs(segment: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows as runs: segment, first place, number."""
    new = np.flatnonzero(np.append(True, (segment[1:] != segment[:-1]) | (place[1:] != place[:-1] + 1))[:len(segment)])
    return segment[new], place[new], np.diff(np.append(new, len(segment)))


def search_shards(segments: DataFrame, length: int) -> DataFrame:
    """Repeated windows within shards, and single ones of anchors that have several shares.

    Rows of the first kind have key, first and windows. The others have one window
    (``print``, a hash, is not null); of windows that a shard repeats, one row
    without a key stands for all of them.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in shards(batches):
            if rows.empty:
                continue
            segment, place, repeated = search_shard(rows, length)
            keys, firsts = rows["key"].to_numpy(), rows["first"].to_numpy()
            s, p, n = runs(segment[repeated], place[repeated])
            yield pd.DataFrame({"key": keys[s], "first": firsts[s] + p, "windows": n, "print": None})
            open_segments = np.flatnonzero(rows["shares"].to_numpy() > 1)
            seen = set()
            for i in open_segments.tolist():
                mine = slice(*np.searchsorted(segment, [i, i + 1]))
                text = memoryview(rows["text"].iloc[i])
                prints = [xxhash.xxh3_64_intdigest(text[p:p + length]) >> 1 for p in place[mine].tolist()]
                kept = [(None if again else keys[i], firsts[i] + p, 1, h)
                        for p, h, again in zip(place[mine].tolist(), prints, repeated[mine].tolist())
                        if not (again and h in seen)]
                seen.update(h for h, again in zip(prints, repeated[mine].tolist()) if again)
                yield pd.DataFrame(kept, columns=["key", "first", "windows", "print"])

    return segments.mapInPandas(search, "key binary, first bigint, windows bigint, print bigint")


def merge_shards(windows: DataFrame) -> DataFrame:
    """Of windows that were single in their shard, those that another shard has, too: key, first, windows.

    Windows are dealt out by their hash, which spreads them evenly: a shard gives
    each only once. Every one is then searched in the sorted hashes of its group.
    """
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        prints = rows["print"].to_numpy()
        ordered = np.sort(prints)
        times = np.searchsorted(ordered, prints, "right") - np.searchsorted(ordered, prints, "left")
        return rows.loc[(times > 1) & rows["key"].notna(), ["key", "first", "windows"]]

    groups = windows.count() // MERGED + 1
    return windows.groupBy(F.pmod("print", F.lit(groups)).alias("part")).applyInPandas(
        merge, "key binary, first bigint, windows bigint")


def repeated_windows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where texts have ``length`` bytes that also start elsewhere: (key, found), found an array of (first, windows)."""
    cuts = stored(cut_texts(docs, length), "repeats_segments")
    kinds = stored(cuts.groupBy("anchor", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "first", "windows")).alias("place")), "repeats_kinds")
    copied = cuts.join(kinds.where("n > 1").select("anchor", "whole"), ["anchor", "whole"]).select("key", "first", "windows")
    varied = kinds.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / SHARE).alias("shares"), F.count(F.lit(1)).alias("kinds"))
    varied = varied.where("kinds > 1").select("anchor", "shares")
    wanted = kinds.join(varied, "anchor").select(
        "anchor", "shares", F.expr("pmod(whole, shares)").alias("share"), "place.*").groupBy("key").agg(
        F.collect_list(F.struct("anchor", "shares", "share", "first", "windows")).alias("segments"))
    texts = docs.select(text_key().alias("key"), F.col("text").cast("string").cast("binary").alias("text"))
    texts = texts.where(F.length("text") >= length).dropDuplicates(["key"])
    named = texts.join(wanted, "key").select("key", "text", F.explode("segments").alias("s"))
    segments = named.select("key", "s.*", F.substring("text", F.col("s.first").cast("int") + 1, F.col("s.windows").cast("int") + length - 1).alias("text"))
    segments = segments.repartition("anchor", "share").sortWithinPartitions("anchor", "share")
    searched = stored(search_shards(segments.select("key", "first", "anchor", "shares", "share", "text"), length), "repeats_shards")
    within = searched.where("print is null").select("key", "first", "windows")
    across = merge_shards(searched.where("print is not null"))
    return copied.union(within).union(across).groupBy("key").agg(F.collect_set(F.struct("first", "windows")).alias("found"))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove each byte of a text that lies in ``length`` bytes which also start anywhere else.

    Texts are taken as UTF-8 bytes and compared as they came; no match crosses
    from one document into another, and a document may repeat itself.

    One row per row of ``docs``: doc_id, n_bytes, kept (binary: what is left; a
    sign may be cut, so it need not be text), removed (array of start and end of
    each removed run, in bytes). Null and empty texts and those shorter than
    ``length`` lose nothing; of repeated rows every one goes; an empty table gives
    no rows; texts may be of any length; other columns are ignored.
    """
    def remove(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, firsts, windows in zip(*batch):
                removed = []
                for first, n in zip(firsts.tolist(), windows.tolist()):
                    end = first + n + length - 1
                    if removed and first <= removed[-1][1]:
                        removed[-1][1] = max(removed[-1][1], end)
                    else:
                        removed.append([first, end])
                edges = [0, *(x for run in removed for x in run), len(text)]
                rows.append((b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])),
                             [{"start": a, "end": b} for a, b in removed]))
            yield pd.DataFrame(rows, columns=["kept", "removed"])

    texts = docs.select(text_key().alias("key"), F.col("doc_id").cast("bigint").alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    removal = F.pandas_udf(remove, "kept binary, removed array<struct<start:bigint,end:bigint>>")
    found = F.array_sort(F.coalesce("found", F.array().cast("array<struct<first:bigint,windows:bigint>>")))
    return texts.join(repeated_windows(docs, length), "key", "left").withColumn("found", found).select(
        "doc_id", F.length("text").cast("bigint").alias("n_bytes"),
        removal("text", "found.first", "found.windows").alias("left")).select("doc_id", "n_bytes", "left.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its 400-byte repeats: sizes, removed runs and digest."""
    return without_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
