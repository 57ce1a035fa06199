"""SimHash fingerprints of texts and the groups of documents whose fingerprints nearly agree."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infogrove.llm.shared import components, map_texts, stored
from infogrove.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
BYTES = 8
# Hashes whose bits are counted at once: 4 MB of unpacked bits.
COUNTED = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    Words are runs without ASCII white space, A-Z lower-cased; every run of
    ``words`` words (repeats included) votes with its XXH64 on each bit, and a
    bit is set if more than half of the votes have it.  A text with fewer words
    votes once, as a whole; a text without words gives zero.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    width = min(words, len(found))
    runs = map(slice, starts[:len(found) - width + 1].tolist(), ends[width - 1:].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, runs), repeat(SEED)), ">u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), COUNTED):
        bits = np.unpackbits(hashes[i:i + COUNTED].view(np.uint8).reshape(-1, BYTES), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint bigint) for every row of ``docs``."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "fingerprint": np.array([fingerprint(t, words) for t in batch["text"]], np.int64)})

    return map_texts(docs, compute, "fingerprint bigint")


def near_pairs(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes (i < j) of the distinct ``values`` (uint64) that differ in at most ``max_bits`` bits."""
    if len(values) <= 1024:
        first, second = np.triu_indices(len(values), 1)
        near = np.bitwise_count(values[first] ^ values[second]) <= max_bits
        return first[near], second[near]
    # Many values share all but a few bytes: look up each value's neighbours instead of comparing all.
    order = np.argsort(values)
    ranked = values[order]
    spread = int(np.bitwise_or.reduce(values ^ values[0]))
    loose = [1 << b for b in range(64) if spread >> b & 1]
    found = []
    for bits in range(1, max_bits + 1):
        for flips in combinations(loose, bits):
            wanted = values ^ np.uint64(sum(flips))
            at = np.minimum(np.searchsorted(ranked, wanted), len(ranked) - 1)
            hit = np.flatnonzero((ranked[at] == wanted) & (values < wanted))
            found.append((hit, order[at[hit]]))
    first, second = (np.concatenate(x) for x in zip(*found))
    return np.minimum(first, second), np.maximum(first, second)


def fingerprint_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between the ``node`` ids of distinct fingerprints within ``max_bits`` bits.

    Two fingerprints within k bits agree in at least 8-k of their 8 bytes.  An
    inverted index therefore lists each fingerprint under every choice of 8-k
    byte positions with the bytes found there: a pair that reaches the minimum
    number of shared positional bytes meets in some list, and only such pairs
    do.  All members of a list agree but in k bytes, so it never has more than
    256**k members, however many near copies there are.  Pairs are then checked
    bit by bit.
    """
    masks = [(1 << 64) - 1 - sum(0xFF << 8 * p for p in free) for free in combinations(range(BYTES), max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    lists = F.array(*[F.struct(F.lit(i).alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared"))
                      for i, m in enumerate(signed)])
    postings = nodes.select("fingerprint", "node", F.explode(lists).alias("key"))
    postings = postings.select("fingerprint", "node", "key.positions", "key.shared")
    keys = ["positions", "shared"]
    met = postings.groupBy(keys).count().where("count > 1").select(keys)
    members = postings.join(met, keys, "left_semi").groupBy(keys).agg(
        F.collect_list(F.struct("fingerprint", "node")).alias("members"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("members")
            ends, flat = lists.offsets.to_numpy(), lists.flatten()
            if not len(flat):
                continue
            ends = ends - ends[0]
            values = flat.field("fingerprint").to_numpy().view(np.uint64)
            node = flat.field("node").to_numpy()
            found = [(i, near_pairs(values[i:j], max_bits)) for i, j in zip(ends, ends[1:])]
            pairs = [(i + a, i + b) for i, (a, b) in found]
            first, second = (np.concatenate(x) for x in zip(*pairs))
            yield pa.RecordBatch.from_arrays([pa.array(node[first]), pa.array(node[second])], ["a", "b"])

    return members.select("members").mapInArrow(verify, "a bigint, b bigint").distinct()


def fingerprint_groups(nodes: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, component_id) of distinct fingerprints: the smallest ``node`` that each is linked to."""
    groups = components(fingerprint_links(nodes, max_bits), "fingerprint_groups")
    return nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked through steps of at most ``max_bits`` bits.

    One row per input row: doc_id, fingerprint (bigint), component_id (the
    smallest doc_id reachable, its own included).  Documents with equal
    fingerprints count as one node, so a huge group of copies costs no more than
    its distinct fingerprints.  Null and empty texts have fingerprint zero and
    link like any other; repeated rows come back as often as they came; a null
    doc_id belongs to its fingerprint's group but never names it.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null"),
                   "distinct_fingerprints")
    return prints.join(fingerprint_groups(nodes, max_bits), "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def without_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for each group that ``near_duplicates`` finds: that of the smallest doc_id.

    A row without a doc_id is kept only if its group has no other.  Rows are
    numbered, and written with their numbers, so that those that share a doc_id
    can be told apart.
    """
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    rows = stored(docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("doc_id"),
                              F.pandas_udf(compute, "bigint")(F.col("text").cast("string")).alias("_fingerprint"),
                              F.monotonically_increasing_id().alias("_row")), "numbered_documents")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = stored(rows.groupBy(F.col("_fingerprint").alias("fingerprint")).agg(F.min(order).alias("first")),
                   "distinct_fingerprints")
    groups = fingerprint_groups(first.select("fingerprint", F.col("first._row").alias("node")), max_bits)
    kept = first.join(groups, "fingerprint").groupBy("component_id").agg(
        F.min("first").alias("first")).select("first._row")
    copies = rows.select("_row").join(kept, "_row", "left_anti")
    return rows.join(copies, "_row", "left_anti").select("document.*")


def fingerprint_hex(column: str = "fingerprint"):
    """A fingerprint column as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(column), 16, "0"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word runs, at most 2 differing bits."""
    return near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", fingerprint_hex().alias("fingerprint"), "component_id")
