"""Align the tokens of two tokenizers and score each link by how many documents hold its pair of ids.

Both token streams of a text cover the same bytes. Wherever a token of each ends
at the same byte, a group ends; within a group, tokens whose bytes overlap are
linked. Pairs of linked ids are indexed the other way round: for each pair, a
compressed bitmap of the documents that hold it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infogrove.llm.bytepairs import byte_pair_encoding, token_ids, tokenizer_file
from infogrove.llm.shared import stored, whole_groups
from infogrove.sources.tables import read_table

# No token of either kind goes on over a space that follows another sign.
UNIT_STARTS = re.compile(r"(?<=\S)(?= )")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
# Units remembered between texts, and links of one block of the index.
REMEMBERED = 250_000
BLOCK_LINKS = 4_000_000
# New units tokenized together.
TOGETHER = 20_000
ALIGNED = ("block bigint, place int, doc_id string, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
           "groups string, pair bigint, plane int, bytes binary, bits binary")


class Aligner:
    """Aligns texts unit by unit, a unit being a space and what follows up to the next; remembers units it has met."""

    def __init__(self, byte_pairs: str, pieces: str):
        self.path, encoding = byte_pairs, byte_pair_encoding(byte_pairs)
        self.library = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.a_bytes = np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)], np.int64)
        names = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.pieces = [bytes([int(m[1], 16)]) if (m := BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode() for p in names]
        self.b_bytes = np.array(list(map(len, self.pieces)), np.int64)
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.groups: list[str | None] = []
        self.sizes = np.empty((0, 3), np.int64)
        self.links, self.starts, self.counts = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)

    def units(self, text: str) -> list[str]:
        """The units of a text, each without the space it begins with; the text is taken to follow a space."""
        parts = text.split(" ")
        if "" in parts or any(p[-1].isspace() for p in set(parts)):
            parts = [u[1:] for u in UNIT_STARTS.split(" " + text)]
        return parts

    def learn(self, units: list[str]) -> None:
        """Tokenize and align new units, in one go where they can follow one another."""
        alone = {u for u in units if not u or u[-1].isspace() or "▁" in u}
        joined = [u for u in units if u not in alone]
        for i in range(0, len(joined), TOGETHER):
            self.align(joined[i:i + TOGETHER])
        for unit in alone:
            self.align([unit])

    def align(self, units: list[str]) -> None:
        text = " ".join(units)
        a = token_ids(" " + text, self.path, plain=True).astype(np.int64)
        # After another unit, even an empty one keeps its space.
        b = np.array(self.library.encode("a " + text, num_threads=1), np.int64)[len(self.library.encode("a")):]
        if b"".join(map(self.pieces.__getitem__, b.tolist())) != b" " + text.encode():
            # Some unit is not spelled byte for byte: find it.
            if len(units) > 1:
                self.align(units[:len(units) // 2])
                self.align(units[len(units) // 2:])
            else:
                self.add(units, [None], np.zeros((1, 3), np.int64), np.empty(0, np.int64), np.zeros(1, np.int64))
            return
        a_ends, b_ends = np.cumsum(self.a_bytes[a]), np.cumsum(self.b_bytes[b])
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_cuts, b_cuts = np.searchsorted(a_ends, ends, "right"), np.searchsorted(b_ends, ends, "right")
        # Each A token is linked from the B token that holds its first byte to the one that holds its last.
        low = np.searchsorted(b_ends, a_ends - self.a_bytes[a], "right")
        n = np.searchsorted(b_ends, a_ends, "left") - low + 1
        from_a = np.repeat(np.arange(len(a)), n)
        to_b = np.arange(len(from_a)) - np.repeat(np.cumsum(n) - n - low, n)
        unit_ends = np.cumsum([len(u.encode()) + 1 for u in units])
        cuts = np.searchsorted(ends, unit_ends, "right")
        a_at, b_at = np.append(0, a_cuts)[np.append(0, cuts)], np.append(0, b_cuts)[np.append(0, cuts)]
        a_text, b_text = list(map(str, a.tolist())), list(map(str, b.tolist()))
        texts, i, j = [], 0, 0
        for k, m in zip(a_cuts.tolist(), b_cuts.tolist()):
            texts.append(f"{a_text[i]}|{b_text[j]}" if k - i == m - j == 1 else f"{','.join(a_text[i:k])}|{','.join(b_text[j:m])}")
            i, j = k, m
        edges = [0, *cuts.tolist()]
        self.add(units, [";".join(texts[i:j]) for i, j in zip(edges, edges[1:])],
                 np.stack([np.diff(a_at), np.diff(b_at), np.diff(edges)], axis=1), a[from_a] << 32 | b[to_b],
                 np.diff(np.searchsorted(from_a, a_at)))

    def add(self, units: list[str], groups: list[str | None], sizes: np.ndarray, links: np.ndarray, counts: np.ndarray) -> None:
        self.places.update(zip(units, range(len(self.places), len(self.places) + len(units))))
        self.groups += groups
        self.sizes = np.concatenate([self.sizes, sizes])
        self.starts = np.append(self.starts, len(self.links) + np.cumsum(counts) - counts)
        self.links, self.counts = np.append(self.links, links), np.append(self.counts, counts)

    def __call__(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, str, np.ndarray]]:
        """For each text: tokens of A, of B and groups; the groups as text; all linked pairs, A's id in the upper half."""
        if len(self.places) > REMEMBERED:
            self.forget()
        split = [self.units(t) if t else [] for t in texts]
        if new := {u for units in split for u in units} - self.places.keys():
            self.learn(list(new))
        for units in split:
            at = np.fromiter(map(self.places.__getitem__, units), np.int64, len(units))
            groups = list(map(self.groups.__getitem__, at.tolist()))
            if None in groups:
                at, groups = at[:0], []
            n = self.counts[at]
            yield (self.sizes[at].sum(axis=0), ";".join(groups),
                   self.links[np.arange(n.sum()) + np.repeat(self.starts[at] - np.cumsum(n) + n, n)])


def bitmaps(pairs: np.ndarray, places: np.ndarray, plane: int) -> pd.DataFrame:
    """A compressed bitmap of ``places`` for each pair; both arrays are sorted by pair, then place.

    ``bits`` holds the bytes of the bitmap that are not zero, ``bytes`` their numbers (uint32).
    """
    byte = places >> 3
    new_pair = np.append(True, pairs[1:] != pairs[:-1])
    starts = np.flatnonzero(new_pair | np.append(True, byte[1:] != byte[:-1]))
    bits = np.bitwise_or.reduceat((1 << (places & 7)).astype(np.uint8), starts).tobytes()
    numbers = byte[starts].astype("<u4").tobytes()
    edges = np.append(np.searchsorted(starts, np.flatnonzero(new_pair)), len(starts)).tolist()
    return pd.DataFrame({"pair": pairs[new_pair], "plane": plane, "bytes": [numbers[4 * i:4 * j] for i, j in zip(edges, edges[1:])],
                         "bits": [bits[i:j] for i, j in zip(edges, edges[1:])]})


def index_block(links: list[np.ndarray]) -> Iterator[pd.DataFrame]:
    """The inverted index of a block, given the linked pairs of each of its documents.

    Plane 0 has the documents that hold a pair. How many more times each holds it
    is spelled in binary over the planes 1, 2, 4, ... named by their digits' value.
    """
    pairs = np.concatenate(links)
    if not len(pairs):
        return
    order = np.argsort(pairs, kind="stable")
    places = np.repeat(np.arange(len(links), dtype=np.int32), list(map(len, links)))[order]
    pairs = pairs[order]
    new = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (places[1:] != places[:-1])))
    more = np.diff(np.append(new, len(pairs))) - 1
    pairs, places = pairs[new], places[new]
    yield bitmaps(pairs, places, 0)
    for digit in (1 << i for i in range(int(more.max()).bit_length())):
        if (has := more & digit > 0).any():
            yield bitmaps(pairs[has], places[has], digit)


def align_texts(docs: DataFrame, byte_pairs: str, pieces: str, digest: bool) -> DataFrame:
    """One row for each document and for each bitmap of the index; documents are numbered within blocks."""
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, block = Aligner(byte_pairs, pieces), TaskContext.get().partitionId() << 32
        links, size = [], 0
        for batch in batches:
            for i in range(0, len(batch), 200):
                rows = []
                for doc_id, (sizes, groups, pairs) in zip(batch["doc_id"][i:i + 200], aligner(list(batch["text"][i:i + 200]))):
                    text = hashlib.sha256(groups.encode()).hexdigest() if digest and groups else groups
                    rows.append((block, len(links), doc_id, *sizes.tolist(), len(pairs), text))
                    links.append(pairs)
                    size += len(pairs)
                    if size >= BLOCK_LINKS:
                        yield from (part.assign(block=block) for part in index_block(links))
                        links, size, block = [], 0, block + 1
                yield pd.DataFrame(rows, columns=["block", "place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"])
        if links:
            yield from (part.assign(block=block) for part in index_block(links))

    def complete(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kinds = {name: "Int64" if kind in ("int", "bigint") else object for name, kind in map(str.split, ALIGNED.split(", "))}
        for part in align(batches):
            yield part.reindex(columns=list(kinds)).astype(kinds)

    # As text, ids stay exact beside missing ones.
    return docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string")).mapInPandas(complete, ALIGNED)


def pair_counts(index: DataFrame) -> DataFrame:
    """(pair, n_docs, best): in how many documents ids are linked, and whether no other pair of the same A id has more."""
    counts = index.where("plane = 0").groupBy("pair").agg(F.sum(F.bitmap_count("bits")).alias("n_docs"))
    a = F.shiftright("pair", 32)
    most = counts.groupBy(a.alias("a")).agg(F.max("n_docs").alias("most"))
    return counts.withColumn("a", a).join(most, "a").select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def score_blocks(scored: DataFrame) -> DataFrame:
    """Give the counts of pairs back to the documents in their bitmaps: block, place, n_best, count_sum."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "block"):
            n = rows["bits"].map(len).to_numpy()
            bits = np.unpackbits(np.frombuffer(b"".join(rows["bits"]), np.uint8)[:, None], axis=1, bitorder="little")
            number, bit = np.nonzero(bits)
            places = np.frombuffer(b"".join(rows["bytes"]), "<u4").astype(np.int64)[number] * 8 + bit
            row = np.repeat(np.arange(len(rows)), n)[number]
            times = np.maximum(rows["plane"].to_numpy(np.int64), 1)
            sums = [np.zeros(places.max() + 1, np.int64) for _ in range(2)]
            for total, value in zip(sums, (times * rows["best"].to_numpy(), times * rows["n_docs"].to_numpy())):
                np.add.at(total, places, value[row])
            yield pd.DataFrame({"block": rows["block"].iloc[0], "place": np.arange(len(sums[0])), "n_best": sums[0], "count_sum": sums[1]})

    ordered = scored.repartition("block").sortWithinPartitions("block")
    return ordered.mapInPandas(score, "block bigint, place int, n_best bigint, count_sum bigint")


def align(docs: DataFrame, byte_pairs: str, pieces: str, digest: bool = False) -> DataFrame:
    """Align the tokens of a byte-level BPE file and of a SentencePiece model in every text.

    One row per row of ``docs``: doc_id; n_a, n_b, n_groups, n_links (tokens of
    both kinds, groups, linked pairs of tokens); ``groups``, the ids of each group
    as in ``a1,a2|b1;a3|b2,b3`` (its SHA-256 in hex if ``digest`` is set); n_best,
    the links to the id that A's id is linked with in most documents; count_sum,
    the number of documents with the pair, summed over all links.

    A text that is null or empty, or that a tokenizer does not spell byte for
    byte, has no tokens: zeros and an empty string. Repeated rows count once each;
    an empty table gives no rows; texts may be of any length; other columns are
    ignored. Special tokens inside texts are plain text.
    """
    rows = stored(align_texts(docs, byte_pairs, pieces, digest), "alignment")
    index = rows.where("pair is not null").select("block", "pair", "plane", "bytes", "bits")
    scores = score_blocks(index.join(pair_counts(index), "pair").select("block", "plane", "bytes", "bits", "n_docs", "best"))
    return rows.where("pair is null").join(scores, ["block", "place"], "left").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of every document's byte pairs and word pieces, with the digest of its groups."""
    return align(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                 tokenizer_file("piece_bpe_32k.model"), digest=True).withColumnRenamed("groups", "groups_sha256")
