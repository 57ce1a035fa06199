"""Token-id files: word-aligned packing of ids into binary files that training jobs can read by block."""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infogrove.llm.bytepairs import token_ids, tokenizer_file
from infogrove.llm.shared import running_starts, stored
from infogrove.session import run_folder
from infogrove.sources.tables import read_table

BLOCK_IDS = 1024
END_ID = 0
# Ids per 64-bit word and bits of each, by selector (the word's top four bits).
LAYOUTS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20))
WIDEST = LAYOUTS[-1][1]
MAGIC = b"IDWORDS1"
# Magic, then the number of ids, words, escapes and documents.
HEADER = struct.Struct("<8s4Q")
BLOCKS_AT_ONCE = 512
# A task starts a new file when this many ids are waiting (32 MB in memory).
FILE_IDS = 1 << 23


def pack_blocks(table: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack blocks of ids of at most 20 bits side by side; returns (words, words of each block).

    ``table`` has a row per block, with zeros behind its ``sizes`` ids so that
    the last word can run over the end.
    """
    bits = np.frexp(table.astype(np.float32))[1].astype(np.uint8)
    # The layout each position would take: the one with most ids that all fit.
    choice = np.full((len(table), BLOCK_IDS), len(LAYOUTS) - 1, np.uint8)
    most, seen = bits[:, :BLOCK_IDS].copy(), 1
    for selector in reversed(range(len(LAYOUTS))):
        count, width = LAYOUTS[selector]
        for j in range(seen, count):
            np.maximum(most, bits[:, j:j + BLOCK_IDS], out=most)
        seen = count
        fits = most <= width
        if not fits.any():
            break
        choice[fits] = selector
    counts = np.array([n for n, _ in LAYOUTS])
    at, going, taken, n_words = np.zeros(len(table), np.int64), np.arange(len(table)), [], np.zeros(len(table), np.int64)
    while len(going):
        start = at[going]
        selector = choice[going, start]
        taken.append((going, start, selector, n_words[going]))
        n_words[going] += 1
        at[going] = start + counts[selector]
        going = going[at[going] < sizes[going]]
    block, start, selector, nth = (np.concatenate(x) for x in zip(*taken))
    packed = selector.astype(np.uint64) << np.uint64(60)
    flat, places = table.ravel(), block * table.shape[1] + start
    for s, (count, width) in enumerate(LAYOUTS):
        here = np.flatnonzero(selector == s)
        if len(here):
            word, place = packed[here], places[here]
            for j in range(count):
                word |= flat[place + j].astype(np.uint64) << np.uint64(j * width)
            packed[here] = word
    words = np.empty(len(packed), np.uint64)
    words[(np.cumsum(n_words) - n_words)[block] + nth] = packed
    return words, n_words


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack ids into words; returns (words, first word of each block and the total, escapes).

    Each block of 1024 ids starts a new word.  A word holds as many of the next
    ids as fit one of the layouts.  An id of more than 20 bits is escaped: its
    place holds zero, and its position and value are listed in ``escapes``.
    """
    wide = np.flatnonzero(ids >> ids.dtype.type(WIDEST))
    escapes = np.stack([wide.astype(np.uint64), ids[wide].astype(np.uint64)], axis=1)
    blocks = -(-len(ids) // BLOCK_IDS)
    small = np.zeros(blocks * BLOCK_IDS, np.uint32)
    small[:len(ids)] = ids & ids.dtype.type(0xFFFFFFFF)
    small[wide] = 0
    sizes = np.minimum(BLOCK_IDS, len(ids) - BLOCK_IDS * np.arange(blocks))
    words, counts = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    for i in range(0, blocks, BLOCKS_AT_ONCE):
        part = small[i * BLOCK_IDS:(i + BLOCKS_AT_ONCE) * BLOCK_IDS].reshape(-1, BLOCK_IDS)
        packed, n_words = pack_blocks(np.pad(part, ((0, 0), (0, LAYOUTS[0][0]))), sizes[i:i + BLOCKS_AT_ONCE])
        words.append(packed)
        counts.append(n_words)
    return np.concatenate(words), np.cumsum(np.concatenate(counts)).astype(np.uint64), escapes


def decode_ids(words: np.ndarray, firsts: np.ndarray, escapes: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids (uint64) of whole blocks, given their words and each block's first word."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([n for n, _ in LAYOUTS])[selector]
    ends = np.cumsum(counts)
    firsts = firsts.astype(np.int64)
    lengths = np.diff(firsts)
    # A block's last word may run over its end: each block writes from its own start, in order.
    before = np.append(0, ends)[firsts[:-1]]
    starts = ends - counts - np.repeat(before, lengths) + np.repeat(BLOCK_IDS * np.arange(len(lengths)), lengths)
    limits = np.repeat(np.minimum(BLOCK_IDS * np.arange(1, len(lengths) + 1), n_ids), lengths)
    ids = np.zeros(n_ids, np.uint64)
    for s, (count, width) in enumerate(LAYOUTS):
        here = np.flatnonzero(selector == s)
        mask = np.uint64((1 << width) - 1)
        for j in range(count):
            to = starts[here] + j
            inside = to < limits[here]
            ids[to[inside]] = words[here[inside]] >> np.uint64(j * width) & mask
    ids[escapes[:, 0].astype(np.int64)] = escapes[:, 1]
    return ids


def write_file(folder: str, doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> str:
    """Write one file under a new name and return its path.

    Layout, all little-endian: header, words, first word of each block (and the
    total), escapes (position, value), then each document's id and number of
    ids.  The number is negative, and the id zero, for a document without an id.
    """
    words, firsts, escapes = encode_ids(ids)
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    name = f"{uuid.uuid4().hex}.ids"
    with system.open_output_stream(f"{root}/{name}") as out:
        out.write(HEADER.pack(MAGIC, len(ids), len(words), len(escapes), len(doc_ids)))
        for part in (words, firsts, escapes):
            out.write(part.astype("<u8").tobytes())
        for part in ([d or 0 for d in doc_ids], [-n if d is None else n for d, n in zip(doc_ids, lengths)]):
            out.write(np.array(part, "<i8").tobytes())
    return f"{folder}/{name}"


def read_file(path: str) -> tuple[pd.api.extensions.ExtensionArray, np.ndarray, np.ndarray]:
    """(doc ids, which can be missing, number of ids of each document, all ids) of one file."""
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_stream(name) as source:
        data = source.read()
    magic, n_ids, n_words, n_escapes, n_docs = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError(f"{path} is not a token-id file")
    blocks = -(-n_ids // BLOCK_IDS)
    sizes = [n_words, blocks + 1, 2 * n_escapes, n_docs, n_docs]
    words, firsts, escapes, doc_ids, lengths = np.split(
        np.frombuffer(data, "<u8", offset=HEADER.size), np.cumsum(sizes)[:-1])
    lengths = lengths.view("<i8")
    named = pd.arrays.IntegerArray(doc_ids.view("<i8"), lengths < 0)
    return named, np.abs(lengths), decode_ids(words, firsts, escapes.reshape(-1, 2), n_ids)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Tokenize ``docs`` and write their ids to files in ascending doc_id order.

    Returns the list of files: part and file (their order), path, n_tokens,
    start (ids in all files before it).  Documents without a doc_id come
    first.  Every attempt of a task writes under new names and the list, itself written as a table, names only those of the
    attempt that counted, so a repeated or lost task leaves no trace in it.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, waiting, ids, files = TaskContext.get().partitionId(), [], [], 0

        def flush() -> pd.DataFrame:
            whole = np.concatenate(ids)
            path = write_file(folder, waiting, [len(x) for x in ids], whole)
            return pd.DataFrame({"part": [part], "file": [files], "path": [path], "n_tokens": [len(whole)]})

        size = 0
        for batch in batches:
            for doc_id, named, text in zip(batch["doc_id"], batch["named"], batch["text"]):
                waiting.append(doc_id if named else None)
                ids.append(np.append(token_ids(text, tokenizer), np.uint32(end_id)))
                size += len(ids[-1])
                if size >= FILE_IDS:
                    yield flush()
                    waiting, ids, size, files = [], [], 0, files + 1
        if waiting:
            yield flush()

    ordered = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id", "text")
    # Without nulls, ids stay whole numbers in pandas.
    ordered = ordered.select(
        F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNotNull().alias("named"), "text")
    files = stored(ordered.mapInPandas(write, "part bigint, file bigint, path string, n_tokens bigint"), "token_files")
    starts = running_starts(files, ["part", "file"], "n_tokens")
    return files.join(F.broadcast(starts), ["part", "file"]).withColumnRenamed("base", "start")


def read_token_files(files: DataFrame) -> DataFrame:
    """Read listed files back: doc_id, start (ids of all documents before it), n_tokens, ids (binary uint32)."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                doc_ids, lengths, ids = read_file(path)
                data = ids.astype("<u4").tobytes()
                ends = np.cumsum(lengths)
                for i in range(0, len(doc_ids), 2000):
                    n, end = lengths[i:i + 2000], ends[i:i + 2000]
                    yield pd.DataFrame({"doc_id": doc_ids[i:i + 2000], "start": start + end - n, "n_tokens": n,
                                        "ids": [data[4 * (e - k):4 * e] for e, k in zip(end.tolist(), n.tolist())]})

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    tasks = max(1, files.count())
    return files.select("path", "start").repartition(tasks).mapInPandas(read, schema)


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token-id files, read them back and return each one's place and checksum.

    A null or empty text holds the end id alone; repeated rows are written once
    each; an empty table gives no files and no rows.
    """
    files = write_token_files(read_table(spark, folder, "documents"), run_folder(spark, "token_ids"),
                              tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
