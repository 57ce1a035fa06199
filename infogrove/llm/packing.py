"""Pack tokenized documents into fixed-length training sequences by concatenating and cutting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infogrove.llm.bytepairs import token_ids, tokenizer_file
from infogrove.llm.shared import running_starts, stored
from infogrove.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1


def tokenize_in_parts(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Token ids of each document with its place in the part (task) that wrote it.

    Columns: doc_id, ids (binary, little-endian uint32, end id included),
    n_tokens, part, part_start (tokens of the part before this document).
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [np.append(token_ids(t, tokenizer), np.uint32(end_id)) for t in batch["text"]]
            n = np.array([len(x) for x in ids], np.int64)
            before = start + np.cumsum(n) - n
            start += int(n.sum())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": [x.astype("<u4").tobytes() for x in ids],
                                "n_tokens": n, "part": part, "part_start": before})

    # As text, ids stay exact beside missing ones.
    return docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string")).mapInPandas(
        encode, "doc_id string, ids binary, n_tokens bigint, part bigint, part_start bigint")


def cut(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Split each document's ids where a sequence ends; the cut pieces carry their place in both."""
    for batch in batches:
        rows = []
        for doc_id, ids, n, at in zip(batch["doc_id"], batch["ids"], batch["n_tokens"], batch["at"]):
            start = 0
            while start < n:
                sequence, offset = divmod(at + start, size)
                length = min(size - offset, n - start)
                rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], n, sequence, offset))
                start += length
        yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS,
         end_id: int = END_ID) -> DataFrame:
    """Concatenate all documents and cut the stream every ``size`` tokens.

    The first pass writes each part's token ids; prefix sums over the parts'
    totals then give every document its place in the whole stream, and the
    second pass cuts at multiples of ``size``.  Nothing is shuffled, every
    sequence but the last is full, and a document longer than a sequence simply
    spans several.

    One row per piece: doc_id, start (tokens of its document before it), length,
    ids (binary, little-endian uint32), doc_tokens, sequence_id, offset (place
    in the sequence), padded_length.  Sequences are padded to ``size``; only the
    last one can be shorter, and it stays as it is when its length is a power of
    two.  A null or empty text gives the end id alone; repeated rows are packed
    once each; an empty table gives no rows; other columns are ignored.
    """
    parts = stored(tokenize_in_parts(docs, tokenizer or tokenizer_file("byte_bpe_50k.json"), end_id), "packing")
    totals = parts.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    placed = parts.join(F.broadcast(running_starts(totals, ["part"], "tokens")), "part")
    pieces = placed.select("doc_id", "ids", "n_tokens", (F.col("base") + F.col("part_start")).alias("at")).mapInPandas(
        lambda batches: cut(batches, size),
        "doc_id string, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
    pieces = pieces.withColumn("doc_id", F.col("doc_id").cast("bigint"))
    total = parts.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    last, rest = divmod(total, size)
    alone = rest > 0 and rest & (rest - 1) == 0
    return pieces.withColumn("padded_length", F.when((F.col("sequence_id") == last) & F.lit(alone), F.lit(rest))
                             .otherwise(F.lit(size)).cast("bigint"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2048-token sequences; one row per piece with the checksum of its ids."""
    return pack(read_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "padded_length")
