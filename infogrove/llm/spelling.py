"""Group words that differ by one letter, so that rare misspellings lead to the usual form."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infogrove.llm.shared import stored

# A reduced word is a number in this base, modulo 2**64; its digits are the symbols 1 to SYMBOLS.
BASE = 0x9E3779B97F4A7C15
SYMBOLS = 8
# Odd factor that spreads code points over the symbols.
SPREAD = 0x9E3779B1
# Signs of words worked on at once.
SIGNS = 1 << 19


def word_runs(docs: DataFrame, least_length: int = 1) -> DataFrame:
    """Each run of Latin letters of at least ``least_length`` signs, A-Z lower-cased: (doc_id, word), repeats kept.

    A text that is null or empty has none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{least_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).select(
        "doc_id", F.translate("word", string.ascii_uppercase, string.ascii_lowercase).alias("word"))


def reduced(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words by length: their places in the list, and their signs as symbols (one row a word)."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    for equal in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        step = max(1, SIGNS // max(1, lengths[equal[0]])) if len(equal) else 1
        for places in (equal[i:i + step] for i in range(0, len(equal), step)):
            signs = np.frombuffer("".join(words[i] for i in places).encode("utf-32-le"), "<u4")
            signs = signs.reshape(len(places), -1).astype(np.uint64)
            yield places, ((signs * np.uint64(SPREAD) >> np.uint64(16)) % np.uint64(SYMBOLS)) + np.uint64(1)


def powers(n: int) -> np.ndarray:
    """BASE to the power of n - 1, ..., 1, 0."""
    return np.multiply.accumulate(np.array([1, *[BASE] * (n - 1)], np.uint64))[::-1]


def with_codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add ``code``, the number of the reduced word."""
    for batch in batches:
        codes = np.zeros(len(batch), np.uint64)
        for places, symbols in reduced(list(batch["word"])):
            codes[places] = symbols @ powers(symbols.shape[1])
        yield batch.assign(code=codes.view(np.int64))


def neighbourhoods(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All reduced words one edit away from each: (``code``, ``near``).

    An edit can be undone, so each pair needs to be met from one side only: of the
    neighbours, the shorter ones and those with a greater symbol in one place are given.
    """
    for batch in batches:
        for _, symbols in reduced(list(batch["word"])):
            words, n = symbols.shape
            power = powers(n)
            terms = symbols * power
            code = terms.sum(axis=1)
            # Without sign i, the signs before it weigh one power less.
            before = np.zeros((words, n), np.uint64)
            if n > 1:
                before[:, 1:] = np.cumsum(symbols[:, :-1] * power[1:], axis=1)
            after = code[:, None] - np.cumsum(terms, axis=1)
            # Of equal neighbouring symbols it makes no difference which one goes.
            differs = np.ones((words, n), bool)
            differs[:, :-1] = symbols[:, :-1] != symbols[:, 1:]
            more = np.arange(1, SYMBOLS, dtype=np.uint64)
            raised = code[:, None, None] + power[None, :, None] * more
            allowed = symbols[:, :, None] + more <= SYMBOLS
            near = np.concatenate([(before + after)[differs], raised[allowed]])
            own = np.concatenate([np.repeat(code, differs.sum(axis=1)), np.repeat(code, allowed.sum(axis=(1, 2)))])
            yield pd.DataFrame({"code": own.view(np.int64), "near": near.view(np.int64)})


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of distinct ``word`` values one inserted, deleted or replaced sign apart, each once: (a, n_a, b, n_b).

    Letters are hashed to a few symbols. Words one edit apart then have reduced
    words at most one edit apart, so the neighbourhoods of all reduced words are
    joined with the reduced words that exist, and the words behind each match are
    compared in full.
    """
    coded = stored(words.select("word", "n").mapInPandas(with_codes, "word string, n bigint, code bigint"), "spelling_codes")
    vocabulary = coded.groupBy("code").agg(F.min("word").alias("word"))
    around = vocabulary.mapInPandas(neighbourhoods, "code bigint, near bigint")
    matches = around.where("code <> near").join(vocabulary.select(F.col("code").alias("near")), "near")
    a = coded.select("code", F.col("word").alias("a"), F.col("n").alias("n_a"))
    b = coded.select(F.col("code").alias("near"), F.col("word").alias("b"), F.col("n").alias("n_b"))
    alike = a.join(b, F.col("code") == F.col("near")).where("a < b").select("a", "n_a", "b", "n_b")
    apart = a.join(matches, "code").join(b, "near").select("a", "n_a", "b", "n_b")
    return alike.union(apart).where(F.levenshtein("a", "b", 1) == 1)


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word`` -> ``form`` to its end: (word, root) of every word with a form.

    Each round doubles the length of all steps, so a chain of n forms takes log2(n) rounds.
    """
    hops = stored(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        ahead = hops.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        hops = stored(hops.join(ahead, "root", "left").select(
            "word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "spelling_roots")
        if hops.where("moved").isEmpty():
            return hops.drop("moved")
        hops = hops.drop("moved")


def group_variants(words: DataFrame, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Lead each word to the much more frequent word that differs by one sign.

    ``words`` has ``word`` and ``n``, its number of occurrences; rows of one word
    add up, so a table may give a row for each occurrence with n = 1. Words met
    fewer than ``least_count`` times take no part, null and empty words neither.

    One row per word: word, n, n_near (words one sign apart), form (of those the
    one with the largest n, on a tie the first in code-point order, if it is at
    least ``ratio`` times as frequent; else null), form_n, and root: where the
    forms lead in the end, the word itself without one. An empty table gives no
    rows; other columns are ignored; words may have any length.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    counted = stored(words.where("word <> ''").groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))
                     .where(F.col("n") >= least_count), "spelling_words")
    pairs = near_words(counted)
    ends = F.array(F.struct(F.col("a").alias("word"), F.col("n_a").alias("n"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("n_b").alias("n"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = pairs.select(F.inline(ends)).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.order") >= ratio * F.col("n")
    joined = stored(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.order")).alias("form_n")), "spelling_forms")
    roots = last_forms(joined.where("form is not null"))
    return joined.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
