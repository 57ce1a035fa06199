"""Toxicity categories predicted one after the other by a chain of linear models."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infogrove.llm.shared import map_texts
from infogrove.sources.tables import read_table

CATEGORIES = ("quality", "toxic")
# Labelled documents the chain is fitted on; the fit runs on the driver, so this bounds its memory.
TRAINING_ROWS = 10_000
FOLDS = 3
GRAM = 5
RUN_SLOTS = 1 << 18
SLOTS = 2 * RUN_SLOTS
FEATURES = 4000
# Documents whose features are gone through at once in the fit.
FITTED = 1000
THRESHOLD = 0.5
STEPS = 80
# Signs other than ASCII letters and digits count as space; bytes of other scripts stay.
FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
PLACES = np.array([pow(0x9E3779B1, i + 1, 1 << 32) for i in range(GRAM)], np.uint32)


def grams(text: str | None) -> np.ndarray:
    """Slots of the distinct runs of five bytes in a lower-cased text, word boundaries included.

    Runs that occur again have a second slot: some stems are harmless once and telling when repeated.
    """
    data = np.frombuffer(b" " + b" ".join((text or "").encode().translate(FOLD).split()) + b"    ", np.uint8)
    runs = len(data) - GRAM + 1
    mixed = np.zeros(runs, np.uint32)
    for i in range(GRAM):
        mixed += data[i:i + runs] * PLACES[i]
    slots = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x85EBCA6B) >> np.uint32(14)
    last = np.zeros(RUN_SLOTS, np.int32)
    order = np.arange(runs, dtype=np.int32)
    last[slots] = order
    final = last[slots] == order
    again = slots[~final]
    order = order[:len(again)]
    last[again] = order
    return np.append(slots[final], again[last[again] == order] + np.uint32(RUN_SLOTS)).astype(np.int32)


@dataclass
class Link:
    """One model of the chain: a weight per slot, one per earlier category, and an intercept."""

    weights: np.ndarray
    earlier: np.ndarray
    intercept: float

    def probability(self, slots: list[np.ndarray], before: np.ndarray) -> np.ndarray:
        sums = np.array([self.weights[s].sum() for s in slots], np.float64)
        return 1 / (1 + np.exp(-np.clip(sums + before @ self.earlier + self.intercept, -30, 30)))


def fit_link(slots: list[np.ndarray], before: np.ndarray, labels: np.ndarray) -> Link:
    """Logistic regression on the slots whose presence tells the classes apart best.

    Each slot is scaled by the log ratio of its smoothed frequencies in the two
    classes, so that rare but telling runs count; the weights then come from
    accelerated gradient steps with a small penalty.
    """
    positives = max(labels.sum(), 1)
    negatives = max(len(labels) - labels.sum(), 1)
    with_yes, with_no = np.zeros(SLOTS), np.zeros(SLOTS)
    for own, label in zip(slots, labels):
        (with_yes if label == 1 else with_no)[own] += 1
    ratio = np.log((with_yes + 0.5) / (positives + 1)) - np.log((with_no + 0.5) / (negatives + 1))
    telling = np.abs(with_yes / positives - with_no / negatives) * ratio ** 2 * (with_yes + with_no >= 2)
    chosen = np.argsort(-telling, kind="stable")[:FEATURES]
    place = np.full(SLOTS, -1)
    place[chosen] = np.arange(len(chosen))
    parts = []
    for i in range(0, len(slots), FITTED):
        kept = [found[found >= 0] for found in (place[own] for own in slots[i:i + FITTED])]
        rows = np.repeat(np.arange(len(kept), dtype=np.int32), [len(k) for k in kept])
        parts.append((slice(i, i + len(kept)), rows, np.concatenate(kept).astype(np.int32)))
    scale = np.clip(ratio[chosen], -4, 4)
    size = len(chosen)
    extra = np.hstack([before, np.ones((len(slots), 1))])
    theta = np.zeros(size + extra.shape[1])
    penalty = np.append(np.full(size, 1e-3), np.full(extra.shape[1], 1e-5))
    weight = np.where(labels == 1, 0.5 / positives, 0.5 / negatives)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        sums, scaled = extra @ theta[size:], theta[:size] * scale
        for own, rows, columns in parts:
            sums[own] += np.bincount(rows, scaled[columns], own.stop - own.start)
        error = (1 / (1 + np.exp(-np.clip(sums, -30, 30))) - labels) * weight
        by_slot = sum(np.bincount(columns, error[own][rows], size) for own, rows, columns in parts)
        gradient = np.append(by_slot * scale, error @ extra) + penalty * theta
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        theta -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(SLOTS, np.float32)
    weights[chosen] = theta[:size] * scale
    return Link(weights, theta[size:-1], theta[-1])


def fit_chain(slots: list[np.ndarray], labels: np.ndarray) -> list[Link]:
    """Fit one model per label column (0, 1, or NaN where unknown), each given the earlier ones' probabilities.

    In training, those probabilities come from models that have not seen the
    row, as they will when the chain meets new texts.
    """
    chain, before = [], np.empty((len(slots), 0))
    fold = np.arange(len(slots)) % FOLDS
    for column in range(labels.shape[1]):
        known = ~np.isnan(labels[:, column])

        def fit(rows: np.ndarray) -> Link:
            picked = np.flatnonzero(rows & known)
            if not len(picked):
                return Link(np.zeros(SLOTS, np.float32), np.zeros(before.shape[1]), -30.0)
            return fit_link([slots[i] for i in picked], before[picked], labels[picked, column])

        chain.append(fit(np.ones(len(slots), bool)))
        if column + 1 < labels.shape[1]:
            unseen = np.zeros(len(slots))
            for f in range(FOLDS):
                out = np.flatnonzero(fold == f)
                unseen[out] = fit(fold != f).probability([slots[i] for i in out], before[out])
            before = np.column_stack([before, unseen])
    return chain


def train(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES,
          max_rows: int = TRAINING_ROWS) -> list[Link]:
    """Fit the chain on at most ``max_rows`` labelled documents, drawn by a hash of their id."""
    known = labels.select(F.col("doc_id").cast("bigint"), *[F.col(c).cast("double") for c in categories]).where(
        "doc_id is not null")
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).join(F.broadcast(drawn), "doc_id")

    def featurize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id", *categories]].assign(slots=[grams(t).tobytes() for t in batch["text"]])

    schema = "doc_id bigint, " + ", ".join(f"{c} double" for c in categories) + ", slots binary"
    rows = texts.mapInPandas(featurize, schema).toPandas()
    # The order of rows must not depend on how the tables are stored.
    rows = rows.loc[rows["doc_id"].map(lambda i: hashlib.sha256(str(i).encode()).digest()).sort_values().index]
    return fit_chain([np.frombuffer(s, np.int32) for s in rows["slots"]], rows[list(categories)].to_numpy(float))


def judge(texts: pd.Series, chain: list[Link], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each category for each text, and whether the text is toxic."""
    slots = [grams(t) for t in texts]
    known = np.empty((len(texts), 0))
    for link in chain:
        known = np.column_stack([known, link.probability(slots, known)])
    said = texts.fillna("").str.strip().ne("").to_numpy()
    return known, (known[:, -1] > threshold) & said


def score(docs: DataFrame, chain: list[Link], categories: tuple[str, ...] = CATEGORIES,
          threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, one ``<category>_probability`` each, toxic) for every row of ``docs``.

    ``toxic`` says whether the last category's probability exceeds
    ``threshold``.  Null and empty texts are scored like any text without
    content and are never toxic; other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(chain)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known, toxic = judge(batch["text"], model.value, threshold)
            result = pd.DataFrame(known, columns=[f"{c}_probability" for c in categories])
            result.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield result.assign(toxic=toxic)

    return map_texts(docs, predict, ", ".join(f"{c}_probability double" for c in categories) + ", toxic boolean")


def without_toxic(docs: DataFrame, chain: list[Link], threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the toxic rows; each row is judged by its own text, whatever its doc_id."""
    model = docs.sparkSession.sparkContext.broadcast(chain)

    def toxic(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(judge(texts, model.value, threshold)[1])

    return docs.where(~F.pandas_udf(toxic, "boolean")(F.col("text").cast("string")))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality and toxicity of every document, from a chain fitted on the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return score(docs, train(docs, labels))
