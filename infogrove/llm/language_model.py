"""Score texts with a small causal self-attention model, and with a plain word-frequency baseline."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infogrove.llm.bytepairs import byte_pair_encoding, token_ids, tokenizer_file
from infogrove.llm.shared import stored
from infogrove.sources.tables import read_table

# A window holds 32 tokens and predicts the successors of its last 16, so every token is scored once
# with 16 to 31 tokens of context.
STEP = 16
# Tokens with an embedding of their own, and tokens that are a class of their own when predicted.
EMBEDDED, ALONE, TAILS = 1024, 96, 32
CLASSES = ALONE + TAILS
WIDTH = 16
ROUNDS = 2
BATCH = 512
# Windows computed at once: few enough that their class scores (1 MB) stay in the processor's cache.
SCORED = 128
# A block of texts ends when it has so many distinct words, or words in all.
BLOCK_WORDS, BLOCK_LENGTH = 400_000, 6_000_000
END = b"\n"
SMOOTHING = 0.1


class Words(dict):
    """Numbers words in the order they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def expand(codes: np.ndarray, lengths: np.ndarray, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of coded words, given all words' ids and lengths; and the number of tokens of each."""
    starts = np.cumsum(lengths) - lengths
    n = lengths[codes]
    return flat[np.arange(n.sum()) + np.repeat(starts[codes] - np.cumsum(n) + n, n)], n


def windows_of(ids: np.ndarray, sizes: np.ndarray, start_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over texts laid end to end: token ids (33 each), the text of each, and how many targets count."""
    steps = -(-sizes // STEP)
    regions = (steps + 2) * STEP
    begins = np.cumsum(regions) - regions
    laid = np.full(int(regions.sum()), start_id, ids.dtype)
    laid[np.arange(len(ids)) + np.repeat(begins + STEP + 1 - np.cumsum(sizes) + sizes, sizes)] = ids
    text = np.repeat(np.arange(len(sizes)), steps)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(steps) - steps, steps)
    at = begins[text] + nth * STEP
    return laid[at[:, None] + np.arange(2 * STEP + 1)], text, np.minimum(STEP, sizes[text] - nth * STEP)


def code_texts(batches: Iterator[pd.DataFrame], tokenizer: str) -> Iterator[pd.DataFrame]:
    """Split a partition into blocks of texts that share a list of words.

    Gives five kinds of rows: ``doc`` (the numbers of its words), ``word`` (its
    number, text, and how often the block's training texts have it), ``list``
    (token ids of all words of the block, and how many each has), ``tokens`` (how
    often the training texts have each token) and ``training`` (the token ids of up
    to 500 training texts, each with its end).
    """
    encoding, part, nth = byte_pair_encoding(tokenizer), TaskContext.get().partitionId(), 0
    words, docs, size = Words({END: 0}), [], 0

    def close() -> Iterator[pd.DataFrame]:
        block = part << 24 | nth
        ids, lengths, counts = [encoding.encode_to_numpy("<|endoftext|>", allowed_special="all")], [1], np.zeros(len(words), np.int64)
        for word in list(words)[1:]:
            ids.append(token_ids(" " + word.decode(), tokenizer, plain=True))
            lengths.append(len(ids[-1]))
        lengths, flat = np.array(lengths), np.concatenate(ids).astype(np.uint16)
        training = [codes for _, held_out, codes in docs if not held_out]
        for i in range(0, len(training), 500):
            codes = np.concatenate(training[i:i + 500])
            counts += np.bincount(codes, minlength=len(words))
            yield pd.DataFrame({"kind": "training", "block": block,
                                "ids": [expand(codes, lengths, flat)[0].astype("<u2").tobytes()]})
        yield pd.DataFrame({"kind": "doc", "block": block, "doc_id": [d for d, _, _ in docs],
                            "held_out": [h for _, h, _ in docs], "ids": [c.astype("<i4").tobytes() for _, _, c in docs]})
        tokens = np.bincount(flat, np.repeat(counts, lengths), encoding.n_vocab).astype("<i8")
        yield pd.DataFrame({"kind": "tokens", "block": block, "ids": [tokens.tobytes()]})
        yield pd.DataFrame({"kind": "list", "block": block, "ids": [flat.astype("<u2").tobytes()],
                            "word": [lengths.astype("<i4").tobytes()]})
        texts = list(words)
        for i in range(0, len(texts), 50_000):
            yield pd.DataFrame({"kind": "word", "block": block, "code": range(i, min(i + 50_000, len(texts))),
                                "word": texts[i:i + 50_000], "n": counts[i:i + 50_000]})

    columns = ["kind", "block", "doc_id", "held_out", "code", "word", "n", "ids"]
    for batch in batches:
        for doc_id, held_out, text in zip(batch["doc_id"], batch["held_out"], batch["text"]):
            own = (text or "").encode().lower().split()
            own.append(END)
            docs.append((doc_id, held_out, np.fromiter(map(words.__getitem__, own), np.int32, len(own))))
            size += len(own)
            if size >= BLOCK_LENGTH or len(words) >= BLOCK_WORDS:
                yield from (rows.reindex(columns=columns).astype({"doc_id": object}) for rows in close())
                words, docs, size, nth = Words({END: 0}), [], 0, nth + 1
    if docs:
        yield from (rows.reindex(columns=columns).astype({"doc_id": object}) for rows in close())


CODED = ("kind string, block bigint, doc_id string, held_out boolean, code int, word binary, n bigint, ids binary")


@dataclass
class Model:
    """Next-token model: what a token predicts by itself, corrected by attention over its context."""

    place: np.ndarray        # embedding of each token
    group: np.ndarray        # class of each token
    within: np.ndarray       # log probability of each token within its class
    pairs: np.ndarray        # log probability of each class after each embedded token
    embedding: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    output: np.ndarray
    distance: np.ndarray     # attention to each earlier position; minus infinity for later ones

    TRAINED = ("embedding", "query", "key", "value", "output", "distance")

    def attend(self, x: np.ndarray) -> tuple:
        """Attention of the last 16 tokens of each window over the tokens up to them."""
        q, k, v = x[:, STEP:] @ self.query, x @ self.key, x @ self.value
        weights = np.exp(np.minimum(q @ k.transpose(0, 2, 1) + self.distance, 40))
        weights /= weights.sum(axis=2, keepdims=True)
        return q, k, v, weights, weights @ v

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Natural log probability of each window's 16 target tokens."""
        inputs, targets = self.place[windows[:, :-1]], windows[:, STEP + 1:]
        context = self.attend(self.embedding[inputs])[-1]
        scores = context.reshape(-1, WIDTH) @ self.output
        scores += self.pairs[inputs[:, STEP:].ravel()]
        chosen = scores[np.arange(len(scores)), self.group[targets].ravel()]
        return (chosen - np.log(np.exp(scores, out=scores).sum(axis=1))).reshape(targets.shape) + self.within[targets]

    def gradients(self, windows: np.ndarray, valid: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients by parameter of the loss summed over each window's first ``valid`` targets."""
        inputs, targets = self.place[windows[:, :-1]], self.group[windows[:, STEP + 1:]].ravel()
        x = self.embedding[inputs]
        q, k, v, weights, context = self.attend(x)
        flat = context.reshape(-1, WIDTH)
        error = np.exp(flat @ self.output + self.pairs[inputs[:, STEP:].ravel()])
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(error)), targets] -= 1
        error[(np.arange(STEP) >= valid[:, None]).ravel()] = 0
        back = (error @ self.output.T).reshape(context.shape)
        d_weights = back @ v.transpose(0, 2, 1)
        d_scores = weights * (d_weights - (d_weights * weights).sum(axis=2, keepdims=True))
        d_q, d_k, d_v = d_scores @ k, d_scores.transpose(0, 2, 1) @ q, weights.transpose(0, 2, 1) @ back
        d_x = d_k @ self.key.T + d_v @ self.value.T
        d_x[:, STEP:] += d_q @ self.query.T
        rows, flat_x = inputs.ravel(), x.reshape(-1, WIDTH)
        d_embedding = np.stack([np.bincount(rows, d_x[:, :, i].ravel(), len(self.embedding)) for i in range(WIDTH)], 1)
        return {"embedding": d_embedding, "query": x[:, STEP:].reshape(-1, WIDTH).T @ d_q.reshape(-1, WIDTH),
                "key": flat_x.T @ d_k.reshape(-1, WIDTH), "value": flat_x.T @ d_v.reshape(-1, WIDTH),
                "output": flat.T @ error, "distance": d_scores.sum(axis=0)}

    def train(self, batches: Iterator[tuple[np.ndarray, np.ndarray]], rate: float = 0.01) -> int:
        """Adam steps over batches of windows; returns the number of targets seen."""
        state, seen, step = {n: [0.0, 0.0] for n in self.TRAINED}, 0, 0
        for windows, valid in batches:
            step += 1
            seen += (targets := int(valid.sum()))
            parts = [self.gradients(windows[i:i + SCORED], valid[i:i + SCORED]) for i in range(0, len(windows), SCORED)]
            for name in self.TRAINED:
                gradient = sum(part[name] for part in parts) / targets
                mean, square = state[name]
                state[name] = mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
                change = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
                setattr(self, name, (getattr(self, name) - change).astype(np.float32))
        return seen

    def trained(self) -> np.ndarray:
        return np.concatenate([getattr(self, n).ravel() for n in self.TRAINED])

    def with_trained(self, values: np.ndarray) -> Model:
        parts, at = {f.name: getattr(self, f.name) for f in fields(self)}, 0
        for name in self.TRAINED:
            old = parts[name]
            parts[name] = values[at:at + old.size].reshape(old.shape).astype(np.float32)
            at += old.size
        return Model(**parts)


def training_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    """Token ids of training texts laid end to end; the last id, the end, closes each text."""
    for batch in batches:
        for data in batch["ids"]:
            yield np.frombuffer(data, "<u2")


def training_batches(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All windows of the training texts, and how many targets of each count.

    Every batch takes its windows from all over the texts that are stored together.
    """
    for ids in training_tokens(batches):
        sizes = np.diff(np.flatnonzero(ids == ids[-1]), prepend=-1)
        windows, _, valid = windows_of(ids, sizes, ids[-1])
        n = -(-len(windows) // BATCH)
        yield from ((windows[i::n], valid[i::n]) for i in range(n))


def summed(df: DataFrame, keys: list[str]) -> pd.DataFrame:
    """Sums of ``n`` by key; the keys are vocabulary entries, so the result is small whatever the input."""
    return df.groupBy(keys).agg(F.sum("n").alias("n")).toPandas()


def start_model(tokens: np.ndarray, training: DataFrame) -> Model:
    """Classes and embeddings by token frequency, and class frequencies after each token."""
    order = np.argsort(-tokens, kind="stable")
    rank = np.empty(len(tokens), np.int64)
    rank[order] = np.arange(len(tokens))
    place = np.where(rank < EMBEDDED, rank, EMBEDDED + rank % TAILS).astype(np.int32)
    # Rarer tokens share classes with others of like frequency.
    tail = np.minimum(np.log2(np.maximum(rank - ALONE, 0) / 8 + 1) * 3, TAILS - 1).astype(np.int64)
    group = np.where(rank < ALONE, rank, ALONE + tail).astype(np.int32)
    smooth = tokens + SMOOTHING
    within = np.log(smooth / np.bincount(group, smooth, CLASSES)[group]).astype(np.float32)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((EMBEDDED + TAILS) * CLASSES, np.int64)
        for ids in training_tokens(batches):
            # An end comes before each text, too.
            counts += np.bincount(place[np.roll(ids, 1)] * CLASSES + group[ids], minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pd.DataFrame({"pair": seen, "n": counts[seen]})

    found = summed(training.mapInPandas(count, "pair bigint, n bigint"), ["pair"])
    pairs = np.bincount(found["pair"].to_numpy(np.int64), found["n"].to_numpy(float), (EMBEDDED + TAILS) * CLASSES)
    pairs = pairs.reshape(-1, CLASSES)
    overall = (pairs.sum(axis=0) + 1) / (pairs.sum() + CLASSES)
    pairs = np.log((pairs + 5 * overall) / (pairs.sum(axis=1, keepdims=True) + 5)).astype(np.float32)
    rng = np.random.default_rng(7)

    def draw(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) * 0.3).astype(np.float32)

    later = np.arange(2 * STEP)[None, :] > np.arange(STEP)[:, None] + STEP
    return Model(place, group, within, pairs, draw(EMBEDDED + TAILS, WIDTH), draw(WIDTH, WIDTH), draw(WIDTH, WIDTH),
                 draw(WIDTH, WIDTH), np.zeros((WIDTH, CLASSES), np.float32), np.where(later, -np.inf, 0).astype(np.float32))


def train_model(tokens: np.ndarray, training: DataFrame) -> Model:
    """Train on all parts of the data at once: each round averages what every part learned, by its size."""
    model = start_model(tokens, training)
    for _ in range(ROUNDS):
        now = training.sparkSession.sparkContext.broadcast(model)

        def learn(batches: Iterator[pd.DataFrame], now=now) -> Iterator[pd.DataFrame]:
            own = now.value.with_trained(now.value.trained())
            seen = own.train(training_batches(batches))
            if seen:
                yield pd.DataFrame({"seen": [float(seen)], "learned": [np.maximum(own.trained(), -1e30)]})

        learned = training.mapInPandas(learn, "seen double, learned array<double>")
        mean = learned.select("seen", F.posexplode("learned").alias("place", "v")).groupBy("place").agg(
            (F.sum(F.col("seen") * F.col("v")) / F.sum("seen")).alias("v")).toPandas().sort_values("place")
        if len(mean):
            model = model.with_trained(mean["v"].to_numpy())
    return model


def score_texts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Score whole texts with a model learned from nine tenths of them.

    A text is held out from all learning if crc32 of its doc_id's digits is
    divisible by ten.  One row per input row: doc_id, held_out, n_tokens (words
    and one end), n_known (those that occur in training), train_tokens,
    base_score (log10 of the product of smoothed word frequencies) and score
    (the model's log10 probability of the lower-cased text's subword tokens).
    Null and empty texts hold the end alone; repeated rows are scored once each;
    an empty table gives no rows; other columns are ignored.

    Texts are split into blocks with a word list each.  Only the lists meet to
    sum the corpus's word counts, and the sums return to the blocks, so nothing
    is shuffled per word of text.
    """
    path = tokenizer or tokenizer_file("byte_bpe_50k.json")
    # As text, ids stay exact beside missing ones.
    texts = docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string")).withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("binary")) % 10 == 0, F.lit(False)))
    coded = stored(texts.mapInPandas(lambda batches: code_texts(batches, path), CODED), "coded_texts")
    words = coded.where("kind = 'word'").select("block", "code", "word", "n")
    counts = stored(words.where("n > 0").groupBy("word").agg(F.sum("n").alias("total")), "word_counts")
    total, distinct = counts.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count(F.lit(1))).first()
    vocabulary = byte_pair_encoding(path).n_vocab

    def tokens_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for counted in batch["ids"]:
                found += np.frombuffer(counted, "<i8")
        seen = np.flatnonzero(found)
        yield pd.DataFrame({"token": seen, "n": found[seen]})

    found = summed(coded.where("kind = 'tokens'").select("ids").mapInPandas(tokens_of, "token bigint, n bigint"), ["token"])
    tokens = np.bincount(found["token"].to_numpy(np.int64), found["n"].to_numpy(float), vocabulary)
    model = docs.sparkSession.sparkContext.broadcast(
        train_model(tokens, coded.where("kind = 'training'").select("ids")))

    def score(own: pd.DataFrame, listed: pd.DataFrame) -> pd.DataFrame:
        words_list = own[own["kind"] == "list"].iloc[0]
        own = own[own["kind"] == "doc"]
        flat, lengths = np.frombuffer(words_list["codes"], "<u2"), np.frombuffer(words_list["lengths"], "<i4").astype(np.int64)
        known = np.zeros(len(lengths))
        known[listed["code"]] = listed["total"]
        plain = np.log10((known + SMOOTHING) / (total + SMOOTHING * (distinct + 1)))
        rows = []
        for i in range(0, len(own), 200):
            part = own.iloc[i:i + 200]
            codes = [np.frombuffer(x, "<i4") for x in part["codes"]]
            starts, joined = np.cumsum([0, *map(len, codes)])[:-1], np.concatenate(codes)
            ids, n = expand(joined, lengths, flat)
            windows, text, valid = windows_of(ids, np.add.reduceat(n, starts), flat[0])
            sums = np.zeros(len(part))
            for j in range(0, len(windows), SCORED):
                scores = model.value.log_probabilities(windows[j:j + SCORED])
                scores[np.arange(STEP) >= valid[j:j + SCORED, None]] = 0
                sums += np.bincount(text[j:j + SCORED], scores.sum(axis=1), len(part))
            rows.append(pd.DataFrame({
                "doc_id": part["doc_id"], "held_out": part["held_out"].astype(bool), "n_tokens": [len(c) for c in codes],
                "n_known": np.add.reduceat((known > 0)[joined].astype(np.int64), starts), "train_tokens": total,
                "base_score": np.add.reduceat(plain[joined], starts), "score": sums / np.log(10)}))
        return pd.concat(rows) if rows else pd.DataFrame(columns=[c.split()[0] for c in schema.split(", ")])

    schema = ("doc_id string, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
              "base_score double, score double")
    counted = words.join(counts.select("word", "total"), "word").select(
        "block", "code", "total")
    texts = coded.where("kind in ('doc', 'list')").select(
        F.col("block").alias("own_block"), "kind", "doc_id", "held_out", F.col("ids").alias("codes"),
        F.col("word").alias("lengths"))
    return texts.groupBy("own_block").cogroup(
        counted.groupBy("block")).applyInPandas(score, schema).withColumn("doc_id", F.col("doc_id").cast("bigint"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Model and baseline scores of every document."""
    return score_texts(read_table(spark, folder, "documents"))
