"""SentencePiece encoding and decoding of whole columns of text, many words at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from infogrove.llm.bytepairs import tokenizer_file
from infogrove.llm.shared import map_texts
from infogrove.sources.tables import read_table

SPACE = "▁"
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
BASE = np.uint64(0x100000001B3)
LOW_BITS = np.uint64((1 << 20) - 1)
UNIGRAM = 1
# What an unknown sign costs below the worst piece, as the format defines it.
UNKNOWN_PENALTY = 10.0
# Longer words are first cut where no piece can cross.
LONGEST = 128
# Cells of a substring table, and words remembered between batches.
CELLS = 1 << 21
REMEMBERED = 250_000


class Codec:
    """Encoder and decoder of one SentencePiece model.

    Words of equal length are encoded together, one end position after the
    other.  Hashes of all their substrings are looked up in the sorted hashes of
    the pieces, and each position keeps where its last piece starts (Viterbi
    with backpointers).  In a unigram model that is the piece of the best score
    so far.  A BPE model is defined by its merges instead: there the last piece is
    the only one that no merge would have joined with the piece before it.
    """

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        model = sentencepiece_model_pb2.ModelProto.FromString(self.library.serialized_model_proto())
        kind = sentencepiece_model_pb2.ModelProto.SentencePiece.Type
        self.unigram = model.trainer_spec.model_type == UNIGRAM
        usable = [(p.piece, i, p.score) for i, p in enumerate(model.pieces) if p.type in (kind.NORMAL, kind.USER_DEFINED)]
        self.whole = any(SPACE in p.lstrip(SPACE) for p, _, _ in usable)
        self.longest = max(len(p) for p, _, _ in usable)
        keys = np.array([self.hash_of(p) for p, _, _ in usable], np.uint64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.low_bits = np.zeros(int(LOW_BITS) + 1, bool)
        self.low_bits[keys & LOW_BITS] = True
        self.ids = np.array([i for _, i, _ in usable], np.int32)[order]
        self.scores = np.array([s for _, _, s in usable], np.float32)[order]
        self.unknown_score = float(self.scores.min()) - UNKNOWN_PENALTY
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == kind.BYTE}
        self.unknown = self.library.unk_id()
        self.texts = [bytes([int(p.piece[3:5], 16)]) if p.type == kind.BYTE else b"" if p.type == kind.CONTROL
                      else " ⁇ ".encode() if p.type == kind.UNKNOWN else p.piece.replace(SPACE, " ").encode()
                      for p in model.pieces]
        self.prefixed = model.normalizer_spec.add_dummy_prefix
        self.pairs = np.unique(np.array([ord(a) << 32 | ord(b) for p, _, _ in usable for a, b in zip(p, p[1:])], np.uint64))
        if not self.unigram:
            self.learn_merges(usable, len(model.pieces))
        self.forget()

    def forget(self) -> None:
        self.places, self.flat = {}, np.empty(0, np.int32)
        self.starts, self.lengths = np.empty(0, np.int64), np.empty(0, np.int64)

    @staticmethod
    def hash_of(text: str) -> int:
        value = 0
        for sign in text:
            value = (value * int(BASE) + ord(sign)) & 0xFFFFFFFFFFFFFFFF
        return value

    def substrings(self, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids (-1: none) and scores of all substrings, by word, start and length - 1."""
        words, n = signs.shape
        width = min(self.longest, n)
        ids = np.full((words, n, width), -1, np.int32)
        scores = np.full((words, n, width), -np.inf, np.float32)
        value = np.zeros((words, n), np.uint64)
        for k in range(width):
            value = value[:, :n - k] * BASE + signs[:, k:]
            # Few substrings are pieces: the low bits of their hashes tell most others without a search.
            word, start = np.nonzero(self.low_bits[value & LOW_BITS])
            wanted = value[word, start]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            known = np.flatnonzero(self.keys[at] == wanted)
            word, start, at = word[known], start[known], at[known]
            ids[word, start, k], scores[word, start, k] = self.ids[at], self.scores[at]
        return ids, scores

    def learn_merges(self, pieces: list[tuple[str, int, float]], size: int) -> None:
        """Find the last merge of every piece, from short pieces to long ones.

        Row i of ``right_lengths`` lists the parts that touch the right end of
        piece i while it is merged, the whole piece first; ``right_until`` has the
        score of the merge that ends each part.  ``left_...`` is the same for the
        left end.  The last row (index -1) stands for a sign that is no piece.
        """
        shape = (size + 1, self.longest)
        self.right_lengths, self.left_lengths = np.zeros(shape, np.int32), np.zeros(shape, np.int32)
        self.right_until, self.left_until = np.full(shape, -np.inf, np.float32), np.full(shape, -np.inf, np.float32)
        self.right_lengths[:, 0] = self.left_lengths[:, 0] = 1
        self.rights, self.lefts = np.ones(size + 1, np.int32), np.ones(size + 1, np.int32)
        # Pieces that merging can reach.
        self.reached = np.zeros(size + 1, bool)
        by_length: dict[int, list[tuple[str, int, float]]] = {}
        for piece in pieces:
            by_length.setdefault(len(piece[0]), []).append(piece)
        self.reached[[i for _, i, _ in by_length.get(1, [])]] = True
        for n in sorted(by_length.keys() - {1}):
            texts, numbers, own = zip(*by_length[n])
            ids, scores = self.substrings(self.signs_of(texts, n))
            scores[:, 0, n - 1] = -np.inf
            middles = np.arange(1, n)
            before, after = ids[:, 0, middles - 1], ids[:, middles, n - middles - 1]
            word, at = np.nonzero((self.reached[before] | (middles == 1)) & (self.reached[after] | (middles == n - 1)))
            before, after = before[word, at], after[word, at]
            fits = np.flatnonzero(self.apart(scores, word, middles[at], before, after))
            word, first = np.unique(word[fits], return_index=True)
            before, after = before[fits[first]], after[fits[first]]
            piece, score = np.array(numbers)[word], np.array(own, np.float32)[word]
            self.reached[piece] = True
            for lengths, until, count, part in ((self.right_lengths, self.right_until, self.rights, after),
                                                (self.left_lengths, self.left_until, self.lefts, before)):
                lengths[piece, 1:], until[piece, 1:] = lengths[part, :-1], until[part, :-1]
                lengths[piece, 0], until[piece, 1] = n, score
                count[piece] = count[part] + 1

    def apart(self, scores: np.ndarray, word: np.ndarray, middle: np.ndarray, before: np.ndarray,
              after: np.ndarray) -> np.ndarray:
        """Whether pieces that meet at ``middle`` stay two pieces when their text is merged.

        They do not if a part at the end of the first and one at the start of the
        second form a piece whose merge comes while both parts still exist.  Of
        equal merges, the one further left comes first.
        """
        _, n, width = scores.shape
        flat = scores.reshape(-1)
        place = (word * n + middle) * width - 1
        # Most candidates fail at once: both pieces together are a piece.
        x = self.right_lengths[before, 0]
        both = x + self.left_lengths[after, 0]
        result = (both > width) | (flat[place - x * width + np.minimum(both, width)] == -np.inf)
        left = np.flatnonzero(result)
        before, after, place = before[left], after[left], place[left]
        lefts = self.lefts[after]
        each = self.rights[before] * lefts
        pair = np.repeat(np.arange(len(left), dtype=np.int32), each)
        nth = np.arange(len(pair), dtype=np.int32) - np.repeat((np.cumsum(each) - each).astype(np.int32), each)
        i, j = np.divmod(nth, lefts[pair])
        right, left_part = before[pair] * self.longest + i, after[pair] * self.longest + j
        x, y = self.right_lengths.reshape(-1)[right], self.left_lengths.reshape(-1)[left_part]
        merge = flat[place[pair] - x * width + np.minimum(x + y, width)]
        joined = ((merge > self.right_until.reshape(-1)[right]) & (merge >= self.left_until.reshape(-1)[left_part])
                  & (x + y <= width))
        result[left[pair[joined]]] = False
        return result

    def merged_paths(self, signs: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Where the last piece of each start of a word begins, by word and end, in a BPE model."""
        words, n, width = ids.shape
        last, pointer = np.full((words, n + 1), -1, np.int32), np.zeros((words, n + 1), np.int64)
        if n <= LONGEST:
            for end in range(1, n + 1):
                self.advance(ids, scores, last, pointer, end)
            return pointer
        for word in range(words):
            # The last piece depends on the signs and pieces just before it only: in a long run of one sign, or of a
            # few, they soon repeat, and so does the answer.
            own = ids[word:word + 1], scores[word:word + 1], last[word:word + 1], pointer[word:word + 1]
            text = signs[word].astype("<u4").tobytes()
            lengths, seen = bytearray(), {}
            for end in range(1, n + 1):
                key = text[4 * max(0, end - 2 * width):4 * end], bytes(lengths[-width:])
                length = seen.get(key)
                if length is None:
                    if len(seen) == REMEMBERED:
                        seen.clear()
                    self.advance(*own, end)
                    length = seen[key] = end - int(pointer[word, end])
                else:
                    pointer[word, end] = end - length
                    last[word, end] = ids[word, end - length, length - 1]
                lengths.append(length)
        return pointer

    def advance(self, ids: np.ndarray, scores: np.ndarray, last: np.ndarray, pointer: np.ndarray, end: int) -> None:
        """Find the last piece of the first ``end`` signs of every word."""
        lengths = np.arange(1, min(end, ids.shape[2]) + 1)
        pieces = ids[:, end - lengths, lengths - 1]
        usable = self.reached[pieces]
        usable[:, 0] = True
        word, at = np.nonzero(usable)
        start, piece = end - lengths[at], pieces[word, at]
        fits = start == 0
        inner = np.flatnonzero(~fits)
        fits[inner] = self.apart(scores, word[inner], start[inner], last[word[inner], start[inner]], piece[inner])
        last[word[fits], end], pointer[word[fits], end] = piece[fits], start[fits]

    def best_paths(self, ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """As ``merged_paths``, in a unigram model."""
        words, n, width = scores.shape
        single = scores[:, :, 0]
        single[np.isneginf(single)] = self.unknown_score
        best, pointer = np.zeros((words, n + 1)), np.zeros((words, n + 1), np.int64)
        for end in range(1, n + 1):
            lengths = np.arange(min(end, width), 0, -1)
            paths = best[:, end - lengths] + scores[:, end - lengths, lengths - 1]
            # The longest of equally good pieces wins: it comes first.
            choice = paths.argmax(axis=1)
            best[:, end] = paths[np.arange(words), choice]
            pointer[:, end] = end - lengths[choice]
        return pointer

    @staticmethod
    def piece_ends(pointer: np.ndarray) -> np.ndarray:
        """Follow the pointers back: where each piece ends, by word and start (0: no piece starts there)."""
        words, n = len(pointer), pointer.shape[1] - 1
        ends, at, going = np.zeros((words, n + 1), np.int64), np.full(words, n), np.arange(words)
        while len(going):
            before = pointer[going, at[going]]
            ends[going, before] = at[going]
            at[going] = before
            going = going[before > 0]
        return ends

    @staticmethod
    def signs_of(words: list[str], n: int) -> np.ndarray:
        """The signs of words of ``n`` signs each, by word."""
        return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(-1, n).astype(np.uint64)

    def encode_words(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The words by length, the ids of all of them one after the other, and the number of ids of each."""
        by_length: dict[int, list[str]] = {}
        for word in words:
            by_length.setdefault(len(word), []).append(word)
        ordered, flat, lengths = [], [np.empty(0, np.int32)], [np.empty(0, np.int64)]
        for n, members in by_length.items():
            step = max(1, CELLS // (n * self.longest))
            for part in (members[i:i + step] for i in range(0, len(members), step)):
                ids, counts = self.encode_equal(part, n)
                ordered += part
                flat.append(ids)
                lengths.append(counts)
        return ordered, np.concatenate(flat), np.concatenate(lengths)

    def encode_equal(self, words: list[str], n: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for words of ``n`` signs each."""
        signs = self.signs_of(words, n)
        ids, scores = self.substrings(signs)
        ends = self.piece_ends(self.best_paths(ids, scores) if self.unigram else self.merged_paths(signs, ids, scores))
        word, start = np.nonzero(ends[:, :n])
        found = ids[word, start, ends[word, start] - start - 1]
        unknown = np.flatnonzero(found < 0)
        if len(unknown):
            # An unknown sign becomes its bytes, or the unknown piece.
            spelled = [[self.bytes[b] for b in chr(c).encode()] if self.bytes else [self.unknown]
                       for c in signs[word[unknown], start[unknown]].tolist()]
            times = np.ones(len(found), np.int64)
            times[unknown] = [len(x) for x in spelled]
            found, word = np.repeat(found, times), np.repeat(word, times)
            found[found < 0] = [i for own in spelled for i in own]
        return found, np.bincount(word, minlength=len(words))

    def words_of(self, text: str) -> list[str]:
        """The parts of a normalised text that no piece crosses."""
        if self.whole:
            words = [text]
        elif SPACE * 2 in text or text[:1] != SPACE or text[-1:] == SPACE:
            words = WORDS.findall(text)
        else:
            words = [SPACE + w for w in text[1:].split(SPACE)]
        if max(map(len, words)) <= LONGEST:
            return words
        return [part for w in words for part in (self.parts_of(w) if len(w) > LONGEST else [w])]

    def parts_of(self, word: str) -> list[str]:
        """A long word, cut between signs that are neighbours in no piece."""
        signs = self.signs_of([word], len(word))[0]
        pairs = signs[:-1] << np.uint64(32) | signs[1:]
        cuts = [0, *(np.flatnonzero(~np.isin(pairs, self.pairs)) + 1).tolist(), len(word)]
        return [word[i:j] for i, j in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids (int32) of each text; words seen before are looked up."""
        if len(self.places) > REMEMBERED:
            self.forget()
        split = [self.words_of(self.library.normalize(t)) if t else [] for t in texts]
        new = {w for words in split for w in words if w not in self.places}
        if new:
            new, flat, lengths = self.encode_words(list(new))
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.starts = np.append(self.starts, len(self.flat) + np.cumsum(lengths) - lengths)
            self.lengths, self.flat = np.append(self.lengths, lengths), np.append(self.flat, flat)
        result = []
        for words in split:
            place = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
            n = self.lengths[place]
            result.append(self.flat[np.arange(n.sum()) + np.repeat(self.starts[place] - np.cumsum(n) + n, n)])
        return result

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids."""
        text = b"".join(map(self.texts.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if self.prefixed and text[:1] == " " else text


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, text, ids) for every row of ``docs``.

    A null or empty text has no ids, repeated rows are encoded each, and an empty
    table gives an empty one.  Texts of any length are encoded whole.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 2000):
                part = batch.iloc[i:i + 2000]
                yield part.assign(ids=codec(model).encode(list(part["text"])))

    return map_texts(docs, encode, "text string, ids array<int>")


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``decoded``, the text of ``ids``, to a table that has them; null ids give null."""
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield ids.map(codec(model).decode, na_action="ignore")

    return encoded.withColumn("decoded", F.pandas_udf(decode, "string")("ids"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text back.

    Both directions run in one step, so that each task holds one model.
    """
    model = tokenizer_file("piece_bpe_32k.model")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.iloc[i:i + 500]
                ids = codec(model).encode(list(part["text"]))
                restored = [codec(model).decode(x) == (t or "") for x, t in zip(ids, part["text"])]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "n_pieces": list(map(len, ids)), "ids": ids, "restored": restored})

    return map_texts(read_table(spark, folder, "documents"), encode, "n_pieces bigint, ids array<int>, restored boolean")
