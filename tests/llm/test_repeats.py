"""Long repeats: suffix arrays and removal against versions that compare everything with everything."""

from __future__ import annotations

import random

import numpy as np
import pytest

from infogrove.llm import repeats


def removed_by_comparison(texts, length):
    """(kept bytes, removed runs) per text, by counting every string of ``length`` bytes."""
    data = [(t or "").encode() for t in texts]
    times = {}
    for d in data:
        for i in range(len(d) - length + 1):
            times[d[i:i + length]] = times.get(d[i:i + length], 0) + 1
    result = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if times[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        edges = [i for i in range(len(d) + 1) if (gone[i - 1] if i else 0) != (gone[i] if i < len(d) else 0)]
        result.append((bytes(b for b, g in zip(d, gone) if not g), list(zip(edges[::2], edges[1::2]))))
    return result


@pytest.mark.parametrize("signs, size", [(2, 300), (2, 3000), (26, 2000), (1, 500)])
def test_suffix_order_and_common_prefixes(signs, size):
    rng = random.Random(size)
    text = "".join(chr(97 + rng.randrange(signs)) for _ in range(size))
    text += text[50:200] + "z" + text[20:120]
    data = np.frombuffer(text.encode() + repeats.END, np.uint8)
    order = repeats.suffix_array(data)
    # What lies beyond the end counts as greater than any byte.
    suffixes = [text[i:].encode() + b"\xff" for i in range(len(data))]
    assert order.tolist() == sorted(range(len(data)), key=suffixes.__getitem__)

    def shared(a, b):
        n = 0
        while n < min(len(a), len(b)) and a[n] == b[n]:
            n += 1
        return n

    cut = [s[:len(data) - i] for i, s in enumerate(suffixes)]
    assert repeats.common_prefixes(data, order).tolist() == [0, *(shared(cut[a], cut[b]) for a, b in zip(order, order[1:]))]


def sample_texts(rng):
    """Made-up texts: copies, passages in many contexts, repeats within a text, one sign over and over."""
    def words(n):
        return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(n))

    shared = [words(60), words(30), words(12)]
    texts = [words(rng.randint(1, 50)) + rng.choice(shared) + words(rng.randint(0, 50)) for _ in range(60)]
    near = texts[3].replace("a", "b", 1)
    looped = words(25)
    return [*texts, texts[0], texts[0], near, looped + looped + "x" + looped, "y" * 900, "é" * 700, "", None, "short"]


@pytest.mark.parametrize("shard_bytes, share", [(repeats.SHARD_BYTES, repeats.SHARE), (3000, 3)])
def test_removal_matches_comparison(spark, monkeypatch, shard_bytes, share):
    length = 100
    texts = sample_texts(random.Random(5))
    want = removed_by_comparison(texts, length)
    # The smaller sizes share out the segments around common passages over several shards.
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(repeats, "SHARE", share)
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id bigint, text string, key string")
    got = repeats.without_repeats(docs, length).orderBy("doc_id").collect()
    assert [(bytes(r.kept), [(s.start, s.end) for s in r.removed]) for r in got] == want
    assert [r.n_bytes for r in got] == [len((t or "").encode()) for t in texts]


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id bigint, text string"
    assert repeats.without_repeats(spark.createDataFrame([], schema)).collect() == []
    text = "".join(chr(97 + i * i % 23) for i in range(450))
    rows = [(None, text), ((1 << 60) + 1, text), (3, text[:399])]
    got = {r.doc_id: len(r.kept) for r in repeats.without_repeats(spark.createDataFrame(rows, schema)).collect()}
    assert got == {None: 0, (1 << 60) + 1: 0, 3: 399}
