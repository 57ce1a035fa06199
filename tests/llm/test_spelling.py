"""Spelling variants against a version that compares all words with each other."""

from __future__ import annotations

import random
from collections import Counter

from infogrove.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a != b and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else a[at:] == b[at + 1:])


def compared(counts, ratio):
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [o for o in counts if abs(len(o) - len(w)) < 2 and one_edit(w, o)] for w in counts}
    best = {w: min(o, key=lambda x: (-counts[x], x)) for w, o in near.items() if o}
    form = {w: b for w, b in best.items() if counts[b] >= ratio * counts[w]}
    rows = {}
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows[word] = (n, len(near[word]), form.get(word), counts.get(form.get(word)), root)
    return rows


def test_groups_match_comparison(spark):
    rng = random.Random(9)
    words = {"".join(rng.choice("abcé😀") for _ in range(rng.randint(1, 6))): rng.choice([1, 2, 3, 30, 400]) for _ in range(500)}
    # A chain of forms, ties, and words of one and of very many signs.
    words |= {"chain": 2, "chains": 20, "chaint": 20, "chainst": 300, "chainsty": 4000, "z" * 4000: 2, "z" * 4001: 50}
    rows = [(w, part, "x") for w, n in words.items() for part in (n - n // 2, n // 2)] + [(None, 5, "x"), ("", 5, "x")]
    got = spelling.group_variants(spark.createDataFrame(rows, "word string, n int, code string"))
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in got.collect()} == compared(words, 10)


def test_word_runs(spark):
    docs = spark.createDataFrame([(1, "Ünder-THE tree ÀB2c the"), (None, "x"), (2, None), (3, "")], "doc_id bigint, text string")
    got = Counter((r.doc_id, r.word) for r in spelling.word_runs(docs).collect())
    assert got == Counter([(1, "Ünder"), (1, "the"), (1, "tree"), (1, "Àb"), (1, "c"), (1, "the"), (None, "x")])


def test_empty_table(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n bigint")).collect() == []
