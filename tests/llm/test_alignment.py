"""Token alignment against a version that compares the byte ranges of all tokens of a text."""

from __future__ import annotations

import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from infogrove.llm import alignment


def compared(texts, byte_pairs, pieces):
    """Rows (n_a, n_b, n_groups, n_links, n_best, count_sum, groups) by comparing every token with every other."""
    a_library = Tokenizer.from_file(byte_pairs)
    a_library.encode_special_tokens = True
    b_library = sentencepiece.SentencePieceProcessor(model_file=pieces)
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    links, rows = [], []
    for text in texts:
        own, groups, a, b = [], [], [], []
        if text:
            entry = a_library.encode(" " + text, add_special_tokens=False)
            a = [(i, bytes(byte_of[c] for c in a_library.id_to_token(i))) for i in entry.ids]
            b = [(i, bytes([int(p[3:5], 16)]) if (p := b_library.id_to_piece(i)).startswith("<0x") else p.replace("▁", " ").encode())
                 for i in b_library.encode(text)]
            if {b"".join(t for _, t in a), b"".join(t for _, t in b)} != {(" " + text).encode()}:
                a = b = []
        spans = []
        for tokens in (a, b):
            at, own_spans = 0, []
            for i, t in tokens:
                own_spans.append((i, at, at + len(t)))
                at += len(t)
            spans.append(own_spans)
        both = {e for _, _, e in spans[0]} & {e for _, _, e in spans[1]}
        start = 0
        for end in sorted(both):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in spans))
            start = end
        own = [(i, j) for i, s, e in spans[0] for j, u, v in spans[1] if u < e and s < v]
        links.append(own)
        rows.append([len(a), len(b), len(groups), len(own), ";".join(groups)])
    docs = Counter(p for own in links for p in set(own))
    best = {}
    for (i, _), n in docs.items():
        best[i] = max(best.get(i, 0), n)
    return [(*r[:4], sum(docs[p] == best[p[0]] for p in own), sum(docs[p] for p in own), r[4]) for r, own in zip(rows, links)]


def test_alignment_matches_comparison(spark, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    files = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    rng = random.Random(4)
    # Made-up texts with white space of all kinds, other scripts, special tokens' names and the pieces' own space sign.
    parts = ["the", "The", "don't", "hyperbolic", "1234", "naïve", "日本語", "🙂🙂", "\n", "\t", "", "", "<|endoftext|>", "</s>", "x\n", " y", "...", "\x1c", "\xa0"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(80)]
    texts += [None, "", " ", "  ", "a▁b", texts[0], texts[0], "the " * 300, "word\n\n", "\n lead", " " * 3000 + "x", "q" * 3000]
    monkeypatch.setattr(alignment, "BLOCK_LINKS", 700)
    monkeypatch.setattr(alignment, "REMEMBERED", 50)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, block int")
    got = [tuple(r)[1:] for r in alignment.align(docs, *files).orderBy("doc_id").collect()]
    want = compared(texts, *files)
    assert got == want
    assert want[84][0] == 0 and want[83][0] > 0


def test_empty_table_and_missing_ids(spark):
    folder = os.environ["TOKENIZER_DIR"]
    files = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    assert alignment.align(spark.createDataFrame([], "doc_id bigint, text string"), *files).collect() == []
    rows = [((1 << 60) + 1, "one"), (None, "two"), (5, None)]
    got = {r.doc_id: r.n_a for r in alignment.align(spark.createDataFrame(rows, "doc_id bigint, text string"), *files).collect()}
    assert got == {(1 << 60) + 1: 1, None: 1, 5: 0}
