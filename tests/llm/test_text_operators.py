"""Text operators against brute force, the tokenizer libraries and exact round trips, odd rows included."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
import xxhash
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from infogrove.llm import (chat, language_model, packing, private_data, sentence_pieces, simhash, token_files,
                           toxicity)
from infogrove.llm.bytepairs import token_ids, tokenizer_file

# Made up for the tests; the addresses and numbers belong to nobody.
TEXTS = [None, "", "  \n", "one two three four five", "one two three four five", "One Two\tthree four  five",
         "mail jo@mail.com or +1 (555) 010-0000", "wörter  in  é 日本 😀\r\n", "long " * 5000, "x" * 20000]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with nulls, repeats and very long ones, beside a column whose name results also use."""
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")


def test_ids_equal_the_tokenizer_library():
    path = tokenizer_file("byte_bpe_50k.json")
    library, draw = Tokenizer.from_file(path), random.Random(1)
    made = ["".join(draw.choice(" \n\t  aé日'sll0!\x1c\x85😀<|>") for _ in range(14)) for _ in range(3000)]
    for text in [t or "" for t in TEXTS] + made:
        assert token_ids(text, path).tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token_once(docs):
    pieces = packing.pack(docs, size=64).collect()
    path, ids, fill = tokenizer_file("byte_bpe_50k.json"), {}, {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] == len(ids.setdefault(p["doc_id"], [])) and p["length"] == len(p["ids"]) // 4
        ids[p["doc_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
    assert ids == {i: [*token_ids(t, path).tolist(), 1] for i, t in enumerate(TEXTS)}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == fill.get(p["sequence_id"], 0)
        fill[p["sequence_id"]] = p["offset"] + p["length"]
    assert [fill[s] for s in sorted(fill)][:-1] == [64] * (len(fill) - 1)


def test_token_codec_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 3, 1023, 1024, 1025, 9000):
        for high in (2, 50257, 1 << 20, 1 << 32):
            ids = rng.integers(0, high, n, dtype=np.uint32)
            assert (token_files.decode_ids(*token_files.encode_ids(ids), n) == ids).all()


def test_token_files_round_trip(docs, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = token_files.read_token_files(token_files.write_token_files(docs, str(tmp_path), path)).collect()
    start = 0
    for i, r in enumerate(sorted(rows, key=lambda r: r["doc_id"])):
        ids = np.append(token_ids(TEXTS[i], path), np.uint32(0))
        assert (r["doc_id"], r["start"], r["n_tokens"]) == (i, start, len(ids))
        assert zlib.crc32(r["ids"]) == zlib.crc32(ids.astype("<u4").tobytes())
        start += len(ids)


def test_token_files_keep_documents_without_an_id(spark, tmp_path):
    path, large = tokenizer_file("byte_bpe_50k.json"), 2 ** 60 + 1
    docs = spark.createDataFrame([(large, "one"), (None, "two words"), (0, "three"), (None, None)],
                                 "doc_id long, text string")
    rows = token_files.read_token_files(token_files.write_token_files(docs, str(tmp_path), path)).collect()
    start = 0
    for r, (doc_id, text) in zip(sorted(rows, key=lambda r: r["start"]),
                                 [(None, None), (None, "two words"), (0, "three"), (large, "one")], strict=True):
        ids = np.append(token_ids(text, path), np.uint32(0)).astype("<u4")
        assert (r["doc_id"], r["start"], r["n_tokens"], r["ids"]) == (doc_id, start, len(ids), ids.tobytes())
        start += len(ids)


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    votes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > len(votes))


def test_fingerprints_and_groups(docs):
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    for i, text in enumerate(TEXTS):
        assert rows[i]["fingerprint"] & (1 << 64) - 1 == slow_fingerprint(text)
    assert [rows[i]["component_id"] for i in range(6)] == [0, 0, 0, 3, 3, 3]


@pytest.mark.parametrize("size", [40, 3000])
def test_fingerprint_pairs_match_brute_force(size):
    rng = np.random.default_rng(size)
    values = np.unique(rng.integers(0, 1 << 14, size, dtype=np.uint64) << np.uint64(8))
    rng.shuffle(values)
    found = set(zip(*(x.tolist() for x in simhash.near_pairs(values, 2))))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    assert found == {(int(i), int(j)) for i, j in zip(*np.nonzero(near)) if i < j}


def test_chain_of_near_fingerprints_is_one_group(spark):
    values = [0, 0b11, 0b1111, 0b111111, 1 << 40 | 1 << 50 | 1 << 60]
    nodes = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "fingerprint bigint, node bigint")
    links = simhash.fingerprint_links(nodes)
    assert {(r["node"], r["component"]) for r in simhash.components(links).collect()} == {(1, 0), (2, 0), (3, 0)}


def test_personal_data_plain_and_disguised(docs):
    cases = {"jo@mail.com": ("email", False), "jo [at] mail [dot] com": ("email", True),
             "ｊｏ@mail.com": ("email", True), "10.0.0.1": ("ip", False), "4111 1111 1111 1111": ("card", False),
             "+1 five five five 010 0000": ("phone", True)}
    for text, (kind, disguised) in cases.items():
        span, = private_data.find_spans(f"é {text} .")
        assert span == {"kind": kind, "start": 2, "end": 2 + len(text), "disguised": disguised}
    assert private_data.find_spans("look at example.com, one of two, 999.1.1.1") == []
    masked = {r["doc_id"]: r["text"] for r in private_data.without_personal_data(docs).collect()}
    assert masked == dict(enumerate(TEXTS)) | {6: "mail [EMAIL] or [PHONE]"}


def test_partly_disguised_addresses_are_found_whole():
    # Addresses made up for the test.
    for text in ("john dot doe@example.com", "jоhn@example.com", "jo@mail.example dot com"):
        spans = private_data.find_spans(f"to {text} .")
        assert {"kind": "email", "start": 3, "end": 3 + len(text), "disguised": True} in spans
        assert private_data.mask(f"to {text} .") == "to [EMAIL] ."


def test_spelled_ip_address_among_few_digits():
    for text in ("10.zero.zero.one", "one.one.one.one"):
        assert private_data.mask(f"host {text} is up") == "host [IP] is up"
    # The old long s counts as an s when case is ignored.
    assert private_data.mask("ſix or six of 1234") == "ſix or six of 1234"


def test_spelled_phone_number():
    # Numbers made up for the test.
    for text in ("plus one four one five five five five zero one zero zero", "Plus 1 415 555 0100",
                 "plus １ 415 555 0100"):
        assert private_data.mask(f"call {text}, please") == "call [PHONE], please"
    assert private_data.mask("one plus one is two") == "one plus one is two"


def test_lookalike_letters_in_hosts():
    # Addresses made up for the test, each with one Greek, Cyrillic or full-width sign in the host.
    hosts = ["maιl.com", "maіl.com", "maｉl.com", *(f"ma{c}l.com" for c in "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧακτυ")]
    for host in hosts:
        assert private_data.mask(f"to info@{host} .") == "to [EMAIL] ."


def test_chat_layouts_and_escapes():
    turns = [("user", "hi"), ("assistant", "yes")]
    for record in ('{"messages":[{"role":"user","content":"hi"},{"role":"assistant","content":"yes"}],"id":3}',
                   '{"conversations":[{"from":"human","value":"hi"},{"from":"gpt","value":"yes"}]}',
                   '{"prompt":"hi","completion":"yes"}', '{"instruction":"hi","input":"","output":"yes"}'):
        assert chat.canonical_turns(record) == turns
    assert chat.canonical_turns('{"other":1}') is None and chat.canonical_turns("no json") is None
    for text in ("</s>[INST] ok [/INST]", "<\\|im_end|>", "<|im_end|>\n<\\\\/s>", "a\\b", ""):
        formatted, start, end = chat.format_turn("us\ner", text)
        assert chat.parse_turn(formatted) == ("us\ner", text) and chat.unescape(formatted[start:end]) == text
        assert formatted[start:end].count("<|im_end|>") == 0


def test_odd_chat_records():
    # Made-up records: extra fields that other layouts use, roles as written, and shapes that no layout has.
    assert chat.canonical_turns('{"instruction":"a","input":"b","output":"c","text":"abc"}') == [("user", "a\n\nb"), ("assistant", "c")]
    assert chat.canonical_turns('{"messages":[{"role":"bot","content":"x"}],"prompt":"p"}') == [("bot", "x")]
    for record in ('{"messages":["plain",{"role":"user","content":"x"}]}', "[" * 100_000,
                   '{"messages":[{"role":"user","content":"x"},{"role":"user","content":["y"]}]}'):
        assert chat.canonical_turns(record) is None


def test_long_runs_of_one_sign():
    path = tokenizer_file("byte_bpe_50k.json")
    for text in (" " * 1_000_000 + "x", "\xa0" * 200_000):
        ids = token_ids(text, path)
        assert Tokenizer.from_file(path).decode(ids.tolist(), skip_special_tokens=False) == text
    address = "0" * 5000 + ".0.0.7"
    assert private_data.find_plain("at " + address) == [(3, "ip", 3 + len(address))]


def test_ids_stay_exact_beside_missing_ones(spark):
    large = 1152921504606846977
    rows = spark.createDataFrame([(large, "one two three four"), (None, "other")], "doc_id bigint, text string")
    model = tokenizer_file("piece_bpe_32k.model")
    for result in (private_data.personal_data(rows), simhash.fingerprints(rows), packing.pack(rows),
                   sentence_pieces.encode_texts(rows, model), language_model.score_texts(rows)):
        assert {r.doc_id for r in result.collect()} == {large, None}


def test_columns_of_any_name_survive(spark):
    rows = spark.createDataFrame([(1, "a b c", 5, 6), (2, "a b c", 7, 8), (3, "x y z w", 9, 10)],
                                 "doc_id bigint, text string, _row int, _fingerprint int")
    assert sorted(map(tuple, simhash.without_near_copies(rows).collect())) == [(1, "a b c", 5, 6), (3, "x y z w", 9, 10)]


def test_pieces_equal_the_library(tmp_path):
    path, draw = tokenizer_file("piece_bpe_32k.model"), random.Random(2)
    texts = [t or "" for t in TEXTS] + ["".join(draw.choice("  aabe-1é日\n▁.,The") for _ in range(30)) for _ in range(500)]
    codec = sentence_pieces.Codec(path)
    ids = codec.encode(texts)
    assert [x.tolist() for x in ids] == codec.library.encode(texts)
    assert [codec.decode(x) for x in ids] == codec.library.decode([x.tolist() for x in ids])
    # Words of more than 128 signs: made-up keys, and runs that repeat.
    long = ["".join(draw.choice("abcdefghinorst0123456789/+=") for _ in range(2000)), "x" + "ab" * 3000 + "=" * 3001,
            " " * 5003 + "the", "日é" * 400]
    assert [x.tolist() for x in codec.encode(long)] == codec.library.encode(long)
    # The same pieces as a unigram model: the best path must score as well as the library's.
    model = sentencepiece_model_pb2.ModelProto.FromString(codec.library.serialized_model_proto())
    model.trainer_spec.model_type = sentence_pieces.UNIGRAM
    for i, piece in enumerate(model.pieces):
        piece.score = -4 - i * 7919 % 997 / 97
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    unigram = sentence_pieces.Codec(str(tmp_path / "unigram.model"))
    score = lambda own: sum(model.pieces[i].score for i in own)
    known = ["the thing and that", "een in het", "aaa aaaa the"]
    for own, other in zip(unigram.encode(known), sentencepiece.SentencePieceProcessor(
            model_file=str(tmp_path / "unigram.model")).encode(known)):
        assert score(own.tolist()) == pytest.approx(score(other), abs=1e-3)


def test_toxicity_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    chain = toxicity.train(docs.where("doc_id % 4 <> 0"), labels)
    rows = toxicity.score(docs.where("doc_id % 4 = 0"), chain).join(labels, "doc_id").collect()
    hits = sum(r[3] and r["toxic"] is not None and r[-1] == 1 for r in rows)
    # About one in fifteen toxic labels of this sample belongs to a text without any telling word.
    assert hits >= 0.9 * sum(r[-1] == 1 for r in rows)
    assert sum(r[3] and r[-1] == 0 for r in rows) <= 0.01 * len(rows)


def test_language_model_scores(spark, docs):
    rows = {r["doc_id"]: r for r in language_model.score_texts(docs).collect()}
    words = {i: [*(t or "").encode().lower().split(), b"\n"] for i, t in enumerate(TEXTS)}
    held = {i for i in words if zlib.crc32(str(i).encode()) % 10 == 0}
    training = [w for i in words if i not in held for w in words[i]]
    counts = {w: training.count(w) for own in words.values() for w in set(own)}
    distinct = len(set(training))
    for i, own in words.items():
        expected = sum(np.log10((counts[w] + 0.1) / (len(training) + 0.1 * (distinct + 1))) for w in own)
        assert rows[i]["base_score"] == pytest.approx(expected) and rows[i]["n_tokens"] == len(own)
        assert rows[i]["n_known"] == sum(counts[w] > 0 for w in own) and rows[i]["score"] < 0


def test_language_model_learns_from_whole_texts(spark):
    held = [i for i in range(100) if zlib.crc32(str(i).encode()) % 10 == 0][:2]
    learned = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 10)
    # The order of the colours shows only after the first 16 tokens.
    texts = {learned: "the " * 20 + "red blue green " * 30, held[0]: "red blue green " * 5, held[1]: "red green blue " * 5}
    rows = language_model.score_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    score = {r["doc_id"]: r["score"] for r in rows}
    assert score[held[0]] > score[held[1]] + 5


def test_empty_tables(docs):
    none = docs.where("false")
    assert packing.pack(none).count() == simhash.near_duplicates(none).count() == 0
    assert private_data.personal_data(none).count() == language_model.score_texts(none).count() == 0
