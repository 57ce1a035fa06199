"""The corpus pipeline on a few made-up texts, with a model fitted on the sample tables."""

from __future__ import annotations

import corpus_pipeline
from infogrove.llm.shared import stored

# Made up for the test; the address belongs to nobody.
COPY = "the river runs past the old mill and the boats wait for the evening tide"
ROWS = [
    (1, COPY), (2, COPY), (3, COPY.upper()), (None, "a text without a number"), (4, None), (5, ""),
    (6, "write to jo@mail.com about the garden"), (7, "you worthless idiot you pathetic loser stupid trash " * 3),
]
MORE = "doc_id bigint, text string, lang string, source string, n_chars bigint, toxic string, component_id string"


def test_stages_keep_clean_documents_once(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = stored(spark.createDataFrame(
        [(i, t, "en", "made", None if t is None else len(t), "kept", "kept") for i, t in ROWS], MORE), "test_docs")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), f"test_{name}")
        left[name] = docs.collect()
        if name != "packing":
            assert docs.columns == columns
    assert {r["doc_id"] for r in left["toxicity"]} == {1, 2, 3, None, 4, 5, 6}
    # Texts without words share a fingerprint, as the copies do.
    assert {r["doc_id"] for r in left["near_duplicates"]} == {1, None, 4, 6}
    masked = {r["doc_id"]: r for r in left["personal_data"]}
    assert "jo@mail.com" not in masked[6]["text"] and masked[6]["n_chars"] == len(masked[6]["text"])
    assert masked[1]["text"] == COPY and masked[1]["toxic"] == "kept"
    assert {r["doc_id"] for r in left["packing"]} == {1, None, 4, 6}


def test_rows_are_judged_by_their_own_text(spark, data_root):
    toxic, other = ROWS[-1][1], "a second text that has nothing to do with the first one"
    rows = [(1, COPY), (1, COPY), (None, COPY), (2, toxic), (2, other), (None, toxic), (3, COPY),
            (3, "a third text about bread")]
    docs = stored(spark.createDataFrame([(i, t, "en", "made", len(t), "kept", "kept") for i, t in rows], MORE), "test_rows")
    for name, stage in corpus_pipeline.STAGES[:2]:
        docs = stored(stage(spark, docs, f"{data_root}/sf0.01"), f"test_rows_{name}")
    kept = sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)
    assert kept == [(1, COPY), (2, other), (3, "a third text about bread")]


def test_stages_on_an_empty_table(spark, data_root):
    docs = spark.createDataFrame([], MORE)
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, f"{data_root}/sf0.01"), f"test_empty_{name}")
        assert docs.count() == 0
