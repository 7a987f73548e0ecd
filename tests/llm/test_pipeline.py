"""The corpus pipeline as a whole, on made-up documents."""

import os
import random

import pytest

import corpus_pipeline
from tessera.sources import read_table

DOCS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def _text(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(n))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_every_stage_takes_effect(spark, tables):
    folder, write = tables
    rng = random.Random(8)
    texts = {i: _text(rng, 80) for i in range(60)}
    item = _text(rng, 40)
    texts[100] = texts[3]
    texts[101] = f"{texts[4]}\n{_text(rng, 50)}"
    texts[102] = f"{_text(rng, 30)} {item} {_text(rng, 30)}"
    texts[103], texts[104], texts[105] = "too short", None, ""
    write("documents", [(i, t, "en", "s", len(t or "")) for i, t in texts.items()], DOCS)
    write("benchmark", [(1, item), (2, None)], "item_id BIGINT, text STRING")
    docs, left = read_table(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r.doc_id for r in docs.collect()}
    every = set(texts)
    assert left["quality rules"] == every - {103, 104, 105}
    assert left["line dedup"] == left["SimHash near-dedup"] == left["quality rules"] - {100}
    assert left["benchmark decontamination"] == left["line dedup"] - {102}
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == left["benchmark decontamination"]
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_an_empty_corpus_stays_empty(spark, tables):
    folder, write = tables
    write("benchmark", [(1, "a b c d e f")], "item_id BIGINT, text STRING")
    docs = spark.createDataFrame([], DOCS)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
