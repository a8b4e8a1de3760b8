"""The whole corpus pipeline over a small made-up corpus with a case for each stage."""

from __future__ import annotations

import random

import pytest

pytest.importorskip("corpus_pipeline")

import corpus_pipeline


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeghilmnorst", k=rng.randint(2, 8))) for _ in range(n_words))


@pytest.fixture()
def corpus(spark, scratch_dir):
    """Twenty clean documents; a short one, a copy, a near copy, a leak, odd rows and a
    notice that stands in every document."""
    notice = "All rights reserved by the made-up press of this test"
    texts = {i: f"{prose(i, 60)}\n{notice}\n{prose(100 + i, 60)}" for i in range(20)}
    item = prose(999, 60)
    texts |= {30: "too short", 31: texts[3], 32: texts[4] + " end", 33: f"{prose(33, 80)} {item} {prose(34, 80)}"}
    rows = [(i, t, "en", "host", len(t)) for i, t in texts.items()]
    rows += [(40, None, None, None, None), (41, "", "en", "host", 0), (30, "too short", "en", "host", 9)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def test_each_stage_does_its_part(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, kept = docs.columns, {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, corpus).write.parquet(f"{corpus}/{i}")
        docs = spark.read.parquet(f"{corpus}/{i}")
        kept[name] = sorted({r.doc_id for r in docs.select("doc_id").collect()})
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
        if name == "line dedup":
            assert docs.where("text like '%All rights reserved%'").isEmpty()
    clean = list(range(20))
    assert kept["quality rules"] == kept["line dedup"] == [*clean, 31, 32, 33]
    assert kept["near dedup"] == [*clean, 33]
    assert kept["benchmark decontamination"] == kept["packing"] == clean


def test_run_gives_the_packed_sequences(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(range(20))
