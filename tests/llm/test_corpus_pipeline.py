"""The whole pipeline on small made-up tables."""

import os
import random

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")


@pytest.fixture()
def folder(spark, scratch):
    rng = random.Random(7)
    words = ["the", "on", "idea", "into", "rain", "river", "old", "late", "green", "song", "paper", "stone", "light", "walk"]
    text = lambda n=40: " ".join(rng.choices(words, k=n)) + f" number {rng.randrange(10**9)}."
    item, copied = text(60), text(200)
    rows = {i: text() + (" idiot" if i % 4 == 0 else "") for i in range(100)}
    rows |= {200: copied, 201: copied, 202: copied.replace("number", "numbers"), 203: None, 204: "", 205: None, 206: " \n",
             207: text() + " " + item + " " + text(), 208: text() + " write to ann@mail.example.com", 209: text() + " idiot"}
    docs = [(i, t, "en", None if i % 5 else "s", i, "x") for i, t in rows.items()]
    docs.append(docs[1])
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, label string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_decisions_of_all_stages_take_effect(spark, folder):
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    clean = {i for i in range(100) if i % 4}
    assert set(kept) == clean | {200, 203, 204, 205, 206, 208}
    assert all(r.restored for r in kept.values()) and not kept[203].tokens and kept[208].n_tokens > 40


def test_stages_keep_columns_and_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).schema.simpleString() == docs.schema.simpleString()
        assert stage(spark, docs.where("false"), folder).count() == 0
    masked = corpus_pipeline.mask_personal_data(spark, docs.where("doc_id = 208"), folder).first()
    assert "ann@mail" not in masked.text
