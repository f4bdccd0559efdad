"""All stages of the corpus pipeline on small, made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, bucket string"


def made_up_documents() -> list[tuple]:
    """Sixty different texts, then one of each case that a stage acts on."""
    rng = random.Random(8)
    words = ["river", "mill", "farm", "grey", "sky", "road", "stone", "bridge", "field", "light", "house", "winter", "song", "the", "and", "of"]
    texts = [" ".join(rng.choice(words) + rng.choice(["", "s", "ly"]) for _ in range(120)) for _ in range(60)]
    texts += [texts[0], texts[1].upper(), None, "", "12 34 !!", texts[2][::-1] + " write to jo@mail.example.com"]
    return [(i, "a", "en", len(t or ""), t, f"mine {i}") for i, t in enumerate(texts)]


def write_tables(spark, folder, rows) -> None:
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], 1, 0) for r in rows]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_stages_take_effect(spark, tmp_path):
    rows = made_up_documents()
    write_tables(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, str(tmp_path))
        if name != "packing":
            assert found.columns == docs.columns, name
        docs = corpus_pipeline.materialize(found, "test-stage")
        kept[name] = {r.doc_id: r.asDict() for r in docs.collect()}
    assert set(kept["language ID"]) == {*range(62), 65}
    assert set(kept["near-duplicate removal"]) == {*range(60), 65}
    assert kept["personal data"][65]["text"].endswith("write to <email>") and kept["personal data"][3]["text"] == rows[3][4]
    assert kept["personal data"][3]["bucket"] == "mine 3"
    assert set(kept["mixing to target weights"]) == set(kept["packing"]) == {*range(60), 65}
    assert all(0 < r["n_tokens"] <= r["bucket_tokens"] for r in kept["packing"].values())


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
