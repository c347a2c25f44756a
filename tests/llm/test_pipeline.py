"""The whole corpus pipeline on a small folder of made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline

LEXICON = ["river", "stone", "market", "winter", "letter", "garden", "engine", "silver", "window", "travel", "doctor", "bridge", "summer", "paper", "forest", "village"]


def _prose(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(LEXICON) + rng.choice(["", "s", "er"]) for _ in range(n))


def _junk(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("#$%&*|<>0123456789", k=8)) for _ in range(60))


def _run(spark, folder, texts, labels):
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, q, 0) for i, q in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q", _prose(999, 30))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_only_clean_and_single_documents_are_encoded(spark, tmp_path):
    texts = {i: _prose(i) for i in range(60)} | {i: _junk(i) for i in range(100, 160)}
    labels = {i: int(i < 100) for i in texts}
    texts |= {200: texts[0], 201: _prose(201) + " " + _prose(999, 30) + " " + _prose(202), 203: _prose(203)}
    found = {r["doc_id"] for r in _run(spark, tmp_path, texts, labels).collect()}
    assert found >= set(range(60)) | {203}
    assert not found & ({200, 201} | set(range(100, 160)))


def test_null_and_missing_documents(spark, tmp_path):
    texts = {i: _prose(i) for i in range(40)} | {i: _junk(i) for i in range(100, 140)} | {300: None, 301: "", 302: None}
    found = [r["doc_id"] for r in _run(spark, tmp_path / "odd", texts, {i: int(i < 100) for i in texts if i < 300}).collect()]
    assert len(found) == len(set(found)) and set(range(40)) <= set(found)
    assert _run(spark, tmp_path / "none", {}, {}).count() == 0
