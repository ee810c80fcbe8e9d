"""The stages of the corpus pipeline on odd rows, and the whole of it on stored documents."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from microsurvey.llm import common

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Made up for the test: texts long enough for the quality rules, with no word in common.
GOOD, OTHER = ("\n".join(" ".join(f"{w}{i}{k}" for k in range(12)) for i in range(8)) for w in ("ba", "du"))


@pytest.fixture(scope="module")
def folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def kept(spark, folder: str, stage, rows: list[tuple]) -> list[tuple]:
    documents = spark.createDataFrame([(i, t, None, "made up", len(t or "")) for i, t in rows], SCHEMA)
    found = stage(spark, documents, folder)
    assert found.columns == documents.columns
    assert stage(spark, documents.limit(0), folder).count() == 0
    assert all(r["n_chars"] == len(r["text"] or "") for r in found.collect())
    return sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str)


def test_quality_rejects_texts_without_words(spark, folder):
    assert {i for i, _ in kept(spark, folder, corpus_pipeline.good_quality, [(1, None), (2, ""), (3, "few words")])} == set()


def test_a_document_without_lines_of_its_own_goes(spark, folder):
    rows = [(1, GOOD), (1, GOOD), (2, GOOD), (3, GOOD.split("\n")[0] + "\n" + OTHER), (4, None), (5, ""), (None, GOOD)]
    expected = [(1, GOOD), (1, GOOD), (3, OTHER), (4, ""), (5, ""), (None, GOOD)]
    assert kept(spark, folder, corpus_pipeline.without_repeated_lines, rows) == sorted(expected, key=str)


def test_documents_with_benchmark_items_go(spark, folder):
    item = max((r["text"] for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()), key=len)
    rows = [(1, f"{GOOD}\n{item}\n{GOOD}"), (2, OTHER), (2, OTHER), (3, None), (None, "")]
    assert kept(spark, folder, corpus_pipeline.without_benchmark, rows) == sorted(rows[1:], key=str)


def test_every_row_is_encoded(spark, folder):
    rows = [(1, "a b"), (1, "a b"), (2, None), (None, "")]
    found = corpus_pipeline.encoded(spark, spark.createDataFrame([(i, t, None, None, 0) for i, t in rows], SCHEMA), folder).collect()
    assert len(found) == 4
    assert all((r["n_tokens"] > 0) == (r["doc_id"] == 1) and len(r["ids"]) == 4 * r["n_tokens"] for r in found)


def test_only_results_of_stages_stay(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(common, "ensure_checkpoint_dir", lambda spark: str(tmp_path))
    assert corpus_pipeline.run(spark, folder).count() > 0
    assert len(os.listdir(tmp_path)) == len(corpus_pipeline.STAGES)
