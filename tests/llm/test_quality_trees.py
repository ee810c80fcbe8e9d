"""Boosted trees: held-out accuracy, splits against brute force and odd rows."""

from __future__ import annotations

import os
import zlib

import numpy as np

from microsurvey.llm import quality_trees as trees


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = {r["doc_id"]: r for r in trees.quality_scores(spark, folder).collect()}
    documents = {r["doc_id"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    assert set(found) == documents
    assert all(r["held_out"] == (zlib.crc32(str(d).encode()) % 5 == 0) for d, r in found.items())
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in found.values())
    labels = spark.read.parquet(f"{folder}/labels.parquet").collect()
    right = [found[r["doc_id"]]["predicted"] == r["quality"] for r in labels if r["doc_id"] in found and found[r["doc_id"]]["held_out"]]
    assert len(right) > 50 and np.mean(right) > 0.95


def test_best_split_equals_brute_force():
    random = np.random.default_rng(2)
    binned, node = random.integers(0, trees.BINS, (300, 4)), random.integers(0, 2, 300)
    slope, curve = random.normal(0, 1, 300), random.random(300)

    def part(rows):
        return slope[rows].sum() ** 2 / (curve[rows].sum() + trees.PENALTY)

    chosen, at = trees.best_splits(binned, slope, curve, node, 2)
    for n in range(2):
        gains = {}
        for f in range(4):
            for b in range(trees.BINS - 1):
                left, right = (node == n) & (binned[:, f] <= b), (node == n) & (binned[:, f] > b)
                if curve[left].sum() >= 1 and curve[right].sum() >= 1:
                    gains[f, b] = part(left) + part(right) - part(node == n)
        assert np.isclose(gains[chosen[n], at[n]], max(gains.values()))


def test_flat_arrays_equal_a_walk_down_each_tree():
    random = np.random.default_rng(4)
    x = random.normal(0, 1, (400, 3)).astype(np.float32)
    good = (x[:, 0] > 0) ^ (x[:, 1] > 0.5)
    model = trees.grow(x, good, np.ones(400), trees=30)
    scores = model.score(x)
    assert ((scores > 0.5) == good).mean() > 0.97
    for row, score in zip(x[:50], scores):
        total = model.start
        for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + 1 + int(row[feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        assert np.isclose(score, 1 / (1 + np.exp(-total)))


def test_odd_rows_and_missing_labels(spark):
    schema = "doc_id long, text string, score string"
    # Texts made up for the test.
    texts = ["a quiet line of words", "### $$$ &&&", None, "", " \n ", "x" * 3_000_000]
    documents = spark.createDataFrame([(i % 5, t, "") for i, t in enumerate(texts * 4)] + [(None, "no id", "")], schema)
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, None), (3, 7)], "doc_id long, quality int")
    model = trees.learn(documents, labels)
    assert model is not None
    assert trees.judge(documents, model).count() == 25
    assert trees.learn(documents, labels.where("quality = 1")) is None
    assert {r["score"] for r in trees.judge(documents, None).collect()} == {0.5}
    assert trees.judge(documents.limit(0), model).count() == 0
