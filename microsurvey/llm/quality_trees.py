"""Document quality by gradient-boosted trees over text statistics.

Trees are grown on histograms: every statistic is cut into bins once, and a
split only looks at sums per bin. All trees are complete and lie one behind the
other in flat arrays, so a batch of documents goes down all trees together, one
level at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microsurvey.llm.common import load, map_texts, sample_of

SAMPLE_ROWS = 8000
TREES, DEPTH, BINS = 80, 3, 64
RATE, PENALTY = 0.15, 1.0
THRESHOLD = 0.3

# Bytes counted together, each as a share of all bytes.
BYTE_GROUPS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b"\n", b".,;:", b"!?",
    b"#*$%&|<>", b"()[]{}\"'", b"-_/\\@+=~^`", bytes(range(128, 256)),
)
GROUP_OF_BYTE = np.array([next((g for g, group in enumerate(BYTE_GROUPS) if b in group), len(BYTE_GROUPS)) for b in range(256)])
PIECE = 1 << 20


def statistics(text: str | None) -> np.ndarray:
    """Numbers that describe a whole text; an empty or null one has only zeros."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = np.zeros(256, np.int64)
    for at in range(0, len(data), PIECE):
        counts += np.bincount(np.frombuffer(data, np.uint8, min(PIECE, len(data) - at), at), minlength=256)
    groups = np.bincount(GROUP_OF_BYTE, counts, len(BYTE_GROUPS) + 1) / max(len(data), 1)
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    pairs = set(zip(words, words[1:]))
    n, n_pairs = max(len(words), 1), max(len(words) - 1, 1)
    shape = (
        np.log1p(len(data)),
        np.log1p(len(words)),
        sum(map(len, words)) / n,
        max(map(len, words), default=0),
        len(set(words)) / n,
        len(pairs) / n_pairs,
        len(set(lines)) / max(len(lines), 1),
        len(words) / max(len(lines), 1),
    )
    return np.concatenate([groups, shape]).astype(np.float32)


class Trees(NamedTuple):
    """Complete trees in flat arrays: rows are trees; the children of node ``i`` are ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of the label 1 for every row of statistics."""
        trees, rows = np.arange(len(self.feature)), np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(trees)), np.int64)
        inner = self.feature.shape[1]
        while node.size and node[0, 0] < inner:
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
        return 1 / (1 + np.exp(-(self.start + self.leaf[trees, node - inner].sum(1))))


def best_splits(binned: np.ndarray, slope: np.ndarray, curve: np.ndarray, node: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """For each node the statistic and bin whose split lowers the loss most; the last bin, which splits nothing, if none does."""
    n_features = binned.shape[1]
    place = (node[:, None] * n_features + np.arange(n_features)) * BINS + binned
    sums = [np.bincount(place.ravel(), np.repeat(v, n_features), nodes * n_features * BINS).reshape(nodes, n_features, BINS) for v in (slope, curve)]
    (g, h), (all_g, all_h) = (s.cumsum(2) for s in sums), (s.sum(2, keepdims=True) for s in sums)
    gain = g**2 / (h + PENALTY) + (all_g - g) ** 2 / (all_h - h + PENALTY) - all_g**2 / (all_h + PENALTY)
    gain[(h < 1) | (all_h - h < 1)] = 0
    gain[..., -1] = 1e-9
    best = gain.reshape(nodes, -1).argmax(1)
    return best // BINS, best % BINS


def grow(x: np.ndarray, good: np.ndarray, weights: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Trees:
    """Boosted trees for the logistic loss of weighted rows. The same rows give the same trees."""
    edges = np.unique(np.quantile(x, np.linspace(0, 1, BINS)[1:-1], axis=0, method="lower"), axis=0)
    edges = np.vstack([edges, np.full((BINS - len(edges), x.shape[1]), np.inf)]).astype(np.float32)
    edges.sort(0)
    binned = np.column_stack([np.searchsorted(edges[:-1, f], x[:, f]) for f in range(x.shape[1])])
    inner = 2**depth - 1
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32)
    leaf = np.zeros((trees, inner + 1))
    share = np.average(good, weights=weights)
    start = float(np.log(share / (1 - share)))
    score = np.full(len(x), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = weights * (p - good), weights * p * (1 - p)
        node = np.zeros(len(x), np.int64)
        for level in range(depth):
            first = 2**level - 1
            chosen, at = best_splits(binned, slope, curve, node - first, 2**level)
            feature[t, first : 2 * first + 1] = chosen
            threshold[t, first : 2 * first + 1] = edges[at, chosen]
            node = 2 * node + 1 + (binned[np.arange(len(x)), chosen[node - first]] > at[node - first])
        sums = [np.bincount(node - inner, v, inner + 1) for v in (slope, curve)]
        leaf[t] = -RATE * sums[0] / (sums[1] + PENALTY)
        score += leaf[t][node - inner]
    return Trees(feature, threshold, leaf, start)


def learn(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees | None:
    """Trees that tell documents of the ``quality`` label 1 from those of 0.

    Grown on about ``sample_rows`` labelled documents, half of each label where
    there are that many; weights restore the shares of the labels. Other
    labels are left out. There is no model when either label is missing.
    """
    labels = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("label"))
    sizes = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    share = F.coalesce(*(F.when(F.col("label") == k, F.lit(min(1.0, sample_rows / 2 / n))) for k, n in sizes.items()))
    chosen = sample_of(labels, "doc_id", share)  # about sample_rows rows of two numbers
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = map_texts(rows, "doc_id long, label int, x binary", lambda: lambda doc_id, text, label: (doc_id, label, statistics(text).tobytes()))
    found = sorted(map(tuple, found.collect()))
    good = np.array([label == 1 for _, label, _ in found])
    if not len(good) or good.all() or not good.any():
        return None
    x = np.array([np.frombuffer(x, np.float32) for *_, x in found])
    weights = np.where(good, sizes[1] / good.sum(), sizes[0] / (~good).sum())
    return grow(x, good, weights / weights.mean())


def judge(documents: DataFrame, model: Trees | None, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` of every document.

    ``score`` is the probability that the document is good, 0.5 without a
    model; ``predicted`` is 1 from ``threshold`` on. A null text counts as
    empty. Repeated rows are judged each; further columns are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("predicted", pa.int32())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for batch in batches:
            if batch.num_rows:
                x = np.array([statistics(text.as_py()) for text in batch.column("text")])
                score = trees.score(x) if trees else np.full(len(x), 0.5)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array(score >= threshold).cast(pa.int32())], schema=schema)

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring: a fifth of all documents, none without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every stored document, learnt from the stored labels of documents that aren't held out."""
    documents, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    found = judge(documents, learn(documents, labels.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
