"""Quality rules: plain text statistics, and a classifier learnt from labelled documents.

A document fails outright when it is too short or mostly repeats itself. The
others are scored by a logistic regression over hashed words and character
n-grams whose scores are calibrated to probabilities, and stay unless they are
more likely poor than the threshold allows.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microsurvey.llm.common import keep_rows, load, map_texts, sample_of
from microsurvey.llm.linear import BINS, calibrate, char_ngrams, fit_intercept, probability, unit

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A document stays when its probability of being good is at least this.
MIN_PROBABILITY = 0.5
SAMPLE_ROWS = 3000
SIZES = (1, 2, 3)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash for each word, words being runs without ASCII white space."""
    words = text.encode("utf-8", "surrogatepass").split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def repeated_words(words: np.ndarray) -> int:
    """How many words lie in a window of three words that the text holds twice or more."""
    if len(words) < 4:
        return 0
    mixed = (words[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ words[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) ^ words[2:]
    _, place, times = np.unique(mixed, return_inverse=True, return_counts=True)
    again = times[place] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def duplicate_lines(text: str) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [line for line in text.encode("utf-8", "surrogatepass").split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def statistics(text: str, words: np.ndarray) -> tuple[int, int, int, int, int]:
    """Number of words, characters in words, symbols, repeated lines and repeated words."""
    blanks = sum(map(text.count, " \t\n\v\f\r"))
    return len(words), len(text) - blanks, sum(map(text.count, SYMBOLS)), duplicate_lines(text), repeated_words(words)


def fails(n_words: int, n_repeat_words: int) -> bool:
    """The rules that need no model."""
    return n_words < MIN_WORDS or 100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words


def features(text: str, words: np.ndarray) -> np.ndarray:
    """Hashed words and character n-grams of the whole text, each part scaled to the same length."""
    hashed = np.bincount((words >> np.uint64(40)) % np.uint64(BINS), minlength=BINS)
    return np.concatenate([unit(hashed), unit(char_ngrams(text, SIZES))]) * np.float32(0.7071)


def learn(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, float, float] | None:
    """Weights, slope and offset of the calibrated classifier.

    Fitted on about ``sample_rows`` labelled documents, half of them poor where
    there are that many. Four fifths of them teach the weights, the rest the
    calibration. Labels other than 0 and 1 are left out; when either label is
    missing there is nothing to tell apart and no model.
    """
    labels = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("label"))
    sizes = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    share = F.coalesce(*(F.when(F.col("label") == k, F.lit(min(1.0, sample_rows / 2 / n))) for k, n in sizes.items()))
    chosen = sample_of(labels, "doc_id", share)  # about sample_rows rows of two numbers
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def start():
        def one(doc_id: int, text: str | None, label: int) -> tuple:
            text = text or ""
            return doc_id, label, features(text, word_hashes(text)).astype(np.float16).tobytes()

        return one

    made = map_texts(rows, "doc_id long, label int, x binary", start).toPandas().sort_values(["doc_id", "label", "x"])
    good = made.label.to_numpy() == 1
    later = np.arange(len(made)) % 5 == 4
    if not len(made) or good[~later].all() or not good[~later].any():
        return None
    taught = np.ones((int((~later).sum()), 2 * BINS + 1), np.float32)
    for row, v in zip(taught, made.x[~later]):
        row[:-1] = np.frombuffer(v, np.float16)
    weights = fit_intercept(taught, good[~later], hinge=False, steps=300)
    del taught  # the driver holds one such table at a time
    x = np.array([np.frombuffer(v, np.float16) for v in made.x], np.float32)
    scores = x @ weights[:-1] + weights[-1]
    checked = later if good[later].any() and not good[later].all() else ~later
    return weights, *calibrate(scores[checked], good[checked])


def verdict(text: str | None, model: tuple[np.ndarray, float, float] | None, min_probability: float) -> tuple:
    """Statistics of a text, whether the plain rules fail it, its probability of being good, and whether it stays."""
    text = text or ""
    words = word_hashes(text)
    counts = statistics(text, words)
    failed, p = fails(counts[0], counts[4]), None
    if model:
        weights, slope, offset = model
        p = float(probability(slope * float(features(text, words) @ weights[:-1] + weights[-1]) + offset))
    return *counts, failed, p, not failed and (p is None or p >= min_probability)


def judge(documents: DataFrame, model: tuple[np.ndarray, float, float] | None, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Statistics and verdict of every document.

    ``base_failed`` is the verdict of the plain rules, ``p_good`` the
    classifier's probability (null without a model) and ``kept`` whether the
    document passes both. A null text counts as empty and fails for want of
    words. Repeated rows are judged each; other columns are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value
        return lambda doc_id, text: (doc_id, *verdict(text, model, min_probability))

    schema = (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, p_good double, kept boolean"
    )
    return map_texts(documents.select("doc_id", "text"), schema, start)


def keep_good(documents: DataFrame, model: tuple[np.ndarray, float, float] | None, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """The documents that stay by the same verdict, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value
        return lambda text: verdict(text, model, min_probability)[-1]

    return keep_rows(documents, ("text",), start)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every stored document, the classifier learnt from the stored labels."""
    documents = load(spark, data_dir, "documents")
    found = judge(documents, learn(documents, load(spark, data_dir, "labels")))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select(*counts, "base_failed", "kept", "p_good")
