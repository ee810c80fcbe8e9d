"""Vector codes against plain Lloyd's rounds in whole numbers."""

from __future__ import annotations

import hashlib
import math
import os
from collections import defaultdict

import numpy as np
import pytest

from microsurvey.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string"


def brute_force(rows, parts=16, entries=64, rounds=2):
    kept = sorted((v, [math.floor(256 * x) for x in e], l) for v, e, l in rows if e is not None and all(x is not None and math.isfinite(x) for x in e))
    if not kept:
        return [], ""
    width = len(kept[0][1]) // parts
    cut = {v: [e[p * width : (p + 1) * width] for p in range(parts)] for v, e, _ in kept}
    books = [[cut[v][p] for v, _, _ in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for v in cut:
                members[nearest(cut[v][p], books[p])[1]].append(cut[v][p])
            for i, found in members.items():
                books[p][i] = [sum(c) // len(found) for c in zip(*found)]
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    found, by_label = {}, defaultdict(int)
    for v, _, label in kept:
        best = [nearest(cut[v][p], books[p]) for p in range(parts)]
        found[v] = "".join(f"{i:02x}" for _, i in best), sum(d for d, _ in best), label
        by_label[label] += found[v][1]
    return sorted((v, code, error, by_label[label], digest) for v, (code, error, label) in found.items()), digest


@pytest.mark.parametrize("n", [0, 5, 300])
def test_codes_equal_plain_rounds(spark, tmp_path, n):
    random = np.random.default_rng(3)
    rows = [(i * 7 % 1009, [float(x) for x in random.normal(0, 0.2, 32).astype(np.float32)], i % 3 or None) for i in range(n)]
    # Few different values, so that distances tie; and vectors that can't be coded.
    rows += [(2000 + i, [float(x) / 256 for x in random.integers(-2, 3, 32)], None) for i in range(n // 2)]
    if n:
        rows += [(3000, None, 1), (3001, [None] * 32, 1), (3002, [math.nan] * 32, 1), (3003, [math.inf] + [0.0] * 31, None)]
    df = spark.createDataFrame([(*r, "a column of the same name") for r in rows], SCHEMA).repartition(3)
    df.write.parquet(os.path.join(tmp_path, "embeddings.parquet"))
    found = vector_codes.vector_codes(spark, str(tmp_path))
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows)[0]


def test_repeated_rows_and_other_lengths(spark):
    rows = [(1, [0.5] * 16, 1, ""), (1, [0.5] * 16, 1, ""), (2, [0.25] * 16, None, ""), (3, [0.5] * 17, 1, ""), (4, [], 1, "")]
    found, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r["vec_id"], bytes(r["codes"]), r["error"]) for r in found.collect()) == [(1, bytes(16), 0), (1, bytes(16), 0), (2, bytes([2] * 16), 0)]
    assert books.shape == (16, 3, 1)


def test_only_moved_entries_are_compared_again():
    """A part whose entry stayed finds the same as a full scan does."""
    random = np.random.default_rng(5)
    vectors, entries = random.integers(-4, 5, (500, 2)).astype(float), random.integers(-4, 5, (9, 2)).astype(float)
    codes, distances = np.zeros(500, np.uint8), np.zeros(500)
    vector_codes.reassign(vectors, entries, np.ones(9, bool), codes, distances)
    for _ in range(20):
        moved = random.random(9) < 0.3
        entries = np.where(moved[:, None], random.integers(-4, 5, (9, 2)), entries)
        vector_codes.reassign(vectors, entries, moved, codes, distances)
        full = vector_codes.squared_distances(vectors, entries)
        assert (codes == full.argmin(1)).all() and (distances == full.min(1)).all()
