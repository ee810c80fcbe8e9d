"""Vector code compression: every part of a vector becomes the number of its nearest codebook entry.

Codebooks are improved by Lloyd's rounds. A round only compares what may have
changed: a part whose entry stayed where it was keeps its exact distance and
looks at moved entries alone; a part whose entry moved looks at all of them.
Codes and distances are stored between rounds, next to the vectors. Each task
sums up the parts of every entry, so only these sums meet to make new entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from microsurvey.llm.common import load, settled, stored
from microsurvey.operators.joins import bounded_broadcast

PARTS, ENTRIES, ROUNDS = 16, 64, 2
SCALE = 256
# Scaled components are limited to this size, up to which distances are exact; embeddings stay far below.
LIMIT = 1 << 20
MAX_BROADCAST_LABELS = 2_000_000


def whole_parts(vectors: pa.Array | np.ndarray, parts: int) -> np.ndarray:
    """Components as whole numbers, by vector, part and position."""
    values = np.stack(vectors.to_numpy(zero_copy_only=False)) if isinstance(vectors, pa.Array) else vectors
    scaled = np.clip(np.floor(values.astype(np.float64) * SCALE), -LIMIT, LIMIT)
    return scaled.reshape(len(values), parts, values.shape[1] // parts)


def squared_distances(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return (vectors**2).sum(1)[:, None] - 2 * vectors @ entries.T + (entries**2).sum(1)


def reassign(vectors: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray, distances: np.ndarray) -> None:
    """Bring codes and distances up to date with the entries, of which ``moved`` changed; the lower code wins a tie."""
    again = moved[codes]
    if again.any():
        found = squared_distances(vectors[again], entries)
        codes[again] = found.argmin(1)
        distances[again] = found.min(1)
    if moved.any() and not again.all():
        at = np.flatnonzero(~again)
        found = squared_distances(vectors[at], entries[moved])
        place, distance = np.flatnonzero(moved)[found.argmin(1)], found.min(1)
        nearer = (distance < distances[at]) | ((distance == distances[at]) & (place < codes[at]))
        codes[at[nearer]], distances[at[nearer]] = place[nearer], distance[nearer]


def assigned(rows: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """The rows with new ``codes`` and ``distances``, and one row of ``sums`` from each task.

    ``sums`` holds for each part and entry the sum of every component and the number of vectors.
    """
    parts, entries, width = books.shape
    schema = rows.schema
    fields = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = whole_parts(batch.column("embedding"), parts)
            codes, distances = np.zeros((len(vectors), parts), np.uint8), np.zeros((len(vectors), parts))
            if batch.column("codes").null_count == 0:
                codes[:] = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(codes.shape)
                distances[:] = np.stack(batch.column("distances").to_numpy(zero_copy_only=False))
            for p in range(parts):
                reassign(vectors[:, p], books[p], moved[p], codes[:, p], distances[:, p])
                values = np.column_stack([vectors[:, p], np.ones(len(vectors))])
                for k in range(width + 1):
                    sums[p, :, k] += np.bincount(codes[:, p], values[:, k], entries).astype(np.int64)
            new = {"codes": [c.tobytes() for c in codes], "distances": list(distances.astype(np.int64))}
            yield pa.RecordBatch.from_arrays([pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name) for f in fields], schema=fields)
        yield pa.RecordBatch.from_pylist([{"sums": sums.ravel().tolist()}], schema=fields)

    return rows.mapInArrow(run, schema)


def improved(books: np.ndarray, rows: DataFrame) -> np.ndarray:
    """Every entry as the mean of its parts, rounded down; an entry without any stays as it is."""
    totals = rows.select(F.posexplode("sums").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("value")).collect()
    sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    for r in totals:  # one row for each component of an entry
        sums.flat[r["place"]] = r["value"]
    counts = sums[..., -1:]
    return np.where(counts > 0, sums[..., :-1] // np.maximum(counts, 1), books).astype(np.float64)


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``codes`` (one byte for each part) and ``error`` of every vector, and the codebooks.

    The codebooks start with the parts of the ``entries`` (256 at most) lowest
    ``vec_id``. ``error`` is the squared distance between a vector and the
    entries that stand for it, in components scaled by 256 and rounded down.

    Left out are vectors that are null, hold a null or non-finite component, or
    have another length than the first. That length must be a multiple of
    ``parts``. Repeated rows are coded each; further columns are left out; an
    empty table gives no rows and no entries.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", "label", "embedding").where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    first = usable.orderBy("vec_id", "embedding").limit(entries).collect()
    length = len(first[0]["embedding"]) if first else parts
    first = np.array([r["embedding"] for r in first if len(r["embedding"]) == length], np.float64).reshape(-1, length)
    books = whole_parts(first, parts).transpose(1, 0, 2).copy()
    moved = np.ones(books.shape[:2], bool)
    rows = usable.where(F.size("embedding") == length).selectExpr(
        "*", "cast(null as binary) as codes", "cast(null as array<bigint>) as distances", "cast(null as array<bigint>) as sums"
    )
    if not len(first):
        return rows.selectExpr("vec_id", "label", "codes", "0L as error"), books
    for _ in range(rounds):
        rows = stored(assigned(rows, books, moved))
        better = improved(books, rows.where("sums is not null"))
        moved, books = (better != books).any(2), better
        rows = rows.where("sums is null")
    rows = assigned(rows, books, moved).where("sums is null")
    return rows.select("vec_id", "label", "codes", F.aggregate("distances", F.lit(0).cast("long"), lambda a, b: a + b).alias("error")), books


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and errors of the stored embeddings, with the error of all vectors of the same label and a digest of the codebooks."""

    def coded() -> DataFrame:
        found, books = compress(load(spark, data_dir, "embeddings"))
        digest = hashlib.sha256(",".join(str(int(v)) for v in books.flat).encode()).hexdigest()
        return found.withColumn("codebooks_sha256", F.lit(digest))

    found = settled(coded)
    by_label = found.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    rows = found.join(bounded_broadcast(by_label, MAX_BROADCAST_LABELS), F.col("label").eqNullSafe(F.col("of_label")))
    return rows.select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", "codebooks_sha256")
