"""Near-duplicate documents by word shingles, SuperMinHash signatures and union-find.

Documents whose shingle sets are equal count as one from the start. For the
others, a signature gives each slot the smallest rank that any shingle has
there. The ranks of one shingle over all slots are a permutation, which makes
signatures vary less than independent hashes do, and once every slot has a rank
lower than the next to come, the rest need not be computed. Documents whose
signatures agree in a band meet in a bucket.

Links are confirmed on whole sets: first between each document and the first
one of its bucket; then, in the buckets that still hold more than one group,
between all documents of different groups, in blocks of bounded size. So no
pair within a group of copies is listed, and no link between groups is lost.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microsurvey.llm.common import load, map_texts, settled, stored
from microsurvey.operators.joins import bounded_broadcast

SHINGLE = 5
PERCENT = 80
# Five slots to a band; two documents of similarity 0.8 share none of the 36 bands once in 1.6 million times.
SLOTS, BANDS, ROWS = 181, 36, 5
# Shingles compared in one task at a time.
BLOCK_SHINGLES = 400_000
# The documents of a band that are compared further are dealt out to this many tasks.
SPREAD = 16
# Up to this many ids of documents that share a bucket go to every task, so that only the sets of these move.
MAX_BROADCAST_IDS = 2_000_000

GOLD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole word."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words, or of the whole text if it has fewer."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: only A to Z change, only ASCII white space splits
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(size, len(words))
    runs = hashes[: len(words) - width + 1]
    for k in range(1, width):
        runs = mix(runs) * GOLD + hashes[k : len(words) - width + 1 + k]
    return np.unique(runs)


def signature(elements: np.ndarray) -> np.ndarray:
    """For each slot the smallest rank of any element there, with a random fraction to break ties.

    An element visits the slots in steps of its own from a slot of its own;
    as their number is prime it comes to each once, and its rank there is the
    number of steps before.
    """
    slots = np.full(SLOTS, np.iinfo(np.uint64).max, np.uint64)
    seed = mix(elements)
    first, step = seed % np.uint64(SLOTS), np.uint64(1) + (seed >> np.uint64(20)) % np.uint64(SLOTS - 1)
    rank, at_once = 0, max(1, 256 // max(len(elements), 1))
    while rank < SLOTS and int(slots.max()) >> 32 >= rank:
        ranks = np.arange(rank, min(rank + at_once, SLOTS), dtype=np.uint64)[:, None]
        place = (first + ranks * step) % np.uint64(SLOTS)
        value = (ranks << np.uint64(32)) | (mix(elements + (ranks + np.uint64(1)) * GOLD) >> np.uint64(32))
        np.minimum.at(slots, place.ravel().astype(np.intp), value.ravel())
        rank += at_once
    return slots


def band_hashes(slots: np.ndarray) -> np.ndarray:
    """One hash for each band of a signature."""
    rows = slots[: BANDS * ROWS].reshape(BANDS, ROWS)
    hashes = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        hashes = mix(hashes * GOLD + rows[:, k])
    return hashes.view(np.int64)


def similar(common: np.ndarray | int, n: np.ndarray | int, m: int, percent: int) -> np.ndarray | bool:
    """Whether sets of ``n`` and ``m`` with ``common`` elements are ``percent`` alike, in whole numbers."""
    return 100 * common >= percent * (n + m - common)


def links_between_groups(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that join the groups of a few documents, found by comparing whole sets.

    Every document outside the largest group is compared with all others, unless all are joined before.
    """
    sets = [np.frombuffer(e, np.uint64) for e in rows.elements]
    sizes, ids = rows.n_shingles.to_numpy(np.int64), rows.doc_id.to_numpy(np.int64)
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    group = rows.component_id.to_numpy(np.int64).copy()
    present, found, todo = np.zeros(codes.max() + 1, np.int64), [], set(range(len(rows)))
    while todo:
        labels, counts = np.unique(group, return_counts=True)
        if len(labels) == 1:
            break
        largest = labels[counts.argmax()]
        i = next((i for i in todo if group[i] != largest), None)
        if i is None:
            break
        todo.remove(i)
        present[own := codes[starts[i] : starts[i + 1]]] = 1
        common = np.add.reduceat(present[codes], starts[:-1])
        present[own] = 0
        for j in np.flatnonzero(similar(common, sizes, sizes[i], percent)):
            if group[i] != group[j]:
                found.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``component_id``, the smallest id reachable, of all ids in the links ``a``, ``b``.

    In each round every id joins the first of its neighbours and itself, and the
    links between those that remain go into the next round, until none is left.
    The order is drawn anew in each round, so a chain of links shrinks by a
    share of its length, not from its end.
    """
    edges = stored(links.select("a", "b").where("a <> b").distinct())
    found, number = None, 0
    while found is None or not edges.isEmpty():
        number += 1
        both = edges.union(edges.select("b", "a"))
        place = lambda c: F.struct(F.xxhash64(F.lit(number), c).alias("place"), F.col(c).alias("id"))
        first = both.groupBy("a").agg(F.min(place("b")).alias("b"))
        joined = stored(first.select(F.col("a").alias("id"), F.least(place("a"), "b")["id"].alias("into")))
        if found is None:
            found = joined.select(F.col("id").alias("doc_id"), F.col("into").alias("component_id"))
        else:
            further = found.join(joined, F.col("component_id") == F.col("id"), "left")
            found = stored(further.select("doc_id", F.coalesce("into", "component_id").alias("component_id")))
        moved = edges.join(joined.select(F.col("id").alias("a"), F.col("into").alias("to_a")), "a")
        moved = moved.join(joined.select(F.col("id").alias("b"), F.col("into").alias("to_b")), "b")
        edges = stored(moved.where("to_a <> to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct())
    smallest = found.groupBy("component_id").agg(F.min("doc_id").alias("smallest"))
    return found.join(smallest, "component_id").select("doc_id", F.col("smallest").alias("component_id"))


def find_near_duplicates(documents: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked whose sets of ``shingle``-word runs have at least
    ``percent`` of their union in common, and ``component_id`` is the smallest
    ``doc_id`` that links lead to. It is the one ``kept`` of its component.
    Null, empty and blank texts have an empty set and no link. Repeated rows
    get equal answers; other columns are left out.
    """

    def start():
        def one(doc_id: int, text: str | None) -> tuple:
            found = shingles(text or "", shingle)
            if not len(found):
                return doc_id, 0, None, None, None
            content = xxhash.xxh3_128_intdigest(found.tobytes())
            halves = np.array([content >> 64, content & (1 << 64) - 1], np.uint64).view(np.int64)
            return doc_id, len(found), int(halves[0]), int(halves[1]), band_hashes(signature(found))

        return one

    texts = documents.select("doc_id", "text")
    sets = stored(map_texts(texts, "doc_id long, n_shingles long, content long, content_check long, bands array<long>", start))
    content = ["content", "content_check"]
    distinct = stored(sets.where("n_shingles > 0").groupBy(*content).agg(F.min("doc_id").alias("doc_id")))

    bands = sets.select("doc_id", "bands").join(distinct.select("doc_id"), "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    buckets = stored(bands.join(shared, "band"))

    pairs = buckets.where("doc_id <> first_id").select(F.col("first_id").alias("a"), F.col("doc_id").alias("b")).distinct()
    members = bounded_broadcast(buckets.select("doc_id").distinct(), MAX_BROADCAST_IDS)

    def start_whole():
        def one(doc_id: int, text: str | None) -> tuple:
            found = shingles(text or "", shingle)
            return doc_id, len(found), found.tobytes()

        return one

    # Few documents share a bucket: their sets are made again from the texts, as all sets would take more room than the texts.
    found_again = map_texts(texts.join(members, "doc_id", "left_semi"), "doc_id long, n_shingles long, elements binary", start_whole)
    whole = stored(found_again.where("n_shingles > 0").dropDuplicates(["doc_id"]))
    for side in ("a", "b"):
        pairs = pairs.join(whole.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("elements").alias(f"set_{side}")), side)

    def confirm():
        def one(a: int, b: int, n_a: int, n_b: int, set_a: bytes, set_b: bytes) -> tuple:
            if 100 * min(n_a, n_b) < percent * max(n_a, n_b):
                return a, b, False
            common = len(np.intersect1d(np.frombuffer(set_a, np.uint64), np.frombuffer(set_b, np.uint64), assume_unique=True))
            return a, b, bool(similar(common, n_a, n_b, percent))

        return one

    confirmed = map_texts(pairs.select("a", "b", "n_a", "n_b", "set_a", "set_b"), "a long, b long, linked boolean", confirm)
    links = stored(confirmed.where("linked").select("a", "b"))
    groups = components(links)

    grouped = buckets.where("n > 2").join(groups, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    open_buckets = (
        grouped.groupBy("band", "n")
        .agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"), F.sum(F.xxhash64("doc_id") % (1 << 40)).alias("members"))
        .where("low < high")
        .groupBy("n", "members")  # the same documents often meet in several bands
        .agg(F.min("band").alias("band"))
    )
    grouped = grouped.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
    chosen = grouped.select("band", "part", "doc_id", "component_id").join(open_buckets.select("band", parts), ["band", "part"], "left_semi")
    rows = stored(chosen.join(whole.select("doc_id", "n_shingles"), "doc_id"))
    blocks = rows.groupBy("band").agg(F.ceil(F.sum("n_shingles") * 2 / BLOCK_SHINGLES).cast("int").alias("blocks"))
    rows = rows.join(blocks.select("*", parts), ["band", "part"]).withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = rows.withColumn("other", other).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    rows = rows.join(whole.select("doc_id", "elements"), "doc_id")
    more = rows.groupBy("band", "low", "high").applyInPandas(lambda part: links_between_groups(part, percent), "a long, b long")
    more = stored(more)
    if not more.isEmpty():
        groups = components(links.union(more))

    named = distinct.join(groups, "doc_id", "left").select(*content, F.coalesce("component_id", "doc_id").alias("component_id"))
    found = sets.select("doc_id", "n_shingles", *content).join(named, content, "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the stored documents by pairs of words."""
    return settled(lambda: find_near_duplicates(load(spark, data_dir, "documents"), shingle=2))
