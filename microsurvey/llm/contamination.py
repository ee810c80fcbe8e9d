"""Benchmark decontamination: test items and excerpts of them in documents, also with small changes.

By the q-gram lemma, a passage within ``k`` edits of an item of ``m``
characters shares at least ``m - q + 1 - k * q`` of its q-grams, and at nearly
the same distance between their places in document and item. So shared q-grams
are counted in overlapping bands of diagonals; only regions that reach the bound
are aligned with the item, within the band. The same bound and alignment serve
for excerpts: there the item is each run of ``EXCERPT`` characters of an item.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microsurvey.llm.common import keep_rows, load, map_texts

WORD = re.compile(r"[^\W_]+")
Q = 10
# Edits for each character of an item.
MAX_EDIT_SHARE = 0.06
# Shorter items (in letters, digits and single spaces) are no evidence of copying.
MIN_CHARS = 40
# So many characters of a longer item, from any place on, are a passage too: about eight words.
EXCERPT = 50
# Characters of benchmark text that are sent to the tasks at once; a larger benchmark takes several passes.
BLOCK_CHARS = 2_000_000
# Documents are searched in overlapping pieces of this many characters.
PIECE = 1 << 14
# Longer items are looked for in overlapping windows of this many characters.
WINDOW = 4096
# Hash bits by which q-grams are looked up; the few that agree in these alone are sorted out by the alignment.
BITS = 22

# ASCII letters in lower case and digits as they are, all else as a space.
PLAIN = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def normalized(text: str) -> str:
    """Words of letters and digits in lower case, one space apart."""
    if text.isascii():
        return " ".join(text.encode().translate(PLAIN).decode().split())
    return " ".join(WORD.findall(text.lower()))


def qgrams(text: str) -> np.ndarray:
    """A 64-bit hash of the ``Q`` characters from each place on."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    width = 1
    while width < Q:  # hashes of pairs, of pairs of pairs, and so on; the last two overlap
        step = min(width, Q - width)
        codes = codes[:-step] * np.uint64(0x9E3779B97F4A7C15) + codes[step:]
        codes ^= codes >> np.uint64(29)
        width += step
    return codes


def align(item: str, region: str, low: int, width: int) -> tuple[int, int]:
    """Fewest edits between ``item`` and a part of ``region``, and where that part ends.

    Only places are compared whose distance lies in the band of ``width``
    diagonals from ``low`` on. The part may begin and end anywhere.
    """
    codes = np.frombuffer(item.encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.full(len(item) + width + 1 + max(0, low) + len(region), 0xFFFFFFFF, np.uint32)
    text[: len(region)] = np.frombuffer(region.encode("utf-32-le", "surrogatepass"), np.uint32)
    steps = np.arange(width)
    row = np.zeros(width, np.int64)
    for i, code in enumerate(codes):
        at = i + low
        change = row + (text[np.maximum(at + steps, -1)] != code)
        skip = np.append(row[1:], 1 << 40) + 1
        row = np.minimum.accumulate(np.minimum(change, skip) - steps) + steps
    best = int(row.argmin())
    return int(row[best]), len(item) + low + best


def closest_excerpt(item: str, first: int, last: int, text: str, diagonal: int, edits: int) -> tuple[int, int]:
    """Fewest edits between an excerpt of ``item`` and a part of ``text``, and where in the item that excerpt begins.

    Excerpts begin from ``first`` to ``last``. All are aligned at once, as in
    ``align``, within the band around ``diagonal``.
    """
    codes = np.frombuffer(item.encode("utf-32-le", "surrogatepass"), np.uint32)
    region = np.append(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), np.uint32(0xFFFFFFFF))
    steps = np.arange(4 * edits + 1)
    best = (EXCERPT, first)
    for begin in range(first, last + 1, 4096):
        starts = np.arange(begin, min(begin + 4096, last + 1))
        row = np.zeros((len(starts), len(steps)), np.int64)
        beyond = np.full((len(starts), 1), 1 << 40)
        at = starts[:, None] + diagonal - edits + steps
        for i in range(EXCERPT):
            place = at + i
            place[(place < 0) | (place >= len(text))] = len(text)
            change = row + (region[place] != codes[starts + i][:, None])
            skip = np.hstack([row[:, 1:], beyond]) + 1
            row = np.minimum.accumulate(np.minimum(change, skip) - steps, axis=1) + steps
        fewest = row.min(axis=1)
        best = min(best, (int(fewest.min()), int(starts[fewest.argmin()])))
    return best


def locate(item: str, text: str, diagonal: int, edits: int) -> tuple[int, int, int] | None:
    """Edits, start and end of the part of ``text`` near ``diagonal`` that is within ``edits`` of ``item``."""
    start = text.find(item, max(0, diagonal - edits), max(0, diagonal) + len(item) + 4 * edits + 2)
    if start >= 0:
        return 0, start, start + len(item)
    begin = max(0, diagonal - edits)
    region = text[begin : max(0, diagonal + len(item) + 4 * edits + 2)]
    distance, end = align(item, region, diagonal - edits - begin, 4 * edits + 1)
    if distance > edits:
        return None
    end = min(end, len(region))
    _, length = align(item[::-1], region[:end][::-1], -edits, 2 * edits + 1)
    return distance, begin + max(end - length, 0), begin + end


def windows(text: str) -> list[str]:
    """The text, or overlapping parts of a long one that together hold all its excerpts."""
    if len(text) <= WINDOW:
        return [text]
    return [text[at : at + WINDOW] for at in range(0, len(text) - EXCERPT, WINDOW - EXCERPT)]


class Index:
    """The q-grams of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(item_id, part) for item_id, text in items if len(text) >= MIN_CHARS for part in windows(text)]
        grams = [qgrams(text) for _, text in self.items]
        slots = np.concatenate([*grams, np.zeros(0, np.uint64)]) >> np.uint64(64 - BITS)
        order = np.argsort(slots, kind="stable")
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.offset = np.concatenate([*map(np.arange, map(len, grams)), np.zeros(0, np.int64)]).astype(np.int64)[order]
        # The entries of slot s are those from first[s] to first[s + 1].
        self.first = np.concatenate([[0], np.cumsum(np.bincount(slots.astype(np.int64), minlength=1 << BITS))]).astype(np.int32)
        lengths = np.array([len(text) for _, text in self.items], np.int64)
        self.edits = (lengths * MAX_EDIT_SHARE).astype(np.int64)
        self.needed = np.maximum(lengths - Q + 1 - self.edits * Q, 1)
        self.excerpt_edits = int(EXCERPT * MAX_EDIT_SHARE)
        self.excerpt_needed = EXCERPT - Q + 1 - self.excerpt_edits * Q
        self.longer = lengths > EXCERPT
        self.overlap = int(2 * lengths.max(initial=0)) + Q

    def shared(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, offset in it and diagonal of each q-gram shared with an item that shares enough for a passage."""
        slots = (qgrams(text) >> np.uint64(64 - BITS)).astype(np.int64)
        low = self.first[slots]
        times = self.first[slots + 1] - low
        places = np.flatnonzero(times)
        low, times = low[places], times[places]
        entry = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
        item = self.item[entry]
        fewest = np.where(self.longer, np.minimum(self.needed, self.excerpt_needed), self.needed)
        kept = (np.bincount(item, minlength=len(self.items)) >= fewest)[item]
        offset = self.offset[entry[kept]]
        return item[kept], offset, np.repeat(places, times)[kept] - offset

    def regions(self, item: np.ndarray, diagonal: np.ndarray) -> list[tuple[int, int]]:
        """Item and first diagonal of each band that shares enough q-grams with the whole item."""
        half = np.maximum(self.edits[item], 1)  # bands are two halves wide and begin at every half
        band = diagonal // half
        key = np.concatenate([band, band - 1]) * len(self.items) + np.concatenate([item, item])
        found, shared = np.unique(key, return_counts=True)
        item, band = found % len(self.items), found // len(self.items)
        enough = shared >= self.needed[item]
        return [(int(i), int(b) * max(int(self.edits[i]), 1)) for i, b in zip(item[enough], band[enough])]

    def excerpts(self, item: np.ndarray, offset: np.ndarray, diagonal: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Item, first diagonal, and first and last start of the excerpts that share enough q-grams in a band."""
        kept = self.longer[item]
        item, offset, band = item[kept], offset[kept], diagonal[kept] // self.excerpt_edits
        key = np.concatenate([band, band - 1]) * len(self.items) + np.concatenate([item, item])
        offset = np.concatenate([offset, offset])
        order = np.lexsort((offset, key))
        key, offset = key[order], offset[order]
        ahead = self.excerpt_needed - 1
        near = np.flatnonzero((key[ahead:] == key[: len(key) - ahead]) & (offset[ahead:] - offset[: len(key) - ahead] <= EXCERPT - Q))
        if not len(near):
            return []
        # Neighbouring starts of one band are aligned together.
        first, last = offset[near + ahead] - (EXCERPT - Q), offset[near]
        new = np.flatnonzero(np.append(True, (key[near][1:] != key[near][:-1]) | (first[1:] > last[:-1] + 1)))
        ends = np.append(new[1:], len(near)) - 1
        found = []
        for k, low, high in zip(key[near][new], first[new], last[ends]):
            number = int(k % len(self.items))
            low, high = max(int(low), 0), min(int(high), len(self.items[number][1]) - EXCERPT)
            if low <= high:
                found.append((number, int(k // len(self.items)) * self.excerpt_edits, low, high))
        return found

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """Item, start, end and edits of the best passage for each item that ``text`` contains, whole or in part."""
        whole: dict[int, tuple[int, int, int]] = {}
        partial: dict[int, tuple[int, int, int]] = {}
        if not self.items:
            return []

        def add(best: dict[int, tuple[int, int, int]], number: int, found: tuple[int, int, int] | None) -> None:
            if found:
                item_id, found = self.items[number][0], (found[0], found[1] + piece, found[2] + piece)
                best[item_id] = min(best.get(item_id, found), found)

        for piece in range(0, max(len(text), 1), PIECE):
            part = text[piece : piece + PIECE + self.overlap]
            item, offset, diagonal = self.shared(part)
            if not len(item):
                continue
            for number, first in self.regions(item, diagonal):
                add(whole, number, locate(self.items[number][1], part, first, int(self.edits[number])))
            for number, first, low, high in self.excerpts(item, offset, diagonal):
                item_id, words = self.items[number]
                if item_id not in whole:
                    edits, start = closest_excerpt(words, low, high, part, first, self.excerpt_edits)
                    if edits <= self.excerpt_edits:
                        add(partial, number, locate(words[start : start + EXCERPT], part, first + start, self.excerpt_edits))
        return [(item_id, start, end, edits) for item_id, (edits, start, end) in sorted((partial | whole).items())]


def indexes(benchmark: DataFrame) -> Iterator[Broadcast]:
    """An index for each block of the benchmark, ready for the tasks."""
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    blocks = int((items.agg(F.sum(F.char_length("text"))).first()[0] or 0) // BLOCK_CHARS) + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()  # about BLOCK_CHARS characters
        index = Index(sorted({(r["item_id"], normalized(r["text"])) for r in rows}))
        yield benchmark.sparkSession.sparkContext.broadcast(index)


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``start``, ``end`` and ``edits`` of benchmark items found in documents.

    One row for each document and item it contains, with the closest passage;
    places count characters of the normalized text. A passage is the whole item
    or, where that doesn't occur, any ``EXCERPT`` characters of it, each within
    ``MAX_EDIT_SHARE`` edits for each of its characters. Of items longer than
    ``WINDOW`` parts of that length count as whole. Null or short items are
    found nowhere and null texts hold none. Items of equal text are reported
    each; repeated documents give repeated rows.
    """

    def passes(shared: Broadcast) -> DataFrame:
        def start():
            index = shared.value
            return lambda doc_id, text: (doc_id, index.find(normalized(text or "")))

        schema = "doc_id long, found array<struct<item_id long, start long, end long, edits int>>"
        return map_texts(documents.select("doc_id", "text"), schema, start).select("doc_id", F.inline("found"))

    return reduce(DataFrame.unionByName, map(passes, indexes(benchmark)))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item or excerpt of one, with all their columns."""

    def without(documents: DataFrame, shared: Broadcast) -> DataFrame:
        def start():
            index = shared.value
            return lambda text: not index.find(normalized(text or ""))

        return keep_rows(documents, ("text",), start)

    return reduce(without, indexes(benchmark), documents)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage in the stored documents."""
    return find_passages(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
