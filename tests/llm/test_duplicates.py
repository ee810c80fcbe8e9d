"""Repeated lines and near duplicates against brute force."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from microsurvey.llm import lines, near_duplicates

BLANKS = " \t\n\v\f\r"


def near_copies(seed: int) -> list[tuple[int, str | None]]:
    """Groups of texts with some words changed, exact copies, short and empty texts."""
    pick = random.Random(seed)
    rows: list[tuple[int, str | None]] = [(900, None), (901, ""), (902, " \n"), (903, "One"), (904, "one"), (905, "one two")]
    for group in range(12):
        words = [f"w{pick.randrange(400)}" for _ in range(60)]
        for _ in range(pick.randrange(1, 14)):
            copy = [f"v{pick.randrange(99)}" if pick.random() < 0.06 else w for w in words]
            rows.append((len(rows) * 7 % 800, " ".join(copy)))
    return rows + rows[-3:]


def brute_components(rows: list[tuple[int, str | None]], size: int) -> dict[int, int]:
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if c == high else c for i, c in label.items()}
    return label


def test_components_equal_brute_force(spark):
    rows = near_copies(1)
    found = near_duplicates.find_near_duplicates(spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n long"), 2)
    expected = brute_components(rows, 2)
    got = found.collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in got} == expected
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 200)
    rows = near_copies(2)
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == brute_components(rows, 2)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.find_near_duplicates(empty).isEmpty()
    assert lines.drop_repeated_lines(empty).isEmpty()


def test_a_chain_of_links_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    written = []
    monkeypatch.setattr(near_duplicates, "stored", lambda df: written.append(df) or df.checkpoint())
    links = spark.createDataFrame([(i, i + 1) for i in range(1000)], "a long, b long").coalesce(1)
    found = near_duplicates.components(links).collect()
    assert len(found) == 1001 and {r["component_id"] for r in found} == {0}
    assert len(written) <= 3 * 20  # three tables a round


@pytest.mark.parametrize("common_lines", [1, 1000])
def test_kept_lines_equal_brute_force(spark, common_lines):
    pick = random.Random(3)
    pool = [f" {w} line number {k}\t" for k in range(60) for w in ("A", "É", "b")] + ["short", "", "SHORT", "a LINE number 1", "é line number 1"]
    texts = {i: "\n".join(pick.choices(pool, k=pick.randrange(1, 150))) for i in range(40)} | {90: None, 91: "", 92: "\n\n"}
    texts[None] = "\n".join(pool)  # without an id, a document neither loses lines nor takes any
    rows = [(i, t, 5, "kept", "also") for i, t in texts.items()] + [(3, texts[3], 5, "kept", "also")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_lines int, keep string, _keep string")
    found = lines.drop_repeated_lines(documents, common_lines=common_lines)
    assert found.columns == ["doc_id", "text", "keep", "_keep", "n_lines", "n_dropped"]
    first: dict[str, int] = {}
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))
    for i in sorted(texts.keys() - {None}):
        for line in (texts[i] or "").split("\n"):
            first.setdefault(key(line), i)
    got = found.collect()
    assert len(got) == len(rows)
    for r in got:
        before = (texts[r["doc_id"]] or "").split("\n")
        after = [line for line in before if r["doc_id"] is None or len(key(line)) < 10 or first[key(line)] == r["doc_id"]]
        assert (r["text"], r["n_lines"], r["n_dropped"], r["keep"]) == ("\n".join(after), len(before), len(before) - len(after), "kept")


def test_repeated_rows_and_rows_without_an_id(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, "u v w x y z"), (None, "k l m n o p"), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.one_of_each(spark, documents, "").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [rows[0], *rows[3:]]))
