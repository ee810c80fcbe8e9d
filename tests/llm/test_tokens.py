"""Exact encoding against the tokenizers library, and round trips through token files."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from microsurvey.llm import bpe, token_files


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


@pytest.fixture(scope="module")
def texts() -> list[str]:
    pick = random.Random(4)
    letters = "abcdehilnorst  \n'.,!|<>/wéßÉΣσςñ中文日ⅷ²½\x1c\x85\xa0🙂_0123456789CS"
    odd = ["", " ", "a" * 3000, "the" * 500, "<|endoftext|>x <|startoftext|>", "ΟΔΟΣ", "é É", "</w> don't WE'LL"]
    return odd + ["".join(pick.choices(letters, k=pick.randrange(80))) for _ in range(2000)]


def test_ids_and_texts_equal_those_of_the_library(spark, library, texts):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(-1, None, None)], "doc_id long, text string, ids string")
    for r in bpe.encode_documents(rows, bpe.read_vocabulary()).collect():
        expected = library.encode(texts[r["doc_id"]] if r["doc_id"] >= 0 else "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == expected
        assert r["decoded"] == library.decode(expected, skip_special_tokens=False)


def test_token_files_give_back_every_document_in_order(spark, library, texts, tmp_path):
    rows = [(i, t) for i, t in enumerate(texts)] + [(-5, None), (7, texts[7])]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    path = f"file://{tmp_path}/tokens"
    token_files.write_token_files(frame, bpe.read_vocabulary(), path)
    found = token_files.read_token_files(spark, path, "doc_id long, start long, ids binary", lambda *row: row).orderBy("start").collect()
    assert [r["doc_id"] for r in found] == sorted(i for i, _ in rows)
    at = 0
    for r in found:
        text = texts[r["doc_id"]] if r["doc_id"] >= 0 else ""
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert (r["start"], ids) == (at, [*library.encode(text, add_special_tokens=False).ids, 1])
        at += len(ids)
    assert token_files.read_document(spark, path, 3)[:-1] == library.encode(texts[3], add_special_tokens=False).ids
    assert token_files.read_document(spark, path, 10**6) is None


def test_documents_without_an_id_come_first(spark, tmp_path):
    rows = [(2, "two"), (None, "none"), (None, None), (1, "one")]
    path = f"file://{tmp_path}/tokens"
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), bpe.read_vocabulary(), path)
    found = token_files.read_token_files(spark, path, "doc_id long, start long, n long", lambda i, start, ids: (i, start, len(ids) // 4)).orderBy("start").collect()
    assert [r["doc_id"] for r in found] == [None, None, 1, 2]
    assert [r["start"] for r in found] == [sum(r["n"] for r in found[:i]) for i in range(4)]


def test_no_documents_give_no_tokens(spark, tmp_path):
    path = f"file://{tmp_path}/none"
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), bpe.read_vocabulary(), path)
    assert token_files.read_token_files(spark, path, "doc_id long", lambda doc_id, *_: (doc_id,)).isEmpty()


def test_the_library_encodes_words_of_any_bytes(library):
    coder = token_files.LibraryEncoder(bpe.read_vocabulary())
    for text in ("cödé", "漢字", "\x01\x7f", "🎉", "ñandú", "plain"):
        assert coder.encode_word(text) == library.encode(text, add_special_tokens=False).ids
