"""Exact byte-pair encoding by dynamic programming over word prefixes.

For every prefix of a word there is exactly one token that its encoding can
end with. A token that ends at position ``i`` is that last token if it can
stand after the last token of the prefix before it, that is, if the merge
rules never join across the boundary between the two. So one pass over the
vocabulary matches of a word (an automaton with suffix links finds them all)
fills a table of last tokens, and following it back from the end yields the
ids that applying the merges one by one would give, in linear time.

The vocabulary file is a tokenizer description with word-end tokens: text is
composed (NFC), lower-cased and split into words; white space is dropped.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable
from functools import cache

import ahocorasick
import regex
from pyspark.sql import DataFrame, SparkSession

from microsurvey.llm.common import load, map_texts

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
# Stands for the word end inside the automaton, above every byte value.
END = "Ā"
NEVER = 1 << 60
# Pieces whose ids a worker remembers before it starts over.
REMEMBERED = 400_000
# str.split() also splits at these, which are not white space to the vocabulary.
SEPARATORS = re.compile("[\x1c-\x1f]")

# How texts fall into words; the first form is for plain ASCII, already in lower case.
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(moved)}


class Remembered(dict):
    """Ids of text pieces as little-endian 32-bit integers, encoded when first asked for.

    A piece is normalized text without white space: a word, or several, which
    are then remembered on their own too.
    """

    def __init__(self, encode_word: Callable[[str], list[int]]):
        super().__init__()
        self.encode_word = encode_word

    def __missing__(self, piece: str) -> bytes:
        words = (ASCII_WORDS if piece.isascii() else WORDS).findall(piece)
        if len(words) == 1:
            found = self.encode_word(words[0])
            ids = struct.pack(f"<{len(found)}I", *found)
        else:
            ids = b"".join(map(self.__getitem__, words))
        if len(piece) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


class Encoder:
    """Encodes and decodes texts by one vocabulary file's content."""

    def __init__(self, description: str):
        file = json.loads(description)
        vocabulary, byte_of = file["model"]["vocab"], byte_characters()
        self.specials = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.text_of = {i: t for t, i in [*vocabulary.items(), *self.specials.items()]}
        self.largest_id = max(self.text_of)
        self.split_specials = re.compile("|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))) or r"(?!)")
        self.rank, self.parts, self.joined = dict.fromkeys(vocabulary.values(), -1), {}, {}
        for rank, (left, right) in enumerate(file["model"]["merges"]):
            pair, whole = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self.joined[pair] = rank
            if whole not in self.parts:
                self.rank[whole], self.parts[whole] = rank, pair
        self.automaton = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            if i in self.parts and not self.apart(*self.parts[i], self.rank[i]):
                continue  # the merges never arrive at this token
            last = token.endswith(WORD_END)
            key = "".join(chr(byte_of[c]) for c in (token[: -len(WORD_END)] if last else token)) + END * last
            self.automaton.add_word(key, (i, len(key)))
        self.automaton.make_automaton()
        self.can_follow: dict[tuple[int, int], bool] = {}
        self.pieces = Remembered(self.encode_word)

    def apart(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether the merge rules leave ``left`` and ``right`` apart before rule ``until``.

        Goes back in time: of the two pieces that face each other at the
        boundary, undo the younger, and see at each stage whether a rule would
        have joined them before that piece was made. Of equal rules the one
        further left is applied first.
        """
        while True:
            if self.joined.get((left, right), NEVER) < until:
                return False
            if self.rank[left] > self.rank[right]:
                until, left = self.rank[left], self.parts[left][1]
            elif right in self.parts:
                until, right = self.rank[right] + 1, self.parts[right][0]
            else:
                return True

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word."""
        text = word.encode("utf-8", "surrogatepass").decode("latin-1") + END
        last: list[tuple[int, int] | None] = [None] * (len(text) + 1)
        known = self.can_follow
        for end, found in self.automaton.iter(text):
            token, length = found
            if last[end + 1] is not None:
                continue
            if before := end + 1 - length:
                if (previous := last[before]) is None:
                    continue
                pair = (previous[0], token)
                if (fits := known.get(pair)) is None:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    fits = known[pair] = self.apart(*pair)
                if not fits:
                    continue
            last[end + 1] = found
        ids, at = [], len(text)
        while at:
            token, length = last[at]
            ids.append(token)
            at -= length
        return ids[::-1]

    def plain(self, text: str) -> bytes:
        """The ids of a text without special tokens."""
        # Lower-casing goes letter by letter, so a final sigma is as any other.
        text = text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if SEPARATORS.search(text):
            return b"".join(map(self.pieces.__getitem__, WORDS.findall(text)))
        return b"".join(map(self.pieces.__getitem__, text.split()))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers; names of special tokens give their ids."""
        out, at = [], 0
        for special in self.split_specials.finditer(text):
            out += [self.plain(text[at : special.start()]), struct.pack("<I", self.specials[special[0]])]
            at = special.end()
        return b"".join([*out, self.plain(text[at:] if at else text)])

    def decode(self, ids: bytes) -> str:
        """The tokens' texts, joined by one space."""
        return " ".join(map(self.text_of.__getitem__, memoryview(ids).cast("I")))


@cache
def encoder(description: str) -> Encoder:
    """One encoder for all tasks of a worker process."""
    return Encoder(description)


def read_vocabulary(folder: str | None = None) -> str:
    """The content of the vocabulary file in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def encode_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` text of every document.

    A null or blank text has no ids and decodes to the empty text. Texts of
    any length are encoded whole, repeated rows each, and further columns of
    the input are left out. ``vocabulary`` is the vocabulary file's content;
    Spark ships it to the workers once.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        coder = encoder(shared.value)

        def one(doc_id: int, text: str | None) -> tuple:
            ids = coder.encode(text or "")
            return doc_id, ids, coder.decode(ids)

        return one

    return map_texts(documents.select("doc_id", "text"), "doc_id long, ids binary, decoded string", start)


def token_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Number of tokens and digests of ids and decoded text of every document, without moving either."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        coder = encoder(shared.value)

        def one(doc_id: int, text: str | None) -> tuple:
            ids = coder.encode(text or "")
            decoded = coder.decode(ids).encode("utf-8", "surrogatepass")
            return doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()

        return one

    return map_texts(documents.select("doc_id", "text"), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", start)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every stored document."""
    return token_digests(load(spark, data_dir, "documents"), read_vocabulary())
