"""Token ids in compact files: one small zstandard frame for each document.

Short documents compress badly on their own, so all frames share a dictionary
trained on serialized id arrays. The files are Parquet, written by Spark to any
store it knows. Each row holds the frames of some consecutive documents in one
binary value with an index of their offsets and the dictionary's hash, so
reading one document takes one row (found by the range of ids it covers) and the
decompression of one frame. Rows follow each other by ``doc_id``.
"""

from __future__ import annotations

import hashlib
import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from microsurvey.llm.bpe import Encoder, byte_characters, read_vocabulary
from microsurvey.llm.common import load, map_texts, sample_of
from microsurvey.session import output_path

END_ID = 1
DICTIONARY_BYTES = 64 << 10
SAMPLE_ROWS = 2000
# A row of the files is closed once its frames reach this size.
ROW_BYTES = 1 << 20
INDEX = "first_doc long, last_doc long, part long, start_in_part long, n_ids long, dictionary string, width int"
ROW = f"{INDEX}, doc_ids array<long>, offsets array<long>, counts array<long>, frames binary"


# The library's model reads words as the printable characters that stand for their bytes.
PRINTABLE = {byte: character for character, byte in byte_characters().items()}


class LibraryEncoder(Encoder):
    """Leaves the encoding of each word that isn't remembered to the tokenizers library.

    Words are normalized and split already, so they go straight to the
    library's model.
    """

    def __init__(self, description: str):
        super().__init__(description)
        self.model = Tokenizer.from_str(description).model

    def encode_word(self, word: str) -> list[int]:
        text = word.encode("utf-8", "surrogatepass").decode("latin-1").translate(PRINTABLE)
        return [token.id for token in self.model.tokenize(text)]


@cache
def encoder(description: str) -> LibraryEncoder:
    """One encoder for all tasks of a worker process."""
    return LibraryEncoder(description)


def serialized(ids: bytes, width: int) -> bytes:
    """Ids as little-endian integers of ``width`` bytes, given with four bytes each."""
    return ids if width == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes()


def train_dictionary(documents: DataFrame, vocabulary: str, width: int, sample_rows: int = SAMPLE_ROWS) -> bytes:
    """A dictionary from the id arrays of about ``sample_rows`` documents; empty where there are too few to learn from."""
    rows = documents.select("doc_id", "text")
    share = min(1.0, sample_rows / max(rows.count(), 1))
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        coder = encoder(shared.value)
        # A dictionary is of use for the beginning of a frame only, so long documents give no more than that.
        return lambda text: (serialized(coder.encode(text or ""), width)[: 1 << 14],)

    found = sorted(bytes(r["ids"]) for r in map_texts(sample_of(rows, "doc_id", share).select("text"), "ids binary", start).collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [ids for ids in found if ids]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_files(documents: DataFrame, vocabulary: str, path: str, end_id: int = END_ID) -> None:
    """Write the ids of every document, with ``end_id`` after each, to a new folder ``path``.

    Null and empty texts have the end id alone. Documents without a
    ``doc_id`` come first. Repeated rows are written each, one after the
    other; further columns are left out. The folder holds
    the table ``tokens`` and the one-row table ``dictionary``.
    """
    spark = documents.sparkSession
    width = 2 if Encoder(vocabulary).largest_id < 1 << 16 else 4
    dictionary = train_dictionary(documents, vocabulary, width)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, dictionary)], "hash string, content binary").coalesce(1).write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast((vocabulary, dictionary))
    schema = pa.schema(
        [(n, pa.int64()) for n in ("first_doc", "last_doc", "part", "start_in_part", "n_ids")]
        + [("dictionary", pa.string()), ("width", pa.int32())]
        + [(n, pa.list_(pa.int64())) for n in ("doc_ids", "offsets", "counts")]
        + [("frames", pa.binary())]
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        description, content = shared.value
        coder, part = encoder(description), TaskContext.get().partitionId()
        press = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(content) if content else None, write_content_size=True)
        end = struct.pack("<I", end_id)
        docs, offsets, counts, frames, size, done = [], [0], [], [], 0, 0

        def row() -> pa.RecordBatch:
            values = (docs[0], docs[-1], part, done, sum(counts), name, width, docs, offsets, counts, b"".join(frames))
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = coder.encode(text or "") + end
                frames.append(press.compress(serialized(ids, width)))
                size += len(frames[-1])
                docs.append(doc_id)
                offsets.append(size)
                counts.append(len(ids) // 4)
                if size >= ROW_BYTES:
                    yield row()
                    done += sum(counts)
                    docs, offsets, counts, frames, size = [], [0], [], [], 0
        if docs:
            yield row()

    # Texts are dealt out before they are encoded: finding the ranges takes a second look at the rows, not at the ids.
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, ROW).write.option("compression", "uncompressed").parquet(f"{path}/tokens")


def read_token_files(spark: SparkSession, path: str, schema: str, use) -> DataFrame:
    """Apply ``use(doc_id, start, ids)`` to every document in the files of ``path``.

    ``start`` counts the ids of all documents before it, ``ids`` are
    little-endian unsigned 32-bit integers. ``use`` returns the values of
    ``schema``.
    """
    rows = spark.read.schema(ROW).parquet(f"{path}/tokens")
    # One row for each task that wrote: what the parts before it hold.
    parts = rows.groupBy("part").agg(F.min("first_doc").alias("first_doc"), F.sum("n_ids").alias("n_ids")).orderBy("first_doc", "part").collect()
    starts, total = {}, 0
    for part in parts:
        starts[part["part"]] = total
        total += part["n_ids"]
    dictionary = spark.read.parquet(f"{path}/dictionary").first()
    shared = spark.sparkContext.broadcast((starts, dictionary["hash"], bytes(dictionary["content"])))
    fields = "part", "start_in_part", "dictionary", "width", "doc_ids", "offsets", "counts", "frames"

    def start():
        starts, name, content = shared.value
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content) if content else None)

        def one(part, start_in_part, dictionary, width, doc_ids, offsets, counts, frames) -> tuple:
            if dictionary != name:
                raise ValueError(f"frames need dictionary {dictionary}, the folder has {name}")
            at, out = starts[part] + start_in_part, []
            for doc_id, begin, end, count in zip(doc_ids, offsets, offsets[1:], counts):
                ids = np.frombuffer(reader.decompress(frames[begin:end]), f"<u{width}").astype("<u4").tobytes()
                out.append(use(doc_id, at, ids))
                at += count
            return (out,)

        return one

    return map_texts(rows.select(*fields), f"found array<struct<{schema}>>", start).select(F.inline("found"))


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """The ids of one document, by way of the index; None if the files don't hold it."""
    row = spark.read.schema(ROW).parquet(f"{path}/tokens").where((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id) & F.array_contains("doc_ids", doc_id)).first()
    if row is None:
        return None
    content = bytes(spark.read.parquet(f"{path}/dictionary").first()["content"])
    at = row["doc_ids"].index(doc_id)
    frame = bytes(row["frames"][row["offsets"][at] : row["offsets"][at + 1]])
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content) if content else None)
    return np.frombuffer(reader.decompress(frame), f"<u{row['width']}").tolist()


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of the stored documents, and place, length and checksum of each document read from them."""
    path = output_path(spark, "token_files", f"{os.path.basename(data_dir.rstrip('/'))}-{uuid.uuid4().hex}")
    write_token_files(load(spark, data_dir, "documents"), read_vocabulary(), path)
    return read_token_files(
        spark,
        path,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
        lambda doc_id, start, ids: (doc_id, start, len(ids) // 4, zlib.crc32(ids)),
    )
