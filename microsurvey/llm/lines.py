"""Line deduplication: a line that several documents hold stays in the first one only.

Works on hashes of lines. They are partitioned by ranges and sorted by document
and position within each hash, so the first occurrence streams by before all
others. The result is a bitmap of the lines to keep for each document, not text.
Lines so common that their hash would fill a task of its own are settled
without a shuffle, from a small table of their first documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from microsurvey.llm.common import load, settled, stored

BLANKS = " \t\n\v\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_CHARS = 10
# The most common lines, whose first documents are sent to every task.
COMMON_LINES = 1000
KEY = ("line_hash", "line_check")


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """The line without surrounding ASCII white space, A to Z in lower case."""
    line = F.btrim(line, F.lit(BLANKS))
    plain = F.octet_length(line) == F.char_length(line)  # then lower() touches only A to Z
    return F.when(plain, F.lower(line)).otherwise(F.translate(line, CAPITALS, CAPITALS.lower()))


def hashed_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Document, position and 96 bits of hash of every line that is long enough to count."""
    lines = documents.where("doc_id is not null").select("doc_id", F.posexplode(lines_of(F.col("text"))).alias("position", "line"))
    keys = lines.select("doc_id", "position", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= min_chars)
    return keys.select("doc_id", "position", F.xxhash64("key").alias(KEY[0]), F.hash("key").alias(KEY[1]))


def keep_bitmaps(documents: DataFrame, min_chars: int = MIN_CHARS, common_lines: int = COMMON_LINES) -> DataFrame:
    """``doc_id``, ``n_dropped`` and ``keep`` for each document that loses a line.

    ``keep`` maps the number of a block of 64 lines to a mask with one bit for
    each line to keep; blocks that lose nothing are left out. A line is dropped
    if a document with a smaller ``doc_id`` holds a line of the same key and
    the key has at least ``min_chars`` code points. A line repeated only within
    its first document stays there each time. Repeated rows lose the same lines.
    Documents without an id lose nothing, and others lose nothing to them.

    ``common_lines`` lines take the way without a shuffle; it makes no difference to the result.
    """
    lines = stored(hashed_lines(documents, min_chars))
    common = [r["item"] for r in lines.select(F.inline(F.expr(f"approx_top_k({KEY[0]}, {common_lines})"))).collect()]
    firsts = lines.where(F.col(KEY[0]).isin(common)).groupBy(*KEY).agg(F.min("doc_id").alias("first_doc"))
    marked = lines.join(F.broadcast(firsts), list(KEY), "left")
    by_first = Window.partitionBy(*KEY).orderBy("doc_id", "position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    others = marked.where("first_doc is null").repartitionByRange(*KEY).withColumn("first_doc", F.first("doc_id").over(by_first))
    dropped = marked.where("first_doc is not null").unionByName(others).where("first_doc < doc_id")
    block = dropped.groupBy("doc_id", F.expr("position div 64").cast("int").alias("block")).agg(
        F.bitwise_not(F.bit_or(F.expr("shiftleft(1L, position % 64)"))).alias("mask")
    )
    return block.groupBy("doc_id").agg(
        F.sum(64 - F.bit_count("mask")).alias("n_dropped"),
        F.map_from_entries(F.collect_list(F.struct("block", "mask"))).alias("keep"),
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The documents with the kept lines as ``text``, and ``n_lines`` and ``n_dropped`` counted before and by dropping.

    All other columns stay as they are, but for columns that have one of these
    names already, which are replaced.
    """
    found = bitmaps.alias("found").hint("shuffle_hash")
    rows = documents.alias("documents").join(found, F.col("documents.doc_id") == F.col("found.doc_id"), "left")
    text, keep = F.col("documents.text"), F.col("found.keep")
    lines = lines_of(text)

    def kept(_: Column, position: Column) -> Column:
        mask = F.coalesce(F.try_element_at(keep, (position / 64).cast("int")), F.lit(-1).cast("long"))
        return F.getbit(mask, position % 64) == 1

    text = F.when(keep.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(F.filter(lines, kept), "\n"))
    others = [text.alias(c) if c == "text" else F.col(f"documents.{c}") for c in documents.columns if c not in ("n_lines", "n_dropped")]
    dropped = F.coalesce("found.n_dropped", F.lit(0))
    return rows.select(*others, F.size(lines).cast("long").alias("n_lines"), dropped.cast("long").alias("n_dropped"))


def drop_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, common_lines: int = COMMON_LINES) -> DataFrame:
    """The documents without the lines that an earlier document holds."""
    return apply_bitmaps(documents, keep_bitmaps(documents, min_chars, common_lines))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and digest of the kept text of every stored document."""
    documents = load(spark, data_dir, "documents").select("doc_id", "text")
    return settled(lambda: drop_repeated_lines(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))
