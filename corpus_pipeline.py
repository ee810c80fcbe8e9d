"""A training corpus from raw documents: filtered, deduplicated, decontaminated and encoded.

Each stage takes the documents that the stage before it kept and returns those
it keeps, with the columns of the stored ``documents`` table; the last one
returns the token ids. ``run`` applies them one after the other and writes what
each returns to shared storage, so a stage that fails can start again there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microsurvey.llm import bpe, contamination, lines, near_duplicates, quality
from microsurvey.llm.common import load, settled, stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, judged by a model learnt from the stored labels."""
    return quality.keep_good(docs, quality.learn(docs, load(spark, sf_dir, "labels")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one holds; one that has nothing else left goes."""
    found = lines.drop_repeated_lines(docs).where((F.col("n_dropped") == 0) | (F.btrim("text", F.lit(lines.BLANKS)) != ""))
    return found.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Rows that repeat a ``doc_id`` and its text are reduced to one. Rows without
    a ``doc_id`` all stay.
    """
    kept = stored(near_duplicates.find_near_duplicates(docs).where("kept").groupBy("doc_id").count())
    found = docs.join(kept.where("count = 1"), "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))
    repeated = kept.where("count > 1")
    if repeated.isEmpty():
        return found
    return found.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return contamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return bpe.encode_documents(docs, bpe.read_vocabulary()).select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality", good_quality),
    ("lines", without_repeated_lines),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus of the stored documents, encoded. What each stage returns stays in shared storage."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settled(lambda: stage(spark, docs, sf_dir))
    return docs
