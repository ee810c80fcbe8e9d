"""Validating ingest of delivered person rows.

Rows are read with the declared schema (codes stay text), exact repeats are
collapsed, and every row is checked. Good rows are stored partitioned by
release and state; bad rows are quarantined with the names of the checks they
failed. One write stores both, each outcome in its own folder, and replaces what
was there, so running the ingest again over the same deliveries stores the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from microsurvey.operators.joins import MAX_BROADCAST_CODES, bounded_broadcast
from microsurvey.session import output_path
from microsurvey.sources.schemas import PERSON_KEY, PERSONS
from microsurvey.sources.tables import read_deliveries, read_persons

ACCEPTED, QUARANTINED = "accepted", "quarantined"

# Known surveys.
SURVEYS = ("acs1", "acs5")

# Partition columns of the accepted rows.
PARTITIONS = ("survey", "year", "STATE")

# A folder name can't hold any text, so quarantined rows keep their release and
# state in ``delivered_as`` and have none as partition.
STORED = T.StructType([
    *PERSONS.fields,
    T.StructField("failed_checks", T.ArrayType(T.StringType())),
    T.StructField("delivered_as", T.StructType([PERSONS[c] for c in PARTITIONS])),
    T.StructField("outcome", T.StringType()),
])


def checks(listed: Column) -> dict[str, Column]:
    """Named row checks; a check that evaluates to null fails.

    ``\\A`` and ``\\z`` anchor the whole value, so a trailing newline does not
    pass as a digit string.
    """
    return {
        "survey": F.col("survey").isin(list(SURVEYS)),
        "STATE": F.col("STATE").rlike(r"\A[0-9]{2}\z"),
        "PUMA": F.col("PUMA").rlike(r"\A[0-9]{5}\z"),
        "SPORDER": F.col("SPORDER") >= 1,
        "WGTP": F.col("WGTP").isNotNull() & (F.col("WGTP") >= 0),
        "PWGTP": F.col("PWGTP").isNotNull() & (F.col("PWGTP") >= 0),
        "AGEP": F.col("AGEP").between(0, 99),
        "batch_id": listed,
    }


def validate(persons: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Distinct rows of ``persons`` with ``failed_checks`` (empty when the row is good).

    Rows equal in person key and batch are copies.
    """
    distinct = persons.select(*PERSONS.fieldNames()).dropDuplicates([*PERSON_KEY, "batch_id"])
    batches = bounded_broadcast(
        deliveries.select(F.col("batch_id").alias("__listed_batch")).distinct(), MAX_BROADCAST_CODES
    )
    flagged = distinct.join(batches, distinct["batch_id"] == batches["__listed_batch"], "left")
    named = checks(F.col("__listed_batch").isNotNull())
    failed = F.array_compact(
        F.array(*[F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in named.items()])
    )
    return flagged.withColumn("failed_checks", failed).drop("__listed_batch")


def ingest(persons: DataFrame, deliveries: DataFrame, path: str) -> DataFrame:
    """Validate and store every row; return rows per release, state and outcome as stored."""
    good = F.size("failed_checks") == 0
    rows = validate(persons, deliveries).withColumns(
        {
            "outcome": F.when(good, F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED)),
            "delivered_as": F.when(~good, F.struct(*PARTITIONS)),
            **{c: F.when(good, F.col(c)) for c in PARTITIONS},
        }
    )
    # Rebalanced by folder: each task writes whole folders, and adaptive
    # execution splits a very large state across tasks.
    folders = ["outcome", *PARTITIONS]
    rows.hint("rebalance", *folders).write.mode("overwrite").partitionBy(*folders).parquet(path)
    stored = persons.sparkSession.read.schema(STORED).parquet(path)
    named = [F.coalesce(F.col("delivered_as")[c], F.col(c)).alias(c) for c in PARTITIONS]
    return stored.groupBy(*named, "outcome").agg(F.count(F.lit(1)).alias("rows"))


def read_accepted(spark: SparkSession, path: str) -> DataFrame:
    """The accepted rows as delivered."""
    return spark.read.schema(STORED).parquet(path).where(F.col("outcome") == ACCEPTED).select(*PERSONS.fieldNames())


def read_quarantined(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined rows as delivered, with the checks they failed."""
    bad = spark.read.schema(STORED).parquet(path).where(F.col("outcome") == QUARANTINED)
    as_delivered = bad.withColumns({c: F.col("delivered_as")[c] for c in PARTITIONS})
    return as_delivered.select(*PERSONS.fieldNames(), "failed_checks")


def persons_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every delivered person row; rows per release, state and outcome."""
    path = output_path(spark, "persons_ingest", "by_outcome")
    return ingest(read_persons(spark, data_dir), read_deliveries(spark, data_dir), path)
