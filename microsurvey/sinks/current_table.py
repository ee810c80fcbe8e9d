"""A stored current-person table kept up to date delivery by delivery.

``<store>/rows`` holds the rows that each commit wrote, ``<store>/log`` the
deliveries that it applied. What a commit writes of a release is either whole,
one row per person key ``(survey, year, SERIALNO, SPORDER)``, or only what the new
deliveries hold. Readers take the newest whole rows and everything after them,
and keep the latest version of each person. So a small delivery leaves the rows
that are there alone; a release is written whole again once the deliveries since
the last time hold more than a tenth of it.

The log of a commit is a single file, written last. Only commits with a log are
read, so a delivery and the record of it take effect together. A job that was
stopped anywhere can simply be started again: it skips what is in the log and
replaces the rows of a commit that has none.

A store takes one writer at a time. Earlier commits stay, so open readers keep
working; what is older than the newest whole rows of a release may be removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from microsurvey.operators.current import current_rows
from microsurvey.operators.joins import MAX_BROADCAST_CODES, bounded_broadcast, fits
from microsurvey.session import materialize
from microsurvey.sources.schemas import PERSON_KEY, PERSONS, RELEASE
from microsurvey.sources.tables import within_releases

ROWS, LOG, COMMIT, WHOLE = "rows", "log", "commit", "whole"
DELIVERY = (*RELEASE, "batch_id")
ROWS_SCHEMA = T.StructType([*PERSONS.fields, T.StructField(COMMIT, T.IntegerType()), T.StructField(WHOLE, T.BooleanType())])
LOG_SCHEMA = "survey string, year int, batch_id bigint, rows bigint, whole boolean, commit int"

# Delivered rows per commit: a backlog is worked off in few large ones; the current rows end up the same.
ROWS_PER_COMMIT = 1_000_000_000
# Delivered rows since a release was last written whole, as a share of those before, that have it written whole again.
REWRITE_SHARE = 0.1
# Delivered rows are counted in so many buckets of persons; persons of a bucket with more rows than this may have very many copies.
BUCKETS = 1 << 20
CROWDED_ROWS = 100_000


def read_log(spark: SparkSession, store: str) -> DataFrame:
    """Deliveries applied so far, with the rows each had, the commit that applied it and whether it wrote the whole release."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{store}/{LOG}")
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def read_current(spark: SparkSession, store: str, releases: DataFrame | None = None) -> DataFrame:
    """The current person table, of every release or of those in ``releases``."""
    log = read_log(spark, store)
    if releases is not None:
        log = log.join(releases.select(*RELEASE).distinct(), list(RELEASE), "left_semi")
    newest = F.max(F.when(F.col(WHOLE), F.col(COMMIT))).over(Window.partitionBy(*RELEASE))
    parts = log.withColumn("newest", newest).where(F.col(COMMIT) >= F.col("newest")).select(*RELEASE, COMMIT, WHOLE).distinct()
    try:
        rows = within_releases(spark.read.schema(ROWS_SCHEMA).parquet(f"{store}/{ROWS}"), parts, (*RELEASE, COMMIT))
    except AnalysisException:
        return spark.createDataFrame([], PERSONS)
    whole, later = (rows.where(F.col(WHOLE) == kind).select(*PERSONS.fieldNames()) for kind in (True, False))
    if parts.where(~F.col(WHOLE)).isEmpty():
        return whole
    if not fits(later, MAX_BROADCAST_CODES):
        return current_rows(whole.unionByName(later).repartition(*PERSON_KEY))  # a commit holds a person once
    # Only persons that were delivered again are compared; the others are read as they are.
    again = F.broadcast(later.select(*PERSON_KEY).distinct())
    compared = whole.join(again, list(PERSON_KEY), "left_semi").unionByName(later)
    return whole.join(again, list(PERSON_KEY), "left_anti").unionByName(current_rows(compared))


def spans(days: Iterable[tuple[date, int]], rows_per_commit: int) -> Iterator[tuple[date, date]]:
    """First and last day of each commit, given the rows of each day in order."""
    first, last, held = None, None, 0
    for day, rows in days:
        if first is not None and held + rows > rows_per_commit:
            yield first, last
            first, held = None, 0
        first, last, held = first or day, day, held + rows
    if first is not None:
        yield first, last


def written_whole(log: DataFrame, due: DataFrame) -> DataFrame:
    """The releases of ``due``, and whether applying it writes them whole."""
    last = F.max(F.when(F.col(WHOLE), F.col(COMMIT))).over(Window.partitionBy(*RELEASE))
    known = log.withColumn("later", F.col(COMMIT) > last).select(*RELEASE, "rows", "later")
    rows = known.unionByName(due.select(*RELEASE, "rows", F.lit(None).cast("boolean").alias("later")))
    before, since = F.sum(F.when(~F.col("later"), F.col("rows"))), F.sum(F.when(F.coalesce("later", F.lit(True)), F.col("rows")))
    found = rows.groupBy(*RELEASE).agg(F.coalesce(since > before * REWRITE_SHARE, F.lit(True)).alias(WHOLE))
    return found.join(due.select(*RELEASE).distinct(), list(RELEASE), "left_semi")


def merged_rows(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """The current rows of ``stored``, which holds each person once, and ``delivered`` together.

    Choosing versions before the shuffle sorts whole rows of entire file splits,
    which takes much memory. So rows are shuffled first and sorted in the smaller
    partitions after it. Only persons that may have very many copies, which would
    all meet in one task, are reduced before the shuffle as well.
    """
    bucket = F.pmod(F.xxhash64(*PERSON_KEY), F.lit(BUCKETS)).alias("bucket")
    counts = delivered.groupBy(bucket).agg(F.count(F.lit(1)).alias("rows"))
    crowded = materialize(counts.where(F.col("rows") > CROWDED_ROWS).select("bucket"))
    rows = stored.unionByName(delivered)
    if crowded.isEmpty():
        return current_rows(rows.repartition(*PERSON_KEY))
    kinds = ("left_anti", "left_semi")
    few, many = (rows.select("*", bucket).join(F.broadcast(crowded), "bucket", kind).drop("bucket") for kind in kinds)
    return current_rows(few.repartition(*PERSON_KEY)).unionByName(current_rows(many))


def log_record(due: DataFrame, releases: DataFrame) -> DataFrame:
    """What the log holds of the deliveries ``due``, in one partition; ``releases`` tells which releases are written whole.

    The partitions of ``due`` are brought together before the join, which takes
    memory for each partition that it goes through.
    """
    return due.select(*DELIVERY, "rows").coalesce(1).join(F.broadcast(releases), list(RELEASE))


def commit(persons: DataFrame, due: DataFrame, store: str) -> None:
    """Add the deliveries ``due`` to the store and record them."""
    spark = persons.sparkSession
    log = read_log(spark, store)
    number = (log.agg(F.max(COMMIT)).first()[0] or 0) + 1
    releases = F.broadcast(materialize(written_whole(log, due)))  # a row for each release
    keys = bounded_broadcast(due.select(*DELIVERY), MAX_BROADCAST_CODES)
    delivered = persons.join(keys, list(DELIVERY), "left_semi").select(*PERSONS.fieldNames())
    stored = read_current(spark, store, releases.where(WHOLE))
    merged = merged_rows(stored, delivered).join(releases, list(RELEASE))
    merged.write.mode("overwrite").partitionBy(WHOLE, *RELEASE).parquet(f"{store}/{ROWS}/{COMMIT}={number}")
    # One small file, which appears as a whole or not at all.
    log_record(due, releases).write.mode("overwrite").parquet(f"{store}/{LOG}/{COMMIT}={number}")


def apply_deliveries(persons: DataFrame, store: str, rows_per_commit: int = ROWS_PER_COMMIT) -> DataFrame:
    """Apply the deliveries of ``persons`` that the store lacks, oldest first; return the current table.

    A commit takes whole days of ``delivered_at``: as many as hold
    ``rows_per_commit`` rows, at least one. A delivery that has more rows than
    when it was applied is applied again, which leaves its known rows as they are.
    """
    spark = persons.sparkSession
    received = persons.groupBy(*DELIVERY).agg(
        F.max(F.to_date("delivered_at")).alias("day"), F.count(F.lit(1)).alias("rows")
    )
    pending = materialize(received.join(read_log(spark, store), [*DELIVERY, "rows"], "left_anti"))
    days = pending.groupBy("day").agg(F.sum("rows")).orderBy("day").collect()  # one row per calendar day
    for first, last in spans(days, rows_per_commit):
        commit(persons, pending.where(F.col("day").between(first, last)), store)
    return read_current(spark, store)
