"""Choosing one row per key: current person versions and first members.

Deliveries re-send persons (corrections, late batches) and sometimes repeat a
row exactly. The current version of a person is the row of the latest
``delivered_at``, then the highest ``batch_id``; rows equal in key and batch
are copies, so the choice is defined.

Both selections are written as ``row_number() == 1`` over a key window. Spark
plans that as a ``WindowGroupLimit`` before and after the shuffle, so each map
task forwards at most one row per key: a key with millions of copies costs no
more shuffle than a key with one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from microsurvey.sources.schemas import HOUSEHOLD_KEY, PERSON_KEY

_RANK = "__rank"
_WHOLE = "__whole"


def version_order() -> list[Column]:
    """Newest version first: latest ``delivered_at``, then highest ``batch_id``."""
    return [F.col("delivered_at").desc(), F.col("batch_id").desc()]


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first whole row of each ``key`` group under ``order``.

    ``order`` must make the choice deterministic (ties only between equal
    rows); input order is never relied upon.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def current_rows(persons: DataFrame) -> DataFrame:
    """One row per ``(survey, year, SERIALNO, SPORDER)``: its current version."""
    return first_per_key(persons, PERSON_KEY, version_order())


def current_rows_where(persons: DataFrame, keep: Column, release: Column | None = None) -> DataFrame:
    """Current rows that satisfy ``keep``, with ``keep`` pushed to the scan.

    A later version of a person may fail ``keep`` (a correction can move a
    person to another state), so the filter cannot simply run before the
    version choice. Instead whole rows are read only where ``keep`` holds, and
    of all versions just the key, ``delivered_at`` and ``batch_id``. Both go
    through one version choice, in which a whole row precedes its own narrow
    copy; a person stays if a whole row comes first.
    """
    scoped = persons if release is None else persons.where(release)
    whole = scoped.where(keep).withColumn(_WHOLE, F.lit(1))
    versions = scoped.select(*PERSON_KEY, "delivered_at", "batch_id").withColumn(_WHOLE, F.lit(0))
    rows = whole.unionByName(versions, allowMissingColumns=True)
    first = first_per_key(rows, PERSON_KEY, [*version_order(), F.col(_WHOLE).desc()])
    return first.where(F.col(_WHOLE) == 1).select(*persons.columns)


def first_member(persons: DataFrame, key: Sequence[str] = HOUSEHOLD_KEY) -> DataFrame:
    """The row of the lowest ``SPORDER`` in each household."""
    return first_per_key(persons, key, [F.col("SPORDER").asc()])


def households_with_members(persons: DataFrame, fields: Sequence[str], key: Sequence[str] = HOUSEHOLD_KEY) -> DataFrame:
    """One row per household: its member count and the first member's ``fields``.

    Written as an aggregation (``min_by`` on ``SPORDER``) so that partial
    aggregation reduces each household map-side before the shuffle.
    """
    first = F.min_by(F.struct(*fields), F.col("SPORDER")).alias("__first")
    out = persons.groupBy(*key).agg(F.count(F.lit(1)).alias("members"), first)
    return out.select(*key, "members", *[F.col("__first")[f].alias(f) for f in fields])
