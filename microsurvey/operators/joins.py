"""Join helpers: broadcast only behind a checked size bound."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bounds on rows of the small sides. Area tables have a few thousand rows
# and a catalogue release a few tens of thousands; beyond these bounds the
# join falls back to a shuffled join chosen by Spark.
MAX_BROADCAST_AREAS = 200_000
MAX_BROADCAST_CODES = 2_000_000


def fits(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows.

    The check is a ``limit(max_rows + 1).count()`` job over ``df`` only, so it
    stops reading as soon as the bound is exceeded.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when ``df`` is proven to have at most ``max_rows`` rows, else ``df``.

    Beyond the bound the join is left to Spark, which shuffles both sides
    (or broadcasts by its own runtime size check under adaptive execution).
    """
    return F.broadcast(df) if fits(df, max_rows) else df


def left_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left outer equi-join that keeps one copy of the key columns."""
    return left.join(right, list(on), "left")
