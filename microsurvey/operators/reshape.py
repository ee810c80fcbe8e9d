"""Projections by column order."""

from __future__ import annotations

from pyspark.sql import DataFrame


def column_range(df: DataFrame, first: str, last: str) -> list[str]:
    """Names of the adjacent columns from ``first`` to ``last``, inclusive."""
    cols = df.columns
    i, j = cols.index(first), cols.index(last)
    if j < i:
        raise ValueError(f"{last!r} comes before {first!r}")
    return cols[i : j + 1]


def select_column_ranges(df: DataFrame, *ranges: tuple[str, str]) -> DataFrame:
    """Project runs of adjacent columns, e.g. ``("var_code", "val_max")``."""
    cols: list[str] = []
    for first, last in ranges:
        cols.extend(c for c in column_range(df, first, last) if c not in cols)
    return df.select(*cols)
