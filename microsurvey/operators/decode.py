"""Decoding category codes with the variable catalogue."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microsurvey.operators.current import first_per_key
from microsurvey.operators.joins import MAX_BROADCAST_CODES, bounded_broadcast
from microsurvey.sources.schemas import RELEASE


def label_lookup(dictionary: DataFrame, variables: Iterable[str], release: Sequence[str] = RELEASE) -> DataFrame:
    """``(survey, year, var_code, val_min) -> val_label`` for the named variables.

    When several catalogue rows describe the same code, the lowest ``row_id``
    wins. Codes compare exactly (case and spaces matter).
    """
    rows = dictionary.where(F.col("var_code").isin(list(variables))).select(
        *release, "var_code", "val_min", "val_label", "row_id"
    )
    first = first_per_key(rows, [*release, "var_code", "val_min"], [F.col("row_id").asc()])
    return first.drop("row_id")


def checked_label_lookup(dictionary: DataFrame, variables: Iterable[str], release: Sequence[str] = RELEASE) -> DataFrame:
    """:func:`label_lookup`, marked for broadcast once its size is proven bounded.

    The size check is a Spark job; a job that decodes repeatedly over the same
    catalogue (a stream does so in every micro-batch) checks once and passes
    the result as ``lookup``.
    """
    return bounded_broadcast(label_lookup(dictionary, variables, release), MAX_BROADCAST_CODES)


def decode_labels(
    persons: DataFrame,
    dictionary: DataFrame,
    variables: Sequence[str],
    release: Sequence[str] = RELEASE,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Add ``<VAR>_label`` for each variable, keeping the code.

    An unknown or null code gives a null label. The lookup is small and
    bounded by the catalogue size, so it is broadcast after a size check: no
    shuffle of the microdata. ``lookup``, when given, is a
    :func:`checked_label_lookup` of ``dictionary`` covering ``variables``.
    """
    if lookup is None:
        lookup = checked_label_lookup(dictionary, variables, release)
    out = persons
    for var in variables:
        lab = lookup.where(F.col("var_code") == F.lit(var)).select(
            *[F.col(k).alias(f"__{k}") for k in release],
            F.col("val_min").alias("__code"),
            F.col("val_label").alias(f"{var}_label"),
        )
        cond = [out[k] == lab[f"__{k}"] for k in release] + [out[var] == lab["__code"]]
        out = out.join(lab, cond, "left").drop(*[f"__{k}" for k in release], "__code")
    return out


def codes_with_labels(
    dictionary: DataFrame, variable: str, labels: Iterable[str], release: Sequence[str] = RELEASE
) -> DataFrame:
    """``(survey, year, code)`` of the codes of ``variable`` whose label is one of ``labels``.

    Filtering by label this way lets a semi-join on the code replace decoding
    every row and then filtering on the label.
    """
    lookup = label_lookup(dictionary, [variable], release)
    return lookup.where(F.col("val_label").isin(list(labels))).select(*release, F.col("val_min").alias("code"))


def checked_label_codes(
    dictionary: DataFrame, variable: str, labels: Iterable[str], release: Sequence[str] = RELEASE
) -> DataFrame:
    """:func:`codes_with_labels`, marked for broadcast once its size is proven bounded."""
    return bounded_broadcast(codes_with_labels(dictionary, variable, labels, release), MAX_BROADCAST_CODES)


def keep_codes(df: DataFrame, codes: DataFrame, variable: str, release: Sequence[str] = RELEASE) -> DataFrame:
    """Rows of ``df`` whose ``variable`` code is among ``codes`` (``release`` columns and ``code``)."""
    cond = [df[k] == codes[k] for k in release] + [df[variable] == codes["code"]]
    return df.join(codes, cond, "left_semi")
