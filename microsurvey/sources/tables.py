"""Scans of the stored tables, always with a declared schema.

Every reader declares its schema, so that no inference turns ``01`` into ``1``
and the Parquet scan can prune columns and take pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from microsurvey.session import table_path
from microsurvey.sources import schemas as S


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read one stored table with its declared schema.

    ``fmt`` is ``parquet`` or ``csv`` (with a header line); CSV fields are read
    as declared, so codes keep their leading zeros.
    """
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return reader.option("header", True).option("mode", "PERMISSIVE").csv(path)
    raise ValueError(f"unsupported format {fmt!r}")


def read_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person microdata, every delivery of every release."""
    return read_table(spark, table_path(data_dir, "acs_persons"), S.PERSONS)


def read_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variable catalogue of every survey and year."""
    return read_table(spark, table_path(data_dir, "var_dictionary"), S.DICTIONARY)


def read_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area boundaries with their well-known-binary shapes."""
    return read_table(spark, table_path(data_dir, "area_boundaries"), S.BOUNDARIES)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of delivered batches."""
    return read_table(spark, table_path(data_dir, "deliveries"), S.DELIVERIES)


def read_replicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Housing replicate weights, one list of 80 per household and release."""
    return read_table(spark, table_path(data_dir, "housing_replicates"), S.REPLICATES)


def read_person_replicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person replicate weights, one list of 80 per person and release."""
    return read_table(spark, table_path(data_dir, "person_replicates"), S.PERSON_REPLICATES)


def release_filter(survey: str | None, year: int | None) -> Column:
    """Predicate selecting one release; ``None`` leaves that part open."""
    cond = F.lit(True)
    if survey is not None:
        cond = cond & (F.col("survey") == F.lit(survey))
    if year is not None:
        cond = cond & (F.col("year") == F.lit(int(year)))
    return cond


# Largest number of releases that :func:`within_releases` names literally; a
# delivery or a micro-batch normally spans one or a few releases.
MAX_LITERAL_RELEASES = 1_000


def within_releases(df: DataFrame, releases: DataFrame, keys: Sequence[str] = S.RELEASE) -> DataFrame:
    """Rows of ``df`` whose release (``survey``, ``year``, or other ``keys`` as few) occurs in ``releases``.

    When the distinct releases are few (at most ``MAX_LITERAL_RELEASES``,
    checked with a bounded job) they become a literal filter, which prunes
    the release folders of a table partitioned by release before any file is
    read; otherwise the restriction is a semi-join.
    """
    distinct = releases.select(*keys).distinct()
    wanted = distinct.limit(MAX_LITERAL_RELEASES + 1).collect()
    if len(wanted) > MAX_LITERAL_RELEASES:
        return df.join(distinct, list(keys), "left_semi")
    match = F.lit(False)
    for r in wanted:
        match = match | reduce(and_, [F.col(k) == F.lit(r[k]) for k in keys])
    return df.where(match)


def geography_filter(states: Iterable[str] | None = None, areas: Iterable[tuple[str, str]] | None = None) -> Column:
    """Predicate selecting states and/or (state, area) pairs.

    ``None`` means all. An area code alone is not a key, so areas are matched
    as ``(STATE, PUMA)`` pairs. The two selections are independent and both
    apply.
    """
    cond = F.lit(True)
    if states is not None:
        cond = cond & F.col("STATE").isin([str(s) for s in states])
    if areas is not None:
        # A disjunction of pairs, which the Parquet scan can take as a pushed filter.
        any_area = F.lit(False)
        for state, puma in areas:
            any_area = any_area | ((F.col("STATE") == F.lit(str(state))) & (F.col("PUMA") == F.lit(str(puma))))
        cond = cond & any_area
    return cond


def _value(v: Any, dtype: T.DataType) -> Any:
    if isinstance(dtype, T.StringType) and not isinstance(v, str):
        return str(v)
    return v


def variable_filter(filters: Mapping[str, Any] | None, schema: T.StructType = S.PERSONS) -> Column:
    """Conjunction of per-variable conditions; a null value never passes.

    A value may be a ``range`` (inclusive of its first and last member, like
    ``18:64``), a ``(low, high)`` pair given as ``("between", low, high)``, any
    other iterable (membership) or a single value (equality). Numbers given for
    text codes are compared as text.
    """
    cond = F.lit(True)
    for name, spec in (filters or {}).items():
        dtype = schema[name].dataType
        c = F.col(name)
        if isinstance(spec, range):
            if spec.step != 1 or len(spec) == 0:
                raise ValueError(f"filter on {name} needs a non-empty step-1 range")
            cond = cond & c.between(_value(spec.start, dtype), _value(spec.stop - 1, dtype))
        elif isinstance(spec, tuple) and len(spec) == 3 and spec[0] == "between":
            cond = cond & c.between(_value(spec[1], dtype), _value(spec[2], dtype))
        elif isinstance(spec, (list, tuple, set, frozenset)):
            cond = cond & c.isin([_value(v, dtype) for v in spec])
        else:
            cond = cond & (c == F.lit(_value(spec, dtype)))
    return cond


def select_variables(df: DataFrame, variables: Iterable[str]) -> DataFrame:
    """Keys, weights and area always, then the requested variables in order.

    Replicate weights live in their own table and are attached with
    :func:`microsurvey.plans.households.attach_replicates`.
    """
    cols = list(S.ALWAYS_KEPT)
    for v in variables:
        if v not in cols:
            cols.append(v)
    return df.select(*cols)
