"""Variable catalogue, area names and microdata extracts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microsurvey.operators.current import current_rows_where, first_per_key
from microsurvey.operators.geography import area_names as _area_names
from microsurvey.operators.reshape import select_column_ranges
from microsurvey.sources.tables import (
    geography_filter,
    read_boundaries,
    read_dictionary,
    read_persons,
    release_filter,
    select_variables,
    variable_filter,
)

# Catalogue columns describing a variable: var_code..val_max and recode..val_na.
CATALOGUE_RANGES = (("var_code", "val_max"), ("recode", "val_na"))


def catalogue(dictionary: DataFrame, survey: str | None = "acs1", year: int | None = 2023) -> DataFrame:
    """One row per variable of a release, described by its lowest ``row_id`` row.

    ``survey``/``year`` name the catalogue release; ``None`` for both keeps
    every release, keyed by survey and year.
    """
    per_release = survey is None and year is None
    rows = dictionary.where(release_filter(survey, year))
    key = ["survey", "year", "var_code"] if per_release else ["var_code"]
    first = first_per_key(rows, key, [F.col("row_id").asc()])
    described = select_column_ranges(first, *CATALOGUE_RANGES)
    if per_release:
        return first.select("survey", "year", *described.columns)
    return described


def microdata_extract_table(
    persons: DataFrame,
    survey: str = "acs1",
    year: int = 2023,
    states: Iterable[str] | None = None,
    areas: Iterable[tuple[str, str]] | None = None,
    filters: Mapping[str, Any] | None = None,
    variables: Iterable[str] = (),
) -> DataFrame:
    """Current person rows of one release and geography that pass every filter.

    Keys, weights and area are always kept, then ``variables`` in order. The
    release, geography and variable filters all reach the Parquet scan; the
    version choice still sees every version of a person (see
    :func:`current_rows_where`).
    """
    keep = geography_filter(states, areas) & variable_filter(filters)
    current = current_rows_where(persons, keep, release=release_filter(survey, year))
    return select_variables(current, variables)


def variable_catalogue(spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023) -> DataFrame:
    """One row per variable of a catalogue release."""
    return catalogue(read_dictionary(spark, data_dir), survey, year)


def catalogue_all_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per variable of every release in the catalogue."""
    return catalogue(read_dictionary(spark, data_dir), None, None)


def area_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area keys and cleaned display names of every boundary."""
    return _area_names(read_boundaries(spark, data_dir))


def microdata_extract(
    spark: SparkSession,
    data_dir: str,
    survey: str = "acs1",
    year: int = 2023,
    states: Iterable[str] = ("06", "48"),
    filters: Mapping[str, Any] | None = None,
    variables: Iterable[str] = ("TEN", "BLD", "VALP", "AGEP"),
) -> DataFrame:
    """Owners aged 18 to 64 in two states, with tenure, building, value and age."""
    if filters is None:
        filters = {"TEN": ("1", "2"), "AGEP": range(18, 65)}
    return microdata_extract_table(
        read_persons(spark, data_dir), survey, year, states=states, filters=filters, variables=variables
    )
