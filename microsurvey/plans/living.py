"""Share of non-student adults who live with their parents, per age band.

Persons in scope are current rows of housing-unit residents (``TYPEHUGQ``
1) not enrolled in school (``SCH`` 1) aged 18 and over. A person lives with
their parents when the catalogue label of their relationship to the
householder is one of the six child-like labels; everyone else, including
unknown or missing codes, does not. Shares are ``PWGTP``-weighted and pooled:
a state's share divides the state's weights, it does not average area shares.

Plan shape: the microdata is reduced once, map-side, to one row per
(area, age band) holding the band's total weight and the weight living with
parents. Area names are broadcast onto that small table; the state and
national reports are further aggregations of it, so the microdata is scanned
and shuffled once whatever the number of levels.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microsurvey.functions.recode import band_by_range, classify_by_set
from microsurvey.operators.current import current_rows, current_rows_where
from microsurvey.operators.decode import checked_label_lookup, decode_labels
from microsurvey.operators.estimate import ratio_or_zero
from microsurvey.operators.geography import area_names, area_shapes, attach_geometry, attach_names
from microsurvey.plans.households import RENTED
from microsurvey.plans.housing import OWNER_TENURE
from microsurvey.session import materialize, output_path
from microsurvey.sinks.workbook import read_sheet, write_workbook
from microsurvey.sinks.writers import write_bundle, write_spatial
from microsurvey.sources.tables import (
    geography_filter,
    read_boundaries,
    read_dictionary,
    read_persons,
    release_filter,
)

# Relationship labels counted as living with parents.
CHILD_LABELS = (
    "Biological son or daughter",
    "Adopted son or daughter",
    "Stepson or stepdaughter",
    "Grandchild",
    "Son-in-law or daughter-in-law",
    "Foster child",
)

LIVES = "lives_with_parents"
DOES_NOT = "does_not_live_with_parents"
STATUSES = (DOES_NOT, LIVES)

# Age bands: (label, lowest age, highest age), bounds inclusive; the last is open.
AGE_BANDS = (
    ("18_24", 18, 24),
    ("25_29", 25, 29),
    ("30s", 30, 39),
    ("40s", 40, 49),
    ("50s", 50, 59),
    ("60s", 60, 69),
    ("70_plus", 70, None),
)

# Persons in scope: housing-unit residents, not enrolled in school, aged 18 to 200.
IN_SCOPE = {"TYPEHUGQ": "1", "SCH": "1", "AGEP": (18, 200)}

# Where people live instead, by the tenure of their home: shares of the home ownership report.
OWNED_HOME, RENTED_HOME, OTHER_HOME = "owned_home", "rented_home", "other"
HOMES = (LIVES, OWNED_HOME, RENTED_HOME, OTHER_HOME)

AREA_BAND = ("PUMA_NAME", "PUMA", "STATE_NAME", "STATE", "age_group")
PUMA_COLUMNS = (*AREA_BAND, *STATUSES)
STATE_COLUMNS = ("STATE_NAME", "STATE", "age_group", *STATUSES)
NATIONAL_COLUMNS = ("age_group", *STATUSES)

# Report names of the bundle, in bundle order.
BUNDLE_NAMES = ("PUMA Data", "State Data", "National Data")

_NEEDED = (
    "survey", "year", "SERIALNO", "SPORDER", "STATE", "PUMA", "TYPEHUGQ", "SCH", "AGEP",
    "RELSHIPP", "TEN", "PINCP", "PWGTP", "delivered_at", "batch_id",
)


def relationship_lookup(dictionary: DataFrame) -> DataFrame:
    """Relationship labels per release and code, size-checked for broadcast."""
    return checked_label_lookup(dictionary, ["RELSHIPP"])


def classify(persons: DataFrame, dictionary: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    """Add ``status`` (living with parents or not) and ``age_group``.

    ``lookup``, when given, is the :func:`relationship_lookup` of ``dictionary``.
    """
    decoded = decode_labels(persons, dictionary, ["RELSHIPP"], lookup=lookup)
    return decoded.withColumns(
        {
            "status": classify_by_set("RELSHIPP_label", CHILD_LABELS, LIVES, DOES_NOT),
            "age_group": band_by_range("AGEP", AGE_BANDS),
        }
    )


def in_scope(persons: DataFrame) -> DataFrame:
    """Adults in housing units who are not attending school."""
    low, high = IN_SCOPE["AGEP"]
    return persons.where(
        (F.col("TYPEHUGQ") == F.lit(IN_SCOPE["TYPEHUGQ"]))
        & (F.col("SCH") == F.lit(IN_SCOPE["SCH"]))
        & F.col("AGEP").between(low, high)
    )


def scoped_persons(
    persons: DataFrame,
    survey: str | None = "acs1",
    year: int | None = 2023,
    region: Column | None = None,
) -> DataFrame:
    """Current in-scope persons of a release (``None`` keeps every release).

    ``region``, a condition on ``STATE`` and ``PUMA``, keeps those whose current row lies there.
    """
    narrow = persons.select(*_NEEDED)
    scope = release_filter(survey, year)
    if region is None:
        current = current_rows(narrow.where(scope))
    else:
        current = current_rows_where(narrow, region, release=scope)
    return in_scope(current)


def home_status(status: str = "status", tenure: str = "TEN") -> Column:
    """With their parents whatever the tenure; otherwise in an owned home, a rented one or another."""
    return (
        F.when(F.col(status) == LIVES, F.lit(LIVES))
        .when(F.col(tenure).isin(*OWNER_TENURE), F.lit(OWNED_HOME))
        .when(F.col(tenure) == RENTED, F.lit(RENTED_HOME))
        .otherwise(F.lit(OTHER_HOME))
    )


def band_totals(classified: DataFrame, keys: Sequence[str], statuses: Sequence[str] = STATUSES) -> DataFrame:
    """Per ``keys`` and age band: persons, total weight and weight per status."""
    by_status = [F.coalesce(F.sum(F.when(F.col("status") == s, F.col("PWGTP"))), F.lit(0)).alias(s) for s in statuses]
    return classified.groupBy(*keys, "age_group").agg(
        F.count(F.lit(1)).alias("persons"), F.coalesce(F.sum("PWGTP"), F.lit(0)).alias("pop"), *by_status
    )


def rollup_totals(totals: DataFrame, keys: Sequence[str], statuses: Sequence[str] = STATUSES) -> DataFrame:
    """Re-aggregate band totals to coarser ``keys`` by pooling weights."""
    return totals.groupBy(*keys, "age_group").agg(*[F.sum(c).alias(c) for c in ("persons", "pop", *statuses)])


def shares(totals: DataFrame, keys: Sequence[str], statuses: Sequence[str] = STATUSES) -> DataFrame:
    """``keys`` and the share of each status in the band's weight (all 0 for a zero total)."""
    return totals.select(*keys, *[ratio_or_zero(F.col(s), F.col("pop")).alias(s) for s in statuses])


def area_totals(
    persons: DataFrame,
    dictionary: DataFrame,
    boundaries: DataFrame | None,
    survey: str | None = "acs1",
    year: int | None = 2023,
    region: Column | None = None,
    release_keys: Sequence[str] = (),
) -> DataFrame:
    """Band totals per area (with names when ``boundaries`` is given)."""
    classified = classify(scoped_persons(persons, survey, year, region), dictionary)
    totals = band_totals(classified, [*release_keys, "STATE", "PUMA"])
    if boundaries is None:
        return totals
    return attach_names(totals, area_names(boundaries))


def puma_report(
    named_totals: DataFrame, release_keys: Sequence[str] = (), statuses: Sequence[str] = STATUSES
) -> DataFrame:
    """Shares per area and age band."""
    return shares(named_totals, [*release_keys, *AREA_BAND], statuses)


def state_report(named_totals: DataFrame, statuses: Sequence[str] = STATUSES) -> DataFrame:
    """Shares per state, state name (from each area's match) and age band."""
    totals = rollup_totals(named_totals, ["STATE", "STATE_NAME"], statuses)
    return shares(totals, ["STATE_NAME", "STATE", "age_group"], statuses)


def national_report(totals: DataFrame, statuses: Sequence[str] = STATUSES) -> DataFrame:
    """Shares per age band over every loaded person."""
    return shares(rollup_totals(totals, [], statuses), ["age_group"], statuses)


def bundle_union(reports: dict[str, DataFrame], statuses: Sequence[str] = STATUSES) -> DataFrame:
    """The bundle's reports as one table with a ``level`` column naming the report."""
    parts = []
    for name, df in reports.items():
        cols = [F.lit(name).alias("level")]
        for c in (*AREA_BAND, *statuses):
            cols.append(F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c))
        parts.append(df.select(*cols))
    return reduce(DataFrame.unionByName, parts)


def write_levels(named_totals: DataFrame, folder: str, statuses: Sequence[str] = STATUSES) -> DataFrame:
    """Write the area, state and national reports as one named bundle; return them as one table.

    The area totals are computed once and checkpointed (they are bounded by
    areas x age bands); the three reports are derived from the checkpoint, so
    the microdata is read once.
    """
    totals = materialize(named_totals)
    levels = (puma_report(totals, statuses=statuses), state_report(totals, statuses), national_report(totals, statuses))
    return bundle_union(write_bundle(dict(zip(BUNDLE_NAMES, levels)), folder), statuses)


# Jobs over a folder of stored tables.


def _area_totals_job(spark: SparkSession, data_dir: str, survey: str, year: int, with_names: bool = True) -> DataFrame:
    return area_totals(
        read_persons(spark, data_dir),
        read_dictionary(spark, data_dir),
        read_boundaries(spark, data_dir) if with_names else None,
        survey,
        year,
    )


def living_by_puma(spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023) -> DataFrame:
    """Living-with-parents shares per area and age band."""
    return puma_report(_area_totals_job(spark, data_dir, survey, year))


def living_by_state(spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023) -> DataFrame:
    """Living-with-parents shares per state and age band."""
    return state_report(_area_totals_job(spark, data_dir, survey, year))


def living_national(spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023) -> DataFrame:
    """Living-with-parents shares per age band over the whole release."""
    return national_report(_area_totals_job(spark, data_dir, survey, year, with_names=False))


def living_national_selected_states(
    spark: SparkSession,
    data_dir: str,
    states: Iterable[str] = ("06", "25"),
    survey: str = "acs1",
    year: int = 2023,
) -> DataFrame:
    """National shares when only chosen states are loaded; the state filter reaches the scan."""
    region = geography_filter(list(states))
    totals = area_totals(read_persons(spark, data_dir), read_dictionary(spark, data_dir), None, survey, year, region)
    return national_report(totals)


def living_report_bundle(spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023) -> DataFrame:
    """Write the area, state and national reports as one named bundle."""
    return write_levels(_area_totals_job(spark, data_dir, survey, year), output_path(spark, "living_report_bundle"))


def living_report_workbook(spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023) -> DataFrame:
    """Write the area, state and national reports as sheets of one workbook; return them read back from it."""
    totals = materialize(_area_totals_job(spark, data_dir, survey, year))
    reports = dict(zip(BUNDLE_NAMES, (puma_report(totals), state_report(totals), national_report(totals))))
    path = output_path(spark, "living_report_workbook", f"{survey}_{year}.xlsx")
    write_workbook(reports, path)
    return bundle_union({name: read_sheet(spark, path, i, df.schema) for i, (name, df) in enumerate(reports.items(), 1)})


def living_reports_for_region(
    spark: SparkSession,
    data_dir: str,
    states: Iterable[str] = ("25",),
    areas: Iterable[tuple[str, str]] = (("08", "00801"), ("42", "00901"), ("42", "00902")),
    survey: str = "acs1",
    year: int = 2023,
) -> DataFrame:
    """The bundle of living reports over whole ``states`` and single ``areas`` of others, and no one else."""
    region = geography_filter(states) | geography_filter(areas=areas)
    boundaries = read_boundaries(spark, data_dir)
    totals = area_totals(
        read_persons(spark, data_dir), read_dictionary(spark, data_dir), boundaries, survey, year, region
    )
    return write_levels(totals, output_path(spark, "living_reports_for_region"))


def homeownership_by_age_group(
    spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023
) -> DataFrame:
    """Shares of adults who live with their parents, in an owned home, in a rented one or elsewhere, as a bundle."""
    persons = classify(scoped_persons(read_persons(spark, data_dir), survey, year), read_dictionary(spark, data_dir))
    totals = band_totals(persons.withColumn("status", home_status()), ["STATE", "PUMA"], HOMES)
    named = attach_names(totals, area_names(read_boundaries(spark, data_dir)))
    return write_levels(named, output_path(spark, "homeownership_by_age_group"), HOMES)


def living_spatial(spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023) -> DataFrame:
    """Area report with each area's shape on every age-band row, as a spatial layer."""
    boundaries = read_boundaries(spark, data_dir)
    totals = area_totals(read_persons(spark, data_dir), read_dictionary(spark, data_dir), boundaries, survey, year)
    layer = attach_geometry(puma_report(totals), area_shapes(boundaries)).select(*PUMA_COLUMNS, "geometry")
    return write_spatial(layer, output_path(spark, "living_spatial"))


def living_by_puma_all_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area shares for every release in the microdata, keyed by survey and year."""
    totals = area_totals(
        read_persons(spark, data_dir),
        read_dictionary(spark, data_dir),
        read_boundaries(spark, data_dir),
        survey=None,
        year=None,
        release_keys=("survey", "year"),
    )
    return puma_report(totals, release_keys=("survey", "year"))


def age_status_classify(spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023) -> DataFrame:
    """Status and age band of every current person of the release, no other filter."""
    persons = read_persons(spark, data_dir).select(*_NEEDED)
    current = current_rows(persons.where(release_filter(survey, year)))
    classified = classify(current, read_dictionary(spark, data_dir))
    return classified.select("SERIALNO", "SPORDER", "AGEP", "RELSHIPP", "status", "age_group")
