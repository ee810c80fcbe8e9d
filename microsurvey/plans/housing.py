"""Annual running costs of owner-occupied one-family homes.

The analysis selects owner households of one-family houses, recodes the
utility "no charge" codes, annualizes the monthly amounts and reports
``WGTP``-weighted means per area (or state, or nation):

1. current person rows of the release (latest delivery per person);
2. tenure owned with or without a mortgage;
3. one row per household: its lowest ``SPORDER`` member;
4. building type labelled one-family detached or attached in the catalogue
   of the same release;
5. weighted household count and weighted means of value, insurance, tax and
   the four recoded utilities, each with its own denominator; the total is
   the sum of the six cost means (value excluded).

Plan shape: one scan with the release pushed down, a shuffle by person key
(reduced map-side by the window group limit), a shuffle by household of the
narrow owner rows, broadcast semi-join to the one-family codes, and a
partial/final aggregation by area. Names are broadcast onto the small report.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microsurvey.functions.recode import annualize_cost, recode_sentinel, row_total
from microsurvey.functions.wkb import wkb_summary
from microsurvey.operators.current import current_rows, first_member
from microsurvey.operators.decode import checked_label_codes, keep_codes
from microsurvey.operators.estimate import exact_sum, weighted_count, weighted_mean
from microsurvey.operators.geography import (
    area_names,
    area_shapes,
    attach_geometry,
    attach_names,
    state_names,
)
from microsurvey.operators.joins import MAX_BROADCAST_AREAS, bounded_broadcast
from microsurvey.session import materialize, output_path
from microsurvey.sinks.map_layer import read_layer, write_layer
from microsurvey.sinks.writers import write_csv, write_report, write_spatial
from microsurvey.sources.tables import (
    geography_filter,
    read_boundaries,
    read_dictionary,
    read_persons,
    release_filter,
)

# Building-type labels of one-family houses.
ONE_FAMILY_LABELS = ("One-family house detached", "One-family house attached")

# Tenure codes of owners: owned with a mortgage, owned free and clear.
OWNER_TENURE = ("1", "2")

# "No charge" codes per utility: monthly electricity and gas, annual water and other fuel.
ELEP_NO_CHARGE = 2
GASP_NO_CHARGE = 3
WATP_NO_CHARGE = 2
FULP_NO_CHARGE = 2

# Report measures in output order: (column, household amount).
MEANS = (
    ("avg_val", "VALP"),
    ("avg_ins", "INSP"),
    ("avg_tax", "TAXAMT"),
    ("avg_elec", "ELEP_recode"),
    ("avg_wat", "WATP_recode"),
    ("avg_gas", "GASP_recode"),
    ("avg_fuel", "FULP_recode"),
)

# Means that make up the annual running cost, in the order they are added.
TOTAL_TERMS = ("avg_ins", "avg_tax", "avg_elec", "avg_wat", "avg_gas", "avg_fuel")

# When the 2023 one-year report was published.
PUBLISHED = datetime(2024, 12, 1, tzinfo=timezone.utc)

REPORT_COLUMNS = ("STATE", "STATE_NAME", "PUMA", "PUMA_NAME", "sf_hh", *(m for m, _ in MEANS), "avg_total")

NEEDED = (
    "survey", "year", "SERIALNO", "SPORDER", "STATE", "PUMA", "TEN", "BLD", "WGTP",
    "VALP", "INSP", "TAXAMT", "ELEP", "GASP", "WATP", "FULP", "delivered_at", "batch_id",
)


def recode_costs(df: DataFrame) -> DataFrame:
    """Add the recoded utility amounts: annual, with "no charge" as 0."""
    return df.withColumns(
        {
            "ELEP_recode": annualize_cost("ELEP", ELEP_NO_CHARGE),
            "WATP_recode": recode_sentinel("WATP", WATP_NO_CHARGE),
            "GASP_recode": annualize_cost("GASP", GASP_NO_CHARGE),
            "FULP_recode": recode_sentinel("FULP", FULP_NO_CHARGE),
        }
    )


def owner_households(
    persons: DataFrame,
    dictionary: DataFrame,
    survey: str | None = "acs1",
    year: int | None = 2023,
    states: Iterable[str] | None = None,
    years: Iterable[int] | None = None,
    areas: Iterable[tuple[str, str]] | None = None,
) -> DataFrame:
    """Owner households of one-family houses, one row each, costs recoded.

    ``survey``/``year`` select a release (``None`` keeps every release);
    ``years`` selects several years of one survey. ``states`` and ``areas``
    (pairs of ``STATE`` and ``PUMA``) restrict the households. A household is
    where its first owner is, so this happens after that one is chosen.
    """
    scope: Column = release_filter(survey, year)
    if years is not None:
        scope = scope & F.col("year").isin([int(y) for y in years])
    current = current_rows(persons.select(*NEEDED).where(scope))
    return owner_households_of(current, one_family_codes(dictionary)).where(geography_filter(states, areas))


def one_family_codes(dictionary: DataFrame) -> DataFrame:
    """Building-type codes labelled as one-family houses, per release, size-checked for broadcast."""
    return checked_label_codes(dictionary, "BLD", ONE_FAMILY_LABELS)


def owner_households_of(current: DataFrame, one_family: DataFrame) -> DataFrame:
    """Owner one-family households from current person rows, costs recoded.

    ``one_family`` holds the building-type codes of one-family houses, as
    given by :func:`one_family_codes`.
    """
    owners = current.where(F.col("TEN").isin(list(OWNER_TENURE)))
    households = first_member(owners)
    return recode_costs(keep_codes(households, one_family, "BLD"))


def cost_sums(households: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Additive sums behind the report per ``keys``.

    ``households`` (count), ``sf_hh``, and per measure ``num_<m>`` (sum of
    amount times weight), ``den_<m>`` (weight of present amounts) and
    ``bad_<m>`` (present amounts without weight). Sums of disjoint sets of
    households add up, which lets a stream maintain the report by deltas.
    """
    aggs = [F.count(F.lit(1)).alias("households"), weighted_count("WGTP").alias("sf_hh")]
    for name, src in MEANS:
        x, w = F.col(src), F.col("WGTP")
        aggs += [
            F.coalesce(exact_sum(x * w), F.lit(0)).alias(f"num_{name}"),
            F.coalesce(F.sum(F.when(x.isNotNull(), w)), F.lit(0).cast("bigint")).alias(f"den_{name}"),
            F.count(F.when(x.isNotNull() & w.isNull(), F.lit(1))).alias(f"bad_{name}"),
        ]
    return households.groupBy(*keys).agg(*aggs) if keys else households.agg(*aggs)


def finalize_costs(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report columns from :func:`cost_sums`: weighted count, means and running-cost total."""
    means = [
        F.when(F.col(f"bad_{name}") > 0, F.lit(None).cast("double"))
        .otherwise(F.try_divide(F.col(f"num_{name}").cast("double"), F.col(f"den_{name}").cast("double")))
        .alias(name)
        for name, _ in MEANS
    ]
    return sums.select(*keys, "sf_hh", *means).withColumn("avg_total", row_total(TOTAL_TERMS))


def cost_means(households: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Weighted household count, the seven means and their running-cost total per ``keys``."""
    aggs = [weighted_count("WGTP").alias("sf_hh")]
    aggs += [weighted_mean(src, "WGTP").alias(name) for name, src in MEANS]
    grouped = households.groupBy(*keys).agg(*aggs) if keys else households.agg(*aggs)
    return grouped.withColumn("avg_total", row_total(TOTAL_TERMS))


def housing_costs_report(
    persons: DataFrame,
    dictionary: DataFrame,
    boundaries: DataFrame,
    survey: str = "acs1",
    year: int = 2023,
    states: Iterable[str] | None = None,
    areas: Iterable[tuple[str, str]] | None = None,
) -> DataFrame:
    """The per-area housing cost report of one release, of all areas or of chosen ones."""
    households = owner_households(persons, dictionary, survey, year, states, areas=areas)
    means = cost_means(households, ["STATE", "PUMA"])
    return attach_names(means, area_names(boundaries)).select(*REPORT_COLUMNS)


def housing_costs_all_releases_report(persons: DataFrame, dictionary: DataFrame, boundaries: DataFrame) -> DataFrame:
    """The per-area report of every release present, keyed by survey and year."""
    households = owner_households(persons, dictionary, survey=None, year=None)
    means = cost_means(households, ["survey", "year", "STATE", "PUMA"])
    return attach_names(means, area_names(boundaries)).select("survey", "year", *REPORT_COLUMNS)


def housing_costs_by_state_report(
    persons: DataFrame, dictionary: DataFrame, boundaries: DataFrame, survey: str = "acs1", year: int = 2023
) -> DataFrame:
    """The report pooled per state (weights pooled, not area means averaged)."""
    means = cost_means(owner_households(persons, dictionary, survey, year), ["STATE"])
    names = bounded_broadcast(state_names(boundaries), MAX_BROADCAST_AREAS)
    cols = ["STATE", "STATE_NAME", *[c for c in REPORT_COLUMNS if c.startswith(("sf_", "avg_"))]]
    return means.join(names, ["STATE"], "left").select(*cols)


def housing_costs_national_report(
    persons: DataFrame, dictionary: DataFrame, survey: str = "acs1", year: int = 2023
) -> DataFrame:
    """One row over every selected household of the release."""
    means = cost_means(owner_households(persons, dictionary, survey, year), [])
    return means.select(*[c for c in REPORT_COLUMNS if c.startswith(("sf_", "avg_"))])


def housing_costs_year_change_report(
    persons: DataFrame,
    dictionary: DataFrame,
    survey: str = "acs1",
    before: int = 2022,
    after: int = 2023,
) -> DataFrame:
    """Per-area running cost and value of two releases side by side, with changes.

    Both releases come from one scan and one aggregation; the two years are
    then spread into columns by a second, tiny aggregation instead of a full
    outer join.
    """
    households = owner_households(persons, dictionary, survey=survey, year=None, years=[before, after])
    means = cost_means(households, ["year", "STATE", "PUMA"])

    def pick(col: str, yr: int) -> Column:
        return F.max(F.when(F.col("year") == F.lit(yr), F.col(col))).alias(f"{col}_{yr}")

    wide = means.groupBy("STATE", "PUMA").agg(
        pick("avg_total", before), pick("avg_total", after), pick("avg_val", before), pick("avg_val", after)
    )
    return wide.select(
        "STATE",
        "PUMA",
        f"avg_total_{before}",
        f"avg_total_{after}",
        (F.col(f"avg_total_{after}") - F.col(f"avg_total_{before}")).alias("total_change"),
        f"avg_val_{before}",
        f"avg_val_{after}",
        (F.col(f"avg_val_{after}") - F.col(f"avg_val_{before}")).alias("val_change"),
    )


# Jobs over a folder of stored tables. Each writes its report, replacing
# earlier output, and returns the stored report.


def housing_costs(spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023) -> DataFrame:
    """Housing cost report per area, written as a table."""
    report = housing_costs_report(
        read_persons(spark, data_dir), read_dictionary(spark, data_dir), read_boundaries(spark, data_dir), survey, year
    )
    return write_report(report, output_path(spark, "housing_costs", f"{survey}_{year}"))


def housing_costs_spatial(spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023) -> DataFrame:
    """Housing cost report with each area's shape, written as a spatial layer."""
    boundaries = read_boundaries(spark, data_dir)
    report = housing_costs_report(read_persons(spark, data_dir), read_dictionary(spark, data_dir), boundaries, survey, year)
    layer = attach_geometry(report, area_shapes(boundaries)).select(*REPORT_COLUMNS, "geometry")
    return write_spatial(layer, output_path(spark, "housing_costs_spatial", f"{survey}_{year}"))


def housing_costs_map_layer(spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023) -> DataFrame:
    """Housing cost report with each area's shape as a layer for desktop GIS programs, read back from its files."""
    boundaries = read_boundaries(spark, data_dir)
    report = housing_costs_report(read_persons(spark, data_dir), read_dictionary(spark, data_dir), boundaries, survey, year)
    layer = materialize(attach_geometry(report, area_shapes(boundaries)).select(*REPORT_COLUMNS, "geometry"))
    path = output_path(spark, "housing_costs_map_layer", f"{survey}_{year}", "housing_costs")
    write_layer(layer, path)
    found = read_layer(spark, path, layer.schema)
    return found.select(*REPORT_COLUMNS, wkb_summary("geometry")["vertices"].alias("vertices"), "geometry")


def housing_costs_for_states(
    spark: SparkSession,
    data_dir: str,
    states: Iterable[str] = ("06", "48"),
    survey: str = "acs1",
    year: int = 2023,
) -> DataFrame:
    """Housing cost report of the households in chosen states."""
    report = housing_costs_report(
        read_persons(spark, data_dir),
        read_dictionary(spark, data_dir),
        read_boundaries(spark, data_dir),
        survey,
        year,
        states=list(states),
    )
    return write_report(report, output_path(spark, "housing_costs_for_states", f"{survey}_{year}"))


def housing_costs_by_state(spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023) -> DataFrame:
    """Housing cost report pooled per state."""
    return housing_costs_by_state_report(
        read_persons(spark, data_dir), read_dictionary(spark, data_dir), read_boundaries(spark, data_dir), survey, year
    )


def housing_costs_national(spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023) -> DataFrame:
    """Housing cost means over every selected household of the release."""
    return housing_costs_national_report(read_persons(spark, data_dir), read_dictionary(spark, data_dir), survey, year)


def housing_costs_all_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Housing cost report per area for every release in the microdata."""
    report = housing_costs_all_releases_report(
        read_persons(spark, data_dir), read_dictionary(spark, data_dir), read_boundaries(spark, data_dir)
    )
    return write_report(report, output_path(spark, "housing_costs_all_releases"))


def housing_costs_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in running cost and value per area between the 2022 and 2023 one-year releases."""
    return housing_costs_year_change_report(read_persons(spark, data_dir), read_dictionary(spark, data_dir))


def housing_costs_revision(
    spark: SparkSession, data_dir: str, published: datetime = PUBLISHED, survey: str = "acs1", year: int = 2023
) -> DataFrame:
    """The report per area as of ``published``, as of now, and what later deliveries changed."""
    persons, dictionary = read_persons(spark, data_dir), read_dictionary(spark, data_dir)
    measures = ("sf_hh", "avg_val", "avg_total")

    def version(rows: DataFrame, name: str) -> DataFrame:
        means = cost_means(owner_households(rows, dictionary, survey, year), ["STATE", "PUMA"])
        return means.select("STATE", "PUMA", *[F.col(m).alias(f"{m}_{name}") for m in measures])

    then = version(persons.where(F.col("delivered_at") <= F.lit(published)), "published")
    both = then.join(version(persons, "now"), ["STATE", "PUMA"], "full")
    columns = []
    for m in measures:
        change = F.col(f"{m}_now") - F.col(f"{m}_published")
        columns += [f"{m}_published", f"{m}_now", change.alias(f"{m}_change")]
    return both.select("STATE", "PUMA", *columns)


def report_csv_export(spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023) -> DataFrame:
    """Housing cost report as delimited text with a header, read back with its types."""
    report = housing_costs_report(
        read_persons(spark, data_dir), read_dictionary(spark, data_dir), read_boundaries(spark, data_dir), survey, year
    )
    return write_csv(report, output_path(spark, "housing_costs_csv", f"{survey}_{year}"))
