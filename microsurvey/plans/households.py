"""Person-to-household reductions, weighted populations and replicate weights."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from microsurvey.functions.recode import annualize_cost, recode_sentinel, row_total
from microsurvey.operators.current import current_rows, first_member, households_with_members
from microsurvey.operators.decode import decode_labels
from microsurvey.operators.estimate import group_mean_on_rows, weighted_count, weighted_mean
from microsurvey.operators.geography import area_names, attach_names
from microsurvey.plans.housing import ELEP_NO_CHARGE, FULP_NO_CHARGE, GASP_NO_CHARGE, OWNER_TENURE, WATP_NO_CHARGE
from microsurvey.session import output_path
from microsurvey.sinks.current_table import ROWS_PER_COMMIT, apply_deliveries
from microsurvey.sources.schemas import HOUSEHOLD_FIELDS, HOUSEHOLD_KEY, PERSON_KEY, REPLICATE_COUNT
from microsurvey.sources.tables import (
    read_boundaries,
    read_dictionary,
    read_person_replicates,
    read_persons,
    read_replicates,
    release_filter,
)

VERSION = ("delivered_at", "batch_id")

# Columns of the merged current table as reported.
MERGED_COLUMNS = (
    "SERIALNO", "SPORDER", "survey", "year", "STATE", "PUMA", "WGTP", "PWGTP", "TEN", "BLD", "VALP", "AGEP",
    "RELSHIPP", "batch_id", "delivered_at",
)

# Tenure code of households that pay rent.
RENTED = "3"
# Owners whose running costs exceed this share of their income are burdened.
BURDEN_PERCENT = 30

# Population levels of the roll-up, finest first.
LEVELS = (("PUMA", ("survey", "year", "STATE", "PUMA")), ("State", ("survey", "year", "STATE")), ("National", ("survey", "year")))

# Replicate coverage issues.
NO_REPLICATES, NO_PERSONS, BAD_LENGTH = "no_replicates", "no_persons", "bad_length"


def households(current: DataFrame) -> DataFrame:
    """One row per household: member count and the first member's household fields."""
    return households_with_members(current, HOUSEHOLD_FIELDS)


def annual_costs(hh: DataFrame, *more: str) -> DataFrame:
    """Annual running costs of each household, sentinels recoded, with their total; ``more`` columns come first."""
    costs = hh.select(
        *more,
        "SERIALNO",
        "STATE",
        "PUMA",
        F.col("INSP").alias("ins"),
        F.col("TAXAMT").alias("tax"),
        annualize_cost("ELEP", ELEP_NO_CHARGE).alias("elec"),
        recode_sentinel("WATP", WATP_NO_CHARGE).alias("wat"),
        annualize_cost("GASP", GASP_NO_CHARGE).alias("gas"),
        recode_sentinel("FULP", FULP_NO_CHARGE).alias("fuel"),
    )
    return costs.withColumn("total", row_total(["ins", "tax", "elec", "wat", "gas", "fuel"], as_double=False))


def population_by_area(current: DataFrame) -> DataFrame:
    """Persons, person weight, households and household weight per release and area.

    One chain over the current rows: persons are reduced per (area,
    household), which also counts distinct households without a distinct
    aggregate; a window over each household's (few) area rows marks the area
    of its first member, which alone carries the household weight; a last
    small aggregation gives the area totals.
    """
    area = ["survey", "year", "STATE", "PUMA"]
    per_hh = current.groupBy(*area, "SERIALNO").agg(
        F.count(F.lit(1)).alias("persons"),
        F.sum("PWGTP").alias("person_weight"),
        F.min("SPORDER").alias("__first"),
        F.min_by("WGTP", "SPORDER").alias("__first_wgtp"),
    )
    household = Window.partitionBy("survey", "year", "SERIALNO")
    per_hh = per_hh.withColumn(
        "__hh_weight",
        F.when(F.col("__first") == F.min("__first").over(household), F.col("__first_wgtp")),
    )
    return per_hh.groupBy(*area).agg(
        F.sum("persons").alias("persons"),
        weighted_count("person_weight").alias("person_weight"),
        F.count(F.lit(1)).alias("households"),
        weighted_count("__hh_weight").alias("household_weight"),
    )


def rollup(current: DataFrame) -> DataFrame:
    """Person counts and weights per area, state and release, with the level named.

    The area level is aggregated from the microdata once; state and national
    levels are grouping sets over that small result, so they add no pass over
    the persons and sum to the same totals by construction.
    """
    area = current.groupBy("survey", "year", "STATE", "PUMA").agg(
        F.count(F.lit(1)).alias("persons"), weighted_count("PWGTP").alias("person_weight")
    )
    sets = [list(keys) for _, keys in LEVELS]
    levels = area.groupingSets(sets, "survey", "year", "STATE", "PUMA").agg(
        F.sum("persons").alias("persons"),
        F.sum("person_weight").alias("person_weight"),
        F.grouping_id().alias("__gid"),
    )
    # grouping_id bits, highest first: survey, year, STATE, PUMA (1 = rolled up).
    level = F.when(F.col("__gid") == 0, F.lit("PUMA")).when(F.col("__gid") == 1, F.lit("State")).otherwise(F.lit("National"))
    return levels.select(level.alias("level"), "survey", "year", "STATE", "PUMA", "persons", "person_weight")


def attach_replicates(persons: DataFrame, replicates: DataFrame) -> DataFrame:
    """Add the household's list of replicate weights (null when it has none)."""
    return persons.join(replicates.select(*HOUSEHOLD_KEY, "WGTP_REP"), list(HOUSEHOLD_KEY), "left")


def replicate_issues(current: DataFrame, replicates: DataFrame, count: int = REPLICATE_COUNT) -> DataFrame:
    """Households without replicate weights, orphaned replicate rows and malformed lists.

    Both sides are tagged and unioned, then grouped by household key: one
    shuffle with partial aggregation instead of a two-sided outer join.
    """
    hh = current.select(*HOUSEHOLD_KEY).withColumns(
        {"__p": F.lit(1), "__r": F.lit(0), "__bad": F.lit(0)}
    )
    reps = F.col("WGTP_REP")
    bad = reps.isNull() | (F.size(reps) != F.lit(count)) | F.exists(reps, lambda x: x.isNull())
    rp = replicates.select(
        *HOUSEHOLD_KEY, F.lit(0).alias("__p"), F.lit(1).alias("__r"), F.when(bad, 1).otherwise(0).alias("__bad")
    )
    per_key = hh.unionByName(rp).groupBy(*HOUSEHOLD_KEY).agg(
        F.max("__p").alias("__p"), F.max("__r").alias("__r"), F.max("__bad").alias("__bad")
    )
    issues = F.array_compact(
        F.array(
            F.when((F.col("__p") == 1) & (F.col("__r") == 0), F.lit(NO_REPLICATES)),
            F.when((F.col("__p") == 0) & (F.col("__r") == 1), F.lit(NO_PERSONS)),
            F.when(F.col("__bad") == 1, F.lit(BAD_LENGTH)),
        )
    )
    return per_key.select(*HOUSEHOLD_KEY, F.explode(issues).alias("issue"))


def store_name(data_dir: str) -> str:
    """Stable folder name of the current-person store built from ``data_dir``."""
    return "src-" + hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


# Jobs over a folder of stored tables.


def persons_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every delivery into the stored current-person table and return it."""
    # The store's layout is part of its folder name, so a store written with
    # another layout is never mixed in.
    store = output_path(spark, "persons_current", "whole_and_later", store_name(data_dir))
    return apply_deliveries(read_persons(spark, data_dir), store)


def persons_incremental_merge(
    spark: SparkSession, data_dir: str, rows_per_commit: int = ROWS_PER_COMMIT
) -> DataFrame:
    """Apply deliveries in order to a stored table of their own; main columns of the current persons.

    May be stopped at any time and run again: deliveries already applied are skipped.
    """
    store = output_path(spark, "persons_incremental_merge", "whole_and_later", store_name(data_dir))
    return apply_deliveries(read_persons(spark, data_dir), store, rows_per_commit).select(*MERGED_COLUMNS)


def decode_labels_job(spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023) -> DataFrame:
    """Tenure, building and relationship codes of current persons with their labels."""
    persons = read_persons(spark, data_dir).select(*PERSON_KEY, "TEN", "BLD", "RELSHIPP", *VERSION)
    current = current_rows(persons.where(release_filter(survey, year)))
    decoded = decode_labels(current, read_dictionary(spark, data_dir), ["TEN", "BLD", "RELSHIPP"])
    return decoded.select("SERIALNO", "SPORDER", "TEN", "TEN_label", "BLD", "BLD_label", "RELSHIPP", "RELSHIPP_label")


def households_first_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per household of every release: member count and first member's fields."""
    persons = read_persons(spark, data_dir).select(*PERSON_KEY, *HOUSEHOLD_FIELDS, *VERSION)
    return households(current_rows(persons))


def household_annual_costs(spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023) -> DataFrame:
    """Annual running costs per housing-unit household of a release."""
    persons = read_persons(spark, data_dir).select(*PERSON_KEY, *HOUSEHOLD_FIELDS, *VERSION)
    hh = households(current_rows(persons.where(release_filter(survey, year))))
    return annual_costs(hh.where(F.col("TYPEHUGQ") == F.lit("1")))


def household_mean_age(spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023) -> DataFrame:
    """Household means of person age and householder age on every member row."""
    persons = read_persons(spark, data_dir).select(*PERSON_KEY, "AGEP", "HHLDRAGEP", *VERSION)
    current = current_rows(persons.where(release_filter(survey, year)))
    with_means = group_mean_on_rows(
        current, {"hh_mean_age": "AGEP", "hh_mean_hhldragep": "HHLDRAGEP"}, ["SERIALNO"]
    )
    return with_means.select("SERIALNO", "SPORDER", "AGEP", "hh_mean_age", "hh_mean_hhldragep")


def weighted_population_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated persons and households per release and area."""
    persons = read_persons(spark, data_dir).select(*PERSON_KEY, "STATE", "PUMA", "PWGTP", "WGTP", *VERSION)
    return population_by_area(current_rows(persons))


def population_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person weight totals at area, state and national level in one table."""
    persons = read_persons(spark, data_dir).select(*PERSON_KEY, "STATE", "PUMA", "PWGTP", *VERSION)
    return rollup(current_rows(persons))


def approx_household_counts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct households per release and area (HyperLogLog++, 1% error)."""
    persons = read_persons(spark, data_dir)
    return persons.groupBy("survey", "year", "STATE", "PUMA").agg(
        F.approx_count_distinct("SERIALNO", rsd=rsd).alias("households")
    )


def replicate_weights_attach(spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023) -> DataFrame:
    """Current persons of a release with their household's 80 replicate weights."""
    persons = read_persons(spark, data_dir).select(*PERSON_KEY, "WGTP", "PWGTP", *VERSION)
    current = current_rows(persons.where(release_filter(survey, year)))
    replicates = read_replicates(spark, data_dir).where(release_filter(survey, year))
    return attach_replicates(current, replicates).select("SERIALNO", "SPORDER", "WGTP", "PWGTP", "WGTP_REP")


def replicate_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households and replicate rows that do not pair up one to one, or malformed lists."""
    persons = read_persons(spark, data_dir).select(*PERSON_KEY, *VERSION)
    return replicate_issues(current_rows(persons), read_replicates(spark, data_dir))


def microdata_with_both_weights(spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023) -> DataFrame:
    """Current persons of a release with their household's and their own replicate weights."""
    release = release_filter(survey, year)
    persons = read_persons(spark, data_dir).select(*PERSON_KEY, "STATE", "PUMA", "WGTP", "PWGTP", *VERSION)
    rows = attach_replicates(current_rows(persons.where(release)), read_replicates(spark, data_dir).where(release))
    own = read_person_replicates(spark, data_dir).where(release)
    columns = ["SERIALNO", "SPORDER", "STATE", "PUMA", "WGTP", "PWGTP", "WGTP_REP", "PWGTP_REP"]
    return rows.join(own, list(PERSON_KEY), "left").select(*columns)


def _first_members(spark: SparkSession, data_dir: str, survey: str, year: int, *fields: str) -> DataFrame:
    columns = dict.fromkeys([*PERSON_KEY, *HOUSEHOLD_FIELDS, *fields, *VERSION])
    return first_member(current_rows(read_persons(spark, data_dir).select(*columns).where(release_filter(survey, year))))


def renter_households(spark: SparkSession, data_dir: str, survey: str, year: int) -> DataFrame:
    """First members of the households that pay rent."""
    return _first_members(spark, data_dir, survey, year, "GRNTP", "GRPIP").where(F.col("TEN") == RENTED)


def renter_gross_rent(spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023) -> DataFrame:
    """Weighted mean gross rent, and rent as a share of income, of renter households per area."""
    report = renter_households(spark, data_dir, survey, year).groupBy("STATE", "PUMA").agg(
        weighted_count("WGTP").alias("renter_hh"),
        weighted_mean("GRNTP", "WGTP").alias("avg_rent"),
        weighted_mean("GRPIP", "WGTP").alias("avg_rent_pct"),
    )
    named = attach_names(report, area_names(read_boundaries(spark, data_dir)))
    return named.select("STATE", "STATE_NAME", "PUMA", "PUMA_NAME", "renter_hh", "avg_rent", "avg_rent_pct")


def owner_cost_burden(spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023) -> DataFrame:
    """Weighted share of owner households whose running costs exceed 30% of their income, per area."""
    owners = _first_members(spark, data_dir, survey, year, "HINCP").where(F.col("TEN").isin(*OWNER_TENURE))
    owners = owners.where((F.col("TYPEHUGQ") == "1") & F.col("HINCP").isNotNull())
    burdened = F.col("total") * 100 > F.col("HINCP") * BURDEN_PERCENT
    report = annual_costs(owners, "WGTP", "HINCP").groupBy("STATE", "PUMA").agg(
        weighted_count("WGTP").alias("owner_hh"), weighted_count(F.when(burdened, F.col("WGTP"))).alias("burdened_hh")
    )
    share = F.try_divide(F.col("burdened_hh").cast("double"), F.col("owner_hh").cast("double"))
    named = attach_names(report.withColumn("burden_share", share), area_names(read_boundaries(spark, data_dir)))
    return named.select("STATE", "STATE_NAME", "PUMA", "PUMA_NAME", "owner_hh", "burdened_hh", "burden_share")
