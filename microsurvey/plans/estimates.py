"""Distribution summaries and replicate-weight standard errors.

Standard errors follow the successive-difference replicate method of the
survey: each of the 80 replicate weights gives a replicate estimate, and

    se = sqrt(4 / 80 * sum over r of (estimate_r - estimate) ** 2).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microsurvey.operators.estimate import weighted_mean
from microsurvey.operators.geography import area_names, attach_names
from microsurvey.operators.quantiles import approximate_quantiles, distinct_values, quantile_columns, quantiles_of_values
from microsurvey.operators.replicates import combined, full_estimate, replicate_means, sdr_error
from microsurvey.plans.housing import MEANS, TOTAL_TERMS, owner_households
from microsurvey.plans.living import LIVES, classify, scoped_persons
from microsurvey.functions.recode import row_total
from microsurvey.sources.schemas import HOUSEHOLD_KEY, PERSON_KEY, REPLICATE_COUNT
from microsurvey.sources.tables import (
    read_boundaries,
    read_dictionary,
    read_person_replicates,
    read_persons,
    read_replicates,
    release_filter,
)

# Probabilities of the reported quartiles and their column names.
QUARTILES = {0.25: "q25", 0.5: "q50", 0.75: "q75"}

# Standard errors that a change must exceed at 90% confidence.
CONFIDENCE_90 = 1.645


def value_quartiles(households: DataFrame) -> DataFrame:
    """Per state: households with a value and positive weight, and weighted quartiles of value."""
    values = distinct_values(households, ["STATE"], "VALP", "WGTP")
    counts = values.groupBy("STATE").agg(F.sum("__n").alias("households"))
    q = quantiles_of_values(values, ["STATE"], "VALP", list(QUARTILES))
    wide = quantile_columns(q, ["STATE"], QUARTILES)
    return counts.join(wide, ["STATE"], "inner").select("STATE", "households", *QUARTILES.values())


def cost_means(households: DataFrame, replicates: DataFrame, keys: Sequence[str], missing: Column) -> DataFrame:
    """Per ``keys`` the seven means with the full and every replicate weight, as lists."""
    lists = replicates.select(*HOUSEHOLD_KEY, "WGTP_REP", F.xxhash64("SERIALNO").alias("listed"))
    rows = households.join(lists, list(HOUSEHOLD_KEY), "left")
    return replicate_means(rows, keys, dict(MEANS), "WGTP", "WGTP_REP", missing, F.col("listed"))


def cost_standard_errors(households: DataFrame, replicates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean value and mean running cost per ``keys``, with replicate standard errors.

    A household without a replicate weight counts as 0 there. Replicates
    without an estimate are skipped; without any, the error is 0.
    """
    found = cost_means(households, replicates, keys, F.lit(0))
    found = found.withColumn("avg_total", combined(TOTAL_TERMS, row_total))
    errors = {}
    for x in ("val", "total"):
        errors[f"se_{x}"] = F.when(full_estimate(f"avg_{x}").isNotNull(), F.coalesce(sdr_error(f"avg_{x}"), F.lit(0.0)))
    found = found.withColumns(errors)
    return found.select(*keys, *(c for x in ("val", "total") for c in (full_estimate(f"avg_{x}").alias(f"avg_{x}"), f"se_{x}")))


def pooled_cost_errors(households: DataFrame, replicates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The seven means and their running-cost total per ``keys``, each with its replicate standard error.

    A household without a replicate weight keeps ``WGTP`` there. An error is
    null where it can't be estimated: without an estimate, without a replicate,
    or with fewer than two households that have replicate weights.
    """
    found = cost_means(households, replicates, keys, F.col("WGTP"))
    total = combined(TOTAL_TERMS, lambda terms: F.when(F.coalesce(*terms).isNotNull(), row_total(terms)))
    # The full total is 0 without any cost, a replicate's is null.
    full = F.array(row_total([full_estimate(t) for t in TOTAL_TERMS]))
    found = found.withColumn("avg_total", F.concat(full, F.slice(total, 2, REPLICATE_COUNT)))
    errors = {name: name.replace("avg_", "se_") for name in (*dict(MEANS), "avg_total")}
    found = found.withColumns({error: F.when(F.col("several"), sdr_error(name)) for name, error in errors.items()})
    return found.select(*keys, *(c for name, error in errors.items() for c in (full_estimate(name).alias(name), error)))


def share_standard_errors(classified: DataFrame, replicates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Living-with-parents share per ``keys`` and age band with its replicate standard error.

    A person without a replicate weight keeps ``PWGTP`` there, and replicates
    without weight are skipped. The error is null where it can't be estimated:
    without a replicate, without weight, or with fewer than two households that
    have replicate weights.
    """
    lists = replicates.select(*PERSON_KEY, "PWGTP_REP", F.xxhash64("SERIALNO").alias("household"))
    rows = classified.join(lists.dropDuplicates(list(PERSON_KEY)), list(PERSON_KEY), "left")
    band, lives = [*keys, "age_group"], F.when(F.col("status") == LIVES, 1).otherwise(0)
    found = replicate_means(rows, band, {LIVES: lives}, "PWGTP", "PWGTP_REP", F.col("PWGTP"), F.col("household"))
    share = F.coalesce(full_estimate(LIVES), F.lit(0.0))
    found = found.withColumn("se", F.when(F.col("several"), sdr_error(LIVES)))
    return found.select(*band, share.alias(LIVES), "se")


def changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Change of mean value and running cost between two results of :func:`pooled_cost_errors`.

    A change is significant when it exceeds ``CONFIDENCE_90`` standard errors.
    """
    old, new = before.alias("old"), after.alias("new")
    columns = []
    for x in ("val", "total"):
        change = F.col(f"new.avg_{x}") - F.col(f"old.avg_{x}")
        error = F.sqrt(F.pow(F.col(f"old.se_{x}"), F.lit(2.0)) + F.pow(F.col(f"new.se_{x}"), F.lit(2.0)))
        significant = F.abs(change) > F.lit(CONFIDENCE_90) * error
        columns += [change.alias(f"{x}_change"), error.alias(f"{x}_change_se"), significant.alias(f"{x}_significant")]
    return old.join(new, list(keys)).select(*keys, *columns)


def income_by_status(persons: DataFrame) -> DataFrame:
    """Persons, weighted median and mean income per state and age band: living with parents against all others."""
    group = ["STATE", "age_group", "status"]
    values = distinct_values(persons, group, "PINCP", "PWGTP")
    means = values.groupBy(*group).agg(F.sum("__n").alias("persons"), weighted_mean("PINCP", "__w").alias("mean"))
    medians = quantiles_of_values(values, group, "PINCP", [0.5]).select(*group, F.col("q").alias("median"))
    columns = []
    for name, wanted in (("with_parents", F.col("status") == LIVES), ("others", F.col("status") != LIVES)):
        columns.append(F.coalesce(F.max(F.when(wanted, F.col("persons"))), F.lit(0)).alias(f"{name}_persons"))
        columns += [F.max(F.when(wanted, F.col(c))).alias(f"{name}_{c}") for c in ("median", "mean")]
    return means.join(medians, group).groupBy("STATE", "age_group").agg(*columns)


# Jobs over a folder of stored tables.


def housing_costs_by_state_standard_errors(
    spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023
) -> DataFrame:
    """Housing cost means pooled per state with replicate-weight standard errors."""
    households = owner_households(read_persons(spark, data_dir), read_dictionary(spark, data_dir), survey, year)
    replicates = read_replicates(spark, data_dir).where(release_filter(survey, year))
    return pooled_cost_errors(households, replicates, ["STATE"])


def housing_costs_change_test(
    spark: SparkSession, data_dir: str, survey: str = "acs1", before: int = 2022, after: int = 2023
) -> DataFrame:
    """States whose mean home value or running cost changed by more than sampling error explains."""
    old, new = (housing_costs_by_state_standard_errors(spark, data_dir, survey, year) for year in (before, after))
    return changes(old, new, ["STATE"])


def income_by_living_status(spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023) -> DataFrame:
    """Income of non-student adults who live with their parents against that of all others."""
    persons = scoped_persons(read_persons(spark, data_dir), survey, year)
    return income_by_status(classify(persons, read_dictionary(spark, data_dir)))


def weighted_value_quantiles(spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023) -> DataFrame:
    """Weighted quartiles of home value per state for owner one-family households."""
    households = owner_households(read_persons(spark, data_dir), read_dictionary(spark, data_dir), survey, year)
    return value_quartiles(households)


def approx_value_quantiles(spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023) -> DataFrame:
    """Quartiles of home value per state for quick summaries: weighted ranks are within 1% of the state's total."""
    households = owner_households(read_persons(spark, data_dir), read_dictionary(spark, data_dir), survey, year)
    found = approximate_quantiles(households, ["STATE"], "VALP", "WGTP", QUARTILES)
    return found.withColumnRenamed("n", "households")


def housing_costs_standard_errors(
    spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023
) -> DataFrame:
    """Per-area mean value and running cost with replicate-weight standard errors."""
    households = owner_households(read_persons(spark, data_dir), read_dictionary(spark, data_dir), survey, year)
    replicates = read_replicates(spark, data_dir).where(release_filter(survey, year))
    return cost_standard_errors(households, replicates, ["STATE", "PUMA"])


def _classified(spark: SparkSession, data_dir: str, survey: str, year: int) -> tuple[DataFrame, DataFrame]:
    persons = scoped_persons(read_persons(spark, data_dir), survey, year)
    replicates = read_person_replicates(spark, data_dir).where(release_filter(survey, year))
    return classify(persons, read_dictionary(spark, data_dir)), replicates


def living_standard_errors(spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023) -> DataFrame:
    """Per-area living-with-parents shares with replicate-weight standard errors."""
    return share_standard_errors(*_classified(spark, data_dir, survey, year), ["STATE", "PUMA"])


def living_by_state_standard_errors(
    spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023
) -> DataFrame:
    """Per-state living-with-parents shares with replicate-weight standard errors."""
    persons, replicates = _classified(spark, data_dir, survey, year)
    named = attach_names(persons, area_names(read_boundaries(spark, data_dir)))
    return share_standard_errors(named, replicates, ["STATE_NAME", "STATE"])
