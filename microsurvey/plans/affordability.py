"""How much of the local rental market adults who live with their parents could afford."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from microsurvey.operators.estimate import exact_sum
from microsurvey.plans.households import renter_households
from microsurvey.plans.living import LIVES, classify, scoped_persons
from microsurvey.sources.schemas import AREA
from microsurvey.sources.tables import read_dictionary, read_persons

# Rent may take this share of income, so a home needs this many monthly rents a year.
MAX_RENT_PERCENT = 30
RENTS_OF_INCOME = 12 * 100 // MAX_RENT_PERCENT


def affordable_shares(adults: DataFrame, homes: DataFrame) -> DataFrame:
    """Per area and age band: adults, mean share of homes they can afford, and the part who can afford none.

    Incomes and rents of an area are put in one order in which each income
    comes after all homes that it pays for. Both are first summed up by value,
    so what is ordered grows with the number of different amounts.
    """
    rents = homes.where("GRNTP is not null and WGTP > 0").groupBy(*AREA, (F.col("GRNTP") * RENTS_OF_INCOME).alias("income")).agg(F.sum("WGTP").alias("homes"))
    incomes = adults.groupBy(*AREA, "age_group", F.col("PINCP").alias("income")).agg(F.sum("PWGTP").alias("adults"))
    rows = rents.withColumn("kind", F.lit(0)).unionByName(incomes.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    area = Window.partitionBy(*AREA)
    upto = area.orderBy("income", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({"paid_for": F.coalesce(F.sum("homes").over(upto), F.lit(0)), "all_homes": F.sum("homes").over(area)}).where("kind = 1")
    known = F.col("income").isNotNull()
    weight = F.sum(F.when(known, F.col("adults")))
    affordable = exact_sum(F.when(known, F.col("adults") * F.col("paid_for"))).cast("double")
    none = F.sum(F.when(known & (F.col("paid_for") == 0), F.col("adults")).otherwise(0))
    has_homes = F.max("all_homes").isNotNull()
    return rows.groupBy(*AREA, "age_group").agg(
        F.coalesce(F.sum("adults"), F.lit(0)).alias("adults"),
        F.try_divide(affordable, weight.cast("double") * F.max("all_homes")).alias("affordable_share"),
        F.when(has_homes, F.try_divide(none.cast("double"), weight.cast("double"))).alias("none_affordable"),
    )


def moving_out_affordability(spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023) -> DataFrame:
    """The part of the local rental market that adults living with their parents could afford, per area and age band."""
    adults = classify(scoped_persons(read_persons(spark, data_dir), survey, year), read_dictionary(spark, data_dir))
    return affordable_shares(adults.where(F.col("status") == LIVES), renter_households(spark, data_dir, survey, year))
