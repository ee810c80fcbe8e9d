"""Missing running costs of owner households, taken from the household nearest in home value.

Donors and takers are first reduced to one row for each state, variable and home
value. The nearest donors below and above are then carried along the ordered
values, so the sorting grows with the number of different values, not with the
number of households, and no household is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from microsurvey.operators.joins import MAX_BROADCAST_CODES, bounded_broadcast
from microsurvey.plans.housing import owner_households
from microsurvey.session import materialize, output_path
from microsurvey.sinks.writers import write_report
from microsurvey.sources.tables import read_dictionary, read_persons

# Amounts that are filled, as delivered.
FILLED = ("INSP", "TAXAMT", "ELEP", "GASP", "WATP", "FULP")


def nearest_donors(amounts: DataFrame) -> DataFrame:
    """``STATE``, ``variable``, ``VALP`` of missing amounts, each with ``donor``, ``donor_VALP`` and ``value``.

    ``amounts`` has one row for each household and variable. Of donors equally
    near the one of lower home value is taken, of several with that value the
    lowest ``SERIALNO``.
    """
    key = ["STATE", "variable", "VALP"]
    donor = F.min(F.when(F.col("amount").isNotNull(), F.struct("SERIALNO", F.col("VALP").alias("value_of_home"), "amount")))
    values = amounts.where("VALP is not null").groupBy(*key).agg(donor.alias("donor"), F.count_if(F.col("amount").isNull()).alias("missing"))
    group = Window.partitionBy("STATE", "variable")
    below = F.last("donor", ignorenulls=True).over(group.orderBy("VALP").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    above = F.last("donor", ignorenulls=True).over(group.orderBy(F.desc("VALP")).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    near = values.withColumns({"below": below, "above": above}).where("missing > 0")
    further_down = F.col("VALP") - F.col("below.value_of_home") > F.col("above.value_of_home") - F.col("VALP")
    chosen = near.withColumn("donor", F.when(F.col("below").isNull() | further_down, F.col("above")).otherwise(F.col("below")))
    return chosen.select(*key, F.col("donor.SERIALNO").alias("donor"), F.col("donor.value_of_home").alias("donor_VALP"), F.col("donor.amount").alias("value"))


def filled_amounts(households: DataFrame) -> DataFrame:
    """One row for each missing amount with the donor that fills it; nulls where there is none."""
    pairs = [F.struct(F.lit(v).alias("variable"), F.col(v).alias("amount")) for v in FILLED]
    amounts = households.select("SERIALNO", "STATE", "VALP", F.inline(F.array(*pairs)))
    found = bounded_broadcast(nearest_donors(amounts), MAX_BROADCAST_CODES)
    rows = amounts.where("amount is null").join(found, ["STATE", "variable", "VALP"], "left")
    return rows.select("SERIALNO", "variable", "STATE", "VALP", "donor", "donor_VALP", "value")


def completed(households: DataFrame, filled: DataFrame) -> DataFrame:
    """Every household with its amounts, missing ones filled where possible, and the names of those in ``filled``."""
    values = filled.where("donor is not null").groupBy("SERIALNO").agg(F.map_from_entries(F.collect_list(F.struct("variable", "value"))).alias("values"))
    amounts = [F.coalesce(v, F.try_element_at("values", F.lit(v))).alias(v) for v in FILLED]
    names = F.coalesce(F.array_sort(F.map_keys("values")), F.array().cast("array<string>"))
    return households.join(values, "SERIALNO", "left").select("SERIALNO", "STATE", "PUMA", "WGTP", "VALP", *amounts, names.alias("filled"))


def missing_amounts_from_donors(spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023) -> DataFrame:
    """The donor of every missing running cost; the completed households are written beside it."""
    households = materialize(
        owner_households(read_persons(spark, data_dir), read_dictionary(spark, data_dir), survey, year).select("SERIALNO", "STATE", "PUMA", "WGTP", "VALP", *FILLED)
    )
    filled = write_report(filled_amounts(households), output_path(spark, "missing_amounts_from_donors", f"{survey}_{year}", "filled"))
    write_report(completed(households, filled), output_path(spark, "missing_amounts_from_donors", f"{survey}_{year}", "households"))
    return filled
