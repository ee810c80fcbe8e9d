"""The housing cost report as it stood after every delivery day, from one pass over the microdata.

A version of a person counts from the day it was delivered until the day of the
next one. Whenever a household receives anything, its contribution to the
report is worked out again; it counts until the household's next such day. Each
contribution is added on its first day and taken away on its last, so the
report of a day is the running sum of all changes so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from microsurvey.operators.current import first_per_key, version_order
from microsurvey.operators.decode import keep_codes
from microsurvey.plans.housing import NEEDED, OWNER_TENURE, cost_sums, finalize_costs, one_family_codes, recode_costs
from microsurvey.sources.schemas import AREA, HOUSEHOLD_KEY, PERSON_KEY
from microsurvey.sources.tables import read_dictionary, read_persons, release_filter


def household_days(persons: DataFrame) -> DataFrame:
    """Every member's current row on every day on which its household received rows.

    ``day`` is that day and ``until`` the household's next one, if any.
    """
    rows = persons.withColumn("delivered", F.to_date("delivered_at"))
    versions = first_per_key(rows, [*PERSON_KEY, "delivered"], version_order())
    person, household = Window.partitionBy(*PERSON_KEY).orderBy("delivered"), Window.partitionBy(*HOUSEHOLD_KEY)
    versions = versions.withColumns({"replaced": F.lead("delivered").over(person), "days": F.array_sort(F.collect_set("delivered").over(household))})
    valid = F.filter("days", lambda d: (d >= F.col("delivered")) & (F.col("replaced").isNull() | (d < F.col("replaced"))))
    days = versions.withColumn("day", F.explode(valid))
    return days.withColumn("until", F.get(F.filter("days", lambda d: d > F.col("day")), F.lit(0))).drop("days", "delivered", "replaced")


def report_timeline(persons: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``day``, area, weighted households, mean value and running cost of every day's report."""
    rows = persons.select(*NEEDED)
    owners = household_days(rows).where(F.col("TEN").isin(*OWNER_TENURE))
    households = recode_costs(keep_codes(first_per_key(owners, [*HOUSEHOLD_KEY, "day"], [F.col("SPORDER")]), one_family_codes(dictionary), "BLD"))
    change = F.struct(F.col("day").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign"))
    changes = households.withColumn("change", F.explode(F.array(*change))).where("change.day is not null")
    sums = cost_sums(changes.withColumns({"from_day": F.col("change.day"), "sign": F.col("change.sign")}), [*AREA, "from_day", "sign"])

    # From here on there is one row for each area and day at most.
    measures = [c for c in sums.columns if c not in (*AREA, "from_day", "sign")]
    daily = sums.groupBy(*AREA, "from_day").agg(*(F.sum(F.col(m) * F.col("sign")).alias(m) for m in measures))
    area = Window.partitionBy(*AREA).orderBy("from_day")
    so_far = area.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = daily.select(*AREA, "from_day", F.lead("from_day").over(area).alias("to_day"), *(F.sum(m).over(so_far).alias(m) for m in measures))
    days = persons.select(F.to_date("delivered_at").alias("day")).distinct()  # calendar days
    on_day = (F.col("day") >= F.col("from_day")) & (F.col("to_day").isNull() | (F.col("day") < F.col("to_day")))
    report = finalize_costs(states.where("households > 0").join(F.broadcast(days), on_day), ["day", *AREA])
    return report.select("day", *AREA, F.col("sf_hh").cast("bigint").alias("sf_hh"), "avg_val", "avg_total")


def housing_costs_timeline(spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023) -> DataFrame:
    """The housing cost report of a release after every day on which some of it was delivered."""
    return report_timeline(read_persons(spark, data_dir).where(release_filter(survey, year)), read_dictionary(spark, data_dir))
