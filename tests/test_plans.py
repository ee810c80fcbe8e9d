"""Physical plans: filters reach the scan, small sides are broadcast, no row-at-a-time Python."""

from __future__ import annotations

import contextlib
import io
import tempfile

from pyspark.sql import functions as F

from microsurvey.operators.current import current_rows_where
from microsurvey.plans import catalogue, estimates, households, housing, living, quality
from microsurvey.sinks.current_table import apply_deliveries, log_record, merged_rows, read_current
from microsurvey.sources.tables import read_boundaries, read_dictionary, read_persons


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_housing_plan(spark, small_dir):
    report = housing.housing_costs_report(
        read_persons(spark, small_dir), read_dictionary(spark, small_dir), read_boundaries(spark, small_dir)
    )
    plan = plan_of(report)
    assert "EqualTo(survey,acs1)" in plan and "EqualTo(year,2023)" in plan
    # Only the columns the report needs are read from the microdata.
    scan = next(line for line in plan.splitlines() if line.startswith("ReadSchema: struct<SERIALNO"))
    for unused in ("PINCP", "HINCP", "RELSHIPP", "CONP", "SMOCP"):
        assert unused not in scan
    assert "WindowGroupLimit" in plan  # versions reduced before the shuffle
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_replicates_add_no_rows(spark, small_dir):
    for job in (estimates.housing_costs_standard_errors, estimates.living_standard_errors):
        assert "Generate" not in plan_of(job(spark, small_dir))


def test_extract_pushes_state_and_variable_filters(spark, small_dir):
    plan = plan_of(catalogue.microdata_extract(spark, small_dir))
    assert "In(STATE, [06,48])" in plan
    assert "In(TEN, [1,2])" in plan
    assert "GreaterThanOrEqual(AGEP,18)" in plan and "LessThanOrEqual(AGEP,64)" in plan


def test_living_reports_scan_once(spark, small_dir):
    plan = plan_of(living.living_by_state(spark, small_dir))
    assert len([line for line in plan.splitlines() if line.startswith("Location") and "acs_persons" in line]) == 1
    assert "BatchEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_filtered_current_rows_shuffle_once(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        persons = read_persons(spark, small_dir)
        plan = plan_of(current_rows_where(persons, F.col("STATE") == "06", release=F.col("year") == 2023))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len([line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning")]) == 1
    assert "EqualTo(STATE,06)" in plan and "Join" not in plan


def test_geometry_check_uses_arrow_batches(spark, small_dir):
    plan = plan_of(quality.boundary_geometry_check(spark, small_dir))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_stored_rows_are_read_for_wanted_releases_only(spark, small_dir):
    store = tempfile.mkdtemp(prefix="current-")
    persons = read_persons(spark, small_dir)
    apply_deliveries(persons, store)
    plan = plan_of(read_current(spark, store, persons.where("survey = 'acs1' and year = 2023")))
    scan = next(line for line in plan.splitlines() if line.startswith("PartitionFilters:"))
    assert "= acs1)" in scan and "= 2023)" in scan and "commit" in scan and "2022" not in scan


def test_merged_rows_are_shuffled_before_they_are_sorted(spark, small_dir):
    persons = read_persons(spark, small_dir)
    plan = plan_of(merged_rows(persons.limit(0), persons)).split("\n\n")[0]  # the tree, last step first
    assert plan.count("Exchange") == 1 and plan.rindex("Sort") < plan.index("Exchange")


def test_the_log_is_joined_in_one_partition(spark):
    due = spark.createDataFrame([("acs1", 2023, i, 1) for i in range(40)], "survey string, year int, batch_id long, rows long")
    releases = spark.createDataFrame([("acs1", 2023, True)], "survey string, year int, whole boolean")
    record = log_record(due.repartition(40), releases)
    plan = plan_of(record)
    assert plan.index("BroadcastHashJoin") < plan.index("Coalesce")  # parents come first
    assert record.rdd.getNumPartitions() == 1 and record.count() == 40


def test_household_means_and_repeats_read_few_columns(spark, small_dir):
    for job, unused in ((quality.duplicate_rows_report, "AGEP"), (households.household_mean_age, "VALP")):
        plan = plan_of(job(spark, small_dir))
        assert plan.count("ReadSchema") == 1 and unused not in plan and "Join" not in plan
