"""Writers and the stored current-person table."""

from __future__ import annotations

import tempfile
from datetime import datetime

from pyspark.sql import Row
from pyspark.sql import functions as F
from microsurvey.operators.current import current_rows
from microsurvey.plans import households
from microsurvey.session import output_path
from microsurvey.sinks import current_table
from microsurvey.sinks.current_table import apply_deliveries, read_current, read_log
from microsurvey.sources import ingest
from microsurvey.sources.schemas import PERSONS


def _row(serial, sporder, batch, when, agep):
    full = {f: None for f in PERSONS.fieldNames()}
    full.update(SERIALNO=serial, SPORDER=sporder, survey="acs1", year=2023, STATE="01", PUMA="00100", WGTP=1,
                PWGTP=1, batch_id=batch, delivered_at=when, AGEP=agep)
    return Row(**full)


def _deliveries(spark):
    """Made-up deliveries: a person, a correction with a new person, and a late row older than both."""
    rows = [
        _row("a", 1, 1, datetime(2023, 1, 1), 30), _row("a", 1, 1, datetime(2023, 1, 1), 30),
        _row("a", 1, 2, datetime(2023, 5, 1), 31), _row("b", 1, 2, datetime(2023, 5, 1), 9),
        _row("b", 1, 3, datetime(2022, 5, 1), 8), _row("c", 1, 3, datetime(2022, 5, 1), 50),
    ]
    return spark.createDataFrame(rows, PERSONS)


CURRENT = [("a", 31), ("b", 9), ("c", 50)]


def _ages(df):
    return sorted((r.SERIALNO, r.AGEP) for r in df.collect())


def test_each_delivery_is_applied_once_in_order(spark):
    persons, store = _deliveries(spark), tempfile.mkdtemp(prefix="store-")
    assert _ages(apply_deliveries(persons.where("batch_id = 1"), store, rows_per_commit=1)) == [("a", 30)]
    current = apply_deliveries(persons, store, rows_per_commit=1)
    assert _ages(current) == CURRENT and current.columns == PERSONS.fieldNames()
    log = sorted((r["commit"], r.batch_id, r["rows"]) for r in read_log(spark, store).collect())
    assert log == [(1, 1, 2), (2, 3, 2), (3, 2, 2)]
    assert _ages(spark.read.parquet(f"{store}/rows/commit=3/whole=true")) == CURRENT  # one stored row per person
    assert _ages(apply_deliveries(persons, store)) == CURRENT
    assert read_log(spark, store).count() == 3  # nothing was left to apply


def test_each_commit_has_one_log_file(spark, small_dir):
    households.persons_incremental_merge(spark, small_dir, rows_per_commit=500)
    store = output_path(spark, "persons_incremental_merge", "whole_and_later", households.store_name(small_dir))
    files = read_log(spark, store).select("commit", F.input_file_name().alias("file")).distinct().groupBy("commit").count()
    assert files.count() > 1 and {r["count"] for r in files.collect()} == {1}


def test_persons_with_very_many_copies_are_merged_alike(spark, monkeypatch):
    monkeypatch.setattr(current_table, "CROWDED_ROWS", 20)
    # Made-up deliveries: one person 50 times in each of two, others once or twice.
    rows = [_row("many", 1, b, datetime(2023, b, 1), 30 + b) for b in (1, 2) for _ in range(50)]
    rows += [_row(f"h{i}", 1, b, datetime(2023, b, 1), b) for b in (1, 2) for i in range(9 * b)]
    stored = spark.createDataFrame([_row("many", 1, 3, datetime(2023, 3, 1), 40), _row("h1", 1, 0, datetime(2022, 1, 1), 0)], PERSONS)
    delivered = spark.createDataFrame(rows, PERSONS)
    merged = current_table.merged_rows(stored, delivered)
    assert merged.columns == PERSONS.fieldNames()
    assert _ages(merged) == _ages(current_rows(stored.unionByName(delivered))) == sorted([("many", 40), *((f"h{i}", 2) for i in range(18))])


def test_a_commit_stopped_before_its_log_is_replaced(spark):
    persons, store = _deliveries(spark), tempfile.mkdtemp(prefix="store-")
    apply_deliveries(persons.where("batch_id = 1"), store)
    persons.where("batch_id = 2").drop("survey", "year").write.parquet(f"{store}/rows/commit=2/whole=false/survey=acs1/year=2023")
    assert _ages(read_current(spark, store)) == [("a", 30)]
    assert _ages(apply_deliveries(persons, store)) == CURRENT


def test_a_delivery_that_has_grown_is_applied_again(spark):
    persons, store = _deliveries(spark), tempfile.mkdtemp(prefix="store-")
    apply_deliveries(persons.where("SERIALNO != 'c'"), store)
    assert _ages(apply_deliveries(persons, store)) == CURRENT


def test_small_deliveries_leave_stored_rows_alone(spark):
    store = tempfile.mkdtemp(prefix="store-")
    # Made-up deliveries: a large one, then corrections, new persons and an outdated row.
    rows = [_row(f"h{i}", 1, 1, datetime(2023, 1, 1), 30) for i in range(60)]
    rows += [_row("h1", 1, 2, datetime(2023, 2, 1), 31), _row("x", 1, 2, datetime(2023, 2, 1), 5)]
    rows += [_row("h1", 1, 3, datetime(2023, 3, 1), 32), _row("h2", 1, 3, datetime(2022, 3, 1), 99)]
    rows += [_row(f"y{i}", 1, 4, datetime(2023, 4, 1), 40) for i in range(9)]
    persons = spark.createDataFrame(rows, PERSONS)
    expected = {f"h{i}": 30 for i in range(60)}
    for batch, more in ((1, {}), (2, {"h1": 31, "x": 5}), (3, {"h1": 32}), (4, {f"y{i}": 40 for i in range(9)})):
        current = apply_deliveries(persons.where(F.col("batch_id") <= batch), store, rows_per_commit=1)
        expected |= more
        assert dict(_ages(current)) == expected and current.count() == len(expected)
        number = max(r["commit"] for r in read_log(spark, store).collect())
        written = spark.read.parquet(f"{store}/rows").where(F.col("commit") == number)
        assert written.count() == (len(expected) if batch in (1, 4) else 2)
        assert {r.whole == "true" for r in written.select("whole").distinct().collect()} == {batch in (1, 4)}


def test_ingest_keeps_bad_rows_as_delivered(spark):
    good = _row("a", 1, 1, datetime(2023, 1, 1), 30)
    bad = Row(**{**_row("b", 1, 7, datetime(2023, 1, 1), 120).asDict(), "STATE": ""})
    persons = spark.createDataFrame([good, good, bad], PERSONS)
    deliveries = spark.createDataFrame([(1,)], "batch_id bigint")
    path = tempfile.mkdtemp(prefix="ingest-") + "/stored"
    for _ in range(2):  # a second run stores the same rows
        counts = ingest.ingest(persons, deliveries, path)
        assert sorted(map(tuple, counts.collect())) == [("acs1", 2023, "", "quarantined", 1), ("acs1", 2023, "01", "accepted", 1)]
        assert ingest.read_accepted(spark, path).collect() == persons.limit(1).collect()
        (row,) = ingest.read_quarantined(spark, path).collect()
        assert (row.STATE, row.AGEP, row.failed_checks) == ("", 120, ["STATE", "AGEP", "batch_id"])
