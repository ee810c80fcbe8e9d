"""Reports that compare groups, regions, versions and years, against plain pandas and against each other."""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pytest

from microsurvey.plans import estimates, housing, living
from tests.conftest import assert_same_rows

KEY = ["level", "STATE", "STATE_NAME", "PUMA", "age_group"]


@pytest.fixture(scope="module")
def bundle(spark, small_dir):
    return living.living_report_bundle(spark, small_dir).toPandas()


def test_home_shares_add_up_and_agree_with_the_living_report(spark, small_dir, bundle):
    homes = living.homeownership_by_age_group(spark, small_dir).toPandas()
    assert_same_rows(homes[[*KEY, living.LIVES]], bundle[[*KEY, living.LIVES]])
    total = homes[list(living.HOMES)].sum(axis=1)
    assert (np.isclose(total, 1) | (total == 0)).all()
    assert (homes[[living.OWNED_HOME, living.RENTED_HOME]].sum() > 0).all()


def test_region_holds_its_areas_and_no_other_of_the_same_code(spark, small_dir, bundle):
    areas = bundle[bundle.level == "PUMA Data"]
    code = areas.groupby("PUMA").STATE.nunique().idxmax()  # a code of several states where there is one
    state = areas[areas.PUMA == code].STATE.min()
    whole = areas[areas.STATE != state].STATE.max()
    got = living.living_reports_for_region(spark, small_dir, [whole], [(state, code)]).toPandas()
    chosen = (areas.STATE == whole) | ((areas.STATE == state) & (areas.PUMA == code))
    assert_same_rows(got[got.level == "PUMA Data"], areas[chosen])
    assert set(got[got.level == "State Data"].STATE) == {whole, state}


def test_revision_by_instant(spark, small_dir):
    now = housing.housing_costs(spark, small_dir).toPandas()
    late = housing.housing_costs_revision(spark, small_dir, datetime(2100, 1, 1, tzinfo=timezone.utc)).toPandas()
    names = ["sf_hh", "avg_val", "avg_total"]
    for version in ("published", "now"):
        found = late[["STATE", "PUMA", *[f"{n}_{version}" for n in names]]]
        assert_same_rows(found.set_axis(["STATE", "PUMA", *names], axis=1), now[["STATE", "PUMA", *names]])
    early = housing.housing_costs_revision(spark, small_dir, datetime(1990, 1, 1, tzinfo=timezone.utc)).toPandas()
    assert early.sf_hh_published.isna().all() and early.sf_hh_change.isna().all() and len(early) == len(now)


def _households(spark, rows):
    """Made-up households: serial number, state, weight and the same amount for every measure."""
    columns = [src for _, src in housing.MEANS]
    data = [("acs1", 2023, serial, state, w, *[x] * len(columns)) for serial, state, w, x in rows]
    types = ", ".join(f"{c} bigint" for c in columns)
    return spark.createDataFrame(data, f"survey string, year int, SERIALNO string, STATE string, WGTP bigint, {types}")


def test_state_errors_by_hand(spark):
    households = _households(spark, [("a", "01", 1, 100), ("b", "01", 1, 200), ("c", "01", 2, None), ("d", "02", 1, 5)])
    lists = {"a": [1] * 40 + [3] * 40, "b": [1] * 79 + [None], "d": [1] * 80}
    replicates = spark.createDataFrame(
        [("acs1", 2023, k, v) for k, v in lists.items()], "survey string, year int, SERIALNO string, WGTP_REP array<bigint>"
    )
    found = {r.STATE: r for r in estimates.pooled_cost_errors(households, replicates, ["STATE"]).collect()}
    error = (4 / 80 * 40 * (150 - 125) ** 2) ** 0.5  # in half of the replicates the mean is 125
    assert (found["01"].avg_val, found["01"].avg_total) == (150, 900)
    assert found["01"].se_val == pytest.approx(error) and found["01"].se_total == pytest.approx(6 * error)
    assert found["02"].avg_val == 5 and found["02"].se_val is None  # one household shows no spread


def test_change_test_by_hand(spark):
    schema = "STATE string, avg_val double, se_val double, avg_total double, se_total double"
    before = spark.createDataFrame([("01", 100.0, 3.0, 10.0, 3.0), ("02", 1.0, None, 1.0, 1.0), ("03", 1.0, 1.0, 1.0, 1.0)], schema)
    after = spark.createDataFrame([("01", 109.0, 4.0, 18.0, 4.0), ("02", 9.0, 1.0, None, None)], schema)
    found = sorted(map(tuple, estimates.changes(before, after, ["STATE"]).collect()))
    assert found == [("01", 9.0, 5.0, True, 8.0, 5.0, False), ("02", 8.0, None, None, None, None, None)]


def test_income_by_status_against_pandas(spark, small_dir):
    persons = living.scoped_persons(living.read_persons(spark, small_dir))
    rows = living.classify(persons, living.read_dictionary(spark, small_dir))
    rows = rows.select("STATE", "age_group", "status", "PINCP", "PWGTP").toPandas()
    rows = rows[rows.PINCP.notna() & (rows.PWGTP > 0)]
    expected = []
    for key, group in rows.groupby(["STATE", "age_group"]):
        out = list(key)
        for part in (group[group.status == living.LIVES], group[group.status != living.LIVES]):
            part = part.sort_values("PINCP")
            reached = part.PINCP[2 * part.PWGTP.cumsum() >= part.PWGTP.sum()]
            mean = (part.PINCP * part.PWGTP).sum() / part.PWGTP.sum() if len(part) else None
            out += [len(part), reached.iloc[0] if len(part) else None, mean]
        expected.append(out)
    got = estimates.income_by_living_status(spark, small_dir).toPandas()
    assert_same_rows(got, pd.DataFrame(expected, columns=got.columns), rel=1e-12)
