"""Small hand-computed cases: households and persons whose answers are worked out by hand.

The rows are made up for the test. Each case is written as a folder of
stored tables, so the jobs run exactly as they do on delivered data.
"""

from __future__ import annotations

import tempfile
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import Row

from microsurvey.plans import housing, living
from microsurvey.sources.schemas import BOUNDARIES, DELIVERIES, DICTIONARY, PERSONS, REPLICATES
from tests.conftest import assert_same_rows

DELIVERED = datetime(2024, 1, 1)

# Catalogue rows: (var_code, code, label).
CATALOGUE = [
    ("TEN", "1", "Owned with mortgage"),
    ("TEN", "2", "Owned free and clear"),
    ("TEN", "3", "Rented"),
    ("BLD", "02", "One-family house detached"),
    ("BLD", "03", "One-family house attached"),
    ("BLD", "05", "3-4 apartments"),
    ("RELSHIPP", "20", "Reference person"),
    ("RELSHIPP", "25", "Biological son or daughter"),
    ("RELSHIPP", "26", "Adopted son or daughter"),
    ("RELSHIPP", "30", "Grandchild"),
    ("RELSHIPP", "32", "Son-in-law or daughter-in-law"),
]

# Boundaries: (state, area, state name, area name).
AREAS = [
    ("01", "00100", "Alpha", "North PUMA"),
    ("01", "00200", "Alpha", "South PUMA"),
    ("02", "00100", "Beta", "East PUMA & West PUMA"),
    ("02", "00500", "Beta", "Empty PUMA"),
]


def _write_tables(spark, persons: list[dict]) -> str:
    folder = tempfile.mkdtemp(prefix="microsurvey-case-")
    rows = []
    for p in persons:
        full = {f: None for f in PERSONS.fieldNames()}
        full.update(survey="acs1", year=2023, batch_id=1, delivered_at=DELIVERED)
        full.update(p)
        rows.append(Row(**full))
    spark.createDataFrame(rows, PERSONS).write.parquet(f"{folder}/acs_persons.parquet")
    catalogue = []
    n = 0
    # A second release with the same codes shows that labels come from the row's own release.
    for survey, year in (("acs1", 2023), ("acs5", 2023)):
        for var, code, label in CATALOGUE:
            n += 1
            catalogue.append(
                Row(survey=survey, year=year, var_code=var, var_label=var, data_type="chr", level="housing",
                    val_min=code, val_max=code, val_label=label, recode=True, val_length=len(code), val_na=None,
                    row_id=n)
            )
    spark.createDataFrame(catalogue, DICTIONARY).write.parquet(f"{folder}/var_dictionary.parquet")
    areas = [
        Row(GEOID20=s + p, STATEFP20=s, PUMACE20=p, ST_NAME20=sn, NAMELSAD20=pn, geometry=bytes([1, len(pn)]))
        for s, p, sn, pn in AREAS
    ]
    spark.createDataFrame(areas, BOUNDARIES).write.parquet(f"{folder}/area_boundaries.parquet")
    spark.createDataFrame([], DELIVERIES).write.parquet(f"{folder}/deliveries.parquet")
    spark.createDataFrame([], REPLICATES).write.parquet(f"{folder}/housing_replicates.parquet")
    return folder


def _h(serial, sporder, state, puma, ten, bld, wgtp, valp, insp, tax, elep, watp, gasp, fulp):
    return dict(SERIALNO=serial, SPORDER=sporder, STATE=state, PUMA=puma, TEN=ten, BLD=bld, WGTP=wgtp, PWGTP=1,
                VALP=valp, INSP=insp, TAXAMT=tax, ELEP=elep, WATP=watp, GASP=gasp, FULP=fulp)


HOUSEHOLDS = [
    _h("h1", 1, "01", "00100", "1", "02", 10, 300000, 1000, 4000, 100, 600, 50, 2),  # ordinary household
    _h("h1", 2, "01", "00100", "1", "02", 10, 300000, 1000, 4000, 100, 600, 50, 2),  # second member not counted
    _h("h2", 1, "01", "00100", "2", "03", 30, 500000, None, 6000, 2, 2, 3, 800),  # sentinels, a missing value
    _h("h3", 1, "01", "00100", "3", "02", 99, 900000, 900, 900, 90, 90, 90, 90),  # renter excluded
    _h("h4", 1, "01", "00100", "1", "05", 99, 900000, 900, 900, 90, 90, 90, 90),  # apartment excluded
    _h("h5", 1, "02", "00100", "1", "02", 5, 200000, None, 2000, 3, 3, 2, 3),  # sentinels per column
    _h("h6", 1, "02", "00200", "1", "02", 0, 100000, 500, 1000, 10, 10, 10, 10),  # zero weight, no boundary
    _h("h7", 1, "02", "00300", "1", "02", None, 100000, None, 1000, 10, 10, 10, 10),  # missing weight
    _h("h8", 1, "02", "00300", "1", "02", 4, 100000, 500, 1000, 10, 10, 10, 10),  # shares an area with h7
    # An older version of h8 from an earlier delivery is replaced by the row above.
    dict(_h("h8", 1, "02", "00300", "1", "02", 4, 1, 1, 1, 1, 1, 1, 1), batch_id=0, delivered_at=datetime(2023, 6, 1)),
    # A copy of h1's first member in the same delivery changes nothing.
    _h("h1", 1, "01", "00100", "1", "02", 10, 300000, 1000, 4000, 100, 600, 50, 2),
]

EXPECTED_COSTS = pd.DataFrame(
    [
        ("01", "Alpha", "00100", "North", 40, 450000.0, 1000.0, 5500.0, 300.0, 150.0, 150.0, 600.0, 7700.0),
        ("02", "Beta", "00100", "East & West PUMA", 5, 200000.0, None, 2000.0, 36.0, 3.0, 24.0, 3.0, 2066.0),
        ("02", None, "00200", None, 0, None, None, None, None, None, None, None, 0.0),
        ("02", None, "00300", None, 4, None, 500.0, None, None, None, None, None, 500.0),
    ],
    columns=list(housing.REPORT_COLUMNS),
)


def _p(serial, sporder, state, puma, typ, sch, agep, rel, pwgtp):
    return dict(SERIALNO=serial, SPORDER=sporder, STATE=state, PUMA=puma, TYPEHUGQ=typ, SCH=sch, AGEP=agep,
                RELSHIPP=rel, PWGTP=pwgtp, WGTP=1)


PERSONS_B = [
    _p("p1", 1, "01", "00100", "1", "1", 55, "20", 20),  # householder
    _p("p1", 2, "01", "00100", "1", "1", 24, "25", 10),  # child at the top of a band
    _p("p1", 3, "01", "00100", "1", "2", 20, "25", 99),  # student excluded
    _p("p1", 4, "01", "00100", "1", "1", 17, "25", 99),  # minor excluded
    _p("p2", 1, "01", "00100", "1", "1", 18, "20", 30),  # bottom of a band
    _p("p3", 2, "01", "00200", "1", "1", 19, "26", 60),  # second area in the state
    _p("p4", 2, "01", "00900", "1", "1", 24, "30", 40),  # grandchild, no boundary
    _p("p5", 2, "02", "00100", "1", "1", 25, None, 8),  # missing relationship
    _p("p5", 3, "02", "00100", "1", "1", 70, "32", 0),  # zero weight
    _p("p6", 1, "02", "00100", "2", "1", 30, "37", 99),  # group quarters excluded
    _p("p7", 1, "02", "00100", "1", "1", 22, "20", 20),  # same area code in another state
]


@pytest.fixture(scope="module")
def case_a(spark):
    return _write_tables(spark, HOUSEHOLDS)


@pytest.fixture(scope="module")
def case_b(spark):
    return _write_tables(spark, PERSONS_B)


def test_housing_costs_by_hand(spark, case_a):
    assert_same_rows(housing.housing_costs(spark, case_a).toPandas(), EXPECTED_COSTS)


def test_a_household_counts_in_the_state_of_its_first_member(spark):
    second = _h("h1", 2, "06", "00100", "1", "02", 10, 300000, 1000, 4000, 100, 600, 50, 2)
    folder = _write_tables(spark, [dict(second, SPORDER=1, STATE="01"), second, dict(second, SERIALNO="h2", SPORDER=1)])
    found = housing.housing_costs_for_states(spark, folder, states=["06"]).collect()
    assert [(r.STATE, r.sf_hh) for r in found] == [("06", 10)]
    assert [r.sf_hh for r in housing.housing_costs_for_states(spark, folder, states=["01"]).collect()] == [10]


def test_housing_costs_csv_round_trip_by_hand(spark, case_a):
    assert_same_rows(housing.report_csv_export(spark, case_a).toPandas(), EXPECTED_COSTS)


def test_living_by_puma_by_hand(spark, case_b):
    expected = pd.DataFrame(
        [
            ("North", "00100", "Alpha", "01", "18_24", 0.75, 0.25),
            ("North", "00100", "Alpha", "01", "50s", 1.0, 0.0),
            ("South", "00200", "Alpha", "01", "18_24", 0.0, 1.0),
            (None, "00900", None, "01", "18_24", 0.0, 1.0),
            ("East & West PUMA", "00100", "Beta", "02", "18_24", 1.0, 0.0),
            ("East & West PUMA", "00100", "Beta", "02", "25_29", 1.0, 0.0),
            ("East & West PUMA", "00100", "Beta", "02", "70_plus", 0.0, 0.0),
        ],
        columns=list(living.PUMA_COLUMNS),
    )
    assert_same_rows(living.living_by_puma(spark, case_b).toPandas(), expected)


def test_living_by_state_by_hand(spark, case_b):
    expected = pd.DataFrame(
        [
            ("Alpha", "01", "18_24", 0.3, 0.7),
            ("Alpha", "01", "50s", 1.0, 0.0),
            (None, "01", "18_24", 0.0, 1.0),
            ("Beta", "02", "18_24", 1.0, 0.0),
            ("Beta", "02", "25_29", 1.0, 0.0),
            ("Beta", "02", "70_plus", 0.0, 0.0),
        ],
        columns=list(living.STATE_COLUMNS),
    )
    assert_same_rows(living.living_by_state(spark, case_b).toPandas(), expected, rel=1e-12)


def test_living_national_by_hand(spark, case_b):
    expected = pd.DataFrame(
        [("18_24", 0.3125, 0.6875), ("25_29", 1.0, 0.0), ("50s", 1.0, 0.0), ("70_plus", 0.0, 0.0)],
        columns=list(living.NATIONAL_COLUMNS),
    )
    assert_same_rows(living.living_national(spark, case_b).toPandas(), expected)
