"""Operators and column functions on small rows built here, odd rows included."""

from __future__ import annotations

import contextlib
import io
import random
import struct
from datetime import datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from microsurvey.functions.recode import annualize_cost, band_by_range, classify_by_set, recode_sentinel, remove_first_match, row_total
from microsurvey.operators import replicates
from microsurvey.operators.current import current_rows, current_rows_where, first_member, households_with_members
from microsurvey.operators.estimate import group_mean_on_rows, ratio_or_zero, weighted_mean
from microsurvey.operators.joins import bounded_broadcast, fits
from microsurvey.operators.quantiles import weighted_quantiles
from microsurvey.operators.reshape import column_range
from microsurvey.plans.living import AGE_BANDS
from microsurvey.sources.schemas import PERSONS
from microsurvey.sources import tables
from microsurvey.sources.tables import geography_filter, variable_filter, within_releases


def test_remove_first_match(spark):
    names = ["North PUMA", "East PUMA & West PUMA", "No suffix", "Trailing PUMA ", "Ærø Ö PUMA--Łódź", "PUMA", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(remove_first_match("n", " PUMA")).collect()]
    assert got == ["North", "East & West PUMA", "No suffix", "Trailing ", "Ærø Ö--Łódź", "PUMA", None]


def test_band_by_range_edges(spark):
    ages = [None, 0, 17, 18, 24, 25, 29, 30, 39, 69, 70, 99, 200]
    df = spark.createDataFrame([(a,) for a in ages], "a bigint")
    got = [r[0] for r in df.select(band_by_range("a", AGE_BANDS)).collect()]
    assert got == [None, None, None, "18_24", "18_24", "25_29", "25_29", "30s", "30s", "60s", "70_plus", "70_plus", "70_plus"]


def test_recodes_keep_nulls_and_other_codes(spark):
    df = spark.createDataFrame([(None,), (1,), (2,), (3,), (50,)], "x bigint")
    out = df.select(recode_sentinel("x", 2).alias("a"), annualize_cost("x", 3).alias("b")).collect()
    assert [(r.a, r.b) for r in out] == [(None, None), (1, 12), (0, 24), (3, 0), (50, 600)]


def test_classify_null_and_unknown_fall_outside(spark):
    df = spark.createDataFrame([("a",), ("z",), (None,)], "x string")
    got = [r[0] for r in df.select(classify_by_set("x", ["a"], "in", "out")).collect()]
    assert got == ["in", "out", "out"]


def test_row_total_skips_nulls_and_nan(spark):
    df = spark.createDataFrame([(1.0, None, float("nan")), (None, None, None)], "a double, b double, c double")
    assert [r[0] for r in df.select(row_total(["a", "b", "c"])).collect()] == [1.0, 0.0]


def test_weighted_mean_rules(spark):
    rows = [
        ("g1", 10, 2), ("g1", None, 5), ("g1", 20, 1),  # missing value drops its weight
        ("g2", 10, None), ("g2", 5, 1),  # present value without weight: undefined
        ("g3", None, 3),  # no present value
        ("g4", 7, 0),  # zero weight only
    ]
    df = spark.createDataFrame(rows, "g string, x bigint, w bigint")
    got = {r.g: r.m for r in df.groupBy("g").agg(weighted_mean("x", "w").alias("m")).collect()}
    assert got == {"g1": 40 / 3, "g2": None, "g3": None, "g4": None}


def test_ratio_or_zero(spark):
    df = spark.createDataFrame([(1, 4), (0, 0), (3, None)], "a bigint, b bigint")
    assert [r[0] for r in df.select(ratio_or_zero("a", "b")).collect()] == [0.25, 0.0, 0.0]


def _person(**kw):
    full = {f: None for f in PERSONS.fieldNames()}
    full.update(survey="acs1", year=2023, WGTP=1, PWGTP=1, PUMA="00100", STATE="01")
    full.update(kw)
    return Row(**full)


def _versions(spark):
    # Made-up deliveries: corrections, exact copies and a move between states.
    t1, t2 = datetime(2023, 1, 1), datetime(2023, 6, 1)
    rows = [
        _person(SERIALNO="a", SPORDER=1, STATE="01", AGEP=30, batch_id=1, delivered_at=t1),
        _person(SERIALNO="a", SPORDER=1, STATE="01", AGEP=30, batch_id=1, delivered_at=t1),
        _person(SERIALNO="a", SPORDER=1, STATE="02", AGEP=31, batch_id=2, delivered_at=t2),
        _person(SERIALNO="a", SPORDER=2, STATE="01", AGEP=5, batch_id=1, delivered_at=t1),
        _person(SERIALNO="b", SPORDER=1, STATE="01", AGEP=40, batch_id=3, delivered_at=t1),
        _person(SERIALNO="b", SPORDER=1, STATE="01", AGEP=41, batch_id=4, delivered_at=t1),
        _person(SERIALNO="c", SPORDER=3, STATE="01", AGEP=None, batch_id=1, delivered_at=t1),
        _person(SERIALNO="c", SPORDER=2, STATE="01", AGEP=60, batch_id=1, delivered_at=t1),
        _person(SERIALNO="a", SPORDER=1, STATE="01", AGEP=30, survey="acs5", batch_id=1, delivered_at=t1),
    ]
    return spark.createDataFrame(rows, PERSONS)


def test_current_rows_latest_version_once(spark):
    got = {(r.survey, r.SERIALNO, r.SPORDER): (r.STATE, r.AGEP) for r in current_rows(_versions(spark)).collect()}
    assert got == {
        ("acs1", "a", 1): ("02", 31),
        ("acs1", "a", 2): ("01", 5),
        ("acs1", "b", 1): ("01", 41),  # same time, higher batch wins
        ("acs1", "c", 3): ("01", None),
        ("acs1", "c", 2): ("01", 60),
        ("acs5", "a", 1): ("01", 30),
    }


def test_current_rows_reduce_a_hot_key_before_the_shuffle(spark):
    # Made-up deliveries: one person re-sent so often that it holds a third of all rows.
    hot = [
        _person(SERIALNO="hot", SPORDER=1, AGEP=20 + b, batch_id=b, delivered_at=datetime(2023, 1, 1 + b))
        for b in range(7)
        for _ in range(100)
    ]
    others = [_person(SERIALNO=f"p{k}", SPORDER=1, AGEP=k % 90, batch_id=1) for k in range(1400)]
    persons = spark.createDataFrame(hot + others, PERSONS).repartition(8)
    current = current_rows(persons)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        current.explain()
    plan = out.getvalue()
    got = {r.SERIALNO: (r.batch_id, r.AGEP) for r in current.collect()}
    assert len(got) == 1401
    assert got["hot"] == (6, 26)
    # A limit runs on each side of the shuffle: map tasks forward one row per key.
    assert plan.count("WindowGroupLimit") == 2
    assert plan.index("Exchange") < plan.rindex("WindowGroupLimit")


def test_current_rows_where_matches_filter_after_choice(spark):
    df = _versions(spark)
    keep = geography_filter(["01"]) & variable_filter({"AGEP": range(0, 100)})
    got = sorted(tuple(r) for r in current_rows_where(df, keep).collect())
    want = sorted(tuple(r) for r in current_rows(df).where(keep).collect())
    assert got == want
    # The acs1 person moved to state 02 by a correction is not in state 01 any more.
    assert ("acs1", "a", 1) not in {(r.survey, r.SERIALNO, r.SPORDER) for r in current_rows_where(df, keep).collect()}


def test_first_member_and_household_counts(spark):
    cur = current_rows(_versions(spark))
    firsts = {(r.survey, r.SERIALNO): r.SPORDER for r in first_member(cur).collect()}
    hh = {(r.survey, r.SERIALNO): (r.members, r.AGEP) for r in households_with_members(cur, ["AGEP"]).collect()}
    assert firsts == {("acs1", "a"): 1, ("acs1", "b"): 1, ("acs1", "c"): 2, ("acs5", "a"): 1}
    assert hh == {("acs1", "a"): (2, 31), ("acs1", "b"): (1, 41), ("acs1", "c"): (2, 60), ("acs5", "a"): (1, 30)}


def test_group_mean_on_rows_keeps_rows(spark):
    cur = current_rows(_versions(spark)).where(F.col("survey") == "acs1")
    out = group_mean_on_rows(cur, {"m": "AGEP"}, ["SERIALNO"]).collect()
    got = {(r.SERIALNO, r.SPORDER): r.m for r in out}
    assert got == {("a", 1): 18.0, ("a", 2): 18.0, ("b", 1): 41.0, ("c", 2): 60.0, ("c", 3): 60.0}


def test_column_range(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a int, b int, c int, d int")
    assert column_range(df, "b", "c") == ["b", "c"]


def test_weighted_mean_of_sums_beyond_64_bits(spark):
    rows = spark.createDataFrame([(4 * 10**18, 2), (4 * 10**18, 2), (10**18, 1)], "x bigint, w bigint")
    assert rows.agg(weighted_mean("x", "w").alias("m")).first().m == 17 * 10**18 / 5


def _ring(points, fmt):
    out = struct.pack(fmt + "I", len(points))
    for x, y in points:
        out += struct.pack(fmt + "dd", x, y)
    return out


def _polygon(rings, order=1):
    fmt = "<" if order == 1 else ">"
    body = struct.pack(fmt + "I", len(rings)) + b"".join(_ring(r, fmt) for r in rings)
    return bytes([order]) + struct.pack(fmt + "I", 3) + body


SQUARE = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 0.0)]
OPEN = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0)]


def _brute_quantile(pairs, p):
    pairs = sorted((v, w) for v, w in pairs if v is not None and w is not None and w > 0)
    total = sum(w for _, w in pairs)
    acc = 0
    for v, w in pairs:
        acc += w
        if acc >= p * total:
            return v
    return None


@pytest.mark.parametrize("digits", [1, 3])
def test_weighted_quantiles_match_brute_force(spark, digits):
    rng = random.Random(7)
    rows = []
    for _ in range(3000):  # one hot group holds most rows
        rows.append(("hot", rng.choice([0, 5, 120, 9999999, rng.randint(1, 2_000_000)]), rng.randint(0, 50)))
    for g in ("a", "b"):
        for _ in range(50):
            rows.append((g, rng.randint(-500, 500), rng.randint(1, 9)))
    rows += [("a", None, 3), ("b", 10, None), ("single", 42, 7)]
    df = spark.createDataFrame(rows, "g string, v bigint, w bigint")
    got = {(r.g, r.p): r.q for r in weighted_quantiles(df, ["g"], "v", "w", [0.25, 0.5, 0.75], digits=digits).collect()}
    for g in ("hot", "a", "b", "single"):
        pairs = [(v, w) for gg, v, w in rows if gg == g]
        for p in (0.25, 0.5, 0.75):
            assert got[(g, p)] == _brute_quantile(pairs, p), (g, p)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=2, max_size=40))
def test_coarse_bucket_preserves_order(values):
    def bucket(v, digits=3):
        width = len(str(abs(v)))
        scale = 10 ** max(width - digits, 0)
        return (v // scale) * scale

    ordered = sorted(values)
    buckets = [bucket(v) for v in ordered]
    assert buckets == sorted(buckets)


def test_broadcast_only_within_the_row_bound(spark):
    small = spark.range(5).withColumnRenamed("id", "k")
    large = spark.range(100).withColumnRenamed("id", "k")

    def plan_of(df):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        return out.getvalue()

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        within = large.join(bounded_broadcast(small, 5), ["k"])
        beyond = large.join(bounded_broadcast(large.select("k"), 99), ["k"])
        assert fits(small, 5) and not fits(large, 99)
        assert "BroadcastHashJoin" in plan_of(within)
        assert "BroadcastHashJoin" not in plan_of(beyond)
        assert within.count() == 5 and beyond.count() == 100
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_within_releases_literal_filter_and_semi_join_agree(spark, monkeypatch):
    rows = [_person(SERIALNO=f"s{i}", SPORDER=1, survey=survey, year=year, batch_id=1)
            for i, (survey, year) in enumerate([("acs1", 2022), ("acs1", 2023), ("acs5", 2023), ("acs1", 2023)])]
    persons = spark.createDataFrame(rows, PERSONS)
    wanted = persons.where(F.col("SERIALNO").isin("s1", "s2"))
    literal = sorted(r.SERIALNO for r in within_releases(persons, wanted).collect())
    monkeypatch.setattr(tables, "MAX_LITERAL_RELEASES", 1)
    joined = sorted(r.SERIALNO for r in within_releases(persons, wanted).collect())
    assert literal == joined == ["s1", "s2", "s3"]


def test_held_sums_do_not_keep_their_block_in_memory():
    block = np.ones((1000, 2, 81), np.int64)
    held = replicates.widened(None, 1, 2, block[7])[2]
    assert held.base is None and (held == block[7]).all()


def test_replicate_means_of_more_groups_than_a_task_holds(spark):
    n = replicates.HELD_SUMS // (2 * 81) + 1000
    rows = spark.range(0, 2 * n, 1, 1).selectExpr(f"id % {n} k", "id amount", "1L weight", "cast(null as array<long>) others")
    means = replicates.replicate_means(rows, ["k"], {"m": "amount"}, "weight", "others", F.col("weight"), F.col("k"))
    found = means.selectExpr("count(*)", "count(distinct k)", "min(size(m))", f"count_if(m[0] = k + {n} / 2 and m[80] = m[0])").first()
    assert tuple(found) == (n, n, 81, n)
