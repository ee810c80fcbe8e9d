"""Properties of the estimates that hold whatever the data."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from microsurvey.operators import quantiles
from microsurvey.operators.geography import area_names, attach_names
from microsurvey.plans import estimates, households, housing, living, quality, reference_sql
from microsurvey.sources.tables import (
    read_boundaries,
    read_dictionary,
    read_person_replicates,
    read_persons,
    read_replicates,
    release_filter,
)
from tests.conftest import assert_same_rows, duck


def test_scaling_weights_leaves_means_and_shares(spark, small_dir):
    persons, dic, bnd = read_persons(spark, small_dir), read_dictionary(spark, small_dir), read_boundaries(spark, small_dir)
    scaled = persons.withColumns({"WGTP": F.col("WGTP") * 3, "PWGTP": F.col("PWGTP") * 3})
    base = housing.housing_costs_report(persons, dic, bnd).drop("sf_hh").toPandas()
    again = housing.housing_costs_report(scaled, dic, bnd).drop("sf_hh").toPandas()
    assert_same_rows(again, base, rel=1e-12)
    shares = living.puma_report(living.area_totals(persons, dic, bnd)).toPandas()
    shares3 = living.puma_report(living.area_totals(scaled, dic, bnd)).toPandas()
    assert_same_rows(shares3, shares, rel=1e-12)


def test_repartitioning_changes_nothing(spark, small_dir):
    persons, dic, bnd = read_persons(spark, small_dir), read_dictionary(spark, small_dir), read_boundaries(spark, small_dir)
    spread = persons.repartition(7, "STATE")
    assert_same_rows(
        housing.housing_costs_report(spread, dic, bnd).toPandas(), housing.housing_costs_report(persons, dic, bnd).toPandas()
    )


def test_area_totals_add_up_to_state_and_nation(spark, small_dir):
    rollup = households.population_rollup(spark, small_dir).toPandas()
    puma = rollup[rollup.level == "PUMA"].groupby(["survey", "year", "STATE"])[["persons", "person_weight"]].sum()
    state = rollup[rollup.level == "State"].set_index(["survey", "year", "STATE"])[["persons", "person_weight"]]
    assert (puma.sort_index() == state.sort_index()).all().all()
    nation = rollup[rollup.level == "National"].set_index(["survey", "year"])[["persons", "person_weight"]]
    assert (state.groupby(["survey", "year"]).sum().sort_index() == nation.sort_index()).all().all()


def test_shares_lie_in_unit_interval_and_sum_to_one(spark, small_dir):
    report = living.living_by_state(spark, small_dir).toPandas()
    total = report.does_not_live_with_parents + report.lives_with_parents
    assert ((report[living.STATUSES[0]] >= 0) & (report[living.STATUSES[1]] <= 1)).all()
    assert all(math.isclose(t, 1.0) or t == 0.0 for t in total)


def test_approx_household_counts_within_five_percent(spark, small_dir):
    got = households.approx_household_counts(spark, small_dir).toPandas()
    exact = duck(
        small_dir,
        "SELECT survey, year, STATE, PUMA, count(DISTINCT SERIALNO) AS households FROM acs_persons GROUP BY ALL",
    )
    merged = got.merge(exact, on=["survey", "year", "STATE", "PUMA"], suffixes=("", "_exact"))
    assert len(merged) == len(exact) == len(got)
    assert ((merged.households - merged.households_exact).abs() <= 0.05 * merged.households_exact).all()


def test_approx_value_quantiles_within_rank_tolerance(spark, small_dir):
    got = estimates.approx_value_quantiles(spark, small_dir).toPandas()
    exact = duck(small_dir, reference_sql("weighted_value_quantiles"))
    assert_same_rows(got[["STATE", "households"]], exact[["STATE", "households"]])
    homes = _household_sums(small_dir).query("VALP.notna() and WGTP > 0")
    for row in got.itertuples():
        home = homes[homes.STATE == row.STATE]
        total = home.WGTP.sum()
        for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert q in set(home.VALP)
            assert home.WGTP[home.VALP < q].sum() <= (p + 0.01) * total
            assert home.WGTP[home.VALP <= q].sum() >= (p - 0.01) * total


def test_approximate_quantiles_of_many_small_summaries(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SUMMARY_ROWS", 1)  # every Arrow batch becomes a summary of its own
    rows = spark.range(0, 200_000, 1, 7).select(
        F.when(F.col("id") % 3 == 0, "a").alias("g"), F.pmod(F.xxhash64("id"), F.lit(90_001)).alias("v"), (F.col("id") % 5).alias("w")
    )
    found = quantiles.approximate_quantiles(rows, ["g"], "v", "w", {0.1: "low", 0.9: "high"}).collect()
    table = rows.where("w > 0").toPandas()
    assert sorted(str(r["g"]) for r in found) == ["None", "a"]
    for r in found:
        part = table[table.g.isna() if r["g"] is None else table.g == r["g"]]
        assert r["n"] == len(part)
        for p, q in ((0.1, r["low"]), (0.9, r["high"])):
            assert part.w[part.v < q].sum() <= (p + 0.005) * part.w.sum() and part.w[part.v <= q].sum() >= p * part.w.sum()
    assert quantiles.approximate_quantiles(rows.limit(0), ["g"], "v", "w", {0.5: "q"}).isEmpty()


def _household_sums(sf_dir: str) -> pd.DataFrame:
    body = reference_sql("housing_costs").split("\n", 2)[2]
    ctes = body[: body.index("means AS (")].rstrip().rstrip(",")
    ctes = ctes.replace("SELECT o.STATE, o.PUMA, o.WGTP,", "SELECT o.SERIALNO, o.STATE, o.PUMA, o.WGTP,")
    return duck(
        sf_dir,
        ctes + "\nSELECT h.*, r.WGTP_REP FROM households h LEFT JOIN housing_replicates r "
        "ON r.SERIALNO = h.SERIALNO AND r.survey = 'acs1' AND r.year = 2023",
    )


def _estimates(g: pd.DataFrame, w: pd.Series) -> tuple[float | None, float]:
    means = {}
    for name, col in [("val", "VALP"), ("ins", "INSP"), ("tax", "TAXAMT"), ("elec", "elec"), ("wat", "wat"), ("gas", "gas"), ("fuel", "fuel")]:
        x = g[col]
        present = x.notna()
        den = w[present].sum()
        means[name] = (x[present] * w[present]).sum() / den if den != 0 else None
    total = sum(means[k] or 0.0 for k in ("ins", "tax", "elec", "wat", "gas", "fuel"))
    return means["val"], total


def test_housing_standard_errors_match_brute_force(spark, small_dir):
    got = estimates.housing_costs_standard_errors(spark, small_dir).toPandas().set_index(["STATE", "PUMA"])
    hh = _household_sums(small_dir)
    assert len(got) == hh.groupby(["STATE", "PUMA"]).ngroups
    for key, g in hh.groupby(["STATE", "PUMA"]):
        val, total = _estimates(g, g.WGTP.astype(float))
        reps = []
        for r in range(80):
            w = g.WGTP_REP.map(lambda a: float(a[r]) if a is not None and not isinstance(a, float) and len(a) > r and a[r] is not None and not pd.isna(a[r]) else 0.0)
            reps.append(_estimates(g, w))
        se_val = None if val is None else math.sqrt(0.05 * sum((v - val) ** 2 for v, _ in reps if v is not None))
        se_total = math.sqrt(0.05 * sum((t - total) ** 2 for _, t in reps))
        row = got.loc[key]
        for want, have in ((val, row.avg_val), (se_val, row.se_val), (total, row.avg_total), (se_total, row.se_total)):
            if want is None:
                assert pd.isna(have)
            else:
                assert math.isclose(want, have, rel_tol=1e-9, abs_tol=1e-9), (key, want, have)


def _errors_row_by_row(rows: pd.DataFrame, keys: list[str]) -> dict:
    """Share and standard error per key and band, each replicate built from every person's weight."""
    out = {}
    for key, band in rows.groupby([*keys, "age_group"], dropna=False):
        weights = np.array([
            [w if r == 0 or not isinstance(reps, (list, np.ndarray)) or len(reps) < r or pd.isna(reps[r - 1]) else reps[r - 1] for r in range(81)]
            for w, reps in zip(band.PWGTP, band.PWGTP_REP)
        ], dtype=float)
        pops, lives = np.nansum(weights, axis=0), np.nansum(weights[(band.status == living.LIVES).to_numpy()], axis=0)
        full = lives[0] / pops[0] if pops[0] else 0.0
        spread = [(lives[r] / pops[r] - full) ** 2 for r in range(1, 81) if pops[r]]
        known = pops[0] and spread and band.SERIALNO[band.PWGTP_REP.notna()].nunique() > 1
        out[tuple(None if pd.isna(k) else k for k in key)] = (full, math.sqrt(4 / 80 * sum(spread)) if known else None)
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_living_standard_errors_equal_replicates_built_row_by_row(spark, folder, request):
    data = request.getfixturevalue(folder)
    persons = living.classify(living.scoped_persons(read_persons(spark, data), "acs1", 2023), read_dictionary(spark, data))
    lists = read_person_replicates(spark, data).dropDuplicates(["survey", "year", "SERIALNO", "SPORDER"])
    rows = persons.join(lists, ["survey", "year", "SERIALNO", "SPORDER"], "left")
    rows = attach_names(rows, area_names(read_boundaries(spark, data))).toPandas()
    for job, keys in ((estimates.living_standard_errors, ["STATE", "PUMA"]), (estimates.living_by_state_standard_errors, ["STATE_NAME", "STATE"])):
        want, got = _errors_row_by_row(rows, keys), job(spark, data).collect()
        assert len(got) == len(want)
        for row in got:
            share, se = want[tuple(row[k] for k in [*keys, "age_group"])]
            assert math.isclose(row.lives_with_parents, share, rel_tol=1e-12, abs_tol=1e-15)
            assert (row.se is None) == (se is None) and math.isclose(row.se or 0, se or 0, rel_tol=1e-9, abs_tol=1e-12)


def test_replicates_attach_to_every_member(spark, small_dir):
    got = households.replicate_weights_attach(spark, small_dir)
    reps = read_replicates(spark, small_dir).where(release_filter("acs1", 2023))
    with_list = got.where(F.col("WGTP_REP").isNotNull()).select("SERIALNO").distinct().count()
    assert with_list == got.join(reps, ["SERIALNO"], "left_semi").select("SERIALNO").distinct().count()


def test_revised_persons_without_broadcast_give_the_same_rows(spark, odd_dir, monkeypatch):
    broadcast = quality.revised_persons(spark, odd_dir).toPandas()
    monkeypatch.setattr(quality, "MAX_BROADCAST_CODES", 1)
    shuffled = quality.revised_persons(spark, odd_dir).toPandas()
    assert len(broadcast) > 1
    assert_same_rows(shuffled, broadcast)
