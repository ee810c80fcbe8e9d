"""Neighbouring areas, steadied estimates, calibrated weights and safe counts against plain versions."""

from __future__ import annotations

import itertools
import logging
import random
import struct

import numpy as np
import pandas as pd
import pytest
from microsurvey.plans import disclosure, weights


def shape(*rings: list[tuple[float, float]]) -> bytes:
    """A polygon as well-known binary."""
    parts = [struct.pack(f"<I{2 * len(r)}d", len(r), *itertools.chain(*r)) for r in rings]
    return struct.pack("<BII", 1, 3, len(rings)) + b"".join(parts)


def square(x: float, y: float, size: float) -> list[tuple[float, float]]:
    return [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]


def weighted(spark, rows: list[tuple]) -> object:
    return spark.createDataFrame(rows, "STATE string, age_group string, PWGTP bigint")


def test_calibrated_weights_have_the_wanted_totals(spark):
    pick = random.Random(1)
    own = [(s, a, pick.randrange(0, 9)) for s in "abcd" for a in "xyz" for _ in range(5) if (s, a) != ("a", "x")] + [("e", "x", 4)]
    other = [(s, a, pick.randrange(1, 99)) for s in "abcdf" for a in "xyz"]
    found = weights.calibrated(weighted(spark, own), weighted(spark, other)).toPandas()
    assert len(found) == len(own) and found[found["STATE"] == "e"]["calibrated_weight"].isna().all()
    wanted = pd.DataFrame([r for r in other if r[0] != "f"], columns=["STATE", "age_group", "w"])
    for key in ("STATE", "age_group"):
        got, expected = found[found["STATE"] != "e"].groupby(key)["calibrated_weight"].sum(), wanted.groupby(key)["w"].sum()
        assert np.allclose(got, expected, rtol=1e-9)
    tenfold = weights.calibrated(weighted(spark, [(s, a, 10 * w) for s, a, w in own]), weighted(spark, other)).toPandas()
    assert np.allclose(*(sorted(t["calibrated_weight"].dropna()) for t in (found, tenfold)))


@pytest.mark.parametrize("last", [5, 7])  # the totals need a cell at 0, or below it
def test_totals_that_no_weights_have_are_reported(spark, caplog, last):
    own = weighted(spark, [("a", "x", 1), ("b", "x", 1), ("b", "y", 1)])
    other = weighted(spark, [("a", "x", last), ("b", "y", 5)])
    with caplog.at_level(logging.WARNING):
        assert {r.calibrated_weight for r in weights.calibrated(own, other).collect()} == {None}
    assert "No weights" in caplog.text


def fewest_hidden(states: list[list[int]]) -> int:
    """The fewest rows to hide besides sensitive ones, by trying all sets of rows."""
    persons = {("n",): sum(map(sum, states))} | {(s,): sum(a) for s, a in enumerate(states)} | {(s, i): n for s, a in enumerate(states) for i, n in enumerate(a)}
    sums = [[("n",), *((s,) for s in range(len(states)))]] + [[(s,), *((s, i) for i in range(len(a)))] for s, a in enumerate(states)]
    secret = {k for k, n in persons.items() if n < 3}
    for count in range(len(persons) + 1):
        for more in itertools.combinations(persons.keys() - secret, count):
            if all(len(secret.union(more).intersection(rows)) != 1 for rows in sums):
                return count
    raise AssertionError


def test_as_few_counts_as_possible_are_hidden():
    pick = random.Random(7)
    for _ in range(150):
        states = [[pick.choice([1, 2, 3, 5, 9]) for _ in range(pick.randrange(1, 4))] for _ in range(pick.randrange(1, 4))]
        rows = [("PUMA", str(s), str(i), n) for s, a in enumerate(states) for i, n in enumerate(a)]
        rows += [("State", str(s), None, sum(a)) for s, a in enumerate(states)] + [("National", None, None, sum(map(sum, states)))]
        found = disclosure.protected(pd.DataFrame([(*r, 10 * r[-1]) for r in rows], columns=["level", "STATE", "PUMA", "persons", "adults"]))
        assert ((found["status"] == "sensitive") == (found["persons"] < 3)).all()
        hidden = found["status"] != "shown"
        assert hidden[found["level"] != "PUMA"].sum() != 1
        assert all(hidden[found["STATE"] == str(s)].sum() != 1 for s in range(len(states)))
        assert (found["status"] == "protecting").sum() == fewest_hidden(states)
