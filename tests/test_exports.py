"""Map layers and workbooks read back, and the regression against one fitted without Spark."""

from __future__ import annotations

import itertools
import struct
import zipfile

import numpy as np
import pytest
from microsurvey.plans import living, models
from microsurvey.sinks.workbook import read_sheet, write_workbook
from tests.conftest import rows_of
from tests.test_areas import shape


def test_a_workbook_keeps_texts_and_numbers(spark, tmp_path):
    texts = ["007", " both ends ", "a\tb\r\nc", "<&>\"'", "_x0041_ \x01", "Łódź–Ærø", "", None]
    one = spark.createDataFrame([(t, i / 3) for i, t in enumerate(texts)], "a string, v double")
    two = spark.createDataFrame([(None, 2**60)], "v double, n bigint")
    path = f"file://{tmp_path}/book.xlsx"
    write_workbook({"First & only": one, "Second": two, "Empty": two.limit(0)}, path)
    assert sorted(map(tuple, read_sheet(spark, path, 1, one.schema).collect()), key=str) == sorted(((t or None, i / 3) for i, t in enumerate(texts)), key=str)
    assert list(map(tuple, read_sheet(spark, path, 2, two.schema).collect())) == [(None, 2**60)]
    assert read_sheet(spark, path, 3, two.schema).isEmpty()
    with zipfile.ZipFile(tmp_path / "book.xlsx") as book:
        assert book.testzip() is None and b'name="First &amp; only"' in book.read("xl/workbook.xml")


def test_the_workbook_equals_the_report_bundle(spark, small_dir):
    found, bundle = (job(spark, small_dir).toPandas() for job in (living.living_report_workbook, living.living_report_bundle))
    assert rows_of(found) == rows_of(bundle)


def people(spark, rows: list[tuple]) -> object:
    return spark.createDataFrame(rows, "x array<double>, lives boolean, weights array<bigint>").repartition(3)


def test_the_regression_has_the_greatest_likelihood(spark):
    random = np.random.default_rng(3)
    x = np.column_stack([np.ones(400), random.integers(18, 90, 400), random.exponential(4, 400)])
    lives = random.random(400) < 1 / (1 + np.exp(0.05 * x[:, 1] - 1 - 0.1 * x[:, 2]))
    weights = random.integers(0, 50, (400, 3))
    weights[:, 2] = weights[:, 0] * lives  # only persons who live with their parents: no finite maximum
    found = models.fitted(people(spark, [(a.tolist(), bool(b), w.tolist()) for a, b, w in zip(x, lives, weights)]), 3, 3)
    assert np.isnan(found[2]).all()

    def likelihood(b: np.ndarray, w: np.ndarray) -> float:
        return -(w * np.logaddexp(0, np.where(lives, -1, 1) * (x @ b))).sum()

    for b, w in zip(found[:2], weights.T):
        slope = (w * (lives - 1 / (1 + np.exp(-x @ b)))) @ x
        assert np.abs(slope).max() < 1e-5
        assert all(likelihood(b, w) >= likelihood(b + d, w) for d in itertools.product((-0.01, 0, 0.01), repeat=3))


@pytest.mark.parametrize("same_age", [True, False])
def test_no_coefficients_without_a_single_maximum(spark, same_age):
    ages = [30.0] * 6 if same_age else [20.0, 21.0, 22.0, 40.0, 41.0, 42.0]  # all the same, or all younger ones live with parents
    rows = [([1.0, a], i < 3 or (same_age and i == 4), [10]) for i, a in enumerate(ages)]
    assert np.isnan(models.fitted(people(spark, rows), 1, 2)).all()
