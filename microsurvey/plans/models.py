"""How age, income and rents go together with living with one's parents: a weighted logistic regression.

The full weights and all replicates are fitted side by side. In every step each
task sums up slopes and curvatures of its persons under all weights, and only
these sums are collected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microsurvey.operators.joins import MAX_BROADCAST_AREAS, bounded_broadcast
from microsurvey.operators.replicates import SDR_FACTOR, all_weights
from microsurvey.plans.households import renter_gross_rent
from microsurvey.plans.living import LIVES, classify, scoped_persons
from microsurvey.session import materialize
from microsurvey.sources.schemas import AREA, PERSON_KEY, REPLICATE_COUNT
from microsurvey.sources.tables import read_dictionary, read_person_replicates, read_persons, release_filter

TERMS = ("intercept", "age", "income", "area_rent")
MAX_STEPS = 60
SETTLED = 1e-10
# Smallest share of information that a term may have besides the others.
LEAST_INFORMATION = 1e-11
BLOCK_ROWS = 2048


def sums_of(rows: DataFrame, coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log likelihood, slope and curvature for each set of weights at its coefficients."""
    sets, terms = coefficients.shape

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((sets, 1 + terms + terms * terms))
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                block = batch.iloc[at : at + BLOCK_ROWS]
                x, w, lives = np.stack(block["x"]), np.stack(block["weights"]).astype(float), block["lives"].to_numpy(bool)[:, None]
                odds = x @ coefficients.T
                p = 0.5 * (1 + np.tanh(odds / 2))
                total[:, 0] -= (w * np.logaddexp(0, np.where(lives, -odds, odds))).sum(0)
                total[:, 1 : 1 + terms] += (w * (lives - p)).T @ x
                total[:, 1 + terms :] += (w * p * (1 - p)).T @ (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
        yield pd.DataFrame({"sums": [total.ravel()]})

    found = rows.mapInPandas(run, "sums array<double>").select(F.posexplode("sums").alias("place", "value"))
    values = found.groupBy("place").agg(F.sum("value").alias("value")).toPandas()  # a few thousand numbers
    total = np.zeros(sets * (1 + terms + terms * terms))
    total[values["place"]] = values["value"]
    total = total.reshape(sets, -1)
    return total[:, 0], total[:, 1 : 1 + terms], total[:, 1 + terms :].reshape(sets, terms, terms)


def fitted(rows: DataFrame, sets: int, terms: int = len(TERMS)) -> np.ndarray:
    """Coefficients of greatest likelihood for each set of weights; NaN where there is no single finite maximum.

    ``rows`` has the terms ``x``, whether the person ``lives`` with parents, and ``weights``.
    A step that doesn't raise the likelihood is halved.
    """
    now, step = np.zeros((sets, terms)), np.zeros((sets, terms))
    best, done = np.full(sets, -np.inf), np.zeros(sets, bool)
    result = np.full((sets, terms), np.nan)
    for _ in range(MAX_STEPS):
        likelihood, slope, curve = sums_of(rows, now + step)
        for i in np.flatnonzero(~done):
            if likelihood[i] < best[i] - 1e-9 * abs(best[i]):
                step[i] /= 2
                continue
            now[i], best[i] = now[i] + step[i], likelihood[i]
            size = np.sqrt(np.diag(curve[i]))
            if not (size > 0).all() or np.linalg.eigvalsh(curve[i] / np.outer(size, size))[0] < LEAST_INFORMATION:
                done[i] = True  # some other coefficients fit as well, or ever larger ones fit better
                continue
            step[i] = np.linalg.solve(curve[i] / np.outer(size, size), slope[i] / size) / size
            if (np.abs(step[i]) <= SETTLED * (1e-3 + np.abs(now[i]))).all():
                done[i], result[i] = True, now[i] + step[i]
        if done.all():
            break
    return result


def living_with_parents_model(spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023) -> DataFrame:
    """Coefficients of age, own income and local rent for living with one's parents, with replicate standard errors."""
    persons = classify(scoped_persons(read_persons(spark, data_dir), survey, year), read_dictionary(spark, data_dir)).where("PINCP is not null")
    rents = renter_gross_rent(spark, data_dir, survey, year).where("avg_rent is not null").select(*AREA, "avg_rent")
    replicates = read_person_replicates(spark, data_dir).where(release_filter(survey, year)).dropDuplicates(list(PERSON_KEY))
    rows = persons.join(bounded_broadcast(rents, MAX_BROADCAST_AREAS), list(AREA)).join(replicates, list(PERSON_KEY), "left")
    x = F.array(F.lit(1.0), F.col("AGEP").cast("double"), F.col("PINCP") / 10000, F.col("avg_rent") / 100)
    weights = all_weights("PWGTP", "PWGTP_REP", F.col("PWGTP"))
    found = fitted(materialize(rows.select(x.alias("x"), (F.col("status") == LIVES).alias("lives"), weights.alias("weights"))), REPLICATE_COUNT + 1)
    known = found[1:][~np.isnan(found[1:, 0])]
    errors = np.sqrt(SDR_FACTOR * ((known - found[0]) ** 2).sum(0)) if len(known) else np.full(len(TERMS), np.nan)
    table = [(t, *(None if np.isnan(v) else float(v) for v in pair)) for t, *pair in zip(TERMS, found[0], errors)]
    return spark.createDataFrame(table, "term string, coefficient double, std_error double")
