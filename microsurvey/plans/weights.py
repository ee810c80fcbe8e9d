"""Person weights adjusted so that their totals agree with those of a larger release."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microsurvey.functions.recode import band_by_range
from microsurvey.operators.current import current_rows
from microsurvey.plans.living import AGE_BANDS
from microsurvey.sources.schemas import PERSON_KEY
from microsurvey.sources.tables import read_persons

log = logging.getLogger(__name__)

# Rounds of proportional fitting before the factors are made exact, and steps for that.
ROUNDS, STEPS = 100, 60
EXACT = 1e-11
# A cell with a smaller share of its row and column may be on its way to 0.
FADING = 1e-6


def none_vanishes(cells: np.ndarray, fitted: np.ndarray) -> bool:
    """Whether every cell can stay positive, given a table with the wanted totals that ``fitted`` comes close to.

    Cells that aren't fading join rows and columns to blocks, whose totals
    agree. What a fading cell moves from one block to another must come back
    some way, else the cell has to be 0.
    """
    strong = fitted > FADING * np.minimum(fitted.sum(1)[:, None], fitted.sum(0))
    block = np.arange(len(cells))  # of each row
    for column in strong.T:
        joined = np.unique(block[column])
        block[np.isin(block, joined)] = joined[0]
    of_column = block[strong.argmax(0)]
    leads = np.eye(len(cells), dtype=bool)
    i, j = np.nonzero((cells > 0) & ~strong)
    leads[block[i], of_column[j]] = True
    for k in range(len(cells)):
        leads |= leads[:, [k]] & leads[k]
    return bool(leads[of_column[j], block[i]].all())


def fitted_factors(cells: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Positive factors of rows and columns that give ``cells`` the totals ``rows`` and ``columns``; None if there are none.

    Proportional fitting comes close; steps by the exact slope do the rest.
    """
    if abs(rows.sum() - columns.sum()) > 1e-9 * rows.sum():
        return None
    u, v = np.ones(len(rows)), np.ones(len(columns))
    for _ in range(ROUNDS):
        u = rows / (cells @ v)
        v = columns / (cells.T @ u)
    for _ in range(STEPS):
        now = u[:, None] * cells * v
        off = np.concatenate([rows - now.sum(1), columns - now.sum(0)])
        slope = np.block([[np.diag(now.sum(1)), now], [now.T, np.diag(now.sum(0))]])
        size = np.sqrt(np.concatenate([rows, columns]))
        step = np.linalg.lstsq(slope / size[:, None] / size, off / size, rcond=1e-13)[0] / size
        if np.abs(off / np.concatenate([rows, columns])).max() < EXACT:
            return (u, v) if none_vanishes(cells, now) else None
        step = np.clip(step, -1, 1)
        u, v = u * np.exp(step[: len(u)]), v * np.exp(step[len(u) :])
        if not (np.isfinite(u).all() and np.isfinite(v).all()):
            return None
    return None


def calibrated(persons: DataFrame, larger: DataFrame) -> DataFrame:
    """``persons`` with a ``calibrated_weight`` whose sums per state and age group are those of ``larger``.

    Persons count whose state and age group have weight in both. The others
    have no calibrated weight; nor has anyone when no factors give the sums,
    which is logged as a warning.
    """
    # At most one row for each state and age group.
    sums = [df.groupBy("STATE", "age_group").agg(F.sum("PWGTP").alias("w")).where("w is not null").toPandas() for df in (persons, larger)]
    counting = {c: set.intersection(*({k for k, w in s.groupby(c)["w"].sum().items() if w > 0} for s in sums)) for c in ("STATE", "age_group")}
    tables = [s[s["STATE"].isin(counting["STATE"]) & s["age_group"].isin(counting["age_group"])] for s in sums]
    own, other = (t.pivot(index="STATE", columns="age_group", values="w").reindex(index=sorted(counting["STATE"]), columns=sorted(counting["age_group"])).fillna(0) for t in tables)
    rows, columns = other.sum(axis=1).to_numpy(float), other.sum(axis=0).to_numpy(float)
    fits = own.size and (own.sum(axis=1) > 0).all() and (own.sum(axis=0) > 0).all() and rows.min() > 0 and columns.min() > 0
    found = fitted_factors(own.to_numpy(float), rows, columns) if fits else None
    if found is None:
        log.warning("No weights have the wanted totals of states and age groups; all are left empty.")
        return persons.withColumn("calibrated_weight", F.lit(None).cast("double"))
    factors = [(s, a, float(u * v)) for s, u in zip(own.index, found[0]) for a, v in zip(own.columns, found[1])]
    table = persons.sparkSession.createDataFrame(factors, "STATE string, age_group string, factor double")
    weight = F.col("PWGTP") * F.col("factor")
    return persons.join(F.broadcast(table), ["STATE", "age_group"], "left").withColumn("calibrated_weight", weight).drop("factor")


def calibrated_person_weights(spark: SparkSession, data_dir: str, survey: str = "acs1", larger: str = "acs5", year: int = 2023) -> DataFrame:
    """Person weights of a release that agree with the state and age totals of a larger one."""
    rows = read_persons(spark, data_dir).select(*PERSON_KEY, "STATE", "AGEP", "PWGTP", "delivered_at", "batch_id")
    current = current_rows(rows.where((F.col("year") == year) & F.col("survey").isin(survey, larger)))
    band = F.when(F.col("AGEP").isNull(), "unknown").when(F.col("AGEP") < 18, "under_18").otherwise(band_by_range("AGEP", AGE_BANDS))
    persons = current.withColumn("age_group", band)
    found = calibrated(persons.where(F.col("survey") == survey), persons.where(F.col("survey") == larger))
    return found.select("SERIALNO", "SPORDER", "STATE", "age_group", "PWGTP", "calibrated_weight")
