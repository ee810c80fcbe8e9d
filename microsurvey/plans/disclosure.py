"""Counts for publication from which no number that rests on too few persons can be worked out."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microsurvey.plans.living import LIVES, classify, scoped_persons
from microsurvey.sources.tables import read_dictionary, read_persons

# A number that rests on fewer persons is sensitive.
FEWEST_PERSONS = 3
SENSITIVE, PROTECTING, SHOWN = "sensitive", "protecting", "shown"
LEVELS = "PUMA", "State", "National"


def protected(rows: pd.DataFrame) -> pd.DataFrame:
    """Add ``status`` to the areas, states and nation of one age group, hiding as few rows as possible.

    A state's row and its areas add up, as do the nation's and the states'; in
    neither sum may a single row be hidden. For each state both ways are
    weighed, with its own row hidden or shown; then the nation's sum is mended
    by the one change that costs least. Small numbers are hidden first.
    """
    rows = rows.sort_values(["adults", "STATE", "PUMA"], na_position="first").reset_index(drop=True)
    status = rows["persons"].lt(FEWEST_PERSONS).map({True: SENSITIVE, False: SHOWN})
    nation = int(rows.index[rows["level"] == "National"][0])
    hidden, shown = {}, {}  # rows to hide besides, for each state row that is hidden or shown
    for _, part in rows[rows["level"] != "National"].groupby("STATE", dropna=False):
        state = int(part.index[part["level"] == "State"][0])
        areas = part.index[part["level"] == "PUMA"]
        secret = [i for i in areas if status[i] == SENSITIVE]
        spare = [int(i) for i in areas if status[i] != SENSITIVE]
        hidden[state] = ([] if status[state] == SENSITIVE else [state]) + ([] if secret else spare[:1])
        if status[state] != SENSITIVE:
            shown[state] = spare[:1] if len(secret) == 1 else []
    chosen = {s: s not in shown or len(hidden[s]) < len(shown[s]) for s in hidden}
    if sum(chosen.values()) + (status[nation] == SENSITIVE) == 1:
        changes = [] if status[nation] == SENSITIVE else [(1, nation)]
        for s, is_hidden in chosen.items():
            if s in shown:
                cost = len(hidden[s]) - len(shown[s])
                changes.append((-cost if is_hidden else cost, s))
        _, best = min(changes)
        if best == nation:
            status[nation] = PROTECTING
        else:
            chosen[best] = not chosen[best]
    for s, is_hidden in chosen.items():
        status[hidden[s] if is_hidden else shown[s]] = PROTECTING
    return rows.assign(status=status)


def safe_counts(adults: DataFrame) -> DataFrame:
    """Weighted ``adults`` per area, state and nation of each age group, null where hidden, with the ``status`` that tells why."""
    areas = adults.groupBy("STATE", "PUMA", "age_group").agg(F.count(F.lit(1)).alias("persons"), F.coalesce(F.sum("PWGTP"), F.lit(0)).alias("adults"))
    levels = areas.groupingSets([["age_group", "STATE", "PUMA"], ["age_group", "STATE"], ["age_group"]], "age_group", "STATE", "PUMA").agg(
        F.sum("persons").alias("persons"), F.sum("adults").alias("adults"), F.grouping_id().alias("rolled_up")
    )
    level = F.when(F.col("rolled_up") == 0, LEVELS[0]).when(F.col("rolled_up") == 1, LEVELS[1]).otherwise(LEVELS[2])
    rows = levels.select(level.alias("level"), "STATE", "PUMA", "age_group", "persons", "adults")
    # An age group has one row for each area and state.
    found = rows.groupBy("age_group").applyInPandas(protected, "level string, STATE string, PUMA string, age_group string, persons bigint, adults bigint, status string")
    return found.select("level", "STATE", "PUMA", "age_group", "status", F.when(F.col("status") == SHOWN, F.col("adults")).alias("adults"))


def living_counts_safe_publication(spark: SparkSession, data_dir: str, survey: str = "acs1", year: int = 2023) -> DataFrame:
    """Adults living with their parents, at three levels, without numbers that rest on too few persons."""
    persons = classify(scoped_persons(read_persons(spark, data_dir), survey, year), read_dictionary(spark, data_dir))
    return safe_counts(persons.where(F.col("status") == LIVES))
