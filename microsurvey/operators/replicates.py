"""Estimates from replicate weights: every mean once with the full weight and once with each replicate.

All weights of a row stay together in one list. A task multiplies them with the
row's amounts in blocks and sends on one list of sums for each group, so
neither rows nor shuffled data are multiplied by the number of replicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from microsurvey.sources.schemas import REPLICATE_COUNT

# Successive-difference replicate variance factor: 4 / number of replicates.
SDR_FACTOR = 4.0 / REPLICATE_COUNT
# Rows multiplied at a time, and rows after which a task sends on its sums: they fit 64 bits up to there.
BLOCK_ROWS = 4096
SUMMED_ROWS = 10_000_000
# Sums that a task holds before it sends them on, over all its groups.
HELD_SUMS = 4_000_000


def all_weights(full: str, replicates: str, missing: Column) -> Column:
    """The full weight and every replicate weight as one list; ``missing`` stands for an absent list or element."""
    found = F.transform(F.sequence(F.lit(1), F.lit(REPLICATE_COUNT)), lambda r: F.coalesce(F.try_element_at(replicates, r), missing, F.lit(0)))
    return F.concat(F.array(F.coalesce(F.col(full), F.lit(0))), found)


def sums_by_group(block: pd.DataFrame, keys: list[str], measures: list[str]) -> tuple[pd.DataFrame, np.ndarray]:
    """The groups of a block, and for each the weighted sum and the weight of every measure under every weight."""
    block = block.assign(group=block.groupby(keys, dropna=False, sort=False).ngroup()).sort_values("group", kind="stable")
    starts = np.flatnonzero(np.diff(block["group"].to_numpy(), prepend=-1))
    weights = np.stack(block["weights"].to_numpy())
    sums = np.empty((len(starts), 2 * len(measures), weights.shape[1]), np.int64)
    for i, name in enumerate(measures):
        present = block[name].notna().to_numpy()
        amounts = block[name].fillna(0).to_numpy(np.int64)
        sums[:, 2 * i] = np.add.reduceat(weights * amounts[:, None], starts)
        sums[:, 2 * i + 1] = np.add.reduceat(weights * present[:, None], starts)
    return block.iloc[starts], sums


def means(sums: np.ndarray) -> list[float | None]:
    return [None if not weight else float(total) / float(weight) for total, weight in zip(*sums)]


def widened(known: list | None, low: int | None, high: int | None, sums: np.ndarray) -> list:
    """The bounds and sums of a group with those of more of its rows."""
    if known is None:
        return [low, high, sums.copy()]  # a part of a block would keep the whole block in memory
    lows, highs = [v for v in (known[0], low) if v is not None], [v for v in (known[1], high) if v is not None]
    known[2] += sums
    return [min(lows, default=None), max(highs, default=None), known[2]]


def replicate_means(
    rows: DataFrame, keys: Sequence[str], measures: Mapping[str, str | Column], full: str, replicates: str, missing: Column, household: Column
) -> DataFrame:
    """One row per ``keys`` with a list of means for each measure, and whether ``households`` with replicates are several.

    A list holds the mean with the ``full`` weight first, then one for each
    replicate; a mean without weight is null. Amounts are whole numbers and
    drop out with their weight where null. A row without replicate weights
    takes ``missing`` for them. ``household`` is a number that names the
    household of a row with replicate weights and is null for others.
    """
    names, keys = list(measures), list(keys)
    columns = [F.col(m).cast("bigint").alias(n) if isinstance(m, str) else m.cast("bigint").alias(n) for n, m in measures.items()]
    prepared = rows.select(*keys, *columns, all_weights(full, replicates, missing).alias("weights"), household.alias("low"), household.alias("high"))
    key_fields = [prepared.schema[k] for k in keys]
    bounds = [T.StructField(b, T.LongType()) for b in ("low", "high")]
    partial = T.StructType([*key_fields, *bounds, T.StructField("sums", T.ArrayType(T.LongType()))])
    final = T.StructType([*key_fields, T.StructField("several", T.BooleanType()), *(T.StructField(n, T.ArrayType(T.DoubleType())) for n in names)])
    shape = (len(names), 2, REPLICATE_COUNT + 1)

    def plain(values: Iterable) -> tuple:
        return tuple(None if pd.isna(v) else v for v in values)

    def sum_up(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def out() -> pd.DataFrame:
            return pd.DataFrame([(*k, low, high, sums.ravel()) for k, (low, high, sums) in found.items()], columns=partial.names).astype({"low": "Int64", "high": "Int64"})

        found, seen = {}, 0
        for batch in batches:
            batch = batch.astype({"low": "Int64", "high": "Int64"})
            for at in range(0, len(batch), BLOCK_ROWS):
                block = batch.iloc[at : at + BLOCK_ROWS]
                groups, sums = sums_by_group(block, keys, names)
                edges = block.groupby(keys, dropna=False, sort=False).agg({"low": "min", "high": "max"})
                for key, low, high, part in zip(groups[keys].itertuples(index=False), edges["low"], edges["high"], sums):
                    key = plain(key)
                    found[key] = widened(found.get(key), *plain((low, high)), part)
                seen += len(block)
                if seen >= SUMMED_ROWS or len(found) * math.prod(shape) >= HELD_SUMS:
                    yield out()
                    found, seen = {}, 0
        if found:
            yield out()

    def finish(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def estimates() -> Iterator[tuple]:
            parts = (row for batch in batches for row in batch.itertuples(index=False, name=None))
            for key, rows in groupby(parts, lambda row: plain(row[: len(keys)])):
                known = None
                for *_, low, high, sums in rows:
                    known = widened(known, *plain((low, high)), sums.astype(object))  # whole numbers of any size
                low, high, sums = known
                yield *key, low is not None and low < high, *map(means, sums.reshape(shape))

        found = estimates()
        while some := list(islice(found, BLOCK_ROWS)):
            yield pd.DataFrame(some, columns=final.names)

    # Sorted, the sums of a group follow each other, so a task holds one group at a time.
    sums = prepared.mapInPandas(sum_up, partial).repartition(*keys).sortWithinPartitions(*keys)
    return sums.mapInPandas(finish, final)


def full_estimate(estimates: str | Column) -> Column:
    """The estimate with the full weight."""
    return F.get(estimates, F.lit(0))


def sdr_error(estimates: str | Column) -> Column:
    """Successive-difference standard error; null without a full estimate or any replicate estimate."""
    estimates = F.col(estimates) if isinstance(estimates, str) else estimates
    others = F.filter(F.slice(estimates, 2, REPLICATE_COUNT), lambda e: e.isNotNull())
    total = F.aggregate(others, F.lit(0.0), lambda sum_, e: sum_ + F.pow(e - full_estimate(estimates), F.lit(2.0)))
    return F.when(F.size(others) > 0, F.sqrt(F.lit(SDR_FACTOR) * total))


def combined(lists: Sequence[str], combine) -> Column:
    """A list whose elements are ``combine`` of the elements at the same place of ``lists``."""
    return F.transform(F.arrays_zip(*lists), lambda row: combine([row[name] for name in lists]))
