"""Exact weighted quantiles per group, without gathering a group in one task.

The p-quantile of a group is the smallest value ``v`` whose cumulative
weight (weight of values at most ``v``) reaches ``p`` times the group total.

A group may hold a large share of all rows, so the cumulative weight is
never computed over a whole group's values at once:

1. weights are pre-aggregated per distinct ``(group, value)``;
2. values are mapped to coarse, order-preserving buckets (their leading
   ``digits`` significant digits) and the cumulative weight is computed
   over buckets, a table bounded by about ``9 * 10**(digits-1)`` buckets
   per decade of values;
3. for each ``p`` only the bucket where the cumulative weight crosses
   ``p * total`` is refined value by value, starting from the weight of all
   lower buckets.

Each window therefore sees either one group's buckets or one bucket's
distinct values, both bounded by the value domain, not by the row count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from microsurvey.operators.joins import MAX_BROADCAST_CODES, bounded_broadcast
from microsurvey.session import materialize

# Values that a task keeps of each group for approximate quantiles, and rows it summarizes at once.
SUMMARY_POINTS = 200
SUMMARY_ROWS = 2_000_000


def coarse_bucket(value: str | Column, digits: int = 3) -> Column:
    """Order-preserving bucket of an integer value: its leading ``digits`` digits.

    Values with at most ``digits`` digits are their own bucket.
    """
    v = F.col(value) if isinstance(value, str) else value
    width = F.length(F.abs(v).cast("string"))
    shift = F.greatest(width - F.lit(digits), F.lit(0))
    scale = F.pow(F.lit(10), shift).cast("bigint")
    return (F.floor(v / scale) * scale).cast("bigint")


def distinct_values(df: DataFrame, group: Sequence[str], value: str, weight: str) -> DataFrame:
    """Weight (``__w``) and row count (``__n``) per distinct ``(group, value)``, computed once.

    Rows with a null value or a weight that is null or not positive are
    ignored. The result is bounded by the number of distinct values, not by
    the row count, and is materialized because both quantile passes read it.
    """
    rows = df.where(F.col(value).isNotNull() & (F.col(weight) > 0))
    values = rows.groupBy(*group, value).agg(F.sum(weight).alias("__w"), F.count(F.lit(1)).alias("__n"))
    return materialize(values)


def quantiles_of_values(
    values: DataFrame, group: Sequence[str], value: str, probs: Sequence[float], digits: int = 3
) -> DataFrame:
    """Weighted quantiles from :func:`distinct_values`: one row per group and ``p`` with ``q`` and ``total``."""
    values = values.withColumn("__b", coarse_bucket(value, digits))
    buckets = values.groupBy(*group, "__b").agg(F.sum("__w").alias("__bw"))
    by_group = Window.partitionBy(*group)
    running = by_group.orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = buckets.withColumns(
        {"__total": F.sum("__bw").over(by_group), "__upto": F.sum("__bw").over(running)}
    ).withColumn("__below", F.col("__upto") - F.col("__bw"))

    p_col = F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p")
    target = F.col("p") * F.col("__total")
    crossing = (
        buckets.select(*group, "__b", "__below", "__upto", "__total", p_col)
        .where((F.col("__below") < target) & (F.col("__upto") >= target))
        .select(*group, "__b", "p", "__below", "__total")
    )
    crossing = bounded_broadcast(crossing, MAX_BROADCAST_CODES)

    inside = values.join(crossing, [*group, "__b"], "inner")
    within = Window.partitionBy(*group, "__b", "p").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    inside = inside.withColumn("__cum", F.col("__below") + F.sum("__w").over(within))
    reached = inside.where(F.col("__cum") >= F.col("p") * F.col("__total"))
    return reached.groupBy(*group, "p").agg(F.min(value).alias("q"), F.first("__total").alias("total"))


def weighted_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    weight: str,
    probs: Sequence[float],
    digits: int = 3,
) -> DataFrame:
    """One row per group and ``p``: ``p``, the p-quantile ``q`` and the group ``total`` weight.

    Rows with a null value or a weight that is null or not positive are
    ignored.
    """
    return quantiles_of_values(distinct_values(df, group, value, weight), group, value, probs, digits)


def quantile_columns(
    quantiles: DataFrame, group: Sequence[str], names: dict[float, str]
) -> DataFrame:
    """Spread the quantile rows into one column per probability."""
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("q"))).alias(n) for p, n in names.items()]
    return quantiles.groupBy(*group).agg(*aggs)


def summarized(rows: pd.DataFrame, group: Sequence[str], value: str, points: int) -> pd.DataFrame:
    """Each group cut at ``points`` equal steps of its weight; a step is represented by its highest value."""
    rows = rows.sort_values([*group, value])
    weights = rows.groupby(list(group), dropna=False)["w"]
    rows["step"] = (weights.cumsum() - rows["w"]) * points // weights.transform("sum")
    return rows.groupby([*group, "step"], dropna=False, as_index=False).agg({value: "max", "w": "sum", "n": "sum"}).drop(columns="step")


def approximate_quantiles(
    df: DataFrame, group: Sequence[str], value: str, weight: str, names: dict[float, str], points: int = SUMMARY_POINTS
) -> DataFrame:
    """One row per group: exact row count ``n`` and approximate weighted quantiles of an integer ``value``.

    Every task sends on at most ``points`` values of a group for each
    ``SUMMARY_ROWS`` rows, so the data is read once and hardly anything is
    shuffled. A summary moves less than ``1 / points`` of its weight, and only
    upwards; a result is therefore a value of the group whose weighted rank is
    off by less than that share of the total. Rows with a null value or a
    weight that is null or not positive are ignored.
    """
    rows = df.where(F.col(value).isNotNull() & (F.col(weight) > 0))
    rows = rows.select(*group, F.col(value).cast("bigint").alias(value), F.col(weight).cast("bigint").alias("w"), F.lit(1).cast("bigint").alias("n"))

    def summaries(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size >= SUMMARY_ROWS:
                yield summarized(pd.concat(waiting), group, value, points)
                waiting, size = [], 0
        if size:
            yield summarized(pd.concat(waiting), group, value, points)

    by_group = Window.partitionBy(*group)
    upto = F.sum("w").over(by_group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = rows.mapInPandas(summaries, rows.schema).select("*", upto.alias("upto"), F.sum("w").over(by_group).alias("total"))
    reached = [F.min(F.when(F.col("upto") >= F.lit(float(p)) * F.col("total"), F.col(value))).alias(name) for p, name in names.items()]
    return found.groupBy(*group).agg(F.sum("n").alias("n"), *reached)
