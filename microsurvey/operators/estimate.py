"""Weighted estimators as aggregate expressions.

Amounts and weights are integers, so sums are exact and every ratio divides
once; the results are the same doubles in any engine that sums exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weighted_count(w: str | Column) -> Column:
    """Estimated population: sum of the weights, skipping nulls; 0 for none."""
    return F.coalesce(F.sum(_col(w)), F.lit(0).cast("bigint"))


def exact_sum(product: Column) -> Column:
    """Sum of whole numbers in 38 digits: amounts times weights of many households exceed 64 bits."""
    return F.sum(product.cast("decimal(38,0)"))


def weighted_mean(x: str | Column, w: str | Column) -> Column:
    """``sum(x * w) / sum(w)`` over rows where ``x`` is present.

    A missing value drops its weight too. The mean is null when no present
    value has weight (denominator 0 or no rows) and when a present value has
    no weight.
    """
    xv, wv = _col(x), _col(w)
    num = exact_sum(xv * wv).cast("double")
    den = F.sum(F.when(xv.isNotNull(), wv))
    unweighted = F.count(F.when(xv.isNotNull() & wv.isNull(), F.lit(1)))
    return F.when(unweighted > 0, F.lit(None).cast("double")).otherwise(F.try_divide(num, den.cast("double")))


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, 0 when ``den`` is 0 or null."""
    return F.coalesce(F.try_divide(_col(num).cast("double"), _col(den).cast("double")), F.lit(0.0))


def group_mean_on_rows(df: DataFrame, columns: Mapping[str, str], keys: Sequence[str]) -> DataFrame:
    """Put the group mean of each column on every row of the group.

    ``columns`` maps output name to input column. Nulls are skipped; a group
    of nulls gives null. Meant for small groups such as the members of a
    household, whose rows meet in one task.
    """
    group = Window.partitionBy(*keys)
    return df.select("*", *[F.avg(src).over(group).alias(out) for out, src in columns.items()])
