"""Column expressions used by the analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode_sentinel(c: str | Column, code: int) -> Column:
    """Annual amount whose ``code`` means "no charge": the code becomes 0.

    Other values, including the remaining small codes, pass as amounts; null
    stays null.
    """
    x = _col(c)
    return F.when(x == F.lit(code), F.lit(0).cast("bigint")).otherwise(x)


def annualize_cost(c: str | Column, code: int, months: int = 12) -> Column:
    """Monthly amount made annual; its "no charge" ``code`` becomes 0."""
    x = _col(c)
    return F.when(x == F.lit(code), F.lit(0).cast("bigint")).otherwise(x * F.lit(months))


def row_total(cols: Sequence[str | Column], as_double: bool = True) -> Column:
    """Sum across a row, treating null (and NaN) terms as 0.

    Terms are added left to right, so the result equals a hand-written
    ``a + b + c + ...`` over the same values.
    """
    total = None
    for c in cols:
        x = _col(c)
        term = F.coalesce(F.nanvl(x, F.lit(0.0)), F.lit(0.0)) if as_double else F.coalesce(x, F.lit(0))
        total = term if total is None else total + term
    if total is None:
        return F.lit(0.0) if as_double else F.lit(0)
    return total


def remove_first_match(c: str | Column, text: str) -> Column:
    """Remove only the first occurrence of ``text`` (case as written).

    Later occurrences, other spaces and non-ASCII letters stay; a value
    without ``text`` is unchanged.
    """
    x = _col(c)
    pos = F.instr(x, text)
    head = F.substring(x, F.lit(1), pos - F.lit(1))
    tail = F.substring(x, pos + F.lit(len(text)), F.length(x) + F.lit(1))
    return F.when(pos > 0, F.concat(head, tail)).otherwise(x)


def classify_by_set(c: str | Column, members: Iterable[str], inside: str, outside: str) -> Column:
    """``inside`` when the value is one of ``members``, else ``outside``.

    Null and unknown values fall to ``outside``: the default comes from
    ``otherwise``, never from a negated membership test (which is null for a
    null value).
    """
    return F.when(_col(c).isin(list(members)), F.lit(inside)).otherwise(F.lit(outside))


def band_by_range(c: str | Column, bands: Sequence[tuple[str, int, int | None]]) -> Column:
    """Label of the first band ``(label, low, high)`` holding the value.

    Bounds are inclusive; ``high=None`` leaves the band open above. A value in
    no band, or null, gives null.
    """
    x = _col(c)
    expr = None
    for label, low, high in bands:
        cond = x >= F.lit(low) if high is None else x.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")
