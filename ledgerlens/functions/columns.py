"""Small column builders: guarded ratios, money sums and month arithmetic.

ANSI mode makes ``x / 0`` an error, so every ratio goes through a guard that
returns the metric's own default when the divisor is not positive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def money_sum(c: Column | str, when: Column | None = None) -> Column:
    """Exact decimal sum with nulls (and non-matching rows) counted as 0."""
    col = F.col(c) if isinstance(c, str) else c
    if when is not None:
        col = F.when(when, col)
    return F.coalesce(F.sum(col), F.lit(0).cast("decimal(28,2)"))


def guarded_ratio(num: Column, den: Column, default: Column | float | None = 0.0,
                  scale: float = 1.0) -> Column:
    """``scale * num / den`` when ``den > 0``, else ``default``."""
    value = F.try_divide(as_double(num) * F.lit(scale), as_double(den))
    dflt = default if isinstance(default, Column) else F.lit(default).cast("double")
    return F.when(as_double(den) > 0, value).otherwise(dflt)


def guarded_pct(num: Column, den: Column, default: Column | float | None = 0.0) -> Column:
    """Percent ``100 * num / den`` when ``den > 0``, else ``default``."""
    return guarded_ratio(num, den, default, scale=100.0)


def month_start(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(col, "MM")


def month_index(c: Column | str) -> Column:
    """Calendar months since year 0: differences give whole-month offsets."""
    col = F.col(c) if isinstance(c, str) else c
    return F.year(col) * 12 + F.month(col)
