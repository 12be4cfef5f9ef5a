"""Ratios rounded half-up (away from zero) to a fixed number of places, computed exactly.

Rounding a double, or a decimal quotient that was already rounded to a few places, can
land on the wrong side of a half. These helpers work on whole numbers (counts or cents)
and use an exact remainder, so ``round(100 * n / d, 2)`` is right for any inputs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WIDE = T.DecimalType(38, 0)


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def _floor_div(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` for non-negative whole decimals ``a`` and positive ``b``."""
    return ((a - a % b) / b).cast(_WIDE)


def half_up_ratio(num, den, places: int = 2, scale_by: int = 1) -> Column:
    """``round(scale_by * num / den, places)`` as a double, half away from zero.

    ``num`` and ``den`` must be whole numbers; the result is NULL when either is NULL or
    ``den`` is 0.
    """
    n = _col(num).cast(_WIDE)
    d = _col(den).cast(_WIDE)
    unit = 10**places
    d_abs = F.when(d != 0, F.abs(d)).cast(_WIDE)
    negative = (n < 0) != (d < 0)
    mag = (F.abs(n) * F.lit(2 * unit * scale_by).cast(_WIDE) + d_abs).cast(_WIDE)
    q = _floor_div(mag, (d_abs * F.lit(2).cast(_WIDE)).cast(_WIDE))
    signed = F.when(negative & (q != 0), -q).otherwise(q)
    return signed.cast("double") / F.lit(float(unit))


def half_up_pct(num, den, places: int = 2) -> Column:
    """``100 * num / den`` rounded half-up, for whole-number inputs; NULL for a zero divisor."""
    return half_up_ratio(num, den, places, scale_by=100)


def to_cents(c) -> Column:
    """Exact money (two decimal places) as a whole number of cents."""
    return (_col(c) * F.lit(100)).cast(_WIDE)


def mean_half_up(total, count, places: int = 2, total_places: int = 0) -> Column:
    """Mean ``total / count`` rounded half-up, where ``total`` has ``total_places`` decimals.

    For money sums pass ``total_places=2``: the sum is turned into whole cents first.
    """
    t = _col(total)
    scale = 10**total_places
    if total_places:
        t = t * F.lit(scale)
    return half_up_ratio(t.cast(_WIDE), _col(count).cast(_WIDE) * F.lit(scale), places)


def pct_sql(num: str, den: str, places: int = 2, scale_by: int = 100) -> str:
    """SQL text for ``round(scale_by * num / den, places)`` half-up over whole numbers (NULL for 0)."""
    unit = 10**places
    return (
        f"(CASE WHEN ({den}) = 0 OR ({den}) IS NULL OR ({num}) IS NULL THEN NULL "
        f"ELSE sign(({num}) * ({den})) * ((abs(CAST({num} AS HUGEINT)) * {2 * unit * scale_by} + abs(CAST({den} AS HUGEINT))) "
        f"// (2 * abs(CAST({den} AS HUGEINT)))) / {float(unit)} END)"
    )


def ratio_sql(num: str, den: str, places: int = 2) -> str:
    """SQL text for ``round(num / den, places)`` half-up over whole numbers (NULL for 0)."""
    return pct_sql(num, den, places, scale_by=1)


def money_mean_sql(total: str, den: str, places: int = 2) -> str:
    """SQL text for ``round(total / den, places)`` half-up where ``total`` is money with two decimals."""
    return ratio_sql(f"CAST(({total}) * 100 AS HUGEINT)", f"(({den}) * 100)", places)
