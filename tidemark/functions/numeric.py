"""Rounding and guarded arithmetic on columns.

Reports round percentages half away from zero.  For a ratio of two counts
the rounding is done in exact integer arithmetic, so a value such as 12.25
never lands on the wrong side because of binary floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def pct_of_counts(num, den, decimals: int = 1) -> Column:
    """100 * num / den rounded half away from zero; NULL when den is 0 or NULL.

    Computed as floor((2 * 10^(d+2) * |num| + den) / (2 * den)) / 10^d with
    integers, then the sign is restored.
    """
    n = _c(num).cast("long")
    d = _c(den).cast("long")
    scale = 10 ** decimals
    mag = F.floor((F.abs(n) * F.lit(2 * 100 * scale) + d) / (d * 2))
    value = (F.signum(n.cast("double")) * mag / F.lit(float(scale)))
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(value.cast("double"))


def safe_div(num, den) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def round_half_up(x, decimals: int = 0) -> Column:
    """Half away from zero on the decimal value of x (Spark's ``round``)."""
    return F.round(_c(x), decimals)


def round_half_even(x, decimals: int = 0) -> Column:
    """Banker's rounding, as pandas and NumPy do."""
    return F.bround(_c(x), decimals)


def pct_half_up_decimal(num, den, decimals: int = 1) -> Column:
    """100 * num / den for decimal inputs, exact decimal division, half up."""
    n = _c(num).cast("decimal(38,6)")
    d = _c(den).cast("decimal(38,6)")
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(
        F.round(F.try_divide(n * F.lit(100), d), decimals).cast("double"))
