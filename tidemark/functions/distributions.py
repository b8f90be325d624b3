"""Tail probabilities of the normal, chi-square and Student t distributions.

Spark SQL has no error function, so these call the special functions of
Apache Commons Math, which ships with Spark, through ``try_reflect``.  They are
meant for aggregated rows (one per test), never for row-level data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def _call(cls: str, method: str, *args: Column) -> Column:
    guarded = [a.cast("double") for a in args]
    any_null = None
    for a in guarded:
        cond = a.isNull() | F.isnan(a)
        any_null = cond if any_null is None else (any_null | cond)
    value = F.call_function("try_reflect", F.lit(cls), F.lit(method), *guarded).cast("double")
    return F.when(any_null, F.lit(None).cast("double")).otherwise(value)


def normal_two_sided_p(z) -> Column:
    """P(|Z| >= |z|) for a standard normal Z."""
    return _call(_ERF, "erfc", F.abs(_c(z)) / F.sqrt(F.lit(2.0)))


def normal_cdf(z) -> Column:
    return F.lit(0.5) * _call(_ERF, "erfc", -_c(z) / F.sqrt(F.lit(2.0)))


def chi2_sf(x, df) -> Column:
    """Upper tail of the chi-square distribution with ``df`` degrees of freedom."""
    xx = _c(x).cast("double")
    d = (_c(df) if isinstance(df, Column) else F.lit(df)).cast("double")
    p = _call(_GAMMA, "regularizedGammaQ", d / 2.0, F.greatest(xx, F.lit(0.0)) / 2.0)
    return F.when(xx.isNull() | d.isNull(), F.lit(None).cast("double")).otherwise(p)


def t_two_sided_p(t, df) -> Column:
    """P(|T| >= |t|) for Student t with ``df`` degrees of freedom."""
    tt = _c(t).cast("double")
    d = (_c(df) if isinstance(df, Column) else F.lit(df)).cast("double")
    return _call(_BETA, "regularizedBeta", d / (d + tt * tt), d / 2.0, F.lit(0.5))
