"""Statistics as aggregate Column expressions.

All of them are algebraic (sums and counts), so Spark combines them map-side
before the shuffle and a hot group never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson's r over the pairs where both sides are non-NULL and not NaN.

    Population covariance over the product of population standard
    deviations. NULL when either deviation is zero (a constant side or a
    single pair), with ANSI mode on or off.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    ok = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    xs = F.when(ok, x.cast("double"))
    ys = F.when(ok, y.cast("double"))
    sxx = F.regr_sxx(ys, xs)
    syy = F.regr_syy(ys, xs)
    sxy = F.regr_sxy(ys, xs)
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def complete_pairs(x: Column | str, y: Column | str) -> Column:
    """Number of pairs used by :func:`pearson`."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    ok = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    return F.count(F.when(ok, F.lit(1)))


def ols_slope(y: Column | str, x: Column | str) -> Column:
    """Least-squares slope of y on x; NULL when x does not vary."""
    sxx = F.regr_sxx(y, x)
    return F.when(sxx > 0, F.regr_sxy(y, x) / sxx)


def ols_intercept(y: Column | str, x: Column | str) -> Column:
    """Least-squares intercept of y on x; NULL when x does not vary."""
    sxx = F.regr_sxx(y, x)
    return F.when(sxx > 0, F.regr_intercept(y, x))
