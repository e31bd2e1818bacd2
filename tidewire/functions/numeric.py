"""Rounding and statistics helpers.

Three roundings are in use and are kept apart on purpose:

* :func:`round_half_even_exact` rounds the exact binary value of a double,
  ties to even (the arithmetic of the tick-to-tick change columns).
* :func:`round_half_up` is Spark's ``round``: half away from zero on the
  shortest decimal form of the double (the gold and mart columns).
* :func:`exact_mean_rounded` rounds the exact decimal mean of the stored
  values once, half away from zero, so that the result does not depend on
  the order in which a distributed sum adds its parts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places of the values in an exact sum, and the magnitude it takes.
EXACT_SCALE = 18
EXACT_LIMIT = 1e12


def round_half_even_exact(x: Column, places: int) -> Column:
    """Round the exact binary value of ``x`` to ``places``, exact ties to even.

    ``format_number`` formats the exact binary value with half-even rounding;
    the grouping commas are removed and the text read back.  Adding 0.0 turns
    a negative zero into zero.  Infinite or NaN input gives null.
    """
    text = F.regexp_replace(F.format_number(x, places), ",", "")
    return text.try_cast("double") + F.lit(0.0)


def round_half_up(x: Column, places: int) -> Column:
    """Half away from zero on the shortest decimal form (Spark ``round``)."""
    return F.round(x, places)


def price_change(price: Column, previous: Column) -> Column:
    """Tick-to-tick change: the double difference at 4 places (exact binary
    value, ties to even)."""
    return round_half_even_exact(price - previous, 4)


def price_change_pct(price: Column, previous: Column) -> Column:
    """Percent change: (price - previous) / previous * 100 in that order, from
    the unrounded difference, at 2 places; null when ``previous`` is 0."""
    pct = F.when(previous != 0, (price - previous) / previous * F.lit(100.0))
    return round_half_even_exact(pct, 2)


def magnitude(x: Column, places: int = 2) -> Column:
    """Absolute value, rounded half up to ``places``."""
    return round_half_up(F.abs(x), places)


def _scaled(x: Column) -> Column:
    """``x`` as an exact integer count of 10^-EXACT_SCALE units; null for
    infinities, NaN and magnitudes of EXACT_LIMIT or more."""
    units = x.cast(f"decimal(38,{EXACT_SCALE})") * F.lit(10**EXACT_SCALE).cast("decimal(19,0)")
    return F.when(F.abs(x) < F.lit(EXACT_LIMIT), units.cast("decimal(38,0)"))


def bounded_mean(x: Column) -> Column:
    """Aggregate: mean of the non-null values, never outside their range, so
    that the mean of equal values is that value."""
    return F.greatest(F.min(x), F.least(F.max(x), F.avg(x)))


def exact_mean_rounded(x: Column, places: int) -> Column:
    """Aggregate: mean of the non-null values of ``x``, computed exactly and
    rounded once, half away from zero, to ``places``.  Null when there are
    no values.  Magnitudes of 1e12 or more are summed as doubles beside the
    exact sum; infinities and NaN are left out rather than failing the job.
    The whole aggregate stays small enough for generated code.

    Values are summed as integers of 10^-18 units in a 38-digit decimal, and
    the rounded quotient comes from an integral division, so the answer is
    the same however the rows are partitioned.
    """
    scaled = _scaled(x)
    total = F.sum(scaled)
    n = F.count(scaled).cast("decimal(38,0)")
    unit = F.lit(10**EXACT_SCALE).cast("decimal(38,0)")
    ten_d = F.lit(10**places).cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    # floor((2|S| 10^d + n u) / (2 n u)) by exact integer arithmetic: the
    # remainder is taken off first, so the division below has no fraction.
    numerator = F.abs(total) * two * ten_d + n * unit
    denominator = two * n * unit
    q = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("decimal(38,0)")
    signed = F.when(total < 0, -q).otherwise(q)
    exact = F.when(F.count(scaled) > 0, signed.cast("double") / F.lit(float(10**places)))
    large = F.when((F.abs(x) >= F.lit(EXACT_LIMIT)) & (F.abs(x) < F.lit(float("inf"))), x)
    both = F.coalesce(total.cast("double") / F.lit(float(10**EXACT_SCALE)), F.lit(0.0)) + F.sum(large)
    rounded = F.round(both / (F.count(scaled) + F.count(large)), places)
    return F.when(F.count(large) > 0, rounded).otherwise(exact)


def pearson(y: Column, x: Column) -> Column:
    """Aggregate: Pearson correlation over rows where both are non-null.

    Null (never an error) with fewer than two pairs or a constant side;
    clamped to [-1, 1] against floating-point overshoot.
    """
    return pearson_of(F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x))


def pearson_of(sxy: Column, sxx: Column, syy: Column) -> Column:
    """Pearson correlation from the sums of squared and multiplied deviations."""
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def fit_slope(y: Column, x: Column) -> Column:
    """Aggregate: least-squares slope of ``y`` on ``x``; null when undefined."""
    return F.try_divide(F.regr_sxy(y, x), F.regr_sxx(y, x))


def fit_intercept(y: Column, x: Column) -> Column:
    """Aggregate: least-squares intercept of ``y`` on ``x``; null when undefined."""
    slope = fit_slope(y, x)
    return F.regr_avgy(y, x) - slope * F.regr_avgx(y, x)
