"""Exact decimal arithmetic for money, hours and percentages.

Reports round in many places, and a value computed in floating point (or by a
decimal division that rounds before the final rounding) can land on the wrong
side of a half. Every rounded ratio therefore goes through :func:`ratio`,
which rounds the exact quotient half away from zero using integral division:

    round(n / d, s) = sign * ((2*|n|*10^s + |d|) div (2*|d|)) / 10^s

All inputs are decimals (sums of decimals are exact in Spark), so the result
is exact whatever the group size. Everything stays a built-in expression, so
it runs inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Working type of ratio operands: 20 integer digits and 8 decimals hold any
# money sum, hour total or revenue product here while keeping the
# intermediate products below Spark's 38-digit limit, so nothing is rescaled.
_WORK = "decimal(28,8)"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def ratio(num: Column | str, den: Column | str, places: int, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to ``places`` decimals.

    Returns ``decimal(38, places)``; NULL when either side is NULL or the
    denominator is zero. The rounded quotient (times ``10^places``) must fit a
    64-bit integer, which holds for any percentage, rate or mean of money; a
    larger one raises an error.
    """
    n = _c(num).cast(_WORK)
    d = _c(den).cast(_WORK)
    top = F.abs(n) * F.lit(Decimal(2 * factor * 10**places)) + F.abs(d)
    bottom = F.abs(d) * F.lit(Decimal(2))
    # ``div`` takes the integral part of the exact decimal quotient.
    too_large = F.try_divide(top.cast("double"), bottom.cast("double")) >= 2.0**63
    quotient = F.when(too_large, F.raise_error(F.lit("ratio out of range"))).otherwise(F.call_function("div", top, bottom))
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    return F.when(d != 0, _scale_down(signed, places))


def _scale_down(q: Column, places: int) -> Column:
    whole = q.cast("decimal(38,0)")
    if places == 0:
        return whole
    return (whole * F.lit(Decimal(1).scaleb(-places))).cast(f"decimal(38,{places})")


def rounded(x: Column | str, places: int) -> Column:
    """An exact decimal rounded half away from zero, as ``decimal(38, places)``."""
    return F.round(_c(x), places).cast(f"decimal(38,{places})")


def cents_to_dollars(c: Column | str) -> Column:
    """Integer cents to exact dollars, ``decimal(20,2)``."""
    return (_c(c).cast("decimal(20,0)") / F.lit(Decimal(100))).cast("decimal(20,2)")


def minutes_to_hours(m: Column | str) -> Column:
    """Whole minutes to hours, rounded half away from zero to 6 places."""
    return (_c(m).cast("decimal(20,0)") / F.lit(Decimal(60))).cast("decimal(38,6)")


def exact_product(a: Column | str, b: Column | str, a_type: str, b_type: str, out: str) -> Column:
    """``a * b`` without Spark trimming the scale: narrow both operands so the
    product's precision stays within 38 digits, then widen to ``out``."""
    return (_c(a).cast(a_type) * _c(b).cast(b_type)).cast(out)


def mean(x: Column | str, places: int, where: Column | None = None) -> Column:
    """Aggregate: mean of the non-NULL values of ``x`` (optionally only where
    ``where`` holds), rounded exactly; NULL when there are none."""
    v = _c(x) if where is None else F.when(where, _c(x))
    return ratio(F.sum(v), F.count(v), places)


def unrounded_mean(x: Column | str, where: Column | None = None) -> Column:
    """Aggregate: mean of the non-NULL values of a decimal, as a double that is
    rounded only by its own precision; NULL when there are none."""
    v = _c(x) if where is None else F.when(where, _c(x))
    return F.try_divide(F.sum(v).cast("double"), F.count(v))


def dsum(x: Column | str, where: Column | None = None) -> Column:
    """Aggregate: sum of ``x`` over the rows where ``where`` holds, other rows
    adding nothing; NULL when no row contributes a value."""
    return F.sum(_c(x) if where is None else F.when(where, _c(x)))


def count_where(cond: Column) -> Column:
    """Aggregate: rows where ``cond`` is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


# -- exact sums of rounded hours from whole minutes ---------------------------
#
# An entry of m whole minutes counts round(m / 60, 6) hours, that is
# round(50000 * m / 3) micro-hours. As 50000 * m leaves the remainder 2m mod 3,
# the rounded value is exactly (50000 * m + fix) / 3, where fix is +1 when
# |m| mod 3 is 1, -1 when it is 2, and 0 otherwise (negated for negative m,
# since halves round away from zero). A sum of rounded hours (or of rounded
# hours times a rate in cents) is therefore exact from two integer sums,
# sum(m) and sum(fix), which aggregate as plain longs. ANSI arithmetic raises
# rather than wraps if a sum ever leaves the long range.

def hour_rounding_fix(minutes: Column | str) -> Column:
    """Per entry: the fix term of its rounded hours (see above); NULL with minutes."""
    m = _c(minutes)
    r = F.abs(m) % F.lit(3)
    fix = F.when(r == 1, F.lit(1)).when(r == 2, F.lit(-1)).otherwise(F.lit(0))
    return F.when(m < 0, -fix).when(m.isNotNull(), fix)


def _from_minute_sums(sum_m: Column | str, sum_fix: Column | str, denominator: int, places: int) -> Column:
    thirds = _c(sum_m).cast("decimal(30,0)") * F.lit(Decimal(50000)) + _c(sum_fix).cast("decimal(30,0)")
    # The quotient is exact: it has at most ``places`` decimals, and the
    # division keeps 8.
    exact = thirds.cast("decimal(30,0)") / F.lit(Decimal(denominator))
    return exact.cast(f"decimal(38,{places})")


def hours_from_minute_sums(sum_m: Column | str, sum_fix: Column | str) -> Column:
    """Aggregate result: the exact sum of rounded hours, ``decimal(38,6)``,
    from the sums of minutes and of their fix terms."""
    return _from_minute_sums(sum_m, sum_fix, 3_000_000, 6)


def dollars_from_minute_cent_sums(sum_m_cents: Column | str, sum_fix_cents: Column | str) -> Column:
    """Aggregate result: the exact sum of rounded hours times a rate in cents,
    in dollars, ``decimal(38,8)``, from sum(minutes * cents) and
    sum(fix * cents)."""
    return _from_minute_sums(sum_m_cents, sum_fix_cents, 300_000_000, 8)
