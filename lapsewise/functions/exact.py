"""Exact decimal arithmetic and rounding half away from zero.

Money stays exact: prices are taken in their shortest decimal form, summed
as decimals, and every mean or percentage is formed from exact integers and
rounded once, half away from zero.  Rounding a double, or a decimal quotient
that was already rounded to a working scale, can land on the wrong side of a
half; the integer formula below cannot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact working type for unrounded prices: shortest decimal form of the double.
PRICE_EXACT = "decimal(24,8)"
# Wide integer type for scaled numerators and denominators.
WIDE_INT = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_price(price: Column | str) -> Column:
    """A double price as its shortest decimal form (Spark converts via the
    double's shortest string, so 0.285 stays 0.285, not 0.28499...)."""
    return _col(price).cast(PRICE_EXACT)


def rounded_price(price: Column | str) -> Column:
    """Price rounded half away from zero to 2 places, as stored on order lines."""
    return F.round(exact_price(price), 2).cast("decimal(10,2)")


def floor_div(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` for non-negative integers ``a`` and positive ``b``.

    Decimal division rounds its quotient to a working scale, which can push a
    value just below an integer up to it; one exact multiplication corrects
    that case.
    """
    a = a.cast(WIDE_INT)
    b = b.cast(WIDE_INT)
    q0 = F.floor(a / b).cast(WIDE_INT)
    return F.when(q0 * b > a, q0 - 1).otherwise(q0).cast(WIDE_INT)


def div_round(num: Column, den: Column, out_type: str) -> Column:
    """Round the exact ratio ``num / den`` of integers half away from zero.

    ``num`` and ``den`` must be exact integers (``den`` positive), with ``num``
    already scaled by 10^places.  Null when ``den`` is 0 or null.
    """
    n = num.cast(WIDE_INT)
    d = den.cast(WIDE_INT)
    q = floor_div(F.abs(n) * 2 + d, d * 2)
    sign = F.when(n < 0, F.lit(-1)).otherwise(F.lit(1)).cast(WIDE_INT)
    return F.when(d.isNull() | (d == 0), F.lit(None)).otherwise(sign * q).cast(out_type)


def ratio_round(num: Column, den: Column, places: int, num_scale: int = 0,
                out_type: str | None = None) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals.

    ``num`` is an exact decimal with ``num_scale`` decimals (for example money
    at scale 2) and ``den`` an exact integer.  The ratio is formed from whole
    numbers: ``num * 10^num_scale`` over ``den * 10^num_scale`` scaled by
    ``10^places``, so no intermediate rounding can occur.
    """
    out_type = out_type or f"decimal(38,{places})"
    scaled_num = (num * F.lit(10 ** num_scale)).cast(WIDE_INT) * F.lit(10 ** places)
    scaled_den = (den * F.lit(10 ** num_scale)).cast(WIDE_INT)
    whole = div_round(scaled_num, scaled_den, WIDE_INT)
    return (whole.cast(f"decimal(38,{places})") / F.lit(10 ** places)).cast(out_type)


def decimal_ratio_round(num: Column, den: Column, scale: int, places: int,
                        out_type: str | None = None) -> Column:
    """Ratio of two exact decimals of the same ``scale``, rounded to ``places``."""
    out_type = out_type or f"decimal(38,{places})"
    n = (num * F.lit(10 ** scale)).cast(WIDE_INT) * F.lit(10 ** places)
    d = (den * F.lit(10 ** scale)).cast(WIDE_INT)
    whole = div_round(n, d, WIDE_INT)
    return (whole.cast(f"decimal(38,{places})") / F.lit(10 ** places)).cast(out_type)


def round_half_away(x: Column, places: int) -> Column:
    """Round a double half away from zero (for values that are not exact ratios)."""
    return F.round(x, places)
