"""Exact decimal rendering and white-space trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a string.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Decimals kept of a number: all that the shortest text of a double from 1 up can have.
_DECIMALS = 17
# Ratings and counts are scaled by this factor to exact integers before rounding.
_SCALE = 10**_DECIMALS


def trim_space(c: Column) -> Column:
    """Trim any Unicode white space from both ends (``trim`` only drops U+0020)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor of a / b for non-negative decimal(38,0) values."""
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def exact_sum(c: Column) -> Column:
    """Sum of doubles as the decimals they are written as, without binary rounding."""
    return F.sum(c.cast(f"decimal(28,{_DECIMALS})"))


def half_up_2dp(numerator: Column, denominator: Column) -> Column:
    """Render numerator / denominator rounded half up to two decimals, e.g. ``2.13``.

    Both inputs must be non-negative and exact (integers, decimals, or doubles
    holding short decimals such as ratings). The rounding runs in integer
    arithmetic, so ``0.125`` becomes ``0.13`` and a binary approximation never
    tips a tie the wrong way. A zero denominator gives null.
    """
    num = (numerator.cast(f"decimal(38,{_DECIMALS})") * F.lit(_SCALE)).cast("decimal(38,0)")
    den = (denominator.cast("decimal(38,0)") * F.lit(_SCALE)).cast("decimal(38,0)")
    cents = _floor_div(num * F.lit(200) + den, den * F.lit(2))
    return F.when(denominator != 0, format_cents(cents))


def format_cents(cents: Column) -> Column:
    """Render a non-negative number of hundredths as ``units.cc``."""
    units = F.floor(cents / F.lit(100)).cast("bigint")
    rest = F.pmod(cents, F.lit(100)).cast("bigint")
    return F.concat(units.cast("string"), F.lit("."), F.lpad(rest.cast("string"), 2, "0"))
