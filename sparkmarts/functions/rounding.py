"""Exact half-up rounding of sums and means.

Binary doubles cannot round money reliably: sums drift, and 1.005 is stored below
1.005. So values are summed with all their digits as decimals and divided with integer
arithmetic: ``half_up(S / n, d) = sign(S) * floor((2|S| 10^d + n) / (2n)) / 10^d`` with
``S`` in whole units of 10^-UNIT_DIGITS.

Amounts of LARGEST and more don't fit these decimals. A group that holds one is summed and
rounded as doubles, whose own precision is far coarser than a cent there.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_DIGITS = 20
UNITS = Decimal(10 ** UNIT_DIGITS)
LARGEST = 1e11
#: Sums up to this many units leave room for the products of the division.
LARGEST_UNITS = Decimal(10 ** 34)


def exact_decimal(value: Column) -> Column:
    """A double with all its digits as a decimal; null from LARGEST on."""
    return F.when(F.abs(value) < LARGEST, value).cast(f"decimal(31,{UNIT_DIGITS})")


def units(value: Column) -> Column:
    """A double as a whole number of 10^-UNIT_DIGITS units; null from LARGEST on."""
    return (exact_decimal(value).cast(f"decimal(38,{UNIT_DIGITS})") * F.lit(UNITS)).cast("decimal(38,0)")


def half_up_ratio(total: Column, n: Column, digits: int) -> Column:
    """``total / n`` (``total`` in units) rounded half away from zero.

    The floor is taken as ``(a - pmod(a, b)) / b``, an exact decimal division, so no
    intermediate rounding can push a value across a boundary.
    """
    count = n.cast("decimal(20,0)")
    numerator = F.abs(total) * F.lit(2 * 10 ** digits) + count * F.lit(UNITS)
    denominator = count * F.lit(2 * UNITS)
    quotient = (numerator - F.pmod(numerator, denominator)) / denominator
    return F.signum(total) * quotient.cast("double") / F.lit(float(10 ** digits))


def _rounded(value: Column, n: Column, digits: int) -> Column:
    total = F.sum(units(value))
    fits = (F.count(units(value)) == F.count(value)) & (F.abs(total) < F.lit(LARGEST_UNITS))
    return F.when(F.count(value) > 0, F.when(fits, half_up_ratio(total, n, digits)).otherwise(F.round(F.sum(value) / n, digits)))


def half_up_sum(value: Column, digits: int) -> Column:
    """Aggregate: the sum of a double column, rounded half up from its exact value; null without values."""
    return _rounded(value, F.lit(1), digits)


def half_up_mean(value: Column, digits: int) -> Column:
    """Aggregate: the mean of a double column, rounded half up from its exact value; null without values."""
    return _rounded(value, F.count(value), digits)


def round_half_up(value: Column, digits: int) -> Column:
    """A double rounded half away from zero at ``digits`` places, from all its digits."""
    return F.coalesce(F.round(exact_decimal(value), digits).cast("double"), F.round(value, digits))
