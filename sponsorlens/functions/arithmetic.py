"""Exact division with a single rounding step (half away from zero), and other numeric helpers.

Doubles round monetary values incorrectly (100 * (23 / 160) evaluates to just under 14.375), and
Spark's decimal division and `avg` round an intermediate result. These ratios truncate the quotient
one digit past the target scale, which cannot affect the rounded result, and then round.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr, when


def positive_or_null(value: str) -> str:
    """Return SQL for the value if positive, else null. Used to guard divisors, giving a null quotient."""
    return f"if({value} > 0, {value}, NULL)"


def to_cents(dollars: str) -> str:
    """Return SQL that converts a dollar amount with two decimal places to integer cents."""
    return f"bigint({dollars} * 100)"


def integer_ratio(
    numerator: str, divisor: str, times: int = 1, only_if: str = "true"
) -> Column:
    """`times * numerator / divisor` as decimal(18,2); null unless the divisor is positive.

    This is the cheap form for per-row work. It divides 64-bit integers, so
    `times * numerator` must stay below 10^15.
    """
    thousandths = (
        f"bigint({numerator}) * {1000 * times} div {positive_or_null(divisor)}"
    )
    return expr(
        f"if({only_if}, (({thousandths})::decimal(18,0) * 0.001)::decimal(18,2), NULL)"
    )


def decimal_ratio(
    numerator: str, divisor: str, times: int = 1, precision: int = 18, places: int = 2
) -> Column:
    """Return `times * numerator / divisor` for totals of any size with up to six decimal places.

    The result is null if the divisor is zero or the quotient overflows `precision`.
    """
    scale_factor = 10 ** (places + 1)
    scaled = f"({numerator}) * {times * scale_factor}BD"
    safe_divisor = f"if({divisor} <> 0, {divisor}, NULL)"
    truncated = (
        f"(({scaled} - {scaled} % {safe_divisor}) / {safe_divisor})::decimal(30,0)"
    )
    return expr(
        f"try_cast({truncated} * {1 / Decimal(scale_factor):f} AS decimal({precision},{places}))"
    )


def exact_mean(value: str) -> Column:
    """Aggregate function: return the mean of non-null values to two decimal places, or null if there are none."""
    return decimal_ratio(f"sum({value})", f"count({value})")


def unrounded_mean(value: str) -> Column:
    """Aggregate function: return the mean as a double, using an exact sum so it is independent of row order."""
    return expr(f"double(sum({value}) / count({value}))")


def correlation(left: str, right: str) -> Column:
    """Aggregate function: return the Pearson correlation of two non-null columns, or null if either is constant."""
    both_vary = expr(f"min({left}) < max({left}) AND min({right}) < max({right})")
    pearson = expr(
        f"try_divide(covar_pop({left}, {right}), stddev_pop({left}) * stddev_pop({right}))"
    )
    return when(both_vary, clamp(pearson, -1.0, 1.0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to the closed interval [low, high], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
