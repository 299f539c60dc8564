"""Sums and ratios that handle empty input and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, nullif, try_divide, when

from tillhouse.functions.columns import ColumnOrName, as_column


def sum_or_zero(column: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 if there are none."""
    values = (
        as_column(column) if condition is None else when(condition, as_column(column))
    )
    return coalesce(F.sum(values), lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    scale: int,
    half_up: bool = False,
) -> Column:
    """Return the ratio rounded to ``scale`` decimal places, or null if ``denominator`` is 0.

    Rounding is half-even unless ``half_up`` is set. Both inputs must be non-negative integers or
    decimals. Rounding uses the remainder of an exact division to avoid intermediate rounding.
    """
    scaled = as_column(numerator).cast("decimal(30,6)") * 10**scale
    divisor = nullif(as_column(denominator).cast("decimal(30,6)"), lit(0))
    quotient = call_function("div", scaled, divisor)
    twice_remainder = scaled % divisor * 2
    tie_rounds_up = lit(True) if half_up else quotient % 2 == 1
    rounds_up = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & tie_rounds_up
    )
    return (quotient + rounds_up.cast("long")) / float(10**scale)


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the percentage rounded half-even to 1 decimal place, or 0 if ``denominator`` is 0."""
    scaled = as_column(numerator).cast("decimal(22,2)") * 100
    return coalesce(rounded_ratio(scaled, denominator, 1), lit(0.0))
