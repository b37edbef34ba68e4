"""Strict number parsing, percent changes and statistics that handle zero variance."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    covar_pop,
    greatest,
    lit,
    rint,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from marketmart.schema import CHANGE_TYPE

# The casts validate number syntax. These patterns filter out input they would wrongly accept:
# non-ASCII digits, control characters, and exponents that take minutes to round.
_INTEGER_PATTERN = r"\A[0-9+\-\s]*+\z"
_DECIMAL_PATTERN = r"\A[0-9.+\-\s]*+(?:[eE][+-]?0*[0-9]{1,4}\s*)?\z"

# Values that equal or underflow to zero, with exponents too large to cast: "0e99", "1e-999999999".
_EXACT_ZERO_PATTERN = r"(?:0++\.?0*+|\.0++)[eE][+-]?[0-9]+"
_UNDERFLOW_PATTERN = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)[eE]-0*+[0-9]{5,}"
_ZERO_PATTERN = rf"\A\s*[+-]?(?:{_EXACT_ZERO_PATTERN}|{_UNDERFLOW_PATTERN})\s*\z"

# Mathematically equal means of doubles can differ in their last bits due to summation order.
_FLOAT_TOLERANCE = 1e-13


def parse_number(text: Column, data_type: str) -> Column:
    """Parse text as `bigint` or a decimal type, returning null on invalid input or overflow.

    A sign and surrounding whitespace are allowed. Decimals may have a decimal point and an
    exponent, and are rounded half away from zero.
    """
    if data_type == "bigint":
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    return coalesce(
        when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type)),
        when(text.rlike(_ZERO_PATTERN), lit(0).cast(data_type)),
    )


def to_cents(price: Column | str) -> Column:
    """Convert a two-decimal price to exact integer cents."""
    price_col = col(price) if isinstance(price, str) else price
    return rint(price_col.cast("double") * 100).cast("bigint")


def price_return(close: Column | str, prev_close: Column | str) -> Column:
    """Compute the percent change between two positive prices as a correctly rounded double.

    Dividing integer cents ensures that equal ratios give equal doubles and equal prices give
    exactly 0.
    """
    return (to_cents(close) - to_cents(prev_close)) * 100 / to_cents(prev_close)


def relative_change(current: Column, previous: Column) -> Column:
    """Compute (current - previous) / previous as a decimal; null if `previous` is zero.

    Intended for prices and observation values. Widening the numerator gives the quotient enough
    precision to avoid double-rounding errors when it is later rounded to six decimals.
    """
    return try_divide((current - previous).cast("decimal(18,6)"), previous)


def rounded_percent_change(current: Column, previous: Column) -> Column:
    """Compute the percent change, rounded exactly to four decimals, half away from zero."""
    return F.round(relative_change(current, previous), 6) * 100


def change_percent(value: Column, previous: Column) -> Column:
    """Compute an observation's stored change: 0 if `previous` is null or zero, null on overflow."""
    has_baseline = previous.isNotNull() & (previous != 0)
    return (
        when(has_baseline, rounded_percent_change(value, previous))
        .otherwise(0)
        .try_cast(CHANGE_TYPE)
    )


def round_summary_metric(mean: Column) -> Column:
    """Round a decimal mean to two places (half to even), replacing null with 0."""
    return coalesce(bround(mean, 2), lit(0)).cast("decimal(18,2)")


def has_variance(value: Column) -> Column:
    """Aggregate: check whether a group's values differ by more than floating-point error."""
    min_value, max_value = F.min(value), F.max(value)
    return (
        max_value - min_value
        > greatest(F.abs(min_value), F.abs(max_value)) * _FLOAT_TOLERANCE
    )


def correlation(x: Column, y: Column) -> Column:
    """Aggregate: compute Pearson correlation of non-null pairs; null if x or y is constant."""
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_variance(x) & has_variance(y), pearson)


def regression_slope(y: Column, x: Column) -> Column:
    """Aggregate: compute the least-squares slope of y on x; null if x is constant."""
    return when(has_variance(x), try_divide(covar_pop(x, y), var_pop(x)))
