"""Validation, parsing and formatting of floating-point numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    concat,
    floor,
    format_string,
    get,
    isnan,
    length,
    lit,
    log2,
    lpad,
    ltrim,
    regexp_replace,
    repeat,
    reverse,
    rint,
    rpad,
    sequence,
    signum,
    substr,
    substring_index,
    transform,
    when,
)

from gridflow.functions.evaluation import ColumnOrName, as_column, let

_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
# Digit count of the largest double, and the most digits that can be doubled without overflowing a long.
_DOUBLE_DIGITS = 309
_GROUP_DIGITS = 18


def is_finite(*columns: ColumnOrName) -> Column:
    """Return true where no column is null, NaN or infinite. The result is never null."""
    all_finite = lit(True)
    for column in map(as_column, columns):
        # Spark orders NaN above infinity.
        all_finite &= column.isNotNull() & (F.abs(column) < math.inf)
    return all_finite


def finite_or_null(column: ColumnOrName) -> Column:
    return when(is_finite(column), as_column(column))


def nan_to_null(column: ColumnOrName) -> Column:
    return when(~isnan(column), as_column(column))


def is_decimal(text: ColumnOrName) -> Column:
    """Check whether the entire string is a decimal number with optional sign, fraction and exponent."""
    return as_column(text).rlike(_DECIMAL)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, or null if invalid. A plain cast also accepts ``1d``, ``inf`` and hex."""
    return when(is_decimal(text), as_column(text).try_cast("double"))


def plain_decimal(value: ColumnOrName) -> Column:
    """Format a finite number as the shortest string that round-trips, without scientific notation."""
    value = as_column(value)
    text = value.cast("string")
    return when(
        text.contains("E"), let(_shortest_scientific(value), _expand_scientific)
    ).otherwise(text)


def _shortest_scientific(value: Column) -> Column:
    # In scientific notation, casting to string sometimes produces more digits than are needed to round-trip.
    candidates = array(
        *(format_string(f"%.{precision}e", value) for precision in (14, 15, 16))
    )
    return get(F.filter(candidates, lambda text: text.cast("double") == value), 0)


def _expand_scientific(scientific: Column) -> Column:
    digits = regexp_replace(scientific, r"^-|\.|0*e.*", "")
    decimal_pos = substring_index(scientific, "e", -1).cast("int") + 1
    integer_part = when(decimal_pos > 0, rpad(digits, decimal_pos, "0")).otherwise("0")
    fraction = (
        when(decimal_pos <= 0, concat(repeat(lit("0"), -decimal_pos), digits))
        .when(decimal_pos < length(digits), substr(digits, decimal_pos + 1))
        .otherwise("0")
    )
    return concat(
        when(scientific.startswith("-"), "-").otherwise(""),
        integer_part,
        lit("."),
        fraction,
    )


def three_decimals(value: ColumnOrName) -> Column:
    """Format a finite number to three decimal places, rounding its exact binary value half to even.

    The sign is preserved. Spark's built-in formatters round the shortest decimal representation instead,
    which changes the last digit of many values that end in 5.
    """
    value = as_column(value)
    magnitude = F.abs(value)
    fraction = magnitude % 1.0
    thousandths = _nearest_thousandth(fraction)
    rounded = magnitude.try_cast("long") + (thousandths == 1000).cast("long")
    integer_part = when(magnitude < 2.0**63, rounded.cast("string")).otherwise(
        _large_integer_digits(magnitude)
    )
    sign = when(signum(value).cast("string").startswith("-"), "-").otherwise("")
    decimals = lpad((thousandths % 1000).cast("string"), 3, "0")
    return when(is_finite(value), concat(sign, integer_part, lit("."), decimals))


def _large_integer_digits(magnitude: Column) -> Column:
    """Format a number too large for a long by repeatedly doubling its mantissa in little-endian digit groups."""
    base = 10**_GROUP_DIGITS
    exponent = floor(log2(magnitude)).cast("int") - 56
    mantissa = (magnitude / F.pow(2.0, exponent)).cast("long")

    def multiply_by_two(groups: Column, _step: Column) -> Column:
        # A doubled group is even, so adding an incoming carry never causes another carry.
        return transform(
            groups, lambda group, i: 2 * group % base + _carry(get(groups, i - 1), base)
        )

    initial_groups = concat(
        array(mantissa),
        array_repeat(lit(0).cast("long"), _DOUBLE_DIGITS // _GROUP_DIGITS),
    )
    groups = aggregate(sequence(lit(1), exponent), initial_groups, multiply_by_two)
    padded = transform(
        reverse(groups), lambda group: lpad(group.cast("string"), _GROUP_DIGITS, "0")
    )
    return ltrim(array_join(padded, ""), lit("0"))


def _carry(group: Column, base: int) -> Column:
    return when(2 * group >= base, 1).otherwise(0)


def _nearest_thousandth(fraction: Column) -> Column:
    scaled = fraction * 1000.0
    # Rounding can make the product a false tie. Split the factor into high and low parts to get the exact error.
    high_part = fraction.cast("float").cast("double")
    error = (high_part * 1000.0 - scaled) + (fraction - high_part) * 1000.0
    correction = when(scaled % 1.0 == 0.5, signum(error) / 4).otherwise(0.0)
    return rint(scaled + correction).try_cast("long")
