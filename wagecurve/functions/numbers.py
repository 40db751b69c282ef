"""Column expressions for number parsing and common numeric operations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType

_PLAIN_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
# Capture groups: sign, integer digits, fractional digits, exponent.
_DECIMAL = (
    r"\A *+([+-]?)(?=\.?[0-9])([0-9]*+)(?:\.([0-9]*+))?(?:[eE]([+-]?[0-9]++))? *+\z"
)
_MAX_TRAILING_ZEROS = 18


def parse_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer, or null if invalid or out of range."""
    return F.when(text.rlike(_PLAIN_INTEGER), text.try_cast("long"))


def is_decimal(text: Column) -> Column:
    """Return whether the text is a decimal number, rejecting ``NaN``, ``Infinity`` and ``1d``."""
    return text.rlike(_DECIMAL)


def whole_number(text: Column) -> Column:
    """Parse a 64-bit integer in any decimal notation, e.g. ``1.0`` or ``1e3``, or null if invalid.

    The decimal point is shifted using string operations, because casting through a fractional
    type would lose precision and accept values that are only close to an integer.
    """
    # Handle rare notations in a lambda so the generated code stays within the JVM's compile limit.
    integer_text = F.transform(F.array(text), _decimal_to_integer_text)[0]
    return (
        F.when(text.rlike(_PLAIN_INTEGER), text)
        .otherwise(integer_text)
        .try_cast("long")
    )


def _decimal_to_integer_text(text: Column) -> Column:
    sign, int_part, frac_part, exponent = (
        F.regexp_extract(text, _DECIMAL, i) for i in range(1, 5)
    )
    zero = F.lit("0")
    digits = F.rtrim(F.concat(int_part, frac_part), zero)
    trailing_zeros = (
        F.zeroifnull(exponent.try_cast("double"))
        + F.length(int_part)
        - F.length(digits)
    )
    return (
        F.when(~is_decimal(text), None)
        .when(digits == "", zero)
        .when(
            trailing_zeros.between(0, _MAX_TRAILING_ZEROS),
            F.concat(sign, digits, F.repeat(zero, trailing_zeros.cast("int"))),
        )
    )


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def try_cast_text(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type``, returning null for invalid values."""
    if data_type == LongType():
        return whole_number(text)
    if data_type == DoubleType():
        return F.when(is_decimal(text), finite_or_null(text.try_cast("double")))
    if data_type == StringType():
        return text
    raise TypeError(
        f"CSV columns are bigint, double or string, not {data_type.simpleString()}"
    )


def whole_year(year: Column) -> Column:
    """Round to the nearest year (half to even), returning null for non-finite values."""
    return F.rint(finite_or_null(year))


def positive_or_null(number: Column | str) -> Column:
    """Replace zero and negative values with null."""
    number = F.col(number) if isinstance(number, str) else number
    return F.when(number > 0, number)


def differs_beyond_tolerance(left: Column, right: Column, tolerance: float) -> Column:
    """Return whether exactly one value is null or the relative difference exceeds ``tolerance``.

    The difference is measured relative to the larger absolute value.
    """
    max_abs = F.greatest(F.abs(left), F.abs(right))
    exceeds_tolerance = (F.abs(left - right) > tolerance * max_abs) | (
        max_abs == float("inf")
    )
    return ~left.eqNullSafe(right) & F.coalesce(exceeds_tolerance, F.lit(True))


def uniform_hash(*columns: Column | str) -> Column:
    """Hash columns to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(2**52)


def position_in_partition() -> Column:
    """Return the zero-based row index within a partition.

    The index is stored in the lower 33 bits of ``monotonically_increasing_id``.
    """
    return F.monotonically_increasing_id() % 2**33
