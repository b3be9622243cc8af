"""Parse staged strings into typed values.

Spark's casts are more permissive than the feed formats: they accept ``NaN`` as a number, ``yes`` as a
boolean and ``2024-01`` as a date. Each cast is therefore guarded by a regex of the allowed formats.
Leading and trailing spaces are ignored. Any other input, including a blank string, parses to null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
)

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_BOOLEAN_PATTERN = r"(?i)\A *(?:true|false) *\z"
_ISO_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
_COMPACT_DATE_PATTERN = r"(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})"
_US_DATE_PATTERN = r"([0-9]{2})/([0-9]{2})/(?!0000)([0-9]{4})"
_NON_ISO_DATE_PATTERN = rf"\A *(?:{_COMPACT_DATE_PATTERN}|{_US_DATE_PATTERN}) *\z"

# Above this limit, doubles cannot represent every integer exactly.
_DOUBLE_EXACT_INT_LIMIT = float(2**53)


def to_integer(text: Column | str, dtype: DataType | str = "bigint") -> Column:
    """Parse an optionally signed integer within the range of ``dtype``."""
    return _null_unless_matches(text, _INTEGER_PATTERN).try_cast(dtype)


def to_date(text: Column | str) -> Column:
    """Parse a valid date in ``yyyy-MM-dd``, ``yyyyMMdd`` or ``MM/dd/yyyy`` format."""
    # The capture groups of the non-matching format are empty.
    reordered = F.regexp_replace(
        _null_unless_matches(text, _NON_ISO_DATE_PATTERN),
        _NON_ISO_DATE_PATTERN,
        "$1$6-$2$4-$3$5",
    )
    return F.coalesce(
        _null_unless_matches(text, _ISO_DATE_PATTERN), reordered
    ).try_cast("date")


def to_boolean(text: Column | str) -> Column:
    """Parse ``true`` or ``false`` (case-insensitive), or an integer where only 0 is false."""
    return F.coalesce(
        _null_unless_matches(text, _BOOLEAN_PATTERN).try_cast("boolean"),
        to_integer(text) != 0,
    )


def to_decimal(
    text: Column | str, dtype: DecimalType, fail_on_overflow: bool = True
) -> Column:
    """Parse a decimal via the shortest representation of the nearest double, rounding ties away from zero.

    By default, a number that overflows ``dtype`` raises an error, so a real amount is never silently lost.
    """
    number = _null_unless_matches(text, _NUMBER_PATTERN).try_cast("double")
    overflow_limit = 10.0 ** (dtype.precision - dtype.scale)
    direct_cast_limit = min(overflow_limit, _DOUBLE_EXACT_INT_LIMIT)
    result = F.when(
        number.between(-direct_cast_limit, direct_cast_limit), number.try_cast(dtype)
    )
    if overflow_limit > direct_cast_limit:
        result = result.when(
            number.isNotNull(), _format_large_double(number).try_cast(dtype)
        )
    if not fail_on_overflow:
        return result
    overflow_error = F.raise_error(
        F.concat(text, F.lit(f" is too large for {dtype.simpleString()}"))
    )
    return F.coalesce(result, F.when(number.isNotNull(), overflow_error))


def _format_large_double(number: Column) -> Column:
    """Format a large double as a string, avoiding the up to three extra digits printed before Java 19."""
    long_value = number.try_cast("bigint")
    nearest_multiples = F.transform(
        F.lit([1000, 100, 10, 1]),
        lambda step: F.try_add(
            long_value - long_value % step,
            F.rint(long_value % step / step).cast("int") * step,
        ),
    )
    round_trip_matches = F.filter(
        nearest_multiples, lambda multiple: multiple.cast("double") == number
    )
    return F.coalesce(
        F.get(round_trip_matches, 0).cast("string"), number.cast("string")
    )


def _null_unless_matches(text: Column | str, pattern: str) -> Column:
    value = F.col(text) if isinstance(text, str) else text
    return F.when(value.rlike(pattern), value)


def parse_as(text: Column, dtype: DataType, fail_on_overflow: bool = True) -> Column:
    """Parse ``text`` as ``dtype``. For a string type, the text is returned unchanged."""
    match dtype:
        case StringType():
            return text
        case IntegralType():
            return to_integer(text, dtype)
        case DateType():
            return to_date(text)
        case BooleanType():
            return to_boolean(text)
        case DecimalType():
            return to_decimal(text, dtype, fail_on_overflow)
    raise TypeError(f"staged text cannot be read as {dtype.simpleString()}")
