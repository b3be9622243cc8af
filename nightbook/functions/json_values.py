"""Helpers for parsed JSON values, stored as Spark variants to distinguish ``"[1]"`` from ``[1]``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Enough optional decimal places to format the smallest double without an exponent.
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340
# Matches an object, an array or a number with an exponent after Spark casts it to a string.
_NEEDS_TYPE_CHECK_PATTERN = r"\A(?:[{\[]|-?[0-9]+\.(?:0\z|[0-9]+E))"
# Matches a plain number that exceeds variant precision, preceded by any sequence of other JSON tokens.
_LONG_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?!-?[0-9.]{39,}+(?![eE]))[-0-9][-+.eE0-9]*+)*+)'
    r"(-?(?:0|[1-9][0-9]*+))(?:(\.[0-9]*[1-9])0*+|\.0++)?(?=\s*+[,\]}])"
)


def quote_long_numbers(json: Column) -> Column:
    """Quote plain numbers of more than 38 digits in JSON text, so parsing does not lose precision."""
    quoted = F.regexp_replace(json, _LONG_NUMBER_PATTERN, '$1"$2$3"')
    return F.when(json.rlike("[0-9.]{39}"), quoted).otherwise(json)


def is_nested(value: Column) -> Column:
    """Return whether the value is an object or an array."""
    variant_type = F.schema_of_variant(value)
    return variant_type.startswith("OBJECT") | variant_type.startswith("ARRAY")


def to_scalar_strings(values: Column) -> Column:
    """Convert each element of a variant array to its string form for staging.

    Strings are unescaped, numbers use plain notation without trailing fractional zeros, and booleans
    become ``true`` or ``false``. Nulls, objects and arrays become null.

    A single expression handles all fields of a record, because one expression per field generates a
    method too large for the JVM to compile.
    """
    return F.zip_with(
        values, values.try_cast("array<string>"), _normalise_scalar_string
    )


def _normalise_scalar_string(value: Column, text: Column) -> Column:
    """Normalise a variant's string form. Type checks are slow, so they run only when the text is ambiguous."""
    plain_decimal = F.call_function(
        "format_number", value.try_cast("double"), F.lit(_PLAIN_DECIMAL_FORMAT)
    )
    return (
        F.when(~text.rlike(_NEEDS_TYPE_CHECK_PATTERN), text)
        .when(F.schema_of_variant(value) == "DOUBLE", plain_decimal)
        .when(~is_nested(value), text)
    )
