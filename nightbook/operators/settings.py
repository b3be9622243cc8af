"""Settings from the ``lookups`` table.

A setting is keyed by process and name, both matched ignoring case and trailing spaces. Inactive rows
are included, and if several rows match, the minimum value is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightbook.functions.parsing import to_integer
from nightbook.functions.text import fold
from nightbook.operators.joins import join_lookup


def normalize_settings(lookups: DataFrame) -> DataFrame:
    """Return one ``_value`` per normalized ``_process`` and ``_name``."""
    keys = fold("process_name").alias("_process"), fold("lookup_name").alias("_name")
    return lookups.groupBy(*keys).agg(F.min("lookup_value").alias("_value"))


def lookup_value(
    df: DataFrame,
    lookups: DataFrame,
    process: Column | str,
    name: Column | str,
    output: str = "lookup_value",
) -> DataFrame:
    """Add each row's setting, or null if there is none. String ``process`` and ``name`` values are literals."""
    keyed = df.withColumns(
        {"_process": fold(F.lit(process)), "_name": fold(F.lit(name))}
    )
    joined = join_lookup(keyed, normalize_settings(lookups), ["_process", "_name"])
    return joined.withColumn(output, F.col("_value")).drop(
        "_process", "_name", "_value"
    )


def get_integer_setting(lookups: DataFrame, process: str, name: str) -> int | None:
    """Return a setting as an integer, or ``None`` if it is missing or not an integer."""
    matching = lookups.filter(
        (fold("process_name") == fold(F.lit(process)))
        & (fold("lookup_name") == fold(F.lit(name)))
    )
    return matching.agg(to_integer(F.min("lookup_value"))).first()[0]
