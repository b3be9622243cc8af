"""Helpers for embedding small Python values in a query plan as literals."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def array_literal(values: Sequence[Any], dtype: ArrayType | str) -> Column:
    """Build an array literal of numbers, lists or dicts, sent to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(list(values), default=str)), dtype)


def literal_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Build a small DataFrame from literal rows. Unlike ``createDataFrame``, this needs no Python workers."""
    return spark.range(1, numPartitions=1).select(
        F.inline(array_literal(rows, ArrayType(schema)))
    )


def translate(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up ``key`` in a small mapping, returning null if it is missing."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )


def bisect_right(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements <= ``value`` in an ascending array of size ``length``, using binary search."""
    strides = [2**power for power in reversed(range(length.bit_length()))]
    return F.aggregate(
        array_literal(strides, "array<int>"),
        F.lit(0),
        lambda offset, stride: F.when(
            F.get(sorted_array, offset + stride - 1) <= value, offset + stride
        ).otherwise(offset),
    )
