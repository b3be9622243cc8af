"""Find rows that violate table constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightbook.operators.joins import join_lookup


@dataclass(frozen=True)
class RecordConstraints:
    """Constraint checks for a table whose records are identified by ``id_column``.

    Each method checks one type of constraint and returns each violating ``record_id`` with its ``row_count``.
    """

    rows: DataFrame
    id_column: str

    def not_null(self, column: str) -> DataFrame:
        return self.check(F.isnotnull(column))

    def check(self, condition: Column) -> DataFrame:
        """Find rows where ``condition`` is false. As in a SQL CHECK constraint, null passes."""
        return _sum_counts_per_record(self._counted(self.rows.filter(~condition), []))

    def unique(self, *columns: Column) -> DataFrame:
        """Find all rows with duplicate values in ``columns``. Rows with a null in any of them pass."""
        keys = _key_aliases(columns)
        counts_df = self._counted(self.rows, columns).dropna(subset=keys)
        duplicate_keys_df = (
            counts_df.groupBy(keys)
            .agg(F.sum("row_count").alias("_rows"))
            .filter("_rows > 1")
        )
        return _sum_counts_per_record(
            join_lookup(counts_df, duplicate_keys_df.select(keys), keys, "semi")
        )

    def primary_key(self, *columns: Column) -> DataFrame:
        """Find rows whose key contains a null or is duplicated."""
        all_not_null = reduce(
            Column.__and__, (column.isNotNull() for column in columns)
        )
        return _sum_counts_per_record(
            self.check(all_not_null).union(self.unique(*columns))
        )

    def foreign_key(self, columns: Sequence[str], parent_df: DataFrame) -> DataFrame:
        """Find rows with no match in ``parent_df``, which must contain only the key columns. Nulls pass."""
        keys = _key_aliases(columns)
        counts_df = self._counted(self.rows, [F.col(name) for name in columns]).dropna(
            subset=keys
        )
        return _sum_counts_per_record(
            join_lookup(counts_df, parent_df.toDF(*keys).distinct(), keys, "anti")
        )

    def _counted(self, df: DataFrame, columns: Sequence[Column]) -> DataFrame:
        keys = (
            column.alias(name) for column, name in zip(columns, _key_aliases(columns))
        )
        grouped = df.groupBy(F.col(self.id_column).alias("record_id"), *keys)
        return grouped.agg(F.count("*").alias("row_count"))


def check_constraints(violations_by_rule: Mapping[str, DataFrame]) -> DataFrame:
    """Union named ``RecordConstraints`` results into a report of ``rule_name``, ``record_id`` and ``row_count``."""
    violation_dfs = (
        df.select(F.lit(name).alias("rule_name"), "*")
        for name, df in violations_by_rule.items()
    )
    return reduce(DataFrame.union, violation_dfs)


def _key_aliases(columns: Sequence[Column | str]) -> list[str]:
    return [f"_key{index}" for index in range(len(columns))]


def _sum_counts_per_record(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("record_id").agg(F.sum("row_count").alias("row_count"))
