"""Merge operations for tables with audit columns.

``source`` must be unique on ``keys``, so the underlying full outer join has no hot key. A matched row
takes every column of ``source``, nulls included, and keeps the target's other columns.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightbook.functions.text import fold
from nightbook.run import Run


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    run: Run,
    folded: Collection[str] = (),
    insert_only: Collection[str] = (),
) -> DataFrame:
    """Update matching rows, insert new keys and leave the other target rows unchanged.

    ``folded`` keys match ignoring case and trailing spaces, and a matched row keeps the target's key value.
    ``insert_only`` columns of ``source`` are used for new rows only.
    """
    columns = _merged_columns(target, source, [*keys, *insert_only], run)
    return _select_aliased(
        _join_target_and_source(target, source, keys, folded), columns
    )


def sync_snapshot(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    run: Run,
    reactivate: bool = False,
) -> DataFrame:
    """Upsert a full snapshot, soft-delete the rows it omits and update the audit columns of every row.

    An inactive row that reappears in the snapshot is updated but stays inactive, unless
    ``reactivate`` is set. An empty snapshot deactivates everything; jobs guard against that.
    """
    columns = _merged_columns(target, source, keys, run) | run.modified()
    columns["active"] = (
        _is_in_source() if reactivate else _is_in_source() & columns["active"]
    )
    return _select_aliased(_join_target_and_source(target, source, keys), columns)


def merge_actions(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the change log of ``sync_snapshot``: one INSERT or UPDATE per key.

    A soft delete is an update. ``old_<key>`` is null for an insert.
    """
    return _join_target_and_source(target, source, keys).select(
        *(F.coalesce(f"old.{key}", f"new.{key}").alias(key) for key in keys),
        F.when(_is_in_target(), "UPDATE").otherwise("INSERT").alias("merge_action"),
        *(F.col(f"old.{key}").alias(f"old_{key}") for key in keys),
        (~_is_in_source()).alias("soft_delete"),
    )


def replace_date(target: DataFrame, source: DataFrame, as_of_date: date) -> DataFrame:
    """Replace all ``target`` rows for one ``as_of_date`` with the ``source`` rows for that date."""
    on_date = F.col("as_of_date") == F.lit(as_of_date)
    return target.filter(~on_date).unionByName(
        source.filter(on_date), allowMissingColumns=True
    )


def _join_target_and_source(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    folded: Collection[str] = (),
) -> DataFrame:
    def join_key(alias: str, key: str) -> Column:
        return (fold if key in folded else F.col)(f"{alias}.{key}")

    old = target.withColumn("_stored", F.lit(True)).alias("old")
    new = source.withColumn("_listed", F.lit(True)).alias("new")
    return old.join(
        new, [join_key("old", key) == join_key("new", key) for key in keys], "full"
    )


def _is_in_target() -> Column:
    return F.isnotnull("_stored")


def _is_in_source() -> Column:
    return F.isnotnull("_listed")


def _merged_columns(
    target: DataFrame, source: DataFrame, insert_only: Collection[str], run: Run
) -> dict[str, Column]:
    source_values = {name: F.col(f"new.{name}") for name in source.columns}
    insert_values = run.created() | source_values
    update_columns = run.modified().keys() | (source_values.keys() - set(insert_only))
    in_source = _is_in_source()
    is_insert = ~_is_in_target()
    columns = {name: F.col(f"old.{name}") for name in target.columns}
    for name, value in insert_values.items():
        new_value = F.when(in_source if name in update_columns else is_insert, value)
        columns[name] = new_value.otherwise(columns.get(name))
    return columns


def _select_aliased(joined: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return joined.select([value.alias(name) for name, value in columns.items()])
