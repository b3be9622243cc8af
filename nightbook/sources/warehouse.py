"""Table storage for jobs, with an atomic commit across all of a job's writes.

A load updates both a target table and its staging table, and Spark cannot overwrite data it is reading. A job
therefore writes changed partitions to new directories, then commits them all in one small JSON version file::

    <root>/changes/holdings/write=w3f2a.../as_of_date=2024-02-05/
    <root>/versions/00000007.json
    <root>/tables/holdings/as_of_date=2024-02-05/

A job that fails before the version file exists has no effect. After the commit, the partitions are inserted
into the catalog tables. That step is idempotent, so an interrupted insert is completed the next time the
warehouse is opened. Only one application should run jobs at a time; a concurrent writer fails when it tries
to commit a version that already exists.
"""

import copy
import json
import threading
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from functools import reduce
from typing import Any, NotRequired, TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightbook.functions.constants import literal_dataframe
from nightbook.operators.columns import apply_defaults, conform_to_schema
from nightbook.operators.sizing import is_small, repartition_if_small
from nightbook.operators.tally import WriteMetrics
from nightbook.schemas import Table
from nightbook.session import (
    get_max_open_writers,
    register_cleanup,
    partitioned_write_settings,
)
from nightbook.sources.catalog import Database, date_filter, with_partition_column
from nightbook.sources.folders import Folder, TemporaryFolder
from nightbook.sources.tables import check_schema

# Each task writes one file per date it holds. Above this many dates, rows are clustered by date first.
_DAYS_PER_TASK = 8
# Sentinel ``source`` value that refers to the catalog table.
_NAMED_TABLE_SOURCE = "named table"


class _TableManifest(TypedDict):
    """The current state of a ``table``: its ``source`` minus ``replaced_days``, plus the new ``folders``.

    For appends to a catalog table, ``rows_before`` is the row count of the affected partitions before the append.
    """

    table: dict[str, Any]
    source: str | None
    replaced_days: list[str]
    folders: list[str]
    rows_before: NotRequired[int]


class Warehouse:
    """A transactional store under ``root`` for the tables that jobs read and write.

    With a ``database``, tables are registered in the Spark catalog, and ``buckets`` is the bucket count for
    tables with a bucket key. Without one, partitions stay where they were written and are visible only through
    ``read``. This suits trial runs, since unchanged source partitions are never copied.

    ``sources`` maps table names to existing Parquet tables that provide their initial data. Sources are
    read-only, and may keep growing only as long as no job writes their table, as with the settings or the
    feeds. A table without a source starts empty. The sources and database are persisted, so a restart needs
    only ``root``, even with an in-memory catalog.

    Every write returns its rows, read back from the new files, and can collect ``metrics`` while writing.
    New columns are added to the table's schema, except those with a leading underscore, which appear only in
    the returned DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        sources: Mapping[str, str] | None = None,
        database: str | None = None,
        buckets: int = 32,
    ):
        self.spark = spark
        self.root = Folder(spark, root).path
        self._versions = Folder(spark, f"{self.root}/versions")
        version_files = self._versions.names()
        self._state = (
            json.loads(self._versions.read_text(version_files[-1]))
            if version_files
            else {
                "version": 0,
                "database": None,
                "sources": {},
                "named": {},
                "changed": {},
                "notes": {},
            }
        )
        self._unwritten: dict[str, _TableManifest] = {}
        self._new_folders: list[TemporaryFolder] = []
        self._calls: list[str] = []
        self._lock = threading.RLock()
        self._in_transaction = False

        self.database, buckets = self._state["database"] or (database, buckets)
        if database not in (None, self.database):
            raise ValueError(
                f"the tables in {self.root} belong to the database {self.database}"
            )
        self._catalog = self.database and Database(
            spark, self.database, f"{self.root}/tables", buckets
        )
        for table in map(Table.from_json, self._state["named"].values()):
            if not self._catalog.has(table):
                self._catalog.define(table)
        with self.transaction():
            self._state["database"] = self.database and [self.database, buckets]
            for name, path in (sources or {}).items():
                self._adopt(name, Folder(spark, path).path)

    @property
    def version(self) -> int:
        """The latest committed version number, or 0 before the first commit."""
        return self._state["version"]

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's writes and progress metadata atomically, or roll back if it raises.

        Reads inside the block see its uncommitted writes. Nested transactions commit with the outermost one.
        """
        with self._lock:
            is_nested = self._in_transaction
            if not is_nested:
                self._finish_interrupted()
            previous_state, self._in_transaction = copy.deepcopy(self._state), True
            try:
                yield
                if not is_nested and self._state != previous_state:
                    self._publish()
            except BaseException:
                self._state = previous_state
                raise
            finally:
                self._in_transaction = is_nested
            if not is_nested:
                self._insert_changes()

    def resumable[Result](self, call_key: str, job: Callable[[], Result]) -> Result:
        """Run ``job`` in a transaction. Its result must be JSON-serializable.

        If a run with the same ``call_key`` was interrupted while inserting its changes, the job is not rerun.
        The insert is completed and the saved result is returned instead.
        """
        with self.transaction():
            if call_key in self._state["notes"]:
                return self._state["notes"].pop(call_key)
            result = job()
            if self._catalog and self._state["changed"]:
                self._state["notes"][call_key] = result
                self._calls.append(call_key)
            return result

    def note(self, key: str, default: Any = None) -> Any:
        """Return the progress metadata that a job stored under ``key``."""
        return copy.deepcopy(self._state["notes"].get(key, default))

    def set_note(self, key: str, value: Any) -> None:
        """Store a small JSON-serializable value, committed with the enclosing transaction."""
        with self.transaction():
            self._state["notes"][key] = value

    def exists(self, table: Table) -> bool:
        """Return whether the table has been written or has a source."""
        return any(
            table.name in self._state[section]
            for section in ("named", "changed", "sources")
        )

    def is_named(self, table: Table) -> bool:
        """Return whether the table is registered in the catalog and has no pending changes."""
        return (
            table.name in self._state["named"]
            and table.name not in self._state["changed"]
        )

    def name_tables(self, *tables: Table) -> None:
        """Copy tables from their sources into the database now, rather than on first write."""
        if not self._catalog:
            raise ValueError("this warehouse has no database")
        with self.transaction():
            for table in tables:
                self.set_schema(table, self.schema(table))

    def schema(self, table: Table) -> StructType:
        """Return the table's current schema. A source is first validated against the declared schema."""
        return _get_manifest_schema(self._contents(table))

    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        """Read the table, optionally limited to the given ``days`` of a date-partitioned table.

        A DataFrame read from a catalog table must be consumed before a change to its rows is committed.
        """
        return self._read(
            self._contents(table),
            None if days is None else {day.isoformat() for day in days},
        )

    def append(
        self, table: Table, df: DataFrame, metrics: WriteMetrics | None = None
    ) -> DataFrame:
        """Append ``df`` to the table."""
        with self.transaction():
            return self._write(df, self._contents(table), metrics)

    def overwrite(
        self, table: Table, df: DataFrame, metrics: WriteMetrics | None = None
    ) -> DataFrame:
        """Overwrite all rows, preserving the table's schema and column metadata."""
        with self.transaction():
            return self._write_whole(table, self.schema(table), df, metrics)

    def redefine(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite all rows and replace the table's schema and column metadata with those of ``df``."""
        with self.transaction():
            return self._write_whole(table, df.schema, df)

    def replace_days(
        self,
        table: Table,
        days: Collection[date],
        df: DataFrame,
        metrics: WriteMetrics | None = None,
    ) -> DataFrame:
        """Overwrite the date partitions for ``days`` with ``df``, whose rows must all fall on those days."""
        target_days = {day.isoformat() for day in days}
        with self.transaction():
            manifest = self._contents(table)
            overrides = {
                "folders": [
                    name
                    for name in manifest["folders"]
                    if _day(name) not in target_days
                ],
                "replaced_days": sorted(target_days.union(manifest["replaced_days"])),
            }
            written_df = self._write(
                df,
                manifest | overrides,
                metrics,
                cluster=len(target_days) > _DAYS_PER_TASK,
            )
            new_folders = self._contents(table)["folders"][len(overrides["folders"]) :]
            if unexpected_days := set(map(_day, new_folders)) - target_days:
                raise ValueError(
                    f"{table.name}: rows of {min(unexpected_days)} are not among the days to replace"
                )
            return written_df

    def set_schema(self, table: Table, schema: StructType) -> None:
        """Update the table's column metadata without rewriting any data."""
        with self.transaction():
            self._state["changed"][table.name] = self._contents(table) | {
                "table": table.to_json(schema)
            }

    def unused_folders(self) -> list[str]:
        """List the change directories that no table references any more, for the caller to clean up."""
        unused = []
        for table_name in Folder(self.spark, f"{self.root}/changes").names():
            base_path = f"{self.root}/changes/{table_name}"
            referenced = set(
                self._state["changed"].get(table_name, {}).get("folders", [])
            )
            for write_dir in Folder(self.spark, base_path).names():
                partitions = [
                    name
                    for name in Folder(self.spark, f"{base_path}/{write_dir}").names()
                    if "=" in name
                ]
                folders = [f"{write_dir}/{partition}" for partition in partitions] or [
                    write_dir
                ]
                unused += [
                    f"{base_path}/{name}" for name in folders if name not in referenced
                ]
        return unused

    def _adopt(self, name: str, source: str) -> None:
        is_written = name in self._state["changed"] or name in self._state["named"]
        if is_written and self._state["sources"].get(name) != source:
            raise ValueError(
                f"{name} has been written here and can no longer start from {source}"
            )
        self._state["sources"][name] = source

    def _publish(self) -> None:
        for manifest in self._state["changed"].values() if self._catalog else ():
            self._catalog.check(Table.from_json(manifest["table"]))
            if _get_appended_folders(manifest):
                manifest["rows_before"] = self._added_to(manifest).count()
        for folder in self._new_folders:
            folder.keep()
        state = self._state | {"version": self.version + 1}
        self._versions.publish_text(f"{state['version']:08}.json", json.dumps(state))
        self._state = state

    def _finish_interrupted(self) -> None:
        self._new_folders, self._calls = [], []
        self._insert_changes()

    def _insert_changes(self) -> None:
        """Apply committed changes to the catalog tables, updating progress-tracking tables last."""
        manifests = self._state["changed"]
        if not (self._catalog and manifests):
            return
        tables = [Table.from_json(manifest["table"]) for manifest in manifests.values()]
        for table in sorted(tables, key=lambda t: t.records_progress):
            self._catalog.define(table)
            self._insert(table, manifests[table.name])
            self._state["named"][table.name] = table.to_json(
                self._catalog.schema(table)
            )
        notes = {
            key: value
            for key, value in self._state["notes"].items()
            if key not in self._calls
        }
        self._state |= {"changed": {}, "notes": notes}
        self._publish()
        for folder in self._new_folders:
            register_cleanup(folder)

    def _insert(self, table: Table, manifest: _TableManifest) -> None:
        if manifest["source"] != _NAMED_TABLE_SOURCE:
            self._catalog.overwrite(
                table, self._read(manifest, None), arranged=manifest["source"] is None
            )
            return
        if folders := _get_appended_folders(manifest):
            new_df = self._read_folders(table.name, table.schema, folders)
            existing_df = self._added_to(manifest)
            if not self._new_folders and existing_df.count() != manifest["rows_before"]:
                # An interrupted attempt already inserted rows. Treat matching rows as its output and skip them.
                new_df = new_df.exceptAll(existing_df)
            self._catalog.append(table, new_df)
        days = set(manifest["replaced_days"])
        non_empty_days = days.intersection(map(_day, manifest["folders"]))
        if len(non_empty_days) > 1:
            self._catalog.overwrite_days_of(table, self._read(manifest, non_empty_days))
            days -= non_empty_days
        for day in sorted(days):
            self._catalog.overwrite_day(table, day, self._read(manifest, {day}))

    def _added_to(self, manifest: _TableManifest) -> DataFrame:
        days = (
            set(map(_day, _get_appended_folders(manifest)))
            if manifest["table"]["dated_by"]
            else None
        )
        return self._read_source(manifest, days)

    def _contents(self, table: Table) -> _TableManifest:
        # The lock prevents other threads from seeing uncommitted writes.
        with self._lock:
            if not self._in_transaction:
                self._finish_interrupted()
            if table.name in self._state["changed"]:
                return self._state["changed"][table.name]
            if table.name in self._state["named"]:
                catalog_table = Table.from_json(self._state["named"][table.name])
                return _create_manifest(
                    _NAMED_TABLE_SOURCE,
                    catalog_table,
                    self._catalog.schema(catalog_table),
                )
            if table.name not in self._unwritten:
                if self._catalog and self._catalog.has(table):
                    raise ValueError(
                        f"{self.database}.{table.name} was not made by this warehouse"
                    )
                source = self._state["sources"].get(table.name)
                schema = (
                    self.spark.read.parquet(source).schema if source else table.schema
                )
                check_schema(table, schema)
                self._unwritten[table.name] = _create_manifest(source, table, schema)
            return self._unwritten[table.name]

    def _write_whole(
        self,
        table: Table,
        schema: StructType,
        df: DataFrame,
        metrics: WriteMetrics | None = None,
    ) -> DataFrame:
        """Overwrite the whole table with ``df``, clustering by date first if it spans too many partitions.

        A task that hits the open-writer limit falls back to sorting its remaining input. That can be a whole
        Parquet row group, which no setting can split and which takes dozens of times its on-disk size in memory.
        """
        cluster = False
        if table.dated_by:
            partition_count = (
                conform_to_schema(df, schema)
                .select(F.to_date(table.dated_by))
                .distinct()
                .count()
            )
            cluster = partition_count >= get_max_open_writers(df.sparkSession)
        return self._write(df, _create_manifest(None, table, schema), metrics, cluster)

    def _write(
        self,
        df: DataFrame,
        manifest: _TableManifest,
        metrics: WriteMetrics | None = None,
        cluster: bool = False,
    ) -> DataFrame:
        """Write ``df`` to a new directory and record it alongside those already in ``manifest``."""
        table = Table.from_json(manifest["table"])
        df = conform_to_schema(df, table.schema)
        table_fields = table.schema.fields
        extra_fields = df.schema.fields[len(table.schema) :]
        df = with_partition_column(table, df)
        partition_cols = [table.day_column] if table.dated_by else []
        if cluster:
            # Rebalancing yields few files per partition while still splitting skewed partitions across tasks.
            df = (
                repartition_if_small(df, *partition_cols)
                if is_small(df)
                else df.hint("rebalance", *partition_cols)
            )
        target = TemporaryFolder(
            self.spark, f"{self.root}/changes/{table.name}", "write=w"
        )
        self._new_folders.append(target)
        df = metrics.watch(df) if metrics else df
        with partitioned_write_settings(df.sparkSession):
            df.write.mode("append").partitionBy(partition_cols).parquet(target.path)

        folders = (
            [f"{target.name}/{partition}" for partition in target.names()]
            if partition_cols
            else [target.name]
        )
        evolved_schema = StructType(
            table_fields
            + [field for field in extra_fields if not field.name.startswith("_")]
        )
        overrides = {
            "table": table.to_json(evolved_schema),
            "folders": manifest["folders"] + folders,
        }
        self._state["changed"][table.name] = manifest | overrides
        return self._read_folders(
            table.name,
            StructType(table_fields + extra_fields),
            [target.name] if folders else [],
        )

    def _read(self, manifest: _TableManifest, days: set[str] | None) -> DataFrame:
        folders = [
            name for name in manifest["folders"] if days is None or _day(name) in days
        ]
        dfs = []
        if manifest["source"] and (
            days is None or not days.issubset(manifest["replaced_days"])
        ):
            dfs.append(self._read_source(manifest, days))
        if folders or not dfs:
            dfs.insert(
                0,
                self._read_folders(
                    manifest["table"]["name"], _get_manifest_schema(manifest), folders
                ),
            )
        return reduce(DataFrame.union, dfs)

    def _read_source(
        self, manifest: _TableManifest, days: set[str] | None
    ) -> DataFrame:
        table = Table.from_json(manifest["table"])
        replaced_days = manifest["replaced_days"]
        if manifest["source"] == _NAMED_TABLE_SOURCE:
            df = apply_defaults(self._catalog.read(table), table.schema)
            date_col = table.day_column
        else:
            df = self.spark.read.schema(table.schema).parquet(manifest["source"])
            date_col = table.dated_by
        if days is not None:
            df = df.filter(date_filter(date_col, days.difference(replaced_days)))
        elif replaced_days:
            df = df.filter(~date_filter(date_col, replaced_days))
        return df.to(table.schema.toNullable())

    def _read_folders(
        self, table_name: str, schema: StructType, folders: list[str]
    ) -> DataFrame:
        if not folders:
            return literal_dataframe(self.spark, [], schema).limit(0)
        base_path = f"{self.root}/changes/{table_name}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).to(
            schema.toNullable()
        )


def get_partition_dates(table: Table, df: DataFrame) -> list[date]:
    """Return the sorted partition dates in ``df``, collecting only one value per partition to the driver."""
    return sorted(
        day for (day,) in df.select(F.to_date(table.dated_by)).distinct().collect()
    )


def _create_manifest(
    source: str | None, table: Table, schema: StructType
) -> _TableManifest:
    return _TableManifest(
        table=table.to_json(schema), source=source, replaced_days=[], folders=[]
    )


def _get_appended_folders(manifest: _TableManifest) -> list[str]:
    """Return the directories that append to a catalog table rather than overwrite any of its rows."""
    replaced = manifest["replaced_days"]
    return [
        name
        for name in manifest["folders"]
        if manifest["source"] == _NAMED_TABLE_SOURCE and _day(name) not in replaced
    ]


def _get_manifest_schema(manifest: _TableManifest) -> StructType:
    return Table.from_json(manifest["table"]).schema


def _day(folder: str) -> str:
    return folder.rpartition("=")[2]
