"""Builders for small test tables and documents. All names, numbers and files are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightbook import Run, Warehouse
from nightbook.schemas import TABLES, Table

RUN = Run(datetime(2024, 2, 6, 19), "loader")
EARLIER_TIMESTAMP = datetime(2024, 2, 5, 5)

_AUDIT_DEFAULTS = {
    "created_at": EARLIER_TIMESTAMP,
    "created_by": "earlier",
    "modified_at": EARLIER_TIMESTAMP,
    "modified_by": "earlier",
    "active": True,
    "inserted_at": EARLIER_TIMESTAMP,
    "received_at": EARLIER_TIMESTAMP,
    "source_file": "earlier.json",
}

day = date.fromisoformat


def make_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with ``table``'s schema. Omitted audit columns get defaults; others are null."""
    return pa.Table.from_pylist(
        [_AUDIT_DEFAULTS | row for row in rows], to_arrow_schema(table.schema)
    )


def make_table_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> dict[str, str]:
    """Append a Parquet part file to each named table under ``folder`` and return the table paths."""
    paths = {name: folder / f"{name}.parquet" for name in tables}
    for name, path in paths.items():
        path.mkdir(parents=True, exist_ok=True)
        part_file = path / f"part-{len(list(path.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(TABLES[name], tables[name]), part_file)
    return {name: str(path) for name, path in paths.items()}


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected = df.select(*(columns or df.columns))
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Open a new ``Warehouse`` on the same root to simulate an application restart."""
    return Warehouse(warehouse.spark, warehouse.root)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def date_range(start: str, end: str) -> list[date]:
    return [
        day(start) + timedelta(days=n) for n in range((day(end) - day(start)).days + 1)
    ]


def calendar_rows(
    start: str, end: str, holidays: Sequence[str] = (), calendar_id: int = 1
) -> list[dict]:
    """Build calendar rows for a market that is open Monday to Friday, except on ``holidays``."""
    rows = []
    for as_of_date in date_range(start, end):
        is_open = as_of_date.weekday() < 5 and as_of_date.isoformat() not in holidays
        hours = (
            {"market_open": "09:30:00", "market_close": "16:00:00"} if is_open else {}
        )
        rows.append(
            {
                "calendar_id": calendar_id,
                "as_of_date": as_of_date,
                "trade_day": is_open,
                **hours,
            }
        )
    return rows


def lookup_row(process: str, name: str, value: str | None, **fields: object) -> dict:
    return {
        "process_name": process,
        "lookup_name": name,
        "lookup_value": value,
        **fields,
    }


def holding_row(
    as_of_date: str, account_number: str, entity_id: int, **fields: object
) -> dict:
    return {
        "as_of_date": day(as_of_date),
        "account_number": account_number,
        "entity_id": entity_id,
        **fields,
    }


def staged_holding_row(
    row_id: int, as_of_date: str, account: str | None, entity_id: str, **fields: object
) -> dict:
    key = {"as_of_date": as_of_date, "account_number": account, "entity_id": entity_id}
    return {"row_id": row_id, **key, **fields}


def session(
    row_id: int, as_of_date: str, calendar_id: int = 1, **fields: object
) -> dict:
    hours = {"market_open": "09:30:00", "market_close": "16:00:00"}
    return {
        "row_id": row_id,
        "calendar_id": calendar_id,
        "as_of_date": as_of_date,
        **hours,
        **fields,
    }


def load(
    load_id: int,
    status_code: int,
    feed_id: int = 1,
    on: str = "2024-02-06",
    **fields: object,
) -> dict:
    return {
        "load_id": load_id,
        "feed_id": feed_id,
        "as_of_date": day(on),
        "status_code": status_code,
        **fields,
    }


def update(
    update_id: int, load_id: int | None, status_code: int | None, **fields: object
) -> dict:
    return {
        "update_id": update_id,
        "load_id": load_id,
        "status_code": status_code,
        "details": "1",
        **fields,
    }


def document(*children: object) -> str:
    return json.dumps({"data": {"attributes": {"total": {"children": children}}}})


def account_document(**names: int) -> str:
    """Build an accounts JSON document that lists each name with its entity id."""
    return document(
        *({"entity_id": entity_id, "name": name} for name, entity_id in names.items())
    )


def holding_document(account: str, as_of_date: str, quantities: dict[int, int]) -> str:
    """Build a holdings JSON document with one account's quantity per security."""
    positions = [
        {
            "entity_id": security_id,
            "columns": {"holding_end_date": as_of_date, "shares": quantity},
        }
        for security_id, quantity in quantities.items()
    ]
    return document({"name": account, "children": positions})


def write_landing_file(folder: Path, export_day: int, file_id: int, text: str) -> None:
    """Write an export file dated ``export_day`` of February 2024 to a landing folder."""
    (folder / f"202402{export_day:02}T170000_{file_id}.json").write_text(text)
