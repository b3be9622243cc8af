"""Control totals for the catalog tables, queried with plain SQL as any consumer would read them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from nightbook import schemas

_ROW_STATE_SQL = "coalesce(row_state, 'pending')"

# The tables that the daily cycle modifies, each with the SQL expression that groups its rows into sections.
SECTIONS = (
    (schemas.CALENDAR_DAYS, "calendar_id"),
    (schemas.ACCOUNTS, "'all'"),
    (schemas.HOLDINGS, "as_of_date"),
    (schemas.LOADS, "status_code"),
    (schemas.STG_SESSIONS, _ROW_STATE_SQL),
    (schemas.STG_ACCOUNTS, _ROW_STATE_SQL),
    (schemas.STG_HOLDINGS, _ROW_STATE_SQL),
)

_SECTION_COUNTS_SQL = """
    SELECT '{table}' AS table_name, CAST({section} AS STRING) AS section, count(*) AS row_count,
           count_if(active) AS active_count, count_if(modified_at = TIMESTAMP_NTZ '{now}') AS changed_count
    FROM `{database}`.{table} GROUP BY 2
"""


def section_counts(spark: SparkSession, database: str, now: datetime) -> DataFrame:
    """Count all rows, active rows and rows modified at ``now`` per table and section."""
    queries = (
        _SECTION_COUNTS_SQL.format(
            table=table.name, section=section, now=now, database=database
        )
        for table, section in SECTIONS
    )
    return spark.sql("UNION ALL".join(queries))
