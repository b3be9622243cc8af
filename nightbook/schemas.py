"""Table definitions and schemas for the firm's nightly loads."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(19, 4)
AMOUNT = DecimalType(38, 20)

HOME_CALENDAR = 1


@dataclass(frozen=True)
class Table:
    """A table's name and required schema; the stored table may have additional columns.

    ``dated_by`` names a non-null date or timestamp column. The table is partitioned by that column's
    day, so that a job rewrites only the partitions it changes. A catalog table is bucketed by
    ``bucketed_by``, so that a merge on that key does not shuffle it. ``records_progress`` marks a table
    that tracks what has been loaded into other tables, and is therefore published after them.
    """

    name: str
    schema: StructType
    dated_by: str | None = None
    bucketed_by: str | None = None
    records_progress: bool = False

    @property
    def day_column(self) -> str | None:
        """The partition column: ``dated_by`` itself, or a derived date column if it is a timestamp."""
        is_timestamp = self.dated_by and self.schema[self.dated_by].dataType != DATE
        return f"{self.dated_by}_day" if is_timestamp else self.dated_by

    def to_json(self, schema: StructType) -> dict[str, Any]:
        """Serialize the table definition with ``schema`` as its current schema."""
        return vars(self) | {"schema": schema.jsonValue()}

    @classmethod
    def from_json(cls, fields: dict[str, Any]) -> "Table":
        return cls(**fields | {"schema": StructType.fromJson(fields["schema"])})

    def extended(
        self, name: str, dated_by: str | None = None, **column_types: DataType
    ) -> "Table":
        """Return a new table definition with this table's columns followed by the given ones."""
        return Table(
            name,
            StructType(self.schema.fields + build_schema(**column_types).fields),
            dated_by,
        )


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema from the given columns, in argument order."""
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


AUDIT_FIELDS = {
    "created_at": TIME,
    "created_by": TEXT,
    "modified_at": TIME,
    "modified_by": TEXT,
    "active": FLAG,
}

STAFF_COLUMNS = (
    "senior_advisor",
    "senior_manager_1",
    "senior_manager_2",
    "market_leader",
    "pcs",
)

ACCOUNT_FIELDS = {
    "entity_id": BIGINT,
    "account_name": TEXT,
    "account_number": TEXT,
    "relationship": TEXT,
    "registration": TEXT,
    "financial_service": TEXT,
    "risk_profile": TEXT,
    **dict.fromkeys(STAFF_COLUMNS, TEXT),
    "inception_date": DATE,
    "risk_profile_date": DATE,
    "account_value": MONEY,
    "total_net_worth": MONEY,
    "liquid_net_worth": MONEY,
    "erisa_pooled_plan": FLAG,
    "discretionary": FLAG,
    "o_account": FLAG,
}

# In a holding, entity_id identifies the security. Holdings join to accounts on the normalized account_number.
HOLDING_FIELDS = {
    "as_of_date": DATE,
    "account_number": TEXT,
    "entity_id": BIGINT,
    "security_name": TEXT,
    "cusip": TEXT,
    "symbol": TEXT,
    "asset_class": TEXT,
    "strategy": TEXT,
    "quantity": AMOUNT,
    "price": AMOUNT,
    "notional": AMOUNT,
    "purchase_date": DATE,
}
HOLDING_KEY = ("as_of_date", "account_number", "entity_id")

SESSION_FIELDS = {
    "calendar_id": BIGINT,
    "as_of_date": DATE,
    "market_open": TEXT,
    "market_close": TEXT,
}


def _staging_table(name: str, **fields: DataType) -> Table:
    schema = build_schema(row_id=BIGINT, **fields, row_state=TEXT, **AUDIT_FIELDS)
    return Table(name, schema, dated_by="created_at", records_progress=True)


ACCOUNTS = Table(
    "accounts", build_schema(**ACCOUNT_FIELDS, **AUDIT_FIELDS), bucketed_by="entity_id"
)
HOLDINGS = Table(
    "holdings", build_schema(**HOLDING_FIELDS, **AUDIT_FIELDS), dated_by="as_of_date"
)

STG_ACCOUNTS = _staging_table(
    "stg_accounts", **dict.fromkeys(ACCOUNT_FIELDS, TEXT), source_file=TEXT
)
STG_HOLDINGS = _staging_table(
    "stg_holdings", **dict.fromkeys(HOLDING_FIELDS, TEXT), source_file=TEXT
)
STG_SESSIONS = _staging_table("stg_sessions", **{**SESSION_FIELDS, "as_of_date": TEXT})

CALENDAR_DAYS = Table(
    "calendar_days",
    build_schema(
        calendar_id=BIGINT,
        as_of_date=DATE,
        trade_day=FLAG,
        market_open=TEXT,
        market_close=TEXT,
        inserted_at=TIME,
        **AUDIT_FIELDS,
    ),
)

LOOKUPS = Table(
    "lookups",
    build_schema(process_name=TEXT, lookup_name=TEXT, lookup_value=TEXT, active=FLAG),
)

FEED_FILES = Table(
    "feed_files",
    build_schema(
        file_id=BIGINT,
        file_path=TEXT,
        load_id=BIGINT,
        kind=TEXT,
        exported_at=TIME,
        received_at=TIME,
        file_text=TEXT,
    ),
    dated_by="received_at",
)

# The same table without file_text, because a stream reads every column in its declared schema.
FILE_ARRIVALS = Table(FEED_FILES.name, FEED_FILES.schema[:-1])

FEEDS = Table(
    "feeds",
    build_schema(
        feed_id=BIGINT,
        feed_name=TEXT,
        calendar_id=BIGINT,
        start_time=TEXT,
        relative_start=INT,
        relative_end=INT,
        request_template=TEXT,
        import_step=TEXT,
        load_step=TEXT,
        load_parameter=TEXT,
        active=FLAG,
    ),
)

LOADS = Table(
    "loads",
    build_schema(
        load_id=BIGINT,
        feed_id=BIGINT,
        as_of_date=DATE,
        status_code=INT,
        details=TEXT,
        **AUDIT_FIELDS,
    ),
    dated_by="as_of_date",
    records_progress=True,
)

STATUS_UPDATES = Table(
    "status_updates",
    build_schema(
        update_id=BIGINT,
        load_id=BIGINT,
        status_code=INT,
        status_name=TEXT,
        details=TEXT,
        sent_at=TIME,
    ),
)

SHIFT_REQUESTS = Table(
    "shift_requests",
    build_schema(
        request_id=BIGINT,
        shift_unit=TEXT,
        shift_size=INT,
        ref_date=DATE,
        calendar_id=BIGINT,
        adjust=INT,
    ),
)

# Times at which the scheduler polls for due feeds. A check may override the date or force all feeds.
QUEUE_CHECKS = Table(
    "queue_checks", build_schema(checked_at=TIME, override_date=DATE, force=FLAG)
)

# The tables below are created and maintained by the jobs themselves.

# One log entry per imported file. When readable is false, problem holds the reason.
FILE_LOG = Table(
    "file_log",
    build_schema(
        file_id=BIGINT,
        file_path=TEXT,
        exported_at=TIME,
        load_id=BIGINT,
        kind=TEXT,
        readable=FLAG,
        problem=TEXT,
        record_count=BIGINT,
        imported_at=TIME,
    ),
    dated_by="imported_at",
)

# Every export that has listed at least one account.
ACCOUNT_EXPORTS = Table("account_exports", build_schema(exported_at=TIME))

# Maps accounts to the exports that list them, so that a re-sent file is not double-counted.
ACCOUNT_LISTINGS = Table(
    "account_listings", build_schema(entity_id=BIGINT, exported_at=TIME), "exported_at"
)

# Every status update that the batch job has processed, with its outcome: "accepted" or the rejection
# reason. The streaming jobs record only rejected updates.
_OUTCOME_FIELDS = {"sent_week": DATE, "target_status": INT, "outcome": TEXT}
APPLIED_UPDATES = STATUS_UPDATES.extended(
    "applied_updates", "sent_week", **_OUTCOME_FIELDS
)
REFUSED_UPDATES = STATUS_UPDATES.extended(
    "refused_updates", "sent_week", **_OUTCOME_FIELDS
)

STATUS_COUNT_FIELDS = dict.fromkeys(
    ("update_count", "refused_count", "completed_count", "error_count"), BIGINT
)
HOURLY_STATUS_COUNTS = Table(
    "hourly_status_counts",
    build_schema(hour_start=TIME, **STATUS_COUNT_FIELDS),
    "hour_start",
)
# The same counts per load, computed assuming that the load exists.
LOAD_HOURS = HOURLY_STATUS_COUNTS.extended("load_hours", "hour_start", load_id=BIGINT)

# One row per load and hour with updates, holding the first update's timestamp and the latest update.
LOAD_ACTIVITY = Table(
    "load_activity",
    build_schema(
        load_id=BIGINT,
        as_of_date=DATE,
        hour_start=TIME,
        first_sent_at=TIME,
        sent_at=TIME,
        update_id=BIGINT,
        status_code=INT,
    ),
    dated_by="as_of_date",
)

# Resolved stalls, plus ongoing stalls of open loads, which have a null resumed_at.
LOAD_STALLS = Table(
    "load_stalls",
    build_schema(
        update_id=BIGINT,
        load_id=BIGINT,
        status_code=INT,
        stalled_since=TIME,
        resumed_at=TIME,
        as_of_date=DATE,
    ),
    dated_by="as_of_date",
)

# History of the load statuses set by the continuous feed cycle. The ledger keeps only the latest.
LOAD_STEPS = Table(
    "load_steps",
    build_schema(load_id=BIGINT, status_code=INT, details=TEXT, recorded_at=TIME),
    "recorded_at",
)

# Streamed sessions, deduplicated per calendar and day, so repeated downloads do not grow the table.
LATEST_SESSIONS = Table(
    "latest_sessions", build_schema(**SESSION_FIELDS, row_id=BIGINT)
)

# Observations per file path and origin: each load's reports from the ledger and status updates, and the file.
DOWNLOAD_SIGHTINGS = Table(
    "download_sightings",
    build_schema(
        file_path=TEXT,
        origin=TEXT,
        load_id=BIGINT,
        report_count=BIGINT,
        reported_at=TIME,
        file=build_schema(file_id=BIGINT, received_at=TIME, load_id=BIGINT),
        seen_on=DATE,
    ),
    dated_by="seen_on",
)

DOWNLOAD_MATCHES = Table(
    "download_matches",
    build_schema(
        file_path=TEXT,
        report_count=BIGINT,
        load_id=BIGINT,
        reported_at=TIME,
        file_id=BIGINT,
        received_at=TIME,
        verdict=TEXT,
        seen_on=DATE,
    ),
    dated_by="seen_on",
)

TABLES = {
    table.name: table
    for table in (
        ACCOUNTS,
        HOLDINGS,
        STG_ACCOUNTS,
        STG_HOLDINGS,
        STG_SESSIONS,
        CALENDAR_DAYS,
        LOOKUPS,
        FEED_FILES,
        FEEDS,
        LOADS,
        STATUS_UPDATES,
        SHIFT_REQUESTS,
        QUEUE_CHECKS,
        FILE_LOG,
        ACCOUNT_EXPORTS,
        ACCOUNT_LISTINGS,
        APPLIED_UPDATES,
        REFUSED_UPDATES,
        LOAD_HOURS,
        HOURLY_STATUS_COUNTS,
        LOAD_ACTIVITY,
        LOAD_STALLS,
        LOAD_STEPS,
        LATEST_SESSIONS,
        DOWNLOAD_SIGHTINGS,
        DOWNLOAD_MATCHES,
    )
}
