"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Each rule is reimplemented as simply as possible, without reusing any Spark code, so that the tests
can compare two independent implementations.
"""

from collections.abc import Iterable

NOW = "TIMESTAMP '2024-02-06 19:00:00'"
TODAY = "DATE '2024-02-06'"


def normalize_text(text: str) -> str:
    return f"upper(rtrim({text}, ' '))"


def integer(text: str, dtype: str = "BIGINT") -> str:
    return f"if(regexp_full_match({text}, ' *[+-]?[0-9]+ *'), try_cast({text} AS {dtype}), NULL)"


def day(text: str) -> str:
    return f"""try_cast(CASE
        WHEN regexp_full_match({text}, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} *') THEN trim({text})
        WHEN regexp_full_match({text}, ' *[0-9]{{8}} *')
            THEN regexp_replace(trim({text}), '(....)(..)(..)', '\\1-\\2-\\3')
        WHEN regexp_full_match({text}, ' *[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} *')
            THEN regexp_replace(trim({text}), '(..)/(..)/(....)', '\\3-\\1-\\2')
    END AS DATE)"""


def decimal(text: str, dtype: str) -> str:
    number_pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    shortest_repr = f"try_cast({text} AS DOUBLE)::VARCHAR"
    return f"if(regexp_full_match({text}, '{number_pattern}'), try_cast({shortest_repr} AS {dtype}), NULL)"


def money(text: str) -> str:
    return decimal(text, "DECIMAL(19,4)")


def amount(text: str) -> str:
    return decimal(text, "DECIMAL(38,20)")


def boolean(text: str) -> str:
    literal_cases = "WHEN 'true' THEN true WHEN 'false' THEN false"
    return (
        f"CASE lower(trim({text}, ' ')) {literal_cases} ELSE {integer(text)} <> 0 END"
    )


def staff(text: str) -> str:
    return f"if(trim({text}, ' ') = '-', NULL, {text})"


def format_each(template: str, names: Iterable[str]) -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results with commas."""
    return ", ".join(template.format(name) for name in names)


# Maps each staging column to the function that builds its SQL parsing expression.
ACCOUNT_READERS = {
    "entity_id": integer,
    "account_name": str,
    "account_number": str,
    "relationship": str,
    "registration": str,
    "financial_service": str,
    "risk_profile": str,
    "senior_advisor": staff,
    "senior_manager_1": staff,
    "senior_manager_2": staff,
    "market_leader": staff,
    "pcs": staff,
    "inception_date": day,
    "risk_profile_date": day,
    "account_value": money,
    "total_net_worth": money,
    "liquid_net_worth": money,
    "erisa_pooled_plan": boolean,
    "discretionary": boolean,
    "o_account": boolean,
}
HOLDING_READERS = {
    "as_of_date": day,
    "account_number": str,
    "entity_id": integer,
    "security_name": str,
    "cusip": str,
    "symbol": str,
    "asset_class": str,
    "strategy": str,
    "quantity": amount,
    "price": amount,
    "notional": amount,
    "purchase_date": day,
}
TYPED_ACCOUNT = ", ".join(
    f"{parse(f's.{name}')} AS {name}" for name, parse in ACCOUNT_READERS.items()
)
TYPED_HOLDING = ", ".join(
    f"{parse(f's.{name}')} AS {name}" for name, parse in HOLDING_READERS.items()
)

VALID_HOLDING_KEY = """as_of_date IS NOT NULL AND entity_id IS NOT NULL
    AND coalesce(length(rtrim(account_number, ' ')) <= 20, false)"""
ACCOUNT_KEY = normalize_text("account_number")


def setting_value(process: str, name: str) -> str:
    return f"""(SELECT min(lookup_value) FROM lookups
        WHERE {normalize_text("process_name")} = upper('{process}') AND {normalize_text("lookup_name")} = {normalize_text(name)})"""


def retention(name: str) -> str:
    return integer(setting_value("Retention", f"'{name}'"))


def is_expired(name: str) -> str:
    age_micros = f"epoch_us({NOW}) - epoch_us(created_at)"
    return f"coalesce({age_micros} > {retention(name)}::HUGEINT * 86400000000, false)"


# Typed, deduplicated rows that are eligible for loading from each staging table.
ACCOUNT_SNAPSHOT = f"""(
    SELECT * EXCLUDE (row_id) FROM (
        SELECT row_id, {TYPED_ACCOUNT} FROM stg_accounts s
        WHERE row_state IS NULL AND active AND NOT {is_expired("accounts")})
    WHERE entity_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY entity_id))"""

PENDING_HOLDINGS = f"""(
    SELECT * EXCLUDE (row_id) FROM (
        SELECT row_id, {TYPED_HOLDING} FROM stg_holdings s
        WHERE row_state IS NULL AND active AND NOT {is_expired("holdings")})
    WHERE {VALID_HOLDING_KEY}
    QUALIFY row_id = max(row_id) OVER (PARTITION BY as_of_date, {ACCOUNT_KEY}, entity_id))"""

PENDING_SESSIONS = f"""(
    SELECT * EXCLUDE (row_id) FROM (
        SELECT row_id, calendar_id, {day("s.as_of_date")} AS as_of_date, market_open, market_close
        FROM stg_sessions s WHERE row_state IS NULL AND active AND NOT {is_expired("sessions")})
    WHERE as_of_date IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY calendar_id, as_of_date))"""

POSITIONS = f"(SELECT *, {ACCOUNT_KEY} AS account_key FROM holdings WHERE active)"
LATEST_POSITIONS = (
    f"(SELECT * FROM {POSITIONS} QUALIFY as_of_date = max(as_of_date) OVER ())"
)
HOME_TRADE_DAYS = """(
    SELECT as_of_date, row_number() OVER (ORDER BY as_of_date) AS n
    FROM calendar_days WHERE calendar_id = 1 AND trade_day)"""

STATUSES = """(VALUES (10, 'Queued'), (20, 'Posted'), (30, 'Downloaded'), (40, 'Imported'),
    (50, 'Completed'), (99, 'Error')) AS status(code, label)"""

VALIDATED_UPDATES = f"""(
    SELECT u.*, code AS target_status, CASE
        WHEN status_code IS NULL AND status_name IS NULL THEN 'no_status'
        WHEN code IS NULL THEN 'unknown_status'
        WHEN code = 10 THEN 'back_to_queued'
        WHEN code IN (20, 40, 50) AND {integer("details", "INT")} IS NULL THEN 'bad_details'
        WHEN load_id IN (SELECT load_id FROM loads) THEN 'accepted'
        ELSE 'unknown_load' END AS outcome
    FROM (SELECT DISTINCT * FROM status_updates) u
    LEFT JOIN {STATUSES}
        ON coalesce(status_code = code, true) AND coalesce({normalize_text("status_name")} = upper(label), true)
        AND (status_code IS NOT NULL OR status_name IS NOT NULL))"""


def with_shifted_date(
    relation: str,
    output: str,
    unit: str,
    offset: str | int,
    start: str,
    calendar: str | int = 1,
    adjust: str | int = -1,
    days: str = "calendar_days",
    week_start: str = "DATE '1899-12-31'",
) -> str:
    """Return a subquery that adds the shifted date to ``relation``, using as-of joins and aggregation.

    ``week_start`` is a SQL expression for any date on which a week begins. It can use ``{0}`` as a
    placeholder for the calendar table's alias.
    """
    week_index = f"floor(({{0}}.as_of_date - {week_start}) / 7)::BIGINT".format
    return f"""(
    WITH numbered AS (
        SELECT *,
            count(*) FILTER (trade_day) OVER (PARTITION BY calendar_id ORDER BY as_of_date) AS n,
            max(as_of_date) OVER (PARTITION BY calendar_id) AS last_stored
        FROM {days}),
    usable AS (SELECT calendar_id, as_of_date FROM numbered WHERE trade_day AND active),
    ends AS (
        SELECT calendar_id, 'D' AS unit, n, as_of_date, active FROM numbered WHERE trade_day
        UNION ALL
        SELECT calendar_id, 'W', {week_index("numbered")}, max(as_of_date), arg_max(active, as_of_date)
        FROM numbered WHERE trade_day GROUP BY 1, 2, 3
        UNION ALL
        SELECT calendar_id, 'M', year(as_of_date) * 12 + month(as_of_date), max(as_of_date),
            arg_max(active, as_of_date)
        FROM numbered WHERE trade_day AND last_stored > last_day(as_of_date) GROUP BY 1, 2, 3),
    asked AS (
        SELECT *, {normalize_text(unit)} AS _unit, ({offset})::BIGINT AS _size, ({start})::DATE AS _start,
            ({calendar})::BIGINT AS _calendar, ({adjust})::INT AS _adjust
        FROM {relation})
    SELECT q.* EXCLUDE (_unit, _size, _start, _calendar, _adjust),
        CASE WHEN _unit IN ('D', 'DAY', 'W', 'WEEK', 'M', 'MONTH', 'Q', 'QUARTER', 'Y', 'YEAR')
            AND coalesce(_adjust, 0) IN (-1, 0, 1) AND basis.active AND ends.active
            THEN ends.as_of_date END AS {output}
    FROM asked q
    ASOF LEFT JOIN usable back ON back.calendar_id = _calendar AND _start >= back.as_of_date
    ASOF LEFT JOIN usable ahead ON ahead.calendar_id = _calendar AND _start <= ahead.as_of_date
    LEFT JOIN numbered basis ON basis.calendar_id = _calendar AND basis.as_of_date = coalesce(
        CASE _adjust WHEN -1 THEN back.as_of_date WHEN 1 THEN ahead.as_of_date END, _start)
    LEFT JOIN ends ON ends.calendar_id = _calendar
        AND ends.unit = if(_unit[1] IN ('D', 'W'), _unit[1], 'M')
        AND ends.n = CASE _unit[1]
            WHEN 'D' THEN basis.n + _size + if(_size < 0 AND _adjust = 0 AND NOT basis.trade_day, 1, 0)
            WHEN 'W' THEN {week_index("basis")} + _size
            WHEN 'M' THEN year(basis.as_of_date) * 12 + month(basis.as_of_date) + _size
            WHEN 'Q' THEN year(basis.as_of_date) * 12 + (quarter(basis.as_of_date) + _size) * 3
            WHEN 'Y' THEN (year(basis.as_of_date) + _size + 1) * 12 END)"""


def rebuilt_calendars(start: str = "NULL", end: str = "NULL") -> str:
    """Return a subquery that rebuilds each calendar with pending sessions between ``start`` and ``end``."""
    return f"""(
    WITH sessions AS {PENDING_SESSIONS},
    windows AS (
        SELECT calendar_id, greatest(min(as_of_date), {start}) AS lo, least(max(as_of_date), {end}) AS hi
        FROM sessions GROUP BY 1 HAVING lo <= hi),
    spine AS (
        SELECT calendar_id, lo, hi, unnest(generate_series(
            least(lo, min(as_of_date)), greatest(hi, max(as_of_date)), INTERVAL 1 DAY))::DATE AS as_of_date
        FROM windows LEFT JOIN calendar_days USING (calendar_id) GROUP BY 1, 2, 3),
    placed AS (SELECT *, as_of_date BETWEEN lo AND hi AS inside FROM spine)
    SELECT calendar_id, as_of_date,
        if(inside, s.as_of_date, c.as_of_date) IS NOT NULL AS trade_day,
        if(inside, s.market_open, c.market_open) AS market_open,
        if(inside, s.market_close, c.market_close) AS market_close
    FROM placed
    LEFT JOIN sessions s USING (calendar_id, as_of_date)
    LEFT JOIN (SELECT * FROM calendar_days WHERE trade_day) c USING (calendar_id, as_of_date))"""


REFRESHED_CALENDARS = f"""(
    WITH rebuilt AS {rebuilt_calendars()}
    SELECT r.*, coalesce(c.inserted_at, {NOW}) AS inserted_at, {NOW} AS modified_at,
        coalesce(c.active, true) AS active
    FROM rebuilt r LEFT JOIN calendar_days c USING (calendar_id, as_of_date)
    UNION ALL
    SELECT calendar_id, as_of_date, trade_day, market_open, market_close, inserted_at, modified_at, active
    FROM calendar_days ANTI JOIN rebuilt USING (calendar_id))"""


def _json_array(value: str, path: str) -> str:
    return f"if(json_type({value}, '{path}') = 'ARRAY', json_extract({value}, '{path}[*]'), [])"


def json_text(value: str, path: str) -> str:
    text = f"json_extract_string({value}, '$.{path}')"
    return f"""CASE left(json_extract({value}, '$.{path}'), 1)
        WHEN '{{' THEN NULL WHEN '[' THEN NULL WHEN '"' THEN {text}
        ELSE regexp_replace({text}, '[.]0$', '') END"""


# JSON records from every feed file, regardless of kind, parsed with the accounts and holdings layouts.
ACCOUNT_RECORDS = f"""(
    SELECT * EXCLUDE (records), generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS record
    FROM (
        SELECT * EXCLUDE (document), {_json_array("document", "$.data.attributes.total.children")} AS records
        FROM (SELECT * EXCLUDE (file_text), if(json_valid(file_text), file_text, NULL) AS document
              FROM feed_files)))"""

HOLDING_RECORDS = f"""(
    SELECT * EXCLUDE (records), generate_subscripts(records, 1)::INT AS child_no, unnest(records) AS record
    FROM (
        SELECT * EXCLUDE (record, record_no), record_no AS parent_no,
            {json_text("record", "name")} AS account_number, {_json_array("record", "$.children")} AS records
        FROM {ACCOUNT_RECORDS}))"""

ACCOUNT_PATHS = {name: f"columns.{name}" for name in ACCOUNT_READERS} | {
    "entity_id": "entity_id",
    "account_name": "name",
    "relationship": "columns.top_level_owner",
    "inception_date": "columns.inception_event_date",
    "account_value": "columns.value",
}
HOLDING_PATHS = {
    name: f"columns.{name}" for name in HOLDING_READERS if name != "account_number"
} | {
    "as_of_date": "columns.holding_end_date",
    "entity_id": "entity_id",
    "security_name": "name",
    "quantity": "columns.shares",
    "price": "columns.price_per_share",
    "notional": "columns.value",
}

# Records from each kind of feed file, flattened to the string columns written to staging.
ACCOUNT_TEXTS = f"""(
    SELECT * EXCLUDE (record),
        {", ".join(f"{json_text('record', path)} AS {name}" for name, path in ACCOUNT_PATHS.items())}
    FROM {ACCOUNT_RECORDS} WHERE kind = 'accounts')"""

HOLDING_TEXTS = f"""(
    SELECT * EXCLUDE (record),
        {", ".join(f"{json_text('record', path)} AS {name}" for name, path in HOLDING_PATHS.items())}
    FROM {HOLDING_RECORDS} WHERE kind = 'holdings')"""
