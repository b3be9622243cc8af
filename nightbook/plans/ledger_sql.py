"""DuckDB SQL equivalents of the queries in ``plans.ledger``."""

from nightbook.plans.loads_sql import (
    ACCOUNT_MERGE_ACTIONS,
    LOAD_ACCOUNTS,
    LOAD_HOLDINGS,
    CLEANED_ACCOUNTS,
    CLEANED_HOLDINGS,
    CLEANED_SESSIONS,
)
from nightbook.plans.sql_parts import (
    ACCOUNT_RECORDS,
    HOLDING_RECORDS,
    NOW,
    PENDING_HOLDINGS,
    PENDING_SESSIONS,
    REFRESHED_CALENDARS,
    STATUSES,
    TODAY,
    VALIDATED_UPDATES,
    day,
    with_shifted_date,
)

_LAST_LOAD_ID = "(SELECT coalesce(max(load_id), 0) FROM loads)"

_ACCEPTED_UPDATES = f"(SELECT * FROM {VALIDATED_UPDATES} WHERE outcome = 'accepted')"
_LAST_ACCEPTED_UPDATES = f"""(
    SELECT *, count(*) OVER (PARTITION BY load_id) AS accepted FROM {_ACCEPTED_UPDATES}
    QUALIFY update_id = max(update_id) OVER (PARTITION BY load_id))"""
_WITH_NEXT_UPDATE = f"""(
    SELECT *, lead(sent_at) OVER in_time AS next_at, lead(target_status) OVER in_time AS next_status
    FROM {_ACCEPTED_UPDATES} WHERE sent_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY load_id ORDER BY sent_at, update_id))"""


def _has_run(loads_table: str, date_expr: str) -> str:
    return f"""feed_id IN (
        SELECT feed_id FROM {loads_table} WHERE active AND status_code <> 99 AND as_of_date = {date_expr})"""


def _due_feeds(loads_table: str, calendar_table: str) -> str:
    return f"""(
    SELECT feed_id FROM feeds
    WHERE active AND start_time < '19:00:00.000' AND NOT {_has_run(loads_table, TODAY)}
        AND calendar_id IN (SELECT calendar_id FROM {calendar_table} WHERE trade_day AND as_of_date = {TODAY}))"""


QUEUE_DUE_LOADS = f"""
    SELECT feed_id, {_LAST_LOAD_ID} + row_number() OVER (ORDER BY feed_id) AS load_id,
        {TODAY} AS as_of_date, 10 AS status_code, 'Created' AS details, {NOW} AS created_at,
        true AS active
    FROM {_due_feeds("loads", "calendar_days")}
"""

QUEUE_LOADS_ON_DEMAND = f"""
    WITH queued AS (
        SELECT 'override' AS call_name, feed_id, DATE '2024-01-22' AS as_of_date FROM feeds
        WHERE active AND NOT {_has_run("loads", "DATE '2024-01-22'")}
        UNION ALL
        SELECT 'force', feed_id, {TODAY} FROM feeds WHERE active)
    SELECT call_name, feed_id,
        {_LAST_LOAD_ID} + row_number() OVER (ORDER BY call_name DESC, feed_id) AS load_id,
        as_of_date, 10 AS status_code, 'Created' AS details
    FROM queued
"""

LIST_OPEN_LOADS = f"""
    WITH unfinished AS (
        SELECT l.*, f.* EXCLUDE (feed_id, active), label
        FROM loads l LEFT JOIN feeds f USING (feed_id) JOIN {STATUSES} ON code = status_code
        WHERE l.active AND code <= 40),
    starts AS {with_shifted_date("unfinished", "start_date", "'D'", "relative_start", "as_of_date", "calendar_id", 0)}
    SELECT load_id, feed_name, as_of_date, label AS status_name, start_date, end_date,
        CASE status_code WHEN 30 THEN import_step WHEN 40 THEN load_step END AS next_step,
        CASE status_code
            WHEN 10 THEN replace(replace(request_template, '__StartDate__', start_date::VARCHAR),
                '__EndDate__', end_date::VARCHAR)
            WHEN 40 THEN if(load_parameter IS NULL, NULL, end_date::VARCHAR)
            ELSE details END AS argument
    FROM {with_shifted_date("starts", "end_date", "'D'", "relative_end", "as_of_date", "calendar_id", 0)}
"""

VALIDATE_STATUS_UPDATES = f"""
    SELECT update_id, load_id, target_status, outcome FROM {VALIDATED_UPDATES}
"""

APPLY_STATUS_UPDATES = f"""
    SELECT l.* REPLACE (
        coalesce(target_status, l.status_code) AS status_code,
        if(update_id IS NULL, l.details, u.details) AS details,
        if(update_id IS NULL, modified_at, {NOW}) AS modified_at,
        if(update_id IS NULL, modified_by, 'loader') AS modified_by)
    FROM loads l LEFT JOIN {_LAST_ACCEPTED_UPDATES} u USING (load_id)
"""

IMPORT_DOWNLOADED_LOADS = f"""
    WITH counts AS (
        SELECT file_id, 'import_accounts' AS import_step, count(*) AS records
        FROM {ACCOUNT_RECORDS} GROUP BY 1
        UNION ALL
        SELECT file_id, 'import_holdings', count(*) FROM {HOLDING_RECORDS} GROUP BY 1)
    SELECT l.load_id, import_step, file_id, if(json_valid(file_text), 40, 99) AS status_code,
        if(json_valid(file_text), coalesce(records, 0), NULL) AS rows_imported
    FROM loads l JOIN feeds USING (feed_id)
    LEFT JOIN feed_files ON file_path = details
    LEFT JOIN counts USING (file_id, import_step)
    WHERE l.active AND l.status_code = 30 AND import_step IN ('import_accounts', 'import_holdings')
"""

COMPLETE_IMPORTED_LOADS = f"""
    WITH pending AS (SELECT as_of_date, count(*) AS positions FROM {PENDING_HOLDINGS} GROUP BY 1),
    waiting AS (
        SELECT load_id, load_step, CASE
            WHEN load_step = 'load_accounts' THEN NULL
            WHEN load_parameter IS NULL THEN (SELECT max(as_of_date) FROM pending)
            ELSE end_date END AS target_date
        FROM ({LIST_OPEN_LOADS}) JOIN loads USING (load_id) JOIN feeds USING (feed_id)
        WHERE status_code = 40 AND load_step IN ('load_accounts', 'load_holdings')),
    counted AS (
        SELECT waiting.*, if(load_step = 'load_accounts',
            (SELECT nullif(count(*), 0) FROM ({ACCOUNT_MERGE_ACTIONS})), positions) AS rows_processed
        FROM waiting LEFT JOIN pending ON as_of_date = target_date)
    SELECT *, if(rows_processed IS NULL, 99, 50) AS status_code FROM counted
"""

RUN_DAILY_CYCLE = f"""
    WITH refreshed AS {REFRESHED_CALENDARS},
    updated AS ({APPLY_STATUS_UPDATES}),
    due AS {_due_feeds("updated", "refreshed")},
    inserted AS (SELECT 1 FROM {PENDING_HOLDINGS} QUALIFY as_of_date = max(as_of_date) OVER ())
    SELECT 1 AS step_no, 'refresh_calendars' AS step_name,
        (SELECT count(*) FROM {PENDING_SESSIONS}) AS rows_affected,
        (SELECT count(*) FROM refreshed) AS table_rows
    UNION ALL SELECT 2, 'load_accounts',
        (SELECT count(*) FROM ({ACCOUNT_MERGE_ACTIONS})), (SELECT count(*) FROM ({LOAD_ACCOUNTS}))
    UNION ALL SELECT 3, 'load_holdings',
        (SELECT count(*) FROM inserted), (SELECT count(*) FROM ({LOAD_HOLDINGS}))
    UNION ALL SELECT 4, 'apply_status_updates',
        (SELECT count(*) FROM {_LAST_ACCEPTED_UPDATES}), (SELECT count(*) FROM loads)
    UNION ALL SELECT 5, 'queue_due_loads',
        (SELECT count(*) FROM due), (SELECT count(*) FROM loads) + (SELECT count(*) FROM due)
"""

PUBLISH_QUERYABLE_TABLES = f"""
    WITH refreshed AS {REFRESHED_CALENDARS},
    updated AS ({APPLY_STATUS_UPDATES}),
    pending AS {PENDING_HOLDINGS},
    replaced(as_of_date) AS (SELECT max(as_of_date) FROM pending UNION SELECT DATE '2024-02-02'),
    staged(table_name, new_state, marked, active, modified_at, in_scope) AS (
        SELECT 'stg_accounts', new_state, marked, active, modified_at, true FROM {CLEANED_ACCOUNTS}
        UNION ALL SELECT 'stg_sessions', new_state, marked, active, modified_at, true FROM {CLEANED_SESSIONS}
        UNION ALL SELECT 'stg_holdings', new_state, marked, active, modified_at,
            {day("as_of_date")} IN (SELECT * FROM replaced) FROM {CLEANED_HOLDINGS}),
    found(table_name, section, active, modified_at) AS (
        SELECT 'calendar_days', calendar_id::VARCHAR, active, modified_at FROM refreshed
        UNION ALL SELECT 'accounts', 'all', active, modified_at FROM ({LOAD_ACCOUNTS})
        UNION ALL SELECT 'holdings', as_of_date::VARCHAR, active, modified_at
            FROM holdings ANTI JOIN replaced USING (as_of_date)
        UNION ALL SELECT 'holdings', as_of_date::VARCHAR, true, {NOW}
            FROM pending SEMI JOIN replaced USING (as_of_date)
        UNION ALL SELECT 'loads', status_code::VARCHAR, active, modified_at FROM updated
        UNION ALL SELECT 'loads', '10', true, {NOW} FROM {_due_feeds("updated", "refreshed")}
        UNION ALL SELECT table_name, coalesce(new_state, if(in_scope, 'C', 'pending')), active,
            if(marked OR (new_state IS NULL AND in_scope), {NOW}, modified_at) FROM staged)
    SELECT table_name, section, count(*) AS row_count, count(*) FILTER (active) AS active_count,
        count(*) FILTER (modified_at = {NOW}) AS changed_count
    FROM found GROUP BY 1, 2
"""

MISSING_LOADS = f"""
    SELECT feed_id, as_of_date, count(load_id) AS failed_attempts, max(l.modified_at) AS last_failed_at
    FROM feeds f JOIN calendar_days USING (calendar_id)
    LEFT JOIN (SELECT * FROM loads WHERE active) l USING (feed_id, as_of_date)
    WHERE f.active AND trade_day
        AND as_of_date BETWEEN (SELECT min(as_of_date) FROM loads) AND {TODAY} - 1
    GROUP BY 1, 2 HAVING count(*) FILTER (status_code <> 99) = 0
"""

LOAD_STEP_DURATIONS = f"""
    WITH sorted AS (
        SELECT next_at::DATE AS step_date, target_status AS from_status, next_status AS to_status,
            count(*) AS step_count,
            list_sort(list((epoch_us(next_at) - epoch_us(sent_at)) // 1000000)) AS durations
        FROM {_WITH_NEXT_UPDATE} WHERE next_at IS NOT NULL GROUP BY 1, 2, 3)
    SELECT * EXCLUDE (durations), durations[(step_count + 1) // 2] AS median_seconds,
        durations[(step_count * 95 + 99) // 100] AS p95_seconds, durations[-1] AS max_seconds
    FROM sorted
"""

FEED_RELIABILITY = f"""
    WITH runs AS (
        SELECT *, count(*) OVER (PARTITION BY feed_id, as_of_date) AS same_day
        FROM ({APPLY_STATUS_UPDATES}) WHERE active),
    scored AS (
        SELECT feed_id, calendar_id, count(load_id) AS load_count,
            count(*) FILTER (status_code = 50) AS completed_count,
            count(*) FILTER (status_code = 99) AS failed_count,
            count(*) FILTER (status_code IN (10, 20, 30, 40)) AS open_count,
            count(DISTINCT as_of_date) FILTER (same_day > 1) AS repeated_dates,
            max(as_of_date) FILTER (status_code = 50) AS last_completed_date,
            min(as_of_date) FILTER (status_code IN (10, 20, 30, 40)) AS oldest_open
        FROM feeds LEFT JOIN runs USING (feed_id) GROUP BY 1, 2)
    SELECT * EXCLUDE (calendar_id, oldest_open), CASE
        WHEN open_count > 0 AND calendar_id IN (SELECT calendar_id FROM calendar_days) THEN (
            SELECT count(*) FROM calendar_days c WHERE c.calendar_id = s.calendar_id AND trade_day
                AND as_of_date > oldest_open AND as_of_date <= {TODAY})
        END::INT AS overdue_trade_days
    FROM scored s
"""

STREAM_STATUS_UPDATES = f"""
    SELECT load_id, l.status_code, l.details, update_id AS last_update_id,
        coalesce(accepted, 0) AS updates_applied
    FROM ({APPLY_STATUS_UPDATES}) l LEFT JOIN {_LAST_ACCEPTED_UPDATES} USING (load_id)
"""

STREAM_HOURLY_STATUS_COUNTS = f"""
    SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS update_count,
        count(*) FILTER (outcome <> 'accepted') AS refused_count,
        count(*) FILTER (outcome = 'accepted' AND target_status = 50) AS completed_count,
        count(*) FILTER (outcome = 'accepted' AND target_status = 99) AS error_count
    FROM {VALIDATED_UPDATES} WHERE sent_at IS NOT NULL GROUP BY 1
"""

STREAM_STALLED_LOADS = f"""
    SELECT update_id, load_id, target_status AS status_code, sent_at AS stalled_since,
        next_at AS resumed_at
    FROM {_WITH_NEXT_UPDATE}
    WHERE target_status IN (20, 30, 40) AND coalesce(next_at, {NOW}) > sent_at + INTERVAL 60 MINUTE
"""

STREAM_MATCH_DOWNLOADS = f"""
    WITH reports AS (
        SELECT details AS file_path, count(*) AS report_count, min(load_id) AS load_id,
            min(modified_at) AS reported_at
        FROM (SELECT details, load_id, modified_at FROM loads WHERE status_code = 30
              UNION ALL SELECT details, load_id, sent_at FROM {_ACCEPTED_UPDATES} WHERE target_status = 30)
        WHERE details IS NOT NULL GROUP BY 1),
    files AS (
        SELECT file_path, file_id, received_at, status_code FROM feed_files LEFT JOIN loads USING (load_id)
        QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY file_id DESC) = 1)
    SELECT file_path, coalesce(r.report_count, 0) AS report_count, load_id, reported_at, file_id, received_at,
        CASE WHEN file_id IS NULL THEN 'no_file' WHEN r.report_count > 0 THEN 'matched'
            WHEN status_code IN (40, 50, 99) THEN 'handled' ELSE 'unreported' END AS verdict
    FROM reports r FULL JOIN files USING (file_path)
"""
