"""DuckDB reference queries for ``plans.quality``."""

from nightbook.plans.sql_parts import (
    ACCOUNT_KEY,
    ACCOUNT_PATHS,
    ACCOUNT_RECORDS,
    ACCOUNT_TEXTS,
    HOLDING_PATHS,
    HOLDING_RECORDS,
    HOLDING_TEXTS,
    HOME_TRADE_DAYS,
    LATEST_POSITIONS,
    POSITIONS,
    TYPED_HOLDING,
    VALID_HOLDING_KEY,
    VALIDATED_UPDATES,
    format_each,
    normalize_text,
    integer,
)

_RECORDS = f"""(
    SELECT file_id, kind, exported_at, record FROM {ACCOUNT_RECORDS} WHERE kind = 'accounts'
    UNION ALL
    SELECT file_id, kind, exported_at, record FROM {HOLDING_RECORDS} WHERE kind = 'holdings')"""

AUDIT_FEED_FILES = f"""
    WITH checked AS (
        SELECT file_id, {integer("entity_id")} IS NOT NULL AS good FROM {ACCOUNT_TEXTS}
        UNION ALL
        SELECT file_id, {VALID_HOLDING_KEY}
        FROM (SELECT file_id, {TYPED_HOLDING} FROM {HOLDING_TEXTS} s)),
    counts AS (
        SELECT file_id, count(*) AS records, count(*) FILTER (NOT good) AS bad FROM checked GROUP BY 1)
    SELECT file_id,
        if(records > 0, 'ok', if(json_valid(file_text), 'no_records', 'unreadable')) AS verdict,
        coalesce(records, 0) AS record_count, coalesce(bad, 0) AS bad_key_count,
        nullif(min(file_id) FILTER (file_text IS NOT NULL)
            OVER (PARTITION BY kind, exported_at, file_text), file_id) AS copy_of
    FROM feed_files LEFT JOIN counts USING (file_id) WHERE kind IN ('accounts', 'holdings')
"""

FEED_FIELD_DRIFT = f"""
    WITH bags AS (
        SELECT kind, exported_at, json_extract(record, '$.columns') AS bag,
            count(*) OVER (PARTITION BY kind, exported_at) AS records
        FROM {_RECORDS}),
    entries AS (SELECT *, unnest(list_distinct(json_keys(bag))) AS field_key FROM bags),
    shapes AS (
        SELECT *, json_type(bag, '/' || replace(replace(field_key, '~', '~0'), '/', '~1')) AS shape
        FROM entries)
    SELECT kind, exported_at, field_key, count(*) AS record_count,
        count(*) FILTER (shape = 'NULL') AS null_count,
        count(*) FILTER (shape IN ('OBJECT', 'ARRAY')) AS nested_count,
        max(records) - count(*) AS missing_count,
        if(kind = 'accounts', 'columns.' || field_key IN ({format_each("'{0}'", ACCOUNT_PATHS.values())}),
            'columns.' || field_key IN ({format_each("'{0}'", HOLDING_PATHS.values())})) AS mapped
    FROM shapes GROUP BY 1, 2, 3
"""

RECONCILE_IMPORT_COUNTS = f"""
    WITH counts AS (SELECT file_id, count(*) AS records FROM {_RECORDS} GROUP BY 1),
    reports AS (
        SELECT load_id, arg_max(details, update_id) AS reported FROM {VALIDATED_UPDATES}
        WHERE outcome = 'accepted' AND target_status = 40 GROUP BY 1)
    SELECT file_id, load_id, coalesce(records, 0) AS record_count,
        {integer("coalesce(reported, if(status_code = 40, details, NULL))")} AS reported_count,
        CASE reported_count = record_count WHEN true THEN 'match' WHEN false THEN 'mismatch'
            ELSE 'unreported' END AS verdict
    FROM feed_files LEFT JOIN counts USING (file_id)
    LEFT JOIN reports USING (load_id) LEFT JOIN loads USING (load_id)
    WHERE kind IN ('accounts', 'holdings')
"""

RECONCILE_ACCOUNT_VALUES = f"""
    WITH stated AS (
        SELECT {ACCOUNT_KEY} AS account_key, count(*) AS n, sum(coalesce(account_value, 0)) AS stated_value
        FROM accounts WHERE active AND account_number IS NOT NULL GROUP BY 1),
    held AS (
        SELECT account_key, count(*) AS n, round(sum(coalesce(notional, 0)), 4) AS held_value
        FROM {LATEST_POSITIONS} GROUP BY 1)
    SELECT account_key, coalesce(stated.n, 0) AS account_count, coalesce(held.n, 0) AS position_count,
        stated_value, held_value, held_value - stated_value AS difference, CASE
            WHEN stated.n IS NULL THEN 'no_account' WHEN held.n IS NULL THEN 'no_holdings'
            WHEN difference BETWEEN -0.01 AND 0.01 THEN 'match' ELSE 'break' END AS verdict
    FROM stated FULL JOIN held USING (account_key)
"""

ORPHAN_HOLDINGS = f"""
    WITH known AS (SELECT {ACCOUNT_KEY} AS account_key, active FROM accounts),
    orphans AS (
        SELECT *, max(as_of_date) OVER (PARTITION BY account_key) AS latest
        FROM {POSITIONS} ANTI JOIN (SELECT * FROM known WHERE active) USING (account_key))
    SELECT account_key,
        if(account_key IN (SELECT account_key FROM known), 'inactive', 'unknown') AS reason,
        min(as_of_date) AS first_date, max(as_of_date) AS last_date, count(*) AS row_count,
        sum(coalesce(notional, 0)) FILTER (as_of_date = latest) AS last_value
    FROM orphans GROUP BY 1
"""

CHECK_CONSTRAINTS = f"""
    WITH offending(rule_name, record_id) AS (
        SELECT 'number_not_null', entity_id FROM accounts WHERE account_number IS NULL
        UNION ALL
        SELECT 'number_unique', entity_id FROM accounts
        QUALIFY count(account_number) OVER (PARTITION BY {ACCOUNT_KEY}) > 1
        UNION ALL
        SELECT 'price_positive', entity_id FROM holdings WHERE price <= 0
        UNION ALL
        SELECT 'update_primary_key', update_id FROM status_updates
        QUALIFY count(*) OVER (PARTITION BY update_id) > 1
        UNION ALL
        SELECT 'load_feed_exists', load_id FROM loads ANTI JOIN feeds USING (feed_id)
        UNION ALL
        SELECT 'feed_calendar_exists', feed_id FROM feeds ANTI JOIN calendar_days USING (calendar_id)
        WHERE calendar_id IS NOT NULL)
    SELECT rule_name, record_id, count(*) AS row_count FROM offending GROUP BY 1, 2
"""

HOLDINGS_COVERAGE_GAPS = f"""
    WITH loaded AS (SELECT DISTINCT account_key, as_of_date, 1 AS present FROM {POSITIONS}),
    spans AS (SELECT account_key, min(as_of_date) AS lo, max(as_of_date) AS hi FROM loaded GROUP BY 1),
    expected AS (
        SELECT account_key, as_of_date, present,
            as_of_date NOT IN (SELECT as_of_date FROM loaded) AS firm_wide,
            count(present) OVER (PARTITION BY account_key ORDER BY as_of_date) AS loads_so_far
        FROM spans JOIN {HOME_TRADE_DAYS} ON as_of_date BETWEEN lo AND hi
        LEFT JOIN loaded USING (account_key, as_of_date))
    SELECT account_key, min(as_of_date) AS gap_start, max(as_of_date) AS gap_end,
        count(*)::INT AS trade_days_missing, (count(*) FILTER (firm_wide))::INT AS firm_wide_days
    FROM expected WHERE present IS NULL GROUP BY account_key, loads_so_far
"""


def _ranked_prices(condition: str) -> str:
    """Return a subquery that counts each price per security and date and ranks it by frequency (``place``)."""
    return f"""(
    SELECT as_of_date, entity_id, price, count(*) AS priced, row_number() OVER (
        PARTITION BY as_of_date, entity_id ORDER BY count(*) DESC, price) AS place
    FROM holdings WHERE active AND price IS NOT NULL AND {condition} GROUP BY 1, 2, 3)"""


PRICE_DISAGREEMENTS = f"""
    SELECT as_of_date, entity_id, sum(priced)::BIGINT AS row_count, count(*) AS distinct_prices,
        min(price) AS min_price, max(price) AS max_price, min(price) FILTER (place = 1) AS usual_price,
        (sum(priced) FILTER (place > 1))::BIGINT AS deviating_rows
    FROM {_ranked_prices("true")} GROUP BY 1, 2 HAVING count(*) > 1
"""

STALE_PRICE_RUNS = f"""
    WITH daily AS (
        SELECT *, coalesce(lag(n) OVER days = n - 1 AND lag(price) OVER days = price, false) AS same
        FROM {_ranked_prices(normalize_text("asset_class") + " IS DISTINCT FROM 'CASH'")}
        JOIN {HOME_TRADE_DAYS} USING (as_of_date) WHERE place = 1
        WINDOW days AS (PARTITION BY entity_id ORDER BY n)),
    runs AS (
        SELECT *, count(*) FILTER (NOT same) OVER (PARTITION BY entity_id ORDER BY n) AS run FROM daily)
    SELECT entity_id, min(as_of_date) AS run_start, max(as_of_date) AS run_end,
        count(*)::INT AS trade_days, min(price) AS price
    FROM runs GROUP BY entity_id, run HAVING count(*) >= 5
"""
