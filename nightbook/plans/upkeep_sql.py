"""DuckDB reference queries for ``plans.upkeep``."""

from nightbook.plans.sql_parts import NOW


def _audit_columns(user: str) -> str:
    return f"{NOW} AS created_at, '{user}' AS created_by, {NOW} AS modified_at, '{user}' AS modified_by"


ADD_AUDIT_COLUMNS = f"""
    SELECT 'shift_requests' AS table_name, request_id AS record_id, {_audit_columns("historical")}, true AS active
    FROM shift_requests
    UNION ALL
    SELECT 'feeds', feed_id, {_audit_columns("historical")}, active FROM feeds
"""

CREATE_TABLE_WITH_DEFAULTS = f"""
    SELECT * REPLACE (-1 AS adjust), {_audit_columns("loader")}, true AS active FROM shift_requests
"""

# DuckDB cannot multiply two decimals of scale 20, so this is exact only for operands with up to 12 decimal places.
ADD_COMPUTED_COLUMN = """
    SELECT as_of_date, account_number, entity_id, price,
        round(notional, 6) - round(quantity::DECIMAL(38,12) * price::DECIMAL(38,12), 6) AS valuation_gap,
        NULL::VARCHAR AS review_note
    FROM holdings
"""

ADD_COLUMN_IN_PLACE = """
    SELECT as_of_date, account_number, entity_id, 'unreviewed' AS review_state FROM holdings
"""

ALTER_COLUMN_TYPE = """
    SELECT as_of_date, account_number, entity_id, round(price, 2)::DECIMAL(21,2) AS price,
        purchase_date::TIMESTAMP AS purchase_date, notional
    FROM holdings
"""
