"""SQL functions for trade-date shifts and setting lookups.

They are Spark SQL functions, not Python UDFs: the optimizer inlines each call and rewrites its
subqueries into the same equi-joins that the DataFrame operators use.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightbook.operators.calendar_index import NUM_SALT_BUCKETS, CalendarIndex
from nightbook.operators.settings import normalize_settings
from nightbook.operators.trade_dates import Calendar

_SPAN_TYPE = "STRUCT<day_before DATE, day_after DATE>"
_POSITION_TYPE = """STRUCT<number INT, trade_day BOOLEAN, active BOOLEAN, back_date DATE,
                      back_number INT, forward_date DATE, forward_number INT, end_of_week INT>"""
_BASIS_TYPE = "STRUCT<day DATE, number INT, end_of_week INT>"

# In dependency order. {hint} sets the join strategy for a lookup, which each subquery aliases as "entry".
# Lookups are replicated {copies} times and salted by partition id, so the home calendar does not skew the shuffle.
# The partition id also prevents filters on the result from being pushed into the subqueries, which Spark cannot run.
_SHIFT_FUNCTIONS = (
    f"""
    nightbook_span(calendar BIGINT, task INT) RETURNS {_SPAN_TYPE}
    RETURN SELECT {{hint}} struct(day_before, day_after)
           FROM nightbook_spans entry WHERE calendar_id = calendar AND copy = task % {{copies}}
    """,
    f"""
    nightbook_clamp(day DATE, span {_SPAN_TYPE}) RETURNS DATE
    RETURN if(day IS NULL, NULL, least(greatest(day, span.day_before), span.day_after))
    """,
    f"""
    nightbook_position(calendar BIGINT, day DATE, task INT) RETURNS {_POSITION_TYPE}
    RETURN SELECT {{hint}} struct(number, trade_day, active, back_date, back_number,
                                  forward_date, forward_number, end_of_week)
           FROM nightbook_positions entry
           WHERE calendar_id = calendar AND as_of_date = day AND copy = task % {{copies}}
    """,
    f"""
    nightbook_basis(start {_POSITION_TYPE}, day DATE, size BIGINT, adjust INT) RETURNS {_BASIS_TYPE}
    RETURN CASE
        WHEN adjust = -1 AND start.back_date IS NOT NULL
            THEN struct(start.back_date AS day, start.back_number AS number, start.end_of_week)
        WHEN adjust = 1 AND start.forward_date IS NOT NULL
            THEN struct(start.forward_date AS day, start.forward_number AS number, start.end_of_week)
        WHEN coalesce(adjust, 0) IN (-1, 0, 1) AND start.active
            THEN struct(day AS day,
                start.number + int(size < 0 AND adjust <=> 0 AND NOT start.trade_day) AS number,
                start.end_of_week)
    END
    """,
    """
    nightbook_unit(name STRING) RETURNS INT
    RETURN int(nullif(find_in_set(upper(rtrim(name)), 'DAY,WEEK,MONTH,QUARTER,YEAR,D,W,M,Q,Y'), 0)
               - 1) % 5
    """,
    f"""
    nightbook_period(unit INT, basis {_BASIS_TYPE}) RETURNS BIGINT
    RETURN CASE unit
        WHEN 0 THEN basis.number
        WHEN 1 THEN ceil(datediff(basis.day, DATE '1970-01-01' + pmod(basis.end_of_week - 5, 7)) / 7)
        WHEN 2 THEN (year(basis.day) - 1970) * 12 + month(basis.day) - 1
        WHEN 3 THEN (year(basis.day) - 1970) * 4 + quarter(basis.day) - 1
        WHEN 4 THEN year(basis.day) - 1970
    END
    """,
    """
    nightbook_target(calendar BIGINT, target_unit INT, target_period BIGINT, task INT) RETURNS DATE
    RETURN SELECT {hint} as_of_date FROM nightbook_targets entry
           WHERE calendar_id = calendar AND unit = target_unit AND period = target_period
               AND copy = task % {copies}
    """,
    """
    trade_date_add(unit STRING, size BIGINT, day DATE, calendar BIGINT, adjust INT DEFAULT -1)
    RETURNS DATE DETERMINISTIC
    RETURN nightbook_target(calendar, nightbook_unit(unit), try_add(size, nightbook_period(
        nightbook_unit(unit),
        nightbook_basis(
            nightbook_position(
                calendar,
                nightbook_clamp(day, nightbook_span(calendar, spark_partition_id())),
                spark_partition_id()),
            day, size, adjust))), spark_partition_id())
    """,
)

_SETTING_FUNCTIONS = (
    """
    nightbook_setting(process STRING, name STRING) RETURNS STRING
    RETURN SELECT _value FROM nightbook_settings WHERE _process = process AND _name = name
    """,
    """
    lookup_value(process STRING, name STRING) RETURNS STRING
    RETURN nightbook_setting(upper(rtrim(process)), upper(rtrim(name)))
    """,
)


def register_trade_date_add(calendar: Calendar) -> None:
    """Register ``trade_date_add(unit, size, day, calendar[, adjust])`` in the calendar's session.

    Its results match the DataFrame operator's for the same ``calendar``, including calendar-specific weeks.
    """
    index = CalendarIndex.of(calendar)
    hint, salt_count = (
        ("BROADCAST", 1)
        if index.fits_broadcast()
        else ("SHUFFLE_HASH", NUM_SALT_BUCKETS)
    )
    salt_values = F.explode(F.sequence(F.lit(0), F.lit(salt_count - 1)))
    lookups = {
        "spans": index.spans,
        "positions": index.positions,
        "targets": index.targets,
    }
    for name, lookup in lookups.items():
        lookup.withColumn("copy", salt_values).createOrReplaceTempView(
            f"nightbook_{name}"
        )
    for definition in _SHIFT_FUNCTIONS:
        body = definition.format(hint=f"/*+ {hint}(entry) */", copies=salt_count)
        statement = f"CREATE OR REPLACE TEMPORARY FUNCTION {body}"
        index.days.sparkSession.sql(statement)


def register_lookup_value(lookups: DataFrame) -> None:
    """Register ``lookup_value(process, name)`` in the session of ``lookups``."""
    normalize_settings(lookups).createOrReplaceTempView("nightbook_settings")
    for definition in _SETTING_FUNCTIONS:
        lookups.sparkSession.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
