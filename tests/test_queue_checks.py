"""Compare batch evaluation of scheduler checks with one call per check."""

from datetime import datetime
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightbook import Run
from nightbook.functions.times import timestamp_ntz_literal
from nightbook.jobs.ledger import queue_loads, queue_missed_checks
from nightbook.operators.ledger import due_loads
from nightbook.operators.queue_checks import due_feeds_per_check
from nightbook.schemas import CALENDAR_DAYS, FEEDS, LOADS, QUEUE_CHECKS
from tests.builders import (
    RUN,
    calendar_rows,
    day,
    load,
    physical_plan,
    make_table_df,
    values,
)

# Some values are not valid times but are still compared as strings.
START_TIMES = [
    "00:00:00.000",
    "02:15:00.000",
    "06:00:00.000",
    "06:59:59.999",
    "6:00",
    "",
    "24:00",
    None,
]
TABLES = {
    "feeds": [
        {
            "feed_id": n,
            "feed_name": f"Feed {n % 2}",
            "calendar_id": calendar_id,
            "start_time": start_time,
        }
        | {"active": n != 1}
        for n, (calendar_id, start_time) in enumerate(
            (cal_id, t) for cal_id in (1, 2, None) for t in START_TIMES
        )
    ],
    "loads": [
        load(1, 50, 0, "2024-03-08"),
        load(2, 99, 2, "2024-03-08"),
        load(3, 10, 3, "2024-03-08", active=False),
    ],
    "calendar_days": calendar_rows("2024-03-07", "2024-03-10")
    + [
        {
            "calendar_id": 2,
            "as_of_date": day("2024-03-10"),
            "trade_day": True,
            "active": False,
        }
    ],
}
# (checked_at, override_date, force). The last timestamp falls in New York's daylight saving gap.
CHECKS = [
    ("2024-03-08 06:00:00", None, None),
    ("2024-03-08 06:00:00.000999", None, False),
    ("2024-03-08 06:00:00.001", None, False),
    ("2024-03-08 06:59:59.999", None, False),
    ("2024-03-08 07:00:00", None, False),
    ("2024-03-08 07:00:00", "2024-03-08", False),
    ("2024-03-09 12:00:00", None, False),
    ("2024-03-09 13:00:00", "2024-03-08", True),
    ("2024-03-10 02:10:00", None, False),
]


def make_queue_check_rows(checks):
    return [
        {
            "checked_at": datetime.fromisoformat(ts),
            "override_date": override and day(override),
            "force": force,
        }
        for ts, override, force in checks
    ]


@pytest.mark.parametrize("filters", [{}, {"feed_name": "FEED 0 ", "feed_id": 2}])
def test_batched_checks_match_individual_calls(spark, request, filters):
    tables = [
        make_table_df(spark, table, TABLES[table.name])
        for table in (FEEDS, LOADS, CALENDAR_DAYS)
    ]

    def run_check(checked_at, override_date, force):
        due_df = due_loads(
            *tables, Run(checked_at, "loader"), override_date, bool(force), **filters
        )
        return due_df.select(timestamp_ntz_literal(checked_at), "feed_id", "as_of_date")

    expected = values(
        reduce(
            DataFrame.union,
            (
                run_check(**row).toDF("a", "b", "c")
                for row in make_queue_check_rows(CHECKS)
            ),
        )
    )
    if not filters:
        request.getfixturevalue("no_broadcasts")
    checks_df = make_table_df(
        spark, QUEUE_CHECKS, make_queue_check_rows(CHECKS * 2) + [{"force": True}]
    )
    due_df = due_feeds_per_check(*tables, checks_df, **filters)
    assert (
        expected and values(due_df, "checked_at", "feed_id", "as_of_date") == expected
    )
    assert not any(
        slow_op in physical_plan(due_df)
        for slow_op in ("NestedLoop", "CartesianProduct")
    )
    assert due_feeds_per_check(*tables, checks_df.filter(F.lit(False))).isEmpty()


def test_queue_missed_checks_matches_sequential_calls(warehouse_with):
    checks = make_queue_check_rows(CHECKS[4:])
    sequential = warehouse_with(**TABLES)
    batched = warehouse_with(**TABLES, queue_checks=checks[::-1])
    for checked_at, override_date, force in map(dict.values, checks):
        queue_loads(sequential, Run(checked_at, "loader"), override_date, force)

    queued = queue_missed_checks(batched, RUN)

    columns = "load_id", "feed_id", "as_of_date", "status_code", "details"
    ledger = values(batched.read(LOADS), *columns)
    assert (
        ledger == values(sequential.read(LOADS), *columns)
        and queued.count == len(ledger) - 3
    )
