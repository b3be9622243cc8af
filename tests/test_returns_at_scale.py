"""Test monthly returns when no lookup table can be broadcast. Accounts and prices are synthetic."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from nightbook.plans import portfolio_sql
from nightbook.reports.returns import monthly_returns
from nightbook.schemas import CALENDAR_DAYS, HOLDINGS
from nightbook.sources.tables import read_tables
from tests.builders import calendar_rows, date_range, holding_row, write_tables
from tests.comparison import assert_matches_sql


def test_returns_with_date_gaps_scan_holdings_at_most_five_times(
    spark, tmp_path, no_broadcasts
):
    rng = random.Random(5)
    date_bounds = ("2024-01-22", "2024-02-09")
    amounts = [None, *map(Decimal, (-1, 0, 7, 8, 9, 11, 12))]
    rows = [
        holding_row(
            str(as_of_date),
            account,
            security_id,
            price=rng.choice(amounts),
            notional=rng.choice(amounts),
        )
        for as_of_date in date_range(*date_bounds)
        for account in ("A", "a ", "B", "C", "D", None)
        if rng.random() < 0.6
        for security_id in rng.sample([None, *range(6)], 3)
    ]
    rows += rows[::7]
    write_tables(tmp_path, holdings=rows, calendar_days=calendar_rows(*date_bounds))
    holdings_df, calendar_df = read_tables(
        spark, str(tmp_path), HOLDINGS, CALENDAR_DAYS
    )
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_row(_):
        rows_read.add(1)
        return True

    returns_df = monthly_returns(holdings_df.filter(count_row("active")), calendar_df)
    assert_matches_sql(returns_df, portfolio_sql.MONTHLY_ACCOUNT_RETURNS, str(tmp_path))
    assert rows_read.value <= 5 * len(rows)
