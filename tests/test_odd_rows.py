"""Compare portfolio reports with their reference SQL on small random tables dominated by edge cases."""

import random
from decimal import Decimal
from itertools import product

import pytest

from nightbook.plans import (
    portfolio,
    portfolio_sql,
    quality,
    quality_sql,
    trade_dates,
    trade_dates_sql,
)
from tests.builders import calendar_rows, date_range, holding_row, write_tables
from tests.comparison import assert_matches_sql

ACCOUNT_NUMBERS = ["a-1", "A-1 ", " a-1", "b-2", "c-3", "d-4", ""]
AMOUNTS = [None, *map(Decimal, ["0", "1", "-1", "0.00005", "250.75"])]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    """Write holdings on non-trading, missing and out-of-range calendar dates, with mixed case and padding."""
    rng = random.Random(11)
    data_dir = tmp_path_factory.mktemp("odd")
    dates = date_range("2024-01-12", "2024-02-12")
    calendar_days = [
        row | {"active": rng.random() < 0.8}
        for row in calendar_rows("2024-01-15", "2024-02-09", ["2024-01-31"])
    ]
    del calendar_days[3]
    holdings = [
        holding_row(
            as_of_date.isoformat(),
            account_number,
            security_id,
            quantity=rng.choice(AMOUNTS),
            notional=rng.choice(AMOUNTS),
            price=Decimal(7) if security_id == 0 else rng.choice(AMOUNTS),
            asset_class=rng.choice([None, "Cash ", "equity", "Equity", "Unclassified"]),
            cusip=rng.choice(
                [
                    None,
                    " - ",
                    "",
                    f"code {security_id // 2}",
                    f"CODE {security_id // 2} ",
                ]
            ),
            symbol=f"code {security_id}",
            purchase_date=rng.choice([None, *dates]),
            active=rng.random() < 0.9,
        )
        for as_of_date, account_number in product(dates, ACCOUNT_NUMBERS)
        if rng.random() < 0.6 and as_of_date.day != 23
        for security_id in rng.sample(range(7), 6)
    ]
    accounts = [
        {
            "entity_id": entity_id,
            "account_number": rng.choice([None, *ACCOUNT_NUMBERS[:5]]),
            "relationship": rng.choice([None, "North", "north"]),
            "market_leader": rng.choice([None, "East"]),
            "senior_advisor": rng.choice([None, "West"]),
            "discretionary": rng.choice([None, True, False]),
            "account_value": rng.choice(AMOUNTS[:4]),
            "active": rng.random() < 0.7,
        }
        for entity_id in range(-5, 7)
    ]
    write_tables(
        data_dir, calendar_days=calendar_days, holdings=holdings, accounts=accounts
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (portfolio.advisor_assets_rollup, portfolio_sql.ADVISOR_ASSETS_ROLLUP),
        (
            portfolio.top_positions_per_relationship,
            portfolio_sql.TOP_POSITIONS_PER_RELATIONSHIP,
        ),
        (portfolio.month_end_allocation, portfolio_sql.MONTH_END_ALLOCATION),
        (portfolio.period_to_date_change, portfolio_sql.PERIOD_TO_DATE_CHANGE),
        (portfolio.position_changes, portfolio_sql.POSITION_CHANGES),
        (portfolio.fill_holdings_forward, portfolio_sql.FILL_HOLDINGS_FORWARD),
        (portfolio.link_security_identifiers, portfolio_sql.LINK_SECURITY_IDENTIFIERS),
        (quality.reconcile_account_values, quality_sql.RECONCILE_ACCOUNT_VALUES),
        (quality.orphan_holdings, quality_sql.ORPHAN_HOLDINGS),
        (quality.holdings_coverage_gaps, quality_sql.HOLDINGS_COVERAGE_GAPS),
        (quality.price_disagreements, quality_sql.PRICE_DISAGREEMENTS),
        (quality.stale_price_runs, quality_sql.STALE_PRICE_RUNS),
        (trade_dates.trade_days_held, trade_dates_sql.TRADE_DAYS_HELD),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_report_matches_sql_on_edge_cases(spark, odd_dir, plan, sql):
    result = plan(spark, odd_dir)
    assert not result.isEmpty()
    assert_matches_sql(result, sql, odd_dir)
