"""Test the code paths for large or skewed tables and the structure of the physical plans."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from nightbook.operators.components import connected_components
from nightbook.operators.joins import find_hot_keys, join_lookup
from nightbook.operators.ordering import with_exclusive_prefix_sum, with_next_row
from nightbook.operators.staging import ACCOUNT_STAGING, clean_staging
from nightbook.plans import (
    ledger,
    ledger_sql,
    portfolio,
    portfolio_sql,
    quality,
    quality_sql,
    trade_dates,
)
from nightbook.schemas import STG_ACCOUNTS
from tests.builders import RUN, make_df, physical_plan, make_table_df, values
from tests.comparison import assert_matches_sql


@pytest.fixture
def many_tasks(spark, no_broadcasts):
    """Use 32 shuffle partitions and disable AQE coalescing to simulate a large table."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def largest_task_share(df):
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def make_skewed_df(spark, hot_key):
    return spark.range(20_000).select(
        F.when(F.col("id") % 2 == 0, hot_key).otherwise(F.col("id")).alias("key"), "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, no_broadcasts, how):
    keys = [1] * 3000 + [None] * 500 + [-1] * 500 + list(range(2000))
    fact_df = make_df(spark, "id int, key int", enumerate(keys))
    lookup_df = make_df(
        spark,
        "key bigint, label string",
        [(key, f"#{key}") for key in (None, *range(1, 2000, 2))],
    )
    assert values(join_lookup(fact_df, lookup_df, ["key"], how)) == values(
        fact_df.join(lookup_df, ["key"], how)
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_join_key_is_distributed_across_partitions(spark, many_tasks, hot_key):
    fact_df = make_skewed_df(spark, hot_key)
    lookup_df = spark.range(20_000).toDF("key")
    assert largest_task_share(fact_df.join(lookup_df, "key", "left")) > 0.5
    assert largest_task_share(join_lookup(fact_df, lookup_df, ["key"])) < 0.1


def test_salt_count_is_capped_at_key_row_count(spark):
    fact_df = make_df(spark, "key int", [(1,), (1,), (1,), (2,)])
    assert values(find_hot_keys(fact_df, ["key"])) == [(1, 3)]


def test_hot_key_is_sorted_across_partitions(spark, many_tasks):
    assert largest_task_share(with_next_row(make_skewed_df(spark, 7), "next")) < 0.15


def test_duplicate_staging_keys_are_cleaned_across_partitions(spark, many_tasks):
    duplicates_df = make_table_df(
        spark, STG_ACCOUNTS, [{"row_id": n, "entity_id": "7"} for n in range(2000)]
    )
    assert (
        largest_task_share(clean_staging(duplicates_df, ACCOUNT_STAGING, None, RUN))
        < 0.1
    )


@pytest.mark.parametrize(
    "count, sliced", [(0, True), (1, True), (500, True), (500, False)]
)
def test_prefix_sum_and_next_row_match_local_sort(spark, request, count, sliced):
    if sliced:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(count)
    rows = sorted(
        (rng.choice([0, 0, rng.randrange(-(2**63), 2**63)]), n, n % 4)
        for n in range(count)
    )
    df = make_df(spark, "key bigint, id bigint, weight bigint", rng.sample(rows, count))
    prefix_sums = accumulate((weight for *_, weight in rows), initial=0)
    assert values(
        with_exclusive_prefix_sum(df, ["key", "id"], F.col("weight"), "before")
    ) == [(*row, prefix_sum) for row, prefix_sum in zip(rows, prefix_sums)]
    assert values(with_next_row(df, "next")) == [
        (*row, next_row) for row, next_row in zip(rows, [*rows[1:], None])
    ]


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(-5000, 5000), 900)
    chain = nodes[:300]
    star = nodes[300:600]
    random_graph = nodes[600:]
    edges = [*zip(chain, chain[1:]), *((max(star), leaf) for leaf in star)]
    edges += [
        (node, rng.choice(random_graph[:n]))
        for n, node in enumerate(random_graph)
        if n
        for _ in range(2)
    ]
    expected = {
        node: min(group)
        for group in (chain, star, random_graph)
        for node in group
        if node != min(group)
    }
    assert values(
        connected_components(make_df(spark, "node bigint, root bigint", edges))
    ) == sorted(expected.items())


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (ledger.missing_loads, ledger_sql.MISSING_LOADS),
        (ledger.validate_status_updates, ledger_sql.VALIDATE_STATUS_UPDATES),
        (quality.check_constraints, quality_sql.CHECK_CONSTRAINTS),
        (
            portfolio.top_positions_per_relationship,
            portfolio_sql.TOP_POSITIONS_PER_RELATIONSHIP,
        ),
        (portfolio.fill_holdings_forward, portfolio_sql.FILL_HOLDINGS_FORWARD),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_plan_matches_sql_without_broadcast_joins(
    spark, sample_dir, no_broadcasts, plan, sql
):
    assert_matches_sql(plan(spark, sample_dir), sql, sample_dir)


@pytest.mark.parametrize(
    "plan",
    [
        trade_dates.trade_date_add,
        trade_dates.roll_to_trade_days,
        trade_dates.tag_period_ends,
    ],
)
def test_trade_date_plans_do_not_shuffle_input_table(
    spark, sample_dir, no_broadcasts, plan
):
    plan_text = physical_plan(plan(spark, sample_dir))
    above_first_scan, _, first_scan = plan_text.partition("FileScan")
    assert "Exchange" not in above_first_scan
    assert "calendar_days" not in first_scan.splitlines()[0]
    assert not any(
        slow_op in plan_text
        for slow_op in ("Python", "NestedLoop", "CartesianProduct", "SinglePartition")
    )


def test_top_positions_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert "5, Partial" in physical_plan(
        portfolio.top_positions_per_relationship(spark, sample_dir)
    )
