"""Check sketch estimates and ML models against exact results, within their error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from nightbook.plans import portfolio
from nightbook.reports import estimates, profiles
from nightbook.schemas import ACCOUNTS, HOLDINGS
from nightbook.sources.tables import read_table, read_tables
from tests.builders import holding_row, make_table_df, values

DAY = "2024-02-05"
ASSET_CLASSES = ["Equity", "fixed income ", "Alternatives", "Real Assets", "Cash", None]


@pytest.fixture(scope="module")
def active_rows(spark, sample_dir):
    columns = "as_of_date", "account_number", "entity_id", "asset_class", "notional"
    return (
        read_table(spark, sample_dir, HOLDINGS)
        .filter("active")
        .select(*columns)
        .collect()
    )


def test_distinct_counts_are_within_five_percent(spark, sample_dir, active_rows):
    periods = defaultdict(list)
    first_date = min(row.as_of_date for row in active_rows)
    for row in active_rows:
        starts = {
            "day": row.as_of_date,
            "month": row.as_of_date.replace(day=1),
            "all": first_date,
        }
        for period in starts.items():
            periods[period].append(
                (row.account_number.upper().rstrip(" "), row.entity_id)
            )
    actual = {
        tuple(row[:2]): row[2:]
        for row in portfolio.approx_distinct_holdings(spark, sample_dir).collect()
    }
    assert actual.keys() == periods.keys()
    for period, pairs in periods.items():
        exact_counts = [len(set(column)) for column in (*zip(*pairs), pairs)]
        assert actual[period][0] == len(pairs)
        assert actual[period][1:] == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_quantiles_are_within_rank_error_bound(spark):
    rng = random.Random(1)
    sizes = {"Equity": 30_000, None: 1, "cash ": 2}
    groups = {
        name: sorted(rng.randint(-50, 10**5) for _ in range(size))
        for name, size in sizes.items()
    }
    rows = [
        holding_row(DAY, "A", n, asset_class=name, notional=amount)
        for name, amounts in groups.items()
        for n, amount in enumerate([*map(Decimal, amounts), None])
    ]
    actual = estimates.position_quantiles(
        make_table_df(spark, HOLDINGS, rows).repartition(7)
    ).collect()
    by_class = dict(zip(["EQUITY", "UNCLASSIFIED", "CASH"], groups.values()))
    assert {row.asset_class: row.row_count for row in actual} == {
        name: len(v) for name, v in by_class.items()
    }
    for row, (name, quantile) in product(
        actual, {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items()
    ):
        amounts = by_class[row.asset_class]
        ranks = range(
            bisect_left(amounts, row[name]) + 1, bisect_right(amounts, row[name]) + 1
        )
        assert any(
            abs(rank - quantile * len(amounts)) <= 0.005 * len(amounts) + 1
            for rank in ranks
        )


def within_cluster_sum_of_squares(points, labels):
    clusters = (points[np.equal(labels, label)] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


@pytest.mark.parametrize("seed", [1, 2])
def test_clustering_cost_is_close_to_brute_force_optimum(spark, seed):
    rng = random.Random(seed)
    rows = [
        holding_row(
            DAY,
            f"account {account}",
            n,
            asset_class=name,
            notional=Decimal(rng.randint(1, 30) ** 3),
        )
        for account in range(8)
        for n, name in enumerate(ASSET_CLASSES)
    ]
    actual = profiles.cluster_accounts(make_table_df(spark, HOLDINGS, rows)).collect()
    points = np.array([[row[name] for name in profiles.SHARES] for row in actual])
    min_cost = min(
        within_cluster_sum_of_squares(points, (0, *labels))
        for labels in product(range(4), repeat=7)
    )
    assert points.sum(axis=1) == pytest.approx(1)
    assert (
        within_cluster_sum_of_squares(points, [row.cluster_id for row in actual])
        <= 1.25 * min_cost
    )


def test_clusters_do_not_depend_on_partitioning(spark, sample_dir):
    repartitioned_df = read_table(spark, sample_dir, HOLDINGS).repartition(5)
    expected = values(portfolio.cluster_accounts_by_allocation(spark, sample_dir))
    assert {row[-1] for row in expected} == {0, 1, 2, 3}
    assert values(profiles.cluster_accounts(repartitioned_df)) == expected


def test_clustering_handles_fewer_allocations_than_clusters(spark):
    amounts = {"A": Decimal(1), "B": Decimal(2), "short": Decimal(-1), "unknown": None}
    holdings_df = make_table_df(
        spark,
        HOLDINGS,
        [holding_row(DAY, name, 1, notional=value) for name, value in amounts.items()],
    )
    actual = values(
        profiles.cluster_accounts(holdings_df),
        "account_key",
        "other_share",
        "cluster_id",
    )
    assert actual == [("A", 1.0, 0), ("B", 1.0, 0)]
    assert profiles.cluster_accounts(holdings_df.limit(0)).isEmpty()


def test_risk_profile_model_beats_majority_class_baseline(spark, data_root):
    predictions_df = portfolio.predict_risk_profile(spark, f"{data_root}/sf0.1")
    rows = predictions_df.collect()
    label_counts = {
        split: Counter(row.recorded_profile for row in rows if row.data_split == split)
        for split in ("train", "test")
    }
    ((majority_class, _),) = label_counts["train"].most_common(1)
    assert label_counts["test"].total() >= 100
    baseline_accuracy = (
        label_counts["test"][majority_class] / label_counts["test"].total()
    )
    assert profiles.holdout_accuracy(predictions_df) >= baseline_accuracy + 0.25
    assert all(
        row.predicted_profile in label_counts["train"] and 0 < row.confidence <= 1
        for row in rows
    )


def test_predictions_do_not_depend_on_holdout_labels_or_partitioning(spark, sample_dir):
    accounts_df, holdings_df = read_tables(spark, sample_dir, ACCOUNTS, HOLDINGS)
    relabelled = F.when(F.col("entity_id") % 5 == 0, "Reckless").otherwise(
        F.col("risk_profile")
    )
    actual_df = profiles.predict_risk_profiles(
        accounts_df.withColumn("risk_profile", relabelled), holdings_df.repartition(5)
    )
    columns = "entity_id", "predicted_profile", "confidence"
    assert values(actual_df, *columns) == values(
        profiles.predict_risk_profiles(accounts_df, holdings_df), *columns
    )


@pytest.mark.parametrize(
    ("profile", "predicted"), [("growth ", ("GROWTH", 1.0)), ("  ", (None, None))]
)
def test_prediction_handles_one_or_no_training_account(spark, profile, predicted):
    accounts = [
        {"entity_id": n, "account_number": "a", "risk_profile": profile} for n in (1, 5)
    ]
    holdings_df = make_table_df(spark, HOLDINGS, [holding_row(DAY, "A", 1)])
    actual_df = profiles.predict_risk_profiles(
        make_table_df(spark, ACCOUNTS, accounts), holdings_df
    )
    assert values(actual_df, "predicted_profile", "confidence") == [predicted] * 2
