"""Peer group clustering and risk profile prediction based on account asset allocations."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightbook.functions.amounts import safe_divide, total
from nightbook.functions.text import fold
from nightbook.operators.joins import join_lookup
from nightbook.operators.kmeans import KMeans
from nightbook.operators.naive_bayes import fit_naive_bayes, predict_class
from nightbook.reports.positions import (
    account_key,
    active_positions,
    asset_class,
    latest_positions,
)
from nightbook.session import materialize

log = logging.getLogger(__name__)

# Maps each share column to its normalized asset class; all other classes count toward other_share.
SHARE_CLASSES = {
    "equity_share": "EQUITY",
    "fixed_income_share": "FIXED INCOME",
    "alternatives_share": "ALTERNATIVES",
    "real_assets_share": "REAL ASSETS",
    "cash_share": "CASH",
}
SHARES = [*SHARE_CLASSES, "other_share"]

# Accounts whose id is a multiple of this are held out of training to measure accuracy.
HOLDOUT_MODULUS = 5


def allocations(positions: DataFrame) -> DataFrame:
    """Compute ``SHARES`` per ``account_key`` as fractions of its positive notional; all are 0 if it has none."""
    long_value = F.when(F.col("notional") > 0, F.col("notional"))
    classified = positions.select(
        "account_key", asset_class().alias("kind"), long_value.alias("value")
    )
    class_name, value = F.col("kind"), F.col("value")
    conditions = {name: class_name == label for name, label in SHARE_CLASSES.items()}
    conditions["other_share"] = ~class_name.isin(list(SHARE_CLASSES.values()))
    return classified.groupBy("account_key").agg(
        *(
            F.zeroifnull(
                safe_divide(total(F.when(condition, value)), F.sum(value))
            ).alias(name)
            for name, condition in conditions.items()
        )
    )


def cluster_accounts(holdings: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each account's latest allocation and the ``cluster_id`` of its k-means peer group."""
    features = allocations(latest_positions(holdings).filter("notional > 0"))
    num_partitions = holdings.sparkSession.sparkContext.defaultParallelism
    features = materialize(features.repartition(num_partitions))
    kmeans = KMeans("account_key", SHARES, num_clusters)
    return kmeans.assign(features, kmeans.fit(features), "cluster_id")


def predict_risk_profiles(accounts: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return the recorded and predicted risk profiles of each active account with holdings.

    The model is fitted on the ``train`` split only, and its accuracy on the ``test`` split is
    logged. Accounts without a recorded profile are marked ``unlabelled`` and still get a prediction.
    """
    profile = F.nullif(fold("risk_profile"), F.lit(""))
    split = (
        F.when(profile.isNull(), "unlabelled")
        .when(F.col("entity_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    labels = accounts.filter("active").select(
        "entity_id",
        account_key(),
        profile.alias("recorded_profile"),
        split.alias("data_split"),
    )
    features = allocations(active_positions(holdings))
    examples = materialize(join_lookup(labels, features, ["account_key"], "inner"))
    model = fit_naive_bayes(
        examples.filter("data_split = 'train'"), "recorded_profile", SHARES
    )
    predictions = predict_class(examples, SHARES, model, "predicted_profile").select(
        "entity_id", "recorded_profile", "data_split", "predicted_profile", "confidence"
    )
    log.info(
        "risk profiles: accuracy on the test accounts is %s",
        holdout_accuracy(predictions),
    )
    return predictions


def holdout_accuracy(predictions: DataFrame) -> float | None:
    """Return the prediction accuracy on the ``test`` split, or ``None`` if the split is empty."""
    is_correct = F.col("predicted_profile") == F.col("recorded_profile")
    return (
        predictions.filter("data_split = 'test'")
        .agg(F.avg(is_correct.cast("int")))
        .first()[0]
    )
