"""Low-cost control totals over all holdings. Each needs one scan and shuffles only partial aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightbook.reports.positions import active_positions, asset_class

# 2**15 registers give a standard error of about 0.6 percent.
_HLL_LG_CONFIG_K = 15
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def distinct_counts(holdings: DataFrame) -> DataFrame:
    """Estimate distinct accounts, securities and positions at the ``day``, ``month`` and ``all`` grains.

    HyperLogLog sketches are built once per day and merged for the longer periods.
    """
    sketch_inputs = {
        "account_estimate": F.xxhash64("account_key"),
        "security_estimate": F.col("entity_id"),
        "position_estimate": F.xxhash64("account_key", "entity_id"),
    }
    sketches = (
        F.hll_sketch_agg(value, _HLL_LG_CONFIG_K).alias(name)
        for name, value in sketch_inputs.items()
    )
    daily = (
        active_positions(holdings)
        .groupBy("as_of_date")
        .agg(F.count("*").alias("rows"), *sketches)
    )
    periods = F.map_from_arrays(
        F.lit(["day", "month", "all"]),
        F.array("as_of_date", F.trunc("as_of_date", "month"), F.lit(None)),
    )
    return (
        daily.select("*", F.explode(periods).alias("period_kind", "first_day"))
        .groupBy("period_kind", "first_day")
        .agg(
            F.coalesce("first_day", F.min("as_of_date")).alias("period_start"),
            F.sum("rows").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
        .drop("first_day")
    )


def position_quantiles(holdings: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of position values per date and asset class."""
    quantiles = F.percentile_approx(
        F.col("notional").cast("double"), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        holdings.filter(F.col("active") & F.isnotnull("notional"))
        .groupBy("as_of_date", asset_class().alias("asset_class"))
        .agg(
            F.count("*").alias("row_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def most_held_securities(
    holdings: DataFrame, support_denominator: int = 200
) -> DataFrame:
    """Return the securities that account for at least ``1 / support_denominator`` of all active positions.

    The counts are exact: each task emits one partial count per security and, unlike with a frequent-items
    sketch, the partial results are not all merged in a single task.
    """
    counts = (
        holdings.filter("active")
        .groupBy("entity_id")
        .agg(F.count("*").alias("estimated_rows"))
    )
    with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("estimated_rows")).scalar()
    )
    return with_total.filter(
        F.col("estimated_rows") * support_denominator >= F.col("total_rows")
    )
