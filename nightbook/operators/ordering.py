"""Latest row per key, prefix sums and next-row lookups, without a window over one large partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from nightbook.functions.constants import array_literal, bisect_right
from nightbook.operators.sizing import fits_broadcast

_BUCKETS_PER_PARTITION = 8
_MIN_BUCKET_ROWS = 50


def latest_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Column | str
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key.

    Uses an aggregate rather than a window, so each task keeps one row per key before the shuffle.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct("*"), order_by).alias("_row"))
        .select("_row.*")
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], weight: Column, output: str
) -> DataFrame:
    """Add the sum of ``weight`` over all preceding rows; a weight of 1 numbers the rows from 0.

    ``order_by`` names integer or string columns that together form a unique key. ``df`` is scanned several
    times, unless it fits the broadcast threshold and can be sorted in a single task.
    """
    if fits_broadcast(df):
        bucketed, totals = (
            df.coalesce(1).withColumn("_slice", F.spark_partition_id()),
            {},
        )
    else:
        bucketed, _ = _bucket_by_range(df, order_by)
        totals = dict(bucketed.groupBy("_slice").agg(F.sum(weight)).collect())
    bucket_sums = (
        totals.get(bucket_id, 0) for bucket_id in range(max(totals, default=0))
    )
    bucket_offset = F.get(
        array_literal(list(accumulate(bucket_sums, initial=0)), "array<bigint>"),
        "_slice",
    )
    window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return bucketed.withColumn(
        output, bucket_offset + F.zeroifnull(F.sum(weight).over(window))
    ).drop("_slice")


def with_next_row(df: DataFrame, output: str) -> DataFrame:
    """Add the next row as a struct, with ``df`` sorted by all its columns.

    The columns must be integers or timezone-naive timestamps, and the rows distinct. ``df`` is scanned
    several times.
    """
    bucketed, next_bucket_start = _bucket_by_range(df, df.columns)
    next_in_bucket = F.lead(F.struct(*df.columns)).over(
        Window.partitionBy("_slice").orderBy(*df.columns)
    )
    return bucketed.withColumn(
        output, F.coalesce(next_in_bucket, next_bucket_start)
    ).drop("_slice")


def _bucket_by_range(
    df: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Assign rows to range buckets of similar size, regardless of the value distribution.

    Returns the rows with their bucket id in ``_slice``, and the first key of the next bucket. This
    is range partitioning with known bounds. The bounds are the keys with the lowest hashes, so they
    are actual rows, deterministic across retries, and number roughly one per bucket.
    """
    keys = df.select(*order_by)
    num_buckets = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _BUCKETS_PER_PARTITION
    )
    rows_per_bucket = max(keys.count() // num_buckets, _MIN_BUCKET_ROWS)
    sampled_keys = sorted(
        keys.filter(
            F.xxhash64(*order_by) < -(2**63) + 2**64 // rows_per_bucket
        ).collect()
    )
    bounds = array_literal(
        [key.asDict() for key in sampled_keys], ArrayType(keys.schema)
    )
    bucketed = df.withColumn(
        "_slice", bisect_right(bounds, len(sampled_keys), F.struct(*order_by))
    )
    return bucketed, F.get(bounds, "_slice")
