"""Join and partitioning decisions based on DataFrame size, estimated from file sizes without running a job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark's default minimum split size for a file scan.
_BYTES_PER_CORE = 4 * 2**20
_BYTES_PER_TASK = 32 * 2**20
_BYTES_PER_HELD_TASK = 4 * 2**20
_MAX_TASKS = 2**31 - 1
_MAX_SHUFFLE_TASKS = 2**24


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the optimizer sizes ``df`` within ``spark.sql.autoBroadcastJoinThreshold``.

    Its estimate does not shrink with filters or grouping, so it errs on the large side.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _size(df._jdf.queryExecution().optimizedPlan()) <= threshold


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if it fits, and a sort-merge join hint otherwise.

    Either way Spark will not broadcast the other side. That matters when it holds file contents, which
    are many times larger in memory than their compressed size suggests.
    """
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def is_small(df: DataFrame) -> bool:
    """Whether the input of ``df`` is so small that Spark would leave most cores idle."""
    return _largest_input_bytes(df) < _default_parallelism(df) * _BYTES_PER_CORE


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores for expensive per-row work. A large input is unchanged."""
    return df.repartition(_default_parallelism(df), *keys) if is_small(df) else df


def repartition_by_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with input size, for steps that buffer rows in memory.

    Spark would size partitions by compressed bytes, and rows that repeat from day to day are many times
    larger in memory. If an input's size is unknown, Spark chooses the partition count.
    """
    size = _largest_input_bytes(df)
    if (
        size
        >= df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    ):
        return df.repartition(*keys)
    return df.repartition(
        min(
            max(_default_parallelism(df), size // _BYTES_PER_HELD_TASK),
            _MAX_SHUFFLE_TASKS,
        ),
        *keys
    )


def pack_small_files(df: DataFrame) -> DataFrame:
    """Coalesce a scan's partitions by input bytes. Spark gives a task at most 32 files, however small they are."""
    return df.coalesce(
        min(
            max(_default_parallelism(df), _largest_input_bytes(df) // _BYTES_PER_TASK),
            _MAX_TASKS,
        )
    )


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _largest_input_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(_size(leaves.apply(i)) for i in range(leaves.size()))


def _size(plan: object) -> int:
    return int(str(plan.stats().sizeInBytes()))
