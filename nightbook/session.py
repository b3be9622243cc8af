"""Spark session configuration and shared scratch storage for intermediate results."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from nightbook.sources.folders import TemporaryFolder

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods; interpreting them is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A streaming micro-batch runs more distinct stages than fit in the default cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_DAYS = 64
_BYTES_PER_WRITE_TASK = 32 * 2**20

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The tuning does not affect their results."""
    builder = SparkSession.builder.appName("nightbook").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_if_unset(spark: SparkSession, key: str, value: str) -> None:
    """Override a Spark default for this session, unless the user has already set a value."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_max_open_writers(spark: SparkSession) -> int:
    """Return the maximum number of open partition writers per task.

    A task that reaches this limit falls back to sorting its remaining rows.
    """
    return int(spark.conf.get(_OPEN_FILES, str(_OPEN_DAYS)))


def partitioned_write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that bounds task memory when writing a table partitioned by day.

    By default, Spark first sorts each task's rows by partition, which takes many times their Parquet size.
    These settings keep one writer open per partition instead, respecting any user-configured limit. They also
    cap the input split size, which bounds both the writers' buffers and the fallback sort of further partitions.
    """
    split_bytes = min(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        _BYTES_PER_WRITE_TASK,
    )
    max_writers = str(get_max_open_writers(spark))
    return using_settings(
        spark,
        {
            _OPEN_FILES: max_writers,
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
        },
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="nightbook-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a subfolder of the shared folder that is deleted when the enclosing scope or application exits."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    register_cleanup(folder)
    return folder.path


def register_cleanup(folder: TemporaryFolder) -> None:
    """Register a folder for deletion when the enclosing scope exits, or otherwise at application exit."""
    folder.release_at_exit()
    if scope := _SCOPE.get():
        scope.callback(folder.release)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created inside the block on exit. DataFrames that read them must not outlive it."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, in its own session or in ``read_session``.

    This computes it once, truncates the lineage, survives executor loss and gives the optimizer accurate
    size statistics.
    """
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return (read_session or df.sparkSession).read.schema(df.schema).parquet(path)
