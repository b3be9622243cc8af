"""Write streaming micro-batches to a warehouse with exactly-once semantics."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from nightbook.run import Run
from nightbook.schemas import Table
from nightbook.session import materialize, scratch_scope, using_settings
from nightbook.sources.warehouse import Warehouse, get_partition_dates

# Supplies the run timestamp and user for each micro-batch, e.g. ``lambda: Run(datetime.now(), "loader")``.
Clock = Callable[[], Run]

# Late data is always accepted, so state is never evicted. RocksDB keeps it on executor disk rather than on the
# heap, and changelog checkpointing writes only each batch's changes. Existing session settings take precedence.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Trigger at ``interval``, such as ``"1 minute"``. Without one, process the available data and stop."""
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_batch_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    load_batch: Callable[[DataFrame], object],
    trigger_interval: str | None = None,
    stateful: bool = False,
) -> StreamingQuery:
    """Start the warehouse's streaming query ``name``, or resume it from its checkpoint.

    Each micro-batch's writes are committed atomically with its batch ID. Spark replays the last batch after
    a restart, and the ID shows whether it was already loaded. Data that a batch materializes in the shared
    scratch directory is deleted when the batch ends.

    A ``stateful`` stream deduplicates or aggregates. Each batch holds the new or changed rows and is
    materialized exactly once, even if loading is skipped, because evaluating it is what updates the state store.
    """
    progress_key = f"stream {name}"
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(), warehouse.transaction():
            df = materialize(batch_df, warehouse.spark) if stateful else batch_df
            if batch_id > warehouse.note(progress_key, -1):
                load_batch(df)
                warehouse.set_note(progress_key, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", f"{warehouse.root}/streams/{name}")
    with using_settings(
        spark,
        {key: spark.conf.get(key, value) for key, value in _STATE_STORE_CONFIG.items()},
    ):
        return with_trigger(writer, trigger_interval).start()


def upsert_by_keys(
    warehouse: Warehouse, table: Table, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``df`` into a date-partitioned table, replacing rows with the same ``keys`` in any partition.

    Returns all rows of the rewritten partitions. ``df`` is evaluated several times.
    """
    join_key = F.struct(*keys).alias("_key")

    def join_existing(how: str, days: list[date] | None = None) -> DataFrame:
        return (
            warehouse.read(table, days)
            .select("*", join_key)
            .join(df.select(join_key), "_key", how)
            .drop("_key")
        )

    dates_df = df.select(table.dated_by)
    days = get_partition_dates(
        table,
        (
            dates_df
            if table.dated_by in keys
            else dates_df.union(join_existing("semi").select(dates_df.columns))
        ),
    )
    return warehouse.replace_days(
        table,
        days,
        join_existing("anti", days).unionByName(df, allowMissingColumns=True),
    )
