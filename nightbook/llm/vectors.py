"""Shared vector search helpers: input filtering, sharding and cogrouping query blocks with shards."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from nightbook.llm.arrays import expand_ranges, segment_ids
from nightbook.llm.frames import checkpoint_parts

# With more groups than this, each task processes several groups sequentially.
_MAX_TASKS = 100_000
_BLOCKS_PER_TURN = 2


def select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, condition: Column, **extra_cols: Column
) -> DataFrame:
    """Select ``id``, ``vector`` and ``extra_cols`` from rows matching ``condition`` with an ID and a finite vector.

    Rows are deduplicated by ID, keeping the one that sorts first.
    """
    is_finite = F.forall(
        vector_col, lambda x: (F.abs(x) < float("inf")).eqNullSafe(True)
    )
    row = F.struct(
        F.col(vector_col).alias("vector"),
        *(value.alias(name) for name, value in extra_cols.items()),
    )
    valid_rows = df.where(F.isnotnull(id_col) & is_finite & condition)
    keyed_rows = valid_rows.select(
        F.col(id_col).cast("bigint").alias("id"), row.alias("row")
    )
    return keyed_rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def num_partitions_for(rows: int, rows_per_partition: int) -> int:
    return max(-(-rows // rows_per_partition), 1)


def with_shard(rows: DataFrame, shards: int) -> DataFrame:
    """Assign a ``shard`` by hashing the ID, so that frequent labels or duplicate vectors cannot cause skew."""
    return rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))


def group_one_per_partition(
    df: DataFrame, group: Column, num_groups: int
) -> GroupedData:
    """Group rows by an ID below ``num_groups``. Partitions are not coalesced, as their size understates the work."""
    num_tasks = min(num_groups, _MAX_TASKS)
    assigned = df.withColumns({"task": (group % num_tasks).cast("int"), "group": group})
    return assigned.repartitionById(num_tasks, "task").groupBy("task", "group")


def search_shards(
    sharded: DataFrame,
    shards: int,
    queries: DataFrame,
    blocks: int,
    search: Callable[[pa.Table, pa.Table], dict[str, np.ndarray]],
    found: pa.Schema,
    count: int,
    visits: Column | None = None,
) -> DataFrame:
    """Return each query's top ``count`` rows across all shards, by ``score`` and then ``id``, with their ``rank``.

    ``search`` receives one shard and one block of the materialised ``queries``, which are hash-partitioned by
    ``id``. Its output must match the ``found`` schema: the query key columns, then a row's ``id`` and ``score``.
    Blocks are processed in rounds, so the shuffled shard replicas never exceed a few times the shards' size.
    If given, ``visits`` is the array of shards that can answer a query, and the query is routed only to those.
    """
    rank_window = Window.partitionBy(*found.names[:-2]).orderBy(F.desc("score"), "id")

    def search_cogroup(rows: pa.Table, query_block: pa.Table) -> pa.Table:
        return (
            pa.table(search(rows, query_block), found)
            if len(rows) and len(query_block)
            else found.empty_table()
        )

    def explode_range(size: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(size - 1)))

    def search_round(first_block: int) -> DataFrame:
        width = min(_BLOCKS_PER_TURN, blocks - first_block)
        round_queries = queries.withColumn(
            "block", F.pmod(F.xxhash64("id"), F.lit(blocks)) - first_block
        )
        round_queries = round_queries.where(F.col("block").between(0, width - 1))
        round_queries = round_queries.withColumn(
            "shard", explode_range(shards) if visits is None else F.explode(visits)
        )
        grouped_rows, grouped_queries = (
            group_one_per_partition(
                side, F.col("shard") * width + F.col("block"), shards * width
            )
            for side in (
                sharded.withColumn("block", explode_range(width)),
                round_queries,
            )
        )
        candidates = grouped_rows.cogroup(grouped_queries).applyInArrow(
            search_cogroup, from_arrow_schema(found)
        )
        return candidates.withColumn("rank", F.row_number().over(rank_window)).where(
            F.col("rank") <= count
        )

    return checkpoint_parts(
        queries.sparkSession, map(search_round, range(0, blocks, _BLOCKS_PER_TURN))
    )


def to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors into a float64 matrix, zero-padded or truncated to ``width`` (default: the longest vector)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 1)))
    matrix[segment_ids(lengths), expand_ranges(0, lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]
