"""Shared DataFrame helpers for the corpus operators: row keys, checkpoints and joining results back."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightbook.operators.joins import join_lookup
from nightbook.operators.sizing import with_join_hint
from nightbook.session import (
    register_cleanup,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
    using_settings,
)
from nightbook.sources.folders import TemporaryFolder

# Names of the two columns returned by ``row_key``.
ROW_KEY_COLUMNS = ["doc", "tag"]
# Matches a run of non-whitespace characters. On the JVM, \s covers only ASCII whitespace.
WORD_PATTERN = r"\S+"

_CHECKPOINT_CONF = {
    # Shuffle files are not needed after a checkpoint, but Spark would keep them until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # AQE splits skewed partitions in joins between checkpointed tables, but not when one side is an aggregate.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def row_key(id_col: str, text_col: str) -> list[Column]:
    """Return a non-null, two-column join key that identifies a row even if ids are null or duplicated.

    Rows with the same id and the same text share a key.
    """
    text = null_to_empty(text_col)
    doc_key = F.coalesce(F.col(id_col).cast("bigint"), F.xxhash64(F.lit(1), text))
    return [doc_key.alias("doc"), F.xxhash64(text).alias("tag")]


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the row key, ``id`` and ``text`` of every document, replacing null texts with empty strings."""
    return docs.select(
        *row_key(id_col, text_col),
        F.col(id_col).cast("bigint").alias("id"),
        null_to_empty(text_col).alias("text"),
    )


def first_row_by_id(*extra_cols: str) -> Column:
    """Aggregate ``select_keyed_texts`` rows to the row key and ``extra_cols`` of the smallest ``id``, nulls last."""
    return F.min(
        F.struct(F.isnull("id").alias("unnamed"), "id", *ROW_KEY_COLUMNS, *extra_cols)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same names."""
    struct_col = unique_column_name(df, "fields")
    packed = df.withColumn(struct_col, struct)
    columns = {
        field: F.col(struct_col)[field]
        for field in packed.schema[struct_col].dataType.names
    }
    return packed.withColumns(columns).drop(struct_col)


def attach(
    df: DataFrame,
    key: Sequence[Column],
    results: DataFrame,
    transform: Callable[[Column], Column] = lambda result: result,
) -> DataFrame:
    """Left-join ``results``, which has at most one row per row key, back to ``df``.

    ``transform`` receives each row's result as a struct (null if unmatched) and returns the struct whose
    fields are added as columns.
    """
    doc_col, tag_col, result_col = (
        unique_column_name(df, name) for name in (*ROW_KEY_COLUMNS, "found")
    )
    values = F.struct(
        *(column for column in results.columns if column not in ROW_KEY_COLUMNS)
    )
    packed = results.select(
        F.col("doc").alias(doc_col),
        F.col("tag").alias(tag_col),
        values.alias(result_col),
    )
    joined = df.withColumns(dict(zip((doc_col, tag_col), key))).join(
        with_join_hint(packed), [doc_col, tag_col], "left"
    )
    return with_struct_fields(joined, transform(F.col(result_col))).drop(
        doc_col, tag_col, result_col
    )


def attach_skewed(
    df: DataFrame, key: Column, lookup: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    """Like ``attach``, but for a skewed join ``key`` such as a host, matched to the first column of ``lookup``.

    A small lookup is broadcast; otherwise the hot keys are salted.
    """
    temp_cols = [f"column{i}" for i in range(len(df.columns))]
    result_col = unique_column_name(df, "found")
    packed = lookup.select(lookup.columns[0], F.struct(*lookup.columns[1:])).toDF(
        "key", "found"
    )
    joined = join_lookup(df.select("*", key).toDF(*temp_cols, "key"), packed, ["key"])
    restored = joined.select(*temp_cols, "found").toDF(*df.columns, result_col)
    return with_struct_fields(restored, transform(F.col(result_col))).drop(result_col)


def is_first_per_row_key(df: DataFrame) -> Column:
    """Return a flag that is true for exactly one row per row key, for use in the ``transform`` of ``attach``."""
    key_window = Window.partitionBy(
        *(unique_column_name(df, name) for name in ROW_KEY_COLUMNS)
    )
    return F.row_number().over(key_window.orderBy(F.lit(0))) == 1


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder, where it survives executor loss, and read it back."""
    return _write_and_read(df, create_scratch_folder(df.sparkSession))


def checkpoint_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint the result of ``build`` and delete the intermediate checkpoints it created."""
    folder = create_scratch_folder(spark)
    with scratch_scope():
        return _write_and_read(build(), folder)


def checkpoint_parts(spark: SparkSession, parts: Iterable[DataFrame]) -> DataFrame:
    """Checkpoint ``parts`` sequentially and read them back as one DataFrame. Requires at least one part."""
    folder = create_scratch_folder(spark)
    checkpoints = [
        _write_and_read(part, f"{folder}/{i}") for i, part in enumerate(parts)
    ]
    return spark.read.schema(checkpoints[0].schema).parquet(
        folder, recursiveFileLookup=True
    )


def make_rolling_checkpointer(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """Return a ``checkpoint`` function for iterative jobs that deletes each checkpoint once the next is written."""
    folders: list[TemporaryFolder] = []

    def checkpoint_step(df: DataFrame) -> DataFrame:
        folders.append(TemporaryFolder(spark, get_shared_folder(spark)))
        register_cleanup(folders[-1])
        checkpointed = _write_and_read(df, folders[-1].path)
        if len(folders) > 1:
            folders.pop(0).release()
        return checkpointed

    return checkpoint_step


def _write_and_read(df: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/rows"
    with using_settings(df.sparkSession, _CHECKPOINT_CONF):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
