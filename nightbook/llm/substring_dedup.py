"""Remove repeated word sequences using super-k-mer partitioning.

Windows that share a minimiser are shuffled to its bucket as one packed string, then sorted to get exact
counts. Buckets emit the unique windows rather than the repeated ones. A unique window has a single position,
so duplicate super-k-mers can be aggregated before the shuffle without tracking all of their positions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightbook.llm.arrays import (
    find_equal_runs,
    iter_group_chunks,
    lengths_to_offsets,
    segment_ids,
)
from nightbook.llm.frames import (
    ROW_KEY_COLUMNS,
    attach,
    select_keyed_texts,
    null_to_empty,
    row_key,
    checkpoint_result,
)
from nightbook.llm.super_kmers import (
    WINDOWS_PER_CHUNK,
    MinimiserScheme,
    WordSequence,
    pack_super_kmers,
    build_span_batch,
    collect_spans_per_document,
    find_candidate_regions,
    window_classes,
    remove_windows,
)


def remove_repeated_words(
    docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed_spans`` (zero-based word offsets) and ``kept_text`` columns.

    A word is removed if it falls in a sequence of ``window`` words that also occurs at any other position,
    including in the same document. Repeats are detected on the original input and every occurrence is removed.
    Text is split on ASCII whitespace, words are compared without normalisation, and the remaining words are
    joined with a single space. Null or empty text has no words. Every row counts regardless of its id, so
    duplicate rows are treated as repeats of each other. Each text is processed by a single task, using memory
    proportional to its word count.
    """
    spark = docs.sparkSession
    scheme = MinimiserScheme(WordSequence, window, (2 * window + 4) // 5)
    texts = select_keyed_texts(docs, id_col, text_col)

    def classify_windows() -> DataFrame:
        regions = checkpoint_result(
            spark, lambda: find_candidate_regions(texts, scheme).drop("region")
        )
        unique_windows = _find_unique_windows(pack_super_kmers(regions, scheme), scheme)
        return collect_spans_per_document(regions, "suspect").join(
            collect_spans_per_document(unique_windows, "unique"),
            ROW_KEY_COLUMNS,
            "left",
        )

    def build_result(doc_spans: Column) -> Column:
        deduped = remove_windows(
            null_to_empty(text_col), doc_spans["suspect"], doc_spans["unique"], scheme
        )
        return F.struct(
            deduped["size"].alias("n_words"),
            deduped["removed"].alias("n_removed"),
            deduped["spans"].alias("removed_spans"),
            deduped["kept"].cast("string").alias("kept_text"),
        )

    return attach(
        docs,
        row_key(id_col, text_col),
        checkpoint_result(spark, classify_windows),
        build_result,
    )


def _find_unique_windows(super_kmers: DataFrame, scheme: MinimiserScheme) -> DataFrame:
    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_group_chunks(batches, "bucket", "count", WINDOWS_PER_CHUNK):
            counts = chunk["count"].to_numpy()
            row_idx = segment_ids(counts)
            class_ids = window_classes(chunk, scheme)
            is_unique = (
                np.bincount(class_ids, chunk["copies"].to_numpy()[row_idx])[class_ids]
                == 1
            )
            run_starts, run_lengths = find_equal_runs(row_idx, is_unique)
            run_starts, run_lengths = (
                run_starts[is_unique[run_starts]],
                run_lengths[is_unique[run_starts]],
            )
            span_starts = (chunk["start"].to_numpy() - lengths_to_offsets(counts)[:-1])[
                row_idx[run_starts]
            ] + run_starts
            yield build_span_batch(
                chunk.select(ROW_KEY_COLUMNS),
                row_idx[run_starts],
                span_starts,
                run_lengths,
            )

    position_aggs = (F.min(name).alias(name) for name in (*ROW_KEY_COLUMNS, "start"))
    distinct = super_kmers.groupBy("bucket", "count", "text").agg(
        F.count("*").alias("copies"), *position_aggs
    )
    buckets = distinct.repartition("bucket").sortWithinPartitions("bucket")
    return buckets.mapInArrow(
        count_windows, "doc bigint, tag bigint, start int, count int"
    )
