"""Remove repeated byte substrings using distributed prefix doubling (Manber and Myers, 1993).

A position's rank identifies the fixed-length substring that starts there. Sorting the rank pairs at ``p`` and
``p + offset`` gives the ranks of substrings that are ``offset`` bytes longer. After each sort, positions with
a unique rank are discarded (Dementiev et al., 2008). The positions that remain when the length reaches the
threshold are those where a repeat starts.

Two optimisations keep the row count far below one per byte. First, positions that a minimiser proves unique
are filtered out up front. Second, ranks are run-length encoded: a rank is the first position of its substring,
so it increases by one per byte along a repeat. A *run* of ``count`` positions from ``start`` in a ``region``
is stored as one row, with the rank of its first position.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightbook.llm.arrays import (
    find_equal_runs,
    expand_ranges,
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
    checkpoint,
    checkpoint_result,
)
from nightbook.llm.super_kmers import (
    SPANS,
    WINDOWS_PER_CHUNK,
    ByteSequence,
    MinimiserScheme,
    pack_super_kmers,
    collect_spans_per_document,
    find_candidate_regions,
    window_classes,
    remove_windows,
)

# Runs are split where their left rank crosses a multiple of this. Only runs in the same block can share rank
# pairs, and a block holds at most about _BLOCK_SIZE**2 / 2 distinct runs per gap, however frequent they are.
_BLOCK_SIZE = 256


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``removed_spans`` (zero-based byte offsets) and ``kept_bytes`` columns.

    A byte of the UTF-8 text is removed if it falls in a substring of ``length`` bytes (minimum 5) that also
    occurs at any other position, including overlapping ones in the same document. Repeats are detected on the
    original input, every occurrence is removed, and substrings never cross document boundaries. Removal may
    split a multi-byte character, so ``kept_bytes`` is binary. Null is treated as empty. Every row counts
    regardless of its id, so duplicate rows are treated as repeats of each other. Each text is processed by a
    single task, using memory proportional to its size in bytes.
    """
    spark = docs.sparkSession
    scheme = MinimiserScheme(ByteSequence, length, length // 2)
    texts = select_keyed_texts(docs, id_col, text_col)

    def find_repeated_spans() -> DataFrame:
        regions = checkpoint_result(
            spark, lambda: find_candidate_regions(texts, scheme)
        )
        # Identical regions are repeats in full, so only one copy is needed for comparison with other regions.
        region_groups = regions.groupBy("count", "text").agg(
            F.min("region").alias("region"), F.count("*").alias("copies")
        )
        distinct = checkpoint(region_groups.withColumn("start", F.lit(0)))
        duplicate_regions = regions.join(
            distinct.filter("copies = 1").select("region"), "region", "anti"
        )
        origins = regions.select(
            "region", *ROW_KEY_COLUMNS, F.col("start").alias("origin")
        )
        repeated_runs = _run_prefix_doubling(length, distinct.drop("copies")).join(
            origins, "region"
        )
        spans = repeated_runs.select(
            *ROW_KEY_COLUMNS, F.expr("origin + start").alias("start"), "count"
        )
        return collect_spans_per_document(
            spans.union(duplicate_regions.select(spans.columns)), "repeated"
        )

    def build_result(doc_spans: Column) -> Column:
        null_spans = F.lit(None).cast(SPANS)
        deduped = remove_windows(
            null_to_empty(text_col), doc_spans["repeated"], null_spans, scheme
        )
        return F.struct(
            deduped["size"].alias("n_bytes"),
            deduped["removed"].alias("n_removed"),
            deduped["spans"].alias("removed_spans"),
            deduped["kept"].alias("kept_bytes"),
        )

    return attach(
        docs,
        row_key(id_col, text_col),
        checkpoint_result(spark, find_repeated_spans),
        build_result,
    )


def _run_prefix_doubling(length: int, regions: DataFrame) -> DataFrame:
    """Return the runs of positions whose substring of ``length`` bytes occurs more than once in the regions."""
    initial_scheme = MinimiserScheme(ByteSequence, -(-length // 4), -(-length // 16))
    ranks = _compute_initial_ranks(regions, initial_scheme)
    prefix_length = initial_scheme.window
    while prefix_length < length:
        offset = min(prefix_length, length - prefix_length)
        pairs = checkpoint(_build_rank_pairs(ranks, offset))
        ranks = _rank_pairs(pairs)
        prefix_length = prefix_length + offset
        if pairs.isEmpty():
            break
    return ranks


def _compute_initial_ranks(regions: DataFrame, scheme: MinimiserScheme) -> DataFrame:
    """Rank all positions by the bytes of their first window.

    Ranks are joined back on ``bucket`` and ``digest`` to avoid shuffling the bytes a second time.
    """
    runs = pack_super_kmers(regions, scheme).withColumn("digest", F.xxhash64("text"))
    sorted_runs = (
        _deduplicate_runs(runs).repartition("bucket").sortWithinPartitions("bucket")
    )
    return _rerank(
        runs.drop("text"),
        sorted_runs,
        ["bucket", "digest"],
        partial(window_classes, scheme=scheme),
    )


def _rank_pairs(pairs: DataFrame) -> DataFrame:
    """Rank all positions by their rank pair. Both ranks increase along a run, so their ``gap`` is constant."""

    def classify_pairs(chunk: pa.RecordBatch) -> np.ndarray:
        block, block_offset = np.divmod(chunk["left"].to_numpy(), _BLOCK_SIZE)
        group_ids = segment_ids(find_equal_runs(chunk["gap"].to_numpy(), block)[1])
        pair_keys = expand_ranges(
            group_ids * _BLOCK_SIZE + block_offset, chunk["count"].to_numpy()
        )
        return np.unique(pair_keys, return_inverse=True)[1]

    distinct = _deduplicate_runs(pairs).withColumn(
        "bucket", F.xxhash64("gap", F.expr(f"left div {_BLOCK_SIZE}"))
    )
    sorted_runs = distinct.repartition("bucket").sortWithinPartitions("gap", "left")
    return _rerank(pairs, sorted_runs, ["left", "gap", "count"], classify_pairs)


def _deduplicate_runs(runs: DataFrame) -> DataFrame:
    """Deduplicate runs, recording the number of ``copies`` and the position of the ``first`` occurrence."""
    content_cols = [name for name in runs.columns if name not in ("region", "start")]
    return runs.groupBy(*content_cols).agg(
        F.count("*").alias("copies"), F.min(F.expr("region + start")).alias("first")
    )


def _rerank(
    runs: DataFrame,
    sorted_runs: DataFrame,
    keys: list[str],
    classify: Callable[[pa.RecordBatch], np.ndarray],
) -> DataFrame:
    """Return the non-unique segments of ``runs`` with their new ``rank``.

    ``sorted_runs`` holds the distinct runs, partitioned by ``bucket``. ``classify`` maps each of their
    positions to an equivalence class.
    """

    def assign_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_group_chunks(batches, "bucket", "count", WINDOWS_PER_CHUNK):
            counts = chunk["count"].to_numpy()
            class_ids = classify(chunk)
            row_idx, positions = segment_ids(counts), expand_ranges(
                chunk["first"].to_numpy(), counts
            )
            class_sizes = np.bincount(class_ids, chunk["copies"].to_numpy()[row_idx])
            min_positions = np.full(len(class_sizes), np.iinfo(np.int64).max)
            np.minimum.at(min_positions, class_ids, positions)
            ranks = min_positions[class_ids]
            is_repeated = class_sizes[class_ids] > 1
            starts, lengths = find_equal_runs(row_idx, ranks - positions, is_repeated)
            starts, lengths = starts[is_repeated[starts]], lengths[is_repeated[starts]]
            skipped = starts - lengths_to_offsets(counts)[row_idx[starts]]
            segment_cols = {
                "skipped": skipped.astype(np.int32),
                "length": lengths.astype(np.int32),
                "rank": ranks[starts],
            }
            yield pa.record_batch(
                {name: chunk[name].take(row_idx[starts]) for name in keys}
                | segment_cols
            )

    schema = f"{runs.select(keys).schema.toDDL()}, skipped int, length int, rank bigint"
    ranked = runs.join(
        checkpoint(sorted_runs.mapInArrow(assign_ranks, schema)).hint("merge"), keys
    )
    return ranked.selectExpr(
        "region", "start + skipped AS start", "length AS count", "rank"
    )


def _build_rank_pairs(ranks: DataFrame, offset: int) -> DataFrame:
    """Return the runs of positions ``p`` ranked at both ``p`` (``left``) and ``p + offset`` (``left + gap``)."""

    def build_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_group_chunks(
            batches, "region", "count", 16 * WINDOWS_PER_CHUNK
        ):
            region, start, count, rank = (column.to_numpy() for column in chunk.columns)
            starts = region + start
            ends, shift = starts + count, rank - starts

            # Between consecutive boundaries, neither the run at p nor the run at p + offset changes.
            boundaries = np.sort(
                np.concatenate([starts, ends, starts - offset, ends - offset])
            )
            pos, length = boundaries[:-1], np.diff(boundaries)
            left_idx, right_idx = (
                np.searchsorted(starts, pos + step, "right") - 1 for step in (0, offset)
            )
            has_pair = (
                (length > 0)
                & (left_idx >= 0)
                & (pos < ends[left_idx])
                & (pos + offset < ends[right_idx])
            )
            pos, length, left_idx, right_idx = (
                pos[has_pair],
                length[has_pair],
                left_idx[has_pair],
                right_idx[has_pair],
            )
            # Merge adjacent segments into one run when both of their ranks are contiguous.
            first, _ = find_equal_runs(
                pos - lengths_to_offsets(length)[:-1], shift[left_idx], shift[right_idx]
            )
            pos, length, left_idx, right_idx = (
                pos[first],
                np.add.reduceat(length, first),
                left_idx[first],
                right_idx[first],
            )

            rank_start = pos + shift[left_idx]
            rank_end = pos + shift[left_idx] + length
            n_blocks = (rank_end - 1) // _BLOCK_SIZE - rank_start // _BLOCK_SIZE + 1
            run_idx = segment_ids(n_blocks)
            block_start = (
                expand_ranges(rank_start // _BLOCK_SIZE, n_blocks) * _BLOCK_SIZE
            )
            left_rank = np.maximum(rank_start[run_idx], block_start)
            left_idx = left_idx[run_idx]
            right_idx = right_idx[run_idx]
            yield pa.record_batch(
                {
                    "region": region[left_idx],
                    "start": (left_rank - shift[left_idx] - region[left_idx]).astype(
                        np.int32
                    ),
                    "count": (
                        np.minimum(rank_end[run_idx], block_start + _BLOCK_SIZE)
                        - left_rank
                    ).astype(np.int32),
                    "left": left_rank,
                    "gap": offset + shift[right_idx] - shift[left_idx],
                }
            )

    sorted_runs = ranks.repartition("region").sortWithinPartitions(
        F.expr("region + start")
    )
    return sorted_runs.mapInArrow(
        build_pairs, "region bigint, start int, count int, left bigint, gap bigint"
    )
