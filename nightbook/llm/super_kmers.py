"""Co-locate identical word or byte windows without shuffling each window individually.

A window's minimiser is the smallest hash among its sub-windows, so identical windows have the same
minimiser. Consecutive windows usually share a minimiser and form one super-k-mer (Li et al., "Memory
Efficient Minimum Substring Partitioning", 2013). A *span* is a ``start`` and a ``count`` of windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightbook.llm import arrays
from nightbook.llm.arrays import (
    range_mask,
    find_equal_runs,
    expand_ranges,
    lengths_to_offsets,
    segment_ids,
)
from nightbook.llm.frames import ROW_KEY_COLUMNS, get_shuffle_partitions, checkpoint
from nightbook.operators.sizing import with_join_hint

SPANS = "array<struct<start: int, count: int>>"
# Approximate number of windows a task sorts at a time.
WINDOWS_PER_CHUNK = 2**17

_BLOCK_WINDOWS = 2**14
_MAX_WINDOWS = 512
_POSITION_BITS_PER_TASK = 38
# A bucket is skewed when its distinct super-k-mers exceed half the per-task average, clamped to this range.
_CROWDED_BETWEEN = (256, 20_000)
_MAX_CROWDED = 2**20
_CENSUS_ONE_IN = 16


class ByteSequence:
    """A chunk of texts flattened into one byte sequence."""

    def __init__(self, texts: pa.Array):
        self.counts = arrays.byte_lengths(texts)
        self.offsets = lengths_to_offsets(self.counts)
        self.symbols = arrays.flatten_bytes(texts)

    def hashes(self) -> np.ndarray:
        return self.symbols

    def pack(self, selection: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return arrays.to_binary_array(self.symbols[selection], lengths)


class WordSequence:
    """A chunk of texts flattened into one word sequence. Symbols are collision-free but local to the chunk."""

    def __init__(self, texts: pa.Array):
        self._words, self.counts = arrays.split_words(texts)
        self.offsets = lengths_to_offsets(self.counts)
        self.symbols = self._words.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        return arrays.hash_words(self._words)

    def pack(self, selection: np.ndarray, lengths: np.ndarray) -> pa.Array:
        words = self._words.dictionary.take(self.symbols[selection])
        return pc.binary_join(arrays.to_list_array(words, lengths), " ").cast(
            pa.binary()
        )


@dataclass(frozen=True)
class MinimiserScheme:
    """The unit type (bytes or words) and the ``window`` and ``minimiser`` lengths in those units."""

    units: type[ByteSequence] | type[WordSequence]
    window: int
    minimiser: int

    def __post_init__(self) -> None:
        if self.window < 2 or not 1 <= self.minimiser <= self.window:
            raise ValueError(
                "a window needs at least two units, and its minimiser must fit inside it"
            )


class SuperKmers(NamedTuple):
    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    minimiser: np.ndarray
    recurs: np.ndarray


def find_super_kmers(
    units: ByteSequence | WordSequence, scheme: MinimiserScheme
) -> SuperKmers:
    """Split a chunk's windows into super-k-mers. ``recurs`` flags those in which the minimiser repeats."""
    values = units.hashes()
    hashes_per_window = scheme.window - scheme.minimiser + 1
    minimisers = np.empty(max(len(values) - scheme.window + 1, 0), np.uint64)
    ends_with_minimiser = np.empty(len(minimisers), bool)
    for offset in range(0, len(minimisers), _BLOCK_WINDOWS):
        block = slice(offset, offset + _BLOCK_WINDOWS)
        hashes = arrays.window_hashes(
            values[offset : block.stop + scheme.window - 1], scheme.minimiser
        )
        minimisers[block] = arrays.reduce_windows(hashes, hashes_per_window, np.minimum)
        ends_with_minimiser[block] = (
            hashes[hashes_per_window - 1 :] == minimisers[block]
        )

    ends = units.offsets[:-1] + np.maximum(units.counts - scheme.window + 1, 0)
    bounds = np.sort(
        np.concatenate([find_equal_runs(minimisers)[0], units.offsets, ends])
    )
    start = bounds[:-1][np.diff(bounds) > 0]
    count = np.diff(bounds)[np.diff(bounds) > 0]
    row = np.searchsorted(units.offsets, start, "right") - 1
    num_splits = np.where(start < ends[row], -(-count // _MAX_WINDOWS), 0)
    parent = segment_ids(num_splits)
    split_offset = expand_ranges(0, num_splits) * _MAX_WINDOWS
    start = start[parent] + split_offset
    count = np.minimum(count[parent] - split_offset, _MAX_WINDOWS)
    occurrences = np.flatnonzero(ends_with_minimiser)
    recurs = np.searchsorted(occurrences, start + count) > np.searchsorted(
        occurrences, start + 1
    )
    return SuperKmers(
        row[parent], start, count, minimisers[start].view(np.int64), recurs
    )


def find_candidate_regions(texts: DataFrame, scheme: MinimiserScheme) -> DataFrame:
    """Return the regions that may contain duplicate windows, with row key, ``start`` and packed ``text``.

    A window is pruned only if its minimiser occurs once in the corpus, which proves it is unique. Finding
    these takes only an aggregation over minimisers, so frequent ones are combined map-side.

    ``region`` is the region's global offset when all regions are concatenated with gaps between them.
    It is stable only after the result is materialised.
    """

    def extract_minimisers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in arrays.iter_text_chunks(batches):
            units = scheme.units(rows["text"])
            kmers = find_super_kmers(units, scheme)
            start = kmers.start - units.offsets[kmers.row]
            columns = {"minimiser": kmers.minimiser, "recurs": kmers.recurs}
            yield build_span_batch(
                rows.select(ROW_KEY_COLUMNS), kmers.row, start, kmers.count, **columns
            )

    def extract_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_position = TaskContext.get().partitionId() << _POSITION_BITS_PER_TASK
        for rows in arrays.iter_text_chunks(batches):
            units = scheme.units(rows["text"])
            num_windows = np.maximum(units.counts - scheme.window + 1, 0)
            is_window_start = range_mask(
                len(units.symbols), units.offsets[:-1], num_windows
            )
            row, start, count = _find_window_runs(
                units, is_window_start & ~_span_mask(units, rows["spans"])
            )
            length = count + scheme.window - 1
            positions = next_position + lengths_to_offsets(length + 1)
            next_position = positions[-1]
            columns = {
                "text": units.pack(expand_ranges(start, length), length),
                "region": positions[:-1],
            }
            yield build_span_batch(
                rows.select(ROW_KEY_COLUMNS),
                row,
                start - units.offsets[row],
                count,
                **columns,
            )

    texts = texts.select(*ROW_KEY_COLUMNS, "text")
    span_schema = "doc bigint, tag bigint, start int, count int"
    minimisers = texts.mapInArrow(
        extract_minimisers, f"{span_schema}, minimiser bigint, recurs boolean"
    )
    span_aggs = (
        F.min(name).alias(name) for name in (*ROW_KEY_COLUMNS, "start", "count")
    )
    counts = minimisers.groupBy("minimiser").agg(
        F.sum(F.col("recurs").cast("int") + 1).alias("seen"), *span_aggs
    )
    spans = F.collect_list(F.struct("start", "count")).alias("spans")
    unique_spans = checkpoint(
        counts.filter("seen = 1").groupBy(*ROW_KEY_COLUMNS).agg(spans)
    )
    texts_with_spans = texts.join(with_join_hint(unique_spans), ROW_KEY_COLUMNS, "left")
    return texts_with_spans.mapInArrow(
        extract_regions, f"{span_schema}, text binary, region bigint"
    )


def pack_super_kmers(regions: DataFrame, scheme: MinimiserScheme) -> DataFrame:
    """Split regions into super-k-mers, each with its ``start``, ``count``, packed ``text`` and ``bucket``.

    The bucket is the minimiser. The caller is expected to aggregate identical super-k-mers. A skewed
    minimiser, one with very many distinct super-k-mers, is split into single windows bucketed by their own
    hash. Identical windows share a bucket either way, so skew can safely be estimated from a sample.
    """
    digests = _pack_regions(regions, scheme, []).select(
        "bucket", F.xxhash64("text").alias("digest")
    )
    sample = checkpoint(
        digests.filter(F.pmod("digest", F.lit(_CENSUS_ONE_IN)) == 0).distinct()
    )
    threshold = np.clip(
        sample.count() * _CENSUS_ONE_IN / get_shuffle_partitions(regions) / 2,
        *_CROWDED_BETWEEN,
    )
    skewed = (
        sample.groupBy("bucket")
        .count()
        .filter(F.col("count") * _CENSUS_ONE_IN > float(threshold))
    )
    return _pack_regions(
        regions,
        scheme,
        [row.bucket for row in skewed.orderBy(F.desc("count")).take(_MAX_CROWDED)],
    )


def window_classes(rows: pa.RecordBatch, scheme: MinimiserScheme) -> np.ndarray:
    """Return an equivalence class ID for each window of the packed super-k-mers.

    Windows share an ID only if identical: they are sorted by hash, and ties are resolved by full content.
    """
    units = scheme.units(rows["text"])
    starts = expand_ranges(units.offsets[:-1], rows["count"].to_numpy())
    hashes = arrays.window_hashes(units.symbols, scheme.window)[starts]
    _, classes, sizes = np.unique(hashes, return_inverse=True, return_counts=True)
    shares_hash = sizes[classes] > 1
    contents = sliding_window_view(units.symbols, scheme.window)[starts[shares_hash]]
    content_keys = contents.view(f"V{scheme.window * contents.itemsize}").ravel()
    classes[shares_hash] = len(sizes) + np.unique(content_keys, return_inverse=True)[1]
    return classes


def build_span_batch(
    keys: pa.RecordBatch,
    row: np.ndarray,
    start: np.ndarray,
    count: np.ndarray,
    **extra_cols: pa.Array | np.ndarray,
) -> pa.RecordBatch:
    """Build one row per span with the ``keys`` of its source ``row``, ``start``, ``count`` and ``extra_cols``."""
    columns = {name: keys[name].take(row) for name in keys.column_names}
    columns |= {"start": start.astype(np.int32), "count": count.astype(np.int32)}
    return pa.record_batch(columns | extra_cols)


def collect_spans_per_document(spans: DataFrame, name: str) -> DataFrame:
    """Collect the distinct spans per row key. Text length bounds their number, however often the text repeats."""
    return spans.groupBy(*ROW_KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "count")).alias(name)
    )


def remove_windows(
    text: Column, windows: Column, except_windows: Column, scheme: MinimiserScheme
) -> Column:
    """Remove every unit of ``text`` covered by a window that is in ``windows`` but not in ``except_windows``.

    Returns a struct of the total unit count (``size``), the number ``removed``, the removed ``spans`` and
    the remaining text (``kept``).
    """

    def remove_from_chunk(
        texts: pa.Array, included: pa.Array, excluded: pa.Array
    ) -> pa.Array:
        units = scheme.units(texts)
        row, start, count = _find_window_runs(
            units, _span_mask(units, included) & ~_span_mask(units, excluded)
        )
        # Offset each text by its row index so that spans of adjacent texts are not merged.
        start, end = arrays.merge_ranges(
            start + row, start + row + count + scheme.window - 1
        )
        row = (
            np.searchsorted(units.offsets + np.arange(len(texts) + 1), start, "right")
            - 1
        )
        start, count = start - row, end - start
        removed = np.bincount(row, count, len(texts)).astype(np.int64)
        spans = arrays.to_struct_array(
            start=(start - units.offsets[row]).astype(np.int32),
            count=count.astype(np.int32),
        )
        return arrays.to_struct_array(
            size=units.counts,
            removed=removed,
            spans=arrays.to_list_array(spans, np.bincount(row, minlength=len(texts))),
            kept=units.pack(
                ~range_mask(len(units.symbols), start, count), units.counts - removed
            ),
        )

    @F.arrow_udf(f"size bigint, removed bigint, spans {SPANS}, kept binary")
    def remove(texts: pa.Array, included: pa.Array, excluded: pa.Array) -> pa.Array:
        return arrays.apply_in_chunks(remove_from_chunk, texts, included, excluded)

    return remove(text, windows, except_windows)


def _span_mask(units: ByteSequence | WordSequence, spans: pa.ListArray) -> np.ndarray:
    row = segment_ids(spans.value_lengths().fill_null(0).to_numpy())
    start, count = (field.to_numpy() for field in spans.flatten().flatten())
    return range_mask(len(units.symbols), units.offsets[row] + start, count)


def _find_window_runs(
    units: ByteSequence | WordSequence, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and length of each run of selected windows.

    Runs never cross texts, because no window starts at a text's last unit.
    """
    start, count = find_equal_runs(mask)
    start, count = start[mask[start]], count[mask[start]]
    return np.searchsorted(units.offsets, start, "right") - 1, start, count


def _pack_regions(
    regions: DataFrame, scheme: MinimiserScheme, skewed_buckets: list[int]
) -> DataFrame:
    keys = [name for name in regions.columns if name not in ("start", "count", "text")]
    skewed_buckets = np.sort(np.array(skewed_buckets, np.int64))

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrays.iter_text_chunks(batches):
            units = scheme.units(rows["text"])
            row, start, count, bucket, _ = find_super_kmers(units, scheme)
            is_skewed = np.searchsorted(
                skewed_buckets, bucket, "right"
            ) > np.searchsorted(skewed_buckets, bucket)
            if is_skewed.any():
                num_splits = np.where(is_skewed, count, 1)
                parent = segment_ids(num_splits)
                start = expand_ranges(start, num_splits)
                window_hash = arrays.window_hashes(units.hashes(), scheme.window)[
                    start
                ].view(np.int64)
                row = row[parent]
                count = np.where(is_skewed, 1, count)[parent]
                bucket = np.where(is_skewed[parent], window_hash, bucket[parent])
            length = count + scheme.window - 1
            doc_offset = start - units.offsets[row] + rows["start"].to_numpy()[row]
            for chunk in arrays.chunk_slices(length):
                text = units.pack(
                    expand_ranges(start[chunk], length[chunk]), length[chunk]
                )
                columns = {"text": text, "bucket": bucket[chunk]}
                yield build_span_batch(
                    rows.select(keys),
                    row[chunk],
                    doc_offset[chunk],
                    count[chunk],
                    **columns,
                )

    schema = f"{regions.select(*keys, 'start', 'count', 'text').schema.toDDL()}, bucket bigint"
    return regions.mapInArrow(pack_batches, schema)
