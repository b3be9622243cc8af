"""Executor-side NumPy and Arrow helpers for processing batches of texts as flat arrays."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are processed in chunks of roughly this size to bound task memory.
CHUNK_BYTES = 2**20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the maximal runs in which every column is constant."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges into sorted, disjoint ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def range_mask(size: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the ranges."""
    bounds = np.column_stack(merge_ranges(starts, starts + lengths)).ravel()
    return np.repeat(
        np.arange(len(bounds) + 1) % 2 == 1, np.diff(bounds, prepend=0, append=size)
    )


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def flatten_bytes(texts: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [texts.offset, texts.offset + len(texts)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end]


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Split a flat byte buffer into binary values of the given lengths."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def chunk_slices(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> list[slice]:
    """Split rows into one or more consecutive slices, each exceeding ``limit`` by less than one row."""
    starts, _ = find_equal_runs(lengths_to_offsets(sizes)[:-1] // limit)
    return [
        slice(*bounds) for bounds in pairwise([0, *starts[1:].tolist(), len(sizes)])
    ]


def apply_in_chunks(
    func: Callable[..., pa.Array],
    texts: pa.Array,
    *extra_columns: pa.Array,
    limit: int = CHUNK_BYTES
) -> pa.Array:
    """Apply ``func`` to each chunk of ``texts`` and ``extra_columns`` and concatenate the results."""
    chunks = chunk_slices(byte_lengths(texts), limit)
    return pa.concat_arrays(
        [
            func(texts[chunk], *(column[chunk] for column in extra_columns))
            for chunk in chunks
        ]
    )


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the rows of ``batches`` in chunks sized by the byte length of the ``text`` column."""
    for batch in batches:
        for chunk in chunk_slices(byte_lengths(batch["text"])):
            yield batch[chunk]


def iter_group_chunks(
    batches: Iterable[pa.RecordBatch], key: str, size: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of complete groups whose ``size`` sums to about ``limit``. Input must be sorted by ``key``."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        starts, _ = find_equal_runs(rows[key].to_numpy())
        *complete_chunks, last_chunk = chunk_slices(
            np.add.reduceat(rows[size].to_numpy(), starts, dtype=np.int64), limit
        )
        for chunk in complete_chunks:
            yield rows[starts[chunk.start] : starts[chunk.stop]]
        remainder = rows[starts[last_chunk.start] :]
    if remainder is not None:
        yield remainder


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the word count of each text."""
    token_lists = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    words = token_lists.flatten()
    is_nonempty = byte_lengths(words) > 0
    counts = np.bincount(
        segment_ids(token_lists.value_lengths().to_numpy())[is_nonempty],
        minlength=len(texts),
    )
    return words.filter(is_nonempty).dictionary_encode(), counts


def hash_words(words: pa.DictionaryArray) -> np.ndarray:
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices.to_numpy()
    ]


def reduce_windows(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` by repeatedly combining two shorter, possibly overlapping windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    return mixed


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` consecutive values."""
    return (
        reduce_windows(values.astype(np.uint64, copy=False), width, hash_pairs)
        * _ODD_MULTIPLIER
    )
