"""Detect and collapse periodic runs (tandem repeats) of words using internal pattern matching.

In a run of period q, some aligned block of between q/4 and q/2 words occurs again q words later. It is
therefore enough to look up the occurrences of each dyadic block in the two windows that follow it. These are
range successor queries on the block's suffix array interval, and the matches within one window form an
arithmetic progression. Its terms are the candidate periods, each extended in both directions to an exact run.

Runs never cross document boundaries, so each task processes its own rows and no shuffle is needed.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightbook.llm.arrays import (
    apply_in_chunks,
    range_mask,
    find_equal_runs,
    expand_ranges,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    split_words,
    to_struct_array,
)
from nightbook.llm.frames import null_to_empty, with_struct_fields
from nightbook.llm.suffix_index import SuffixIndex, WaveletTree

_RESULT_SCHEMA = """struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>,
    n_dropped: bigint, collapsed_text: string>"""


class _Progressions(NamedTuple):
    """The block at position ``place`` occurs ``count`` times in a window, from ``first``, ``step`` apart."""

    place: np.ndarray
    first: np.ndarray
    step: np.ndarray
    count: np.ndarray


def collapse_periodic_runs(
    docs: DataFrame, min_length: int = 12, text_col: str = "text"
) -> DataFrame:
    """Collapse periodic runs, adding ``n_words``, ``runs``, ``n_dropped`` and ``collapsed_text`` columns.

    A run is a maximal periodic span of at least ``min_length`` words that is at least twice as long as its
    smallest ``period``. Runs may overlap and nest; all are listed, sorted by ``start`` (a zero-based word
    offset) and then by period. A word is dropped if it falls in a run after that run's first period. Text is
    split on ASCII whitespace, words are compared without normalisation, and the remaining words are joined
    with a single space.

    Null or empty text has no words and no runs. Rows are processed independently, so ids are ignored and
    duplicate rows get the same result. Each text must fit in one task's memory, at up to 500 bytes per word.
    """
    if min_length < 2:
        raise ValueError("a run has at least two words")

    @F.arrow_udf(_RESULT_SCHEMA)
    def collapse(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(partial(_collapse_runs, min_length=min_length), texts)

    return with_struct_fields(docs, collapse(null_to_empty(text_col)))


def find_runs(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and period of all runs, sorted. The first and last symbols must be unique."""
    index = SuffixIndex(symbols)
    position, period = _find_candidate_periods(
        index, _find_neighbouring_occurrences(index, min_length)
    )
    start, end = index.periodic_stretch(position, period)
    runs = np.stack([period, end - start, start])[
        :, end - start >= np.maximum(min_length, 2 * period)
    ]
    runs = runs[:, np.lexsort(runs)]
    min_period_idx, _ = find_equal_runs(*runs[1:])
    period, length, start = runs[:, min_period_idx]
    order = np.lexsort([period, start])
    return start[order], length[order], period[order]


def _find_neighbouring_occurrences(
    index: SuffixIndex, min_length: int
) -> _Progressions:
    """Find the occurrences of each aligned block in the windows that follow it.

    Blocks of b symbols cover periods 2b - 1 to 4b - 2, and the smallest blocks also cover all shorter periods.
    At least half of a run matches the symbols one period later, so the smallest blocks only need to fit in
    that half.
    """
    min_level = (((min_length + 1) // 2 + 1) // 2).bit_length() - 1
    queries = [np.empty((6, 0), np.int64)]
    for level in range(min_level, len(index.ranks)):
        size, (position, *bounds) = 2**level, index.repeated_blocks(level)
        min_period = 1 if level == min_level else 2 * size - 1
        queries.append(
            [
                position,
                np.full(len(position), size),
                position + min_period,
                position + 4 * size - 1,
                *bounds,
            ]
        )

    tree = WaveletTree(index.suffixes)
    pending = np.hstack(queries)
    progressions = [np.empty((4, 0), np.int64)]
    while pending.size:
        pending[2] = tree.successor(pending[4:], pending[2])
        pending = pending[:, (pending[2] >= 0) & (pending[2] < pending[3])]
        (position, size, first, end), bounds = pending[:4], pending[4:]
        window_end = np.minimum(first + size, end)
        count = tree.count_below(bounds, window_end) - tree.count_below(bounds, first)
        progressions.append(
            np.stack(
                [position, first, tree.successor(bounds, first + 1) - first, count]
            )
        )
        pending[2] = window_end
        pending = pending[:, window_end < end]
    return _Progressions(*np.hstack(progressions))


def _find_candidate_periods(
    index: SuffixIndex, progressions: _Progressions
) -> np.ndarray:
    """Return the progression terms that could be a run's period, as a row of positions and a row of periods.

    A block that occurs twice in a window lies in a span of period ``step``, and so do its occurrences. If
    both are the same span, only the step can be a smallest period, and it is already some block's first term.
    If the spans are separated, a run must align either their starts or their ends. All terms need to be
    checked only when the spans touch.
    """
    position, first, step, count = (
        column[progressions.count > 1] for column in progressions
    )
    span_start, span_end = index.periodic_stretch(position, step)
    next_start, next_end = index.periodic_stretch(first, step)
    has_gap = next_start > span_end
    n_terms = np.where(~has_gap & (next_start != span_start), count - 1, 0)
    progression_idx = segment_ids(n_terms)
    return np.hstack(
        [
            [progressions.place, progressions.first - progressions.place],
            [span_start[has_gap], (next_start - span_start)[has_gap]],
            [span_end[has_gap], (next_end - span_end)[has_gap]],
            [
                position[progression_idx],
                (first - position)[progression_idx]
                + step[progression_idx] * expand_ranges(1, n_terms),
            ],
        ]
    )


def _collapse_runs(texts: pa.Array, min_length: int) -> pa.StructArray:
    words, n_words = split_words(texts)
    word_text_idx = segment_ids(n_words)
    # Give each text its own symbol range, with a unique sentinel before and after it.
    text_offsets = lengths_to_offsets(n_words + 1) + 1
    symbols = -1 - np.arange(text_offsets[-1])
    word_positions = expand_ranges(text_offsets[:-1], n_words)
    symbols[word_positions] = (
        word_text_idx * len(words.dictionary) + words.indices.to_numpy()
    )

    start, length, period = find_runs(symbols, min_length)
    run_text_idx = np.searchsorted(text_offsets, start, side="right") - 1
    runs = to_struct_array(
        start=start - text_offsets[run_text_idx], length=length, period=period
    )
    keep_mask = ~range_mask(len(symbols), start + period, length - period)[
        word_positions
    ]
    n_kept = np.bincount(word_text_idx[keep_mask], minlength=len(texts))
    return to_struct_array(
        n_words=n_words,
        runs=to_list_array(runs, np.bincount(run_text_idx, minlength=len(texts))),
        n_dropped=n_words - n_kept,
        collapsed_text=pc.binary_join(
            to_list_array(words.filter(keep_mask).dictionary_decode(), n_kept), " "
        ),
    )
