"""Brute-force reference implementations of the corpus operators."""

import math
import operator
import re
from collections import Counter
from collections.abc import Collection, Sequence
from functools import reduce
from itertools import combinations, groupby


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def mark_repeated_units(sequences: Sequence[Sequence], window: int) -> list[list[bool]]:
    """Return a mask per sequence marking the units covered by a window that occurs more than once overall."""
    window_starts = [range(len(sequence) - window + 1) for sequence in sequences]
    counts = Counter(
        seq[i : i + window]
        for seq, starts in zip(sequences, window_starts)
        for i in starts
    )
    masks = [[False] * len(sequence) for sequence in sequences]
    for sequence, starts, mask in zip(sequences, window_starts, masks):
        for i in starts:
            if counts[sequence[i : i + window]] > 1:
                mask[i : i + window] = [True] * window
    return masks


def marked_spans(mask: Sequence[bool]) -> list[tuple[int, int]]:
    runs = (
        list(run)
        for marked, run in groupby(range(len(mask)), mask.__getitem__)
        if marked
    )
    return [(run[0], len(run)) for run in runs]


def without_repeated_words(texts: Sequence[str | None], window: int) -> list[tuple]:
    sequences = [tuple(words_of(text)) for text in texts]
    results = []
    for words, mask in zip(sequences, mark_repeated_units(sequences, window)):
        deduplicated = b" ".join(
            word for word, marked in zip(words, mask) if not marked
        )
        results.append(
            (len(words), sum(mask), marked_spans(mask), deduplicated.decode())
        )
    return results


def without_repeated_bytes(texts: Sequence[str | None], length: int) -> list[tuple]:
    sequences = [(text or "").encode() for text in texts]
    results = []
    for data, mask in zip(sequences, mark_repeated_units(sequences, length)):
        deduplicated = bytes(byte for byte, marked in zip(data, mask) if not marked)
        results.append((len(data), sum(mask), marked_spans(mask), deduplicated))
    return results


def near_copies(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Map each id to its five-word shingle count and the smallest id in its component (Jaccard >= 0.75)."""
    shingles = {}
    for doc_id, text in texts.items():
        words = [word.lower() for word in words_of(text)]
        shingles[doc_id] = {
            b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    component = {doc_id: doc_id for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 4 * min(len(left), len(right)) >= 3 * max(len(left), len(right)):
            overlap = len(left & right)
            low, high = sorted((component[left_id], component[right_id]))
            if low < high and 100 * overlap >= 75 * (len(left) + len(right) - overlap):
                component = {
                    doc_id: low if root == high else root
                    for doc_id, root in component.items()
                }
    return {doc_id: (len(shingles[doc_id]), component[doc_id]) for doc_id in texts}


def contamination(
    texts: Sequence[str | None], items: Sequence[tuple], window: int = 13
) -> list[tuple]:
    """Return each text's word count, matched word count, matched item ids and contamination flag."""

    def tokenize(text: str | None) -> tuple[bytes, ...]:
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in items:
        item_words = tokenize(text)
        for i in range(max(len(item_words) - window + 1, bool(item_words))):
            ids_by_ngram.setdefault(item_words[i : i + window], set()).add(item_id)
    lengths, results = set(map(len, ids_by_ngram)), []
    for doc_words in map(tokenize, texts):
        hit_positions, matched_ids = set(), set()
        for length in lengths:
            for i in range(len(doc_words) - length + 1):
                if ids := ids_by_ngram.get(doc_words[i : i + length]):
                    hit_positions.update(range(i, i + length))
                    matched_ids |= ids
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words)
        results.append(
            (
                len(doc_words),
                len(hit_positions),
                sorted(map(str, matched_ids - {None})),
                contaminated,
            )
        )
    return results


def periodic_runs(
    words: Sequence, min_length: int = 12
) -> tuple[list[tuple[int, int, int]], list]:
    """Return the (start, length, period) runs, sorted by start and period, and the words with repeats removed."""
    periods: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for is_match, group in groupby(map(operator.eq, words, words[period:])):
            length = len(list(group))
            if is_match and length + period >= max(min_length, 2 * period):
                periods.setdefault((start, length + period), period)
            start += length
    runs = sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return runs, [word for i, word in enumerate(words) if i not in dropped]


def is_finite(vector: Sequence[float | None] | None) -> bool:
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def inner_product(left: Sequence, right: Sequence) -> float:
    return reduce(operator.add, map(operator.mul, left, right), 0)


def hard_negatives(rows: Sequence[tuple], anchors: Collection[int]) -> list[tuple]:
    """Mine (anchor, positive, negative) triplets, with ranks and scores, from (id, vector, label) rows."""
    quantized = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, label) and is_finite(vector)
    }
    triplets = []
    for anchor in quantized.keys() & anchors:
        vector, label = quantized[anchor]
        ranked = sorted(
            (-inner_product(vector, row[0]), vec_id, row[1] == label)
            for vec_id, row in quantized.items()
        )
        ranked = [
            (vec_id, -negated_score, same_label)
            for negated_score, vec_id, same_label in ranked
            if vec_id != anchor
        ]
        for positive, positive_score, _ in [row for row in ranked if row[2]][:5]:
            negatives = [
                row
                for row in ranked
                if not row[2]
                and 50 * positive_score <= 100 * row[1] <= 95 * positive_score
            ]
            triplets += [
                (anchor, positive, rank, row[0], positive_score, row[1])
                for rank, row in enumerate(negatives[:3], 1)
            ]
    return sorted(triplets)


def nearest(
    rows: Sequence[tuple], queries: Collection[int], count: int = 20
) -> list[tuple]:
    """Return the top (query, rank, neighbour, score) matches among rows that start with an id and a vector."""
    vectors = {
        row[0]: row[1]
        for row in rows
        if row[0] is not None and is_finite(row[1]) and any(row[1])
    }
    results = []
    for query in vectors.keys() & queries:
        ranked = sorted(
            (-inner_product(vectors[query], vectors[vec_id]), vec_id)
            for vec_id in vectors
            if vec_id != query
        )
        results += [
            (query, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(ranked[:count], 1)
        ]
    return sorted(results)
