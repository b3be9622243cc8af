"""Shingling, exact Jaccard comparison, and tensored MinHash LSH keys.

Standard banding computes new minhashes for every hash table. Tensoring (Christiani, "Fast Locality-Sensitive
Hashing Frameworks for Approximate Near Neighbor Search", 2019) computes two small collections of half
keys and forms a table from each pair, so the minhash count grows with the square root of the table count.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from nightbook.llm import arrays
from nightbook.llm.arrays import apply_in_chunks, to_list_array, lengths_to_offsets

_SHINGLE_BATCH_SIZE = 8192


@dataclass(frozen=True)
class BandingConfig:
    """LSH layout: ``grids`` independent ``side`` x ``side`` grids of tables, ``rows`` minhashes per half key.

    The defaults produce 75 tables from 60 minhashes, where standard banding would need 300.
    """

    grids: int = 3
    side: int = 5
    rows: int = 2
    seed: int = 0

    @property
    def half_keys(self) -> int:
        return 2 * self.side * self.grids

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no table key."""
        half_match_probability = 1 - (1 - similarity**self.rows) ** self.side
        return (1 - half_match_probability**2) ** self.grids

    def table_keys(self, halves: Column) -> Column:
        """Build an array with one bucket key per table from a signature's ``halves``."""
        keys = []
        for offset in range(0, self.half_keys, 2 * self.side):
            left_indices = range(offset, offset + self.side)
            right_indices = range(offset + self.side, offset + 2 * self.side)
            for i, j in product(left_indices, right_indices):
                keys.append(F.xxhash64(F.lit(len(keys)), halves[i], halves[j]))
        return F.array(*keys)


def minhash_signature(
    text: Column, shingle_words: int, banding: BandingConfig
) -> Column:
    """Return a struct of the shingle set's ``size``, 128-bit ``digest`` and half keys (``halves``)."""
    hash_indices = range(banding.half_keys * banding.rows)
    multipliers = np.array(
        [xxhash.xxh32_intdigest(b"%d" % n, banding.seed) | 1 for n in hash_indices],
        np.uint32,
    )

    def compute_signatures(texts: pa.Array) -> pa.Array:
        shingle_sets = _hash_shingle_sets(texts, shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        hashes = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        halves = np.zeros((banding.half_keys, len(starts)), np.uint64)
        for hash_idx, multiplier in enumerate(multipliers):
            half_idx = hash_idx // banding.rows
            halves[half_idx] = arrays.hash_pairs(
                halves[half_idx], np.minimum.reduceat(hashes * multiplier, starts)
            )
        return arrays.to_struct_array(
            size=sizes,
            digest=pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                pa.binary(),
            ),
            halves=to_list_array(
                halves.T.astype(np.int32).ravel(), (sizes > 0) * banding.half_keys
            ),
        )

    @F.arrow_udf("size bigint, digest binary, halves array<int>")
    def signature_udf(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(compute_signatures, texts)

    return signature_udf(text)


def shingle_hashes(text: Column, shingle_words: int) -> Column:
    """Return the distinct 64-bit hashes of a text's shingles."""

    def hash_chunk(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                shingles.view(np.int64)
                for shingles in _hash_shingle_sets(texts, shingle_words)
            ],
            pa.list_(pa.int64()),
        )

    @F.arrow_udf("array<bigint>")
    def shingle_hashes_udf(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(hash_chunk, texts)

    return shingle_hashes_udf(text)


def meets_jaccard_threshold(
    left_text: Column, right_text: Column, shingle_words: int, percent: int
) -> Column:
    """Check whether two texts have at least ``percent`` Jaccard similarity, using unhashed word shingles."""

    def to_shingles(text: pa.Scalar) -> set[tuple[bytes, ...]]:
        tokens = text.as_py().lower().split()
        return set(
            zip(*(tokens[offset:] for offset in range(min(shingle_words, len(tokens)))))
        )

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= percent * (
            len(left) + len(right) - overlap
        )

    @F.arrow_udf("boolean")
    def is_similar_udf(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return pa.array(
            map(
                is_similar, map(to_shingles, left_texts), map(to_shingles, right_texts)
            ),
            pa.bool_(),
        )

    return is_similar_udf(left_text.cast("binary"), right_text.cast("binary"))


def find_spanning_edges(left: pa.Table, right: pa.Table, percent: int) -> pa.Table:
    """Compare each hashed ``set`` in ``left`` with each in ``right``, and merge similar rows' ``component``s.

    Only (``node``, ``root``) edges that join unconnected components are returned, so there are fewer edges than rows.
    """
    left_sizes, right_sizes = (
        pc.list_value_length(side["set"]).to_numpy().astype(np.int64)
        for side in (left, right)
    )
    overlaps = _intersection_sizes(
        left["set"].combine_chunks(), right["set"].combine_chunks()
    )
    is_similar = 100 * overlaps >= percent * (
        left_sizes[:, None] + right_sizes - overlaps
    )
    component_ids = np.concatenate(
        [left["component"].to_numpy(), right["component"].to_numpy()]
    )
    nodes, roots = [], []
    for row in np.flatnonzero(is_similar.any(axis=1)):
        root, *merged_ids = np.union1d(
            component_ids[row], component_ids[len(left) :][is_similar[row]]
        ).tolist()
        component_ids[np.isin(component_ids, merged_ids)] = root
        nodes += merged_ids
        roots += [root] * len(merged_ids)
    return pa.table(
        {"node": pa.array(nodes, pa.int64()), "root": pa.array(roots, pa.int64())}
    )


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute all pairwise intersection sizes by multiplying incidence matrices over the common shingles."""
    common_shingles = pc.unique(
        left.flatten().filter(pc.is_in(left.flatten(), right.flatten()))
    )
    coordinates = [
        (
            sets.value_parent_indices().to_numpy(),
            pc.index_in(sets.flatten(), common_shingles).fill_null(-1).to_numpy(),
        )
        for sets in (left, right)
    ]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for batch_start in range(0, len(common_shingles), _SHINGLE_BATCH_SIZE):
        batch_size = min(_SHINGLE_BATCH_SIZE, len(common_shingles) - batch_start)
        matrices = [
            np.zeros((len(sets), batch_size), np.float32) for sets in (left, right)
        ]
        for matrix, (row_idx, col_idx) in zip(matrices, coordinates):
            in_batch = (col_idx >= batch_start) & (col_idx < batch_start + batch_size)
            matrix[row_idx[in_batch], col_idx[in_batch] - batch_start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps


def _hash_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Short texts are padded to form one shingle."""
    tokens, token_counts = arrays.split_words(pc.ascii_lower(texts))
    starts = lengths_to_offsets(token_counts + shingle_words - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[arrays.expand_ranges(starts[:-1], token_counts)] = arrays.hash_words(tokens)
    hashes = arrays.window_hashes(padded, shingle_words)
    ends = starts[:-1] + np.maximum(token_counts - shingle_words + 1, token_counts > 0)
    sorted_hashes = (
        np.sort(hashes[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [
        np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
        for values in sorted_hashes
    ]
