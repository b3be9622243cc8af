"""A sharded minimal perfect hash index over any number of digests.

Each shard follows Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets"
(2017). A key sets the bit it hashes to unless it collides with another key, in which case it moves to the
next level. Its slot is the rank of its bit (the number of set bits before it), so n keys fill exactly n slots.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightbook.llm.arrays import to_list_array, lengths_to_offsets
from nightbook.llm.frames import get_shuffle_partitions

# Approximate number of keys, and also of probes, that a task holds in memory at a time.
KEYS_PER_SHARD = 2**17
_BITS_PER_KEY = 2


@dataclass(frozen=True)
class DigestIndex:
    """A sharded index whose ``table`` has one row per shard and can be saved and reloaded like any DataFrame."""

    table: DataFrame
    shards: int


def build_index(entries: DataFrame) -> DigestIndex:
    """Build an index with one slot per row of ``entries``, which must be unique by binary ``digest``."""
    num_shards = max(
        2 * get_shuffle_partitions(entries), entries.count() // KEYS_PER_SHARD + 1
    )
    schema = f"shard int, levels array<bigint>, bits binary, slots array<{entries.schema.simpleString()}>"
    by_shard = entries.withColumn("shard", _shard_id(num_shards)).groupBy("shard")
    return DigestIndex(by_shard.applyInArrow(_build_shard, schema), num_shards)


def probe_index(index: DigestIndex, probes: DataFrame) -> DataFrame:
    """Add the matching index entry as ``slot``, or null if there is none. ``probes`` must be unique by ``digest``."""
    num_salts = probes.count() // (index.shards * KEYS_PER_SHARD) + 1
    salt = F.pmod(F.hash("digest"), F.lit(num_salts))
    grouped_probes = probes.withColumns(
        {"shard": _shard_id(index.shards), "piece": salt}
    ).groupBy("shard", "piece")
    replicated_df = index.table.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    null_slot = F.lit(None).cast(index.table.schema["slots"].dataType.elementType)
    schema = probes.withColumn("slot", null_slot).schema
    return grouped_probes.cogroup(replicated_df.groupBy("shard", "piece")).applyInArrow(
        _probe_shard, schema
    )


def _shard_id(num_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(num_shards)).cast("int")


def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.fromiter(
        (xxhash.xxh3_64_intdigest(digest, level) for digest in digests), np.uint64
    )
    return (hashes % np.uint64(size)).astype(np.int64)


def _compute_slots(
    digests: np.ndarray, levels: list[int], bits: np.ndarray
) -> np.ndarray:
    """Return the slot of each digest. A digest that is not in the index gets -1 or another digest's slot."""
    slots = np.full(len(digests), -1)
    ranks = lengths_to_offsets(bits)
    for level, (start, size) in enumerate(zip(lengths_to_offsets(levels), levels)):
        pending = np.flatnonzero(slots < 0)
        positions = start + _places(digests[pending], level, size)
        slots[pending] = np.where(bits[positions], ranks[positions], -1)
    return slots


def _build_shard(entries: pa.Table) -> pa.Table:
    digests = pending = entries["digest"].to_numpy()
    if pc.count_distinct(entries["digest"]).as_py() < len(digests):
        raise ValueError("the digests of an index must be distinct and not null")
    level_bits = []
    while len(pending):
        size = _BITS_PER_KEY * len(pending)
        positions = _places(pending, len(level_bits), size)
        level_bits.append(np.bincount(positions, minlength=size) == 1)
        pending = pending[~level_bits[-1][positions]]
    levels = [len(level) for level in level_bits]
    bits = np.concatenate(level_bits)
    slots = entries.drop_columns("shard").take(
        np.argsort(_compute_slots(digests, levels, bits))
    )
    return pa.table(
        {
            "shard": entries["shard"][:1],
            "levels": [levels],
            "bits": [np.packbits(bits).tobytes()],
            "slots": to_list_array(
                slots.to_struct_array().combine_chunks(), np.array([len(slots)])
            ),
        }
    )


def _probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    probes = probes.drop_columns(["shard", "piece"])
    entries = shard["slots"].combine_chunks().flatten()
    if not len(shard) or not len(probes):
        return probes.append_column("slot", pa.nulls(len(probes), entries.type))
    bits = np.unpackbits(np.frombuffer(shard["bits"][0].as_py(), np.uint8))
    slots = np.maximum(
        _compute_slots(probes["digest"].to_numpy(), shard["levels"][0].as_py(), bits), 0
    )
    is_match = pc.equal(
        entries.field("digest").take(slots), probes["digest"]
    ).to_numpy()
    return probes.append_column("slot", entries.take(pa.array(slots, mask=~is_match)))
