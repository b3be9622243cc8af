"""Tests for the perfect hash index and exact deduplication against historical documents."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from nightbook.llm import perfect_hash, plans
from nightbook.llm.exact_dedup import (
    build_history_index,
    mark_exact_duplicates,
    select_older_half,
)
from nightbook.llm.perfect_hash import DigestIndex, build_index, probe_index
from tests.builders import make_df, values
from tests.llm.corpora import collect_sorted_by_id, documents


def digests(spark, count):
    return spark.range(count).select(
        F.unhex(F.md5(F.col("id").cast("string"))).alias("digest"), "id"
    )


def test_perfect_hash_has_one_slot_per_key_and_rejects_unknown_keys(spark, monkeypatch):
    monkeypatch.setattr(perfect_hash, "KEYS_PER_SHARD", 500)
    index = build_index(digests(spark, 5000))
    num_slots, num_bits = index.table.selectExpr(
        "sum(size(slots))", "sum(bit_length(bits))"
    ).first()
    assert num_slots == 5000 and num_bits < 4 * num_slots
    actual = values(probe_index(index, digests(spark, 12_000)), "id", "slot.id")
    assert actual == [(n, n if n < 5000 else None) for n in range(12_000)]


def test_normalises_only_ascii_whitespace_runs(spark):
    docs = documents(
        spark,
        ["a b", None, " a b", "a\tb", "a \r\n\v\f b", "", "A b", "a b", "\n\na  b"],
    )
    assert collect_sorted_by_id(
        mark_exact_duplicates(docs, select_older_half(docs)),
        "keep_id",
        "group_size",
        "kept",
    ) == [
        (0, 3, True),
        (1, 2, True),
        (2, 2, True),
        (0, 3, False),
        (0, 3, False),
        (1, 2, False),
        (6, 1, True),
        (7, 1, True),
        (2, 2, False),
    ]


def test_persisted_history_index_takes_precedence_over_smaller_ids(spark, tmp_path):
    history = make_df(
        spark,
        "doc_id bigint, text string",
        [(91, "old"), (90, "old"), (92, "unrelated")],
    )
    built_index = build_history_index(history)
    built_index.table.write.parquet(str(tmp_path / "index"))
    loaded_index = DigestIndex(
        spark.read.parquet(str(tmp_path / "index")), built_index.shards
    )
    marked = mark_exact_duplicates(
        documents(spark, ["old", "new", "new"]), history, loaded_index
    )
    assert collect_sorted_by_id(marked, "keep_id", "group_size", "kept") == [
        (90, 1, False),
        (1, 2, True),
        (1, 2, False),
    ]


def test_resolves_digest_collisions_by_comparing_bytes(spark):
    docs = documents(spark, ["ab", "ac", "ab", "ac", "xy", "xz", "xz", "ad"])
    marked = mark_exact_duplicates(
        docs,
        select_older_half(docs),
        digest=lambda text: F.left(text, F.lit(1)).cast("binary"),
    )
    assert collect_sorted_by_id(marked, "keep_id", "group_size") == [
        (0, 2),
        (1, 2),
        (0, 2),
        (1, 2),
        (4, 1),
        (5, 2),
        (5, 2),
        (7, 1),
    ]


@pytest.mark.parametrize("history", ["true", "false"])
def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark, history):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "a  b"),
        (None, "a b"),
        (1, "other"),
        (None, "x"),
        (None, "x"),
    ]
    docs = make_df(spark, "doc_id bigint, text string", rows)
    assert values(
        mark_exact_duplicates(docs, docs.filter(history)),
        "group_size",
        "keep_id",
        "kept",
    ) == [
        (1, 1, True),
        (2, None, False),
        (2, None, True),
        *[(4, 1, False)] * 3,
        (4, 1, True),
    ]


def test_plan_matches_brute_force_pairwise_comparison(spark, tmp_path):
    rng = random.Random(2)
    texts = [
        None,
        *(
            "".join(rng.choices("aé \t\n\v\x85", k=rng.randrange(6)))
            for _ in range(600)
        ),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    normalised = [re.sub(r"[ \t-\r]+", " ", text or "").encode() for text in texts]
    assert values(plans.exact_copies(spark, str(tmp_path))) == [
        (
            n,
            keep_id := normalised.index(text),
            normalised.count(text),
            keep_id == n,
            hashlib.sha256(text).hexdigest(),
        )
        for n, text in enumerate(normalised)
    ]
