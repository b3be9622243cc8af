"""Tests for tensored MinHash LSH and connected components of near-duplicates."""

import random
from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nightbook.llm import near_dedup
from nightbook.llm.minhash import BandingConfig, minhash_signature, find_spanning_edges
from nightbook.llm.near_dedup import group_near_copies
from nightbook.llm.prefix_bounds import find_candidate_blocks
from tests.builders import make_df, values
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_words,
    generate_text,
)


def assert_matches_brute_force(spark, texts):
    expected = brute_force.near_copies(dict(enumerate(texts)))
    grouped = collect_sorted_by_id(
        group_near_copies(documents(spark, texts)), "n_shingles", "component_id", "kept"
    )
    assert grouped == [
        (size, component, component == doc_id)
        for doc_id, (size, component) in expected.items()
    ]


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    words = generate_text(1, 200).split()
    texts = [" ".join(words[: num_shingles + 4]) for num_shingles in (64, 48, 36, 26)]
    assert collect_sorted_by_id(
        group_near_copies(documents(spark, texts)), "component_id"
    ) == [(0,), (0,), (0,), (3,)]


def test_handles_short_empty_and_mixed_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b",
        "A  B",
        "b a",
        "a b c d e",
        "É",
        "é",
        "x " * 50,
        "x " * 5,
    ]
    assert_matches_brute_force(spark, texts)


@pytest.mark.parametrize("block_nodes, few_blocks", [(16, 1000), (512, 16), (4, 0)])
def test_no_edges_are_missed_in_skewed_buckets(
    spark, monkeypatch, block_nodes, few_blocks
):
    monkeypatch.setattr(near_dedup, "_FEW_BLOCKS", few_blocks)
    monkeypatch.setattr(near_dedup, "_BLOCK_NODES", block_nodes)
    rng = random.Random(0)
    base_text = generate_text(1, 150)
    passage = generate_text(2, 100)
    texts = [
        replace_words(base_text, rng.sample(range(150), rng.randint(2, 4)), n)
        for n in range(150)
    ]
    texts += [
        f"{passage} {generate_text(100 + n % 120, 14 + n % 120 % 40)} {n}"
        for n in range(160)
    ]
    assert_matches_brute_force(spark, texts)


@pytest.mark.parametrize("shared, own", [(100, 40), (84, 20), (94, 16)])
def test_near_identical_texts_and_shared_passages_skip_block_comparison(
    spark, monkeypatch, shared, own
):
    node_counts = []
    original_link_in_blocks = near_dedup._link_in_blocks

    def link_in_blocks_spy(nodes, percent):
        node_counts.append(nodes.count())
        return original_link_in_blocks(nodes, percent)

    monkeypatch.setattr(near_dedup, "_link_in_blocks", link_in_blocks_spy)
    base_text = generate_text(1, 150)
    passage = generate_text(2, shared)
    texts = [replace_words(base_text, [n % 150], n) for n in range(1000)]
    texts += [f"{passage} {n} {generate_text(n, own - 1)}" for n in range(1000, 2000)]
    assert group_near_copies(documents(spark, texts)).filter("kept").count() == 1001
    assert node_counts == [0]


def get_candidate_block_pairs(spark, shingle_sets, percent):
    """Return the pairs from ``find_candidate_blocks``, with each set in its own block and component."""
    rows = [
        (n, 0, n, n, len(shingles), sorted(shingles))
        for n, shingles in enumerate(shingle_sets)
    ]
    schema = "node bigint, cluster bigint, component bigint, block bigint, size bigint, set array<bigint>"
    return set(values(find_candidate_blocks(make_df(spark, schema, rows), percent)))


@pytest.mark.parametrize("percent", [50, 75, 100])
def test_prefix_bounds_never_prune_similar_pairs(spark, percent):
    rng = random.Random(percent)
    shingle_sets = [set(rng.sample(range(14), rng.randint(1, 14))) for _ in range(300)]
    pairs = permutations(enumerate(shingle_sets), 2)
    similar_pairs = {
        (n, m) for (n, a), (m, b) in pairs if 100 * len(a & b) >= percent * len(a | b)
    }
    assert similar_pairs and similar_pairs <= get_candidate_block_pairs(
        spark, shingle_sets, percent
    )


def test_shared_template_adds_no_candidates_even_without_unique_shingles(
    spark, no_broadcasts
):
    """The sets form a ring: besides the template, each shares one passage with each of its two neighbours."""
    shingle_sets = [
        {*range(-80, 0), *((10 * n + offset) % 3000 for offset in range(20))}
        for n in range(300)
    ]
    assert all(
        (n - m) % 300 in (1, 299)
        for n, m in get_candidate_block_pairs(spark, shingle_sets, 75)
    )


def test_returns_only_spanning_edges_and_handles_empty_blocks():
    block = pa.table(
        {"component": [7, 5, 9, 9, 3], "set": [[1, 2, 3, 4]] * 4 + [[1, 2, 3, 5]]}
    )
    assert find_spanning_edges(block, block, 75).to_pydict() == {
        "node": [7, 9],
        "root": [5, 5],
    }
    empty = block.filter([False] * 5)
    assert (
        len(find_spanning_edges(block, empty, 75))
        == len(find_spanning_edges(empty, block, 75))
        == 0
    )


def test_handles_null_and_duplicate_ids(spark):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    rows = [
        (5, text_a),
        (5, text_a),
        (None, replace_words(text_a, [0], 1)),
        (5, text_b),
        (2, replace_words(text_b, [0], 1)),
        (None, "x"),
    ]
    grouped = group_near_copies(make_df(spark, "doc_id bigint, text string", rows))
    assert values(grouped, "doc_id", "component_id", "kept", "chosen") == [
        (None, None, True, True),
        (None, 5, False, False),
        (2, 2, True, True),
        (5, 2, False, False),
        (5, 5, True, False),
        (5, 5, True, True),
    ]


def test_table_key_collision_rate_matches_banding_probability(spark):
    banding = BandingConfig(grids=1, side=3, rows=2)
    word_lists = [generate_text(n, 124).split() for n in range(600)]
    texts = [
        " ".join(part) for words in word_lists for part in (words[:94], words[30:])
    ]
    signatures = documents(spark, texts).withColumn(
        "halves", minhash_signature(F.col("text"), 5, banding)["halves"]
    )
    key_sets = [
        set(keys)
        for (keys,) in collect_sorted_by_id(
            signatures.withColumn("keys", banding.table_keys(F.col("halves"))), "keys"
        )
    ]
    num_missed = sum(
        left.isdisjoint(right) for left, right in zip(key_sets[::2], key_sets[1::2])
    )
    assert {len(keys) for keys in key_sets} == {9}
    assert num_missed / 600 == pytest.approx(banding.miss_probability(0.5), abs=0.06)
    assert BandingConfig().miss_probability(0.75) < 1e-4
