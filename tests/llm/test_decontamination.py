"""Tests for benchmark contamination detection, checked against brute-force n-gram matching."""

import random

import pytest

from nightbook.llm.decontamination import find_contamination
from tests.builders import make_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_words,
    generate_text,
)


def run_contamination_check(spark, texts, items, **options):
    return find_contamination(
        documents(spark, texts),
        make_df(spark, "item_id bigint, text string", items),
        **options,
    )


def assert_matches_brute_force(spark, texts, items, window=13, **options):
    actual = collect_sorted_by_id(
        run_contamination_check(spark, texts, items, window=window, **options),
        "n_words",
        "n_hit",
        "item_ids",
        "contaminated",
    )
    assert actual == brute_force.contamination(texts, items, window)


@pytest.mark.parametrize("max_broadcast_rows", [0, 10**6])
def test_handles_long_short_duplicate_and_edge_case_items(spark, max_broadcast_rows):
    item = generate_text(1, 30)
    words = generate_text(1, 30).split()
    items = [
        (10, item),
        (10, item),
        (9, item),
        (2, "Solo"),
        (3, "two, words"),
        (None, "no id at all"),
        (4, None),
    ]
    items += [(5, "..."), (6, "École ΟΔΟΣ"), (7, generate_text(7, 20))]
    texts = [
        *EDGE_CASE_TEXTS,
        item.upper().replace(" ", "_-\n"),
        " ".join(words[:12]),
        " ".join(words[-13:]),
    ]
    texts += [
        replace_words(item, [14], 1),
        "SOLO solo two words two",
        "no id at all",
        "école οδος",
        "ÉCOLE ΟΔΟΣ",
    ]
    texts += [
        f"{generate_text(2, padding)} {' '.join(words[:13])}" for padding in (247, 248)
    ]
    assert_matches_brute_force(
        spark, texts, items, max_broadcast_rows=max_broadcast_rows
    )


def test_matches_brute_force_when_all_shingles_are_frequent(spark):
    rng = random.Random(0)
    items = [(n, " ".join(rng.choices("abc", k=rng.randint(4, 9)))) for n in range(15)]
    texts = [" ".join(rng.choices("abc", k=rng.randrange(120))) for _ in range(40)]
    assert_matches_brute_force(spark, texts, items, window=6)


def test_merges_overlapping_and_adjacent_hits_into_one_span(spark):
    result = run_contamination_check(
        spark, ["a b c d e x a b", "x"], [(1, "a b"), (2, "b c"), (3, "d e"), (4, "b")]
    )
    assert collect_sorted_by_id(result, "hit_spans") == [([(0, 5), (6, 8)],), ([],)]


def test_empty_benchmark_produces_no_hits(spark):
    assert_matches_brute_force(spark, ["a b c", None], [])
