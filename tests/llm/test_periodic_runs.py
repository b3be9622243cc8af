"""Test periodic runs against brute force on synthetic texts with nested, adjacent and overlapping repeats."""

import random

import numpy as np
import pytest

from nightbook.llm.periodic_runs import collapse_periodic_runs
from nightbook.llm.suffix_index import SuffixIndex, WaveletTree
from tests.builders import physical_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)


def generate_nested_repeats(rng, depth):
    if not depth:
        return rng.choices("aab東", k=rng.randint(0, 4))
    units = (generate_nested_repeats(rng, depth - 1) for _ in range(rng.randint(1, 3)))
    return [
        word
        for unit in units
        for word in unit * rng.randint(1, 7) + unit[: rng.randint(0, len(unit))]
    ][:200]


def fibonacci_word(length):
    previous, word = "b", "a"
    while len(word) < length:
        previous, word = word, word + previous
    return " ".join(word)


@pytest.mark.parametrize("min_length", [2, 12, 13, 30])
def test_runs_and_collapsed_texts_match_brute_force(spark, min_length):
    rng = random.Random(min_length)
    texts = [
        " ".join(generate_nested_repeats(rng, rng.randint(0, 3))) for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        fibonacci_word(600),
        "a b " * 30 + "a " + "a b\n" * 30,
        "x " * 11,
        "x " * 11,
    ]
    expected = []
    for words in map(brute_force.words_of, texts):
        runs, kept_words = brute_force.periodic_runs(words, min_length)
        expected.append(
            (
                len(words),
                runs,
                len(words) - len(kept_words),
                b" ".join(kept_words).decode(),
            )
        )
    collapsed_df = collapse_periodic_runs(documents(spark, texts), min_length)
    assert (
        collect_sorted_by_id(
            collapsed_df, "n_words", "runs", "n_dropped", "collapsed_text"
        )
        == expected
    )


def test_detects_tandem_repeat_at_every_period_and_offset(spark):
    cases = [
        (start, 2 * period, period) for start in range(9) for period in range(6, 70)
    ]
    texts = [
        " ".join(map(str, [*range(-start, 0), *range(period), *range(period)]))
        for start, _, period in cases
    ]
    assert collect_sorted_by_id(
        collapse_periodic_runs(documents(spark, texts)), "runs"
    ) == [([run],) for run in cases]


def test_very_long_runs_collapse_to_one_period_without_shuffle(spark):
    passage = generate_text(1, 70_000)
    texts = ["la " * 300_000, f"start {passage} {passage} {passage} end"]
    assert collect_sorted_by_id(
        collapse_periodic_runs(documents(spark, texts)), "runs", "collapsed_text"
    ) == [
        ([(0, 300_000, 1)], "la"),
        ([(1, 210_000, 70_000)], f"start {passage} end"),
    ]
    assert "Exchange" not in physical_plan(
        collapse_periodic_runs(spark.range(9).selectExpr("'a' || id AS text"))
    )


def test_suffix_array_range_successors_match_linear_scan():
    rng = np.random.default_rng(5)
    symbols = [-1, *rng.integers(0, 2, 254).tolist(), -2]
    suffixes = SuffixIndex(np.array(symbols)).suffixes
    assert suffixes.tolist() == sorted(range(256), key=lambda start: symbols[start:])
    bounds = np.sort(rng.integers(0, 257, (2, 500)), axis=0)
    min_values = rng.integers(0, 300, 500)
    expected = [
        min(
            (position for position in suffixes[start:end] if position >= min_value),
            default=-1,
        )
        for start, end, min_value in zip(*bounds, min_values)
    ]
    assert WaveletTree(suffixes).successor(bounds, min_values).tolist() == expected
