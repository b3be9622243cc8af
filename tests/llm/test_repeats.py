"""Test word- and byte-level substring deduplication against a brute-force count of every window."""

import random

import numpy as np
import pyarrow as pa
import pytest

from nightbook.llm import arrays, super_kmers
from nightbook.llm.substring_dedup import remove_repeated_words
from nightbook.llm.suffix_dedup import remove_repeated_bytes
from nightbook.llm.super_kmers import ByteSequence, MinimiserScheme, WordSequence
from tests.builders import make_df, values
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_words,
    generate_text,
)


def assert_words_match(spark, texts, window):
    deduped_df = remove_repeated_words(documents(spark, texts), window)
    expected = brute_force.without_repeated_words(texts, window)
    assert (
        collect_sorted_by_id(
            deduped_df, "n_words", "n_removed", "removed_spans", "kept_text"
        )
        == expected
    )


def assert_bytes_match(spark, texts, length):
    deduped_df = remove_repeated_bytes(documents(spark, texts), length)
    expected = brute_force.without_repeated_bytes(texts, length)
    assert (
        collect_sorted_by_id(
            deduped_df, "n_bytes", "n_removed", "removed_spans", "kept_bytes"
        )
        == expected
    )


def test_word_repeats_at_window_size_boundary(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 35,
        "b " * 36,
        "c d " * 2000,
        f"{generate_text(9, 40)} gap {generate_text(9, 40)}",
    ]
    for size in (34, 35, 36):
        passage = generate_text(size, size)
        texts += [
            passage,
            f"before{size}\n{passage.replace(' ', '  ')}\tafter{size}",
            passage.upper(),
        ]
    texts += [
        generate_text(7, 20),
        generate_text(8, 20),
        f"{generate_text(7, 20)} {generate_text(8, 20)}",
        generate_text(5, 900),
    ]
    assert_words_match(
        spark,
        [*texts, replace_words(generate_text(5, 900), [0, 100, 135, 171, 899], 1)],
        35,
    )


def test_byte_repeats_at_min_length_boundary(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 200,
        "b" * 201,
        "cd" * 3000,
        f"{generate_text(9, 40)}#{generate_text(9, 40)}",
    ]
    for size in (199, 200, 201):
        passage = generate_text(size, 100)[:size]
        texts += [passage, f"({passage})"]
    texts += [
        f"é{generate_text(6, 50)}é",
        f"©{generate_text(6, 50)}è",
        generate_text(7, 20),
        generate_text(8, 20),
        generate_text(7, 20) + generate_text(8, 20),
    ]
    texts += [
        generate_text(3, 50),
        generate_text(4, 50),
        generate_text(3, 50) + generate_text(4, 50),
        generate_text(5, 900),
    ]
    assert_bytes_match(
        spark, [*texts, replace_words(generate_text(5, 900), range(0, 900, 27), 1)], 200
    )


@pytest.mark.parametrize("crowded", [False, True])
@pytest.mark.parametrize(
    "check, letters, size",
    [(assert_words_match, ("a ", "b "), 15), (assert_bytes_match, "ab", 17)],
)
def test_random_two_letter_texts_match_brute_force(
    spark, monkeypatch, check, letters, size, crowded
):
    if crowded:
        monkeypatch.setattr(super_kmers, "_CROWDED_BETWEEN", (40, 40))
    rng = random.Random(size)
    check(
        spark,
        ["".join(rng.choices(letters, k=rng.randrange(300))) for _ in range(60)],
        size,
    )


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_detects_repeats_regardless_of_null_or_duplicate_ids(spark, remove):
    rows = [
        (0, 1, generate_text(1, 50)),
        (1, 1, generate_text(1, 50)),
        (2, 1, generate_text(2, 50)),
        (3, None, generate_text(3, 50)),
    ]
    rows += [(4, None, generate_text(4, 50)), (5, 2, generate_text(4, 50))]
    deduped_df = remove(make_df(spark, "row int, doc_id bigint, text string", rows))
    assert values(deduped_df.filter("n_removed > 0"), "row") == [(0,), (1,), (4,), (5,)]


def test_frequent_phrase_in_many_contexts_does_not_skew_buckets(spark):
    phrase = generate_text(0, 34)
    rows = [(0, 3, f"left{n} {phrase} right{n}".encode()) for n in range(4000)]
    packed_df = super_kmers.pack_super_kmers(
        make_df(spark, "start int, count int, text binary", rows),
        MinimiserScheme(WordSequence, 35, 14),
    )
    assert packed_df.groupBy("bucket").count().agg({"count": "max"}).first()[0] == 1


def test_distinguishes_windows_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        arrays, "window_hashes", lambda symbols, _: np.zeros(len(symbols), np.uint64)
    )
    batch = pa.record_batch({"text": [b"abab", b"bac"], "count": [3, 2]})
    ab, ba, ab_again, ba_again, ac = super_kmers.window_classes(
        batch, MinimiserScheme(ByteSequence, 2, 1)
    )
    assert (ab, ba) == (ab_again, ba_again) and len({ab, ba, ac}) == 3


def test_chunks_do_not_split_groups_that_span_batches():
    keys = [1, 1, 1, 2, 3, 3, 3, 3, 3, 4]
    batches = pa.table({"key": keys, "size": [1] * len(keys)}).to_batches(
        max_chunksize=2
    )
    chunk_keys = [
        chunk["key"].to_pylist()
        for chunk in arrays.iter_group_chunks(batches, "key", "size", 2)
    ]
    assert chunk_keys == [[1, 1, 1], [2, 3, 3, 3, 3, 3], [4]]
