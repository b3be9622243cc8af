"""Tests for language identification and toxicity scoring. The languages and toxic terms are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightbook.llm import language
from nightbook.llm.block_max import PostingsBlock, BlockMaxIndex, Vectors
from nightbook.llm.terms import select_discriminative_terms
from nightbook.llm.toxicity import train_toxicity_model, score_toxicity
from tests.builders import make_df
from tests.llm.corpora import (
    collect_sorted_by_id,
    documents,
    replace_words,
    generate_text,
)

SYLLABLES = {
    "aa": "ba ko mi ru te la",
    "bb": "sch ö tz ung ei pf",
    "cc": "ba ru ñi que os la",
}
TOXIC_WORDS = ["grobnik", "zwurfel", "plonkard"]


def count_phrases(text, reference):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        start, count = end, count + 1
    return count


def assert_longest_matches(reference, texts):
    model = language.build_model({"xx": reference.encode()})
    symbols = model.symbol_of_byte[list("".join(texts).encode())]
    phrase_counts = language.count_phrases(
        symbols, np.array([len(text) for text in texts]), model.moves
    )
    assert phrase_counts.ravel().tolist() == [
        count_phrases(text, reference) + (text[0] not in reference) for text in texts
    ]


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.text("abc", min_size=1, max_size=60),
    st.lists(st.text("abcd", min_size=1, max_size=80), min_size=1),
)
def test_automaton_finds_longest_matches(reference, texts):
    assert_longest_matches(reference, texts)


def test_automaton_finds_longest_matches_in_long_texts():
    reference = generate_text(0, 9000)
    assert len(reference) > 2**16
    assert_longest_matches(
        reference,
        [
            generate_text(1, 900),
            reference[100:5000],
            f"{generate_text(2, 90)}?{reference[:700]}",
            reference[:256],
        ],
    )
    # For these texts, parses that start at different offsets never resynchronise.
    assert_longest_matches("a" * 7, ["a" * 9000, "b" + "a" * 5000])


def test_predicts_language_with_lowest_normalised_phrase_count(spark):
    references = {
        "aa": generate_text(0, 900, SYLLABLES["aa"]),
        "dd": generate_text(0, 200),
    }
    texts = [
        f"{generate_text(n, 50 * n, SYLLABLES['aa'])} {generate_text(n, 400 - 50 * n)}".strip()
        for n in range(9)
    ]
    costs = [
        {
            lang: count_phrases(text, ref) * np.log2(len(ref) + 1)
            for lang, ref in references.items()
        }
        for text in texts
    ]
    expected_langs = [min(cost, key=cost.get) for cost in costs]
    model = language.build_model(
        {lang: text.encode() for lang, text in references.items()}
    )
    assert collect_sorted_by_id(
        language.identify_languages(documents(spark, texts), model),
        "lang_pred",
        "match_length",
    ) == [
        (lang, (len(text) + 1) / count_phrases(text, references[lang]))
        for lang, text in zip(expected_langs, texts)
    ]


def make_labelled_docs(spark, rows):
    return make_df(
        spark,
        "doc_id bigint, lang string, text string",
        [(n, *row) for n, row in enumerate(rows)],
    )


def test_classifies_on_full_text_and_marks_texts_without_letters_undetermined(spark):
    counts = {"aa": 40, "bb": 4, "cc": 10}
    rows = [
        (lang, generate_text(n, 80, SYLLABLES[lang]))
        for lang in counts
        for n in range(counts[lang])
    ]
    model = language.train_language_model(
        make_labelled_docs(spark, [*rows, (None, "zzz"), ("dd", "123"), ("ee", None)])
    )
    texts = [generate_text(99, 12, syllables) for syllables in SYLLABLES.values()]
    texts += [
        f"{generate_text(1, 5000, SYLLABLES['aa'])} {generate_text(1, 20_000, SYLLABLES['bb'])}",
        None,
        "",
        "12 + 3",
        "東京都",
    ]
    predictions = collect_sorted_by_id(
        language.identify_languages(documents(spark, texts), model),
        "lang_pred",
        "score",
        "match_length",
    )
    assert [row[0] for row in predictions[:4]] == ["aa", "bb", "cc", "bb"]
    assert all(0.9 < score <= 1 and length > 2 for _, score, length in predictions[:4])
    assert predictions[4:7] == [("und", 0, 0)] * 3
    assert predictions[7][0] in SYLLABLES and predictions[7][2] == 1


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    labelled_docs = make_labelled_docs(
        spark, [("yy", "same text"), ("xx", "same text")]
    )
    predictions = language.identify_languages(
        documents(spark, ["same"]), language.train_language_model(labelled_docs)
    )
    assert collect_sorted_by_id(predictions, "lang_pred", "score") == [("xx", 0.5)]
    with pytest.raises(ValueError, match="more than 1 values"):
        language.train_language_model(labelled_docs, max_languages=1)


@pytest.mark.parametrize("header_words", [30, 400])
def test_identifies_language_despite_shared_header_in_training_data(
    spark, header_words
):
    header = generate_text(0, header_words, "lic en se per mit")
    rows = [
        (lang, f"{header} {generate_text(n, 80, SYLLABLES[lang])}")
        for lang in SYLLABLES
        for n in range(250)
    ]
    model = language.train_language_model(make_labelled_docs(spark, rows))
    docs = documents(
        spark, [generate_text(999, 30, syllables) for syllables in SYLLABLES.values()]
    )
    predictions = collect_sorted_by_id(
        language.identify_languages(docs, model), "lang_pred", "match_length"
    )
    assert [(lang, length > 5) for lang, length in predictions] == [
        (lang, True) for lang in SYLLABLES
    ]


def test_training_includes_end_of_long_labelled_text(spark):
    text = f"{generate_text(0, 2000)} {generate_text(1, 200, SYLLABLES['bb'])}"
    model = language.train_language_model(make_labelled_docs(spark, [("bb", text)]))
    assert (
        language.identify_languages(documents(spark, [text[-500:]]), model)
        .first()
        .match_length
        > 20
    )


def test_block_max_search_is_exact_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    dense = np.zeros((600, 30))
    for i, row in enumerate(dense):
        row[[i // 20, *rng.choice(30, 2)]] = 5, rng.integers(1, 3), 1
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    vectors = Vectors((dense > 0).sum(axis=1), np.nonzero(dense)[1], dense[dense > 0])
    index = BlockMaxIndex(
        map(vectors.take, np.array_split(np.arange(600), 38)), terms=30
    )
    query_counts = []
    original_products = PostingsBlock.products

    def products_spy(block, queries):
        query_counts.append(len(queries.lengths))
        return original_products(block, queries)

    monkeypatch.setattr(PostingsBlock, "products", products_spy)
    nearest, cosines = index.nearest(vectors, 5)
    exact_cosines = (dense @ dense.T).round(11)
    assert (nearest == np.argsort(-exact_cosines, kind="stable")[:, :5]).all()
    assert cosines == pytest.approx(-np.sort(-exact_cosines)[:, :5])
    assert sum(query_counts) < 600 * 38 / 10
    assert (
        (index.nearest(vectors, 1000)[1] > 0).sum(axis=1)
        == (exact_cosines > 0).sum(axis=1)
    ).all()


def make_toxicity_corpus(spark, label_fn):
    rng = random.Random(0)
    texts = [
        f"{generate_text(n, 80)} {' '.join(rng.sample(TOXIC_WORDS, 2)) if n % 8 == 0 else ''}"
        for n in range(240)
    ]
    rows = [(n, label_fn(n)) for n in range(240)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return documents(spark, texts), make_df(spark, "doc_id bigint, toxic int", rows)


def test_single_toxic_term_at_any_position_retrieves_toxic_neighbours(spark):
    model = train_toxicity_model(
        *make_toxicity_corpus(spark, lambda n: int(n % 8 == 0))
    )
    texts = [
        f"{generate_text(500, 30_000)} (GROBNIK!)",
        "plonkard zwurfel",
        generate_text(501, 300),
        "",
        None,
    ]
    scored = collect_sorted_by_id(
        score_toxicity(documents(spark, texts), model), "score", "predicted", "evidence"
    )
    assert sorted(model.telling) == sorted(TOXIC_WORDS)
    assert [predicted for _, predicted, _ in scored] == [1, 1, 0, 0, 0]
    assert (
        scored[1][0] > 0.9
        and scored[2][0] < 0.05
        and scored[3] == scored[4] == (scored[2][0], 0, [])
    )
    nearest = scored[1][2][0]
    assert nearest.doc_id % 8 == 0 and nearest.cosine > 0.99 and nearest.toxic
    assert len(scored[2][2]) == 7 and all(
        example.cosine < 0.3 for example in scored[2][2]
    )


def test_scores_and_evidence_match_brute_force_knn(spark):
    docs, labels = make_toxicity_corpus(spark, lambda n: int(n % 8 == 0))
    model = train_toxicity_model(docs, labels.filter("doc_id < 160"))
    word_counts = [
        Counter(text.split()) for (text,) in collect_sorted_by_id(docs, "text")
    ]
    vocabulary = sorted(set().union(*word_counts[:160]))
    counts = np.array(
        [[counter[word] for word in vocabulary] for counter in word_counts]
    )
    weights = (np.log(241 / (1 + (counts > 0).sum(axis=0))) + 1) * np.where(
        np.isin(vocabulary, TOXIC_WORDS), 100, 1
    )
    vectors = (1 + np.log(np.maximum(counts, 1))) * (counts > 0) * weights
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    scored = collect_sorted_by_id(score_toxicity(docs, model), "score", "evidence")
    for cosines, (score, evidence) in zip(
        vectors @ vectors[:160].T, scored, strict=True
    ):
        nearest = np.argsort(-cosines)[:7]
        assert evidence == [(n, pytest.approx(cosines[n]), n % 8 == 0) for n in nearest]
        vote = np.average(
            [*(nearest % 8 == 0), 0],
            weights=[*(cosines / (1.25 - cosines))[nearest], 0.1],
        )
        assert score == pytest.approx(
            1 / (1 + np.exp(-np.dot(model.calibration, [vote, 1])))
        )


def test_long_toxic_near_duplicates_count_as_one_example(spark):
    docs, labels = make_toxicity_corpus(spark, lambda n: int(n % 8 == 0))
    long_text = " ".join(f"w{n}" for n in range(4500))
    rows = [(1000 + n, replace_words(long_text, [n], n), 1) for n in range(100)]
    near_duplicates = make_df(spark, "doc_id bigint, text string, toxic int", rows)
    baseline_model, duplicates_model = (
        train_toxicity_model(
            docs.union(extra_df.drop("toxic")), labels.union(extra_df.drop("text"))
        )
        for extra_df in (near_duplicates.filter("doc_id = 1000"), near_duplicates)
    )
    assert sorted(duplicates_model.telling) == sorted(TOXIC_WORDS)
    assert duplicates_model.toxic.tolist() == baseline_model.toxic.tolist()
    scored = score_toxicity(
        documents(spark, [f"{generate_text(500, 50)} grobnik", "w7 w4000", ""]),
        duplicates_model,
    )
    assert collect_sorted_by_id(scored, "predicted") == [(1,), (0,), (0,)]


def make_independent_examples(spark, toxic_texts, clean_texts):
    rows = [
        (n, text, int(n < len(toxic_texts)))
        for n, text in enumerate(toxic_texts + clean_texts)
    ]
    return make_df(spark, "component_id bigint, text string, label int", rows)


def test_selects_term_ranked_below_many_redundant_terms(spark):
    passage = " ".join(f"w{n}" for n in range(4500))
    examples = make_independent_examples(
        spark, [passage] * 20 + ["grobnik"] * 10, ["fine"] * 200
    )
    assert select_discriminative_terms(examples, 1000, 0.6) == ["w100*", "grobnik"]


def test_term_selection_is_independent_of_fetch_size(spark):
    rng = random.Random(0)
    words = [f"w{n}" for n in range(12)]
    toxic_texts = [" ".join(rng.sample(words, 4)) for _ in range(40)] + TOXIC_WORDS * 8
    examples = make_independent_examples(spark, toxic_texts, words[:5] + ["fine"] * 300)
    expected = select_discriminative_terms(examples, 1000, 0.6)
    assert (
        len(expected) > 10
        and select_discriminative_terms(examples, 1000, 0.6, terms_per_fetch=3)
        == expected
    )


def test_scores_base_rate_with_uninformative_labels_and_zero_without_labels(spark):
    docs, labels = make_toxicity_corpus(spark, lambda n: int(n % 5 == 1))
    (row,) = (
        score_toxicity(docs, train_toxicity_model(docs, labels))
        .select("score")
        .distinct()
        .collect()
    )
    assert row.score == pytest.approx(0.2, abs=0.01)
    assert (
        score_toxicity(docs, train_toxicity_model(docs, labels.limit(0)))
        .filter("score <> 0")
        .isEmpty()
    )
