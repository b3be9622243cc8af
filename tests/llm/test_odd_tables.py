"""Test every operator on empty tables, edge-case rows and conflicting column names."""

import pytest
from pyspark.sql import functions as F

from nightbook.llm import language, mixing, toxicity
from nightbook.llm.decontamination import find_contamination
from nightbook.llm.exact_dedup import mark_exact_duplicates, select_older_half
from nightbook.llm.html_text import extract_main_text
from nightbook.llm.near_dedup import group_near_copies
from nightbook.llm.periodic_runs import collapse_periodic_runs
from nightbook.llm.plans import URL_RULES
from nightbook.llm.substring_dedup import remove_repeated_words
from nightbook.llm.suffix_dedup import remove_repeated_bytes
from nightbook.llm.url_filter import classify_urls
from tests.builders import make_df
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted_by_id, generate_text

# Each entry is (operator, one of its output columns, that column's expected value for an all-null row).
OPERATORS = {
    "copies": (
        lambda docs: mark_exact_duplicates(docs, select_older_half(docs)),
        "group_size",
        3,
    ),
    "toxicity": (
        lambda docs: toxicity.score_toxicity(
            docs, toxicity.train_toxicity_model(docs, docs)
        ),
        "predicted",
        0,
    ),
    "mix": (
        lambda docs: mixing.plan_mix(
            docs, mixing.assign_round_robin_weights(docs, [2, 1])
        ),
        "taken",
        0,
    ),
    "main text": (extract_main_text, "text", ""),
    "language": (
        lambda docs: language.identify_languages(
            docs, language.train_language_model(docs)
        ),
        "lang_pred",
        "und",
    ),
    "near copies": (group_near_copies, "kept", True),
    "urls": (lambda docs: classify_urls(docs, URL_RULES), "verdict", "allow"),
    "contamination": (
        lambda docs: find_contamination(
            docs, docs.filter("row < 9"), item_col="doc_id"
        ),
        "n_hit",
        0,
    ),
    "words": (remove_repeated_words, "kept_text", ""),
    "bytes": (remove_repeated_bytes, "kept_bytes", b""),
    "runs": (collapse_periodic_runs, "runs", []),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc tag id _doc _TAG _found _fields _salt _pieces key found count words variant node".split()


def make_edge_case_table(spark, empty):
    texts = [
        (None, None),
        *enumerate(EDGE_CASE_TEXTS),
        (7, generate_text(1, 60)),
        (7, generate_text(1, 60)),
        (7, generate_text(2, 60)),
    ]
    texts += [
        (None, generate_text(1, 60)),
        (-(2**63), generate_text(3, 60)),
        (2**63 - 1, generate_text(4, 200_000)),
    ]
    rows = (
        []
        if empty
        else [(row_index, *document) for row_index, document in enumerate(texts)]
    )
    text = F.col("text")
    extra_columns = {
        "lang": "xx",
        "source": "web",
        "toxic": F.expr("int(row > 10)"),
        "url": "http://a.org/",
        "html": text,
    }
    docs = make_df(spark, "row int, doc_id bigint, text string", rows)
    docs = docs.withColumns(
        {name: F.when(text.isNotNull(), value) for name, value in extra_columns.items()}
    )
    return docs.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    operator, output_col, _ = OPERATORS[name]
    assert (
        operator(make_edge_case_table(spark, empty=True)).select(output_col).collect()
        == []
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("name", OPERATORS)
def test_edge_case_rows_map_one_to_one_and_preserve_other_columns(spark, name):
    operator, output_col, expected_for_nulls = OPERATORS[name]
    docs = make_edge_case_table(spark, empty=False)
    result_df = operator(
        docs if output_col == "text" else docs.withColumn(output_col, F.lit("stale"))
    )
    assert (
        len(result_df.columns) == len(set(result_df.columns))
        and result_df.columns[: len(docs.columns)] == docs.columns
    )
    rows = collect_sorted_by_id(
        result_df, "row", output_col, *CONFLICTING_COLUMNS, id_col="row"
    )
    assert [row[0] for row in rows] == list(range(13))
    assert rows[0][1] == expected_for_nulls
    assert all(
        row[1] not in (None, "stale") and list(row[2:]) == CONFLICTING_COLUMNS
        for row in rows
    )
