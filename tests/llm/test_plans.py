"""Validate the plans on the sample tables using reference SQL, brute force or held-out accuracy."""

import hashlib
import html
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from nightbook.llm import plans, plans_sql
from nightbook.llm.html_text import extract_main_text, find_templates
from tests.builders import values
from tests.comparison import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpora import collect_sorted_by_id


def column(sample_dir, table_name, column_name):
    table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0])[column_name].to_pylist()


@pytest.mark.parametrize(
    "name", ["exact_copies", "near_copies", "contamination", "repeated_words"]
)
def test_plan_matches_reference_sql(spark, sample_dir, name):
    assert_matches_sql(
        getattr(plans, name)(spark, sample_dir),
        getattr(plans_sql, name.upper()),
        sample_dir,
    )


def test_repeated_bytes_match_brute_force(spark, sample_dir):
    expected = brute_force.without_repeated_bytes(
        column(sample_dir, "documents", "text"), 200
    )
    assert collect_sorted_by_id(
        plans.repeated_bytes(spark, sample_dir),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ) == [
        (n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for n_bytes, n_removed, spans, kept_bytes in expected
    ]


def article_texts(data_dir):
    pages = column(data_dir, "pages", "html")
    articles = (re.search("(?s)<article>(.*)</article>", page)[1] for page in pages)
    return [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]


def test_templates_extract_articles_without_semantic_markup(spark, data_root):
    strip_labels_expr = "regexp_replace(replace(html, ' class=\"ad\"', ''), '(</?)(nav|article|footer)>', '$1div>')"
    pages = plans.read_corpus_table(spark, f"{data_root}/sf0.1", "pages")
    pages = pages.withColumn("html", F.expr(strip_labels_expr))
    expected = article_texts(f"{data_root}/sf0.1")
    templates = find_templates(pages)

    def compute_accuracy(templates_df):
        actual = collect_sorted_by_id(
            extract_main_text(pages, templates_df), "text", id_col="page_id"
        )
        return sum(
            text == expected_text for (text,), expected_text in zip(actual, expected)
        ) / len(expected)

    assert (
        compute_accuracy(templates) > 0.98
        and compute_accuracy(templates.limit(0)) < 0.01
    )


def test_page_texts_match_article_texts(spark, sample_dir):
    expected = article_texts(sample_dir)
    extracted_df = plans.page_texts(spark, sample_dir)
    assert collect_sorted_by_id(extracted_df, "text", "n_chars", id_col="page_id") == [
        (text, len(text)) for text in expected
    ]


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir):
    docs = plans.read_corpus_table(spark, sample_dir, "documents")
    held_out = (
        plans.languages(spark, sample_dir).filter("held_out").join(docs, "doc_id")
    )
    assert held_out.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97


def test_toxicity_scores_are_accurate_and_calibrated_on_held_out_documents(
    spark, data_root
):
    labels = plans.read_corpus_table(spark, f"{data_root}/sf0.1", "labels")
    held_out = (
        plans.toxicity_scores(spark, f"{data_root}/sf0.1")
        .filter("held_out")
        .join(labels, "doc_id")
    )
    recall, precision, brier_score = held_out.selectExpr(
        "sum(predicted * toxic) / sum(toxic)",
        "sum(predicted * toxic) / sum(predicted)",
        "avg(pow(score - toxic, 2))",
    ).first()
    # About 1 in 16 toxic texts in this sample has no abusive word left, so no model could detect it.
    assert recall > 0.9 and precision > 0.95 and brier_score < 0.015


def test_mix_uses_full_budget_and_meets_source_targets(spark, sample_dir):
    by_source = plans.source_mix(spark, sample_dir).groupBy(
        "source", "source_size", "target"
    )
    totals = values(
        by_source.agg({"taken": "sum", "size": "max"}),
        "source_size",
        "target",
        "sum(taken)",
        "max(size)",
    )
    assert sum(row[1] for row in totals) == pytest.approx(
        1.5 * sum(row[0] for row in totals)
    )
    for source_size, target, sampled_size, max_doc_size in totals:
        assert (
            target <= 2 * source_size and abs(sampled_size - target) <= max_doc_size / 2
        )
