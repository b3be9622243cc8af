"""Corpus operators configured with production settings, each exposed as a function of ``(spark, data_dir)``.

``data_dir`` contains the ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` tables. Where
an operator outputs text, its plan returns digests instead, so results are cheap to store and compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightbook.llm import (
    decontamination,
    exact_dedup,
    html_text,
    language,
    mixing,
    near_dedup,
    toxicity,
)
from nightbook.llm.nearest_neighbours import build_vector_index, find_nearest_neighbours
from nightbook.llm.substring_dedup import remove_repeated_words
from nightbook.llm.suffix_dedup import remove_repeated_bytes
from nightbook.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from nightbook.sources.tables import table_path

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def plan_production_mix(docs: DataFrame) -> DataFrame:
    """Run ``plan_mix`` with the production weights, budget and epoch limit."""
    return mixing.plan_mix(
        docs,
        mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        MIX_BUDGET,
        MAX_EPOCHS,
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with the same text, using the older half as the indexed history."""
    docs = read_corpus_table(spark, data_dir, "documents")
    marked = exact_dedup.mark_exact_duplicates(
        docs, exact_dedup.select_older_half(docs)
    )
    return marked.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with evidence. A fifth of the labels is held out for evaluation."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, of=5)
    scored = toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, labels.filter(~held_out))
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "evidence"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the training mix."""
    mix_plan = plan_production_mix(read_corpus_table(spark, data_dir, "documents"))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = html_text.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "template_chars")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language. A third of the documents is held out for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "match_length"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one in its group of near-duplicates."""
    grouped = near_dedup.group_near_copies(
        read_corpus_table(spark, data_dir, "documents")
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, with the rule or rank scores behind the decision."""
    classified = classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word sequences from each document and return counts and a digest of the rest."""
    deduped = remove_repeated_words(read_corpus_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings from each document and return counts and a digest of the rest."""
    deduped = remove_repeated_bytes(read_corpus_table(spark, data_dir, "documents"))
    n_spans = F.size("removed_spans").cast("bigint").alias("n_spans")
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, excluding itself, of each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    neighbours = find_nearest_neighbours(
        embeddings.filter("vec_id % 20 = 0"), build_vector_index(embeddings)
    )
    return neighbours.withColumnRenamed("neighbour_id", "vec_id")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold out of ``of`` folds. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
