"""Build a training mix from raw documents: filter by language, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and
processes the full output of the previous stage. Filter stages preserve all input columns, including extra
ones. Empty input produces empty output. Each text is processed whole by a single task, regardless of its
length; see the individual operators for memory requirements.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightbook.llm import decontamination, exact_dedup, language, mixing, near_dedup
from nightbook.llm.frames import checkpoint_result
from nightbook.llm.plans import plan_production_mix, read_corpus_table

log = logging.getLogger(__name__)

# Below this mean match length, almost none of a text's byte bigrams occur in any known language.
MIN_MATCH_LENGTH = 1.5


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: language.LanguageModel | None = None,
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the ``model``'s languages.

    By default the model is trained on the ``lang`` labels. If it has no languages, language detection is
    skipped: a warning is logged and every text containing a letter is kept.
    """
    model = model or language.train_language_model(docs)
    if not model.languages:
        log.warning("no language is known, so only texts without a letter are dropped")
        return docs.filter(F.col("text").rlike(language.LETTER_PATTERN))
    predictions = language.identify_languages(_select_with_row_struct(docs), model)
    is_known = (F.col("lang_pred") != language.UNDETERMINED) & (
        F.col("match_length") >= MIN_MATCH_LENGTH
    )
    return predictions.filter(is_known).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id. Identical rows are also reduced to one.

    Null and empty texts are treated as equal, so only one of them is kept. Null ids sort last.
    """
    return (
        exact_dedup.mark_exact_duplicates(
            _select_with_row_struct(docs), exact_dedup.select_older_half(docs)
        )
        .filter("kept")
        .select("row.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and all documents with no words."""
    return (
        near_dedup.group_near_copies(_select_with_row_struct(docs))
        .filter("chosen")
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps the ``benchmark`` table by 5% or more. Null texts are kept."""
    flagged_docs = decontamination.find_contamination(
        _select_with_row_struct(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_docs.filter("NOT contaminated").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of each document, with its ``epoch``. Texts with no words are dropped."""
    mixed = mixing.repeat_documents(
        plan_production_mix(_select_with_row_struct(docs, "source"))
    )
    return mixed.select(
        F.col("row").withField("epoch", F.col("epoch")).alias("row")
    ).select("row.*")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Each stage's output is checkpointed to the shared directory and deleted once the next one is written.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_corpus_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return checkpoint_result(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def _select_with_row_struct(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's inputs plus a ``row`` struct, so output columns cannot overwrite the originals."""
    return docs.select("doc_id", "text", *extra_cols, F.struct("*").alias("row"))
