"""Exact deduplication against historical documents indexed by a minimal perfect hash.

Each hash slot stores the full digest of a distinct historical text and the row key of its canonical
record. New digests are looked up in this index, and a hit counts only if the text matches the canonical
record byte for byte. All other texts are grouped among themselves, also by their bytes. A unique digest
needs no verification, so only the texts of candidate duplicates are compared.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightbook.llm.frames import (
    ROW_KEY_COLUMNS,
    attach,
    first_row_by_id,
    is_first_per_row_key,
    select_keyed_texts,
    row_key,
    checkpoint,
    checkpoint_result,
)
from nightbook.llm.perfect_hash import DigestIndex, build_index, probe_index
from nightbook.operators.joins import join_lookup

DigestFunction = Callable[[Column], Column]

# Matches any whitespace run except a single space, where the replacement would be a no-op.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]++|(?<!\x20))"
_MERGE_TASK_COUNT = 32


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace in ``text`` to a single space."""
    return F.regexp_replace(text, _WHITESPACE_PATTERN, " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def build_history_index(
    history: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: DigestFunction = sha256,
) -> DigestIndex:
    """Index the distinct texts of ``history``, using the row with the smallest id as the canonical record."""
    by_digest = select_keyed_texts(history, id_col, text_col).groupBy(
        digest(normalise_whitespace("text")).alias("digest")
    )
    canonical_df = (
        by_digest.agg(first_row_by_id().alias("winner"))
        .select("digest", "winner.*")
        .drop("unnamed")
    )
    return build_index(checkpoint(canonical_df))


def mark_exact_duplicates(
    docs: DataFrame,
    history: DataFrame,
    index: DigestIndex | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: DigestFunction = sha256,
) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``digest`` to every document.

    Texts are compared after ``normalise_whitespace``, with null treated as empty. If the text exists in
    ``history``, its canonical record is kept; otherwise the row with the smallest id is. ``history`` may
    overlap ``docs``, and ``index`` is its ``build_history_index`` result from an earlier run.
    ``group_size`` counts only rows of ``docs``. Null ids sort last, and among rows that tie on text and id
    exactly one is kept. Each text must fit in a single task's memory, at a few times its size.
    """

    def build_results() -> DataFrame:
        history_index = index or build_history_index(history, id_col, text_col, digest)
        texts, history_texts = (
            select_keyed_texts(df, id_col, text_col) for df in (docs, history)
        )
        return _resolve_duplicates(texts, history_texts, history_index, digest)

    def break_ties(result: Column) -> Column:
        return result.withField("kept", result["kept"] & is_first_per_row_key(docs))

    return attach(
        docs,
        row_key(id_col, text_col),
        checkpoint_result(docs.sparkSession, build_results),
        break_ties,
    )


def select_older_half(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return documents with an id up to the mean, to serve as history when ids are assigned sequentially."""
    return docs.filter(F.col(id_col) <= F.lit(docs.agg(F.avg(id_col)).first()[0]))


def _resolve_duplicates(
    texts: DataFrame, history: DataFrame, index: DigestIndex, digest: DigestFunction
) -> DataFrame:
    text = F.col("text")
    # Secondary hash that disambiguates digest collisions when results are joined back to their rows.
    variant = F.xxhash64(text).alias("variant")
    normalised = texts.withColumn("text", normalise_whitespace(text))
    fingerprints = checkpoint(
        normalised.groupBy(
            *ROW_KEY_COLUMNS, "id", digest(text).alias("digest"), variant
        ).count()
    )
    digest_groups = checkpoint(
        fingerprints.groupBy("digest").agg(
            F.min("id").alias("id"), F.sum("count").alias("count")
        )
    )
    candidates = probe_index(index, digest_groups).filter(
        "count > 1 OR (slot IS NOT NULL AND NOT slot.id <=> id)"
    )
    candidates = checkpoint(candidates.select("digest", "slot"))

    candidate_keys = join_lookup(
        fingerprints.select(*ROW_KEY_COLUMNS, "digest"),
        candidates.select("digest"),
        ["digest"],
        "semi",
    )
    # Each task emits one row per text. Aggregate in two stages to limit skew from texts present in every task.
    salted_groups = _fetch_normalised_texts(texts, checkpoint(candidate_keys)).groupBy(
        "digest", "text", F.spark_partition_id() % _MERGE_TASK_COUNT
    )
    partial_aggs = salted_groups.agg(
        first_row_by_id().alias("first"), F.count("*").alias("rows")
    ).groupBy("digest", "text")
    text_groups = partial_aggs.agg(
        F.min("first").alias("first"), F.sum("rows").alias("group_size")
    )
    history_keys = candidates.filter("slot IS NOT NULL").select(
        "digest", "slot.doc", "slot.tag"
    )
    canonical_df = _fetch_normalised_texts(history, history_keys).select(
        "digest", "text", F.struct("id").alias("winner")
    )
    verified = text_groups.join(
        checkpoint(canonical_df.distinct()).hint("merge"), ["digest", "text"], "left"
    )
    keep_id = (
        F.when(F.isnull("winner"), F.col("first.id"))
        .otherwise(F.col("winner.id"))
        .alias("keep_id")
    )
    verified = checkpoint(
        verified.select("digest", variant, keep_id, "group_size", "first")
    )

    is_unique = F.isnull("group_size")
    return join_lookup(fingerprints, verified, ["digest", "variant"]).select(
        *ROW_KEY_COLUMNS,
        F.when(is_unique, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_unique | F.expr("id <=> keep_id AND tag = first.tag")).alias("kept"),
        "digest",
    )


def _fetch_normalised_texts(texts: DataFrame, row_keys: DataFrame) -> DataFrame:
    return texts.join(row_keys.hint("merge"), ROW_KEY_COLUMNS).withColumn(
        "text", normalise_whitespace("text")
    )
