"""Detect benchmark contamination in a corpus with a prefix-filtered set join, using only built-in functions.

Each window of a benchmark item is a set of short shingles, ordered by ascending corpus frequency. A document
that contains the window must contain all of them, so the prefix filter needs only the rarest shingle as the
join key (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). That shingle's offset
in the window gives a candidate start position, which is kept if the whole window fits within the document.
Each candidate is then verified by comparing the document's words at that position with the window's.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightbook.llm.frames import (
    ROW_KEY_COLUMNS,
    ascii_lower,
    attach,
    select_keyed_texts,
    null_to_empty,
    row_key,
    checkpoint,
    checkpoint_result,
)

# Uses named character classes, which the JVM matches several times faster than a list of ranges.
_WORD_SEPARATOR_PATTERN = r"[\p{ASCII}&&\P{Alnum}]+"
_SHINGLE_WORDS = 3


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 13,
    threshold_percent: int = 5,
    max_broadcast_rows: int = 2_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated`` to every document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A window is
    ``window`` consecutive words of an item, or all words of a shorter one. ``n_hit`` counts the words
    covered by any matching window; ``hit_spans`` gives their zero-based ``start`` and ``end`` offsets.
    ``item_ids`` lists the matched items, sorted as strings. A document is contaminated if it has hits
    and they cover at least ``threshold_percent`` of its words.

    Null texts have no words. Duplicate items count once, an item with a null id produces hits but is not
    listed, and duplicate documents get the same result. The corpus is shuffled only if the benchmark has
    more than ``max_broadcast_rows`` distinct shingles, or to join a large result back.
    Each text is loaded in full by a single task, using memory proportional to its word count.
    """

    def compute_hits() -> DataFrame:
        items_df = benchmark_df.select(
            F.col(item_col).cast("string"), item_text_col
        ).toDF("item", "text")
        windows_df = checkpoint(_build_item_windows(items_df, window))
        return _find_hits(
            select_keyed_texts(docs_df, id_col, text_col),
            windows_df,
            max_broadcast_rows,
        )

    def build_result(hits: Column) -> Column:
        n_words = F.size(_words(null_to_empty(text_col))).cast("bigint")
        spans = F.coalesce(hits["spans"], F.array())
        n_hit = F.zeroifnull(hits["n_hit"])
        return F.struct(
            n_words.alias("n_words"),
            n_hit.alias("n_hit"),
            spans.alias("hit_spans"),
            F.coalesce(hits["items"], F.array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= threshold_percent * hits["n_words"])).alias(
                "contaminated"
            ),
        )

    return attach(
        docs_df,
        row_key(id_col, text_col),
        checkpoint_result(docs_df.sparkSession, compute_hits),
        build_result,
    )


def _words(text: Column | str) -> Column:
    return F.array_remove(F.split(text, _WORD_SEPARATOR_PATTERN), "")


def _hash_shingle(position: Column, width: Column) -> Column:
    """Hash ``width`` consecutive ``words`` starting at ``position``.

    Full lower-casing is faster than ASCII-only lower-casing and can only add candidates.
    """
    words = (
        F.when(width > offset, F.lower(F.get("words", position + offset)))
        for offset in range(_SHINGLE_WORDS)
    )
    return F.xxhash64(*words)


def _normalise_passage(words: Column) -> Column:
    return ascii_lower(F.array_join(words, " ")).alias("passage")


def _build_item_windows(items_df: DataFrame, window: int) -> DataFrame:
    """Return the distinct windows of each item as ``words``, with their ``length`` and shingle ``width``."""
    items_df = items_df.select("item", _words("text").alias("words")).filter(
        F.size("words") > 0
    )
    starts = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    )
    windows_df = items_df.withColumn("start", starts).select(
        "item", F.slice("words", "start", window).alias("words")
    )
    length = F.size("words")
    return windows_df.distinct().withColumns(
        {"length": length, "width": F.least(length, F.lit(_SHINGLE_WORDS))}
    )


def _explode_shingles(df: DataFrame) -> DataFrame:
    """Return one row per ``shingle`` of ``width`` consecutive ``words``, with its position in ``place``."""
    last_position = F.size("words") - F.col("width")
    positions_df = df.withColumn(
        "place",
        F.explode(F.when(last_position >= 0, F.sequence(F.lit(0), last_position))),
    )
    return positions_df.withColumn(
        "shingle", _hash_shingle(F.col("place"), F.col("width"))
    )


def _select_prefix_shingles(
    window_shingles_df: DataFrame, frequencies_df: DataFrame
) -> DataFrame:
    """Return the rarest shingle of each window, collecting its ``offset`` and the window ``length`` in ``uses``.

    A window whose rarest shingle is absent from the corpus cannot match and is dropped.
    """
    counted_df = window_shingles_df.join(frequencies_df, "shingle", "left").fillna(
        {"count": 0}
    )
    rarest_df = counted_df.groupBy("words", "length").agg(
        F.min(F.struct("count", "shingle", "place")).alias("first")
    )
    alignment = F.struct(F.col("first.place").alias("offset"), "length")
    by_shingle = rarest_df.filter("first.count > 0").groupBy(
        F.col("first.shingle").alias("shingle")
    )
    return by_shingle.agg(F.collect_set(alignment).alias("uses"))


def _find_hits(
    texts_df: DataFrame, windows_df: DataFrame, max_broadcast_rows: int
) -> DataFrame:
    window_shingles_df = _explode_shingles(windows_df)
    vocabulary_df = checkpoint(window_shingles_df.select("shingle", "width").distinct())
    vocabulary_size, widths = vocabulary_df.agg(
        F.count("*"), F.collect_set("width")
    ).first()
    use_broadcast = vocabulary_size <= max_broadcast_rows

    words_df = texts_df.select(
        *ROW_KEY_COLUMNS, _words("text").alias("words")
    ).withColumn("n_words", F.size("words"))
    shingles_df = _explode_shingles(
        words_df.withColumn("width", F.explode(F.lit(widths).cast("array<int>")))
    )
    to_count_df = (
        shingles_df.join(F.broadcast(vocabulary_df), "shingle", "semi")
        if use_broadcast
        else shingles_df
    )
    prefixes_df = checkpoint(
        _select_prefix_shingles(
            window_shingles_df, to_count_df.groupBy("shingle").count()
        )
    )
    prefixes_df = prefixes_df.hint("broadcast" if use_broadcast else "merge")

    # Keep the words array only for a broadcast join. A shuffle would copy the full array with every shingle.
    probe_df = shingles_df if use_broadcast else shingles_df.drop("words")
    candidates_df = probe_df.join(prefixes_df, "shingle").select("*", F.inline("uses"))
    candidates_df = candidates_df.withColumn("start", F.col("place") - F.col("offset"))
    candidates_df = candidates_df.filter("start >= 0 AND start + length <= n_words")
    if not use_broadcast:
        candidates_df = candidates_df.drop("n_words").join(
            words_df.dropDuplicates(ROW_KEY_COLUMNS).hint("merge"), ROW_KEY_COLUMNS
        )
    passage = _normalise_passage(F.slice("words", F.col("start") + 1, "length"))
    candidates_df = checkpoint(
        candidates_df.select(*ROW_KEY_COLUMNS, "n_words", "start", "length", passage)
    )
    return _verify_and_aggregate_hits(
        candidates_df, windows_df.select("item", _normalise_passage(F.col("words")))
    )


def _verify_and_aggregate_hits(
    candidates_df: DataFrame, windows_df: DataFrame
) -> DataFrame:
    """Keep the candidates that exactly match a window, and aggregate their spans and item ids per document."""
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    by_document = candidates_df.join(
        checkpoint(windows_df.select("passage").distinct()), "passage"
    ).groupBy(*ROW_KEY_COLUMNS)
    spans_df = by_document.agg(
        F.max("n_words").cast("bigint").alias("n_words"),
        F.collect_set(span).alias("spans"),
    )
    spans_df = _merge_spans(spans_df)
    n_hit = F.aggregate(
        "spans", F.lit(0).cast("bigint"), lambda acc, x: acc + x["end"] - x["start"]
    )
    matched_df = (
        candidates_df.select(*ROW_KEY_COLUMNS, "passage")
        .distinct()
        .join(windows_df, "passage")
    )
    items_df = matched_df.groupBy(*ROW_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )
    return spans_df.withColumn("n_hit", n_hit).join(items_df, ROW_KEY_COLUMNS)


def _merge_spans(df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``spans``.

    With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    """
    df = df.withColumns(
        {"starts": F.sort_array("spans.start"), "ends": F.sort_array("spans.end")}
    )
    merged_starts = F.filter(
        "starts", lambda start, i: (i == 0) | (start > F.get("ends", i - 1))
    )
    merged_ends = F.filter(
        "ends",
        lambda end, i: (i == F.size("ends") - 1) | (end < F.get("starts", i + 1)),
    )
    merged_spans = F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return df.withColumn("spans", merged_spans).drop("starts", "ends")
