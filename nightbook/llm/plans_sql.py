"""DuckDB SQL reference queries for the exact results of ``llm.plans``, independent of the Spark code."""

_WORD = r"'[^\x20\x09-\x0D]+'"
_SPACE = r"'[\x20\x09-\x0D]+'"
_BENCHMARK_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _ascii_lower_sql(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


EXACT_COPIES = f"""
    SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
        doc_id = keep_id AS kept, sha256(normal) AS text_sha256
    FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), {_SPACE}, ' ', 'g') AS normal FROM documents)
    WINDOW equal AS (PARTITION BY normal)
"""

NEAR_COPIES = f"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all({_ascii_lower_sql("text")}, {_WORD}) AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest([array_to_string(words[n : n + 4], ' ')
            FOR n IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
        FROM split WHERE len(words) > 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS MATERIALIZED (
        SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY 1, 2, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS one FROM documents
        UNION SELECT doc_id, other FROM reached JOIN links USING (one))
    SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(one) AS component_id,
        doc_id = component_id AS kept
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY 1
"""

CONTAMINATION = f"""
    WITH items AS (
        SELECT item_id, regexp_extract_all({_ascii_lower_sql("text")}, {_BENCHMARK_WORD}) AS words FROM benchmark),
    windows AS (
        SELECT item_id::VARCHAR AS item, least(len(words), 13) AS width,
            unnest([words[n : n + 12] FOR n IN generate_series(1, greatest(len(words) - 12, 1))]) AS passage
        FROM items WHERE len(words) > 0),
    split AS (
        SELECT doc_id, regexp_extract_all({_ascii_lower_sql("coalesce(text, '')")}, {_BENCHMARK_WORD}) AS words
        FROM documents),
    places AS (
        SELECT doc_id, unnest(generate_series(1, len(words) - width + 1)) AS place,
            unnest([words[n : n + width - 1] FOR n IN generate_series(1, len(words) - width + 1)]) AS passage
        FROM split JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
            string_agg(DISTINCT item, ',' ORDER BY item) AS items
        FROM (SELECT doc_id, item, unnest(range(place, place + width)) AS word
              FROM places JOIN windows USING (passage))
        GROUP BY 1)
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
        sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= n_words, false) AS contaminated
    FROM split LEFT JOIN hits USING (doc_id)
"""

REPEATED_WORDS = f"""
    WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD}) AS words FROM documents),
    repeated AS (
        SELECT doc_id, place FROM (
            SELECT doc_id, unnest(generate_series(1, len(words) - 34)) AS place,
                unnest([array_to_string(words[n : n + 34], ' ')
                    FOR n IN generate_series(1, len(words) - 34)]) AS passage
            FROM split)
        QUALIFY count(*) OVER (PARTITION BY passage) > 1),
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
        FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split)
        ANTI JOIN (SELECT doc_id, unnest(range(place, place + 35)) AS place FROM repeated)
            USING (doc_id, place)
        GROUP BY 1)
    SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
        sha256(coalesce(kept_text, '')) AS kept_sha256
    FROM split LEFT JOIN kept USING (doc_id)
"""
