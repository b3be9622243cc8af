"""Term extraction, term counts and selection of the terms that predict a label.

A term is a lower-cased run of letters and digits, or a stem: its first four to seven characters followed
by an asterisk. Prefix stems match the different forms of a word without language-specific rules.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightbook.llm.arrays import (
    expand_ranges,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    split_words,
    to_struct_array,
    iter_text_chunks,
)
from nightbook.llm.frames import checkpoint

_STEM_LENGTHS = range(4, 8)
# Log-likelihood ratio thresholds: a term's standalone score, and its marginal gain over the selected terms.
_MIN_EVIDENCE, _MIN_GAIN = 9.0, 2.0
# Decay factor applied to an example's weight each time one of its terms is selected.
_EXPLAINED_THRESHOLD = 0.8


def lowercase_text(text: Column | str) -> Column:
    return F.lower(F.make_valid_utf8(F.coalesce(text, F.lit(""))))


def count_terms(
    texts: pa.Array, vocabulary: pa.Array | None
) -> tuple[pa.ListArray, pa.Array]:
    """Return each text's ``term`` IDs with their ``count``, and the vocabulary.

    Expects texts normalised by ``lowercase_text``. If ``vocabulary`` is None, it is built from all terms found.
    """
    tokens, token_counts = split_words(texts)
    token_ids, terms = _extract_terms(tokens.dictionary)
    vocabulary = terms.unique() if vocabulary is None else vocabulary
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    token_ids = token_ids[term_ids >= 0]
    term_ids = term_ids[term_ids >= 0]
    term_ids = term_ids[np.argsort(token_ids, kind="stable")]
    terms_per_token = np.bincount(token_ids, minlength=len(tokens.dictionary))
    token = tokens.indices.to_numpy()
    row = np.repeat(segment_ids(token_counts), terms_per_token[token])
    term = term_ids[
        expand_ranges(
            lengths_to_offsets(terms_per_token)[token], terms_per_token[token]
        )
    ]
    keys, counts = np.unique(row << 32 | term, return_counts=True)
    terms_per_text = np.bincount(keys >> 32, minlength=len(texts))
    return (
        to_list_array(
            to_struct_array(term=keys & 0xFFFFFFFF, count=counts), terms_per_text
        ),
        vocabulary,
    )


def document_frequencies(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Count the ``texts`` containing each vocabulary ``term``, omitting zeros. The null term holds the total."""
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(broadcast_vocab.value) + 1, np.int64)
        for rows in iter_text_chunks(batches):
            np.add.at(
                counts,
                count_terms(rows["text"], broadcast_vocab.value)[0]
                .flatten()
                .field("term")
                .to_numpy(),
                1,
            )
            counts[-1] += len(rows)
        terms = pa.concat_arrays([broadcast_vocab.value, pa.nulls(1, pa.string())])
        yield pa.record_batch({"term": terms, "texts": counts}).filter(counts > 0)

    partials = texts.select(lowercase_text("text").alias("text")).mapInArrow(
        count_partition, "term string, texts bigint"
    )
    return partials.groupBy("term").agg(F.sum("texts").alias("texts"))


def select_discriminative_terms(
    examples: DataFrame,
    max_terms: int,
    min_precision: float,
    terms_per_fetch: int = 4000,
) -> list[str]:
    """Select up to ``max_terms`` terms that predict ``label`` 1 from a bounded table of ``text`` values.

    Texts with the same ``component_id`` and label count as one example. A positive example has the union
    of their terms; a negative example has the terms of one representative.

    A candidate term must co-occur with the label far more often than chance, with a precision of at least
    ``min_precision``. An example that repeats the term counts up to twice. Candidates are then selected
    greedily while their marginal gain is high enough. ``terms_per_fetch`` bounds memory use and does not
    affect the result.
    """
    groups = examples.select("component_id", "label").distinct().collect()
    positives = np.array(sorted(component for component, label in groups if label))
    if len(positives) in (0, len(groups)):
        return []
    base_rate = len(positives) / len(groups)
    positive_texts = examples.filter("label = 1").select(
        "component_id", lowercase_text("text").alias("text")
    )
    occurrences = positive_texts.mapInArrow(
        _iter_term_occurrences, "component_id bigint, term string, count bigint"
    )
    occurrences = occurrences.groupBy("term", "component_id").agg(
        F.max("count").alias("count")
    )
    term_stats = occurrences.groupBy("term").agg(
        F.count("*").alias("hits"),
        F.sum(F.least((F.col("count") + 1) / 2, F.lit(2))).alias("weight"),
        F.sort_array(F.collect_list("component_id")).alias("cover"),
    )
    term_stats = checkpoint(term_stats.filter("hits > 1"))
    negative_texts = (
        examples.filter("label = 0")
        .groupBy("component_id")
        .agg(F.min("text").alias("text"))
    )
    negative_counts = document_frequencies(
        negative_texts, term_stats.select("term").toArrow()["term"].combine_chunks()
    )
    joined = term_stats.join(negative_counts.hint("merge"), "term", "left")
    false_positives = F.zeroifnull("texts")
    precision = F.col("hits") / (F.col("hits") + false_positives)
    credit = F.log(precision / base_rate)
    penalty = F.zeroifnull(false_positives * F.log((1 - precision) / (1 - base_rate)))
    evidence = F.col("weight") * credit + penalty
    eligible = joined.filter((precision >= min_precision) & (precision > base_rate))
    eligible = eligible.filter(evidence >= _MIN_EVIDENCE)
    # Break ties in gain by highest evidence, then words before stems, then longest term.
    rank = F.struct(-evidence, F.col("term").endswith("*"), -F.length("term"), "term")
    candidates = eligible.select(rank, "cover", credit, penalty).toDF(
        "rank", "cover", "credit", "penalty"
    )
    return _select_terms_greedily(
        checkpoint(candidates), positives, max_terms, terms_per_fetch
    )


def _iter_term_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows in iter_text_chunks(batches):
        counts, terms = count_terms(rows["text"], None)
        term, count = counts.flatten().flatten()
        component_ids = rows["component_id"].take(counts.value_parent_indices())
        yield pa.record_batch(
            {"component_id": component_ids, "term": terms.take(term), "count": count}
        )


def _extract_terms(tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Extract terms from whitespace-delimited tokens. Returns each term's token index, and the terms."""
    parts = pc.split_pattern_regex(tokens, r"[^\pL\pM\pN]+")
    word_token_ids = segment_ids(parts.value_lengths().to_numpy())
    words = parts.flatten()
    lengths = pc.utf8_length(words).to_numpy()
    token_ids = [word_token_ids[lengths > 0]]
    terms = [words.filter(lengths > 0)]
    for length in _STEM_LENGTHS:
        token_ids.append(word_token_ids[lengths >= length])
        terms.append(
            pc.utf8_replace_slice(words.filter(lengths >= length), length, 2**31, "*")
        )
    return np.concatenate(token_ids), pa.concat_arrays(terms)


def _select_terms_greedily(
    candidates: DataFrame, positives: np.ndarray, limit: int, fetch_size: int
) -> list[str]:
    """Select greedily from all ``candidates``, holding only the top ``fetch_size`` on the driver at a time.

    Gains never increase, so the last fetched term's initial gain and rank bound every unfetched term. Once
    the best fetched term drops below that bound, all candidates are re-ranked.
    """
    weights, selected = np.ones(len(positives)), {}
    candidates = candidates.withColumn(
        "digest", F.sha2(F.col("cover").cast("string"), 256)
    )
    while len(selected) < limit:
        fetched = _fetch_top_terms(
            candidates.filter(~F.col("digest").isin(*selected)),
            positives,
            weights,
            fetch_size,
        )
        if not len(fetched):
            break
        gain_bound, tiebreak_bound = min(
            zip(fetched["gain"].to_pylist(), -np.arange(len(fetched)))
        )
        term_idx, example_idx = _coverage_indices(
            fetched["cover"].combine_chunks(), positives
        )
        credits, penalties, digests = (
            np.array(fetched[name]) for name in ("credit", "penalty", "digest")
        )
        while len(selected) < limit:
            gains = (
                np.bincount(term_idx, weights[example_idx], len(credits)) * credits
                + penalties
            )
            best = int(gains.argmax())
            needs_refetch = len(fetched) == fetch_size and (gains[best], -best) < (
                gain_bound,
                tiebreak_bound,
            )
            if needs_refetch or gains[best] < _MIN_GAIN:
                break
            selected[digests[best]] = fetched["rank"][best]["term"].as_py()
            weights[example_idx[term_idx == best]] *= _EXPLAINED_THRESHOLD
            # Terms covering exactly the same examples, such as a word and its stem, are redundant.
            penalties = np.where(digests == digests[best], -math.inf, penalties)
        if len(fetched) < fetch_size:
            break
    return list(selected.values())


def _fetch_top_terms(
    candidates: DataFrame, positives: np.ndarray, weights: np.ndarray, count: int
) -> pa.Table:
    """Fetch up to ``count`` candidates with the highest ``gain`` under ``weights``, ordered by ``rank``."""

    @F.arrow_udf("double")
    def sum_covered_weights(covers: pa.Array) -> pa.Array:
        term_idx, example_idx = _coverage_indices(covers, positives)
        return pa.array(
            np.bincount(term_idx, weights[example_idx], len(covers)), pa.float64()
        )

    scored = candidates.withColumn(
        "gain", sum_covered_weights("cover") * F.col("credit") + F.col("penalty")
    )
    top_terms = scored.orderBy(F.desc("gain"), "rank").limit(count)
    return top_terms.filter(F.col("gain") >= _MIN_GAIN).orderBy("rank").toArrow()


def _coverage_indices(
    covers: pa.ListArray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the term index and the index into ``positives`` for each example in ``covers``."""
    return segment_ids(covers.value_lengths().to_numpy()), np.searchsorted(
        positives, covers.flatten().to_numpy()
    )
