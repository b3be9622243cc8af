"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's training text. The phrase
count times the logarithm of the training text's length estimates the cross entropy, and the language
with the lowest estimate is predicted. Longest matches come from one suffix automaton per language,
which each task runs over thousands of text segments at once.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightbook.functions.constants import translate
from nightbook.llm.arrays import (
    apply_in_chunks,
    byte_lengths,
    range_mask,
    flatten_bytes,
    lengths_to_offsets,
    segment_ids,
    to_struct_array,
)
from nightbook.llm.frames import with_struct_fields

UNDETERMINED = "und"

# Training texts are split into passages of up to 128 characters, at whitespace where possible.
_PASSAGE_PATTERN = r"(?s)\s*+(.{64,128}(?!\S)|.{1,128})"
# Segment size and maximum number of vectorised parsing rounds. Neither affects the results.
_PIECE_BYTES, _ROUNDS = 256, 4
_PADDING, _UNSEEN = 0, 1
LETTER_PATTERN = r"\p{L}"
_BYTE_NORMALISATION_TABLE = bytes.maketrans(
    b"\t\n\v\f\r123456789", b"     000000000"
).lower()


@dataclass(frozen=True)
class LanguageModel:
    """A transition table, indexed by state and symbol, and a per-phrase cost for each language."""

    languages: Sequence[str]
    symbol_of_byte: np.ndarray
    moves: Sequence[np.ndarray]
    phrase_costs: np.ndarray


def train_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = 250,
    bytes_per_language: int = 32_000,
    model_bytes: int = 256_000,
    max_languages: int = 250,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train on passages from at most ``texts_per_language`` texts per language, sampling both by hash.

    Passages are taken round-robin from anywhere in the texts until a language reaches ``bytes_per_language``
    or its equal share of ``model_bytes``. Rows with a null language or no letters are ignored, and passages
    are deduplicated. Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    text = F.col(text_col)
    valid_df = labelled_df.filter(
        F.col(lang_col).isNotNull() & text.rlike(LETTER_PATTERN)
    ).select(
        F.col(lang_col).alias("lang"),
        F.xxhash64(text, id_col).alias("draw"),
        text.alias("text"),
    )
    lang_counts = dict(valid_df.groupBy("lang").count().take(max_languages + 1))
    if len(lang_counts) > max_languages:
        raise ValueError(f"{lang_col} has more than {max_languages} values")
    if not lang_counts:
        return build_model({})
    # Shuffle and rank only the rows with the lowest hashes, about twice as many as each language needs.
    fractions = {
        lang: 2 * texts_per_language / count for lang, count in lang_counts.items()
    }
    sampled_df = valid_df.filter(
        F.col("draw") / 2.0**64 + 0.5 <= translate(F.col("lang"), fractions)
    )
    ranked_df = sampled_df.withColumn(
        "turn", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    max_bytes = min(bytes_per_language, model_bytes // len(lang_counts))
    passages_df = _sample_passages(
        ranked_df.filter(F.col("turn") <= texts_per_language), max_bytes
    )
    text_by_lang: dict[str, bytes] = {}
    for lang, _, passage in sorted(passages_df.collect()):
        text_by_lang[lang] = (text_by_lang.get(lang, b"") + passage)[:max_bytes]
    return build_model(text_by_lang)


def build_model(text_by_lang: dict[str, bytes]) -> LanguageModel:
    """Build a model from one text per language, normalising ASCII case, digits and whitespace."""
    normalised = [
        np.frombuffer(text.translate(_BYTE_NORMALISATION_TABLE), np.uint8)
        for text in text_by_lang.values()
    ]
    alphabet = sorted(set().union(*(text.tolist() for text in normalised)))
    symbols = np.full(256, _UNSEEN, np.uint8)
    symbols[alphabet] = np.arange(len(alphabet)) + 2
    transitions = [
        _build_transition_table(symbols[text].tolist(), len(alphabet) + 2)
        for text in normalised
    ]
    bits = np.log2([len(text) + 1 for text in normalised])
    return LanguageModel(
        list(text_by_lang),
        symbols[list(_BYTE_NORMALISATION_TABLE)],
        transitions,
        bits / bits.max(initial=1),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``match_length``, computed from the full text without a shuffle.

    ``score`` is the predicted language's softmax probability, where each extra phrase divides a language's
    odds by e. ``match_length`` is that language's mean phrase length in bytes, which is near 1 for a script
    not seen in training. Ties go to the first language in the model. Texts that are null or have no
    letters, and all texts if the model is empty, get ``und`` with both metrics set to 0. Each text is
    loaded in full by one task and needs about five times its size in memory.
    """
    labels = np.array([*model.languages, UNDETERMINED])
    symbol_of_byte = model.symbol_of_byte
    costs = model.phrase_costs
    automata_bc = docs.sparkSession.sparkContext.broadcast(list(model.moves))

    def predict_chunk(texts: pa.Array) -> pa.StructArray:
        lengths = byte_lengths(texts)
        best_idx = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        match_length = np.zeros(len(texts))
        if len(costs):
            non_empty = lengths > 0
            phrase_counts = count_phrases(
                symbol_of_byte[flatten_bytes(texts)],
                lengths[non_empty],
                automata_bc.value,
            )
            entropy = phrase_counts * costs
            best_idx[non_empty] = entropy.argmin(axis=1)
            score[non_empty] = 1 / np.exp(
                entropy.min(axis=1, keepdims=True) - entropy
            ).sum(axis=1)
            match_length[non_empty] = (lengths[non_empty] + 1) / phrase_counts[
                np.arange(len(phrase_counts)), best_idx[non_empty]
            ]
        return to_struct_array(
            lang_pred=pa.array(labels[best_idx], pa.string()),
            score=score,
            match_length=match_length,
        )

    @F.arrow_udf("lang_pred string, score double, match_length double")
    def predict_udf(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(predict_chunk, texts, limit=2**22)

    text = F.col(text_col)
    return with_struct_fields(
        docs,
        predict_udf(
            F.when(text.rlike(LETTER_PATTERN), text).otherwise("").cast("binary")
        ),
    )


def count_phrases(
    symbols: np.ndarray, lengths: np.ndarray, automata: Sequence[np.ndarray]
) -> np.ndarray:
    """Count phrases per text and automaton: one plus the number of times a match could not be extended."""
    segment_counts = -(-lengths // _PIECE_BYTES)
    offsets = lengths_to_offsets(segment_counts) * _PIECE_BYTES
    padded = np.full(offsets[-1], _PADDING, np.uint8)
    padded[range_mask(len(padded), offsets[:-1], lengths)] = symbols
    padded, text_idx = padded.reshape(-1, _PIECE_BYTES), segment_ids(segment_counts)
    is_continuation = np.diff(text_idx, prepend=-1) == 0
    restarts = (
        _count_restarts_per_segment(padded, is_continuation, transitions)
        for transitions in automata
    )
    return np.column_stack(
        [
            np.bincount(text_idx, per_segment, len(lengths)) + 1
            for per_segment in restarts
        ]
    )


def _count_restarts_per_segment(
    segments: np.ndarray, is_continuation: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Count restarts per segment, resuming from the previous segment's end state where ``is_continuation``.

    Start states are speculative, and a segment is reparsed if its start state was wrong. Two parses of a text
    converge quickly, so few segments remain after two rounds. Any left at the end are parsed sequentially.
    """
    num_symbols = transitions.shape[1]
    first_restart_state = len(transitions) - transitions.shape[1]
    start_states, end_states, restarts = (
        np.zeros(len(segments), dtype)
        for dtype in (transitions.dtype, transitions.dtype, np.uint16)
    )
    pending = np.arange(len(segments))
    for _ in range(_ROUNDS):
        state = start_states[pending] = (
            end_states[pending - 1] * is_continuation[pending]
        )
        round_restarts = np.zeros(len(pending), np.uint16)
        for symbols in np.ascontiguousarray(segments[pending].T):
            flat_idx = np.multiply(state, num_symbols, dtype=np.intp)
            flat_idx += symbols
            state = transitions.take(flat_idx)
            round_restarts += state >= first_restart_state
        end_states[pending], restarts[pending] = state, round_restarts
        pending = np.flatnonzero(
            is_continuation & (start_states != np.roll(end_states, 1))
        )
    for idx in pending.tolist():
        while (
            idx < len(segments)
            and is_continuation[idx]
            and start_states[idx] != end_states[idx - 1]
        ):
            start_states[idx] = end_states[idx - 1]
            states = np.array(
                list(
                    accumulate(
                        segments[idx].tolist(),
                        transitions.item,
                        initial=int(start_states[idx]),
                    )
                )
            )
            end_states[idx], restarts[idx] = (
                states[-1],
                (states[1:] >= first_restart_state).sum(),
            )
            idx += 1
    return restarts


def _sample_passages(texts_df: DataFrame, max_bytes: int) -> DataFrame:
    """Sample enough distinct passages to fill ``max_bytes`` per ``lang``, each with its start offset."""
    passages = F.array_distinct(F.regexp_extract_all("text", F.lit(_PASSAGE_PATTERN)))
    hash_ordered = F.sort_array(
        F.transform(
            passages,
            lambda part: F.struct(F.xxhash64(part).alias("draw"), part.alias("text")),
        )
    )
    exploded_df = texts_df.select(
        "lang", F.posexplode(hash_ordered).alias("turn", "part")
    )
    passage = F.concat(F.lit(" "), "part.text").cast("binary").alias("passage")
    deduped_df = exploded_df.groupBy("lang", passage).agg(
        F.min(F.struct("turn", "part.draw")).alias("first")
    )
    length = F.length("passage")
    window = Window.partitionBy("lang").orderBy("first", "passage")
    offsets_df = deduped_df.select(
        "lang", (F.sum(length).over(window) - length).alias("start"), "passage"
    )
    return offsets_df.filter(F.col("start") < max_bytes)


def _build_suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Return each state's outgoing edges. Paths from state 0 match exactly the substrings of ``text``."""
    edges: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0

    def add_state(out_edges: dict[int, int], suffix_link: int, length: int) -> int:
        edges.append(out_edges)
        suffix_links.append(suffix_link)
        max_lengths.append(length)
        return len(edges) - 1

    for symbol in text:
        state = last
        last = add_state({}, 0, max_lengths[last] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = edges[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = add_state(
                dict(edges[target]), suffix_links[target], max_lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = suffix_links[state]
    return edges


def _build_transition_table(text: list[int], num_symbols: int) -> np.ndarray:
    """Build the automaton's dense transition table, with one restart state per symbol appended.

    A missing edge leads to its symbol's restart state, which represents a new phrase starting with
    that symbol. Phrases can therefore be counted by counting visits to restart states.
    """
    edges = _build_suffix_automaton(text)
    restart_edges = [
        edges[edges[0][symbol]] if symbol in edges[0] else {}
        for symbol in range(num_symbols)
    ]
    num_states = len(edges) + num_symbols
    transitions = np.tile(
        np.arange(len(edges), num_states, dtype=np.min_scalar_type(num_states)),
        (num_states, 1),
    )
    for state, out_edges in enumerate(edges + restart_edges):
        for symbol, target in out_edges.items():
            transitions[state, symbol] = target
    transitions[:, _PADDING] = 0
    return transitions
