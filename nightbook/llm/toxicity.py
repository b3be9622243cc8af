"""Toxicity scoring by k-nearest-neighbour voting over labelled examples, using exact TF-IDF cosine similarity.

The vectors include every word in the examples. Abuse is typically a few words in a long text, so with uniform
weights the nearest neighbours would merely share a topic. Discriminative terms are therefore boosted.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightbook.llm.arrays import (
    byte_lengths,
    chunk_slices,
    to_list_array,
    segment_ids,
    to_struct_array,
)
from nightbook.llm.block_max import BlockMaxIndex, Vectors
from nightbook.llm.frames import null_to_empty, checkpoint, with_struct_fields
from nightbook.llm.near_dedup import group_near_copies
from nightbook.llm.terms import (
    count_terms,
    document_frequencies,
    lowercase_text,
    select_discriminative_terms,
)
from nightbook.session import scratch_scope

_PREDICTION_SCHEMA = """score double, predicted int,
    evidence array<struct<doc_id: bigint, cosine: double, toxic: boolean>>"""
# Smoothing term added to each cosine distance, so that a single exact match cannot dominate the vote.
_MIN_DISTANCE = 0.25
# Weight of an extra non-toxic vote, so that barely similar examples cannot flag a text as toxic.
_NON_TOXIC_PRIOR = 0.1
# Fixed memory overhead of one search, expressed as the bytes of text whose term counting costs about the same.
_BYTES_PER_SEARCH = 512
_BLOCK_SIZE, _TEXTS_AT_ONCE = 512, 256


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier with one ``index`` vector per example. Term weights are IDFs, boosted for ``telling`` terms."""

    vocabulary: pa.Array
    telling: list[str]
    term_weights: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    calibration: tuple[float, float] = (0.0, -np.inf)

    def vote(self, neighbour_idx: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the distance-weighted fraction of toxic neighbours per row, or 0 if there are none."""
        weights = cosines / (1 - cosines + _MIN_DISTANCE)
        is_match = cosines > 0
        toxic_weight = np.bincount(
            np.nonzero(is_match)[0],
            weights[is_match] * self.toxic[neighbour_idx[is_match]],
            len(is_match),
        )
        return toxic_weight / (weights.sum(axis=1) + _NON_TOXIC_PRIOR)

    def judge(self, texts: pa.Array) -> pa.StructArray:
        queries = _build_unit_vectors(texts, self.vocabulary, self.term_weights)
        neighbour_idx, cosines = self.index.nearest(queries, self.neighbours)
        slope, intercept = self.calibration
        score = _sigmoid(slope * self.vote(neighbour_idx, cosines) + intercept)
        is_match = cosines > 0
        matches = neighbour_idx[is_match]
        evidence = to_struct_array(
            doc_id=self.example_ids[matches],
            cosine=cosines[is_match],
            toxic=self.toxic[matches],
        )
        predicted = (score >= 0.5).astype(np.int32)
        return to_struct_array(
            score=score,
            predicted=predicted,
            evidence=to_list_array(evidence, is_match.sum(axis=1)),
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_indexed: int = 4096,
    term_boost: float = 100.0,
    max_boosted_terms: int = 1000,
    min_precision: float = 0.6,
    num_neighbours: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train on up to ``max_examples`` labelled documents and index up to ``max_indexed``, both sampled by hash.

    The vocabulary includes every word of the indexed examples. Up to ``max_boosted_terms`` discriminative
    words and stems have their weights multiplied by ``term_boost``. Document frequencies are computed over
    all ``docs``. Scores are calibrated by Platt scaling on leave-one-out votes (Platt, 1999).

    Labels that are null or match no document are ignored. Conflicting labels for one ID or text resolve to
    toxic. Near-duplicates with the same label count once. With no examples, every score is 0.
    """
    label = F.max((F.col(label_col) > 0).cast("int")).alias("label")
    valid_labels = (
        labels.groupBy(F.col(id_col).cast("bigint").alias("id")).agg(label).dropna()
    )
    sample = valid_labels.orderBy(F.xxhash64("id"), "id").limit(max_examples)
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("id"), null_to_empty(text_col).alias("text")
    )
    labelled = (
        texts.join(F.broadcast(sample), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
    )
    with scratch_scope():
        examples = checkpoint(
            labelled.groupBy("text").agg(
                F.min("id").alias("id"), F.max("label").alias("label")
            )
        )
        examples = checkpoint(
            group_near_copies(examples, id_col="id").select(
                *examples.columns, "component_id"
            )
        )
        boosted_terms = select_discriminative_terms(
            examples, max_boosted_terms, min_precision
        )
        deduplicated = examples.groupBy("component_id", "label").agg(
            F.min("id").alias("id")
        )
        indexed_ids = (
            deduplicated.select("id").orderBy(F.xxhash64("id"), "id").limit(max_indexed)
        )
        indexed = examples.join(F.broadcast(indexed_ids), "id").select(
            "id", "label", lowercase_text("text").alias("text")
        )
        indexed = indexed.toArrow().sort_by(
            [("label", "descending"), ("id", "ascending")]
        )
    return _fit_model(indexed, boosted_terms, texts, term_boost, num_neighbours)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` and ``evidence`` columns based on the full text, without a shuffle.

    ``evidence`` lists the ``doc_id``, ``cosine`` and ``toxic`` label of each voting neighbour, nearest first,
    with ties ordered toxic first and then by ID. Out-of-vocabulary words are ignored. A text that is null,
    empty or entirely out of vocabulary has no evidence and scores as if all neighbours were non-toxic.
    Identical texts get the same score. Each text must fit in one task's memory, at about 200 bytes per word.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict = cloudpickle.loads(broadcast_model.value).judge
        for texts in batches:
            yield pa.concat_arrays(
                [
                    predict(texts[chunk])
                    for chunk in chunk_slices(byte_lengths(texts) + _BYTES_PER_SEARCH)
                ]
            )

    return with_struct_fields(docs, score(lowercase_text(text_col)))


def _fit_model(
    examples: pa.Table,
    boosted_terms: list[str],
    texts: DataFrame,
    term_boost: float,
    num_neighbours: int,
) -> ToxicityModel:
    """Build and calibrate the model. Each step recomputes term counts in blocks to limit memory use."""

    def iter_text_blocks(size: int) -> Iterator[pa.Array]:
        return (
            examples["text"][start : start + size].combine_chunks()
            for start in range(0, len(examples), size)
        )

    vocabulary = pa.array(boosted_terms, pa.string())
    for _, terms in (
        count_terms(block, None) for block in iter_text_blocks(_TEXTS_AT_ONCE)
    ):
        vocabulary = pa.concat_arrays(
            [vocabulary, terms.filter(pc.invert(pc.ends_with(terms, "*")))]
        ).unique()
    weights = _compute_idf(texts, vocabulary)
    weights[: len(boosted_terms)] *= term_boost

    def iter_vector_blocks(size: int) -> Iterator[Vectors]:
        for block in iter_text_blocks(size):
            yield _build_unit_vectors(block, vocabulary, weights)
            pa.default_memory_pool().release_unused()

    ids = examples["id"].to_numpy()
    is_toxic = examples["label"].to_numpy() > 0
    index = BlockMaxIndex(iter_vector_blocks(_BLOCK_SIZE), len(vocabulary))
    model = ToxicityModel(
        vocabulary, boosted_terms, weights, index, ids, is_toxic, num_neighbours
    )
    if not len(ids):
        return model
    nearest = (
        index.nearest(queries, num_neighbours + 1)
        for queries in iter_vector_blocks(_TEXTS_AT_ONCE)
    )
    return replace(model, calibration=_calibrate(model, *map(np.vstack, zip(*nearest))))


def _build_unit_vectors(
    texts: pa.Array, vocabulary: pa.Array, term_weights: np.ndarray
) -> Vectors:
    term_counts, _ = count_terms(texts, vocabulary)
    terms, counts = (field.to_numpy() for field in term_counts.flatten().flatten())
    lengths = term_counts.value_lengths().to_numpy()
    weights = (1 + np.log(counts)) * term_weights[terms]
    row_idx = segment_ids(lengths)
    return Vectors(
        lengths, terms, weights / np.sqrt(np.bincount(row_idx, weights**2))[row_idx]
    )


def _compute_idf(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Return the smoothed IDF of each vocabulary term."""
    terms, doc_counts = document_frequencies(texts, vocabulary).toArrow().columns
    term_ids = pc.index_in(terms, vocabulary).fill_null(len(vocabulary))
    frequencies = np.bincount(
        term_ids.to_numpy(), doc_counts.to_numpy(), len(vocabulary) + 1
    )
    return np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _calibrate(
    model: ToxicityModel, neighbour_idx: np.ndarray, cosines: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression of labels on leave-one-out votes by Newton's method; return slope and intercept."""
    not_self = neighbour_idx != np.arange(len(neighbour_idx))[:, None]
    votes = model.vote(
        neighbour_idx,
        cosines * (not_self & (not_self.cumsum(axis=1) <= model.neighbours)),
    )
    labels = model.toxic
    num_toxic = model.toxic.sum()
    num_non_toxic = (~model.toxic).sum()
    targets = np.where(
        labels, (num_toxic + 1) / (num_toxic + 2), 1 / (num_non_toxic + 2)
    )
    # Ignore the votes unless their correlation with the labels is over two standard deviations above chance.
    is_significant = (
        (votes - votes.mean()) @ labels
        > 2 * votes.std() * labels.std() * np.sqrt(len(votes))
        > 0
    )
    features = np.column_stack([votes * is_significant, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(100):
        scores = _sigmoid(features @ coefficients)
        hessian = features.T * (scores * (1 - scores)) @ features + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - scores))
        coefficients += step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])
