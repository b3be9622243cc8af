"""Test hard negative mining and nearest-neighbour search against brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from nightbook.llm import hard_negatives, plans
from nightbook.llm.gnat import MAGNITUDE_LIMIT, Gnat
from nightbook.llm.hard_negatives import mine_hard_negatives
from nightbook.llm.nearest_neighbours import build_vector_index, find_nearest_neighbours
from nightbook.llm.pruned_graph import robust_prune
from tests.builders import make_df, values
from tests.llm import brute_force

NAN, INFINITY = float("nan"), float("inf")
EDGE_CASE_ROWS = [
    (None, [1.0, 1.0, 1.0], "a"),
    (-10, None, "a"),
    (-20, [1.0, None, 1.0], "a"),
    (-30, [NAN, 1.0, 1.0], "b"),
    (-40, [1.0, -INFINITY, 1.0], "b"),
    (-50, [1.0, 0.5, 0.25], None),
    (-60, [0.0, -0.0, 0.0], "a"),
    (-70, [], "b"),
    (-80, [0.75], "only one of its label"),
    (-90, [0.5, 0.5, 0.5, 9.0], "b"),
    (-90, [0.5, 0.5, 0.5, 9.0], "b"),
    (2**63 - 1, [0.5, 0.5, 0.5], ""),
]
CONFLICTING_COLUMNS = "id vector row shard block task group score rank is_anchor lowest anchor_id query_id".split()


def embeddings(spark, rows):
    df = make_df(
        spark, "vec_id bigint, embedding array<double>, label string", rows
    ).repartition(3)
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def make_quantized_rows(count, dim):
    """Generate rows with coarsely quantized vectors to force score ties.

    A third of the rows share one vector, and most share one label.
    """
    rng = np.random.default_rng(dim)
    vectors = rng.integers(-4, 5, (count, dim)) / 4
    vectors[::3] = vectors[0]
    return list(
        zip(range(count), vectors.tolist(), rng.choice(list("aaaabc"), count).tolist())
    )


def recall(retrieved_pairs, vectors, query_ids):
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :20]
    expected_pairs = {
        (query_id, neighbour_id)
        for query_id, neighbour_ids in zip(query_ids, top_k)
        for neighbour_id in neighbour_ids
    }
    return len(expected_pairs.intersection(retrieved_pairs)) / len(expected_pairs)


@pytest.mark.parametrize(
    "count, width, shard_rows", [(0, 3, 8192), (2400, 3, 900), (1500, 24, 8192)]
)
def test_hard_negatives_match_brute_force(spark, count, width, shard_rows):
    rows = make_quantized_rows(count or 1, width)[:count] + EDGE_CASE_ROWS
    negatives_df = mine_hard_negatives(
        embeddings(spark, rows),
        F.col("vec_id") % 10 == 0,
        shard_rows=shard_rows,
        block_rows=500,
    )
    assert values(negatives_df) == brute_force.hard_negatives(
        rows, range(-100, count, 10)
    )


def test_positive_search_visits_only_shards_with_anchor_label(
    spark, monkeypatch, no_broadcasts
):
    rows = [
        (n, vector, f"rare {n % 200}" if n % 3 else "frequent")
        for n, vector, _ in make_quantized_rows(1500, 8)
    ]
    metrics = []
    search_shards = hard_negatives.vectors.search_shards

    def search_shards_spy(sharded_df, num_shards, queries, *args, visits=None):
        if visits is not None:
            max_shard_rows = (
                sharded_df.groupBy("shard").count().agg(F.max("count")).first()[0]
            )
            metrics.extend(
                [
                    num_shards,
                    max_shard_rows,
                    queries.agg(F.median(F.size(visits))).first()[0],
                ]
            )
        return search_shards(sharded_df, num_shards, queries, *args, visits=visits)

    monkeypatch.setattr(hard_negatives.vectors, "search_shards", search_shards_spy)
    negatives_df = mine_hard_negatives(
        embeddings(spark, rows), F.col("vec_id") % 7 == 0, shard_rows=100
    )
    assert values(negatives_df) == brute_force.hard_negatives(rows, range(0, 1500, 7))
    num_shards, max_shard_rows, median_shards_visited = metrics
    assert num_shards >= 15 and max_shard_rows < 130 and median_shards_visited <= 2


def test_scores_beyond_double_precision_stay_exact(spark):
    rows = [
        (n, [4e6 - 3e5 * (n % 5) + n / 256, 1e6 + 1 / 256], "ab"[n % 2])
        for n in range(30)
    ]
    actual = values(mine_hard_negatives(embeddings(spark, rows), F.lit(True)))
    assert (
        actual == brute_force.hard_negatives(rows, range(30)) and actual[0][-1] > 2**53
    )


def test_scores_are_clamped_to_magnitude_limit(spark):
    rows = [
        (0, [1e300, 0.0], "a"),
        (1, [1e300, 0.0], "a"),
        (2, [0.0, 1.0], "a"),
        (3, [0.0, 1.0], "b"),
    ]
    rows.append((4, [1.0, 0.0], "b"))
    negatives_df = mine_hard_negatives(
        embeddings(spark, rows), F.col("vec_id") == 0, window_percent=(50, 100)
    )
    assert values(negatives_df) == [
        (0, 1, 1, 4, MAGNITUDE_LIMIT, MAGNITUDE_LIMIT),
        (0, 2, 1, 3, 0, 0),
    ]


@pytest.mark.parametrize(
    "lowest, highest",
    [(60_000, MAGNITUDE_LIMIT), (-MAGNITUDE_LIMIT, -60_000), (30_000, 30_500)],
)
def test_range_query_prunes_most_of_tree_without_false_negatives(lowest, highest):
    angles = np.random.default_rng(1).uniform(0, 2 * np.pi, 20_000)
    vectors = np.floor(256 * np.column_stack([np.cos(angles), np.sin(angles)]))
    query = np.array([[256.0, 0]])
    leaves = Gnat(vectors, leaf_rows=32).leaves(
        query, np.array([lowest]), np.array([highest])
    )
    scanned_rows = {row for _, rows in leaves for row in rows}
    scores = vectors @ query[0]
    assert scanned_rows > set(np.flatnonzero((scores >= lowest) & (scores <= highest)))
    assert len(scanned_rows) < len(vectors) / 2


def test_empty_input_returns_empty_result(spark):
    empty_df = embeddings(spark, [])
    non_empty_df = embeddings(spark, EDGE_CASE_ROWS)
    assert mine_hard_negatives(empty_df, F.lit(True)).collect() == []
    assert (
        find_nearest_neighbours(non_empty_df, build_vector_index(empty_df)).collect()
        == []
    )
    assert (
        find_nearest_neighbours(empty_df, build_vector_index(non_empty_df)).collect()
        == []
    )


@pytest.mark.parametrize("count, shard_rows", [(1, 8192), (9, 2), (300, 120)])
def test_small_graphs_return_exact_neighbours_with_ties_broken_by_id(
    spark, count, shard_rows
):
    rows = make_quantized_rows(count, 3) + EDGE_CASE_ROWS
    df = embeddings(spark, rows)
    index = build_vector_index(df, shard_rows=shard_rows)
    neighbours_df = find_nearest_neighbours(
        df.filter("vec_id % 10 = 0"), index, block_rows=20
    )
    assert values(neighbours_df) == brute_force.nearest(rows, range(-100, count, 10))


@pytest.mark.parametrize(
    "shape", ["uniform", "clusters", "one tight cluster", "uneven lengths"]
)
def test_recall_is_high_across_data_distributions(spark, shape):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(8000, 64))
    if shape == "clusters":
        vectors += 3 * rng.normal(size=(40, 64))[rng.integers(0, 40, 8000)]
    if shape == "one tight cluster":
        vectors[::3] = vectors[0] + 0.01 * vectors[::3]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "uneven lengths":
        vectors *= rng.lognormal(0, 0.5, (8000, 1))
        vectors[1] *= 1e9
    df = embeddings(
        spark, [(n, vector, None) for n, vector in enumerate(vectors.tolist())]
    )
    neighbours_df = find_nearest_neighbours(
        df.filter("vec_id % 40 = 0"), build_vector_index(df)
    )
    assert (
        recall(
            values(neighbours_df, "query_id", "neighbour_id"),
            vectors,
            np.arange(0, 8000, 40),
        )
        >= 0.9
    )


def test_saved_index_contains_all_rows_and_serves_new_queries(spark, tmp_path):
    df = embeddings(spark, make_quantized_rows(500, 8))
    build_vector_index(df, degree=6, shard_rows=200).write.parquet(f"{tmp_path}/i")
    index = spark.read.parquet(f"{tmp_path}/i")
    assert values(index.select(F.explode("ids"))) == [(n,) for n in range(500)]
    assert values(index.agg(F.max(F.size("edges")), F.count_distinct("shard"))) == [
        (6, 3)
    ]
    query_df = embeddings(spark, [make_quantized_rows(500, 8)[0]])
    neighbours_df = find_nearest_neighbours(
        query_df, index, count=500, exclude_own=False
    )
    assert values(neighbours_df, "neighbour_id") == [(n,) for n in range(500)]


def test_robust_prune_keeps_edges_in_diverse_directions():
    points = np.array([[0, 0], [1, 0], [1.1, 0.1], [0, 2], [9, 0]], np.float32)
    source = np.array([0])
    candidates = np.array([[4, 3, -1, 2, 1]])
    assert robust_prune(points, source, candidates, 4, 1.0).tolist() == [[1, 3, -1, -1]]
    assert robust_prune(points, source, candidates, 4, 1.2).tolist() == [[1, 3, 4, -1]]


def test_sample_embedding_search_has_high_recall_and_exact_scores(spark, data_root):
    vectors = (
        pq.read_table(f"{data_root}/sf0.1/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    neighbours = values(
        plans.nearest_vectors(spark, f"{data_root}/sf0.1"),
        "query_id",
        "vec_id",
        "score",
    )
    assert (
        recall(
            [row[:2] for row in neighbours],
            np.array(vectors),
            np.arange(0, len(vectors), 20),
        )
        >= 0.95
    )
    assert all(
        score == brute_force.inner_product(vectors[query_id], vectors[neighbour_id])
        for query_id, neighbour_id, score in neighbours
    )
