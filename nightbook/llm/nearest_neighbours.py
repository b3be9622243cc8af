"""Approximate nearest neighbour search by inner product, using one robust-pruned graph per shard.

``build_vector_index`` returns a regular DataFrame that can be saved and searched later.
``find_nearest_neighbours`` runs each block of queries against every shard. A beam search finds
candidates within each shard, and Spark keeps the top results across shards by exact score.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightbook.llm import vectors
from nightbook.llm.arrays import (
    find_equal_runs,
    expand_ranges,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
)
from nightbook.llm.frames import checkpoint, checkpoint_result
from nightbook.llm.pruned_graph import NO_NODE, beam_search, build_graph
from nightbook.llm.vectors import to_matrix


def build_vector_index(
    df: DataFrame,
    degree: int = 32,
    beam: int = 40,
    relaxation: float = 1.2,
    shard_rows: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Build an index with one node per ``shard`` and distinct ``vector``, holding its ``ids`` and ``edges``.

    A beam search of width ``beam`` finds each node's candidate neighbours, and pruning with ``relaxation``
    keeps up to ``degree`` of them. Vectors whose norms differ by more than a factor of two go into separate
    graphs, identified by ``band``. Each edge refers to a ``slot`` in the same graph.

    Rows with a null id are dropped, as are vectors that are null, empty, zero or have a null or non-finite
    component. Rows are deduplicated by id, keeping the smallest vector. Short vectors are zero-padded. Empty
    input produces an empty index, and other columns are ignored. Each task holds one shard in memory.
    """
    if degree < 2 or beam < 1 or relaxation < 1:
        raise ValueError(
            "degree must be at least 2, and beam and relaxation at least 1"
        )

    def index_shard(shard: pa.Table) -> pa.Table:
        return _build_shard_nodes(shard, degree, beam, relaxation)

    def build_nodes() -> DataFrame:
        valid_df = checkpoint(_filter_nonzero_vectors(df, id_col, vector_col))
        num_shards = vectors.num_partitions_for(valid_df.count(), shard_rows)
        dtype = valid_df.schema["vector"].dataType.simpleString()
        schema = f"shard bigint, band int, slot int, ids array<bigint>, vector {dtype}, edges array<int>"
        grouped = vectors.group_one_per_partition(
            vectors.with_shard(valid_df, num_shards), F.col("shard"), num_shards
        )
        return grouped.applyInArrow(index_shard, schema)

    return checkpoint_result(df.sparkSession, build_nodes)


def find_nearest_neighbours(
    queries: DataFrame,
    index: DataFrame,
    count: int = 20,
    beam: int = 96,
    exclude_own: bool = True,
    block_rows: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``neighbour_id`` and ``score`` for each query's top ``count`` neighbours.

    The score is the inner product of the original vectors, summed in order in double precision. Results are
    ranked by descending score, then ascending id. ``exclude_own`` excludes the row with the query's own id.
    If the index has fewer than ``count`` rows, all are returned. A wider ``beam`` improves recall.

    Queries are filtered and deduplicated like indexed rows. Each task holds one shard and ``block_rows`` queries.
    """
    valid_queries_df = checkpoint(_filter_nonzero_vectors(queries, id_col, vector_col))
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    neighbours_df = vectors.search_shards(
        index,
        num_shards,
        valid_queries_df,
        vectors.num_partitions_for(valid_queries_df.count(), block_rows),
        partial(_search_shard, count=count, beam=beam, exclude_own=exclude_own),
        pa.schema({"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}),
        count,
    )
    return neighbours_df.select(
        "query_id", "rank", F.col("id").alias("neighbour_id"), "score"
    )


def _filter_nonzero_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return vectors.select_valid_vectors(
        df, id_col, vector_col, F.exists(vector_col, lambda x: x != 0)
    )


def _build_shard_nodes(
    shard: pa.Table, degree: int, beam: int, relaxation: float
) -> pa.Table:
    shard = shard.sort_by("id")
    unique_vectors, first_idx, node_idx, id_counts = np.unique(
        to_matrix(shard["vector"]), True, True, True, axis=0
    )
    ids = to_list_array(
        shard["id"].to_numpy()[np.argsort(node_idx, kind="stable")], id_counts
    )
    norms = np.hypot.reduce(unique_vectors, axis=1, initial=0)
    bands = np.round(np.log2(norms)).astype(np.int32)

    def build_band_graph(band: int) -> pa.Table:
        members = np.random.default_rng(0).permutation(np.flatnonzero(bands == band))
        # An extra dimension puts all points on the unit sphere, where the nearest has the largest inner product.
        max_norm = norms[members].max()
        extra_dim = np.sqrt(1 - (norms[members] / max_norm) ** 2)
        points = np.column_stack([unique_vectors[members] / max_norm, extra_dim])
        edges = build_graph(points.astype(np.float32), degree, beam, relaxation)
        return pa.table(
            {
                "shard": shard["shard"].take(members),
                "band": bands[members],
                "slot": np.arange(len(members), dtype=np.int32),
                "ids": ids.take(members),
                "vector": shard["vector"].take(first_idx[members]),
                "edges": to_list_array(
                    edges[edges != NO_NODE], (edges != NO_NODE).sum(axis=1)
                ),
            }
        )

    return pa.concat_tables(map(build_band_graph, np.unique(bands)))


def _search_shard(
    nodes: pa.Table, queries: pa.Table, count: int, beam: int, exclude_own: bool
) -> dict[str, np.ndarray]:
    nodes = nodes.sort_by([("band", "ascending"), ("slot", "ascending")])
    graphs = (
        nodes.slice(*run) for run in zip(*find_equal_runs(nodes["band"].to_numpy()))
    )
    results = [_search_graph(graph, queries, count + 1, beam) for graph in graphs]
    query_idx, ids, scores = map(np.concatenate, zip(*results))
    query_ids = queries["id"].to_numpy()[query_idx]
    order = np.lexsort([ids, -scores, query_idx])
    if exclude_own:
        order = order[(ids != query_ids)[order]]
    starts, lengths = find_equal_runs(query_idx[order])
    top_k = order[expand_ranges(starts, np.minimum(lengths, count))]
    return {"query_id": query_ids[top_k], "id": ids[top_k], "score": scores[top_k]}


def _search_graph(
    graph: pa.Table, queries: pa.Table, count: int, beam: int
) -> tuple[np.ndarray, ...]:
    """Return the query index, row id and exact score of the top candidates. The beam search runs in single
    precision, so twice as many nodes as needed are rescored.
    """
    points = to_matrix(graph["vector"])
    query_vectors = to_matrix(queries["vector"], points.shape[1])
    degrees = pc.list_value_length(graph["edges"]).to_numpy()
    edges = np.full((len(graph), degrees.max()), NO_NODE, np.int32)
    edges[segment_ids(degrees), expand_ranges(0, degrees)] = pc.list_flatten(
        graph["edges"]
    ).to_numpy()

    query_norms = np.hypot.reduce(query_vectors, axis=1, initial=0, keepdims=True)
    unit_queries = (query_vectors / np.where(query_norms > 0, query_norms, 1)).astype(
        np.float32
    )
    scaled_points = (points / np.hypot.reduce(points, axis=1, initial=0).max()).astype(
        np.float32
    )
    candidates = beam_search(scaled_points, edges, unit_queries, max(beam, 2 * count))[
        :, : 2 * count
    ]
    query_idx = np.nonzero(candidates != NO_NODE)[0]
    node_idx = candidates[candidates != NO_NODE]
    scores = np.zeros(len(query_idx))
    for query_values, point_values in zip(query_vectors.T.copy(), points.T.copy()):
        scores += query_values[query_idx] * point_values[node_idx]

    id_counts = pc.list_value_length(graph["ids"]).to_numpy()
    capped_counts = np.minimum(id_counts[node_idx], count)
    ids = pc.list_flatten(graph["ids"]).to_numpy()[
        expand_ranges(lengths_to_offsets(id_counts)[node_idx], capped_counts)
    ]
    return np.repeat(query_idx, capped_counts), ids, np.repeat(scores, capped_counts)
