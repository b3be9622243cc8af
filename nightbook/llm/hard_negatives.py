"""Hard negative mining for retriever training: find rows with a different label that score close to a positive.

Both the positive and the negative search are exact. Blocks of anchors are paired with shards of the rows,
each shard is searched with a GNAT, and Spark merges the top results across shards. For positives, rows are
sharded by label and an anchor searches only its own label's shards. Negatives may be in any shard.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightbook.llm import vectors
from nightbook.llm.frames import checkpoint, checkpoint_result
from nightbook.llm.gnat import MAGNITUDE_LIMIT, NO_INDEX, Gnat
from nightbook.llm.vectors import to_matrix
from nightbook.operators.joins import join_lookup
from nightbook.operators.ordering import with_exclusive_prefix_sum


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    num_positives: int = 5,
    num_negatives: int = 3,
    window_percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    shard_rows: int = 8192,
    block_rows: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Return ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Each component x is quantised to ``floor(scale * x)``, and a row's score is its integer inner product with
    the anchor; components and scores are clamped to +/-2**62. Rows are ranked by descending score, then by
    ascending id. An anchor's positives are the top ``num_positives`` other rows with the same label. Each
    positive is paired with the top ``num_negatives`` rows of other labels whose score is within
    ``window_percent`` of its own, bounds inclusive, so a positive that scores below zero gets none. If fewer
    rows qualify, all of them are returned.

    Rows are skipped if their id, label or vector is null, or if a component is null or not finite. Rows with
    the same id are deduplicated, keeping the minimum. Short or empty vectors are zero-padded. Empty input
    gives an empty result, and other columns are ignored. Each task holds ``shard_rows`` rows and
    ``block_rows`` score windows in memory.
    """

    def build_triplets() -> DataFrame:
        extra_cols = {"label": F.col(label_col), "is_anchor": is_anchor}
        valid_df = checkpoint(
            vectors.select_valid_vectors(
                rows, id_col, vector_col, F.isnotnull(label_col), **extra_cols
            )
        )
        row_count, anchor_count = valid_df.agg(
            F.count("*"), F.count_if("is_anchor")
        ).first()
        num_shards = vectors.num_partitions_for(row_count, shard_rows)

        def make_search_args(
            keys: list[str], same_label: bool, count: int
        ) -> tuple[Callable, pa.Schema, int]:
            search = partial(
                _search_shard,
                keys=keys,
                same_label=same_label,
                count=count,
                scale=scale,
            )
            return (
                search,
                pa.schema(dict.fromkeys([*keys, "id", "score"], pa.int64())),
                count,
            )

        sharded_by_label, num_label_shards, max_anchors = _shard_by_label(
            valid_df, num_shards, shard_rows
        )
        unbounded_window = {
            "anchor_id": F.col("id"),
            "lowest": F.lit(-MAGNITUDE_LIMIT),
            "highest": F.lit(MAGNITUDE_LIMIT),
        }
        anchors = checkpoint(
            sharded_by_label.filter("is_anchor").withColumns(unbounded_window)
        )
        pair_cols = ["anchor_id", "positive_id", "positive_score"]
        positives = vectors.search_shards(
            sharded_by_label.select("shard", "id", "vector", "label"),
            num_label_shards,
            anchors,
            vectors.num_partitions_for(max_anchors, block_rows),
            *make_search_args(pair_cols[:1], True, num_positives),
            visits=F.sequence(
                "first_shard", F.col("first_shard") + F.col("shards") - 1
            ),
        )
        pairs = positives.select("anchor_id", "id", "score").toDF(*pair_cols)

        low, high = (
            F.col("positive_score").cast("decimal(19,0)") * percent / 100
            for percent in window_percent
        )
        bounds = {
            "lowest": F.ceil(low).cast("bigint"),
            "highest": F.floor(high).cast("bigint"),
        }
        windows = pairs.withColumns(bounds).filter("lowest <= highest")
        anchor_vectors = anchors.select("anchor_id", "id", "vector", "label")
        negatives = vectors.search_shards(
            vectors.with_shard(valid_df.drop("is_anchor"), num_shards),
            num_shards,
            checkpoint(windows.join(anchor_vectors.hint("merge"), "anchor_id")),
            vectors.num_partitions_for(anchor_count * num_positives, block_rows),
            *make_search_args(pair_cols, False, num_negatives),
        )
        return negatives.selectExpr(
            *pair_cols[:2],
            "rank",
            "id AS negative_id",
            pair_cols[2],
            "score AS negative_score",
        )

    return checkpoint_result(rows.sparkSession, build_triplets)


def _shard_by_label(
    rows: DataFrame, num_bins: int, shard_rows: int
) -> tuple[DataFrame, int, int]:
    """Return the rows with a ``shard`` column, the shard count, and the maximum anchors searching any shard.

    Labels are hashed into ``num_bins`` bins, so rare labels share a shard. Each bin gets as many consecutive
    ``shards`` as its rows need, starting at ``first_shard``, so a frequent label does not overload any shard.
    """
    binned = rows.withColumn("bin", F.pmod(F.xxhash64("label"), F.lit(num_bins)))
    shards_per_bin = F.ceil(F.count("*") / shard_rows)
    anchors_per_bin = F.count_if("is_anchor")
    bin_sizes = checkpoint(
        binned.groupBy("bin").agg(
            shards_per_bin.alias("shards"), anchors_per_bin.alias("anchors")
        )
    )
    num_shards, max_anchors = bin_sizes.agg(F.sum("shards"), F.max("anchors")).first()
    bin_offsets = checkpoint(
        with_exclusive_prefix_sum(
            bin_sizes.drop("anchors"), ["bin"], F.col("shards"), "first_shard"
        )
    )
    shard = F.col("first_shard") + F.pmod(F.xxhash64("id"), "shards")
    return (
        join_lookup(binned, bin_offsets, ["bin"]).withColumn("shard", shard),
        num_shards or 1,
        max_anchors or 0,
    )


def _search_shard(
    rows: pa.Table,
    windows: pa.Table,
    keys: list[str],
    same_label: bool,
    count: int,
    scale: int,
) -> dict[str, np.ndarray]:
    def quantise(table: pa.Table, width: int | None = None) -> np.ndarray:
        return np.floor(
            np.clip(
                to_matrix(table["vector"], width),
                -MAGNITUDE_LIMIT / scale,
                MAGNITUDE_LIMIT / scale,
            )
            * scale
        )

    rows = rows.sort_by("id")
    ids = rows["id"].to_numpy()
    anchor_ids = windows["id"].to_numpy()
    distinct_labels = pc.unique(rows["label"])
    labels, anchor_labels = (
        pc.index_in(table["label"], distinct_labels).fill_null(NO_INDEX).to_numpy()
        for table in (rows, windows)
    )

    def is_allowed(window_idx: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
        return ((labels[row_idx] == anchor_labels[window_idx]) == same_label) & (
            ids[row_idx] != anchor_ids[window_idx]
        )

    points = quantise(rows)
    bounds = windows["lowest"].to_numpy(), windows["highest"].to_numpy()
    best_rows, scores = Gnat(points).best_in_windows(
        quantise(windows, points.shape[1]), *bounds, count, is_allowed
    )
    window_idx, rank_idx = np.nonzero(best_rows != NO_INDEX)
    matches = {
        "id": ids[best_rows[window_idx, rank_idx]],
        "score": scores[window_idx, rank_idx],
    }
    return {key: windows[key].to_numpy()[window_idx] for key in keys} | matches
