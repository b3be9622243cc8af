"""Near-duplicate detection using tensored MinHash, verification on full shingle sets and connected components.

Documents with identical shingle sets form one *node*. Only components are needed, so a bucket's pairs are never
enumerated. Each node is first compared with the lowest node in its buckets, which connects most groups. Buckets
that still span several components are pruned of members that overlap too little with any other component. The
remaining borderline cases are compared exactly in blocks of bounded size, each of which emits only a spanning
forest of its matches. When there are many blocks, a set is sent only to those that could contain a match.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightbook.llm.frames import (
    ROW_KEY_COLUMNS,
    attach,
    first_row_by_id,
    is_first_per_row_key,
    select_keyed_texts,
    row_key,
    get_shuffle_partitions,
    checkpoint,
    checkpoint_result,
)
from nightbook.llm.minhash import (
    BandingConfig,
    meets_jaccard_threshold,
    shingle_hashes,
    minhash_signature,
    find_spanning_edges,
)
from nightbook.llm.prefix_bounds import find_candidate_blocks
from nightbook.operators.components import (
    connected_components,
    build_edges_from_shared_codes,
)
from nightbook.operators.joins import join_lookup
from nightbook.operators.sizing import with_join_hint

# Target number of shingles, and approximate maximum number of nodes, per block.
_BLOCK_SHINGLES = 2**19
_BLOCK_NODES = 512
# Up to this many blocks, replicating a set to all of them is cheaper than finding its candidate blocks.
_FEW_BLOCKS = 16


def group_near_copies(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    banding: BandingConfig = BandingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near-duplicate documents, adding ``n_shingles``, ``component_id``, ``kept`` and ``chosen``.

    Texts are tokenised on ASCII whitespace, with A to Z lower-cased. Each text is represented by its distinct
    shingles, or by one shingle of all its words if it is too short. Two texts match if their Jaccard similarity
    is at least ``percent``. Every match is verified on the full sets, and the false negative probability is at
    most ``banding.miss_probability``. ``component_id`` is the smallest id in the connected component, and rows
    with that id are marked ``kept``.

    Texts that are null or have no words match nothing. Null ids sort last, so they identify a component only
    if it has no other id. With duplicate ids, several rows are ``kept`` but exactly one is ``chosen``. Each
    text is loaded in full by one task and needs about 200 bytes per word during comparison.
    """

    def compute_components() -> DataFrame:
        texts_df = select_keyed_texts(docs, id_col, text_col)
        signatures_df = texts_df.withColumn(
            "set", minhash_signature(F.col("text"), shingle_words, banding)
        )
        signatures_df = checkpoint(
            signatures_df.select(*ROW_KEY_COLUMNS, "id", "set.*")
        )
        nodes = (
            signatures_df.filter("size > 0")
            .groupBy("digest")
            .agg(first_row_by_id("halves").alias("first"))
        )
        nodes = checkpoint(
            nodes.select(
                F.monotonically_increasing_id().alias("node"), "digest", "first.*"
            )
        )

        members_df = checkpoint(_find_candidate_buckets(nodes, banding))
        candidates_df = nodes.join(members_df.select("node").distinct(), "node").select(
            *ROW_KEY_COLUMNS, "node"
        )
        texts_df = checkpoint(
            texts_df.join(candidates_df.hint("merge"), ROW_KEY_COLUMNS)
            .select("node", "text")
            .distinct()
        )
        roots_df = _EdgeFinder(texts_df, shingle_words, percent).components(members_df)

        components_df = checkpoint(_with_component(nodes.drop("halves"), roots_df))
        canonical_df = components_df.groupBy("component").agg(
            first_row_by_id().alias("first")
        )
        digest_lookup_df = checkpoint(
            join_lookup(components_df, canonical_df, ["component"]).select(
                "digest", "first"
            )
        )
        joined_df = join_lookup(
            signatures_df.drop("halves").distinct(), digest_lookup_df, ["digest"]
        )
        return joined_df.selectExpr(
            *ROW_KEY_COLUMNS,
            "size AS n_shingles",
            "coalesce(first.id, id) AS component_id",
            "coalesce(first.id, id) <=> id AS kept",
            "coalesce(first.doc = doc AND first.tag = tag, true) AS chosen",
        )

    def break_ties(result: Column) -> Column:
        return result.withField("chosen", result["chosen"] & is_first_per_row_key(docs))

    return attach(
        docs,
        row_key(id_col, text_col),
        checkpoint_result(docs.sparkSession, compute_components),
        break_ties,
    )


def _find_candidate_buckets(nodes: DataFrame, banding: BandingConfig) -> DataFrame:
    """Return the members of LSH buckets with more than one node, each with its bucket's ``lowest`` node."""
    # Each node explodes into one row per table, so partitions sized by the input files would be far too large.
    repartitioned_df = nodes.select("node", "halves").repartition(
        get_shuffle_partitions(nodes), "node"
    )
    members_df = repartitioned_df.select(
        "node", F.explode(banding.table_keys(F.col("halves"))).alias("bucket")
    )
    buckets_df = members_df.groupBy("bucket").agg(
        F.min("node").alias("lowest"), F.count("*").alias("members")
    )
    return members_df.join(
        checkpoint(buckets_df.filter("members > 1").drop("members")).hint("merge"),
        "bucket",
    )


def _with_component(
    nodes: DataFrame, roots_df: DataFrame, name: str = "component"
) -> DataFrame:
    joined_df = nodes.join(with_join_hint(roots_df), "node", "left")
    return joined_df.withColumn(name, F.coalesce("root", "node")).drop("root")


def _filter_unresolved_buckets(members_df: DataFrame) -> DataFrame:
    """Keep the members of buckets that span more than one component."""
    buckets_df = members_df.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("open")
    )
    return members_df.join(
        checkpoint(buckets_df.filter("open")).hint("merge"), "bucket", "semi"
    )


@dataclass(frozen=True)
class _EdgeFinder:
    """Finds near-duplicate edges between the nodes in ``texts``."""

    texts: DataFrame
    words: int
    percent: int

    def components(self, members_df: DataFrame) -> DataFrame:
        """Return each ``node``'s component ``root``, given all true matches within the buckets of ``members_df``."""
        pairs_df = (
            members_df.groupBy("node")
            .agg(F.min("lowest").alias("root"))
            .filter("root < node")
        )
        roots_df = connected_components(self._confirm(pairs_df))
        unresolved_df = checkpoint(
            _filter_unresolved_buckets(
                _with_component(members_df.drop("lowest"), roots_df)
            )
        )
        if unresolved_df.isEmpty():
            return roots_df
        sets_df = checkpoint(self._within_reach(unresolved_df))
        buckets_df = checkpoint(
            unresolved_df.join(sets_df, "node", "semi").select(
                "node", F.col("bucket").alias("code")
            )
        )
        clustered_df = _with_component(
            sets_df,
            connected_components(build_edges_from_shared_codes(buckets_df)),
            "cluster",
        )
        return connected_components(
            roots_df.unionByName(_link_in_blocks(clustered_df, self.percent))
        )

    def _confirm(self, pairs_df: DataFrame) -> DataFrame:
        root_texts_df = self.texts.toDF("root", "other")
        joined_df = pairs_df.join(self.texts.hint("merge"), "node").join(
            root_texts_df.hint("merge"), "root"
        )
        is_similar = meets_jaccard_threshold(
            F.col("text"), F.col("other"), self.words, self.percent
        )
        return checkpoint(joined_df.filter(is_similar).select("node", "root"))

    def _within_reach(self, members_df: DataFrame) -> DataFrame:
        """Return the shingle ``set`` of each member that overlaps other components enough to possibly match one.

        A shingle is *private* if no other component contains it. Private shingles are never in a pair's
        intersection, so the union is at least one set plus the private shingles of the other, which must
        be in the same bucket.
        """
        nodes = (
            members_df.select("node", "component")
            .distinct()
            .join(self.texts.hint("merge"), "node")
        )
        sets_df = checkpoint(
            nodes.withColumn("set", shingle_hashes(F.col("text"), self.words)).drop(
                "text"
            )
        )
        size = F.size("set").cast("bigint").alias("size")
        shingles_df = sets_df.select("node", "component", size, "set").withColumn(
            "bucket", F.explode("set")
        )
        shared_counts_df = (
            _filter_unresolved_buckets(shingles_df.drop("set"))
            .groupBy("node", "size")
            .count()
        )
        # Maximum number of private shingles a matching node may have, multiplied by the percent threshold.
        slack = (100 * F.col("count") - self.percent * F.col("size")).alias("room")
        candidates_df = shared_counts_df.select(
            "node", "size", (F.col("size") - F.col("count")).alias("private"), slack
        )
        candidates_df = checkpoint(
            members_df.join(candidates_df.filter("room >= 0").hint("merge"), "node")
        )
        min_private_df = checkpoint(
            candidates_df.groupBy("bucket").agg(F.min("private").alias("fewest"))
        )
        matchable_df = candidates_df.join(
            min_private_df.hint("merge"), "bucket"
        ).filter(f"{self.percent} * fewest <= room")
        return sets_df.join(matchable_df.select("node", "size").distinct(), "node")


def _link_in_blocks(nodes: DataFrame, percent: int) -> DataFrame:
    """Find spanning edges between the components of each ``cluster``, a group of nodes connected by buckets.

    Each cluster is hash-partitioned into blocks. Blocks of its largest component need not be compared with
    each other. When there are many blocks, a set is sent only to those from ``find_candidate_blocks``, which
    loses no matches.
    """
    nodes = nodes.withColumn(
        "weight", F.greatest("size", F.lit(_BLOCK_SHINGLES // _BLOCK_NODES))
    )
    component_weights_df = nodes.groupBy("cluster", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest = F.max(F.struct("weight", "component"))
    clusters_df = component_weights_df.groupBy("cluster").agg(
        largest["component"].alias("largest"),
        F.ceil(largest["weight"] / _BLOCK_SHINGLES).alias("inner"),
        F.ceil((F.sum("weight") - largest["weight"]) / _BLOCK_SHINGLES).alias("outer"),
    )
    num_inner = F.col("inner")
    num_outer = F.col("outer")
    node_hash = F.xxhash64("node")
    in_largest = F.col("component") == F.col("largest")
    block = F.when(in_largest, num_outer + F.pmod(node_hash, num_inner)).otherwise(
        F.pmod(node_hash, num_outer)
    )
    max_target_block = (
        F.when(in_largest, num_outer).otherwise(num_outer + num_inner) - 1
    )
    has_few_blocks = num_outer + num_inner <= _FEW_BLOCKS
    clusters_df = checkpoint(clusters_df.filter(num_outer > 0))
    blocked_df = join_lookup(nodes, clusters_df, ["cluster"], "inner").withColumn(
        "block", block
    )
    replicated_df = blocked_df.filter(has_few_blocks).withColumn(
        "meets", F.explode(F.sequence(F.lit(0), max_target_block))
    )
    if not clusters_df.filter(~has_few_blocks).isEmpty():
        large_clusters_df = checkpoint(blocked_df.filter(~has_few_blocks))
        candidates_df = large_clusters_df.join(
            checkpoint(find_candidate_blocks(large_clusters_df, percent)).hint("merge"),
            "node",
        )
        replicated_df = replicated_df.unionByName(
            candidates_df.filter(F.col("meets") <= max_target_block)
        )
    return _compare_blocks(
        replicated_df.select("cluster", "component", "set", "block", "meets"), percent
    )


def _compare_blocks(replicated_df: DataFrame, percent: int) -> DataFrame:
    def compare_block_pair(rows: pa.Table) -> pa.Table:
        block = rows["block"].to_numpy()
        target_block = rows["meets"].to_numpy()
        return find_spanning_edges(
            rows.filter(block <= target_block),
            rows.filter(block >= target_block),
            percent,
        )

    block_pairs = replicated_df.groupBy(
        "cluster", F.least("block", "meets"), F.greatest("block", "meets")
    )
    return block_pairs.applyInArrow(compare_block_pair, "node bigint, root bigint")
