"""Candidate blocks for a set similarity join, via prefix, length and positional filters (Xiao et al., 2008).

Shingles are ordered globally, rarest first. From their first common shingle onwards, the overlap of two sets
is bounded by the number of shingles remaining in each. That shingle must therefore appear early in both sets,
and its position bounds the size of the other set. Very frequent shingles, such as template boilerplate, sort
last and generate no candidates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightbook.llm.frames import checkpoint
from nightbook.operators.joins import join_lookup

_SHINGLE_KEY = ["cluster", "shingle"]


def find_candidate_blocks(nodes: DataFrame, threshold_pct: int) -> DataFrame:
    """Pair each ``node`` with its candidate blocks (``meets``), given its cluster, component, block, set and size.

    Two sets in the same cluster but different components always get each other's block if their Jaccard
    similarity is at least ``threshold_pct`` percent. Sets are joined to aggregates per shingle and block, so
    pairs of sets are never materialised.
    """
    prefixes = checkpoint(_select_prefix_shingles(nodes, threshold_pct))
    block_stats = prefixes.groupBy(*_SHINGLE_KEY, F.col("block").alias("meets")).agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.min("component").alias("first_component"),
        F.max("component").alias("last_component"),
        F.bool_or("leads").alias("any_leads"),
    )
    block_stats = checkpoint(block_stats)
    candidates = join_lookup(
        prefixes.filter("leads"), block_stats, _SHINGLE_KEY, "inner"
    ).unionByName(
        join_lookup(
            prefixes.filter("NOT leads"),
            block_stats.filter("any_leads"),
            _SHINGLE_KEY,
            "inner",
        )
    )
    size_filtered = candidates.filter("least_size <= reach AND size <= most_reach")
    cross_component = size_filtered.filter(
        "component != first_component OR component != last_component"
    )
    return cross_component.select("node", "meets").distinct()


def _select_prefix_shingles(nodes: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each set's prefix: the shingles that could be the first it shares with a similar set.

    ``reach`` is the maximum size of that other set. ``leads`` is true if the other set may be at least as
    large as this one, so it always holds for the smaller set of a matching pair.
    """
    shingles = nodes.selectExpr(
        "node", "cluster", "component", "block", "size", "explode(set) AS shingle"
    )
    shared_counts = checkpoint(
        shingles.groupBy(_SHINGLE_KEY).count().filter("count > 1")
    )
    shared_shingles = join_lookup(shingles, shared_counts, _SHINGLE_KEY, "inner")
    remaining = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("count"), "shingle"))
        .cast("bigint")
    )
    prefixes = shared_shingles.withColumn("remaining", remaining).filter(
        f"100 * remaining >= {threshold_pct} * size"
    )
    max_match_size = F.expr(
        f"{100 + threshold_pct} * remaining DIV {threshold_pct} - size"
    )
    return prefixes.withColumns(
        {"reach": max_match_size, "leads": max_match_size >= F.col("size")}
    ).drop("count", "remaining")
