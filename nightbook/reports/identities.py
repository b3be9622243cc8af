"""Entity resolution for securities and accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightbook.functions.text import identifying_code
from nightbook.operators.components import (
    connected_components,
    build_edges_from_shared_codes,
)
from nightbook.operators.joins import join_lookup
from nightbook.operators.staging import ACCOUNT_STAGING
from nightbook.session import materialize


def link_securities(holdings: DataFrame) -> DataFrame:
    """Group securities that are transitively linked by a shared CUSIP or symbol."""
    securities = holdings.select(
        F.col("entity_id").alias("node"), "cusip", "symbol"
    ).distinct()
    prefixed_codes = (
        F.concat(F.lit(f"{code_type}:"), identifying_code(code_type))
        for code_type in ("cusip", "symbol")
    )
    codes = securities.select("node", F.explode(F.array(*prefixed_codes)).alias("code"))
    return _group_by_shared_codes(codes).drop("code_count")


def link_accounts(accounts: DataFrame, staged_accounts: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by a current or historical account number."""
    account_number = identifying_code("account_number").alias("code")
    stored = accounts.select(F.col("entity_id").alias("node"), account_number)
    staged = staged_accounts.select(
        ACCOUNT_STAGING.typed_key("entity_id").alias("node"), account_number
    )
    linked = _group_by_shared_codes(stored.union(staged.filter(F.isnotnull("node"))))
    return linked.withColumnRenamed("code_count", "number_count")


def _group_by_shared_codes(codes: DataFrame) -> DataFrame:
    """Return each node with its connected component's lowest id, size and code count. Null codes add no edges."""
    codes = materialize(codes.distinct())
    non_null_codes = codes.filter(F.isnotnull("code"))
    roots = connected_components(build_edges_from_shared_codes(non_null_codes))
    # Assign each code to its lowest node id so it is counted only once.
    code_counts = (
        non_null_codes.groupBy("code")
        .agg(F.min("node").alias("node"))
        .groupBy("node")
        .count()
    )
    nodes = codes.select("node").distinct().join(roots, "node", "left")
    nodes = nodes.select("node", F.coalesce("root", "node").alias("group_id"))
    nodes = materialize(nodes.join(code_counts, "node", "left"))
    groups = nodes.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.zeroifnull(F.sum("count")).alias("code_count"),
    )
    members = join_lookup(nodes, groups, ["group_id"], "inner")
    return members.select(
        F.col("node").alias("entity_id"), "group_id", "group_size", "code_count"
    )
