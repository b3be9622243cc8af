"""Allow or block pages by URL rules, falling back to the host link graph when no rule matches.

Trust propagates from trusted seeds along links, as in Gyongyi et al., "Combating Web Spam with TrustRank"
(2004). Distrust propagates from blocked seeds along reversed links, penalising hosts that link to them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightbook.llm.frames import (
    ascii_lower,
    attach_skewed,
    null_to_empty,
    get_shuffle_partitions,
    checkpoint,
    make_rolling_checkpointer,
    checkpoint_result,
)
from nightbook.operators.tally import WriteMetrics

ALLOW, BLOCK = "allow", "block"

# Adjacency lists longer than this are salted into chunks of about this size.
_LINKS_PER_PIECE = 4096
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column | str) -> Column:
    return ascii_lower(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def find_matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Block rules win ties."""
    cases = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        outcome = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        cases.append(F.when(is_match, outcome))
    return F.coalesce(*cases, F.lit(None).cast("struct<name: string, verdict: string>"))


def extract_host_links(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return the distinct links from a page's host (``source``) to a different host (``target``)."""
    linked_hosts = F.array_distinct(F.regexp_extract_all(html_col, F.lit(_LINKED_HOST)))
    links = pages.select(
        url_host(url_col).alias("source"), F.explode(linked_hosts).alias("target")
    )
    links = links.withColumn("target", ascii_lower(F.col("target")))
    return links.filter("source <> '' AND source <> target").distinct()


def compute_seed_weights(
    pages: DataFrame, rules: Sequence[UrlRule], url_col: str = "url"
) -> DataFrame:
    """Return the fraction of pages per ``host`` that the rules allow (``trust``) and block (``distrust``)."""
    host = url_host(url_col)
    verdict = find_matching_rule(host, url_path(url_col), rules)["verdict"]
    return pages.groupBy(host.alias("host")).agg(
        (F.count_if(verdict == ALLOW) / F.count("*")).alias("trust"),
        (F.count_if(verdict == BLOCK) / F.count("*")).alias("distrust"),
    )


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    steps: int | None = None,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` by personalised PageRank for each ``host`` that is a seed or has links.

    Ranks are scaled so that each seed starts with its own weight, regardless of graph size. In each
    iteration a host distributes ``damping`` times the mass it last received evenly among its neighbours.
    Iteration stops when the total residual mass is below ``tolerance``, which bounds the total rank error
    by ``tolerance * damping / (1 - damping)``. ``steps`` optionally caps the number of iterations. Sums use
    decimals, so they are order-independent. The links are partitioned once; each iteration shuffles only
    per-host amounts.
    """
    if steps is None and (damping >= 1 or tolerance <= 0):
        raise ValueError("without steps, damping must be below 1 and tolerance above 0")
    node_keys = ["host", "trusting"]
    amount = F.col("amount")
    num_salts = F.ceil(F.col("degree") / _LINKS_PER_PIECE)
    edges = checkpoint(
        links.selectExpr(
            "stack(2, source, target, true, target, source, false) AS (host, next, trusting)"
        )
    )
    degrees = checkpoint(edges.groupBy(node_keys).agg(F.count("*").alias("degree")))
    salted_edges = edges.join(degrees, node_keys).withColumn(
        "piece", F.pmod(F.xxhash64("next"), num_salts)
    )
    adjacency = checkpoint(
        salted_edges.groupBy(*node_keys, "piece").agg(
            F.collect_list("next").alias("next")
        )
    )
    adjacency = adjacency.repartition(
        get_shuffle_partitions(links), *node_keys, "piece"
    )
    # If an executor is lost, its partitions are recomputed from the checkpoint.
    adjacency.persist(StorageLevel.DISK_ONLY)
    checkpoint_step = make_rolling_checkpointer(links.sparkSession)

    def to_decimal(value: Column, name: str = "amount") -> Column:
        return value.cast("decimal(28, 15)").alias(name)

    def update_ranks(
        previous: DataFrame, amounts: DataFrame
    ) -> tuple[DataFrame, float]:
        combined = previous.unionByName(
            amounts.withColumn("total", amount), allowMissingColumns=True
        )
        aggs = (
            F.max("degree").alias("degree"),
            to_decimal(F.sum(amount)),
            to_decimal(F.sum("total"), "total"),
        )
        metrics = WriteMetrics(
            moving=F.zeroifnull(F.sum(F.when(F.isnotnull("degree"), amount))).cast(
                "double"
            )
        )
        return (
            checkpoint_step(metrics.watch(combined.groupBy(node_keys).agg(*aggs))),
            metrics["moving"],
        )

    seed_amounts = seeds.selectExpr(
        "host", "stack(2, true, trust, false, distrust) AS (trusting, amount)"
    )
    (ranks, residual), iteration = (
        update_ranks(
            degrees,
            seed_amounts.filter(amount > 0).select(*node_keys, to_decimal(amount)),
        ),
        0,
    )
    try:
        while residual >= tolerance and iteration != steps:
            contribution = to_decimal(amount.cast("double") * damping / F.col("degree"))
            salt = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("piece")
            contributions = ranks.filter(amount > 0).select(
                *node_keys, contribution, salt
            )
            messages = adjacency.join(
                contributions.hint("shuffle_hash"), [*node_keys, "piece"]
            )
            messages = messages.select(
                F.explode("next").alias("host"), "trusting", amount
            )
            (ranks, residual), iteration = (
                update_ranks(ranks.drop("amount"), messages),
                iteration + 1,
            )
    finally:
        adjacency.unpersist()

    def sum_rank_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("total")))).cast("double")

    is_trust = F.col("trusting")
    return ranks.groupBy("host").agg(
        sum_rank_where(is_trust).alias("trust"),
        sum_rank_where(~is_trust).alias("distrust"),
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    threshold: float = 0.5,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to every page.

    The longest matching rule sets the verdict. If none matches, a page is blocked when its host's distrust
    exceeds its trust by more than ``threshold``. ``seeds`` defaults to ``compute_seed_weights``. A URL that
    is null or has no ``://`` gets an empty host and path and is allowed. Null HTML yields no links, and
    links are deduplicated across pages. Each page and its links must fit in one task's memory.
    """
    seeds = (
        compute_seed_weights(pages, rules, url_col=url_col) if seeds is None else seeds
    )
    ranks = checkpoint_result(
        pages.sparkSession,
        lambda: propagate_trust(extract_host_links(pages, url_col, html_col), seeds),
    )
    host, path = url_host(url_col), url_path(url_col)

    def build_output_struct(rank: Column) -> Column:
        trust, distrust = (
            F.zeroifnull(rank[name]).alias(name) for name in ("trust", "distrust")
        )
        return F.struct(host.alias("host"), path.alias("path"), trust, distrust)

    rule = find_matching_rule(F.col("host"), F.col("path"), rules)
    link_verdict = F.when(
        F.col("distrust") - F.col("trust") > threshold, BLOCK
    ).otherwise(ALLOW)
    verdict_cols = {
        "rule": rule["name"],
        "verdict": F.coalesce(rule["verdict"], link_verdict),
    }
    return attach_skewed(pages, host, ranks, build_output_struct).withColumns(
        verdict_cols
    )
