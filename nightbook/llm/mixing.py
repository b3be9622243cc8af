"""Mix data sources to target weights, with a cap on the number of epochs per source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightbook.llm.frames import (
    WORD_PATTERN,
    attach_skewed,
    null_to_empty,
    checkpoint,
    checkpoint_result,
)
from nightbook.operators.joins import join_lookup
from nightbook.operators.ordering import with_exclusive_prefix_sum

# The top 10 of the sampling hash's 62 bits select a bucket, so no task sorts more than one bucket of a source.
_SAMPLE_HASH_BITS = 62
_BUCKET_WIDTH_BITS = 52


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each source a ``weight`` from ``weights`` round-robin, in code point order with nulls last."""
    sources_df = (
        docs.select(F.isnull(source_col).cast("int"), source_col)
        .toDF("unnamed", "name")
        .distinct()
    )
    numbered_df = with_exclusive_prefix_sum(
        checkpoint(sources_df), sources_df.columns, F.lit(1), "number"
    )
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("number") % len(weights)).cast("int"),
    )
    return checkpoint(numbered_df.select("name", weight.alias("weight"))).toDF(
        source_col, "weight"
    )


def plan_mix(
    docs: DataFrame,
    weights_df: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` and ``taken``. All but ``copies`` are word counts.

    ``budget`` times the total word count is allocated to sources by their ``weight`` in ``weights_df``. Each
    target is capped at ``max_epochs`` times the source size, and the excess is redistributed until no target
    exceeds its cap. Every document gets one copy per full epoch. For the remaining partial epoch, documents
    are sampled in seeded hash order, so a source misses its target by at most half a document.

    Null is treated as a regular source. Sources without a positive weight and null or empty texts get no
    copies. Duplicate weights for a source are summed. Rows with the same id and text are sampled together.
    A very long text only needs memory for the text itself and its word list.
    """
    source_key = _source_key(source_col)
    word_count = F.regexp_count(null_to_empty(text_col), F.lit(WORD_PATTERN)).cast(
        "bigint"
    )
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), id_col, text_col), 64 - _SAMPLE_HASH_BITS
    )

    def compute_quotas() -> DataFrame:
        hashed_df = checkpoint(
            docs.select(
                source_key.alias("source"),
                word_count.alias("words"),
                sample_hash.alias("draw"),
            )
        )
        hashed_df = hashed_df.withColumn(
            "cell", F.shiftright("draw", _BUCKET_WIDTH_BITS)
        )
        buckets_df = checkpoint(
            hashed_df.groupBy("source", "cell").agg(F.sum("words").alias("words"))
        )
        source_weights_df = weights_df.groupBy(source_key.alias("source")).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sizes_df = buckets_df.groupBy("source").agg(F.sum("words").alias("source_size"))
        sources_df = sizes_df.join(source_weights_df, "source", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
        return _with_cutoffs(
            _allocate_budget(checkpoint(sources_df), budget, max_epochs),
            buckets_df,
            hashed_df,
        )

    def apply_quota(quota: Column) -> Column:
        epochs = quota["epochs"] + (sample_hash < quota["cutoff"]).cast("int")
        copies = (
            F.when(F.col(text_col).rlike(WORD_PATTERN), epochs).otherwise(0).cast("int")
        )
        return F.struct(
            word_count.alias("size"),
            quota["source_size"].alias("source_size"),
            quota["target"].alias("target"),
            copies.alias("copies"),
            (copies * word_count).alias("taken"),
        )

    return attach_skewed(
        docs,
        source_key,
        checkpoint_result(docs.sparkSession, compute_quotas),
        apply_quota,
    )


def repeat_documents(plan_df: DataFrame) -> DataFrame:
    """Explode the output of ``plan_mix`` into one row per copy, adding a 1-based ``epoch``."""
    return plan_df.withColumn(
        "epoch", F.explode(F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies")))
    )


def _source_key(source_col: str) -> Column:
    return null_to_empty(F.concat(F.lit(":"), F.col(source_col).cast("string")))


def _allocate_budget(
    sources_df: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` by raising the words per unit of weight until the budget is allocated."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= cap)
        num_capped, remaining_budget, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum("source_size") * float(budget)
            - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources_df.withColumn(
                "target", F.least(cap, weight * words_per_weight)
            )
        words_per_weight = max(words_per_weight, remaining_budget / uncapped_weight)
        prev_num_capped = num_capped


def _with_cutoffs(
    sources_df: DataFrame, buckets_df: DataFrame, hashed_df: DataFrame
) -> DataFrame:
    """Add each source's full ``epochs`` and the hash ``cutoff`` below which a document gets an extra copy."""
    sources_df = sources_df.withColumn(
        "epochs", F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    )
    remainders_df = sources_df.selectExpr(
        "source", "target - epochs * source_size AS missing"
    )
    words_before = F.sum("words").over(
        Window.partitionBy("source").orderBy("cell")
    ) - F.col("words")
    cutoff_buckets_df = buckets_df.join(remainders_df, "source").withColumn(
        "missing", F.col("missing") - words_before
    )
    cutoff_buckets_df = checkpoint(
        cutoff_buckets_df.filter("missing >= 0 AND missing < words").drop("words")
    )

    candidates_df = join_lookup(
        hashed_df, cutoff_buckets_df, ["source", "cell"], "inner"
    )
    candidates_df = candidates_df.groupBy("source", "missing", "draw").agg(
        F.sum("words").alias("words")
    )
    midpoint = (
        F.sum("words").over(Window.partitionBy("source").orderBy("draw"))
        - F.col("words") / 2
    )
    cutoff = F.coalesce(
        F.max(F.when(F.col("fits"), F.col("draw") + 1)), F.min("draw")
    ).alias("cutoff")
    cutoffs_df = (
        candidates_df.withColumn("fits", midpoint <= F.col("missing"))
        .groupBy("source")
        .agg(cutoff)
    )
    return sources_df.join(cutoffs_df, "source", "left").fillna({"cutoff": 0})
