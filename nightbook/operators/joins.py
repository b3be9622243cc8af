"""Many-to-one joins that handle key skew on the large side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from nightbook.operators.sizing import fits_broadcast

# A key is hot when it holds more than 1 / HOT_KEY_SALT_BUCKETS of the rows, so there are fewer than
# HOT_KEY_SALT_BUCKETS hot keys. Each gets enough salt buckets that none is larger than that fraction.
HOT_KEY_SALT_BUCKETS = 2000


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` of any size; ``how`` is inner, left, semi or anti.

    Uses a broadcast join if the lookup is small, and otherwise a shuffle join with the hot keys salted.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return join_salting_hot_keys(facts, lookup, keys, how)


def join_salting_hot_keys(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Shuffle join that counts the keys of ``facts`` first and salts only the hot ones.

    The lookup grows by a few thousand rows at most, so it may be as large as ``facts``, and none of
    its rows is replicated more often than it matches. Counting recomputes ``facts``. If that is expensive,
    run ``find_hot_keys`` on their source table and pass the result as ``hot_keys``.
    """
    hot_keys = F.broadcast(find_hot_keys(facts, keys) if hot_keys is None else hot_keys)

    def with_salt_count(df: DataFrame) -> DataFrame:
        join_conditions = [F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in keys]
        salt_count = F.coalesce("_pieces", F.lit(1)).alias("_pieces")
        return df.join(hot_keys, join_conditions, "left").select(
            *df.columns, salt_count
        )

    return _join_on_salt(with_salt_count(facts), with_salt_count(lookup), keys, how)


def join_salted(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, salt_count: int
) -> DataFrame:
    """Shuffle join that salts every key uniformly, for a lookup much smaller than ``facts``.

    It reads ``facts`` only once, so it also works on a stream.
    """
    facts, lookup = (
        df.withColumn("_pieces", F.lit(salt_count)) for df in (facts, lookup)
    )
    return _join_on_salt(facts, lookup.hint("merge"), keys, how)


def find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hot keys as ``_hot_<key>``, with the number of salt buckets for each in ``_pieces``.

    The result has fewer than ``HOT_KEY_SALT_BUCKETS`` rows.
    """
    counts = facts.groupBy(*(F.col(key).alias(f"_hot_{key}") for key in keys)).count()
    salt_count = F.ceil(
        F.col("count") / counts.agg(F.sum("count")).scalar() * HOT_KEY_SALT_BUCKETS
    )
    return (
        counts.withColumn("_pieces", F.least(salt_count, "count"))
        .filter("_pieces > 1")
        .drop("count")
    )


def _join_on_salt(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    # Salt with a row hash rather than a random number, so a retried task partitions its rows the same way.
    hashable_columns = [
        facts[field.name]
        for field in facts.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.xxhash64(*hashable_columns), "_pieces")
    ).drop("_pieces")
    salt_values = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_pieces") - 1))
    replicated_lookup = lookup.withColumn("_salt", salt_values).drop("_pieces")
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
