"""Builders for small test corpora. All texts, pages and toxic terms in these tests are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

# Null, empty, whitespace-only, single-word, control-character and mixed-script texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "word",
    "\x00\x1c\x85  x",
    "ΟΔΟΣ İstanbul 東京 😀",
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ko mi ru te la shon vi ped gu"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], tag: object) -> str:
    """Replace the words at ``positions`` with placeholder words derived from ``tag``."""
    words = text.split()
    for position in positions:
        words[position] = f"edit{tag}x{position}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of the texts, with ``doc_id`` numbered from 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts)).repartition(3)


def collect_sorted_by_id(
    df: DataFrame, *columns: str, id_col: str = "doc_id"
) -> list[tuple]:
    return [tuple(row) for row in df.orderBy(id_col).select(*columns).collect()]
