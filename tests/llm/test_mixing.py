"""Tests for data mixing: water-filling budget allocation and document sampling."""

import random

import pytest
from pyspark.sql import functions as F

from nightbook.llm.mixing import assign_round_robin_weights, plan_mix, repeat_documents
from nightbook.llm.plans import plan_production_mix
from tests.builders import make_df, values


def make_corpus(spark, sizes_by_source):
    rows = [
        (source, "w " * size)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return make_df(
        spark,
        "doc_id bigint, source string, text string",
        [(n, *row) for n, row in enumerate(rows)],
    )


def weights(spark, **source_weights):
    return make_df(spark, "source string, weight double", source_weights.items())


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs = make_corpus(
        spark, {source: [1] for source in (None, "é", "b", "B", "", "a10", "a2")}
    )
    actual = dict(assign_round_robin_weights(docs, [5, 2, 1]).collect())
    assert actual == {"": 5, "B": 2, "a10": 1, "a2": 5, "b": 2, "é": 1, None: 5}


def test_round_robin_weights_follow_global_order_with_many_sources(
    spark, no_broadcasts
):
    rng = random.Random(3)
    names = sorted(
        {
            "".join(rng.choices('aB "\\é\uffee😀', k=rng.randint(0, 5)))
            for _ in range(3000)
        }
    )
    docs = make_corpus(
        spark, {name: [1, 1] for name in [None, *reversed(names)]}
    ).repartition(3)
    expected = {name: [5, 2, 1][i % 3] for i, name in enumerate([*names, None])}
    assert dict(assign_round_robin_weights(docs, [5, 2, 1]).collect()) == expected


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    docs = make_corpus(spark, {"a": [10], "b": [10] * 5, "c": [10] * 14, "d": [0]})
    planned = plan_mix(docs, weights(spark, a=5, b=2, c=2, d=9), budget=1.5)
    totals = planned.groupBy("source", "target").agg(
        F.sum("taken"), F.min("copies"), F.max("copies")
    )
    assert values(totals) == [
        ("a", 20, 20, 2, 2),
        ("b", 100, 100, 2, 2),
        ("c", 180, 180, 1, 2),
        ("d", 0, 0, 0, 0),
    ]


def test_oversized_budget_respects_caps_and_excludes_unweighted_sources(spark):
    planned = plan_mix(
        make_corpus(spark, {"a": [3], "b": [4], "c": [5]}),
        weights(spark, a=1, b=-1),
        budget=9,
    )
    assert values(planned, "source", "target", "copies") == [
        ("a", 6, 2),
        ("b", 0, 0),
        ("c", 0, 0),
    ]
    assert values(repeat_documents(planned), "source", "epoch") == [("a", 1), ("a", 2)]


def test_sampling_depends_on_seed_but_not_on_partitioning(spark):
    docs = make_corpus(
        spark, {"hot": [1 + n % 9 for n in range(6000)], "small": [5] * 40}
    )

    def sample_hot_source(num_partitions, seed):
        planned = plan_mix(
            docs.repartition(num_partitions),
            weights(spark, hot=1, small=1),
            budget=0.4,
            seed=seed,
        )
        return values(planned.filter("source = 'hot'"), "doc_id", "taken", "target")

    baseline = sample_hot_source(1, seed=0)
    assert sum(row[1] for row in baseline) == pytest.approx(baseline[0][2], abs=4.5)
    assert sample_hot_source(7, seed=0) == baseline != sample_hot_source(7, seed=1)


def test_production_mix_matches_iterative_water_filling(spark):
    rng = random.Random(6)
    sizes = {
        f"s{n:02}": [rng.randrange(30) for _ in range(rng.randint(1, 60))]
        for n in range(14)
    }
    source_weights, capped = {
        source: [5, 2, 1][n % 3] for n, source in enumerate(sizes)
    }, {}
    while True:
        remaining_budget = 1.5 * sum(map(sum, sizes.values())) - sum(capped.values())
        uncapped = {
            source: weight
            for source, weight in source_weights.items()
            if source not in capped
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sum(sizes[source])
            for source in uncapped
            if targets[source] > 2 * sum(sizes[source])
        }
        if not newly_capped:
            break
        capped |= newly_capped
    totals = (
        plan_production_mix(make_corpus(spark, sizes))
        .groupBy("source", "target")
        .agg(F.sum("taken"), F.max("copies"))
    )
    for source, target, taken, copies in values(totals):
        assert target == pytest.approx((targets | capped)[source])
        assert abs(taken - target) <= max(sizes[source]) / 2 and copies <= 2
