"""Test the corpus pipeline, per stage and end to end."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from nightbook.llm.language import build_model
from tests.builders import make_df, values
from tests.llm.corpora import replace_words, generate_text

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string"


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark = make_df(
        spark, "item_id bigint, text string", [(1, generate_text(77, 20))]
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, data_dir):
    rows = [(n, generate_text(n, 100), "xx", f"source{n % 2}") for n in range(6)]
    rows += [
        rows[1],
        (6, generate_text(6, 100_000), None, None),
        (None, generate_text(7, 100), "xx", None),
    ]
    dropped_by_stage = {
        "language_id": {10: None, 11: "", 12: "4 8 15", 13: "東京都の天気"},
        "exact_dedup": {20: generate_text(0, 100).replace(" ", "\n")},
        "near_dedup": {30: replace_words(generate_text(2, 100), [50], 1)},
        "decontamination": {40: f"{generate_text(40, 100)} {generate_text(77, 20)}"},
    }
    rows += [
        (doc_id, text, None, "source0")
        for texts in dropped_by_stage.values()
        for doc_id, text in texts.items()
    ]
    conflicting_columns = {
        name: F.lit(name)
        for name in ("row", "kept", "score", "contaminated", "size", "copies")
    }
    docs = make_df(spark, DOCUMENTS_DDL, rows).withColumns(conflicting_columns)
    expected_dtypes = docs.dtypes
    expected_ids = {row[0] for row in rows}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        expected_ids -= dropped_by_stage[name].keys()
        assert {
            doc_id for (doc_id,) in values(docs, "doc_id")
        } == expected_ids and docs.dtypes == expected_dtypes
    assert docs.count() == len(expected_ids)
    mixed_df = corpus_pipeline.mix_sources(spark, docs, data_dir)
    assert values(mixed_df.filter("doc_id = 0"), "epoch", *conflicting_columns) == [
        (1, *conflicting_columns),
        (2, *conflicting_columns),
    ]


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [4, 4]),
        ("exact_dedup", [1, 3, 4]),
        ("near_dedup", [1, 2, 3, 4]),
        ("decontamination", [1, 2, 3, 4, 4]),
        ("mixing", [4]),
    ],
)
def test_each_stage_handles_null_empty_and_duplicate_texts_in_isolation(
    spark, data_dir, name, kept
):
    rows = [(1, None, None, None), (2, "", "xx", "web"), (3, " ", None, "web")]
    docs = make_df(
        spark, DOCUMENTS_DDL, rows + [(4, generate_text(4, 100), "xx", None)] * 2
    )
    ids = [
        doc_id
        for (doc_id,) in values(
            dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir), "doc_id"
        )
    ]
    assert (sorted(set(ids)) if name == "mixing" else ids) == kept


def test_unlabelled_corpus_is_filtered_by_language_only_when_model_is_given(
    spark, data_dir, caplog
):
    docs = make_df(
        spark,
        DOCUMENTS_DDL,
        [
            (n, text, None, None)
            for n, text in enumerate([generate_text(1, 50), "東京都", "1"])
        ],
    )
    assert values(
        corpus_pipeline.keep_known_languages(spark, docs, data_dir), "doc_id"
    ) == [(0,), (1,)]
    assert "no language is known" in caplog.text
    model = build_model({"xx": generate_text(2, 500).encode()})
    assert values(
        corpus_pipeline.keep_known_languages(spark, docs, data_dir, model), "doc_id"
    ) == [(0,)]


def test_empty_corpus_returns_empty_mix(spark, data_dir):
    make_df(spark, DOCUMENTS_DDL, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_sample_mix_contains_each_text_at_most_twice(spark, data_root):
    mixed_df = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert mixed_df.columns == ["doc_id", "text", "lang", "source", "n_chars", "epoch"]
    assert values(mixed_df.groupBy("text").count().select("count").distinct()) == [
        (1,),
        (2,),
    ]
