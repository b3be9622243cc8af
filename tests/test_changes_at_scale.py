"""Test how the position comparison is partitioned across tasks."""

from nightbook.operators import sizing
from nightbook.reports import series


def test_position_comparison_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "_BYTES_PER_HELD_TASK", 2**14, raising=False)

    def get_max_partition_rows(num_rows):
        path = str(tmp_path / str(num_rows))
        columns = (
            "'A' AS account_key",
            "id AS entity_id",
            "1 AS day_number",
            "1.0 AS quantity",
        )
        spark.range(num_rows).selectExpr(*columns).write.parquet(path)
        partition_ids = (
            series._compare_adjacent_positions(spark.read.parquet(path))
            .selectExpr("spark_partition_id()")
            .toArrow()[0]
        )
        return max(partition_ids.value_counts().field("counts").to_pylist())

    assert get_max_partition_rows(80_000) < 1.5 * get_max_partition_rows(20_000)


def test_unknown_input_size_falls_back_to_session_shuffle_partitions(spark):
    df = spark.createDataFrame(spark.sparkContext.parallelize([(1,), (2,)]), "key int")
    num_partitions = sizing.repartition_by_size(df, "key").rdd.getNumPartitions()
    assert num_partitions <= int(spark.conf.get("spark.sql.shuffle.partitions"))
