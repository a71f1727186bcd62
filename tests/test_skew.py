"""Test that skew-handling operators return the same rows as their standard Spark equivalents."""

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from postloom.operators import joins
from postloom.operators.ordering import (
    assign_range_blocks,
    running_totals,
    top_rows_per_group,
)
from postloom.sources.partitioned import build_partitioned_writer
from tests.compare import assert_same_rows
from tests.rows import get_data_file_mtimes


def create_skewed_df(spark, num_rows: int):
    """Create a skewed DataFrame in which about a third of the rows have key 0."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 100) AS key"
    )


def test_skew_join_matches_standard_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEYS", 5)
    skewed_df = create_skewed_df(spark, 3000)
    lookup_df = skewed_df.filter("key <> 7").groupBy("key").count()
    joined_df = joins.skew_join(skewed_df, lookup_df, ["key"], "count")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key"))


def test_blockwise_running_totals_match_single_window(spark):
    skewed_df = create_skewed_df(spark, 3000).withColumn("step", expr("id div 7 - 200"))
    key_window = Window.partitionBy("key")
    expected_columns = {
        "running_total": F.sum("id").over(key_window.orderBy("step")),
        "group_total": F.sum("id").over(key_window),
        "group_start": F.min("step").over(key_window),
    }
    totals_df = running_totals(skewed_df, ["key"], "step", "id")
    assert_same_rows(
        totals_df.select(*skewed_df.columns, *expected_columns),
        skewed_df.withColumns(expected_columns),
    )


def test_top_rows_per_group_above_window_group_limit_threshold(spark, set_conf):
    set_conf("spark.sql.optimizer.windowGroupLimitThreshold", "2")
    top_df = top_rows_per_group(create_skewed_df(spark, 9000), ["key"], [desc("id")], 3)
    assert_same_rows(
        top_df.filter("key = 0"), [(0, 1, 8997), (0, 2, 8994), (0, 3, 8991)]
    )


def test_range_blocks_are_balanced_for_skewed_values(spark):
    skewed_df = spark.range(32_000).selectExpr(
        "if(id % 2 = 0, id, xxhash64(id)) AS value"
    )
    assert (
        assign_range_blocks(skewed_df, "value")
        .groupBy("_block")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 2500
    )


def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path, set_conf):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    skewed_df = create_skewed_df(spark, 200_000).filter("key = 0 OR id < 3")
    build_partitioned_writer(skewed_df, ["key"]).save(f"{tmp_path}/table")
    assert len(get_data_file_mtimes(f"{tmp_path}/table/key=0")) > 3
    assert len(get_data_file_mtimes(f"{tmp_path}/table/key=1")) == 1
