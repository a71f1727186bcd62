"""Test physical plan properties that matter at scale: pruning, pushdown, shuffles and codegen."""

import re

import pytest

from postloom.cli import get_plans
from postloom.functions.times import date_partition_columns
from postloom.operators import authors, charts, graphs, summaries
from postloom.plans import publishing
from postloom.sources.inputs import read_posts
from tests.odd_tables import POSTS
from tests.rows import create_posts_df

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
HUGE_METHOD_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan_of(spark, data_dir, explain):
    return lambda name, mode="formatted": explain(
        get_plans()[name](spark, data_dir), mode
    )


def count_operators(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("volume_by_hour", {"created_at"}),
        ("unique_users", {"username"}),
        ("top_hashtag_sets", {"hashtags", "like_count"}),
        ("hashtag_pairs", {"hashtags", "tweet_id"}),
        ("check_urls", {"record_id", "website"}),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, columns):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_of(name))
    assert set(re.findall(r"(\w+):", schema)) == columns


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("filter_posts", "EqualTo(lang,en)"),
        ("filter_posts", "GreaterThan(like_count,100)"),
        ("recent_hashtag_sets", "GreaterThanOrEqual(created_at,2026-06-04)"),
        ("expired_objects_dry_run", "StringStartsWith(object_key,tweets/)"),
        ("expired_objects_dry_run", "LessThan(last_modified"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    assert pushed in re.search("PushedFilters: .*", plan_of(name))[0]


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("top_tweets", 0),
        ("dump_selected_json", 0),
        ("account_violations", 0),
        ("daily_tweet_summary", 1),
        ("sample_posts", 0),
        ("user_performance", 2),
        ("top_users", 1),
        ("top_hashtags", 1),
        ("latest_per_tweet", 1),
        ("missing_backups", 1),
    ],
)
def test_plan_has_single_scan_and_expected_shuffle_count(plan_of, name, shuffles):
    plan = plan_of(name)
    assert (count_operators(plan, "Scan"), count_operators(plan, "Exchange")) == (
        1,
        shuffles,
    )
    assert not shuffles or "partial_" in plan


@pytest.mark.parametrize("name", ["user_performance", "top_authors"])
def test_rows_are_aggregated_before_sorting(plan_of, name):
    scan_stage = plan_of(name, "simple").rpartition("Exchange")[2]
    assert "HashAggregate" in scan_stage and "Sort" not in scan_stage


def test_both_user_charts_share_one_scan(spark, data_dir, explain):
    points_df = charts.chart_points(read_posts(spark, data_dir))
    points_df.collect()
    assert (
        explain(points_df, "simple").partition("Initial Plan")[0].count("FileScan") == 4
    )


def test_high_degree_node_triggers_skew_join(spark, explain, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    targets_df = spark.range(30_000, numPartitions=8).toDF("target")
    edges_df = targets_df.selectExpr(
        "IF(target % 9 = 0, target, 0) AS source", "target"
    )
    contracted_df = graphs.contract_edges(
        edges_df, spark.range(30_000).selectExpr("id", "id div 2")
    )
    contracted_df.collect()
    assert "skew=true" in explain(contracted_df, "simple")


def test_approx_top_hashtags_shuffles_only_sketches_with_two_level_merge(plan_of):
    plan = plan_of("approx_top_hashtags")
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", plan)
    assert (count_operators(plan, "Scan"), len(shuffles)) == (1, 2)
    assert shuffles[0][1].startswith("hashpartitioning(group")
    assert all("buf#" in columns and "tag#" not in columns for columns, _ in shuffles)


@pytest.mark.parametrize(
    "name",
    [
        "last_24h_activity",
        "low_volume_alert",
        "drill_down_hashtag",
        "hashtag_pairs",
        "engagement_percentiles",
        "batch_summary",
        "check_known_authors",
    ],
)
def test_plan_has_no_cross_join_forced_broadcast_or_python_udf(plan_of, set_conf, name):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert not re.search("Cartesian|Broadcast|EvalPython", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["low_volume_alert", "engagement_percentiles"],
)
def test_plan_branches_share_one_scan(spark, data_dir, explain, monkeypatch, name):
    checkpoint_inputs = []
    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint

    def checkpoint_spy(df):
        checkpoint_inputs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_class, "checkpoint", checkpoint_spy)
    result_df = get_plans()[name](spark, data_dir)
    result_df.collect()
    executed_plans = "".join(
        explain(df, "simple").partition("Initial Plan")[0]
        for df in [*checkpoint_inputs, result_df]
    )
    assert executed_plans.count("FileScan") == 1
    assert executed_plans.count("from_json(") <= 1


@pytest.mark.parametrize(
    "ranking",
    [authors.top_handles_by_month, summaries.batch_summaries, charts.chart_points],
)
def test_window_group_limit_is_applied_before_shuffle(
    spark, data_dir, explain, ranking
):
    plan = explain(ranking(read_posts(spark, data_dir)), "simple")
    assert re.search("WindowGroupLimit .*Partial", plan)


def test_month_scan_skips_files_from_other_months(spark, odd_dir):
    files = publishing.scan_month_folders(spark, odd_dir).inputFiles()
    assert files and all("/tweets/2026/06/" in file for file in files)


def test_date_filter_prunes_partitions(spark, bucket, explain):
    bucket.processed().append(
        create_posts_df(spark, POSTS).withColumns(date_partition_columns())
    )
    plan = explain(bucket.processed().read().filter("month = '07'"))
    assert re.search(r"PartitionFilters: .*month.* = 07", plan)
