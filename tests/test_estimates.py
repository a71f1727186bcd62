"""Tests that sketches stay within their error bounds and sampling is uniform and deterministic."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from math import ceil, floor

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, greatest, lit

from postloom.operators import selection, sketches
from postloom.plans import analytics, hashtags
from postloom.sources.inputs import read_posts
from tests.compare import assert_same_rows, table_to_dicts
from tests.rows import make_post, create_posts_df


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def stored(spark, request):
    input_dir = request.getfixturevalue(request.param)
    return input_dir, read_posts(spark, input_dir).collect()


def test_approx_unique_users(spark, stored):
    input_dir, rows = stored
    date_lookup = {
        str(day): day for day in (date(2026, 1, 1) + timedelta(n) for n in range(365))
    }
    usernames = defaultdict(list)
    for row in rows:
        if day := date_lookup.get(row.created_at[:10]):
            usernames[day].append(row.username)
    estimates = analytics.approx_unique_users(spark, input_dir).collect()
    assert {row.tweet_date for row in estimates} == set(usernames)
    for day, count, daily, weekly in estimates:
        weekly_users = {
            name for lag in range(7) for name in usernames.get(day - timedelta(lag), [])
        }
        assert count == len(usernames[day])
        assert (daily, weekly) == pytest.approx(
            (len(set(usernames[day])), len(weekly_users)), rel=0.03
        )


def test_distinct_handle_estimates_at_high_cardinality(spark):
    posts = spark.range(400_000).selectExpr(
        "concat('2026-06-0', id % 2 + 1) AS created_at",
        "string(id % 300001) AS username",
    )
    last_day = max(
        sketches.estimate_distinct_handles(
            sketches.daily_handle_sketches(posts)
        ).collect()
    )
    assert last_day[2:] == pytest.approx((200_000, 300_001), rel=0.03)


def test_daily_percentiles(spark, stored):
    input_dir, rows = stored
    engagement_by_day = defaultdict(list)
    for row in rows:
        if None not in row[4:8]:
            engagement_by_day[row.created_at[:10]].append(sum(row[4:8]))
    estimates = analytics.approx_engagement_percentiles(spark, input_dir).collect()
    assert {row.tweet_date: row.tweet_count for row in estimates} == {
        day: len(values) for day, values in engagement_by_day.items()
    }
    for day, count, *percentiles in estimates:
        sorted_values = sorted(engagement_by_day[day])
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = max(floor((quantile - 0.005) * count), 1)
            max_rank = min(ceil((quantile + 0.005) * count) + 1, count)
            assert (
                sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
            )


def assert_heavy_hitters(estimates, exact_counts: Counter):
    total = exact_counts.total()
    estimated_counts = {row.tag: row.estimated_count for row in estimates}
    assert {row.total_occurrences for row in estimates} == {total}
    assert {
        tag for tag, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimated_counts)
    for tag, estimate in estimated_counts.items():
        assert exact_counts[tag] >= 0.004 * total
        assert abs(estimate - exact_counts[tag]) <= 0.001 * total


def test_approx_top_hashtags(spark, stored):
    input_dir, rows = stored
    tags = (tag.strip() for row in rows for tag in (row.hashtags or "").split(","))
    estimates = hashtags.approx_top_hashtags(spark, input_dir).collect()
    assert_heavy_hitters(estimates, Counter(filter(None, tags)))


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    tag_expr = "CASE WHEN id % 200 = 0 THEN 'heavy' WHEN id % 260 = 1 THEN 'light' ELSE string(id) END"
    posts = spark.range(300_000).selectExpr(f"{tag_expr} AS hashtags")
    exact_counts = Counter(row["hashtags"] for row in table_to_dicts(posts))
    assert_heavy_hitters(sketches.find_heavy_hitter_tags(posts).collect(), exact_counts)


def test_blank_tags_produce_no_heavy_hitters(spark):
    assert (
        sketches.find_heavy_hitter_tags(
            create_posts_df(spark, [make_post(hashtags=" , ")])
        ).collect()
        == []
    )


def test_sample_depends_on_seed_not_partitioning(spark, data_dir, set_conf):
    posts = read_posts(spark, data_dir)
    sample = analytics.sample_posts(spark, data_dir).collect()
    assert len(sample) == 20
    assert not Counter(sample) - Counter(posts.collect())
    set_conf("spark.sql.files.maxPartitionBytes", "64k")
    assert_same_rows(analytics.sample_posts(spark, data_dir), sample)
    content_sample = analytics.sample_posts(spark, data_dir, by_content=True)
    assert_same_rows(
        selection.random_sample(posts.repartition(5), 20, 42), content_sample
    )
    assert not set(analytics.sample_posts(spark, data_dir, seed=43).collect()) >= set(
        sample
    )


def test_sample_larger_than_table_returns_all_rows(spark, odd_dir, tmp_path):
    (tmp_path / "_SUCCESS").touch()
    assert analytics.sample_posts(spark, f"{tmp_path}/*").collect() == []
    assert_same_rows(
        analytics.sample_posts(spark, odd_dir, size=500), read_posts(spark, odd_dir)
    )


@pytest.mark.parametrize("sample", [selection.random_sample, selection.sample_of_files])
def test_sampling_is_uniform_with_duplicate_rows(spark, tmp_path, sample):
    df = spark.range(30_000).select(greatest(col("id") - 10_000, lit(0)).alias("value"))
    pq.write_table(df.toArrow(), tmp_path / "rows.parquet")
    sampled = [
        row.value for row in sample(spark.read.parquet(str(tmp_path)), 900, 7).collect()
    ]
    assert sampled.count(0) == pytest.approx(300, abs=45)
    assert sum(value > 10_000 for value in sampled) == pytest.approx(300, abs=45)
