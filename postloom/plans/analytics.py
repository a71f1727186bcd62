"""Volume, engagement and author metrics for stored posts. Input rows are not deduplicated."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from postloom.jobs import serving
from postloom.operators import (
    authors,
    engagement,
    selection,
    sightings,
    sketches,
    summaries,
    volume,
)
from postloom.plans import AS_OF
from postloom.schemas import COUNT_COLUMNS
from postloom.sources.bucket import Bucket
from postloom.sources.inputs import read_posts


def daily_tweet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post counts and engagement totals, means and maxima per day and language."""
    return summaries.daily_summary(read_posts(spark, data_dir))


def daily_summary_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary with decimal columns, for reporting tools that expect them."""
    return summaries.daily_summary_in_decimals(read_posts(spark, data_dir))


def language_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post counts and total engagement per day and language."""
    return volume.by_day_and_language(read_posts(spark, data_dir))


def post_counts(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Count posts in the last 24 hours, 7 days and 30 days, and in total."""
    return volume.period_counts(read_posts(spark, data_dir), now)


def volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post counts and total likes per day, newest first."""
    return volume.by_day(read_posts(spark, data_dir))


def volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post counts per hour, newest first."""
    return volume.by_hour(read_posts(spark, data_dir))


def last_24h_activity(
    spark: SparkSession, data_dir: str, *, hours: int = 24
) -> DataFrame:
    """Return activity per minute and language within `hours` of the latest stored post."""
    return volume.recent_activity(read_posts(spark, data_dir), hours)


def low_volume_alert(
    spark: SparkSession, data_dir: str, *, minimum: int = 10
) -> DataFrame:
    """Find hours with few or no posts, which may indicate a source outage."""
    return volume.find_low_volume_hours(read_posts(spark, data_dir), minimum)


def missed_runs(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF, every_hours: int = 6
) -> DataFrame:
    """Count expected load runs per day and how many of them stored no rows."""
    return volume.count_missed_runs(read_posts(spark, data_dir), now, every_hours)


def arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by ingestion lag in days, to show how many partitions a date query must scan."""
    return volume.ingestion_lag_distribution(read_posts(spark, data_dir))


def engagement_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post counts and mean likes, reposts, replies and quotes per language."""
    return engagement.by_language(read_posts(spark, data_dir))


def engagement_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of posts in each of six engagement bins."""
    return engagement.distribution(read_posts(spark, data_dir))


def engagement_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact engagement percentiles per language."""
    return engagement.percentiles_by_language(read_posts(spark, data_dir))


def approx_engagement_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of engagement per day in a single pass."""
    return sketches.daily_percentiles(read_posts(spark, data_dir))


def top_tweets(spark: SparkSession, data_dir: str, *, size: int = 100) -> DataFrame:
    """Return the top `size` stored rows by engagement."""
    return engagement.top_rows_by_engagement(read_posts(spark, data_dir), size)


def latest_per_tweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate posts to their latest snapshot, for metrics that count each post once."""
    return sightings.get_latest_posts(read_posts(spark, data_dir))


def engagement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each post's engagement between consecutive snapshots."""
    return sightings.compute_engagement_growth(read_posts(spark, data_dir))


def user_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post count, likes, reposts, engagement and last active day per author and handle."""
    return authors.performance(read_posts(spark, data_dir))


def top_authors(spark: SparkSession, data_dir: str, *, size: int = 100) -> DataFrame:
    """Return the top `size` rows of `user_performance` by engagement."""
    return authors.leaderboard(read_posts(spark, data_dir), size)


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post count, mean likes, maximum reposts, and likes plus reposts per handle."""
    return authors.handle_stats(read_posts(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str, *, size: int = 50) -> DataFrame:
    """Return the top `size` handles by engagement."""
    return authors.top_handles(read_posts(spark, data_dir), size)


def top_users_monthly(
    spark: SparkSession, data_dir: str, *, size: int = 1000, output: str | None = None
) -> DataFrame:
    """Materialise each month's top handles by engagement for use in dashboards."""
    posts = read_posts(spark, data_dir)
    return serving.refresh_monthly_ranking(posts, Bucket.at(spark, output), size)


def unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct handle count, total post count and mean posts per handle."""
    return authors.handle_overview(read_posts(spark, data_dir))


def approx_unique_users(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Store daily handle sketches and use them to estimate distinct handles per day and week."""
    posts = read_posts(spark, data_dir)
    daily_sketches = serving.refresh_handle_sketches(posts, Bucket.at(spark, output))
    return sketches.estimate_distinct_handles(daily_sketches)


def filter_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    lang: str = "en",
    likes_above: int = 100,
    created_from: str = "2026-06-01",
    created_to: str = "2026-06-30",
) -> DataFrame:
    """Return detail rows matching a dashboard's language, like count and date filters."""
    posts = read_posts(spark, data_dir)
    filtered_posts = selection.matching(
        posts, lang, likes_above, created_from, created_to
    )
    return filtered_posts.select(
        "tweet_id", "username", "text", "created_at", *COUNT_COLUMNS
    )


def sample_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 20,
    seed: int = 42,
    by_content: bool = False,
) -> DataFrame:
    """Return a reproducible random sample of rows, stable across compactions if `by_content`."""
    sample_fn = selection.random_sample if by_content else selection.sample_of_files
    return sample_fn(read_posts(spark, data_dir), size, seed)
