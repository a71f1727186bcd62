"""Hashtag metrics for stored hashtag combinations and for individual tags."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    contains,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    unix_date,
)

from postloom.functions.columns import ColumnOrName, alias_columns
from postloom.functions.engagement import (
    ENGAGEMENT_SQL,
    engagement,
    rounded_mean,
    total,
)
from postloom.functions.text import split_hashtags
from postloom.operators.ordering import top_rows
from postloom.operators.selection import with_valid_date

DAYS_PER_WEEK = 7


def _group_by_combination(posts: DataFrame) -> GroupedData:
    """Group rows with hashtags by the full string, so 'A,B' and 'B,A' are separate groups."""
    return posts.filter(col("hashtags") != "").groupBy("hashtags")


def combination_performance(posts: DataFrame) -> DataFrame:
    """Return row count, total likes, total engagement and average likes per hashtag combination."""
    return _group_by_combination(posts).agg(
        *alias_columns(
            tweet_count=count("*"),
            total_likes=total("like_count"),
            total_engagement=total(ENGAGEMENT_SQL),
            avg_likes=rounded_mean("like_count", 2),
        )
    )


def most_used_combinations(posts: DataFrame, limit: int = 50) -> DataFrame:
    """Return the most frequent hashtag combinations with their average likes."""
    agg_exprs = alias_columns(
        occurrences=count("*"), avg_likes=rounded_mean("like_count", 0)
    )
    return top_rows(
        _group_by_combination(posts).agg(*agg_exprs),
        [desc("occurrences"), "hashtags"],
        limit,
    )


def most_engaging_combinations(posts: DataFrame, limit: int = 30) -> DataFrame:
    """Return the hashtag combinations with the highest total engagement."""
    combinations = _group_by_combination(posts).agg(
        *alias_columns(
            tweet_count=count("*"),
            total_likes=total("like_count"),
            total_engagement=total(ENGAGEMENT_SQL),
            avg_engagement=rounded_mean(ENGAGEMENT_SQL, 0),
        )
    )
    return top_rows(combinations, [desc("total_engagement"), "hashtags"], limit)


def explode_tags(posts: DataFrame, *keep_cols: ColumnOrName) -> DataFrame:
    """Explode hashtags into one row per `tag` occurrence, retaining `keep_cols`."""
    return posts.select(*keep_cols, explode(split_hashtags()).alias("tag"))


def tag_counts(posts: DataFrame, *keys: str) -> DataFrame:
    """Count the `occurrences` of each tag, optionally grouped by `keys`."""
    return (
        explode_tags(posts, *keys)
        .groupBy(*keys, "tag")
        .agg(count("*").alias("occurrences"))
    )


def most_used_tags(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent individual tags."""
    return top_rows(tag_counts(posts), [desc("occurrences"), "tag"], limit)


def posts_with_tag(posts: DataFrame, tag: str | None = None) -> DataFrame:
    """Return rows with an exact match for `tag`, which defaults to the most frequent tag."""
    target_tag = (
        most_used_tags(posts, 1).select("tag").scalar() if tag is None else lit(tag)
    )
    return posts.filter(
        contains("hashtags", target_tag) & array_contains(split_hashtags(), target_tag)
    ).select(
        target_tag.alias("tag"),
        "tweet_id",
        "username",
        "text",
        "created_at",
        "hashtags",
        engagement().alias("total_engagement"),
    )


def trending_tags(
    posts: DataFrame, min_posts: int = 5, spike_factor: int = 3
) -> DataFrame:
    """Return the days on which each tag is trending.

    A tag is trending when its distinct post count is at least `min_posts` and at least
    `spike_factor` times its daily average over the previous seven days.
    """
    exploded = explode_tags(with_valid_date(posts), "tweet_date", "tweet_id")
    daily_counts = exploded.groupBy("tweet_date", "tag").agg(
        count_distinct("tweet_id").alias("tweet_count")
    )
    # Each window partition has one row per day, regardless of how many posts use the tag.
    week_window = (
        Window.partitionBy("tag")
        .orderBy(unix_date("tweet_date"))
        .rangeBetween(-DAYS_PER_WEEK, -1)
    )
    day_count = col("tweet_count")
    previous_week_count = col("previous_week_count")
    with_baseline = daily_counts.withColumn(
        "previous_week_count", F.sum(day_count).over(week_window)
    ).fillna(0)
    return with_baseline.filter(
        (day_count >= min_posts)
        & (day_count * DAYS_PER_WEEK >= previous_week_count * spike_factor)
    )
