"""Hashtag metrics for stored tag combinations, individual tags and tag co-occurrence."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from postloom.operators import cooccurrence, hashtags, sketches
from postloom.operators.selection import in_last_days
from postloom.plans import AS_OF
from postloom.sources.inputs import read_posts


def hashtag_set_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post count, likes and engagement per hashtag combination."""
    return hashtags.combination_performance(read_posts(spark, data_dir))


def top_hashtag_sets(
    spark: SparkSession, data_dir: str, *, size: int = 50
) -> DataFrame:
    """Return the most frequent hashtag combinations with their mean likes."""
    return hashtags.most_used_combinations(read_posts(spark, data_dir), size)


def hashtag_set_engagement(
    spark: SparkSession, data_dir: str, *, size: int = 30
) -> DataFrame:
    """Return the top hashtag combinations by engagement."""
    posts = read_posts(spark, data_dir)
    return hashtags.most_engaging_combinations(posts, size).drop("total_likes")


def recent_hashtag_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = AS_OF.date(),
    days: int = 30,
    size: int = 50,
) -> DataFrame:
    """Return the top hashtag combinations by engagement over the last `days` days."""
    recent_posts = read_posts(spark, data_dir).filter(in_last_days(today, days))
    return hashtags.most_engaging_combinations(recent_posts, size).drop(
        "avg_engagement"
    )


def top_hashtags(spark: SparkSession, data_dir: str, *, size: int = 10) -> DataFrame:
    """Return the most frequent individual tags."""
    return hashtags.most_used_tags(read_posts(spark, data_dir), size)


def approx_top_hashtags(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Estimate counts of heavy-hitter tags, with memory use independent of tag cardinality."""
    return sketches.find_heavy_hitter_tags(read_posts(spark, data_dir), min_share)


def drill_down_hashtag(
    spark: SparkSession, data_dir: str, *, tag: str | None = None
) -> DataFrame:
    """Return posts containing `tag`, which defaults to the most frequent tag."""
    return hashtags.posts_with_tag(read_posts(spark, data_dir), tag)


def trending_hashtags(
    spark: SparkSession, data_dir: str, *, min_posts: int = 5, factor: int = 3
) -> DataFrame:
    """Find days on which a tag's usage spikes relative to the previous week."""
    return hashtags.trending_tags(read_posts(spark, data_dir), min_posts, factor)


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts in which each pair of tags co-occurs."""
    return cooccurrence.count_tag_pairs(read_posts(spark, data_dir))


def hashtag_communities(
    spark: SparkSession, data_dir: str, *, min_posts: int = 2
) -> DataFrame:
    """Find topics and campaigns as connected components of the tag co-occurrence graph."""
    return cooccurrence.tag_communities(read_posts(spark, data_dir), min_posts)


def frequent_hashtag_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.001,
    min_posts: int = 3,
) -> DataFrame:
    """Find all frequent itemsets of two or more tags, ignoring tag order."""
    return cooccurrence.frequent_tag_sets(
        read_posts(spark, data_dir), min_support, min_posts
    )
