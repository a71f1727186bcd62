"""Metrics and rankings per handle and per author."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode_outer,
    monotonically_increasing_id,
    substring,
    try_divide,
    zeroifnull,
)

from postloom.functions.columns import alias_columns
from postloom.functions.engagement import (
    ENGAGEMENT_SQL,
    rounded_mean,
    rounded_ratio,
    row_sum_sql,
    total,
)
from postloom.functions.text import ascii_lower, extract_mentions
from postloom.functions.times import date_prefix
from postloom.operators.graphs import page_rank
from postloom.operators.ordering import top_rows, top_rows_per_group
from postloom.session import reliable_checkpoint
from postloom.sources.outputs import materialise_to_scratch


def _volume_and_engagement_aggs() -> list[Column]:
    return alias_columns(tweet_count=count("*"), total_engagement=total(ENGAGEMENT_SQL))


def performance(posts: DataFrame) -> DataFrame:
    """Aggregate rows, likes, reposts, engagement and last post date by handle and author id."""
    sum_exprs = {
        "total_likes": "like_count",
        "total_retweets": "retweet_count",
        "total_engagement": ENGAGEMENT_SQL,
    }
    # Group by date instead of taking its maximum, so the full-table pass stays a hash aggregate.
    daily_stats = posts.groupBy(
        "username", "user_id", date_prefix().alias("tweet_date")
    ).agg(
        *alias_columns(rows=count("*"), known_likes=count("like_count")),
        *(total(expr).alias(name) for name, expr in sum_exprs.items()),
    )
    return daily_stats.groupBy("username", "user_id").agg(
        zeroifnull(F.sum("rows")).alias("tweet_count"),
        *(total(name).alias(name) for name in sum_exprs),
        *alias_columns(
            avg_likes=rounded_ratio(total("total_likes"), F.sum("known_likes"), 2).cast(
                "double"
            ),
            last_tweet_date=F.max("tweet_date"),
        ),
    )


def leaderboard(posts: DataFrame, size: int = 100) -> DataFrame:
    """Return the top `size` rows of `performance` by total engagement."""
    return top_rows(
        performance(posts), [desc("total_engagement"), "username", "user_id"], size
    )


def handle_stats(posts: DataFrame) -> DataFrame:
    """Return the row count, mean likes, maximum reposts, and likes plus reposts per handle."""
    return posts.groupBy("username").agg(
        *alias_columns(
            total_tweets=count("*"),
            avg_likes=rounded_mean("like_count", 0),
            max_retweets=F.max("retweet_count"),
            likes_plus_retweets=total(row_sum_sql("like_count", "retweet_count")),
        )
    )


def top_handles(posts: DataFrame, size: int = 50) -> DataFrame:
    """Return the top `size` handles by total engagement."""
    avg_engagement = rounded_mean(ENGAGEMENT_SQL, 0).alias("avg_engagement")
    handles = posts.groupBy("username").agg(
        *_volume_and_engagement_aggs(), avg_engagement
    )
    return top_rows(handles, [desc("total_engagement"), "username"], size)


def top_handles_by_month(posts: DataFrame, size: int = 1000) -> DataFrame:
    """Return the top `size` handles by total engagement for each `created_at` month prefix."""
    month = substring("created_at", 1, 7).alias("month")
    handles = posts.groupBy(month, "username").agg(*_volume_and_engagement_aggs())
    return top_rows_per_group(
        handles, ["month"], [desc("total_engagement"), "username"], size
    )


def handle_overview(posts: DataFrame) -> DataFrame:
    """Return one row with the distinct handle count, total row count and rows per handle."""
    totals = posts.agg(
        *alias_columns(unique_users=count_distinct("username"), total_tweets=count("*"))
    )
    return totals.withColumn(
        "tweets_per_user", try_divide("total_tweets", "unique_users")
    )


def author_activity(posts: DataFrame) -> DataFrame:
    """Return the row count, distinct post count and earliest batch time per author."""
    per_post = posts.groupBy("user_id", "tweet_id").agg(
        *alias_columns(rows=count("*"), first_seen=F.min("batch_datetime"))
    )
    return per_post.groupBy("user_id").agg(
        *alias_columns(
            row_count=F.sum("rows"),
            tweet_count=count("*"),
            first_batch_datetime=F.min("first_seen"),
        )
    )


def influence(posts: DataFrame, damping: float = 0.85) -> DataFrame:
    """Rank lower-cased handles by PageRank on the mention graph.

    A mention counts once per pair of handles. Self-mentions and unknown handles are ignored.
    """
    raw_mentions = posts.select(
        "username", explode_outer(extract_mentions()).alias("mention")
    ).distinct()
    mentions = reliable_checkpoint(
        raw_mentions.withColumns(
            {name: ascii_lower(name) for name in raw_mentions.columns}
        )
    )
    # Materialise the generated node ids before use, so a task retry can't change them.
    handles = mentions.select("username").distinct()
    nodes = materialise_to_scratch(
        handles.withColumn("node", monotonically_increasing_id())
    )
    with_node_ids = mentions.join(nodes.toDF("username", "source"), "username").join(
        nodes.toDF("mention", "target"), "mention"
    )
    edges = reliable_checkpoint(
        with_node_ids.filter("source <> target").select("source", "target").distinct()
    )
    in_degrees = edges.groupBy(col("target").alias("node")).agg(
        count("*").alias("mentioned_by")
    )
    ranked = page_rank(nodes, edges, damping).join(in_degrees, "node", "left").fillna(0)
    return ranked.select("username", "mentioned_by", "score")
