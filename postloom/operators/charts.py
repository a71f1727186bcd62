"""Compute data points (`chart`, `label`, `series`, `value`) for the ten dashboard charts.

Charts with related grouping keys share one aggregation, which reads only the columns it needs.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit, when, zeroifnull

from postloom.functions.columns import alias_columns
from postloom.functions.engagement import (
    ENGAGEMENT_SQL,
    engagement,
    rounded_ratio,
    total,
)
from postloom.functions.times import date_prefix, date_hour_prefix
from postloom.operators import hashtags
from postloom.operators.ordering import top_rows_per_group
from postloom.schemas import INTEGER, TEXT, struct_of

CHART_POINT = struct_of(chart=TEXT, label=TEXT, series=TEXT, value=INTEGER)

DASHBOARDS = {
    "volume": ("by_date", "by_hour"),
    "engagement": ("language_likes", "top_tweets"),
    "languages": ("by_language", "language_trend"),
    "hashtags": ("top_hashtags", "hashtag_engagement"),
    "users": ("top_users", "unique_users"),
}

# Maximum number of data points in each top-N chart.
CHART_LIMITS = {
    "top_tweets": 20,
    "top_hashtags": 50,
    "hashtag_engagement": 30,
    "top_users": 50,
}


def chart_points(posts: DataFrame) -> DataFrame:
    """Return the data points of all charts in one query, so they share a table snapshot."""
    chart_dfs = [
        _time_and_language_charts(posts),
        _hashtag_charts(posts),
        _with_chart_name("top_tweets", _top_rows(posts)),
        *_user_charts(posts),
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), chart_dfs
    )


def _with_chart_name(name: str, points: DataFrame) -> DataFrame:
    return points.withColumn("chart", lit(name))


def _time_and_language_charts(posts: DataFrame) -> DataFrame:
    hourly_stats = posts.groupBy(date_hour_prefix().alias("hour"), "lang").agg(
        *alias_columns(
            rows=count("*"), likes=total("like_count"), known_likes=count("like_count")
        )
    )
    unpivoted = hourly_stats.withColumn("date", date_prefix("hour")).selectExpr(
        "*",
        """stack(5,
            'by_date', date, NULL,
            'by_hour', hour, NULL,
            'by_language', lang, NULL,
            'language_trend', date, lang,
            'language_likes', lang, NULL
        ) AS (chart, label, series)""",
    )
    mean_likes = rounded_ratio(total("likes"), F.sum("known_likes"), 0).cast(INTEGER)
    value = when(col("chart") == "language_likes", mean_likes).otherwise(F.sum("rows"))
    return unpivoted.groupBy("chart", "label", "series").agg(value.alias("value"))


def _hashtag_charts(posts: DataFrame) -> DataFrame:
    candidates = hashtags.combination_performance(posts).selectExpr(
        "hashtags AS label",
        """stack(2,
            'top_hashtags', tweet_count,
            'hashtag_engagement', total_engagement
        ) AS (chart, value)""",
    )
    usage_limit = CHART_LIMITS["top_hashtags"]
    engagement_limit = CHART_LIMITS["hashtag_engagement"]
    ranked = top_rows_per_group(
        candidates,
        ["chart"],
        [desc("value"), "label"],
        max(usage_limit, engagement_limit),
    )
    limit = when(col("chart") == "top_hashtags", usage_limit).otherwise(
        engagement_limit
    )
    return ranked.filter(col("position") <= limit).drop("position")


def _user_charts(posts: DataFrame) -> list[DataFrame]:
    handles = posts.groupBy(col("username").alias("label")).agg(
        total(ENGAGEMENT_SQL).alias("value")
    )
    top_users = handles.orderBy(desc("value"), "label").limit(CHART_LIMITS["top_users"])
    # Referencing `value` prevents column pruning, so both charts reuse one scan and shuffle.
    user_count = count(when(isnotnull("label"), zeroifnull("value"))).alias("value")
    return [
        _with_chart_name("top_users", top_users),
        _with_chart_name("unique_users", handles.agg(user_count)),
    ]


def _top_rows(posts: DataFrame) -> DataFrame:
    points = posts.select(*alias_columns(label="tweet_id", value=engagement()))
    return points.orderBy(desc("value"), "label").limit(CHART_LIMITS["top_tweets"])
