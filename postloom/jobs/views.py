"""Publish the stored posts and the five standard views to the catalog for SQL clients."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from postloom.functions.columns import alias_columns
from postloom.functions.engagement import (
    ENGAGEMENT_SQL,
    ENGAGEMENT_RANGES,
    total,
    sum_agg_sql,
)
from postloom.functions.times import INSTANT_SQL
from postloom.schemas import FLAT_POST
from postloom.sources.bucket import Bucket
from postloom.sources.catalog import create_database, refresh_table, register_table

TWEET_DATE = "substring(created_at, 1, 10)"


def _ratio_sql(numerator: str, count: str) -> str:
    """Build SQL for an exact ratio to two decimals, like `functions.engagement.rounded_ratio`."""
    quotient = f"try_divide(CAST({numerator} AS DECIMAL(23, 0)), CAST({count} AS DECIMAL(19, 0)))"
    return f"CAST(round({quotient}, 2) AS DOUBLE)"


def _mean_sql(column: str) -> str:
    return _ratio_sql(sum_agg_sql(column), f"count({column})")


def _engagement_range_sql() -> str:
    *bounded_ranges, (unbounded_label, _) = ENGAGEMENT_RANGES
    cases = " ".join(
        f"WHEN {ENGAGEMENT_SQL} BETWEEN 0 AND {upper_bound} THEN struct('{label}', {order})"
        for order, (label, upper_bound) in enumerate(bounded_ranges)
    )
    return f"CASE {cases} ELSE struct('{unbounded_label}', {len(bounded_ranges)}) END"


# Catalog views must be defined in SQL. Tests check each against the equivalent DataFrame operator.
VIEWS = {
    "daily_tweet_summary": f"""
        SELECT {TWEET_DATE} AS tweet_date, lang, count(*) AS total_tweets,
            {sum_agg_sql("like_count")} AS total_likes,
            {sum_agg_sql("retweet_count")} AS total_retweets,
            {sum_agg_sql("reply_count")} AS total_replies, {sum_agg_sql("quote_count")} AS total_quotes,
            {sum_agg_sql(ENGAGEMENT_SQL)} AS total_engagement,
            {_mean_sql("like_count")} AS avg_likes, {_mean_sql("retweet_count")} AS avg_retweets,
            {_mean_sql("reply_count")} AS avg_replies, {_mean_sql("quote_count")} AS avg_quotes,
            max(like_count) AS max_likes, max(retweet_count) AS max_retweets
        FROM {{posts}} GROUP BY ALL
    """,
    "hashtag_performance": f"""
        SELECT hashtags, count(*) AS tweet_count, {sum_agg_sql("like_count")} AS total_likes,
            {sum_agg_sql(ENGAGEMENT_SQL)} AS total_engagement, {_mean_sql("like_count")} AS avg_likes
        FROM {{posts}} WHERE hashtags <> '' GROUP BY ALL
    """,
    "user_performance": f"""
        SELECT username, user_id, sum(rows) AS tweet_count, {sum_agg_sql("likes")} AS total_likes,
            {sum_agg_sql("retweets")} AS total_retweets,
            {sum_agg_sql("engagement")} AS total_engagement,
            {_ratio_sql(sum_agg_sql("likes"), "sum(known_likes)")} AS avg_likes,
            max(tweet_date) AS last_tweet_date
        FROM (
            SELECT username, user_id, {TWEET_DATE} AS tweet_date, count(*) AS rows,
                count(like_count) AS known_likes, {sum_agg_sql("like_count")} AS likes,
                {sum_agg_sql("retweet_count")} AS retweets, {sum_agg_sql(ENGAGEMENT_SQL)} AS engagement
            FROM {{posts}} GROUP BY ALL
        ) GROUP BY ALL
    """,
    "language_trends": f"""
        SELECT {TWEET_DATE} AS tweet_date, lang, count(*) AS tweet_count,
            {sum_agg_sql(ENGAGEMENT_SQL)} AS total_engagement
        FROM {{posts}} GROUP BY ALL
    """,
    "engagement_distribution": f"""
        SELECT band.col1 AS engagement_range, band.col2 AS range_order, count(*) AS tweet_count,
            {_ratio_sql("100 * count(*)", "sum(count(*)) OVER ()")} AS percentage
        FROM (SELECT {_engagement_range_sql()} AS band FROM {{posts}}) GROUP BY band
    """,
}


def publish_posts(spark: SparkSession, database: str, home: str, location: str) -> str:
    """Register the flat posts at `location` as `<database>.posts` and return the table name.

    No data is copied. `home` is the database location, used if the database has to be created.
    """
    create_database(spark, database, home)
    refresh_table(spark, f"{database}.posts", location, schema=FLAT_POST)
    return f"{database}.posts"


def publish_loaded_posts(bucket: Bucket, database: str) -> str:
    """Register the processed table as `<database>.posts`. Call again to pick up new loads."""
    create_database(bucket.spark, database, f"{bucket.root}/tables/views")
    register_table(bucket.processed(), f"{database}.posts")
    return f"{database}.posts"


def publish_views(spark: SparkSession, database: str, posts_table: str) -> None:
    """Create or replace the views. They aren't materialised, so they always reflect the table."""
    for name, query in VIEWS.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{name} AS {query.format(posts=posts_table)}"
        )


def prepare_session(posts: DataFrame) -> None:
    """Register `posts`, the views and `from_iso8601_timestamp(text)` for SQL in this session."""
    spark = posts.sparkSession
    posts.createOrReplaceTempView("posts")
    for name, query in VIEWS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query.format(posts='posts')}"
        )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION from_iso8601_timestamp(text STRING) "
        f"RETURNS TIMESTAMP RETURN {INSTANT_SQL}"
    )


def cache_file_listing(spark: SparkSession, posts_table: str) -> None:
    """Warm Spark's file listing cache for a refreshed table. It lasts until the next refresh.

    Views read concurrently would otherwise each list every directory. Planning a scan is enough
    to fill the cache, so no rows are read.
    """
    spark.table(posts_table).rdd.getNumPartitions()


def check_views(spark: SparkSession, database: str) -> DataFrame:
    """Return the row count, total tweet count and total engagement of each view."""

    def compute_totals(name: str) -> DataFrame:
        view = spark.table(f"{database}.{name}").withColumnRenamed(
            "total_tweets", "tweet_count"
        )
        engagement_expr = (
            "total_engagement" if "total_engagement" in view.columns else "bigint(NULL)"
        )
        return view.agg(
            *alias_columns(
                view_name=lit(name),
                row_count=F.count("*"),
                tweet_count=coalesce(F.sum("tweet_count"), lit(0)),
                total_engagement=total(engagement_expr),
            )
        )

    return reduce(DataFrame.union, map(compute_totals, VIEWS))
