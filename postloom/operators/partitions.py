"""Daily and monthly partition statistics for verifying a table after a job modifies it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from postloom.functions.columns import alias_columns
from postloom.functions.engagement import total


def daily_partition_stats(df: DataFrame) -> DataFrame:
    """Return the row count, distinct post count and total likes per `batch_date`."""
    return df.groupBy("batch_date").agg(
        *alias_columns(
            row_count=count("*"),
            distinct_tweets=count_distinct("tweet_id"),
            total_likes=total("like_count"),
        )
    )


def monthly_coverage(df: DataFrame) -> DataFrame:
    """Return monthly partition and row counts, with metrics showing language and quote coverage."""
    return df.groupBy("year", "month").agg(
        *alias_columns(
            partition_count=count_distinct("day"),
            row_count=count("*"),
            rows_with_lang=count("lang"),
            total_likes=total("like_count"),
            total_quotes=total("quote_count"),
        )
    )
