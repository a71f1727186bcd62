"""Engagement breakdowns by language and range, and top rows by engagement."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    isnotnull,
    struct,
    when,
)

from postloom.functions.columns import alias_columns
from postloom.functions.engagement import (
    engagement,
    engagement_range_label,
    engagement_range_index,
    rounded_mean,
    rounded_ratio,
)
from postloom.operators.ordering import running_totals, top_rows
from postloom.operators.summaries import MEASURES
from postloom.schemas import COUNT_COLUMNS


def by_language(posts: DataFrame) -> DataFrame:
    """Return row counts and integer-rounded metric averages per language, largest count first."""
    avg_cols = [
        rounded_mean(column, 0).alias(f"avg_{name}")
        for name, column in MEASURES.items()
    ]
    language_stats = posts.groupBy("lang").agg(
        count("*").alias("tweet_count"), *avg_cols
    )
    return language_stats.orderBy(desc("tweet_count"), "lang")


def distribution(posts: DataFrame) -> DataFrame:
    """Return the row count and percentage of each non-empty engagement range, in range order."""
    values = posts.select(engagement().alias("engagement"))
    range_counts = values.groupBy(
        engagement_range_index("engagement").alias("range_order")
    ).count()
    # The unpartitioned window is safe because there is only one row per range.
    percentage = rounded_ratio(
        col("count") * 100, F.sum("count").over(Window.partitionBy()), 2
    )
    return range_counts.select(
        engagement_range_label("range_order").alias("engagement_range"),
        "range_order",
        *alias_columns(tweet_count="count", percentage=percentage.cast("double")),
    ).orderBy("range_order")


def top_rows_by_engagement(posts: DataFrame, limit: int = 100) -> DataFrame:
    """Return the stored rows with the highest engagement, without deduplicating posts."""
    columns = ["tweet_id", "username", "text", "created_at", *COUNT_COLUMNS]
    df = posts.select(*columns, engagement().alias("total_engagement"))
    return top_rows(
        df, [desc("total_engagement"), *map(asc_nulls_last, columns)], limit
    )


def percentiles_by_language(
    posts: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank engagement percentiles per language, ignoring null engagement.

    Uses a cumulative histogram, so no single task has to hold all values for a language.
    """
    # Wrap the language in a struct so that null works as a join key.
    values = posts.select(struct("lang").alias("group"), engagement().alias("value"))
    histogram = values.filter(isnotnull("value")).groupBy("group", "value").count()
    cumulative = running_totals(histogram, ["group"], "value", "count")
    rank = col("running_total")
    group_size = col("group_total")
    return cumulative.groupBy(col("group.lang").alias("lang")).agg(
        F.sum("count").alias("tweet_count"),
        *(
            F.min(when(rank * 100 >= group_size * p, col("value"))).alias(f"p{p}")
            for p in percentiles
        ),
        F.max("value").alias("max_engagement"),
    )
