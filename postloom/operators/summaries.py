"""Daily and per-batch totals, averages and maxima over all stored rows, including duplicates."""

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    desc,
    map_from_entries,
    sort_array,
    struct,
)

from postloom.functions.columns import built_once
from postloom.functions.engagement import engagement, rounded_ratio, total
from postloom.functions.times import batch_date, to_utc_date, date_prefix
from postloom.operators.hashtags import tag_counts
from postloom.operators.ordering import top_rows_per_group
from postloom.schemas import COUNT_COLUMNS

DAILY_KEYS = ("tweet_date", "lang")

# Maps each measure name used in summaries to its source column.
MEASURES = dict(zip(("likes", "retweets", "replies", "quotes"), COUNT_COLUMNS))
MEASURES_WITH_MAX = ("likes", "retweets")

TOTAL_COLUMNS = (
    "total_tweets",
    *(f"total_{measure}" for measure in MEASURES),
    "total_engagement",
)
NON_NULL_COUNT_COLUMNS = tuple(f"known_{measure}" for measure in MEASURES)
MAX_COLUMNS = tuple(f"max_{measure}" for measure in MEASURES_WITH_MAX)
AVG_COLUMNS = tuple(f"avg_{measure}" for measure in MEASURES)


@built_once
def partial_figures(add_up: Callable[[str], Column] = total) -> list[Column]:
    """Build mergeable partial aggregates, storing each average as a sum and a non-null count."""
    return [
        count("*").alias("total_tweets"),
        *(
            add_up(column).alias(f"total_{measure}")
            for measure, column in MEASURES.items()
        ),
        add_up("engagement").alias("total_engagement"),
        *(
            count(column).alias(f"known_{measure}")
            for measure, column in MEASURES.items()
        ),
        *(
            F.max(MEASURES[measure]).alias(f"max_{measure}")
            for measure in MEASURES_WITH_MAX
        ),
    ]


@built_once
def merged_figures() -> list[Column]:
    """Build expressions that merge the partial aggregates from `partial_figures`."""
    return [
        *(
            total(name).alias(name)
            for name in (*TOTAL_COLUMNS, *NON_NULL_COUNT_COLUMNS)
        ),
        *(F.max(name).alias(name) for name in MAX_COLUMNS),
    ]


@built_once
def means(data_type: str = "double") -> list[Column]:
    """Build average columns from aggregated sums and counts, rounded to two decimal places."""
    return [
        rounded_ratio(f"total_{measure}", f"known_{measure}", 2)
        .cast(data_type)
        .alias(name)
        for measure, name in zip(MEASURES, AVG_COLUMNS)
    ]


def compute_daily_aggregates(posts: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute mergeable sums, counts and maxima by creation date, language and `extra_keys`."""
    df = posts.withColumns({"tweet_date": date_prefix(), "engagement": engagement()})
    return df.groupBy(*DAILY_KEYS, *extra_keys).agg(*partial_figures())


def merge_daily_aggregates(aggregates: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge `compute_daily_aggregates` rows by date and language, adding any `extra_aggs`."""
    return aggregates.groupBy(*DAILY_KEYS).agg(*merged_figures(), *extra_aggs)


def finalise_daily_aggregates(aggregates: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the final summary from daily aggregates, rounding averages to two decimal places."""
    return aggregates.select(
        *DAILY_KEYS, *TOTAL_COLUMNS, *means(), *MAX_COLUMNS, *extra_cols
    )


def daily_summary(posts: DataFrame) -> DataFrame:
    """Return post counts, totals, averages and maxima by creation date and language.

    Null metric values are ignored.
    """
    return finalise_daily_aggregates(compute_daily_aggregates(posts))


def daily_summary_in_decimals(posts: DataFrame) -> DataFrame:
    """Return the daily summary as decimals, newest first. Inputs over 13 digits become null."""
    decimal_type = "decimal(15,2)"
    exact_engagement = reduce(
        add, (col(column).cast("decimal(19,0)") for column in COUNT_COLUMNS)
    )
    decimal_metrics = posts.select(
        date_prefix().alias("tweet_date"),
        "lang",
        *(col(column).try_cast(decimal_type).alias(column) for column in COUNT_COLUMNS),
        exact_engagement.try_cast(decimal_type).alias("engagement"),
    )
    aggregates = decimal_metrics.groupBy(*DAILY_KEYS).agg(*partial_figures(F.sum))
    summary = aggregates.select(
        *DAILY_KEYS, *TOTAL_COLUMNS, *means("decimal(16,2)"), *MAX_COLUMNS
    )
    return summary.orderBy(desc("tweet_date"), "lang")


def batch_summaries(posts: DataFrame, top_tags: int = 10) -> DataFrame:
    """Return totals, averages, maxima, language distribution and top tags for each stored batch.

    Null counts are filled with 0 and null languages with 'unknown'.
    """
    filled = posts.fillna({**dict.fromkeys(COUNT_COLUMNS, 0), "lang": "unknown"})
    min_batch_date = F.min("batch_date").alias("batch_date")
    # Group by the date instead of taking its minimum so the full scan still uses a hash aggregate.
    by_language = (
        filled.withColumns({"batch_date": batch_date(), "engagement": engagement()})
        .groupBy("batch_id", "lang", "batch_date")
        .agg(*partial_figures())
        .repartition("batch_id")
        .groupBy("batch_id", "lang")
        .agg(min_batch_date, *merged_figures())
    )
    language_counts = map_from_entries(
        sort_array(collect_list(struct("lang", "total_tweets")))
    )
    aggregates = by_language.groupBy("batch_id").agg(
        min_batch_date,
        *merged_figures(),
        language_counts.alias("language_distribution"),
    )
    return aggregates.join(
        _top_tags_per_batch(posts, top_tags), "batch_id", "left"
    ).select(
        "batch_id",
        "batch_date",
        "total_tweets",
        "total_engagement",
        *means(),
        *MAX_COLUMNS,
        "language_distribution",
        coalesce("top_hashtags", array()).alias("top_hashtags"),
    )


def with_empty_batches(summaries: DataFrame, batches: DataFrame) -> DataFrame:
    """Add a zero-filled summary for each batch in `batches` that has no stored rows."""
    filled = summaries.join(batches, "batch_id", "full").withColumns(
        {
            "batch_date": coalesce(
                "batch_date", to_utc_date("started_at").cast("string")
            ),
            "language_distribution": coalesce("language_distribution", create_map()),
            "top_hashtags": coalesce("top_hashtags", array()),
        }
    )
    return filled.select(*summaries.columns).fillna(0)


def _top_tags_per_batch(posts: DataFrame, limit: int) -> DataFrame:
    counts = tag_counts(posts, "batch_id").withColumnRenamed("occurrences", "count")
    ranked_tags = top_rows_per_group(
        counts, ["batch_id"], [desc("count"), "tag"], limit
    )
    entries = collect_list(struct("position", struct("tag", "count").alias("entry")))
    return ranked_tags.groupBy("batch_id").agg(
        sort_array(entries)["entry"].alias("top_hashtags")
    )
