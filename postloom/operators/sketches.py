"""Approximate aggregations using fixed-size, mergeable sketches built in a single pass."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from postloom.functions.columns import alias_columns
from postloom.functions.engagement import engagement
from postloom.functions.times import date_prefix
from postloom.operators.hashtags import explode_tags
from postloom.operators.selection import with_valid_date

# 2**14 registers: at most 16 KiB per sketch, with a standard error of about 0.8%.
HLL_REGISTER_BITS = 14

# A frequent-items sketch has a maximum error of 3.5 N / capacity. Using 50 counters per potential
# heavy hitter keeps the error below 10% of the threshold.
COUNTERS_PER_HEAVY_TAG = 50
REPORTING_MARGIN = 0.9
MERGE_GROUPS = 1024


def daily_handle_sketches(posts: DataFrame) -> DataFrame:
    """Return the exact row count and a HyperLogLog sketch of handles for each valid date."""
    # Hash the handles first because the sketch ignores empty strings.
    handle_sketch = hll_sketch_agg(xxhash64("username"), HLL_REGISTER_BITS)
    by_date = with_valid_date(posts).groupBy("tweet_date")
    return by_date.agg(*alias_columns(tweet_count=count("*"), handles=handle_sketch))


def estimate_distinct_handles(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct handles per day and over the rolling `window_days` ending on that day."""
    exploded = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(window_days - 1)))
    )
    is_window_end = col("age") == 0
    estimates = exploded.groupBy(date_add("tweet_date", "age").alias("tweet_date")).agg(
        *alias_columns(
            tweet_count=F.max(when(is_window_end, col("tweet_count"))),
            daily_users=F.max(when(is_window_end, hll_sketch_estimate("handles"))),
            weekly_users=hll_sketch_estimate(hll_union_agg("handles")),
        )
    )
    return estimates.filter(isnotnull("tweet_count"))


def daily_percentiles(
    posts: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate engagement percentiles per creation date, within `rank_error` of the true rank."""
    values = posts.select(
        date_prefix().alias("tweet_date"), engagement().alias("value")
    )
    estimates = percentile_approx(
        "value", [p / 100 for p in percentiles], ceil(1 / rank_error)
    )
    return (
        values.filter(isnotnull("value"))
        .groupBy("tweet_date")
        .agg(
            count("*").alias("tweet_count"),
            *(estimates[index].alias(f"p{p}") for index, p in enumerate(percentiles)),
        )
    )


def find_heavy_hitter_tags(posts: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find all tags that account for at least `min_share` of tag occurrences.

    False positives are possible, but none has a share below 0.8 * `min_share`.
    """
    share_threshold = min_share * REPORTING_MARGIN
    max_candidates = ceil(1 / share_threshold)
    capacity = max_candidates * COUNTERS_PER_HEAVY_TAG
    # Merge sketches in two stages so that no task receives one from every input partition.
    exploded = explode_tags(posts).withColumn(
        "group", spark_partition_id() % MERGE_GROUPS
    )
    partial_sketches = exploded.groupBy("group").agg(
        *alias_columns(
            sketch=expr(f"approx_top_k_accumulate(tag, {capacity})"), uses=count("*")
        )
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {max_candidates})"
    )
    merged = partial_sketches.groupBy(lit("all")).agg(
        *alias_columns(top=top_k, total_occurrences=F.sum("uses"))
    )
    estimates = merged.select(
        inline("top").alias("tag", "estimated_count"), "total_occurrences"
    )
    return estimates.filter(
        col("estimated_count") >= col("total_occurrences") * share_threshold
    )
