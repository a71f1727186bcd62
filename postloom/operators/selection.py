"""Dashboard filters and random sampling for stored rows."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    isnotnull,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from postloom.functions.columns import row_hash
from postloom.functions.times import try_parse_date, date_prefix
from postloom.operators.costly import with_pushdown_barrier

# Maximum sample size for which the sampled keys are small enough to broadcast.
BROADCAST_SAMPLE_ROWS = 100_000


def matching(
    posts: DataFrame,
    lang: str | None = None,
    likes_above: int | None = None,
    created_from: str | None = None,
    created_to: str | None = None,
) -> DataFrame:
    """Return the rows matching all given filters. Each filter is pushed down to the Parquet scan.

    Timestamps are compared as strings, so a date-only `created_to` excludes timestamps on that day.
    """
    if lang is not None:
        posts = posts.filter(col("lang") == lang)
    if likes_above is not None:
        posts = posts.filter(col("like_count") > likes_above)
    if created_from is not None:
        posts = posts.filter(col("created_at") >= created_from)
    if created_to is not None:
        posts = posts.filter(col("created_at") <= created_to)
    return posts


def in_last_days(today: date, days: int) -> Column:
    """Check whether a row's creation date is between `today - days` and `today`, inclusive."""
    # Apply the lower bound to the raw column so predicate pushdown can skip old Parquet row groups.
    lower_bound_filter = col("created_at") >= (today - timedelta(days)).isoformat()
    return lower_bound_filter & (date_prefix() <= today.isoformat())


def with_valid_date(posts: DataFrame) -> DataFrame:
    """Parse the creation date into `tweet_date` and drop rows without a valid date."""
    parsed = with_pushdown_barrier(
        posts.withColumn("tweet_date", try_parse_date()), "tweet_date"
    )
    return parsed.filter(isnotnull("tweet_date"))


def sample_of_files(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample `size` rows from a Parquet scan without replacement, in one pass with no shuffle.

    Rows are ordered by a hash of their file and row index, so the same files give the same sample.
    """
    metadata = rows.metadataColumn("_metadata")
    sort_key = xxhash64(
        lit(seed), metadata.file_name, metadata.file_size, metadata.row_index
    )
    return rows.orderBy(sort_key, metadata.file_path).limit(size)


def random_sample(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample `size` rows without replacement, deterministically regardless of partitioning.

    Each row gets a pseudorandom sort key from its content hash, and the smallest keys are selected.
    Duplicate rows need independent sort keys, so they are counted and the smallest keys for each
    group of duplicates are generated directly as cumulative sums of exponential spacings.
    """
    hashed = rows.withColumn("_key", row_hash(rows.columns, seed))
    uniform = (shiftrightunsigned(xxhash64("_key", "_rank"), 11) + 1) / 2**53
    spacing = -log(uniform) / (col("count") - col("_rank"))
    # Only groups whose first sort key is among the `size` smallest can contribute to the sample.
    hash_counts = (
        hashed.groupBy("_key").count().withColumn("_rank", lit(0).cast("long"))
    )
    candidate_groups = hash_counts.orderBy(spacing, "_key").limit(size)

    ranks = explode(sequence("_rank", least("count", lit(size)) - 1))
    sort_key = F.sum(spacing).over(Window.partitionBy("_key").orderBy("_rank"))
    candidates = candidate_groups.withColumn("_rank", ranks).withColumn(
        "_draw", sort_key
    )
    selected = candidates.orderBy("_draw", "_key").limit(size)
    sampled_keys = selected.groupBy("_key").agg(collect_list("_rank").alias("_ranks"))
    if size <= BROADCAST_SAMPLE_ROWS:
        sampled_keys = broadcast(sampled_keys)
    sampled_rows = hashed.join(sampled_keys, "_key").dropDuplicates(["_key"])
    return sampled_rows.withColumn("_rank", explode("_ranks")).select(*rows.columns)
