"""Post volume over time and ingestion lag metrics."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    sequence,
    substring,
    substring_index,
    timestamp_micros,
    translate,
    unix_micros,
    when,
)

from postloom.functions import times
from postloom.functions.columns import alias_columns
from postloom.functions.engagement import ENGAGEMENT_SQL, total
from postloom.session import reliable_checkpoint

HOURS_PER_BLOCK = 4096


def _tweet_count() -> Column:
    return count("*").alias("tweet_count")


def by_day(posts: DataFrame) -> DataFrame:
    """Count rows and sum likes by the date prefix of `created_at`, newest first."""
    grouped = posts.groupBy(times.date_prefix().alias("tweet_date"))
    totals = grouped.agg(_tweet_count(), total("like_count").alias("daily_likes"))
    return totals.orderBy(desc("tweet_date"))


def by_hour(posts: DataFrame) -> DataFrame:
    """Count rows by the date and hour prefix of `created_at`, newest first."""
    grouped = posts.groupBy(times.date_hour_prefix().alias("hour"))
    return grouped.agg(_tweet_count()).orderBy(desc("hour"))


def by_day_and_language(posts: DataFrame) -> DataFrame:
    """Count rows and sum engagement by the date prefix of `created_at` and language."""
    grouped = posts.groupBy(times.date_prefix().alias("tweet_date"), "lang")
    return grouped.agg(_tweet_count(), total(ENGAGEMENT_SQL).alias("total_engagement"))


def period_counts(posts: DataFrame, now: datetime) -> DataFrame:
    """Return one row of counts for the 24 hours, 7 days and 30 days before `now`, and all time.

    Each period includes its start and excludes `now`. Rows with an unparseable `created_at`
    only count towards the all-time total.
    """
    periods = {"last_day": 1, "last_7_days": 7, "last_30_days": 30}
    # UTC offsets are under a day, so a string comparison excludes older dates without parsing.
    is_recent = (
        col("created_at")
        >= (now - timedelta(max(periods.values()) + 2)).isoformat()[:10]
    )
    age = when(
        is_recent, times.to_epoch_micros(now) - unix_micros(times.instant())
    ).alias("age")
    count_exprs = (
        f"count_if(age BETWEEN 1 AND {days * times.DAY_MICROS}) AS {name}"
        for name, days in periods.items()
    )
    return posts.select(age).selectExpr(*count_exprs, "count(*) AS all_time")


def count_missed_runs(
    posts: DataFrame, now: datetime, every_hours: int = 6
) -> DataFrame:
    """Count expected and missed runs per UTC day, from the first batch to `now`.

    One run is expected in each completed `every_hours` interval. It counts as missed if no rows
    were stored in that interval.
    """
    interval_micros = every_hours * times.HOUR_MICROS
    batch_counts = posts.groupBy("batch_datetime").count()
    slot = times.floor_periods(
        unix_micros(times.batch_instant()), interval_micros
    ).alias("slot")
    slot_counts = reliable_checkpoint(
        batch_counts.groupBy(slot).agg(F.sum("count").alias("rows"))
    )
    last_slot = lit(times.to_epoch_micros(now) // interval_micros - 1)
    bounds = slot_counts.agg(F.min("slot").alias("first")).filter(
        col("first") <= last_slot
    )
    expected_slots = bounds.select(explode(sequence("first", last_slot)).alias("slot"))
    run_date = times.to_utc_date(timestamp_micros(col("slot") * interval_micros)).alias(
        "run_date"
    )
    metrics = alias_columns(
        runs_due=count("*"),
        runs_missed=count_if(isnull("rows")),
        stored_rows=coalesce(F.sum("rows"), lit(0)),
    )
    return (
        expected_slots.join(slot_counts, "slot", "left").groupBy(run_date).agg(*metrics)
    )


def filter_recent_posts(posts: DataFrame, hours: int) -> DataFrame:
    """Return rows created within `hours` of the latest post, dropping unparseable timestamps."""
    created_micros = unix_micros(times.instant())
    cutoff = F.max(created_micros) - hours * times.HOUR_MICROS
    # UTC offsets are under a day, so a string comparison excludes older dates without parsing.
    min_date = times.to_utc_date(timestamp_micros(cutoff - times.DAY_MICROS)).cast(
        "string"
    )
    candidates = posts.filter(col("created_at") >= posts.agg(min_date).scalar())
    return candidates.filter(created_micros >= posts.agg(cutoff).scalar())


def recent_activity(posts: DataFrame, hours: int = 24) -> DataFrame:
    """Aggregate rows, likes and reposts by minute and language within `hours` of the latest post.

    Minutes are taken from the `created_at` string without time zone conversion.
    """
    minute_keys = alias_columns(
        tweet_date=times.date_prefix(), time_hour=substring("created_at", 12, 5)
    )
    totals = alias_columns(
        total_likes=total("like_count"), total_retweets=total("retweet_count")
    )
    activity = (
        filter_recent_posts(posts, hours)
        .groupBy(*minute_keys, "lang")
        .agg(_tweet_count(), *totals)
    )
    return activity.orderBy(desc("tweet_date"), desc("time_hour"), "lang")


def find_low_volume_hours(posts: DataFrame, min_rows: int = 10) -> DataFrame:
    """Return UTC hours in the data's range with fewer than `min_rows` rows, including zero."""
    hour = times.floor_periods("made", times.HOUR_MICROS).alias("hour")
    creation_times = posts.select(unix_micros(times.instant()).alias("made"))
    hourly_counts = creation_times.groupBy(hour).agg(_tweet_count())
    zero_filled = (
        _build_hour_spine(hourly_counts)
        .withColumn("tweet_count", lit(0))
        .unionByName(hourly_counts)
    )
    # Unparseable timestamps are grouped under a null hour. Dropping it only after the final
    # aggregation stops Spark from re-parsing every timestamp in a pushed-down filter.
    totals = zero_filled.groupBy("hour").agg(
        F.sum(when(isnotnull("hour"), col("tweet_count"))).alias("tweet_count")
    )
    hour_start = times.format_utc_timestamp(
        timestamp_micros(col("hour") * times.HOUR_MICROS)
    )
    label = translate(substring_index(hour_start, ":", 1), " ", "T")
    return totals.filter(col("tweet_count") < min_rows).withColumn("hour", label)


def _build_hour_spine(hourly_counts: DataFrame) -> DataFrame:
    """Generate every hour in the observed range. One outlier year can produce millions of rows."""
    # Referencing the count lets both consumers of `hourly_counts` reuse one scan and shuffle.
    observed_hour = when(col("tweet_count") > 0, col("hour"))
    bounds = hourly_counts.agg(
        *alias_columns(first=F.min(observed_hour), last=F.max(observed_hour))
    )
    block_starts = explode(sequence("first", "last", lit(HOURS_PER_BLOCK)))
    num_partitions = hourly_counts.sparkSession.sparkContext.defaultParallelism
    blocks = bounds.select(block_starts.alias("start"), "last").repartition(
        num_partitions, "start"
    )
    block_end = least(col("start") + (HOURS_PER_BLOCK - 1), "last")
    return blocks.select(explode(sequence("start", block_end)).alias("hour"))


def ingestion_lag_distribution(posts: DataFrame) -> DataFrame:
    """Count posts by whole days from creation to first ingestion, with the cumulative share."""
    batch_timestamp = when(length("batch_datetime") == 19, times.batch_instant())
    timestamps = posts.select(
        "tweet_id",
        *alias_columns(
            made=unix_micros(times.instant()), stored=unix_micros(batch_timestamp)
        ),
    )
    is_valid = isnotnull("made") & isnotnull("stored")
    delay = F.min(when(is_valid, col("stored"))) - F.min(when(is_valid, col("made")))
    delays = (
        timestamps.groupBy("tweet_id")
        .agg(delay.alias("delay"))
        .filter(isnotnull("delay"))
    )
    delay_days = times.floor_periods("delay", times.DAY_MICROS).alias("delay_days")
    # These unpartitioned windows only process one row per `delay_days` value, not one per post.
    running_window = Window.orderBy("delay_days")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("tweet_count").over(running_window) / F.sum("tweet_count").over(
        total_window
    )
    return (
        delays.groupBy(delay_days)
        .agg(_tweet_count())
        .withColumn("cumulative_share", share)
    )
