"""Streaming tables built from the live feed.

Events can arrive days late and out of order, and none may be dropped, so there are no watermarks.
Every stream is an aggregation, so partial aggregation reduces a hot post or tag to one row per
task before it reaches the state store. Each micro-batch writes only the rows it changed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    desc,
    explode,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import DateType, IntegerType

from postloom.functions import times
from postloom.functions.columns import alias_columns
from postloom.functions.text import strip
from postloom.operators.costly import with_pushdown_barrier
from postloom.operators.joins import null_safe_semi_join
from postloom.operators.ordering import top_rows_per_group
from postloom.schemas import (
    COUNT_COLUMNS,
    TIMESTAMP,
    INTEGER,
    STREAM_LINEAGE,
    TEXT,
    struct_of,
)
from postloom.session import cached
from postloom.sources.bucket import Bucket
from postloom.sources.versioned import KeyedTable
from postloom.streaming.runner import MicroBatch, StreamingTable, start

FEED_EVENT_SCHEMA = struct_of(
    id=TEXT, author_id=TEXT, created_at=TEXT, like_count=INTEGER, received_at=TIMESTAMP
)
HOURLY_VOLUME_SCHEMA = struct_of(
    hour_start=TIMESTAMP, tweet_count=INTEGER, late_count=INTEGER, total_likes=INTEGER
)
ACTIVITY_FIELDS = dict.fromkeys(
    ("tweet_count", "total_likes", "total_retweets"), INTEGER
)
HOURLY_ACTIVITY_SCHEMA = struct_of(hour_start=TIMESTAMP, lang=TEXT, **ACTIVITY_FIELDS)
WINDOW_ACTIVITY_SCHEMA = struct_of(
    window_start=TIMESTAMP, lang=TEXT, window_end=TIMESTAMP, **ACTIVITY_FIELDS
)
LATEST_COUNTS_SCHEMA = struct_of(
    id=TEXT,
    deliveries=INTEGER,
    first_received_at=TIMESTAMP,
    last_received_at=TIMESTAMP,
    **dict.fromkeys(COUNT_COLUMNS, INTEGER),
)
TOP_TAG_SCHEMA = struct_of(
    day=DateType(), position=IntegerType(), tag=TEXT, occurrences=INTEGER
)


def first_deliveries(
    feed: DataFrame, bucket: Bucket, interval: str | None = None
) -> StreamingTable:
    """Deduplicate events by id, appending each id in the micro-batch where it first appears."""
    table = bucket.dated_table(
        "tables/first_deliveries", struct_of(FEED_EVENT_SCHEMA, **STREAM_LINEAGE)
    )
    event = struct(
        "received_at", "author_id", "created_at", "public_metrics.like_count"
    )
    # In a stream, current_timestamp() is the micro-batch timestamp and is stable across replays.
    events_df = feed.filter("id IS NOT NULL").withColumn("seen", current_timestamp())
    posts_df = events_df.groupBy("id").agg(
        *alias_columns(delivery=F.min(event), is_new=F.min("seen") == F.max("seen"))
    )
    new_df = posts_df.filter("is_new").select("id", "delivery.*")
    output_df = new_df.withColumns(
        times.date_partition_columns(times.format_utc_timestamp("received_at"))
    )

    def write_batch(micro_batch: MicroBatch) -> None:
        micro_batch.append_to(table, micro_batch.rows)

    query = start(
        "first_deliveries", output_df, write_batch, bucket, interval, large_state=True
    )
    return StreamingTable(query, lambda: table.read().select(*FEED_EVENT_SCHEMA.names))


def hourly_volume(
    feed: DataFrame,
    bucket: Bucket,
    late_after_hours: int = 24,
    interval: str | None = None,
) -> StreamingTable:
    """Aggregate events and likes per UTC hour of posting, counting late events separately."""
    table = bucket.keyed_table("hourly_volume", HOURLY_VOLUME_SCHEMA, "hour_start")
    is_late = (
        unix_micros("received_at") - col("made") > late_after_hours * times.HOUR_MICROS
    )
    grouped = _with_event_hour(feed).groupBy("hour_start")
    volume_df = grouped.agg(
        *alias_columns(
            tweet_count=count_if(~is_late),
            late_count=count_if(is_late),
            total_likes=F.sum(when(is_late, 0).otherwise(_count_or_zero("like_count"))),
        )
    )
    query = start("hourly_volume", volume_df, _upsert_into(table), bucket, interval)
    return StreamingTable(query, table.read)


def sliding_activity(
    feed: DataFrame, bucket: Bucket, window_hours: int = 24, interval: str | None = None
) -> StreamingTable:
    """Aggregate events, likes and reposts per language in windows that slide every UTC hour.

    Each event is aggregated once into its hour, rather than once per window. Windows that overlap
    the hours updated by a micro-batch are then recomputed from the hourly table.
    """
    hourly_table = bucket.keyed_table(
        "hourly_activity", HOURLY_ACTIVITY_SCHEMA, "hour_start", "lang"
    )
    window_table = bucket.keyed_table(
        "sliding_activity", WINDOW_ACTIVITY_SCHEMA, "window_start", "lang"
    )
    grouped = _with_event_hour(feed).groupBy("hour_start", "lang")
    activity_df = grouped.agg(
        *alias_columns(
            tweet_count=count("*"),
            total_likes=F.sum(_count_or_zero("like_count")),
            total_retweets=F.sum(_count_or_zero("retweet_count")),
        )
    )
    window = F.window("hour_start", f"{window_hours} hours", "1 hour")

    def write_batch(micro_batch: MicroBatch) -> None:
        with cached(micro_batch.rows) as updates_df:
            hourly_table.upsert(updates_df)
            affected_df = null_safe_semi_join(
                hourly_table.read().select("*", window),
                updates_df.select("*", window),
                ["window", "lang"],
            )
            bounds = alias_columns(window_start="window.start", window_end="window.end")
            sums = [F.sum(name).alias(name) for name in ACTIVITY_FIELDS]
            window_table.upsert(affected_df.groupBy(*bounds, "lang").agg(*sums))

    return StreamingTable(
        start("sliding_activity", activity_df, write_batch, bucket, interval),
        window_table.read,
    )


def latest_counts(
    feed: DataFrame, bucket: Bucket, interval: str | None = None
) -> StreamingTable:
    """Track each post's latest metrics, event count, and first and last arrival times."""
    table = bucket.keyed_table("latest_counts", LATEST_COUNTS_SCHEMA, "id")
    latest = F.max(struct("received_at", "public_metrics.*"))
    grouped = feed.filter("id IS NOT NULL").groupBy("id")
    posts_df = grouped.agg(
        *alias_columns(
            deliveries=count("*"), first_received_at=F.min("received_at"), newest=latest
        )
    )
    output_df = posts_df.select("*", "newest.*").withColumnRenamed(
        "received_at", "last_received_at"
    )
    query = start(
        "latest_counts",
        output_df,
        _upsert_into(table),
        bucket,
        interval,
        large_state=True,
    )
    return StreamingTable(query, table.read)


def daily_top_tags(
    feed: DataFrame, bucket: Bucket, size: int = 10, interval: str | None = None
) -> StreamingTable:
    """Track the `size` most frequent hashtags per UTC arrival date.

    Counts only increase, so only a day's previous top tags and its updated tags need reranking.
    """
    table = bucket.keyed_table("daily_top_tags", TOP_TAG_SCHEMA, "day", "position")
    exploded_df = feed.select(
        *alias_columns(day=times.to_utc_date("received_at"), item=explode("hashtags"))
    )
    tags_df = with_pushdown_barrier(
        exploded_df.withColumn("tag", strip("item")), "tag"
    ).filter("tag <> ''")
    occurrences = count("*").alias("occurrences")

    def write_batch(micro_batch: MicroBatch) -> None:
        with cached(micro_batch.rows) as updates_df:
            previous_top_df = (
                table.read().drop("position").join(updates_df, "day", "left_semi")
            )
            candidates = updates_df.unionByName(previous_top_df).groupBy("day", "tag")
            counts_df = candidates.agg(F.max("occurrences").alias("occurrences"))
            table.upsert(
                top_rows_per_group(
                    counts_df, ["day"], [desc("occurrences"), "tag"], size
                )
            )

    counts_df = tags_df.groupBy("day", "tag").agg(occurrences)
    query = start(
        "daily_top_tags", counts_df, write_batch, bucket, interval, large_state=True
    )
    return StreamingTable(query, table.read)


def _upsert_into(table: KeyedTable) -> Callable[[MicroBatch], object]:
    """Return an upsert callback. Updated rows hold their full values, so replays are idempotent."""
    return lambda micro_batch: table.upsert(micro_batch.rows)


def _with_event_hour(feed: DataFrame) -> DataFrame:
    """Add `made` (event time in microseconds) and `hour_start`, dropping unparseable times."""
    events_df = with_pushdown_barrier(
        feed.withColumn("made", unix_micros(times.instant())), "made"
    )
    hour_start = timestamp_micros(col("made") - pmod("made", lit(times.HOUR_MICROS)))
    return events_df.filter("made IS NOT NULL").withColumn("hour_start", hour_start)


def _count_or_zero(name: str) -> Column:
    return coalesce(f"public_metrics.{name}", lit(0))
