"""Materialise the five analytics views as tables, refreshed as batches are added or corrected.

A maximum can't be retracted, so daily partial aggregates are stored for every group. An incremental
refresh rereads only the changed date partitions and re-aggregates only the affected groups.
"""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from postloom.functions.columns import alias_columns, row_hash
from postloom.functions.engagement import (
    engagement,
    engagement_range_label,
    engagement_range_index,
    rounded_ratio,
)
from postloom.functions.times import date_prefix
from postloom.jobs import deliveries
from postloom.jobs.running import alongside
from postloom.operators import summaries
from postloom.operators.joins import null_safe_semi_join
from postloom.operators.summaries import (
    NON_NULL_COUNT_COLUMNS,
    MAX_COLUMNS,
    AVG_COLUMNS,
    TOTAL_COLUMNS,
)
from postloom.schemas import DATE_PARTITION_COLUMNS, FLAT_POST, INTEGER, TEXT, struct_of
from postloom.session import reliable_checkpoint
from postloom.sources.bucket import Bucket
from postloom.sources.catalog import create_database, refresh_table
from postloom.sources.commits import CommitLog
from postloom.sources.files import unique_name
from postloom.sources.outputs import write_parquet
from postloom.sources.partitioned import Partition, PartitionedTable
from postloom.sources.versioned import KeyedTable

GROUP = ("view_name", "key_a", "key_b")
METRICS_SCHEMA = struct_of(
    **dict.fromkeys(GROUP, TEXT),
    **dict.fromkeys((*TOTAL_COLUMNS, *NON_NULL_COUNT_COLUMNS, *MAX_COLUMNS), INTEGER),
    last_tweet_date=TEXT,
)

# View name -> (grouping keys, metric columns).
VIEWS = {
    "daily_tweet_summary": (
        ("tweet_date", "lang"),
        (*TOTAL_COLUMNS, *AVG_COLUMNS, *MAX_COLUMNS),
    ),
    "hashtag_performance": (
        ("hashtags",),
        ("tweet_count", "total_likes", "total_engagement", "avg_likes"),
    ),
    "user_performance": (
        ("username", "user_id"),
        (
            *("tweet_count", "total_likes", "total_retweets", "total_engagement"),
            *("avg_likes", "last_tweet_date"),
        ),
    ),
    "language_trends": (("tweet_date", "lang"), ("tweet_count", "total_engagement")),
    "engagement_distribution": (
        ("engagement_range", "range_order"),
        ("tweet_count", "percentage"),
    ),
}


def group_metrics_table(bucket: Bucket) -> KeyedTable:
    """Return the table of metrics per view and group. Emptied groups remain, counting no posts."""
    return bucket.keyed_table("view_figures", METRICS_SCHEMA, *GROUP)


def refresh(
    bucket: Bucket, database: str, days: Collection[Partition] | None = None
) -> None:
    """Refresh the tables in `database` for the changed `days`, or for all days if None.

    The daily partial aggregates are overwritten last, so an interrupted refresh is safe to retry.
    """
    daily_table = _daily_aggregates_table(bucket)
    metrics_table = group_metrics_table(bucket)
    is_initial_load = not daily_table.exists()
    days = None if is_initial_load else days
    new_partials = reliable_checkpoint(
        _compute_partial_aggregates(bucket.processed().read(days)).select(
            *daily_table.schema.names
        )
    )
    if is_initial_load:
        metrics_table.replace(_merge_partial_aggregates(new_partials))
    else:
        old_partials = daily_table.read(days)
        changed_groups = reliable_checkpoint(
            new_partials.subtract(old_partials)
            .union(old_partials.subtract(new_partials))
            .select(*GROUP)
        )
        unchanged_partials = daily_table.read(
            [] if days is None else daily_table.folders().keys() - set(days)
        )
        affected_partials = null_safe_semi_join(
            unchanged_partials.union(new_partials), changed_groups, GROUP
        )
        metrics_table.upsert(
            _merge_partial_aggregates(
                affected_partials.unionByName(changed_groups, allowMissingColumns=True)
            )
        )
    daily_table.replace(new_partials, days)
    publish(bucket, database)


def apply_delivery(delivery: DataFrame, bucket: Bucket, database: str) -> bool:
    """Replace batches with the delivery's valid rows and refresh the tables.

    Returns False if the delivery was already applied. Deliveries are identified by a fingerprint
    of their rows, which is committed after the refresh succeeds.
    """
    commit_log = CommitLog(bucket.spark, f"{bucket.root}/tables/applied_deliveries")
    checksum = F.sum(row_hash(FLAT_POST.names).cast("decimal(20,0)"))
    fingerprint = "-".join(map(str, delivery.agg(count("*"), checksum).first()))
    snapshot = commit_log.current()
    if fingerprint in snapshot.labels:
        return False
    refresh(bucket, database, deliveries.replace_batches(delivery, bucket).days)
    commit_log.commit(snapshot, [], [fingerprint])
    return True


def publish(bucket: Bucket, database: str) -> None:
    """Write each view from the stored metrics and point its catalog table at the new location."""
    spark = bucket.spark
    metrics = group_metrics_table(bucket).read().filter("total_tweets > 0")
    create_database(spark, database, f"{bucket.root}/tables/views")

    def publish_view(name: str) -> None:
        location = f"{bucket.root}/tables/views/{name}/{unique_name()}"
        written = write_parquet(_select_view(metrics, name), location)
        refresh_table(spark, f"{database}.{name}", location, schema=written.schema)

    with alongside(spark, *(partial(publish_view, name) for name in VIEWS)):
        pass


def build_overview(bucket: Bucket, database: str) -> DataFrame:
    """Union all five tables, selecting their keys as strings and their main metrics."""

    def read_view(name: str) -> DataFrame:
        keys = [key for key in VIEWS[name][0] if key != "range_order"]
        renames = dict(zip(keys, GROUP[1:])) | {"total_tweets": "tweet_count"}
        table = bucket.spark.table(f"{database}.{name}")
        return table.withColumnsRenamed(renames).withColumn("view_name", lit(name))

    all_views = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), map(read_view, VIEWS)
    )
    metric_columns = (
        "tweet_count",
        "total_engagement",
        "avg_likes",
        "max_likes",
        "last_tweet_date",
    )
    return all_views.select(*GROUP, *metric_columns, "percentage")


def _daily_aggregates_table(bucket: Bucket) -> PartitionedTable:
    return bucket.dated_table("tables/view_shares", METRICS_SCHEMA)


def _compute_partial_aggregates(posts: DataFrame) -> DataFrame:
    """Compute the daily partial aggregates for every view in a single pass over the posts."""

    def build_group_key(name: str) -> Column:
        key_a, key_b, *_ = (*map(col, VIEWS[name][0]), lit(None))
        return struct(
            *alias_columns(view_name=lit(name), key_a=key_a, key_b=key_b.cast(TEXT))
        )

    keyed_posts = (
        posts.withColumns({"tweet_date": date_prefix(), "engagement": engagement()})
        .withColumn("range_order", engagement_range_index("engagement"))
        .withColumn("engagement_range", engagement_range_label("range_order"))
        .select("*", inline(array(*map(build_group_key, VIEWS))))
        .filter("view_name <> 'hashtag_performance' OR key_a <> ''")
    )
    # Group by the date instead of taking its maximum, so the full scan still uses a hash aggregate.
    by_date = keyed_posts.groupBy(
        *GROUP, *DATE_PARTITION_COLUMNS, col("tweet_date").alias("last_tweet_date")
    )
    return _merge_partial_aggregates(
        by_date.agg(*summaries.partial_figures()), *DATE_PARTITION_COLUMNS
    )


def _merge_partial_aggregates(shares: DataFrame, *extra_keys: str) -> DataFrame:
    last_date = F.max("last_tweet_date").alias("last_tweet_date")
    return shares.groupBy(*GROUP, *extra_keys).agg(
        *summaries.merged_figures(), last_date
    )


def _select_view(metrics: DataFrame, name: str) -> DataFrame:
    keys, columns = VIEWS[name]
    view = metrics.filter(col("view_name") == name).withColumnsRenamed(
        dict(zip(GROUP[1:], keys))
    )
    view = view.select(
        "*", col("total_tweets").alias("tweet_count"), *summaries.means()
    )
    if "percentage" in columns:
        # An unpartitioned window is safe here: there is only one row per engagement range.
        grand_total = F.sum("tweet_count").over(Window.partitionBy())
        percentage = rounded_ratio(col("tweet_count") * 100, grand_total, 2).cast(
            "double"
        )
        range_order = col("range_order").cast("int")
        view = view.withColumns({"percentage": percentage, "range_order": range_order})
    return view.select(*keys, *columns)
