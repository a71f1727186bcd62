"""Apply a delivery of flat rows to stored tables by replacing batches or upserting posts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
)

from postloom.functions.columns import alias_columns
from postloom.functions.engagement import total
from postloom.functions.times import batch_partition_columns, normalize_batch_time
from postloom.jobs import ownership
from postloom.operators import sightings
from postloom.quality import flat_posts
from postloom.quality.rules import OUTCOMES, valid_rows
from postloom.schemas import BATCH_LOCATION_COLUMNS, FLAT_POST, LINEAGE, TEXT, struct_of
from postloom.session import reliable_checkpoint
from postloom.sources.bucket import Bucket
from postloom.sources.files import unique_name
from postloom.sources.outputs import write_with_quarantine
from postloom.sources.partitioned import Partition, get_date_partitions
from postloom.sources.versioned import VERSION_COLUMN, KeyedTable

CURRENT_POST_SCHEMA = struct_of(FLAT_POST, last_action=TEXT)


@dataclass(frozen=True)
class BatchReplacementResult:
    """The `action` ('added' or 'replaced') per delivered batch, and the affected partitions."""

    actions: DataFrame
    days: set[Partition]


def ingest_delivery(staged: DataFrame, bucket: Bucket) -> DataFrame:
    """Write a delivery under `deliveries/`, quarantine invalid rows and return the valid ones."""
    validated = flat_posts.check_rows(staged).drop(OUTCOMES)
    return valid_rows(
        write_with_quarantine(
            validated, f"{bucket.root}/deliveries/run={unique_name()}"
        )
    )


def replace_batches(delivery: DataFrame, bucket: Bucket) -> BatchReplacementResult:
    """Overwrite the delivered batches in the processed zone with the valid rows in `delivery`.

    Only partitions that contain or receive these batches are read and rewritten, in one atomic
    commit. Subsequent loads no longer append to these batches.
    """
    table = bucket.processed(**LINEAGE)
    incoming = delivery.withColumns(batch_partition_columns())
    claims = ownership.force_claim_batches(incoming, bucket, ownership.DELIVERY)
    existing_locations = reliable_checkpoint(
        table.rows_from(claims).select(*BATCH_LOCATION_COLUMNS).distinct()
    )
    partitions = get_date_partitions(
        incoming.select(*BATCH_LOCATION_COLUMNS).union(existing_locations)
    )
    unchanged_rows = table.read(partitions).join(claims, "batch_id", "left_anti")
    table.replace(
        unchanged_rows.unionByName(incoming, allowMissingColumns=True), partitions
    )

    all_locations = claims.withColumn("stored", lit(False)).union(
        existing_locations.select("*", lit(True))
    )
    action = when(bool_or("stored"), "replaced").otherwise("added")
    return BatchReplacementResult(
        all_locations.groupBy("batch_id").agg(action.alias("action")),
        get_date_partitions(claims),
    )


def batch_totals(bucket: Bucket, actions: DataFrame) -> DataFrame:
    """Return row and like totals per stored batch, with its `replace_batches` action or 'kept'."""
    aggregations = {"row_count": count("*"), "total_likes": total("like_count")}
    batches = (
        bucket.processed()
        .read()
        .groupBy("batch_id")
        .agg(*alias_columns(**aggregations))
    )
    action = coalesce("action", lit("kept")).alias("action")
    return batches.join(actions, "batch_id", "left").select(
        "batch_id", action, *aggregations
    )


def current_posts_table(bucket: Bucket) -> KeyedTable:
    """Return the table that holds the latest record for each post."""
    return bucket.keyed_table("current_posts", CURRENT_POST_SCHEMA, "tweet_id")


def initialize_current_posts(table: KeyedTable, posts: DataFrame) -> None:
    """Backfill the table from the stored history if it has never been written to."""
    if not table.current().version:
        table.upsert(
            sightings.get_latest_posts(posts).withColumn("last_action", lit("inserted"))
        )


def upsert_current_posts(table: KeyedTable, delivery: DataFrame) -> DataFrame:
    """Upsert the valid rows in `delivery`, updating a post only if its batch time is newer.

    Only changed posts are written, in one atomic commit. Returns the merged table with the
    `action` that this merge took on each post: 'inserted', 'updated' or 'unchanged'.
    """
    incoming = sightings.get_latest_posts(
        delivery.withColumn("batch_datetime", normalize_batch_time())
    )
    existing = table.read().select("tweet_id", col("batch_datetime").alias("stored_at"))
    change_type = when(isnull("stored_at"), "inserted").when(
        col("batch_datetime") > col("stored_at"), "updated"
    )
    joined = incoming.join(existing, "tweet_id", "left").withColumn(
        "last_action", change_type
    )
    version = table.upsert(joined.filter(isnotnull("last_action")))

    action = when(col(VERSION_COLUMN) == version, col("last_action")).otherwise(
        "unchanged"
    )
    return table.read(with_version=True).select(
        *FLAT_POST.names, action.alias("action")
    )
