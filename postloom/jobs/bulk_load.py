"""Bulk load historical flat posts into a table and verify the row counts."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull

from postloom.functions.columns import alias_columns
from postloom.functions.engagement import total
from postloom.functions.times import date_partition_columns
from postloom.jobs import ownership
from postloom.jobs.admission import SUCCESS
from postloom.schemas import BATCH_LOCATION_COLUMNS, DATE_PARTITION_COLUMNS
from postloom.session import reliable_checkpoint
from postloom.sources.bucket import Bucket

logger = logging.getLogger(__name__)


class VerificationError(RuntimeError):
    """Raised when the data read back doesn't match the data written."""


@dataclass(frozen=True)
class LoadReport:
    """Result of a verified load, with metrics for each date partition in the table."""

    status: str
    location: str
    row_count: int
    partitions: DataFrame


def load(posts: DataFrame, bucket: Bucket) -> DataFrame:
    """Write `posts` partitioned by batch date, skipping batches owned by other sources.

    Returns the id, date partition and `expected` row count of each loaded batch. The posts are
    scanned twice: once to list their batches and once to write them. The load is idempotent.
    """
    dated_posts_df = posts.withColumns(date_partition_columns())
    batch_counts_df = reliable_checkpoint(
        dated_posts_df.groupBy(*BATCH_LOCATION_COLUMNS).agg(
            count("*").alias("expected")
        )
    )
    excluded_batches_df = ownership.get_batches_owned_by_others(
        bucket, ownership.HISTORY
    )
    claimed_batches_df = ownership.claim_batches(
        batch_counts_df, bucket, ownership.HISTORY
    )
    owned_posts_df = dated_posts_df.join(excluded_batches_df, "batch_id", "left_anti")
    bucket.processed().append_once(
        owned_posts_df, claimed_batches_df.select(*BATCH_LOCATION_COLUMNS)
    )
    return claimed_batches_df


def load_and_verify(posts: DataFrame, bucket: Bucket) -> LoadReport:
    """Load the posts, then read the table back to verify each batch's row count."""
    expected_df = load(posts, bucket)
    table = bucket.processed()
    metrics = {
        "row_count": count("*"),
        "total_likes": total("like_count"),
        "null_hashtags": count_if(isnull("hashtags")),
        "empty_hashtags": count_if(col("hashtags") == ""),
    }
    actual_df = (
        table.read().groupBy(*BATCH_LOCATION_COLUMNS).agg(*alias_columns(**metrics))
    )
    comparison_df = reliable_checkpoint(
        actual_df.join(expected_df, list(BATCH_LOCATION_COLUMNS), "full")
    )
    row_count, mismatch_count = comparison_df.selectExpr(
        "coalesce(sum(expected), 0)", "count_if(expected <> coalesce(row_count, 0))"
    ).first()
    if mismatch_count:
        raise VerificationError(
            f"{mismatch_count} batches in {table.root} differ from what was written"
        )

    logger.info("Verified %d rows in %s", row_count, table.root)
    sum_exprs = [total(name).alias(name) for name in metrics]
    partition_metrics_df = comparison_df.groupBy(*DATE_PARTITION_COLUMNS).agg(
        sum_exprs[0], count("*").alias("batch_count"), *sum_exprs[1:]
    )
    return LoadReport(SUCCESS, table.root, row_count, partition_metrics_df)
