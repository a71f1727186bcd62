"""Score a stream of flattened posts with a saved sentiment model."""

from pyspark.sql import DataFrame

from postloom.functions.times import batch_partition_columns
from postloom.jobs.running import alongside
from postloom.models.sentiment import SentimentModel
from postloom.quality import flat_posts
from postloom.quality.rules import OUTCOMES, rejected_rows, valid_rows
from postloom.schemas import FLAT_POST, STREAM_LINEAGE, TEXT, struct_of
from postloom.session import cached
from postloom.sources.bucket import Bucket
from postloom.sources.partitioned import PartitionedTable
from postloom.streaming.runner import MicroBatch, StreamingTable, start

SCORED_POST_SCHEMA = struct_of(FLAT_POST, sentiment=TEXT, **STREAM_LINEAGE)
UNSCORED_POST_SCHEMA = struct_of(FLAT_POST, failed_fields=TEXT, **STREAM_LINEAGE)


def get_unscored_posts_table(bucket: Bucket) -> PartitionedTable:
    """Return the quarantine table that holds each invalid row in full, with its failed fields."""
    return bucket.dated_table("quarantine/unscored", UNSCORED_POST_SCHEMA)


def score_posts(
    posts: DataFrame, model: SentimentModel, bucket: Bucket, interval: str | None = None
) -> StreamingTable:
    """Append valid rows with their `sentiment` to a date-partitioned table; quarantine the rest."""
    table = bucket.dated_table("tables/scored_posts", SCORED_POST_SCHEMA)

    def write_batch(micro_batch: MicroBatch) -> None:
        validated_df = flat_posts.check_rows(micro_batch.rows).drop(OUTCOMES)
        with cached(validated_df.withColumns(batch_partition_columns())) as cached_df:
            quarantine = get_unscored_posts_table(bucket)
            rejected_df = rejected_rows(cached_df)
            with alongside(
                bucket.spark, lambda: micro_batch.append_to(quarantine, rejected_df)
            ):
                micro_batch.append_to(table, model.transform(valid_rows(cached_df)))

    return StreamingTable(
        start("sentiment", posts, write_batch, bucket, interval), table.read
    )
