"""Table maintenance: corrections, upserts, compaction, retention and bucket integrity checks."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit

from postloom.functions.columns import alias_columns
from postloom.functions.engagement import total
from postloom.functions.times import batch_date
from postloom.jobs import (
    backups,
    bulk_load,
    compaction,
    deliveries,
    ownership,
    retention,
    stored_summary,
)
from postloom.operators import listings, partitions
from postloom.operators.listings import RETENTION_DAYS
from postloom.plans import AS_OF, loads
from postloom.schemas import HISTORY_POST, LINEAGE
from postloom.session import reliable_checkpoint
from postloom.sources.bucket import Bucket
from postloom.sources.catalog import register_table, table_name_for
from postloom.sources.files import RunFolder, output_folder
from postloom.sources.inputs import (
    glob_base_dir,
    is_glob_pattern,
    read_objects,
    read_posts,
    read_table,
)
from postloom.sources.partitioned import PartitionedTable


def replace_batches(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load historical posts, overwrite batches with their staged versions and report per batch."""
    bucket = Bucket.at(spark, output)
    bulk_load.load(read_posts(spark, data_dir), bucket)
    return correct_batches(spark, data_dir, output=bucket.root)


def correct_batches(
    spark: SparkSession, data_dir: str, *, table: str | None = None, output: str
) -> DataFrame:
    """Overwrite batches in a loaded bucket with their staged versions and report per batch."""
    bucket = Bucket.at(spark, output)
    delivery = deliveries.ingest_delivery(
        read_table(spark, data_dir, "staged_posts"), bucket
    )
    replacement = deliveries.replace_batches(delivery, bucket)
    _update_catalog(bucket, table)
    return deliveries.batch_totals(bucket, replacement.actions)


def maintain_loaded_table(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = AS_OF.date(),
    keep_days: int = RETENTION_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Load, correct, compact, load pending batches and plan retention, then report per batch."""
    bucket = Bucket.at(spark, output)
    bulk_load.load_and_verify(read_posts(spark, data_dir), bucket)
    loads.ingest_process_catalog(spark, data_dir, output=bucket.root)
    correct_batches(spark, data_dir, output=bucket.root)
    compact_table(spark, bucket.root)
    posts = loads.ingest_process_catalog(spark, data_dir, output=bucket.root)
    deletable_files = plan_retention(
        spark, bucket.root, today=today, keep_days=keep_days
    )

    metrics = {"row_count": count("*"), "total_likes": total("like_count")}
    partition_date = retention.partition_date(bucket.processed()).alias("batch_date")
    batches = posts.groupBy(partition_date, "batch_id").agg(*alias_columns(**metrics))
    expired = deletable_files.filter(col("reason") == retention.EXPIRED).select(
        "batch_date", "reason"
    )
    return (
        batches.join(ownership.get_batch_origins(bucket), "batch_id", "left")
        .join(expired.distinct(), "batch_date", "left")
        .withColumn("expired", isnotnull("reason"))
        .select("batch_date", "batch_id", "origin", *metrics, "expired")
    )


def upsert_latest_posts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert staged post snapshots into the current-state table."""
    bucket = Bucket.at(spark, output)
    table = deliveries.current_posts_table(bucket)
    deliveries.initialize_current_posts(table, read_posts(spark, data_dir))
    delivery = deliveries.ingest_delivery(
        read_table(spark, data_dir, "staged_posts"), bucket
    )
    return deliveries.upsert_current_posts(table, delivery)


def update_daily_summary(
    spark: SparkSession, data_dir: str, *, increment: str, output: str | None = None
) -> DataFrame:
    """Merge the input posts into the stored daily summary. Idempotent per `increment` name."""
    table = stored_summary.summary_table(Bucket.at(spark, output))
    stored_summary.apply_increment(table, read_posts(spark, data_dir), increment)
    return stored_summary.read_summary(table)


def compact_table(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str | None = None,
    target_bytes: int = compaction.TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact and cluster batch and streaming output files in the bucket at `data_dir`."""
    bucket = Bucket.at(spark, data_dir)
    report = compaction.compact(bucket.processed(**LINEAGE), target_bytes=target_bytes)
    _update_catalog(bucket, table)
    return report


def refresh_catalog(spark: SparkSession, data_dir: str, *, table: str) -> DataFrame:
    """Register new, corrected and compacted partitions from the bucket at `data_dir`."""
    return partitions.monthly_coverage(
        register_table(Bucket.at(spark, data_dir).processed(), table)
    )


def plan_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = AS_OF.date(),
    keep_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Log expired and superseded files of the posts table in the bucket at `data_dir`."""
    bucket = Bucket.at(spark, data_dir)
    return bucket.log(
        "due_files",
        retention.list_deletable_files(bucket.processed(), today, keep_days),
    )


def restore_from_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch in the bucket at `data_dir` with its backup and repair it if needed."""
    return backups.restore(Bucket.at(spark, data_dir))


def retention_cleanup(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    keep_days: int = RETENTION_DAYS,
    dry_run: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Write listings of expired and retained objects, and report the storage freed."""
    output_dir = output_folder(spark, output)
    return retention.apply_retention_to_listing(
        read_objects(spark, data_dir), output_dir, now, keep_days, dry_run
    )


def expired_objects_dry_run(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    keep_days: int = RETENTION_DAYS,
) -> DataFrame:
    """List the objects that the retention policy would delete, with their size and age."""
    return listings.expired_objects(read_objects(spark, data_dir), now, keep_days)


def expire_table_days(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = AS_OF.date(),
    keep_days: int = RETENTION_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Apply retention to a fresh copy of the posts and report daily row counts at each step."""
    run_folder = RunFolder(spark, output_folder(spark, output))
    table = PartitionedTable(
        spark, f"{run_folder.path}/posts", HISTORY_POST, ("batch_date",)
    )
    table.append(read_posts(spark, data_dir).withColumn("batch_date", batch_date()))

    def count_rows_by_day(alias: str) -> DataFrame:
        return reliable_checkpoint(
            table.read().groupBy("batch_date").agg(count("*").alias(alias))
        )

    before = count_rows_by_day("rows_before")
    retention.expire_partitions(table, today, keep_days)
    after_dry_run = count_rows_by_day("rows_after_dry_run")
    retention.expire_partitions(table, today, keep_days, remove_from=run_folder)
    after = count_rows_by_day("rows_after")

    counts = before.join(after_dry_run, "batch_date", "left").join(
        after, "batch_date", "left"
    )
    is_expired = retention.is_expired_day(col("batch_date"), today, keep_days)
    return counts.fillna(0).select(
        "batch_date", is_expired.alias("expired"), *counts.columns[1:]
    )


def storage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object count and total bytes for each zone of the bucket."""
    return listings.zone_sizes(read_objects(spark, data_dir))


def missing_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches whose Parquet file or JSON backup is missing or empty."""
    objects = read_objects(spark, data_dir)
    if not is_glob_pattern(data_dir):
        return listings.find_incomplete_pairs(objects)
    # The two-stage load writes multiple batches per file, so its zones are reconciled by batch.
    single_batch_objects = objects.filter(
        ~col("object_key").rlike(r"\A(processed|raw)/.*/part-[^/]*\z")
    )
    gaps = backups.zone_gaps(Bucket.at(spark, glob_base_dir(data_dir)))
    batch_gaps = gaps.select(
        *alias_columns(layout=lit("processed"), stem="batch_id", problem="problem")
    )
    return listings.find_incomplete_pairs(single_batch_objects).unionByName(
        batch_gaps, allowMissingColumns=True
    )


def _update_catalog(bucket: Bucket, table: str | None) -> None:
    """Register or refresh `table` if given; otherwise refresh the default table if it exists."""
    table_name = table or table_name_for(bucket.root)
    if table or bucket.spark.catalog.tableExists(table_name):
        register_table(bucket.processed(), table_name)
