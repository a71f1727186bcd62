"""Idempotent batch loads. Rerunning a load with the same `output` writes no duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from postloom.jobs import (
    audit,
    backups,
    bulk_load,
    chained_load,
    processed_zone,
    raw_zone,
    resumable_load,
    scheduled_load,
)
from postloom.operators import summaries
from postloom.operators.listings import RETENTION_DAYS
from postloom.quality.gate import MIN_VALID_RATE
from postloom.sources.bucket import Bucket
from postloom.sources.catalog import table_name_for
from postloom.sources.inputs import (
    glob_base_dir,
    is_glob_pattern,
    read_batches,
    read_objects,
    read_posts,
    read_raw_files,
    read_records,
)


def scheduled_etl_run(
    spark: SparkSession,
    data_dir: str,
    *,
    min_valid_rate: float = MIN_VALID_RATE,
    keep_days: int = RETENTION_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Run the six-hourly ETL from validation to backup and summary, and return batch metrics."""
    return scheduled_load.run(
        read_records(spark, data_dir),
        read_batches(spark, data_dir),
        lambda: read_objects(spark, data_dir),
        Bucket.at(spark, output),
        min_valid_rate,
        keep_days,
    )


def ingest_raw_zone(
    spark: SparkSession,
    data_dir: str,
    *,
    min_valid_rate: float = MIN_VALID_RATE,
    output: str | None = None,
) -> DataFrame:
    """First stage: write the valid posts of passing batches to the raw zone as JSON."""
    records = read_records(spark, data_dir)
    batches = read_batches(spark, data_dir)
    return raw_zone.ingest(records, batches, Bucket.at(spark, output), min_valid_rate)


def process_raw_zone(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Second stage: convert raw JSON to partitioned Parquet and return the processed table."""
    bucket = Bucket.at(spark, output)
    raw_file_report(spark, data_dir, output=bucket.root)
    return bucket.processed().read()


def raw_file_report(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run the second stage and report each file's status and stored and rejected row counts."""
    bucket = Bucket.at(spark, output)
    report = processed_zone.process_files(read_raw_files(spark, data_dir), bucket)
    root, zone, period = f"{glob_base_dir(data_dir)}/".rpartition("/raw/")
    source = Bucket(spark, root)
    if not (
        is_glob_pattern(data_dir) and zone and source.has_log(raw_zone.INGESTION_LOG)
    ):
        return report
    in_period = concat("raw_folder", lit("/")).startswith(f"raw/{period}")
    ingested_batches = raw_zone.get_latest_ingestions(source).filter(in_period)
    return report.union(
        processed_zone.process_batches(ingested_batches, source, bucket)
    )


def process_pending_batches(
    spark: SparkSession, data_dir: str, *, since: str = ""
) -> DataFrame:
    """Run only the second stage, on the unprocessed batches in the bucket at `data_dir`."""
    bucket = Bucket.at(spark, data_dir)
    batch_results = bucket.log(
        "pending_batches", processed_zone.process_pending(bucket, since)
    )
    if not since:
        bucket.log("zone_gaps", backups.zone_gaps(bucket))
    return batch_results


def ingest_process_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    min_valid_rate: float = MIN_VALID_RATE,
    table: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run both stages, refresh the catalog and return the registered table."""
    bucket = Bucket.at(spark, output)
    table = table or table_name_for(bucket.root)
    records = read_records(spark, data_dir)
    batches = read_batches(spark, data_dir)
    chained_load.run(records, batches, bucket, table, min_valid_rate)
    return spark.table(table)


def audited_load(
    spark: SparkSession,
    data_dir: str,
    *,
    min_valid_rate: float = MIN_VALID_RATE,
    table: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the chained load with a data quality audit trail; report per batch and validation."""
    bucket = Bucket.at(spark, output)
    table = table or table_name_for(bucket.root)
    records = read_records(spark, data_dir)
    batches = read_batches(spark, data_dir)
    chained_load.run(records, batches, bucket, table, min_valid_rate, audited=True)
    return audit.reports(bucket).read()


def load_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    min_valid_rate: float = MIN_VALID_RATE,
    batches_per_step: int = resumable_load.BATCHES_PER_STEP,
    output: str | None = None,
) -> DataFrame:
    """Load a backlog of batches in steps. Repeat the same call to resume an interrupted load."""
    records = read_records(spark, data_dir)
    batches = read_batches(spark, data_dir)
    bucket = Bucket.at(spark, output)
    return resumable_load.run(
        records, batches, bucket, min_valid_rate, batches_per_step
    )


def load_partitioned_table(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Bulk-load historical posts by batch date, verify the load and report on each partition."""
    return bulk_load.load_and_verify(
        read_posts(spark, data_dir), Bucket.at(spark, output)
    ).partitions


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals, means, languages and top tags per batch, with zeros for pending batches."""
    loaded_summaries = summaries.batch_summaries(read_posts(spark, data_dir))
    return summaries.with_empty_batches(loaded_summaries, read_batches(spark, data_dir))
