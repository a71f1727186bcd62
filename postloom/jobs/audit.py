"""Data quality audit trail: validation results by batch and stage. All writes are idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, lit, split
from pyspark.sql.types import BooleanType

from postloom.functions.columns import alias_columns
from postloom.quality import flat_posts, raw_posts
from postloom.schemas import BATCH_LOCATION_COLUMNS, INTEGER, TEXT, struct_of
from postloom.sources.bucket import Bucket
from postloom.sources.partitioned import PartitionedTable
from postloom.sources.versioned import KeyedTable

RAW, FLAT = "raw", "flat"

REPORT_METRICS = ("total_tweets", "valid_tweets", "error_count")
WARNING_COUNTS = {
    "duplicate": "duplicate_warnings",
    "zero_engagement": "zero_warnings",
    "quote_gt_reply": "quote_warnings",
}
REPORT_SCHEMA = struct_of(
    batch_id=TEXT,
    stage=TEXT,
    **dict.fromkeys((*REPORT_METRICS, *WARNING_COUNTS.values()), INTEGER),
    passed=BooleanType(),
)
FINDING_SCHEMA = struct_of(batch_id=TEXT, stage=TEXT, tweet_id=TEXT)


def reports(bucket: Bucket) -> KeyedTable:
    """Return the audit reports table, keyed by batch and stage."""
    return bucket.keyed_table("audit_reports", REPORT_SCHEMA, "batch_id", "stage")


def errors_table(bucket: Bucket) -> PartitionedTable:
    """Return the errors table, with one row per post and failing `field`."""
    return bucket.dated_table("audit/errors", struct_of(FINDING_SCHEMA, field=TEXT))


def warnings_table(bucket: Bucket) -> PartitionedTable:
    """Return the warnings table: one row per duplicate or implausible post, labelled by `kind`."""
    return bucket.dated_table("audit/warnings", struct_of(FINDING_SCHEMA, kind=TEXT))


def log_raw_stage(checked: DataFrame, quality: DataFrame, bucket: Bucket) -> None:
    """Log errors and duplicates in the `checked` records, and their batch `quality` reports."""
    batches = quality.select(*BATCH_LOCATION_COLUMNS)
    _log(
        errors_table(bucket),
        raw_posts.violations(checked, *BATCH_LOCATION_COLUMNS),
        batches,
        RAW,
    )
    valid_posts_df = checked.filter("is_valid").select(
        *BATCH_LOCATION_COLUMNS, col("id").alias("tweet_id")
    )
    duplicates_df = valid_posts_df.exceptAll(valid_posts_df.distinct()).withColumn(
        "kind", lit("duplicate")
    )
    _log(warnings_table(bucket), duplicates_df, batches, RAW)
    _write_reports(quality, batches, bucket, RAW)


def log_engagement_warnings(
    checked: DataFrame, batches: DataFrame, bucket: Bucket
) -> None:
    """Log warnings for implausible engagement counts in the `checked` flat rows of `batches`."""
    warnings_df = checked.withColumn("kind", flat_posts.warning_kind()).filter(
        "kind IS NOT NULL"
    )
    _log(warnings_table(bucket), warnings_df, batches, FLAT)


def log_flat_stage(checked: DataFrame, batches: DataFrame, bucket: Bucket) -> None:
    """Log warnings, errors and quality reports for the `checked` flat rows of `batches`."""
    log_engagement_warnings(checked, batches, bucket)
    failed_field = explode(split("failed_fields", ","))
    _log(
        errors_table(bucket),
        checked.filter("NOT is_valid").withColumn("field", failed_field),
        batches,
        FLAT,
    )
    _write_reports(flat_posts.batch_reports(checked), batches, bucket, FLAT)


def _log(
    table: PartitionedTable, findings_df: DataFrame, batches: DataFrame, stage: str
) -> None:
    table.append_once(
        findings_df.withColumn("stage", lit(stage)), _with_stage(batches, stage)
    )


def _with_stage(batches: DataFrame, stage: str) -> DataFrame:
    return batches.select(*BATCH_LOCATION_COLUMNS, lit(stage).alias("stage"))


def _write_reports(
    metrics_df: DataFrame, batches: DataFrame, bucket: Bucket, stage: str
) -> None:
    """Upsert the batch reports, with warning counts computed from the warnings table."""
    count_exprs = alias_columns(
        **{name: count_if(col("kind") == kind) for kind, name in WARNING_COUNTS.items()}
    )
    warning_counts_df = (
        warnings_table(bucket)
        .rows_from(_with_stage(batches, stage))
        .groupBy("batch_id")
        .agg(*count_exprs)
    )
    reports_df = metrics_df.join(warning_counts_df, "batch_id", "left").fillna(0)
    reports(bucket).upsert(reports_df.withColumn("stage", lit(stage)))
