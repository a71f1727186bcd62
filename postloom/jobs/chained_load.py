"""Run the two-stage load and then refresh the catalog, retrying each stage independently."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, nullif

from postloom.functions.columns import alias_columns
from postloom.jobs import processed_zone, raw_zone
from postloom.jobs.admission import CLEAN_FAILED, SUCCESS
from postloom.jobs.running import RetryPolicy
from postloom.quality.gate import MIN_VALID_RATE
from postloom.sources.bucket import Bucket
from postloom.sources.catalog import register_table


def run(
    records: DataFrame,
    batches: DataFrame,
    bucket: Bucket,
    table_name: str,
    min_valid_rate: float = MIN_VALID_RATE,
    retry: RetryPolicy = RetryPolicy(),
    audited: bool = False,
) -> DataFrame:
    """Load `batches` into the catalog table `table_name` and return each batch's outcome.

    The second stage reads posts only from the persisted raw zone, and every stage is idempotent.
    Set `audited` to record the full data quality audit trail.
    """
    manifest = retry.run(
        "ingest",
        lambda: raw_zone.ingest(records, batches, bucket, min_valid_rate, audited),
    )
    processed = retry.run(
        "process",
        lambda: processed_zone.process_batches(manifest, bucket, bucket, audited),
    )
    retry.run(
        "refresh the catalog", lambda: register_table(bucket.processed(), table_name)
    )

    ingested = manifest.select(
        "batch_id", *alias_columns(ingest_status="status", raw_rows="tweets_count")
    )
    ingest_failure = nullif("ingest_status", lit(SUCCESS))
    outcomes = ingested.join(processed, "batch_id", "left").select(
        "batch_id",
        coalesce(ingest_failure, "status", lit(CLEAN_FAILED)).alias("status"),
        "raw_rows",
        "stored_rows",
    )
    return bucket.log("load_outcomes", outcomes.fillna(0))
