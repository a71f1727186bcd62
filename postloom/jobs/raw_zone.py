"""First stage of the two-stage load: apply the quality gate and write valid posts to the raw zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, max_by, struct, when

from postloom.functions.columns import alias_columns
from postloom.jobs.admission import GATE_FAILED, SUCCESS, admit
from postloom.quality.gate import MIN_VALID_RATE
from postloom.schemas import DATE_PARTITION_COLUMNS, INTEGER, TEXT, struct_of
from postloom.sources.bucket import Bucket
from postloom.sources.inputs import empty_dataframe

INGESTION_LOG = "ingested_batches"
INGESTION_LOG_SCHEMA = struct_of(
    batch_id=TEXT,
    status=TEXT,
    batch_datetime=TEXT,
    raw_folder=TEXT,
    tweets_count=INTEGER,
)


def ingest(
    records: DataFrame,
    batches: DataFrame,
    bucket: Bucket,
    min_valid_rate: float = MIN_VALID_RATE,
    audited: bool = False,
) -> DataFrame:
    """Write to the raw zone, then log and return the ingestion manifest for the next stage.

    The manifest has one row per batch: its status, time and folder, and the post and like totals
    read back from storage. Reruns do not create duplicate posts.
    """
    with admit(records, batches, bucket, min_valid_rate, audited) as gate_result:
        bucket.raw().append_once(gate_result.posts, gate_result.locations())

    aggregations = {
        "tweets_count": count("*"),
        "total_likes": F.sum("public_metrics.like_count"),
    }
    stored_rows = bucket.raw().rows_from(gate_result.locations())
    batch_totals = stored_rows.groupBy("batch_id").agg(*alias_columns(**aggregations))
    passed_gate = col("admitted")
    folder = format_string("raw/year=%s/month=%s/day=%s", *DATE_PARTITION_COLUMNS)
    manifest = gate_result.reports.join(batch_totals, "batch_id", "left").select(
        "batch_id",
        when(passed_gate, SUCCESS).otherwise(GATE_FAILED).alias("status"),
        "batch_datetime",
        when(passed_gate, folder).alias("raw_folder"),
        *aggregations,
    )
    return bucket.log(INGESTION_LOG, manifest.fillna(0))


def get_latest_ingestions(bucket: Bucket) -> DataFrame:
    """Return the latest successful ingestion log entry for each batch in this bucket."""
    if not bucket.has_log(INGESTION_LOG):
        return empty_dataframe(bucket.spark, INGESTION_LOG_SCHEMA)
    ingested = bucket.read_log(INGESTION_LOG).filter(col("status") == SUCCESS)
    latest_entry = max_by(struct(*INGESTION_LOG_SCHEMA.names), "recorded_at").alias(
        "newest"
    )
    return ingested.groupBy("batch_id").agg(latest_entry).select("newest.*")
