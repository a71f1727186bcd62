"""Six-hourly load: validate, apply the quality gate, write, back up, summarise and log metrics.

All pending batches are processed together in a few Spark jobs. A failed batch writes no rows and
does not block the others. Rerunning a batch writes only its new records.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, when

from postloom.functions.columns import alias_columns
from postloom.functions.engagement import ENGAGEMENT_SQL, total
from postloom.jobs.admission import (
    SUCCESS,
    QualityGateResult,
    admit,
    load_status,
    storable_rows,
)
from postloom.jobs.running import RetryPolicy, alongside
from postloom.operators import listings
from postloom.operators.summaries import batch_summaries
from postloom.quality.gate import MIN_VALID_RATE
from postloom.schemas import DATE_PARTITION_COLUMNS, INTEGER
from postloom.session import reliable_checkpoint
from postloom.sources.bucket import Bucket
from postloom.sources.dated_folders import batch_dataset_name

logger = logging.getLogger(__name__)


def run(
    records: DataFrame,
    batches: DataFrame,
    read_listing: Callable[[], DataFrame],
    bucket: Bucket,
    min_valid_rate: float = MIN_VALID_RATE,
    keep_days: int = listings.RETENTION_DAYS,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Load `batches` into `bucket` and return the metrics logged for each batch.

    `read_listing` returns the object listing. If it or the retention check fails, the run
    continues and `expired_objects` is null.
    """
    spark = bucket.spark
    dataset_name = batch_dataset_name()
    find_expired = partial(_find_expired, read_listing, batches, bucket, keep_days)
    with (
        alongside(spark, find_expired) as (expired_future,),
        admit(records, batches, bucket, min_valid_rate) as gate_result,
        storable_rows(gate_result, bucket) as rows,
    ):
        retry.run("store", lambda: bucket.tweets().store(rows, dataset_name))

    stored_rows = _read_stored_rows(gate_result, bucket)

    def write_backup() -> None:
        retry.run(
            "back up",
            lambda: bucket.backups().store(stored_rows, dataset_name, laid_out=True),
        )

    def upsert_summaries() -> None:
        summaries = batch_summaries(stored_rows)
        bucket.keyed_table("batch_summaries", summaries.schema, "batch_id").upsert(
            summaries
        )

    with alongside(spark, write_backup, upsert_summaries):
        metrics = reliable_checkpoint(
            _build_run_metrics(
                gate_result.reports, stored_rows, expired_future.result()
            )
        )
    return bucket.log("run_metrics", metrics)


def _read_stored_rows(gate_result: QualityGateResult, bucket: Bucket) -> DataFrame:
    """Read the stored rows of batches that passed the gate, without listing other batches' files."""
    zone = bucket.tweets()
    dataset_path = concat_ws("/", *DATE_PARTITION_COLUMNS, batch_dataset_name())
    # Collects only one row per batch in this run.
    paths = gate_result.reports.filter("admitted").select(dataset_path).collect()
    return zone.read(f"{path}.{zone.file_format}" for (path,) in paths)


def _find_expired(
    read_listing: Callable[[], DataFrame],
    batches: DataFrame,
    bucket: Bucket,
    keep_days: int,
) -> DataFrame:
    """Log expired objects as of the latest batch start, and count them as of each batch's start."""
    try:
        objects = read_listing()
        latest_start = batches.agg(F.max("started_at")).scalar()
        bucket.log(
            "expired_objects",
            listings.expired_objects(objects, latest_start, keep_days),
        )
        counts = listings.count_expired_at_batch_start(objects, batches, keep_days)
        return bucket.log("expired_counts", counts)
    except Exception:
        logger.exception(
            "Expired objects could not be listed. The run goes on without them."
        )
        return batches.select(
            "batch_id", lit(None).cast(INTEGER).alias("expired_objects")
        )


def _build_run_metrics(
    reports: DataFrame, stored_rows: DataFrame, expired_counts: DataFrame
) -> DataFrame:
    aggregations = {
        "tweets_uploaded": count("*"),
        "total_engagement": total(ENGAGEMENT_SQL),
    }
    joined = reports.join(
        stored_rows.groupBy("batch_id").agg(*alias_columns(**aggregations)),
        "batch_id",
        "left",
    )
    metrics = joined.fillna(0, list(aggregations)).withColumn(
        "status", load_status("tweets_uploaded")
    )
    folder = when(
        col("status") == SUCCESS, concat_ws("/", lit("tweets"), *DATE_PARTITION_COLUMNS)
    )
    return metrics.join(expired_counts, "batch_id", "left").select(
        "batch_id",
        "status",
        "total_tweets",
        "valid_tweets",
        *aggregations,
        folder.alias("folder"),
        "expired_objects",
    )
