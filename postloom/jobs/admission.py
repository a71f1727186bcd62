"""First stage of every batch load: validate records, log the results and apply the quality gate."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from postloom.functions.times import date_partition_columns, format_utc_timestamp
from postloom.jobs import audit
from postloom.jobs.running import alongside
from postloom.operators.reshape import to_stored_rows
from postloom.quality import flat_posts, gate, raw_posts, reports
from postloom.quality.rules import rejected_rows, valid_rows
from postloom.schemas import BATCH_LOCATION_COLUMNS, BATCH_METADATA_COLUMNS
from postloom.session import cached
from postloom.sources.bucket import Bucket

SUCCESS = "success"
GATE_FAILED = "gate_failed"
CLEAN_FAILED = "clean_failed"


@dataclass(frozen=True)
class QualityGateResult:
    """Per-batch quality reports with an `admitted` flag, and valid posts from passing batches."""

    reports: DataFrame
    posts: DataFrame

    def locations(self) -> DataFrame:
        """Return the id and date partition of each batch that passed the quality gate."""
        return self.reports.filter("admitted").select(*BATCH_LOCATION_COLUMNS)


def add_batch_time_columns(batches: DataFrame) -> DataFrame:
    """Return each batch's id, UTC start time as `batch_datetime`, and date partition columns."""
    batch_times_df = batches.select(
        "batch_id", format_utc_timestamp("started_at").alias("batch_datetime")
    )
    return batch_times_df.withColumns(date_partition_columns())


@contextmanager
def admit(
    records: DataFrame,
    batches: DataFrame,
    bucket: Bucket,
    min_valid_rate: float,
    audited: bool = False,
) -> Iterator[QualityGateResult]:
    """Apply the quality gate to `batches`, caching their validated records for the `with` block.

    Reports are written to the `quality_reports` log and violations are quarantined. If `audited`
    is set, both are also written to the audit trail, along with every duplicate post.
    """
    batch_times_df = add_batch_time_columns(batches)
    batch_records_df = records.join(batch_times_df, "batch_id")
    with cached(
        raw_posts.check_records(batch_records_df).drop("payload")
    ) as checked_df:
        quality_df = reports.batch_reports(checked_df, batch_times_df)
        gate_results_df = quality_df.withColumn(
            "admitted", gate.passes_gate(min_valid_rate)
        )
        reports_df = bucket.log("quality_reports", gate_results_df)
        valid_posts_df = raw_posts.valid_posts(checked_df, *BATCH_METADATA_COLUMNS)
        admitted_df = valid_posts_df.join(
            reports_df.filter("admitted"), "batch_id", "left_semi"
        )

        def write_violations() -> None:
            violations_df = raw_posts.violations(
                checked_df, "record_id", *BATCH_LOCATION_COLUMNS
            )
            bucket.violations().append_once(
                violations_df, batch_times_df.select(*BATCH_LOCATION_COLUMNS)
            )
            if audited:
                audit.log_raw_stage(checked_df, reports_df, bucket)

        with alongside(bucket.spark, write_violations):
            yield QualityGateResult(reports_df, admitted_df)


@contextmanager
def storable_rows(admission: QualityGateResult, bucket: Bucket) -> Iterator[DataFrame]:
    """Flatten and revalidate admitted posts. Yield valid rows and write rejects and warnings."""
    checked_df = flat_posts.check_rows(to_stored_rows(admission.posts))

    def write_rejected_rows() -> None:
        bucket.rejected_rows().append_once(
            rejected_rows(checked_df), admission.locations()
        )

    def write_warnings() -> None:
        audit.log_engagement_warnings(checked_df, admission.locations(), bucket)

    with alongside(bucket.spark, write_rejected_rows, write_warnings):
        yield valid_rows(checked_df)


def load_status(stored_count_col: str) -> Column:
    """Derive a batch's load status from its quality gate result and stored row count."""
    return (
        when(~col("admitted"), GATE_FAILED)
        .when(col(stored_count_col) > 0, SUCCESS)
        .otherwise(CLEAN_FAILED)
    )
