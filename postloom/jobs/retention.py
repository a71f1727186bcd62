"""Find data older than the retention period and report the reclaimable storage.

The library deletes only files that it wrote in the same run. For a persistent bucket, it writes a
deletion manifest for the object store's own bulk delete to process.
"""

import logging
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    regexp_replace,
    when,
)

from postloom.functions.columns import alias_columns
from postloom.operators.listings import MEBIBYTE, RETENTION_DAYS, is_expired, is_managed
from postloom.schemas import DATE_PARTITION_COLUMNS, INTEGER
from postloom.sources.files import RunFolder
from postloom.sources.outputs import write_parquet
from postloom.sources.partitioned import PartitionedTable

logger = logging.getLogger(__name__)

EXPIRED = "expired"
SUPERSEDED = "superseded"


@dataclass(frozen=True)
class ExpiryReport:
    """Expired partition dates, their file and byte totals, and whether they were removed."""

    days: list[str]
    files: int
    bytes: int
    removed: bool


def apply_retention_to_listing(
    objects: DataFrame,
    output_dir: str,
    now: datetime,
    retention_days: int = RETENTION_DAYS,
    dry_run: bool = False,
) -> DataFrame:
    """Apply the retention policy to a bucket listing and report managed storage before and after.

    `<output_dir>/fate=deleted` lists the objects to delete, and `<output_dir>/fate=kept` is the new
    listing. A dry run keeps everything and only flags expired objects in the `expired` column.
    """
    expired = is_expired(now, retention_days)
    totals_before = objects.agg(
        *_count_and_bytes(is_managed(), "objects_before", "bytes_before")
    ).first()
    action = when(expired & lit(not dry_run), "deleted").otherwise("kept")
    flagged = objects.withColumns({"expired": expired, "fate": action})
    listing = write_parquet(flagged, output_dir, ["fate"])

    is_deleted = col("fate") == "deleted"
    return listing.agg(
        *(
            lit(value).cast(INTEGER).alias(name)
            for name, value in totals_before.asDict().items()
        ),
        *_count_and_bytes(is_deleted, "deleted_count", "deleted_size_bytes"),
        (_sum_bytes_if(is_deleted) / MEBIBYTE).alias("deleted_size_mb"),
        *_count_and_bytes(is_managed() & ~is_deleted, "objects_after", "bytes_after"),
        count_if(~is_managed() & ~is_deleted).alias("unmanaged_objects"),
    )


def partition_date(table: PartitionedTable) -> Column:
    """Return the partition date as 'YYYY-MM-DD', from a date column or from year, month and day."""
    return concat_ws("-", *table.partition_by[: len(DATE_PARTITION_COLUMNS)])


def is_expired_day(
    date_col: Column, today: date, retention_days: int = RETENTION_DAYS
) -> Column:
    """Check whether a 'YYYY-MM-DD' date is more than `retention_days` before `today`."""
    return date_col < (today - timedelta(retention_days)).isoformat()


def list_expired_files(
    table: PartitionedTable, today: date, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """List the `path`, `length` and date of files in expired partitions without opening them."""
    return table.files().filter(
        is_expired_day(partition_date(table), today, retention_days)
    )


def list_deletable_files(
    table: PartitionedTable, today: date, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """List a persistent table's deletable files with `path`, `batch_date`, `bytes` and `reason`.

    The reason is 'expired', or 'superseded' by a correction or compaction. No files are opened.
    """

    def select_with_reason(files: DataFrame, reason: str) -> DataFrame:
        columns = alias_columns(
            batch_date=partition_date(table), bytes="length", reason=lit(reason)
        )
        return files.select("path", *columns)

    expired = select_with_reason(
        list_expired_files(table, today, retention_days), EXPIRED
    )
    return expired.union(select_with_reason(table.superseded_files(), SUPERSEDED))


def expire_partitions(
    table: PartitionedTable,
    today: date,
    retention_days: int = RETENTION_DAYS,
    remove_from: RunFolder | None = None,
) -> ExpiryReport:
    """Report the expired partitions of `table`. This is a dry run unless `remove_from` is given.

    `remove_from` is the current run's folder containing the table. When it is set, only the expired
    partition directories are deleted. Paths outside the table are rejected.
    """
    partition_dir = regexp_replace("path", r"/[^/]*\z", "").alias("folder")
    files = list_expired_files(table, today, retention_days)
    aggregations = alias_columns(files=count("*"), bytes=F.sum("length"))
    # Collects only one row per expired partition.
    partitions = (
        files.groupBy(partition_date(table).alias("date"), partition_dir)
        .agg(*aggregations)
        .collect()
    )
    if remove_from:
        remove_from.remove(
            *(partition.folder for partition in partitions), within=table.root
        )
    report = ExpiryReport(
        days=sorted({partition.date for partition in partitions}),
        files=sum(partition.files for partition in partitions),
        bytes=sum(partition.bytes for partition in partitions),
        removed=remove_from is not None,
    )
    logger.info("Retention of %s: %s", table.root, report)
    return report


def _sum_bytes_if(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("size_bytes"))), lit(0))


def _count_and_bytes(
    condition: Column, count_name: str, bytes_name: str
) -> list[Column]:
    return [
        count_if(condition).alias(count_name),
        _sum_bytes_if(condition).alias(bytes_name),
    ]
