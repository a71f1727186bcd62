"""Reconcile stored batches with their backups and restore missing or corrupt data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    regexp_replace,
    sha2,
    struct,
    substring_index,
    to_json,
    unhex,
    when,
)

from postloom.functions.columns import alias_columns
from postloom.functions.engagement import total
from postloom.jobs import ownership
from postloom.jobs.bulk_load import VerificationError
from postloom.schemas import FLAT_POST
from postloom.session import reliable_checkpoint
from postloom.sources.bucket import Bucket
from postloom.sources.dated_folders import DATASET, DatedFolders

CONSISTENT = "sound"
MISMATCHED = "different"
MISSING_PARQUET = "missing_parquet"
MISSING_JSON = "missing_json"


def compare_copies(bucket: Bucket, datasets: set[str] | None = None) -> DataFrame:
    """Compare the scheduled run's Parquet data and JSON backups, giving a `finding` per `dataset`.

    Rows are compared on all columns, counting duplicates, and are shuffled as SHA-256 digests.
    Unreadable files are treated as empty. `lost_rows` counts rows found only in the backup.
    If `datasets` is given, only those are compared and no other files are opened.
    """

    def read_row_digests(zone: DatedFolders, is_parquet: bool) -> DataFrame:
        digest = unhex(sha2(to_json(struct(*FLAT_POST.names)), 256))
        return zone.salvage().select(
            DATASET, "like_count", *alias_columns(row=digest, own=lit(is_parquet))
        )

    digests_df = read_row_digests(bucket.tweets(), True).union(
        read_row_digests(bucket.backups(), False)
    )
    if datasets is not None:
        digests_df = digests_df.filter(col(DATASET).isin(datasets))
    digest_counts_df = digests_df.groupBy(DATASET, "row").agg(
        *alias_columns(
            stored=count_if("own"),
            saved=count_if(~col("own")),
            likes=total("IF(own, like_count, NULL)"),
        )
    )
    parquet_count = F.sum("stored")
    backup_count = F.sum("saved")
    return digest_counts_df.groupBy(DATASET).agg(
        *alias_columns(
            finding=_consistency_status(
                parquet_count, backup_count, bool_or(expr("stored <> saved"))
            ),
            lost_rows=F.sum(expr("greatest(saved - stored, 0)")),
            parquet_rows=parquet_count,
            backup_rows=backup_count,
            total_likes=total("likes"),
        )
    )


def restore(bucket: Bucket) -> DataFrame:
    """Repair inconsistent batches and return the original findings with post-repair row counts.

    The backup takes precedence when it exists. No file is deleted or modified, and repairs are
    read back for verification. Consistent datasets are skipped, so they are read only once.
    """
    findings_df = bucket.log("backup_checks", compare_copies(bucket))
    is_consistent = col("finding") == CONSISTENT
    # Collect one name per folder to rebuild. Unlike a join, a filter lets Spark skip other files.
    inconsistent = dict(
        findings_df.filter(~is_consistent).select(DATASET, "finding").collect()
    )
    missing_backups = {
        name for name, finding in inconsistent.items() if finding == MISSING_JSON
    }
    _copy_datasets(
        bucket.backups(), bucket.tweets(), inconsistent.keys() - missing_backups
    )
    _copy_datasets(bucket.tweets(), bucket.backups(), missing_backups)

    report_df = findings_df.filter(is_consistent)
    if inconsistent:
        rechecked_df = reliable_checkpoint(compare_copies(bucket, set(inconsistent)))
        if failed_row := rechecked_df.filter(~is_consistent).first():
            raise VerificationError(
                f"The copies of {failed_row.dataset} still differ after the repair"
            )
        finding_columns = ("finding", "lost_rows")
        repaired_df = findings_df.select(DATASET, *finding_columns).join(
            rechecked_df.drop(*finding_columns), DATASET
        )
        report_df = report_df.unionByName(repaired_df)
    batch_id = regexp_replace(DATASET, r"\A.*/(tweets_\d*_)?", "").alias("batch_id")
    # A batch with multiple batch timestamps has one dataset per timestamp.
    finding = when(F.min("finding") == F.max("finding"), F.min("finding")).otherwise(
        MISMATCHED
    )
    sum_exprs = (total(name).alias(name) for name in report_df.columns[2:])
    return report_df.groupBy(batch_id).agg(finding.alias("finding"), *sum_exprs)


def zone_gaps(bucket: Bucket) -> DataFrame:
    """Find landed batches whose row counts differ between the raw and processed zones.

    Posts rejected by the second validation count as processed. Batches loaded from other sources
    or corrected later are excluded, as they aren't expected to match the raw zone.
    """

    def count_by_batch(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("batch_id").agg(count("*").alias(count_col))

    # List the batch folders explicitly to exclude other files in the raw zone.
    counts_df = (
        count_by_batch(bucket.raw().read(bucket.raw().folders()), "raw_rows")
        .join(
            count_by_batch(bucket.processed().read(), "stored_rows"), "batch_id", "full"
        )
        .join(
            count_by_batch(bucket.rejected_rows().read(), "rejected_rows"),
            "batch_id",
            "left",
        )
        .fillna(0)
    )
    excluded_batches_df = ownership.get_batch_origins(bucket).filter(
        col("origin") != ownership.LANDING
    )
    processed_count = expr("stored_rows + rejected_rows")
    raw_count = col("raw_rows")
    status_df = counts_df.withColumn(
        "problem",
        _consistency_status(processed_count, raw_count, processed_count != raw_count),
    )
    return status_df.filter(col("problem") != CONSISTENT).join(
        excluded_batches_df, "batch_id", "left_anti"
    )


def _consistency_status(
    parquet_rows: Column, json_rows: Column, has_mismatch: Column
) -> Column:
    missing_status = when(parquet_rows == 0, MISSING_PARQUET).when(
        json_rows == 0, MISSING_JSON
    )
    return missing_status.when(has_mismatch, MISMATCHED).otherwise(CONSISTENT)


def _copy_datasets(
    source: DatedFolders, target: DatedFolders, datasets: set[str]
) -> None:
    if not datasets:
        return
    source_df = reliable_checkpoint(
        source.salvage().filter(col(DATASET).isin(datasets))
    )
    if corrupt_row := source_df.filter("batch_datetime IS NULL").first():
        raise VerificationError(
            f"{source.zone}/{corrupt_row.dataset} is too damaged to copy"
        )
    target.replace(source_df, substring_index(DATASET, "/", -1))
