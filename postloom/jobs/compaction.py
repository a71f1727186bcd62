"""Compact each daily partition into a few large files, clustered by author."""

from collections import Counter
from collections.abc import Iterable
from math import ceil

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    regexp_extract,
    spark_partition_id,
    xxhash64,
)

from postloom.functions.columns import alias_columns
from postloom.jobs.bulk_load import VerificationError
from postloom.session import reliable_checkpoint, temporary_settings
from postloom.sources.partitioned import Partition, PartitionedTable

TARGET_FILE_BYTES = 64 * 1024**2
COMPACTED = "-compacted"

# All files from a single Spark write share the same UUID in their names.
WRITE_ID = r"/part-\d+-([0-9a-f-]{36})[^/]*\z"

# Only Spark's V2 file reader can compute counts from Parquet footers.
AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def compact(
    table: PartitionedTable,
    cluster_by: str = "user_id",
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the partitions that have changed since the last compaction.

    Partition size affects only the number of output files. The new files replace the old ones only
    after row counts are verified. Returns `files_before` and `files_after` for each partition.
    """
    partition_cols = table.partition_by
    state = table.rewrites().current()
    write_id_hash = xxhash64(regexp_extract("path", WRITE_ID, 1))
    is_clustered = bool_and(
        col("path").contains(f"{COMPACTED}/{partition_cols[0]}=")
    ) & (F.min(write_id_hash) == F.max(write_id_hash))
    aggregations = alias_columns(
        files_before=count("*"), bytes=F.sum("length"), is_clustered=is_clustered
    )
    to_compact = reliable_checkpoint(
        table.files()
        .groupBy(*partition_cols)
        .agg(*aggregations)
        .filter("NOT is_clustered")
    )
    # Collects only one row per daily partition.
    partitions = {stats[: len(partition_cols)]: stats for stats in to_compact.collect()}
    large_partitions = {
        key: stats
        for key, stats in partitions.items()
        if _target_file_count(stats, target_bytes) > 1
    }

    df = table.read(partitions.keys() - large_partitions.keys()).repartition(
        *partition_cols
    )
    for key, stats in large_partitions.items():
        df = df.union(
            _repartition_by_range(
                table.read([key]), cluster_by, _target_file_count(stats, target_bytes)
            )
        )
    staged = table.stage(
        df.sortWithinPartitions(*partition_cols, cluster_by), COMPACTED
    )
    if _row_counts(staged) != _row_counts(table, partitions):
        raise VerificationError(f"Compaction would change the rows of {table.root}")
    table.swap_in(staged, state, partitions)

    new_file_counts = (
        staged.files().groupBy(*partition_cols).agg(count("*").alias("files_after"))
    )
    return (
        to_compact.select(*partition_cols, "files_before")
        .join(new_file_counts, list(partition_cols), "left")
        .fillna(0)
    )


def _target_file_count(partition_stats: Row, target_bytes: int) -> int:
    """Return the file count needed for the target size, capped at the current file count."""
    return min(partition_stats.files_before, ceil(partition_stats.bytes / target_bytes))


def _repartition_by_range(df: DataFrame, cluster_by: str, num_files: int) -> DataFrame:
    """Range-partition `df`, salting with the input partition ID so a skewed key can span files."""
    salted = df.withColumn("_split", spark_partition_id())
    return salted.repartitionByRange(num_files, cluster_by, "_split").drop("_split")


def _row_counts(
    table: PartitionedTable, partitions: Iterable[Partition] | None = None
) -> Counter[Partition]:
    """Count the rows in each of `partitions` (all by default) using Parquet footers."""
    partition_cols = table.partition_by
    counts = Counter()
    with temporary_settings(table.spark, AGGREGATE_PUSHDOWN_CONF):
        for scan in table.scans(partitions):
            # Aggregate pushdown requires a plain scan grouped by all of its partition columns.
            revision_cols = [
                name for name in scan.columns if name not in table.schema.names
            ]
            for row in (
                scan.groupBy(*partition_cols, *revision_cols)
                .count()
                .fillna("")
                .collect()
            ):
                counts[row[: len(partition_cols)]] += row["count"]
    return counts
