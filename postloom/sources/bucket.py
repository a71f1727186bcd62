"""Storage layout of the bucket that the jobs use.

tweets/YYYY/MM/DD/, tweets-raw/YYYY/MM/DD/   each batch as Parquet, and its JSON backup
raw/year=/month=/day=/batch_id=/             validated posts as nested JSON lines
processed/year=/month=/day=/                 flat posts as Parquet, for the catalog
quarantine/                                  record violations and rejected flat rows
audit/                                       errors and warnings from both validation stages
deliveries/                                  staged flat rows as received, split by validity
tables/                                      tables that are merged or refreshed
logs/                                        reports and metrics, one folder per run
_checkpoints/                                streaming offsets and state
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from postloom.schemas import (
    DATE_PARTITION_COLUMNS,
    FLAT_POST,
    INTEGER,
    NESTED_POST,
    TEXT,
    with_date_partition_fields,
    struct_of,
)
from postloom.sources.dated_folders import DatedFolders
from postloom.sources.files import FileSystem, output_folder
from postloom.sources.outputs import append_to_log
from postloom.sources.partitioned import PartitionedTable
from postloom.sources.versioned import KeyedTable

VIOLATION = struct_of(
    record_id=INTEGER,
    batch_id=TEXT,
    tweet_id=TEXT,
    field=TEXT,
    path=TEXT,
    error_code=TEXT,
    error_message=TEXT,
    raw_value=TEXT,
)


@dataclass(frozen=True)
class Bucket:
    """The zones, tables and logs under `root`, on any file system that Spark can write to."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Bucket":
        """Return the bucket at `root`, defaulting to a new one in the cluster's shared folder."""
        return cls(spark, output_folder(spark, root))

    def tweets(self) -> DatedFolders:
        """Return the zone that stores batches in YYYY/MM/DD folders."""
        return DatedFolders(self.spark, self.root, "tweets")

    def backups(self) -> DatedFolders:
        """Return the zone that holds JSON backups of the stored batches."""
        return DatedFolders(self.spark, self.root, "tweets-raw", "json")

    def raw(self) -> PartitionedTable:
        """Return the raw zone, which holds data between the two stages of a load."""
        schema = struct_of(with_date_partition_fields(NESTED_POST), batch_id=TEXT)
        partition_by = (*DATE_PARTITION_COLUMNS, "batch_id")
        return PartitionedTable(
            self.spark, f"{self.root}/raw", schema, partition_by, "json"
        )

    def processed(self, **lineage: DataType) -> PartitionedTable:
        """Return the processed zone, with any `lineage` columns added to its schema."""
        return self.dated_table("processed", struct_of(FLAT_POST, **lineage))

    def violations(self) -> PartitionedTable:
        """Return the quarantine table with one row per violation in an incoming record."""
        return self.dated_table("quarantine/violations", VIOLATION)

    def rejected_rows(self, **lineage: DataType) -> PartitionedTable:
        """Return the quarantine table of flat rows that failed the second validation stage."""
        schema = struct_of(FLAT_POST, failed_fields=TEXT, **lineage)
        return self.dated_table("quarantine/rows", schema)

    def dated_table(self, folder: str, schema: StructType) -> PartitionedTable:
        """Return a Parquet table with `schema`, partitioned by year, month and day."""
        return PartitionedTable(
            self.spark, f"{self.root}/{folder}", with_date_partition_fields(schema)
        )

    def keyed_table(self, name: str, schema: StructType, *keys: str) -> KeyedTable:
        """Return a table under `tables/` that supports atomic upserts."""
        return KeyedTable(self.spark, f"{self.root}/tables/{name}", schema, keys)

    def log(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to the log `name` and return the written rows."""
        return append_to_log(df, f"{self.root}/logs/{name}")

    def has_log(self, name: str) -> bool:
        """Return whether the log `name` exists."""
        return FileSystem(self.spark, self.root).exists(f"{self.root}/logs/{name}")

    def read_log(self, name: str) -> DataFrame:
        """Read all entries of a log, including the `run` and `recorded_at` columns."""
        return self.spark.read.parquet(f"{self.root}/logs/{name}")
