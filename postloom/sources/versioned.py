"""A Parquet table that supports atomic upserts by key."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from postloom.operators.joins import null_safe_anti_join
from postloom.schemas import INTEGER, struct_of
from postloom.sources.commits import Commit, CommitLog
from postloom.sources.files import unique_name
from postloom.sources.inputs import empty_dataframe

VERSION_COLUMN = "table_version"
MAX_CHANGED_FRACTION = 0.1


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per value of `keys`, compared with null-safe equality.

    An upsert writes only the changed rows as a delta, so its cost does not scale with table size.
    Deltas are compacted every `max_changes` upserts to keep reads cheap. The base snapshot is
    rewritten only once the deltas reach `MAX_CHANGED_FRACTION` of its size.
    """

    spark: SparkSession
    root: str
    schema: StructType
    keys: tuple[str, ...]
    max_changes: int = 32

    def current(self) -> Commit:
        """Return the latest commit, or version 0 if the table has never been written."""
        return self._log.current()

    def read(self, with_version: bool = False) -> DataFrame:
        """Read the current rows, optionally with the `table_version` that last wrote each one."""
        folders = self.current().folders
        df = self._read_folders(folders[:1])
        if deltas := folders[1:]:
            delta_df = self._read_folders(deltas)
            unchanged_df = null_safe_anti_join(df, delta_df, self.keys)
            df = unchanged_df.unionByName(
                self._newest(delta_df) if deltas[1:] else delta_df
            )
        return df if with_version else df.drop(VERSION_COLUMN)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which must have one row per key."""
        base_commit = self.current()
        self._log.commit(base_commit, [self._write_after(base_commit, df)])

    def upsert(self, df: DataFrame, label: str | None = None) -> int:
        """Upsert `df`, which must have one row per key, and return the version that wrote it.

        `label` is recorded in the same commit, so `current().labels` tracks applied upserts.
        """
        base_commit = self.current()
        folders = [*base_commit.folders, self._write_after(base_commit, df)]
        commit = self._log.commit(
            base_commit, folders, [] if label is None else [label]
        )
        if len(commit.folders) > self.max_changes:
            self._log.commit(commit, self._folded(*commit.folders))
        return commit.version

    def superseded_folders(self) -> list[str]:
        """List folders the current commit doesn't reference, for storage cleanup to expire."""
        return sorted(
            set(self._log.folders("revision=*")) - set(self.current().folders)
        )

    @cached_property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, self.root)

    def _write_revision(self, df: DataFrame) -> str:
        folder = f"revision={unique_name()}"
        df.write.parquet(f"{self.root}/{folder}", compression="snappy")
        return folder

    def _folded(self, snapshot: str, *deltas: str) -> list[str]:
        files = self._log.files
        delta_bytes = sum(files.size(f"{self.root}/{folder}") for folder in deltas)
        if delta_bytes < MAX_CHANGED_FRACTION * files.size(f"{self.root}/{snapshot}"):
            return [
                snapshot,
                self._write_revision(self._newest(self._read_folders(deltas))),
            ]
        return [self._write_revision(self.read(with_version=True))]

    def _write_after(self, base_commit: Commit, df: DataFrame) -> str:
        version = lit(base_commit.version + 1).cast(INTEGER).alias(VERSION_COLUMN)
        return self._write_revision(df.select(*self.schema.names, version))

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        schema = struct_of(self.schema, **{VERSION_COLUMN: INTEGER})
        if not folders:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{name}" for name in folders)
        )

    def _newest(self, delta_df: DataFrame) -> DataFrame:
        # A key has at most one row per delta, so no window partition exceeds `max_changes` rows.
        rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc(VERSION_COLUMN))
        )
        return delta_df.withColumn("_age", rank).filter("_age = 1").drop("_age")
