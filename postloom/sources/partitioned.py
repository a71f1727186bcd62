"""Tables with Hive-style `column=value` folders. Loads append; maintenance replaces partitions."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import concat_ws
from pyspark.sql.types import BinaryType, StructType

from postloom.schemas import DATE_PARTITION_COLUMNS, TIMESTAMP, INTEGER, TEXT, struct_of
from postloom.session import reliable_checkpoint
from postloom.sources.commits import REWRITTEN_DIR, Commit, FolderRewrites
from postloom.sources.files import FileSystem
from postloom.sources.inputs import empty_dataframe

WRITE_OPTIONS = {
    "parquet": {"compression": "snappy"},
    "json": {"ignoreNullFields": "false"},
}

BINARY_FILE_SCHEMA = struct_of(
    path=TEXT, modificationTime=TIMESTAMP, length=INTEGER, content=BinaryType()
)

# The folder name Spark uses for an empty or null partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The values of a table's partition columns.
Partition = tuple[str, ...]


def build_partitioned_writer(
    df: DataFrame,
    partition_by: Sequence[str],
    file_format: str = "parquet",
    laid_out: bool = False,
) -> DataFrameWriter:
    """Build a writer that writes one file per small partition and splits large ones across tasks.

    Set `laid_out` to skip the shuffle if `df` is already balanced, e.g. when read from such files.
    """
    balanced_df = df if laid_out else df.hint("rebalance", *partition_by)
    writer = balanced_df.write.format(file_format).options(**WRITE_OPTIONS[file_format])
    return writer.partitionBy(*partition_by)


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table with an explicit schema, partitioned by non-null string columns."""

    spark: SparkSession
    root: str
    schema: StructType
    partition_by: tuple[str, ...] = DATE_PARTITION_COLUMNS
    file_format: str = "parquet"

    def exists(self) -> bool:
        """Return whether any row has ever been written to the table."""
        return bool(
            FileSystem(self.spark, self.root).glob(
                f"{self.root}/{self.partition_by[0]}=*"
            )
        )

    def rewrites(self) -> FolderRewrites:
        """Return the commit log of partition rewrites."""
        return FolderRewrites(self.spark, self.root)

    def folders(self) -> dict[Partition, str]:
        """Map each partition to its active folder, relative to the root."""
        rewrites = self.rewrites()
        original_folders = rewrites.folders(self._pattern())
        return {
            self.partition_of(folder): folder
            for folder in (*original_folders, *rewrites.current().folders)
        }

    def partition_of(self, folder: str) -> Partition:
        """Parse the partition values from a relative folder path."""
        values = (
            part.partition("=")[2] for part in FolderRewrites.home_of(folder).split("/")
        )
        return tuple(
            "" if value == HIVE_DEFAULT_PARTITION else unquote(value)
            for value in values
        )

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the partitions that match the given key prefixes, or all partitions by default."""
        return self._scan(self._folders_of(partitions))

    def scans(self, partitions: Iterable[Partition] | None = None) -> list[DataFrame]:
        """Return the file scans that `read` unions. Rewritten partitions have a `revision` column."""
        return self._scans(self._folders_of(partitions))

    def rows_from(self, source_keys_df: DataFrame) -> DataFrame:
        """Semi-join the table with `source_keys_df` (e.g. batch keys) on all of the latter's columns.

        If the keys include year, month and day, folders for other dates are never listed.
        """
        if not self.exists():
            return empty_dataframe(self.spark, self.schema)
        can_prune = self.partition_by[:3] == DATE_PARTITION_COLUMNS and set(
            DATE_PARTITION_COLUMNS
        ) <= set(source_keys_df.columns)
        candidates_df = self.read(
            get_date_partitions(source_keys_df) if can_prune else None
        )
        return candidates_df.join(
            source_keys_df, source_keys_df.columns, "left_semi"
        ).select(*self.schema.names)

    def files(self) -> DataFrame:
        """List active data files: `path`, `length`, `modificationTime` and partition columns."""
        return self._list(self.folders().values())

    def superseded_files(self) -> DataFrame:
        """List unreferenced files for storage cleanup to expire, in the same format as `files`."""
        patterns = (self._pattern(), f"{REWRITTEN_DIR}/*/{self._pattern()}")
        all_folders = {
            folder
            for pattern in patterns
            for folder in self.rewrites().folders(pattern)
        }
        return self._list(all_folders - set(self.folders().values()))

    def append(self, df: DataFrame, existing_df: DataFrame | None = None) -> None:
        """Append `df`, excluding the rows in `existing_df` that an earlier attempt wrote.

        Duplicate counts are preserved, so a retry appends nothing after a complete write, and
        exactly the missing rows after a partially committed one.
        """
        missing_df = df.select(*self.schema.names)
        if existing_df is not None and not existing_df.isEmpty():
            missing_df = missing_df.exceptAll(existing_df)
        for root, subset_df in self._by_current_root(missing_df).items():
            build_partitioned_writer(
                subset_df, self.partition_by, self.file_format
            ).mode("append").save(root)

    def append_once(self, df: DataFrame, source_keys_df: DataFrame) -> None:
        """Idempotently append `df`, which must contain all rows for `source_keys_df`."""
        self.append(df, self.rows_from(source_keys_df) if self.exists() else None)

    def replace(
        self, df: DataFrame, partitions: Collection[Partition] | None = None
    ) -> None:
        """Atomically replace the given partitions, or the whole table, with `df`."""
        base_commit = self.rewrites().current()
        self.swap_in(
            self.stage(df.hint("rebalance", *self.partition_by)),
            base_commit,
            partitions,
        )

    def stage(self, df: DataFrame, suffix: str = "") -> "PartitionedTable":
        """Write `df`, without rebalancing, to a staging table that readers can't see yet.

        `suffix` is appended to the folder name so that a job can identify its own output.
        """
        staged = replace(
            self, root=f"{self.root}/{FolderRewrites.new_revision(suffix)}"
        )
        output_df = df.select(*self.schema.names)
        build_partitioned_writer(
            output_df, self.partition_by, self.file_format, True
        ).save(staged.root)
        return staged

    def swap_in(
        self,
        staged: "PartitionedTable",
        base_commit: Commit,
        partitions: Collection[Partition] | None,
    ) -> None:
        """Replace the given partitions, or all, with `staged`. Fails if `base_commit` is stale."""
        incoming = staged.folders()
        current = self.folders()
        if partitions is not None and (unexpected := incoming.keys() - set(partitions)):
            raise ValueError(
                f"Rows lie outside the replaced partitions, in {sorted(unexpected)}"
            )
        replaced = [
            current[key] for key in current if partitions is None or key in partitions
        ]
        original_folders = {*incoming.values(), *map(FolderRewrites.home_of, replaced)}
        revision = staged.root.removeprefix(f"{self.root}/")
        self.rewrites().switch(
            base_commit, (f"{revision}/{folder}" for folder in sorted(original_folders))
        )

    def _pattern(self) -> str:
        return "/".join(f"{name}=*" for name in self.partition_by)

    def _folders_of(self, partitions: Iterable[Partition] | None) -> Collection[str]:
        rewrites = self.rewrites()
        rewritten = {
            rewrites.home_of(folder): folder for folder in rewrites.current().folders
        }
        if partitions is None:
            return self.folders().values() if rewritten else [""]
        requested = set(partitions)
        if not all(value.isalnum() for key in requested for value in key if value):
            depth = len(min(requested))
            return [
                folder
                for key, folder in self.folders().items()
                if key[:depth] in requested
            ]
        # Alphanumeric values need no escaping, so build the paths directly to avoid a full listing.
        original_folders = []
        for key in requested:
            values = [value or HIVE_DEFAULT_PARTITION for value in key] + ["*"] * len(
                self.partition_by
            )
            path = "/".join(map("{}={}".format, self.partition_by, values))
            original_folders += rewrites.folders(path) if "*" in path else [path]
        return [rewritten.get(folder, folder) for folder in original_folders]

    def _by_current_root(self, df: DataFrame) -> dict[str, DataFrame]:
        """Split `df` by each partition's current base path: the table root or a revision."""
        roots = {
            self.partition_of(folder): f"{self.root}/{folder}".removesuffix(
                FolderRewrites.home_of(folder)
            )
            for folder in self.rewrites().current().folders
        }
        if not roots:
            return {self.root: df}
        df, keys_by_root = reliable_checkpoint(
            df.fillna("", list(self.partition_by))
        ), defaultdict(list)
        # Safe to collect: one row per target partition.
        for key in df.select(*self.partition_by).distinct().collect():
            keys_by_root[roots.get(tuple(key), self.root)].append("\0".join(key))
        partition_key = concat_ws("\0", *self.partition_by)
        return {
            root: df.filter(partition_key.isin(keys))
            for root, keys in keys_by_root.items()
        }

    def _list(self, folders: Collection[str]) -> DataFrame:
        listing_schema = struct_of(
            BINARY_FILE_SCHEMA, **dict.fromkeys(self.partition_by, TEXT)
        )
        binary_table = replace(self, schema=listing_schema, file_format="binaryFile")
        return binary_table._scan(folders).drop("content")

    def _scan(self, folders: Collection[str]) -> DataFrame:
        if not (scans := self._scans(folders)):
            return empty_dataframe(self.spark, self.schema)
        df = reduce(
            DataFrame.union, (scan.select(*self.schema.names) for scan in scans)
        )
        # Spark writes empty partition values to the default partition, so they read back as null.
        return df.fillna("", list(self.partition_by))

    def _scans(self, folders: Collection[str]) -> list[DataFrame]:
        revisions_root = f"{self.root}/{REWRITTEN_DIR}"
        paths_by_base = defaultdict(list)
        paths = (f"{self.root}/{folder}" for folder in folders)
        for path in FileSystem(self.spark, self.root).existing(paths):
            paths_by_base[
                revisions_root if path.startswith(revisions_root) else self.root
            ].append(path)
        return [
            self.spark.read.load(paths, self.file_format, self.schema, basePath=base)
            for base, paths in paths_by_base.items()
            if any(map(FileSystem(self.spark, base).children, paths))
        ]


def get_date_partitions(df: DataFrame) -> set[Partition]:
    """Return the distinct (year, month, day) partitions in `df`."""
    return set(
        map(tuple, df.select(*DATE_PARTITION_COLUMNS).fillna("").distinct().collect())
    )
