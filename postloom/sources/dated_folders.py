"""Datasets stored in date-based folders: `<zone>/YYYY/MM/DD/<name>.<format>/`."""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    lit,
    regexp_extract,
    substring,
    substring_index,
    translate,
    url_decode,
)
from pyspark.sql.types import StructType

from postloom.functions.times import date_partition_columns
from postloom.schemas import DATE_PARTITION_COLUMNS, FLAT_POST, TEXT, struct_of
from postloom.sources.commits import FolderRewrites
from postloom.sources.files import FileSystem, staging_folder
from postloom.sources.inputs import FILE_PATH, empty_dataframe
from postloom.sources.partitioned import build_partitioned_writer

DATASET = "dataset"


class ConflictError(RuntimeError):
    """Raised when a stored dataset has rows that are missing from the incoming version."""


def batch_dataset_name() -> Column:
    """Return the dataset name for a row's batch: `tweets_HHMMSS_<batch>`."""
    batch_time = translate(substring("batch_datetime", 12, 8), ":", "")
    return concat_ws("_", lit("tweets"), batch_time, "batch_id")


@dataclass(frozen=True)
class DatedFolders:
    """One zone of a bucket, organised into folders by batch date."""

    spark: SparkSession
    bucket: str
    zone: str
    file_format: str = "parquet"
    schema: StructType = FLAT_POST

    def store(self, df: DataFrame, name: Column, laid_out: bool = False) -> None:
        """Write one dataset per day and `name`. `df` must contain each dataset in full.

        Only missing rows are appended to an existing dataset. If it has rows that aren't in `df`,
        nothing is written and `ConflictError` is raised.
        """
        fs = FileSystem(self.spark, self.bucket)
        root = f"{self.bucket}/{self.zone}"
        with self._staged(df, name, laid_out) as staged:
            existing = set(fs.existing(f"{root}/{path}" for path in staged))
            overlapping = {
                path: staged.pop(path)
                for path in list(staged)
                if f"{root}/{path}" in existing
            }
            if overlapping:
                self._complete(
                    self.read(overlapping), self._scan(list(overlapping.values())), name
                )
            fs.move_all({source: f"{root}/{path}" for path, source in staged.items()})

    def replace(self, df: DataFrame, name: Column) -> None:
        """Replace the datasets that `df` covers. Old files are retained but no longer read."""
        rewrites = self._rewrites()
        base_commit = rewrites.current()
        revision = rewrites.new_revision()
        root = rewrites.root
        with self._staged(df, name) as staged:
            existing = set(rewrites.files.existing(f"{root}/{path}" for path in staged))
            existing |= {
                f"{root}/{rewrites.home_of(folder)}" for folder in base_commit.folders
            }
            replacements = {
                path: f"{revision}/{path}"
                for path in staged
                if f"{root}/{path}" in existing
            }
            rewrites.files.move_all(
                {
                    staged[path]: f"{root}/{replacements.get(path, path)}"
                    for path in staged
                }
            )
        rewrites.switch(base_commit, replacements.values())

    def read(self, date_prefixes: Iterable[str] = ("",)) -> DataFrame:
        """Read the rows under prefixes like '2026/06' or '2026/06/15'. No other folder is listed."""
        return self._scan(self._folders(date_prefixes))

    def salvage(self) -> DataFrame:
        """Read all rows, ignoring corrupt files, and add a `dataset` column: 'YYYY/MM/DD/<name>'.

        Filtering on `dataset` prunes the files of other datasets.
        """
        if not (folders := self._folders([""])):
            return empty_dataframe(
                self.spark, struct_of(self.schema, **{DATASET: TEXT})
            )
        # The regex runs per row. Searching the full path would cost far more than the read itself.
        dataset_pattern = rf"\A((?:[^/]*/){{3}}[^/]*)\.{self.file_format}/"
        encoded_path = regexp_extract(
            substring_index(FILE_PATH, "/", -5), dataset_pattern, 1
        )
        path = url_decode(F.replace(encoded_path, lit("+"), lit("%2B")))
        return self._scan(folders, ignoreCorruptFiles=True).withColumn(DATASET, path)

    def _complete(
        self, existing_df: DataFrame, incoming_df: DataFrame, name: Column
    ) -> None:
        if conflicting_row := existing_df.exceptAll(incoming_df).first():
            raise ConflictError(
                f"{self.zone} holds other rows of the batch {conflicting_row.batch_id}"
            )
        rewrites = self._rewrites()
        with self._staged(incoming_df.exceptAll(existing_df), name) as staged:
            rewritten = {
                rewrites.home_of(folder): folder
                for folder in rewrites.current().folders
            }
            rewrites.files.move_all(
                {
                    file: f"{rewrites.root}/{rewritten.get(path, path)}{file.removeprefix(source)}"
                    for path, source in staged.items()
                    for file in rewrites.files.children(source)
                }
            )

    @contextmanager
    def _staged(
        self, df: DataFrame, name: Column, laid_out: bool = False
    ) -> Iterator[dict[str, str]]:
        """Stage `df` and yield a mapping from each dataset's path in the zone to its staging path.

        Spark can only write `column=value` folders, so one job writes all datasets to a staging
        folder, and each is then renamed into place as a unit.
        """
        keyed_df = df.withColumns({**date_partition_columns(), "name": name})
        output_df = keyed_df.select(*self.schema.names, *DATE_PARTITION_COLUMNS, "name")
        writer = build_partitioned_writer(
            output_df, [*DATE_PARTITION_COLUMNS, "name"], self.file_format, laid_out
        )
        with staging_folder(self.spark, f"{self.bucket}/_staging") as staging:
            output_path = f"{staging.path}/rows"
            writer.save(output_path)
            staged_paths = staging.glob(f"{output_path}/year=*/month=*/day=*/name=*")
            zone_paths = (
                re.sub(r"/\w+=", "/", source.removeprefix(output_path))[1:]
                for source in staged_paths
            )
            yield {
                f"{path}.{self.file_format}": source
                for path, source in zip(zone_paths, staged_paths)
            }

    def _rewrites(self) -> FolderRewrites:
        return FolderRewrites(self.spark, f"{self.bucket}/{self.zone}")

    def _folders(self, date_prefixes: Iterable[str]) -> list[str]:
        rewrites = self._rewrites()
        return rewrites.resolve(
            f"{rewrites.root}/{prefix}".rstrip("/") for prefix in date_prefixes
        )

    def _scan(self, folders: list[str], **options) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        return reader.load(folders, recursiveFileLookup=True, **options)
