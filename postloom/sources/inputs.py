"""Readers for job inputs. All schemas are explicit, so no schema inference is needed.

`data_dir` is a folder of input tables. Some readers also accept a glob pattern (a path containing
'*') that selects files directly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    md5,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    substr,
)
from pyspark.sql.types import StructType

from postloom.functions.columns import alias_columns
from postloom.schemas import FLAT_POST, INPUT_TABLES
from postloom.session import repartition_for_parallelism
from postloom.sources.commits import resolve_current_paths
from postloom.sources.files import FileSystem

FILE_PATH = "_metadata.file_path"

# Captures the batch's year, month, day, hour, minute, second and id.
RAW_FILE_PATH_PATTERN = (
    r"\A.*/year=(\d+)/month=(\d+)/day=(\d+)/tweets_(\d\d)(\d\d)(\d\d)_([^/]*)\.json\z"
)

# Caps the micro-batch size so that a backlog is processed incrementally.
INCREMENT_BYTES_PER_CORE = 256 * 1024**2


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, either a Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of `INPUT_TABLES`."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of `INPUT_TABLES` as a stream that picks up new files."""
    max_bytes = INCREMENT_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(INPUT_TABLES[name]).option(
        "maxBytesPerTrigger", max_bytes
    )
    # The streaming file source rejects a single file path, but accepts a glob matching only that file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the post history: one row per occurrence of a post in a batch.

    With a glob such as 'bucket/tweets/2026/06/*', no other folder is listed or read. Corrected or
    compacted folders are read from their current revision.
    """
    if is_glob_pattern(data_dir):
        if not FileSystem(spark, data_dir).glob(data_dir):
            raise FileNotFoundError(f"Nothing matches {data_dir}")
        paths = resolve_current_paths(spark, data_dir)
        return spark.read.schema(FLAT_POST).parquet(*paths, recursiveFileLookup=True)
    return read_table(spark, data_dir, "processed_posts")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read incoming records: `record_id`, `batch_id` and the JSON string `payload`.

    A glob selects JSON lines files, each of which is one batch.
    """
    if not is_glob_pattern(data_dir):
        return repartition_for_parallelism(
            read_table(spark, data_dir, "landing_records"), "record_id"
        )
    record_id = monotonically_increasing_id()
    columns = alias_columns(
        record_id=record_id, batch_id=md5(FILE_PATH), payload="value"
    )
    return spark.read.text(data_dir).select(*columns)


def read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pending batches: `batch_id` and `started_at`.

    For a glob, these are each file's path hash and modification time.
    """
    if not is_glob_pattern(data_dir):
        return read_table(spark, data_dir, "landing_batches")
    files_df = spark.read.format("binaryFile").load(data_dir)
    return files_df.select(
        *alias_columns(batch_id=md5(FILE_PATH), started_at="modificationTime")
    )


def read_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw zone files: `raw_key`, `batch_id`, `batch_datetime` and the text `body`.

    A glob such as 'bucket/raw/*' selects JSON array files whose paths identify the batch. Other
    files are also read so that they get reported, except those in the first stage's batch folders.
    """
    if not is_glob_pattern(data_dir):
        return repartition_for_parallelism(
            read_table(spark, data_dir, "raw_files"), "raw_key"
        )
    files_df = spark.read.text(data_dir, wholetext=True, recursiveFileLookup=True)
    return files_df.filter(~col(FILE_PATH).contains("/batch_id=")).select(
        *alias_columns(
            raw_key=FILE_PATH,
            batch_id=regexp_extract(FILE_PATH, RAW_FILE_PATH_PATTERN, 7),
            batch_datetime=regexp_replace(
                FILE_PATH, RAW_FILE_PATH_PATTERN, "$1-$2-$3 $4:$5:$6"
            ),
            body="value",
        )
    )


def read_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a bucket listing: `object_key`, `size_bytes` and `last_modified`.

    The glob 'bucket/*' lists the bucket's non-empty files without opening them. A dataset's part
    files count as one object. For millions of objects, use the store's inventory as the table.
    """
    if not is_glob_pattern(data_dir):
        return read_table(spark, data_dir, "stored_objects")
    bucket = glob_base_dir(data_dir)
    prefix = FileSystem(spark, bucket).qualified(bucket).rstrip("/") + "/"
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(bucket)
    )
    file_key = substr("path", lit(len(prefix) + 1))
    object_key = regexp_replace(file_key, r"(\.parquet|\.json)/[^/]*\z", "$1").alias(
        "object_key"
    )
    return files_df.groupBy(object_key).agg(
        *alias_columns(
            size_bytes=F.sum("length"), last_modified=F.max("modificationTime")
        )
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def is_glob_pattern(data_dir: str) -> bool:
    """Return whether `data_dir` is a glob pattern rather than a folder of input tables."""
    return "*" in data_dir


def glob_base_dir(pattern: str) -> str:
    """Return the folder that precedes the first '*' in `pattern`."""
    return pattern.partition("*")[0].rpartition("/")[0]
