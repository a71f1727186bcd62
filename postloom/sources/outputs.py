"""One-off outputs and small auxiliary tables. Each writer reads back and returns its output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.types import StructType

from postloom.session import get_shared_folder
from postloom.sources.files import FileSystem, unique_name
from postloom.sources.inputs import empty_dataframe

# Standard CSV: embedded quotes are doubled, and backslashes, NUL and whitespace are literal.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline fields make a CSV file unsplittable, so cap the number of rows per file.
CSV_ROWS_PER_FILE = 1_000_000


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` as Parquet to `path`, which must not exist yet."""
    rows.write.partitionBy(*partition_by).parquet(path, compression="snappy")
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def materialise_to_scratch(rows: DataFrame) -> DataFrame:
    """Materialise `rows` in the cluster's shared folder for use as one side of a join.

    Unlike a checkpoint, files give Spark accurate size statistics. It can then broadcast a small
    input without shuffling the other side, or split a skewed join if the input is large.
    """
    return write_parquet(
        rows, f"{get_shared_folder(rows.sparkSession)}/scratch-{unique_name()}"
    )


def write_with_quarantine(validated_df: DataFrame, path: str) -> DataFrame:
    """Write validated rows in one pass to `is_valid=true` and `is_valid=false` (the quarantine)."""
    return write_parquet(validated_df, path, ["is_valid"])


def append_to_log(rows: DataFrame, path: str) -> DataFrame:
    """Append `rows` with a `recorded_at` timestamp to a Parquet table partitioned by run."""
    timestamped_df = rows.withColumn("recorded_at", current_timestamp())
    return write_parquet(timestamped_df, f"{path}/run={unique_name()}").drop(
        "recorded_at"
    )


def write_json(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as UTF-8 JSON lines, including nulls, to `path`, which must not exist yet."""
    rows.write.json(path, ignoreNullFields=False)
    return read_json(rows.sparkSession, path, rows.schema)


def read_json(
    spark: SparkSession, path: str, schema: StructType, arrays: bool = False
) -> DataFrame:
    """Read JSON lines (or array files if `arrays`) with `schema`. Fails on malformed records."""
    return spark.read.json(path, schema, multiLine=arrays, mode="FAILFAST")


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write flat `rows` as CSV with a header, or no file if empty. '' reads back as null."""
    if not rows.isEmpty():
        writer = rows.write.options(**CSV_DIALECT, maxRecordsPerFile=CSV_ROWS_PER_FILE)
        writer.csv(path, emptyValue="")
    return read_csv(rows.sparkSession, path, rows.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export with `schema`. A missing path is treated as an empty export."""
    if not FileSystem(spark, path).exists(path):
        return empty_dataframe(spark, schema)
    return spark.read.options(**CSV_DIALECT).csv(
        path, schema, multiLine=True, mode="FAILFAST"
    )
