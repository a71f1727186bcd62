"""Catalog tables over Parquet folders, so that SQL users can query them by name."""

import json
from collections.abc import Sequence
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from postloom.schemas import TEXT, struct_of
from postloom.sources.files import FileSystem
from postloom.sources.partitioned import HIVE_DEFAULT_PARTITION, PartitionedTable

# Table property holding the last commit whose partition rewrites were synced to the catalog.
COMMIT_PROPERTY = "postloom.commit"


def table_name_for(location: str, prefix: str = "posts") -> str:
    """Return a deterministic table name that is unique to `location`."""
    return f"{prefix}_{sha256(location.encode()).hexdigest()[:12]}"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create the database `name` at `location` if it doesn't exist."""
    location = FileSystem(spark, location).qualified(location)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION :home", args={"home": location}
    )


def infer_file_schema(
    spark: SparkSession, location: str, partition_by: Sequence[str] = ()
) -> StructType:
    """Merge the schemas of all Parquet files under `location`. Partition columns are strings."""
    merged_df = spark.read.options(mergeSchema=True, recursiveFileLookup=True).parquet(
        location
    )
    return struct_of(merged_df.schema, **dict.fromkeys(partition_by, TEXT))


def refresh_table(
    spark: SparkSession,
    name: str,
    location: str,
    partition_by: Sequence[str] = (),
    schema: StructType | None = None,
) -> DataFrame:
    """Create the external table `name` if needed, and pick up new files, partitions and columns.

    If `schema` is omitted, it is inferred from the files. No file is modified: columns missing from
    older files read as null. A new `location` is applied, or rejected if the table is partitioned.
    """
    # The catalog would resolve a relative path against its warehouse directory.
    location = FileSystem(spark, location).qualified(location)
    if schema is None:
        schema = infer_file_schema(spark, location, partition_by)
    _create_or_alter_table(spark, name, location, partition_by, schema)
    if partition_by:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def register_table(table: PartitionedTable, name: str) -> DataFrame:
    """Create or refresh the catalog table `name` over `table`, including rewritten partitions.

    Only partitions added or rewritten since the last sync are updated.
    """
    spark, rewrites = table.spark, table.rewrites()
    rewrites.files.make_folder(rewrites.root)
    _create_or_alter_table(spark, name, rewrites.root, table.partition_by, table.schema)
    version = rewrites.current().version
    folders = table.folders()
    synced_version = int(
        _describe_table(spark, name).get("table_properties", {}).get(COMMIT_PROPERTY, 0)
    )
    # Safe to collect: one row per calendar day.
    registered = {
        original: original
        for (original,) in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    registered |= {
        rewrites.home_of(folder): folder
        for folder in rewrites.at(synced_version).folders
    }

    new_partitions = []
    for values, folder in folders.items():
        literals = (_sql_literal(value or HIVE_DEFAULT_PARTITION) for value in values)
        partition_spec = f"PARTITION ({', '.join(map(' = '.join, zip(table.partition_by, literals)))})"
        location_clause = f"LOCATION {_sql_literal(f'{rewrites.root}/{folder}')}"
        if (original := rewrites.home_of(folder)) not in registered:
            new_partitions.append(f"{partition_spec} {location_clause}")
        elif registered[original] != folder:
            spark.sql(f"ALTER TABLE {name} {partition_spec} SET {location_clause}")
    if new_partitions:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(new_partitions)}")
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{COMMIT_PROPERTY}' = {version})")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _create_or_alter_table(
    spark: SparkSession,
    name: str,
    location: str,
    partition_by: Sequence[str],
    schema: StructType,
) -> None:
    if spark.catalog.tableExists(name):
        _update_location(spark, name, location, partition_by)
        existing_columns = set(spark.table(name).columns)
        new_fields = [field for field in schema if field.name not in existing_columns]
        if new_fields:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_columns_ddl(new_fields)})")
    else:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        spark.sql(
            f"CREATE TABLE {name} ({_columns_ddl(schema.fields)}) USING parquet {partition_clause} "
            "LOCATION :location",
            args={"location": location},
        )


def _describe_table(spark: SparkSession, name: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0])


def _update_location(
    spark: SparkSession, name: str, location: str, partition_by: Sequence[str]
) -> None:
    current_location = _describe_table(spark, name)["location"]
    if location in map(
        FileSystem(spark, current_location).qualified,
        (current_location, unquote(current_location)),
    ):
        return
    if partition_by:
        raise ValueError(
            f"The partitioned table {name} lies at {current_location}, not at {location}"
        )
    spark.sql(f"ALTER TABLE {name} SET LOCATION :location", args={"location": location})


def _sql_literal(text: str) -> str:
    """Quote `text` as a SQL literal, since partition values can't be passed as parameters."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _columns_ddl(fields: Sequence[StructField]) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in fields
    )
