"""Size, retention and backup checks on a bucket listing (object_key, size_bytes, last_modified)."""

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    timestamp_micros,
    unix_micros,
    when,
)

from postloom.functions.columns import alias_columns
from postloom.functions.times import DAY_MICROS, to_epoch_micros, floor_periods
from postloom.operators.ordering import running_totals

MEBIBYTE = 1024**2
GIBIBYTE = 1024**3

MANAGED_PREFIX = "tweets/"
RETENTION_DAYS = 30

# Maps each Parquet zone to the zone that holds its JSON backups.
BACKUP_ZONES = {"tweets": "tweets-raw", "processed": "raw"}


def zone_sizes(objects: DataFrame) -> DataFrame:
    """Return object count and total size per zone (top-level key prefix, or '' if none)."""
    zone = regexp_extract("object_key", "^([^/]*)/", 1).alias("zone")
    total_bytes = F.sum("size_bytes")
    return objects.groupBy(zone).agg(
        *alias_columns(
            object_count=count("*"),
            total_size_bytes=total_bytes,
            total_size_mb=total_bytes / MEBIBYTE,
            total_size_gb=total_bytes / GIBIBYTE,
        )
    )


def is_managed(prefix: str = MANAGED_PREFIX) -> Column:
    """Check whether the retention policy applies to an object."""
    return col("object_key").startswith(prefix)


def is_expired(
    now: datetime | Column, retention_days: int, prefix: str = MANAGED_PREFIX
) -> Column:
    """Check whether an object is managed and last modified over `retention_days` before `now`."""
    cutoff = timestamp_micros(_to_micros(now) - retention_days * DAY_MICROS)
    return is_managed(prefix) & (col("last_modified") < cutoff)


def expired_objects(
    objects: DataFrame,
    now: datetime | Column,
    retention_days: int = RETENTION_DAYS,
    prefix: str = MANAGED_PREFIX,
) -> DataFrame:
    """Return expired objects with their size and age in whole days."""
    age_days = floor_periods(_to_micros(now) - unix_micros("last_modified"), DAY_MICROS)
    expired = objects.filter(is_expired(now, retention_days, prefix))
    return expired.select("object_key", "size_bytes", age_days.alias("age_days"))


def count_expired_at_batch_start(
    objects: DataFrame, batches: DataFrame, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Count the `expired_objects` as of each batch's start time.

    Unions expirations and batch starts into one timeline and takes a running total, which avoids
    a cross join between batches and objects.
    """
    expiry_micros = unix_micros("last_modified") + (retention_days * DAY_MICROS + 1)
    expiry_counts = (
        objects.filter(is_managed()).groupBy(expiry_micros.alias("moment")).count()
    )
    batch_starts = batches.select(
        "batch_id", *alias_columns(moment=unix_micros("started_at"), count=lit(0))
    )
    timeline = batch_starts.unionByName(expiry_counts, allowMissingColumns=True)
    totals = running_totals(timeline, [], "moment", "count")
    batch_totals = totals.filter(isnotnull("batch_id"))
    return batch_totals.select(
        "batch_id", col("running_total").alias("expired_objects")
    )


def find_incomplete_pairs(objects: DataFrame) -> DataFrame:
    """Find Parquet file and JSON backup pairs where either file is missing or empty."""
    key = col("object_key")

    def matches_path(zone: str, extension: str) -> Column:
        return key.rlike(rf"(?s)\A{re.escape(zone)}/.*\.{extension}\z")

    layouts = [
        when(matches_path(zone, "parquet") | matches_path(backup_zone, "json"), zone)
        for zone, backup_zone in BACKUP_ZONES.items()
    ]
    stem = regexp_extract(key, r"(?s)\A[^/]*/(.*)\.(?:parquet|json)\z", 1)
    parsed = objects.withColumns({"layout": coalesce(*layouts), "stem": stem})
    size_cols = [
        F.max(when(key.endswith(extension), col("size_bytes"))).alias(
            f"{extension}_bytes"
        )
        for extension in ("parquet", "json")
    ]
    pairs = parsed.filter(isnotnull("layout")).groupBy("layout", "stem").agg(*size_cols)
    problem = (
        when(isnull("parquet_bytes"), "missing_parquet")
        .when(isnull("json_bytes"), "missing_json")
        .when(col("parquet_bytes") == 0, "empty_parquet")
        .when(col("json_bytes") == 0, "empty_json")
    )
    checked_pairs = pairs.select(
        "layout", "stem", problem.alias("problem"), "parquet_bytes", "json_bytes"
    )
    return checked_pairs.filter(isnotnull("problem"))


def _to_micros(timestamp: datetime | Column) -> Column:
    return (
        unix_micros(timestamp)
        if isinstance(timestamp, Column)
        else lit(to_epoch_micros(timestamp))
    )
