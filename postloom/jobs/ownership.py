"""Track the origin of each batch in the processed zone to prevent duplicate loads.

The first origin to claim a batch owns it, and loads from other origins skip it. Loads from the
same origin produce the same rows, whichever job runs them, and append only the missing ones.
A claim is recorded before its rows are written, so it survives a failure between the two writes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from postloom.schemas import BATCH_LOCATION_COLUMNS, TEXT, struct_of
from postloom.session import reliable_checkpoint
from postloom.sources.bucket import Bucket
from postloom.sources.versioned import KeyedTable

HISTORY = "history"
LANDING = "landing"
RAW_FILES = "raw_files"
DELIVERY = "delivery"

OWNERSHIP_SCHEMA = struct_of(**dict.fromkeys(BATCH_LOCATION_COLUMNS, TEXT), origin=TEXT)


def ownership_table(bucket: Bucket) -> KeyedTable:
    """Return the table of batch origins, with a row per batch and current or former partition."""
    return bucket.keyed_table(
        "stored_batches", OWNERSHIP_SCHEMA, *BATCH_LOCATION_COLUMNS
    )


def get_batch_origins(bucket: Bucket) -> DataFrame:
    """Return one row per claimed `batch_id`, with its `origin`."""
    return ownership_table(bucket).read().select("batch_id", "origin").distinct()


def get_batches_owned_by_others(bucket: Bucket, origin: str) -> DataFrame:
    """Return each `batch_id` owned by another origin, which loads from `origin` must skip."""
    return get_batch_origins(bucket).filter(col("origin") != origin).select("batch_id")


def claim_batches(df: DataFrame, bucket: Bucket, origin: str) -> DataFrame:
    """Claim the batches in `df` that no other origin owns and return their rows."""
    table = ownership_table(bucket)
    requested = (
        df.select(*BATCH_LOCATION_COLUMNS).distinct().withColumn("origin", lit(origin))
    )
    if not table.current().version:
        table.upsert(requested)
        return df
    owned_by_others = get_batches_owned_by_others(bucket, origin)
    new_claims = reliable_checkpoint(
        requested.subtract(table.read()).join(owned_by_others, "batch_id", "left_anti")
    )
    if not new_claims.isEmpty():
        table.upsert(new_claims)
    return df.join(owned_by_others, "batch_id", "left_anti")


def force_claim_batches(df: DataFrame, bucket: Bucket, origin: str) -> DataFrame:
    """Claim the batches in `df` regardless of owner and return their existing and new claims."""
    table = ownership_table(bucket)
    requested = reliable_checkpoint(df.select(*BATCH_LOCATION_COLUMNS).distinct())
    existing = (
        table.read()
        .join(requested, "batch_id", "left_semi")
        .select(*BATCH_LOCATION_COLUMNS)
    )
    claims = reliable_checkpoint(requested.union(existing).distinct())
    table.upsert(claims.withColumn("origin", lit(origin)))
    return claims
