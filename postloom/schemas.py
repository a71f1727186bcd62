"""Schemas and column names for the tables that the library reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INTEGER = LongType()
TIMESTAMP = TimestampType()

COUNT_COLUMNS = ("like_count", "retweet_count", "reply_count", "quote_count")
DATE_PARTITION_COLUMNS = ("year", "month", "day")
DEFAULT_LANG = "en"

# Columns that locate a batch in a date-partitioned table, and the metadata added to each row.
BATCH_LOCATION_COLUMNS = ("batch_id", *DATE_PARTITION_COLUMNS)
BATCH_METADATA_COLUMNS = (*BATCH_LOCATION_COLUMNS, "batch_datetime")

# Lineage columns that some loads use to identify the rows they have already written.
STREAM_LINEAGE = {"stream": TEXT, "increment": INTEGER}
LINEAGE = {"raw_key": TEXT, "record_id": INTEGER, **STREAM_LINEAGE}


def struct_of(base: StructType | None = None, **fields: DataType) -> StructType:
    """Build a schema from the fields of `base` followed by the given nullable fields."""
    return StructType(
        [*(base or []), *(StructField(name, dtype) for name, dtype in fields.items())]
    )


def with_date_partition_fields(schema: StructType) -> StructType:
    """Append the date partition columns to `schema`, as strings to preserve leading zeros."""
    return struct_of(schema, **dict.fromkeys(DATE_PARTITION_COLUMNS, TEXT))


# Source schema of a post. IDs and timestamps remain strings, exactly as received.
NESTED_POST = struct_of(
    id=TEXT,
    text=TEXT,
    created_at=TEXT,
    author_id=TEXT,
    username=TEXT,
    lang=TEXT,
    public_metrics=struct_of(**dict.fromkeys(COUNT_COLUMNS, INTEGER)),
    hashtags=ArrayType(TEXT),
)

# Storage schema: one row per occurrence of a post in a batch. Hashtags are comma-separated.
FLAT_POST = struct_of(
    tweet_id=TEXT,
    username=TEXT,
    user_id=TEXT,
    text=TEXT,
    **dict.fromkeys(COUNT_COLUMNS, INTEGER),
    hashtags=TEXT,
    lang=TEXT,
    created_at=TEXT,
    batch_id=TEXT,
    batch_datetime=TEXT,
)

HISTORY_POST = struct_of(FLAT_POST, batch_date=TEXT)

INPUT_TABLES = {
    "processed_posts": FLAT_POST,
    "staged_posts": FLAT_POST,
    "feed_posts": struct_of(NESTED_POST, received_at=TIMESTAMP),
    "landing_records": struct_of(record_id=INTEGER, batch_id=TEXT, payload=TEXT),
    "landing_batches": struct_of(batch_id=TEXT, started_at=TIMESTAMP),
    "raw_files": struct_of(raw_key=TEXT, batch_id=TEXT, batch_datetime=TEXT, body=TEXT),
    "stored_objects": struct_of(
        object_key=TEXT, size_bytes=INTEGER, last_modified=TIMESTAMP
    ),
    "sentiment_labels": struct_of(tweet_id=TEXT, label=TEXT, rater=TEXT),
    "account_records": struct_of(
        record_id=INTEGER,
        user_id=TEXT,
        account_type=TEXT,
        display_name=TEXT,
        email=TEXT,
        website=TEXT,
        last_ip=TEXT,
        device_id=TEXT,
        signed_up=TEXT,
        last_seen=INTEGER,
        daily_limit=INTEGER,
        spam_score=DoubleType(),
        ad_budget=TEXT,
        card_number=TEXT,
        api_token=TEXT,
        upload_quota=TEXT,
        avatar=TEXT,
        settings=TEXT,
    ),
}
