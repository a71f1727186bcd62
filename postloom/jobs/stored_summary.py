"""Update the daily summary table incrementally, without rescanning the history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.operators import summaries
from postloom.operators.joins import null_safe_semi_join
from postloom.operators.summaries import (
    DAILY_KEYS,
    NON_NULL_COUNT_COLUMNS,
    MAX_COLUMNS,
    TOTAL_COLUMNS,
)
from postloom.schemas import INTEGER, TEXT, struct_of
from postloom.session import reliable_checkpoint
from postloom.sources.bucket import Bucket
from postloom.sources.versioned import KeyedTable

LAST_BATCH = "last_batch_datetime"

DAILY_METRICS_SCHEMA = struct_of(
    **dict.fromkeys((*DAILY_KEYS, LAST_BATCH), TEXT),
    **dict.fromkeys((*TOTAL_COLUMNS, *NON_NULL_COUNT_COLUMNS, *MAX_COLUMNS), INTEGER),
)


def summary_table(bucket: Bucket) -> KeyedTable:
    """Return the table of sums, non-null counts and maxima per date and language.

    Means are derived at read time.
    """
    return bucket.keyed_table("daily_summary", DAILY_METRICS_SCHEMA, *DAILY_KEYS)


def apply_increment(table: KeyedTable, posts: DataFrame, increment_id: str) -> bool:
    """Merge `posts` from any dates into the summary, unless `increment_id` was already applied.

    Only the dates and languages in `posts` are written. The ID is part of the same commit, so a
    retry can't double-count an increment. Returns whether this call applied it.
    """
    if increment_id in table.current().labels:
        return False
    renamed = posts.withColumnRenamed("batch_datetime", LAST_BATCH)
    new_aggregates = reliable_checkpoint(
        summaries.compute_daily_aggregates(renamed, LAST_BATCH)
    )
    combined = new_aggregates.unionByName(
        null_safe_semi_join(table.read(), new_aggregates, DAILY_KEYS)
    )
    table.upsert(
        summaries.merge_daily_aggregates(combined, F.max(LAST_BATCH).alias(LAST_BATCH)),
        increment_id,
    )
    return True


def read_summary(table: KeyedTable) -> DataFrame:
    """Return the daily summary of all applied increments, with each row's latest batch time."""
    return summaries.finalise_daily_aggregates(table.read(), LAST_BATCH)
