"""Deduplicate and compare post snapshots. Each batch that ingests a post stores a new snapshot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    max_by,
    min_by,
    row_number,
    struct,
)

from postloom.functions.columns import alias_columns
from postloom.functions.engagement import engagement
from postloom.schemas import COUNT_COLUMNS, FLAT_POST

# Sort order for a post's snapshots. Only exact duplicates can tie on all of these columns.
RECENCY_ORDER: Sequence[str] = (
    "batch_datetime",
    "batch_id",
    *COUNT_COLUMNS,
    "username",
    "user_id",
    "text",
    "hashtags",
    "lang",
    "created_at",
)


def get_latest_posts(posts: DataFrame) -> DataFrame:
    """Return the latest row for each post, with its snapshot count in `sightings`.

    Partial aggregation reduces each task's output to one row per post before the shuffle.
    """
    latest = posts.groupBy("tweet_id").agg(
        *alias_columns(newest=F.max(struct(*RECENCY_ORDER)), sightings=count("*"))
    )
    return latest.select("tweet_id", "newest.*", "sightings").select(
        *FLAT_POST.names, "sightings"
    )


def compute_engagement_growth(posts: DataFrame) -> DataFrame:
    """Compute engagement growth for posts with readings at two or more batch times.

    A reading is a post's maximum engagement at one batch time, so each window partition is
    bounded by the total number of batches.
    """
    readings = (
        posts.filter(engagement().isNotNull())
        .groupBy("tweet_id", "batch_datetime")
        .agg(F.max(engagement()).alias("reading"))
    )
    post_window = Window.partitionBy("tweet_id").orderBy("batch_datetime")
    deltas = readings.withColumns(
        {
            "number": row_number().over(post_window),
            "step": col("reading") - lag("reading").over(post_window),
        }
    )
    growth_stats = deltas.groupBy("tweet_id").agg(
        *alias_columns(
            readings=count("*"),
            first_engagement=min_by("reading", "number"),
            last_engagement=max_by("reading", "number"),
            growth=F.sum("step"),
            largest_step=F.max("step"),
            drops=count_if(col("step") < 0),
        )
    )
    return growth_stats.filter("readings >= 2")
