"""Per-batch data quality reports: metrics, duplicate posts and issue summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    try_divide,
    when,
)

from postloom.functions.columns import alias_columns
from postloom.operators.ordering import running_totals, top_rows_per_group
from postloom.quality import raw_posts
from postloom.schemas import NESTED_POST
from postloom.session import reliable_checkpoint

DUPLICATE_MESSAGE = "Duplicate tweet ID: "


def batch_reports(
    checked_df: DataFrame, batches_df: DataFrame | None = None
) -> DataFrame:
    """Aggregate record, error and duplicate counts and mean likes plus reposts per batch.

    A batch passes if it has no invalid records or duplicates. If `batches_df` is given, the result
    has one row for each of its batches, including its columns, with zeros for empty batches.
    The two `null_` metrics count all errors on `text` and `public_metrics`, not just nulls.
    """
    is_valid = col("is_valid")

    def count_field_errors(field: str) -> Column:
        return array_size("faults") - array_size(array_remove("faults.field", field))

    likes_and_reposts = expr("public_metrics.like_count + public_metrics.retweet_count")
    metrics = {
        "total_tweets": count("*"),
        "valid_tweets": count_if(is_valid),
        "invalid_tweets": count_if(~is_valid),
        "error_count": F.sum(array_size("faults")),
        "null_text_count": F.sum(count_field_errors("text")),
        "null_metrics_count": F.sum(count_field_errors("public_metrics")),
        "duplicate_count": count_if(is_valid)
        - count_distinct(when(is_valid, col("id"))),
        "avg_engagement": try_divide(
            F.sum(when(is_valid, likes_and_reposts)), count_if(is_valid)
        ),
    }
    reports_df = checked_df.groupBy("batch_id").agg(*alias_columns(**metrics))
    if batches_df is not None:
        reports_df = batches_df.join(reports_df, "batch_id", "left")
    passed = expr("invalid_tweets = 0 AND duplicate_count = 0")
    return reports_df.fillna(0, list(metrics)).withColumn("passed", passed)


def find_duplicate_posts(checked_df: DataFrame) -> DataFrame:
    """Return the valid records that duplicate an earlier post ID in the same batch.

    Each row includes its occurrence number and the first record's ID. Unique IDs are filtered out
    before sorting, and numbering for a heavily skewed ID is distributed across tasks.
    """
    valid_df = checked_df.filter("is_valid").select("record_id", "batch_id", "id")
    numbered_df = running_totals(
        valid_df, ["batch_id", "id"], "record_id", lit(1), having=col("group_total") > 1
    )
    return numbered_df.filter("running_total > 1").select(
        "record_id",
        "batch_id",
        *alias_columns(
            tweet_id="id", occurrence="running_total", first_record_id="group_start"
        ),
    )


def summarise_issues(checked_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return each batch's first `limit` errors and duplicate warnings, with totals per kind."""
    records_df = reliable_checkpoint(
        checked_df.select("record_id", "batch_id", "id", "is_valid", "faults")
    )
    errors_df = raw_posts.violations(records_df, "record_id", "batch_id").select(
        "batch_id",
        "record_id",
        "tweet_id",
        "field",
        "path",
        *alias_columns(kind=lit("error"), message="error_message"),
    )
    warnings_df = find_duplicate_posts(records_df).select(
        "batch_id",
        "record_id",
        "tweet_id",
        *alias_columns(
            kind=lit("warning"), message=concat(lit(DUPLICATE_MESSAGE), "tweet_id")
        ),
    )
    issues_df = errors_df.unionByName(warnings_df, allowMissingColumns=True)
    group_keys = ["batch_id", "kind"]
    field_order = array_position(lit(NESTED_POST.names), col("field"))
    first_issues_df = top_rows_per_group(
        issues_df, group_keys, ["record_id", field_order, "path"], limit
    )
    totals_df = issues_df.groupBy(*group_keys).agg(count("*").alias("kind_total"))
    return first_issues_df.drop("path").join(totals_df, group_keys)
