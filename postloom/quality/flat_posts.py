"""Second validation stage: check flattened posts against the storage schema before writing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    greatest,
    isnull,
    split,
    when,
)

from postloom.functions.columns import alias_columns
from postloom.quality import checks
from postloom.quality.rules import Rule, RuleSet
from postloom.schemas import COUNT_COLUMNS, DEFAULT_LANG

DEFAULTS = {"hashtags": "", "lang": DEFAULT_LANG}
REQUIRED_COLUMNS = (
    "tweet_id",
    "username",
    "user_id",
    "text",
    *COUNT_COLUMNS,
    "created_at",
)
BATCH_COLUMNS = ("batch_id", "batch_datetime")

STORAGE_RULES = RuleSet(
    *(
        Rule(f"{name}_required", name, checks.required())
        for name in (*REQUIRED_COLUMNS, *BATCH_COLUMNS)
    ),
    *(Rule(f"{name}_min", name, checks.at_least(0)) for name in COUNT_COLUMNS),
    Rule(
        "batch_id_hex",
        "batch_id",
        checks.matches("[0-9a-f]{32}", "be 32 lower-case hex digits"),
    ),
    Rule("batch_datetime_real", "batch_datetime", checks.batch_time()),
)

WARNING_MESSAGES = {
    "zero_engagement": "Tweet %s has zero engagement",
    "quote_gt_reply": "Tweet %s: quote_count > reply_count (unusual)",
}


def check_rows(df: DataFrame) -> DataFrame:
    """Fill null `hashtags` and `lang` with defaults, then validate against `STORAGE_RULES`."""
    return STORAGE_RULES.check(df.fillna(DEFAULTS))


def engagement_warnings(checked_df: DataFrame) -> DataFrame:
    """Return a `warning` and `message` for each valid row with anomalous engagement counts."""
    warnings_df = checked_df.select(
        "tweet_id", "batch_id", warning_kind().alias("warning")
    ).dropna()
    messages = [
        when(col("warning") == warning, format_string(template, "tweet_id"))
        for warning, template in WARNING_MESSAGES.items()
    ]
    return warnings_df.withColumn("message", coalesce(*messages))


def batch_reports(checked_df: DataFrame) -> DataFrame:
    """Aggregate row, error and warning counts per batch.

    `passed` is true if every row is valid, and `can_store` if at least one is.
    """
    is_valid = col("is_valid")
    row_error_count = when(is_valid, 0).otherwise(
        array_size(split("failed_fields", ","))
    )
    return checked_df.groupBy("batch_id").agg(
        *alias_columns(
            total_tweets=count("*"),
            valid_tweets=count_if(is_valid),
            invalid_tweets=count_if(~is_valid),
            error_count=F.sum(row_error_count),
            null_text_count=count_if(isnull("text")),
            warning_count=count(warning_kind()),
            passed=bool_and(is_valid),
            can_store=bool_or(is_valid),
        )
    )


def warning_kind() -> Column:
    """Return the warning code for a valid row with anomalous counts, otherwise null."""
    # Valid counts have no upper bound, so summing them could overflow.
    warning = when(greatest(*COUNT_COLUMNS) == 0, "zero_engagement").when(
        col("quote_count") > col("reply_count"), "quote_gt_reply"
    )
    return when(col("is_valid"), warning)
