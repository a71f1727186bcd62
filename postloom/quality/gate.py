"""Data quality gate that rejects batches whose valid record rate is below a threshold."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

from postloom.functions.columns import alias_columns

MIN_VALID_RATE = 0.8


class QualityGateError(ValueError):
    """Raised when a batch has too few valid records."""


def valid_rate() -> Column:
    """Return `valid_tweets` divided by `total_tweets`, or 0 for an empty batch."""
    return coalesce(try_divide("valid_tweets", "total_tweets"), lit(0.0))


def passes_gate(min_valid_rate: float = MIN_VALID_RATE) -> Column:
    """Return whether a batch is non-empty and meets `min_valid_rate`, using exact arithmetic."""
    if not 0 <= min_valid_rate <= 1:
        raise ValueError(
            f"The minimum valid rate must lie from 0 to 1, not {min_valid_rate}"
        )
    total = col("total_tweets")
    return (total > 0) & (col("valid_tweets") >= total * Decimal(str(min_valid_rate)))


def with_gate_decision(
    counts_df: DataFrame, min_valid_rate: float = MIN_VALID_RATE
) -> DataFrame:
    """Add `valid_rate` and `passed`, computed from `total_tweets` and `valid_tweets`."""
    return counts_df.withColumns(
        {"valid_rate": valid_rate(), "passed": passes_gate(min_valid_rate)}
    )


def evaluate_batches(
    checked_df: DataFrame, batches_df: DataFrame, min_valid_rate: float = MIN_VALID_RATE
) -> DataFrame:
    """Evaluate the quality gate for each batch in `batches_df` from its checked records."""
    counts_df = checked_df.groupBy("batch_id").agg(
        *alias_columns(total_tweets=count("*"), valid_tweets=count_if("is_valid"))
    )
    all_counts_df = (
        batches_df.select("batch_id").join(counts_df, "batch_id", "left").fillna(0)
    )
    return with_gate_decision(all_counts_df, min_valid_rate)


def enforce_gate(
    decisions_df: DataFrame, min_valid_rate: float = MIN_VALID_RATE
) -> None:
    """Raise `QualityGateError` for the failed batch with the lowest valid rate, if any."""
    worst_batch = (
        decisions_df.filter("NOT passed").orderBy("valid_rate", "batch_id").first()
    )
    if worst_batch:
        raise QualityGateError(
            f"Batch {worst_batch.batch_id} has a valid rate of {worst_batch.valid_rate:.2%}, "
            f"below the required {min_valid_rate:.2%}"
        )
