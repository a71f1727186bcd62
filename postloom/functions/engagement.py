"""Engagement metrics, with saturating sums and exact means.

A stored count can be as large as 2^63 - 1. A sum that overflows 64 bits is clamped to
+/-(2^63 - 1) instead of failing the report, and means are computed from the clamped sum.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, get, lit, try_divide, when

from postloom.functions.columns import ColumnOrName, as_column, built_once
from postloom.schemas import COUNT_COLUMNS

# (label, inclusive upper bound) pairs in ascending order. The last range is unbounded.
ENGAGEMENT_RANGES = (
    ("No Engagement", 0),
    ("1-100", 100),
    ("101-1K", 1_000),
    ("1K-10K", 10_000),
    ("10K-100K", 100_000),
    ("100K+", None),
)


def _saturate_on_overflow(sum_sql: str, sign_sql: str) -> str:
    return f"coalesce({sum_sql}, bigint(signum({sign_sql})) * {2**63 - 1})"


def row_sum_sql(*columns: str) -> str:
    """Build SQL for the row-wise sum of `columns`, which is null if any of them is null."""
    return _saturate_on_overflow(
        reduce("try_add({}, {})".format, columns), " + ".join(("0D", *columns))
    )


ENGAGEMENT_SQL = row_sum_sql(*COUNT_COLUMNS)


@built_once
def engagement() -> Column:
    """Return the sum of a row's four engagement counts, or null if any of them is null."""
    return expr(ENGAGEMENT_SQL)


def sum_agg_sql(value: str) -> str:
    """Build a SQL aggregate that sums the integer expression `value`, ignoring nulls."""
    return _saturate_on_overflow(f"try_sum({value})", f"max({value})")


@built_once
def total(value: str) -> Column:
    """Sum the integer SQL expression `value` across rows, ignoring nulls."""
    return expr(sum_agg_sql(value))


def engagement_range_index(value: ColumnOrName) -> Column:
    """Return the engagement range index of `value`. Nulls and negatives map to the last range."""
    value = as_column(value)
    bounded_cases = [
        when(value.between(0, upper_bound), index)
        for index, (_, upper_bound) in enumerate(ENGAGEMENT_RANGES[:-1])
    ]
    return coalesce(*bounded_cases, lit(len(bounded_cases)))


def engagement_range_label(index: ColumnOrName) -> Column:
    """Return the label of the engagement range at `index`."""
    return get(lit([label for label, _ in ENGAGEMENT_RANGES]), index)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int
) -> Column:
    """Divide two integers as decimals, rounding half away from zero. Division by zero gives null.

    Decimal division avoids floating-point errors that would round ties such as 1.005 incorrectly.
    """
    decimal_numerator = as_column(numerator).cast("decimal(23,0)")
    return F.round(
        try_divide(decimal_numerator, as_column(denominator).cast("decimal(19,0)")),
        places,
    )


@built_once
def rounded_mean(value: str, places: int) -> Column:
    """Compute the exact mean of the integer SQL expression `value`, rounded and cast to double."""
    return rounded_ratio(total(value), count(expr(value)), places).cast("double")
