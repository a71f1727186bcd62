"""Prevent expensive expressions from being evaluated more than once per row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Move `columns` to the end and block predicate pushdown on them to avoid recomputation.

    Spark pushes filters, including those inferred from joins, below a projection by inlining the
    projected expression. It can't push them through a generator, so the columns are passed through
    a single-row generator. Filters on other columns are still pushed down to the scan.
    """
    other_columns = [f"`{name}`" for name in df.columns if name not in columns]
    return df.select(*other_columns, inline(array(struct(*columns))))
