"""Null-safe joins and a skew join for handling hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from postloom.functions.columns import all_of

# This many narrow rows are small enough to broadcast.
HOT_KEYS = 10_000


def skew_join(
    rows: DataFrame, table: DataFrame, join_keys: list[str], frequency: str
) -> DataFrame:
    """Inner join `rows` to `table`, which has one row per key and its count in column `frequency`.

    The most frequent keys use a broadcast join to avoid shuffling their rows. Only the remaining
    keys are shuffled, and none of them can account for more than 1/`HOT_KEYS` of all rows.
    """
    hot_lookup = broadcast(table.orderBy(desc(frequency), *join_keys).limit(HOT_KEYS))
    return rows.join(hot_lookup, join_keys).unionByName(
        rows.join(hot_lookup, join_keys, "left_anti").join(table, join_keys)
    )


def null_safe_semi_join(
    rows: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows with a matching key in `right`, using null-safe equality."""
    return _null_safe_join(rows, right, join_keys, "left_semi")


def null_safe_anti_join(
    rows: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows with no matching key in `right`, using null-safe equality."""
    return _null_safe_join(rows, right, join_keys, "left_anti")


def _null_safe_join(
    rows: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.select(*(col(key).alias(f"_other_{key}") for key in join_keys))
    join_condition = all_of(
        col(key).eqNullSafe(col(f"_other_{key}")) for key in join_keys
    )
    return rows.join(right_keys, join_condition, how)
