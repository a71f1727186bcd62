"""Small helpers for building column expressions."""

from collections.abc import Callable, Hashable, Iterable, Mapping
from functools import lru_cache, reduce, wraps
from operator import and_, or_
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, isnull, lit, when, xxhash64

ColumnOrName = Column | str
Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize an expression builder per SparkContext.

    Building each expression node requires a JVM call, which becomes expensive when a stream
    applies a full rule set to every micro-batch.
    """

    @lru_cache(maxsize=32)
    def cached_build(_: SparkContext, *args: Hashable) -> Built:
        return build(*args)

    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of the true conditions, or '' if there are none."""
    return concat_ws(
        ",", *(when(conditions[name], name) for name in sorted(conditions))
    )


def row_hash(columns: Iterable[str], seed: int = 0) -> Column:
    """Compute a 64-bit row hash that accounts for which columns are null."""
    hash_inputs = [part for name in columns for part in (name, isnull(name))]
    return xxhash64(lit(seed), *hash_inputs)
