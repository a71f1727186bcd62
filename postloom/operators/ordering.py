"""Rankings and running totals that avoid sorting a whole table or skewed group in a single task."""

from collections.abc import Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

from postloom.functions.columns import ColumnOrName, alias_columns
from postloom.session import reliable_checkpoint, get_shuffle_partitions

BLOCKS_PER_TASK = 4
SALT_BUCKETS_PER_GROUP = 256


def top_rows(df: DataFrame, order_by: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the first `limit` rows sorted by `order_by`, with a 1-based `position`.

    Each task keeps only its local top N, and only the final top N rows go through the window.
    """
    top_n = df.orderBy(*order_by).limit(limit)
    return top_n.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def top_rows_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first `limit` rows per group sorted by `order_by`, with a 1-based `position`.

    Spark's window group limit optimisation applies `limit` in each task before the shuffle. If
    `limit` exceeds its threshold, groups are salted and each salt bucket is limited first.
    """
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = pmod(xxhash64("*"), lit(SALT_BUCKETS_PER_GROUP))
        rank_in_bucket = row_number().over(
            Window.partitionBy(*keys, salt).orderBy(*order_by)
        )
        df = (
            df.withColumn("_place", rank_in_bucket)
            .filter(col("_place") <= limit)
            .drop("_place")
        )
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    non_key_cols = [name for name in df.columns if name not in keys]
    return df.select(*keys, position.alias("position"), *non_key_cols).filter(
        col("position") <= limit
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    weight_col: ColumnOrName,
    having: Column | None = None,
) -> DataFrame:
    """Compute the cumulative sum of `weight_col` per group, ordered by the integer `order_col`.

    The group `keys` must be non-null. Adds `running_total` (equal for tied rows), `group_total`
    and `group_start` (the group's minimum `order_col`). `having` filters groups on the last two
    columns before any input rows are sorted.

    Each group is split at the quantiles of `order_col` into blocks that are summed in parallel.
    Only a group's block totals are shuffled to a single task.
    """
    block_keys = [*keys, "_block"]
    with_blocks = assign_range_blocks(reliable_checkpoint(df), order_col)
    running_window = Window.partitionBy(*keys).orderBy("_block")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_totals = with_blocks.groupBy(*block_keys).agg(
        *alias_columns(_weight=F.sum(weight_col), _start=F.min(order_col))
    )
    offsets = block_totals.select(
        *block_keys,
        *alias_columns(
            _offset=F.sum("_weight").over(running_window) - col("_weight"),
            group_total=F.sum("_weight").over(group_window),
            group_start=F.min("_start").over(running_window),
        ),
    )
    if having is not None:
        offsets = offsets.filter(having)
    block_running_total = F.sum(weight_col).over(
        Window.partitionBy(*block_keys).orderBy(order_col)
    )
    totals = with_blocks.join(offsets, block_keys).withColumn(
        "running_total", col("_offset") + block_running_total
    )
    return totals.drop("_block", "_offset")


def assign_range_blocks(df: DataFrame, order_col: str) -> DataFrame:
    """Add a `_block` index that splits rows into ascending `order_col` ranges of similar size."""
    num_blocks = BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    quantiles = df.approxQuantile(
        order_col, [n / num_blocks for n in range(1, num_blocks)], 0.5 / num_blocks
    )
    splits = [-inf, *sorted({0.0, *quantiles}), inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=order_col, outputCol="_block"
    ).transform(df)
    return bucketed.withColumn("_block", col("_block").cast("int"))
