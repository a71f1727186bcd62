"""Run vectorised Python inside Spark tasks, on portions of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postloom.llm.arrays import run_bounds
from postloom.session import get_shared_folder
from postloom.sources.files import FileSystem, unique_name

Batches = Iterable[pa.RecordBatch]
Task = Callable[[Batches], Iterable[dict]]

# What a row costs besides its content, so that a portion of tiny rows stays small too.
ROW_OVERHEAD = 512


def map_partitions(rows: DataFrame, task: Task, schema: str) -> DataFrame:
    """Pass each partition to `task` as Arrow batches. It yields columns of `schema` by name."""
    _distribute_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def typed(batches: Batches) -> Batches:
        for columns in task(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    typed.__name__ = task.__name__
    return rows.mapInArrow(typed, schema)


def map_groups(rows: DataFrame, key: str, task: Task, schema: str) -> DataFrame:
    """Like `map_partitions`, with one batch per value of the integer `key`. Bound the groups."""

    def pieces(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise(run_bounds(keys).tolist()):
                yield keys[start], batch.slice(start, end - start)

    def by_group(batches: Batches) -> Iterable[dict]:
        groups = groupby(pieces(batches), itemgetter(0))
        return task(
            pa.concat_batches([piece for _, piece in group]) for _, group in groups
        )

    by_group.__name__ = task.__name__
    return map_partitions(
        rows.repartition(key).sortWithinPartitions(key), by_group, schema
    )


def map_column(
    spark: SparkSession,
    function: Callable[[pa.RecordBatch], np.ndarray],
    result_type: str,
    inputs: Sequence[Column],
) -> Column:
    """The column that `function` computes from batches of `inputs`. No other leaves the JVM."""
    _distribute_package(spark)

    def typed(rows: pa.Array) -> pa.Array:
        return pa.array(function(pa.RecordBatch.from_struct_array(rows)))

    typed.__name__ = function.__name__
    return arrow_udf(typed, result_type)(struct(*inputs))


def split_batches(batches: Batches, column: str, size: int) -> Batches:
    """The same rows in batches whose `column` holds about `size` bytes or list items."""
    for batch in batches:
        measure = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        filled = np.cumsum(measure(batch[column]).to_numpy() + ROW_OVERHEAD)
        for start, end in pairwise(run_bounds(filled // size).tolist()):
            yield batch.slice(start, end - start)


@cache
def _distribute_package(spark: SparkSession) -> None:
    """Let executors import this library, whether or not it is installed there."""
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        for name, source in _iter_source_files(files("postloom"), "postloom"):
            archive.writestr(name, source)
    path = f"{get_shared_folder(spark)}/postloom-{unique_name()}.zip"
    file_system = FileSystem(spark, path)
    file_system.create(path, packed.getvalue())
    spark.sparkContext.addPyFile(file_system.qualified(path))


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
