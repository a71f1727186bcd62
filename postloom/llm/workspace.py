"""Materialise intermediate tables in the cluster's shared folder for the duration of a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from postloom.session import get_shared_folder, temporary_settings
from postloom.sources.files import staging_folder

Store = Callable[[DataFrame], DataFrame]

# A step's shuffle files are unused once its table is written, so Spark can clean them up eagerly.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materialises a DataFrame. The tables are deleted on exit.

    A materialised table survives executor loss and has a known size, so Spark can broadcast it if
    it is small, or apply skew join optimisation otherwise.
    """
    with staging_folder(spark, get_shared_folder(spark)) as folder:
        step_ids = count()
        yield lambda rows: write_step(rows, f"{folder.path}/step-{next(step_ids)}")


def write_step(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as Parquet and read them back. `path` must not exist yet."""
    with temporary_settings(rows.sparkSession, STEP_SETTINGS):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
