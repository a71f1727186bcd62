"""Helpers for the Spark session and the shared working directory that jobs use."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

MIN_TASK_BYTES = 384 * 1024
FULL_SPLIT_BYTES = 128 * 1024**2

# These settings only affect performance and housekeeping. Results are the same in any session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.buffer.pageSize": "2m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit `master` under spark-submit."""
    builder = SparkSession.builder.appName("postloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share the local filesystem."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    Only local mode falls back to a directory under the Spark SQL warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch")
    return sc.getCheckpointDir()


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the data survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the actions inside the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_parallelism(rows: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a newly read, medium-sized table before expensive per-row processing.

    Such a table has too few row groups to use all cores. Tables that are very small, or already
    large enough to saturate the cluster, aren't shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(rows._jdf.queryExecution().analyzed().stats().sizeInBytes())
    if not 2 * MIN_TASK_BYTES <= size_bytes <= parallelism * FULL_SPLIT_BYTES:
        return rows
    return rows.repartition(min(parallelism, size_bytes // MIN_TASK_BYTES), unique_key)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` inside the block and restore the previous configuration on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
