"""Run streaming queries that write each micro-batch exactly once, even across restarts."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from postloom.schemas import INTEGER
from postloom.session import (
    cached,
    is_local_mode,
    get_shuffle_partitions,
    temporary_settings,
)
from postloom.sources.bucket import Bucket
from postloom.sources.partitioned import PartitionedTable, get_date_partitions

# Keep per-post or per-tag state on disk in RocksDB, and checkpoint only its changelog.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. Only the first after a query starts can be a replay of an interrupted one."""

    rows: DataFrame
    stream: str
    number: int
    may_be_replay: bool

    def append_to(self, table: PartitionedTable, rows: DataFrame) -> None:
        """Append `rows` with `STREAM_LINEAGE` columns. On replay, skip rows already written."""
        micro_batch_id = lit(self.number).cast(INTEGER)
        output_df = rows.withColumns(
            {"stream": lit(self.stream), "increment": micro_batch_id}
        )
        if self.may_be_replay and table.exists():
            with cached(output_df.select(*table.schema.names)) as cached_df:
                table.append(cached_df, self.stored_part(table, cached_df))
        else:
            table.append(output_df)

    def stored_part(self, table: PartitionedTable, rows: DataFrame) -> DataFrame:
        """Read this micro-batch's earlier writes, listing only the date partitions in `rows`."""
        batch_filter = (col("stream") == self.stream) & (
            col("increment") == self.number
        )
        return table.read(get_date_partitions(rows)).filter(batch_filter)


@dataclass(frozen=True)
class StreamingTable:
    """A streaming query and a function that reads its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def when_caught_up(self) -> DataFrame:
        """Wait for a query started without an interval to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


def start(
    name: str,
    rows: DataFrame,
    write_batch: Callable[[MicroBatch], object],
    bucket: Bucket,
    interval: str | None = None,
    large_state: bool = False,
) -> StreamingQuery:
    """Start or resume a query that passes each micro-batch's new and updated rows to `write_batch`.

    With an `interval` such as '1 minute', the query runs until stopped. Without one, it processes
    the available data and terminates, which suits scheduled jobs.
    """
    spark = rows.sparkSession
    call_counter = count()

    def process_batch(df: DataFrame, micro_batch_id: int) -> None:
        write_batch(
            MicroBatch(df, name, micro_batch_id, may_be_replay=next(call_counter) == 0)
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        rows.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # A streaming query copies the session's settings when it starts.
    with temporary_settings(spark, get_stream_settings(spark, large_state)):
        return writer.start(checkpointLocation=f"{bucket.root}/_checkpoints/{name}")


def get_stream_settings(spark: SparkSession, large_state: bool) -> dict[str, str]:
    """Return the Spark settings for a stream, preserving any user-configured state store."""
    defaults = LARGE_STATE_SETTINGS if large_state else {}
    settings = {key: spark.conf.get(key, value) for key, value in defaults.items()}
    if is_local_mode(spark):
        # State partitions are never coalesced, so more than one per core only adds files.
        num_partitions = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        settings["spark.sql.shuffle.partitions"] = str(num_partitions)
    return settings
