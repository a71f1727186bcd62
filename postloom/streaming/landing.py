"""Streaming ingestion of records and raw files, using the same rules as batch ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, DoubleType

from postloom.functions.columns import alias_columns
from postloom.functions.times import batch_partition_columns
from postloom.jobs import ownership
from postloom.jobs.admission import add_batch_time_columns
from postloom.jobs.running import alongside
from postloom.operators.documents import DOCUMENT, explode_arrays
from postloom.operators.reshape import to_stored_rows
from postloom.quality import flat_posts, gate, raw_posts
from postloom.quality.rules import OUTCOMES
from postloom.schemas import (
    BATCH_METADATA_COLUMNS,
    DATE_PARTITION_COLUMNS,
    INTEGER,
    NESTED_POST,
    STREAM_LINEAGE,
    TEXT,
    struct_of,
)
from postloom.session import cached, repartition_for_parallelism
from postloom.sources.bucket import Bucket
from postloom.sources.partitioned import PartitionedTable
from postloom.streaming.runner import MicroBatch, StreamingTable, start

REJECTED_RECORD_SCHEMA = struct_of(
    record_id=INTEGER,
    batch_id=TEXT,
    payload=TEXT,
    reasons=ArrayType(TEXT),
    **STREAM_LINEAGE,
)
GATE_DECISION_SCHEMA = struct_of(
    raw_key=TEXT,
    total_tweets=INTEGER,
    valid_tweets=INTEGER,
    valid_rate=DoubleType(),
    passed=BooleanType(),
    **STREAM_LINEAGE,
)


def get_rejected_records_table(bucket: Bucket) -> PartitionedTable:
    """Return the quarantine table of rejected records, with their full payloads and reasons."""
    return bucket.dated_table("quarantine/records", REJECTED_RECORD_SCHEMA)


def gate_decisions(bucket: Bucket) -> PartitionedTable:
    """Return the table that logs the quality gate decision for each raw file."""
    return bucket.dated_table("logs/gate_decisions", GATE_DECISION_SCHEMA)


def ingest_records(
    records: DataFrame, batches: DataFrame, bucket: Bucket, interval: str | None = None
) -> StreamingTable:
    """Flatten and write valid records whose batch is in `batches`, and quarantine the rest."""
    table = bucket.processed(record_id=INTEGER, **STREAM_LINEAGE)

    def write_batch(increment: MicroBatch) -> None:
        with cached(_validate_records(increment.rows, batches)) as validated_df:
            rejected_df = validated_df.filter("reasons IS NOT NULL")
            quarantine = get_rejected_records_table(bucket)
            with alongside(
                bucket.spark, lambda: increment.append_to(quarantine, rejected_df)
            ):
                _store_posts(
                    increment, validated_df.filter("reasons IS NULL"), table, bucket
                )

    return StreamingTable(
        start("records", records, write_batch, bucket, interval), table.read
    )


def ingest_files_with_quality_gate(
    files: DataFrame,
    bucket: Bucket,
    min_valid_rate: float = gate.MIN_VALID_RATE,
    interval: str | None = None,
) -> StreamingTable:
    """Write the valid posts of each raw file that passes the quality gate, and log every decision.

    The returned table holds each file's decision and its `stored_rows` count.
    """
    table = bucket.processed(raw_key=TEXT, **STREAM_LINEAGE)
    decision_log = gate_decisions(bucket)

    def write_batch(increment: MicroBatch) -> None:
        input_df = repartition_for_parallelism(increment.rows, "raw_key").withColumns(
            batch_partition_columns()
        )
        parsed_df = explode_arrays(input_df, "body", NESTED_POST.names)
        posts_df = raw_posts.check_parsed(parsed_df).drop(DOCUMENT, "faults")
        with cached(posts_df) as validated_df, cached(
            _evaluate_quality_gate(validated_df, min_valid_rate)
        ) as decisions_df:
            increment.append_to(decision_log, decisions_df)
            valid_df = raw_posts.valid_posts(
                validated_df, "raw_key", *BATCH_METADATA_COLUMNS
            )
            accepted_df = valid_df.join(
                decisions_df.filter("passed"), "raw_key", "left_semi"
            )
            _store_posts(increment, to_stored_rows(accepted_df), table, bucket)

    def read_decisions() -> DataFrame:
        row_counts_df = (
            table.read().groupBy("raw_key").agg(count("*").alias("stored_rows"))
        )
        decisions_df = decision_log.read().drop(
            *STREAM_LINEAGE, *DATE_PARTITION_COLUMNS
        )
        return decisions_df.join(row_counts_df, "raw_key", "left").fillna(
            0, "stored_rows"
        )

    return StreamingTable(
        start("raw_files", files, write_batch, bucket, interval), read_decisions
    )


def _store_posts(
    increment: MicroBatch, rows: DataFrame, table: PartitionedTable, bucket: Bucket
) -> None:
    """Append `rows`, skipping batches already written by another job or stream."""
    increment.append_to(
        table, ownership.claim_batches(rows, bucket, f"stream of {increment.stream}")
    )


def _validate_records(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Flatten and validate records. `reasons` is null if the raw, batch and flat checks pass."""
    input_df = repartition_for_parallelism(records, "record_id").join(
        add_batch_time_columns(batches), "batch_id", "left"
    )
    parsed_df = raw_posts.check_records(input_df).drop("is_valid")
    flat_df = flat_posts.check_rows(to_stored_rows(parsed_df))
    raw_errors = transform(
        "faults", lambda err: concat_ws(": ", err.path, err.error_message)
    )
    reasons = (
        when(array_size("faults") > 0, raw_errors)
        .when(isnull("batch_datetime"), lit(["batch_id: Must be a listed batch"]))
        .when(
            ~col("is_valid"), array(concat("failed_fields", lit(": Can't be stored")))
        )
    )
    validated_df = flat_df.withColumn("reasons", reasons).drop("faults", OUTCOMES)
    return validated_df.withColumn(
        "payload", when(isnotnull("reasons"), col("payload"))
    )


def _evaluate_quality_gate(posts: DataFrame, min_valid_rate: float) -> DataFrame:
    counts = alias_columns(
        total_tweets=count("element_index"), valid_tweets=count_if("is_valid")
    )
    return gate.with_gate_decision(
        posts.groupBy("raw_key", *DATE_PARTITION_COLUMNS).agg(*counts), min_valid_rate
    )
