"""Load batches with checkpointing so that an interrupted run can resume.

Batches are loaded in steps, oldest first, and a step is checkpointed only after its rows are
written. A restart skips checkpointed batches and reprocesses the rest, appending only missing rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import IntegerType

from postloom.functions.columns import alias_columns
from postloom.functions.engagement import total
from postloom.jobs import ownership
from postloom.jobs.admission import (
    admit,
    load_status,
    add_batch_time_columns,
    storable_rows,
)
from postloom.quality.gate import MIN_VALID_RATE
from postloom.schemas import BATCH_LOCATION_COLUMNS, TEXT, struct_of
from postloom.session import reliable_checkpoint
from postloom.sources.bucket import Bucket
from postloom.sources.files import FileSystem, unique_name
from postloom.sources.versioned import KeyedTable

CHECKPOINT_SCHEMA = struct_of(batch_id=TEXT, attempt=IntegerType(), status=TEXT)

# A week of six-hourly batches.
BATCHES_PER_STEP = 28


def checkpoint_table(bucket: Bucket) -> KeyedTable:
    """Return the table of finished batches (loaded or failed) and their attempt numbers."""
    return bucket.keyed_table("finished_batches", CHECKPOINT_SCHEMA, "batch_id")


def run(
    records: DataFrame,
    batches: DataFrame,
    bucket: Bucket,
    min_valid_rate: float = MIN_VALID_RATE,
    batches_per_step: int = BATCHES_PER_STEP,
    on_stored: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Load the pending batches and return `get_load_progress` for all of `batches`.

    `on_stored` is called with each step's batches after their rows are written, for example to
    notify downstream systems. If it raises, the load stops and the next attempt reruns that step.
    """
    checkpoints = checkpoint_table(bucket)
    attempt = _begin_attempt(checkpoints)
    pending = reliable_checkpoint(
        batches.join(checkpoints.read(), "batch_id", "left_anti")
    )
    sorted_batches = pending.orderBy("started_at", "batch_id")
    for offset in range(0, pending.count(), batches_per_step):
        # Collect the step's few IDs so predicate pushdown can skip other batches' row groups.
        batch_ids = [
            row.batch_id
            for row in sorted_batches.offset(offset).limit(batches_per_step).collect()
        ]
        in_step = col("batch_id").isin(batch_ids)
        step_batches = batches.filter(in_step)
        outcomes = _load_step(
            records.filter(in_step), step_batches, bucket, min_valid_rate
        )
        if on_stored:
            on_stored(step_batches)
        checkpoints.upsert(outcomes.withColumn("attempt", lit(attempt)))
    return get_load_progress(batches, bucket)


def get_load_progress(batches: DataFrame, bucket: Bucket) -> DataFrame:
    """Return the finished `batches` with row and like totals. Unrelated partitions are not read."""
    aggregations = alias_columns(
        stored_rows=count("*"), stored_likes=total("like_count")
    )
    rows = bucket.processed().rows_from(
        add_batch_time_columns(batches).select(*BATCH_LOCATION_COLUMNS)
    )
    finished = checkpoint_table(bucket).read().join(batches, "batch_id", "left_semi")
    return finished.join(
        rows.groupBy("batch_id").agg(*aggregations), "batch_id", "left"
    ).fillna(0)


def _begin_attempt(checkpoints: KeyedTable) -> int:
    """Write a marker file for this attempt and return its 1-based attempt number."""
    fs = FileSystem(checkpoints.spark, checkpoints.root)
    fs.create_text(f"{checkpoints.root}/_attempts/{unique_name()}.started", "")
    return len(fs.glob(f"{checkpoints.root}/_attempts/*.started"))


def _load_step(
    records: DataFrame, batches: DataFrame, bucket: Bucket, min_valid_rate: float
) -> DataFrame:
    table = bucket.processed()
    with (
        admit(records, batches, bucket, min_valid_rate) as gate_result,
        storable_rows(gate_result, bucket) as rows,
    ):
        table.append_once(
            ownership.claim_batches(rows, bucket, ownership.LANDING),
            gate_result.locations(),
        )
    stored_counts = table.rows_from(gate_result.locations()).groupBy("batch_id").count()
    reports = gate_result.reports.join(stored_counts, "batch_id", "left")
    return reports.select("batch_id", load_status("count").alias("status"))
