"""Builders for small test inputs. All names, IDs and texts are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from postloom.schemas import COUNT_COLUMNS, INPUT_TABLES

# Sentinel: pass it as a field value to `payload` to omit that key.
ABSENT = object()


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def batch_id(number: int) -> str:
    return f"{number:032x}"


def make_post(**overrides) -> dict:
    """Build a valid flattened post, with optional field overrides."""
    return {
        "tweet_id": "1000000001",
        "username": "ann",
        "user_id": "1",
        "text": "hello",
        **metrics(),
        "hashtags": "a,b",
        "lang": "en",
        "created_at": "2026-06-20T10:00:00.000Z",
        "batch_id": batch_id(1),
        "batch_datetime": "2026-06-20 12:00:00",
    } | overrides


def metrics(*counts, **overrides) -> dict:
    return _drop_absent_fields(
        dict(zip(COUNT_COLUMNS, counts or (10, 4, 2, 1))) | overrides
    )


def make_nested_post(**overrides) -> dict:
    """Build a valid post in the nested source schema, with optional field overrides."""
    defaults = {
        "id": "1000000001",
        "text": "hello",
        "created_at": "2026-06-20T10:00:00.000Z",
        "author_id": "1",
        "username": "ann",
        "lang": "en",
        "public_metrics": metrics(),
        "hashtags": ["a", "b"],
    }
    return _drop_absent_fields(defaults | overrides)


def payload(**overrides) -> str:
    return json.dumps(make_nested_post(**overrides))


def make_feed_event(**overrides) -> dict:
    """Build a valid feed event, with optional field overrides."""
    return make_nested_post(
        **{"received_at": parse_utc("2026-06-20 10:05")} | overrides
    )


def make_records(*batches: Iterable[str | None]) -> list[dict]:
    """Build landing records from batches of payloads, numbering records and batches from 1."""
    payloads = [
        (batch_id(n), text)
        for n, texts in enumerate(batches, start=1)
        for text in texts
    ]
    return [
        {"record_id": record_id, "batch_id": batch, "payload": text}
        for record_id, (batch, text) in enumerate(payloads, start=1)
    ]


def make_batches(*start_times: str) -> list[dict]:
    """Build one batch row per UTC start time, numbered from 1."""
    return [
        {"batch_id": batch_id(n), "started_at": parse_utc(start)}
        for n, start in enumerate(start_times, 1)
    ]


def make_raw_file(number: int, body: str | list, **overrides) -> dict:
    return {
        "raw_key": f"raw/{number}.json",
        "batch_id": batch_id(number),
        "batch_datetime": "2026-07-01 06:00:00",
        "body": body if isinstance(body, str) else json.dumps(body, indent=2),
    } | overrides


def make_stored_object(
    key: str, size_bytes: int = 10, last_modified: str = "2026-07-01"
) -> dict:
    return {
        "object_key": key,
        "size_bytes": size_bytes,
        "last_modified": parse_utc(last_modified),
    }


def create_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name]))


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from `rows` using the schema of the input table `table_name`."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def create_posts_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_input_df(spark, "processed_posts", rows)


def write_tables(base_dir: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each given input table and return the base directory."""
    for table_name, rows in tables.items():
        table_dir = base_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(table_name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(base_dir)


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Iterable
) -> list:
    """Evaluate `expression` over `values`, which are exposed as the column `value`."""
    df = spark.createDataFrame(pa.table({"value": list(values)}))
    return df.select(expression).toArrow().column(0).to_pylist()


def get_data_file_mtimes(base_dir: str | Path) -> dict[Path, int]:
    """Map each data file under `base_dir` to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in Path(base_dir).rglob("part-*")}


def _drop_absent_fields(fields: dict) -> dict:
    return {key: value for key, value in fields.items() if value is not ABSENT}
