"""Compare tables as multisets of rows, whichever engine or plain Python made them."""

from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """The result of DuckDB `sql` over the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def table_to_dicts(table: DataFrame | pa.Table) -> list[dict]:
    """The rows as dictionaries, with timestamps in UTC."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable
) -> None:
    """The same rows as often, in any order. Plain rows give their values in column order."""
    if isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    if isinstance(expected, DataFrame | pa.Table):
        expected = table_to_dicts(expected)
    found = Counter(map(_to_hashable, table_to_dicts(actual)))
    wanted = Counter(map(_to_hashable, expected))
    surplus, lacking = found - wanted, wanted - found
    assert not (surplus or lacking), (
        f"{surplus.total()} unexpected rows, such as {sorted(surplus, key=repr)[:3]}; "
        f"{lacking.total()} missing rows, such as {sorted(lacking, key=repr)[:3]}"
    )


def _to_hashable(value):
    if isinstance(value, dict):
        return _to_hashable(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    if isinstance(value, float):
        return float(f"{value:.14g}")
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value
