"""Tests that exports use standard CSV and JSON and round-trip arbitrary text losslessly."""

import json
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest

from postloom.schemas import NESTED_POST
from postloom.sources.outputs import read_json, write_csv, write_json
from tests.compare import assert_same_rows
from tests.rows import get_data_file_mtimes, make_nested_post, create_posts_df

# Characters that commonly cause parsing errors, used to generate test strings.
SPECIAL_CHARACTERS = "a\"\\,#'\r\n\t \0\x1a\x85\u2028\ufeff\uffff😀"


@pytest.mark.parametrize("write", [write_csv, write_json])
def test_round_trip_preserves_arbitrary_text(spark, tmp_path, write):
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(SPECIAL_CHARACTERS, repeat=length)
    ]
    columns = {
        name: [*texts, name, "null", None, "x" * 2_000_000]
        for name in ("first", "last")
    }
    df = spark.createDataFrame(pa.table(columns))
    assert_same_rows(write(df, f"{tmp_path}/export"), df)


def test_writes_standard_csv_and_json(spark, tmp_path):
    df = spark.sql(
        """SELECT 'é, "x"\\\\' AS text, bigint(NULL) AS likes, ' a ' AS tag"""
    )
    write_csv(df, f"{tmp_path}/csv")
    write_json(df, f"{tmp_path}/json")
    assert [
        path.read_text(encoding="utf-8")
        for path in sorted(get_data_file_mtimes(tmp_path))
    ] == [
        'text,likes,tag\n"é, ""x""\\",, a \n',
        '{"text":"é, \\"x\\"\\\\","likes":null,"tag":" a "}\n',
    ]


def test_empty_csv_export_writes_no_file(spark, tmp_path):
    assert write_csv(create_posts_df(spark, []), f"{tmp_path}/csv").collect() == []
    assert not Path(tmp_path, "csv").exists()


def test_reads_multiline_json_array_with_schema(spark, tmp_path):
    (tmp_path / "posts.json").write_text(json.dumps([make_nested_post()] * 2, indent=2))
    assert_same_rows(
        read_json(spark, str(tmp_path), NESTED_POST, arrays=True),
        [make_nested_post()] * 2,
    )
