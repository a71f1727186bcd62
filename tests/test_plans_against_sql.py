"""Test that each plan with a reference SQL query returns the same rows as that query in DuckDB."""

from importlib.resources import files

import pytest

from postloom.cli import get_plans
from postloom.plans import sql
from tests.compare import assert_same_rows, run_sql
from tests.rows import make_feed_event, make_post, write_tables

PLANS_WITH_SQL = [
    name for name in get_plans() if (files(sql) / f"{name}.sql").is_file()
]


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_sql_on_edge_case_rows(spark, odd_dir, name):
    assert_same_rows(
        get_plans()[name](spark, odd_dir), run_sql(odd_dir, sql.load_statement(name))
    )


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_sql_on_generated_tables(spark, data_dir, name):
    expected = run_sql(data_dir, sql.load_statement(name))
    assert expected.num_rows
    assert_same_rows(get_plans()[name](spark, data_dir), expected)


@pytest.mark.parametrize(
    "name",
    [
        "last_24h_activity",
        "arrival_delay",
        "trending_hashtags",
        "stream_hourly_volume",
        "stream_sliding_24h",
    ],
)
def test_matches_sql_on_extreme_timestamps(spark, tmp_path, name):
    timestamps = [
        "0001-01-03T00:30:00+19:00",
        "1582-10-10T00:00:00Z",
        "1969-12-31T23:59:59.999Z",
    ] * 5
    input_dir = write_tables(
        tmp_path,
        processed_posts=[
            make_post(tweet_id=str(n), created_at=ts) for n, ts in enumerate(timestamps)
        ],
        feed_posts=[
            make_feed_event(created_at=ts)
            for ts in [*timestamps, "9999-12-29T00:00:00Z"]
        ],
    )
    assert_same_rows(
        get_plans()[name](spark, input_dir),
        run_sql(input_dir, sql.load_statement(name)),
    )
