"""Edge-case tests: extreme counts, unusual number formats, parser limits and period boundaries."""

import pytest

from postloom.cli import get_plans
from postloom.functions import times
from postloom.jobs import views
from postloom.operators import documents, volume
from postloom.plans import analytics, publishing
from postloom.quality import raw_posts
from tests.compare import assert_same_rows
from tests.odd_tables import TIMESTAMPS
from tests.rows import (
    make_batches,
    create_input_df,
    metrics,
    payload,
    make_post,
    create_posts_df,
    make_records,
    parse_utc,
    write_tables,
)

MAX_INT64 = 2**63 - 1


@pytest.fixture(scope="module")
def huge_dir(tmp_path_factory):
    rows = [
        make_post(**metrics(*[MAX_INT64] * 4)),
        make_post(),
        make_post(username="bob", lang="de"),
    ]
    base_dir = tmp_path_factory.mktemp("huge")
    return write_tables(
        base_dir, processed_posts=rows, landing_batches=make_batches("2026-07-04")
    )


@pytest.mark.parametrize(
    "name",
    """
    daily_summary_decimal language_trends volume_by_day last_24h_activity engagement_by_language
    engagement_distribution top_tweets user_performance user_stats batch_summary refresh_dashboards
    hashtag_set_performance hashtag_set_engagement top_hashtag_sets load_partitioned_table
    """.split(),
)
def test_reports_handle_max_int64_counts(spark, huge_dir, name):
    assert get_plans()[name](spark, huge_dir).collect()


def test_overflowing_sums_saturate_and_other_sums_stay_exact(spark, huge_dir):
    expected = [("en", MAX_INT64, MAX_INT64), ("de", 10, 17)]
    view_df = publishing.query(spark, huge_dir, sql="SELECT * FROM daily_tweet_summary")
    for summary_df in (analytics.daily_tweet_summary(spark, huge_dir), view_df):
        assert_same_rows(
            summary_df.select("lang", "total_likes", "total_engagement"), expected
        )
    assert analytics.top_users(spark, huge_dir).first().username == "ann"


def test_both_json_parsers_enforce_documented_limits(spark):
    def make_payload_with_field(key: str, value: str) -> str:
        return f'{payload()[:-1]}, "{key}": {value}}}'

    payloads = [
        *(
            make_payload_with_field("deep", "[" * (depth - 1) + "]" * (depth - 1))
            for depth in (998, 999)
        ),
        *(make_payload_with_field("k" * length, "0") for length in (50_000, 50_001)),
        *(make_payload_with_field("long", "1" * digits) for digits in (1000, 1001)),
    ]
    landing_df = create_input_df(spark, "landing_records", make_records(payloads))
    valid_df = raw_posts.check_records(landing_df).filter("is_valid")
    for parsed_df in (valid_df, documents.parse_objects(landing_df, "payload")):
        assert_same_rows(parsed_df.select("record_id"), [(1,), (3,), (5,)])


def test_periods_are_start_inclusive_and_end_exclusive(spark):
    timestamps = """
        2026-07-02T12:00:00Z 2026-07-02T11:59:59.999Z 2026-07-01T12:00:00Z 2026-07-01T13:59:59+02:00
        2026-06-25T12:00:00Z 2026-06-25T11:59:59Z 2026-06-01T13:00:00-23:00 2026-06-02T11:59:59Z
        unreadable
    """
    posts_df = create_posts_df(
        spark, [make_post(created_at=timestamp) for timestamp in timestamps.split()]
    )
    assert volume.period_counts(posts_df, parse_utc("2026-07-02 12:00")).first() == (
        2,
        4,
        6,
        9,
    )


def test_sql_timestamp_parsing_matches_dataframe_api(spark):
    posts_df = create_posts_df(
        spark, [make_post(created_at=timestamp) for timestamp in TIMESTAMPS]
    )
    views.prepare_session(posts_df)
    micros_expr = "unix_micros(from_iso8601_timestamp(created_at))"
    sql_df = spark.sql(f"SELECT created_at, {micros_expr} FROM posts")
    parsed_df = posts_df.select("created_at", times.instant().alias("made"))
    assert_same_rows(sql_df, parsed_df.selectExpr("created_at", "unix_micros(made)"))
