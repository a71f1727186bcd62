"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from postloom.cli import get_plans
from postloom.functions.times import date_partition_columns
from postloom.models import sentiment
from postloom.plans import maintenance, sql, streams
from postloom.schemas import STREAM_LINEAGE
from postloom.sources.inputs import stream_table
from postloom.streaming import feed, landing, runner, scoring
from tests.compare import assert_same_rows, table_to_dicts, run_sql
from tests.odd_tables import BATCHES, FEED_EVENTS, EDGE_CASE_TABLES, RECORDS
from tests.rows import (
    make_feed_event,
    make_post,
    create_posts_df,
    parse_utc,
    write_tables,
)

SOURCES = {
    "stream_batch_gate": "raw_files",
    "stream_hourly_volume": "feed_posts",
    "stream_sliding_24h": "feed_posts",
    "stream_latest_posts": "feed_posts",
    "stream_daily_top_hashtags": "feed_posts",
}


@pytest.fixture
def run_roughly(spark, bucket, tmp_path, monkeypatch):
    """Run a plan on two batches of shuffled rows, fail after writing the second, then restart."""

    def start_with_failure(name, stream_df, write_batch, *args, **kwargs):
        def write_then_fail(micro_batch):
            write_batch(micro_batch)
            raise OSError("made-up outage")

        return runner.start(name, stream_df, write_then_fail, *args, **kwargs)

    def run(plan, table: str):
        rows = random.Random(3).sample(
            EDGE_CASE_TABLES[table], len(EDGE_CASE_TABLES[table])
        )
        input_dir = write_tables(
            tmp_path / "inbox", landing_batches=BATCHES, **{table: rows[::2]}
        )
        plan(spark, input_dir, output=bucket.root)
        write_tables(Path(input_dir), **{table: rows[1::2]})
        with monkeypatch.context() as patch:
            for module in (feed, landing, scoring):
                patch.setattr(module, "start", start_with_failure)
            with pytest.raises(StreamingQueryException, match="made-up outage"):
                plan(spark, input_dir, output=bucket.root)
        return plan(spark, input_dir, output=bucket.root)

    return run


@pytest.mark.parametrize("name", SOURCES)
def test_stream_matches_sql_after_restart(run_roughly, odd_dir, name):
    result_df = run_roughly(get_plans()[name], SOURCES[name])
    assert_same_rows(result_df, run_sql(odd_dir, sql.load_statement(name)))


def test_each_record_is_stored_or_quarantined_once(run_roughly, odd_dir, bucket):
    stored_df = run_roughly(streams.stream_ingest, "landing_records")
    assert_same_rows(stored_df, run_sql(odd_dir, sql.load_statement("stream_ingest")))
    stored_ids = {row.record_id for row in stored_df.collect()}
    quarantine_df = landing.get_rejected_records_table(bucket).read()
    assert_same_rows(
        quarantine_df.filter("size(reasons) > 0").select(
            "record_id", "batch_id", "payload"
        ),
        [record for record in RECORDS if record["record_id"] not in stored_ids],
    )


def test_dedup_emits_one_input_event_per_id(run_roughly):
    deduped_rows = table_to_dicts(run_roughly(streams.stream_dedup, "feed_posts"))
    assert sorted(row["id"] for row in deduped_rows) == sorted(
        {row["id"] for row in FEED_EVENTS} - {None}
    )
    flat_events = [
        {"like_count": None, **row, **(row["public_metrics"] or {})}
        for row in FEED_EVENTS
    ]
    assert all(
        any(row.items() <= event.items() for event in flat_events)
        for row in deduped_rows
    )


def test_each_incoming_post_is_scored_or_quarantined_once(
    spark, run_roughly, odd_dir, bucket
):
    training_rows = [
        (text, "train", label)
        for text, label in (("hello", "positive"), ("no", "negative"))
    ]
    model_path = f"{bucket.root}/model"
    sentiment.train(
        spark.createDataFrame(training_rows * 9, ["text", "split", "label"]), model_path
    )
    scored_df = run_roughly(
        partial(streams.score_arriving_posts, model=model_path), "staged_posts"
    )
    valid_posts_sql = """
        SELECT tweet_id, text, count(*) AS sightings FROM {{checked_flat_rows}}
        WHERE is_valid GROUP BY ALL
    """
    assert_same_rows(
        scored_df.drop("sentiment"),
        run_sql(odd_dir, sql.expand_placeholders(valid_posts_sql)),
    )
    assert {row.sentiment for row in scored_df.filter("text = 'hello'").collect()} == {
        "positive"
    }
    scored_count = sum(row.sightings for row in scored_df.collect())
    quarantined_count = scoring.get_unscored_posts_table(bucket).read().count()
    assert scored_count + quarantined_count == len(EDGE_CASE_TABLES["staged_posts"])


def test_replay_after_compaction_is_idempotent_and_prunes_partitions(spark, bucket):
    table = bucket.processed(**STREAM_LINEAGE)
    posts = [make_post(batch_datetime=f"2026-07-0{day} 00:00:00") for day in (1, 1, 2)]
    batch_dfs = [
        create_posts_df(spark, [row]).withColumns(date_partition_columns())
        for row in posts
    ]
    for batch_number, df in enumerate(batch_dfs):
        runner.MicroBatch(df, "one", batch_number, may_be_replay=False).append_to(
            table, df
        )
    report_df = maintenance.compact_table(spark, bucket.root)
    assert_same_rows(report_df.drop("year", "month"), [("01", 2, 1), ("02", 1, 1)])

    for stream_id, expected_count in (("one", 3), ("another", 4)):
        replay = runner.MicroBatch(batch_dfs[2], stream_id, 2, may_be_replay=True)
        (file,) = replay.stored_part(table, batch_dfs[2]).inputFiles()
        replay.append_to(table, batch_dfs[2])
        assert "/day=02/" in file and table.read().count() == expected_count


def test_running_stream_accepts_and_deduplicates_late_events(spark, bucket, tmp_path):
    input_dir = write_tables(tmp_path / "inbox", feed_posts=[make_feed_event(id="1")])
    events_df = stream_table(spark, input_dir, "feed_posts")
    stream = feed.first_deliveries(events_df, bucket, interval="100 milliseconds")
    try:
        stream.query.processAllAvailable()
        late_events = [
            make_feed_event(id=tweet_id, received_at=parse_utc("2020-01-01"))
            for tweet_id in "122"
        ]
        write_tables(Path(input_dir), feed_posts=late_events)
        stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    assert_same_rows(
        stream.read().select("id", "received_at"),
        [("1", parse_utc("2026-06-20 10:05")), ("2", parse_utc("2020-01-01"))],
    )
