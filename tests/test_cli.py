"""Tests for the CLI and its Spark session configuration."""

from types import SimpleNamespace

import pytest

from postloom import cli
from postloom.jobs import stored_summary
from postloom.plans import analytics
from postloom.session import CHECKPOINT_DIR_KEY, get_shared_folder, temporary_settings
from postloom.sources.files import output_folder
from postloom.streaming import runner
from tests.compare import assert_same_rows
from tests.odd_tables import POSTS


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main(args)


def test_help_describes_every_plan(run, capsys):
    with pytest.raises(SystemExit):
        run("--help")
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and plan.__doc__ for name, plan in cli.get_plans().items()
    )


def test_parses_typed_options_and_saves_result(spark, run, odd_dir, tmp_path):
    options = ["--now", "2026-06-07T02:00+02:00", "--keep-days", "1", "--format", "csv"]
    run("expired_objects_dry_run", odd_dir, *options, "--save", f"{tmp_path}/out")
    assert spark.read.csv(f"{tmp_path}/out", header=True).count() == 3


def test_custom_sql_can_query_posts_and_views(run, data_dir, capsys):
    sql = """
        SELECT count(*) BETWEEN 1 AND (SELECT sum(tweet_count) FROM language_trends) - 1 AS some
        FROM posts
        WHERE from_iso8601_timestamp(created_at) >= (
            SELECT max(from_iso8601_timestamp(created_at)) - INTERVAL '24' HOUR FROM posts
        )
    """
    run("query", data_dir, "--sql", sql)
    assert "|true|" in capsys.readouterr().out


def test_reports_and_maintenance_jobs_run_on_loaded_table(spark, run, odd_dir, bucket):
    run("load_partitioned_table", odd_dir, "--output", bucket.root)
    processed_glob = f"{bucket.root}/processed/*"
    for _ in range(2):
        run(
            "update_daily_summary",
            processed_glob,
            "--increment",
            "all",
            "--output",
            bucket.root,
        )
    summary_df = stored_summary.read_summary(stored_summary.summary_table(bucket))
    expected_df = analytics.daily_tweet_summary(spark, odd_dir)
    assert_same_rows(summary_df.drop("last_batch_datetime"), expected_df)
    assert (
        analytics.unique_users(spark, f"{processed_glob}/month=07").first().total_tweets
        == 3
    )

    run("refresh_catalog", bucket.root, "--table", "loaded_posts")
    assert spark.table("loaded_posts").count() == len(POSTS)

    run("compact_table", bucket.root)
    run("publish_analytics_views", processed_glob, "--database", "over_loads")
    assert all("-compacted/" in file for file in bucket.processed().read().inputFiles())
    assert_same_rows(spark.table("over_loads.daily_tweet_summary"), expected_df)


def test_jobs_write_to_shared_folder(spark):
    assert output_folder(spark).startswith(spark.conf.get(CHECKPOINT_DIR_KEY))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_stream_settings_respect_user_overrides_and_do_not_persist(spark):
    store_key, changelog_key = runner.LARGE_STATE_SETTINGS
    partitions_key = "spark.sql.shuffle.partitions"
    with temporary_settings(spark, {store_key: "own.Store", partitions_key: "5000"}):
        settings = runner.get_stream_settings(spark, large_state=True)
    parallelism = str(spark.sparkContext.defaultParallelism)
    assert settings == {
        store_key: "own.Store",
        changelog_key: "true",
        partitions_key: parallelism,
    }
    assert (spark.conf.get(store_key, None), spark.conf.get(partitions_key)) == (
        None,
        "8",
    )
