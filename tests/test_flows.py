"""End-to-end tests of restart, schema refresh, summary refresh and compaction on generated data."""

import pytest
from pyspark.sql.functions import substring

from postloom.functions.times import date_partition_columns
from postloom.jobs import bulk_load, resumable_load, stored_summary
from postloom.plans import loads, maintenance
from postloom.plans.sql import load_statement
from postloom.schemas import DATE_PARTITION_COLUMNS, FLAT_POST
from postloom.sources.catalog import refresh_table, table_name_for
from postloom.sources.inputs import read_batches, read_posts, read_records
from postloom.sources.partitioned import build_partitioned_writer
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def halves(spark, data_dir):
    """Split posts by batch time into those before noon and those from noon onward."""
    posts = read_posts(spark, data_dir)
    is_morning = substring("batch_datetime", 12, 2) < "12"
    return posts.filter(is_morning), posts.filter(~is_morning)


def test_restarted_load_matches_uninterrupted_load(spark, data_dir, bucket):
    def simulate_outage(_):
        raise OSError("made-up outage")

    records = read_records(spark, data_dir)
    batches = read_batches(spark, data_dir)
    with pytest.raises(OSError):
        resumable_load.run(
            records, batches, bucket, batches_per_step=9, on_stored=simulate_outage
        )
    restarted = loads.load_backlog(
        spark, data_dir, batches_per_step=99, output=bucket.root
    )
    expected = run_sql(data_dir, load_statement("load_backlog")).drop_columns("attempt")
    assert_same_rows(restarted.drop("attempt"), expected)


def test_refresh_table_merges_old_and_new_schemas(spark, halves, tmp_path):
    old_df, new_df = halves
    for df in (old_df.drop("lang"), new_df):
        writer = build_partitioned_writer(
            df.withColumns(date_partition_columns()), DATE_PARTITION_COLUMNS
        )
        writer.mode("append").save(str(tmp_path))
        table = refresh_table(
            spark, table_name_for(str(tmp_path)), str(tmp_path), DATE_PARTITION_COLUMNS
        )
    expected = new_df.unionByName(old_df.drop("lang"), allowMissingColumns=True)
    assert_same_rows(table.select(*FLAT_POST.names), expected)


def test_incremental_summary_matches_full_recompute(data_dir, halves, bucket):
    table = stored_summary.summary_table(bucket)
    for index in (0, 1, 1):
        stored_summary.apply_increment(table, halves[index], f"half {index}")
    summary = stored_summary.read_summary(table).drop("last_batch_datetime")
    assert_same_rows(summary, run_sql(data_dir, load_statement("daily_tweet_summary")))


def test_compaction_merges_files_from_two_loads(spark, data_dir, halves, bucket):
    for posts in halves:
        bulk_load.load(posts, bucket)
    report = maintenance.compact_table(spark, bucket.root)
    assert_same_rows(report.select("files_before", "files_after").distinct(), [(2, 1)])
    assert_same_rows(
        read_posts(spark, f"{bucket.root}/processed/*"), read_posts(spark, data_dir)
    )
