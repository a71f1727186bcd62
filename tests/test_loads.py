"""Tests of batch load output files, idempotency, failure handling and restarts."""

import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from postloom.jobs import (
    bulk_load,
    chained_load,
    processed_zone,
    raw_zone,
    resumable_load,
    scheduled_load,
)
from postloom.jobs.running import RetryPolicy, alongside
from postloom.plans import analytics, loads, maintenance
from postloom.schemas import FLAT_POST, NESTED_POST, TEXT, struct_of
from postloom.sources.catalog import table_name_for
from postloom.sources.partitioned import PartitionedTable
from tests.compare import assert_same_rows
from tests.rows import (
    batch_id,
    make_batches,
    get_data_file_mtimes,
    create_input_df,
    make_nested_post,
    payload,
    make_post,
    create_posts_df,
    make_raw_file,
    make_records,
    make_stored_object,
)

NO_WAIT_RETRY = RetryPolicy(wait_seconds=0)


@pytest.fixture
def landing(spark):
    """Build four batches: the first has duplicates and a bad record; only the second fails."""
    records = make_records(
        [*[payload(text="héllo")] * 4, "{"], [None], [payload()] * 2, [payload()]
    )
    batches = make_batches(
        "2026-07-04 06:00:07", "2026-07-04 12:00", "2026-07-05", "2026-07-06"
    )
    return create_input_df(spark, "landing_records", records), create_input_df(
        spark, "landing_batches", batches
    )


def make_flaky_step(num_failures: int, step=lambda *args: None):
    """Wrap `step` so the first `num_failures` calls run it and then raise OSError."""
    calls = []

    def flaky_step(*args):
        calls.append(result := step(*args))
        if len(calls) <= num_failures:
            raise OSError("made-up outage")
        return result

    return flaky_step


def test_scheduled_load_writes_outputs_idempotently(spark, landing, bucket):
    listing = create_input_df(
        spark,
        "stored_objects",
        [make_stored_object("tweets/old", 5, "2026-06-05 12:00")],
    )
    first_report = (
        scheduled_load.run(*landing, lambda: listing, bucket).sort("batch_id").collect()
    )
    assert [
        (run.status, run.tweets_uploaded, run.expired_objects) for run in first_report
    ] == [
        ("success", 4, 0),
        ("gate_failed", 0, 0),
        ("success", 2, 0),
        ("success", 1, 1),
    ]
    dataset = f"2026/07/04/tweets_060007_{batch_id(1)}"
    (parquet_file,) = get_data_file_mtimes(f"{bucket.root}/tweets/{dataset}.parquet")
    (backup_file,) = get_data_file_mtimes(f"{bucket.root}/tweets-raw/{dataset}.json")
    assert pq.read_metadata(parquet_file).row_group(0).column(0).compression == "SNAPPY"
    assert pq.read_schema(parquet_file).names == FLAT_POST.names
    assert backup_file.read_text(encoding="utf-8").count("héllo") == 4
    assert_same_rows(bucket.backups().read(), bucket.tweets().read())
    assert bucket.read_log("expired_objects").first().object_key == "tweets/old"

    # The rerun must also tolerate a failure to list objects.
    mtimes_before = get_data_file_mtimes(f"{bucket.root}/tweets")
    rerun_report = scheduled_load.run(*landing, make_flaky_step(1), bucket)
    assert_same_rows(rerun_report, [(*run[:-1], None) for run in first_report])
    assert get_data_file_mtimes(f"{bucket.root}/tweets") == mtimes_before
    assert bucket.backups().read().count() == 7
    assert bucket.violations().read().count() == 2
    summaries = bucket.keyed_table(
        "batch_summaries", struct_of(batch_id=TEXT), "batch_id"
    )
    assert summaries.read().count() == 3
    assert (
        bucket.read_log("run_metrics").count()
        == bucket.read_log("quality_reports").count()
        == 8
    )


def test_jsonl_files_are_loaded_as_batches(spark, bucket, tmp_path):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    (input_dir / "good.jsonl").write_text(f"{payload()}\n" * 3)
    (input_dir / "bad.jsonl").write_text(f"{payload()}\noops\n")
    runs = loads.scheduled_etl_run(spark, f"{input_dir}/*.jsonl", output=bucket.root)
    assert_same_rows(
        runs.select("status", "tweets_uploaded"), [("success", 3), ("gate_failed", 0)]
    )
    assert analytics.unique_users(spark, f"{bucket.root}/tweets/*").first() == (
        1,
        3,
        3.0,
    )

    bucket_glob = f"{bucket.root}/*"
    zones = maintenance.storage_stats(spark, bucket_glob).filter("zone LIKE 'tweets%'")
    assert_same_rows(
        zones.select("zone", "object_count"), [("tweets", 1), ("tweets-raw", 1)]
    )
    assert maintenance.missing_backups(spark, bucket_glob).collect() == []


def test_raw_zone_partitions_nested_posts_by_batch(landing, bucket):
    manifest = (
        raw_zone.ingest(*landing, bucket, min_valid_rate=0.9).sort("batch_id").collect()
    )
    assert [batch.tweets_count for batch in manifest] == [0, 0, 2, 1]
    (file,) = get_data_file_mtimes(
        f"{bucket.root}/{manifest[3].raw_folder}/batch_id={batch_id(4)}"
    )
    written_post = json.loads(file.read_text(encoding="utf-8"))
    assert (written_post, list(written_post)) == (make_nested_post(), NESTED_POST.names)


def test_chained_load_retries_stages_that_fail_after_writing(
    spark, landing, bucket, monkeypatch
):
    for module, stage in ((raw_zone, "ingest"), (processed_zone, "process_batches")):
        monkeypatch.setattr(module, stage, make_flaky_step(1, getattr(module, stage)))
    table = table_name_for(bucket.root)
    assert_same_rows(
        chained_load.run(*landing, bucket, table, retry=NO_WAIT_RETRY),
        [
            (batch_id(1), "success", 4, 4),
            (batch_id(2), "gate_failed", 0, 0),
            (batch_id(3), "success", 2, 2),
            (batch_id(4), "success", 1, 1),
        ],
    )
    daily_counts = spark.sql(f"SELECT month, day, count(*) FROM {table} GROUP BY ALL")
    assert_same_rows(daily_counts, [("07", "04", 4), ("07", "05", 2), ("07", "06", 1)])


def test_reprocessing_file_is_idempotent(spark, bucket):
    raw_file = make_raw_file(
        1, [make_nested_post(), make_nested_post(), make_nested_post(lang=7)]
    )
    file_copy = raw_file | {"raw_key": "raw/twin.json"}
    processed_zone.process_files(
        create_input_df(spark, "raw_files", [raw_file]), bucket
    )
    processed_zone.process_files(
        create_input_df(spark, "raw_files", [raw_file, file_copy]), bucket
    )
    assert bucket.processed().read().count() == 4
    rejected = bucket.rejected_rows(element=TEXT).read().collect()
    assert [(row.failed_fields, json.loads(row.element)) for row in rejected] == [
        ("lang", make_nested_post(lang=7))
    ] * 2


def test_raw_files_are_read_from_partition_directories(spark, bucket, tmp_path):
    partition_dir = tmp_path / "raw/year=2026/month=07/day=01"
    partition_dir.mkdir(parents=True)
    (partition_dir / f"tweets_060507_{batch_id(1)}.json").write_text(
        json.dumps([make_nested_post()], indent=2)
    )
    (partition_dir / f"tweets_120000_{batch_id(2)}.json").write_text("[{")
    report = loads.raw_file_report(spark, f"{tmp_path}/raw/*", output=bucket.root)
    assert [row.status for row in report.sort("batch_id").collect()] == [
        "success",
        "unreadable",
    ]
    assert_same_rows(
        bucket.processed().read().select(*FLAT_POST.names),
        [make_post(batch_datetime="2026-07-01 06:05:07")],
    )


def test_restart_reprocesses_only_unrecorded_batches(landing, bucket):
    def fail_on_third_batch(step_df):
        if batch_id(3) in (batch.batch_id for batch in step_df.collect()):
            raise OSError("made-up outage")

    with pytest.raises(OSError):
        resumable_load.run(
            *landing, bucket, batches_per_step=2, on_stored=fail_on_third_batch
        )
    assert bucket.processed().read().count() == 7
    # Simulate a partial commit: only one of the step's two daily partitions was written.
    shutil.rmtree(Path(bucket.root, "processed/year=2026/month=07/day=06"))
    mtimes_before = get_data_file_mtimes(bucket.processed().root)

    expected = [
        (batch_id(1), 1, "success", 4, 40),
        (batch_id(2), 1, "gate_failed", 0, 0),
        (batch_id(3), 2, "success", 2, 20),
        (batch_id(4), 2, "success", 1, 10),
    ]
    assert_same_rows(resumable_load.run(*landing, bucket), expected)
    assert_same_rows(resumable_load.run(*landing, bucket), expected)
    assert mtimes_before.items() < get_data_file_mtimes(bucket.processed().root).items()


def test_bulk_load_is_idempotent(spark, bucket):
    invalid_date_posts = [
        make_post(batch_datetime=""),
        make_post(batch_datetime="a/b:"),
    ]
    posts = create_posts_df(spark, [make_post(), make_post(), *invalid_date_posts])
    for _ in range(2):
        report = bulk_load.load_and_verify(posts, bucket)
    assert (report.status, report.row_count) == ("success", 4)
    assert_same_rows(bucket.processed().read().select(*FLAT_POST.names), posts)


def test_verified_bulk_load_scans_input_only_twice(spark, bucket):
    rows_read = spark.sparkContext.accumulator(0)

    def count_read(row):
        rows_read.add(1)
        return row

    source_rdd = spark.sparkContext.parallelize(
        [make_post(), make_post(), make_post(batch_id=batch_id(2))], 1
    )
    posts = spark.createDataFrame(source_rdd.map(count_read), FLAT_POST)
    for _ in range(2):
        rows_read.value = 0
        assert bulk_load.load_and_verify(posts, bucket).row_count == 3
        assert rows_read.value == 2 * 3


def test_empty_bulk_load_reports_no_partitions(spark, bucket):
    report = bulk_load.load_and_verify(create_posts_df(spark, []), bucket)
    assert (report.row_count, report.partitions.collect()) == (0, [])


@pytest.mark.parametrize("key", ["batch_id", "batch_datetime"])
def test_bulk_load_writes_null_key_row_but_fails_verification(spark, bucket, key):
    posts = create_posts_df(spark, [make_post(text=None), make_post(**{key: None})])
    with pytest.raises(bulk_load.VerificationError, match="^1 batches"):
        bulk_load.load_and_verify(posts, bucket)
    assert_same_rows(bucket.processed().read().select(*FLAT_POST.names), posts)


def test_bulk_load_fails_verification_on_missing_rows(spark, bucket, monkeypatch):
    monkeypatch.setattr(
        PartitionedTable,
        "append_once",
        lambda table, rows, _: table.append(rows.limit(1)),
    )
    with pytest.raises(bulk_load.VerificationError):
        bulk_load.load_and_verify(create_posts_df(spark, [make_post()] * 2), bucket)


def test_step_is_retried_three_times():
    assert NO_WAIT_RETRY.run("step", make_flaky_step(3, lambda: "done")) == "done"
    with pytest.raises(OSError):
        NO_WAIT_RETRY.run("step", make_flaky_step(4))


def test_background_step_failure_propagates(spark):
    with pytest.raises(OSError), alongside(spark, make_flaky_step(1)):
        pass
