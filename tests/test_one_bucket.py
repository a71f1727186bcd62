"""Integration tests for jobs sharing a bucket: each batch is stored once and issues are reported."""

from pathlib import Path
from time import perf_counter

import pytest
from pyspark.sql.functions import lit

from postloom.jobs import audit, backups, views
from postloom.jobs.bulk_load import VerificationError
from postloom.plans import loads, maintenance, publishing
from postloom.schemas import FLAT_POST
from postloom.sources.dated_folders import (
    ConflictError,
    DatedFolders,
    batch_dataset_name,
)
from postloom.sources.inputs import read_posts
from tests.compare import assert_same_rows
from tests.odd_tables import POSTS
from tests.rows import (
    batch_id,
    make_batches,
    get_data_file_mtimes,
    metrics,
    make_nested_post,
    payload,
    make_post,
    create_posts_df,
    make_raw_file,
    make_records,
    write_tables,
)

BATCHES = make_batches("2026-07-04 06:00", "2026-07-04 12:00", "2026-07-05")
RECORDS = make_records(
    [*[payload()] * 4, "{"], [None], [payload(public_metrics=metrics(0, 0, 0, 0))]
)
EXPECTED_POSTS = [
    *[make_post(batch_datetime="2026-07-04 06:00:00")] * 4,
    make_post(
        batch_id=batch_id(3),
        batch_datetime="2026-07-05 00:00:00",
        **metrics(0, 0, 0, 0),
    ),
]


@pytest.fixture
def inbox(tmp_path):
    return write_tables(
        tmp_path / "inbox", landing_records=RECORDS, landing_batches=BATCHES
    )


@pytest.fixture
def last_batch(tmp_path):
    return write_tables(
        tmp_path / "last", landing_records=RECORDS, landing_batches=BATCHES[2:]
    )


@pytest.mark.parametrize("order", [1, -1])
def test_backlog_and_audited_loads_store_each_record_once(spark, inbox, bucket, order):
    for load in (loads.load_backlog, loads.audited_load)[::order]:
        load(spark, inbox, output=bucket.root)
    assert_same_rows(bucket.processed().read().select(*FLAT_POST.names), EXPECTED_POSTS)
    assert_same_rows(
        audit.warnings_table(bucket).read().select("batch_id", "stage", "kind"),
        [
            *[(batch_id(1), "raw", "duplicate")] * 3,
            (batch_id(3), "flat", "zero_engagement"),
        ],
    )


def test_processing_resumes_from_ingested_raw_zone(spark, inbox, last_batch, bucket):
    loads.ingest_raw_zone(spark, inbox, output=bucket.root)
    first_day_glob = f"{bucket.root}/raw/year=2026/month=07/day=04/*"
    loads.process_raw_zone(spark, first_day_glob, output=bucket.root)
    gaps_df = maintenance.missing_backups(spark, f"{bucket.root}/*")
    assert_same_rows(
        gaps_df, [("processed", batch_id(3), "missing_parquet", None, None)]
    )

    progress_df = loads.load_backlog(spark, last_batch, output=bucket.root)
    assert [
        "/day=05/" in file for file in progress_df.inputFiles() if "/processed/" in file
    ] == [True]
    Path(bucket.root, "raw/notes.txt").write_text("no posts")
    report_df = loads.raw_file_report(spark, f"{bucket.root}/raw/*", output=bucket.root)
    assert sorted(row.status for row in report_df.collect()) == [
        "success",
        "success",
        "unreadable",
    ]
    assert_same_rows(bucket.processed().read().select(*FLAT_POST.names), EXPECTED_POSTS)
    assert maintenance.missing_backups(spark, f"{bucket.root}/*").collect() == []


@pytest.mark.parametrize(
    ("load", "stored"), [(loads.process_raw_zone, 2), (loads.ingest_process_catalog, 5)]
)
def test_parsed_posts_are_cached_before_audit_logging(
    spark, inbox, bucket, monkeypatch, load, stored
):
    raw_files = [
        make_raw_file(
            1, [make_nested_post(), make_nested_post(), make_nested_post(text=None)]
        ),
        make_raw_file(2, []),
    ]
    write_tables(Path(inbox), raw_files=raw_files)
    cache_loaded_flags = []
    original_log = audit.log_engagement_warnings

    def log_spy(validated_df, *args):
        plan = validated_df.select("*")._jdf.queryExecution().withCachedData()
        cache = plan.collectLeaves().head().cacheBuilder()
        cache_loaded_flags.append(cache.isCachedColumnBuffersLoaded())
        original_log(validated_df, *args)

    monkeypatch.setattr(audit, "log_engagement_warnings", log_spy)
    assert load(spark, inbox, output=bucket.root).count() == stored
    assert cache_loaded_flags == [True]


def test_views_share_file_listing_refreshed_after_each_load(
    spark, inbox, bucket, monkeypatch
):
    # The raw file appends to the existing day partition; the landing records add new partitions.
    historical_post = make_post(
        batch_id=batch_id(7), batch_datetime="2026-07-01 00:00:00", lang=None
    )
    raw_files = [make_raw_file(8, [make_nested_post()])]
    write_tables(
        Path(inbox), processed_posts=[historical_post] * 2, raw_files=raw_files
    )
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    files_listed_by_views = []
    original_check_views = views.check_views

    def check_views_spy(*args):
        count_before = files_discovered.getCount()
        result_df = original_check_views(*args)
        result_df.collect()
        files_listed_by_views.append(files_discovered.getCount() - count_before)
        return result_df

    monkeypatch.setattr(views, "check_views", check_views_spy)
    view_counts_df = publishing.views_over_loaded_table(
        spark, inbox, output=bucket.root
    )
    assert_same_rows(
        view_counts_df["load_number", "tweet_count"], [(1, 2), (2, 3), (3, 8)] * 5
    )
    assert files_listed_by_views == [0, 0, 0]


def test_batch_loaded_from_another_source_is_skipped_and_reported(
    spark, bucket, tmp_path
):
    raw_files = [
        make_raw_file(batch_number, [make_nested_post(text="from a file")])
        for batch_number in (1, 2)
    ]
    input_dir = write_tables(
        tmp_path / "inputs", processed_posts=[make_post()], raw_files=raw_files
    )
    loads.load_partitioned_table(spark, input_dir, output=bucket.root)
    report_df = loads.raw_file_report(spark, input_dir, output=bucket.root)
    assert_same_rows(
        report_df["status", "stored_rows"], [("already_stored", 0), ("success", 1)]
    )
    assert_same_rows(
        bucket.processed().read().select("batch_id", "text"),
        [(batch_id(1), "hello"), (batch_id(2), "from a file")],
    )


def test_corrupt_raw_file_is_reported_without_blocking_other_files(
    spark, inbox, bucket
):
    loads.ingest_raw_zone(spark, inbox, output=bucket.root)
    (file,) = get_data_file_mtimes(f"{bucket.root}/raw/year=2026/month=07/day=05")
    corrupt_file(file)
    (file.parent.parent / f"tweets_000000_{batch_id(9)}.json").write_text("[]")
    assert_same_rows(
        loads.process_pending_batches(spark, bucket.root),
        [(batch_id(1), "success", 4, 4, 40), (batch_id(3), "unreadable", 0, 0, 0)],
    )
    assert bucket.read_log("unusable_raw_files").first().path.endswith(file.name)
    assert bucket.read_log("zone_gaps").first().batch_id == batch_id(3)


def test_dated_folders_add_missing_rows_and_reject_data_loss(spark, bucket, tmp_path):
    for expected_count in (2, 4):
        input_dir = write_tables(
            tmp_path / "growing", processed_posts=[make_post()] * 2
        )
        month_df = publishing.scan_month_folders(spark, input_dir, output=bucket.root)
        assert month_df.first().tweet_count == expected_count
    with pytest.raises(ConflictError):
        bucket.tweets().store(create_posts_df(spark, [make_post()] * 3), lit("history"))


def test_rerun_loads_late_arriving_records(spark, inbox, bucket):
    loads.scheduled_etl_run(spark, inbox, output=bucket.root)
    write_tables(Path(inbox), landing_records=[RECORDS[0] | {"record_id": 99}])
    runs = (
        loads.scheduled_etl_run(spark, inbox, output=bucket.root)
        .sort("batch_id")
        .collect()
    )
    assert [run.tweets_uploaded for run in runs] == [5, 0, 1]
    assert_same_rows(bucket.backups().read(), bucket.tweets().read())


def test_restore_repairs_each_loss_type_without_modifying_existing_files(spark, bucket):
    rows = [*POSTS, *(make_post(batch_id=batch_id(n)) for n in (90, 90, 91, 92, 93))]
    bucket.tweets().store(
        create_posts_df(spark, [*POSTS, *rows[-4:-1]]), batch_dataset_name()
    )
    backup_rows = [row for row in rows if row["batch_id"] != batch_id(92)]
    bucket.backups().store(create_posts_df(spark, backup_rows), batch_dataset_name())
    corrupt_file(
        next(
            path
            for path in get_data_file_mtimes(f"{bucket.root}/tweets")
            if batch_id(91) in str(path)
        )
    )
    mtimes_before = get_data_file_mtimes(bucket.root)

    assert_same_rows(
        maintenance.restore_from_backup(spark, bucket.root).filter(
            "finding <> 'sound'"
        ),
        [
            (batch_id(90), "different", 1, 2, 2, 20),
            (batch_id(91), "missing_parquet", 1, 1, 1, 10),
            (batch_id(92), "missing_json", 0, 1, 1, 10),
            (batch_id(93), "missing_parquet", 1, 1, 1, 10),
        ],
    )
    assert_same_rows(read_posts(spark, f"{bucket.root}/tweets/*"), rows)
    assert mtimes_before.items() < get_data_file_mtimes(bucket.root).items()
    assert backups.compare_copies(bucket).filter("finding <> 'sound'").collect() == []


def test_repair_reads_only_batches_being_copied(spark, bucket, set_conf, monkeypatch):
    intact_rows = [make_post(batch_id=batch_id(n)) for n in range(4)]
    # Synthetic batch IDs containing characters that require URL encoding.
    primary_only_row = make_post(batch_id="not saved")
    backup_only_row = make_post(batch_id="not+stored")
    bucket.tweets().store(
        create_posts_df(spark, [*intact_rows, primary_only_row]), batch_dataset_name()
    )
    bucket.backups().store(
        create_posts_df(spark, [*intact_rows, backup_only_row]), batch_dataset_name()
    )
    # A high open cost forces one partition per file, so the partition count equals the file count.
    set_conf("spark.sql.files.openCostInBytes", "1g")
    files_read = {}
    original_replace = DatedFolders.replace

    def replace_spy(folders, df, name):
        files_read[folders.zone] = df.rdd.getNumPartitions()
        original_replace(folders, df, name)

    monkeypatch.setattr(DatedFolders, "replace", replace_spy)
    assert_same_rows(
        backups.restore(bucket).filter("finding <> 'sound'"),
        [
            ("not saved", "missing_json", 0, 1, 1, 10),
            ("not+stored", "missing_parquet", 1, 1, 1, 10),
        ],
    )
    assert files_read == {"tweets": 1, "tweets-raw": 1}


def test_restore_verification_reads_only_repaired_batches(
    spark, bucket, set_conf, monkeypatch
):
    intact_rows = [make_post(batch_id=batch_id(n)) for n in range(4)]
    for batch_number, zone in enumerate((bucket.tweets(), bucket.backups()), start=90):
        posts_df = create_posts_df(
            spark, [*intact_rows, make_post(batch_id=batch_id(batch_number))]
        )
        zone.store(posts_df, batch_dataset_name())
    # Disable AQE because an adaptive plan does not expose its scans as leaf nodes.
    set_conf("spark.sql.adaptive.enabled", "false")
    files_read = []
    original_compare_copies = backups.compare_copies

    def compare_copies_spy(*args):
        comparison_df = original_compare_copies(*args)
        comparison_df.collect()
        scans = comparison_df._jdf.queryExecution().executedPlan().collectLeaves()
        files_read.append(
            [scans.apply(n).metrics().apply("numFiles").value() for n in (0, 1)]
        )
        return comparison_df

    monkeypatch.setattr(backups, "compare_copies", compare_copies_spy)
    assert backups.restore(bucket).count() == 6
    assert files_read == [[5, 5], [2, 2]]


def test_restore_reports_intact_and_repaired_batches_with_nulls_and_duplicates(
    spark, bucket
):
    assert backups.restore(bucket).collect() == []
    shared_rows = [
        *[make_post(text=None, like_count=None)] * 2,
        make_post(batch_id=batch_id(2)),
    ]
    later_post = make_post(batch_id=batch_id(2), batch_datetime="2026-06-21 12:00:00")
    primary_rows = [
        *shared_rows,
        make_post(batch_id=batch_id(3)),
        make_post(batch_id=None),
    ]
    backup_rows = [
        *shared_rows,
        later_post,
        later_post,
        make_post(batch_id=batch_id(3), like_count=None),
    ]
    bucket.tweets().store(create_posts_df(spark, primary_rows), batch_dataset_name())
    bucket.backups().store(create_posts_df(spark, backup_rows), batch_dataset_name())
    expected = [
        (batch_id(1), "sound", 0, 2, 2, None),
        (batch_id(2), "different", 2, 3, 3, 30),
        (batch_id(3), "different", 1, 1, 1, None),
        ("tweets_120000", "missing_json", 0, 1, 1, 10),
    ]
    assert_same_rows(backups.restore(bucket), expected)
    assert_same_rows(
        backups.restore(bucket), [(row[0], "sound", 0, *row[3:]) for row in expected]
    )


def test_restore_fails_verification_when_backup_is_in_wrong_date_folder(spark, bucket):
    posts_df = create_posts_df(spark, [make_post()])
    posts_df.write.json(
        f"{bucket.root}/tweets-raw/2026/06/19/tweets_120000_{batch_id(1)}.json"
    )
    with pytest.raises(VerificationError, match="still differ"):
        backups.restore(bucket)


def test_dataset_name_extraction_is_fast_for_long_paths(spark, tmp_path):
    numbers_df = spark.range(10_000)
    root = str(tmp_path.joinpath(*["x" * 200] * 3))
    zone = DatedFolders(spark, root, "numbers", schema=numbers_df.schema)
    numbers_df.coalesce(1).write.parquet(f"{root}/numbers/2026/06/20/all.parquet")
    recovered_df = zone.salvage()

    start_time = perf_counter()
    assert_same_rows(
        recovered_df.groupBy("dataset").count(), [("2026/06/20/all", 10_000)]
    )
    assert perf_counter() - start_time < 8


def corrupt_file(path: Path) -> None:
    """Overwrite a data file with invalid content and delete its checksum file."""
    path.write_text("{garbage")
    path.with_name(f".{path.name}.crc").unlink()
