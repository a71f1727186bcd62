"""Tests for corrections, upserts, compaction, retention and publishing of stored tables."""

import os
from datetime import date
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import substring, xxhash64

from postloom.functions.times import date_partition_columns
from postloom.jobs import (
    bulk_load,
    compaction,
    deliveries,
    retention,
    serving,
    stored_summary,
    stored_views,
    views,
)
from postloom.operators import authors, engagement, hashtags, summaries, volume
from postloom.schemas import (
    DATE_PARTITION_COLUMNS,
    HISTORY_POST,
    INTEGER,
    TEXT,
    struct_of,
)
from postloom.sources.bucket import Bucket
from postloom.sources.catalog import refresh_table, register_table, table_name_for
from postloom.sources.commits import CommitLog
from postloom.sources.files import FileSystem, RunFolder
from postloom.sources.inputs import read_posts, table_path
from postloom.sources.partitioned import PartitionedTable, build_partitioned_writer
from postloom.sources.versioned import KeyedTable
from tests.compare import assert_same_rows
from tests.odd_tables import OBJECTS, POSTS
from tests.rows import (
    batch_id,
    get_data_file_mtimes,
    create_input_df,
    make_post,
    create_posts_df,
    parse_utc,
    write_tables,
)

TODAY = date(2026, 7, 4)

VIEW_OPERATORS = {
    "daily_tweet_summary": summaries.daily_summary,
    "hashtag_performance": hashtags.combination_performance,
    "user_performance": authors.performance,
    "language_trends": volume.by_day_and_language,
    "engagement_distribution": engagement.distribution,
}


def make_batch_post(batch_number: int, day: str, **overrides) -> dict:
    return make_post(
        batch_id=batch_id(batch_number), batch_datetime=f"{day} 00:00:00", **overrides
    )


def inject_commit_failure(monkeypatch):
    def raise_os_error(*_):
        raise OSError("made-up outage")

    monkeypatch.setattr(FileSystem, "create_text", raise_os_error)


def test_replace_batches_rewrites_only_affected_partitions(spark, bucket):
    table = bucket.processed()
    first_partition = [("2026", "06", "01")]
    unchanged_posts = [
        make_batch_post(1, "2026-06-01"),
        make_batch_post(2, "2026-06-02"),
    ]
    history_df = create_posts_df(
        spark,
        [
            *unchanged_posts,
            make_batch_post(3, "2026-06-02"),
            make_batch_post(4, "2026-06-03"),
        ],
    )
    bulk_load.load(history_df, bucket)
    original_files = table.read(first_partition).inputFiles()

    corrected_posts = [
        *[make_batch_post(3, "2026-06-02", text="fixed")] * 2,
        make_batch_post(4, "2026-06-04"),
    ]
    for _ in range(2):
        deliveries.replace_batches(create_posts_df(spark, corrected_posts), bucket)
        assert_same_rows(
            table.read().drop(*DATE_PARTITION_COLUMNS),
            unchanged_posts + corrected_posts,
        )
    assert table.read(first_partition).inputFiles() == original_files
    assert {file.day for file in table.superseded_files().collect()} == {
        "02",
        "03",
        "04",
    }

    # Later loads must not restore replaced rows or lose rows appended to a rewritten partition.
    new_posts = [
        make_batch_post(5, "2026-06-03"),
        make_batch_post(6, "2026-06-04"),
        make_batch_post(7, "2026-06-05"),
    ]
    bulk_load.load_and_verify(
        history_df.union(create_posts_df(spark, new_posts)), bucket
    )
    catalog_df = register_table(table, table_name_for(bucket.root)).drop(
        *DATE_PARTITION_COLUMNS
    )
    for actual_df in (catalog_df, read_posts(spark, f"{table.root}/*")):
        assert_same_rows(actual_df, unchanged_posts + corrected_posts + new_posts)


def test_ingest_delivery_quarantines_invalid_rows(spark, bucket):
    valid_df = deliveries.ingest_delivery(
        create_posts_df(spark, [make_post(lang=None), make_post(text=None)]), bucket
    )
    assert_same_rows(valid_df, [make_post()])
    quarantine_df = spark.read.parquet(f"{bucket.root}/deliveries/*/is_valid=false")
    assert [row.failed_fields for row in quarantine_df.collect()] == ["text"]


def test_upsert_is_atomic_and_idempotent(spark, bucket, monkeypatch):
    table = deliveries.current_posts_table(bucket)
    deliveries.initialize_current_posts(table, create_posts_df(spark, [make_post()]))
    updates = [
        make_batch_post(2, "2026-07-01"),
        make_batch_post(2, "2026-07-01", tweet_id="2"),
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_commit_failure(patch)
        deliveries.upsert_current_posts(table, create_posts_df(spark, updates))
    assert_same_rows(table.read().drop("last_action"), [make_post()])

    for actions in (("updated", "inserted"), ("unchanged", "unchanged")):
        merged_df = deliveries.upsert_current_posts(
            table, create_posts_df(spark, updates)
        )
        assert_same_rows(
            merged_df,
            [row | {"action": action} for row, action in zip(updates, actions)],
        )


def test_upserts_are_compacted_into_snapshot(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), struct_of(key=TEXT, n=INTEGER), ("key",), 2
    )
    for n, key in enumerate(["NULL", "'a'", "NULL", "'b'"]):
        table.upsert(
            spark.sql(f"SELECT string({key}) AS key, bigint({n}) AS n"), label=str(n)
        )
    assert_same_rows(table.read(), [("a", 1), (None, 2), ("b", 3)])
    assert (len(table.current().folders), table.current().labels) == (
        2,
        ["0", "1", "2", "3"],
    )
    assert len(table.superseded_folders()) == 3


def test_small_upserts_do_not_rewrite_large_snapshot(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), struct_of(id=INTEGER, n=INTEGER), ("id",), 2
    )
    table.replace(spark.range(50_000).withColumn("n", xxhash64("id")))
    (snapshot,) = table.current().folders
    for n in (1, 2):
        table.upsert(spark.sql(f"SELECT 0L AS id, {n}L AS n"))
    assert table.current().folders[:-1] == [snapshot]
    assert (table.read().count(), table.read().filter("id = 0").first().n) == (
        50_000,
        2,
    )


def test_rejects_stale_commit_and_rows_outside_replaced_partitions(spark, bucket):
    table = PartitionedTable(
        spark, bucket.root, struct_of(n=INTEGER, part=TEXT), ("part",)
    )
    df = spark.sql("SELECT 1L AS n, explode(array('', 'a=b/c%')) AS part")
    stale_commit = table.rewrites().current()
    table.replace(df)
    with pytest.raises(FileExistsError):
        table.swap_in(table.stage(df), stale_commit, None)
    with pytest.raises(ValueError, match="outside the replaced partitions"):
        table.replace(df, [("",)])
    assert_same_rows(table.read([("",), ("a=b/c%",)]), df)


def test_finds_latest_commit_without_listing_files(spark, tmp_path, monkeypatch):
    log = CommitLog(spark, str(tmp_path))
    monkeypatch.delattr(FileSystem, "glob")
    for version in range(20):
        assert log.current().version == version
        log.commit(log.current(), [])


def test_stored_summary_applies_each_increment_exactly_once(spark, bucket, monkeypatch):
    table = stored_summary.summary_table(bucket)
    late_df = create_posts_df(spark, [make_batch_post(7, "2026-07-09", lang=None)])
    assert stored_summary.apply_increment(
        table, create_posts_df(spark, POSTS), "history"
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_commit_failure(patch)
        stored_summary.apply_increment(table, late_df, "late")
    assert [
        stored_summary.apply_increment(table, late_df, "late") for _ in range(2)
    ] == [True, False]

    expected_df = summaries.daily_summary(create_posts_df(spark, POSTS).union(late_df))
    assert_same_rows(
        stored_summary.read_summary(table).drop("last_batch_datetime"), expected_df
    )
    (upserted_row,) = (
        table.read(with_version=True).filter("table_version = 2").collect()
    )
    assert (upserted_row.lang, upserted_row.last_batch_datetime) == (
        None,
        "2026-07-09 00:00:00",
    )


@pytest.fixture
def fragmented(spark, bucket):
    """Create a table with a large 12-file partition (a third by one user) and a small 2-file one."""
    rows = [
        make_batch_post(
            1, "2026-06-01", user_id=str(n % 3 and n % 97), text=f"{n**7:x}"
        )
        for n in range(12_000)
    ]
    large_df = create_posts_df(spark, rows).repartition(12)
    small_df = create_posts_df(
        spark, [make_batch_post(2, "2026-06-02", user_id=n) for n in "abab"]
    )
    table = PartitionedTable(spark, bucket.root, HISTORY_POST, ("batch_date",))
    repartitioned_df = large_df.union(small_df.repartitionByRange(2, "user_id"))
    dated_df = repartitioned_df.withColumn(
        "batch_date", substring("batch_datetime", 1, 10)
    )
    build_partitioned_writer(dated_df, table.partition_by, laid_out=True).save(
        table.root
    )
    return table


def get_users_per_file(table: PartitionedTable) -> list[list[str]]:
    """Return the user IDs in each file, asserting that each user's rows are contiguous."""
    files = (
        pq.ParquetFile(file.removeprefix("file:")) for file in table.read().inputFiles()
    )
    users_per_file = [file.read(["user_id"])["user_id"].to_pylist() for file in files]
    assert all(len(list(groupby(users))) == len(set(users)) for users in users_per_file)
    return users_per_file


def test_compaction_reduces_file_count_and_clusters_by_user(fragmented):
    original_df = fragmented.read()
    total_bytes = sum(
        path.stat().st_size for path in get_data_file_mtimes(fragmented.root)
    )
    large_stats, small_stats = sorted(
        compaction.compact(fragmented, target_bytes=total_bytes // 4).collect()
    )
    assert (large_stats[1:], small_stats[1:]) == ((12, 4), (2, 1))
    assert_same_rows(fragmented.read(), original_df)
    assert max(map(len, get_users_per_file(fragmented))) < 4000

    folders = fragmented.folders()
    assert compaction.compact(fragmented).collect() == []
    assert fragmented.folders() == folders
    fragmented.append(fragmented.read([("2026-06-02",)]))
    assert_same_rows(compaction.compact(fragmented), [("2026-06-02", 2, 1)])


def test_compaction_clusters_partitions_with_large_files(fragmented):
    original_df = fragmented.read()
    stats = compaction.compact(fragmented, target_bytes=100).collect()
    assert len(stats) == 2 and all(
        1 < row.files_after <= row.files_before for row in stats
    )
    assert sum(map(len, get_users_per_file(fragmented))) == 12_004
    assert_same_rows(fragmented.read(), original_df)


def test_compaction_does_not_commit_on_row_loss(fragmented, monkeypatch):
    stage = PartitionedTable.stage
    folders = fragmented.folders()
    monkeypatch.setattr(
        PartitionedTable, "stage", lambda self, df, _: stage(self, df.limit(5))
    )
    with pytest.raises(bulk_load.VerificationError):
        compaction.compact(fragmented)
    assert fragmented.folders() == folders


def test_compaction_counts_rows_from_file_footers(spark, bucket, monkeypatch):
    table = bucket.processed()
    dataframe_cls = type(spark.range(0))
    posts = [make_batch_post(1, "2026-06-01"), make_batch_post(2, "2026-06-02")]
    posts_df = create_posts_df(spark, posts).withColumns(date_partition_columns())
    table.append(posts_df)
    table.replace(posts_df.filter("day = '02'"), [("2026", "06", "02")])
    plans = []
    original_collect = dataframe_cls.collect
    original_conf = spark.conf.getAll

    def record_plan_and_collect(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", record_plan_and_collect)
    compaction.compact(table)
    count_plans = [plan for plan in plans if "count(" in plan.lower()]
    assert count_plans and all(
        "PushedAggregation: [COUNT(*)]" in plan for plan in count_plans
    )
    assert spark.conf.getAll == original_conf
    assert_same_rows(table.read(), posts_df)


def test_compaction_handles_duplicates_malformed_dates_and_empty_files(spark, bucket):
    table = bucket.processed()
    assert compaction.compact(table).collect() == []
    rows = [
        make_post(user_id=None, text=None),
        *(make_post(batch_datetime=value) for value in (None, "", "a/b:")),
    ]
    for _ in range(2):
        table.append(create_posts_df(spark, rows).withColumns(date_partition_columns()))
    create_posts_df(spark, []).write.parquet(f"{table.root}/year=2026/month=06/day=21")
    assert_same_rows(
        compaction.compact(table).drop("files_before"),
        [
            ("2026", "06", "20", 1),
            ("2026", "06", "21", 0),
            ("", "", "", 1),
            ("a/b:", "", "", 1),
        ],
    )
    assert_same_rows(table.read().drop(*DATE_PARTITION_COLUMNS), rows * 2)


def test_retention_deletes_only_expired_partitions_within_run_folder(
    spark, bucket, tmp_path
):
    posts = [make_batch_post(1, "2026-06-03"), make_batch_post(2, "2026-06-04")]
    posts_df = create_posts_df(spark, posts).withColumns(date_partition_columns())
    run_folder = RunFolder(spark, str(tmp_path))
    table = Bucket(spark, run_folder.path).processed()
    table.append(posts_df)
    mtimes = get_data_file_mtimes(tmp_path)
    expired_file, recent_file = sorted(mtimes)
    expected_stats = (["2026-06-03"], 1, expired_file.stat().st_size)

    assert retention.expire_partitions(table, TODAY) == retention.ExpiryReport(
        *expected_stats, removed=False
    )
    assert get_data_file_mtimes(tmp_path) == mtimes
    report = retention.expire_partitions(table, TODAY, remove_from=run_folder)
    assert report == retention.ExpiryReport(*expected_stats, removed=True)
    assert get_data_file_mtimes(tmp_path) == {recent_file: mtimes[recent_file]}
    deleted_counts = [
        retention.expire_partitions(table, TODAY, days, run_folder).files
        for days in (30, 0, 0)
    ]
    assert deleted_counts == [0, 1, 0]

    bucket.processed().append(posts_df)
    with pytest.raises(PermissionError):
        retention.expire_partitions(bucket.processed(), TODAY, remove_from=run_folder)
    assert bucket.processed().read().count() == 2


@pytest.mark.parametrize(
    "path", ["{}/table/../other", "{}/table-2", "{}/..", "{}-2/table"]
)
def test_remove_rejects_paths_outside_table(spark, tmp_path, path):
    run_folder = RunFolder(spark, str(tmp_path))
    with pytest.raises(PermissionError):
        run_folder.remove(
            path.format(run_folder.path), within=f"{run_folder.path}/table"
        )


def test_listing_retention_deletes_nothing_on_dry_run_or_rerun(spark, tmp_path):
    objects_df = create_input_df(spark, "stored_objects", OBJECTS)
    now = parse_utc("2026-07-04")
    dry_run = retention.apply_retention_to_listing(
        objects_df, f"{tmp_path}/dry", now, dry_run=True
    ).first()
    assert (dry_run.deleted_count, dry_run.objects_after) == (0, dry_run.objects_before)
    assert spark.read.parquet(f"{tmp_path}/dry").filter("expired").count() == 2

    first_run = retention.apply_retention_to_listing(
        objects_df, f"{tmp_path}/first", now
    ).first()
    assert (
        spark.read.parquet(f"{tmp_path}/first/fate=deleted").count()
        == first_run.deleted_count
        == 2
    )
    retained_df = spark.read.parquet(f"{tmp_path}/first/fate=kept")
    second_run = retention.apply_retention_to_listing(
        retained_df, f"{tmp_path}/second", now
    ).first()
    assert (second_run.deleted_count, second_run.bytes_before) == (
        0,
        first_run.bytes_after,
    )


def test_refresh_table_discovers_new_partitions_and_columns(spark, tmp_path):
    location = os.path.relpath(tmp_path)
    name = table_name_for(location)

    def append_and_refresh(row: dict, *drop_columns: str):
        df = (
            create_posts_df(spark, [row])
            .withColumns(date_partition_columns())
            .drop(*drop_columns)
        )
        build_partitioned_writer(df, DATE_PARTITION_COLUMNS).mode("append").save(
            location
        )
        return refresh_table(spark, name, location, DATE_PARTITION_COLUMNS)

    assert (
        "lang"
        not in append_and_refresh(
            make_batch_post(1, "2026-05-09"), "lang", "quote_count"
        ).columns
    )
    original_mtimes = get_data_file_mtimes(location)
    refreshed_df = append_and_refresh(make_batch_post(2, "2026-06-01"))
    for actual_df in (
        refreshed_df,
        refresh_table(spark, name, location, DATE_PARTITION_COLUMNS),
    ):
        assert_same_rows(
            actual_df.select("month", "day", "lang", "quote_count"),
            [("05", "09", None, None), ("06", "01", "en", 1)],
        )
    assert original_mtimes.items() < get_data_file_mtimes(location).items()


def test_views_match_operators_and_reflect_inserts(spark, tmp_path):
    folder = write_tables(tmp_path, processed_posts=POSTS)
    database = table_name_for(folder, "analytics")
    for _ in range(2):
        location = table_path(folder, "processed_posts")
        table = views.publish_posts(spark, database, f"{tmp_path}/home", location)
        views.publish_views(spark, database, table)
    create_posts_df(spark, [make_post(lang="new", hashtags="new")]).write.insertInto(
        table
    )

    assert read_posts(spark, folder).count() == len(POSTS) + 1
    for name in views.VIEWS:
        expected_df = VIEW_OPERATORS[name](read_posts(spark, folder))
        assert spark.table(f"{database}.{name}").dtypes == expected_df.dtypes
        assert_same_rows(spark.table(f"{database}.{name}"), expected_df)


def test_location_change_is_applied_on_publish_and_rejected_on_register(
    spark, bucket, tmp_path
):
    database = table_name_for(bucket.root, "analytics")
    for row_count in (1, 3):
        folder = write_tables(
            tmp_path / f"of {row_count}", processed_posts=[make_post()] * row_count
        )
        location = table_path(folder, "processed_posts")
        name = views.publish_posts(spark, database, f"{tmp_path}/home", location)
        assert spark.table(name).count() == row_count

    for _ in range(2):
        register_table(
            Bucket(spark, f"{tmp_path}/a b").processed(), f"{database}.loaded"
        )
    with pytest.raises(ValueError, match="lies at"):
        register_table(bucket.processed(), f"{database}.loaded")


def test_stored_views_reflect_corrections_and_loads_after_retry(
    spark, bucket, monkeypatch
):
    database = table_name_for(bucket.root, "stored")
    most_liked_post = make_batch_post(
        90, "2026-05-05", like_count=10**9, lang="gone", hashtags="gone"
    )
    bulk_load.load(create_posts_df(spark, [*POSTS, most_liked_post]), bucket)
    stored_views.refresh(bucket, database)

    delivery_df = create_posts_df(spark, [make_batch_post(90, "2026-05-06")])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(stored_views, "publish", None)
        stored_views.apply_delivery(delivery_df, bucket, database)
    assert [
        stored_views.apply_delivery(delivery_df, bucket, database) for _ in "12"
    ] == [True, False]

    for name, operator in VIEW_OPERATORS.items():
        expected_df = operator(create_posts_df(spark, POSTS).union(delivery_df))
        assert spark.table(f"{database}.{name}").dtypes == expected_df.dtypes
        assert_same_rows(spark.table(f"{database}.{name}"), expected_df)


def test_refresh_charts_replaces_all_datasets(spark, bucket):
    serving.refresh_charts(create_posts_df(spark, [make_post()]), bucket)
    users_df = serving.read_dashboard(bucket, "users")
    assert_same_rows(
        users_df, [("top_users", "ann", None, 17), ("unique_users", None, None, 1)]
    )
    assert len(users_df.inputFiles()) == 2

    serving.refresh_charts(create_posts_df(spark, [make_post(hashtags="")]), bucket)
    assert serving.read_dashboard(bucket, "hashtags").collect() == []
