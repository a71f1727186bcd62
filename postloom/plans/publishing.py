"""Publish posts to consumers as views, chart datasets, date-partitioned folders and exports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from postloom.functions.engagement import engagement
from postloom.jobs import deliveries, serving, stored_views, views
from postloom.operators import reshape
from postloom.operators.engagement import by_language
from postloom.plans import loads
from postloom.schemas import NESTED_POST
from postloom.sources.bucket import Bucket
from postloom.sources.catalog import table_name_for
from postloom.sources.files import output_folder
from postloom.sources.inputs import read_posts, read_table, table_path
from postloom.sources.outputs import write_csv, write_json

LOADED_POSTS_GLOB = "/processed/*"


def publish_analytics_views(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish the stored posts and the five standard views in a database, and query each view."""
    database = database or table_name_for(data_dir, "analytics")
    if data_dir.endswith(LOADED_POSTS_GLOB):
        bucket = Bucket.at(spark, data_dir.removesuffix(LOADED_POSTS_GLOB))
        table = views.publish_loaded_posts(bucket, database)
    else:
        location = table_path(data_dir, "processed_posts")
        table = views.publish_posts(
            spark, database, output_folder(spark, output), location
        )
    views.publish_views(spark, database, table)
    return views.check_views(spark, database)


def views_over_loaded_table(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load historical posts, raw files and landing records, checking the views after each load."""
    bucket = Bucket.at(spark, output)
    database = database or table_name_for(bucket.root, "analytics")
    steps = (
        loads.load_partitioned_table,
        loads.process_raw_zone,
        loads.ingest_process_catalog,
    )
    reports = []
    for load_number, load in enumerate(steps, start=1):
        load(spark, data_dir, output=bucket.root)
        table = views.publish_loaded_posts(bucket, database)
        if load_number == 1:
            views.publish_views(spark, database, table)
        views.cache_file_listing(spark, table)
        report = views.check_views(spark, database).select(
            lit(load_number).alias("load_number"), "*"
        )
        reports.append(bucket.log("view_checks", report))
    return reduce(DataFrame.union, reports)


def store_views(
    spark: SparkSession, data_dir: str, *, database: str | None = None, since: str = ""
) -> DataFrame:
    """Refresh the five materialised views of the bucket at `data_dir`, from `since` onwards."""
    bucket = Bucket.at(spark, data_dir)
    database = database or table_name_for(bucket.root, "stored_views")
    partitions = [
        partition
        for partition in bucket.processed().folders()
        if "-".join(partition) >= since
    ]
    stored_views.refresh(bucket, database, partitions if since else None)
    return stored_views.build_overview(bucket, database)


def correct_stored_views(
    spark: SparkSession, data_dir: str, *, database: str | None = None, output: str
) -> DataFrame:
    """Apply staged batches to a loaded bucket and its materialised views, once per delivery."""
    bucket = Bucket.at(spark, output)
    database = database or table_name_for(bucket.root, "stored_views")
    delivery = deliveries.ingest_delivery(
        read_table(spark, data_dir, "staged_posts"), bucket
    )
    stored_views.apply_delivery(delivery, bucket, database)
    return stored_views.build_overview(bucket, database)


def query(spark: SparkSession, data_dir: str, *, sql: str) -> DataFrame:
    """Run an ad hoc SQL query against the `posts` table and the five standard views."""
    views.prepare_session(read_posts(spark, data_dir))
    return spark.sql(sql)


def refresh_dashboards(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Overwrite the datasets for the ten charts across the five dashboards."""
    return serving.refresh_charts(read_posts(spark, data_dir), Bucket.at(spark, output))


def scan_month_folders(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = "2026/06",
    created_after: str = "2026-06-15",
    output: str | None = None,
) -> DataFrame:
    """Write posts partitioned by date, then scan one month's partitions for language metrics."""
    table = Bucket.at(spark, output).tweets()
    table.store(read_posts(spark, data_dir), lit("history"))
    recent_posts = table.read([month]).filter(col("created_at") > created_after)
    return by_language(recent_posts).select(
        "lang", "tweet_count", "avg_likes", "avg_retweets"
    )


def export_posts_csv(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export flattened feed posts as CSV with a header, and read the export back."""
    return write_csv(
        reshape.flatten(_read_nested_posts(spark, data_dir)),
        output_folder(spark, output),
    )


def export_posts_json(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export feed posts as nested JSON, and read the export back."""
    return write_json(_read_nested_posts(spark, data_dir), output_folder(spark, output))


def dump_selected_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise selected and derived fields of each stored post to JSON for downstream systems."""
    fields = {
        "id": "tweet_id",
        "username": "username",
        "lang": "lang",
        "likes": "like_count",
        "total_engagement": engagement(),
    }
    return reshape.to_documents(
        read_posts(spark, data_dir), ["tweet_id", "batch_id"], fields
    )


def _read_nested_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_posts").select(*NESTED_POST.names)
