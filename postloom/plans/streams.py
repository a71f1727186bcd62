"""Streaming plans that process all available data and resume when rerun with the same `output`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, max_by

from postloom.models import sentiment
from postloom.quality.gate import MIN_VALID_RATE
from postloom.schemas import FLAT_POST
from postloom.session import reliable_checkpoint
from postloom.sources.bucket import Bucket
from postloom.sources.files import FileSystem
from postloom.sources.inputs import read_batches, read_posts, read_table, stream_table
from postloom.streaming import feed, landing, scoring


def stream_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Flatten and append valid records to the date-partitioned table, and quarantine the rest."""
    records = stream_table(spark, data_dir, "landing_records")
    stream = landing.ingest_records(
        records, read_batches(spark, data_dir), Bucket.at(spark, output)
    )
    return stream.when_caught_up().select("record_id", *FLAT_POST.names)


def stream_batch_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    min_valid_rate: float = MIN_VALID_RATE,
    output: str | None = None,
) -> DataFrame:
    """Apply the quality gate to each incoming raw file and store valid posts from passing files."""
    files = stream_table(spark, data_dir, "raw_files")
    return landing.ingest_files_with_quality_gate(
        files, Bucket.at(spark, output), min_valid_rate
    ).when_caught_up()


def stream_dedup(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate the feed, emitting each post once regardless of how late duplicates arrive."""
    return feed.first_deliveries(
        _read_feed_stream(spark, data_dir), Bucket.at(spark, output)
    ).when_caught_up()


def stream_hourly_volume(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count feed records per event-time hour, counting those over a day late separately."""
    return feed.hourly_volume(
        _read_feed_stream(spark, data_dir), Bucket.at(spark, output)
    ).when_caught_up()


def stream_sliding_24h(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Aggregate posts, likes and reposts per language over 24-hour windows that slide hourly."""
    return feed.sliding_activity(
        _read_feed_stream(spark, data_dir), Bucket.at(spark, output)
    ).when_caught_up()


def stream_latest_posts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain the latest engagement counts for each post in the feed."""
    return feed.latest_counts(
        _read_feed_stream(spark, data_dir), Bucket.at(spark, output)
    ).when_caught_up()


def stream_daily_top_hashtags(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain the ten most frequent hashtags per day in the feed."""
    return feed.daily_top_tags(
        _read_feed_stream(spark, data_dir), Bucket.at(spark, output)
    ).when_caught_up()


def score_arriving_posts(
    spark: SparkSession, data_dir: str, *, model: str, output: str | None = None
) -> DataFrame:
    """Score valid incoming posts with a saved sentiment model, and count snapshots per post."""
    posts = stream_table(spark, data_dir, "staged_posts")
    loaded_model = sentiment.SentimentModel.load(spark, model)
    scored = scoring.score_posts(
        posts, loaded_model, Bucket.at(spark, output)
    ).when_caught_up()
    latest_sentiment = max_by("sentiment", "increment").alias("sentiment")
    return scored.groupBy("tweet_id", "text").agg(
        count("*").alias("sightings"), latest_sentiment
    )


def stream_sentiment_scoring(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train a sentiment model if the bucket has none, then score incoming posts."""
    bucket = Bucket.at(spark, output)
    model = f"{bucket.root}/model"
    if not FileSystem(spark, model).exists(model):
        labels = read_table(spark, data_dir, "sentiment_labels")
        examples = sentiment.build_labelled_posts(read_posts(spark, data_dir), labels)
        sentiment.train(
            reliable_checkpoint(examples.filter("label IS NOT NULL")), model
        )
    return score_arriving_posts(spark, data_dir, model=model, output=bucket.root)


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "feed_posts")
