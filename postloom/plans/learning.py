"""Graph and ML plans: author influence, sentiment, engagement prediction and segmentation."""

from pyspark.sql import DataFrame, SparkSession

from postloom.models import engagement, segments, sentiment
from postloom.operators import authors
from postloom.session import reliable_checkpoint
from postloom.sources.files import output_folder
from postloom.sources.inputs import read_posts, read_table
from postloom.sources.outputs import write_parquet


def author_influence(
    spark: SparkSession, data_dir: str, *, damping: float = 0.85
) -> DataFrame:
    """Rank handles by PageRank over the mention graph."""
    return authors.influence(read_posts(spark, data_dir), damping)


def post_sentiment(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train a sentiment model on labelled posts, save it and its accuracy, and score all posts."""
    output_dir = output_folder(spark, output)
    labels = read_table(spark, data_dir, "sentiment_labels")
    examples = reliable_checkpoint(
        sentiment.build_labelled_posts(read_posts(spark, data_dir), labels)
    )
    model = sentiment.train(examples, f"{output_dir}/model")
    predictions = model.transform(examples).select(
        "tweet_id", "split", "label", "sentiment"
    )
    saved_predictions = write_parquet(predictions, f"{output_dir}/sentiments")
    write_parquet(sentiment.accuracy(saved_predictions), f"{output_dir}/accuracy")
    return saved_predictions


def predict_engagement(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train an engagement model, save it and its RMSE, and return predictions for all posts."""
    output_dir = output_folder(spark, output)
    examples = engagement.build_examples(read_posts(spark, data_dir))
    model, predictions = engagement.train(examples, f"{output_dir}/model")
    write_parquet(engagement.evaluate_rmse(model, predictions), f"{output_dir}/errors")
    return predictions


def author_segments(
    spark: SparkSession, data_dir: str, *, count: int = 5, output: str | None = None
) -> DataFrame:
    """Cluster authors by activity, engagement and tag usage; write segment sizes and centroids."""
    segmented = segments.segment_authors(read_posts(spark, data_dir), count)
    write_parquet(segments.summarise_segments(segmented), output_folder(spark, output))
    return segmented
