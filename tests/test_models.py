"""Tests that models beat baselines on held-out posts, avoid data leakage and can be reloaded."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from postloom.models import engagement, segments, sentiment
from postloom.plans import learning, streams
from postloom.sources.inputs import read_posts
from tests.compare import assert_same_rows
from tests.rows import create_input_df, metrics, make_post, create_posts_df


def create_labelled_posts_df(spark, posts, labels):
    label_rows = [
        {"tweet_id": tweet_id, "label": label, "rater": "r"}
        for tweet_id, label in labels
    ]
    return sentiment.build_labelled_posts(
        create_posts_df(spark, posts),
        create_input_df(spark, "sentiment_labels", label_rows),
    )


def test_sentiment_beats_baseline_and_reloaded_model_matches(spark, data_dir, tmp_path):
    predictions = learning.post_sentiment(spark, data_dir, output=str(tmp_path))
    test_rows = predictions.where("split = 'test'").collect()
    report = spark.read.parquet(f"{tmp_path}/accuracy").first()
    assert report.accuracy == sum(
        row.label == row.sentiment for row in test_rows
    ) / len(test_rows)
    assert report.accuracy > report.baseline_accuracy + 0.2

    texts = (
        read_posts(spark, data_dir).groupBy("tweet_id").agg(F.max("text").alias("text"))
    )
    rescored = sentiment.SentimentModel.load(spark, f"{tmp_path}/model").transform(
        texts
    )
    assert_same_rows(
        rescored.select("tweet_id", "sentiment"), predictions.drop("split", "label")
    )


def test_streaming_sentiment_matches_batch_predictions(spark, data_dir, tmp_path):
    stream_predictions = streams.stream_sentiment_scoring(spark, data_dir)
    learning.post_sentiment(spark, data_dir, output=str(tmp_path))
    model = sentiment.SentimentModel.load(spark, f"{tmp_path}/model")
    assert stream_predictions.select("sentiment").distinct().count() == 3
    assert_same_rows(
        model.transform(stream_predictions.drop("sentiment")), stream_predictions
    )


def test_post_is_labelled_only_if_raters_agree_on_valid_label(spark):
    posts = [
        make_post(tweet_id=n, text=text)
        for n in ("1", "2", "3", "4", "8", "9")
        for text in "aZ"
    ]
    labels = [
        *[("1", "positive"), ("1", "positive"), ("1", None)],
        *[("2", "positive"), ("2", "neutral")],
        *[("3", "negative"), ("3", "angry")],
        *[("4", "Positive"), ("8", "neutral"), ("unknown", "neutral")],
    ]
    assert_same_rows(
        create_labelled_posts_df(spark, posts, labels).select(
            "tweet_id", "text", "label", "split"
        ),
        [
            ("1", "a", "positive", "train"),
            ("8", "a", "neutral", "test"),
            *((n, "a", None, "unlabelled") for n in "2349"),
        ],
    )


def test_sentiment_training_excludes_test_split(spark):
    label_by_text = {"good 😊": "positive", "bad": "negative"}
    train_rows = [
        (f"{text}{n}0", text, label)
        for text, label in label_by_text.items()
        for n in range(9)
    ]
    mislabelled_test_rows = [(f"{n}9", "GOOD!", "neutral") for n in range(50)]
    rows = train_rows + mislabelled_test_rows
    examples = create_labelled_posts_df(
        spark,
        [make_post(tweet_id=tweet_id, text=text) for tweet_id, text, _ in rows],
        [(tweet_id, label) for tweet_id, _, label in rows],
    )
    predictions = (
        sentiment.train(examples)
        .transform(examples)
        .select("text", "sentiment")
        .distinct()
    )
    assert_same_rows(predictions, [*label_by_text.items(), ("GOOD!", "positive")])


def test_sentiment_retains_all_informative_tokens(spark):
    texts = {
        label: " ".join(f"{label}{n}" for n in range(35_000))
        for label in ("negative", "positive")
    }
    rows = [(f"{label}{n}0", label) for label in texts for n in range(7)]
    examples = create_labelled_posts_df(
        spark, [make_post(tweet_id=n, text=texts[label]) for n, label in rows], rows
    )
    assert sentiment.train(examples).weights.count() == 70_000


@pytest.mark.parametrize(
    ("labels", "answer"), [([], "neutral"), ([("1", "negative")], "negative")]
)
def test_sentiment_with_empty_or_single_class_training_set(spark, labels, answer):
    examples = create_labelled_posts_df(
        spark, [make_post(tweet_id="1"), make_post(tweet_id="2", text="")], labels
    )
    assert [
        row.sentiment for row in sentiment.train(examples).transform(examples).collect()
    ] == [
        answer,
        answer,
    ]


def test_engagement_beats_baseline_without_target_leakage(spark, data_dir, tmp_path):
    predictions = learning.predict_engagement(spark, data_dir, output=str(tmp_path))
    test_df = predictions.where("split = 'test'")
    report = spark.read.parquet(f"{tmp_path}/errors").first()
    residuals = [row.actual - row.predicted for row in test_df.collect()]
    assert report.rmse == pytest.approx(math.sqrt(np.mean(np.square(residuals))))
    assert report.rmse < 0.85 * report.baseline_rmse

    posts = read_posts(spark, data_dir)
    inflated_likes = col("like_count") * when(
        col("tweet_id").rlike("[89]$"), 1000
    ).otherwise(1)
    perturbed_df = engagement.build_examples(
        posts.withColumn("like_count", inflated_likes).repartition(3)
    )
    _, retrained_predictions = engagement.train(perturbed_df, f"{tmp_path}/tampered")
    assert_same_rows(retrained_predictions.drop("actual"), predictions.drop("actual"))

    reloaded_model = engagement.EngagementModel.load(spark, f"{tmp_path}/model")
    new_posts = (
        posts.join(test_df, "tweet_id", "left_semi").dropna().where("like_count >= 0")
    )
    joined_df = (
        reloaded_model.predict(new_posts)
        .toDF("tweet_id", "reloaded")
        .join(test_df, "tweet_id")
    )
    assert joined_df.where("reloaded = predicted").count() > 0.99 * joined_df.count()


@pytest.mark.parametrize("training_ids", [[], ["1"], ["1", "2", "3"]])
def test_engagement_with_minimal_training_data(spark, tmp_path, training_ids):
    rows = [
        *(make_post(tweet_id=tweet_id) for tweet_id in training_ids),
        make_post(
            tweet_id="9",
            user_id="new",
            text="",
            hashtags=None,
            lang=None,
            created_at="",
        ),
        make_post(tweet_id="9", like_count=0),
        make_post(tweet_id="9", like_count=99, quote_count=None),
        make_post(tweet_id="7", like_count=-1),
    ]
    _, predictions = engagement.train(
        engagement.build_examples(create_posts_df(spark, rows)), str(tmp_path)
    )
    expected_prediction = math.log(18) if training_ids else 0
    results = {
        row.tweet_id: (row.actual, row.predicted) for row in predictions.collect()
    }
    assert results == dict.fromkeys(
        [*training_ids, "9"], pytest.approx((math.log(18), expected_prediction), 1e-5)
    )


def test_segments_explain_most_variance_regardless_of_partitioning(
    spark, data_dir, tmp_path
):
    segments_df = learning.author_segments(
        spark, data_dir, output=f"{tmp_path}/segments"
    )
    pdf = segments_df.toPandas()
    features = pdf[list(segments.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    inertia = (
        ((scaled - scaled.groupby(pdf.segment).transform("mean")) ** 2).to_numpy().sum()
    )
    assert inertia <= 0.5 * (scaled**2).to_numpy().sum()
    sizes = dict(
        spark.read.parquet(f"{tmp_path}/segments")
        .select("segment", "authors")
        .collect()
    )
    assert sizes == pdf.segment.value_counts().to_dict()
    assert set(sizes) == set(range(5))
    repartitioned_df = read_posts(spark, data_dir).repartition(7)
    assert_same_rows(segments.segment_authors(repartitioned_df), segments_df)


def test_author_features(spark, odd_dir):
    posts_by_author = defaultdict(list)
    for row in read_posts(spark, odd_dir).collect():
        posts_by_author[row.user_id].append(row)
    expected = [
        (
            user_id,
            math.log1p(len(rows)),
            math.log1p(sum(max(row.like_count or 0, 0) for row in rows) / len(rows)),
            sum(bool(row.hashtags) for row in rows) / len(rows),
        )
        for user_id, rows in posts_by_author.items()
    ]
    assert_same_rows(
        segments.build_author_features(read_posts(spark, odd_dir)), expected
    )


@pytest.mark.parametrize("authors", [0, 1, 3])
def test_authors_with_identical_features_share_segment(spark, authors):
    rows = [make_post(user_id=str(n), **metrics(None, 0, 0, 0)) for n in range(authors)]
    assignments = segments.segment_authors(create_posts_df(spark, rows)).collect()
    assert [row.segment for row in assignments] == [0] * authors
