"""Naive Bayes sentiment classifier on words and emoji, with chi-squared feature selection."""

import json
import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    array_remove,
    col,
    count_if,
    explode,
    get,
    isnull,
    lit,
    log,
    lower,
    max_by,
    regexp_extract_all,
    sha2,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from postloom.functions.columns import alias_columns
from postloom.models.split import TEST, TRAIN, split_by_id
from postloom.session import reliable_checkpoint
from postloom.sources.files import FileSystem, output_folder
from postloom.sources.outputs import write_parquet

SENTIMENTS = ("negative", "neutral", "positive")
UNLABELLED = "unlabelled"

# URLs, mentions and hashtags are identifiers, so they are skipped. Each emoji is a token.
TOKEN = r"https?://\S+|[@#][\p{L}\p{N}_]+|([\p{L}\p{M}\p{N}]+|\p{So})"

# Chi-squared critical value at p = 0.05 for three labels (two degrees of freedom).
MIN_CHI_SQUARED = 5.99

# Log-probabilities are fixed-point integers, so their sums don't depend on summation order.
FIXED_POINT_SCALE = 10**6


@dataclass(frozen=True)
class SentimentModel:
    """The log-prior of each label, and a table of per-label log-likelihoods of selected tokens."""

    priors: dict[str, int]
    weights: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SentimentModel":
        """Load the model that `train` saved in `folder`."""
        priors = json.loads(
            FileSystem(spark, folder).read_text(f"{folder}/priors.json")
        )
        return cls(priors, spark.read.parquet(f"{folder}/weights"))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `sentiment` of each row's `text`. Weights are joined, so they can be any size."""
        digest = sha2("text", 256).alias("_digest")
        token_weights = _explode_tokens(df.select("text").distinct(), digest).join(
            self.weights, "token"
        )
        sums = struct(*(F.sum(label).alias(label) for label in self.priors)).alias(
            "_sums"
        )
        scored = df.select("*", digest).join(
            token_weights.groupBy("_digest").agg(sums), "_digest", "left"
        )
        scores = (
            struct(
                *alias_columns(
                    score=prior + zeroifnull(f"_sums.{label}"), label=lit(label)
                )
            )
            for label, prior in self.priors.items()
        )
        return scored.select(
            *df.columns, array_max(array(*scores)).label.alias("sentiment")
        )


def build_labelled_posts(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per post with its maximum `text`, `split`, and `label` if annotators agree."""
    texts = posts.groupBy("tweet_id").agg(F.max("text").alias("text"))
    annotations = labels.select(
        "tweet_id", _label_index(SENTIMENTS).alias("choice")
    ).dropna()
    consensus_index = when(F.min("choice") == F.max("choice"), F.min("choice"))
    label = get(lit(list(SENTIMENTS)), consensus_index).alias("label")
    split = when(isnull("label"), UNLABELLED).otherwise(split_by_id())
    consensus_labels = annotations.groupBy("tweet_id").agg(label)
    return texts.join(consensus_labels, "tweet_id", "left").withColumn("split", split)


def train(examples: DataFrame, folder: str | None = None) -> SentimentModel:
    """Fit on the training split of `examples` and save the model to a new `folder`.

    Training uses only counts, so it is deterministic. Without informative tokens, the model
    predicts the majority class, or 'neutral' if there are no training posts.
    """
    spark = examples.sparkSession
    train_posts = examples.filter(col("split") == TRAIN)
    label_counts = dict(sorted(train_posts.groupBy("label").count().collect())) or {
        "neutral": 1
    }
    selected_tokens = reliable_checkpoint(
        _select_informative_tokens(train_posts, label_counts)
    )
    totals = selected_tokens.agg(
        *(F.sum(col(label) + 1) for label in label_counts)
    ).first()
    weights = (
        (FIXED_POINT_SCALE * log((col(label) + 1) / (total or 1)))
        .cast("long")
        .alias(label)
        for label, total in zip(label_counts, totals)
    )
    folder = output_folder(spark, folder)
    priors = {
        label: round(FIXED_POINT_SCALE * math.log(count))
        for label, count in label_counts.items()
    }
    weights_df = write_parquet(
        selected_tokens.select("token", *weights), f"{folder}/weights"
    )
    FileSystem(spark, folder).create_text(f"{folder}/priors.json", json.dumps(priors))
    return SentimentModel(priors, weights_df)


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the test accuracy of the model and of the majority training label."""
    is_test = col("split") == TEST
    groups = predictions.filter("label IS NOT NULL").groupBy("label")
    per_label = groups.agg(
        *alias_columns(
            trained=count_if(~is_test),
            tested=count_if(is_test),
            right=count_if(is_test & (col("sentiment") == col("label"))),
        )
    )
    baseline_correct = max_by("tested", struct("trained", "label"))
    return per_label.agg(
        *alias_columns(
            training_posts=F.sum("trained"),
            test_posts=F.sum("tested"),
            accuracy=try_divide(F.sum("right"), F.sum("tested")),
            baseline_accuracy=try_divide(baseline_correct, F.sum("tested")),
        )
    )


def _label_index(labels: Iterable[str]) -> Column:
    """Return the zero-based index of a row's label in `labels`, or -1 if it is not listed."""
    return (array_position(lit(list(labels)), col("label")) - 1).cast("int")


def _explode_tokens(df: DataFrame, key: Column | str) -> DataFrame:
    tokens = array_distinct(regexp_extract_all(lower("text"), lit(TOKEN), 1))
    keyed_texts = df.select(key, "text")
    return keyed_texts.withColumn("token", explode(array_remove(tokens, ""))).drop(
        "text"
    )


def _select_informative_tokens(
    train_posts: DataFrame, label_counts: dict[str, int]
) -> DataFrame:
    """Return per-label post counts for the tokens that pass the chi-squared test."""
    total_posts = sum(label_counts.values())
    observed = {label: count_if(col("label") == label) for label in label_counts}
    chi_squared = lit(0.0)
    for label, count in label_counts.items():
        expected = F.count("*") * (count / total_posts)
        chi_squared += (observed[label] - expected) ** 2 / expected
    by_token = _explode_tokens(train_posts, "label").groupBy("token")
    scores = by_token.agg(*alias_columns(**observed, score=chi_squared))
    return scores.filter(col("score") >= MIN_CHI_SQUARED)
