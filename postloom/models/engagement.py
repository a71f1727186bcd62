"""Predict a post's log engagement from its author, tags, text and time of day.

Authors and tags are target-encoded using per-category training statistics (the `traits` table). A
linear regression combines these encodings with text and hour features. The table grows with the
data, so it is joined and never collected to the driver.
"""

from dataclasses import dataclass
from math import tau

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    avg,
    coalesce,
    col,
    cos,
    count,
    greatest,
    isnotnull,
    lit,
    log1p,
    octet_length,
    posexplode,
    sin,
    sqrt,
    struct,
    substring,
    when,
)

from postloom.functions.columns import all_of, alias_columns
from postloom.functions.text import split_hashtags
from postloom.models.split import TEST, TRAIN, split_by_id
from postloom.operators.joins import skew_join
from postloom.schemas import COUNT_COLUMNS
from postloom.session import reliable_checkpoint
from postloom.sources.outputs import materialise_to_scratch, write_parquet

# Smoothing pseudo-counts that shrink each category's mean towards the global mean.
PRIOR_POSTS = {"author": 0.5, "tag": 20}
FEATURES = (
    *PRIOR_POSTS,
    "length",
    "is_repost",
    "is_reply",
    "has_link",
    "hour_sin",
    "hour_cos",
)

# Targets are summed as fixed-point integers and weights are rounded, so that predictions don't
# depend on task completion order.
DECIMALS = 6
FIXED_POINT_SCALE = 10**DECIMALS


@dataclass(frozen=True)
class EngagementModel:
    """Training post counts and target sums per category (`traits`), and regression `weights`."""

    traits: DataFrame
    weights: dict[str, float]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "EngagementModel":
        """Load the model that `train` saved in `folder`."""
        weights = spark.read.parquet(f"{folder}/weights").first().asDict()
        return cls(spark.read.parquet(f"{folder}/traits"), weights)

    def predict(self, posts: DataFrame) -> DataFrame:
        """Return `predicted` per `tweet_id` of flattened posts, ignoring engagement counts."""
        attributes = (
            posts.groupBy("tweet_id")
            .agg(_select_post_attributes())
            .select("tweet_id", "post.*")
        )
        unlabelled = materialise_to_scratch(
            attributes.withColumn("target", lit(None).cast("long"))
        )
        features = _with_features(unlabelled, self.traits, self.weights["mean"])
        return features.select("tweet_id", _prediction_column(self.weights))


def build_examples(posts: DataFrame) -> DataFrame:
    """Return one row per post with valid counts: its attributes, `split` and `actual` value."""
    valid_posts = posts.filter(all_of(col(name) >= 0 for name in COUNT_COLUMNS))
    max_engagement = F.max(sum(col(name).cast("double") for name in COUNT_COLUMNS))
    examples = valid_posts.groupBy("tweet_id").agg(
        log1p(max_engagement).alias("actual"), _select_post_attributes()
    )
    return examples.select("tweet_id", split_by_id().alias("split"), "actual", "post.*")


def train(examples: DataFrame, folder: str) -> tuple[EngagementModel, DataFrame]:
    """Fit on the training split, save the model and return it with predictions for all examples.

    Target encoding is leave-one-out, so features are as noisy in training as they are for unseen
    posts. Test post counts affect only their own `actual` and never leak into the model.
    """
    target = when(
        col("split") == TRAIN, (col("actual") * FIXED_POINT_SCALE).cast("long")
    )
    posts = materialise_to_scratch(examples.withColumn("target", target))
    train_posts = posts.filter("target IS NOT NULL")
    target_aggs = alias_columns(posts=count("*"), total=F.sum("target"))
    train_count, target_sum = train_posts.agg(*target_aggs).first()
    global_mean = target_sum / train_count if train_count else 0.0
    per_category = (
        _extract_categorical_features(train_posts)
        .groupBy("kind", "value")
        .agg(*target_aggs)
    )
    category_stats = write_parquet(per_category, f"{folder}/traits")

    features = reliable_checkpoint(_with_features(posts, category_stats, global_mean))
    weights = {
        "mean": global_mean,
        "intercept": global_mean / FIXED_POINT_SCALE,
        **dict.fromkeys(FEATURES, 0.0),
    }
    if train_count > 1:
        weights |= _fit_regression(features.filter(col("split") == TRAIN))
    weights_df = posts.sparkSession.range(1, numPartitions=1).select(
        *(lit(weight).alias(name) for name, weight in weights.items())
    )
    write_parquet(weights_df, f"{folder}/weights")
    predictions = features.select(
        "tweet_id", "split", "actual", _prediction_column(weights)
    )
    return EngagementModel(category_stats, weights), predictions


def evaluate_rmse(model: EngagementModel, predictions: DataFrame) -> DataFrame:
    """Return one row with the test RMSE of the model and of a training-mean baseline."""

    def rmse(prediction: Column | float) -> Column:
        return sqrt(avg((col("actual") - prediction) ** 2))

    return predictions.filter(col("split") == TEST).agg(
        *alias_columns(
            test_posts=count("*"),
            rmse=rmse(col("predicted")),
            baseline_rmse=rmse(model.weights["mean"] / FIXED_POINT_SCALE),
        )
    )


def _select_post_attributes() -> Column:
    """Return an aggregate that picks one snapshot's attributes, regardless of engagement counts."""
    text = col("text")
    derived_columns = alias_columns(
        length=log1p(octet_length(text)),
        is_repost=text.startswith("RT @"),
        is_reply=text.startswith("@"),
        has_link=text.contains("://"),
        hour=substring("created_at", 12, 2),
    )
    return F.max(struct("user_id", "hashtags", *derived_columns)).alias("post")


def _extract_categorical_features(posts: DataFrame) -> DataFrame:
    """Explode each post into (`kind`, `value`) rows for its author and each distinct tag."""
    distinct_tags = array_distinct(split_hashtags(coalesce("hashtags", lit(""))))
    values = posexplode(array_prepend(distinct_tags, col("user_id"))).alias(
        "index", "value"
    )
    kind = when(col("index") == 0, "author").otherwise("tag")
    return posts.select("tweet_id", "target", values).withColumn("kind", kind)


def _with_features(
    posts: DataFrame, category_stats: DataFrame, global_mean: float
) -> DataFrame:
    """Add cyclical hour features, and author and tag target encodings centred on `global_mean`."""
    with_stats = skew_join(
        _extract_categorical_features(posts),
        category_stats,
        ["kind", "value"],
        frequency="posts",
    )
    other_post_count = col("posts") - isnotnull("target").cast("int")
    residual_sum = (
        col("total") - coalesce("target", lit(0)) - other_post_count * global_mean
    )

    def target_encode(kind: str) -> Column:
        smoothed = (residual_sum / (other_post_count + PRIOR_POSTS[kind])).cast("long")
        return (F.sum(when(col("kind") == kind, smoothed)) / FIXED_POINT_SCALE).alias(
            kind
        )

    encodings = with_stats.groupBy("tweet_id").agg(*map(target_encode, PRIOR_POSTS))
    angle = col("hour").try_cast("int") * (tau / 24)
    with_hour = posts.withColumns({"hour_sin": sin(angle), "hour_cos": cos(angle)})
    joined = with_hour.drop("user_id", "hashtags", "hour", "target").join(
        encodings, "tweet_id", "left"
    )
    return joined.fillna(0.0)


def _fit_regression(features: DataFrame) -> dict[str, float]:
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        features
    )
    model = LinearRegression(labelCol="actual", solver="normal", regParam=1e-3).fit(
        vectors
    )
    weights = {"intercept": model.intercept, **dict(zip(FEATURES, model.coefficients))}
    return {name: round(float(weight), DECIMALS) for name, weight in weights.items()}


def _prediction_column(weights: dict[str, float]) -> Column:
    terms = (col(name).cast("double") * weights[name] for name in FEATURES)
    return greatest(sum(terms) + weights["intercept"], lit(0.0)).alias("predicted")
