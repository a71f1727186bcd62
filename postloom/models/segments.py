"""Cluster authors by post volume, average likes and hashtag usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from postloom.functions.columns import alias_columns
from postloom.functions.engagement import total
from postloom.session import cached, reliable_checkpoint

FEATURES = ("activity", "appeal", "tag_share")

AUTHORS_PER_TASK = 250_000

# Round means and standard deviations so that scaled features don't depend on task completion order.
DECIMALS = 8


def build_author_features(posts: DataFrame) -> DataFrame:
    """Compute each author's log row count, log mean likes and fraction of rows with hashtags."""
    return posts.groupBy("user_id").agg(
        *alias_columns(
            activity=log1p(count("*")),
            appeal=log1p(total("greatest(like_count, 0)") / count("*")),
            tag_share=count_if(col("hashtags") != "") / count("*"),
        )
    )


def segment_authors(
    posts: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Return each author's features and `segment`, assigned by k-means on standardised features.

    Authors with identical features are fitted as one weighted point. Points are partitioned and
    sorted by value only, so the seeded initialisation and the result are the same on any cluster.
    """
    authors = reliable_checkpoint(build_author_features(posts))
    author_count, *feature_stats = authors.agg(
        count("*"), *map(_mean_and_stddev, FEATURES)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return authors.withColumn("segment", lit(0))

    scaled = [
        _standardise(name, *stats) for name, stats in zip(FEATURES, feature_stats)
    ]
    vector = array_to_vector(array(*scaled)).alias("features")
    points = authors.groupBy(*FEATURES).count()
    partitioned = points.repartition(author_count // AUTHORS_PER_TASK + 1, *FEATURES)
    k_means = KMeans(
        k=num_segments, seed=seed, weightCol="count", predictionCol="segment", tol=0.01
    )
    with cached(
        partitioned.sortWithinPartitions(*FEATURES).select(vector, "count")
    ) as weighted:
        model = k_means.fit(weighted)
    return model.transform(authors.select("*", vector)).drop("features")


def summarise_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's author count and centroid, in unscaled feature units."""
    centroid = [avg(name).alias(name) for name in FEATURES]
    return segmented.groupBy("segment").agg(count("*").alias("authors"), *centroid)


def _mean_and_stddev(name: str) -> Column:
    return struct(F.round(avg(name), DECIMALS), F.round(stddev_pop(name), DECIMALS))


def _standardise(name: str, mean: float, stddev: float) -> Column:
    return (col(name) - mean) / stddev if stddev else lit(0.0)
