"""Hashtag co-occurrence analysis: pairs, communities and frequent itemsets."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    octet_length,
    posexplode_outer,
    sequence,
    sort_array,
    try_divide,
)

from postloom.functions.columns import alias_columns
from postloom.functions.text import has_hashtag, split_hashtags
from postloom.operators.graphs import symmetrise_edges, connected_components
from postloom.operators.hashtags import tag_counts, explode_tags
from postloom.session import reliable_checkpoint
from postloom.sources.outputs import materialise_to_scratch

LIST_BYTES_PER_CHUNK = 2048


def count_tag_pairs(posts: DataFrame, left_tags: DataFrame | None = None) -> DataFrame:
    """Count the distinct posts in which each pair of tags co-occurs in the same row.

    Pairs are generated from each row's tag list, avoiding a self-join on tag or post. Lists are
    deduplicated per post before expansion, and very long ones are split across tasks. If
    `left_tags` is given, only pairs whose smaller tag is in its `tag` column are generated.
    """
    num_chunks = F.ceil(octet_length("hashtags") / LIST_BYTES_PER_CHUNK)
    chunk_id = explode(sequence(lit(0), num_chunks - 1)).alias("share")
    multi_tag_posts = posts.filter(col("hashtags").contains(","))
    tag_lists = multi_tag_posts.select("tweet_id", "hashtags", chunk_id).distinct()
    sorted_lists = tag_lists.withColumns(
        {"shares": num_chunks, "tags": sort_array(array_distinct(split_hashtags()))}
    )
    exploded = sorted_lists.select(
        "*", posexplode_outer("tags").alias("index", "tag_a")
    )
    exploded = exploded.filter(col("index") % col("shares") == col("share"))
    if left_tags is not None:
        exploded = exploded.join(left_tags, col("tag_a") == col("tag"), "left_semi")
    right_tag = explode(F.slice("tags", col("index") + 2, array_size("tags")))
    pairs = exploded.select("tweet_id", "tag_a", right_tag.alias("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(
        count_distinct("tweet_id").alias("tweet_count")
    )


def tag_communities(posts: DataFrame, min_posts: int = 2) -> DataFrame:
    """Find connected components of tags, linking pairs that co-occur in at least `min_posts` posts.

    Each community is labelled with its smallest tag. An isolated tag forms its own community.
    """
    frequent_tags = materialise_to_scratch(
        tag_counts(posts).filter(col("occurrences") >= min_posts).select("tag")
    )
    frequent_pairs = count_tag_pairs(posts, frequent_tags).filter(
        col("tweet_count") >= min_posts
    )
    edges = reliable_checkpoint(
        frequent_pairs.select(*alias_columns(source="tag_a", target="tag_b"))
    )
    components = connected_components(edges)
    communities = materialise_to_scratch(
        components.groupBy("root").agg(
            *alias_columns(community=F.min("node"), community_size=count("*"))
        )
    )
    occurrences = explode_tags(posts).toDF("node")
    adjacency = symmetrise_edges(edges).unionByName(
        occurrences, allowMissingColumns=True
    )
    degrees = adjacency.groupBy("node").agg(count("neighbour").alias("links"))
    return degrees.join(components.join(communities, "root"), "node", "left").select(
        *alias_columns(
            tag="node",
            community=coalesce("community", "node"),
            community_size=coalesce("community_size", lit(1)),
        ),
        "links",
    )


def frequent_tag_sets(
    posts: DataFrame, min_support: float = 0.001, min_posts: int = 3
) -> DataFrame:
    """Mine itemsets of two or more tags that meet `min_posts` and `min_support` among tagged posts.

    A post's basket is the union of its tags across all snapshots. Infrequent tags are dropped
    before baskets are built, so a basket stays small even for a post with very many rows.
    """
    tagged_post_count = (
        posts.filter(has_hashtag()).select("tweet_id").distinct().count()
    )
    min_count = max(min_posts, ceil(tagged_post_count * Fraction(str(min_support))))
    frequent_tags = materialise_to_scratch(
        tag_counts(posts).filter(col("occurrences") >= min_count)
    )
    occurrences = explode_tags(posts, "tweet_id").join(
        frequent_tags, "tag", "left_semi"
    )
    baskets = occurrences.groupBy("tweet_id").agg(collect_set("tag").alias("items"))
    baskets = reliable_checkpoint(
        baskets.filter(array_size("items") > 1).select("items")
    )

    # FP-growth rounds fractional support up to a count. Subtract 0.5 to get exactly `min_count`.
    support = (min_count - 0.5) / max(baskets.count(), min_count)
    itemsets = FPGrowth(minSupport=support).fit(baskets).freqItemsets
    return itemsets.filter(
        (array_size("items") > 1) & (col("freq") >= min_count)
    ).select(
        *alias_columns(
            tags=array_join(sort_array("items"), ","),
            set_size=array_size("items"),
            tweet_count="freq",
            support=try_divide("freq", lit(tagged_post_count)),
        )
    )
