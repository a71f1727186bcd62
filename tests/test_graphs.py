"""Tests of communities, frequent itemsets and PageRank against brute-force implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from postloom.operators import authors, cooccurrence, graphs
from postloom.plans import hashtags, learning
from postloom.sources.inputs import read_posts
from tests.compare import assert_same_rows, table_to_dicts
from tests.rows import make_post, create_posts_df


def tags_of(row: dict) -> set[str]:
    return {tag.strip() for tag in (row["hashtags"] or "").split(",")} - {""}


def find_connected_components(nodes, edges) -> dict[str, set[str]]:
    components = {node: {node} for node in nodes}
    for source, target in edges:
        merged = components[source] | components[target]
        components |= dict.fromkeys(merged, merged)
    return components


def compute_exact_pagerank(rows: list[dict]) -> dict[str, tuple]:
    def lower_ascii(name: str) -> str:
        return name.encode().lower().decode()

    nodes = sorted({lower_ascii(row["username"]) for row in rows})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for row in rows:
        for name in set(
            map(lower_ascii, re.findall(r"@(\w+)", row["text"], re.ASCII))
        ) & set(nodes):
            adjacency[nodes.index(name), nodes.index(lower_ascii(row["username"]))] = 1
    np.fill_diagonal(adjacency, 0)
    transitions = np.where(adjacency.any(axis=0), adjacency, 1)
    coefficients = np.eye(len(nodes)) - 0.85 * transitions / transitions.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    return {
        node: (in_degree, pytest.approx(score, rel=1e-6))
        for node, in_degree, score in zip(nodes, adjacency.sum(axis=1), scores)
    }


def collect_by_username(ranking_df) -> dict[str, tuple]:
    return {row.username: (row.mentioned_by, row.score) for row in ranking_df.collect()}


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def stored(spark, request):
    input_dir = request.getfixturevalue(request.param)
    return input_dir, table_to_dicts(read_posts(spark, input_dir))


def test_hashtag_communities(spark, stored):
    input_dir, rows = stored
    occurrences = {
        (pair, row["tweet_id"])
        for row in rows
        for pair in combinations(sorted(tags_of(row)), 2)
    }
    edges = [
        pair
        for pair, count in Counter(pair for pair, _ in occurrences).items()
        if count >= 2
    ]
    degree = Counter(tag for pair in edges for tag in pair)
    components = find_connected_components(set().union(*map(tags_of, rows)), edges)
    expected = [
        (tag, min(members), len(members), degree[tag])
        for tag, members in components.items()
    ]
    assert_same_rows(hashtags.hashtag_communities(spark, input_dir), expected)


def test_long_tag_list_counts_each_pair_once(spark):
    tags = [f"tag{n}" for n in range(800)]
    rows = [
        make_post(hashtags=",".join(tags)),
        make_post(hashtags=",".join(reversed(tags))),
    ]
    pairs = cooccurrence.count_tag_pairs(create_posts_df(spark, rows)).filter(
        "tag_a < tag_b"
    )
    assert_same_rows(pairs.groupBy("tweet_count").count(), [(1, 800 * 799 // 2)])


def test_connected_components_of_long_chain_and_star(spark):
    chain = [f"c{n}" for n in range(1500)]
    random.Random(1).shuffle(chain)
    edges = [*zip(chain, chain[1:]), *(("hub", f"s{n}") for n in range(500)), ("", "x")]
    table = pa.table(list(zip(*edges)), names=["source", "target"])
    sizes = (
        graphs.connected_components(spark.createDataFrame(table))
        .groupBy("root")
        .count()
    )
    assert sorted(row["count"] for row in sizes.collect()) == [2, 501, 1500]


def test_frequent_itemsets(spark, stored):
    input_dir, rows = stored
    tweet_ids_by_tag = defaultdict(set)
    for row in rows:
        for tag in tags_of(row):
            tweet_ids_by_tag[tag].add(row["tweet_id"])
    total = len(set().union(*tweet_ids_by_tag.values()))
    min_support = max(3, total / 1000)
    frequent_tags = {
        tag: ids for tag, ids in tweet_ids_by_tag.items() if len(ids) >= min_support
    }
    itemsets, expected = {(tag,): ids for tag, ids in frequent_tags.items()}, []
    while itemsets:
        itemsets = {
            (*tags, tag): itemset_tweet_ids & tag_tweet_ids
            for tags, itemset_tweet_ids in itemsets.items()
            for tag, tag_tweet_ids in frequent_tags.items()
            if tag > tags[-1] and len(itemset_tweet_ids & tag_tweet_ids) >= min_support
        }
        expected += [
            (",".join(tags), len(tags), len(ids), len(ids) / total)
            for tags, ids in itemsets.items()
        ]
    assert expected
    assert_same_rows(hashtags.frequent_hashtag_sets(spark, input_dir), expected)


def test_tags_are_merged_by_tweet_id_for_baskets_but_not_pairs(spark):
    posts = create_posts_df(
        spark, [make_post(tweet_id=n, hashtags=tag) for n in "123" for tag in "ab"]
    )
    assert_same_rows(cooccurrence.frequent_tag_sets(posts), [("a,b", 2, 3, 1.0)])
    assert_same_rows(
        cooccurrence.tag_communities(posts), [("a", "a", 1, 0), ("b", "b", 1, 0)]
    )


def test_influence_matches_exact_pagerank(spark, data_dir):
    expected = compute_exact_pagerank(table_to_dicts(read_posts(spark, data_dir)))
    assert collect_by_username(learning.author_influence(spark, data_dir)) == expected


def test_influence_with_closed_cycle_and_high_degree_node(spark, monkeypatch):
    monkeypatch.setattr(graphs, "MIN_EDGES_TO_RELAY", 2)
    rows = [
        make_post(username="Ann", text="@BOB @bob @ann @nobody"),
        make_post(username="bob", text="mail@annÉ"),
        make_post(username="É", text="@ann @bob @c @d_1"),
        make_post(username="", text="@c"),
        *(make_post(username=name, text="@ @@") for name in ("c", "d_1", "é")),
    ]
    assert collect_by_username(
        authors.influence(create_posts_df(spark, rows))
    ) == compute_exact_pagerank(rows)


@pytest.mark.parametrize(
    "operator",
    [authors.influence, cooccurrence.tag_communities, cooccurrence.frequent_tag_sets],
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(create_posts_df(spark, [])).collect() == []
