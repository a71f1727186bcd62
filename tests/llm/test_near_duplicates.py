"""Signatures estimate probability Jaccard similarity, and clusters match a brute-force search."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from postloom.llm import probminhash, queries
from postloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_doc,
    create_documents_df,
    make_numbered_docs,
    prose,
    stored_rows,
    text_of,
    add_conflicting_columns,
)


def compute_shingle_weights(text: str, size: int = 5) -> dict:
    words = text.lower().split()
    counts = Counter(
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(left: dict, right: dict) -> float:
    x, y = np.array(
        [(left.get(shingle, 0), right.get(shingle, 0)) for shingle in left | right]
    ).T
    return sum(1 / np.maximum(x / a, y / b).sum() for a, b in zip(x, y) if a and b)


def are_near_duplicates(left: dict, right: dict) -> bool:
    """Check for similarity >= 0.8, prefiltering on the shared weight fraction (an upper bound)."""
    shared_fraction = sum(
        left[shingle] for shingle in left.keys() & right.keys()
    ) / sum(left.values())
    return shared_fraction > 0.79 and probability_jaccard(left, right) >= 0.8 - 1e-9


def brute_force_near_duplicates(rows: list[dict]):
    weights = [compute_shingle_weights(text_of(row)) for row in rows]
    inverted_index = defaultdict(list)
    for row_index, shingles in enumerate(weights):
        for shingle in shingles:
            inverted_index[shingle].append(row_index)
    clusters = np.arange(len(rows))
    candidate_groups = set(map(tuple, inverted_index.values()))
    for a, b in {pair for group in candidate_groups for pair in combinations(group, 2)}:
        if clusters[a] != clusters[b] and are_near_duplicates(weights[a], weights[b]):
            clusters[clusters == clusters[a]] = clusters[b]
    for label in set(clusters):
        ids = [
            rows[row_index]["doc_id"] for row_index in np.flatnonzero(clusters == label)
        ]
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        yield from (
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    "texts",
    [
        ("a b c d", "a b c e"),
        ("a " * 90 + "b c", "a b " + "c " * 20 + "d"),
        (prose(1, 3000), prose(1, 2000) + prose(2, 500)),
    ],
    ids=["equal weights", "unequal weights", "long"],
)
def test_signatures_estimate_exact_similarity(texts):
    expected = probability_jaccard(
        *(compute_shingle_weights(text, 1) for text in texts)
    )
    weighted_sets = probminhash.build_weighted_sets(pa.array(texts), 1)
    assert probminhash.probability_jaccard(*weighted_sets) == pytest.approx(expected)
    left, right = probminhash.compute_signatures(pa.array(texts), 1, 8192)
    assert (left == right).mean() == pytest.approx(expected, abs=0.02)


def test_signatures_are_independent_of_batching():
    texts = pa.array([text_of(row) for row in EDGE_CASE_DOCS])
    unbatched = [
        probminhash.compute_signatures(texts[n : n + 1], 5, 256)[0]
        for n in range(len(texts))
    ]
    assert (probminhash.compute_signatures(texts, 5, 256) == unbatched).all()


def test_matches_brute_force_on_edge_cases_and_at_threshold(spark):
    texts = [
        prose(20, 104),
        prose(20, 84),
        prose(21, 104),
        prose(21, 83),
        prose(10, 39_000),
    ]
    rows = EDGE_CASE_DOCS + make_numbered_docs(
        [*texts, prose(5).upper(), "two words", "Two\nwords", "two more"]
    )
    assert_same_rows(
        find_near_duplicates(create_documents_df(spark, rows)),
        brute_force_near_duplicates(rows),
    )


def test_matches_brute_force_with_hot_buckets_and_transitive_chains(spark):
    rng = random.Random(0)
    words = prose(3, 500).split()
    rows = make_numbered_docs(
        [
            *(apply_random_edits(prose(1), 1, rng) for _ in range(40)),
            *(apply_random_edits(prose(2, 150), 2, rng) for _ in range(60)),
            *(" ".join(words[start : start + 100]) for start in range(0, 400, 9)),
            *(f"{prose(4, 80)} {prose(n // 2 + 10, 20 + n % 2)}" for n in range(80)),
        ]
    )
    actual_df = find_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(block=4)
    )
    assert_same_rows(actual_df, brute_force_near_duplicates(rows))


def test_clusters_exact_duplicates_with_null_or_duplicate_ids(spark):
    exact_duplicates = make_numbered_docs([prose(1)] * 60)
    null_id_docs = [
        make_doc(None, prose(2)),
        make_doc(None, prose(2)),
        make_doc(None, prose(2, 121)),
    ]
    duplicate_id_docs = [
        make_doc(1, prose(1, 121)),
        make_doc(1, prose(3)),
        make_doc(1, prose(3, 121)),
    ]
    rows = exact_duplicates + null_id_docs + duplicate_id_docs
    assert_same_rows(
        find_near_duplicates(create_documents_df(spark, rows)),
        brute_force_near_duplicates(rows),
    )


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    expected = [make_doc(1, prose(1)), make_doc(None, prose(2))]
    rows = [*expected, *expected, make_doc(2, prose(1, 121))]
    assert_same_rows(
        drop_near_duplicates(create_documents_df(spark, rows)),
        add_conflicting_columns(expected),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_rejects_threshold_too_low_for_lsh_bands():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0.3)


def test_matches_brute_force_on_generated_documents(spark, data_dir):
    assert_same_rows(
        queries.near_dedup(spark, data_dir),
        brute_force_near_duplicates(stored_rows(data_dir)),
    )
