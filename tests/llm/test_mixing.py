"""Source mixing meets each token target with whole documents and favours high-quality ones."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from postloom.llm import mixing, queries
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_doc,
    create_documents_df,
    stored_rows,
    text_of,
    add_conflicting_columns,
)


def count_tokens(row: dict) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text_of(row)))


def compute_redistributed_targets(sizes: Counter, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        remaining = budget * sizes.total() - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not over_cap:
            return shares | capped
        capped |= over_cap


def assert_meets_targets(allocation: list, rows: list[dict]) -> None:
    assert Counter((row.doc_id, row.size) for row in allocation) == Counter(
        (row["doc_id"], count_tokens(row)) for row in rows
    )
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += count_tokens(row)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_redistributed_targets(
        sizes, dict(zip(sorted_sources, [3, 1, 2] * len(sizes))), 1.5
    )
    for source, target in targets.items():
        source_rows = [row for row in allocation if row.source == source]
        assert all(
            row[2:4] == (sizes[source], pytest.approx(target)) for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        copies = {row.copies for row in source_rows if row.size}
        assert copies <= {0, 1} or copies <= {1, 2}


def test_meets_targets_with_edge_cases_and_skew_regardless_of_partitioning(
    spark, set_conf
):
    rng = random.Random(0)
    sources = ["web"] * 4 + ["", "Z", "é", "￿", "\U0001f600", None]
    ids = range(100, 700)
    rows = [
        make_doc(n, "w " * rng.randrange(500), source=rng.choice(sources)) for n in ids
    ]
    rows += [*EDGE_CASE_DOCS, make_doc(99, None, source="without words")]
    docs_df = create_documents_df(spark, rows)
    weight = mixing.round_robin_weights(3, 1, 2)
    allocation = mixing.compute_mix_allocation(docs_df, weight, budget=1.5).collect()
    assert_meets_targets(allocation, rows)

    set_conf("spark.sql.shuffle.partitions", "17")
    assert_same_rows(
        mixing.compute_mix_allocation(docs_df.repartition(5), weight, budget=1.5),
        allocation,
    )


def test_partial_epoch_is_sampled_by_quality_weight(spark):
    docs_df = create_documents_df(spark, [make_doc(n, "one two") for n in range(6000)])
    quality = lit([9.0, 1.0, float("nan")])[(col("doc_id") % 3).cast("int")]
    mixed_df = mixing.mix_sources(docs_df, lit(1), budget=0.05, quality=quality)
    sample_counts = Counter(row.doc_id % 3 for row in mixed_df.collect())
    assert (sample_counts.total(), sample_counts[2]) == (300, 0)
    assert sample_counts[0] == pytest.approx(268, abs=20)


def test_excess_budget_repeats_weighted_sources_up_to_max_epochs(spark):
    rows = [
        make_doc(1, "a b"),
        make_doc(2, "c", source=None),
        make_doc(3, "d", source="other"),
        make_doc(4, " "),
    ]
    weight = mixing.weights_by_source({"web": 1.0, None: 5.0})
    mixed_df = mixing.mix_sources(
        create_documents_df(spark, rows), weight, budget=10, max_epochs=3
    )
    assert_same_rows(mixed_df, add_conflicting_columns(rows[:2] * 3))


def test_empty_input_returns_no_rows(spark):
    assert (
        mixing.compute_mix_allocation(create_documents_df(spark, []), lit(1)).collect()
        == []
    )


def test_meets_targets_on_generated_documents(spark, data_dir):
    assert_meets_targets(
        queries.source_mix(spark, data_dir).collect(), stored_rows(data_dir)
    )
