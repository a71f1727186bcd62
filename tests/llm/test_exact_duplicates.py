"""Test that chunk-based deduplication is exact, even when chunk fingerprints collide."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from postloom.llm import queries, sql
from postloom.llm.exact_duplicates import (
    split_content_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    sha256_hex,
    create_documents_df,
    make_numbered_docs,
    prose,
    text_of,
    add_conflicting_columns,
)

SIMILAR_TEXTS = ["a.b.", "b.a.", "a.b.", "a.a.b.", "a.b", "A.b.", "a.b. ", "é", "é"]
ROWS = EDGE_CASE_DOCS + make_numbered_docs(
    [*SIMILAR_TEXTS, prose(10, 40_000), prose(10, 40_001), prose(4)]
)


def brute_force_exact_duplicates(rows: list[dict]):
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row["doc_id"] is None, -(row["doc_id"] or 0))
    ):
        groups[text_of(row)].append(row)
    for text, group in groups.items():
        for rank, row in enumerate(group):
            yield row, (
                row["doc_id"],
                group[0]["doc_id"],
                len(group),
                rank == 0,
                sha256_hex(text),
            )


@pytest.mark.parametrize(
    "options", [{}, {"sentences_per_chunk": 1, "fingerprint": length}]
)
def test_handles_edge_cases_with_default_and_colliding_fingerprints(spark, options):
    result_df = find_exact_duplicates(create_documents_df(spark, ROWS), **options)
    assert_same_rows(
        result_df, [expected for _, expected in brute_force_exact_duplicates(ROWS)]
    )


def test_deduplication_keeps_one_complete_row_per_text(spark):
    expected = [
        row
        for row, (_, _, _, is_canonical, _) in brute_force_exact_duplicates(ROWS)
        if is_canonical
    ]
    assert_same_rows(
        drop_exact_duplicates(create_documents_df(spark, ROWS)),
        add_conflicting_columns(expected),
    )


def test_chunks_reconstruct_text_and_insertion_changes_only_local_chunks(spark):
    texts = [prose(1, 3000), f"Added {prose(1, 3000)}"]
    chunks = (
        split_content_chunks(create_documents_df(spark, make_numbered_docs(texts, 0)))
        .sort("position")
        .collect()
    )
    before, after = ([row.chunk for row in chunks if row.doc_id == n] for n in (0, 1))
    assert "".join(before).encode("latin-1") == texts[0].encode()
    assert len(before) > 10 and len(set(after) - set(before)) <= 2


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_matches_duckdb_on_generated_documents(spark, data_dir):
    assert_same_rows(
        queries.exact_dedup(spark, data_dir), run_sql(data_dir, sql.EXACT_DEDUP)
    )
