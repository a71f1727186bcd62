"""Repeat removal matches a brute-force window count, and the index is a valid run-length BWT."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postloom.llm import queries, run_index
from postloom.llm.repeated_spans import remove_repeats
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    sha256_hex,
    create_documents_df,
    make_numbered_docs,
    prose,
    stored_rows,
    text_of,
)

BYTE_STRING_LISTS = st.lists(
    st.text("ab\0", max_size=40).map(str.encode), min_size=1, max_size=5
)


def brute_force_repeated_spans(rows: list[dict], min_length: int) -> list[tuple]:
    texts = [text_of(row).encode() for row in rows]
    window_counts = Counter(
        hash(data[i : i + min_length])
        for data in texts
        for i in range(len(data) - min_length + 1)
    )
    results = []
    for row, data in zip(rows, texts):
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if window_counts[hash(data[i : i + min_length])] > 1:
                repeat_mask[i : i + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        retained = b"".join(
            data[slice(*match.span())] for match in re.finditer(b"\0+", repeat_mask)
        )
        results.append((row["doc_id"], len(data), spans, retained))
    return results


@given(BYTE_STRING_LISTS)
@settings(deadline=None)
def test_index_encodes_bwt_and_samples_suffix_array_at_run_ends(strings):
    text, _ = run_index.concat_with_sentinels(strings)
    suffix_array = np.array(sorted(range(len(text)), key=lambda i: text[i:].tolist()))
    index = run_index.build_index(text)
    assert (
        np.repeat(index.symbols, index.lengths).tolist()
        == text[suffix_array - 1].tolist()
    )
    assert (
        index.last_suffixes.tolist()
        == suffix_array[np.cumsum(index.lengths) - 1].tolist()
    )


@given(BYTE_STRING_LISTS)
@settings(deadline=None)
def test_matching_statistics_equal_longest_repeated_prefix_lengths(strings):
    suffixes = [
        string[start:] for string in strings for start in range(len(string) + 1)
    ]
    prefix_counts = Counter(
        suffix[:length] for suffix in suffixes for length in range(1, len(suffix) + 1)
    )
    expected = [
        sum(prefix_counts[suffix[: n + 1]] > 1 for n in range(len(suffix)))
        for suffix in suffixes
    ]
    text, _ = run_index.concat_with_sentinels(strings)
    assert (
        run_index.compute_matching_statistics(
            run_index.build_index(text), text
        ).tolist()
        == expected
    )


def test_duplicates_add_few_runs():
    def count_runs(num_copies: int) -> int:
        return len(
            run_index.build_index(
                run_index.concat_with_sentinels([prose(1).encode()] * num_copies)[0]
            ).symbols
        )

    assert count_runs(200) <= count_runs(1) + 200


def test_handles_shard_too_large_for_packed_sort_keys():
    random_bytes = random.Random(0).randbytes(2**21 + 2**16)
    spans = run_index.find_repeated_spans([random_bytes, random_bytes[1000:1300]], 200)
    assert np.transpose(spans).tolist() == [[0, 1000, 1300], [1, 0, 300]]


def test_matches_brute_force_on_edge_cases_and_at_min_length(spark):
    passage = re.sub("[^a-z ]", "", prose(20, 300))
    texts = [
        *(f"{delimiter}{passage[:199]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{passage[200:400]}{delimiter}" for delimiter in "34"),
        f"{passage[400:650]}|{passage[400:650]}",
        *(passage[700:850], passage[850:1000], passage[700:1000]),
        *(
            "y" * 200,
            "z" * 201,
            "ab" * 101,
            f"é{passage[1000:1200]}é",
            f"©{passage[1000:1200]}è",
        ),
        prose(10, 40_000)[65_000:140_000],
    ]
    rows = EDGE_CASE_DOCS + make_numbered_docs(texts)
    assert_same_rows(
        remove_repeats(create_documents_df(spark, rows)),
        brute_force_repeated_spans(rows, 200),
    )


@pytest.mark.parametrize(("length", "crowd"), [(1, 4), (12, 2), (60, 4)])
def test_matches_brute_force_with_hot_anchors(spark, length, crowd):
    rng = random.Random(length)

    def make_padding() -> str:
        return "".join(rng.choices("ab", k=rng.randrange(40)))

    shared_passages = [prose(1, 8), prose(2, 30)]
    bodies = (
        rng.choice([*shared_passages, "a" * rng.randrange(400)]) for _ in range(150)
    )
    rows = make_numbered_docs(make_padding() + body + make_padding() for body in bodies)
    actual_df = remove_repeats(create_documents_df(spark, rows), length, crowd)
    assert_same_rows(actual_df, brute_force_repeated_spans(rows, length))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []


def test_matches_brute_force_on_generated_documents(spark, data_dir):
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256_hex(retained))
        for doc_id, size, spans, retained in brute_force_repeated_spans(
            stored_rows(data_dir), 200
        )
    ]
    assert_same_rows(queries.repeated_spans(spark, data_dir), expected)
