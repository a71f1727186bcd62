"""Test that the rare-word index finds all phrase matches and key phrases distinguish licences."""

import re

import pytest

from postloom.llm import queries
from postloom.llm.licenses import Template, compute_idf, scan_licenses
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    create_documents_df,
    make_numbered_docs,
    prose,
    stored_rows,
    text_of,
)


def tokenize_words(row: dict) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text_of(row).encode().lower().decode()
    )


def find_template_matches(words: list[str], templates) -> list[tuple[int, str]]:
    phrases = [(template.words, template.label) for template in templates]
    return [
        (start, label)
        for start, word in enumerate(words)
        for phrase, label in phrases
        if word == phrase[0] and words[start : start + len(phrase)] == phrase
    ]


def test_finds_all_phrase_occurrences_in_edge_cases(spark):
    templates = [
        *queries.BASE_NOTICES,
        Template("echo", "[ok ok]"),
        Template("one", "[cc]"),
    ]
    texts = [
        "UNDER\nthe_MIT--License cc by nc cc-by-nc",
        "mit license; under the mit licenses; under the MİT license; under the mit",
        "license version 2 apache license version 20 apache licenseé version 2 cc\xa0by nc",
        "ok ok ok oK",
        f"{prose(1, 40_000)} Apache License, Version 2.0",
    ]
    rows = EDGE_CASE_DOCS + make_numbered_docs(texts)
    result_df = scan_licenses(create_documents_df(spark, rows), templates)
    assert_same_rows(
        result_df.selectExpr(
            "doc_id", "n_words", "arrays_zip(matches.start, matches.label)"
        ),
        [
            (
                row["doc_id"],
                len(tokenize_words(row)),
                find_template_matches(tokenize_words(row), templates),
            )
            for row in rows
        ],
    )


def test_allows_fuzzy_matches_but_requires_key_phrases(spark):
    expected = {
        "under the terms of the GNU General Public License, version 3": ["gpl-3"],
        "GNU General Public License as published by a foundation; either version 2": [
            "gpl-2"
        ],
        "under the terms of the GNU Lesser General Public License, version 3": ["lgpl"],
        "under the terms of the GNU General Public License": [],
        f"GNU General Public License {prose(1)} version 3": [],
        "Permission is hereby granted, free of charge, to park here": [],
    }
    results = (
        scan_licenses(create_documents_df(spark, make_numbered_docs(expected)))
        .sort("doc_id")
        .collect()
    )
    assert [[match.label for match in row.matches] for row in results] == list(
        expected.values()
    )
    assert 0.5 < results[1].matches[0].score < results[0].matches[0].score == 1


def test_idf_uses_document_frequency(spark):
    docs_df = create_documents_df(
        spark, make_numbered_docs(["the the the the", "MIT a", "mit a", None])
    )
    idf = compute_idf(docs_df, {"the", "mit", "gnu"})
    assert 0 < idf["mit"] < idf["the"] < idf["gnu"]


def test_handles_empty_input_and_rejects_template_without_key_phrase(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(create_documents_df(spark, []), [Template("x", "no brackets")])


def test_detects_licenses_in_generated_documents(spark, data_dir):
    results_by_id = {
        row.doc_id: row for row in queries.license_scan(spark, data_dir).collect()
    }
    for row in stored_rows(data_dir):
        words = tokenize_words(row)
        result = results_by_id.pop(row["doc_id"])
        matches = find_template_matches(words, queries.BASE_NOTICES)
        starts = [start for start, _ in matches] or [None]
        labels = {label for _, label in matches}
        assert result[1:5] == (len(words), len(matches), starts[0], starts[-1])
        assert result.base_labels == ",".join(sorted(labels))
        assert labels <= set(result.labels.split(","))
        assert ("gpl-3" in result.labels) == (
            "gnu general public license" in " ".join(words)
        )
    assert not results_by_id
