"""Test language ID backoff from words to progressively shorter n-grams, and held-out accuracy."""

import pytest

from postloom.llm import language_id, queries
from postloom.llm.corpus import in_fold, read_corpus_table
from postloom.llm.language_id import identify_languages, train_language_model
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_doc,
    create_documents_df,
    make_numbered_docs,
)

# 'zozo' matches the n-grams of language z, but appears as a whole word only in language k.
TRAINING_DOCS = [
    make_doc(1, "kaka kika kaki, zozo. both", "k"),
    make_doc(2, "kiki kakaka", "k"),
    make_doc(None, None, "k"),
    *[make_doc(3, "zozozo zozozozo both both ozo quu", "z")] * 2,
    make_doc(4, "kaka kaka kaka", None),
    make_doc(5, "1234", "digits"),
]

EXPECTED_LANGUAGES = {
    "KAKA!": "k",
    "zozo": "k",
    "zozozozozo": "z",
    "both": "z",
    "xquux": "z",
    "xqx": "z",
    "kaka " * 30_000 + "ozo " * 60_000: "z",
    "ki" * 50_000: "k",
    "12 + 3 ́": "und",
}


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    return train_language_model(
        create_documents_df(spark, TRAINING_DOCS), str(tmp_path_factory.mktemp("model"))
    )


def test_backoff_and_edge_cases_are_independent_of_broadcast_vocabulary_size(
    spark, model, monkeypatch
):
    docs_df = create_documents_df(
        spark, EDGE_CASE_DOCS + make_numbered_docs(EXPECTED_LANGUAGES)
    )
    predictions = identify_languages(docs_df, model).collect()
    lang_by_id = {row.doc_id: row.lang_pred for row in predictions}
    assert [
        lang_by_id[row["doc_id"]] for row in make_numbered_docs(EXPECTED_LANGUAGES)
    ] == list(EXPECTED_LANGUAGES.values())
    assert len(predictions) == len(EDGE_CASE_DOCS) + len(EXPECTED_LANGUAGES)
    assert sum(row.lang_pred == "und" for row in predictions) == 5
    assert all(0 < row.score <= 1 or row[1:] == ("und", 0) for row in predictions)
    assert lang_by_id[11] in model.languages

    monkeypatch.setattr(language_id, "SENT_WORDS", 1)
    assert_same_rows(identify_languages(docs_df, model), predictions)


def test_handles_empty_input_and_empty_training_set(spark, model, tmp_path):
    assert identify_languages(create_documents_df(spark, []), model).collect() == []
    empty_model = train_language_model(create_documents_df(spark, []), str(tmp_path))
    assert_same_rows(
        identify_languages(create_documents_df(spark, [make_doc(1, "a")]), empty_model),
        [(1, "und", 0)],
    )


def test_accuracy_on_held_out_generated_documents(spark, data_dir):
    docs_df = read_corpus_table(spark, data_dir, "documents")
    result_df = queries.language_predictions(spark, data_dir).join(docs_df, "doc_id")
    held_out = result_df.filter("held_out").select("lang", "lang_pred").collect()
    assert (result_df.count(), len(held_out)) == (
        docs_df.count(),
        docs_df.filter(in_fold(0, 5)).count(),
    )
    assert sum(lang == predicted for lang, predicted in held_out) >= 0.98 * len(
        held_out
    )
