"""The factorisation machine matches the naive pairwise sum and learns feature interactions."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from postloom.llm import queries
from postloom.llm.corpus import read_corpus_table
from postloom.llm.quality_classifier import (
    FactorisationMachine,
    SparseMatrix,
    train_quality_classifier,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_doc,
    create_documents_df,
    make_numbered_docs,
    prose,
    add_conflicting_columns,
)

# Low-quality documents are generated by corrupting the high-quality ones.
HIGH_QUALITY_DOCS = make_numbered_docs(map(prose, range(40)), 100)
LOW_QUALITY_DOCS = make_numbered_docs(
    (prose(seed).upper().replace(" ", "!!! ") for seed in range(40)), 200
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").coalesce(1)


def test_forward_pass_matches_naive_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=6)
    factors = rng.normal(size=(3, 6))
    values = rng.random(6)
    model = FactorisationMachine(np.array([0.3]), weights, factors, None, None)
    (probability,), _ = model.forward(
        SparseMatrix(1, np.zeros(6, int), np.arange(6), values)
    )
    scaled_factors = (factors * values).T
    logit = (
        0.3
        + weights @ values
        + sum(left @ right for left, right in combinations(scaled_factors, 2))
    )
    assert probability == pytest.approx(1 / (1 + np.exp(-logit)))


def test_learns_interaction_between_word_and_metadata(spark):
    rows = [
        make_doc(n, ("cat", "dog")[n % 2], source=("web", None)[n // 2 % 2])
        for n in range(40)
    ]
    xor_labels = [(n, (n + n // 2) % 2) for n in range(40)]
    docs_df = create_documents_df(spark, rows)
    scores_df = train_quality_classifier(
        docs_df, labels(spark, xor_labels), ["source"]
    ).scores(docs_df)
    assert_same_rows(scores_df.withColumn("score", F.round("score")), xor_labels)


def test_handles_edge_case_rows_and_labels_regardless_of_partitioning(spark):
    train_labels = [
        (row["doc_id"], int(row in HIGH_QUALITY_DOCS))
        for row in HIGH_QUALITY_DOCS[:30] + LOW_QUALITY_DOCS[:30]
    ]
    labels_df = labels(
        spark,
        [
            *train_labels,
            train_labels[0],
            (None, 1),
            (5, None),
            (6, 7),
            (999, 0),
            (7, 1),
        ],
    )
    docs_df = create_documents_df(
        spark, EDGE_CASE_DOCS + HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS
    )
    classifier = train_quality_classifier(docs_df, labels_df, max_training_rows=50)
    assert_same_rows(
        classifier.accepted(
            create_documents_df(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS)
        ),
        add_conflicting_columns(HIGH_QUALITY_DOCS),
    )

    scores = classifier.scores(docs_df).collect()
    assert len(scores) == docs_df.count() and all(0 <= row.score <= 1 for row in scores)
    assert dict(scores)[1] == dict(scores)[2]
    retrained = train_quality_classifier(
        docs_df.repartition(3), labels_df, max_training_rows=50
    )
    assert_same_rows(retrained.scores(docs_df.repartition(3)), scores)


def test_handles_empty_training_and_scoring_inputs(spark):
    classifier = train_quality_classifier(
        create_documents_df(spark, []), labels(spark, [])
    )
    assert classifier.scores(create_documents_df(spark, [])).collect() == []
    assert {
        row.score
        for row in classifier.scores(
            create_documents_df(spark, EDGE_CASE_DOCS)
        ).collect()
    } == {0.5}


def test_per_class_recall_on_held_out_generated_documents(spark, data_dir):
    labels_df = read_corpus_table(spark, data_dir, "labels")
    held_out_df = queries.quality_scores(spark, data_dir).filter("held_out")
    predictions = held_out_df.join(labels_df, "doc_id").collect()
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in predictions
                    if row.quality == quality
                ]
            )
            > 0.9
        )
