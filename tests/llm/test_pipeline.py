"""End-to-end pipeline tests covering stage chaining, edge-case rows and executor loss."""

from collections import Counter

import pytest

import corpus_pipeline
from postloom.llm import workspace
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    sha256_hex,
    make_doc,
    create_documents_df,
    make_numbered_docs,
    prose,
    text_of,
)


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(rows: list[dict], labels: list[tuple]) -> str:
        create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
        labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
        labels_df.coalesce(1).write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write


@pytest.fixture
def losing_executors(spark, monkeypatch):
    """Simulate executor loss by dropping all shuffle output after each step is written."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    write_step = workspace.write_step

    def write_and_drop_shuffle_output(*args):
        result = write_step(*args)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return result

    monkeypatch.setattr(workspace, "write_step", write_and_drop_shuffle_output)


def test_applies_every_stage(spark, write_corpus, tmp_path, losing_executors):
    clean_docs = [
        make_doc(n, prose(n), source=f"source {n % 3}") for n in range(100, 160)
    ]
    # Generate low-quality documents by corrupting clean text.
    low_quality_docs = make_numbered_docs(
        (prose(n).upper().replace(" ", "### ") for n in range(20)), 200
    )
    duplicate_docs = [make_doc(300, prose(100)), make_doc(301, prose(101, 121))]
    rows = EDGE_CASE_DOCS + clean_docs + low_quality_docs + duplicate_docs
    corpus_dir = write_corpus(
        rows, [(row["doc_id"], int(row not in low_quality_docs)) for row in rows[::2]]
    )
    token_rows = corpus_pipeline.run(spark, corpus_dir, f"{tmp_path}/out").collect()

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}") for name in stage_names[:-1]
    ]
    assert all(
        stage_df.dtypes == create_documents_df(spark, []).dtypes
        for stage_df in stage_dfs
    )
    accepted, exact_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in stage_df.collect()) for stage_df in stage_dfs
    )
    assert {n for n in accepted if n and n >= 100} == {*range(100, 160), 300, 301}
    assert (accepted[7], exact_deduped[7], exact_deduped[100], exact_deduped[300]) == (
        2,
        1,
        0,
        1,
    )
    assert {n for n in exact_deduped - near_deduped if n and n >= 100} == {301}
    assert set(mixed) <= set(near_deduped) and {mixed[n] for n in range(101, 160)} == {
        2
    }
    assert Counter((row.doc_id, row.decoded_sha256) for row in token_rows) == Counter(
        (row.doc_id, sha256_hex(text_of(row))) for row in stage_dfs[-1].collect()
    )


@pytest.mark.parametrize(
    "rows", [[], [make_doc(None, None, None, None)] * 2], ids=["empty", "nulls"]
)
def test_empty_or_null_input_produces_no_tokens(spark, write_corpus, rows):
    assert corpus_pipeline.run(spark, write_corpus(rows, [])).collect() == []
