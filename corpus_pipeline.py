"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Run it as `python corpus_pipeline.py DATA_DIR [OUTPUT]`, or with spark-submit. Each stage is written
as Parquet and read back for the next, so a lost executor costs at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from postloom.llm import byte_bpe, mixing, queries
from postloom.llm.corpus import read_corpus_table
from postloom.llm.exact_duplicates import drop_exact_duplicates
from postloom.llm.near_duplicates import drop_near_duplicates
from postloom.llm.workspace import write_step
from postloom.session import build_session
from postloom.sources.files import output_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the `labels` table."""
    return queries.quality_classifier(docs, sf_dir).accepted(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest ID. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, emitting each document with words 0, 1 or 2 times."""
    source_weight = mixing.round_robin_weights(*queries.SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, source_weight, **queries.MIX_OPTIONS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode all rows, including duplicates, as token `ids` with token and decoded-text digests."""
    ranks = byte_bpe.load_ranks(spark, queries.RANK_FILE)
    return byte_bpe.round_trip(docs, ranks).select(
        "doc_id", *queries.token_digests(), "ids"
    )


# Every stage except the last preserves its input columns. Empty input produces empty output.
STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Process the `documents` table, writing each stage to a new directory under `output_dir`."""
    base_path = output_folder(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = write_step(stage_fn(spark, docs, sf_dir), f"{base_path}/{stage_name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output", nargs="?")
    arguments = parser.parse_args()
    tokens = run(build_session(), arguments.data_dir, arguments.output)
    tokens.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
