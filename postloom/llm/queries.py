"""Queries that run each operator on its full table in `data_dir` and return comparable columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    length,
    lit,
    log2,
    octet_length,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
)

from postloom.functions.columns import alias_columns
from postloom.llm import (
    block_search,
    byte_bpe,
    language_id,
    licenses,
    mixing,
    personal_data,
)
from postloom.llm.corpus import in_fold, read_corpus_table, text_or_empty
from postloom.llm.exact_duplicates import find_exact_duplicates
from postloom.llm.near_duplicates import find_near_duplicates
from postloom.llm.quality_classifier import QualityClassifier, train_quality_classifier
from postloom.llm.repeated_spans import remove_repeats
from postloom.session import get_shared_folder
from postloom.sources.files import staging_folder

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
MIX_OPTIONS = {"budget": 1.5, "max_epochs": 2.0}

# Phrases that explicitly name a licence, matched anywhere in the text.
BASE_NOTICES = (
    licenses.Template("mit", "[under the MIT license]"),
    licenses.Template("apache-2", "[Apache License, Version 2]"),
    licenses.Template("cc-by-nc", "[CC BY-NC]"),
)


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's repeated spans of at least 200 bytes and hash the remainder."""
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeats(_read_documents(spark, data_dir), min_length=200).select(
        "doc_id",
        "n_bytes",
        *alias_columns(
            n_removed=n_removed,
            n_spans=size("spans").cast("long"),
            kept_sha256=sha2("kept", 256),
        ),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    ranks = byte_bpe.load_ranks(spark, RANK_FILE)
    decoded = byte_bpe.round_trip(_read_documents(spark, data_dir), ranks)
    return decoded.select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Build the `n_tokens`, `ids_sha256` and `decoded_sha256` columns from `ids` and `decoded`."""
    return alias_columns(
        n_tokens=size("ids").cast("long"),
        ids_sha256=sha2(btrim(to_json("ids"), lit("[]")), 256),
        decoded_sha256=sha2("decoded", 256),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th embedding."""
    vectors = block_search.quantise_embeddings(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    return block_search.top_k_search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding one of five folds out of training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = in_fold(0, 5)
    with staging_folder(spark, get_shared_folder(spark)) as folder:
        model = language_id.train_language_model(docs.filter(~is_held_out), folder.path)
        predictions = language_id.identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its canonical document."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding one of three folds of labels out of training."""
    docs = _read_documents(spark, data_dir)
    scores = quality_classifier(docs, data_dir).scores(docs)
    predicted_label = (col("score") >= 0.5).cast("int")
    is_held_out = in_fold(1, 3).alias("held_out")
    return scores.select(
        "doc_id", is_held_out, "score", predicted_label.alias("predicted")
    )


def quality_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Train a classifier on `docs`, with a text size bucket and an ASCII flag as metadata."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
        ~in_fold(1, 3)
    )
    n_bytes = octet_length(text_or_empty())
    metadata = (floor(log2(n_bytes + 1)), n_bytes == length(text_or_empty()))
    return train_quality_classifier(docs, labels, metadata)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a data mix 1.5 times the corpus size."""
    weight = mixing.round_robin_weights(*SOURCE_WEIGHTS)
    return mixing.compute_mix_allocation(
        _read_documents(spark, data_dir), weight, **MIX_OPTIONS
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and its canonical document."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, counted by kind and formatted as kind:start:end."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span.kind == kind)

    def format_spans(*kinds: str) -> Column:
        spans = concat(*map(filter_spans, kinds))
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    kinds = list(personal_data.DETECTORS)
    return personal_data.sanitise(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(*kinds), 256).alias("base_sha256"),
        format_spans(*kinds, personal_data.TERM_KIND).alias("spans"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's explicitly named licences and all licences with a matching notice."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches.label)), ",")

    templates = BASE_NOTICES + licenses.COMMON_NOTICES
    base_matches = F.filter("matches", lambda match: match.template < len(BASE_NOTICES))
    return licenses.scan_licenses(_read_documents(spark, data_dir), templates).select(
        "doc_id",
        "n_words",
        *alias_columns(
            n_base=size(base_matches).cast("long"),
            first_word=array_min(base_matches.start),
            last_word=array_max(base_matches.start),
            base_labels=format_labels(base_matches),
            labels=format_labels(col("matches")),
            score=coalesce(array_max("matches.score"), lit(0.0)),
        ),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
