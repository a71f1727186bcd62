"""Identify a text's language from its words, with character n-gram backoff (Jauhiainen et al., 2016).

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary (OOV)
word gets the mean score of its longest known character n-grams. A word or n-gram unseen in a
language gets a floor score, and scores are stored as the gain over that floor.

The model counts every word of every labelled text and is stored as tables. The most frequent words
are broadcast and the rest are joined, which keeps the full vocabulary without shuffling hot keys.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    col,
    desc,
    element_at,
    exp,
    explode,
    expr,
    floor,
    format_string,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    octet_length,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from postloom.functions.columns import alias_columns
from postloom.llm.arrays import lengths_to_offsets
from postloom.llm.corpus import doc_id_ddl, valid_utf8_text
from postloom.llm.tasks import Batches, map_partitions, split_batches
from postloom.llm.workspace import Store, workspace, write_step
from postloom.operators.costly import with_pushdown_barrier
from postloom.operators.ordering import top_rows_per_group
from postloom.session import reliable_checkpoint
from postloom.sources.files import FileSystem

UNDETERMINED = "und"

# Gains are integers in thousandths of a nat, so their sums don't depend on summation order.
GAIN_SCALE = 1000
UNSEEN_PENALTY = 2.0

# Broadcast size limits: number of words, bytes per word and total number of gain values.
SENT_WORDS = 2**19
SENT_WORD_BYTES = 48
SENT_GAINS = 2**22

MAX_BATCH_BYTES = 2**23


@dataclass(frozen=True)
class LanguageModel:
    """Per-language gains for `words` and `ngrams`, with `languages` ordered most frequent first."""

    languages: list[str]
    longest_ngram: int
    words: DataFrame
    ngrams: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load the model that `train_language_model` wrote to `folder`."""
        settings = json.loads(
            FileSystem(spark, folder).read_text(f"{folder}/model.json")
        )
        tables = {
            name: spark.read.parquet(f"{folder}/{name}") for name in ("words", "ngrams")
        }
        return cls(**settings, **tables)


def train_language_model(
    docs: DataFrame, folder: str, longest_ngram: int = 4
) -> LanguageModel:
    """Train a model on the `text` of rows with a non-null `lang`, and save it to a new `folder`."""
    spark = docs.sparkSession
    labelled = docs.filter("lang IS NOT NULL").select(
        "lang", valid_utf8_text().alias("text")
    )
    doc_counts = labelled.groupBy("lang").count().collect()
    languages = [
        lang
        for lang, _ in sorted(doc_counts, key=lambda row: (-row["count"], row.lang))
    ]
    columns = _language_columns(languages)

    partial_counts = map_partitions(
        labelled, _count_words, "lang string, word string, count long"
    )
    language_counts = {
        column: F.sum(when(col("lang") == lang, col("count")))
        for column, lang in zip(columns, languages)
    }
    with workspace(spark) as store:
        words = store(
            partial_counts.groupBy("word").agg(
                *alias_columns(count=F.sum("count"), **language_counts)
            )
        )
        ngrams = _explode_ngrams(words, longest_ngram).groupBy("order", "ngram")
        ngrams = store(ngrams.agg(*_sums(["count", *columns])))
        write_step(
            _counts_to_gains(words.withColumn("order", lit(0)), columns),
            f"{folder}/words",
        )
        write_step(_counts_to_gains(ngrams, columns), f"{folder}/ngrams")
    settings = {"languages": languages, "longest_ngram": longest_ngram}
    FileSystem(spark, folder).create_text(f"{folder}/model.json", json.dumps(settings))
    return LanguageModel.load(spark, folder)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, the predicted language `lang_pred` and a `score` from 0 to 1 for each row.

    The score is the predicted language's mean per-word likelihood (geometric mean), normalised
    across languages. Ties go to the more frequent language. A text that is null or has no letters
    gets 'und' and 0, as do all texts if the model has no languages.
    """
    if not model.languages:
        return docs.select(
            "doc_id", *alias_columns(lang_pred=lit(UNDETERMINED), score=lit(0.0))
        )
    columns = _language_columns(model.languages)
    with workspace(docs.sparkSession) as store:
        common_gains = _common_word_gains(docs, model.words, columns)
        indexed_docs = store(
            common_gains.withColumn("row", monotonically_increasing_id())
        )
        rare_words = indexed_docs.select("row", explode("rare_words").alias("word"))
        rare_gains = store(
            _word_gains(store(rare_words.select("word").distinct()), model, store)
        )
        gain_sums = struct(*_sums(columns)).alias("rare")
        rare_totals = rare_words.join(rare_gains, "word").groupBy("row").agg(gain_sums)
        totals = array(*(col(name) + zeroifnull(f"rare.{name}") for name in columns))
        scored_docs = indexed_docs.join(rare_totals, "row", "left").withColumn(
            "totals", totals
        )
        return reliable_checkpoint(
            scored_docs.select("doc_id", *_prediction_columns(model.languages))
        )


def _language_columns(languages: Sequence[str]) -> list[str]:
    return [f"language_{index}" for index in range(len(languages))]


def _sums(columns: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercase tokens (runs of Unicode letters and marks) and the row index of each."""
    normalised = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")
    tokens = pc.ascii_split_whitespace(normalised)
    non_empty = pc.not_equal(tokens.flatten(), "")
    return (
        tokens.flatten().filter(non_empty),
        pc.list_parent_indices(tokens).filter(non_empty).to_numpy(),
    )


def _count_words(batches: Batches) -> Iterator[dict]:
    for batch in split_batches(batches, "text", MAX_BATCH_BYTES):
        for lang in batch["lang"].unique():
            tokens, _ = _tokenize(batch["text"].filter(pc.equal(batch["lang"], lang)))
            words, counts = tokens.value_counts().flatten()
            yield {"lang": pa.repeat(lang, len(words)), "word": words, "count": counts}


def _explode_ngrams(words: DataFrame, max_order: int) -> DataFrame:
    """Explode each space-padded word into one row per `ngram`, for each `order` up to `max_order`."""
    with_letters = words.withColumn("letters", split(format_string(" %s ", "word"), ""))
    return (
        with_pushdown_barrier(with_letters, "letters")
        .withColumn(
            "order", expr(f"explode(sequence(1, least(size(letters), {max_order})))")
        )
        .withColumn("start", expr("explode(sequence(1, size(letters) - order + 1))"))
        .withColumn("ngram", expr("array_join(slice(letters, start, order), '')"))
    )


def _counts_to_gains(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert counts to log frequencies within each `order`, relative to the floor for unseen items."""
    offsets = {name: lit(0.0) for name in columns}
    for order, _, *totals in (
        counts.groupBy("order").agg(*_sums(["count", *columns])).collect()
    ):
        max_total = max(total or 1 for total in totals)
        for name, total in zip(columns, totals):
            offset = math.log(max_total / (total or 1)) + UNSEEN_PENALTY
            offsets[name] = when(col("order") == order, offset).otherwise(offsets[name])
    return counts.withColumns(
        {
            name: zeroifnull((GAIN_SCALE * (log(name) + offsets[name])).cast("int"))
            for name in columns
        }
    )


def _most_frequent_words(words: DataFrame, most: int) -> DataFrame:
    """Return the short words above the lowest count threshold that keeps no more than `most`."""
    count_bucket = floor(8 * log2("count")).alias("level")
    short_words = words.filter(octet_length("word") <= SENT_WORD_BYTES)
    for bucket, bucket_size in sorted(
        short_words.groupBy(count_bucket).count().collect(), reverse=True
    ):
        most -= bucket_size
        if most < 0:
            return short_words.filter(count_bucket > bucket)
    return short_words


def _common_word_gains(
    docs: DataFrame, words: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Sum the gains of each row's common words, and list the `rare_words` still to be scored."""
    common_words = _most_frequent_words(
        words, min(SENT_WORDS, SENT_GAINS // len(columns))
    )
    broadcast_gains = docs.sparkSession.sparkContext.broadcast(
        common_words.select("word", *columns).toArrow()
    )

    def score_common_words(batches: Batches) -> Iterator[dict]:
        vocabulary = broadcast_gains.value["word"].combine_chunks()
        gains = {name: broadcast_gains.value[name].to_numpy() for name in columns}
        for batch in split_batches(batches, "text", MAX_BATCH_BYTES):
            tokens, row_ids = _tokenize(batch["text"])
            word_ids = pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy()
            is_rare, num_rows = word_ids < 0, len(batch)
            rare_offsets = lengths_to_offsets(
                np.bincount(row_ids[is_rare], minlength=num_rows)
            )
            common_row_ids, word_ids = row_ids[~is_rare], word_ids[~is_rare]
            yield {
                "doc_id": batch["doc_id"],
                "has_letter": pc.match_substring_regex(batch["text"], r"\pL"),
                "n_words": np.bincount(row_ids, minlength=num_rows),
                "rare_words": pa.ListArray.from_arrays(
                    rare_offsets, tokens.filter(is_rare)
                ),
                **{
                    name: np.bincount(common_row_ids, gains[name][word_ids], num_rows)
                    for name in columns
                },
            }

    fields = [
        doc_id_ddl(docs),
        "has_letter boolean, n_words long, rare_words array<string>",
    ]
    schema = ", ".join([*fields, *(f"{name} long" for name in columns)])
    texts = docs.select("doc_id", valid_utf8_text().alias("text"))
    return map_partitions(texts, score_common_words, schema)


def _word_gains(words: DataFrame, model: LanguageModel, store: Store) -> DataFrame:
    """Look up each word's gains, backing off to the mean of its highest-order known n-grams."""
    columns = _language_columns(model.languages)
    with_gains = store(words.join(model.words, "word", "left"))
    oov_words = with_gains.filter("count IS NULL").select(
        "word", xxhash64("word").alias("id")
    )
    ngrams = (
        _explode_ngrams(oov_words, model.longest_ngram)
        .select("id", "ngram")
        .join(model.ngrams, "ngram")
    )
    mean_gains = ngrams.groupBy("id", "order").agg(
        *(avg(c).cast("int").alias(c) for c in columns)
    )
    backoff_gains = oov_words.join(
        top_rows_per_group(mean_gains, ["id"], [desc("order")], 1), "id"
    )
    known_gains = with_gains.filter("count IS NOT NULL")
    return known_gains.select("word", *columns).union(
        backoff_gains.select("word", *columns)
    )


def _prediction_columns(languages: list[str]) -> list[Column]:
    totals = col("totals")
    max_total = array_max("totals")
    prediction = element_at(
        lit(languages), array_position(totals, max_total).cast("int")
    )
    odds = transform(
        totals, lambda total: exp((total - max_total) / (GAIN_SCALE * col("n_words")))
    )
    confidence = 1 / aggregate(odds, lit(0.0), lambda acc, x: acc + x)
    return alias_columns(
        lang_pred=when(col("has_letter"), prediction).otherwise(UNDETERMINED),
        score=when(col("has_letter"), confidence).otherwise(0.0),
    )
