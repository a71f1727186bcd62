"""Score text quality with a factorisation machine (Rendle, 2010).

The features are hashed words, structural text statistics and hashed metadata. Each has a weight and
a short vector of latent factors. Pairwise interactions are inner products of these vectors, and
their sum is computed in linear time as (square of the sum - sum of the squares) / 2.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit, pmod, struct, xxhash64

from postloom.functions.columns import ColumnOrName, alias_columns
from postloom.llm.arrays import (
    build_multisets,
    matrix_to_list_array,
    lengths_to_indices,
    hash_shingles,
    hash_words,
    lengths_to_offsets,
    to_byte_buffer,
)
from postloom.llm.corpus import valid_utf8_text
from postloom.llm.tasks import Batches, map_column, map_partitions, split_batches

WORD_BITS = 16
WORD_SLOTS, METADATA_SLOTS = 2**WORD_BITS, 2**10

# Byte classes whose relative frequencies are used as features. All other bytes count as symbols.
BYTE_KINDS = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\r\n",
    b".,",
    b"!?",
    b"\"'()-:;",
)
KIND_OF_BYTE = np.array(
    [
        max(n * (byte in kind) for n, kind in enumerate(BYTE_KINDS, start=1))
        for byte in range(256)
    ],
    np.uint8,
)
NUM_STATISTICS = len(BYTE_KINDS) + 6
TOTAL_SLOTS = WORD_SLOTS + METADATA_SLOTS + NUM_STATISTICS

BATCH_ROWS = 64
LEARNING_RATE = 0.1
SHRINKAGE = 1e-3
MAX_BATCH_BYTES = 2**19
FEATURE_SCHEMA = "slots array<int>, values array<float>, statistics array<double>"


class SparseMatrix(NamedTuple):
    """A matrix with `size` rows in coordinate (COO) format. `slots` are the column indices."""

    size: int
    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray, power: int = 1) -> np.ndarray:
        """Multiply the matrix, with its entries raised to `power`, by `vector`."""
        return np.bincount(
            self.rows, vector[self.slots] * self.values**power, self.size
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """Model and feature scaling parameters, a few megabytes regardless of corpus size."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def matrix(self, features: pa.RecordBatch) -> SparseMatrix:
        """Build the feature matrix from a batch with `FEATURE_SCHEMA` columns."""
        scaled = np.tanh(
            (_statistics_matrix(features) - self.centre) / (3 * self.spread)
        )
        rows, columns = lengths_to_indices(np.full(len(features), NUM_STATISTICS))
        return SparseMatrix(
            len(features),
            np.append(
                lengths_to_indices(pc.list_value_length(features["slots"]).to_numpy())[
                    0
                ],
                rows,
            ),
            np.append(
                features["slots"].flatten(), TOTAL_SLOTS - NUM_STATISTICS + columns
            ),
            np.append(features["values"].flatten(), scaled),
        )

    def forward(self, matrix: SparseMatrix) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's probability of label 1 and its per-factor sums."""
        factor_sums = np.stack([matrix.times(factor) for factor in self.factors])
        sum_of_squares = matrix.times(
            np.einsum("fs,fs->s", self.factors, self.factors), power=2
        )
        logits = (
            self.bias
            + matrix.times(self.weights)
            + ((factor_sums**2).sum(axis=0) - sum_of_squares) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, factor_sums


@dataclass(frozen=True)
class QualityClassifier:
    """A trained model (`machine`) and the `metadata` columns it uses in addition to the text."""

    machine: FactorisationMachine
    metadata: Sequence[ColumnOrName]

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and a `score` from 0 to 1 for each row. Null text is treated as empty."""
        return self._scored(docs).select("row.doc_id", "score")

    def accepted(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter `docs` to the rows that score at least `min_score`."""
        return self._scored(docs).filter(col("score") >= min_score).select("row.*")

    def _scored(self, docs: DataFrame) -> DataFrame:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self.machine)

        def score_texts(batch: pa.RecordBatch) -> np.ndarray:
            feature_batches = map(
                _extract_features, split_batches([batch], "text", MAX_BATCH_BYTES)
            )
            matrices = (
                broadcast_model.value.matrix(pa.record_batch(features))
                for features in feature_batches
            )
            return np.concatenate(
                [broadcast_model.value.forward(matrix)[0] for matrix in matrices]
            )

        score = map_column(
            docs.sparkSession, score_texts, "double", _input_columns(self.metadata)
        )
        return docs.select(*alias_columns(row=struct("*"), score=score))


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[ColumnOrName] = (),
    max_training_rows: int = 10_000,
    rank: int = 4,
    steps: int = 400,
    seed: int = 0,
) -> QualityClassifier:
    """Train a classifier on documents whose `quality` in `labels` is 0 or 1, joined on `doc_id`.

    The model is fitted to a hash-based sample of at most `max_training_rows` full texts. Other
    labels, including null, and labels with no matching document are ignored. With no labels, every
    score is 0.5. `metadata` columns are categorical, with null as its own category.
    """
    texts = docs.select("doc_id", *_input_columns(metadata))
    valid_labels = labels.select("doc_id", col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    sample_key = xxhash64(lit(seed), "doc_id", "quality")
    matched_labels = valid_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    training_docs = texts.join(
        broadcast(matched_labels.orderBy(sample_key).limit(max_training_rows)), "doc_id"
    )

    def featurise_batches(batches: Batches) -> Iterator[dict]:
        for batch in split_batches(batches, "text", MAX_BATCH_BYTES):
            yield {
                "draw": batch["draw"],
                "quality": batch["quality"],
                **_extract_features(batch),
            }

    with_sort_key = training_docs.withColumn(
        "draw", xxhash64(sample_key, "text", "metadata")
    )
    features = map_partitions(
        with_sort_key, featurise_batches, f"draw long, quality int, {FEATURE_SCHEMA}"
    )
    # Limit again, since duplicate ids can fan out the join beyond `max_training_rows`.
    sample = features.orderBy("draw").limit(max_training_rows)
    model = _fit(sample.toArrow(), rank, steps, np.random.default_rng(seed))
    # Arrow would otherwise retain the sample's memory for the lifetime of the process.
    pa.default_memory_pool().release_unused()
    return QualityClassifier(model, metadata)


def _input_columns(metadata: Sequence[ColumnOrName]) -> list:
    hashes = (F.hash(lit(index), column) for index, column in enumerate(metadata))
    slots = array(
        *(WORD_SLOTS + pmod(column_hash, lit(METADATA_SLOTS)) for column_hash in hashes)
    )
    return alias_columns(text=valid_utf8_text(), metadata=slots.cast("array<int>"))


def _extract_features(batch: pa.RecordBatch) -> dict:
    """Build `FEATURE_SCHEMA` columns from `text` and `metadata`. Word vectors have unit L2 norm."""
    n_rows = len(batch)
    hashes, n_words = hash_words(batch["text"])
    words = build_multisets(hashes >> 64 - WORD_BITS, n_words)
    metadata_rows = lengths_to_indices(
        pc.list_value_length(batch["metadata"]).to_numpy()
    )[0]
    rows = np.append(words.rows, metadata_rows)
    slots = np.append(words.values.astype(np.int32), batch["metadata"].flatten())
    values = np.append(
        np.sqrt(words.counts / n_words[words.rows]), np.ones(len(metadata_rows))
    )
    order = np.argsort(rows, kind="stable")
    offsets = lengths_to_offsets(np.bincount(rows, minlength=n_rows))

    data, byte_offsets = to_byte_buffer(batch["text"])
    n_bytes = np.diff(byte_offsets)
    n_kinds = len(BYTE_KINDS) + 1
    bin_indices = np.repeat(np.arange(n_rows) * n_kinds, n_bytes) + KIND_OF_BYTE[data]
    byte_counts = np.bincount(bin_indices, minlength=n_rows * n_kinds).reshape(
        n_rows, n_kinds
    )
    trigrams = hash_shingles(hashes, n_words, 3)
    inv_n_words = 1 / np.maximum(n_words, 1)
    statistics = np.column_stack(
        [
            np.sqrt(byte_counts / np.maximum(n_bytes, 1)[:, None]),
            np.log1p(n_words),
            np.log1p(n_bytes * inv_n_words),
            np.bincount(words.rows, words.counts - 1, n_rows) * inv_n_words,
            np.sqrt(np.bincount(words.rows, words.counts * (words.counts - 1), n_rows))
            * inv_n_words,
            np.bincount(trigrams.rows, trigrams.counts - 1, n_rows) * inv_n_words,
        ]
    )
    return {
        "slots": pa.ListArray.from_arrays(offsets, slots[order]),
        "values": pa.ListArray.from_arrays(offsets, values[order].astype(np.float32)),
        "statistics": matrix_to_list_array(statistics),
    }


def _statistics_matrix(features: pa.RecordBatch) -> np.ndarray:
    return features["statistics"].flatten().to_numpy().reshape(-1, NUM_STATISTICS)


def _fit(
    sample: pa.Table, rank: int, steps: int, rng: np.random.Generator
) -> FactorisationMachine:
    """Minimise logistic loss with AdaGrad, updating only the features active in each mini-batch."""
    bias = np.zeros(1)
    parameters = np.zeros((1 + rank, TOTAL_SLOTS))
    if not len(sample):
        return FactorisationMachine(
            bias, parameters[0], parameters[1:], np.zeros(1), np.ones(1)
        )
    sample = pa.concat_batches(sample.to_batches())
    statistics = _statistics_matrix(sample)
    parameters[1:] = rng.normal(0, 0.01, (rank, TOTAL_SLOTS))
    scaling = statistics.mean(axis=0), statistics.std(axis=0) + 0.01
    model = FactorisationMachine(bias, parameters[0], parameters[1:], *scaling)
    squared_gradient_sum = np.full_like(parameters, 1e-3)
    for _ in range(steps):
        batch = sample.take(rng.integers(len(sample), size=BATCH_ROWS))
        matrix = model.matrix(batch)
        probabilities, factor_sums = model.forward(matrix)
        errors = (probabilities - batch["quality"].to_numpy()) / BATCH_ROWS
        active_slots, inverse_indices = np.unique(matrix.slots, return_inverse=True)
        transposed = SparseMatrix(
            len(active_slots), inverse_indices, matrix.rows, matrix.values
        )
        gradient = np.stack(
            [transposed.times(errors * multiplier) for multiplier in (1, *factor_sums)]
        )
        gradient[1:] -= parameters[1:, active_slots] * transposed.times(errors, power=2)
        gradient += SHRINKAGE * parameters[:, active_slots]
        squared_gradient_sum[:, active_slots] += gradient**2
        parameters[:, active_slots] -= (
            LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum[:, active_slots])
        )
        bias -= LEARNING_RATE * errors.sum()
    return model
