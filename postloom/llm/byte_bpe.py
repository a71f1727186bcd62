"""Byte-level byte-pair encoding (BPE) and decoding, both implemented as tree reductions.

Texts are processed independently, so there is no shuffle. See `bpe_tree` for the encoding algorithm.
"""

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce

from postloom.llm.arrays import lengths_to_indices, lengths_to_offsets
from postloom.llm.bpe_tree import TreeEncoder
from postloom.llm.corpus import doc_id_ddl, valid_utf8_text
from postloom.llm.tasks import Batches, map_partitions, split_batches

# The pre-tokenisation pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_RANK_FILE_BYTES = 64 * 1024**2
MAX_BATCH_BYTES = 2**22
MAX_BATCH_IDS = 2**20
DECODING_FAN_IN = 32

DECODED_SCHEMA = "ids array<int>, decoded binary"


def load_ranks(
    spark: SparkSession, filename: str, directory: str | None = None
) -> Broadcast:
    """Load and broadcast base64 tokens and their ranks. `directory` defaults to $TOKENIZER_DIR."""
    path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
    if path.stat().st_size > MAX_RANK_FILE_BYTES:
        raise ValueError(f"{path} is too large to send to every task")
    lines = (line.split() for line in path.read_bytes().splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(f"{path} must have a token for every single byte")
    return spark.sparkContext.broadcast(ranks)


def encode(
    docs: DataFrame, ranks: Broadcast, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenise each row, returning `doc_id` and token `ids` (empty for null or empty text).

    Each match of `pattern` is encoded independently. Special tokens are treated as ordinary text.
    """

    def encode_texts(batches: Batches) -> Iterator[dict]:
        return _encode_batches(batches, ranks, pattern)

    return map_partitions(
        _select_texts(docs), encode_texts, f"{doc_id_ddl(docs)}, ids array<int>"
    )


def decode(encoded: DataFrame, ranks: Broadcast) -> DataFrame:
    """Decode each row, returning `doc_id`, `ids` and `decoded` bytes (null if any id is unknown).

    A null `ids` array is treated as empty.
    """

    def decode_ids(batches: Batches) -> Iterator[dict]:
        return _decode_batches(batches, ranks)

    token_ids = encoded.select("doc_id", coalesce("ids", array()).alias("ids"))
    return map_partitions(
        token_ids, decode_ids, f"{doc_id_ddl(encoded)}, {DECODED_SCHEMA}"
    )


def round_trip(
    docs: DataFrame, ranks: Broadcast, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and then decode each row, using one Python worker per task instead of two."""

    def encode_and_decode(batches: Batches) -> Iterator[dict]:
        return _decode_batches(
            map(pa.record_batch, _encode_batches(batches, ranks, pattern)), ranks
        )

    return map_partitions(
        _select_texts(docs), encode_and_decode, f"{doc_id_ddl(docs)}, {DECODED_SCHEMA}"
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", valid_utf8_text().alias("text"))


def _encode_batches(batches: Batches, ranks: Broadcast, pattern: str) -> Iterator[dict]:
    pretokenise = regex.compile(pattern).findall
    encoder = _get_encoder(ranks)
    for batch in split_batches(batches, "text", MAX_BATCH_BYTES):
        matches = (
            pretokenise(text, concurrent=False) for text in batch["text"].to_pylist()
        )
        pieces = pa.array(matches, pa.list_(pa.string()))
        ids = encoder.encode(pieces.values.cast(pa.binary()))
        ids_per_text = pa.ListArray.from_arrays(
            ids.offsets.take(pieces.offsets), ids.values
        )
        yield {"doc_id": batch["doc_id"], "ids": ids_per_text}


def _decode_batches(batches: Batches, ranks: Broadcast) -> Iterator[dict]:
    vocab_tokens = pa.array(list(ranks.value))
    vocab_ids = pa.array(ranks.value.values(), pa.int32())
    for batch in split_batches(batches, "ids", MAX_BATCH_IDS):
        ids = batch["ids"]
        token_bytes = vocab_tokens.take(pc.index_in(ids.flatten(), vocab_ids))
        decoded = _concat_parts(token_bytes, pc.list_value_length(ids).to_numpy())
        yield {"doc_id": batch["doc_id"], "ids": ids, "decoded": decoded}


@lru_cache(maxsize=1)
def _get_encoder(ranks: Broadcast) -> TreeEncoder:
    """Return a cached encoder, so each worker builds its lookup tables once for all its tasks."""
    return TreeEncoder(ranks.value)


def _concat_parts(parts: pa.Array, counts: np.ndarray) -> pa.Array:
    """Concatenate each row's `counts` parts with a tree reduction, vectorised across rows."""
    while True:
        parent_counts = np.maximum(-(-counts // DECODING_FAN_IN), 1)
        rows, positions = lengths_to_indices(parent_counts)
        offsets = np.append(
            lengths_to_offsets(counts)[rows] + positions * DECODING_FAN_IN, len(parts)
        )
        parts = pc.binary_join(pa.ListArray.from_arrays(offsets, parts), b"")
        counts = parent_counts
        if len(parts) == len(counts):
            return parts
