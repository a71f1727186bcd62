"""Exact top-k search by inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Each vector component is a term. Candidates are split into blocks of consecutive ids, and each block
stores the minimum and maximum of every term. Weighted by a query, these give an upper bound on the
block's scores. Blocks are scored in descending order of bound until it falls below the k-th score.

Both inputs may be large. Each task processes one group of queries and one shard of candidates.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from postloom.functions.columns import alias_columns
from postloom.llm.arrays import lengths_to_indices
from postloom.llm.tasks import Batches, map_groups
from postloom.operators.ordering import top_rows_per_group

MIN_SHARD_SIZE = 1024
INT64_INFO = np.iinfo(np.int64)


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise each `embedding` with floor(scale * x), returning `vec_id` and an integer `vector`.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_size: int = 16,
    tile_rows: int = 2**16,
) -> DataFrame:
    """Return the top `k` candidates per query: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have an integer `vec_id` and `vector`; rows where either is null are ignored.
    A query never matches its own id, and ties go to the smaller id. Missing or null components are
    treated as 0. Queries are deduplicated, but duplicate candidates are ranked separately. Scores
    are clipped to 64 bits. Each task holds about `tile_rows` rows from each input.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    queries = _select_vectors(queries).distinct()
    candidates = _select_vectors(candidates)
    num_candidates = candidates.count()
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        ceil(num_candidates / tile_rows),
        min(parallelism, num_candidates // MIN_SHARD_SIZE),
        1,
    )
    num_groups = max(ceil(queries.count() / tile_rows), 1)

    group_offset = pmod(xxhash64("vec_id"), lit(num_groups)) * num_shards
    shard_id = pmod(xxhash64(expr(f"vec_id div {block_size}")), lit(num_shards))
    query_tiles = explode(sequence(group_offset, group_offset + num_shards - 1))
    candidate_tiles = explode(
        sequence(shard_id, lit(num_groups * num_shards - 1), lit(num_shards))
    )
    tiles = queries.select(
        "*", *alias_columns(is_query=lit(True), tile=query_tiles)
    ).union(
        candidates.select(
            "*", *alias_columns(is_query=lit(False), tile=candidate_tiles)
        )
    )

    def search_tiles(batches: Batches) -> Iterator[dict]:
        return (_search_tile(tile.sort_by("vec_id"), k, block_size) for tile in batches)

    tile_results = map_groups(
        tiles, "tile", search_tiles, "query_id long, vec_id long, score long"
    )
    top_k = top_rows_per_group(tile_results, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.withColumnRenamed("position", "rank")


class BlockIndex:
    """A forward index of a shard's blocks, with each block's maximum and minimum term values."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int):
        positions = np.arange(ceil(len(ids) / block_size) * block_size).reshape(
            -1, block_size
        )
        rows = np.minimum(positions, len(ids) - 1)
        self.is_real = positions < len(ids)
        self.ids = ids[rows]
        self.forward = vectors[rows]
        self.maxima, self.minima = self.forward.max(axis=1), self.forward.min(axis=1)
        self.blocks_scored = 0

    def search(
        self, query: np.ndarray, own_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` ids and scores. Blocks are scored in batches that grow fourfold."""
        upper_bounds = _as_long(
            self.maxima @ np.maximum(query, 0) + self.minima @ np.minimum(query, 0)
        )
        pending, batch_size = np.argsort(-upper_bounds), 1
        ids = scores = np.empty(0, np.int64)
        threshold = INT64_INFO.min
        while len(pending := pending[upper_bounds[pending] >= threshold]):
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            self.blocks_scored += len(blocks)
            new_ids = self.ids[blocks]
            new_scores = _as_long(self.forward[blocks] @ query)
            is_eligible = (
                (new_scores >= threshold) & (new_ids != own_id) & self.is_real[blocks]
            )
            ids = np.append(ids, new_ids[is_eligible])
            scores = np.append(scores, new_scores[is_eligible])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            threshold = scores[-1] if len(scores) == k else threshold
        return ids, scores


def _select_vectors(df: DataFrame) -> DataFrame:
    return df.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    ).dropna()


def _search_tile(tile: pa.RecordBatch, k: int, block_size: int) -> dict:
    ids = np.asarray(tile["vec_id"])
    is_query = np.asarray(tile["is_query"])
    vectors = _exact_matrix(tile["vector"])
    index = BlockIndex(ids[~is_query], vectors[~is_query], block_size)
    results = {"query_id": [], "vec_id": [], "score": []}
    for query_id, query in zip(ids[is_query].tolist(), vectors[is_query]):
        top_ids, scores = index.search(query, query_id, k)
        results["query_id"] += [query_id] * len(top_ids)
        results["vec_id"] += top_ids.tolist()
        results["score"] += scores.tolist()
    return results


def _exact_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Build a zero-padded matrix using the fastest dtype that keeps every partial sum exact."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().fill_null(0).to_numpy()
    width = int(lengths.max())
    max_abs_sum = (
        max(int(values.max(initial=0)), -int(values.min(initial=0))) ** 2 * width
    )
    dtype = (
        np.float32
        if max_abs_sum < 2**24
        else np.float64 if max_abs_sum < 2**53 else object
    )
    matrix = np.zeros((len(lengths), width), dtype)
    matrix[lengths_to_indices(lengths)] = values
    return matrix


def _as_long(scores: np.ndarray) -> np.ndarray:
    if scores.dtype == object:
        scores = np.clip(scores, -INT64_INFO.max, INT64_INFO.max)
    return scores.astype(np.int64)
