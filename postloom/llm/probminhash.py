"""Weighted shingles, their probability Jaccard similarity, and signatures that estimate it.

In ProbMinHash (Ertl, 2020) each shingle generates arrival times at a rate proportional to its
weight. Each arrival is assigned to a random register, which keeps the minimum. The probability that
two signatures match in a register equals the probability Jaccard similarity of the texts.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from postloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_indices,
    hash_shingles,
    hash_words,
    mix64,
    run_bounds,
)

EMPTY = np.iinfo(np.uint64).max


class WeightedSet(NamedTuple):
    """A text's distinct shingle hashes in ascending order, and their weights."""

    shingles: np.ndarray
    weights: np.ndarray


def build_weighted_sets(texts: pa.Array, shingle_size: int) -> list[WeightedSet]:
    """Return the weighted shingle set of each text."""
    rows, shingles, weights = _weighted_shingles(texts, shingle_size)
    return [
        WeightedSet(shingles[start:end], weights[start:end])
        for start, end in pairwise(run_bounds(rows))
    ]


def probability_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """Compute the probability Jaccard similarity of two weighted sets.

    This is the sum over common shingles i of 1 / sum over all j of max(x_j / x_i, y_j / y_i).
    Sorted by descending x / y, the first argument of max is the larger up to i and the second
    after it. With equal weights this reduces to the standard Jaccard similarity.
    """
    right_indices = np.minimum(
        np.searchsorted(right.shingles, left.shingles), len(right.shingles) - 1
    )
    is_common = right.shingles[right_indices] == left.shingles
    x = left.weights[is_common]
    y = right.weights[right_indices[is_common]]
    order = np.argsort(y / x)
    x, y = x[order], y[order]
    x_prefix_sum = left.weights.sum() - x.sum() + x.cumsum()
    y_suffix_sum = right.weights.sum() - y.cumsum()
    return float((1 / (x_prefix_sum / x + y_suffix_sum / y)).sum())


def compute_signatures(
    texts: pa.Array, shingle_size: int, n_registers: int
) -> np.ndarray:
    """Return one signature per text: a 16-bit fingerprint of each register's earliest arrival.

    A shingle with normalised weight p arrives once per interval of length 1 / p, after a truncated
    exponential delay, so its first arrival in any register is exponentially distributed. Arrivals
    are generated in time windows, stopping early for a text once its registers can't change.
    """
    rows, shingles, weights = _weighted_shingles(texts, shingle_size)
    rates = weights / np.bincount(rows, weights)[rows]
    min_arrivals = np.full((len(texts), n_registers), EMPTY)
    window_start = 0.0
    window_end = n_registers * (math.log(n_registers) + 1)
    while len(rows):
        elapsed_intervals = (window_start * rates).astype(np.int64)
        shingle_index, interval = lengths_to_indices(
            np.ceil(window_end * rates).astype(np.int64) - elapsed_intervals
        )
        interval += elapsed_intervals[shingle_index]
        random_bits = mix64(
            mix64(shingles)[shingle_index] + interval.view(np.uint64) * GOLDEN_GAMMA
        )
        delay = np.log1p((random_bits >> 40) / -(2.0**24 * n_registers)) / math.log1p(
            -1 / n_registers
        )
        register = (random_bits >> 16 & 0xFFFFFF) * n_registers >> 24
        flat_index = rows[shingle_index] * n_registers + register.view(np.int64)
        arrival = (
            _to_sortable_ints((interval + delay) / rates[shingle_index])
            | random_bits & 0xFFFF
        )
        np.minimum.at(min_arrivals.reshape(-1), flat_index, arrival)
        is_active = (
            min_arrivals.max(axis=1) >= _to_sortable_ints(np.array([window_end]))
        )[rows]
        rows = rows[is_active]
        shingles = shingles[is_active]
        rates = rates[is_active]
        window_start = window_end
        window_end = window_end + 3 * n_registers
    return min_arrivals.astype(np.uint16)


def _weighted_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight each shingle by 1 + log(count), so that heavily repeated lines don't dominate."""
    rows, shingles, counts = hash_shingles(*hash_words(texts), shingle_size)
    return rows, shingles, 1 + np.log(counts)


def _to_sortable_ints(times: np.ndarray) -> np.ndarray:
    """Encode non-negative times as order-preserving integers with the low 16 bits cleared."""
    return np.abs(times).view(np.uint64) >> 16 << 16
