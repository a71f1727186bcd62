"""Build a run-length Burrows-Wheeler transform (BWT) index of a shard to find long repeats.

The BWT of repetitive text has few runs, and the r-index samples the suffix array only at run
boundaries (Gagie, Navarro and Prezza, 2020). These samples are enough to compute matching
statistics: adjacent suffixes within a run are preceded by the same byte, so their match continues
one that started a byte earlier. A new match can only start at a run boundary.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from postloom.llm.arrays import lengths_to_offsets, run_bounds

MAX_COMPARISON_WIDTH = 1024


class RunIndex(NamedTuple):
    """The symbol, length, and first and last suffix array entries of each BWT run."""

    symbols: np.ndarray
    lengths: np.ndarray
    first_suffixes: np.ndarray
    last_suffixes: np.ndarray


def find_repeated_spans(
    strings: Sequence[bytes], min_length: int
) -> tuple[np.ndarray, ...]:
    """Return the string index, start and end of each run of repeated `min_length`-byte windows."""
    text, offsets = concat_with_sentinels(strings)
    is_repeated = compute_matching_statistics(build_index(text), text) >= min_length
    starts, ends = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    string_ids = np.searchsorted(offsets, starts, "right") - 1
    return (
        string_ids,
        starts - offsets[string_ids],
        ends - offsets[string_ids] + min_length - 1,
    )


def concat_with_sentinels(strings: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate strings with a unique sentinel after each, and return the text and offsets."""
    lengths = np.array([len(string) for string in strings])
    data = np.frombuffer(b"".join(strings), np.uint8).astype(
        np.min_scalar_type(256 + len(strings))
    )
    sentinels = 256 + np.arange(len(strings))
    return np.insert(data, np.cumsum(lengths), sentinels), lengths_to_offsets(
        lengths + 1
    )


def build_index(text: np.ndarray) -> RunIndex:
    """Build the run-length BWT index of `text`, which must end in a unique sentinel."""
    suffix_array = build_suffix_array(text)
    bwt = text[suffix_array - 1]
    bounds = run_bounds(bwt)
    first, last = bounds[:-1], bounds[1:] - 1
    return RunIndex(
        bwt[first], np.diff(bounds), suffix_array[first], suffix_array[last]
    )


def compute_matching_statistics(index: RunIndex, text: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position.

    Only the samples on either side of a run boundary are compared. A running maximum of the match
    end offsets then propagates each match forward until one with a later end starts.
    """
    prev_suffixes = index.last_suffixes[:-1]
    next_suffixes = index.first_suffixes[1:]
    lcp = _common_prefix_lengths(text, prev_suffixes, next_suffixes)
    positions = np.arange(len(text))
    match_ends = positions.copy()
    match_ends[prev_suffixes] += lcp
    match_ends[next_suffixes] = np.maximum(
        match_ends[next_suffixes], next_suffixes + lcp
    )
    return np.maximum.accumulate(match_ends) - positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, packing over two ranks per key when they fit in 64 bits."""
    size = len(text)
    position_bits = size.bit_length()
    ranks, prefix_length = text.astype(np.uint64), 1
    while True:
        rank_bits = int(ranks.max()).bit_length()
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for step in range(1, max(ranks_per_key, 2)):
            keys <<= rank_bits
            shifted_ranks = ranks[step * prefix_length :]
            keys[: len(shifted_ranks)] |= shifted_ranks
        if ranks_per_key >= 2:
            # Packing the position into the key and sorting is several times faster than argsort.
            keys = np.sort(keys << position_bits | np.arange(size, dtype=np.uint64))
            order = (keys & (1 << position_bits) - 1).view(np.int64)
            keys = keys >> position_bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        is_new_rank = keys[1:] != keys[:-1]
        if is_new_rank.all():
            return order
        ranks[order] = lengths_to_offsets(is_new_rank).view(np.uint64)
        prefix_length *= max(ranks_per_key, 2)


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    padded = np.pad(text, (0, MAX_COMPARISON_WIDTH))
    lcp = np.zeros(len(left), np.int64)
    pending, width = np.arange(len(left)), 16
    while len(pending):
        windows = sliding_window_view(padded, width)
        offsets = lcp[pending]
        mismatches = (
            windows[left[pending] + offsets] != windows[right[pending] + offsets]
        )
        first_mismatch = mismatches.argmax(axis=1)
        is_equal = (first_mismatch == 0) & ~mismatches[:, 0]
        lcp[pending] = offsets + np.where(is_equal, width, first_mismatch)
        pending = pending[is_equal]
        width = min(4 * width, MAX_COMPARISON_WIDTH)
    return lcp
