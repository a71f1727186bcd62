"""Byte-pair encoding as a tree reduction, with each level vectorised across many strings.

Encoded strings form a monoid: the encodings of two adjacent strings combine into the encoding of
their concatenation. A token sequence is a valid encoding if and only if every adjacent token pair
is a valid encoding (Berglund and van der Merwe, 2023). A join therefore re-encodes a window around
the boundary and widens it until its first and last tokens are unchanged. Every adjacent pair then
lies within one of three valid encodings, which proves that no token outside the window can change.

Strings are concatenated in `data`, and their encodings are stored in `token_at`: for each byte, the
id of the token that starts there, or `INSIDE_TOKEN`.
"""

from collections.abc import Callable, Mapping
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postloom.llm.arrays import (
    from_byte_buffer,
    lengths_to_indices,
    lengths_to_offsets,
    to_byte_buffer,
    run_bounds,
)

INSIDE_TOKEN = -1
NO_MERGE = 2**31 - 1

# Multi-pass merging takes quadratic time, so longer windows are merged individually with a heap.
MAX_MULTIPASS_LENGTH = 64


class TreeEncoder:
    """Encodes by `ranks`, where a token's id is its rank and every single byte is a token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._tokens = pa.array(list(ranks))
        self._ids = np.fromiter(ranks.values(), np.int64)
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        merge_table = np.array([*sorted(merges.items()), (2**63 - 1, NO_MERGE)])
        self._pairs, self._merged_ids = np.ascontiguousarray(merge_table.T)

    def encode(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each piece. A piece in the vocabulary is encoded as one token."""
        distinct = pieces.dictionary_encode()
        data, offsets = to_byte_buffer(distinct.dictionary)
        piece_indices, positions = lengths_to_indices(np.diff(offsets))
        vocab_indices = (
            pc.index_in(distinct.dictionary, self._tokens)
            .fill_null(-1)
            .to_numpy()[piece_indices]
        )
        single_token_at = np.where(
            positions == 0, self._ids[vocab_indices], INSIDE_TOKEN
        )
        token_at = np.where(
            vocab_indices >= 0, single_token_at, self.by_halves(data, offsets)
        )
        ids = token_at[token_at != INSIDE_TOKEN].astype(np.int32)
        ids_per_piece = pa.ListArray.from_arrays(
            lengths_to_offsets(token_at != INSIDE_TOKEN)[offsets], ids
        )
        return ids_per_piece.take(distinct.indices)

    def by_halves(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Recursively encode both halves of each string and join the results."""
        if np.diff(offsets).max(initial=0) <= 1:
            return self._byte_ids[data]
        split_offsets = np.empty(2 * len(offsets) - 1, np.int64)
        split_offsets[::2], split_offsets[1::2] = (
            offsets,
            (offsets[:-1] + offsets[1:]) // 2,
        )
        return self.join(
            data,
            _encode_deduplicated(self.by_halves, data, split_offsets),
            split_offsets,
        )

    def join(
        self, data: np.ndarray, token_at: np.ndarray, split_offsets: np.ndarray
    ) -> np.ndarray:
        """Join the encoded segments at `split_offsets` pairwise: first with second, and so on."""
        joined = token_at.copy()
        token_bounds = np.append(np.flatnonzero(token_at != INSIDE_TOKEN), len(data))
        tokens_before = lengths_to_offsets(token_at != INSIDE_TOKEN)[split_offsets]
        low = tokens_before[:-1:2]
        mid = tokens_before[1::2]
        high = tokens_before[2::2]
        windows = np.stack([low, mid - 1, mid, mid + 1, high])[
            :, (low < mid) & (mid < high)
        ]
        while windows.size:
            low, start, mid, end, high = windows
            lengths = token_bounds[end] - token_bounds[start]
            (window_indices, positions), window_offsets = lengths_to_indices(
                lengths
            ), lengths_to_offsets(lengths)
            byte_indices = token_bounds[start][window_indices] + positions
            reencoded = _encode_deduplicated(
                self.by_merging, data[byte_indices], window_offsets
            )
            last_tokens = reencoded[reencoded != INSIDE_TOKEN][
                lengths_to_offsets(reencoded != INSIDE_TOKEN)[window_offsets[1:]] - 1
            ]
            left_stable = (start == low) | (
                reencoded[window_offsets[:-1]] == token_at[token_bounds[start]]
            )
            right_stable = (end == high) | (
                last_tokens == token_at[token_bounds[end - 1]]
            )
            # An unstable window is overwritten by a wider one in the next iteration.
            joined[byte_indices] = reencoded
            start = np.where(left_stable, start, np.maximum(2 * start - mid, low))
            end = np.where(right_stable, end, np.minimum(2 * end - mid, high))
            windows = np.stack([low, start, mid, end, high])[
                :, ~(left_stable & right_stable)
            ]
        return joined

    def by_merging(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode with standard BPE: each pass merges every string's leftmost lowest-rank pair."""
        token_at = self._byte_ids[data]
        lengths = np.diff(offsets)
        for string_index in np.flatnonzero(lengths > MAX_MULTIPASS_LENGTH):
            span = slice(offsets[string_index], offsets[string_index + 1])
            token_at[span] = self._merged_alone(data[span].tobytes())
        byte_to_string = np.repeat(np.arange(len(lengths)), lengths)
        starts = np.flatnonzero(lengths[byte_to_string] <= MAX_MULTIPASS_LENGTH)
        merge_ranks = np.full(len(data), NO_MERGE)
        changed = np.ones(len(data), bool)
        while len(starts):
            string_indices = byte_to_string[starts]
            is_stale = changed[starts]
            pairs = np.flatnonzero(
                (string_indices[:-1] == string_indices[1:])
                & (is_stale[:-1] | is_stale[1:])
            )
            merge_ranks[starts[pairs]] = self._ranks_of(
                token_at[starts[pairs]], token_at[starts[pairs + 1]]
            )
            string_bounds = run_bounds(string_indices)
            best_merges = np.minimum.reduceat(
                merge_ranks[starts] << 32 | np.arange(len(starts)), string_bounds[:-1]
            )
            can_merge = best_merges >> 32 != NO_MERGE
            merge_indices = best_merges[can_merge] & 0xFFFFFFFF
            left = starts[merge_indices]
            right = starts[merge_indices + 1]
            token_at[left], token_at[right], merge_ranks[left] = (
                merge_ranks[left],
                INSIDE_TOKEN,
                NO_MERGE,
            )
            changed[starts], changed[left] = False, True
            starts = starts[
                np.repeat(can_merge, np.diff(string_bounds))
                & (token_at[starts] != INSIDE_TOKEN)
            ]
        return token_at

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        positions = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[positions] == pairs, self._merged_ids[positions], NO_MERGE
        )

    def _merged_alone(self, data: bytes) -> list[int]:
        ends = {start: start + 1 for start in range(len(data))}
        starts = {end: start for start, end in ends.items()}
        merge_heap = []

        def push_merge(start: int, end: int) -> None:
            if (rank := self._ranks.get(data[start:end])) is not None:
                heappush(merge_heap, (rank, start, end))

        for start in range(len(data) - 1):
            push_merge(start, start + 2)
        while merge_heap:
            _, start, end = heappop(merge_heap)
            if ends.get(ends.get(start)) == end:
                ends[start], starts[end] = ends.pop(ends[start]), start
                if start > 0:
                    push_merge(starts[start], end)
                if end < len(data):
                    push_merge(start, ends[end])
        return [
            self._ranks[data[i : ends[i]]] if i in ends else INSIDE_TOKEN
            for i in range(len(data))
        ]


def _encode_deduplicated(
    encode: Callable, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the `token_at` array for all strings, encoding each distinct string only once."""
    distinct = from_byte_buffer(data, offsets).dictionary_encode()
    unique_data, unique_offsets = to_byte_buffer(distinct.dictionary)
    shifts = unique_offsets[distinct.indices.to_numpy()] - offsets[:-1]
    positions = np.arange(len(data)) + np.repeat(shifts, np.diff(offsets))
    return encode(unique_data, unique_offsets)[positions]
