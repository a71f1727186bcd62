"""NumPy helpers for ragged arrays and word hashing."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd 64-bit constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Multisets(NamedTuple):
    """The distinct `values` of each row and their `counts`, sorted by row and then by value."""

    rows: np.ndarray
    values: np.ndarray
    counts: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = (values ^ values >> 30) * MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * MIX_MULTIPLIERS[1]
    return values ^ values >> 31


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment lengths, return each element's segment index and position in that segment."""
    segment_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_indices,
        np.arange(len(segment_indices)) - lengths_to_offsets(lengths)[segment_indices],
    )


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs over which every column is constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array without nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert `matrix` to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each lowercased, whitespace-delimited word and each text's word count."""
    # Trim first: how Arrow splits on a trailing space depends on the byte that follows the text.
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    data, offsets = to_byte_buffer(words.flatten())
    is_nonempty = np.diff(offsets) > 0
    starts = offsets[:-1][is_nonempty]
    lengths = np.diff(offsets)[is_nonempty]
    word_indices, block_indices = lengths_to_indices((lengths + 7) >> 3)
    excess_bits = np.maximum(
        64 * block_indices + 64 - 8 * lengths[word_indices], 0
    ).astype(np.uint64)
    blocks = (
        sliding_uint64(data)[starts[word_indices] + 8 * block_indices] << excess_bits
    )
    block_hashes = mix64(
        blocks
        + (block_indices + lengths[word_indices] * 1024).astype(np.uint64)
        * GOLDEN_GAMMA
    )
    text_indices = pc.list_parent_indices(words).to_numpy()[is_nonempty]
    hashes = np.add.reduceat(block_hashes, np.flatnonzero(block_indices == 0))
    return hashes, np.bincount(text_indices, minlength=len(texts))


def hash_shingles(
    word_hashes: np.ndarray, word_counts: np.ndarray, size: int
) -> Multisets:
    """Hash each text's shingles of `size` words. A shorter or empty text yields one shingle."""
    rows, positions = lengths_to_indices(word_counts)
    padded = np.zeros(len(word_hashes) + size * (len(word_counts) + 1), np.uint64)
    starts = lengths_to_offsets(word_counts + size)
    padded[starts[rows] + positions] = word_hashes
    rolling_hashes = np.zeros(len(padded) - size, np.uint64)
    for shift in range(size):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA + padded[shift : shift + len(rolling_hashes)]
        )
    shingle_counts = np.maximum(word_counts - size + 1, 1)
    rows, positions = lengths_to_indices(shingle_counts)
    return build_multisets(rolling_hashes[starts[rows] + positions], shingle_counts)


def build_multisets(values: np.ndarray, lengths: np.ndarray) -> Multisets:
    """Count the occurrences of each value within consecutive segments of the given lengths."""
    sorted_values = values.copy()
    for segment in np.split(sorted_values, np.cumsum(lengths)):
        segment.sort()
    rows = np.repeat(np.arange(len(lengths)), lengths)
    bounds = run_bounds(rows, sorted_values)
    return Multisets(rows[bounds[:-1]], sorted_values[bounds[:-1]], np.diff(bounds))
