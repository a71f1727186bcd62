"""Remove long duplicate byte substrings from a corpus using run-length indexes.

The corpus is too large for a single index, so Spark first co-locates equal windows in small shards:

1. A window's anchor (minimiser) is its fixed-length substring with the smallest hash. Equal windows
   have equal anchors, and adjacent windows usually share one. Anchors that occur once are dropped.
2. Each remaining anchor maps to the shard of the first text block it occurs in. Consecutive windows
   with the same shard are shuffled as one segment, so a shard holds a block and text similar to it.
3. Each shard's index finds the matches (see `run_index`), which are mapped back to documents.

A very frequent anchor would skew its shard. Its deduplicated segments go through a second pass with
whole windows as anchors, after which a shard holds only substrings of one short string. Hashes are
used only for partitioning; duplicates are confirmed by comparing bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    least,
    lit,
    sort_array,
    struct,
)

from postloom.functions.columns import alias_columns
from postloom.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sliding_uint64,
    to_byte_buffer,
    run_bounds,
)
from postloom.llm.corpus import (
    doc_id_ddl,
    row_key,
    short_digest,
    text_digest,
    text_or_empty,
)
from postloom.llm.run_index import find_repeated_spans
from postloom.llm.tasks import Batches, map_groups, map_partitions, split_batches
from postloom.llm.workspace import Store, workspace
from postloom.session import reliable_checkpoint

# These bound the shard size by limiting the block size, the runs per anchor and the run length.
LOCALITY_BLOCK_BYTES = 1024
SKEW_THRESHOLD = 1024
MAX_RUN_LENGTH = 256

# Sized so that the arrays fit in the CPU cache.
SCAN_BYTES = 2**16
INDEX_BYTES = 56_000
MAX_BATCH_BYTES = 2**21

ANCHOR_SCHEMA = (
    "fingerprint long, home long, hits long, key binary, start long, windows long"
)
SEGMENT_SCHEMA = (
    "key binary, start long, shard long, crowded boolean, copies long, data binary"
)
SPAN_SCHEMA = "key binary, start long, end long"
TRIMMED_SCHEMA = (
    "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
)


def remove_repeats(
    docs: DataFrame, min_length: int = 200, skew_threshold: int = SKEW_THRESHOLD
) -> DataFrame:
    """Remove repeated substrings, returning `doc_id`, `n_bytes`, removed `spans` and `kept` bytes.

    A byte of the UTF-8 text is removed if it is in a window of `min_length` bytes that also occurs
    at another position, in any row. All occurrences are removed, including those in duplicate rows.
    Spans are maximal, have an exclusive `end` and may split a multi-byte character. Null, empty and
    short texts have nothing removed. `skew_threshold` only affects partitioning.
    """
    if min_length < 1:
        raise ValueError(f"The least length must be positive, not {min_length}")
    content_columns = alias_columns(
        key=row_key(text_digest()), data=text_or_empty().cast("binary")
    )
    texts = docs.select(*content_columns, lit(1).alias("copies"))
    with workspace(docs.sparkSession) as store:
        spans = _find_repeated_spans(
            texts, min_length, (min_length + 3) // 4, skew_threshold, store
        )
        sorted_spans = sort_array(collect_set(struct("start", "end"))).alias("spans")
        spans_by_key = reliable_checkpoint(spans.groupBy("key").agg(sorted_spans))
    with_spans = (
        docs.select("doc_id", *content_columns)
        .join(spans_by_key, "key", "left")
        .drop("key")
    )
    return map_partitions(with_spans, _cut_out, f"{doc_id_ddl(docs)}, {TRIMMED_SCHEMA}")


def _find_repeated_spans(
    texts: DataFrame,
    window_size: int,
    anchor_size: int,
    skew_threshold: int,
    store: Store,
) -> DataFrame:
    """Find repeated spans (`SPAN_SCHEMA`) in texts with `key`, `data` and `copies` columns."""
    is_final_pass = anchor_size == window_size
    anchors = _extract_anchors(texts, window_size, anchor_size)
    is_skewed = lit(not is_final_pass) & (count("*") > skew_threshold)
    shard_assignments = anchors.groupBy("fingerprint").agg(
        *alias_columns(hits=F.sum("hits"), shard=F.min("home"), crowded=is_skewed)
    )
    sharded_runs = anchors.join(
        store(shard_assignments.filter("hits > 1").drop("hits")), "fingerprint"
    )
    segments = store(
        _extract_segments(texts, sharded_runs, window_size).withColumn(
            "stretch", short_digest("data")
        )
    )
    distinct_segments = segments.groupBy(
        col("stretch").alias("key"), "shard", "data", "crowded"
    ).agg(F.sum("copies").alias("copies"))
    matches = _find_indexed_matches(
        distinct_segments.filter("NOT crowded"), window_size
    )
    if not is_final_pass and not segments.filter("crowded").isEmpty():
        skewed_segments = store(distinct_segments.filter("crowded"))
        matches = matches.union(
            _find_repeated_spans(
                skewed_segments, window_size, window_size, skew_threshold, store
            )
        )
    relative_spans = store(matches.toDF("stretch", "skipped", "reached"))
    return segments.join(relative_spans, "stretch").selectExpr(
        "key", "start + skipped AS start", "start + reached AS end"
    )


def _extract_anchors(texts: DataFrame, window_size: int, anchor_size: int) -> DataFrame:
    """Return one row per run of windows sharing an anchor, with its `start` and `windows` count."""

    def find_anchors(batches: Batches) -> Iterator[dict]:
        for batch in split_batches(batches, "data", MAX_BATCH_BYTES):
            data, offsets = to_byte_buffer(batch["data"])
            chunk_starts = range(0, len(data) - window_size + 1, SCAN_BYTES)
            runs = [
                _anchor_runs(data, offsets, chunk_start, window_size, anchor_size)
                for chunk_start in chunk_starts
            ]
            fingerprint, row, start, n_windows, occurrences = map(
                np.concatenate, zip(*runs)
            )
            base_block_id = to_byte_buffer(batch["key"])[0].view(np.int64)[::2] >> 1
            yield {
                "fingerprint": fingerprint.view(np.int64),
                "home": base_block_id[row] + start // LOCALITY_BLOCK_BYTES,
                "hits": occurrences * batch["copies"].to_numpy()[row],
                "key": batch["key"].take(row),
                "start": start,
                "windows": n_windows,
            }

    eligible_texts = texts.filter(F.length("data") >= window_size).select(
        "key", "data", "copies"
    )
    return map_partitions(eligible_texts, find_anchors, ANCHOR_SCHEMA)


def _anchor_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    chunk_start: int,
    window_size: int,
    anchor_size: int,
) -> tuple[np.ndarray, ...]:
    """Return the fingerprint, row, start, window count and anchor count of each run in a chunk."""
    hashes = _rolling_hashes(
        data[chunk_start : chunk_start + SCAN_BYTES + window_size - 1], anchor_size
    )
    position_bits = (SCAN_BYTES + window_size).bit_length()
    minimisers = hashes << position_bits | np.arange(len(hashes), dtype=np.uint64)
    for shift in _doubling_shifts(1, window_size - anchor_size + 1):
        minimisers = np.minimum(minimisers[:-shift], minimisers[shift:])

    # Also split runs at the start of each text and at the first window that crosses its end.
    text_bounds = np.concatenate([offsets, offsets - window_size + 1]) - chunk_start
    bounds = np.union1d(
        run_bounds(minimisers),
        text_bounds[(text_bounds > 0) & (text_bounds < len(minimisers))],
    )
    row = np.searchsorted(offsets, chunk_start + bounds[:-1], "right") - 1
    in_bounds = chunk_start + bounds[:-1] + window_size <= offsets[row + 1]
    row = row[in_bounds]
    start = bounds[:-1][in_bounds]
    end = bounds[1:][in_bounds]
    anchor_pos = (minimisers[start] & (1 << position_bits) - 1).view(np.int64)

    # Merge consecutive runs with the same anchor hash, which are common in periodic text.
    merged_bounds = run_bounds(row, hashes[anchor_pos], anchor_pos // MAX_RUN_LENGTH)
    first = merged_bounds[:-1]
    last = merged_bounds[1:] - 1
    start_in_text = chunk_start + start[first] - offsets[row[first]]
    return (
        hashes[anchor_pos[first]],
        row[first],
        start_in_text,
        end[last] - start[first],
        np.diff(merged_bounds),
    )


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` bytes starting at each position."""
    initial_length = min(length, 8)
    hashes = sliding_uint64(data)[: len(data) - initial_length + 1] << 8 * (
        8 - initial_length
    )
    for shift in _doubling_shifts(initial_length, length):
        prefix_hashes = hashes[:-shift] * GOLDEN_GAMMA
        hashes = (prefix_hashes ^ prefix_hashes >> 29) + hashes[shift:]
    return mix64(hashes)


def _doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a range from `width` to `target_width` by repeated doubling."""
    while width < target_width:
        yield min(width, target_width - width)
        width *= 2


def _extract_segments(
    texts: DataFrame, sharded_runs: DataFrame, window_size: int
) -> DataFrame:
    """Extract the bytes of each run, merging adjacent runs in a shard unless they are skewed."""

    def slice_segments(batches: Batches) -> Iterator[dict]:
        for batch in split_batches(batches, "data", MAX_BATCH_BYTES):
            row = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["runs"]))
            start, n_windows, shard, is_skewed = map(
                np.asarray, batch["runs"].flatten().flatten()
            )
            n_skipped = start + n_windows - np.cumsum(n_windows)
            bounds = run_bounds(row, shard, n_skipped, is_skewed, np.cumsum(is_skewed))
            first_run = bounds[:-1]
            end = (start + n_windows + window_size - 1)[bounds[1:] - 1]
            data = batch["data"].to_pylist()
            slices = zip(
                row[first_run].tolist(), start[first_run].tolist(), end.tolist()
            )
            yield {
                "key": batch["key"].take(row[first_run]),
                "start": start[first_run],
                "shard": shard[first_run],
                "crowded": is_skewed[first_run],
                "copies": batch["copies"].take(row[first_run]),
                "data": [data[row_index][lo:hi] for row_index, lo, hi in slices],
            }

    runs = sort_array(collect_set(struct("start", "windows", "shard", "crowded")))
    runs_by_key = sharded_runs.groupBy("key").agg(runs.alias("runs"))
    with_runs = texts.select("key", "data", "copies").join(runs_by_key, "key")
    return map_partitions(with_runs, slice_segments, SEGMENT_SCHEMA)


def _find_indexed_matches(segments: DataFrame, window_size: int) -> DataFrame:
    """Find repeated spans by indexing each shard, batching small shards into a single index.

    At most two copies of a segment are indexed, which is enough to detect a duplicate.
    """

    def find_spans(shards: list[pa.RecordBatch]) -> dict:
        batch = pa.concat_batches(shards)
        rows = np.append(
            np.arange(len(batch)), np.flatnonzero(batch["copies"].to_numpy() > 1)
        )
        segment_index, start, end = find_repeated_spans(
            batch["data"].take(rows).to_pylist(), window_size
        )
        is_original = segment_index < len(batch)
        return {
            "key": batch["key"].take(segment_index[is_original]),
            "start": start[is_original],
            "end": end[is_original],
        }

    def index_shards(shards: Batches) -> Iterator[dict]:
        buffer, buffered_bytes = [], 0
        for shard in shards:
            buffer.append(shard)
            buffered_bytes += shard["size"].to_numpy().sum()
            if buffered_bytes >= INDEX_BYTES:
                yield find_spans(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield find_spans(buffer)

    with_size = segments.withColumn("size", F.length("data") * least("copies", lit(2)))
    return map_groups(with_size.drop("crowded"), "shard", index_shards, SPAN_SCHEMA)


def _cut_out(batches: Batches) -> Iterator[dict]:
    for batch in split_batches(batches, "data", MAX_BATCH_BYTES):
        spans = [
            _merge_spans(row_spans or []) for row_spans in batch["spans"].to_pylist()
        ]
        yield {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["data"]),
            "spans": spans,
            "kept": list(map(_remove_spans, batch["data"].to_pylist(), spans)),
        }


def _merge_spans(spans: list[dict]) -> list[dict]:
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _remove_spans(data: bytes, spans: list[dict]) -> bytes:
    keep_starts = [0, *(span["end"] for span in spans)]
    keep_ends = [*(span["start"] for span in spans), len(data)]
    return b"".join(data[start:end] for start, end in zip(keep_starts, keep_ends))
