"""Cluster near-duplicate documents using ProbMinHash signatures, LSH banding and exact verification.

Texts whose signatures match in a band share a bucket. Bucket sizes are never capped, and a bucket's
full list of pairs is never materialised. Four optimisations keep large buckets cheap:

- Identical texts collapse into one node, and only one copy is fetched for verification.
- Similar texts share many buckets, so each text can skip a few without losing candidate pairs. It
  skips its largest buckets, which come from boilerplate shared by many documents.
- Each member is verified against the bucket's leader, its most central member. This resolves a
  group of near duplicates in linear time.
- Only members that don't match the leader are compared with the others, in tiles of bounded size
  that emit only the edges of a spanning forest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from postloom.functions.columns import alias_columns
from postloom.llm.arrays import matrix_to_list_array
from postloom.llm.corpus import (
    doc_id_ddl,
    select_rows_by_key,
    row_key,
    short_digest,
    text_digest,
    valid_utf8_text,
)
from postloom.llm.probminhash import (
    WeightedSet,
    probability_jaccard,
    compute_signatures,
    build_weighted_sets,
)
from postloom.llm.tasks import Batches, map_groups, map_partitions, split_batches
from postloom.llm.workspace import Store, workspace
from postloom.operators.graphs import connected_components
from postloom.session import reliable_checkpoint

# A band's four 16-bit registers are packed into one 64-bit integer, which is its bucket key.
BANDS, BAND_REGISTERS = 64, 4
REGISTERS = BANDS * BAND_REGISTERS

ROUNDING_TOLERANCE = 1e-9
MAX_BATCH_BYTES = 2**18
EDGE_SCHEMA = "source binary, target binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and tuning parameters for near-duplicate detection.

    Two texts match if the probability Jaccard similarity of their shingles (`shingle_size`
    lowercase words each) is at least `threshold`. Banding and signature filtering each miss a pair
    at the threshold with probability at most `miss_rate`. A tile holds about 2 * `block` texts.
    """

    threshold: float = 0.8
    shingle_size: int = 5
    miss_rate: float = 1e-5
    block: int = 256

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shared_bands < 1:
            raise ValueError(f"The bands can't keep the miss rate at {self.threshold}")

    @property
    def shared_bands(self) -> int:
        """Minimum number of bands that matching texts share, with confidence 1 - `miss_rate`."""
        return self._assured(BANDS, self.threshold**BAND_REGISTERS)

    @property
    def shared_registers(self) -> int:
        """Minimum number of registers that matching texts share, with confidence 1 - `miss_rate`."""
        return self._assured(REGISTERS, self.threshold)

    def links(self, left: WeightedSet, right: WeightedSet) -> bool:
        """Return whether the exact probability Jaccard similarity meets the threshold."""
        return probability_jaccard(left, right) >= self.threshold - ROUNDING_TOLERANCE

    def _assured(self, trials: int, probability: float) -> int:
        outcomes = range(trials)
        pmf = (
            comb(trials, n) * probability**n * (1 - probability) ** (trials - n)
            for n in outcomes
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `class_id`, `class_size` and `kept` for each row.

    A cluster is a connected component of matching texts, identified by its smallest id (nulls
    last). Exactly one row per cluster is `kept`, even if that row is duplicated. A text shorter
    than a shingle counts as one shingle, so null, empty and blank texts form one cluster.
    """
    duplicate_rank = row_number().over(Window.partitionBy("key").orderBy("key"))
    is_kept = ((col("key") == col("keeper")) & (duplicate_rank == 1)).alias("kept")
    with workspace(docs.sparkSession) as store:
        members = _assign_clusters(docs, config, store)
        clustered = members.join(store(_summarise_clusters(members)), "root")
        return reliable_checkpoint(
            clustered.select("doc_id", "class_id", "class_size", is_kept)
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicates` marks as `kept`.

    Each cluster is reduced to its representative row and is never joined back to its members.
    """
    with workspace(docs.sparkSession) as store:
        clusters = _summarise_clusters(_assign_clusters(docs, config, store))
        return select_rows_by_key(
            docs, reliable_checkpoint(clusters.select(col("keeper").alias("key")))
        )


def _assign_clusters(
    docs: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Return each row's `doc_id`, its `key` and the `root` node that identifies its cluster."""
    key_columns = alias_columns(
        key=row_key(text_digest()), node=short_digest(text_digest())
    )
    keyed_docs = docs.select("doc_id", *key_columns, valid_utf8_text().alias("text"))
    sketches = store(_compute_sketches(keyed_docs, config))
    copy_id = xxhash64("doc_id")
    nodes = store(sketches.groupBy("node", "bands").agg(F.min(copy_id).alias("copy")))
    edges = _find_edges(
        nodes, keyed_docs.select("node", copy_id.alias("copy"), "text"), config, store
    )
    with_roots = sketches.join(connected_components(edges), "node", "left")
    return store(
        with_roots.select("doc_id", "key", coalesce("root", "node").alias("root"))
    )


def _summarise_clusters(members: DataFrame) -> DataFrame:
    representative = F.min(struct(isnull("doc_id"), "doc_id", "key"))
    aggregates = alias_columns(
        class_id=representative.doc_id, keeper=representative.key, class_size=count("*")
    )
    return members.groupBy("root").agg(*aggregates)


def _compute_sketches(keyed_docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_texts(batches: Batches) -> Iterator[dict]:
        for batch in split_batches(batches, "text", MAX_BATCH_BYTES):
            signatures = compute_signatures(
                batch["text"], config.shingle_size, REGISTERS
            )
            bands = matrix_to_list_array(signatures.view(np.int64))
            yield {
                **{name: batch[name] for name in ("doc_id", "key", "node")},
                "bands": bands,
            }

    schema = f"{doc_id_ddl(keyed_docs)}, key binary, node binary, bands array<long>"
    return map_partitions(keyed_docs, sketch_texts, schema)


def _find_edges(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Return enough verified edges to connect all candidates that match directly or transitively.

    Each node's `copy` selects one copy of its text, so exact duplicates don't skew a single task.
    """
    members = store(_assign_buckets(nodes, config, store))
    candidate_nodes = nodes.join(members.select("node").distinct(), "node", "left_semi")
    texts = store(
        texts.join(candidate_nodes, ["node", "copy"], "left_semi")
        .drop("copy")
        .distinct()
    )
    leader = F.max(struct("centrality", "node")).node.alias("leader")
    leader_pairs = members.join(store(members.groupBy("bucket").agg(leader)), "bucket")
    leader_pairs = store(leader_pairs.filter("node <> leader"))
    leader_edges = store(
        _verify_candidates(
            leader_pairs.select("node", "leader").distinct(), texts, config
        )
    )
    leader_matches = leader_edges.select(
        *alias_columns(node="source", leader="target", follows=lit(True))
    )
    flagged_members = store(
        leader_pairs.join(leader_matches, ["node", "leader"], "left").fillna(
            {"follows": False}
        )
    )
    tiles = _build_tiles(flagged_members, config.block, store).join(
        nodes.drop("copy"), "node"
    )
    return store(leader_edges.union(_find_edges_in_tiles(tiles, texts, config)))


def _assign_buckets(
    nodes: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Return each node's selected buckets, a bitmask of their bands and the node's centrality.

    If two nodes share n buckets, the smallest of those is not among the n - 1 largest of either
    node. Both can therefore skip their n - 1 largest buckets and still share one.
    """
    node_buckets = nodes.select("node", posexplode("bands").alias("band", "bucket"))
    shared_buckets = store(node_buckets.groupBy("bucket").count().filter("count > 1"))
    node_window = Window.partitionBy("node")
    size_rank = row_number().over(node_window.orderBy(desc("count"), "bucket"))
    ranked = node_buckets.join(shared_buckets, "bucket").select(
        "node",
        "band",
        "bucket",
        *alias_columns(centrality=F.sum("count").over(node_window), crowding=size_rank),
    )
    selected = ranked.filter(col("crowding") >= config.shared_bands).drop("crowding")
    return selected.withColumn(
        "used_bands", bit_or(expr("shiftleft(1L, band)")).over(node_window)
    )


def _verify_candidates(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def verify_pairs(batches: Batches) -> Iterator[dict]:
        for batch in split_batches(batches, "text", MAX_BATCH_BYTES):
            shingle_sets = (
                build_weighted_sets(batch[name], config.shingle_size)
                for name in ("text", "model")
            )
            matches = batch.filter(
                pa.array(map(config.links, *shingle_sets), pa.bool_())
            )
            yield {"source": matches["node"], "target": matches["leader"]}

    with_texts = pairs.join(texts, "node").join(texts.toDF("leader", "model"), "leader")
    return map_partitions(with_texts, verify_pairs, EDGE_SCHEMA)


def _build_tiles(members: DataFrame, block_size: int, store: Store) -> DataFrame:
    """Split each bucket into blocks, and pair each unmatched block with every block in the bucket.

    `followers` counts the blocks of members that matched the leader, and `strays` the other blocks.
    """

    def count_blocks(condition: Column) -> Column:
        return ceil(count_if(condition) / block_size)

    is_match = col("follows")
    node_hash = xxhash64("node")
    sizes = alias_columns(
        strays=count_blocks(~is_match),
        followers=count_blocks(is_match),
        size=count("*"),
    )
    unresolved = store(
        members.groupBy("bucket").agg(*sizes).filter("strays > 0 AND size > 1")
    )
    n_unmatched = col("strays")
    n_matched = col("followers")
    block_id = when(is_match, n_unmatched + pmod(node_hash, n_matched)).otherwise(
        pmod(node_hash, n_unmatched)
    )
    other_blocks = sequence(
        lit(0), when(is_match, n_unmatched).otherwise(n_unmatched + n_matched) - 1
    )
    paired = members.join(unresolved, "bucket").select(
        "*", *alias_columns(own=block_id, other=explode(other_blocks))
    )
    tile_id = xxhash64("bucket", least("own", "other"), greatest("own", "other"))
    side = signum(expr("own - other")).cast("int")
    return paired.select(
        "node", "band", "used_bands", *alias_columns(tile=tile_id, side=side)
    )


def _find_edges_in_tiles(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find edges within each tile, filtering on signatures first so only candidates' texts are joined."""
    min_shared_registers = config.shared_registers

    def prefilter_tiles(batches: Batches) -> Iterator[dict]:
        for tile in batches:
            if len(pairs := _find_candidate_pairs(tile, min_shared_registers)):
                yield dict(zip(tile.column_names, tile.take(np.unique(pairs)).columns))

    def verify_tiles(batches: Batches) -> Iterator[dict]:
        for tile in batches:
            shingle_sets = build_weighted_sets(tile["text"], config.shingle_size)
            components, edges = np.arange(len(tile)), []
            for i, j in _find_candidate_pairs(tile, min_shared_registers).tolist():
                if components[i] != components[j] and config.links(
                    shingle_sets[i], shingle_sets[j]
                ):
                    components[components == components[j]] = components[i]
                    edges.append((i, j))
            if edges:
                yield dict(
                    zip(("source", "target"), map(tile["node"].take, np.array(edges).T))
                )

    candidates = map_groups(
        tiles, "tile", prefilter_tiles, tiles.schema.toNullable().toDDL()
    )
    return map_groups(candidates.join(texts, "node"), "tile", verify_tiles, EDGE_SCHEMA)


def _find_candidate_pairs(
    tile: pa.RecordBatch, min_shared_registers: int
) -> np.ndarray:
    """Return row index pairs with enough matching registers, except those an earlier band covers."""
    bands = tile["bands"].flatten().to_numpy().reshape(-1, BANDS)
    signatures = bands.view(np.uint16)
    side = tile["side"].to_numpy()
    band = tile["band"][0].as_py()
    used_bands = (tile["used_bands"].to_numpy()[:, None] >> np.arange(band) & 1).astype(
        bool
    )
    pairs = []
    for i in range(1, len(tile)):
        is_similar = (signatures[:i] == signatures[i]).sum(
            axis=1
        ) >= min_shared_registers
        candidates = np.flatnonzero(is_similar & (side[:i] == -side[i]))
        if len(candidates):
            earlier_collisions = (
                (bands[candidates, :band] == bands[i, :band])
                & used_bands[candidates]
                & used_bands[i]
            )
            pairs += [
                (i, j) for j in candidates[~earlier_collisions.any(axis=1)].tolist()
            ]
    return np.array(pairs, np.int64).reshape(-1, 2)
