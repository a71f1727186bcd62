"""Graph algorithms implemented as joins and aggregations on a `source`/`target` edge list."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    stack,
    struct,
    when,
    xxhash64,
)

from postloom.functions.columns import alias_columns
from postloom.session import (
    cached,
    reliable_checkpoint,
    get_shared_folder,
    get_shuffle_partitions,
)
from postloom.sources.files import staging_folder
from postloom.sources.outputs import materialise_to_scratch, write_parquet

logger = logging.getLogger(__name__)

STEPS_PER_CHECKPOINT = 10
MIN_EDGES_PER_TASK = 50_000

# To limit skew, a node with over 1/NUM_RELAY_NODES of all edges is split across this many relays.
NUM_RELAY_NODES = 1024
MIN_EDGES_TO_RELAY = 100_000

# The hub and relay nodes use negative IDs to avoid collisions with real nodes.
HUB_NODE_ID = -1


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of an undirected graph with the `root` of its connected component.

    Each iteration contracts the graph by merging every node into the lowest-hash node within two
    hops. Reseeding the hash shrinks the graph by a constant factor per iteration, so even long
    chains converge quickly (randomised contraction: Bögeholz, Brand and Todor, ICDE 2020).
    Each iteration is materialised, which truncates the lineage and lets adaptive query execution
    (AQE) split skewed joins on high-degree nodes.
    """
    spark = edges.sparkSession
    with staging_folder(spark, get_shared_folder(spark)) as scratch:
        root_mappings = []
        while not root_mappings or not edges.isEmpty():
            step = len(root_mappings)
            root_mappings.append(
                _select_roots(edges, step, f"{scratch.path}/step-{step}")
            )
            edges = reliable_checkpoint(contract_edges(edges, root_mappings[-1]))
        return reliable_checkpoint(reduce(_compose_merges, reversed(root_mappings)))


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions as (`node`, `neighbour`) rows."""
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)"
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Add a PageRank `score` to each `node`. Requires distinct edges and non-negative node IDs.

    Edges are partitioned once, so each iteration shuffles only partially aggregated scores.
    Stops when no score's relative change between two checkpoints exceeds `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"The damping must be at least 0 and below 1, not {damping}")
    if nodes.isEmpty():
        return nodes.withColumn("score", lit(0.0))
    spark = nodes.sparkSession
    with staging_folder(spark, get_shared_folder(spark)) as scratch:
        partitioned = _partition_by_source(
            _build_transitions(nodes, edges, damping), f"{scratch.path}/transitions"
        )
        with cached(partitioned) as transitions:
            return nodes.join(_iterate_until_converged(transitions, tolerance), "node")


def _select_roots(edges: DataFrame, seed: int, folder: str) -> DataFrame:
    def build_rank_key(column: str) -> Column:
        return struct(*alias_columns(rank=xxhash64(lit(seed), column), name=column))

    def write_roots(
        candidates: DataFrame, min_rank_key: Column, subfolder: str
    ) -> DataFrame:
        roots = candidates.groupBy("node").agg(min_rank_key["name"].alias("root"))
        return write_parquet(roots, f"{folder}/{subfolder}")

    adjacency = symmetrise_edges(edges)
    one_hop_roots = write_roots(
        adjacency,
        least(F.min(build_rank_key("neighbour")), build_rank_key("node")),
        "one-edge",
    )
    neighbour_roots = adjacency.join(
        one_hop_roots.toDF("neighbour", "root"), "neighbour"
    )
    return write_roots(neighbour_roots, F.min(build_rank_key("root")), "two-edges")


def contract_edges(edges: DataFrame, root_mapping: DataFrame) -> DataFrame:
    """Map edge endpoints to their roots, dropping self-loops and duplicate edges."""
    remapped = edges.join(root_mapping.toDF("source", "one"), "source").join(
        root_mapping.toDF("target", "other"), "target"
    )
    endpoints = alias_columns(
        source=least("one", "other"), target=greatest("one", "other")
    )
    return remapped.filter("one <> other").select(*endpoints).distinct()


def _compose_merges(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = earlier.join(later.toDF("root", "later_root"), "root", "left")
    return joined.select("node", coalesce("later_root", "root").alias("root"))


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Build the transition matrix as (`source`, `target`, `weight`) rows.

    Teleports and all transitions from dangling nodes go through a virtual hub node. This preserves
    the relative scores of real nodes and avoids a global sum per iteration, so several iterations
    can run as one query. The hub has a self-loop of weight 0.5 to prevent oscillation.
    """
    edges_and_nodes = edges.unionByName(
        nodes.select(*alias_columns(source="node")), allowMissingColumns=True
    )
    out_degrees = materialise_to_scratch(
        edges_and_nodes.groupBy("source").agg(count("target").alias("degree"))
    )
    node_count, edge_count = out_degrees.agg(count("*"), F.sum("degree")).first()
    weighted_edges = edges.join(out_degrees, "source").select(
        "source", "target", damping / col("degree")
    )

    node = col("source")
    hub = lit(HUB_NODE_ID).cast("long")
    hub_weight = lit(0.5 / node_count)
    teleport_prob = when(col("degree") == 0, 1.0).otherwise(1 - damping)
    hub_edges = out_degrees.select(
        stack(lit(2), node, hub, teleport_prob, hub, node, hub_weight)
    )
    hub_self_loop = nodes.sparkSession.range(1, numPartitions=1).select(
        hub, hub, lit(0.5)
    )
    transitions = (
        weighted_edges.union(hub_edges)
        .union(hub_self_loop)
        .toDF("source", "target", "weight")
    )

    # Safe to collect: at most NUM_RELAY_NODES nodes can exceed this threshold.
    degree_threshold = max(MIN_EDGES_TO_RELAY, edge_count // NUM_RELAY_NODES)
    hot_sources = [
        row.source
        for row in out_degrees.filter(col("degree") > degree_threshold).collect()
    ]
    return (
        _split_hot_sources(transitions, [HUB_NODE_ID, *hot_sources])
        if node_count > degree_threshold
        else transitions
    )


def _split_hot_sources(transitions: DataFrame, hot_sources: list[int]) -> DataFrame:
    """Route each hot source's score through relay nodes to spread its edges across tasks."""
    is_hot = col("source").isin(hot_sources)
    source_position = array_position(lit(hot_sources), col("source"))
    relay_id = -(
        source_position * NUM_RELAY_NODES + pmod(F.hash("target"), lit(NUM_RELAY_NODES))
    )
    relay_edges = (
        transitions.filter(is_hot).select("source", relay_id, lit(1.0)).distinct()
    )
    return transitions.withColumn(
        "source", when(is_hot, relay_id).otherwise(col("source"))
    ).union(relay_edges)


def _partition_by_source(transitions: DataFrame, folder: str) -> DataFrame:
    """Partition and sort `transitions` by source in a dedicated session.

    All shuffles in that session use the same partition count. AQE is disabled because, with the
    partitioning fixed, it would only add planning time to each iteration.
    """
    spark = transitions.sparkSession
    row_count = write_parquet(transitions, folder).count()
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    num_partitions = min(
        get_shuffle_partitions(spark), row_count // MIN_EDGES_PER_TASK + 1
    )
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    reloaded = session.read.schema(transitions.schema).parquet(folder)
    return reloaded.repartition("source").sortWithinPartitions("source")


def _iterate_until_converged(transitions: DataFrame, tolerance: float) -> DataFrame:
    target_key, weighted_sum = alias_columns(
        source="target", score=F.sum(col("score") * col("weight"))
    )
    scores = transitions.select("source").distinct().withColumn("score", lit(1.0))
    max_change = float("inf")
    while max_change > tolerance:
        previous_scores = scores
        for _ in range(STEPS_PER_CHECKPOINT):
            scores = (
                transitions.join(scores, "source").groupBy(target_key).agg(weighted_sum)
            )
        scores = reliable_checkpoint(scores)
        real_node_scores = scores.filter("source >= 0")
        joined = real_node_scores.join(
            previous_scores.toDF("source", "earlier"), "source"
        )
        max_change, total_score = joined.selectExpr(
            "max(abs(earlier / score - 1))", "sum(score)"
        ).first()
        logger.info(
            "PageRank moved by %.1e in %d steps", max_change, STEPS_PER_CHECKPOINT
        )
    return real_node_scores.select(
        *alias_columns(node="source", score=col("score") / total_score)
    )
