"""Connected components, multi-source breadth-first search and PageRank over edge tables.

Each algorithm writes its state to shared scratch space between iterations, so query plans stay
small and losing an executor costs at most one iteration.
"""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.operators.broadcasts import fits_broadcast
from ledgermart.operators.joins import lookup_join, salted_join
from ledgermart.operators.skew import SHARD_COLUMN, HotGroups
from ledgermart.session import get_shuffle_partitions
from ledgermart.sources.scratch import checkpoint, materialize

_ROOTS_SCHEMA = "node bigint, root bigint, rank bigint"
# Number of edges a task holds in memory at a time.
_EDGES_PER_CHUNK = 1_000_000
# Target number of edge endpoints per task. Fewer do not justify the overhead of another task.
_EDGE_ENDS_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for undirected ``(source, target)`` edges. All ids are bigint.

    Two nodes share a ``component`` if and only if they are connected. Each iteration ranks the
    nodes by a new hash and contracts each into the lowest-ranked node that any task finds it
    connected to. This removes a constant fraction of the nodes on average, so even long paths
    converge in few iterations. The loop ends once the remaining edges fit in a single task.
    """
    contractions = []
    edges = materialize(edges.select("source", "target"), "edges")
    for iteration in itertools.count():
        num_tasks = 1 + 2 * edges.count() // _EDGE_ENDS_PER_TASK
        ranked = edges.select(
            "*", *[F.xxhash64(endpoint, F.lit(iteration)) for endpoint in edges.columns]
        )
        roots = ranked.coalesce(num_tasks).mapInArrow(_find_local_roots, _ROOTS_SCHEMA)
        contraction = roots.groupBy("node").agg(
            F.min_by("root", "rank").alias("component")
        )
        contractions.append(materialize(contraction, "merges"))
        if num_tasks == 1:
            break
        for endpoint in ("source", "target"):
            relabelled = salted_join(
                edges, contractions[-1].withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = relabelled.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = materialize(
            edges.filter(F.col("source") != F.col("target")).distinct(), "edges"
        )

    labels = contractions.pop()
    for contraction in reversed(contractions):
        propagated = salted_join(
            contraction, labels.toDF("component", "final"), ["component"]
        )
        final_label = F.coalesce("final", "component").alias("component")
        labels = materialize(propagated.select("node", final_label), "components")
    return labels


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node of its component within each chunk of edges."""
    for first_batch in batches:
        chunk, num_edges = [first_batch], len(first_batch)
        while (
            num_edges < _EDGES_PER_CHUNK and (batch := next(batches, None)) is not None
        ):
            chunk.append(batch)
            num_edges += len(batch)
        source, target, *endpoint_ranks = (
            c.to_numpy() for c in pa.Table.from_batches(chunk).columns
        )
        nodes, first_indices, endpoint_indices = np.unique(
            np.concatenate([source, target]), return_index=True, return_inverse=True
        )
        ranks = np.concatenate(endpoint_ranks)[first_indices]
        # Reindex the nodes by rank so that the smallest index has the lowest rank.
        by_rank = np.argsort(ranks)
        left, right = np.argsort(by_rank)[endpoint_indices].reshape(2, -1)
        roots = by_rank[_min_component_labels(len(nodes), left, right)]
        yield pa.record_batch(
            {"node": nodes[by_rank], "root": nodes[roots], "rank": ranks[roots]}
        )


def _min_component_labels(
    count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(count)`` with the smallest node index in its component."""
    parent = np.arange(count)
    while (left != right).any():
        # Union-find: attach each edge's larger root to the smaller one, then compress paths.
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        left, right = parent[left], parent[right]
    return parent


def group_by_shared_hubs(links: DataFrame) -> DataFrame:
    """Return ``(member, group_id, group_size)`` for the bigint members of ``(member, hub)`` links.

    Members connected through hubs, directly or transitively, form a group whose id is its smallest
    member. Each hub's members are linked to one representative to avoid generating all pairs.
    """
    representatives = checkpoint(
        links.groupBy("hub").agg(F.min("member").alias("target"))
    )
    edges = lookup_join(links, representatives, ["hub"], "inner").withColumnRenamed(
        "member", "source"
    )
    members = checkpoint(
        connected_components(edges).withColumnRenamed("node", "member")
    )
    groups = members.groupBy("component").agg(
        F.min("member").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"], "inner").drop("component")


def find_nearest_sources(
    links: DataFrame, sources: DataFrame, max_hops: int
) -> DataFrame:
    """Return ``(member, hops, source)`` for members within ``max_hops`` shared hubs of a source.

    ``sources`` has a single ``member`` column. Distance ties are broken by the smallest source.
    """
    initial_state = F.struct(F.lit(0).alias("hops"), F.col("member").alias("source"))
    visited = materialize(
        sources.distinct().select("member", initial_state.alias("best")), "reached"
    )
    for hops in range(1, max_hops + 1):
        frontier = visited.filter(F.col("best.hops") == hops - 1)
        frontier_links = lookup_join(links, frontier, ["member"], "inner")
        hubs = frontier_links.groupBy("hub").agg(F.min("best.source").alias("source"))
        candidate = F.struct(F.lit(hops).alias("hops"), "source").alias("best")
        candidates = lookup_join(links, checkpoint(hubs), ["hub"], "inner").select(
            "member", candidate
        )
        nearest = (
            visited.union(candidates).groupBy("member").agg(F.min("best").alias("best"))
        )
        visited = materialize(nearest, "reached")
    return visited.select("member", "best.*")


def pagerank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return ``(node, score)`` for directed ``(source, target, weight)`` edges with weights > 0.

    Dangling nodes (those with no outgoing edges) distribute their score across all nodes. Any mass
    not propagated along edges in an iteration is redistributed uniformly, so scores sum to 1.
    """
    edges = materialize(edges, "edges")
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (node, weight)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.sum("weight").alias("total"), F.count("*").alias("degree")
    )
    # Assign numeric ids, which are much cheaper join keys than names inside the loop.
    nodes = checkpoint(nodes.withColumn("id", F.monotonically_increasing_id()))
    node_count, endpoint_count = nodes.agg(F.count("*"), F.sum("degree")).first()
    if not node_count:
        return nodes.select("node", F.lit(0.0).alias("score"))

    scores = nodes.select("id", F.lit(1 / node_count).alias("score"))
    num_partitions = min(
        get_shuffle_partitions(edges.sparkSession),
        1 + endpoint_count // _EDGE_ENDS_PER_TASK,
    )
    transitions, join_scores = _partition_edges(
        _transition_weights(edges, nodes, damping), scores, num_partitions
    )
    transitions.persist().count()
    try:
        for _ in range(iterations):
            inflow = F.sum(F.col("share") * F.col("score")).alias("inflow")
            inflows = checkpoint(join_scores(scores).groupBy("target").agg(inflow))
            base_score = (1 - inflows.agg(F.sum("inflow")).first()[0]) / node_count
            scores = inflows.select("target", F.col("inflow") + base_score).toDF(
                "id", "score"
            )
    finally:
        transitions.unpersist()
    return nodes.join(scores, "id").select("node", "score")


def _transition_weights(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Return ``(id, target, share)`` by node id. Zero-weight self-loops keep every node scored."""
    sources = nodes.select(F.col("node").alias("source"), "id", "total")
    targets = nodes.select(
        F.col("node").alias("target"), F.col("id").alias("target_id")
    )
    indexed_edges = lookup_join(
        lookup_join(edges, sources, ["source"]), targets, ["target"]
    )
    damped_weight = (
        damping * F.col("weight").cast("double") / F.col("total").cast("double")
    )
    transitions = indexed_edges.select("id", "target_id", damped_weight).union(
        nodes.select("id", "id", F.lit(0.0))
    )
    return transitions.toDF("id", "target", "share")


def _partition_edges(
    transitions: DataFrame, scores: DataFrame, num_partitions: int
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return the partitioned edges and a function that joins scores without reshuffling edges."""
    if fits_broadcast(scores):
        by_target = transitions.repartition(num_partitions, "target")
        return by_target, lambda current_scores: by_target.join(
            F.broadcast(current_scores), "id"
        )
    hot_groups = HotGroups.find(transitions, ["id"])
    join_keys, replicate = (
        (["id", SHARD_COLUMN], hot_groups.replicate)
        if hot_groups
        else (["id"], lambda df: df)
    )
    salted = hot_groups.scatter(transitions) if hot_groups else transitions
    by_source = salted.repartition(
        get_shuffle_partitions(transitions.sparkSession), *join_keys
    )
    by_source = by_source.sortWithinPartitions(*join_keys)
    return by_source, lambda current_scores: by_source.join(
        replicate(current_scores), join_keys
    )
