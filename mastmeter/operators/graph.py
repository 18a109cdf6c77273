"""Join-based graph algorithms.

Each pass is checkpointed to shared storage, so losing an executor recomputes at most one pass.
"""

import math
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    struct,
    when,
    xxhash64,
)

from mastmeter.operators.joins import get_broadcast_limit, lookup, estimate_row_bytes
from mastmeter.schemas import LONG, columns
from mastmeter.sources.scratch import Steps, materialize

# Maximum number of Arrow batches a task holds in memory: one million edges at the default batch size.
CHUNKS_IN_MEMORY = 100
_EDGES_PER_TASK = 500_000

_WALK_STEPS_PER_PASS = 6


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return one edge (a, b, weight) per node pair, summing the weights of both directions and dropping self-loops."""
    pair = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return (
        edges.where(col("a") != col("b"))
        .groupBy(*pair)
        .agg(F.sum("weight").alias("weight"))
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge (a, b, weight) in both directions as (node, neighbour, weight)."""
    return edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour"), "weight"
    )


def can_broadcast_nodes(edges: DataFrame) -> bool:
    """Check whether any node-to-node mapping for these edges is guaranteed to fit within the broadcast limit.

    Contraction only removes nodes, so a single check holds for all passes.
    """
    edge_count, max_node_bytes = edges.agg(
        count("*"), F.max(greatest(estimate_row_bytes("a"), estimate_row_bytes("b")))
    ).first()
    return (2 * edge_count) * (2 * (max_node_bytes or 0)) <= get_broadcast_limit(
        edges.sparkSession
    )


def map_to_representatives(
    rows: DataFrame, column: str, representatives: DataFrame, small: bool = False
) -> DataFrame:
    """Map the nodes in `column` through `representatives` (node, leader), leaving unmatched nodes unchanged."""
    joined = lookup(
        rows, representatives.toDF(column, "_leader"), column, "left", small
    )
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")


def contract_graph(
    edges: DataFrame, representatives: DataFrame, small: bool = False
) -> DataFrame:
    """Merge nodes that share a representative and return the remaining edges."""
    return to_undirected_edges(
        map_to_representatives(
            map_to_representatives(edges, "a", representatives, small),
            "b",
            representatives,
            small,
        )
    )


def with_component(rows: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add `component`, the smallest node in each row's connected component. `edges` must have two columns.

    Each pass maps every node to the minimum-hash node reachable within any single task's edges, then contracts the
    graph. Rehashing on every pass collapses even a long chain in a logarithmic number of passes (randomised
    contraction: Bögeholz, Brand and Todor, ICDE 2020). Searching beyond direct neighbours saves most of those passes.
    """
    with Steps(rows.sparkSession, "components") as checkpoints:
        remaining_edges = checkpoints.save(
            to_undirected_edges(edges.toDF("a", "b").withColumn("weight", lit(1)))
        )
        can_broadcast = can_broadcast_nodes(remaining_edges)
        mappings = []
        while edge_count := remaining_edges.count():
            # Larger partitions let each task connect more nodes locally.
            coalesced = remaining_edges.coalesce(
                math.ceil(edge_count / _EDGES_PER_TASK)
            )
            mappings.append(
                checkpoints.save(
                    _find_min_hash_representatives(coalesced, seed=len(mappings))
                )
            )
            remaining_edges = checkpoints.save(
                contract_graph(remaining_edges, mappings[-1], can_broadcast)
            )

        # Compose the mappings in reverse order, so each join is only as large as the graph was in that pass.
        roots = (
            mappings.pop()
            if mappings
            else remaining_edges.select("a", "b").toDF("node", "leader")
        )
        while mappings:
            roots = map_to_representatives(
                mappings.pop(), "leader", roots, can_broadcast
            )
            if not can_broadcast or not mappings:
                roots = checkpoints.save(roots)
        labels = map_to_representatives(
            roots, "leader", roots.groupBy("leader").agg(F.min("node")), can_broadcast
        )
        return materialize(
            map_to_representatives(
                rows.withColumn("component", col(node)),
                "component",
                labels,
                can_broadcast,
            ),
            "components",
        )


def _find_min_hash_representatives(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType
    hashes = (
        xxhash64(lit(seed).cast("string"), endpoint).alias(f"{endpoint}_hash")
        for endpoint in ("a", "b")
    )
    candidates = edges.select("a", "b", *hashes).mapInArrow(
        _make_local_component_finder(),
        columns(node=node_type, hash=LONG, leader=node_type),
    )
    return candidates.groupBy("node").agg(
        F.min(struct("hash", "leader"))["leader"].alias("leader")
    )


def _make_local_component_finder() -> Callable:
    """Build a `mapInArrow` function that maps each node to the minimum-hash node in its task-local component.

    The function is a closure, which Spark serializes by value, so executors don't need this package installed.
    """

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while buffered_batches := list(islice(batches, CHUNKS_IN_MEMORY)):
            edges = pa.Table.from_batches(buffered_batches)
            endpoints = pa.concat_arrays(
                edges["a"].chunks + edges["b"].chunks
            ).dictionary_encode()
            hashes = np.empty(len(endpoints.dictionary), np.int64)
            hashes[endpoints.indices] = np.concatenate(
                [edges["a_hash"], edges["b_hash"]]
            )
            hash_order = hashes.argsort()
            a, b = np.split(hash_order.argsort()[endpoints.indices], 2)

            root = np.arange(len(hashes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root[root] != root).any():
                    root = root[root]
            nodes = endpoints.dictionary.take(hash_order)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "hash": hashes[hash_order][root],
                    "leader": nodes.take(root),
                }
            )

    return find_local_components


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute PageRank (node, score) for a single-column node table and directed edges (source, target, weight).

    The iteration solves visits = 1 + damping * inflow and normalizes to a sum of 1 at the end. This is equivalent to
    teleporting from dangling nodes, but needs no global sum per step. If no residual exceeds d, every node's relative
    error is at most d, which normalization can double. The stopping rule thus keeps every score within `tolerance`.

    Steps use over-relaxation (second-order Richardson iteration), which needs a third as many steps when most edges
    are reciprocal. It can diverge on directed cycles, in which case the iteration falls back to unrelaxed steps.
    """
    nodes = nodes.toDF("node")
    edges = edges.toDF("node", "target", "weight")
    outflow = edges.groupBy("node").agg(F.sum("weight").alias("outflow"))
    transitions = lookup(edges, outflow, "node").select(
        "node", "target", (col("weight") / col("outflow")).alias("share")
    )
    # Zero-weight self-loops retain nodes without incoming edges and give each node access to its previous values.
    self_loops = nodes.select(
        "node", col("node").alias("target"), lit(0.0).alias("share")
    )

    with Steps(nodes.sparkSession, "pagerank") as checkpoints:
        transition_matrix = checkpoints.save(transitions.unionByName(self_loops))
        initial_visits = lit(1 / (1 - damping))
        state = transition_matrix.where("share = 0 AND node = target").select(
            "node", initial_visits.alias("visits"), initial_visits.alias("before")
        )
        relaxation, residual, total = 2 / (1 + math.sqrt(1 - damping**2)), math.inf, 1.0
        while residual > tolerance / (2 + tolerance):
            step_aggs = _random_walk_step(damping, relaxation)
            for _ in range(_WALK_STEPS_PER_PASS):
                state = (
                    transition_matrix.join(state, "node")
                    .groupBy("target")
                    .agg(*step_aggs)
                    .withColumnRenamed("target", "node")
                )
            state = checkpoints.save(state)
            unrelaxed_residual_bound = residual * damping**_WALK_STEPS_PER_PASS
            residual, total = state.agg(
                coalesce(F.max("miss"), lit(0.0)), F.sum("before")
            ).first()
            if residual > unrelaxed_residual_bound:
                relaxation = 1.0
        return materialize(
            state.select("node", (col("before") / total).alias("score")), "pagerank"
        )


def _random_walk_step(damping: float, relaxation: float) -> list[Column]:
    """Return aggregates for a node's next `visits`, its previous visits (`before`) and their residual (`miss`)."""

    def get_self_loop_value(column: str) -> Column:
        return F.max(when(col("node") == col("target"), col(column)))

    unrelaxed_visits = 1 + damping * F.sum(col("share") * col("visits"))
    return [
        (
            relaxation * unrelaxed_visits
            + (1 - relaxation) * get_self_loop_value("before")
        ).alias("visits"),
        get_self_loop_value("visits").alias("before"),
        F.abs(unrelaxed_visits - get_self_loop_value("visits")).alias("miss"),
    ]
