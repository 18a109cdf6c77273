"""Balanced partitioning of a weighted graph, aiming for even loads and a small edge cut.

Follows Aydin, Bateni and Mirrokni, "Distributed Balanced Partitioning via Linear Embedding" (WSDM 2016): order the
nodes so that closely connected ones are adjacent, split that order into even ranges, and refine the boundaries.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    least,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from mastmeter.functions.numbers import sum_or_zero
from mastmeter.operators.graph import (
    symmetrize_edges,
    contract_graph,
    map_to_representatives,
    can_broadcast_nodes,
    to_undirected_edges,
)
from mastmeter.operators.joins import lookup
from mastmeter.operators.sequences import with_running_total
from mastmeter.sources.scratch import Steps, materialize


def partition_graph(
    nodes: DataFrame, edges: DataFrame, parts: int, tolerance: float = 0.1
) -> DataFrame:
    """Assign each node (node, load) a zero-based `part` based on the edges (a, b, weight). Loads must be positive.

    A node heavier than the target load gets its own partition. The other partitions' loads are within `tolerance` of
    their mean, or else within the load of their heaviest node, since a node can't be split.
    """
    with Steps(nodes.sparkSession, "partitioning") as steps:
        nodes, edges = steps.save(nodes), steps.save(to_undirected_edges(edges))
        target_load = _compute_target_load(nodes, parts)
        # Sort oversized nodes first and cap their load, so that each fills exactly one partition.
        embedding = _with_cluster_path(nodes, edges, steps).withColumns(
            {
                "path": struct(col("load") < target_load, "path"),
                "load": least("load", lit(target_load)),
            }
        )
        assignments = _refine_partitions(
            steps.save(_split_by_cumulative_load(embedding, parts, steps)),
            edges,
            parts,
            tolerance,
            steps,
        )
        return materialize(assignments.select("node", "part"), "parts")


def _refine_partitions(
    assignments: DataFrame, edges: DataFrame, parts: int, tolerance: float, steps: Steps
) -> DataFrame:
    """Move nodes between partitions until neither an upward nor a downward pass reduces the cut weight."""
    affinity, cut_weight = _compute_partition_affinity(assignments, edges, steps)
    upwards, stalled_passes = True, 0
    while stalled_passes < 2:
        moves = steps.save(_find_boundary_moves(affinity, upwards))
        upwards = not upwards
        stalled_passes = stalled_passes + 1
        if not moves.isEmpty():
            new_assignments = steps.save(
                _apply_moves(assignments, moves, parts, tolerance, steps)
            )
            new_affinity, new_cut_weight = _compute_partition_affinity(
                new_assignments, edges, steps
            )
            if new_cut_weight < cut_weight:
                assignments = new_assignments
                affinity = new_affinity
                cut_weight = new_cut_weight
                stalled_passes = 0
    return assignments


def _compute_partition_affinity(
    assignments: DataFrame, edges: DataFrame, steps: Steps
) -> tuple[DataFrame, int]:
    """Return the summed edge `weight` from each node `to` each partition, and the total cross-partition weight."""
    parts = assignments.select(col("node").alias("neighbour"), col("part").alias("to"))
    weights = (
        lookup(symmetrize_edges(edges), parts, "neighbour")
        .groupBy("node", "to")
        .agg(F.sum("weight").alias("weight"))
    )
    affinity = steps.save(weights.join(assignments, "node"))
    return (
        affinity,
        affinity.where(col("to") != col("part")).agg(sum_or_zero("weight")).first()[0],
    )


def _compute_target_load(nodes: DataFrame, parts: int) -> float:
    """Return the mean load per partition, excluding nodes above that mean, which each get their own partition."""
    remaining_load = nodes.agg(sum_or_zero("load")).first()[0]
    for (load,) in nodes.select("load").orderBy(desc("load")).take(parts - 1):
        if remaining_load / parts < load < remaining_load:
            remaining_load = remaining_load - load
            parts = parts - 1
    return remaining_load / parts


def _with_cluster_path(nodes: DataFrame, edges: DataFrame, steps: Steps) -> DataFrame:
    """Add `path`, a node's cluster hierarchy from root to leaf. Sorting by it keeps clusters contiguous."""
    can_broadcast = can_broadcast_nodes(edges)
    clustered = nodes.withColumns({"cluster": col("node"), "path": array("node")})
    while not edges.isEmpty():
        representatives = steps.save(
            _cluster_by_heaviest_edge(edges, steps, can_broadcast)
        )
        edges = steps.save(contract_graph(edges, representatives, can_broadcast))
        clustered = map_to_representatives(
            clustered, "cluster", representatives, can_broadcast
        ).withColumn("path", array_prepend("path", col("cluster")))
        if not can_broadcast or edges.isEmpty():
            clustered = steps.save(clustered)
    return clustered.drop("cluster")


def _cluster_by_heaviest_edge(
    edges: DataFrame, steps: Steps, can_broadcast: bool
) -> DataFrame:
    """Return clusters as (node, leader) by following heaviest edges towards a pair of mutual nearest neighbours."""
    edge_sort_key = struct(
        "weight", least("node", "neighbour"), greatest("node", "neighbour")
    )
    parents = steps.save(
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(max_by("neighbour", edge_sort_key).alias("leader"))
    )
    ancestors = map_to_representatives(
        map_to_representatives(parents, "leader", parents, can_broadcast),
        "leader",
        parents,
        can_broadcast,
    )
    pairs = map_to_representatives(
        ancestors.withColumn("partner", col("leader")),
        "partner",
        parents,
        can_broadcast,
    )
    return pairs.select("node", least("leader", "partner").alias("leader"))


def _sum_loads_by(df: DataFrame, index_col: str, min_groups: int = 0) -> list[float]:
    """Collect the total load per value of a zero-based, low-cardinality index column, such as a partition id."""
    loads = dict(df.groupBy(index_col).sum("load").collect())
    return [
        loads.get(index, 0.0)
        for index in range(max(min_groups, max(loads, default=0) + 1))
    ]


def _split_by_cumulative_load(
    embedding: DataFrame, parts: int, steps: Steps
) -> DataFrame:
    """Assign each node the `part` containing its load's midpoint. Cumulative sums run per Spark range partition."""
    range_partitioned = steps.save(
        embedding.repartitionByRange("path").withColumn("stretch", spark_partition_id())
    )
    *offsets, total_load = accumulate(
        _sum_loads_by(range_partitioned, "stretch"), initial=0.0
    )
    running_load = F.sum("load").over(Window.partitionBy("stretch").orderBy("path"))
    midpoint = lit(offsets)[col("stretch")] + running_load - col("load") / 2
    part = least(floor(midpoint / total_load * parts), lit(parts - 1)).cast("int")
    return range_partitioned.select("node", "load", part.alias("part"))


def _find_boundary_moves(affinity: DataFrame, upwards: bool) -> DataFrame:
    """Return the nodes with higher affinity to another partition (`to`) than to their own, with the `gain` of moving.

    A pass moves nodes only to higher-numbered or only to lower-numbered partitions, so neighbours can't just swap.
    """
    is_allowed = col("to") > col("part") if upwards else col("to") < col("part")
    return (
        affinity.groupBy("node", "load", "part")
        .agg(
            F.max(when(is_allowed, struct("weight", "to"))).alias("best"),
            sum_or_zero(when(col("to") == col("part"), col("weight"))).alias("at_home"),
        )
        .select(
            "node",
            "load",
            "part",
            "best.to",
            (col("best.weight") - col("at_home")).alias("gain"),
        )
        .where(col("gain") > 0)
    )


def _apply_moves(
    assignments: DataFrame, moves: DataFrame, parts: int, tolerance: float, steps: Steps
) -> DataFrame:
    """Apply the highest-gain moves that don't push a partition's load further than `tolerance` from the mean."""
    loads = _sum_loads_by(assignments, "part", parts)
    mean_load = sum(loads) / parts

    def get_partition_load(part_col: str) -> Column:
        return lit(loads)[col(part_col)]

    def limit_to_capacity(
        candidates: DataFrame, part_col: str, capacity: Column
    ) -> DataFrame:
        candidates = candidates.where(col("load") <= capacity).withColumn(
            "turn", struct(-col("gain"), "node")
        )
        cumulative = with_running_total(
            candidates, [part_col], "turn", -col("gain"), "load"
        )
        return cumulative.where(col("running_total") <= capacity).drop(
            "turn", "running_total"
        )

    admitted_moves = steps.save(
        limit_to_capacity(
            moves, "to", mean_load * (1 + tolerance) - get_partition_load("to")
        )
    )
    final_moves = limit_to_capacity(
        admitted_moves, "part", get_partition_load("part") - mean_load * (1 - tolerance)
    )
    joined = assignments.join(final_moves.select("node", "to"), "node", "left")
    return joined.select("node", "load", coalesce("to", "part").alias("part"))
