"""Mobility reports based on the graph of user handovers between antennas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, when

from mastmeter.functions.numbers import sum_or_zero
from mastmeter.operators.graph import (
    symmetrize_edges,
    pagerank,
    to_undirected_edges,
    with_component,
)
from mastmeter.operators.joins import lookup
from mastmeter.operators.network import HandoverGraph
from mastmeter.operators.partitioning import partition_graph
from mastmeter.sources.scratch import materialize


def _aggregate_handover_edges(graph: HandoverGraph) -> DataFrame:
    """Materialize the directed edges from node `a` to node `b`, with the handover count as `weight`."""
    edges = (
        graph.handovers()
        .groupBy("from_antenna", "to_antenna")
        .count()
        .toDF("a", "b", "weight")
    )
    with graph.small_tasks():
        return materialize(edges, "flows")


def compute_neighbour_relations(messages: DataFrame) -> DataFrame:
    """Compute the handover count, distinct users and mean gap in seconds for each ordered pair of antennas."""
    graph = HandoverGraph(messages)
    relations = (
        graph.handovers()
        .groupBy("from_antenna", "to_antenna")
        .agg(
            count("*").alias("handovers"),
            count_distinct("id").alias("users"),
            avg("gap").alias("mean_gap"),
        )
    )
    with graph.small_tasks():
        return graph.named(
            materialize(relations, "neighbours"), "from_antenna", "to_antenna"
        )


def find_mobility_zones(messages: DataFrame, min_handovers: int = 5) -> DataFrame:
    """Group antennas into connected components over edges with at least `min_handovers`, summing both directions."""
    graph = HandoverGraph(messages)
    edges = to_undirected_edges(_aggregate_handover_edges(graph)).where(
        col("weight") >= min_handovers
    )
    components = with_component(
        graph.antennas.select("node"), "node", edges.select("a", "b")
    )
    zone_sizes = components.groupBy("component").agg(count("*").alias("zone_size"))
    zones = lookup(components, zone_sizes, "component").toDF(
        "antenna_id", "zone_id", "zone_size"
    )
    return graph.named(zones, "antenna_id", "zone_id")


def compute_handover_rank(messages: DataFrame) -> DataFrame:
    """Compute each antenna's inbound and outbound handover counts and its PageRank `score` in the handover graph."""
    graph = HandoverGraph(messages)
    edges = _aggregate_handover_edges(graph)
    inbound = edges.groupBy(col("b").alias("node")).agg(
        F.sum("weight").alias("handovers_in")
    )
    outbound = edges.groupBy(col("a").alias("node")).agg(
        F.sum("weight").alias("handovers_out")
    )
    ranked = (
        pagerank(graph.antennas.select("node"), edges)
        .join(inbound, "node", "left")
        .join(outbound, "node", "left")
        .fillna({"handovers_in": 0, "handovers_out": 0})
        .select(
            col("node").alias("antenna_id"), "handovers_in", "handovers_out", "score"
        )
    )
    return graph.named(ranked, "antenna_id")


def tracking_areas(messages: DataFrame, areas: int) -> DataFrame:
    """Partition the antennas into `areas` tracking areas with roughly equal load and few cross-area handovers.

    Load is measured in messages, because they drive an area's signalling and a single faulty byte counter can outweigh
    the entire network. Each row has the antenna's `area`, `messages`, and intra-area and cross-area handover counts.
    """
    graph = HandoverGraph(messages)
    edges = _aggregate_handover_edges(graph)
    node_loads = graph.antennas.select("node", col("messages").alias("load"))
    assignments = partition_graph(node_loads, edges, areas)

    neighbour_areas = assignments.select(
        col("node").alias("neighbour"), col("part").alias("other")
    )
    area_weights = (
        lookup(symmetrize_edges(edges), neighbour_areas, "neighbour")
        .groupBy("node", "other")
        .agg(F.sum("weight").alias("weight"))
    )
    is_same_area = col("other") == col("part")
    antenna_stats = (
        assignments.join(node_loads, "node")
        .join(area_weights, "node", "left")
        .groupBy(
            col("node").alias("antenna_id"),
            col("part").alias("area"),
            col("load").alias("messages"),
        )
        .agg(
            sum_or_zero(when(is_same_area, col("weight"))).alias("handovers_inside"),
            sum_or_zero(when(~is_same_area, col("weight"))).alias("handovers_across"),
        )
    )
    return graph.named(antenna_stats, "antenna_id")
