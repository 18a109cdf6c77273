import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from mastmeter.operators import graph
from mastmeter.operators.graph import pagerank, with_component
from mastmeter.operators.partitioning import partition_graph
from mastmeter.plans import antennas
from mastmeter.plans.sql import HANDOVERS_SQL
from mastmeter.session import session_settings
from tests.support import assert_rows, make_df, query_duckdb, rows

FLOWS_SQL = (
    f"SELECT from_antenna, to_antenna, count(*) FROM {HANDOVERS_SQL} GROUP BY ALL"
)
ANTENNAS_SQL = (
    "SELECT DISTINCT antenna_id FROM usage_archive WHERE antenna_id IS NOT NULL"
)


def exact_pagerank(nodes, edges):
    """Compute exact PageRank by solving the linear system for the random walk's stationary distribution."""
    node_index = {node: position for position, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[node_index[source], node_index[target]] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores, strict=True))


@pytest.fixture(params=[10_000, 3])
def links_in_memory(request, spark, monkeypatch):
    """Vary the per-task limit on in-memory edges. The low limit forces multiple passes even on a small graph."""
    monkeypatch.setattr(graph, "CHUNKS_IN_MEMORY", 1)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(request.param)}
    ):
        yield


def test_connected_components_of_chain_star_self_loop_and_isolated_node(
    spark, links_in_memory
):
    chain = [f"c{i:03}" for i in range(300)]
    leaves = [f"leaf{i:02}" for i in range(50)]
    edges = [
        *pairwise(chain),
        *(("star", leaf) for leaf in leaves * 2),
        ("loop", "loop"),
    ]
    nodes = make_df(
        spark,
        "node string",
        [(node,) for node in [*chain, *leaves, "star", "loop", "loner"]],
    )
    assert_rows(
        with_component(nodes, "node", make_df(spark, "x string, y string", edges)),
        [
            *((node, "c000") for node in chain),
            *((node, "leaf00") for node in [*leaves, "star"]),
            ("loop", "loop"),
            ("loner", "loner"),
        ],
    )


def test_pagerank_with_cycle_long_chain_dangling_node_and_isolated_node(spark):
    chain = [f"f{i}" for i in range(12)]
    edges = [
        ("a", "b", 3),
        ("b", "c", 1),
        ("c", "a", 50),
        ("c", "end", 1),
        *((x, y, 1) for x, y in pairwise(chain)),
    ]
    edges.append((chain[-1], "a", 1))
    nodes = ["a", "b", "c", "end", "loner", *chain]
    scores = pagerank(
        make_df(spark, "n string", zip(nodes)),
        make_df(spark, "s string, t string, w long", edges),
    )
    assert dict(rows(scores)) == pytest.approx(exact_pagerank(nodes, edges), rel=0.001)


def test_handover_rank_on_edge_case_data(spark, awkward_export, without_broadcasts):
    flows = rows(query_duckdb(awkward_export, FLOWS_SQL))
    nodes = [node for (node,) in rows(query_duckdb(awkward_export, ANTENNAS_SQL))]
    ranked = antennas.antenna_handover_rank(spark, awkward_export)
    assert dict(rows(ranked.select("antenna_id", "score"))) == pytest.approx(
        exact_pagerank(nodes, flows), rel=0.001
    )
    assert_rows(
        ranked.drop("score"),
        [
            (
                n,
                sum(w for _, b, w in flows if b == n),
                sum(w for a, _, w in flows if a == n),
            )
            for n in nodes
        ],
    )


def test_partition_graph_recovers_synthetic_communities(spark):
    rng = random.Random(5)
    nodes = [f"n{i}" for i in range(32)]
    rng.shuffle(nodes)
    communities = [nodes[start : start + 8] for start in range(0, 32, 8)]
    edges = [
        (a, b, rng.randint(20, 60))
        for community in communities
        for a, b in combinations(community, 2)
    ]
    edges += [
        (rng.choice(left), rng.choice(right), 2)
        for left, right in combinations(communities, 2)
    ]
    assignments = partition_graph(
        make_df(spark, "node string, load long", [(node, 10) for node in nodes]),
        make_df(spark, "a string, b string, weight long", edges),
        parts=4,
    )
    part_by_node = dict(rows(assignments.select("node", "part")))
    assert sorted(
        [part_by_node[node] for node in community] for community in communities
    ) == [[part] * 8 for part in range(4)]


def test_oversized_node_does_not_cause_empty_partitions(spark):
    chain = ["a", "b", "c", "giant", "d", "e", "f"]
    assignments = partition_graph(
        make_df(
            spark,
            "node string, load long",
            [(node, 1000 if node == "giant" else 1) for node in chain],
        ),
        make_df(
            spark,
            "a string, b string, weight long",
            [(a, b, 1) for a, b in pairwise(chain)],
        ),
        parts=4,
    )
    assert_rows(assignments.groupBy("part").count(), [(0, 1), (1, 2), (2, 2), (3, 2)])
    assert_rows(assignments.where("part = 0"), [("giant", 0)])


def test_tracking_areas_count_all_messages_and_handovers_on_edge_case_data(
    spark, awkward_export
):
    result = antennas.antenna_tracking_areas(spark, awkward_export)
    area_by_antenna = dict(rows(result.select("antenna_id", "area")))
    handover_counts = Counter()
    for a, b, count in rows(query_duckdb(awkward_export, FLOWS_SQL)):
        handover_counts.update(
            {
                (antenna, area_by_antenna[a] == area_by_antenna[b]): count
                for antenna in (a, b)
            }
        )
    message_counts_sql = "SELECT antenna_id, count(*) FROM usage_archive WHERE antenna_id IS NOT NULL GROUP BY 1"
    expected = [
        (
            antenna,
            count,
            handover_counts[antenna, True],
            handover_counts[antenna, False],
        )
        for antenna, count in rows(query_duckdb(awkward_export, message_counts_sql))
    ]
    assert_rows(result.drop("area"), expected)
    assert set(area_by_antenna.values()) == set(range(antennas.TRACKING_AREAS))


def test_tracking_areas_are_balanced_with_low_edge_cut(spark, data_root):
    export = f"{data_root}/sf0.01"
    result_rows = rows(antennas.antenna_tracking_areas(spark, export))
    area_by_antenna = {antenna: area for antenna, area, *_ in result_rows}
    assert sorted((antenna,) for antenna, *_ in result_rows) == sorted(
        rows(query_duckdb(export, ANTENNAS_SQL))
    )

    loads = Counter()
    for _, area, message_count, *_ in result_rows:
        loads[area] += message_count
    mean_load = loads.total() / antennas.TRACKING_AREAS
    max_antenna_load = max(message_count for _, _, message_count, *_ in result_rows)
    assert sorted(loads) == list(range(antennas.TRACKING_AREAS))
    assert all(
        abs(load - mean_load) <= max(0.1 * mean_load, max_antenna_load)
        for load in loads.values()
    )

    flows = rows(query_duckdb(export, FLOWS_SQL))
    cut_weight = sum(
        count for a, b, count in flows if area_by_antenna[a] != area_by_antenna[b]
    )
    assert (
        sum(handovers_across for *_, handovers_across in result_rows) == 2 * cut_weight
    )
    assert cut_weight < 0.25 * sum(count for *_, count in flows)


def test_tracking_areas_are_refined_until_convergence(spark, data_root):
    # On this export, stopping after four refinement passes leaves 1,430 cross-area handovers.
    result = antennas.antenna_tracking_areas(spark, f"{data_root}/sf0.1")
    _, loads, handovers_across = zip(
        *rows(result.groupBy("area").sum("messages", "handovers_across")), strict=True
    )
    assert sum(handovers_across) / 2 <= 780
    assert loads == pytest.approx(
        [sum(loads) / antennas.TRACKING_AREAS] * antennas.TRACKING_AREAS, rel=0.1
    )
