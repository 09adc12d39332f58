"""Test graph algorithms against a pure-Python breadth-first search."""

import random
from collections import defaultdict

from pyspark.sql import DataFrameWriter

from tallylake.operators import graph
from tallylake.operators.network import roll_up_org_tree_stock
from tallylake.operators.routes import find_nearest_sources
from tallylake.sources.tables import create_local_df
from tests.helpers import settings, table, collect_tuples


def sample_graphs():
    """Return edges by tenant, with one topology per tenant and node names shared across tenants."""
    rng = random.Random(5)
    edges = {
        "chain": {(n, n + 1) for n in range(200)},
        "ring": {(n, (n + 1) % 90) for n in range(90)},
        "hub": {pair for n in range(1, 120) for pair in ((0, n), (n, 0))},
        "sparse": {(rng.randrange(150), rng.randrange(150)) for _ in range(170)},
        "dense": {(rng.randrange(40), rng.randrange(40)) for _ in range(330)}
        | {(n, n + 1) for n in range(39, 60)},
    }
    return {
        tenant: {(f"n{a}", f"n{b}") for a, b in pairs if a != b}
        for tenant, pairs in edges.items()
    }


def create_edges_df(spark, graphs):
    rows = [
        {"tenant_id": tenant, "origin": a, "destination": b}
        for tenant, edges in graphs.items()
        for a, b in sorted(edges)
    ]
    random.Random(6).shuffle(rows)
    return create_local_df(
        spark, rows, "tenant_id string, origin string, destination string"
    )


def distances_from(start, edges):
    adjacency = defaultdict(list)
    for a, b in edges:
        adjacency[a].append(b)
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in adjacency[node]:
            if neighbor not in hops:
                hops[neighbor] = hops[node] + 1
                queue.append(neighbor)
    return hops


def test_components_merge_across_batches(spark):
    graphs = sample_graphs()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        component_rows = collect_tuples(
            graph.connected_components(create_edges_df(spark, graphs)),
            "tenant_id",
            "component",
            "node",
        )
    nodes_by_component = defaultdict(set)
    for tenant, component, node in component_rows:
        nodes_by_component[tenant, component].add(node)
    expected = {
        (tenant, frozenset(distances_from(node, edges | {(b, a) for a, b in edges})))
        for tenant, edges in graphs.items()
        for node, _ in edges
    }
    assert {
        (tenant, frozenset(nodes)) for (tenant, _), nodes in nodes_by_component.items()
    } == expected
    assert len(component_rows) == sum(len(nodes) for _, nodes in expected)


def assert_nearest_sources(spark, graphs, source_counts):
    rng = random.Random(7)
    sources, targets, expected = [], [], []
    for tenant, edges in graphs.items():
        nodes = sorted({node for edge in edges for node in edge} | {"isolated"})
        for item, source_count in source_counts.items():
            sampled_nodes = rng.sample(nodes, source_count + 25)
            hops_by_source = {
                node: distances_from(node, edges)
                for node in sampled_nodes[:source_count]
            }
            sources += [
                {"tenant_id": tenant, "item": item, "node": node}
                for node in hops_by_source
            ]
            for node in sampled_nodes[source_count:]:
                targets.append({"tenant_id": tenant, "item": item, "node": node})
                candidates = [
                    (hops[node], source)
                    for source, hops in hops_by_source.items()
                    if node in hops
                ]
                expected += (
                    [(tenant, item, node, *min(candidates))] if candidates else []
                )
    schema = "tenant_id string, item string, node string"
    nearest_df = find_nearest_sources(
        create_edges_df(spark, graphs),
        create_local_df(spark, sources, schema),
        create_local_df(spark, targets, schema),
        "item",
    )
    assert collect_tuples(
        nearest_df, "tenant_id", "item", "node", "hops", "source"
    ) == sorted(expected)


def test_nearest_sources(spark):
    assert_nearest_sources(
        spark, sample_graphs(), {"rare": 1, "common": 9, "absent": 0}
    )


def test_nearest_sources_converges_in_few_iterations_on_large_dense_ring(
    spark, monkeypatch
):
    writes = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args, **kwargs: writes.append(original_write(*args, **kwargs)),
    )
    ring = {
        (f"n{i}", f"n{(i + step) % 400}") for i in range(400) for step in range(1, 6)
    }
    assert_nearest_sources(
        spark, {"ring": ring}, {f"item{i}": 1 + i % 2 for i in range(60)}
    )
    # The longest route has 80 hops.
    assert len(writes) < 25


def test_subtree_sums_count_each_node_once_on_chains_and_cycles_of_any_length(spark):
    rng = random.Random(8)
    parents = {
        "ring": {n: (n + 1) % 37 for n in range(37)},
        "random": {n: rng.randrange(130) for n in range(120)},
    }
    parents["ring"] |= {n: n - 1 for n in range(37, 60)}
    rows = [
        {"tenant_id": tenant, "node": node, "parent": parent, "value": node}
        for tenant, parent_by_node in parents.items()
        for node, parent in parent_by_node.items()
    ]
    nodes_df = create_local_df(
        spark, rows, "tenant_id string, node long, parent long, value long"
    )
    assert collect_tuples(graph.compute_subtree_sums(nodes_df, ["value"])) == sorted(
        (
            tenant,
            node,
            sum(distances_from(node, [edge[::-1] for edge in parent_by_node.items()])),
        )
        for tenant, parent_by_node in parents.items()
        for node in parent_by_node
    )
