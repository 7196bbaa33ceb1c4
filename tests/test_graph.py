"""Tests comparing connected components and pointer chains with pure-Python implementations."""

from random import Random

from rosterline.operators.graph import (
    resolve_pointer_chains,
    label_connected_components,
)
from tests.support import assert_same_rows, create_df


def find_expected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]


def test_labels_components_for_chains_stars_cycles_and_isolated_nodes(spark):
    rng = Random(1)
    nodes = ["", "𝔘", "～"] + [f"n{i:04}" for i in range(1500)]
    edges = list(zip(nodes[3:400], nodes[4:401]))
    edges += [(leaf, nodes[799]) for leaf in nodes[500:799]]
    edges += [(rng.choice(nodes[800:]), rng.choice(nodes[800:])) for _ in range(330)]
    edges += [("𝔘", "～"), ("～", "𝔘"), (nodes[450], nodes[450]), ("", nodes[900])]
    result_df = label_connected_components(
        create_df(spark, "node string", zip(nodes)),
        create_df(spark, "a string, b string", edges),
    )
    assert_same_rows(result_df, find_expected_components(nodes, edges))


def test_graph_without_edges_has_one_component_per_node(spark):
    nodes_df = create_df(spark, "node string", [("a",), ("b",)])
    result_df = label_connected_components(
        nodes_df, create_df(spark, "a string, b string", [])
    )
    assert_same_rows(result_df, [("a", "a", 1), ("b", "b", 1)])


def test_resolves_pointer_chains_and_detects_cycles(spark):
    rng = Random(2)
    pointers = {node: node + 1 for node in range(70)}
    pointers |= {node: rng.randrange(100, 420) for node in range(100, 400)}
    pointers |= {500: 500, 501: 502, 502: 501, 503: 501}

    def resolve_chain(node):
        visited, target = {node}, pointers[node]
        while target in pointers and target not in visited:
            visited.add(target)
            target = pointers[target]
        return (
            (node, None, None) if target in pointers else (node, target, len(visited))
        )

    result_df = resolve_pointer_chains(
        create_df(spark, "node int, target int", pointers.items())
    )
    assert_same_rows(result_df, map(resolve_chain, pointers))
