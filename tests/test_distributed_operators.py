"""Tests for distributed operators on skewed keys and deep graphs, checked against brute-force references."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import count, spark_partition_id

from quayside.operators import graphs
from quayside.operators.graphs import (
    connected_components,
    topological_levels,
    find_roots,
)
from quayside.operators.keyed import deduplicate_by_key, join_lookup, latest_per_key
from quayside.operators.ranges import compute_balanced_ranges
from quayside.operators.sequence import add_sequence_columns
from quayside.session import create_local_df, session_settings
from tests.support import assert_rows, get_executed_plan


def test_latest_per_key_returns_whole_row_and_ranks_nulls_lowest(spark):
    rows = [
        ("a", None, 9, "x"),
        ("a", 1, 1, "y"),
        ("a", 1, 2, None),
        ("b", None, 1, "z"),
        (None, 5, 1, "n"),
    ]
    df = create_local_df(spark, rows, "key string, at int, tie int, value string")
    latest_df = latest_per_key(df, ["key"], ["at", "tie"], count("*"))
    assert_rows(
        latest_df, [("a", 1, 2, None, 3), ("b", None, 1, "z", 1), (None, 5, 1, "n", 1)]
    )


@pytest.mark.parametrize(
    ("max_broadcast_keys", "is_broadcast"), [(2, True), (1, False)]
)
def test_deduplicates_with_and_without_broadcast(
    spark, max_broadcast_keys, is_broadcast
):
    distinct = [("hot", 1), (None, 2), ("alone", 3), ("alone", 4)]
    df = create_local_df(
        spark, distinct + distinct[:2] + distinct[:1] * 50, "text string, key bigint"
    )
    deduplicated_df = deduplicate_by_key(df, "key", max_broadcast_keys)
    assert ("Broadcast" in get_executed_plan(deduplicated_df)) == is_broadcast
    assert_rows(deduplicated_df, distinct)


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(2, True), (1, False)])
def test_lookup_join_spreads_hot_key_across_partitions(spark, max_rows, is_broadcast):
    df = spark.range(0, 3200, 1, 32).selectExpr(
        "id", "CASE id WHEN 0 THEN NULL WHEN 1 THEN 'new' ELSE 'hot' END key"
    )
    lookup_df = create_local_df(
        spark, [("hot", 1), ("idle", 2)], "key string, value int"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        joined_df = join_lookup(df, lookup_df, ["key"], max_rows=max_rows)
        assert ("Broadcast" in get_executed_plan(joined_df)) == is_broadcast
        assert_rows(
            joined_df,
            [
                (None, 0, None),
                ("new", 1, None),
                *(("hot", number, 1) for number in range(2, 3200)),
            ],
        )
        assert (
            max(Counter(joined_df.select(spark_partition_id()).collect()).values())
            < 1000
        )


@pytest.mark.parametrize("slices", [1, 7, 64])
def test_sequence_continues_across_slices(spark, slices):
    rng = random.Random(slices)
    keys = ["hot"] * 80 + [None] * 40 + [str(number) for number in range(40)]
    rows = [
        (rng.choice(keys), position, rng.choice([None, position]))
        for position in range(400)
    ]
    groups = defaultdict(list)
    for key, position, value in rows:
        groups[key].append((position, value))
    expected = [
        (key, *row, number, len(group), previous, following)
        for key, group in groups.items()
        for number, (previous, row, following) in enumerate(
            zip([None, *group], group, [*group[1:], None]), start=1
        )
    ]
    df = create_local_df(
        spark, rng.sample(rows, len(rows)), "key string, at int, value int"
    )
    assert_rows(
        add_sequence_columns(df, ["key"], ["at"], carry=["value"], slices=slices),
        expected,
    )


def test_sequence_without_keys_assigns_global_row_numbers(spark):
    numbered_df = add_sequence_columns(spark.range(100), [], ["id"], slices=5)
    assert_rows(
        numbered_df.select("id", "sequence_no"),
        [(number, number + 1) for number in range(100)],
    )


def random_graph(seed: int, n_random_edges: int):
    """Build a graph on shuffled IDs 0-599 with a 200-edge chain, hub, cycle, self-loop, dangling and random edges."""
    rng = random.Random(seed)
    node_ids = [*rng.sample(range(600), 600), 999]
    edges = [(n + 1, n) for n in range(200)] + [(n, 150) for n in range(201, 300)]
    edges += [(300, 301), (301, 302), (302, 300), (303, 300), (304, 304), (305, 600)]
    edges += [
        (node, rng.randrange(600))
        for node in rng.choices(range(306, 600), k=n_random_edges)
    ]
    return node_ids[:600], [
        (node_ids[source], node_ids[target]) for source, target in edges
    ]


def test_find_roots_handles_deep_trees_and_cycles(spark):
    nodes, edges = random_graph(1, 400)
    parents = dict.fromkeys(nodes) | dict(edges)

    def find_root_and_depth(node):
        for depth in range(len(nodes)):
            if parents[node] not in parents:
                return node, depth
            node = parents[node]
        return None, None

    df = create_local_df(spark, parents.items(), "node int, parent int")
    assert_rows(find_roots(df), [(node, *find_root_and_depth(node)) for node in nodes])


def test_connected_components_handles_long_chains_and_hubs(spark):
    nodes, edges = random_graph(2, 150)
    components = {node: {node} for node in nodes}
    for source, target in edges:
        if target in components:
            merged = components[source] | components[target]
            components.update(dict.fromkeys(merged, merged))
    nodes_df = create_local_df(spark, [(node,) for node in nodes], "node int")
    edges_df = create_local_df(
        spark, [*edges, (None, nodes[0])], "source int, target int"
    )
    assert_rows(
        connected_components(nodes_df, edges_df),
        [(node, min(components[node])) for node in nodes],
    )


def test_topological_levels_handles_long_chains_and_cycles(spark):
    nodes, edges = random_graph(3, 400)
    deps = {
        node: {target for source, target in edges if source == node and target in nodes}
        - {node}
        for node in nodes
    }
    levels = {}
    while ready := [
        node for node in nodes if node not in levels and deps[node] <= levels.keys()
    ]:
        levels |= {
            node: 1 + max((levels[dep] for dep in deps[node]), default=-1)
            for node in ready
        }
    nodes_df = create_local_df(spark, [(node,) for node in nodes], "node int")
    result = topological_levels(
        nodes_df, create_local_df(spark, edges, "node int, needs int")
    )
    assert_rows(result, [(node, levels.get(node)) for node in nodes])


def test_resolved_nodes_are_pruned_from_later_iterations(spark, monkeypatch):
    row_counts = []
    original_fn = graphs._substitute_needs
    monkeypatch.setattr(
        graphs,
        "_substitute_needs",
        lambda df: row_counts.append(df.count()) or original_fn(df),
    )
    edges = [(node, node // 2 * 2 - step) for node in range(2, 10) for step in (1, 2)]
    result = topological_levels(
        spark.range(500).toDF("node"),
        create_local_df(spark, edges, "node long, needs long"),
    )
    assert_rows(result, [(node, node // 2 if node < 10 else 0) for node in range(500)])
    assert row_counts == sorted(row_counts, reverse=True) and row_counts[0] == 10 + len(
        edges
    )


@pytest.mark.parametrize(
    ("keys", "key_type"),
    [
        ([*range(300), *range(2**63 - 101, 2**63 - 1)], "bigint"),
        ([date(2024, 1, 1) + timedelta(days=n * n) for n in range(400)], "date"),
    ],
)
def test_ranges_are_balanced_despite_key_gaps(spark, keys, key_type):
    ranges = compute_balanced_ranges(
        create_local_df(spark, [(key,) for key in keys], f"key {key_type}"), "key", 4
    )
    assert_rows(ranges, [(n, keys[100 * n], keys[100 * n + 99], 100) for n in range(4)])


def test_hot_key_and_nulls_are_not_split_across_ranges(spark):
    keys = [None] * 5 + [1, 2, 3] + [9] * 100
    ranges = compute_balanced_ranges(
        create_local_df(spark, [(key,) for key in keys], "key int"), "key", 8
    ).collect()
    assert len(ranges) > 1
    assert sum(key_range.n_rows for key_range in ranges) == len(keys)
    assert Counter(key_range.high_id for key_range in ranges)[9] == 1
