"""Iterative algorithms for graphs of unknown depth: tree roots, connected components and topological levels.

Each iteration runs a few joins and aggregations and checkpoints the result to shared storage, so
query plans stay short and losing an executor costs at most one iteration. Iterations shortcut the
paths found so far, so a chain of length n converges in about log n iterations. A node's neighbours
are never collected in one place, and joins on high-degree nodes are salted.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit

from quayside.operators.keyed import find_hot_keys, join_per_key, join_salted
from quayside.operators.schemas import union_by_name
from quayside.scratch import (
    ScratchDir,
    clearing_scratch,
    rebalance_for_write,
    materialize,
)

# In a cycle, `lead` doubles every iteration. This cap prevents overflow and is far above any real level.
_LONGEST_LEAD = 2**40


def _iterate_until_converged(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    metric: Column,
    may_repeat: bool = False,
) -> DataFrame:
    """Apply `step` until the aggregate `metric` is zero or, unless `may_repeat` is set, stops changing."""
    previous_value, previous_scratch = None, None
    while True:
        scratch = ScratchDir(state.sparkSession, "pass")
        with clearing_scratch():
            next_state = rebalance_for_write(step(state) if previous_scratch else state)
            state, metrics = scratch.hold_and_measure(
                next_state, metric.alias("unsettled")
            )
        if previous_scratch:
            previous_scratch.remove()
        current_value = metrics["unsettled"]
        if not current_value or (current_value == previous_value and not may_repeat):
            return state
        previous_value = current_value
        previous_scratch = scratch


def _find_hot_nodes(df: DataFrame, *node_cols: str) -> DataFrame:
    """Run `find_hot_keys` on the nodes in `node_cols`."""
    nodes = df.select(explode(array(*node_cols)).alias("node"))
    return find_hot_keys(
        materialize(
            rebalance_for_write(nodes.groupBy("node").agg(count("*").alias("n_rows")))
        ),
        "node",
    )


def _pointer_jump_step(state: DataFrame) -> DataFrame:
    """Point each node that is not yet `rooted` at its ancestor's `ancestor`."""
    ancestors = state.selectExpr(
        "node AS ancestor", "ancestor AS above", "depth AS more", "rooted AS ends"
    )
    unresolved = state.filter("NOT rooted")
    joined = join_salted(
        unresolved,
        ancestors,
        "ancestor",
        "node",
        hot=_find_hot_nodes(unresolved, "ancestor"),
    )
    return state.filter("rooted").union(
        joined.selectExpr("node", "above", "depth + more", "ends")
    )


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return (`node`, `root`, `depth`) for distinct nodes (`node`, `parent`).

    A node with a null or unknown parent is a root. Root and depth are null for nodes in a cycle and
    their descendants.
    """
    parent_lookup = nodes.selectExpr("node AS parent", "true AS is_child")
    children = nodes.filter("parent IS NOT NULL")
    joined = join_salted(
        children,
        parent_lookup,
        "parent",
        "node",
        "left",
        _find_hot_nodes(children, "parent"),
    )
    initial_state = joined.unionByName(
        nodes.filter("parent IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "node",
        "if(is_child, parent, node) AS ancestor",
        "if(is_child, 1L, 0L) AS depth",
        "is_child IS NULL AS rooted",
    )
    # Depths are contiguous, so once an iteration resolves no new nodes, the rest must be in or below cycles.
    converged = _iterate_until_converged(
        initial_state, _pointer_jump_step, expr("count_if(NOT rooted)")
    )
    return converged.selectExpr(
        "node",
        "if(rooted, ancestor, NULL) AS root",
        "if(rooted, int(depth), NULL) AS depth",
    )


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Run a large-star and a small-star step (Kiveris et al., "Connected Components in MapReduce and Beyond")."""
    hot = _find_hot_nodes(edges, "high", "low")
    minima = edges.groupBy(col("high").alias("low")).agg(F.min("low").alias("lowest"))
    edges = join_salted(edges, minima, "low", "high", "left", hot).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )
    minima = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = join_salted(edges, minima, "high", "low", hot=hot)
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def find_component_leaders(links: DataFrame) -> DataFrame:
    """Return (`node`, `leader`) for the non-leader nodes in `links` (`source`, `target`).

    The leader is the smallest node in each connected component.
    """
    edges = links.filter("source != target").selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    stars = _iterate_until_converged(
        edges.distinct(),
        _contract_stars,
        expr("sum(cast(xxhash64(high, low) AS decimal(38,0)))"),
    )
    return stars.selectExpr("high AS node", "low AS leader")


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return (`node`, `leader`) for distinct nodes, where the leader is the smallest node in the component.

    `links` (`source`, `target`) are undirected. Links with an unknown endpoint are ignored.
    """
    links = materialize(
        links.select("source", "target").filter("source != target").distinct()
    )
    hot = _find_hot_nodes(links, "source", "target")
    for endpoint, other_endpoint in permutations(("source", "target")):
        links = join_salted(
            links,
            nodes.select(col("node").alias(endpoint)),
            endpoint,
            other_endpoint,
            hot=hot,
        )
    return nodes.join(find_component_leaders(links), "node", "left").selectExpr(
        "node", "coalesce(leader, node) AS leader"
    )


def _substitute_needs(bounds: DataFrame) -> DataFrame:
    """Replace each dependency with its own bounds, if it has at most one unresolved dependency itself.

    Each row is a lower bound: level(`node`) >= level(`needs`) + `lead`, or level(`node`) >= `lead`
    if `needs` is null. For example, "c >= b + 1" with "b >= a + 1" and "b >= 0" becomes "c >= a + 2"
    and "c >= 1". This halves a chain in each iteration without adding dependencies. `met` counts the
    dependencies found to be resolved in this iteration.
    """
    substitutions = (
        bounds.groupBy(col("node").alias("needed"))
        .agg(
            count("needs").alias("n_open"),
            F.max("needs").alias("its_need"),
            expr("max(lead) FILTER (WHERE needs IS NOT NULL) AS its_lead"),
            expr("max(lead) FILTER (WHERE needs IS NULL) AS its_floor"),
        )
        .filter("n_open <= 1")
    )
    pending = bounds.filter("needs IS NOT NULL").selectExpr(
        "node", "needs AS needed", "lead AS gap"
    )
    unchanged_bound = "struct(needed AS needs, gap AS lead, 0L AS met)"
    constant_bound = "struct(NULL AS needs, gap + its_floor AS lead, 1 - n_open AS met)"
    transitive_bound = f"struct(its_need AS needs, least(gap + its_lead, {_LONGEST_LEAD}) AS lead, 0L AS met)"
    new_bounds = join_per_key(pending, substitutions, ["needed"], "left").selectExpr(
        "node",
        f"""inline(CASE n_open WHEN 0 THEN array({constant_bound})
                               WHEN 1 THEN array({constant_bound}, {transitive_bound})
                               ELSE array({unchanged_bound}) END)""",
    )
    return (
        bounds.filter("needs IS NULL")
        .withColumn("met", lit(0))
        .union(new_bounds)
        .groupBy("node", "needs")
        .agg(F.max("lead").alias("lead"), F.sum("met").alias("met"))
    )


def _with_in_use_flag(bounds: DataFrame) -> DataFrame:
    """Add `in_use`, which is false for the single row of a resolved node with no remaining dependents."""
    pending = bounds.filter("needs IS NOT NULL").withColumn("in_use", lit(True))
    active = pending.selectExpr(
        "explode(array(node, needs)) AS node", "in_use"
    ).distinct()
    return (
        bounds.filter("needs IS NULL")
        .join(active, "node", "left")
        .fillna(False, ["in_use"])
        .unionByName(pending)
    )


def topological_levels(nodes: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Return (`node`, `wave`) for distinct nodes, where `wave` is the topological level.

    The level is 0 for a node without dependencies, otherwise one more than their highest level. It is
    null for nodes in or downstream of a cycle. `dependencies` (`node`, `needs`) may contain
    duplicates; unknown nodes and self-dependencies are ignored.
    """
    edges = dependencies.filter("node != needs").distinct()
    for endpoint in ("node", "needs"):
        edges = edges.join(
            nodes.withColumnRenamed("node", endpoint), endpoint, "left_semi"
        )
    base_bounds = nodes.selectExpr("node", "NULL AS needs", "0L AS lead")
    initial_state = (
        edges.selectExpr("node", "needs", "1L AS lead")
        .union(base_bounds)
        .selectExpr("*", "1L AS met")
    )
    resolved_dfs = []
    scratch = ScratchDir(nodes.sparkSession, "waves")

    def step(bounds: DataFrame) -> DataFrame:
        """Propagate bounds, writing out resolved nodes once so that later iterations skip them."""
        flagged_df = _with_in_use_flag(bounds)
        resolved_dfs.append(
            scratch.hold(flagged_df.filter("NOT in_use").drop("in_use"))
        )
        return _substitute_needs(flagged_df.filter("in_use").drop("in_use"))

    # Once an iteration resolves no dependencies, every unresolved node depends on another unresolved node.
    converged = _iterate_until_converged(
        initial_state, step, expr("if(count(needs) > 0, sum(met), 0)"), may_repeat=True
    )
    bounds = union_by_name([*resolved_dfs, converged])
    return bounds.groupBy("node").agg(
        expr("if(count(needs) = 0, int(max(lead)), NULL) AS wave")
    )
