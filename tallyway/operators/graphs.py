"""Iterative graph algorithms on a DataFrame of edges with the columns ``src`` and ``dst``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.operators import graph_blocks
from tallyway.operators.joins import broadcast_if_small, lookup_join
from tallyway.operators.summaries import checkpoint_and_count, run_with_metrics
from tallyway.sources.storage import checkpointed, staged

# Pickle the executor-side code by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(graph_blocks)

BLOCK_EDGES = 500_000
_STEPS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component``, identified by an arbitrary member node.

    Range partitioning colocates a node's edges while spreading those of a high-degree node over many tasks.
    """
    partitioned = (
        edges.select("src", "dst")
        .repartitionByRange("src", "dst")
        .sortWithinPartitions("src")
    )
    return merge_stars(contract_to_stars(partitioned, block_edges), block_edges)


def contract_to_stars(
    edges: DataFrame, block_edges: int = BLOCK_EDGES, seed: int = 0
) -> DataFrame:
    """Contract edges to checkpointed (``node``, ``root``) pairs with the same connectivity, without a shuffle.

    Each block of edges produces one row per node, regardless of density. Additional columns must be integers
    and are summed by source node.
    """
    node_type = edges.schema["src"].dataType.simpleString()
    sums = [f"{name} bigint" for name in edges.drop("src", "dst").columns]
    find_roots = partial(graph_blocks.local_roots, block_edges=block_edges, seed=seed)
    return checkpointed(
        edges.mapInArrow(
            find_roots, ", ".join([f"node {node_type}", f"root {node_type}", *sums])
        )
    )


def merge_stars(stars: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Merge the output of ``contract_to_stars`` and return each ``node`` with its ``component``.

    Roots that share a node form the edges of the next, much smaller graph, so long chains take a logarithmic
    number of passes. Once the graph fits in one block, it is coalesced to a single partition.
    """
    levels = []
    for level in count():
        component_expr = F.expr(f"min_by(root, xxhash64(root, {level})) AS component")
        labels = stars.groupBy("node").agg(
            component_expr, F.expr("min(root) != max(root) AS shared")
        )
        labels, shared_count = checkpoint_and_count(labels, "shared")
        levels.append(labels.drop("shared"))
        if not shared_count:
            break
        root_pairs = stars.join(labels.filter("shared"), "node").filter(
            "root != component"
        )
        edges, edge_count = checkpoint_and_count(
            root_pairs.selectExpr("component AS src", "root AS dst").distinct()
        )
        partitioned = (
            edges.coalesce(1)
            if edge_count <= block_edges
            else edges.repartitionByRange("src", "dst")
        )
        stars = contract_to_stars(
            partitioned.sortWithinPartitions("src"), block_edges, seed=level + 1
        )

    components = levels.pop()
    for child_labels in reversed(levels):
        parent_labels = components.selectExpr(
            "node AS component", "component AS merged"
        )
        merged = lookup_join(child_labels, parent_labels, ["component"], "left")
        components = checkpointed(
            merged.selectExpr("node", "coalesce(merged, component) AS component")
        )
    return components


def shortest_paths(edges: DataFrame, source: str) -> DataFrame:
    """Return the minimum ``cost`` from ``source`` to each reachable ``node``, and the fewest ``hops`` at that cost.

    Edges must have a non-negative integer ``cost``. Each iteration relaxes the outgoing edges of the nodes
    that improved in the previous one, until convergence.
    """
    edges = broadcast_if_small(
        *checkpoint_and_count(
            edges.selectExpr("src AS node", "dst", "bigint(cost) AS toll")
        )
    )
    distances = edges.sparkSession.sql(
        "SELECT ? AS node, 0L AS cost, 0 AS hops, true AS improved", [source]
    )
    improved_count = 1
    while improved_count:
        relaxed = (
            distances.filter("improved")
            .join(edges, "node")
            .selectExpr("dst", "cost + toll", "hops + 1", "true")
        )
        candidates = distances.withColumn("improved", F.lit(False)).union(relaxed)
        best = candidates.groupBy("node").agg(
            F.min(F.struct("cost", "hops", "improved")).alias("best")
        )
        distances, improved_count = checkpoint_and_count(
            best.select("node", "best.*"), "improved"
        )
    return distances.drop("improved")


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node``'s ``in_degree`` and PageRank ``score`` after exactly ``iterations`` iterations.

    Edges must be distinct. Dangling nodes (no outgoing edges) distribute their score over all nodes.

    Each iteration propagates scores along the edges and adds a uniform teleport term. The result is therefore
    a weighted sum of walks, where walk k is a unit mass on every node propagated k times. Walks need no global
    aggregation between steps, so several steps can run in one job. The weights are derived from their totals.
    """
    edges = checkpointed(edges.selectExpr("src AS node", "dst"))
    endpoints = edges.selectExpr(
        "stack(2, node, 0, 1, dst, 1, 0) AS (node, incoming, outgoing)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("incoming").alias("in_degree"), F.sum("outgoing").alias("out_degree")
    )
    nodes, node_count = checkpoint_and_count(degrees)
    weighted_edges = lookup_join(edges, nodes, ["node"]).selectExpr(
        "node", "dst", f"{damping}D / out_degree", "0D"
    )
    # Self-loops carry earlier walks through the next step, which keeps the query plan linear.
    self_loops = nodes.selectExpr("node", "node AS dst", "0D AS passed", "1D AS kept")
    transitions = staged(self_loops.union(weighted_edges))

    totals = [float(max(node_count, 1))]
    checkpoints = [nodes.selectExpr("node", "in_degree", "1D AS walk_0")]
    for completed_steps in range(0, iterations, _STEPS_PER_CHECKPOINT):
        walks, columns = checkpoints[-1], []
        for step in range(
            completed_steps + 1,
            min(completed_steps + _STEPS_PER_CHECKPOINT, iterations) + 1,
        ):
            sums = [f"sum(kept * {name}) AS {name}" for name in columns]
            sums.append(f"sum(passed * walk_{step - 1}) AS walk_{step}")
            walks = (
                lookup_join(transitions, walks, ["node"])
                .groupBy(F.expr("dst AS node"))
                .agg(*map(F.expr, sums))
            )
            columns.append(f"walk_{step}")
        walks, sums = run_with_metrics(
            walks,
            checkpointed,
            **{name: f"coalesce(sum({name}), 0)" for name in columns},
        )
        totals += [sums[name] for name in columns]
        checkpoints.append(walks)

    score = " + ".join(
        f"{weight}D * coalesce(walk_{step}, 0)"
        for step, weight in enumerate(_walk_weights(totals))
    )
    all_walks = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        checkpoints,
    )
    return all_walks.groupBy("node").agg(
        F.sum("in_degree").alias("in_degree"), F.expr(f"sum({score}) AS score")
    )


def _walk_weights(totals: Sequence[float]) -> list[float]:
    """Compute each walk's weight. Every iteration extends all walks and adds teleport mass so scores sum to 1."""
    weights = [1 / totals[0]]
    while len(weights) < len(totals):
        propagated_mass = sum(
            weight * total for weight, total in zip(weights, totals[1:])
        )
        weights.insert(0, (1 - propagated_mass) / totals[0])
    return weights
