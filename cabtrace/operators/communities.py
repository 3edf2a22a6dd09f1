"""Louvain community detection, with nodes hash-partitioned into small blocks.

In each sweep, every block moves its nodes to the neighbouring communities with the highest
modularity gain, using the pre-sweep state for the rest of the graph. Sweeps repeat until modularity
stops improving. Each community of the best assignment is then contracted to one node, and the
process repeats on the smaller graph. Blocks depend only on the graph, so the result is independent
of the configuration and the cluster.
"""

import math
from collections import defaultdict
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cabtrace.sources.scratch import materialize, release, replace_materialized

_NODES_PER_BLOCK = 32
_MIN_GAIN = 1e-3


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `strength` (total edge weight) and `community`.

    `edges` are undirected (`a`, `b`, `weight`), with integer node ids and weights. The result is
    deterministic because all comparisons use integers and nodes are processed in order.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, a, b, b, a) AS (node, other)", "weight"
    )
    graph = materialize(_sum_edge_weights(symmetric_edges), "community-graph")
    members = _init_singleton_communities(graph)
    while (labels := _optimize_modularity(graph)) is not None:
        members = replace_materialized(
            members, _relabel(members, "community", labels), "community-members"
        )
        contracted = _sum_edge_weights(
            _relabel(_relabel(graph, "node", labels), "other", labels)
        )
        graph = replace_materialized(graph, contracted, "community-graph")
        release(labels)
    return members


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node", "other").agg(F.sum("weight").alias("weight"))


def _init_singleton_communities(graph: DataFrame) -> DataFrame:
    strengths = graph.groupBy("node").agg(F.sum("weight").alias("strength"))
    return strengths.withColumn("community", col("node"))


def _relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in `node_col` with their community labels."""
    mapping = labels.selectExpr(f"node AS {node_col}", "community AS _label")
    return (
        df.join(mapping, node_col)
        .withColumn(node_col, col("_label"))
        .select(df.columns)
    )


def _optimize_modularity(graph: DataFrame) -> DataFrame | None:
    """Return community labels for `graph`, or None if singleton communities are just as good.

    The loop terminates because modularity is at most 1 and must improve by `_MIN_GAIN` at least
    every other sweep.
    """
    num_nodes, total_weight = graph.selectExpr(
        "count(DISTINCT node)", "sum(weight)"
    ).first()
    if not num_nodes:
        return None
    labels = best_labels = _init_singleton_communities(graph)
    best_modularity, best_sweep = -math.inf, 0
    for sweep in count():
        next_labels = _run_sweep(
            graph, labels, total_weight, math.ceil(num_nodes / _NODES_PER_BLOCK), sweep
        )
        modularity, has_unstable_nodes = next_labels.selectExpr(
            "double(sum(cast(share_before AS decimal(20, 15))))", "bool_or(restless)"
        ).first()
        if modularity >= best_modularity + _MIN_GAIN:
            best_labels, labels, best_modularity, best_sweep = (
                labels,
                best_labels,
                modularity,
                sweep,
            )
        release(labels)
        if not has_unstable_nodes or sweep - best_sweep == 2:
            release(next_labels)
            return best_labels if best_sweep else None
        labels = next_labels


def _run_sweep(
    graph: DataFrame, labels: DataFrame, total_weight: int, num_blocks: int, sweep: int
) -> DataFrame:
    """Return updated labels, with each node's modularity contribution under the previous labels."""
    volumes = labels.groupBy("community").agg(F.sum("strength").alias("volume"))
    assignments = labels.join(volumes, "community").select(
        "node", "community", "volume"
    )

    def move_nodes(edges: pd.DataFrame) -> pd.DataFrame:
        return _move_nodes(edges, total_weight, downwards=sweep % 2 == 0)

    schema = "node bigint, strength bigint, community bigint, share_before double, restless boolean"
    next_labels = (
        graph.join(assignments, "node")
        .join(assignments.toDF("other", "other_community", "other_volume"), "other")
        .groupBy(expr(f"pmod(xxhash64(node, {sweep}), {num_blocks})"))
        .applyInPandas(move_nodes, schema)
    )
    return materialize(next_labels, "community-labels")


def _move_nodes(
    edges: pd.DataFrame, total_weight: int, downwards: bool
) -> pd.DataFrame:
    """Greedily move one block's nodes, one at a time, until no move improves modularity.

    To stop concurrent blocks from swapping their nodes' communities, a node may join a community
    with no member in this block only if that community's label is lower than its current one (or
    higher, on alternate sweeps). The `restless` column flags nodes that moved or had an improving
    move blocked by this rule.
    """
    community, volume, unstable_nodes = {}, {}, set()
    strength = defaultdict(int)
    contribution = defaultdict(int)
    neighbours = defaultdict(list)
    for edge in edges.itertuples():
        community |= {edge.node: edge.community, edge.other: edge.other_community}
        volume |= {edge.community: edge.volume, edge.other_community: edge.other_volume}
        strength[edge.node] += edge.weight
        is_internal = edge.community == edge.other_community
        contribution[edge.node] += edge.weight * (
            is_internal * total_weight - edge.volume
        )
        if edge.other != edge.node:
            neighbours[edge.node].append((edge.other, edge.weight))
    nodes = sorted(strength)
    local_labels = {community[node] for node in nodes}

    moved = True
    while moved:
        moved = False
        for node in nodes:
            current = community[node]
            volume[current] -= strength[node]
            weight_by_label = defaultdict(int, {current: 0})
            for neighbour, weight in neighbours[node]:
                weight_by_label[community[neighbour]] += weight
            gains = [
                (w * total_weight - volume[c] * strength[node], c == current, c)
                for c, w in weight_by_label.items()
            ]
            if max(gains)[2] != current:
                unstable_nodes.add(node)
            community[node] = max(
                g
                for g in gains
                if g[2] in local_labels or (g[2] < current) == downwards
            )[2]
            local_labels.add(community[node])
            volume[community[node]] += strength[node]
            moved |= community[node] != current
    return pd.DataFrame(
        [
            (
                n,
                strength[n],
                community[n],
                contribution[n] / total_weight**2,
                n in unstable_nodes,
            )
            for n in nodes
        ],
        columns=["node", "strength", "community", "share_before", "restless"],
    )
