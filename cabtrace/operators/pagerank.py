"""Weighted PageRank, with a guaranteed relative error bound for every node."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cabtrace.sources.scratch import materialize, release, replace_materialized

_STEPS_PER_CHECKPOINT = 5
_RESCALED_CHECKPOINTS = 12


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return each `node` with its departures, arrivals and PageRank score.

    `edges` holds distinct edges (source, target, weight). Scores are the stationary distribution of
    a random walk that follows an edge with probability `damping` and otherwise, or from a dangling
    node, teleports to a random node.

    Scores are proportional to the solution of visits = 1 + damping * (visits from incoming edges).
    This form needs no global sum per iteration. It also gives the stopping criterion: if every
    node's residual is at most e, then all visits have a relative error of at most e.
    """
    nodes = materialize(
        edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, sent, got)"
        )
        .groupBy("node")
        .agg(F.sum("sent").alias("departures"), F.sum("got").alias("arrivals")),
        "rank-nodes",
    )
    terms = materialize(_build_equation_terms(edges, nodes, damping), "rank-terms")
    agg_exprs = [
        expr("sum(constant + factor * visits) AS visits"),
        expr("max(visits) FILTER (WHERE source = target) AS previous"),
        expr("max(leak) AS leak"),
    ]

    state = nodes.selectExpr("node AS target", "double(1 + arrivals) AS visits")
    scale = nodes.selectExpr(
        f"count(*) / sum((1 + arrivals) * {_teleport_probability_sql(damping)})"
    ).first()[0]
    for num_checkpoints in count(1):
        previous_state = state
        state = state.withColumn("visits", col("visits") * scale)
        for _ in range(_STEPS_PER_CHECKPOINT):
            # Each iteration leaves the visits partitioned by node, the next iteration's join key.
            visits = state.selectExpr("target AS source", "visits")
            state = terms.join(visits, "source").groupBy("target").agg(*agg_exprs)
        state = replace_materialized(previous_state, state, "rank-state")
        residual, total_visits, rescale_factor = state.selectExpr(
            "greatest(max(visits - previous), 0) - least(min(visits - previous), 0)",
            "sum(visits)",
            "count(*) / sum(visits * leak)",
        ).first()
        if residual <= tolerance / (1 + tolerance):
            break
        # At convergence, teleport outflow equals teleport inflow. Rescaling to that balance removes
        # the slowest-decaying error component; later unscaled iterations guarantee convergence.
        scale = rescale_factor if num_checkpoints <= _RESCALED_CHECKPOINTS else 1.0

    release(terms)
    scores = state.select(
        col("target").alias("node"), (col("visits") / total_visits).alias("score")
    )
    return nodes.join(scores, "node")


def _teleport_probability_sql(damping: float) -> str:
    """Return SQL for the probability that the random walk teleports from a node."""
    return f"if(departures > 0, 1 - {damping}D, 1)"


def _build_equation_terms(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Build the terms of visits[target] = sum(constant + factor * visits[source]).

    Self-loops are solved in closed form because they would be the slowest to converge. Each node
    has one diagonal term, which holds its constant and its teleport probability, `leak`.
    """
    transitions = edges.join(
        nodes.selectExpr("node AS source", "departures"), "source"
    ).selectExpr("source", "target", f"{damping}D * weight / departures AS share")
    self_loops = edges.filter("source = target").selectExpr("source AS node", "weight")
    diagonal_terms = nodes.join(self_loops, "node", "left").selectExpr(
        "node AS source",
        "node AS target",
        f"1 / (1 - coalesce({damping}D * weight / departures, 0)) AS constant",
        "0D AS factor",
        f"{_teleport_probability_sql(damping)} AS leak",
    )
    incoming_terms = (
        transitions.filter("source != target")
        .join(diagonal_terms.select("target", "constant"), "target")
        .selectExpr(
            "source",
            "target",
            "0D AS constant",
            "share * constant AS factor",
            "0D AS leak",
        )
    )
    return diagonal_terms.unionByName(incoming_terms)
