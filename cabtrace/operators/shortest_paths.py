"""Shortest paths over weighted links between grid cells.

The grid is partitioned into square tiles. In each iteration, every tile with an improved cost
propagates it through its own cells and to the entry cells of neighbouring tiles. The number of
iterations scales with the number of tiles on a path rather than the number of links.
"""

import heapq
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from cabtrace.functions.geo import cell_id, cell_x, cell_y
from cabtrace.sources.scratch import materialize, release, replace_materialized


def shortest_path_costs(
    links: DataFrame, origins: DataFrame, tile_cells: int = 32
) -> DataFrame:
    """Return the minimum `cost` of every `cell` reachable from a cell in `origins`.

    `links` has `source` and `target` cell ids and a non-negative `cost`. Each task holds the
    outgoing links of a tile of `tile_cells` by `tile_cells` cells.
    """

    def get_tile_id(cell: str) -> Column:
        return cell_id(
            floor(cell_x(cell) / tile_cells), floor(cell_y(cell) / tile_cells)
        )

    links = materialize(links.withColumn("tile", get_tile_id("source")), "tile-links")
    cell_tile = get_tile_id("cell")
    # `spread` is true once a cell's tile has propagated the cell's current cost.
    min_costs = origins.selectExpr("cell", "0D AS cost", "false AS spread")
    while not (frontier := min_costs.where("NOT spread")).isEmpty():
        candidate_costs = (
            frontier.withColumn("tile", cell_tile)
            .groupBy("tile")
            .cogroup(links.groupBy("tile"))
            .applyInPandas(
                _run_dijkstra_in_tile, "tile bigint, cell bigint, cost double"
            )
            .select("cell", "cost", (col("tile") == cell_tile).alias("spread"))
        )
        min_costs = replace_materialized(
            min_costs,
            min_costs.unionByName(candidate_costs)
            .groupBy("cell")
            .agg(
                F.min("cost").alias("cost"),
                expr("min_by(spread, (cost, NOT spread)) spread"),
            ),
            "least-costs",
        )
    release(links)
    return min_costs.select("cell", "cost")


def _run_dijkstra_in_tile(
    tile: tuple, entered: pd.DataFrame, links: pd.DataFrame
) -> pd.DataFrame:
    """Run Dijkstra's algorithm within one tile, starting from the frontier cells in `entered`."""
    adjacency = defaultdict(list)
    for link in links.itertuples():
        adjacency[link.source].append((link.cost, link.target))
    queue = sorted(zip(entered["cost"], entered["cell"]))
    settled: dict[int, float] = {}
    while queue:
        cost, cell = heapq.heappop(queue)
        if cell not in settled:
            settled[cell] = cost
            for link_cost, target in adjacency[cell]:
                heapq.heappush(queue, (cost + link_cost, target))
    return pd.DataFrame(
        {"tile": tile[0], "cell": list(settled), "cost": list(settled.values())}
    )
