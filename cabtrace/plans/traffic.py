"""Traffic analyses on spatial grids with a resolution of `cells_per_degree`."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    expr,
    greatest,
    median,
    transform,
)

from cabtrace.functions import polyline
from cabtrace.functions.columns import equal_value_runs
from cabtrace.functions.geo import (
    CITY_CENTRE,
    GeoPoint,
    cell_index,
    cell_id_at,
    cell_x,
    cell_y,
)
from cabtrace.functions.times import (
    FIX_INTERVAL_S,
    duration_s,
    fix_epoch,
    time_band,
    utc_time,
)
from cabtrace.operators.communities import detect_communities
from cabtrace.operators.median import group_medians
from cabtrace.operators.pagerank import page_rank
from cabtrace.operators.shortest_paths import shortest_path_costs
from cabtrace.operators.skew import lookup_join
from cabtrace.operators.tracks import (
    MAX_STEP_M,
    MIN_VALID_FIXES,
    explode_record_steps,
    with_track,
)
from cabtrace.sources.scratch import materialize


def _unpack_cell(packed: str, prefix: str = "cell") -> list[Column]:
    return [cell_x(packed).alias(f"{prefix}_x"), cell_y(packed).alias(f"{prefix}_y")]


def _assign_od_cells(raw: DataFrame, cells_per_degree: int) -> DataFrame:
    """Return valid trips with their `origin` and `dest` cells. Tracks are parsed only if used."""
    return with_track(raw, MIN_VALID_FIXES).withColumns(
        {
            "origin": cell_id_at("start_lon", "start_lat", cells_per_degree),
            "dest": cell_id_at("end_lon", "end_lat", cells_per_degree),
        }
    )


def build_speed_map(raw: DataFrame, cells_per_degree: int = 256) -> DataFrame:
    """Compute the mean and exact median step speed by starting cell and six-hour time band."""
    group_keys = ["cell_x", "cell_y", "time_band"]
    steps = explode_record_steps(raw, ["record_no", "start_epoch"]).select(
        cell_index("longitude", cells_per_degree).alias("cell_x"),
        cell_index("latitude", cells_per_degree).alias("cell_y"),
        time_band(utc_time(fix_epoch())).alias("time_band"),
        "record_no",
        "step_m",
    )
    steps = materialize(steps, "steps").filter(f"step_m <= {MAX_STEP_M}")
    kmh_per_step_m = 3.6 / FIX_INTERVAL_S
    return (
        steps.groupBy(group_keys)
        .agg(
            expr("count(*) AS n_steps"),
            expr("count(DISTINCT record_no) AS trips"),
            (avg("step_m") * kmh_per_step_m).alias("avg_kmh"),
        )
        .join(group_medians(steps, group_keys, {"median_m": "step_m"}), group_keys)
        .withColumn("median_kmh", col("median_m") * kmh_per_step_m)
        .drop("median_m")
    )


def frequent_corridors(
    raw: DataFrame,
    cells_per_degree: int = 256,
    length: int = 4,
    min_share: float = 0.005,
) -> DataFrame:
    """Find frequently travelled sequences of `length` cells.

    A sequence must occur in at least two trips and in at least `min_share` of all trips.
    """
    min_support = max(2, math.ceil(Fraction(str(min_share)) * raw.count()))
    cell_entries = expr("filter(cells, (cell, i) -> NOT cell <=> get(cells, i - 1))")
    route = transform(
        cell_entries, lambda packed: concat_ws(":", cell_x(packed), cell_y(packed))
    )
    ngram_expr = f"array_join(slice(route, i + 1, {length}), '>')"
    corridors_expr = (
        f"transform(slice(route, {length}, size(route)), (last, i) -> {ngram_expr})"
    )
    return (
        with_track(raw, min_fixes=length)
        .withColumn("cells", polyline.track_cells(cells_per_degree))
        .withColumn("route", route)
        .selectExpr("taxi_id", f"explode(array_distinct({corridors_expr})) AS corridor")
        .groupBy("corridor")
        .agg(expr("count(*) AS trips"), expr("count(DISTINCT taxi_id) AS taxis"))
        .filter(f"trips >= {min_support}")
    )


def build_od_matrix(raw: DataFrame, cells_per_degree: int = 64) -> DataFrame:
    """Compute the trip count, median duration and origin share of each origin-destination pair."""
    # `median` keeps one counter per distinct value. Durations are multiples of 15 s, so their
    # cardinality is bounded by the longest track's fix count, however many trips a flow has.
    flows = materialize(
        _assign_od_cells(raw, cells_per_degree)
        .groupBy("origin", "dest")
        .agg(count("*").alias("trips"), median(duration_s()).alias("median_s")),
        "flows",
    )
    departures = flows.groupBy("origin").agg(F.sum("trips").alias("departures"))
    return flows.join(departures, "origin", "left").select(
        *_unpack_cell("origin", "origin"),
        *_unpack_cell("dest", "dest"),
        "trips",
        "median_s",
        expr("trips / departures AS origin_share"),
    )


def find_detour_trips(
    raw: DataFrame, cells_per_degree: int = 64, min_peers: int = 5, factor: float = 2
) -> DataFrame:
    """Find trips over `factor` times the median route length for their origin-destination pair."""
    od_keys = ["origin", "dest"]
    trips = materialize(
        _assign_od_cells(raw, cells_per_degree).select(
            "record_no", "taxi_id", *od_keys, polyline.route_m().alias("route_m")
        ),
        "routes",
    )
    od_stats = (
        trips.groupBy(od_keys)
        .agg(count("*").alias("peers"))
        .filter(col("peers") >= min_peers)
        .join(group_medians(trips, od_keys, {"usual_m": "route_m"}), od_keys)
    )
    return (
        lookup_join(trips, od_stats, od_keys, ["record_no"])
        .filter(col("route_m") > col("usual_m") * factor)
        .select("record_no", "taxi_id", "peers", "route_m", "usual_m")
    )


def compute_cell_pagerank(
    raw: DataFrame, cells_per_degree: int = 256, damping: float = 0.85
) -> DataFrame:
    """Compute each cell's PageRank in the origin-destination graph, weighted by trip count."""
    edges = (
        _assign_od_cells(raw, cells_per_degree)
        .groupBy(col("origin").alias("source"), col("dest").alias("target"))
        .agg(count("*").alias("weight"))
    )
    ranks = page_rank(materialize(edges, "fare-links"), damping)
    return ranks.select(*_unpack_cell("node"), "departures", "arrivals", "score")


def compute_travel_times_from_landmark(
    raw: DataFrame,
    landmark: GeoPoint = CITY_CENTRE,
    cells_per_degree: int = 256,
    min_transitions: int = 3,
) -> DataFrame:
    """Compute the shortest travel time from a landmark's cell to every reachable cell.

    The cost of a transition to an adjacent cell is the trip's dwell time in the source cell. An
    edge requires at least `min_transitions` observed transitions and is weighted by their mean cost.
    """
    transitions_expr = """
        transform(runs, run -> (
            cells[run.last] AS source,
            get(cells, run.last + 1) AS target,
            run.last - run.first + 1 AS fixes
        ))"""
    axis_distances = [
        F.abs(get_axis("source").cast("bigint") - get_axis("target"))
        for get_axis in (cell_x, cell_y)
    ]
    edges = (
        with_track(raw, min_fixes=2)
        .withColumn("cells", polyline.track_cells(cells_per_degree))
        .withColumn("runs", equal_value_runs("cells"))
        .selectExpr(f"inline({transitions_expr})")
        .filter(greatest(*axis_distances) == 1)
        .groupBy("source", "target")
        .agg(expr("count(*) AS moves"), expr(f"avg(fixes * {FIX_INTERVAL_S}) AS cost"))
        .filter(col("moves") >= min_transitions)
    )
    origin = raw.sparkSession.range(1).select(
        cell_id_at(*landmark, cells_per_degree).alias("cell")
    )
    return shortest_path_costs(edges, origin).select(
        *_unpack_cell("cell"), col("cost").alias("travel_s")
    )


def detect_flow_districts(raw: DataFrame, cells_per_degree: int = 128) -> DataFrame:
    """Group cells into districts using community detection on the origin-destination graph."""
    flows = _assign_od_cells(raw, cells_per_degree).groupBy("origin", "dest").count()
    edges = materialize(flows, "flows").toDF("a", "b", "weight").filter("a != b")
    return detect_communities(edges).select(
        *_unpack_cell("node"),
        col("strength").alias("trips"),
        col("community").alias("district"),
    )
