"""Road network inference from GPS tracks, and map matching of trips to street sequences.

Parallel scan *lines* are placed perpendicular to each of four travel directions. A taxi driving
along a street crosses each line once, so crossing density along a line peaks at the streets.
Each peak is a *node*, aligned nodes form a *street*, and turns between streets are *junctions*.
Fitting uses only binned counts per line, a table whose size is bounded by the map area.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    zeroifnull,
)

from cabtrace.functions import polyline
from cabtrace.functions.columns import array_sum, equal_value_runs
from cabtrace.functions.geo import CITY_PROJECTION, LocalProjection
from cabtrace.operators.components import connected_components
from cabtrace.operators.skew import size_aware_join
from cabtrace.operators.tracks import with_track
from cabtrace.session import estimate_task_count
from cabtrace.sources.scratch import materialize

LINE_SPACING_M = 40
BIN_M = 6

# A node matches crossings within this many bins on either side; GPS noise is about one bin.
_MATCH_RADIUS_BINS = 2

# A peak needs MIN_PASSES plus _MIN_PEAK_CONTRAST times the count in the flanking bins. Noisy fixes
# increase with traffic, so the threshold adapts to the local noise level.
MIN_PASSES = 3
_MIN_PEAK_CONTRAST = 2

# Shorter steps have no reliable heading, and longer steps may skip whole streets.
_STEP_RANGE_M = (15, 400)
_MAX_BEND_DEGREES = 20
_MIN_STREET_NODES = 3
_MAX_TURN_M = 250

# Approximate number of lines crossed per step at city speeds. Only used to size tasks.
_CROSSINGS_PER_FIX = 2

_TRIP_KEY = ["record_no", "traced_share"]
_LINE_KEY = ["direction", "line"]
_COS = "cos(direction * pi() / 4)"
_SIN = "sin(direction * pi() / 4)"
_EAST_SQL = f"line * {LINE_SPACING_M} * {_COS} - across * {_SIN}"
_NORTH_SQL = f"line * {LINE_SPACING_M} * {_SIN} + across * {_COS}"


def repartition_by_trip(raw_df: DataFrame) -> DataFrame:
    """Repartition by record_no so `find_line_crossings` output can be matched without a shuffle.

    A trip's crossings are many times larger than its polyline, so it is cheaper to shuffle first.
    """
    total_fixes = raw_df.agg(zeroifnull(F.sum(polyline.fix_count()))).first()[0]
    return raw_df.repartition(
        estimate_task_count(raw_df.sparkSession, _CROSSINGS_PER_FIX * total_fixes),
        "record_no",
    )


def find_line_crossings(
    raw_df: DataFrame, projection: LocalProjection = CITY_PROJECTION
) -> DataFrame:
    """Find where each trip's steps intersect the scan lines for their direction.

    `progress` orders a trip's crossings; `across` and `bin` give the position along the line. A
    step is `straight` if the next one keeps its heading; other steps may cut a corner. Steps under
    15 m or over 400 m are dropped; `traced_share` is the fraction of route length that remains.
    """
    valid_steps = F.filter("steps", lambda step: step.between(*_STEP_RANGE_M))
    traced_share = try_divide(array_sum(valid_steps), array_sum("steps"))
    projected_track = transform(
        "track", lambda fix: array(projection.east(fix[0]), projection.north(fix[1]))
    )
    fix_triples = arrays_zip(
        *[
            expr(f"slice(xy, {n + 1}, size(xy))").alias(name)
            for n, name in enumerate("abc")
        ]
    )
    steps_df = (
        with_track(raw_df, min_fixes=2)
        .withColumns({"xy": projected_track, "steps": polyline.step_lengths_m()})
        .withColumn("traced_share", traced_share)
        .select(*_TRIP_KEY, posexplode(fix_triples).alias("idx", "fix"))
        .selectExpr(
            *_TRIP_KEY,
            "idx",
            *[f"fix.a[{n}] AS {axis}" for n, axis in enumerate("xy")],
            *[f"fix.b[{n}] - fix.a[{n}] AS d{axis}" for n, axis in enumerate("xy")],
            *[f"fix.c[{n}] - fix.b[{n}] AS d{axis}2" for n, axis in enumerate("xy")],
        )
        .filter(expr("sqrt(dx * dx + dy * dy)").between(*_STEP_RANGE_M))
        .withColumn("direction", expr("int(pmod(rint(atan2(dy, dx) / pi() * 4), 4))"))
    )
    max_slope = math.tan(math.radians(_MAX_BEND_DEGREES))
    start_line = "ceil(least(begin, begin + lines))"
    end_line = "ceil(greatest(begin, begin + lines))"
    return (
        steps_df.selectExpr(
            *_TRIP_KEY,
            "idx",
            "direction",
            f"(x * {_COS} + y * {_SIN}) / {LINE_SPACING_M} AS begin",
            f"(dx * {_COS} + dy * {_SIN}) / {LINE_SPACING_M} AS lines",
            f"y * {_COS} - x * {_SIN} AS side",
            f"dy * {_COS} - dx * {_SIN} AS drift",
            f"abs(dx * dy2 - dy * dx2) < {max_slope}D * (dx * dx2 + dy * dy2) AS straight",
        )
        .selectExpr(
            "*",
            f"explode(if({start_line} < {end_line}, sequence({start_line}, {end_line} - 1), NULL)) line",
        )
        .selectExpr(
            *_TRIP_KEY,
            "idx + (line - begin) / lines AS progress",
            *_LINE_KEY,
            "side + drift * (line - begin) / lines AS across",
            "straight",
        )
        .withColumn("bin", expr(f"floor(across / {BIN_M})"))
    )


@dataclass(frozen=True)
class RoadNetwork:
    """A road network stored as `nodes` with direction, line, bin, across, passes and street_id."""

    nodes: DataFrame
    plane: LocalProjection = CITY_PROJECTION

    @classmethod
    def fit(
        cls,
        crossings_df: DataFrame,
        min_passes: int = MIN_PASSES,
        projection: LocalProjection = CITY_PROJECTION,
    ) -> "RoadNetwork":
        """Fit on the straight-step rows from `find_line_crossings`.

        A node needs `min_passes` crossings above the local noise threshold, so detecting a street
        depends only on the tracks within about 30 m of it.
        """
        nodes_df = materialize(
            _find_peak_bins(crossings_df.filter("straight"), min_passes), "road-nodes"
        )
        # A street has at most one node per line, so window partition size is bounded by the map extent.
        street_window = Window.partitionBy("component")
        nodes_df = (
            nodes_df.join(connected_components(_build_segments(nodes_df)), "node")
            .withColumn("street_id", F.min("node").over(street_window))
            .withColumn("size", count("*").over(street_window))
            .filter(f"size >= {_MIN_STREET_NODES}")
            .select(*_LINE_KEY, "bin", "across", "passes", "street_id")
        )
        return cls(materialize(nodes_df, "street-nodes"), projection)

    def streets(self) -> DataFrame:
        """Return length_m, mean `passes` and ordered coordinate arrays for each street_id."""
        ordered_points = sort_array(
            collect_list(struct("line", "longitude", "latitude"))
        )
        return (
            self.nodes.withColumns(self._coordinates(_EAST_SQL, _NORTH_SQL))
            .groupBy("street_id")
            .agg(
                expr(f"(max(line) - min(line)) * {LINE_SPACING_M} AS length_m"),
                avg("passes").alias("passes"),
                ordered_points["longitude"].alias("longitudes"),
                ordered_points["latitude"].alias("latitudes"),
            )
        )

    def match(self, crossings_df: DataFrame) -> DataFrame:
        """Map-match trips, returning matched_share and `legs` (one per street driven) by record_no.

        Each leg holds the street_id and the points where the trip `entered` and `left` the street.
        The join does not shuffle the crossings unless the network is too large to broadcast.
        """
        match_bins_sql = f"explode(sequence(bin - {_MATCH_RADIUS_BINS}, bin + {_MATCH_RADIUS_BINS})) AS bin"
        lookup_df = materialize(
            self.nodes.selectExpr(*_LINE_KEY, "street_id", match_bins_sql), "catchments"
        )
        matched_point_sql = (
            f"(progress, street_id, {_EAST_SQL} AS east, {_NORTH_SQL} AS north)"
        )
        legs_sql = """
            transform(runs, run -> (
                streets[run.first] AS street_id, hits[run.first] AS entered, hits[run.last] AS left
            ))"""
        return (
            size_aware_join(
                crossings_df,
                lookup_df,
                [*_LINE_KEY, "bin"],
                "left",
                spread_by=["record_no"],
            )
            .groupBy("record_no")
            .agg(
                expr(
                    "count(street_id) / count(*) * max(traced_share) AS matched_share"
                ),
                expr(
                    f"sort_array(collect_list(if(street_id IS NULL, NULL, {matched_point_sql}))) AS hits"
                ),
            )
            .withColumn("streets", transform("hits", lambda hit: hit["street_id"]))
            .withColumn("runs", equal_value_runs("streets"))
            .selectExpr("record_no", "matched_share", f"{legs_sql} AS legs")
        )

    def junctions(self, matched_df: DataFrame, min_turns: int = 2) -> DataFrame:
        """Return the graph's directed edges: from_street, to_street, `turns` count and coordinates."""
        turns_sql = """
            transform(slice(legs, 2, size(legs)), (leg, i) -> (
                legs[i].left AS a, leg.entered AS b
            ))"""
        return (
            matched_df.selectExpr(f"inline({turns_sql})")
            .filter(f"hypot(a.east - b.east, a.north - b.north) <= {_MAX_TURN_M}")
            .groupBy(
                expr("a.street_id AS from_street"), expr("b.street_id AS to_street")
            )
            .agg(
                expr("count(*) AS turns"),
                expr("avg(a.east + b.east) / 2 AS east"),
                expr("avg(a.north + b.north) / 2 AS north"),
            )
            .filter(col("turns") >= min_turns)
            .withColumns(self._coordinates("east", "north"))
            .drop("east", "north")
        )

    def _coordinates(self, east_sql: str, north_sql: str) -> dict:
        return {
            "longitude": self.plane.longitude(expr(east_sql)),
            "latitude": self.plane.latitude(expr(north_sql)),
        }


def _find_peak_bins(crossings_df: DataFrame, min_passes: int) -> DataFrame:
    """Find bins whose rolling crossing count is a local maximum and meets the noise threshold."""
    line_window = Window.partitionBy(*_LINE_KEY).orderBy("bin")
    smoothing_window = line_window.rangeBetween(-1, 1)
    peak_window = line_window.rangeBetween(
        -2 * _MATCH_RADIUS_BINS, 2 * _MATCH_RADIUS_BINS
    )
    flank_windows = [
        line_window.rangeBetween(offset - 1, offset + 1)
        for offset in (-2 * _MATCH_RADIUS_BINS, 2 * _MATCH_RADIUS_BINS)
    ]
    rank_key = struct("passes", "own", "bin")
    return (
        crossings_df.groupBy(*_LINE_KEY, "bin")
        .agg(count("*").alias("own"), F.sum("across").alias("summed"))
        .withColumn("passes", F.sum("own").over(smoothing_window))
        .withColumn("across", F.sum("summed").over(smoothing_window) / col("passes"))
        .withColumn("is_peak", rank_key == F.max(rank_key).over(peak_window))
        .withColumn(
            "flank",
            greatest(lit(0), *(F.sum("own").over(window) for window in flank_windows)),
        )
        .filter(f"is_peak AND passes >= {min_passes} + {_MIN_PEAK_CONTRAST} * flank")
        .select(*_LINE_KEY, "bin", "across", "passes")
        .withColumn(
            "node", expr("shiftrightunsigned(xxhash64(direction, line, bin), 1)")
        )
    )


def _build_segments(nodes_df: DataFrame) -> DataFrame:
    """Build edges (`a`, `b`) to the best-aligned node one line ahead, falling back to two lines.

    If edges share a target, keep the source with the most passes, so each street is a simple path.
    """
    max_offset_bins = math.ceil(LINE_SPACING_M * math.tan(math.pi / 8) / BIN_M)
    candidates_df = (
        nodes_df.withColumn("gap", expr("explode(array(1, 2))"))
        .withColumn(
            "aside", expr(f"explode(sequence(-{max_offset_bins}, {max_offset_bins}))")
        )
        .withColumns({"line": expr("line + gap"), "bin": expr("bin + aside")})
        .withColumnRenamed("node", "a")
    )
    return (
        candidates_df.join(
            nodes_df.select(*_LINE_KEY, "bin", "node"), [*_LINE_KEY, "bin"]
        )
        .groupBy("a", "passes")
        .agg(expr("min_by(node, (gap, abs(aside), aside)) AS b"))
        .groupBy("b")
        .agg(expr("max_by(a, (passes, a)) AS a"))
    )
