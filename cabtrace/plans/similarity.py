"""Trajectory similarity search that avoids all-pairs comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, greatest, least, sort_array

from cabtrace.functions import polyline
from cabtrace.functions.geo import WORLD_BBOX, GeoPoint, bbox_around, enclosing_bbox
from cabtrace.operators.ordered import with_next_row
from cabtrace.operators.relational import repartition_for_fanout, top_k
from cabtrace.operators.shapes import hausdorff_m
from cabtrace.operators.skew import lookup_join
from cabtrace.operators.tracks import endpoint_columns, filter_valid_trips, with_track
from cabtrace.sources.scratch import materialize

# Number of seed candidates scored per requested match to get an upper bound on the distance.
_SEEDS_PER_MATCH = 25

# Number of MinHash values per signature, and number of bits kept from each value.
_SIGNATURE_HASHES = 8
_BITS_PER_HASH = 8


def find_similar_trips(
    raw: DataFrame,
    example_record_no: int | None = None,
    k: int = 20,
    min_example_fixes: int = 20,
) -> DataFrame:
    """Find the exact `k` nearest trips to an example by Hausdorff distance, rounded to metres.

    The example defaults to the first trip with at least `min_example_fixes` fixes. Trips with the
    closest endpoints are scored first, and their k-th smallest distance is an upper bound for all
    matches. Trips with an endpoint beyond that distance from the example's bounding box are then
    pruned without parsing their polylines.
    """
    if example_record_no is None:
        eligible = filter_valid_trips(raw, min_example_fixes)
    else:
        eligible = filter_valid_trips(
            raw.filter(col("record_no") == example_record_no), min_fixes=1
        )
    example = (
        top_k(eligible, ["record_no"], 1).select("record_no", polyline.parse()).first()
    )
    if example is None:
        return raw.limit(0).selectExpr(
            "record_no",
            "0 AS match_rank",
            "0L AS hausdorff_m",
            "0L AS example_record_no",
        )
    example_no, track = example
    candidates = raw.filter(col("record_no") != example_no).withColumns(
        endpoint_columns()
    )

    def find_k_nearest(trips: DataFrame) -> DataFrame:
        distance = F.round(hausdorff_m(polyline.parse(), track)).cast("bigint")
        valid_trips = filter_valid_trips(trips, min_fixes=1)
        scored_trips = valid_trips.select("record_no", distance.alias("hausdorff_m"))
        return top_k(scored_trips, ["hausdorff_m", "record_no"], k)

    prescored = candidates.withColumn(
        "ends_apart", _approx_endpoint_distance(track[0], track[-1])
    )
    seed_candidates = top_k(
        prescored, ["ends_apart", "record_no"], k * _SEEDS_PER_MATCH
    )
    seeds = find_k_nearest(materialize(seed_candidates, "likely-matches")).collect()
    if len(seeds) == k:
        candidates = candidates.filter(
            _endpoints_within_distance(track, seeds[-1].hausdorff_m + 1)
        )
    return (
        find_k_nearest(candidates)
        .agg(F.expr("array_sort(collect_list((hausdorff_m, record_no))) AS matches"))
        .selectExpr("posexplode(matches) AS (place, match)")
        .selectExpr(
            "match.record_no",
            "place + 1 AS match_rank",
            "match.hausdorff_m",
            f"bigint({example_no}) AS example_record_no",
        )
    )


def _approx_endpoint_distance(first_fix: list[float], last_fix: list[float]) -> Column:
    """Return a trip's largest endpoint offset in degrees, using the better-matching direction."""

    def chebyshev_distance(start: list[float], end: list[float]) -> Column:
        cols = ("start_lon", "start_lat", "end_lon", "end_lat")
        return greatest(
            *[F.abs(col(name) - value) for name, value in zip(cols, start + end)]
        )

    return least(
        chebyshev_distance(first_fix, last_fix), chebyshev_distance(last_fix, first_fix)
    )


def _endpoints_within_distance(
    track: list[list[float]], max_distance_m: float
) -> Column:
    """Build a conservative bounding box filter on trip endpoints.

    It only rejects trips with an endpoint more than `max_distance_m` from every fix in `track`.
    """
    bbox = enclosing_bbox(
        [bbox_around(GeoPoint(*fix), max_distance_m) for fix in track]
    )

    def passes_bbox_filter(lon_col: str, lat_col: str) -> Column:
        # Out-of-range coordinates wrap around the globe, so a bounding box cannot exclude them.
        return bbox.contains(lon_col, lat_col) | ~WORLD_BBOX.contains(lon_col, lat_col)

    return passes_bbox_filter("start_lon", "start_lat") & passes_bbox_filter(
        "end_lon", "end_lat"
    )


def approx_similar_routes(
    raw: DataFrame,
    cells_per_degree: int = 256,
    min_cells: int = 5,
    min_similarity: float = 0.6,
    num_orderings: int = 10,
) -> DataFrame:
    """Match each trip to one with a similar set of grid cells and a different original ID.

    Trips with identical cell sets are deduplicated into one route and match each other. Routes are
    then sorted by MinHash signature in `num_orderings` independent orderings, placing each next to
    the route with the longest common signature prefix (an LSH forest). Adjacent pairs are scored by
    exact Jaccard similarity. The cost is linear in the number of routes, however many are similar.
    """
    cell_set = sort_array(array_distinct(polyline.track_cells(cells_per_degree)))
    trips = materialize(
        with_track(raw, min_fixes=min_cells)
        .select("record_no", "original_trip_id", cell_set.alias("cells"))
        .selectExpr("*", "bigint(size(cells)) AS n_cells"),
        "trip-cells",
    ).filter(col("n_cells") >= min_cells)
    # Keep each route's trips with the min and max original ID. If the route has any ID that
    # differs from a query trip's, one of these two does.
    routes = materialize(
        trips.groupBy("cells").agg(
            F.expr("min(record_no) AS route_no"),
            F.expr("min(original_trip_id) AS low_id"),
            F.expr("max(original_trip_id) AS high_id"),
            F.expr("min((original_trip_id, record_no)).record_no AS low_record"),
            F.expr("max((original_trip_id, record_no)).record_no AS high_record"),
        ),
        "routes",
    )
    nearest = _find_nearest_routes(
        routes, _generate_candidate_pairs(routes, num_orderings), min_similarity
    )
    matches = routes.join(nearest, "route_no", "left")
    return lookup_join(trips, matches, ["cells"], ["record_no"]).selectExpr(
        "record_no",
        "n_cells",
        """CASE WHEN low_id = high_id THEN best.record_no
                WHEN original_trip_id = low_id THEN high_record
                ELSE low_record END AS match_record_no""",
        "if(low_id = high_id, best.similarity, 1D) AS similarity",
    )


def _generate_candidate_pairs(routes: DataFrame, num_orderings: int) -> DataFrame:
    """Return the distinct route pairs (`a`, `b`) that are adjacent in any signature ordering."""
    minhash_exprs = [
        f"(min(xxhash64(cell, ordering * {_SIGNATURE_HASHES} + {n})) & {2**_BITS_PER_HASH - 1})"
        f" << {n * _BITS_PER_HASH}"
        for n in range(_SIGNATURE_HASHES)
    ]
    signatures = materialize(
        repartition_for_fanout(routes, "route_no")
        .selectExpr("route_no", "explode(cells) AS cell")
        .selectExpr("*", f"explode(sequence(1, {num_orderings})) AS ordering")
        .groupBy("route_no", "ordering")
        .agg(
            F.expr(" | ".join(f"({expr})" for expr in minhash_exprs)).alias("signature")
        ),
        "signatures",
    )
    return (
        with_next_row(signatures, ["ordering"], ["signature", "route_no"], ["route_no"])
        .filter("next IS NOT NULL")
        .selectExpr(
            "least(route_no, next.route_no) AS a",
            "greatest(route_no, next.route_no) AS b",
        )
        .distinct()
    )


def _find_nearest_routes(
    routes: DataFrame, pairs: DataFrame, min_similarity: float
) -> DataFrame:
    """Return each route's `best` (similarity, record_no) candidate with a different original ID."""

    def match_sql(query_alias: str, match_alias: str) -> str:
        return f"""{query_alias}.route_no, jaccard,
            CASE WHEN {match_alias}.low_id != {query_alias}.low_id THEN {match_alias}.low_record
                 WHEN {match_alias}.high_id != {query_alias}.low_id THEN {match_alias}.high_record END"""

    return (
        pairs.join(routes.alias("x"), F.expr("a = x.route_no"))
        .join(routes.alias("y"), F.expr("b = y.route_no"))
        .withColumn("shared", F.expr("size(array_intersect(x.cells, y.cells))"))
        .withColumn(
            "jaccard", F.expr("shared / (size(x.cells) + size(y.cells) - shared)")
        )
        .selectExpr(f"stack(2, {match_sql('x', 'y')}, {match_sql('y', 'x')})")
        .toDF("route_no", "similarity", "record_no")
        .filter(f"record_no IS NOT NULL AND similarity >= {min_similarity}D")
        .groupBy("route_no")
        .agg(F.expr("max((similarity, record_no)) AS best"))
    )
