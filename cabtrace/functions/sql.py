"""DuckDB SQL fragments shared by the `sql` modules that accompany the queries.

Those modules hold a simple, unoptimised reference implementation of each query, over views named
after the tables. The tests compare the Spark queries against them; no job runs them.
"""


def haversine_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    return (
        f"(2 * 6371000 * asin(sqrt(pow(sin(radians(({lat2}) - ({lat1})) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin(radians(({lon2}) - ({lon1})) / 2), 2))))"
    )


def row_distance_sql(a: str, b: str) -> str:
    """Build SQL for the distance in metres between the coordinates of table aliases `a` and `b`."""
    return haversine_sql(
        f"{a}.longitude", f"{a}.latitude", f"{b}.longitude", f"{b}.latitude"
    )


def utc_time_sql(epoch: str) -> str:
    return f"make_timestamp(({epoch})::BIGINT * 1000000)"


def rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio of integers, rounded half away from zero to 2 decimal places."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)"
    return f"(sign({dividend}) * ((200 * abs({dividend}) + {divisor}) // (2 * {divisor})))::DOUBLE / 100"


def is_well_formed_sql(text: str) -> str:
    pair_regex = r"\[[-+.0-9eE\s]+,[-+.0-9eE\s]+\]\s*"
    array_regex = rf"\s*\[\s*({pair_regex}(,\s*{pair_regex})*)?\]\s*"
    no_trailing_comma = rf"NOT regexp_matches({text}, ',\s*\]')"
    checks = f"json_valid({text}) AND regexp_full_match({text}, '{array_regex}') AND {no_trailing_comma}"
    return f"coalesce({checks}, false)"


def is_holiday_sql(timestamp: str) -> str:
    return (
        f"strftime({timestamp}, '%m-%d') IN ('01-01', '04-25', '05-01', '06-10', '08-15', '10-05',"
        " '11-01', '12-01', '12-08', '12-24', '12-25', '12-31')"
    )


END_TO_END_M = haversine_sql("start_lon", "start_lat", "end_lon", "end_lat")
FROM_CENTRE_M = haversine_sql(
    "-8.62911::DOUBLE", "41.15794::DOUBLE", "longitude", "latitude"
)

BAND_PERCENTAGES = ", ".join(
    rounded_ratio_sql(
        f"100 * count(*) FILTER (hour(start_time) BETWEEN {h} AND {h + 5})", "count(*)"
    )
    + f" AS pct_{h:02}_{h + 6:02}"
    for h in (0, 6, 12, 18)
)

# CTEs over the raw delivery at trip, fix and step grain.
DELIVERY_CTES = f"""
parsed AS (
    SELECT *, {is_well_formed_sql("polyline")} AS readable,
           (CASE WHEN readable THEN polyline ELSE '[]' END)::JSON::DOUBLE[][] AS track
    FROM raw_trips
),
records AS (
    SELECT *, len(track) AS n, {utc_time_sql("start_epoch")} AS start_time,
           CASE WHEN n > 0 THEN 15 * (n - 1) END AS duration_s,
           track[1][1] AS start_lon, track[1][2] AS start_lat,
           track[-1][1] AS end_lon, track[-1][2] AS end_lat
    FROM parsed
),
record_fixes AS (
    SELECT record_no, taxi_id, idx::INT AS idx, start_epoch + 15 * idx AS fix_epoch,
           fix[1] AS longitude, fix[2] AS latitude
    FROM (SELECT record_no, taxi_id, start_epoch, unnest(range(n)) AS idx, unnest(track) AS fix
          FROM records)
),
steps AS (
    SELECT a.*, b.longitude AS next_lon, b.latitude AS next_lat, {row_distance_sql("a", "b")} AS step_m
    FROM record_fixes a JOIN record_fixes b ON b.record_no = a.record_no AND b.idx = a.idx + 1
),
routes AS (
    SELECT record_no, coalesce(sum(step_m ORDER BY idx), 0) AS route_m
    FROM records LEFT JOIN steps USING (record_no) WHERE n > 0 GROUP BY record_no
)"""

# CTEs over the stored trips, with their origins, endpoints, time spans and fixes.
STORE_CTES = f"""
typed_trips AS (
    SELECT *, CASE WHEN caller_id IS NOT NULL THEN 'A' WHEN stand_id IS NOT NULL THEN 'B'
                   ELSE 'C' END AS call_type
    FROM trips LEFT JOIN origin_calls USING (trip_id) LEFT JOIN origin_stands USING (trip_id)
),
bounds AS (
    SELECT trip_id, count(idx) AS n_fixes, min(idx) AS first_idx, max(idx) AS last_idx
    FROM trips LEFT JOIN trip_paths USING (trip_id) GROUP BY trip_id
),
fixes AS (
    SELECT *, epoch(start_time)::BIGINT + 15 * idx::BIGINT AS fix_epoch,
           {utc_time_sql("fix_epoch")} AS fix_time
    FROM trip_paths JOIN trips USING (trip_id) JOIN gps_points USING (point_id)
),
ends AS (
    SELECT t.*, a.longitude AS start_lon, a.latitude AS start_lat,
           b.longitude AS end_lon, b.latitude AS end_lat
    FROM bounds t
    LEFT JOIN fixes a ON a.trip_id = t.trip_id AND a.idx = t.first_idx
    LEFT JOIN fixes b ON b.trip_id = t.trip_id AND b.idx = t.last_idx
),
measured AS (
    SELECT *, 15 * (last_idx - first_idx)::BIGINT AS duration_s, {END_TO_END_M} AS distance_m
    FROM typed_trips JOIN ends USING (trip_id) WHERE start_lon IS NOT NULL AND end_lon IS NOT NULL
),
spans AS (
    SELECT trip_id, taxi_id, epoch(start_time)::BIGINT AS began,
           began + 15 * last_idx::BIGINT AS ended
    FROM trips JOIN bounds USING (trip_id)
),
gaps AS (
    SELECT trip_id, taxi_id, ended, lead(trip_id) OVER w AS next_trip_id, lead(began) OVER w AS next
    FROM spans WINDOW w AS (PARTITION BY taxi_id ORDER BY began, trip_id)
    QUALIFY next_trip_id IS NOT NULL
)"""


def proximity_join_sql(table: str, seconds: int, radius_m: int) -> str:
    """Build a self-join of fixes `a` and `b` of different taxis within `seconds` and `radius_m`."""
    return f"""
    (SELECT *, fix_epoch + unnest(range(-{seconds}, {seconds + 1})) AS near_epoch FROM {table}) a
    JOIN {table} b ON b.fix_epoch = a.near_epoch AND a.taxi_id != b.taxi_id
                  AND {row_distance_sql("a", "b")} <= {radius_m}"""


LANDMARKS_CTE = """
watched AS (
    SELECT * REPLACE (coalesce(radius_m, 100) AS radius_m) FROM landmarks
    WHERE longitude IS NOT NULL AND latitude IS NOT NULL
)"""
