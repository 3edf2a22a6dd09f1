"""DuckDB reference queries that define the expected batch job results for the tests."""

from cabtrace.functions.sql import (
    BAND_PERCENTAGES,
    DELIVERY_CTES,
    END_TO_END_M,
    FROM_CENTRE_M,
    STORE_CTES,
    proximity_join_sql,
    rounded_ratio_sql,
    haversine_sql,
    is_holiday_sql,
    is_well_formed_sql,
)

DATASET_COUNTS = """
SELECT count(*) AS trips, count(DISTINCT taxi_id) AS taxis,
       (SELECT count(*) FROM gps_points) AS points
FROM trips"""

AVG_TRIPS_PER_TAXI = f"""
SELECT {rounded_ratio_sql("count(*)", "count(DISTINCT taxi_id)")} AS avg_trips FROM trips"""

TOP_TAXIS = """
SELECT taxi_id, count(*) AS trips FROM trips GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20"""

TOP_CALL_TYPE = f"""
WITH {STORE_CTES}
SELECT DISTINCT ON (taxi_id) taxi_id, call_type, count(*) AS call_count
FROM typed_trips GROUP BY 1, 2 ORDER BY 1, 3 DESC, 2"""

CALL_TYPE_PROFILE = f"""
WITH {STORE_CTES}
SELECT CASE call_type WHEN 'A' THEN 'Call' WHEN 'B' THEN 'Stand' ELSE 'Street' END AS call_type,
       {rounded_ratio_sql("sum(duration_s)", "60 * count(*)")} AS avg_minutes,
       round(avg(distance_m) / 1000, 2) AS avg_km, {BAND_PERCENTAGES}
FROM measured GROUP BY 1 ORDER BY 1"""

TAXI_TOTALS = f"""
WITH {STORE_CTES}
SELECT taxi_id, {rounded_ratio_sql("sum(duration_s)", "3600")} AS total_hours,
       round(sum(distance_m) / 1000, 2) AS total_km
FROM measured GROUP BY 1 ORDER BY 2 DESC, 1"""

TRIPS_NEAR_LANDMARK = f"""
WITH {STORE_CTES}
SELECT DISTINCT original_trip_id FROM fixes WHERE {FROM_CENTRE_M} <= 100 ORDER BY 1"""

INVALID_TRIP_COUNT = f"""
WITH {STORE_CTES}
SELECT count(*) AS invalid_trips FROM bounds WHERE n_fixes < 3"""

CLOSE_PAIRS_BY_START = f"""
WITH {STORE_CTES}
SELECT DISTINCT a.taxi_id AS taxi_a, b.taxi_id AS taxi_b
FROM fixes a JOIN fixes b ON floor(epoch(a.start_time) / 15) = floor(epoch(b.start_time) / 15)
WHERE a.taxi_id < b.taxi_id
  AND sqrt(pow(a.longitude - b.longitude, 2) + pow(a.latitude - b.latitude, 2)) <= 5 / 111000"""

TAXI_ENCOUNTERS = f"""
WITH {STORE_CTES}
SELECT DISTINCT a.taxi_id AS taxi_a, b.taxi_id AS taxi_b
FROM {proximity_join_sql("fixes", 5, 5)} WHERE a.taxi_id < b.taxi_id"""

MIDNIGHT_CROSSERS = f"""
WITH {STORE_CTES}
SELECT original_trip_id FROM trips JOIN bounds USING (trip_id)
WHERE n_fixes > 0 AND (start_time + to_seconds(15 * (n_fixes - 1)))::DATE > start_time::DATE
ORDER BY 1"""

CIRCULAR_TRIPS = f"""
WITH {STORE_CTES}
SELECT original_trip_id FROM measured WHERE distance_m < 50 ORDER BY 1"""

TOP_IDLE_TAXIS = f"""
WITH {STORE_CTES}
SELECT taxi_id, {rounded_ratio_sql("sum(next - ended)", "60 * count(ended)")} AS avg_idle_minutes,
       count(*) AS idle_periods
FROM gaps GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 LIMIT 20"""

FLEET_REPORT_SIZES = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS analysis, count(*) AS result_rows FROM ({query})"
    for name, query in {
        "dataset_counts": DATASET_COUNTS,
        "avg_trips_per_taxi": AVG_TRIPS_PER_TAXI,
        "top_taxis": TOP_TAXIS,
        "top_call_type": TOP_CALL_TYPE,
        "call_type_profile": CALL_TYPE_PROFILE,
        "taxi_totals": TAXI_TOTALS,
        "trips_near_landmark": TRIPS_NEAR_LANDMARK,
        "invalid_trip_count": INVALID_TRIP_COUNT,
        "close_pairs_by_start": CLOSE_PAIRS_BY_START,
        "midnight_crossers": MIDNIGHT_CROSSERS,
        "circular_trips": CIRCULAR_TRIPS,
        "top_idle_taxis": TOP_IDLE_TAXIS,
    }.items()
)

DELIVERY_HEADLINES = f"""
WITH {DELIVERY_CTES}
SELECT count(*) AS records, count(DISTINCT original_trip_id) AS distinct_trip_ids,
       count(DISTINCT taxi_id) AS taxis,
       count(*) / nullif(count(DISTINCT taxi_id), 0) AS avg_trips_per_taxi,
       count(*) FILTER (missing_data) AS flagged_trips,
       count(*) FILTER ({is_holiday_sql("start_time")}) AS holiday_trips,
       (SELECT count(origin_call)
        FROM (SELECT origin_call FROM raw_trips GROUP BY 1 HAVING count(*) > 50)
       ) AS frequent_callers,
       count(*) FILTER (NOT readable) AS unreadable_polylines,
       count(*) FILTER (readable AND n < 3) AS short_trips,
       min(start_time) AS first_start, max(start_time) AS last_start
FROM records"""

RECORDS_IN_FILE_ORDER = """
SELECT * REPLACE (row_number() OVER (ORDER BY record_no) AS record_no,
                  nullif(call_type, '') AS call_type, nullif(day_type, '') AS day_type,
                  nullif(polyline, '') AS polyline),
       NULL::VARCHAR AS unreadable_line
FROM raw_trips"""

CLEAN_RECORDS = f"""
WITH {DELIVERY_CTES}
SELECT original_trip_id, nullif(call_type, '') AS call_type, origin_call, origin_stand, taxi_id,
       start_epoch, nullif(day_type, '') AS day_type, missing_data, polyline
FROM records WHERE n >= 3"""

_ACCEPTED_CTE = """
accepted AS (
    SELECT *, row_number() OVER (ORDER BY record_no) AS trip_id
    FROM records WHERE readable AND missing_data IS NOT NULL
)"""

ASSIGNED_TRIP_IDS = f"""
WITH {DELIVERY_CTES}, {_ACCEPTED_CTE}
SELECT record_no, trip_id,
       CASE WHEN r.missing_data IS NULL THEN 'missing_data' WHEN NOT r.readable THEN 'polyline'
       END AS refusal
FROM records r LEFT JOIN accepted USING (record_no)"""

LOADED_TRIPS = f"""
WITH {DELIVERY_CTES}, {_ACCEPTED_CTE}
SELECT trip_id, original_trip_id, taxi_id, start_time, day_type, missing_data,
       origin_call AS caller_id, origin_stand AS stand_id, n AS n_fixes,
       (SELECT count(DISTINCT (longitude, latitude)) FROM record_fixes f
        WHERE f.record_no = accepted.record_no) AS n_points,
       end_lon, end_lat
FROM accepted"""

TABLE_SIZES = """
SELECT 'trips' AS table_name, count(*) AS "rows", max(trip_id) AS max_trip_id FROM trips
UNION ALL SELECT 'gps_points', count(*), NULL FROM gps_points
UNION ALL SELECT 'trip_paths', count(*), max(trip_id) FROM trip_paths
UNION ALL SELECT 'origin_calls', count(*), max(trip_id) FROM origin_calls
UNION ALL SELECT 'origin_stands', count(*), max(trip_id) FROM origin_stands"""

MONTHLY_PATHS = """
SELECT (year(start_time) * 100 + month(start_time))::INT AS start_month,
       count(DISTINCT trip_id) AS trips, count(*) AS path_rows,
       min(trip_id) AS min_trip_id, max(trip_id) AS max_trip_id
FROM trip_paths LEFT JOIN trips USING (trip_id) GROUP BY 1"""

SIZES_AFTER_APPEND = f"""
WITH {DELIVERY_CTES}, {_ACCEPTED_CTE}, sizes AS ({TABLE_SIZES}),
batch AS (
    SELECT * REPLACE (trip_id + (SELECT coalesce(max(max_trip_id), 0) FROM sizes) AS trip_id)
    FROM accepted
),
batch_fixes AS (SELECT trip_id, longitude, latitude FROM batch JOIN record_fixes USING (record_no)),
added AS (
    SELECT 'trips' AS table_name, trip_id FROM batch
    UNION ALL SELECT 'trip_paths', trip_id FROM batch_fixes
    UNION ALL SELECT 'origin_calls', trip_id FROM batch WHERE origin_call IS NOT NULL
    UNION ALL SELECT 'origin_stands', trip_id FROM batch WHERE origin_stand IS NOT NULL
    UNION ALL SELECT 'gps_points', NULL FROM (
        SELECT longitude, latitude FROM batch_fixes
        EXCEPT SELECT longitude, latitude FROM gps_points)
)
SELECT s.table_name, "rows" AS rows_before, "rows" + count(a.table_name) AS rows_after,
       greatest(s.max_trip_id, max(trip_id)) AS max_trip_id
FROM sizes s LEFT JOIN added a ON a.table_name = s.table_name
GROUP BY s.table_name, "rows", s.max_trip_id"""

SIZES_AFTER_DELETE = f"""
WITH sizes AS ({TABLE_SIZES}),
stored AS (
    SELECT 'trips' AS name, trip_id, NULL AS point_id FROM trips
    UNION ALL SELECT 'gps_points', NULL, point_id FROM gps_points
    UNION ALL SELECT 'trip_paths', trip_id, point_id FROM trip_paths
    UNION ALL SELECT 'origin_calls', trip_id, NULL FROM origin_calls
    UNION ALL SELECT 'origin_stands', trip_id, NULL FROM origin_stands
),
deleted AS (
    SELECT name FROM stored
    WHERE trip_id IN (SELECT trip_id FROM delete_requests)
       OR point_id IN (SELECT point_id FROM delete_requests)
)
SELECT table_name, "rows" AS rows_before, count(name) AS rows_deleted,
       "rows" - count(name) AS rows_after
FROM sizes LEFT JOIN deleted ON name = table_name GROUP BY table_name, "rows" """

SIZES_AFTER_REPAIR = f"""
WITH {STORE_CTES}, sizes AS ({TABLE_SIZES})
SELECT table_name, "rows" AS rows_before,
       CASE table_name WHEN 'trips' THEN "rows"
            WHEN 'gps_points' THEN (SELECT count(DISTINCT point_id) FROM fixes)
            WHEN 'trip_paths' THEN (SELECT count(*) FROM fixes)
            WHEN 'origin_calls' THEN (SELECT count(caller_id) FROM typed_trips)
            ELSE (SELECT count(stand_id) FROM typed_trips) END AS rows_after
FROM sizes"""

NESTED_TRIPS = f"""
WITH {STORE_CTES},
tracks AS (
    SELECT trip_id, list(longitude ORDER BY idx) AS lons, list(latitude ORDER BY idx) AS lats
    FROM fixes GROUP BY 1
)
SELECT trip_id, original_trip_id, taxi_id, start_time, day_type, missing_data,
       strftime(start_time, '%Y-%m') AS start_month, caller_id, stand_id, call_type,
       coalesce(lons, []) AS longitudes, coalesce(lats, []) AS latitudes
FROM typed_trips LEFT JOIN tracks USING (trip_id)"""

MERGED_PATHS = """
WITH staged AS (SELECT DISTINCT * FROM staged_fixes SEMI JOIN trips USING (trip_id))
SELECT trip_id, idx, longitude, latitude, false AS added
FROM trip_paths SEMI JOIN staged USING (trip_id) LEFT JOIN gps_points USING (point_id)
UNION ALL
SELECT trip_id, idx, longitude, latitude, true
FROM staged ANTI JOIN trip_paths USING (trip_id, idx)"""

_NINE_FIELDS_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * 9) + "$"

_LINES_CTES = f"""
matched AS (
    SELECT *, regexp_full_match(line_text, '{_NINE_FIELDS_PATTERN}') AS nine,
           regexp_extract(line_text, '{_NINE_FIELDS_PATTERN}', {[f"g{n}" for n in range(9)]}) AS m
    FROM trip_csv_lines QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
),
lines AS (
    SELECT line_no, file_name, nine,
           [CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END
            FOR x IN [{", ".join(f"m.g{n}" for n in range(9))}]] AS f
    FROM matched
)"""


def _to_integer_sql(field: str, pattern: str = r"-?[0-9]+(\.0)?") -> str:
    cast_expr = f"try_cast(split_part({field}, '.', 1) AS BIGINT)"
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN {cast_expr} END"


REJECTED_LINES = f"""
WITH {_LINES_CTES}
SELECT line_no, file_name,
       CASE WHEN NOT nine THEN 'fields'
            WHEN {_to_integer_sql("f[1]", "-?[0-9]+")} IS NULL THEN 'trip_id'
            WHEN f[3] != '' AND {_to_integer_sql("f[3]")} IS NULL THEN 'origin_call'
            WHEN f[4] != '' AND {_to_integer_sql("f[4]")} IS NULL THEN 'origin_stand'
            WHEN {_to_integer_sql("f[5]", "-?[0-9]+")} IS NULL THEN 'taxi_id'
            WHEN {_to_integer_sql("f[6]", "-?[0-9]+")} IS NULL THEN 'timestamp'
            WHEN length(f[7]) != 1 THEN 'day_type'
            WHEN lower(f[8]) NOT IN ('true', 'false') THEN 'missing_data'
            WHEN NOT {is_well_formed_sql("f[9]")} THEN 'polyline' END AS problem
FROM lines WHERE problem IS NOT NULL"""

STAGED_LINES = f"""
WITH {_LINES_CTES}
SELECT line_no, {_to_integer_sql("f[1]")} AS original_trip_id, nullif(left(f[2], 1), '') AS call_type,
       {_to_integer_sql("f[3]")} AS origin_call, {_to_integer_sql("f[4]")} AS origin_stand,
       {_to_integer_sql("f[5]")} AS taxi_id, {_to_integer_sql("f[6]")} AS start_epoch,
       nullif(left(f[7], 1), '') AS day_type,
       CASE lower(trim(f[8], ' ')) WHEN 'true' THEN true WHEN 'false' THEN false
       END AS missing_data,
       CASE WHEN {is_well_formed_sql("f[9]")} THEN f[9] ELSE '[]' END AS polyline
FROM lines WHERE nine"""

REBUILT_FIXES = rf"""
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY line_no) AS trip_id,
           regexp_extract_all(polyline, '\[([^\[\]]+,[^\[\]]+)\]', 1) AS pairs
    FROM ({STAGED_LINES})
    WHERE original_trip_id IS NOT NULL AND taxi_id IS NOT NULL AND start_epoch IS NOT NULL
),
rounded AS (
    SELECT trip_id, idx::INT AS idx, original_trip_id, taxi_id,
           split_part(pair, ',', 1)::DECIMAL(10, 7) AS longitude,
           split_part(pair, ',', 2)::DECIMAL(10, 7) AS latitude
    FROM (SELECT * EXCLUDE (pairs, polyline),
                 unnest(range(len(pairs))) AS idx, unnest(pairs) AS pair
          FROM numbered)
)
SELECT *, count(*) OVER (PARTITION BY longitude, latitude) AS point_uses FROM rounded"""

_LOCAL_TIME_TEMPLATE = "timezone('Europe/Lisbon', timezone('UTC', {}))"

DAILY_FLEET_REPORT = f"""
WITH {STORE_CTES},
local AS (
    SELECT *, 15 * greatest(n_fixes - 1, 0) AS seconds, {_LOCAL_TIME_TEMPLATE.format("start_time")} AS began,
           {_LOCAL_TIME_TEMPLATE.format("start_time + to_seconds(seconds)")} AS ended
    FROM typed_trips JOIN ends USING (trip_id)
)
SELECT began::DATE AS local_date,
       CASE call_type WHEN 'A' THEN 'Call' WHEN 'B' THEN 'Stand' ELSE 'Street' END AS call_type,
       count(*) AS trips, count(DISTINCT taxi_id) AS taxis,
       count(*) FILTER (hour(began) // 6 = 0) AS starts_00_06,
       count(*) FILTER (hour(began) // 6 = 1) AS starts_06_12,
       count(*) FILTER (hour(began) // 6 = 2) AS starts_12_18,
       count(*) FILTER (hour(began) // 6 = 3) AS starts_18_24,
       sum(seconds)::BIGINT AS trip_s,
       count(*) FILTER (began::DATE != ended::DATE) AS midnight_crossers,
       coalesce(sum({END_TO_END_M}), 0) / 1000 AS total_km
FROM local GROUP BY 1, 2"""

AMENDED_TRIP_SUMMARIES = f"""
WITH before AS (
    SELECT trip_id, idx, latitude, longitude FROM trip_paths JOIN gps_points USING (point_id)
), after AS (
    FROM (FROM before UNION (FROM staged_fixes ANTI JOIN trip_paths USING (trip_id, idx)))
    ANTI JOIN (FROM gps_points SEMI JOIN delete_requests USING (point_id))
    USING (latitude, longitude)
), differences AS (
    (FROM before EXCEPT FROM after) UNION (FROM after EXCEPT FROM before)
), stepped AS (
    SELECT *, lag(longitude) OVER w AS from_lon, lag(latitude) OVER w AS from_lat
    FROM after WINDOW w AS (PARTITION BY trip_id ORDER BY idx)
), figures AS (
    SELECT trip_id, count(*) AS n, 15 * (max(idx)::BIGINT - min(idx)) AS duration_s,
           min_by(longitude, idx) AS start_lon, min_by(latitude, idx) AS start_lat,
           max_by(longitude, idx) AS end_lon, max_by(latitude, idx) AS end_lat,
           coalesce(sum({haversine_sql("from_lon", "from_lat", "longitude", "latitude")}), 0) AS route_m
    FROM stepped GROUP BY trip_id
)
SELECT trip_id, taxi_id, coalesce(n, 0) AS n_fixes, duration_s, {END_TO_END_M} AS distance_m,
       route_m, trip_id IN (SELECT trip_id FROM differences) AS changed
FROM trips ANTI JOIN delete_requests USING (trip_id) LEFT JOIN figures USING (trip_id)"""

DELIVERY_DRIFT = f"""
WITH {DELIVERY_CTES}, {STORE_CTES},
stored_steps AS (
    SELECT *, lag(longitude) OVER w AS last_lon, lag(latitude) OVER w AS last_lat
    FROM fixes WINDOW w AS (PARTITION BY trip_id ORDER BY idx)
),
stored_tracks AS (
    SELECT trip_id, count(*) AS n,
           arg_min(longitude, idx) AS start_lon, arg_min(latitude, idx) AS start_lat,
           arg_max(longitude, idx) AS end_lon, arg_max(latitude, idx) AS end_lat,
           coalesce(sum({haversine_sql("last_lon", "last_lat", "longitude", "latitude")} ORDER BY idx), 0)
           AS route_m
    FROM stored_steps GROUP BY trip_id
),
both_sides AS (
    SELECT true AS old, call_type, epoch(start_time::TIME) AS start_second,
           coalesce(n, 0)::DOUBLE AS n_fixes, round({END_TO_END_M}) AS distance_m,
           round(route_m) AS route_m
    FROM typed_trips LEFT JOIN stored_tracks USING (trip_id)
    UNION ALL
    SELECT false, if(origin_call IS NULL, if(origin_stand IS NULL, 'C', 'B'), 'A'),
           epoch(start_time::TIME), n, round({END_TO_END_M}), round(route_m)
    FROM records LEFT JOIN routes USING (record_no)
),
listed AS (
    SELECT old, unnest([call_type, 'all']) AS call_type, measure, value
    FROM both_sides UNPIVOT (value FOR measure IN (start_second, n_fixes, distance_m, route_m))
),
shares AS (
    SELECT *, sum(old::INT) OVER below / sum(old::INT) OVER whole
              - sum(1 - old::INT) OVER below / sum(1 - old::INT) OVER whole AS gap
    FROM listed WINDOW whole AS (PARTITION BY call_type, measure),
                       below AS (PARTITION BY call_type, measure ORDER BY value)
)
SELECT call_type, measure, count(*) FILTER (old) AS stored_trips,
       count(*) FILTER (NOT old) AS delivered_trips, avg(value) FILTER (old) AS stored_mean,
       avg(value) FILTER (NOT old) AS delivered_mean, max(abs(gap)) AS ks,
       ks > 1.63 * sqrt(1 / stored_trips + 1 / delivered_trips) AS drifted
FROM shares GROUP BY call_type, measure HAVING stored_trips > 0 AND delivered_trips > 0"""


def _flow_level_sql(level_no: int, period: str, cells_per_degree: int) -> str:
    """Build a CTE that regroups the previous level's unassigned trips and flags `safe` groups."""
    return f"""
level_{level_no} AS (
    SELECT *, count(*) OVER flow >= 5 AND count(DISTINCT taxi_id) OVER flow >= 3
              AND count(DISTINCT coalesce(origin_call::VARCHAR, 'trip ' || record_no))
              OVER flow >= 3 AS safe
    FROM (SELECT *, {level_no} AS level_no,
                 date_trunc('{period}', start_time)::DATE AS period_start,
                 floor(start_lon * {cells_per_degree}) AS origin_x, floor(start_lat * {cells_per_degree}) AS origin_y,
                 floor(end_lon * {cells_per_degree}) AS dest_x, floor(end_lat * {cells_per_degree}) AS dest_y
          FROM latest SEMI JOIN (FROM level_{level_no - 1} WHERE NOT safe) USING (record_no))
    WINDOW flow AS (PARTITION BY period_start, origin_x, origin_y, dest_x, dest_y)
)"""


TRIP_FLOWS = f"""
WITH {DELIVERY_CTES},
latest AS (
    SELECT * EXCLUDE (polyline, track) FROM records
    QUALIFY record_no = max(record_no) OVER (PARTITION BY original_trip_id) AND n >= 3
),
level_0 AS (SELECT record_no, false AS safe FROM latest),
{_flow_level_sql(1, "day", 256)}, {_flow_level_sql(2, "month", 128)},
{_flow_level_sql(3, "quarter", 64)}, {_flow_level_sql(4, "year", 32)}
SELECT level_no, period_start, origin_x::INT AS origin_x, origin_y::INT AS origin_y,
       dest_x::INT AS dest_x, dest_y::INT AS dest_y, count(*) AS trips,
       sum(duration_s)::BIGINT AS trip_s
FROM (FROM level_1 UNION ALL FROM level_2 UNION ALL FROM level_3 UNION ALL FROM level_4)
WHERE safe GROUP BY ALL"""
