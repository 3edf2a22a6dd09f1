"""DuckDB reference queries that define the expected output of the analyses in tests."""

from cabtrace.functions.sql import (
    BAND_PERCENTAGES,
    DELIVERY_CTES,
    END_TO_END_M,
    FROM_CENTRE_M,
    STORE_CTES,
    LANDMARKS_CTE,
    row_distance_sql,
    proximity_join_sql,
    haversine_sql,
    is_holiday_sql,
    utc_time_sql,
)
from cabtrace.schemas import RECORD_FIELDS, SCHEMAS, STORE_KEYS

TIME_BAND_SHARES = f"""
SELECT taxi_id, count(*) AS trips, {BAND_PERCENTAGES} FROM trips GROUP BY 1"""

POINTS_PER_TRIP = f"WITH {STORE_CTES} SELECT trip_id, n_fixes FROM bounds"

IDLE_GAPS = f"""
WITH {STORE_CTES}
SELECT trip_id, taxi_id, next_trip_id, {utc_time_sql("ended")} AS end_time, {utc_time_sql("next")} AS next_start,
       next - ended AS gap_s
FROM gaps"""

_BUSY_SECONDS = """
busy AS (SELECT trip_id, taxi_id, unnest(range(began, ended)) AS moment FROM spans)"""

TAXI_DAILY_UTILISATION = f"""
WITH {STORE_CTES}, {_BUSY_SECONDS},
days AS (
    SELECT taxi_id, {utc_time_sql("moment")}::DATE AS work_date, count(DISTINCT trip_id) AS trips,
           count(DISTINCT moment) AS busy_s
    FROM busy GROUP BY 1, 2
)
SELECT *, (SELECT sum(busy_s) FROM days e
           WHERE e.taxi_id = d.taxi_id AND d.work_date - e.work_date BETWEEN 0 AND 6
          )::BIGINT AS busy_7d_s
FROM days d"""

TAXI_SHIFTS = f"""
WITH {STORE_CTES},
marked AS (
    SELECT *, coalesce(ended, began) AS done,
           coalesce(began - max(done) OVER (PARTITION BY taxi_id ORDER BY began, trip_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 14400, true) AS opens
    FROM spans
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY taxi_id ORDER BY began, trip_id) AS shift
    FROM marked
)
SELECT taxi_id, shift::BIGINT AS shift_no, {utc_time_sql("min(began)")} AS shift_start,
       {utc_time_sql("max(done)")} AS shift_end, count(*) AS trips, sum(done - began)::BIGINT AS trip_s
FROM numbered GROUP BY 1, 2"""

FLEET_CONCURRENCY = f"""
WITH {STORE_CTES}, {_BUSY_SECONDS},
counted AS (SELECT *, count(*) OVER (PARTITION BY moment) AS under_way FROM busy)
SELECT date_trunc('hour', {utc_time_sql("moment")}) AS hour_start, count(DISTINCT trip_id) AS trips,
       max(under_way) AS peak_trips, {utc_time_sql("min([-under_way, moment])[2]")} AS peak_at
FROM counted GROUP BY 1"""

FLEET_SNAPSHOTS = f"""
WITH {STORE_CTES},
offered AS (
    SELECT *, (floor(fix_epoch / 3600)::BIGINT + unnest(range(3))) * 3600 AS shot FROM fixes
)
SELECT taxi_id, {utc_time_sql("shot")} AS snapshot_time, trip_id, longitude, latitude,
       shot - fix_epoch AS age_s
FROM offered WHERE age_s BETWEEN 0 AND 7199
QUALIFY row_number() OVER (PARTITION BY taxi_id, shot ORDER BY fix_epoch DESC, trip_id DESC) = 1"""

EMPTY_RUNNING = f"""
WITH {DELIVERY_CTES},
linked AS (
    SELECT *, lead(start_lon) OVER w AS next_lon, lead(start_lat) OVER w AS next_lat,
           lead(start_epoch) OVER w - start_epoch - duration_s BETWEEN 0 AND 3600 AS transfer
    FROM records WHERE n > 0 WINDOW w AS (PARTITION BY taxi_id ORDER BY start_epoch, record_no)
)
SELECT taxi_id, count(*) FILTER (transfer) AS transfers,
       coalesce(sum({haversine_sql("end_lon", "end_lat", "next_lon", "next_lat")}) FILTER (transfer), 0)
           / 1000 AS empty_km,
       sum({END_TO_END_M}) / 1000 AS hired_km
FROM linked GROUP BY 1"""

SHARED_TAXI_IDS = f"""
WITH {DELIVERY_CTES},
linked AS (
    SELECT *, lead(start_lon) OVER w AS next_lon, lead(start_lat) OVER w AS next_lat,
           lead(start_epoch) OVER w - start_epoch AS elapsed
    FROM records WHERE n > 0 WINDOW w AS (PARTITION BY taxi_id ORDER BY start_epoch, record_no)
)
SELECT taxi_id, count(*) AS trips, count(*) FILTER (elapsed < duration_s) AS overlapping,
       count(*) FILTER ({haversine_sql("start_lon", "start_lat", "next_lon", "next_lat")}
                        > 50 * (elapsed + 15)) AS conflicts,
       conflicts / count(*) AS conflict_share
FROM linked GROUP BY 1"""

FIXES_IN_BOX = f"""
WITH {STORE_CTES}
SELECT trip_id, idx, taxi_id, longitude, latitude FROM fixes
WHERE longitude BETWEEN -8.63061 AND -8.62761 AND latitude BETWEEN 41.15694 AND 41.15894"""

FIXES_IN_RADIUS = f"""
WITH {STORE_CTES}
SELECT trip_id, idx, taxi_id, fix_time, {FROM_CENTRE_M} AS distance_m
FROM fixes WHERE distance_m <= 100"""

TRIPS_IN_PERIOD = "SELECT * FROM trips WHERE strftime(start_time, '%Y-%m') = '2022-12'"

STORED_FIXES = f"""
WITH {STORE_CTES}
SELECT trip_id, idx, taxi_id, fix_time, longitude, latitude FROM fixes"""

FIXES_IN_PERIOD = f"{STORED_FIXES} WHERE strftime(start_time, '%Y-%m') = '2022-12'"

TRIPS_WITH_ORIGINS = f"WITH {STORE_CTES} SELECT * EXCLUDE (call_type) FROM typed_trips"

PATH_BOUNDS = """
SELECT trip_id, count(*) AS n_fixes, min(idx) AS first_idx, max(idx) AS last_idx,
       first(point_id ORDER BY idx) AS first_point, last(point_id ORDER BY idx) AS last_point
FROM trip_paths GROUP BY 1"""

TRIP_ENDPOINTS = f"WITH {STORE_CTES} SELECT * FROM ends"

_RULES = [
    *(
        (
            table,
            "not_null",
            f"count(*) FILTER ({' IS NULL OR '.join(SCHEMAS[table].names)} IS NULL)",
        )
        for table in STORE_KEYS
    ),
    *(
        (table, "primary_key", f"count(*) - count(DISTINCT row({', '.join(key)}))")
        for table, key in STORE_KEYS.items()
    ),
    (
        "gps_points",
        "unique_coordinate",
        "count(*) - count(DISTINCT row(latitude, longitude))",
    ),
    *(
        (
            table,
            "trip_exists",
            "count(*) - count(*) FILTER (trip_id IN (SELECT trip_id FROM trips))",
        )
        for table in ("trip_paths", "origin_calls", "origin_stands")
    ),
    (
        "trip_paths",
        "point_exists",
        "count(*) - count(*) FILTER (point_id IN (SELECT point_id FROM gps_points))",
    ),
]

CONSTRAINT_VIOLATIONS = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule_name, count(*) AS rows_checked,"
    f" {violations} AS violations FROM {table}"
    for table, rule, violations in _RULES
)

DATASET_EXTENT = """
SELECT min(start_time) AS first_start, max(start_time) AS last_start,
       min(trip_id) AS min_trip_id, max(trip_id) AS max_trip_id
FROM trips"""

ID_RANGE_PROGRESS = f"""
WITH {STORE_CTES},
placed AS (
    SELECT *, min(trip_id) OVER () AS lowest,
           lowest + (trip_id - lowest) // 10000 * 10000 AS range_lo
    FROM trips JOIN bounds USING (trip_id)
)
SELECT range_lo, range_lo + 9999 AS range_hi,
       count(*) AS trips, count(*) FILTER (n_fixes = 0) AS trips_without_path,
       sum(n_fixes)::BIGINT AS path_rows, min(start_time) AS first_start,
       max(start_time) AS last_start, max(trip_id) AS max_trip_id
FROM placed GROUP BY 1, 2"""

LANDMARK_VISITS = f"""
WITH {STORE_CTES}, {LANDMARKS_CTE},
near AS (
    SELECT landmark_id, trip_id, taxi_id, idx,
           idx - row_number() OVER (PARTITION BY landmark_id, trip_id ORDER BY idx) AS run
    FROM fixes f JOIN watched w ON {row_distance_sql("f", "w")} <= radius_m
),
visits AS (
    SELECT landmark_id, trip_id, taxi_id, run, count(*) AS n, max(idx) - min(idx) AS span
    FROM near GROUP BY ALL
)
SELECT landmark_id, coalesce(sum(n), 0)::BIGINT AS fixes, count(run) AS visits,
       count(DISTINCT trip_id) AS trips, count(DISTINCT taxi_id) AS taxis,
       15 * max(span)::BIGINT AS longest_visit_s
FROM watched LEFT JOIN visits USING (landmark_id) GROUP BY 1"""

NEAREST_LANDMARK = f"""
WITH {DELIVERY_CTES}, {LANDMARKS_CTE}
SELECT record_no, landmark_id, landmark_name,
       {haversine_sql("end_lon", "end_lat", "longitude", "latitude")} AS distance_m
FROM records LEFT JOIN watched ON true WHERE n > 0
QUALIFY row_number() OVER (PARTITION BY record_no ORDER BY distance_m, landmark_id) = 1"""

STAND_PROFILE = f"""
WITH {DELIVERY_CTES},
starts AS (
    SELECT origin_stand AS stand_id, taxi_id, start_lon, start_lat, hour(start_time) AS start_hour,
           count(*) OVER (PARTITION BY origin_stand, hour(start_time)) AS in_hour,
           median(start_lon) OVER stand AS longitude, median(start_lat) OVER stand AS latitude
    FROM records WHERE origin_stand IS NOT NULL WINDOW stand AS (PARTITION BY origin_stand)
)
SELECT stand_id, count(*) AS trips, count(DISTINCT taxi_id) AS taxis,
       first(start_hour ORDER BY in_hour DESC, start_hour)::INT AS peak_hour, longitude, latitude,
       count(*) FILTER ({haversine_sql("longitude", "latitude", "start_lon", "start_lat")} > 100)
           AS far_starts
FROM starts GROUP BY stand_id, longitude, latitude"""

PICKUP_HOTSPOTS = f"""
WITH RECURSIVE {DELIVERY_CTES},
pickups AS (SELECT * FROM record_fixes WHERE idx = 0),
near AS (
    SELECT a.record_no AS a, b.record_no AS b FROM pickups a JOIN pickups b
    ON b.latitude BETWEEN a.latitude - 0.001 AND a.latitude + 0.001 AND {row_distance_sql("a", "b")} <= 100
),
dense AS (
    SELECT a FROM near GROUP BY a
    HAVING count(*) >= 5 AND count(*) * 500 >= (SELECT count(*) FROM pickups)
),
links AS (SELECT * FROM near WHERE a IN (FROM dense) AND b IN (FROM dense)),
reach(label, node) AS (
    SELECT a, a FROM links GROUP BY a HAVING a = min(b)
    UNION SELECT label, b FROM reach JOIN links ON a = node
)
SELECT hotspot_id, count(*) AS pickups, count(DISTINCT taxi_id) AS taxis,
       avg(longitude) AS longitude, avg(latitude) AS latitude
FROM (SELECT node AS record_no, min(label) AS hotspot_id FROM reach GROUP BY 1)
JOIN pickups USING (record_no) GROUP BY 1"""

CLOSE_TRIPS = f"""
WITH {STORE_CTES}
SELECT a.trip_id AS trip_a, b.trip_id AS trip_b, a.taxi_id AS taxi_a, b.taxi_id AS taxi_b,
       count(*) AS meetings, min(least(a.fix_time, b.fix_time)) AS first_met,
       max(greatest(a.fix_time, b.fix_time)) AS last_met, min({row_distance_sql("a", "b")}) AS closest_m
FROM {proximity_join_sql("fixes", 5, 5)} WHERE a.trip_id < b.trip_id GROUP BY 1, 2, 3, 4"""

ENCOUNTER_GROUPS = f"""
WITH RECURSIVE {STORE_CTES},
met AS (
    SELECT DISTINCT least(a.fix_time, b.fix_time)::DATE AS meet_date, a.taxi_id, b.taxi_id AS other
    FROM {proximity_join_sql("fixes", 5, 5)}
),
reach AS (
    FROM met UNION
    SELECT r.meet_date, r.taxi_id, m.other
    FROM reach r JOIN met m ON m.meet_date = r.meet_date AND m.taxi_id = r.other
)
SELECT meet_date, taxi_id, min(other) AS group_id, count(*) AS group_size,
       count(met.other) AS partners
FROM reach LEFT JOIN met USING (meet_date, taxi_id, other) GROUP BY 1, 2"""

CONVOY_TRIPS = f"""
WITH {STORE_CTES},
accompanied AS (
    SELECT DISTINCT a.trip_id AS trip_a, b.trip_id AS trip_b, a.taxi_id AS taxi_a,
           b.taxi_id AS taxi_b, a.idx, a.longitude, a.latitude
    FROM {proximity_join_sql("fixes", 15, 30)} WHERE a.trip_id < b.trip_id
),
stretches AS (
    SELECT trip_a, trip_b, taxi_a, taxi_b, run, count(*) AS n,
           min(idx) AS first_idx, max(idx) AS last_idx,
           arg_min(longitude, idx) AS start_lon, arg_min(latitude, idx) AS start_lat,
           arg_max(longitude, idx) AS end_lon, arg_max(latitude, idx) AS end_lat
    FROM (SELECT *, idx - row_number() OVER (PARTITION BY trip_a, trip_b ORDER BY idx) AS run
          FROM accompanied)
    GROUP BY ALL
)
SELECT trip_a, trip_b, first_idx, last_idx, taxi_a, taxi_b
FROM stretches WHERE n >= 8 AND {END_TO_END_M} >= 500"""

COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, {position} AS column_no,"
    f" '{SCHEMAS['raw_trips'][name].dataType.simpleString()}' AS data_type,"
    f" count({name}) AS non_null_count, count(*) - count({name}) AS null_count FROM raw_trips"
    for position, name in enumerate(RECORD_FIELDS, start=1)
)

CALL_TYPE_COUNTS = """
SELECT call_type, count(*) AS trips, count(origin_call) AS with_caller,
       count(origin_stand) FILTER (origin_call IS NULL) AS with_stand_only,
       count(*) - count(coalesce(origin_call, origin_stand)) AS with_neither
FROM raw_trips GROUP BY 1"""

DAY_TYPE_COUNTS = "SELECT day_type, count(*) AS trips FROM raw_trips GROUP BY 1"

HOLIDAY_COUNTS = f"""
SELECT {is_holiday_sql(utc_time_sql("start_epoch"))} AS is_holiday, count(*) AS trips
FROM raw_trips GROUP BY 1"""

FREQUENT_CALLERS = """
SELECT origin_call AS caller_id, count(origin_call) AS trips
FROM raw_trips GROUP BY 1 HAVING count(origin_call) > 50"""

TRIP_ID_UNIQUENESS = """
SELECT count(*) AS records, count(DISTINCT original_trip_id) AS distinct_trip_ids FROM raw_trips"""

REPEATED_TRIP_IDS = f"""
SELECT original_trip_id, count(*) AS records,
       count(DISTINCT row({", ".join(RECORD_FIELDS)})) AS versions,
       min(record_no) AS first_record_no, max(record_no) AS last_record_no
FROM raw_trips GROUP BY 1 HAVING count(*) > 1"""

MISSING_DATA_TRIPS = "SELECT * EXCLUDE (missing_data) FROM raw_trips WHERE missing_data"

FIRST_MISSING_TRAJECTORY = f"""
WITH {DELIVERY_CTES}
SELECT record_no, idx, longitude, latitude FROM record_fixes
WHERE record_no = (SELECT min(record_no) FROM raw_trips WHERE missing_data)"""

PREVIEW_TRIPS = f"""
WITH {DELIVERY_CTES}
SELECT record_no, original_trip_id, call_type, taxi_id, start_time,
       CASE WHEN readable THEN {utc_time_sql("start_epoch + 15 * n")} END AS end_time,
       CASE WHEN readable THEN n END AS n_fixes
FROM records ORDER BY record_no LIMIT 10"""

START_TIME_DENSITY = """
WITH fit AS (
    SELECT stddev_samp(start_epoch) * pow(count(*), -0.2) AS h,
           min(start_epoch) - 3 * h AS lowest, max(start_epoch) + 3 * h AS highest
    FROM raw_trips HAVING count(DISTINCT start_epoch) > 1
),
grid AS (
    SELECT i::INT AS grid_no, lowest + (highest - lowest) * i / 199 AS at_epoch, h
    FROM fit, range(200) r(i)
)
SELECT grid_no, at_epoch,
       86400 * avg(exp(-pow((at_epoch - start_epoch) / h, 2) / 2) / (h * sqrt(2 * pi())))
           AS density_per_day
FROM grid, raw_trips GROUP BY 1, 2"""

LATE_RECORD_AUDIT = f"""
SELECT {utc_time_sql("start_epoch")}::DATE AS start_date, count(*) AS records,
       count(*) FILTER (late > 3600) AS late_over_hour,
       count(*) FILTER (late > 86400) AS late_over_day, max(late) AS max_late_s
FROM (SELECT start_epoch, max(start_epoch) OVER (ORDER BY record_no) - start_epoch AS late
      FROM raw_trips)
GROUP BY 1"""

LOCAL_CALENDAR = f"""
SELECT record_no, timezone('Europe/Lisbon', to_timestamp(start_epoch)) AS local_start,
       local_start::DATE AS local_date, (hour(local_start) // 6)::INT AS time_band,
       {is_holiday_sql("local_start")} AS is_holiday,
       (epoch(local_start) - start_epoch)::INT AS utc_offset_s,
       floor(start_epoch / 15)::BIGINT AS start_bucket
FROM raw_trips"""

DEMAND_CUBE = f"""
WITH {STORE_CTES}
SELECT start_month, start_weekday, label AS call_type, count(*) AS trips,
       count(*) FILTER (missing_data) AS flagged_trips, count(DISTINCT taxi_id) AS taxis
FROM typed_trips,
     unnest([strftime(start_time, '%Y-%m'), 'all']) m(start_month),
     unnest([isodow(start_time)::VARCHAR, 'all']) w(start_weekday),
     unnest([call_type, 'all']) c(label)
GROUP BY 1, 2, 3"""

CALLER_RETENTION = f"""
WITH calls AS (
    SELECT caller_id, start_time FROM trips JOIN origin_calls USING (trip_id)
    UNION ALL SELECT origin_call, {utc_time_sql("start_epoch")} FROM raw_trips WHERE origin_call IS NOT NULL
),
callers AS (
    SELECT caller_id, min(start_time) AS joined, strftime(joined, '%Y-%m') AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM calls GROUP BY 1
)
SELECT cohort_month, date_diff('month', joined, start_time)::INT AS months_later, count(*) AS calls,
       count(DISTINCT caller_id) AS active_callers, cohort_size,
       active_callers / cohort_size AS retention
FROM calls JOIN callers USING (caller_id) GROUP BY 1, 2, cohort_size"""

VALID_TRIPS = f"""
WITH {DELIVERY_CTES}
SELECT * FROM raw_trips WHERE record_no IN (SELECT record_no FROM records WHERE n >= 3)"""

PARSED_POLYLINES = f"""
WITH {DELIVERY_CTES}
SELECT record_no, n AS n_fixes, start_lon, start_lat, end_lon, end_lat,
       [fix[1] FOR fix IN track] AS longitudes, [fix[2] FOR fix IN track] AS latitudes
FROM records"""

DELIVERED_FIXES = f"""
WITH {DELIVERY_CTES}
SELECT record_no, idx, taxi_id, {utc_time_sql("fix_epoch")} AS fix_time, longitude, latitude
FROM record_fixes"""

ROUNDED_FIXES = f"""
WITH {DELIVERY_CTES}
SELECT record_no, idx, longitude::VARCHAR::DECIMAL(10, 7) AS longitude,
       latitude::VARCHAR::DECIMAL(10, 7) AS latitude
FROM record_fixes"""

TRIP_METRICS = f"""
WITH {DELIVERY_CTES}
SELECT record_no, n AS n_fixes, duration_s, start_time,
       {utc_time_sql("start_epoch + duration_s")} AS end_time, {END_TO_END_M} AS distance_m, route_m
FROM records LEFT JOIN routes USING (record_no)"""

_SPIKES = f"""
spikes AS (
    SELECT b.record_no, b.idx
    FROM steps a JOIN steps b ON b.record_no = a.record_no AND b.idx = a.idx + 1
    WHERE a.step_m > 750 AND b.step_m > 750
      AND {haversine_sql("a.longitude", "a.latitude", "b.next_lon", "b.next_lat")} <= 750
),
kept AS (
    SELECT *, lead(longitude) OVER w AS next_lon, lead(latitude) OVER w AS next_lat
    FROM record_fixes ANTI JOIN spikes USING (record_no, idx)
    WINDOW w AS (PARTITION BY record_no ORDER BY idx)
)"""

HOLES_BY_FLAG = f"""
WITH {DELIVERY_CTES}, {_SPIKES},
holes AS (
    SELECT record_no, {haversine_sql("longitude", "latitude", "next_lon", "next_lat")} AS hole_m
    FROM kept WHERE hole_m > 500 AND hole_m <= 20000
)
SELECT missing_data, count(DISTINCT record_no) AS trips,
       count(DISTINCT holes.record_no) AS trips_with_hole, count(hole_m) AS holes,
       max(hole_m) AS longest_hole_m
FROM records LEFT JOIN holes USING (record_no) WHERE n > 0 GROUP BY 1"""

GPS_SPIKES = f"""
WITH {DELIVERY_CTES}, {_SPIKES}
SELECT record_no, n AS n_fixes, coalesce(places, []) AS spike_idx, route_m AS raw_m, clean_m
FROM records JOIN routes USING (record_no)
JOIN (SELECT record_no,
             coalesce(sum({haversine_sql("longitude", "latitude", "next_lon", "next_lat")}), 0) AS clean_m
      FROM kept GROUP BY 1) USING (record_no)
LEFT JOIN (SELECT record_no, list(idx ORDER BY idx) AS places FROM spikes GROUP BY 1)
    USING (record_no)"""

GAP_FILLS = f"""
WITH {DELIVERY_CTES}
SELECT record_no, idx AS after_idx, i::INT AS fill_no,
       longitude + (next_lon - longitude) * (i / k) AS longitude,
       latitude + (next_lat - latitude) * (i / k) AS latitude
FROM (SELECT steps.*, ceil(step_m / 250)::BIGINT AS k, unnest(range(1, k)) AS i
      FROM steps JOIN records USING (record_no)
      WHERE missing_data AND step_m > 500 AND step_m <= 20000)"""

TRIP_STOPS = f"""
WITH {DELIVERY_CTES},
stops AS (
    SELECT record_no, min(idx) AS first_idx, max(idx) + 1 AS last_idx
    FROM (SELECT *, idx - row_number() OVER (PARTITION BY record_no ORDER BY idx) AS run
          FROM steps WHERE step_m < 15)
    GROUP BY record_no, run HAVING count(*) >= 4
)
SELECT record_no, first_idx, last_idx, {utc_time_sql("min(fix_epoch)")} AS stop_start,
       max(fix_epoch) - min(fix_epoch) AS stop_s,
       avg(longitude) AS longitude, avg(latitude) AS latitude
FROM stops JOIN record_fixes USING (record_no)
WHERE idx BETWEEN first_idx AND last_idx GROUP BY 1, 2, 3"""

SPEED_MAP = f"""
WITH {DELIVERY_CTES}
SELECT floor(longitude * 256)::INT AS cell_x, floor(latitude * 256)::INT AS cell_y,
       (hour({utc_time_sql("fix_epoch")}) // 6)::INT AS time_band, count(*) AS n_steps,
       count(DISTINCT record_no) AS trips, avg(step_m / 15 * 3.6) AS avg_kmh,
       median(step_m / 15 * 3.6) AS median_kmh
FROM steps WHERE step_m <= 750 GROUP BY 1, 2, 3"""

_CELL_ENTRIES = """
entries AS (
    SELECT record_no, taxi_id, idx,
           floor(longitude * 256)::INT AS x, floor(latitude * 256)::INT AS y
    FROM record_fixes
    QUALIFY [x, y] IS DISTINCT FROM lag([x, y]) OVER (PARTITION BY record_no ORDER BY idx)
)"""

FREQUENT_CORRIDORS = f"""
WITH {DELIVERY_CTES}, {_CELL_ENTRIES},
stretches AS (
    SELECT record_no, taxi_id, string_agg(x || ':' || y, '>') OVER ahead AS corridor FROM entries
    WINDOW ahead AS (PARTITION BY record_no ORDER BY idx ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY count(*) OVER ahead = 4
)
SELECT corridor, count(DISTINCT record_no) AS trips, count(DISTINCT taxi_id) AS taxis
FROM stretches GROUP BY 1
HAVING count(DISTINCT record_no) >= greatest(2, (SELECT count(*) FROM raw_trips) / 200)"""

_JOURNEYS = """
journeys AS (
    SELECT record_no, taxi_id, duration_s,
           floor(start_lon * 64)::INT AS origin_x, floor(start_lat * 64)::INT AS origin_y,
           floor(end_lon * 64)::INT AS dest_x, floor(end_lat * 64)::INT AS dest_y
    FROM records WHERE n >= 3
)"""

OD_MATRIX = f"""
WITH {DELIVERY_CTES}, {_JOURNEYS}
SELECT origin_x, origin_y, dest_x, dest_y, count(*) AS trips, median(duration_s) AS median_s,
       count(*) / sum(count(*)) OVER (PARTITION BY origin_x, origin_y) AS origin_share
FROM journeys GROUP BY 1, 2, 3, 4"""

DETOUR_TRIPS = f"""
WITH {DELIVERY_CTES}, {_JOURNEYS}
SELECT record_no, taxi_id, count(*) OVER flow AS peers, route_m,
       median(route_m) OVER flow AS usual_m
FROM journeys JOIN routes USING (record_no)
WINDOW flow AS (PARTITION BY origin_x, origin_y, dest_x, dest_y)
QUALIFY peers >= 5 AND route_m > 2 * usual_m"""

TRAVEL_TIMES = f"""
WITH RECURSIVE {DELIVERY_CTES}, {_CELL_ENTRIES},
links AS (
    SELECT x, y, to_x, to_y, avg(seconds) AS cost
    FROM (SELECT x, y, lead(x) OVER w AS to_x, lead(y) OVER w AS to_y,
                 15 * (lead(idx) OVER w - idx) AS seconds
          FROM entries WINDOW w AS (PARTITION BY record_no ORDER BY idx))
    WHERE abs(to_x - x) <= 1 AND abs(to_y - y) <= 1 GROUP BY ALL HAVING count(*) >= 3
),
best(cell_x, cell_y, travel_s) USING KEY (cell_x, cell_y) AS (
    SELECT floor(-8.62911 * 256)::INT, floor(41.15794 * 256)::INT, 0::DOUBLE
    UNION ALL
    SELECT to_x, to_y, min(b.travel_s + cost)
    FROM best b JOIN links ON x = b.cell_x AND y = b.cell_y
    LEFT JOIN recurring.best known ON known.cell_x = to_x AND known.cell_y = to_y
    WHERE known.travel_s IS NULL OR b.travel_s + cost < known.travel_s GROUP BY 1, 2
)
SELECT * FROM best"""

MOST_SIMILAR_TRIPS = f"""
WITH {DELIVERY_CTES},
pairs AS (
    SELECT a.record_no, a.idx, b.record_no AS example_record_no, b.idx AS example_idx,
           {row_distance_sql("a", "b")} AS metres
    FROM record_fixes a JOIN record_fixes b ON a.record_no != b.record_no
    WHERE b.record_no = (SELECT min(record_no) FROM records WHERE n >= 20)
),
distances AS (
    SELECT record_no, example_record_no, round(max(nearest))::BIGINT AS hausdorff_m
    FROM (SELECT record_no, example_record_no, min(metres) AS nearest FROM pairs
          GROUP BY record_no, example_record_no, GROUPING SETS (idx, example_idx))
    GROUP BY 1, 2
)
SELECT record_no, (row_number() OVER (ORDER BY hausdorff_m, record_no))::INT AS match_rank,
       hausdorff_m, example_record_no
FROM distances ORDER BY match_rank LIMIT 20"""

BUSY_CELLS = f"""
WITH {DELIVERY_CTES}
SELECT floor(longitude * 1024)::INT AS cell_x, floor(latitude * 1024)::INT AS cell_y,
       count(*) AS approx_fixes, (sum(count(*)) OVER ())::BIGINT AS total_fixes
FROM record_fixes GROUP BY 1, 2 QUALIFY approx_fixes * 1000 >= total_fixes"""
