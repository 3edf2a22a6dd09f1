"""DuckDB reference queries used in tests to check the final results of the streaming jobs."""

from cabtrace.functions.sql import (
    DELIVERY_CTES,
    END_TO_END_M,
    LANDMARKS_CTE,
    row_distance_sql,
    proximity_join_sql,
    utc_time_sql,
)

INGESTED_PER_DATE = f"""
WITH {DELIVERY_CTES},
once AS (
    SELECT DISTINCT * EXCLUDE (record_no), readable AND missing_data IS NOT NULL AS stored
    FROM records
)
SELECT start_time::DATE AS start_date, count(*) FILTER (stored) AS stored_trips,
       coalesce(sum(n) FILTER (stored), 0)::BIGINT AS stored_fixes,
       count(*) FILTER (NOT stored) AS quarantined
FROM once GROUP BY 1"""

LATEST_TRIPS = f"""
WITH {DELIVERY_CTES}
SELECT original_trip_id, record_no, taxi_id, start_epoch, missing_data,
       CASE WHEN readable THEN n END AS n_fixes, count(*) OVER same_trip AS deliveries
FROM records WINDOW same_trip AS (PARTITION BY original_trip_id)
QUALIFY record_no = max(record_no) OVER same_trip"""

STAND_DEMAND = f"""
SELECT stand_id, {utc_time_sql("opens")} AS window_start, {utc_time_sql("opens + 3600")} AS window_end,
       count(*) AS departures
FROM (SELECT origin_stand AS stand_id, (floor(start_epoch / 900) - unnest(range(4))) * 900 AS opens
      FROM raw_trips WHERE origin_stand IS NOT NULL)
GROUP BY ALL"""

TAXI_STATUS = f"""
WITH {DELIVERY_CTES},
totals AS (
    SELECT taxi_id, count(*) AS trips, coalesce(sum(duration_s), 0) / 3600 AS total_hours,
           coalesce(sum({END_TO_END_M}), 0) / 1000 AS total_km
    FROM records GROUP BY 1
),
latest AS (
    SELECT DISTINCT ON (taxi_id) taxi_id, {utc_time_sql("start_epoch + duration_s")} AS last_seen,
           end_lon AS longitude, end_lat AS latitude
    FROM records WHERE n > 0 ORDER BY taxi_id, last_seen DESC, record_no DESC
)
SELECT * FROM totals LEFT JOIN latest USING (taxi_id)"""

IDLE_TIME = f"""
WITH {DELIVERY_CTES},
periods AS (
    SELECT taxi_id, start_epoch + duration_s AS ended,
           lead(start_epoch) OVER (PARTITION BY taxi_id ORDER BY start_epoch, record_no) AS next
    FROM records
)
SELECT taxi_id, count(*) AS idle_periods, count(*) FILTER (next < ended) AS negative_gaps,
       avg(next - ended) AS avg_idle_s, max(next - ended) AS max_idle_s
FROM periods WHERE next IS NOT NULL GROUP BY 1"""

LANDMARK_ALERTS = f"""
WITH {DELIVERY_CTES}, {LANDMARKS_CTE}
SELECT record_no, landmark_id, taxi_id, {utc_time_sql("min(fix_epoch)")} AS entered_at,
       min({row_distance_sql("f", "w")}) AS closest_m
FROM record_fixes f JOIN watched w ON {row_distance_sql("f", "w")} <= radius_m
GROUP BY 1, 2, 3"""

TRIP_ENCOUNTERS = f"""
WITH {DELIVERY_CTES}
SELECT a.record_no AS record_a, b.record_no AS record_b, a.taxi_id AS taxi_a, b.taxi_id AS taxi_b,
       count(*) AS meetings, {utc_time_sql("min(least(a.fix_epoch, b.fix_epoch))")} AS first_met
FROM {proximity_join_sql("record_fixes", 5, 5)}
WHERE a.record_no < b.record_no GROUP BY 1, 2, 3, 4"""
