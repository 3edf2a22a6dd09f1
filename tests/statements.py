"""Map each query that can be expressed in SQL to its reference SQL statement."""

from cabtrace.jobs import queries as jobs
from cabtrace.jobs import sql as jobs_sql
from cabtrace.plans import queries as plans
from cabtrace.plans import sql as plans_sql
from cabtrace.streaming import queries as streaming
from cabtrace.streaming import sql as streaming_sql

REFERENCE_SQL = {
    jobs.read_trips_csv: jobs_sql.RECORDS_IN_FILE_ORDER,
    jobs.assign_trip_ids: jobs_sql.ASSIGNED_TRIP_IDS,
    jobs.load_trip_store: jobs_sql.LOADED_TRIPS,
    jobs.copy_store: jobs_sql.TABLE_SIZES,
    jobs.cluster_store: jobs_sql.MONTHLY_PATHS,
    jobs.append_trip_batch: jobs_sql.SIZES_AFTER_APPEND,
    jobs.resume_stopped_load: jobs_sql.MERGED_PATHS,
    jobs.validate_csv_lines: jobs_sql.REJECTED_LINES,
    jobs.stage_csv_lenient: jobs_sql.STAGED_LINES,
    jobs.rebuild_store_from_csv: jobs_sql.REBUILT_FIXES,
    jobs.write_clean_csv: jobs_sql.CLEAN_RECORDS,
    jobs.export_nested_trips: jobs_sql.NESTED_TRIPS,
    jobs.delete_cascade: jobs_sql.SIZES_AFTER_DELETE,
    jobs.repair_store: jobs_sql.SIZES_AFTER_REPAIR,
    jobs.profile_raw_trips: jobs_sql.DELIVERY_HEADLINES,
    jobs.check_delivery_drift: jobs_sql.DELIVERY_DRIFT,
    jobs.publish_trip_flows: jobs_sql.TRIP_FLOWS,
    jobs.daily_fleet_report: jobs_sql.DAILY_FLEET_REPORT,
    jobs.refresh_trip_summaries: jobs_sql.AMENDED_TRIP_SUMMARIES,
    jobs.run_fleet_report: jobs_sql.FLEET_REPORT_SIZES,
    jobs.dataset_counts: jobs_sql.DATASET_COUNTS,
    jobs.avg_trips_per_taxi: jobs_sql.AVG_TRIPS_PER_TAXI,
    jobs.top_taxis: jobs_sql.TOP_TAXIS,
    jobs.top_call_type: jobs_sql.TOP_CALL_TYPE,
    jobs.call_type_profile: jobs_sql.CALL_TYPE_PROFILE,
    jobs.taxi_totals: jobs_sql.TAXI_TOTALS,
    jobs.trips_near_landmark: jobs_sql.TRIPS_NEAR_LANDMARK,
    jobs.invalid_trip_count: jobs_sql.INVALID_TRIP_COUNT,
    jobs.close_pairs_by_start: jobs_sql.CLOSE_PAIRS_BY_START,
    jobs.taxi_encounters: jobs_sql.TAXI_ENCOUNTERS,
    jobs.midnight_crossers: jobs_sql.MIDNIGHT_CROSSERS,
    jobs.circular_trips: jobs_sql.CIRCULAR_TRIPS,
    jobs.top_idle_taxis: jobs_sql.TOP_IDLE_TAXIS,
    plans.time_band_shares: plans_sql.TIME_BAND_SHARES,
    plans.points_per_trip: plans_sql.POINTS_PER_TRIP,
    plans.idle_gaps: plans_sql.IDLE_GAPS,
    plans.taxi_daily_utilisation: plans_sql.TAXI_DAILY_UTILISATION,
    plans.taxi_shifts: plans_sql.TAXI_SHIFTS,
    plans.fleet_concurrency: plans_sql.FLEET_CONCURRENCY,
    plans.fleet_snapshots: plans_sql.FLEET_SNAPSHOTS,
    plans.empty_running: plans_sql.EMPTY_RUNNING,
    plans.shared_taxi_ids: plans_sql.SHARED_TAXI_IDS,
    plans.fixes_in_box: plans_sql.FIXES_IN_BOX,
    plans.fixes_in_radius: plans_sql.FIXES_IN_RADIUS,
    plans.trips_in_period: plans_sql.TRIPS_IN_PERIOD,
    plans.fixes_in_period: plans_sql.FIXES_IN_PERIOD,
    plans.resolve_fixes: plans_sql.STORED_FIXES,
    plans.attach_origins: plans_sql.TRIPS_WITH_ORIGINS,
    plans.path_bounds: plans_sql.PATH_BOUNDS,
    plans.trip_endpoints: plans_sql.TRIP_ENDPOINTS,
    plans.check_store_constraints: plans_sql.CONSTRAINT_VIOLATIONS,
    plans.dataset_extent: plans_sql.DATASET_EXTENT,
    plans.id_range_progress: plans_sql.ID_RANGE_PROGRESS,
    plans.landmark_visits: plans_sql.LANDMARK_VISITS,
    plans.nearest_landmark: plans_sql.NEAREST_LANDMARK,
    plans.stand_profile: plans_sql.STAND_PROFILE,
    plans.pickup_hotspots: plans_sql.PICKUP_HOTSPOTS,
    plans.proximity_join: plans_sql.CLOSE_TRIPS,
    plans.encounter_groups: plans_sql.ENCOUNTER_GROUPS,
    plans.convoy_trips: plans_sql.CONVOY_TRIPS,
    plans.column_profile: plans_sql.COLUMN_PROFILE,
    plans.call_type_counts: plans_sql.CALL_TYPE_COUNTS,
    plans.day_type_counts: plans_sql.DAY_TYPE_COUNTS,
    plans.holiday_counts: plans_sql.HOLIDAY_COUNTS,
    plans.frequent_callers: plans_sql.FREQUENT_CALLERS,
    plans.trip_id_uniqueness: plans_sql.TRIP_ID_UNIQUENESS,
    plans.repeated_trip_ids: plans_sql.REPEATED_TRIP_IDS,
    plans.missing_data_trips: plans_sql.MISSING_DATA_TRIPS,
    plans.first_missing_trajectory: plans_sql.FIRST_MISSING_TRAJECTORY,
    plans.preview_trips: plans_sql.PREVIEW_TRIPS,
    plans.start_time_density: plans_sql.START_TIME_DENSITY,
    plans.late_record_audit: plans_sql.LATE_RECORD_AUDIT,
    plans.local_calendar: plans_sql.LOCAL_CALENDAR,
    plans.demand_cube: plans_sql.DEMAND_CUBE,
    plans.caller_retention: plans_sql.CALLER_RETENTION,
    plans.valid_trips: plans_sql.VALID_TRIPS,
    plans.parse_polylines: plans_sql.PARSED_POLYLINES,
    plans.explode_fixes: plans_sql.DELIVERED_FIXES,
    plans.quantize_coordinates: plans_sql.ROUNDED_FIXES,
    plans.trip_metrics: plans_sql.TRIP_METRICS,
    plans.remove_gps_spikes: plans_sql.GPS_SPIKES,
    plans.fill_trajectory_gaps: plans_sql.GAP_FILLS,
    plans.missing_flag_audit: plans_sql.HOLES_BY_FLAG,
    plans.trip_stops: plans_sql.TRIP_STOPS,
    plans.speed_map: plans_sql.SPEED_MAP,
    plans.frequent_corridors: plans_sql.FREQUENT_CORRIDORS,
    plans.od_matrix: plans_sql.OD_MATRIX,
    plans.detour_trips: plans_sql.DETOUR_TRIPS,
    plans.travel_time_from_landmark: plans_sql.TRAVEL_TIMES,
    plans.similar_trip_search: plans_sql.MOST_SIMILAR_TRIPS,
    plans.approx_busy_cells: plans_sql.BUSY_CELLS,
    streaming.stream_ingest_trips: streaming_sql.INGESTED_PER_DATE,
    streaming.stream_upsert_trips: streaming_sql.LATEST_TRIPS,
    streaming.stream_stand_demand: streaming_sql.STAND_DEMAND,
    streaming.stream_taxi_status: streaming_sql.TAXI_STATUS,
    streaming.stream_idle_time: streaming_sql.IDLE_TIME,
    streaming.stream_landmark_alerts: streaming_sql.LANDMARK_ALERTS,
    streaming.stream_taxi_encounters: streaming_sql.TRIP_ENCOUNTERS,
}
