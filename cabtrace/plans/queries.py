"""Query entry points that run each analysis on a data directory with default parameters."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cabtrace.operators import tracks as track_views
from cabtrace.plans import (
    audit,
    demand,
    dispatch,
    encounters,
    extracts,
    fleet,
    places,
    profile,
    schedule,
    similarity,
    sketches,
    tracks,
    traffic,
)
from cabtrace.sources.results import save_result
from cabtrace.sources.scratch import scratch_folder
from cabtrace.sources.tables import read_for_parsing, read_table
from cabtrace.store import Store

DECEMBER_2022 = (datetime(2022, 12, 1), datetime(2023, 1, 1))


def _read_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_trips")


def time_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each taxi's trips in each six-hour time band."""
    return fleet.compute_time_band_shares(Store(spark, data_dir))


def points_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the path rows for each stored trip."""
    return fleet.count_points_per_trip(Store(spark, data_dir))


def idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the idle time between each taxi's consecutive trips."""
    return schedule.compute_idle_gaps(Store(spark, data_dir))


def taxi_daily_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling seven-day occupied time per taxi."""
    return schedule.compute_daily_utilisation(Store(spark, data_dir))


def taxi_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each taxi's trips into shifts separated by breaks of over four hours."""
    return schedule.sessionize_taxi_shifts(Store(spark, data_dir))


def fleet_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per hour."""
    return schedule.compute_fleet_concurrency(Store(spark, data_dir))


def fleet_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly snapshots of each taxi's last known position."""
    return schedule.build_fleet_snapshots(Store(spark, data_dir))


def empty_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance each taxi travels empty between drop-offs and subsequent pickups."""
    return schedule.compute_empty_running(_read_raw_trips(spark, data_dir))


def plan_minimum_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each day's trips to the fewest vehicles that can serve them all on time."""
    return dispatch.plan_minimum_fleet(_read_raw_trips(spark, data_dir))


def shared_taxi_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each taxi ID for signs that multiple vehicles share it."""
    return schedule.detect_shared_taxi_ids(_read_raw_trips(spark, data_dir))


def fixes_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GPS fixes in a bounding box around the central landmark."""
    return extracts.filter_fixes_in_bbox(Store(spark, data_dir))


def fixes_in_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GPS fixes within 100 m of the central landmark."""
    return extracts.filter_fixes_in_radius(Store(spark, data_dir))


def trips_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that start in December 2022."""
    return extracts.filter_trips_in_period(Store(spark, data_dir), *DECEMBER_2022)


def fixes_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all GPS fixes for trips that start in December 2022."""
    return extracts.get_fixes_for_period(Store(spark, data_dir), *DECEMBER_2022)


def resolve_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored GPS fix with its taxi, timestamp and coordinates."""
    return extracts.resolve_fixes(Store(spark, data_dir))


def attach_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored trip with its caller and taxi stand."""
    store = Store(spark, data_dir)
    return store.attach_origins(store.trips)


def path_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the path row count and the first and last idx and point for each trip ID."""
    return Store(spark, data_dir).path_bounds()


def trip_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored trip's fix count, index bounds, and start and end coordinates."""
    return extracts.get_trip_endpoints(Store(spark, data_dir))


def check_store_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each not-null, key or foreign key constraint."""
    return audit.check_store_constraints(Store(spark, data_dir))


def dataset_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range of start times and trip IDs in the store."""
    return audit.get_dataset_extent(Store(spark, data_dir))


def id_range_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load progress per range of 10,000 trip IDs."""
    return audit.get_load_progress(Store(spark, data_dir))


def landmark_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits and dwell time near each landmark."""
    landmarks = read_table(spark, data_dir, "landmarks")
    return places.aggregate_landmark_visits(Store(spark, data_dir), landmarks)


def nearest_landmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest landmark to each drop-off."""
    landmarks = read_table(spark, data_dir, "landmarks")
    return places.find_nearest_landmark(_read_raw_trips(spark, data_dir), landmarks)


def stand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each taxi stand's location, usage and misreported trip starts."""
    return places.profile_stands(_read_raw_trips(spark, data_dir))


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense pickup clusters of arbitrary shape."""
    return places.find_pickup_hotspots(_read_raw_trips(spark, data_dir))


def proximity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip pairs within 5 m and 5 seconds, with encounter count, timing and distance."""
    return encounters.trip_encounters(Store(spark, data_dir))


def encounter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group taxis that are transitively connected by encounters on the same day."""
    return encounters.encounter_groups(Store(spark, data_dir))


def convoy_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of trips by different taxis that travelled part of their routes together."""
    return encounters.convoy_trips(Store(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type, non-null count and null count of each raw column."""
    return profile.column_profile(_read_raw_trips(spark, data_dir))


def call_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by reported call type and show which origin fields are populated."""
    return profile.call_type_counts(_read_raw_trips(spark, data_dir))


def day_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by reported day type."""
    return profile.day_type_counts(_read_raw_trips(spark, data_dir))


def holiday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips on fixed-date holidays and on other days."""
    return profile.holiday_counts(_read_raw_trips(spark, data_dir))


def frequent_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find callers with more than 50 trips."""
    return profile.find_frequent_callers(_read_raw_trips(spark, data_dir))


def trip_id_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the raw record count with the distinct trip ID count."""
    return profile.check_trip_id_uniqueness(_read_raw_trips(spark, data_dir))


def repeated_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip IDs and report whether their records differ."""
    return profile.find_duplicate_trip_ids(_read_raw_trips(spark, data_dir))


def missing_data_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records flagged as having missing GPS fixes."""
    return profile.missing_data_trips(_read_raw_trips(spark, data_dir))


def first_missing_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track of the first record flagged as having missing GPS fixes."""
    return profile.first_missing_trajectory(_read_raw_trips(spark, data_dir))


def preview_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten records with their start, end and fix count."""
    return profile.preview_trips(_read_raw_trips(spark, data_dir))


def start_time_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the smoothed density of start times across all raw trips."""
    return profile.start_time_density(_read_raw_trips(spark, data_dir))


def late_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lateness of out-of-order records per day."""
    return profile.audit_late_records(_read_raw_trips(spark, data_dir))


def local_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert trip start times to local time and derive calendar fields."""
    return demand.local_calendar(_read_raw_trips(spark, data_dir))


def demand_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips and active taxis by month, weekday and call type, including all subtotals."""
    return demand.demand_cube(Store(spark, data_dir))


def caller_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute caller retention by monthly cohort across stored and raw trips."""
    return demand.caller_retention(
        Store(spark, data_dir), _read_raw_trips(spark, data_dir)
    )


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that have a parseable track of at least three GPS fixes."""
    return track_views.filter_valid_trips(_read_raw_trips(spark, data_dir))


def parse_polylines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's polyline into a track with its fix count and endpoints."""
    return tracks.parse_polylines(read_for_parsing(spark, data_dir))


def explode_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode raw tracks into one timestamped row per GPS fix."""
    return tracks.explode_fixes(read_for_parsing(spark, data_dir))


def quantize_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the coordinates of each raw GPS fix to seven decimal places."""
    return tracks.quantize_coordinates(read_for_parsing(spark, data_dir))


def trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw trip's duration, end time, straight-line distance and route distance."""
    return tracks.trip_metrics(read_for_parsing(spark, data_dir))


def endpoint_geodesic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ellipsoidal geodesic distance between each raw trip's endpoints."""
    return tracks.endpoint_geodesic(_read_raw_trips(spark, data_dir))


def remove_gps_spikes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save tracks with GPS spikes removed and report the spurious distance the spikes added."""
    cleaned = tracks.remove_gps_spikes(read_for_parsing(spark, data_dir))
    folder = out_dir or scratch_folder(spark, "tracks")
    return save_result(cleaned, folder, "clean_tracks").drop("fixes")


def fill_trajectory_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute GPS fixes across the gaps in trips with missing data."""
    return tracks.fill_trajectory_gaps(_read_raw_trips(spark, data_dir))


def missing_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the missing-data flag with the gaps detected in the tracks."""
    return tracks.missing_flag_audit(read_for_parsing(spark, data_dir))


def trip_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the location and duration of stops during trips."""
    return tracks.trip_stops(read_for_parsing(spark, data_dir))


def simplify_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track with a tolerance of 20 m."""
    return tracks.simplify_trajectories(read_for_parsing(spark, data_dir))


def speed_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic speed by grid cell and time of day."""
    return traffic.build_speed_map(read_for_parsing(spark, data_dir))


def frequent_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently travelled directed route segments."""
    return traffic.frequent_corridors(read_for_parsing(spark, data_dir))


def od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip count and typical duration for each origin-destination cell pair."""
    return traffic.build_od_matrix(_read_raw_trips(spark, data_dir))


def detour_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that exceed twice the typical distance for their origin-destination pair."""
    return traffic.find_detour_trips(read_for_parsing(spark, data_dir))


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank grid cells by PageRank over the trip flow graph."""
    return traffic.compute_cell_pagerank(_read_raw_trips(spark, data_dir))


def travel_time_from_landmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest observed travel time from the central landmark to each area."""
    return traffic.compute_travel_times_from_landmark(read_for_parsing(spark, data_dir))


def flow_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster areas into districts such that trips tend to start and end in the same one."""
    return traffic.detect_flow_districts(_read_raw_trips(spark, data_dir))


def similar_trip_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 trips most similar in track to the first trip with at least 20 GPS fixes."""
    return similarity.find_similar_trips(_read_raw_trips(spark, data_dir))


def approx_similar_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each trip to another with a similar route using approximate search."""
    return similarity.approx_similar_routes(read_for_parsing(spark, data_dir))


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save mergeable monthly summaries, and estimate distinct points and taxis from them."""
    summaries = sketches.monthly_summaries(read_for_parsing(spark, data_dir))
    folder = out_dir or scratch_folder(spark, "summaries")
    return sketches.approx_distinct_counts(
        save_result(summaries, folder, "monthly_summaries")
    )


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of duration and route distance per call type."""
    return sketches.approx_trip_quantiles(read_for_parsing(spark, data_dir))


def approx_busy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the grid cells that contain at least 0.1% of all GPS fixes."""
    return sketches.approx_busy_cells(read_for_parsing(spark, data_dir))
