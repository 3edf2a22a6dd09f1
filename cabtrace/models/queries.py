"""Query entry points that fit and apply each model to the tables in a data directory."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from cabtrace.functions.geo import haversine_m
from cabtrace.functions.times import DAY_S, duration_s
from cabtrace.models import unusual_routes
from cabtrace.models.call_type import CallTypeModel, extract_trip_starts
from cabtrace.models.demand import DemandModel, fill_missing_slots, count_trips_per_slot
from cabtrace.models.regression import DestinationModel, DurationModel
from cabtrace.models.roads import RoadNetwork, repartition_by_trip, find_line_crossings
from cabtrace.models.zones import ZoneModel, filter_to_service_area
from cabtrace.operators.tracks import MIN_VALID_FIXES, with_endpoints
from cabtrace.plans.places import extract_pickups
from cabtrace.sources.results import save_result
from cabtrace.sources.scratch import materialize, scratch_folder
from cabtrace.sources.tables import read_for_parsing, read_table, side_by_side

HELD_OUT_FROM = date(2024, 1, 1)
FORECAST_MONTH = (date(2024, 2, 1), date(2024, 3, 1))
SERVICE_RADIUS_M = 30_000


def _starts_before(cutoff_date: date) -> Column:
    return col("start_epoch") < (cutoff_date - date(1970, 1, 1)).days * DAY_S


def predict_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out trip's destination from its first three minutes and report the error."""
    raw_df = read_table(spark, data_dir, "raw_trips")
    is_training = _starts_before(HELD_OUT_FROM)
    model = DestinationModel.fit(raw_df.filter(is_training))
    return model.predict(
        with_endpoints(raw_df.filter(~is_training), model.MIN_FIXES)
    ).select(
        "record_no",
        col("end_lon").alias("true_lon"),
        col("end_lat").alias("true_lat"),
        "pred_lon",
        "pred_lat",
        haversine_m("end_lon", "end_lat", "pred_lon", "pred_lat").alias("error_m"),
    )


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out trip's actual duration and a prediction from its endpoints and start time."""
    raw_df = read_table(spark, data_dir, "raw_trips")
    is_training = _starts_before(HELD_OUT_FROM)
    model = DurationModel.fit(raw_df.filter(is_training))
    predictions_df = model.predict(
        with_endpoints(raw_df.filter(~is_training), MIN_VALID_FIXES)
    )
    return predictions_df.select(
        "record_no", duration_s().alias("actual_s"), "predicted_s"
    )


def forecast_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a month of trip counts per call type and six-hour band from earlier data."""
    counts_df = materialize(
        count_trips_per_slot(read_table(spark, data_dir, "raw_trips")), "slot-counts"
    )
    model = DemandModel.fit(counts_df, end=FORECAST_MONTH[0])
    forecast_df = model.forecast(fill_missing_slots(counts_df, *FORECAST_MONTH))
    return forecast_df.withColumnRenamed("trips", "actual_trips")


def infer_call_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the call type of unlabelled and held-out trips."""
    starts_df = materialize(
        extract_trip_starts(read_table(spark, data_dir, "raw_trips")), "trip-starts"
    )
    is_training = _starts_before(HELD_OUT_FROM) & isnotnull("known_type")
    return CallTypeModel.fit(starts_df.filter(is_training)).predict(
        starts_df.filter(~is_training)
    )


def cluster_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 16 dispatch zones and assign each pickup in the service area to the nearest one."""
    pickups_df = extract_pickups(read_table(spark, data_dir, "raw_trips")).drop(
        "taxi_id"
    )
    in_area_df = filter_to_service_area(
        materialize(pickups_df, "pickups"), SERVICE_RADIUS_M
    )
    return ZoneModel.fit(in_area_df).assign(in_area_df)


def score_unusual_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all valid trips by route anomaly score and report the main reason for each."""
    return unusual_routes.score_unusual_routes(read_for_parsing(spark, data_dir))


def infer_road_network(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the `streets` and `junctions` inferred from GPS tracks and return each trip's streets."""
    raw_df = read_for_parsing(spark, data_dir)
    network = RoadNetwork.fit(find_line_crossings(raw_df))
    crossings_df = find_line_crossings(repartition_by_trip(raw_df))

    result_dir = out_dir or scratch_folder(spark, "roads")
    matched_df = save_result(network.match(crossings_df), result_dir, "matched_trips")
    graph_tables = {
        "streets": network.streets(),
        "junctions": network.junctions(matched_df),
    }
    side_by_side(
        spark,
        [
            partial(save_result, df, result_dir, name)
            for name, df in graph_tables.items()
        ],
    )
    return raw_df.join(matched_df, "record_no", "left").selectExpr(
        "record_no",
        "taxi_id",
        "coalesce(legs.street_id, array()) AS street_ids",
        "coalesce(matched_share, 0) AS matched_share",
    )
