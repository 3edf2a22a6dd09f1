"""Streaming alerts for landmark geofence entries and taxi encounters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, least, sequence

from cabtrace.functions.columns import equal_value_runs
from cabtrace.functions.times import (
    DAY_S,
    FIX_INTERVAL_S,
    duration_s,
    fix_epoch,
    time_bucket,
    utc_time,
)
from cabtrace.operators.circles import circle_join
from cabtrace.operators.proximity import proximity_join
from cabtrace.operators.tracks import explode_record_fixes, with_fix_count, with_track
from cabtrace.plans.encounters import (
    MEETING_RADIUS_M,
    MEETING_WITHIN_S,
    aggregate_by_trip_pair,
)
from cabtrace.plans.places import build_geofences
from cabtrace.streaming.base import TripStreamJob
from cabtrace.streaming.tables import AppendTable, DailyHistory


def _extract_timed_fixes(records: DataFrame) -> DataFrame:
    return explode_record_fixes(
        records, ["record_no", "taxi_id", "start_epoch"]
    ).select(
        "record_no", "taxi_id", fix_epoch().alias("fix_epoch"), "longitude", "latitude"
    )


def _explode_days_within(margin_s: int) -> Column:
    """Explode a stay or trip's time range, padded by `margin_s`, into one row per day."""
    bounds = col("first_epoch") - margin_s, col("last_epoch") + margin_s
    return explode(sequence(*(time_bucket(bound, DAY_S) for bound in bounds))).alias(
        "day"
    )


def _split_stays_by_day(records: DataFrame) -> DataFrame:
    """Extract each track's stays, split at midnight so that each falls within one `day`."""
    stays_expr = f"""transform(runs, run -> (
        track[run.first][0] AS longitude, track[run.first][1] AS latitude,
        start_epoch + {FIX_INTERVAL_S}L * run.first AS first_epoch,
        start_epoch + {FIX_INTERVAL_S}L * run.last AS last_epoch))"""
    first_epoch_of_day = expr(f"day * {DAY_S} + pmod(first_epoch, {FIX_INTERVAL_S})")
    return (
        with_track(records, min_fixes=1)
        .withColumn("runs", equal_value_runs("track"))
        .selectExpr("record_no AS trip_id", "taxi_id", f"inline({stays_expr})")
        .select("*", _explode_days_within(0))
        .withColumns(
            {
                "first_epoch": greatest("first_epoch", first_epoch_of_day),
                "last_epoch": least(
                    "last_epoch", first_epoch_of_day + (DAY_S - FIX_INTERVAL_S)
                ),
            }
        )
    )


class LandmarkAlerts(TripStreamJob):
    """Emits one alert per trip for each landmark geofence it entered.

    Each record contains its full track, so batches are independent and the job is stateless.
    """

    def __init__(self, spark: SparkSession, folder: str, landmarks: DataFrame):
        super().__init__(spark, folder)
        self.circles = build_geofences(landmarks)
        self.alerts = AppendTable(
            spark,
            f"{self.folder}/alerts",
            "record_no bigint, landmark_id bigint, taxi_id bigint, "
            "entered_at timestamp_ntz, closest_m double",
        )

    def transform(self, records: DataFrame) -> DataFrame:
        matched_df = circle_join(_extract_timed_fixes(records), self.circles)
        return matched_df.select(
            "record_no", "landmark_id", "taxi_id", "fix_epoch", "distance_m"
        )

    def save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        alerts_df = batch_df.groupBy("record_no", "landmark_id", "taxi_id").agg(
            utc_time(F.min("fix_epoch")).alias("entered_at"),
            F.min("distance_m").alias("closest_m"),
        )
        self.alerts.write(alerts_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


class TaxiEncounters(TripStreamJob):
    """Emits one row per pair of trips by different taxis that met, regardless of arrival delay.

    The `stays` table holds the full history. Each batch is joined to the day partitions it
    overlaps, so a pair is emitted exactly once, when its second trip arrives. A stream-stream join
    would hold the same rows in executor state, with no watermark to evict them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        radius_m: float = MEETING_RADIUS_M,
        within_s: int = MEETING_WITHIN_S,
    ):
        super().__init__(spark, folder)
        self.radius_m = radius_m
        self.within_s = within_s
        self.stays = DailyHistory(
            spark,
            f"{self.folder}/stays",
            "trip_id bigint, taxi_id bigint, longitude double, latitude double, "
            "first_epoch bigint, last_epoch bigint",
        )
        self.encounters = AppendTable(
            spark,
            f"{self.folder}/encounters",
            "record_a bigint, record_b bigint, taxi_a bigint, taxi_b bigint, "
            "meetings bigint, first_met timestamp_ntz",
        )

    def save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        start = col("start_epoch")
        spans_df = with_fix_count(batch_df, min_fixes=1).select(
            start.alias("first_epoch"), (start + duration_s()).alias("last_epoch")
        )
        self.stays.write(
            _split_stays_by_day(batch_df),
            batch_id,
            spans_df.select(_explode_days_within(0)),
        )
        candidates_df = self.stays.read(
            spans_df.select(_explode_days_within(self.within_s))
        )
        in_current_batch = f"batch_id = {batch_id}"
        pairs_df = aggregate_by_trip_pair(
            proximity_join(
                candidates_df, self.radius_m, self.within_s, either=in_current_batch
            )
        )
        encounters_df = pairs_df.withColumnsRenamed(
            {"trip_a": "record_a", "trip_b": "record_b"}
        )
        self.encounters.write(encounters_df.drop("last_met", "closest_m"), batch_id)

    def result(self) -> DataFrame:
        return self.encounters.read()
