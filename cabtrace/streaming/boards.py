"""Live tables maintained by stateful streaming aggregations.

Spark's state store holds one small row per key, and each batch upserts the rows it changed. The
aggregates are independent of arrival order, and hot keys are partially aggregated in each task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, window

from cabtrace.functions import polyline
from cabtrace.functions.times import HOUR_S, duration_s, utc_time
from cabtrace.operators.tracks import straight_line_distance_m, with_endpoints
from cabtrace.session import set_defaults
from cabtrace.streaming.base import TripStreamJob
from cabtrace.streaming.tables import UpsertTable

# Keys never expire, so use RocksDB to let the state grow beyond the executor heap.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingAggregationJob(TripStreamJob):
    """Upserts a streaming aggregation with the given `schema` into the `board` table by `key`."""

    output_mode = "update"
    schema: str
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        set_defaults(spark, ROCKSDB_STATE_STORE_CONFIG)
        self.table = UpsertTable(spark, f"{self.folder}/board", self.schema, self.key)

    def save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class LatestTrips(StreamingAggregationJob):
    """Tracks each trip's latest version (highest record_no) and its delivery count."""

    key = ("original_trip_id",)
    schema = (
        "original_trip_id bigint, record_no bigint, taxi_id bigint, start_epoch bigint, "
        "missing_data boolean, n_fixes bigint, deliveries bigint"
    )

    def transform(self, records: DataFrame) -> DataFrame:
        value_cols = ["taxi_id", "start_epoch", "missing_data", "n_fixes"]
        return (
            records.withColumn("n_fixes", polyline.try_fix_count())
            .groupBy(*self.key)
            .agg(
                F.max("record_no").alias("record_no"),
                *[max_by(name, "record_no").alias(name) for name in value_cols],
                count("*").alias("deliveries"),
            )
        )


class StandDemand(StreamingAggregationJob):
    """Counts departures per stand in one-hour windows that slide every 15 minutes."""

    key = ("stand_id", "window_start")
    schema = "stand_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, departures bigint"

    def transform(self, records: DataFrame) -> DataFrame:
        return (
            records.filter("origin_stand IS NOT NULL")
            .withColumn("start_time", utc_time("start_epoch"))
            .groupBy("origin_stand", window("start_time", "60 minutes", "15 minutes"))
            .count()
            .selectExpr(
                "origin_stand AS stand_id",
                "window.start AS window_start",
                "window.end AS window_end",
                "count AS departures",
            )
        )


class TaxiStatus(StreamingAggregationJob):
    """Tracks each taxi's trip count, hours, straight-line km, and last known time and position."""

    key = ("taxi_id",)
    schema = (
        "taxi_id bigint, trips bigint, total_hours double, total_km double, "
        "last_seen timestamp_ntz, longitude double, latitude double"
    )

    def transform(self, records: DataFrame) -> DataFrame:
        trip_end_struct = (
            "(start_epoch + duration_s AS end_epoch, record_no, end_lon, end_lat)"
        )
        return (
            with_endpoints(records)
            .withColumns(
                {"duration_s": duration_s(), "distance_m": straight_line_distance_m()}
            )
            .groupBy(*self.key)
            .agg(
                expr("count(*) AS trips"),
                expr(f"coalesce(sum(duration_s), 0) / {HOUR_S} AS total_hours"),
                expr("coalesce(sum(distance_m), 0) / 1000 AS total_km"),
                expr(f"max({trip_end_struct}) FILTER (WHERE n_fixes > 0) AS seen"),
            )
            .withColumns(
                {
                    "last_seen": utc_time("seen.end_epoch"),
                    "longitude": col("seen.end_lon"),
                    "latitude": col("seen.end_lat"),
                }
            )
            .drop("seen")
        )
