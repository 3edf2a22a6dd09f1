"""Trip demand forecasting by slot: call type, date and six-hour time band."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_diff,
    explode,
    expr,
    lit,
    try_divide,
    weekday,
)

from cabtrace.functions.fields import CALL_TYPE_LETTERS, call_type
from cabtrace.functions.times import BAND_HOURS, time_band, utc_date, utc_time
from cabtrace.sources.scratch import materialize

SLOT_KEY = ["call_type", "start_date", "time_band"]

# Half-life of the exponential decay weights used to estimate the current demand level.
_LEVEL_HALF_LIFE_DAYS = 45


def count_trips_per_slot(raw_df: DataFrame) -> DataFrame:
    """Count `trips` per non-empty slot. The output size is bounded by the date range."""
    return raw_df.groupBy(
        call_type("origin_call", "origin_stand").alias("call_type"),
        utc_date("start_epoch").alias("start_date"),
        time_band(utc_time("start_epoch")).alias("time_band"),
    ).agg(count("*").alias("trips"))


def fill_missing_slots(counts_df: DataFrame, start: date, end: date) -> DataFrame:
    """Return trip counts for every slot in [`start`, `end`), filling missing slots with 0."""
    calendar_df = _build_slot_calendar(counts_df.sparkSession, start, end)
    return calendar_df.join(counts_df, SLOT_KEY, "left").fillna({"trips": 0})


def _build_slot_calendar(spark: SparkSession, start: date, end: date) -> DataFrame:
    return (
        spark.range((end - start).days, numPartitions=1)
        .select(date_add(lit(start), col("id").cast("int")).alias("start_date"))
        .withColumn("call_type", explode(lit(list(CALL_TYPE_LETTERS))))
        .withColumn("time_band", explode(lit(list(range(24 // BAND_HOURS)))))
    )


@dataclass(frozen=True)
class DemandModel:
    """Forecasts trips in each time band as weekday mean * call type share * demand level.

    Pooling call types for the weekly pattern, and weekdays for the shares, keeps both stable on
    sparse data. The level is the ratio of recent demand to the pattern, so it tracks seasonality.
    """

    rates: DataFrame

    @classmethod
    def fit(cls, counts_df: DataFrame, end: date) -> "DemandModel":
        """Fit on the rows from `count_trips_per_slot` dated before `end`."""
        history_df = counts_df.filter(col("start_date") < end)
        start = history_df.agg(F.min("start_date")).first()[0] or end
        age_days = date_diff(lit(end), "start_date")
        stats_df = (
            fill_missing_slots(history_df, start, end)
            .withColumn("recency", F.pow(0.5, age_days / _LEVEL_HALF_LIFE_DAYS))
            .groupBy("call_type", weekday("start_date").alias("weekday"), "time_band")
            .agg(
                expr("avg(trips) AS mean"),
                expr("sum(recency) AS recent_days"),
                expr("sum(recency * trips) AS recent_trips"),
            )
        )

        def sum_means_by(*partition_cols: str) -> Column:
            return F.sum("mean").over(Window.partitionBy("time_band", *partition_cols))

        pattern = sum_means_by("weekday") * try_divide(
            sum_means_by("call_type"), sum_means_by()
        )
        stats_df = materialize(
            stats_df.repartition("time_band").withColumn("pattern", pattern), "demand"
        )
        level_df = stats_df.selectExpr(
            "try_divide(sum(recent_trips), sum(recent_days * pattern))"
        )
        rate = (col("pattern") * level_df.scalar()).alias("forecast_trips")
        return cls(stats_df.select("call_type", "weekday", "time_band", rate))

    def forecast(self, slots_df: DataFrame) -> DataFrame:
        """Add forecast_trips to each slot, defaulting to 0 when there is no matching history."""
        return (
            slots_df.withColumn("weekday", weekday("start_date"))
            .join(self.rates, ["call_type", "weekday", "time_band"], "left")
            .select(
                *slots_df.columns, expr("coalesce(forecast_trips, 0) AS forecast_trips")
            )
        )
