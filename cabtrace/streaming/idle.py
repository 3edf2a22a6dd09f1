"""Streaming idle-time statistics that handle late and out-of-order trips."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lead

from cabtrace.functions.times import DAY_S, duration_s, time_bucket
from cabtrace.operators.ordered import with_next_row
from cabtrace.operators.skew import lookup_join
from cabtrace.operators.tracks import with_fix_count
from cabtrace.sources.scratch import materialize
from cabtrace.streaming.base import TripStreamJob
from cabtrace.streaming.tables import DailyHistory, UpsertTable

_TAXI_DAY_KEY = ["taxi_id", "day"]


class IdleTime(TripStreamJob):
    """Aggregates the gaps between each taxi's consecutive trips into the `figures` table.

    A late trip splits a gap that was already counted, and a running maximum cannot be retracted.
    The `spans` table therefore stores every trip's start and end, and each batch recomputes the
    affected rows of `days`. Those daily aggregates and the gaps between days are then used to
    update the statistics of the affected taxis.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.spans = DailyHistory(
            spark,
            f"{self.folder}/spans",
            "taxi_id bigint, start_epoch bigint, record_no bigint, end_epoch bigint",
        )
        self.days = UpsertTable(
            spark,
            f"{self.folder}/days",
            "taxi_id bigint, day bigint, trips bigint, first_start bigint, last_end bigint, "
            "known_gaps bigint, negative_gaps bigint, idle_s bigint, max_idle_s bigint",
            _TAXI_DAY_KEY,
        )
        self.figures = UpsertTable(
            spark,
            f"{self.folder}/figures",
            "taxi_id bigint, idle_periods bigint, negative_gaps bigint, "
            "avg_idle_s double, max_idle_s bigint",
            ["taxi_id"],
        )

    def transform(self, records: DataFrame) -> DataFrame:
        return with_fix_count(records).select(
            "taxi_id",
            time_bucket("start_epoch", DAY_S).alias("day"),
            "start_epoch",
            "record_no",
            (col("start_epoch") + duration_s()).alias("end_epoch"),
        )

    def save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_spans_df = materialize(batch_df, "arrived-spans")
        self.spans.write(new_spans_df, batch_id)
        changed_keys_df = new_spans_df.select(_TAXI_DAY_KEY).distinct()
        affected_df = lookup_join(
            self.spans.read(new_spans_df),
            changed_keys_df,
            _TAXI_DAY_KEY,
            ["record_no"],
            "semi",
        )
        self.days.write(
            _aggregate_by_day(materialize(affected_df, "touched-spans")), batch_id
        )
        daily_df = self.days.read().join(
            changed_keys_df.select("taxi_id").distinct(), "taxi_id", "left_semi"
        )
        self.figures.write(_aggregate_by_taxi(daily_df), batch_id)

    def result(self) -> DataFrame:
        """Return the idle period count and mean and max known gap for each taxi with 2+ trips."""
        return self.figures.read()


def _aggregate_by_day(spans_df: DataFrame) -> DataFrame:
    return (
        with_next_row(
            spans_df, _TAXI_DAY_KEY, ["start_epoch", "record_no"], ["start_epoch"]
        )
        .withColumn("gap_s", expr("next.start_epoch - end_epoch"))
        .groupBy(_TAXI_DAY_KEY)
        .agg(
            expr("count(*) AS trips"),
            expr("min(start_epoch) AS first_start"),
            expr("max(end_epoch) FILTER (WHERE next IS NULL) AS last_end"),
            expr("count(gap_s) AS known_gaps"),
            expr("count_if(gap_s < 0) AS negative_gaps"),
            expr("coalesce(sum(gap_s), 0) AS idle_s"),
            expr("max(gap_s) AS max_idle_s"),
        )
    )


def _aggregate_by_taxi(daily_df: DataFrame) -> DataFrame:
    next_start = lead("first_start").over(Window.partitionBy("taxi_id").orderBy("day"))
    total_idle_s = "sum(idle_s + coalesce(overnight_s, 0))"
    return (
        daily_df.withColumn("overnight_s", next_start - col("last_end"))
        .groupBy("taxi_id")
        .agg(
            expr("sum(trips) - 1 AS idle_periods"),
            expr("sum(negative_gaps) + count_if(overnight_s < 0) AS negative_gaps"),
            expr(
                f"try_divide({total_idle_s}, sum(known_gaps) + count(overnight_s)) AS avg_idle_s"
            ),
            expr("max(greatest(max_idle_s, overnight_s)) AS max_idle_s"),
        )
        .filter("idle_periods > 0")
    )
