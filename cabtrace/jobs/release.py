"""Publish trips as open data: flow counts between grid cells, subject to anonymity thresholds.

Each trip is published at the finest generalization level at which its group meets the thresholds.
The levels are hierarchical, so trips are aggregated once and only the aggregates are rolled up.
Each group retains only as many distinct taxis and callers as the threshold checks require.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    floor,
    isnull,
    lit,
    pmod,
    shiftright,
    trunc,
    when,
)

from cabtrace.functions.times import duration_s, utc_date
from cabtrace.operators.tracks import get_latest_trips
from cabtrace.session import get_shuffle_partitions
from cabtrace.sources.results import save_result
from cabtrace.sources.scratch import materialize, scratch_scope
from cabtrace.sources.tables import side_by_side, create_small_df

# Each generalization level uses a longer period and doubles the cell width.
PERIODS = ("day", "month", "quarter", "year")
FINEST_CELLS_PER_DEGREE = 256

_CELL_SOURCE_COLUMNS = {
    "origin_x": "start_lon",
    "origin_y": "start_lat",
    "dest_x": "end_lon",
    "dest_y": "end_lat",
}
_GROUP_KEYS = ["level_no", "period_start", *_CELL_SOURCE_COLUMNS]


class AnonymityThresholds(NamedTuple):
    """Minimum counts to publish a group. A rider is a distinct caller or a trip with no caller."""

    trips: int = 5
    taxis: int = 3
    riders: int = 3


@scratch_scope()
def publish_trip_flows(
    raw: DataFrame, out_dir: str, least: AnonymityThresholds = AnonymityThresholds()
) -> DataFrame:
    """Write the flows for `get_latest_trips` to `<out_dir>/trip_flows` and read them back.

    The release contains no ids, exact locations or exact times. A separate table,
    `<out_dir>/release_audit`, counts flows and trips per level_no, with null for suppressed groups.
    """
    flows = materialize(trip_flows(raw, least), "trip-flows")
    spark = raw.sparkSession
    zero_counts = [(level_no, 0, 0) for level_no in [*range(1, len(PERIODS) + 1), None]]
    audit = (
        create_small_df(spark, zero_counts, "level_no int, flows bigint, trips bigint")
        .union(flows.selectExpr("level_no", "1", "trips"))
        .groupBy("level_no", isnull("level_no").alias("withheld"))
        .agg(F.sum("flows").alias("flows"), F.sum("trips").alias("trips"))
    )
    outputs = {
        "trip_flows": flows.filter("level_no IS NOT NULL"),
        "release_audit": audit,
    }
    save_tasks = [
        partial(save_result, df, out_dir, name) for name, df in outputs.items()
    ]
    return side_by_side(spark, save_tasks)[0]


def trip_flows(
    raw: DataFrame, least: AnonymityThresholds = AnonymityThresholds()
) -> DataFrame:
    """Return the trip count and total seconds per group. Groups to suppress have a null level_no.

    Groups with an out-of-range date or cell are also marked for suppression.
    """
    partial_aggregates = (
        get_latest_trips(raw)
        .groupBy(
            lit(None).cast("int").alias("level_no"),
            utc_date("start_epoch").alias("period_start"),
            *(
                floor(col(source_col) * FINEST_CELLS_PER_DEGREE).alias(name)
                for name, source_col in _CELL_SOURCE_COLUMNS.items()
            ),
            # Salt by caller hash so that no single task collects all the callers of a large group.
            pmod(F.hash("origin_call"), lit(get_shuffle_partitions(raw.sparkSession))),
        )
        .agg(
            count("*").alias("trips"),
            F.sum(duration_s()).alias("trip_s"),
            count_if(isnull("origin_call")).alias("walk_ins"),
            F.slice(collect_set("taxi_id"), 1, least.taxis).alias("taxis"),
            F.slice(collect_set("origin_call"), 1, least.riders).alias("callers"),
        )
    )
    groups = _merge_and_assign_level(partial_aggregates, 1, least)
    for level_no, period in enumerate(PERIODS[1:], start=2):
        coarser_keys = {name: shiftright(name, 1) for name in _CELL_SOURCE_COLUMNS}
        coarser_keys["period_start"] = trunc("period_start", period)
        is_unassigned = isnull("level_no")
        updated_keys = {
            name: when(is_unassigned, expr).otherwise(col(name))
            for name, expr in coarser_keys.items()
        }
        groups = _merge_and_assign_level(
            groups.withColumns(updated_keys), level_no, least
        )
    cell_columns = [col(name).try_cast("int") for name in _CELL_SOURCE_COLUMNS]
    return groups.select("level_no", "period_start", *cell_columns, "trips", "trip_s")


def _merge_and_assign_level(
    partial_aggregates: DataFrame, level_no: int, least: AnonymityThresholds
) -> DataFrame:
    """Merge partial aggregates and assign `level_no` to groups that newly meet the thresholds."""

    def collect_distinct_capped(name: str, limit: int) -> Column:
        return F.slice(array_distinct(flatten(collect_list(name))), 1, limit).alias(
            name
        )

    groups = partial_aggregates.groupBy(_GROUP_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("trips", "trip_s", "walk_ins")),
        collect_distinct_capped("taxis", least.taxis),
        collect_distinct_capped("callers", least.riders),
    )
    publish_conditions = [
        f"trips >= {least.trips}",
        f"size(taxis) >= {least.taxis}",
        f"size(callers) + walk_ins >= {least.riders}",
        "period_start IS NOT NULL",
        *(f"try_cast({name} AS int) IS NOT NULL" for name in _CELL_SOURCE_COLUMNS),
    ]
    level_expr = (
        f"coalesce(level_no, if({' AND '.join(publish_conditions)}, {level_no}, NULL))"
    )
    return groups.withColumn("level_no", F.expr(level_expr))
