"""Normalize trip records into rows for the store's five tables. Nothing here writes to a store."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    rank,
    row_number,
    when,
)
from pyspark.sql.types import LongType

from cabtrace.functions import polyline
from cabtrace.functions.columns import array_literal
from cabtrace.functions.fields import first_failed_check
from cabtrace.functions.times import utc_time
from cabtrace.operators.bloom import bloom_semi_join
from cabtrace.operators.curve import with_curve_position
from cabtrace.operators.heavy_hitters import HeavyHitters
from cabtrace.operators.ordered import assign_range_blocks, running_total
from cabtrace.operators.skew import find_hot_keys, is_hot_key
from cabtrace.operators.tracks import explode_track_fixes
from cabtrace.schemas import COORDINATE_COLUMNS
from cabtrace.session import estimate_task_count
from cabtrace.sources.buckets import start_month
from cabtrace.sources.scratch import COMPACT_PARQUET_OPTIONS, materialize


def rejection_reason(records: DataFrame) -> Column:
    """Return the name of the first field that fails validation, or null for a valid record."""
    failure_conditions = {
        "trip_id": isnull("original_trip_id"),
        "taxi_id": isnull("taxi_id"),
        "timestamp": isnull(utc_time("start_epoch")),
        "missing_data": isnull("missing_data"),
        "polyline": ~polyline.is_well_formed(),
    }
    if "unreadable_line" in records.columns:
        failure_conditions = {
            "fields": isnotnull("unreadable_line"),
            **failure_conditions,
        }
    return first_failed_check(failure_conditions)


def assign_trip_ids(records: DataFrame, first_trip_id: int = 1) -> DataFrame:
    """Add a `refusal` column and assign consecutive trip ids to accepted records in record order.

    Records are not deduplicated by original trip id.
    """
    return assign_ids_to_accepted(
        records.withColumn("refusal", rejection_reason(records)), first_trip_id
    )


def assign_ids_to_accepted(validated: DataFrame, first_trip_id: int) -> DataFrame:
    """Assign consecutive trip ids, in record_no order, to rows with a null `refusal`."""
    numbered = running_total(
        validated, ["record_no"], expr("int(refusal IS NULL)"), "trip_id"
    )
    trip_id = when(isnull("refusal"), col("trip_id") + (first_trip_id - 1))
    return numbered.withColumn("trip_id", trip_id)


def build_trip_tables(batch: DataFrame) -> dict[str, DataFrame]:
    """Build the trips, origin_calls and origin_stands rows from records that have a trip_id.

    The store does not allow nulls, so day_type defaults to '' and missing_data to false.
    """
    return {
        "trips": batch.select(
            "trip_id",
            "original_trip_id",
            "taxi_id",
            utc_time("start_epoch").alias("start_time"),
            expr("coalesce(day_type, '') AS day_type"),
            expr("coalesce(missing_data, false) AS missing_data"),
        ),
        "origin_calls": batch.selectExpr(
            "trip_id", "origin_call AS caller_id"
        ).dropna(),
        "origin_stands": batch.selectExpr(
            "trip_id", "origin_stand AS stand_id"
        ).dropna(),
    }


def with_start_month(records: DataFrame) -> DataFrame:
    """Add the start month used to partition a record's path rows."""
    return records.select("*", start_month(utc_time("start_epoch")))


def explode_fixes(batch: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode `track` into one row per fix, with `keep_columns`, idx, longitude and latitude."""
    return explode_track_fixes(batch, keep_columns)


class IndexedFixes(NamedTuple):
    """Result of indexing `size` fixes. `paths` holds them with a point_id instead of coordinates.

    `new_points` holds the points not yet stored, and `uses` holds each point's usage `count`.
    """

    paths: DataFrame
    new_points: DataFrame
    uses: DataFrame
    size: int

    def most_used_points(self) -> HeavyHitters:
        return HeavyHitters.of(self.uses, "point_id", self.size)


def index_fixes(
    fixes: DataFrame,
    existing_points: DataFrame | None = None,
    after_id: int = 0,
    coordinates: DataFrame | None = None,
) -> IndexedFixes:
    """Assign each fix the id of the existing point at its coordinate, or a new point id.

    A single sort along the space-filling curve deduplicates the coordinates, counts their usage,
    assigns ids to the new ones and maps each fix to its point. Existing points are pruned with a
    Bloom filter of the coordinates, so the shuffle is proportional to the batch size. `fixes` is
    read once if `coordinates` is given: a table with the same coordinates that is cheaper to scan.
    """
    passthrough_columns = fixes.drop(*COORDINATE_COLUMNS).columns
    coordinates = (fixes if coordinates is None else coordinates).select(
        COORDINATE_COLUMNS
    )
    is_hot = is_hot_key(
        COORDINATE_COLUMNS, find_hot_keys(coordinates, COORDINATE_COLUMNS)
    )
    # Pre-aggregate each hot coordinate to one row, so its fixes can be spread across partitions.
    hot_counts = materialize(
        coordinates.filter(is_hot).groupBy(COORDINATE_COLUMNS).count(),
        "hot-coordinates",
    )
    point_rows = hot_counts.withColumn("point_id", lit(None).cast("bigint"))
    keys = coordinates.filter(~is_hot).union(hot_counts.select(COORDINATE_COLUMNS))
    if existing_points is not None:
        candidate_points = bloom_semi_join(
            existing_points, keys, COORDINATE_COLUMNS, exact=False
        )
        point_rows = point_rows.unionByName(candidate_points, allowMissingColumns=True)
        keys = keys.union(candidate_points.select(COORDINATE_COLUMNS))

    df = fixes.withColumns({"_hot": is_hot, "count": when(~is_hot, 1)})
    df = with_curve_position(df.unionByName(point_rows, allowMissingColumns=True))
    fix_count = coordinates.count()
    num_partitions = estimate_task_count(
        fixes.sparkSession, fix_count + point_rows.count()
    )
    hash_partition = pmod(F.hash(*fixes.columns), lit(num_partitions))
    partitioned = (
        assign_range_blocks(df, ["curve"], with_curve_position(keys), num_partitions)
        .withColumn(
            "_block", when(col("_hot"), hash_partition).otherwise(col("_block"))
        )
        .select(
            *COORDINATE_COLUMNS,
            *passthrough_columns,
            "_block",
            "_hot",
            "count",
            "point_id",
        )
        .repartitionById(num_partitions, "_block")
    )
    # Recomputing the curve position is cheaper than shuffling it.
    ranked = materialize(
        _rank_new_points(with_curve_position(partitioned)),
        "ranked-fixes",
        COMPACT_PARQUET_OPTIONS,
    )

    new_point_counts = dict(ranked.groupBy("_block").agg(F.max("_rank")).collect())
    id_offsets = accumulate(
        (new_point_counts.get(block, 0) for block in range(num_partitions)),
        initial=after_id,
    )
    new_id = array_literal(id_offsets, LongType())[col("_block")] + col("_rank")
    numbered = ranked.withColumn("point_id", coalesce("point_id", new_id))
    point_usage = numbered.filter("count IS NOT NULL")
    paths = numbered.filter("NOT _hot").select(*passthrough_columns, "point_id")
    if not hot_counts.isEmpty():
        hot_points = broadcast(
            point_usage.filter(is_hot).select(*COORDINATE_COLUMNS, "point_id")
        )
        hot_fixes = (
            ranked.filter("_hot").drop("point_id").join(hot_points, COORDINATE_COLUMNS)
        )
        paths = paths.union(hot_fixes.select(paths.columns))
    new_points = numbered.filter("_new").select("point_id", *COORDINATE_COLUMNS)
    return IndexedFixes(
        paths, new_points, point_usage.select("point_id", "count"), fix_count
    )


def _rank_new_points(df: DataFrame) -> DataFrame:
    """Fill in each coordinate's existing point_id and add its `_rank` among the block's new points.

    Only the first row of each used coordinate holds its total `count`. Coordinates are set to null
    on all other rows, except for hot fixes.
    """
    curve_window = Window.partitionBy("_block").orderBy("curve", *COORDINATE_COLUMNS)
    peer_window = curve_window.rangeBetween(Window.currentRow, Window.currentRow)
    running_window = curve_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_first = row_number().over(curve_window) == rank().over(curve_window)
    aggregates = {
        "point_id": F.min("point_id").over(peer_window),
        "count": when(is_first, F.sum("count").over(peer_window)),
    }
    # Adding zero normalizes -0.0 to 0.0, which it compares equal to.
    coordinate_exprs = {
        axis: expr(f"if(count > 0 OR _hot, {axis} + 0D, NULL)")
        for axis in COORDINATE_COLUMNS
    }
    return (
        df.withColumns(aggregates)
        .withColumn("_new", expr("count IS NOT NULL AND point_id IS NULL"))
        .withColumn("_rank", count_if("_new").over(running_window))
        .withColumns(coordinate_exprs)
        .drop("curve")
    )


def build_points(coordinates: DataFrame, after_id: int = 0) -> DataFrame:
    """Assign ids from `after_id` + 1 to a materialized table's distinct coordinates in curve order.

    The output consists of long sorted runs, so each row group covers a compact area and a range of
    ids. The ids do not depend on the input partitioning.
    """
    return index_fixes(
        coordinates.select(COORDINATE_COLUMNS), after_id=after_id
    ).new_points
