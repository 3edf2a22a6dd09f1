"""Validate, repair or rebuild a store from legacy CSV exports too dirty for the standard loader.

All three jobs take lines in the `trip_csv_lines` schema, as read by `sources.csv.read_csv_lines`.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, trim, when

from cabtrace.functions import polyline
from cabtrace.functions.fields import (
    first_character,
    first_failed_check,
    to_flag,
    to_integer,
)
from cabtrace.functions.geo import COORDINATE_DECIMALS, as_decimal
from cabtrace.jobs.maintain import clear_load_log
from cabtrace.jobs.normalize import (
    explode_fixes,
    index_fixes,
    build_trip_tables,
    with_start_month,
)
from cabtrace.operators.ordered import number_rows
from cabtrace.schemas import RECORD_FIELDS
from cabtrace.sources.buckets import MONTH_COLUMN
from cabtrace.sources.csv import INTEGER_FIELDS, split_lines
from cabtrace.sources.point_uses import merge_point_usage
from cabtrace.sources.results import save_result
from cabtrace.sources.scratch import materialize
from cabtrace.sources.tables import side_by_side, write_table, write_tables
from cabtrace.store import Store

_QUARANTINE_COLUMNS = ["line_no", "file_name", "line_text", "problem"]


class RefusedLinesError(ValueError):
    """Raised when strict validation finds lines that would fail a load."""


def _strict_rejection_reason() -> Column:
    def is_invalid_integer(name: str) -> Column:
        return isnull(to_integer(name, allow_point_zero=False))

    def is_invalid_origin(name: str) -> Column:
        return isnotnull(name) & isnull(to_integer(name))

    return first_failed_check(
        {
            "fields": ~col("has_nine_fields"),
            "trip_id": is_invalid_integer("original_trip_id"),
            "origin_call": is_invalid_origin("origin_call"),
            "origin_stand": is_invalid_origin("origin_stand"),
            "taxi_id": is_invalid_integer("taxi_id"),
            "timestamp": is_invalid_integer("start_epoch"),
            "day_type": expr("NOT length(day_type) <=> 1"),
            "missing_data": isnull(to_flag("missing_data")),
            "polyline": ~polyline.is_well_formed(),
        }
    )


def _add_rejection_reason(lines: DataFrame, reason: Column) -> DataFrame:
    """Split lines into fields, add `problem` and materialize. Only rejected lines keep raw text."""
    validated = split_lines(lines).withColumn("problem", reason)
    rejected_text = when(isnotnull("problem"), col("line_text"))
    return materialize(
        validated.withColumn("line_text", rejected_text), "checked-lines"
    )


def _select_rejected_lines(validated: DataFrame) -> DataFrame:
    return validated.filter("problem IS NOT NULL").select(_QUARANTINE_COLUMNS)


def _to_typed_records(validated: DataFrame, **overrides: Column) -> DataFrame:
    integer_cols = {name: to_integer(name) for name in INTEGER_FIELDS}
    flag = to_flag(trim("missing_data"))
    typed = validated.withColumns({**integer_cols, "missing_data": flag, **overrides})
    return typed.filter("problem IS NULL").select("line_no", *RECORD_FIELDS)


def validate_lines(lines: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """Validate against the strict schema and return rejected lines with their first failed check.

    Rejected lines are saved unchanged to `<out_dir>/quarantine`, and valid lines as typed records
    to `<out_dir>/records`. With `strict`, any rejected line raises `RefusedLinesError` before a
    record is written.
    """
    validated = _add_rejection_reason(lines, _strict_rejection_reason())
    rejected = save_result(_select_rejected_lines(validated), out_dir, "quarantine")
    if strict and (count := rejected.count()):
        raise RefusedLinesError(
            f"{count} lines were refused; see {out_dir}/quarantine."
        )
    save_result(_to_typed_records(validated), out_dir, "records")
    return rejected


def stage_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Save lines as the typed table `<out_dir>/staged_trips`, repairing fields instead of failing.

    Unparseable numbers and flags become null, malformed polylines become '[]', and `call_type` and
    `day_type` are truncated to their first character. Lines without nine fields go to
    `<out_dir>/quarantine/fields`.
    """
    validated = _add_rejection_reason(
        lines, first_failed_check({"fields": ~col("has_nine_fields")})
    )
    repaired = _to_typed_records(
        validated,
        call_type=first_character("call_type"),
        day_type=first_character("day_type"),
        polyline=polyline.empty_if_malformed(),
    )
    write_tasks = [
        partial(save_result, repaired, out_dir, "staged_trips"),
        partial(
            save_result,
            _select_rejected_lines(validated),
            f"{out_dir}/quarantine",
            "fields",
        ),
    ]
    return side_by_side(lines.sparkSession, write_tasks)[0]


def rebuild_store(
    lines: DataFrame, store_dir: str, decimals: int = COORDINATE_DECIMALS
) -> Store:
    """Overwrite the store in `store_dir` with the trips in `lines`, numbered from 1 in line order.

    Points are deduplicated on coordinates rounded to `decimals` places. Staged lines missing a trip
    id, taxi id or start time go to `<store_dir>/quarantine/not_trips`. Every table is fully
    overwritten and ids are deterministic, so the job can safely be rerun after a failure.
    """
    spark = lines.sparkSession
    staged = stage_lines(lines, store_dir)
    is_valid = "original_trip_id IS NOT NULL AND taxi_id IS NOT NULL AND start_epoch IS NOT NULL"
    rejected = staged.filter(f"NOT ({is_valid})")
    numbered = number_rows(staged.filter(is_valid), ["line_no"], "trip_id")
    batch = materialize(
        numbered.withColumn("track", polyline.parse(decimals=decimals)).drop(
            "polyline"
        ),
        "rebuild",
    )

    def overwrite_track_tables() -> None:
        indexed = index_fixes(
            explode_fixes(with_start_month(batch), ["trip_id", MONTH_COLUMN])
        )
        write_table(indexed.new_points, store_dir, "gps_points", "overwrite")
        write_table(indexed.paths, store_dir, "trip_paths", "overwrite", indexed.size)
        merge_point_usage(spark, store_dir, indexed.most_used_points(), "rebuild")

    clear_load_log(spark, store_dir)
    side_by_side(
        spark,
        [
            overwrite_track_tables,
            partial(write_tables, build_trip_tables(batch), store_dir, "overwrite"),
            partial(save_result, rejected, f"{store_dir}/quarantine", "not_trips"),
        ],
    )
    return Store(spark, store_dir)


def point_usage(store: Store, decimals: int = COORDINATE_DECIMALS) -> DataFrame:
    """Return each fix with decimal coordinates and the count of path rows referencing its point."""
    usage_counts = store.paths.groupBy("point_id").agg(F.count("*").alias("point_uses"))
    fixes = store.attach_points(
        store.paths, store.points.join(usage_counts, "point_id")
    )
    return fixes.join(store.trips, "trip_id").select(
        "trip_id",
        "idx",
        "original_trip_id",
        "taxi_id",
        as_decimal("longitude", decimals).alias("longitude"),
        as_decimal("latitude", decimals).alias("latitude"),
        "point_uses",
    )
