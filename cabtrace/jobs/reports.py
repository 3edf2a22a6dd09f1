"""Run sets of analyses as reports, saving each result to a directory named after its analysis."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cabtrace.operators.relational import sort_result, union_all
from cabtrace.plans import encounters, fleet, places, profile, schedule
from cabtrace.sources.results import save_result
from cabtrace.sources.scratch import scratch_scope
from cabtrace.sources.tables import side_by_side
from cabtrace.store import Store

log = logging.getLogger(__name__)


class Analysis(NamedTuple):
    compute: Callable[..., DataFrame]
    order: Sequence[str] = ()
    reads_the_clock: bool = False


FLEET_REPORT = {
    "dataset_counts": Analysis(fleet.dataset_counts),
    "avg_trips_per_taxi": Analysis(fleet.avg_trips_per_taxi),
    "top_taxis": Analysis(fleet.top_taxis, fleet.ORDER_BY_TRIPS_DESC),
    "top_call_type": Analysis(fleet.top_call_type),
    "call_type_profile": Analysis(
        fleet.call_type_profile, ["call_type"], reads_the_clock=True
    ),
    "taxi_totals": Analysis(fleet.taxi_totals, ["-total_hours", "taxi_id"]),
    "trips_near_landmark": Analysis(places.trips_near_landmark, ["original_trip_id"]),
    "invalid_trip_count": Analysis(fleet.invalid_trip_count),
    "close_pairs_by_start": Analysis(encounters.close_pairs_by_start),
    "midnight_crossers": Analysis(
        schedule.midnight_crossers, ["original_trip_id"], reads_the_clock=True
    ),
    "circular_trips": Analysis(places.circular_trips, ["original_trip_id"]),
    "top_idle_taxis": Analysis(schedule.top_idle_taxis, schedule.ORDER_BY_IDLE_DESC),
}

# The additional analyses run only when explicitly requested.
ANALYSES = {
    **FLEET_REPORT,
    "taxi_encounters": Analysis(encounters.taxi_encounters),
    "daily_fleet_report": Analysis(
        fleet.daily_fleet_report, ["local_date", "call_type"], reads_the_clock=True
    ),
}


class ReportError(RuntimeError):
    """Raised when one or more analyses in a report fail. Successful results are still saved."""

    def __init__(self, failures: Mapping[str, Exception]):
        super().__init__(f"These analyses failed: {', '.join(failures)}.")
        self.failures = dict(failures)


def save_analysis(
    name: str,
    store: Store,
    out_dir: str,
    file_format: str = "parquet",
    zone: str = "UTC",
) -> DataFrame:
    """Run one of `ANALYSES`, save the sorted result to `<out_dir>/<name>`, and read it back."""
    compute, sort_order, uses_timezone = ANALYSES[name]
    result = compute(store, zone=zone) if uses_timezone else compute(store)
    return sort_result(
        save_result(sort_result(result, sort_order), out_dir, name, file_format),
        sort_order,
    )


@scratch_scope()
def run_fleet_report(
    spark: SparkSession,
    store_dir: str,
    out_dir: str,
    names: Iterable[str] = FLEET_REPORT,
    file_format: str = "parquet",
    zone: str = "UTC",
    trip_ids: tuple[int, int] | None = None,
) -> DataFrame:
    """Run and save the named analyses, returning each `analysis` with its `result_rows` count.

    Time bands and day boundaries use `zone`. `trip_ids` limits the report to an inclusive range.
    """
    names = list(names)
    if unknown := [name for name in names if name not in ANALYSES]:
        raise ValueError(f"Unknown analyses {unknown}; choose from {list(ANALYSES)}.")
    store = Store(spark, store_dir, share_views=len(names) > 1, trip_ids=trip_ids)
    save_tasks = {
        name: partial(save_analysis, name, store, out_dir, file_format, zone)
        for name in names
    }
    return union_all(
        result.selectExpr(f"'{name}' AS analysis", "count(*) AS result_rows")
        for name, result in _save_all(spark, save_tasks).items()
    )


PROFILE_ANALYSES = {
    "headline_figures": profile.headline_figures,
    "start_time_density": profile.start_time_density,
    "column_profile": profile.column_profile,
    "first_records": profile.first_records,
    "preview_trips": profile.preview_trips,
    "call_type_counts": profile.call_type_counts,
    "day_type_counts": profile.day_type_counts,
    "holiday_counts": profile.holiday_counts,
    "missing_data_trips": profile.missing_data_trips,
    "first_missing_trajectory": profile.first_missing_trajectory,
    "top_taxis": fleet.busiest_taxis,
}


def profile_delivery(
    raw: DataFrame, out_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Run `PROFILE_ANALYSES` on raw records, save the results, and return the summary metrics."""

    def run_and_save(name: str) -> DataFrame:
        return save_result(PROFILE_ANALYSES[name](raw), out_dir, name, file_format)

    save_tasks = {name: partial(run_and_save, name) for name in PROFILE_ANALYSES}
    return _save_all(raw.sparkSession, save_tasks)["headline_figures"]


def _save_all(
    spark: SparkSession, save_tasks: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Run all save tasks to completion, then raise `ReportError` if any failed."""

    def try_save(name: str) -> DataFrame | Exception:
        try:
            return save_tasks[name]()
        except Exception as error:
            log.error("%s failed: %s", name, error)
            return error

    results = dict(
        zip(
            save_tasks,
            side_by_side(spark, [partial(try_save, name) for name in save_tasks]),
        )
    )
    failures = {
        name: error for name, error in results.items() if isinstance(error, Exception)
    }
    if failures:
        raise ReportError(failures) from next(iter(failures.values()))
    return results
