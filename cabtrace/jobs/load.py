"""Load deliveries into the store with exactly-once semantics.

Five Parquet tables cannot be written in one transaction, so loads are idempotent instead. A batch
is identified by a fingerprint of its records. Its trip id range is reserved in the `load_log` table
before any trip is written, and a second entry marks it complete. After a failure, rerun the same
load: it reuses the reserved ids and inserts only the missing rows. Concurrent writers are not
supported.

Records are validated and parsed as they are written to a single staging table. CSV records are also
counted there, so ids are assigned without a shuffle; for other records, only the keys are sorted.
The log also tracks the ids in use, so a load does not need to scan the stored paths.
"""

import logging
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    sha2,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from cabtrace.functions import polyline
from cabtrace.jobs.normalize import (
    IndexedFixes,
    explode_fixes,
    index_fixes,
    assign_ids_to_accepted,
    rejection_reason,
    build_trip_tables,
    with_start_month,
)
from cabtrace.operators.bloom import bloom_semi_join
from cabtrace.operators.heavy_hitters import HeavyHitters
from cabtrace.operators.relational import find_rows_to_insert, union_all
from cabtrace.schemas import COORDINATE_COLUMNS, RECORD_FIELDS, SCHEMAS, STORE_KEYS
from cabtrace.session import estimate_task_count
from cabtrace.sources.buckets import MONTH_COLUMN, start_month
from cabtrace.sources.csv import delivered_records, scan_delivery
from cabtrace.sources.csv_lines import number_in_file_order
from cabtrace.sources.files import ensure_directory
from cabtrace.sources.point_uses import merge_point_usage
from cabtrace.sources.results import save_result
from cabtrace.sources.scratch import COMPACT_PARQUET_OPTIONS, materialize, scratch_scope
from cabtrace.sources.tables import (
    read_table,
    side_by_side,
    create_small_df,
    table_path,
    write_table,
)
from cabtrace.store import Store

log = logging.getLogger(__name__)

_ACCEPTED = "refusal IS NULL"
_REFUSED = "refusal IS NOT NULL"


@dataclass(frozen=True)
class LoadedBatch:
    """Summary of a batch load. `repeated` is true if the batch was already fully loaded."""

    batch_id: str
    first_trip_id: int
    trips: int
    refused: int
    repeated: bool = False


class _NumberedBatch(NamedTuple):
    """A batch's `trips` with zero-based ids, the same trips with `tracks`, and rejected records."""

    trips: DataFrame
    tracks: DataFrame
    refused: DataFrame

    def identity(self) -> tuple[str, int, int]:
        """Return the batch id, trip count and rejected record count.

        The id depends on the records and their order, not on their format, files or record_no.
        """
        records = self.trips.select("record_hash", "trip_id").unionByName(
            self.refused.select("record_hash", "refusal"), allowMissingColumns=True
        )
        hash_sum = F.sum(xxhash64("record_hash", "trip_id").cast("decimal(38,0)"))
        batch_id = substring(sha2(concat_ws(":", count("*"), hash_sum), 256), 1, 32)
        return tuple(records.agg(batch_id, count("trip_id"), count("refusal")).first())


def create_store(spark: SparkSession, folder: str) -> Store:
    """Create any missing store tables as empty tables."""
    for name in [*STORE_KEYS, "load_log"]:
        ensure_directory(spark, table_path(folder, name))
    return Store(spark, folder)


def load_csv(spark: SparkSession, source: str, folder: str) -> LoadedBatch:
    """Load the CSV files at `source` as one batch into the store in `folder`."""
    with scratch_scope():
        lines = scan_delivery(
            spark, source, prepare=_validate_records, tallied=_ACCEPTED
        )
        return _load_staged(lines, _number_lines, folder)


def load_batch(records: DataFrame, folder: str) -> LoadedBatch:
    """Append records with the `raw_trips` schema to the store in `folder`, creating it if needed.

    Trip ids continue from the maximum in any table, and existing points are reused. Rejected
    records go to `<folder>/quarantine/<batch id>` with their reason. Existing rows never change.
    """
    with scratch_scope():
        with_row_ids = records.withColumn("place", monotonically_increasing_id())
        staged = materialize(
            _validate_records(with_row_ids), "staged-batch", COMPACT_PARQUET_OPTIONS
        )
        return _load_staged(staged, _number_records, folder)


def _validate_records(records: DataFrame) -> DataFrame:
    """Add `record_hash` and `refusal`, and replace accepted polylines with a parsed `track`."""
    # CSV cannot distinguish empty strings from nulls, so the hash treats them as equal.
    fields = [coalesce(col(name).cast("string"), lit("")) for name in RECORD_FIELDS]
    is_accepted = isnull("refusal")
    return records.withColumns(
        {"record_hash": xxhash64(*fields), "refusal": rejection_reason(records)}
    ).withColumns(
        {
            "track": when(is_accepted, polyline.parse()),
            "polyline": when(~is_accepted, col("polyline")),
        }
    )


def _number_lines(lines: DataFrame) -> _NumberedBatch:
    """Assign zero-based trip ids to staged CSV lines using their `tally` counter."""
    steps = [
        partial(
            number_in_file_order, lines.filter(_ACCEPTED), "trip_id", counter="tally"
        ),
        partial(delivered_records, lines),
    ]
    one_based_trips, records = side_by_side(lines.sparkSession, steps)
    trips = one_based_trips.withColumn("trip_id", col("trip_id") - 1)
    return _NumberedBatch(trips, trips, records.filter(_REFUSED))


def _number_records(staged: DataFrame) -> _NumberedBatch:
    """Assign zero-based trip ids to unordered staged records that have a unique `place`."""
    narrow = staged.filter(_ACCEPTED).drop("track", "polyline", "unreadable_line")
    trips = materialize(
        assign_ids_to_accepted(narrow, first_trip_id=0),
        "numbered-batch",
        COMPACT_PARQUET_OPTIONS,
    )
    num_partitions = estimate_task_count(
        staged.sparkSession, explode_fixes(staged, []).count()
    )
    tracks = (
        staged.select("place", "track")
        .repartition(num_partitions, "place")
        .hint("merge")
    )
    with_tracks = trips.repartition(num_partitions, "place").join(tracks, "place")
    return _NumberedBatch(trips, with_tracks, staged.filter(_REFUSED))


def _load_staged(
    staged: DataFrame, number: Callable[[DataFrame], _NumberedBatch], folder: str
) -> LoadedBatch:
    """Load the materialized output of `_validate_records` into the store."""
    spark = staged.sparkSession
    store = create_store(spark, folder)

    def identify_batch() -> tuple[_NumberedBatch, str, int, int]:
        numbered_batch = number(staged)
        return numbered_batch, *numbered_batch.identity()

    (numbered, batch_id, trip_count, rejected_count), (max_trip_id, max_point_id) = (
        side_by_side(spark, [identify_batch, partial(_get_max_ids, store)])
    )
    log_entries = store.load_log().filter(col("batch_id") == batch_id).collect()
    first_trip_id = log_entries[0].first_trip_id if log_entries else max_trip_id + 1
    already_loaded = any(entry.complete for entry in log_entries)
    batch = LoadedBatch(
        batch_id, first_trip_id, trip_count, rejected_count, already_loaded
    )
    if already_loaded:
        return batch

    log.info("%s %s", "Resuming" if log_entries else "Loading", batch)
    in_batch = col("trip_id").between(first_trip_id, first_trip_id + trip_count - 1)

    def append_rows(name: str, df: DataFrame) -> None:
        df = df.withColumn("trip_id", col("trip_id") + first_trip_id)
        if log_entries:
            df = find_rows_to_insert(
                df, store.table(name).filter(in_batch), STORE_KEYS[name]
            )
        write_table(df, folder, name, "append")

    def append_trips() -> None:
        if not log_entries:
            _append_load_log(store, batch, max_point_id, complete=False)
        tables = build_trip_tables(numbered.trips)
        side_by_side(spark, [partial(append_rows, *table) for table in tables.items()])

    def quarantine_rejected() -> None:
        rejected = numbered.refused.drop("place", "record_hash", "track")
        save_result(rejected, f"{folder}/quarantine", batch_id)

    def append_points() -> IndexedFixes:
        fixes = explode_fixes(
            with_start_month(numbered.tracks), ["trip_id", MONTH_COLUMN]
        )
        return _index_and_write_points(
            fixes, store, max_point_id, explode_fixes(staged, [])
        )

    indexed = side_by_side(spark, [append_points, append_trips, quarantine_rejected])[0]
    append_rows("trip_paths", indexed.paths)
    # The usage summary needs a new paths table to be marked as bucketed, which is only certain now.
    merge_point_usage(spark, folder, indexed.most_used_points(), batch_id)
    _append_load_log(store, batch, max_point_id, complete=True)
    return batch


def _get_max_ids(store: Store, tables: Iterable[str] = STORE_KEYS) -> tuple[int, int]:
    """Return the maximum trip id and point id used in `tables` or reserved by a batch, or 0.

    Ids referenced by orphaned rows must not be reused for new trips or points. Loads never leave
    orphans, so the tables that might contain them are scanned only until the log has an entry.
    """
    reserved_ids = store.load_log().selectExpr(
        "first_trip_id + trips - 1 AS trip_id", "points_above AS point_id"
    )
    tables_to_scan = (
        tables if reserved_ids.dropna().isEmpty() else ["trips", "gps_points"]
    )
    keys = ["trip_id", "point_id"]
    used_ids = union_all(
        df.select([key if key in df.columns else lit(None).alias(key) for key in keys])
        for df in [reserved_ids, *map(store.table, tables_to_scan)]
    )
    return tuple(used_ids.agg(*(zeroifnull(F.max(key)) for key in keys)).first())


def _append_load_log(
    store: Store, batch: LoadedBatch, points_above: int, complete: bool
) -> None:
    counts = (batch.trips, batch.refused)
    entry = (batch.batch_id, batch.first_trip_id, *counts, points_above, complete)
    entry_df = create_small_df(store.spark, [entry], SCHEMAS["load_log"])
    write_table(entry_df, store.folder, "load_log", "append")


def _index_and_write_points(
    fixes: DataFrame,
    store: Store,
    max_point_id: int,
    coordinates: DataFrame | None = None,
) -> IndexedFixes:
    """Run `index_fixes` against the store's existing points and append the new ones."""
    existing_points = store.points if store.points.inputFiles() else None
    indexed = index_fixes(fixes, existing_points, max_point_id, coordinates)
    write_table(indexed.new_points, store.folder, "gps_points", "append")
    return indexed


@scratch_scope()
def merge_staged_fixes(staged: DataFrame, folder: str) -> None:
    """Complete a load from its staged fixes (trip_id, idx, latitude, longitude).

    Missing points and path rows are inserted; existing path rows take precedence over staged ones.
    Fixes of unknown trips go to `<folder>/quarantine/staged_fixes`. The merge is idempotent.
    """
    store = Store(staged.sparkSession, folder)
    path_keys = STORE_KEYS["trip_paths"]
    known_trips = store.trips.select("trip_id", start_month(), lit(True).alias("known"))
    fixes = materialize(
        staged.dropDuplicates(path_keys).join(known_trips, "trip_id", "left"), "staged"
    )

    def quarantine_unmatched() -> None:
        unmatched = fixes.filter("known IS NULL").selectExpr(
            *staged.columns, "'trip_id' AS refusal"
        )
        save_result(unmatched, f"{folder}/quarantine", "staged_fixes")

    def merge_matched() -> None:
        matched = fixes.filter("known")
        _, max_point_id = _get_max_ids(store, ["gps_points", "trip_paths"])
        paths = _index_and_write_points(
            matched.dropna(subset=COORDINATE_COLUMNS), store, max_point_id
        ).paths
        new_paths = materialize(
            paths.join(store.paths_around(matched), path_keys, "left_anti"), "absent"
        )
        if insert_count := new_paths.count():
            write_table(new_paths, folder, "trip_paths", "append")
            point_usage = HeavyHitters.of(
                new_paths.groupBy("point_id").count(), "point_id", insert_count
            )
            merge_point_usage(store.spark, folder, point_usage, uuid.uuid4().hex)

    side_by_side(store.spark, [merge_matched, quarantine_unmatched])


def loaded_trips(store: Store) -> DataFrame:
    """Return each loaded trip with its origins, fix and point counts, and end coordinates."""
    per_trip = store.paths.groupBy("trip_id").agg(
        expr("count(*) AS n_fixes"),
        expr("count(DISTINCT point_id) AS n_points"),
        expr("max_by(point_id, idx) AS point_id"),
    )
    track_stats = materialize(per_trip, "loaded-tracks")
    end_point_ids = materialize(
        track_stats.select("point_id").distinct(), "last-points"
    )
    points = bloom_semi_join(store.points, end_point_ids, ["point_id"], exact=False)
    trip_ends = store.attach_points(track_stats, points, how="left").selectExpr(
        "trip_id", "n_fixes", "n_points", "longitude AS end_lon", "latitude AS end_lat"
    )
    trips = store.attach_origins(store.trips).join(trip_ends, "trip_id", "left")
    return trips.fillna(0, ["n_fixes", "n_points"])
