"""Tests for store loads, repairs, rebuilds and crash recovery. Malformed CSV data is synthetic."""

import csv
import io
import random
from collections.abc import Iterator
from pathlib import Path

import pytest

from cabtrace.jobs import csv_exports, load, maintain
from cabtrace.jobs.merge import merge_exports
from cabtrace.plans.audit import check_store_constraints
from cabtrace.schemas import CSV_HEADER, RECORD_FIELDS, SCHEMAS
from cabtrace.sources.csv import (
    HeaderError,
    export_trips_csv,
    read_csv_lines,
    read_trips_csv,
    scan_delivery,
    split_lines,
    write_trips_csv,
)
from cabtrace.sources.csv_lines import number_in_file_order
from cabtrace.sources.tables import read_table, create_small_df
from cabtrace.store import Store
from tests import awkward
from tests.helpers import (
    assert_rows_equal,
    at,
    get_physical_plan,
    raw_trips,
    make_record,
    collect_rows,
    create_isolated_session,
    write_input_tables,
    write_rows,
)

pytestmark = pytest.mark.side_by_side

HEADER = ",".join(CSV_HEADER.values())

FIRST_BATCH = [
    make_record(10, [at(), at(), at(50)], origin_call=7),
    make_record(20, "[[1,2"),
    make_record(30, [], origin_stand=3),
    make_record(40, [at(50), at(90)], missing_data=None),
    make_record(50, [at(50), [0.0, -0.0]], origin_call=7, origin_stand=3),
]
SECOND_BATCH = [make_record(60, [at(50), at(120), [-0.0, 0.0]], origin_stand=4)]


class SimulatedCrash(Exception):
    """Raised to simulate a crash during a write."""


def read_validated_trips(spark, store_dir) -> list[tuple]:
    """Assert that the store has no constraint violations and return its trips with their tracks."""
    store = Store(spark, str(store_dir))
    assert collect_rows(check_store_constraints(store).filter("violations > 0")) == []
    return sorted(collect_rows(maintain.nested_trips(store)))


def extract_track(nested_trip: tuple) -> list[list[float]]:
    return [list(fix) for fix in zip(*nested_trip[-2:])]


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


@pytest.fixture(scope="module")
def loaded_at_once(spark, tmp_path_factory) -> list[tuple]:
    store_dir = tmp_path_factory.mktemp("store")
    load.load_batch(raw_trips(spark, FIRST_BATCH + SECOND_BATCH), str(store_dir))
    return read_validated_trips(spark, store_dir)


def test_load_preserves_fixes_and_assigns_sequential_trip_ids(loaded_at_once):
    tracks = {trip[0]: extract_track(trip) for trip in loaded_at_once}
    assert tracks == {
        1: [at(), at(), at(50)],
        2: [],
        3: [at(50), [0, 0]],
        4: [at(50), at(120), [0, 0]],
    }


def test_incremental_load_matches_full_load_and_is_idempotent(
    spark, tmp_path, loaded_at_once
):
    first = load.load_batch(raw_trips(spark, FIRST_BATCH), str(tmp_path))
    second = load.load_batch(raw_trips(spark, SECOND_BATCH), str(tmp_path))
    assert (first.trips, first.refused, second.first_trip_id) == (3, 2, 4)
    assert read_validated_trips(spark, tmp_path) == loaded_at_once
    assert Store(spark, str(tmp_path)).points.count() == 4

    rejected_df = spark.read.parquet(str(tmp_path / "quarantine" / first.batch_id))
    assert_rows_equal(
        rejected_df, [(*FIRST_BATCH[1], "polyline"), (*FIRST_BATCH[3], "missing_data")]
    )

    files = list_data_files(tmp_path)
    reordered_df = raw_trips(spark, FIRST_BATCH[::-1]).repartition(3)
    assert load.load_batch(reordered_df, str(tmp_path)).repeated
    assert list_data_files(tmp_path) == files


@pytest.fixture(scope="module")
def stops() -> Iterator[set[tuple[str, str]]]:
    """Yield a mutable set of (folder, table) pairs whose next write crashes partway through."""
    pending_crashes = set()
    original_write_table = load.write_table

    def write_or_crash(df, folder, name, mode):
        if (folder, name) not in pending_crashes:
            return original_write_table(df, folder, name, mode)
        pending_crashes.remove((folder, name))
        original_write_table(df.limit(1), folder, name, mode)
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(load, "write_table", write_or_crash)
        yield pending_crashes


@pytest.mark.parametrize("table", ["trips", "gps_points", "trip_paths"])
def test_interrupted_load_resumes_with_original_ids(
    spark, tmp_path, stops, loaded_at_once, table
):
    stops.add((str(tmp_path), table))
    with pytest.raises(SimulatedCrash):
        load.load_batch(raw_trips(spark, FIRST_BATCH), str(tmp_path))
    load.load_batch(raw_trips(spark, SECOND_BATCH), str(tmp_path))
    assert not load.load_batch(raw_trips(spark, FIRST_BATCH), str(tmp_path)).repeated
    assert read_validated_trips(spark, tmp_path) == loaded_at_once


def test_orphaned_files_from_killed_write_are_not_committed(spark, tmp_path):
    stale_task_dir = (
        tmp_path / "origin_stands.parquet/_temporary/0/task_202401010000_0001_m_000000"
    )
    write_rows(stale_task_dir / "part-00000-old.parquet", "origin_stands", [(1, 4)])
    load.load_batch(raw_trips(spark, SECOND_BATCH), str(tmp_path))
    assert_rows_equal(read_table(spark, str(tmp_path), "origin_stands"), [(1, 4)])


def test_load_handles_skewed_coordinates(cramped, tmp_path):
    tracks = [[at()] * 20 + [at(n, 5)] for n in range(30)]
    records = [make_record(*trip) for trip in enumerate(tracks)]
    load.load_batch(raw_trips(cramped, records), str(tmp_path))
    assert [
        extract_track(trip) for trip in read_validated_trips(cramped, tmp_path)
    ] == tracks


def test_csv_records_are_numbered_across_files_and_splits(spark, tmp_path):
    ids_by_file = {
        "a.csv": range(900, 0, -1),
        "b.csv": [],
        "c d.csv": range(1_000, 1_300),
    }
    for name, trip_ids in ids_by_file.items():
        lines = [f'{n},A,117.0,,1,1372636800,A,False,"[[-8.6,41.1]]"' for n in trip_ids]
        (tmp_path / name).write_text("\r\n".join([HEADER, *lines]))
    small_split_session = create_isolated_session(
        spark, {"spark.sql.files.maxPartitionBytes": 7_000}
    )
    records_df = read_trips_csv(small_split_session, str(tmp_path))
    in_file_order = enumerate(
        (n for trip_ids in ids_by_file.values() for n in trip_ids), start=1
    )
    actual_df = records_df.select(
        "record_no", "original_trip_id", "origin_call", "polyline"
    )
    assert_rows_equal(
        actual_df, [(*numbered, 117, "[[-8.6,41.1]]") for numbered in in_file_order]
    )


def write_input_csv(path: Path, records: list[tuple]) -> None:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([CSV_HEADER.values(), *(row[1:] for row in records)])


@pytest.mark.parametrize("space", [" ", "\n"], ids=["single lines", "line breaks"])
def test_csv_trip_ids_are_consecutive_despite_rejected_records(spark, tmp_path, space):
    rng = random.Random(4)
    templates = ["[[{},1]]"] * 9 + ["[[{}"] * 4 + [f"[[{{}},{space}1]]"]
    records = [
        make_record(n, rng.choice(templates).format(n), taxi_id=n)
        for n in range(1, 161)
    ]
    write_input_csv(tmp_path / "csv" / "a.csv", records[:50])
    write_input_csv(tmp_path / "csv" / "b.csv", records[50:])
    # Each task reads several small splits.
    split_conf = {
        "spark.sql.files.maxPartitionBytes": 700,
        "spark.sql.files.maxPartitionNum": 4,
    }
    store = Store(spark, str(tmp_path / "store"))
    batch = load.load_csv(
        create_isolated_session(spark, split_conf), str(tmp_path / "csv"), store.folder
    )

    accepted = [row[0] for row in records if row[-1].endswith("]")]
    expected = [(trip_id, n, float(n)) for trip_id, n in enumerate(accepted, start=1)]
    assert_rows_equal(store.fixes().select("trip_id", "taxi_id", "longitude"), expected)
    rejected_df = spark.read.parquet(f"{store.folder}/quarantine/{batch.batch_id}")
    assert_rows_equal(
        rejected_df.select("record_no"), zip(set(range(1, 161)) - set(accepted))
    )
    assert load.load_batch(raw_trips(spark, records), store.folder).repeated


def test_filtered_lines_are_numbered_without_shuffle(spark, tmp_path):
    write_input_csv(
        tmp_path / "a.csv", [make_record(n, taxi_id=n) for n in range(1, 31)]
    )
    predicate = "taxi_id % 3 = 0"
    lines_df = scan_delivery(spark, str(tmp_path), tallied=predicate).filter(predicate)
    numbered_df = number_in_file_order(lines_df, "n", counter="tally").select(
        "n", "taxi_id"
    )
    assert "hashpartitioning" not in get_physical_plan(
        numbered_df
    ) and "Sort" not in get_physical_plan(numbered_df)
    assert_rows_equal(numbered_df, [(n, 3 * n) for n in range(1, 11)])


@pytest.mark.parametrize(
    "records", [[], [make_record(1, "[[1")]], ids=["no records", "all refused"]
)
def test_csv_without_valid_records_loads_no_trips(spark, tmp_path, records):
    write_input_csv(tmp_path / "a.csv", records)
    batch = load.load_csv(spark, str(tmp_path / "a.csv"), str(tmp_path / "store"))
    assert (batch.trips, batch.refused) == (0, len(records))
    assert Store(spark, str(tmp_path / "store")).trips.isEmpty()


def test_malformed_csv_records_are_quarantined_with_raw_text(spark, tmp_path):
    lines = [
        "1,A,,,7,100,A,False,[]",
        "2,A,,,7,100",
        "3,A,NA,,7,100,A,False,[]",
        "4,A,,,,100,A,True,[]",
    ]
    (tmp_path / "trips.csv").write_text("\n".join([HEADER, *lines]))
    batch = load.load_csv(spark, str(tmp_path / "trips.csv"), str(tmp_path / "store"))
    rejected_df = spark.read.parquet(
        str(tmp_path / "store" / "quarantine" / batch.batch_id)
    )
    assert batch.trips == 1
    assert_rows_equal(
        rejected_df.select("record_no", "refusal", "unreadable_line"),
        [(2, "fields", lines[1]), (3, "fields", lines[2]), (4, "taxi_id", None)],
    )


def make_random_text(rng: random.Random, alphabet: str) -> str:
    return "".join(rng.choices(alphabet, k=rng.randrange(5)))


@pytest.mark.parametrize("line_breaks", ["\n\r", ""])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, line_breaks):
    rng, alphabet = random.Random(8), f"a ,\"'\\#\t{line_breaks}\x00\x85\ufeffé😀"
    records = [
        make_record(
            n,
            make_random_text(rng, alphabet),
            call_type=make_random_text(rng, alphabet),
            missing_data=None,
        )
        for n in range(2_000)
    ]
    written_df = write_trips_csv(
        raw_trips(spark, records), str(tmp_path / "exports"), "trips"
    )
    expected = [
        [None if value == "" else value for value in row[1:]] for row in records
    ]
    assert_rows_equal(written_df, expected)
    merged_df = merge_exports(
        spark, str(tmp_path / "exports"), str(tmp_path / "merged")
    )
    assert_rows_equal(merged_df.drop("export_name"), expected)


def test_split_lines_parses_python_csv_output(spark):
    rng, alphabet = random.Random(9), "a ,\"'\\#\t\r\x00\x85﻿é"
    rows = [
        [make_random_text(rng, alphabet) for _ in RECORD_FIELDS] for _ in range(2_000)
    ]
    buffer = io.StringIO()
    for row in rows:
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(row)
    csv_lines = [HEADER, *buffer.getvalue().split("\r\n")[:-1]]
    line_rows = [(n, "a.csv", line) for n, line in enumerate(csv_lines)]
    parsed_df = split_lines(
        create_small_df(spark, line_rows, SCHEMAS["trip_csv_lines"])
    )
    assert_rows_equal(
        parsed_df.select(RECORD_FIELDS),
        [[field or None for field in row] for row in rows],
    )


def test_write_clean_csv_is_idempotent(spark, tmp_path):
    cleaned_df = maintain.write_clean_csv(
        raw_trips(spark, awkward.make_raw_rows()), str(tmp_path / "once")
    )
    assert_rows_equal(
        maintain.write_clean_csv(cleaned_df, str(tmp_path / "twice")),
        collect_rows(cleaned_df),
    )
    with next((tmp_path / "once").rglob("part-*.csv")).open() as file:
        assert next(csv.reader(file)) == list(CSV_HEADER.values())


def test_strict_validation_fails_and_lenient_validation_quarantines(spark, tmp_path):
    valid_line = '1,A,5.0,,7,100,A,TRUE,"[[1,2]]"'
    invalid_line = "2,A,,,7,100,A, true,[]"
    (tmp_path / "export.csv").write_text(
        "\n".join([HEADER, valid_line, "", invalid_line])
    )
    lines_df = read_csv_lines(spark, str(tmp_path / "export.csv"))
    with pytest.raises(csv_exports.RefusedLinesError, match="2 lines"):
        csv_exports.validate_lines(lines_df, str(tmp_path), strict=True)
    assert not (tmp_path / "records").exists()

    rejected_df = csv_exports.validate_lines(lines_df, str(tmp_path))
    assert_rows_equal(
        rejected_df.drop("file_name"),
        [(3, "", "fields"), (4, invalid_line, "missing_data")],
    )
    accepted_df = spark.read.parquet(str(tmp_path / "records"))
    assert_rows_equal(accepted_df, [(2, 1, "A", 5, None, 7, 100, "A", True, "[[1,2]]")])


def test_rebuild_overwrites_store_and_is_deterministic(spark, tmp_path):
    load.load_batch(raw_trips(spark, FIRST_BATCH), str(tmp_path / "used"))
    lines_df = create_small_df(
        spark, awkward.make_csv_rows(), SCHEMAS["trip_csv_lines"]
    )
    fresh_store = csv_exports.rebuild_store(lines_df, str(tmp_path / "fresh"))
    overwritten_store = csv_exports.rebuild_store(
        lines_df.repartition(3), str(tmp_path / "used")
    )
    for name, df in fresh_store.tables().items():
        assert_rows_equal(overwritten_store.table(name), collect_rows(df))
    assert not load.load_batch(
        raw_trips(spark, FIRST_BATCH), str(tmp_path / "used")
    ).repeated


def test_merge_staged_fixes_is_idempotent_and_keeps_keys_unique(spark, tmp_path):
    source_dir = write_input_tables(tmp_path / "source", **awkward.make_store_rows())
    store_dir = maintain.copy_store(
        Store(spark, source_dir), str(tmp_path / "store")
    ).folder
    staged_df = read_table(spark, source_dir, "staged_fixes")
    load.merge_staged_fixes(staged_df, store_dir)
    checks = collect_rows(check_store_constraints(Store(spark, store_dir)))
    assert all(
        violations == 0 for _, rule, _, violations in checks if "exists" not in rule
    )

    load.merge_staged_fixes(staged_df, store_dir)
    assert_rows_equal(check_store_constraints(Store(spark, store_dir)), checks)
    rejected_df = spark.read.parquet(f"{store_dir}/quarantine/staged_fixes")
    assert_rows_equal(rejected_df, [(10**9, 1, 5.5, 6.5, "trip_id")])


def test_delete_cascade_is_idempotent_and_never_overwrites_input(spark, tmp_path):
    source_dir = write_input_tables(tmp_path / "source", **awkward.make_store_rows())
    requests_df = read_table(spark, source_dir, "delete_requests")
    first_store = maintain.delete_cascade(
        Store(spark, source_dir), requests_df, str(tmp_path / "once")
    )
    second_store = maintain.delete_cascade(
        first_store, requests_df, str(tmp_path / "twice")
    )
    files = list_data_files(tmp_path)
    with pytest.raises(ValueError, match="holds input"):
        maintain.delete_cascade(
            first_store, requests_df, f"file://{tmp_path}/twice/../once/"
        )
    assert list_data_files(tmp_path) == files
    for name, df in first_store.tables().items():
        assert_rows_equal(second_store.table(name), collect_rows(df))


def test_batch_id_is_independent_of_input_format(spark, tmp_path):
    records_df = raw_trips(spark, [*FIRST_BATCH, make_record(70, "", call_type="")])
    assert not export_trips_csv(records_df.sort("record_no"), str(tmp_path), "csv")
    first = load.load_batch(records_df, str(tmp_path / "store"))
    second = load.load_csv(spark, str(tmp_path / "csv"), str(tmp_path / "store"))
    assert (second.batch_id, second.repeated) == (first.batch_id, True)


@pytest.mark.parametrize("job", ["copy", "delete", "repair"])
def test_batch_can_be_reloaded_after_store_is_overwritten(spark, tmp_path, job):
    source_store = Store(spark, write_input_tables(tmp_path / "source"))
    target_dir = str(tmp_path / "used")
    load.load_batch(raw_trips(spark, SECOND_BATCH), target_dir)
    if job == "delete":
        maintain.delete_cascade(
            source_store, source_store.table("delete_requests"), target_dir
        )
    else:
        {"copy": maintain.copy_store, "repair": maintain.repair_store}[job](
            source_store, target_dir
        )
    assert not load.load_batch(raw_trips(spark, SECOND_BATCH), target_dir).repeated
    assert Store(spark, target_dir).paths.count() == 3


def test_append_with_load_log_does_not_scan_existing_paths(
    spark, tmp_path, loaded_at_once
):
    load.load_batch(raw_trips(spark, FIRST_BATCH), str(tmp_path))
    original_files = {
        file: file.read_bytes()
        for file in list_data_files(tmp_path / "trip_paths.parquet")
    }
    for file, content in original_files.items():
        file.write_bytes(bytes(len(content)))
    load.load_batch(raw_trips(spark, SECOND_BATCH), str(tmp_path))
    for file, content in original_files.items():
        file.write_bytes(content)
    assert read_validated_trips(spark, tmp_path) == loaded_at_once


ONE_TRIP = dict(
    zip(CSV_HEADER.values(), [1, "B", None, 15, 7, 100, "A", False, "[[1,2]]"])
)


def write_export(
    path: Path, columns: list[str], header: bool = True, **overrides
) -> str:
    """Write `ONE_TRIP` as CSV with the given columns, plus a modified copy if given `overrides`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    trips = [ONE_TRIP, ONE_TRIP | overrides] if overrides else [ONE_TRIP]
    with path.open("w", newline="") as file:
        rows = [[trip.get(name, "other") for name in columns] for trip in trips]
        csv.writer(file).writerows([columns] * header + rows)
    return str(path)


def test_csv_columns_are_resolved_by_name_ignoring_extras(spark, tmp_path):
    path = write_export(tmp_path / "a.csv", ["a.note", *reversed(ONE_TRIP)])
    with open(path, "a") as file:
        file.write("x,[],False,A,100,7,,,B,1,one too many")
    records_df = read_trips_csv(spark, path)
    assert_rows_equal(
        records_df.filter("unreadable_line IS NULL"), [(1, *ONE_TRIP.values(), None)]
    )
    assert records_df.count() == 2


def test_missing_or_mismatched_header_error_includes_file_name(spark, tmp_path):
    columns = list(ONE_TRIP)
    with pytest.raises(HeaderError, match="short.csv lacks POLYLINE"):
        read_trips_csv(spark, write_export(tmp_path / "short.csv", columns[:-1]))
    with pytest.raises(HeaderError, match="headless.csv lacks TRIP_ID"):
        read_trips_csv(
            spark, write_export(tmp_path / "headless.csv", columns, header=False)
        )
    write_export(tmp_path / "mixed" / "large.csv", columns, TRIP_ID=2)
    write_export(tmp_path / "mixed" / "other.csv", columns[::-1])
    with pytest.raises(Exception, match="other.csv"):
        load.load_csv(spark, str(tmp_path / "mixed"), str(tmp_path / "store"))
    assert not (tmp_path / "store").exists()


def test_merge_exports_handles_mixed_layouts_and_reports_rejected_input(
    spark, tmp_path
):
    source_dir = tmp_path / "the exports"
    output_dir = tmp_path / "out"
    columns = list(ONE_TRIP)
    write_export(source_dir / "a+b [1].csv", [*columns, "trip_id"], TAXI_ID="seven")
    write_export(
        source_dir / "nested" / "deep" / "x.csv", columns[::-1], CALL_TYPE="two\nlines"
    )
    write_export(
        source_dir / "flags.csv", ["x", "x", *sorted(columns)], MISSING_DATA="maybe"
    )
    write_export(
        source_dir / "short.csv",
        [name.replace("TAXI_ID", "taxi_id") for name in columns],
    )
    write_export(source_dir / "headless.csv", columns, header=False)
    for _ in range(2):
        merged_df = merge_exports(spark, str(source_dir), str(output_dir))

    expected = [(name, *ONE_TRIP.values()) for name in ("a+b [1]", "nested", "flags")]
    assert_rows_equal(
        merged_df,
        [*expected, ("nested", *(ONE_TRIP | {"CALL_TYPE": "two\nlines"}).values())],
    )
    rejected_df = spark.read.parquet(str(output_dir / "quarantine"))
    assert_rows_equal(rejected_df.select("problem"), [("TAXI_ID",), ("MISSING_DATA",)])
    rejected_files = collect_rows(spark.read.parquet(str(output_dir / "refused_files")))
    missing_columns = {Path(file).name: missing for file, missing in rejected_files}
    assert missing_columns == {"short.csv": ["TAXI_ID"], "headless.csv": columns}

    write_export(tmp_path / "useless" / "headless.csv", columns, header=False)
    assert merge_exports(spark, str(tmp_path / "useless"), str(output_dir)).isEmpty()
