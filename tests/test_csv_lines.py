"""Test CSV record boundary detection using synthetic records and injected corruption."""

import csv
import gzip
import io
import random

import pytest

from cabtrace.jobs import csv_exports, load
from cabtrace.jobs.merge import merge_exports
from cabtrace.sources.csv import TRIP_HEADER_SPEC, read_csv_lines, read_trips_csv
from cabtrace.sources.csv_lines import scan_lines
from tests.helpers import assert_rows_equal, collect_rows, create_isolated_session

pytestmark = pytest.mark.side_by_side

HEADER = ",".join(TRIP_HEADER_SPEC.names)
POLYLINES = [
    *["[]"] * 6,
    "[[1.0,2.0]]",
    "[[1.0,\n2.0]]",
    "\n[[1,2],\r\n\n[3,4],[5,6],[7,8],[9,0],\n[1,2]]\n",
    'a "quoted\nword", and\n"",x\n"',
]


@pytest.fixture(scope="module")
def small_splits(spark):
    return create_isolated_session(spark, {"spark.sql.files.maxPartitionBytes": 4_000})


def make_trip_row(trip_id: int, polyline: str, call_type: str = "A") -> list:
    return [trip_id, call_type, None, None, 7, 100, "A", False, polyline]


def line_of(fields: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def corrupt_line(line: str, rng: random.Random) -> str:
    """Truncate the line inside its quoted polyline, or insert an unbalanced quote."""
    if rng.random() < 0.6:
        return line[: line.index('"[[') + rng.randint(1, 9)]
    base_line = line.replace('"[[1.0,2.0]]"', "[]")
    pos = rng.choice([0, len(base_line), rng.randrange(len(base_line))])
    return f'{base_line[:pos]}"{base_line[pos:]}'


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_keeps_valid_records_and_quarantines_each_malformed_line(
    small_splits, tmp_path, ending
):
    rng = random.Random(len(ending))
    valid_rows = []
    malformed_lines = []
    (tmp_path / "in").mkdir()
    for file_no in range(8):
        quoting = (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)[file_no // 4]
        column_step, call_types = (-1) ** (file_no + len(ending)), [
            "A",
            "A",
            "two\nlines",
        ]
        trips = [
            make_trip_row(n, rng.choice(POLYLINES), rng.choice(call_types))
            for n in range(120)
        ]
        lines = [
            line_of(fields[::column_step], quoting)
            for fields in [TRIP_HEADER_SPEC.names, *trips]
        ]
        for pos in rng.sample(range(1, 120), file_no % 4):
            malformed_lines.append(
                corrupt_line(
                    line_of(make_trip_row(99, "[[1.0,2.0]]")[::column_step], quoting),
                    rng,
                )
            )
            lines.insert(pos, malformed_lines[-1])
        (tmp_path / "in" / f"{file_no}.csv").write_text(ending.join(lines), newline="")
        valid_rows += [(str(file_no), *fields) for fields in trips]

    assert_rows_equal(
        merge_exports(small_splits, str(tmp_path / "in"), str(tmp_path / "out")),
        valid_rows,
    )
    quarantine_df = small_splits.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert_rows_equal(
        quarantine_df.drop("file"), [("fields", line) for line in malformed_lines]
    )


def test_preserves_unquoted_records_between_malformed_lines(small_splits, tmp_path):
    truncated = '1,A,,,7,100,A,False,"[[1.0,'
    extra_quote = '2,A,,,7,100,A,False,[]"'
    valid_lines = [line_of(make_trip_row(n, "[]")) for n in range(200)]
    lines = [
        truncated,
        *valid_lines,
        extra_quote,
        truncated,
        extra_quote,
        "",
        " ",
        truncated,
    ]
    (tmp_path / "trips.csv").write_text("\n".join([HEADER, *lines]))
    records_df = read_trips_csv(small_splits, str(tmp_path / "trips.csv"))
    expected = [None if line in valid_lines else line for line in lines if line.strip()]
    assert_rows_equal(
        records_df.select("record_no", "unreadable_line"), enumerate(expected, start=1)
    )


def test_record_spanning_splits_is_read_in_parallel_and_loaded(small_splits, tmp_path):
    long_polyline = "[\n" + ",\n".join(f"[{n}.5,1.5]" for n in range(1_000)) + "\n]"
    trips = [
        make_trip_row(1, "[]"),
        make_trip_row(2, long_polyline),
        make_trip_row(3, "[[1,\n2]]"),
        make_trip_row(4, "[[3,4]]"),
    ]
    path = tmp_path / "trips.csv"
    path.write_text("\n".join([HEADER, *map(line_of, trips)]))
    lines_df = scan_lines(small_splits, str(path), TRIP_HEADER_SPEC, lambda df: df)
    assert sum("file-lines" in file for file in lines_df.inputFiles()) > 2
    expected = [(n, *fields, None) for n, fields in enumerate(trips, start=1)]
    assert_rows_equal(read_trips_csv(small_splits, str(path)), expected)
    assert load.load_csv(small_splits, str(path), str(tmp_path / "store")).trips == 4


def test_fully_quoted_file_allows_csv_records_embedded_in_field(spark, tmp_path):
    trips = [
        make_trip_row(
            1,
            f"\n{line_of(make_trip_row(2, '[]'))}\n{line_of(make_trip_row(3, '[[1,2]]'))}\n",
        )
    ]
    text = "\n".join(
        line_of(fields, csv.QUOTE_ALL) for fields in [TRIP_HEADER_SPEC.names, *trips]
    )
    (tmp_path / "trips.csv.gz").write_bytes(gzip.compress(f"﻿{text}".encode()))
    assert_rows_equal(read_trips_csv(spark, str(tmp_path)), [(1, *trips[0], None)])


@pytest.mark.parametrize("text", ["", HEADER])
def test_empty_or_header_only_file_returns_no_rows(spark, tmp_path, text):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "trips.csv").write_text(text)
    assert_rows_equal(read_trips_csv(spark, str(tmp_path / "in")), [])
    assert_rows_equal(
        merge_exports(spark, str(tmp_path / "in"), str(tmp_path / "out")), []
    )


def test_records_do_not_span_files(spark, tmp_path):
    fragments = line_of(make_trip_row(1, "[[1,\n2]]")).split("\n")
    for name, fragment in zip("ab", fragments):
        (tmp_path / f"{name}.csv").write_text(f"{HEADER}\n{fragment}")
    assert_rows_equal(
        read_trips_csv(spark, str(tmp_path)).select("unreadable_line"), zip(fragments)
    )


@pytest.mark.parametrize("line_end", ["\n", "\r"])
def test_lenient_staging_preserves_multiline_records(spark, tmp_path, line_end):
    polyline = f"[[1,{line_end}2]]"
    lines = [
        HEADER,
        '1,A,,,7,100,A,False,"[[1',
        "",
        line_of(make_trip_row(2, polyline)),
        HEADER,
    ]
    (tmp_path / "trips.csv").write_text(line_end.join(lines), newline="")
    lines_df = read_csv_lines(spark, str(tmp_path / "trips.csv"), line_end)
    assert_rows_equal(lines_df.drop("file_name"), enumerate(lines, start=1))
    staged_df = csv_exports.stage_lines(lines_df, str(tmp_path / "out"))
    assert sorted(collect_rows(staged_df.select("line_no", "polyline"))) == [
        (4, polyline),
        (5, "[]"),
    ]
