"""Tests for report output and the CLI that runs the jobs."""

import csv

import pyarrow.parquet as pq
import pytest

from cabtrace import cli
from cabtrace.jobs import reports, sql
from cabtrace.schemas import CSV_HEADER
from tests import awkward
from tests.helpers import (
    connect_duckdb,
    collect_rows,
    create_isolated_session,
    write_rows,
)


def test_report_preserves_row_order_and_overwrites_previous_output(
    spark, small_dir, tiny_dir, tmp_path
):
    no_coalesce_session = create_isolated_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    for input_dir in (small_dir, tiny_dir):
        row_counts_df = reports.run_fleet_report(
            no_coalesce_session, input_dir, str(tmp_path), ["taxi_totals"]
        )
    files = sorted((tmp_path / "taxi_totals").glob("part-*"))
    saved_rows = [
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 1
    assert saved_rows == connect_duckdb(tiny_dir).sql(sql.TAXI_TOTALS).fetchall()
    assert collect_rows(row_counts_df) == [("taxi_totals", len(saved_rows))]


def test_failed_analysis_is_reported_and_others_are_saved(spark, tmp_path):
    write_rows(
        tmp_path / "store" / "trips.parquet",
        "trips",
        awkward.make_store_rows()["trips"],
    )
    names = ["top_taxis", "taxi_totals", "avg_trips_per_taxi"]
    with pytest.raises(reports.ReportError, match="failed: taxi_totals.$"):
        reports.run_fleet_report(
            spark, str(tmp_path / "store"), str(tmp_path / "report"), names
        )
    saved_tables = {marker.parent.name for marker in tmp_path.glob("report/*/_SUCCESS")}
    assert saved_tables == {"top_taxis", "avg_trips_per_taxi"}


def test_unknown_analysis_is_rejected_before_any_analysis_runs(
    spark, tiny_dir, tmp_path
):
    with pytest.raises(ValueError, match="top_buses"):
        reports.run_fleet_report(
            spark, tiny_dir, str(tmp_path), ["top_taxis", "top_buses"]
        )
    assert list(tmp_path.iterdir()) == []


@pytest.fixture
def delivery(tmp_path) -> str:
    """Write a sample delivery CSV: two trips for taxi 7, one for taxi 8, and a truncated polyline."""
    lines = [
        ",".join(CSV_HEADER.values()),
        '1,A,2002,,7,1372636800,A,False,"[[-8.62911,41.15794],[-8.628,41.158],[-8.627,41.159]]"',
        '2,B,,15,7,1372637100,A,True,"[[-8.62911,41.15794]]"',
        "3,C,,,8,1372637400,A,False,[]",
        '4,C,,,8,1372637700,A,False,"[[-8.6,"',
    ]
    (tmp_path / "delivery.csv").write_text("\n".join(lines))
    return str(tmp_path / "delivery.csv")


def test_cli_runs_end_to_end_from_delivery_to_report(spark, delivery, tmp_path, capsys):
    store_dir = str(tmp_path / "store")
    out_dir = str(tmp_path / "out")
    assert (
        cli.main(["load", delivery, store_dir])
        == cli.main(["load", delivery, store_dir])
        == 0
    )
    assert "was loaded before: 3 trips from id 1, 1 records" in capsys.readouterr().out

    assert (
        cli.main(
            ["report", store_dir, out_dir, "--only", "top_taxis", "--format", "csv"]
        )
        == 0
    )
    with next(tmp_path.glob("out/top_taxis/*.csv")).open() as file:
        assert list(csv.reader(file)) == [["taxi_id", "trips"], ["7", "2"], ["8", "1"]]

    assert cli.main(["query", "export_nested_trips", store_dir, "--out", out_dir]) == 0
    assert (
        tmp_path / "out/export_nested_trips/nested_trips/start_month=2013-07"
    ).is_dir()

    assert (
        cli.main(["drift", delivery, store_dir, out_dir])
        == cli.main(["publish", delivery, out_dir])
        == 0
    )
    assert all(
        (tmp_path / "out" / name).is_dir() for name in ("delivery_drift", "trip_flows")
    )
    assert cli.main(["cluster", store_dir, str(tmp_path / "clustered")]) == 0
    assert "201307" in capsys.readouterr().out


def test_profile_command_writes_every_table(spark, delivery, tmp_path):
    assert (
        cli.main(["profile", delivery, str(tmp_path / "out"), "--format", "json"]) == 0
    )
    non_empty_tables = {
        file.parent.name
        for file in tmp_path.glob("out/*/*.json")
        if file.stat().st_size
    }
    assert non_empty_tables == set(reports.PROFILE_ANALYSES)


@pytest.mark.parametrize("command", ["clean", "profile"])
def test_malformed_records_are_counted_and_quarantined(
    spark, delivery, tmp_path, capsys, command
):
    malformed_line = 'x5,C,,,8,1372637700,A,False,"[[1,2],[1,2],[1,2]]"'
    with open(delivery, "a") as file:
        file.write(f"\n{malformed_line}")
    assert cli.main([command, delivery, str(tmp_path / "out")]) == 0
    header, values = (
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    )
    assert header.endswith("|unreadable_records|") and values.endswith(" 1|")
    assert collect_rows(spark.read.parquet(str(tmp_path / "out" / "quarantine"))) == [
        (5, malformed_line)
    ]


def test_strict_validation_exits_nonzero_on_rejected_lines(
    spark, delivery, tmp_path, capsys
):
    assert cli.main(["validate", delivery, str(tmp_path / "out"), "--strict"]) == 1
    assert "1 lines were refused" in capsys.readouterr().err


def test_list_command_describes_every_query(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.QUERIES) and all(line.endswith(".") for line in lines)


def test_report_does_not_overwrite_directory_with_unrelated_files(
    spark, tiny_dir, tmp_path
):
    notes_path = tmp_path / "top_taxis" / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("kept by hand")
    with pytest.raises(reports.ReportError):
        reports.run_fleet_report(spark, tiny_dir, str(tmp_path), ["top_taxis"])
    assert notes_path.exists()
