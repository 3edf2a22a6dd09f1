"""Tests that streaming results do not depend on arrival order, batch boundaries or restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cabtrace.sources.files import glob_paths
from cabtrace.sources.scratch import materialize
from cabtrace.sources.tables import read_table, create_small_df
from cabtrace.streaming import queries, sql
from cabtrace.streaming.alerts import LandmarkAlerts, TaxiEncounters
from cabtrace.streaming.base import read_trip_stream
from cabtrace.streaming.boards import LatestTrips, StandDemand, TaxiStatus
from cabtrace.streaming.idle import IdleTime
from cabtrace.streaming.ingest import IngestTrips
from cabtrace.streaming.tables import AppendTable, DailyHistory, UpsertTable
from tests import awkward
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_record,
    write_input_tables,
    write_rows,
)

pytestmark = pytest.mark.side_by_side

JOBS = {
    IngestTrips: sql.INGESTED_PER_DATE,
    LatestTrips: sql.LATEST_TRIPS,
    StandDemand: sql.STAND_DEMAND,
    TaxiStatus: sql.TAXI_STATUS,
    IdleTime: sql.IDLE_TIME,
    LandmarkAlerts: sql.LANDMARK_ALERTS,
    TaxiEncounters: sql.TRIP_ENCOUNTERS,
}


@pytest.mark.parametrize("kind", JOBS)
def test_job_handles_out_of_order_records_and_failure_between_write_and_commit(
    spark, tmp_path, kind
):
    tables_dir = write_input_tables(tmp_path / "tables", **awkward.tables())
    inbox = tmp_path / "inbox"
    records = awkward.make_raw_rows()
    random.Random(10).shuffle(records)
    extra_args = (
        [read_table(spark, tables_dir, "landmarks")] if kind is LandmarkAlerts else []
    )

    class FailAfterWriteJob(kind):
        def save_batch(self, batch_df, batch_id):
            super().save_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped on purpose")

    def run_job(job_class):
        job = job_class(spark, str(tmp_path / "job"), *extra_args)
        return job.catch_up(read_trip_stream(spark, str(inbox), files_per_batch=1))

    for part in (0, 1):
        write_rows(inbox / f"{part}.parquet", "raw_trips", records[part::3])
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        run_job(FailAfterWriteJob)
    write_rows(inbox / "2.parquet", "raw_trips", records[2::3])
    result_df = run_job(kind)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, JOBS[kind], tables_dir)


def test_upserts_across_snapshots_and_replayed_batches(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "k int, v int", ["k"])
    table.SNAPSHOT_EVERY, expected = 3, {}
    assert_rows_equal(table.read(), [])
    for batch_id in (0, 1, 2, 3, 3, 4):
        changes = {batch_id: 0, 9: batch_id}
        table.write(
            create_small_df(spark, list(changes.items()), table.schema), batch_id
        )
        expected |= changes
        assert_rows_equal(table.read(), expected.items())
    partitions_read = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert partitions_read == {"batch_id=3", "batch_id=4"}


def test_partially_written_batch_is_not_read(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "trip_id bigint, stand_id bigint")
    table.write(create_small_df(spark, [(1, 1)], table.schema), batch_id=0)
    write_rows(tmp_path / "batch_id=1" / "part-0.parquet", "origin_stands", [(2, 2)])
    assert_rows_equal(table.read(), [(1, 1)])


@pytest.mark.parametrize(
    ("kind", "history"), [(IdleTime, "spans"), (TaxiEncounters, "stays")]
)
def test_batch_prunes_day_partitions_and_cleans_up_scratch_files(
    spark, tmp_path, kind, history
):
    job = kind(spark, str(tmp_path / "job"))
    partitions_read = []
    scratch_files = []
    table = getattr(job, history)

    def read_spy(days_df):
        history_df = DailyHistory.read(table, days_df)
        partitions_read.append(get_input_partitions(history_df))
        scratch_files.extend(materialize(days_df, "probe").inputFiles())
        return history_df

    table.read = read_spy
    for n, day in enumerate([5, 9, 5]):
        trip = make_record(n, [at()], start_epoch=day * 86_400 + 600)
        write_rows(tmp_path / "inbox" / f"{n}.parquet", "raw_trips", [trip])
        job.catch_up(read_trip_stream(spark, str(tmp_path / "inbox")))
    first_partition = "day=5/batch_id=0"
    assert partitions_read == [
        {first_partition},
        {"day=9/batch_id=1"},
        {first_partition, "day=5/batch_id=2"},
    ]
    assert scratch_files and not any(glob_paths(spark, file) for file in scratch_files)


def get_input_partitions(df) -> set[str]:
    return {"/".join(file.split("/")[-3:-1]) for file in df.inputFiles()}


def corrupt_data_files(directory: Path | str) -> None:
    for file in Path(str(directory).removeprefix("file:")).rglob("part-*"):
        file.write_bytes(b"unreadable")


def test_day_with_many_batches_is_compacted_in_levels(spark, tmp_path):
    history = DailyHistory(spark, str(tmp_path / "history"), "n int")
    expected = []
    history.MERGE_AT = 3
    for batch_id in range(11):
        # Every batch has two identical rows for day 5; every third batch also has one for day -1.
        batch_rows = [(batch_id, 5)] * 2 + [(batch_id, -1)] * (batch_id % 3 == 0)
        history.write(create_small_df(spark, batch_rows, "n int, day bigint"), batch_id)
        expected += [(*row, batch_id) for row in batch_rows]
    history.write(create_small_df(spark, [], "n int, day bigint"), 11)

    assert [len(history.superseded(committed)) for committed in (2, 8, 11)] == [
        0,
        6,
        14,
    ]
    for directory in history.superseded(committed=11):
        corrupt_data_files(directory)
    history_df = history.read(create_small_df(spark, [(5,), (-1,), (7,)], "day bigint"))
    assert_rows_equal(history_df, expected)
    assert get_input_partitions(history_df) == {
        *("day=5/run=2-0-9", "day=5/batch_id=9", "day=5/batch_id=10"),
        *("day=-1/run=1-0-9", "day=-1/batch_id=9"),
    }


def test_interrupted_compaction_is_rewritten_on_replay(spark, tmp_path):
    history = DailyHistory(spark, str(tmp_path / "history"), "n int")
    history.MERGE_AT, batch_df = 2, create_small_df(
        spark, [(1, 5)], "n int, day bigint"
    )
    for batch_id in range(3):
        history.write(batch_df, batch_id)
    corrupt_data_files(tmp_path / "history-merged")
    history.write(batch_df, batch_id=2)
    assert_rows_equal(
        history.read(batch_df), [(1, 5, batch_id) for batch_id in range(3)]
    )
    assert get_input_partitions(history.read(batch_df)) == {
        "day=5/run=1-0-2",
        "day=5/batch_id=2",
    }


@pytest.mark.parametrize(
    ("kind", "history"), [(IdleTime, "spans"), (TaxiEncounters, "stays")]
)
def test_history_compaction_preserves_results(spark, tmp_path, kind, history):
    records = [
        make_record(n, [at(), at(), at(n)], taxi_id=n % 3, start_epoch=600 + 16 * n)
        for n in range(24)
    ]
    for part in range(4):
        write_rows(
            tmp_path / "inbox" / f"{part}.parquet", "raw_trips", records[part::4]
        )
    job = kind(spark, str(tmp_path / "job"))
    getattr(job, history).MERGE_AT = 2
    result_df = job.catch_up(
        read_trip_stream(spark, str(tmp_path / "inbox"), files_per_batch=1)
    )
    assert (tmp_path / "job" / f"{history}-merged").exists() and not result_df.isEmpty()
    assert_matches_sql(
        result_df,
        JOBS[kind],
        write_input_tables(tmp_path / "tables", raw_trips=records),
    )


def test_backfill_ingests_new_records_and_rejects_modified_records(spark, tmp_path):
    def run_backfill(name: str, records: list[tuple]):
        input_dir = write_input_tables(tmp_path / name, raw_trips=records)
        return queries.stream_taxi_status(
            spark, input_dir, str(tmp_path / "job")
        ).select("trips")

    assert_rows_equal(run_backfill("first", [make_record(5)]), [(1,)])
    assert_rows_equal(
        run_backfill("grown", [make_record(2), make_record(5), make_record(9)]), [(3,)]
    )
    with pytest.raises(ValueError, match="differ"):
        run_backfill(
            "changed", [make_record(2), make_record(5, taxi_id=8), make_record(9)]
        )
