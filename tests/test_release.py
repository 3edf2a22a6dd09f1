"""Tests for the open-data release and the drift report, using hand-computed expected results."""

from datetime import UTC, date, datetime

import pytest

from cabtrace.jobs import load
from cabtrace.jobs import queries as jobs
from cabtrace.jobs.drift import check_delivery_drift
from cabtrace.jobs.release import publish_trip_flows
from cabtrace.store import Store
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    raw_trips,
    make_record,
)
from tests.statements import REFERENCE_SQL

pytestmark = pytest.mark.side_by_side


def test_trips_are_published_at_first_level_meeting_anonymity_thresholds(
    spark, tmp_path
):
    def make_flow_records(
        longitude: int,
        months: list[int],
        num_taxis: int = 5,
        num_callers: int | None = None,
    ) -> list:
        return [
            make_record(
                100 * longitude + n,
                [[longitude, -0.001]] * 3,
                start_epoch=int(datetime(2024, month, 9, tzinfo=UTC).timestamp()),
                taxi_id=n % num_taxis,
                origin_call=num_callers and n % num_callers,
            )
            for n, month in enumerate(months)
        ]

    records = [
        *make_flow_records(1, [2] * 5 + [1, 1, 1, 3, 3] + [12]),
        *make_flow_records(2, [1, 4, 7, 10, 12], num_taxis=3, num_callers=3),
        *make_flow_records(3, [5] * 9, num_taxis=2),
        *make_flow_records(4, [5] * 9, num_callers=2),
        *make_flow_records(5, [5] * 5),
    ]
    records.append(make_record(999, "[]", original_trip_id=records[-1][1]))
    assert_rows_equal(
        publish_trip_flows(raw_trips(spark, records), str(tmp_path)),
        [
            (1, date(2024, 2, 9), 256, -1, 256, -1, 5, 150),
            (3, date(2024, 1, 1), 64, -1, 64, -1, 5, 150),
            (4, date(2024, 1, 1), 64, -1, 64, -1, 5, 150),
        ],
    )
    audit_df = spark.read.parquet(str(tmp_path / "release_audit"))
    assert_rows_equal(
        audit_df["level_no", "trips"], [(1, 5), (2, 0), (3, 5), (4, 5), (None, 23)]
    )


def test_clock_offset_causes_drift_in_start_times_only(spark, tmp_path):
    def make_delivery_df(offset_s: int):
        tracks = [[at(), at(50 * n)] for n in range(100)]
        start_epochs = range(offset_s, offset_s + 10_000, 100)
        return raw_trips(
            spark,
            [
                make_record(n, tracks[n], start_epoch=s)
                for n, s in enumerate(start_epochs)
            ],
        )

    load.load_batch(make_delivery_df(0), str(tmp_path / "store"))
    store = Store(spark, str(tmp_path / "store"))
    report_df = check_delivery_drift(
        make_delivery_df(86_400 + 3_600), store, str(tmp_path / "report")
    )
    unchanged = [
        (measure, 0.0, False) for measure in ("n_fixes", "distance_m", "route_m")
    ]
    assert_rows_equal(
        report_df["measure", "ks", "drifted"],
        [("start_second", 0.36, True), *unchanged] * 2,
    )


@pytest.mark.parametrize("query", [jobs.publish_trip_flows, jobs.check_delivery_drift])
def test_query_matches_reference_sql_on_largest_sample(spark, data_root, query):
    input_dir = str(data_root / "sf0.1")
    assert_matches_sql(query(spark, input_dir), REFERENCE_SQL[query], input_dir)
