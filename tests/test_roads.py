"""Tests that map matching needs no further shuffle once records are partitioned by trip."""

import re

from cabtrace.models.roads import RoadNetwork, repartition_by_trip, find_line_crossings
from cabtrace.sources.tables import create_small_df
from tests.helpers import (
    assert_rows_equal,
    at,
    get_physical_plan,
    raw_trips,
    make_record,
    create_isolated_session,
)

NODES_SCHEMA = "direction int, line bigint, bin bigint, across double, passes bigint, street_id bigint"


def test_map_matching_shuffles_records_but_not_crossings(spark):
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    )
    track = [at(10 + 100 * n, 3) for n in range(6)]
    raw_df = raw_trips(session, [make_record(n, track) for n in range(5)])
    nodes_df = create_small_df(
        session, [(0, line, 0, 3.0, 5, 77) for line in range(15)], NODES_SCHEMA
    )
    matched_df = RoadNetwork(nodes_df).match(
        find_line_crossings(repartition_by_trip(raw_df))
    )
    operators = re.findall(r"Exchange hash|Generate", get_physical_plan(matched_df))
    assert operators == ["Generate", "Generate", "Exchange hash"]
    expected = [(n, 1.0, [77]) for n in range(5)]
    assert_rows_equal(
        matched_df.select("record_no", "matched_share", "legs.street_id"), expected
    )
