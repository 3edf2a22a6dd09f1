"""Test constraint checks on a store that violates every rule, which the sample stores do not."""

from datetime import datetime

from cabtrace.plans import queries, sql
from tests.helpers import assert_matches_sql, write_input_tables


def test_counts_violations_for_every_constraint(spark, tmp_path):
    trip = (1, 11, 7, datetime(2022, 5, 1), "A", False)
    path_indices = [0, 0, 63, 63, 64, -1, -1, -64, None, None]
    input_dir = write_input_tables(
        tmp_path,
        trips=[trip, trip, (None, *trip[1:]), (2, None, *trip[2:])],
        gps_points=[(1, 0.0, 5.0), (1, -0.0, 5.0), (2, None, 5.0), (None, 1.0, 1.0)],
        trip_paths=[*((1, 1, idx) for idx in path_indices), (9, 9, 0), (None, None, 0)],
        origin_calls=[(1, 5), (1, None), (9, 5)],
        origin_stands=[(None, 1), (None, 1), (2, 1)],
    )
    checks_df = queries.check_store_constraints(spark, input_dir)
    assert checks_df.filter("violations > 0").count() == 15
    assert_matches_sql(checks_df, sql.CONSTRAINT_VIOLATIONS, input_dir)
