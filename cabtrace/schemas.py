"""Schema definitions for the tables that the library reads and writes.

A *fix* is one GPS sample of a trip. A *point* is a distinct coordinate, shared between fixes.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_BIGINT = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_STRING = StringType()
_BOOLEAN = BooleanType()
_TIMESTAMP = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "raw_trips": _build_schema(
        record_no=_BIGINT,
        original_trip_id=_BIGINT,
        call_type=_STRING,
        origin_call=_BIGINT,
        origin_stand=_BIGINT,
        taxi_id=_BIGINT,
        start_epoch=_BIGINT,
        day_type=_STRING,
        missing_data=_BOOLEAN,
        polyline=_STRING,
    ),
    "trip_csv_lines": _build_schema(
        line_no=_BIGINT, file_name=_STRING, line_text=_STRING
    ),
    "trips": _build_schema(
        trip_id=_BIGINT,
        original_trip_id=_BIGINT,
        taxi_id=_BIGINT,
        start_time=_TIMESTAMP,
        day_type=_STRING,
        missing_data=_BOOLEAN,
    ),
    "gps_points": _build_schema(point_id=_BIGINT, latitude=_DOUBLE, longitude=_DOUBLE),
    "trip_paths": _build_schema(trip_id=_BIGINT, point_id=_BIGINT, idx=_INT),
    "origin_calls": _build_schema(trip_id=_BIGINT, caller_id=_BIGINT),
    "origin_stands": _build_schema(trip_id=_BIGINT, stand_id=_BIGINT),
    "load_log": _build_schema(
        batch_id=_STRING,
        first_trip_id=_BIGINT,
        trips=_BIGINT,
        refused=_BIGINT,
        points_above=_BIGINT,
        complete=_BOOLEAN,
    ),
    "staged_fixes": _build_schema(
        trip_id=_BIGINT, idx=_INT, latitude=_DOUBLE, longitude=_DOUBLE
    ),
    "delete_requests": _build_schema(
        request_id=_BIGINT, trip_id=_BIGINT, point_id=_BIGINT, requested_at=_TIMESTAMP
    ),
    "landmarks": _build_schema(
        landmark_id=_BIGINT,
        landmark_name=_STRING,
        longitude=_DOUBLE,
        latitude=_DOUBLE,
        radius_m=_DOUBLE,
    ),
}

# Primary keys of the five store tables.
STORE_KEYS = {
    "trips": ["trip_id"],
    "gps_points": ["point_id"],
    "trip_paths": ["trip_id", "idx"],
    "origin_calls": ["trip_id"],
    "origin_stands": ["trip_id"],
}

# Natural key of gps_points; unique, like its primary key.
COORDINATE_COLUMNS = ["latitude", "longitude"]

# The nine trip record fields in file order, mapped to their CSV header names.
CSV_HEADER = {
    "original_trip_id": "TRIP_ID",
    "call_type": "CALL_TYPE",
    "origin_call": "ORIGIN_CALL",
    "origin_stand": "ORIGIN_STAND",
    "taxi_id": "TAXI_ID",
    "start_epoch": "TIMESTAMP",
    "day_type": "DAY_TYPE",
    "missing_data": "MISSING_DATA",
    "polyline": "POLYLINE",
}
RECORD_FIELDS = list(CSV_HEADER)
