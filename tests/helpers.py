"""Helpers for building test tables and comparing results."""

import io
import json
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path
from threading import Lock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cabtrace.functions.geo import CITY_CENTRE
from cabtrace.functions.sql import DELIVERY_CTES
from cabtrace.schemas import SCHEMAS
from cabtrace.sources.tables import create_small_df

LON, LAT = CITY_CENTRE

# Redirecting stdout is process-wide, so concurrent tests must hold this lock to do it.
_STDOUT_LOCK = Lock()

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[]": "array<double>",
    "INTEGER[]": "array<int>",
}


def great_circle_m(a: Sequence[float], b: Sequence[float]) -> float:
    """Return the great-circle distance in metres between (lon, lat) pairs, using chord length."""

    def to_unit_vector(lon: float, lat: float) -> tuple[float, float, float]:
        lon, lat = math.radians(lon), math.radians(lat)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(min(1.0, math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2))
    )


def at(east: float = 0, north: float = 0) -> list[float]:
    """Return the [lon, lat] at the given offset in metres from the city centre."""
    return [round(LON + east / 83_719, 7), round(LAT + north / 111_195, 7)]


def make_record(record_no: int, track: list | str | None = (), **overrides) -> tuple:
    """Build a raw_trips row. `track` is a list of GPS fixes or a raw polyline string."""
    row = {
        "record_no": record_no,
        "original_trip_id": 1_700_000_000_000_000_000 + record_no,
        "call_type": "C",
        "origin_call": None,
        "origin_stand": None,
        "taxi_id": 1,
        "start_epoch": 1_700_000_000 + 1_000 * record_no,
        "day_type": "A",
        "missing_data": False,
        "polyline": (
            track if track is None or isinstance(track, str) else json.dumps(track)
        ),
    }
    return tuple({**row, **overrides}.values())


def create_isolated_session(spark: SparkSession, settings: dict) -> SparkSession:
    """Create a session with its own config, so the settings don't leak into other tests."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def raw_trips(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, list(records), SCHEMAS["raw_trips"])


def write_rows(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    records = [dict(zip(SCHEMAS[table_name].names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_input_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    for name in SCHEMAS.keys() - {"load_log"}:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    conn = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        conn.execute(f"CREATE VIEW {table.stem} AS FROM '{table}'")
    return conn


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame as plain tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    return actual == expected


def assert_rows_equal(
    df: DataFrame, expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that `df` has exactly the expected rows, within floating-point tolerance."""
    actual, expected = collect_rows(df), list(expected)
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    mismatches = [pair for pair in zip(actual, expected) if not _values_match(*pair)]
    assert (len(actual), mismatches[:3]) == (len(expected), [])


def assert_matches_sql(
    df: DataFrame, query: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(query)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_rows_equal(df, expected.fetchall(), ordered)


def query_parsed_records(data_dir: str, query: str) -> list[tuple]:
    """Run a SELECT over the parsed `records`, `record_fixes` and `routes` CTEs for `data_dir`."""
    with connect_duckdb(data_dir) as conn:
        return conn.sql(f"WITH {DELIVERY_CTES} {query}").fetchall()


def load_tracks(data_dir: str) -> dict[int, list[list[float]]]:
    """Load the non-empty tracks from raw_trips without Spark, keyed by record_no."""
    return dict(
        query_parsed_records(
            data_dir, "SELECT record_no, track FROM records WHERE n > 0"
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by `explain`."""
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()
