"""Read and write trip CSV files. The nine fields are matched by header; files are ordered by name."""

import csv
from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    from_csv,
    get,
    isnotnull,
    isnull,
    lit,
    when,
)

from cabtrace.functions.fields import first_failed_check, to_flag, to_integer
from cabtrace.schemas import CSV_HEADER, RECORD_FIELDS
from cabtrace.sources.csv_lines import (
    FIELD_PATTERN,
    HeaderSpec,
    unquote_field,
    extract_file_headers,
    number_in_file_order,
    scan_lines,
)
from cabtrace.sources.results import CSV_DIALECT, FORMAT_OPTIONS, save_result

TRIP_HEADER_SPEC = HeaderSpec(
    names=[*CSV_HEADER.values()], keys=["TRIP_ID", "TAXI_ID", "TIMESTAMP"]
)
INTEGER_FIELDS = (
    "original_trip_id",
    "origin_call",
    "origin_stand",
    "taxi_id",
    "start_epoch",
)
_TEXT_FIELDS = ("call_type", "day_type", "polyline")

# Spark's CSV parser repairs unclosed quotes and pads short lines, so validate structure separately.
_NINE_FIELDS_PATTERN = (
    rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{len(RECORD_FIELDS) - 1}}}\z"
)


class HeaderError(ValueError):
    """Raised when a file's header is missing a required field or differs from other files."""


def read_trips_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read typed records with the `raw_trips` schema and a 1-based `record_no` in file order.

    Quoted fields may contain line breaks, and blank lines are skipped. The extra column
    `unreadable_line` holds the raw text of a line that is truncated or has a stray quote, the wrong
    field count or a value that cannot be cast. It is null otherwise.
    """
    return delivered_records(scan_delivery(spark, path))


def scan_delivery(
    spark: SparkSession,
    path: str,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    tallied: str | None = None,
) -> DataFrame:
    """Scan a delivery with `scan_lines` and apply `prepare` to the typed fields.

    Fields may appear in any order and extra fields are allowed, but all files must share a header.
    A missing field or mismatched header raises a `HeaderError` that names the file.
    """
    header = _read_first_header(spark, path)
    positions = {
        name: lit(header.index(header_name)) for name, header_name in CSV_HEADER.items()
    }

    def parse_and_prepare(lines: DataFrame) -> DataFrame:
        return prepare(
            with_typed_fields(lines, positions, lit(len(header))).drop("problem")
        )

    lines = scan_lines(
        spark, path, TRIP_HEADER_SPEC, parse_and_prepare, tallied=tallied
    )
    if (
        mismatch := extract_file_headers(lines)
        .filter(col("names") != lit(header))
        .first()
    ):
        raise HeaderError(
            f"The first line of {mismatch.file} differs from that of other files."
        )
    return lines


def delivered_records(lines: DataFrame) -> DataFrame:
    """Drop blank lines and headers from `scan_delivery` output and add `record_no`."""
    records_df = number_in_file_order(
        lines.filter("NOT blank"), "record_no", skip_headers=True
    )
    return records_df.drop(
        "file", "split_start", "place", "tally", "blank", "heading", "loose"
    )


def _read_first_header(spark: SparkSession, path: str) -> list[str]:
    first_row = (
        spark.read.text(path, lineSep="\n")
        .select("_metadata.file_path", "value")
        .first()
    )
    try:
        header = (
            next(csv.reader([first_row.value]))
            if first_row
            else list(TRIP_HEADER_SPEC.names)
        )
    except csv.Error:
        header = []
    if missing := [name for name in TRIP_HEADER_SPEC.names if name not in header]:
        raise HeaderError(
            f"The first line of {first_row.file_path} lacks {', '.join(missing)}."
        )
    return header


def with_typed_fields(
    lines: DataFrame, positions: Mapping[str, Column], width: Column
) -> DataFrame:
    """Extract and cast the nine values at `positions` in `fields`, reporting errors in `problem`.

    `problem` is "fields" if the field count is not `width`, otherwise the first field that fails to
    cast, if any. Invalid lines have their `text` copied to `unreadable_line`.
    """
    raw_cols = {
        name: unquote_field(get("fields", position))
        for name, position in positions.items()
    }
    typed_cols = {name: to_integer(name) for name in INTEGER_FIELDS}
    typed_cols["missing_data"] = to_flag("missing_data")
    cast_failures = {
        CSV_HEADER[name]: isnotnull(name) & isnull(cast)
        for name, cast in typed_cols.items()
    }
    parse_error = first_failed_check(
        {"fields": ~array_size("fields").eqNullSafe(width), **cast_failures}
    )
    validated_df = lines.withColumns(raw_cols).withColumns(
        {**typed_cols, "problem": parse_error}
    )
    return validated_df.withColumn(
        "unreadable_line", when(isnotnull("problem"), col("text"))
    )


def export_trips_csv(
    records_df: DataFrame, out_dir: str, name: str, compression: str | None = None
) -> bool:
    """Write the nine fields as CSV to `<out_dir>/<name>`; return whether any record is multiline."""
    has_line_break = reduce(
        or_, (col(field).contains(char) for field in _TEXT_FIELDS for char in "\n\r")
    )
    observation = Observation()
    fields_df = records_df.select(RECORD_FIELDS).observe(
        observation, count_if(has_line_break).alias("breaks")
    )
    save_result(
        fields_df.toDF(*CSV_HEADER.values()),
        out_dir,
        name,
        "csv",
        compression=compression,
    )
    return observation.get["breaks"] > 0


def write_trips_csv(records_df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write records with `export_trips_csv` and read them back with their original types.

    All values round-trip unchanged, except that empty strings become null.
    """
    options = {
        **FORMAT_OPTIONS["csv"],
        "multiLine": export_trips_csv(records_df, out_dir, name),
    }
    schema = records_df.select(RECORD_FIELDS).toDF(*CSV_HEADER.values()).schema
    saved_df = records_df.sparkSession.read.load(
        f"{out_dir}/{name}", "csv", schema, **options
    )
    return saved_df.toDF(*RECORD_FIELDS)


def read_csv_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Read unparsed CSV lines with the `trip_csv_lines` schema.

    A record with quoted line breaks counts as one line. The default `line_sep` also handles CRLF.
    """

    def add_line_text(lines: DataFrame) -> DataFrame:
        return lines.withColumn("line_text", col("text"))

    lines = number_in_file_order(
        scan_lines(spark, path, TRIP_HEADER_SPEC, add_line_text, line_sep), "line_no"
    )
    return lines.selectExpr("line_no", "file AS file_name", "line_text")


def split_lines(lines: DataFrame) -> DataFrame:
    """Split lines into nine untrimmed string fields, skipping each file's header.

    `has_nine_fields` is false, and the fields are null, if the line has the wrong field count or a
    stray or unclosed quote. Empty fields are also null.
    """
    headers_df = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    schema = ", ".join(f"{name} string" for name in RECORD_FIELDS)
    fields = from_csv("line_text", lit(schema), CSV_DIALECT)
    return (
        lines.join(headers_df, "line_no", "left_anti")
        .withColumn("has_nine_fields", col("line_text").rlike(_NINE_FIELDS_PATTERN))
        .withColumn("fields", when(col("has_nine_fields"), fields))
        .select(*lines.columns, "has_nine_fields", "fields.*")
    )
