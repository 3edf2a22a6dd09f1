"""Merge CSV exports whose columns differ in order and number into one typed table."""

import logging
from functools import partial
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    lit,
    parse_url,
    regexp_replace,
    replace,
    size,
    split,
    url_decode,
)

from cabtrace.operators.skew import size_aware_join
from cabtrace.schemas import RECORD_FIELDS
from cabtrace.sources.csv import TRIP_HEADER_SPEC, with_typed_fields
from cabtrace.sources.csv_lines import extract_file_headers, scan_lines
from cabtrace.sources.files import get_qualified_uri
from cabtrace.sources.results import save_result
from cabtrace.sources.scratch import materialize, scratch_scope
from cabtrace.sources.tables import side_by_side

log = logging.getLogger(__name__)


@scratch_scope()
def merge_exports(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Merge all exports in `folder` into `<out_dir>/merged_trips` and return the saved table.

    An export is a file or a folder of files, and determines its records' export_name. Columns are
    matched by exact name against each file's header, and extra columns are ignored. Two more
    outputs are written: `refused_files` lists rejected files with their missing columns, and
    `quarantine` holds lines that are malformed or have a wrong field count or a type mismatch. Each
    run overwrites all outputs. The files are read in a single scan, however many layouts they have.
    """
    source, target = (
        f"{get_qualified_uri(spark, path)}/" for path in (folder, out_dir)
    )
    if target.startswith(source):
        raise ValueError(
            f"{out_dir} lies among the exports and cannot take the output."
        )

    def preserve_raw_fields(lines: DataFrame) -> DataFrame:
        return lines.selectExpr(
            "*", "fields AS given", "nvl2(fields, NULL, text) AS malformed"
        )

    lines = scan_lines(
        spark, folder, TRIP_HEADER_SPEC, preserve_raw_fields, recursive=True
    )
    required_columns = lit(TRIP_HEADER_SPEC.names)
    headers = extract_file_headers(lines).withColumn(
        "missing", array_except(required_columns, "names")
    )
    headers = materialize(headers, "export-headers")
    records = _parse_records(lines, headers.filter("size(missing) = 0"))
    file_col = _decode_uri(col("file")).alias("file")
    outputs = {
        "merged_trips": records.filter("problem IS NULL").select(
            _extract_export_name(source), *RECORD_FIELDS
        ),
        "quarantine": records.filter("problem IS NOT NULL")[
            "file", "problem", "unreadable_line"
        ],
        "refused_files": headers.filter("size(missing) > 0").select(
            file_col, "missing"
        ),
    }
    write_steps = [
        partial(save_result, df, out_dir, name) for name, df in outputs.items()
    ]
    merged, _, rejected_files = side_by_side(spark, write_steps)
    if count := rejected_files.count():
        log.warning("%d files lack fields; see %s/refused_files", count, out_dir)
    return merged


def _parse_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse the data lines of the files listed in `headers` into typed records."""
    field_indices = array(
        *(array_position("names", name) - 1 for name in TRIP_HEADER_SPEC.names)
    )
    layouts = headers.select(
        "file",
        "header_place",
        size("names").alias("width"),
        field_indices.alias("places"),
    )
    data_lines = (
        size_aware_join(
            lines.filter("NOT blank"), layouts, ["file"], spread_by=["place"]
        )
        .filter("place != header_place")
        .selectExpr(
            "*",
            "given AS fields",
            "coalesce(malformed, array_join(given, ',')) AS text",
        )
    )
    index_by_name = {
        name: col("places")[i].cast("int") for i, name in enumerate(RECORD_FIELDS)
    }
    return with_typed_fields(data_lines, index_by_name, col("width"))


def _decode_uri(uri: Column) -> Column:
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def _extract_export_name(source: str) -> Column:
    """Return the first path segment of a file's URI below `source`, without its .csv extension."""
    segment = split(parse_url("file", lit("PATH")), "/")[
        urlparse(source).path.count("/")
    ]
    return regexp_replace(_decode_uri(segment), r"(?i)\.csv(\.\w+)?$", "").alias(
        "export_name"
    )
