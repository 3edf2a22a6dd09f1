"""Write each job result to its own named directory, overwriting the previous run's output."""

import logging
from collections.abc import Sequence
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from cabtrace.sources.files import get_qualified_uri, glob_paths

log = logging.getLogger(__name__)

# RFC 4180. Spark's defaults escape with a backslash, trim on write and drop NUL characters.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

FORMAT_OPTIONS = {
    "parquet": {},
    "json": {},
    "csv": {
        **CSV_DIALECT,
        "header": "true",
        "quoteAll": "true",
        "multiLine": "true",
        "lineSep": "\n",
    },
}


def require_not_input_path(rows: DataFrame, folder: str) -> None:
    """Raise `ValueError` if `folder` contains any input files of `rows`."""
    if not glob_paths(rows.sparkSession, folder):
        return
    target = urlparse(get_qualified_uri(rows.sparkSession, folder))
    for source in map(urlparse, rows.inputFiles()):
        if source[:2] == target[:2] and f"{source.path}/".startswith(f"{target.path}/"):
            raise ValueError(
                f"{folder} holds input of this job and cannot take its output."
            )


def _require_only_spark_output(spark: SparkSession, folder: str) -> None:
    """Raise `ValueError` if `folder` contains anything other than Spark output."""
    for path in glob_paths(spark, f"{folder}/*"):
        name = path.rpartition("/")[2]
        if not (name.startswith(("part-", "_", ".")) or "=" in name):
            raise ValueError(
                f"{folder} holds {name}, which is not part of an earlier result."
            )


def save_result(
    rows: DataFrame,
    out_dir: str,
    name: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write `rows` to `<out_dir>/<name>`, overwriting any previous result, and read them back.

    Sort order is preserved on disk: by file name, then by row order within each file.
    """
    folder = f"{out_dir.rstrip('/')}/{name}"
    require_not_input_path(rows, folder)
    _require_only_spark_output(rows.sparkSession, folder)
    options = FORMAT_OPTIONS[file_format]
    writer = rows.write.format(file_format).options(
        partitionOverwriteMode="static", **options
    )
    if compression:
        writer = writer.option("compression", compression)
    writer.save(folder, mode="overwrite", partitionBy=list(partition_by) or None)
    log.info("Saved %s", folder)
    saved_df = rows.sparkSession.read.load(folder, file_format, rows.schema, **options)
    return saved_df.select(rows.columns) if partition_by else saved_df
