"""Test that the intermediate files staged while loading a delivery are compressed."""

import gzip
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq

from cabtrace.jobs import load, queries
from cabtrace.sources.csv import scan_delivery
from tests.helpers import assert_matches_sql, at, make_record, write_input_tables
from tests.statements import REFERENCE_SQL


def test_load_compresses_staging_files(cramped, tmp_path, monkeypatch):
    lines, codecs = [], set()

    def scan_delivery_spy(spark, source: str, **options):
        for file in Path(urlparse(source).path).glob("part-*"):
            lines.extend(gzip.decompress(file.read_bytes()).splitlines()[1:])
        staged_df = scan_delivery(spark, source, **options)
        footers = [
            pq.read_metadata(urlparse(uri).path) for uri in staged_df.inputFiles()
        ]
        codecs.update(
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        )
        return staged_df

    monkeypatch.setattr(load, "scan_delivery", scan_delivery_spy)
    records = [make_record(n, [at(n, step) for step in range(9)]) for n in range(20)]
    input_dir = write_input_tables(tmp_path, raw_trips=records)
    loaded_df = queries.load_trip_store(cramped, input_dir)
    assert (len(lines), codecs) == (20, {"ZSTD"})
    assert_matches_sql(loaded_df, REFERENCE_SQL[queries.load_trip_store], input_dir)
