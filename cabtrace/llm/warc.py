"""Write pages to WARC archives, and read archives with recovery from corruption."""

import logging
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, length, lit, sha2, unhex
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from cabtrace.llm.blocks import BLOCK_BYTES
from cabtrace.llm.corpus import find_duplicate_keys
from cabtrace.llm.files import (
    CATALOG,
    create_file,
    create_output_folder,
    open_file,
    read_catalog,
    task_file_name,
)
from cabtrace.llm.warc_records import (
    BLANK_LINE,
    Gap,
    Record,
    serialize_record,
    recover_records,
    sha1_base32,
)
from cabtrace.operators.skew import size_aware_join
from cabtrace.session import get_shuffle_partitions
from cabtrace.sources.files import get_qualified_uri
from cabtrace.sources.results import save_result
from cabtrace.sources.scratch import materialize
from cabtrace.sources.tables import append_parquet

log = logging.getLogger(__name__)

ENTRY_SCHEMA = """file string, start long, end long, gap_reason string, record_type string,
    record_id string, refers_to_record string, page_id string, url string, date string,
    rescued boolean, payload_digest string, payload binary, payload_bytes long"""

# The standard WARC profile for a revisit record whose payload is unchanged.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    target_file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write each (page_id, url, html) row as a WARC record in its own gzip member.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the lowest page_id becomes
    a response and the others become revisits of it. All rows with that page_id are responses, and
    a null page_id is never a revisit target. A null html is written as empty and a null url as
    about:blank. Records are dated `captured_at` (default: now). Returns the URI of each `file`.
    """
    spark = pages.sparkSession
    uri = create_output_folder(spark, folder)
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = coalesce("html", lit("")).cast("binary")
    digest = unhex(sha2(payload, 256))
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), digest.alias("digest")
    )
    duplicates = find_duplicate_keys(
        hashed_pages.where(length("payload") >= min_revisit_bytes), "digest", "page_id"
    )
    annotated_pages = size_aware_join(
        hashed_pages, duplicates, ["digest"], "left", spread_by=["page_id"]
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = chain.from_iterable(batch.to_pylist() for batch in batches)
        for file_index, first_page in enumerate(page_iter):
            file_name = task_file_name(file_index, ".warc.gz")
            with create_file(f"{uri}/{file_name}") as sink:
                for page in chain([first_page], page_iter):
                    sink.write(
                        zlib.compress(
                            _serialize_page_record(page, uri, warc_date),
                            level=3,
                            wbits=31,
                        )
                    )
                    if sink.tell() >= target_file_bytes:
                        break
            yield pa.record_batch({"file": [file_name]})

    append_parquet(
        annotated_pages.mapInArrow(write_partition, "file string"),
        f"{folder}/{CATALOG}",
    )
    return list_archive_files(spark, folder)


def list_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the URI of each `file` that `write_archives` has committed to a folder."""
    uri = concat(lit(f"{get_qualified_uri(spark, folder)}/"), "file")
    return read_catalog(spark, folder).select(uri.alias("file"))


def glob_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the URI of each `file` matching a glob pattern, for externally produced archives."""
    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .selectExpr("_metadata.file_path AS file")
    )


def read_archives(files: DataFrame, max_record_bytes: int = 256 << 20) -> DataFrame:
    """Read the archives in the `file` column into one row per valid record or unreadable gap.

    Every row has a byte range [start, end) in its file; only gaps have a `gap_reason`. A record's
    payload is its block after any HTTP header, and payload_digest is the base32 SHA-1 of the
    payload as read. Records over `max_record_bytes` have a null payload but keep its size and
    digest. Records `rescued` from a corrupt gzip member have a verified block but an unverified
    header. Each file is streamed by a single task, which buffers one batch of records at a time.
    """
    schema = StructType.fromDDL(ENTRY_SCHEMA)
    read_partition = partial(
        _read_files, schema=to_arrow_schema(schema), max_record_bytes=max_record_bytes
    )
    repartitioned = (
        files.select("file")
        .dropna()
        .repartition(get_shuffle_partitions(files.sparkSession))
    )
    return repartitioned.mapInArrow(read_partition, schema).withColumn(
        "page_id", col("page_id").try_cast("long")
    )


def quarantine_gaps(entries: DataFrame, out_dir: str) -> DataFrame:
    """Write the gap entries to `<out_dir>/quarantine` and return the valid records.

    The entries are materialized so the archives are read only once; drop unneeded columns first.
    """
    materialized = materialize(entries, "archive-entries")
    gaps = materialized.where("gap_reason IS NOT NULL").select(
        "file", "start", "end", "gap_reason"
    )
    quarantined = save_result(gaps, out_dir, "quarantine")
    gap_count, gap_bytes = quarantined.selectExpr(
        "count(*)", "sum(end - start)"
    ).first()
    if gap_count:
        log.warning(
            "Quarantined %d gaps of %d bytes; see %s/quarantine",
            gap_count,
            gap_bytes,
            out_dir,
        )
    return materialized.where("gap_reason IS NULL").drop("gap_reason")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Enrich each revisit in the materialized `records` with its response's payload_bytes,
    payload_digest and page_id (as `refers_to`). All three are null if the response is missing.
    """
    is_revisit = col("record_type") == "revisit"
    payload_cols = ["payload_bytes", "payload_digest"]
    revisits = records.where(is_revisit)
    non_revisits = records.where(~is_revisit)
    targets = non_revisits.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *payload_cols
    )
    join_keys = ["refers_to_record"]
    referenced = targets.join(
        revisits.select(join_keys).distinct(), join_keys, "left_semi"
    ).dropDuplicates(join_keys)
    referenced = materialize(referenced, "revisited")
    resolved = size_aware_join(
        revisits.drop(*payload_cols), referenced, join_keys, "left", ["record_id"]
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _serialize_page_record(page: dict, archive_uri: str, warc_date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        name = f"{archive_uri}#{page_id}-{page['digest'].hex()}"
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"

    payload = page["payload"]
    is_revisit = page["first_id"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["first_id"]) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    header = _HTTP_HEADER.format(len(payload)).encode() + BLANK_LINE
    return serialize_record(fields, header if is_revisit else header + payload)


def _read_files(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for file in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
        with open_file(file) as source:
            for entry in recover_records(source, max_record_bytes):
                rows.append(
                    {
                        "file": file,
                        "start": entry.start,
                        "end": entry.end,
                        **_extract_entry_metadata(entry),
                    }
                )
                buffered_bytes += 1024 + len(rows[-1].get("payload") or b"")
                if buffered_bytes >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def _extract_entry_metadata(entry: Record | Gap) -> dict:
    if isinstance(entry, Gap):
        return {"gap_reason": entry.reason}
    get_field, block = entry.fields.get, entry.block
    return {
        "record_type": get_field("warc-type"),
        "record_id": get_field("warc-record-id"),
        "refers_to_record": get_field("warc-refers-to"),
        "page_id": get_field("page-id"),
        "url": get_field("warc-target-uri"),
        "date": get_field("warc-date"),
        "rescued": entry.rescued,
        "payload_digest": entry.payload_digest,
        "payload": block and block[len(block) - entry.payload_bytes :],
        "payload_bytes": entry.payload_bytes,
    }
