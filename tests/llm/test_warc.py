import base64
import gzip
import hashlib
import random
import tracemalloc
import zlib
from bisect import bisect_right
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabtrace.llm import queries, warc, warc_records
from cabtrace.llm.warc_records import Gap, Record, serialize_record, recover_records
from cabtrace.sources.tables import create_small_df
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.texts import (
    generate_prose,
    with_clashing_columns,
    session_without_broadcasts,
)

# All archives in this module, including the corrupted ones, are synthetic test data.
BLOCKS = [generate_prose(seed, 40).encode() for seed in range(5)]
PAGES_SCHEMA = "page_id long, url string, html string"


def record(block: bytes) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test>",
        "WARC-Date": "2024-01-01",
    }
    return serialize_record(fields, block)


def read(data: bytes, max_record_bytes: int = 1 << 20) -> list[Record | Gap]:
    return list(recover_records(pa.BufferReader(data), max_record_bytes))


def read_blocks_and_gaps(data: bytes, **limits) -> list:
    return [
        entry.reason if isinstance(entry, Gap) else entry.block
        for entry in read(data, **limits)
    ]


@settings(deadline=None, max_examples=400)
@given(st.booleans(), st.floats(0, 1), st.integers(0, 700), st.binary(max_size=30))
def test_recovers_all_intact_records_after_random_corruption(
    use_gzip, offset_fraction, n_deleted, junk
):
    parts = [
        gzip.compress(record(block)) if use_gzip else record(block) for block in BLOCKS
    ]
    archive = b"".join(parts)
    offset = int(offset_fraction * len(archive))
    corrupted = archive[:offset] + junk + archive[offset + n_deleted :]
    entries = read(corrupted)
    recovered = [entry.block for entry in entries if isinstance(entry, Record)]
    byte_ranges = pairwise(accumulate(map(len, parts), initial=0))
    intact = [
        block
        for block, (start, end) in zip(BLOCKS, byte_ranges)
        if end <= offset or start >= offset + n_deleted
    ]
    assert set(intact) <= set(recovered) <= set(BLOCKS) and len(recovered) == len(
        set(recovered)
    )
    assert [0, *(entry.end for entry in entries)] == [
        *(e.start for e in entries),
        len(corrupted),
    ]


def test_each_validation_failure_reports_gap_reason():
    valid, block = record(BLOCKS[0]), BLOCKS[0]
    compressed = gzip.compress(valid)
    for invalid, reason in [
        (valid[:-9] + b"?" + valid[-8:], "block fails its digest"),
        (valid.replace(b"Length: ", b"Length: 99"), "block does not end at its length"),
        (
            valid.replace(b"WARC-Date", b"Other-Date"),
            "mandatory field is missing or malformed",
        ),
        (valid[:50], "header is malformed"),
        (bytes(20_000), "no version line"),
        (compressed[:10] + b"\xff" + compressed[11:], "gzip member is corrupt"),
    ]:
        assert read_blocks_and_gaps(valid + invalid + valid) == [block, reason, block]
    assert read_blocks_and_gaps(compressed + compressed[:-20]) == [
        block,
        "gzip member is cut off",
    ]
    assert read_blocks_and_gaps(compressed[:-8] + bytes(8) + valid) == [
        block,
        "gzip member is corrupt",
        block,
    ]
    gzip_bomb = gzip.compress(record(bytes(50_000)))
    assert read_blocks_and_gaps(gzip_bomb + compressed, max_record_bytes=10_000) == [
        None,
        block,
    ]
    assert read_blocks_and_gaps(gzip.compress(valid + valid)) == [block, block]
    assert read_blocks_and_gaps(record(valid + compressed)) == [valid + compressed]
    assert read_blocks_and_gaps(b"") == []


def test_recovers_valid_records_around_corrupt_ones_in_single_gzip_member():
    records = list(map(record, BLOCKS))
    records[1] = records[1][:-9] + b"?" + records[1][-8:]
    records[3] = records[3][:50]
    member = gzip.compress(b"".join(records))
    next_member = gzip.compress(record(b"after"))
    assert read_blocks_and_gaps(member + next_member) == [
        *BLOCKS[::2],
        "block fails its digest",
        b"after",
    ]
    assert {entry[:2] for entry in read(member + next_member)[:-1]} == {
        (0, len(member))
    }
    assert read_blocks_and_gaps(gzip.compress(records[1]) + next_member) == [
        "block fails its digest",
        b"after",
    ]
    assert read_blocks_and_gaps(gzip.compress(b"") + next_member) == [
        "no version line",
        b"after",
    ]


def test_size_limit_applies_per_record_within_gzip_member():
    records = list(map(record, BLOCKS))
    size_limit = max(map(len, BLOCKS))
    assert (
        read_blocks_and_gaps(
            gzip.compress(b"".join(records)), max_record_bytes=size_limit
        )
        == BLOCKS
    )
    records.insert(2, record(bytes(10_000_000)))
    actual = read_blocks_and_gaps(
        gzip.compress(b"".join(records)), max_record_bytes=size_limit
    )
    assert actual == [*BLOCKS[:2], None, *BLOCKS[2:]]


@pytest.mark.parametrize("read_ahead", [4 << 20, 9_000])
def test_recovers_all_records_before_corruption_in_gzip_member(monkeypatch, read_ahead):
    monkeypatch.setattr(warc_records, "_READ_AHEAD", read_ahead)
    blocks = [generate_prose(seed, 40).encode() for seed in range(150)]
    end_offsets = list(accumulate(len(record(block)) for block in blocks))
    member, next_member = (
        gzip.compress(b"".join(map(record, member_blocks)), mtime=0)
        for member_blocks in (blocks, [b"x"])
    )
    for offset in [*range(11, len(member), 1_511), len(member) - 4]:
        decompressed_size = len(
            zlib.decompressobj(wbits=31).decompress(member[:offset])
        )
        intact = blocks[: bisect_right(end_offsets, decompressed_size)]
        assert read_blocks_and_gaps(member[:offset]) == [
            *intact,
            "gzip member is cut off",
        ]
        *recovered, gap = read(member[:offset])
        assert (
            all(entry.rescued for entry in recovered)
            and offset - 600 < gap.start < gap.end == offset
        )
        for corrupted in (
            member[:offset],
            member[:offset] + b"\xff" * 4 + member[offset + 4 :],
        ):
            actual = read_blocks_and_gaps(corrupted + next_member)
            assert (
                actual[: len(intact)] == intact
                and actual[-1] == b"x"
                and "gzip" in actual[-2]
            )


def test_record_without_digest_is_not_recovered_from_truncated_member():
    compressed = gzip.compress(record(BLOCKS[0]).replace(b"WARC-Block-Digest", b"Note"))
    assert (
        read_blocks_and_gaps(compressed),
        read_blocks_and_gaps(compressed[:-4]),
    ) == (BLOCKS[:1], ["gzip member is cut off"])


@pytest.mark.side_by_side
def test_oversized_record_and_its_revisit_keep_size_and_digest(spark, tmp_path):
    html = generate_prose(1) * 12_000
    pages_df = create_small_df(spark, [(1, "", html), (2, "", html)], PAGES_SCHEMA)
    entries_df = warc.read_archives(
        warc.write_archives(pages_df, str(tmp_path)), max_record_bytes=1_000
    )
    records_df = warc.resolve_revisits(warc.quarantine_gaps(entries_df, str(tmp_path)))
    size_and_digest = (len(html), warc_records.sha1_base32(html.encode()))
    result_df = records_df[
        "page_id", "payload", "refers_to", "payload_bytes", "payload_digest"
    ]
    assert_rows_equal(
        result_df, [(1, None, None, *size_and_digest), (2, b"", 1, *size_and_digest)]
    )


def test_streams_large_gzip_member_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(warc_records, "_READ_AHEAD", 20_000)
    monkeypatch.setattr(warc_records, "_MOST_MARKS", 32)
    rng = random.Random(5)
    blocks = [rng.randbytes(rng.randrange(40_000)) for _ in range(600)]
    member = gzip.compress(b"".join(map(record, blocks)), 1)
    tracemalloc.start()
    try:
        for entry, block in zip(
            recover_records(pa.BufferReader(member), 1 << 20), blocks, strict=True
        ):
            assert entry[:2] == (0, len(member)) and entry[-1] == block
        assert tracemalloc.get_traced_memory()[1] < len(member) / 2
    finally:
        tracemalloc.stop()


@pytest.mark.side_by_side
def test_quarantines_corrupt_response_and_leaves_revisit_unresolved(spark, tmp_path):
    pages = [(1, "http://a.example/ é\r\nX: y", "same"), (2, None, "same")]
    pages += [(3, "", "a"), (4, "", "a")]
    pages_df = create_small_df(spark, pages, PAGES_SCHEMA).coalesce(1)
    warc.write_archives(pages_df, str(tmp_path / "a b"), min_revisit_bytes=2)
    (archive_path,) = (tmp_path / "a b").glob("*.warc.gz")
    first_record = read(archive_path.read_bytes())[0]
    assert (
        first_record.fields["warc-target-uri"]
        == "http://a.example/%20%C3%A9%0D%0AX:%20y"
    )
    archive_path.write_bytes(bytes(40) + archive_path.read_bytes()[40:])

    entries_df = warc.read_archives(warc.glob_files(spark, f"{tmp_path}/a b/*.warc.gz"))
    records_df = warc.resolve_revisits(warc.quarantine_gaps(entries_df, str(tmp_path)))
    assert_rows_equal(
        records_df.select(
            "page_id", "record_type", "payload", "payload_bytes", "refers_to"
        ),
        [
            (2, "revisit", b"", None, None),
            *((n, "response", b"a", 1, None) for n in (3, 4)),
        ],
    )
    gaps_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert [row[1:] for row in collect_rows(gaps_df)] == [
        (0, first_record.end, "no version line")
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize("kind", ["sample", "odd", "empty"])
def test_round_trip(spark, tiny_dir, tmp_path, kind):
    pages = (
        collect_rows(spark.read.parquet(f"{tiny_dir}/pages.parquet"))
        if kind == "sample"
        else []
    )
    if kind == "odd":
        html_bodies = [
            None,
            "",
            "é\r\n\r\n\0",
            record(b"inner").decode(),
            "long " * 2_000_000,
        ]
        html_bodies += ["hot"] * 30
        pages = [(9 - n, None, html) for n, html in enumerate(html_bodies)]
        pages += [
            (None, "u", "hot"),
            (None, "u", "alone"),
            (50, "u", "twice"),
            (50, "u", "twice"),
        ]
    pages_df = with_clashing_columns(create_small_df(spark, pages, PAGES_SCHEMA))
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))

    expected = []
    for page_id, _, html in pages:
        matching_ids = [
            n
            for n, _, other_html in pages
            if (other_html or "") == (html or "") and n is not None
        ]
        canonical_id = min(matching_ids, default=page_id)
        payload = (html or "").encode()
        type_and_reference = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_reference))
    session = session_without_broadcasts(spark) if kind == "odd" else spark
    assert_rows_equal(queries.warc_round_trip(session, str(tmp_path)), expected)
