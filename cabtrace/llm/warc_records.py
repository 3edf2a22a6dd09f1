"""WARC record serialization (ISO 28500) and a reader that recovers from corruption.

Every record is validated: its gzip member's CRC and length, its version line, its mandatory fields,
its trailing blank lines and its block digest. After a failure, the reader resynchronizes by
scanning byte by byte for the next valid gzip member or record, and reports the skipped bytes as a
gap. Records in a corrupt member are kept if they decompress and match their own digest.
"""

import base64
import hashlib
import math
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import takewhile
from typing import NamedTuple

import pyarrow as pa

BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_RECORD_START_PATTERN = re.compile(b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSIONS))))
_REQUIRED_FIELDS = frozenset(
    {"warc-type", "warc-record-id", "warc-date", "content-length"}
)
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_MAX_HEADER_BYTES = 1 << 20
_READ_AHEAD = 4 << 20
_READ_CHUNK_BYTES = 8 << 10
_MOST_MARKS = 1024
_DIGEST_ALGORITHMS = ("sha1", "sha256", "md5")
# The bytes after a truncation point may happen to complete the last bits of a record.
_SUSPECT_BYTES = 8

ReadFn = Callable[[int, int], bytes]


class Record(NamedTuple):
    """A valid record from the byte range [start, end) of a file. Field names are lowercased.

    The payload is the block after any HTTP header. `block` is None if it exceeds the size limit.
    If the record is `rescued` from a corrupt gzip member, its fields are not checksum-verified.
    """

    start: int
    end: int
    fields: dict[str, str]
    rescued: bool
    payload_bytes: int
    payload_digest: str
    block: bytes | None


class Gap(NamedTuple):
    """A byte range [start, end) of a file with no valid record, and its first validation error."""

    start: int
    end: int
    reason: str


class _InflateCheckpoint(NamedTuple):
    """Decompressor state at file position `at`, after producing `offset` decompressed bytes."""

    offset: int
    at: int
    inflater: "zlib._Decompress"


class _ValidationError(Exception):
    """Raised when a record or gzip member fails validation."""


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting `fields` that are None and adding the block digest and length."""
    block_fields = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, **block_fields}.items()
        if value is not None
    ]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )


def recover_records(
    source: pa.NativeFile, max_record_bytes: int
) -> Iterator[Record | Gap]:
    """Yield a file's records and gaps in order. Together they cover every byte of the file.

    Records may be uncompressed or in gzip members of any size. Records over `max_record_bytes` are
    validated and hashed in chunks, and returned without their block. A member with both valid and
    invalid records yields the valid ones plus one gap, all with the same byte range: the whole
    member or, if the member is corrupt, the range up to its last valid record.
    """
    read = _make_buffered_reader(
        lambda pos, length: source.read_at(length, pos), source.size(), _READ_AHEAD
    )

    def read_entries(pos: int) -> Iterable[Record | Gap]:
        if read(pos, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
            return _read_member(read, pos, max_record_bytes)
        return [_read_record(read, pos, max_record_bytes)]

    return _read_with_resync(read, source.size(), read_entries)


def _read_with_resync(
    read: ReadFn, size: int, read_entries: Callable[[int], Iterable[Record | Gap]]
) -> Iterator[Record | Gap]:
    """Yield entries from `read_entries` at successive offsets, and a gap for each invalid range.

    Entries read at one offset share the same end. After a failure, scanning resumes from the last
    offset reached.
    """
    pos, gap = 0, None
    while pos < size:
        try:
            for entry in read_entries(pos):
                if gap:
                    yield gap._replace(end=pos)
                yield entry
                pos, gap = entry.end, None
        except _ValidationError as error:
            gap = gap or Gap(pos, size, str(error))
            pos = _find_next_record_start(read, pos + 1, size)
    if gap:
        yield gap


def _make_buffered_reader(fetch: ReadFn, size: int, read_ahead: int) -> ReadFn:
    """Return a random-access reader that buffers ahead to reduce `fetch` calls on forward reads."""
    buffer_start, buffer = 0, b""

    def read(pos: int, length: int) -> bytes:
        nonlocal buffer_start, buffer
        length = min(length, size - pos)
        if length <= 0:
            return b""
        if not buffer_start <= pos <= buffer_start + len(buffer) - length:
            buffer_start, buffer = pos, fetch(
                pos, min(max(length, read_ahead), size - pos)
            )
        return buffer[pos - buffer_start : pos - buffer_start + length]

    return read


def _find_next_record_start(read: ReadFn, pos: int, size: int) -> int:
    for chunk_start in range(pos, size, _READ_CHUNK_BYTES):
        match = _RECORD_START_PATTERN.search(
            read(chunk_start, _READ_CHUNK_BYTES + len(_VERSIONS[0]))
        )
        if match:
            return chunk_start + match.start()
    return size


def _read_member(read: ReadFn, start: int, max_bytes: int) -> Iterator[Record | Gap]:
    checkpoints = [_InflateCheckpoint(0, start, zlib.decompressobj(wbits=31))]
    read_content, (size, end, _), gzip_error = _open_member(read, checkpoints)

    def read_entries(pos: int) -> list[Record | Gap]:
        return [_read_record(read_content, pos, max_bytes, rescued=bool(gzip_error))]

    if gzip_error:
        entries = _read_with_resync(read_content, size, read_entries)
        size = max(
            (entry.end for entry in entries if isinstance(entry, Record)), default=0
        )
        if not size:
            raise _ValidationError(gzip_error)
        end = _find_compressed_end(read, checkpoints, size) - _SUSPECT_BYTES

    has_records, gap = False, None
    for entry in _read_with_resync(read_content, size, read_entries):
        if isinstance(entry, Gap):
            gap = gap or entry
        else:
            has_records = True
            yield entry._replace(start=start, end=end)
    if not has_records:
        raise _ValidationError(gap.reason if gap else "no version line")
    if gap:
        yield gap._replace(start=start, end=end)
    if gzip_error:
        raise _ValidationError(gzip_error)


def _open_member(
    read: ReadFn, checkpoints: list[_InflateCheckpoint]
) -> tuple[ReadFn, _InflateCheckpoint, str | None]:
    """Decompress a gzip member and return a content reader, the final state and any error message.

    `checkpoints` starts with one checkpoint and is extended in place. Small content is kept in
    memory; larger content is decompressed again on demand from the nearest preceding checkpoint.
    """
    state = checkpoints[0]
    interval = _READ_AHEAD
    chunks = []
    gzip_error = None
    try:
        for chunk, state in _inflate_chunks(read, checkpoints[0]):
            if state.offset <= _READ_AHEAD:
                chunks.append(chunk)
            if state.offset - checkpoints[-1].offset >= interval:
                checkpoints.append(state._replace(inflater=state.inflater.copy()))
                if len(checkpoints) > _MOST_MARKS:
                    checkpoints[:], interval = checkpoints[::2], 2 * interval
    except _ValidationError as error:
        gzip_error = str(error)
    if state.offset <= _READ_AHEAD:
        content = b"".join(chunks)
        return lambda pos, length: content[pos : pos + length], state, gzip_error

    def fetch(pos: int, length: int) -> bytes:
        slices = []
        for chunk, chunk_state in _inflate_chunks(
            read, _find_checkpoint_before(checkpoints, pos)
        ):
            chunk_start = chunk_state.offset - len(chunk)
            slices.append(chunk[max(pos - chunk_start, 0) : pos + length - chunk_start])
            if chunk_state.offset >= pos + length:
                break
        return b"".join(slices)

    return _make_buffered_reader(fetch, state.offset, interval), state, gzip_error


def _find_checkpoint_before(
    checkpoints: list[_InflateCheckpoint], offset: int
) -> _InflateCheckpoint:
    return checkpoints[
        bisect_right(checkpoints, offset, key=lambda checkpoint: checkpoint.offset) - 1
    ]


def _find_compressed_end(
    read: ReadFn, checkpoints: list[_InflateCheckpoint], size: int
) -> int:
    """Return the file position at which a member has produced `size` decompressed bytes."""
    checkpoint = _find_checkpoint_before(checkpoints, size - 1)
    earlier_steps = takewhile(
        lambda step: step[1].offset < size, _inflate_chunks(read, checkpoint)
    )
    steps = _inflate_chunks(
        read,
        checkpoint,
        max((state.at for _, state in earlier_steps), default=checkpoint.at),
    )
    return next(state.at for _, state in steps if state.offset >= size)


def _inflate_chunks(
    read: ReadFn, checkpoint: _InflateCheckpoint, bytewise_from: float = math.inf
) -> Iterator[tuple[bytes, _InflateCheckpoint]]:
    """Yield decompressed chunks from `checkpoint`, each with a state valid until the next chunk."""
    offset, pos, inflater = checkpoint.offset, checkpoint.at, checkpoint.inflater.copy()
    while not inflater.eof:
        compressed = read(pos, _READ_CHUNK_BYTES if pos < bytewise_from else 1)
        if not compressed:
            raise _ValidationError("gzip member is cut off")
        try:
            chunk = inflater.decompress(compressed)
        except zlib.error as error:
            if pos < bytewise_from:
                # A failed call discards its partial output, so replay its input byte by byte.
                yield from (
                    step
                    for step in _inflate_chunks(read, checkpoint, pos)
                    if step[1].at > pos
                )
            raise _ValidationError("gzip member is corrupt") from error
        offset, pos = offset + len(chunk), pos + len(compressed) - len(
            inflater.unused_data
        )
        yield chunk, _InflateCheckpoint(offset, pos, inflater)


def _read_record(
    read: ReadFn, start: int, max_bytes: int, rescued: bool = False
) -> Record:
    prefix = read(start, _READ_CHUNK_BYTES)
    if not prefix.startswith(_VERSIONS):
        raise _ValidationError("no version line")
    prefix = prefix if BLANK_LINE in prefix else read(start, _MAX_HEADER_BYTES)
    header, terminator, _ = prefix.partition(BLANK_LINE)
    if not terminator:
        raise _ValidationError("header does not end")
    fields = _parse_fields(header.decode(errors="replace"))
    block_start = start + len(header) + len(BLANK_LINE)
    length = int(fields["content-length"])
    if read(block_start + length, len(BLANK_LINE)) != BLANK_LINE:
        raise _ValidationError("block does not end at its length")
    block_end = block_start + length
    block = read(block_start, length) if length <= max_bytes else None

    def compute_digest(algorithm: str, skip_bytes: int = 0) -> bytes:
        hasher = hashlib.new(algorithm, memoryview(block or b"")[skip_bytes:])
        for pos in (
            range(block_start + skip_bytes, block_end, _READ_AHEAD)
            if block is None
            else ()
        ):
            hasher.update(read(pos, min(_READ_AHEAD, block_end - pos)))
        return hasher.digest()

    algorithm, _, expected_digest = (
        fields.get("warc-block-digest", "").lower().partition(":")
    )
    if algorithm in _DIGEST_ALGORITHMS and not _matches_encoded_digest(
        compute_digest(algorithm), expected_digest
    ):
        raise _ValidationError("block fails its digest")
    if rescued and algorithm not in _DIGEST_ALGORITHMS:
        raise _ValidationError("block has no digest")
    payload_offset = 0
    if fields.get("content-type", "").startswith("application/http"):
        http_header_end = (
            block or read(block_start, min(length, _MAX_HEADER_BYTES))
        ).find(BLANK_LINE)
        payload_offset = (
            length if http_header_end < 0 else http_header_end + len(BLANK_LINE)
        )
    payload_info = (
        length - payload_offset,
        base64.b32encode(compute_digest("sha1", payload_offset)).decode(),
    )
    return Record(
        start, block_end + len(BLANK_LINE), fields, rescued, *payload_info, block
    )


def _parse_fields(header: str) -> dict[str, str]:
    fields = {}
    for line in header.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        name = name.lower()
        # A duplicate required field means a truncated header ran into the next record's header.
        if not colon or name in fields and name in _REQUIRED_FIELDS:
            raise _ValidationError("header is malformed")
        fields[name] = value.strip()
    if not _REQUIRED_FIELDS <= fields.keys() or not _CONTENT_LENGTH_PATTERN.fullmatch(
        fields["content-length"]
    ):
        raise _ValidationError("mandatory field is missing or malformed")
    return fields


def _matches_encoded_digest(digest: bytes, expected_lowercase: str) -> bool:
    base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
    return expected_lowercase.rstrip("=") in (base32_digest, digest.hex())
