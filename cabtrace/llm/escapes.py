"""Decode escape sequences in a line and map the decoded bytes back to their source offsets."""

import binascii
import html
import re
import unicodedata
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

Span = tuple[int, int]
SpanMap = Callable[[int, int], Span]

PERCENT = re.compile(rb"%[0-9A-Fa-f]{2}")
BACKSLASH = re.compile(
    rb"\\(?:u[0-9A-Fa-f]{4}|U000[0-9A-Fa-f]{5}|x[0-9A-Fa-f]{2}|[nrt\\\"'/])"
)
ENTITY = re.compile(rb"&(?:#[0-9]{1,7}|#[Xx][0-9A-Fa-f]{1,6}|[A-Za-z]{2,8});")
# In UTF-8: full-width forms of ASCII, then the byte-order mark, zero-width marks and soft hyphen.
OBFUSCATED_UNICODE = re.compile(
    rb"\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]"
    rb"|\xef\xbb\xbf|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xc2\xad"
)
ENCODING_NAMES = {
    PERCENT: "url",
    BACKSLASH: "unicode",
    ENTITY: "html",
    OBFUSCATED_UNICODE: "unicode",
}
ANY_ESCAPE = re.compile(b"|".join(kind.pattern for kind in ENCODING_NAMES))

_MAX_ESCAPE_BYTES = len(b"&#1114111;")
_CONTROL_CHAR_TABLE = bytes.maketrans(b"nrt", b"\n\r\t")


def detect_escape_kinds(data: bytes) -> list[re.Pattern]:
    candidates = (
        kind
        for kind in ENCODING_NAMES
        if kind is not OBFUSCATED_UNICODE or not data.isascii()
    )
    return [kind for kind in candidates if kind.search(data)]


@lru_cache(maxsize=4096)
def meaning(escape: bytes) -> bytes:
    """Decode an escape sequence to its (always shorter) value, or return it as is if unknown."""
    if escape.startswith((b"%", b"\\x")):
        return binascii.unhexlify(escape[-2:])
    if escape.startswith((b"\\u", b"\\U")):
        return chr(int(escape[2:], 16)).encode(errors="replace")
    if escape.startswith(b"\\"):
        return escape[1:].translate(_CONTROL_CHAR_TABLE)
    if escape.startswith(b"&"):
        return min(escape, html.unescape(escape.decode()).encode(), key=len)
    return unicodedata.normalize("NFKC", escape.decode()).encode("ascii", "ignore")


def unescape_one_level(
    line: bytes, kind: re.Pattern, offset: int
) -> tuple[bytes, SpanMap]:
    """Return the line with `kind` escapes decoded once, and a source map shifted by `offset`."""
    # Literal and decoded parts alternate, with output offsets in `starts`, input in `src_starts`.
    decoded = bytearray()
    starts = array("q", [0])
    src_starts = array("q", [0])
    for match in kind.finditer(line):
        for part in (line[src_starts[-1] : match.start()], meaning(match[0])):
            decoded += part
            starts.append(len(decoded))
        src_starts.extend(match.span())
    decoded += line[src_starts[-1] :]

    def map_position(pos: int) -> Span:
        part = bisect_right(starts, pos) - 1
        src_pos = src_starts[part] + pos - starts[part]
        return (
            (src_starts[part], src_starts[part + 1])
            if part % 2
            else (src_pos, src_pos + 1)
        )

    def map_span(start: int, end: int) -> Span:
        return offset + map_position(start)[0], offset + map_position(end - 1)[1]

    return bytes(decoded), map_span


def unescape_all_levels(
    line: bytes, offset: int
) -> tuple[bytes, SpanMap, Callable[[int, int], int]]:
    """Return the fully decoded line, its source map, and a function giving a span's escape depth.

    Each replacement overwrites the end of its escape and is rescanned with the few preceding bytes,
    so the running time is linear regardless of nesting depth.
    """
    data = bytearray(line)
    starts = array("q", range(offset, offset + len(line)))
    ends = array("q", (pos + 1 for pos in starts))
    depths = array("q", bytes(8 * len(line)))
    write_pos = read_pos = 0

    def copy_range(src: int, dst: int, length: int) -> None:
        for buffer in (data, starts, ends, depths):
            buffer[dst : dst + length] = buffer[src : src + length]

    while match := ANY_ESCAPE.search(data, read_pos):
        (start, end), decoded = match.span(), meaning(match[0])
        literal_length = (end if decoded == match[0] else start) - read_pos
        provenance = (starts[start], ends[end - 1], max(depths[start:end]) + 1)
        copy_range(read_pos, write_pos, literal_length)
        write_pos = write_pos + literal_length
        read_pos = read_pos + literal_length
        if read_pos < end:
            for pos, byte in enumerate(decoded, end - len(decoded)):
                data[pos], starts[pos], ends[pos], depths[pos] = byte, *provenance
            lookback = min(write_pos, _MAX_ESCAPE_BYTES - 1)
            write_pos = write_pos - lookback
            read_pos = end - len(decoded) - lookback
            copy_range(write_pos, read_pos, lookback)
    copy_range(read_pos, write_pos, len(data) - read_pos)
    return (
        bytes(data[: write_pos + len(data) - read_pos]),
        lambda start, end: (starts[start], ends[end - 1]),
        lambda start, end: max(depths[start:end]),
    )


def stable_prefix_length(partial_line: bytes, kind: re.Pattern) -> int:
    """Return the length of the prefix whose escapes cannot be affected by further input."""
    cutoff = max(len(partial_line) - _MAX_ESCAPE_BYTES, 0)
    spans = (match.span() for match in kind.finditer(partial_line))
    return next((end for start, end in spans if start < cutoff < end), cutoff)


def peel_pieces(pieces: Iterable[bytes], kind: re.Pattern) -> Iterator[bytes]:
    """Apply `unescape_one_level` to a line that is streamed in chunks."""
    buffer = b""
    for piece in pieces:
        buffer += piece
        cutoff = stable_prefix_length(buffer, kind)
        yield unescape_one_level(buffer[:cutoff], kind, 0)[0]
        buffer = buffer[cutoff:]
    yield unescape_one_level(buffer, kind, 0)[0]
