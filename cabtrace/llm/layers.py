"""Decode one level of encoding from a text, mapping decoded spans back to their source bytes.

Compressed streams are read in overlapping windows, which bounds memory while covering all content.
To read past the end of a window, `replay` decodes the enclosing layers again as a stream.
"""

import binascii
import re
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from cabtrace.llm import escapes
from cabtrace.llm.escapes import ANY_ESCAPE, SpanMap
from cabtrace.llm.streams import MAGIC, ChunkSource, CompressedStream, skip_bytes

WINDOW_BYTES = 4 << 20
OVERLAP_BYTES = 256 << 10

# Escape levels up to this depth each get their own layer. Deeper levels are decoded all at once.
_MAX_STEPWISE_LEVELS = 16
_MIXED_ENCODING_NAME = "escapes"

# A run of standard or URL-safe base64, which may continue across line breaks and indentation.
_BASE64 = re.compile(rb"[\w+/-]{16,}(?:(?<=[\w+/-]{16})[ \t]*+\r?\n[ \t]*+[\w+/-]++)*+")
_WHITESPACE = b" \t\r\n"
_ONLY_WHITESPACE = re.compile(rb"[ \t\r\n]*+\Z")
_BASE64_DIGITS = re.compile(rb"[A-Za-z0-9+/]*")
_URL_SAFE = bytes.maketrans(b"-_", b"+/")
_READABLE_TEXT = re.compile(
    rb"[\t-\r -~]{14}|(?:[ -~]\0){14}|" + escapes.OBFUSCATED_UNICODE.pattern
)
_UTF_16 = re.compile(rb"[\t-\r -~]\0(?:[\t-\r -~]\0){12,}+[\t-\r -~]?")


class DecodedLayer(NamedTuple):
    """Decoded `data`, with `source` mapping its spans to the encoded spans in the parent layer.

    - replay: if `data` is only a prefix, yields the full content from the start of `data`.
    - stream: the compressed stream that this layer is a window of.
    - doubtful: the stream may be a false positive, as zlib's magic is only two bytes, e.g. "x^".
    - peeled: consecutive escape levels just decoded, or None if another layer continues unescaping.
    - levels: returns how many times `encoding` was applied to a span.
    """

    encoding: str
    data: bytes
    source: SpanMap
    replay: ChunkSource | None = None
    stream: CompressedStream | None = None
    doubtful: bool = False
    peeled: int | None = 0
    levels: Callable[[int, int], int] = lambda start, end: 1

    def onward(self, start: int) -> Iterator[bytes]:
        """Yield the replayed chunks from offset `start`, or nothing if there is no replay."""
        if self.replay:
            yield from skip_bytes(self.replay(), start)


def decode_layer(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    """Yield every child layer produced by one more level of decoding."""
    yield from _decompress_streams(layer)
    if layer.peeled is not None and escapes.detect_escape_kinds(layer.data):
        yield from _decode_escapes(layer)
    if b"\0" in layer.data:
        yield from (
            _decode_utf_16(layer, match) for match in _UTF_16.finditer(layer.data)
        )
    for match in _BASE64.finditer(layer.data):
        yield from _decode_base64_run(layer, match)


def _make_continuation_replay(
    layer: DecodedLayer,
    start: int,
    is_last: bool,
    decode: Callable[[Iterator[bytes]], Iterator[bytes]],
) -> ChunkSource | None:
    """Return a replay for the span at `start` if it ends a truncated layer, otherwise None."""
    return (lambda: decode(layer.onward(start))) if layer.replay and is_last else None


def _decode_escapes(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    """Yield each line that contains escapes, with one level of every escape kind decoded.

    Decoding all kinds together avoids branching at every level. Since one kind may be intentional
    and another coincidental, the line is also yielded with each kind decoded on its own, but those
    layers are not unescaped further.
    """
    data, end = layer.data, 0
    while first_escape := ANY_ESCAPE.search(data, end):
        start = data.rfind(b"\n", 0, first_escape.start()) + 1
        end = data.find(b"\n", first_escape.end()) % (len(data) + 1)
        kinds = escapes.detect_escape_kinds(line := data[start:end])
        name = (
            escapes.ENCODING_NAMES[kinds[0]]
            if len(kinds) == 1
            else _MIXED_ENCODING_NAME
        )
        if layer.peeled == _MAX_STEPWISE_LEVELS:
            decoded, source, levels = escapes.unescape_all_levels(line, start)
            yield DecodedLayer(name, decoded, source, peeled=None, levels=levels)
            continue
        per_kind = [
            (escapes.ENCODING_NAMES[kind], kind, None)
            for kind in kinds
            if len(kinds) > 1
        ]
        for encoding, kind, depth in [*per_kind, (name, ANY_ESCAPE, layer.peeled + 1)]:
            decode = partial(escapes.peel_pieces, kind=kind)
            replay = _make_continuation_replay(layer, start, end == len(data), decode)
            stable_prefix = (
                line[: escapes.stable_prefix_length(line, kind)] if replay else line
            )
            decoded, source = escapes.unescape_one_level(stable_prefix, kind, start)
            if decoded != stable_prefix:
                yield DecodedLayer(encoding, decoded, source, replay, peeled=depth)


def _decode_utf_16(layer: DecodedLayer, match: re.Match) -> DecodedLayer:
    def drop_high_bytes(pieces: Iterable[bytes]) -> Iterator[bytes]:
        parity = 0
        for chunk in pieces:
            yield chunk[parity::2]
            parity = (parity + len(chunk)) % 2

    offset, data = match.start(), match[0][::2]
    replay = _make_continuation_replay(
        layer, offset, match.end() == len(layer.data), drop_high_bytes
    )
    return DecodedLayer(
        "unicode",
        data,
        lambda start, end: (offset + 2 * start, offset + 2 * end - 1),
        replay,
    )


def _decode_base64_run(layer: DecodedLayer, match: re.Match) -> Iterator[DecodedLayer]:
    """Try decoding a base64 run at all four alignments, since it may start with unrelated text."""
    digits = match[0].translate(_URL_SAFE, _WHITESPACE)
    for alignment in range(4):
        data = _decode_base64_bytes(digits[alignment:])
        if MAGIC.search(data) or _READABLE_TEXT.search(data):
            is_last = bool(_ONLY_WHITESPACE.match(layer.data, match.end()))
            replay = _make_continuation_replay(
                layer, match.start() + alignment, is_last, _decode_base64_chunks
            )
            yield DecodedLayer(
                "base64", data, _base64_span_map(match, alignment), replay
            )


def _decode_base64_bytes(digits: bytes) -> bytes:
    return binascii.a2b_base64(digits[: len(digits) - (len(digits) % 4 == 1)] + b"==")


def _decode_base64_chunks(pieces: Iterable[bytes]) -> Iterator[bytes]:
    buffer = b""
    for chunk in pieces:
        text = buffer + chunk.translate(_URL_SAFE, _WHITESPACE)
        buffer = _BASE64_DIGITS.match(text)[0]
        if len(buffer) < len(text):
            break
        aligned_length = len(buffer) // 4 * 4
        yield _decode_base64_bytes(buffer[:aligned_length])
        buffer = buffer[aligned_length:]
    yield _decode_base64_bytes(buffer)


def _base64_span_map(match: re.Match, alignment: int) -> SpanMap:
    line_spans = [line.span() for line in re.finditer(rb"\S+", match[0])]
    digit_offsets = list(
        accumulate((end - start for start, end in line_spans), initial=-alignment)
    )
    line_starts = [match.start() + start for start, _ in line_spans]

    def to_source_offset(digit_index: int) -> int:
        line_index = bisect_right(digit_offsets, digit_index) - 1
        return line_starts[line_index] + digit_index - digit_offsets[line_index]

    return lambda start, end: (
        to_source_offset(8 * start // 6),
        to_source_offset((8 * end - 1) // 6) + 1,
    )


def _decompress_streams(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    """Decompress streams found at any offset. Every decoded span maps back to its entire stream."""
    offset = 0
    while magic := MAGIC.search(layer.data, offset):
        stream = CompressedStream(magic, partial(layer.onward, len(layer.data)))
        yield from _iter_windows(stream)
        offset = stream.extent[1] if stream.intact else magic.start() + 1


def _iter_windows(stream: CompressedStream) -> Iterator[DecodedLayer]:
    buffer = bytearray()
    offset = 0
    extent = stream.extent
    make_window = partial(
        DecodedLayer, stream.name, source=lambda *_: tuple(extent), stream=stream
    )
    for chunk in stream.content():
        buffer += chunk
        while len(buffer) > WINDOW_BYTES:
            yield make_window(
                bytes(buffer[:WINDOW_BYTES]), replay=partial(stream.content, offset)
            )
            if stream.abandoned:
                return
            del buffer[: WINDOW_BYTES - OVERLAP_BYTES]
            offset += WINDOW_BYTES - OVERLAP_BYTES
    maybe_false_positive = stream.name == "zlib" and extent[0] > 0 and not stream.intact
    yield make_window(bytes(buffer), doubtful=maybe_false_positive)
