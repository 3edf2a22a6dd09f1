"""Detect and redact credentials, including those under nested encoding and compression.

A worklist starts with the original text. Each layer is scanned, and any layers decoded from it are
added to the list until no new ones remain. Traversal is depth-first, so only one layer per depth
is held in memory. Findings are mapped back to character offsets in the original text.
"""

import hashlib
import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from cabtrace.llm.blocks import Block, map_text_blocks
from cabtrace.llm.escapes import Span, SpanMap
from cabtrace.llm.layers import DecodedLayer, decode_layer

# Credential assignments, access key ids, and long hexadecimal strings.
PATTERNS = {
    "assign": re.compile(
        rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE,
    ),
    "access": re.compile(rb"AKIA[A-Z0-9]{12,}"),
    "hex": re.compile(rb"[0-9a-f]{32,}"),
}
UNSCANNED = "unscanned"
KINDS = (*PATTERNS, UNSCANNED)
MASK = "[REDACTED]"

_MIN_ASSIGNED_VALUE_LENGTH = 8
_MIN_DISTINCT_AMBIGUOUS_CHARS = 5
_SECRET_SCHEMA = (
    "struct<kind: string, start: long, end: long, encodings: array<string>>"
)


class Secret(NamedTuple):
    """A finding at [start, end) in a text, with its `encodings` listed outermost first."""

    kind: str
    start: int
    end: int
    encodings: tuple[str, ...]


@dataclass(eq=False, slots=True)
class _Layer:
    """Maps decoded byte offsets back to the `outer` layer without retaining the decoded bytes."""

    encoding: str
    source: SpanMap
    levels: Callable[[int, int], int]
    unpacked: bool
    digest: bytes
    outer: "_Layer | None"

    def chain(self) -> "Iterator[_Layer]":
        """Yield this layer and its ancestors, excluding the original text."""
        layer = self
        while layer.outer:
            yield layer
            layer = layer.outer

    def finding(self, kind: str, span: Span) -> Secret:
        encodings = []
        for layer in self.chain():
            encodings += [layer.encoding] * layer.levels(*span)
            span = layer.source(*span)
        return Secret(kind, *span, tuple(reversed(encodings)))

    def identity(self) -> tuple[bytes, int]:
        """Return the digest and the offset in the nearest decompressed ancestor or the text."""
        offset = 0
        for layer in self.chain():
            offset = layer.source(offset, offset + 1)[0]
            if layer.outer.unpacked:
                break
        return self.digest, offset


@dataclass(slots=True)
class _WorklistEntry:
    """A layer on the worklist, with the layer identities already `seen` in its window or text."""

    layer: _Layer
    inner: Iterator[DecodedLayer]
    seen: set[tuple[bytes, int]]
    is_unfinished: bool = False


def find_secrets(text: Column | str, max_unpacked_bytes: float = math.inf) -> Column:
    """Return a text's `Secret`s with code point offsets, sorted by start and kind; empty for null.

    Matches of one kind within a layer are leftmost and non-overlapping. Plaintext matches have no
    encodings and are always reported. There is no limit on depth or size. Compressed content is
    scanned in 4 MiB windows, which detect any secret spanning up to 256 KiB of decompressed data.
    Beyond these windows, a task needs memory for a few copies of its longest text, or 50 copies of
    a line with deeply nested escapes.

    Runtime grows with decompressed size. For untrusted input, set `max_unpacked_bytes`: a stream
    that exceeds it is abandoned after one more window and reported with kind "unscanned".
    """

    def scan_block(block: Block) -> list:
        return [
            [
                _to_code_point_offsets(data, scan_bytes(data, max_unpacked_bytes))
                for data in block.texts()
            ]
        ]

    return map_text_blocks(text, scan_block, f"secrets array<{_SECRET_SCHEMA}>")[
        "secrets"
    ]


def redact_secrets(
    documents: DataFrame, mask: str = MASK, max_unpacked_bytes: float = math.inf
) -> DataFrame:
    """Return all rows, replacing each text span reported by `find_secrets` with `mask`.

    Rows without findings, including null texts, are unchanged. For redacted rows, the `n_chars`
    column is updated if present.
    """

    def redact_block(block: Block) -> list:
        scan_results = (
            (data, scan_bytes(data, max_unpacked_bytes)) for data in block.texts()
        )
        return [
            [
                _mask_secrets(data, secrets, mask.encode())
                for data, secrets in scan_results
            ]
        ]

    masked = map_text_blocks("text", redact_block, "text string")["text"]
    updates = {"text": coalesce(masked, "text")}
    if "n_chars" in documents.columns:
        length = F.length(masked).cast(documents.schema["n_chars"].dataType)
        updates["n_chars"] = coalesce(length, "n_chars")
    return documents.withColumns(updates)


def scan_bytes(data: bytes, max_unpacked_bytes: float = math.inf) -> list[Secret]:
    """Scan a text and all its decoded layers, returning findings as byte spans of `data`."""
    matches: dict[tuple[str, int, int], tuple[_Layer, str, Span]] = {}
    for layer, kind, span in _find_matches_in_layers(data, max_unpacked_bytes):
        matches.setdefault(layer.finding(kind, span)[:3], (layer, kind, span))
    # Recompute the spans, since stream end offsets are only known once the scan completes.
    secrets = [layer.finding(kind, span) for layer, kind, span in matches.values()]
    distinct = {secret[:3]: secret for secret in reversed(secrets)}.values()
    return sorted(
        distinct,
        key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end),
    )


def _find_matches_in_layers(
    data: bytes, byte_budget: float
) -> Iterator[tuple[_Layer, str, Span]]:
    def make_layer(
        outer: _Layer | None, decoded: DecodedLayer, digest: bytes = b""
    ) -> _Layer:
        is_decompressed = decoded.stream is not None
        return _Layer(
            decoded.encoding,
            decoded.source,
            decoded.levels,
            is_decompressed,
            digest,
            outer,
        )

    root = DecodedLayer("", data, lambda *span: span)
    worklist = [_WorklistEntry(make_layer(None, root), iter(decode_layer(root)), set())]
    yield from ((worklist[0].layer, *match) for match in _find_pattern_matches(data))
    while worklist:
        entry = worklist[-1]
        if (decoded := next(entry.inner, None)) is None:
            worklist.pop()
            continue
        if entry.is_unfinished:
            # Don't deduplicate this window: nested data may continue differently after a duplicate.
            worklist[-2].seen.discard(entry.layer.identity())
            entry.is_unfinished = False
        layer = make_layer(entry.layer, decoded, hashlib.sha256(decoded.data).digest())
        is_cycle = any(layer.digest == outer.digest for outer in entry.layer.chain())
        if is_cycle or not decoded.data:
            continue
        if is_new := layer.identity() not in entry.seen:
            entry.seen.add(layer.identity())
            yield from (
                (layer, *match)
                for match in _find_pattern_matches(decoded.data, decoded.doubtful)
            )
        cost = len(decoded.data) if layer.unpacked and (is_new or decoded.replay) else 0
        if cost > byte_budget:
            decoded.stream.abandoned = True
            yield layer, UNSCANNED, (0, len(decoded.data))
            continue
        byte_budget -= cost
        if is_new:
            seen = set() if layer.unpacked else entry.seen
            worklist.append(
                _WorklistEntry(
                    layer, iter(decode_layer(decoded)), seen, bool(decoded.replay)
                )
            )


def _find_pattern_matches(
    data: bytes, is_ambiguous: bool = False
) -> Iterator[tuple[str, Span]]:
    for kind, pattern in PATTERNS.items():
        for match in pattern.finditer(data):
            # Data misdetected as compressed often decompresses to one or two repeating digits.
            if (
                is_ambiguous
                and kind == "hex"
                and len(set(match[0])) < _MIN_DISTINCT_AMBIGUOUS_CHARS
            ):
                continue
            if kind != "assign" or len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH:
                yield kind, match.span()


def _to_code_point_offsets(data: bytes, secrets: list[Secret]) -> list[Secret]:
    offsets = sorted(
        {0, *(secret.start for secret in secrets), *(secret.end for secret in secrets)}
    )
    lengths = (len(data[start:end].decode()) for start, end in pairwise(offsets))
    byte_to_char = dict(zip(offsets, accumulate(lengths, initial=0)))
    return [
        secret._replace(start=byte_to_char[secret.start], end=byte_to_char[secret.end])
        for secret in secrets
    ]


def _mask_secrets(data: bytes, secrets: list[Secret], mask: bytes) -> str | None:
    """Replace each group of overlapping findings with one mask; return None if there are none."""
    if not secrets:
        return None
    segments, prev_end = [], 0
    for secret in secrets:
        if secret.start >= prev_end:
            segments.append(data[prev_end : secret.start])
        prev_end = max(prev_end, secret.end)
    return mask.join([*segments, data[prev_end:]]).decode()
