"""Incrementally decompress streams of any size, recovering the data before any corruption."""

import bz2
import lzma
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress

import zstandard

ChunkSource = Callable[[], Iterator[bytes]]

_ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
# Magic bytes and decompressor factory for each compression format.
_FORMATS = {
    "gzip": ((b"\x1f\x8b\x08",), lambda: zlib.decompressobj(wbits=31)),
    "zlib": ((b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"), zlib.decompressobj),
    "bzip2": ((b"BZh",), bz2.BZ2Decompressor),
    "xz": ((b"\xfd7zXZ\x00",), lambda: lzma.LZMADecompressor(memlimit=1 << 27)),
    "zstd": ((_ZSTD_MAGIC,), lambda: zstandard.ZstdDecompressor().decompressobj()),
}
_FORMAT_BY_MAGIC = {
    magic: name for name, (magics, _) in _FORMATS.items() for magic in magics
}
MAGIC = re.compile(b"|".join(map(re.escape, _FORMAT_BY_MAGIC)))

# Zstandard has no output limit option, but this much input expands to at most about 8 MiB.
_FEED_BYTES = 256
_CHUNK_BYTES = 1 << 18


class _DecompressionError(Exception):
    """Raised when decompression fails on the input starting at offset `args[0]`."""


class CompressedStream:
    """A stream that starts at a `MAGIC` match and may extend past that buffer into `continuation`.

    `extent` is the stream's byte range in the buffer. It extends to the end of the buffer until
    decompression reaches the end of the stream without errors.
    """

    def __init__(self, magic: re.Match, continuation: ChunkSource):
        self.name = _FORMAT_BY_MAGIC[magic[0]]
        self._data = magic.string
        self._rest = continuation
        self.extent = [magic.start(), len(magic.string)]
        self.intact = self.abandoned = False

    def content(self, offset: int = 0) -> Iterator[bytes]:
        """Yield all decompressed data from `offset` up to any bad checksum or other corruption."""
        return skip_bytes(self._up_to_damage(), offset)

    def _up_to_damage(self) -> Iterator[bytes]:
        bytes_yielded = 0
        try:
            for chunk in self._unpacked(bytewise_from=None):
                bytes_yielded += len(chunk)
                yield chunk
        except _DecompressionError as error:
            # A failed call discards its partial output, so retry its input one byte at a time.
            with suppress(_DecompressionError):
                yield from skip_bytes(self._unpacked(*error.args), bytes_yielded)

    def _unpacked(self, bytewise_from: int | None) -> Iterator[bytes]:
        read = _make_forward_reader(self._data, self._rest())
        offset = self.extent[0]
        decompressor = _FORMATS[self.name][1]()
        limit_args = () if self.name == "zstd" else (_CHUNK_BYTES,)
        while chunk := read(
            offset,
            _FEED_BYTES if bytewise_from is None or offset < bytewise_from else 1,
        ):
            try:
                output = decompressor.decompress(chunk, *limit_args)
                while output:
                    yield output
                    unconsumed = getattr(decompressor, "unconsumed_tail", b"")
                    output = (
                        b""
                        if decompressor.eof
                        else decompressor.decompress(unconsumed, *limit_args)
                    )
            except (zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError) as error:
                raise _DecompressionError(offset) from error
            offset += len(chunk)
            if decompressor.eof:
                offset -= len(decompressor.unused_data)
                # Concatenated Zstandard frames form a single stream.
                if self.name != "zstd" or read(offset, len(_ZSTD_MAGIC)) != _ZSTD_MAGIC:
                    self.intact, self.extent[1] = True, min(offset, len(self._data))
                    return
                decompressor = _FORMATS[self.name][1]()


def skip_bytes(chunks: Iterable[bytes], length: int) -> Iterator[bytes]:
    """Yield the chunks, skipping the first `length` bytes of the stream."""
    for chunk in chunks:
        if len(chunk) > length:
            yield chunk[length:]
        length = max(length - len(chunk), 0)


def _make_forward_reader(
    buffer: bytes, chunks: Iterator[bytes]
) -> Callable[[int, int], bytes]:
    """Return a reader over `buffer` followed by `chunks`. Read offsets must be non-decreasing."""
    buffer_start = 0

    def read(offset: int, length: int) -> bytes:
        nonlocal buffer_start, buffer
        while offset + length > buffer_start + len(buffer) and (
            chunk := next(chunks, None)
        ):
            buffer_start, buffer = offset, buffer[offset - buffer_start :] + chunk
        return buffer[offset - buffer_start : offset - buffer_start + length]

    return read
