"""Read and write token ids in the public Zstandard seekable format, with a document directory.

    data frame ... data frame | directory | seek table

Each data frame is compressed independently. The directory and seek table are skippable frames, so
`zstd -d` outputs the raw little-endian ids. The seek table stores each frame's compressed size,
decompressed size and checksum. The directory stores the byte width of a token id, and each
document's id and length.
"""

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from cabtrace.llm.blocks import lengths_to_offsets

# Magic numbers and checksum flag of the seekable format; the directory uses an unassigned number.
_DIRECTORY_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_SKIPPABLE_HEADER = "<II"
_SKIPPABLE_HEADER_BYTES = 8
_DIRECTORY_HEADER = "<IB"
_DIRECTORY_HEADER_BYTES = 5
_FOOTER, _FOOTER_BYTES = "<IBI", 9
_FRAME_DTYPE = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<i8")]
)


class CorruptFileError(ValueError):
    """Raised when a token file fails checksum or layout validation."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


class TokenWriter:
    """Appends documents to an open file, in frames of at most `frame_tokens` ids."""

    def __init__(self, sink: pa.NativeFile, id_bytes: int, frame_tokens: int):
        self._sink = sink
        self._id_bytes = id_bytes
        self._frame_tokens = frame_tokens
        self._compressor = zstandard.ZstdCompressor(level=1)
        self._frames: list[tuple[int, int, int]] = []
        self._directory = bytearray([id_bytes])
        self.n_tokens = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents given their concatenated `token_ids` and per-document `lengths`."""
        columns = [doc_ids.fill_null(0), doc_ids.is_null(), lengths]
        self._directory += np.rec.fromarrays(columns, _DOCUMENT_DTYPE).tobytes()
        self.n_tokens += len(token_ids)
        for start in range(0, len(token_ids), self._frame_tokens):
            uncompressed = (
                token_ids[start : start + self._frame_tokens]
                .astype(f"<u{self._id_bytes}")
                .tobytes()
            )
            self._put(self._compressor.compress(uncompressed), uncompressed)

    def finish(self) -> None:
        payload = _checksum(self._directory).to_bytes(4, "little") + self._directory
        self._put(_pack_skippable_frame(_DIRECTORY_MAGIC, payload), b"")
        seek_table = np.array(self._frames, _FRAME_DTYPE).tobytes()
        footer = struct.pack(_FOOTER, len(self._frames), _CHECKSUM_FLAG, _FOOTER_MAGIC)
        self._sink.write(_pack_skippable_frame(_SEEK_TABLE_MAGIC, seek_table + footer))

    def _put(self, frame: bytes, uncompressed: bytes) -> None:
        self._sink.write(frame)
        self._frames.append((len(frame), len(uncompressed), _checksum(uncompressed)))


class TokenReader:
    """Reads individual documents from an open file, decompressing only the required frames.

    `documents` is the directory, and `starts` holds each document's token offset in the file.
    """

    def __init__(self, source: pa.NativeFile):
        self._source = source
        n_frames, flags, magic = struct.unpack(_FOOTER, self._tail(_FOOTER_BYTES))
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC) or not n_frames:
            raise CorruptFileError("The file does not end in a seek table.")
        seek_table = self._tail(n_frames * _FRAME_DTYPE.itemsize + _FOOTER_BYTES)
        self._frames = np.frombuffer(seek_table, _FRAME_DTYPE, n_frames)
        self._stored_at = lengths_to_offsets(self._frames["stored"])
        self._plain_at = lengths_to_offsets(self._frames["size"])
        if (
            self._stored_at[-1] + _SKIPPABLE_HEADER_BYTES + len(seek_table)
            != source.size()
        ):
            raise CorruptFileError(
                "The seek table does not add up to the size of the file."
            )

        directory = self._stored(n_frames - 1)[_SKIPPABLE_HEADER_BYTES:]
        checksum, self._id_bytes = struct.unpack_from(_DIRECTORY_HEADER, directory)
        if checksum != _checksum(directory[4:]):
            raise CorruptFileError("The directory fails its checksum.")
        self.documents = np.frombuffer(
            directory[_DIRECTORY_HEADER_BYTES:], _DOCUMENT_DTYPE
        )
        self.starts = lengths_to_offsets(self.documents["n_tokens"])
        self._decompressor = zstandard.ZstdDecompressor()
        self._last_frame = (-1, b"")

    def ids(self, doc_index: int) -> np.ndarray:
        """Return the token ids of the document at `doc_index` in the directory."""
        start, end = (self._id_bytes * self.starts[doc_index : doc_index + 2]).tolist()
        frame_index = int(self._plain_at.searchsorted(start, "right")) - 1
        parts = []
        while (frame_start := int(self._plain_at[frame_index])) < end:
            parts.append(
                self._plain(frame_index)[
                    max(start - frame_start, 0) : end - frame_start
                ]
            )
            frame_index += 1
        return np.frombuffer(b"".join(parts), f"<u{self._id_bytes}")

    def _tail(self, size: int) -> bytes:
        if size > self._source.size():
            raise CorruptFileError("The file is shorter than its seek table.")
        return self._source.read_at(size, self._source.size() - size)

    def _stored(self, frame_index: int) -> bytes:
        return self._source.read_at(
            self._frames["stored"][frame_index], self._stored_at[frame_index]
        )

    def _plain(self, frame_index: int) -> bytes:
        if self._last_frame[0] != frame_index:
            try:
                decompressed = self._decompressor.decompress(self._stored(frame_index))
            except zstandard.ZstdError as error:
                raise CorruptFileError(
                    f"Frame {frame_index} cannot be decompressed."
                ) from error
            if _checksum(decompressed) != self._frames["checksum"][frame_index]:
                raise CorruptFileError(f"Frame {frame_index} fails its checksum.")
            self._last_frame = (frame_index, decompressed)
        return self._last_frame[1]
