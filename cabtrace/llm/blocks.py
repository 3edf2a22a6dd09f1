"""Size-limited blocks of texts, each stored as one byte string for vectorised NumPy processing."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

BLOCK_BYTES = 2 << 20


def byte_class(members: Iterable[int]) -> bytes:
    """Build a lookup table for `Block.mask` that matches the given bytes."""
    member_set = set(members)
    return bytes(byte in member_set for byte in range(256))


def negated_byte_class(members: Iterable[int]) -> bytes:
    return byte_class(set(range(256)) - set(members))


WHITE_SPACE = b" \t\n\v\f\r"
NON_ASCII = bytes(range(0x80, 0x100))
NOT_SPACE = negated_byte_class(WHITE_SPACE)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the item containing each position up to the last offset."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def sums(values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Sum `values` between consecutive offsets; the last offset must equal `len(values)`."""
    totals = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(bounds) > 0
    totals[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return totals


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`; an oversized item gets its own."""
    bounds, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, end)
        start = end


def binary_array(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap `data` as a zero-copy Arrow binary array with `bounds` as its offsets."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


class Runs(NamedTuple):
    """A block's dictionary-encoded words or lines, in order. Text `i` starts at run `bounds[i]`."""

    ids: np.ndarray
    vocabulary: pa.Array
    byte_starts: np.ndarray
    bounds: np.ndarray


class Block(NamedTuple):
    """A concatenation of complete texts; text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | Sequence[str | None]) -> "Block":
        """Build a block of UTF-8 encoded texts, treating nulls as empty strings."""
        array = (
            texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        )
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0])

    def texts(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.bounds.tolist()))

    def lower(self) -> "Block":
        """Return a copy of the block with only ASCII letters lowercased."""
        return self._replace(data=self.data.lower())

    def mask(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a `byte_class`."""
        return np.frombuffer(self.data.translate(byte_table), bool)

    def run_extents(self, byte_table: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and lengths of the `runs` of a `byte_class`."""
        in_class = self.mask(byte_table)
        edges = np.ones(len(in_class) + 1, bool)
        edges[1:-1] = in_class[1:] != in_class[:-1]
        edges[self.bounds] = True
        starts = np.flatnonzero(edges[:-1] & in_class)
        lasts = np.flatnonzero(edges[1:] & in_class)
        return starts, lasts - starts + 1

    def runs(self, byte_table: bytes) -> Runs:
        """Extract the maximal runs of a `byte_class` in each text. Only equal runs share an id."""
        starts, lengths = self.run_extents(byte_table)
        packed = self.data.translate(
            None, bytes(b for b in range(256) if not byte_table[b])
        )
        encoded = binary_array(packed, lengths_to_offsets(lengths)).dictionary_encode()
        ids = encoded.indices.to_numpy().astype(np.int64)
        return Runs(
            ids, encoded.dictionary, starts, np.searchsorted(starts, self.bounds)
        )


def iter_blocks(
    texts: pa.Array, max_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, Block]]:
    """Yield (row slice, block) pairs of up to `max_bytes`; an oversized text gets its own block."""
    # Spark reuses Python workers, which would otherwise retain memory freed by earlier tasks.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    for rows in bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes
    ):
        yield rows, Block.of(texts[rows])


def sanitize_utf8(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_text_blocks(
    text: Column | str, func: Callable[[Block], Sequence], schema: str
) -> Column:
    """Compute a struct with the DDL `schema` per text; `func` maps a block to one array per field.

    Each task gets its own copy of `func`, which may keep a cache across blocks.
    """
    return_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(return_type))

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, block in iter_blocks(batch):
                columns = zip(func(block), arrow_fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    return process_batches(sanitize_utf8(text))
