"""Cached encoding for byte-level tokenizers that pre-tokenize with `SPLIT_PATTERN`.

These tokenizers never merge across pre-token boundaries. A text can therefore be split at any
guaranteed boundary and each distinct piece encoded once: concatenating the token IDs of the pieces
gives exactly the same result as encoding the full text.
"""

import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabtrace.llm.blocks import (
    NON_ASCII,
    Block,
    negated_byte_class,
    binary_array,
    byte_class,
)

# Pre-tokenization regex used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LETTER = byte_class(string.ascii_letters.encode())
_NEVER_LETTER = negated_byte_class(string.ascii_letters.encode() + NON_ASCII)
# The excluded bytes cover the UTF-8 leading byte of every whitespace character.
_NEVER_SPACE = negated_byte_class([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_CACHE_BYTES = 24 << 20


def find_split_offsets(block: Block) -> np.ndarray:
    """Return split offsets that preserve pre-tokenization, including the text boundaries."""
    data = np.frombuffer(block.data, np.uint8)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[block.bounds] = True
    # Mask text boundaries so the lookahead does not cross into the next text.
    next_is_non_space = block.mask(_NEVER_SPACE)[1:] & ~is_split[1:-1]
    is_last_newline = (data[:-1] == ord("\n")) & next_is_non_space
    is_split[1:-1] |= (
        is_last_newline | block.mask(_LETTER)[:-1] & block.mask(_NEVER_LETTER)[1:]
    )
    is_split[:-2] |= is_last_newline | (data[:-1] == ord(" ")) & next_is_non_space
    return np.flatnonzero(is_split)


class PieceCache:
    """Caching block encoder. `encode_pieces` returns each piece's int32 token IDs as bytes."""

    def __init__(self, encode_pieces: Callable[[list[str]], Iterable[bytes]]):
        self._encode_pieces = encode_pieces
        self._pieces = self._ids = pa.array([], pa.large_binary())

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's concatenated token IDs and the offsets that delimit each text."""
        split_offsets = find_split_offsets(block)
        pieces = binary_array(block.data, split_offsets).dictionary_encode()
        ids = Block.of(self._look_up(pieces.dictionary).take(pieces.indices))
        text_offsets = ids.bounds[np.searchsorted(split_offsets, block.bounds)] // 4
        return np.frombuffer(ids.data, np.int32), text_offsets

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return token IDs for distinct pieces. Nothing is evicted, as common pieces come early."""
        # The extra last slot is a sentinel for cached pieces that are not in this block.
        indices = np.full(len(pieces) + 1, -1)
        indices[pc.index_in(self._pieces, pieces).fill_null(-1)] = np.arange(
            len(self._pieces)
        )
        misses = np.flatnonzero(indices[:-1] < 0)
        indices[misses] = len(self._pieces) + np.arange(len(misses))
        new_pieces = pieces.take(misses)
        encoded = self._encode_pieces(new_pieces.cast(pa.large_string()).to_pylist())
        ids = pa.concat_arrays([self._ids, pa.array(encoded, pa.large_binary())])
        if ids.nbytes + self._pieces.nbytes + new_pieces.nbytes <= _CACHE_BYTES:
            self._pieces, self._ids = pa.concat_arrays([self._pieces, new_pieces]), ids
        return ids.take(indices[:-1])
