"""Fingerprints and winnowing anchors for sliding word windows.

A *word* is a run of bytes other than ASCII whitespace, and a *window* is a fixed number of
consecutive words in one text. Its *anchor* is the minimum fingerprint of the shorter n-grams inside
it (Schleimer, Wilkerson and Aiken, "Winnowing", 2003), so identical windows always share an anchor.
Adjacent windows usually have the same anchor and form a *stretch*, so a text has far fewer
stretches than windows.
"""

import hashlib
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from cabtrace.llm.blocks import (
    NOT_SPACE,
    Block,
    lengths_to_offsets,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
    sums,
)

MAX_STRETCH_WINDOWS = 64
_MAX_UNHASHED_WORD_BYTES = 64
_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


class Stretches(NamedTuple):
    """The first window index, window count, anchor and content hash of each stretch."""

    firsts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    contents: np.ndarray


class Windows:
    """Sliding word windows of a block. Window `i` starts at word `start[i]` of text `owner[i]`."""

    def __init__(self, block: Block, width: int):
        offsets, lengths = block.run_extents(NOT_SPACE)
        self._width = width
        self._bounds = np.searchsorted(offsets, block.bounds)
        self._hashes = _hash_words(block.data, offsets, lengths)
        window_counts = np.maximum(np.diff(self._bounds) - width + 1, 0)
        self._places = concat_ranges(self._bounds[:-1], window_counts)
        self.owner = offsets_to_parent_indices(lengths_to_offsets(window_counts))
        self.start = self._places - self._bounds[self.owner]

    def fingerprints(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each window. Different seeds give different hashes."""
        seeded_hashes = self._hashes + np.uint64(seed)
        return mix64(
            _rolling_reduce(seeded_hashes, self._width, _combine_hashes)[self._places]
        ).view(np.int64)

    def anchors(self) -> np.ndarray:
        ngram_size = (self._width + 1) // 2
        ngram_hashes = _rolling_reduce(self._hashes, ngram_size, _combine_hashes)
        return _rolling_reduce(ngram_hashes, self._width - ngram_size + 1, np.minimum)[
            self._places
        ].view(np.int64)

    def stretches(self) -> Stretches:
        anchors = self.anchors()
        run_starts = np.flatnonzero(
            (self.start == 0) | (anchors != np.roll(anchors, 1))
        )
        run_lengths = np.diff(run_starts, append=len(anchors))
        positions = (
            concat_ranges(np.zeros_like(run_starts), run_lengths) % MAX_STRETCH_WINDOWS
        )
        offsets = np.append(np.flatnonzero(positions == 0), len(anchors))
        content_hashes = sums(
            mix64((self.fingerprints() + positions).view(np.uint64)), offsets, np.uint64
        )
        first_windows = offsets[:-1]
        return Stretches(
            first_windows,
            np.diff(offsets),
            anchors[first_windows],
            content_hashes.view(np.int64),
        )

    def followers(self) -> np.ndarray:
        """Return the hash of the word after each window, or 0 at the end of a text."""
        next_word_indices = self._places + self._width
        has_next_word = next_word_indices < self._bounds[self.owner + 1]
        return (self._hashes.take(next_word_indices, mode="clip") * has_next_word).view(
            np.int64
        )


def join_word_spans(
    block: Block, text_indices: np.ndarray, starts: np.ndarray, word_counts: np.ndarray
) -> pa.Array:
    """Return each span of `word_counts` words beginning at `starts`, joined by single spaces.

    To bound the output size, very long words are replaced by their SHA-256 digest. The replacement
    is longer than any unhashed word, so the two cannot collide.
    """

    def hash_if_long(word: bytes) -> bytes:
        is_short = len(word) <= _MAX_UNHASHED_WORD_BYTES
        return word if is_short else f"#{hashlib.sha256(word).hexdigest()}".encode()

    offsets, lengths = block.run_extents(NOT_SPACE)
    first_word_indices = np.searchsorted(offsets, block.bounds[text_indices]) + starts
    end_offsets = (offsets + lengths)[first_word_indices + word_counts - 1]
    spans = (
        block.data[start:end].split()
        for start, end in zip(offsets[first_word_indices], end_offsets)
    )
    if lengths.max() > _MAX_UNHASHED_WORD_BYTES:
        spans = (map(hash_if_long, words) for words in spans)
    return pa.array(map(b" ".join, spans), pa.string())


def _hash_words(data: bytes, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash words in vectorized 8-byte steps, falling back to per-word hashing for very long ones."""
    chunks = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    hashes = mix64(chunks[offsets] & _MASKS.take(lengths, mode="clip"))
    pending = np.flatnonzero(lengths > 8)
    for hashed_bytes in range(8, _MAX_UNHASHED_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - hashed_bytes
        chunk = chunks[offsets[pending] + hashed_bytes] & _MASKS.take(
            remaining_bytes, mode="clip"
        )
        hashes[pending], pending = (
            mix64(hashes[pending] + chunk),
            pending[remaining_bytes > 8],
        )
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[offsets[i] : offsets[i] + lengths[i]])
    return mix64(hashes + lengths.view(np.uint64))


def _combine_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    return mix64(earlier) + later


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values by combining halves, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values
