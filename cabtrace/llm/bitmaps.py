"""An exact upper bound on the similarity of two shingle sets, using two to four bits per shingle.

Each shingle flips one bit of its set's bitmap (Sandes, Teodoro and Melo, "Bitmap Filter", 2020).
Shared shingles cancel, so the Hamming distance between two bitmaps is a lower bound on the size of
the sets' symmetric difference. Widths are powers of two, so a bitmap can be XOR-folded to the next
smaller width.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from cabtrace.llm.blocks import (
    Block,
    binary_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from cabtrace.llm.set_sketch import build_shingle_sets


def sizes_and_bitmaps(block: Block, width: int) -> list:
    sets = build_shingle_sets(block, width)
    sizes = np.diff(sets.bounds)
    text_indices = offsets_to_parent_indices(sets.bounds)
    n_bits = 2 ** np.ceil(np.log2(np.maximum(2 * sizes, 64))).astype(np.int64)
    offsets = lengths_to_offsets(n_bits)
    bits = (
        offsets[text_indices]
        + sets.hash_of_id[sets.ids].view(np.int64) % n_bits[text_indices]
    )
    packed = np.zeros(offsets[-1] // 8, np.uint8)
    np.bitwise_xor.at(packed, bits // 8, (1 << bits % 8).astype(np.uint8))
    return [sizes, binary_array(packed, offsets // 8)]


def find_similarity_candidates(
    sizes: np.ndarray,
    bitmaps: Sequence[bytes],
    min_percent: int,
    *group_keys: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set's index with its candidate matches that differ in all `group_keys`."""
    widths = np.array(list(map(len, bitmaps)))
    for width in np.unique(widths):
        members = np.flatnonzero(
            (widths >= width) & (min_percent * sizes <= 400 * width)
        )
        rows = (
            np.frombuffer(bitmaps[idx], np.uint64).reshape(-1, width // 8)
            for idx in members
        )
        folded = np.array([np.bitwise_xor.reduce(row) for row in rows])
        is_narrow, member_keys = widths[members] == width, [
            key[members] for key in group_keys
        ]
        for pos, idx in enumerate(members):
            differs = (key != key[pos] for key in member_keys)
            others = np.flatnonzero(
                np.logical_and.reduce([is_narrow | is_narrow[pos], *differs])
            )
            distances = np.bitwise_count(folded[others] ^ folded[pos]).sum(
                axis=1, dtype=np.int64
            )
            total_sizes = sizes[idx] + sizes[members[others]]
            is_candidate = distances * (100 + min_percent) <= total_sizes * (
                100 - min_percent
            )
            yield idx, members[others[is_candidate]]
