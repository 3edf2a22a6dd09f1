"""Word shingling and SetSketch (Ertl, "SetSketch: Filling the Gap between MinHash and
HyperLogLog", 2021).

Each set element draws an exponential variate for every register. A register stores the minimum,
x, quantized to one byte as floor(1 - log_BASE x). The sketch of a union is the element-wise maximum
of the sketches. The probability that two sets match in a register is at least approximately their
Jaccard similarity.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash

from cabtrace.llm.blocks import NOT_SPACE, Block, mix64, offsets_to_parent_indices

NUM_REGISTERS = 512
BASE, RATE = 1.1, 20

_SETS_PER_BATCH = 32
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# The false negative rate for a pair at the similarity threshold is about exp(-_LOG_ODDS_THRESHOLD).
_LOG_ODDS_THRESHOLD = 20


class ShingleSets(NamedTuple):
    """Set `i` is `ids[bounds[i]:bounds[i + 1]]`. Ids are collision-free but local to a block."""

    ids: np.ndarray
    bounds: np.ndarray
    hash_of_id: np.ndarray


def build_shingle_sets(block: Block, width: int) -> ShingleSets:
    """Build each text's distinct `width`-word shingles; a shorter text with any words has one."""
    words = block.lower().runs(NOT_SPACE)
    text_indices = offsets_to_parent_indices(words.bounds)
    positions = np.arange(len(words.ids))
    pad_id = len(words.vocabulary)
    n_remaining = words.bounds[text_indices + 1] - positions
    starts = positions[
        (n_remaining >= width) | (positions == words.bounds[text_indices])
    ]
    vocabulary = [*words.vocabulary.to_pylist(), b""]
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)

    ids = np.zeros(len(starts), np.int64)
    hashes = np.zeros(1, np.uint64)
    n_remaining = n_remaining[starts]
    for offset in range(width):
        word_ids = np.where(
            offset < n_remaining, words.ids.take(starts + offset, mode="clip"), pad_id
        )
        ids, ngram_keys = pd.factorize(ids * len(vocabulary) + word_ids)
        hashes = mix64(
            hashes[ngram_keys // len(vocabulary)]
            + word_hashes[ngram_keys % len(vocabulary)]
        )
    members = np.sort(text_indices[starts] << 32 | ids)
    members = members[np.diff(members, prepend=-1) > 0]
    bounds = np.searchsorted(members, np.arange(len(block.bounds)) << 32)
    return ShingleSets(members & 0xFFFFFFFF, bounds, hashes)


def compute_sketches(sets: ShingleSets) -> np.ndarray:
    """Return one row of registers per set, with all zeros for an empty set."""
    rows = []
    for start in range(0, len(sets.bounds) - 1, _SETS_PER_BATCH):
        bounds = sets.bounds[start : start + _SETS_PER_BATCH + 1]
        minima = _compute_register_minima(
            sets.hash_of_id[sets.ids[bounds[0] : bounds[-1]]], bounds
        )
        rows.append(np.clip(1 - np.log(minima) / np.log(BASE), 0, 255).astype(np.uint8))
    return np.concatenate(rows)


def _compute_register_minima(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute the minimum value of each register for each set.

    Each element draws values in ascending order, as a Poisson process with points assigned to
    random registers, and stops once it can no longer lower any register of its set. A set of n
    elements thus needs about n + m ln m draws for m registers, versus n * m for MinHash.
    """
    minima = np.full((len(bounds) - 1, NUM_REGISTERS), np.inf)
    set_indices = offsets_to_parent_indices(bounds)
    last_values = np.zeros(len(hashes))
    n_drawn = 0
    while len(hashes):
        draw_indices = np.arange(n_drawn, n_drawn + n_drawn // 2 + 1, dtype=np.uint64)
        bits = mix64(hashes + draw_indices[:, None] * _GOLDEN_RATIO)
        gaps = np.log(((bits >> 12).view(np.int64) + 0.5) / 2**52) / (
            -RATE * NUM_REGISTERS
        )
        values = last_values + gaps.cumsum(axis=0)
        registers = set_indices * NUM_REGISTERS + (
            bits.view(np.int64) & NUM_REGISTERS - 1
        )
        np.minimum.at(minima.ravel(), registers.ravel(), values.ravel())
        is_active = values[-1] < minima.max(axis=1)[set_indices]
        hashes = hashes[is_active]
        set_indices = set_indices[is_active]
        last_values = values[-1][is_active]
        n_drawn += len(draw_indices)
    return minima


def merge(registers: np.ndarray, other_registers: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(registers, other_registers)


def log_likelihoods(
    registers: np.ndarray,
    size: int,
    candidates: np.ndarray,
    candidate_sizes: np.ndarray,
    jaccards: np.ndarray,
) -> np.ndarray:
    """Return the log-likelihood of each Jaccard similarity between `registers` and each candidate.

    The likelihood is based on the counts of higher, lower and equal registers, given the set sizes.
    """

    def compute_prob_higher(fraction: np.ndarray) -> np.ndarray:
        exclusive_fraction = np.maximum(fraction - (1 - fraction) * jaccards, 1e-12)
        return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE)

    size_fraction = size / (size + candidate_sizes[:, None])
    p_higher = compute_prob_higher(size_fraction)
    p_lower = compute_prob_higher(1 - size_fraction)
    n_higher = np.count_nonzero(registers > candidates, axis=1, keepdims=True)
    n_lower = np.count_nonzero(registers < candidates, axis=1, keepdims=True)
    n_equal = NUM_REGISTERS - n_higher - n_lower
    return (
        n_higher * np.log(p_higher)
        + n_lower * np.log(p_lower)
        + n_equal * np.log1p(-p_higher - p_lower)
    )


def may_reach_threshold(
    registers: np.ndarray,
    size: int,
    candidates: np.ndarray,
    candidate_sizes: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return False for candidates whose similarity is almost certainly below `threshold`."""
    scores = log_likelihoods(
        registers, size, candidates, candidate_sizes, np.linspace(0, threshold, 9)
    )
    return scores.max(axis=1) - scores[:, -1] < _LOG_ODDS_THRESHOLD
