"""Column functions for byte-level BPE encoding and decoding.

The bytes of all pre-tokens in a block form one linked list. Mergeable pairs go into a bucket queue
keyed by rank, and a hierarchical bitmap finds the lowest non-empty bucket. Entries invalidated by a
neighbouring merge are deleted lazily: they stay in the queue and are skipped when popped. Nothing
is rescanned, so a million-byte pre-token costs no more than a million bytes of ordinary words.
"""

import base64
from collections.abc import Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from cabtrace.llm.blocks import (
    Block,
    binary_array,
    bounded_slices,
    lengths_to_offsets,
    map_text_blocks,
)
from cabtrace.llm.pieces import SPLIT_PATTERN, PieceCache

# Sentinel for a missing token or rank; greater than any valid value.
_NO_RANK = 2**31 - 1
_DECODE_BATCH_SIZE = 1 << 20


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(text: Column | str, ranks: Mapping[bytes, int]) -> Column:
    """Encode text as token ids, without special tokens. Null or empty text gives an empty array.

    A task needs about 50 bytes of memory per byte of its longest text, or 100 if it has no spaces.
    """
    cache = PieceCache(BytePairMerger(ranks).encode_pieces)

    def encode_block(block: Block) -> list[pa.Array]:
        ids, offsets = cache.encode(block)
        return [pa.ListArray.from_arrays(offsets, ids)]

    return map_text_blocks(text, encode_block, "ids array<int>")["ids"]


def decode(ids: Column | str, ranks: Mapping[bytes, int]) -> Column:
    """Decode token ids to bytes. A null array gives empty bytes; an unknown id fails the job."""
    token_by_rank = {rank: token for token, rank in ranks.items()}
    vocabulary = pa.array(
        map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.large_binary()
    )

    @arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = batch.value_lengths().fill_null(0).to_numpy()
            for rows in bounded_slices(lengths, _DECODE_BATCH_SIZE):
                tokens = vocabulary.take(batch[rows].flatten())
                if tokens.null_count:
                    raise ValueError("An id is null or not in the vocabulary.")
                data, offsets = Block.of(tokens)
                yield binary_array(
                    data, offsets[lengths_to_offsets(lengths[rows])]
                ).cast(pa.binary())

    return decode_ids(ids)


class RankQueue:
    """A bucket queue of positions by rank. A hierarchy of 64-bit words tracks non-empty buckets."""

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * (n_ranks // 64 + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // 64 + 1))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(ranks)])
        ):
            if rank not in self._buckets:
                self._buckets[rank], word = [], rank
                for level in self._levels:
                    word, bit = divmod(word, 64)
                    level[word] |= 1 << bit
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Pop the lowest-ranked bucket, found by following the lowest set bit at each level."""
        rank = 0
        for level in reversed(self._levels):
            rank = 64 * rank + (level[rank] & -level[rank]).bit_length() - 1
        word = rank
        for level in self._levels:
            word, bit = divmod(word, 64)
            level[word] ^= 1 << bit
            if level[word]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class BytePairMerger:
    """Merges adjacent symbols that concatenate to a token: lowest rank first, then leftmost."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = dict(ranks)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._split = regex.compile(SPLIT_PATTERN)
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._pair_ranks = np.array(
            [*pairs, (2**63 - 1, _NO_RANK)]
        ).T.copy()
        self._n_ranks = max(ranks.values()) + 1

    def encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        """Encode each piece as packed int32 ids. Pre-tokens in the vocabulary skip merging."""
        matches = list(map(self._split.findall, pieces))
        pre_tokens = [
            match.encode() for piece_matches in matches for match in piece_matches
        ]
        vocab_ids = np.array(
            [self._ranks.get(text, _NO_RANK) for text in pre_tokens], np.int64
        )
        # Allocate a node per byte (one per pre-token if in the vocabulary), then a separator node.
        nodes = [b".." if text in self._ranks else text + b"." for text in pre_tokens]
        offsets = lengths_to_offsets(list(map(len, nodes)))
        symbols = self._byte_ids[np.frombuffer(b"".join(nodes), np.uint8)]
        symbols[offsets[1:] - 1] = _NO_RANK
        symbols[offsets[:-1][vocab_ids != _NO_RANK]] = vocab_ids[vocab_ids != _NO_RANK]
        self._merge(symbols)
        valid = symbols != _NO_RANK
        id_offsets = lengths_to_offsets(valid)[
            offsets[lengths_to_offsets(list(map(len, matches)))]
        ]
        return Block(symbols[valid].astype(np.int32).tobytes(), 4 * id_offsets).texts()

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_RANK
        )

    def _merge(self, symbols: np.ndarray) -> None:
        """Merge in place, storing each new token in the pair's left node and clearing the right."""
        next_node = np.arange(len(symbols)) + 1
        prev_node = np.arange(len(symbols)) - 1
        pair_rank = np.full(len(symbols), _NO_RANK)
        queue = RankQueue(self._n_ranks)

        def enqueue(nodes: np.ndarray, ranks: np.ndarray) -> None:
            pair_rank[nodes] = ranks
            if (mergeable := ranks != _NO_RANK).any():
                queue.push(ranks[mergeable], nodes[mergeable])

        enqueue(np.arange(len(symbols))[:-1], self._rank_of(symbols[:-1], symbols[1:]))
        while queue:
            rank, pending = queue.pop()
            pending = np.sort(pending[pair_rank[pending] == rank])
            if not len(pending):
                continue
            left = _drop_overlapping_pairs(pending, next_node)
            after = next_node[next_node[left]]
            prev_symbols = symbols[prev_node[left]]
            prev_symbols[1:][after[:-1] == left[1:]] = rank
            prev_rank = self._rank_of(prev_symbols, rank)
            next_rank = self._rank_of(rank, symbols[after])

            # With an edited vocabulary, a merge can create a lower-ranked pair that must go first.
            if (has_lower_rank := np.minimum(prev_rank, next_rank) < rank).any():
                head = slice(has_lower_rank.argmax() + 1)
                left = left[head]
                after = after[head]
                prev_rank = prev_rank[head]
                next_rank = next_rank[head]
                deferred = pending[pending > left[-1]]
                enqueue(deferred, pair_rank[deferred])

            symbols[left] = rank
            symbols[next_node[left]] = pair_rank[next_node[left]] = _NO_RANK
            next_node[left], prev_node[after] = after, left
            enqueue(left, next_rank)
            enqueue(prev_node[left], prev_rank)


def _drop_overlapping_pairs(nodes: np.ndarray, next_node: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each chain of overlapping pairs (as in "aaaa")."""
    overlaps = next_node[nodes[:-1]] == nodes[1:]
    if not overlaps.any():
        return nodes
    indices = np.arange(len(nodes))
    chain_starts = np.maximum.accumulate(
        np.where(np.append(False, overlaps), 0, indices)
    )
    return nodes[(indices - chain_starts) % 2 == 0]
