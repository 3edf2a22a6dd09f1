"""A positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document: a *segment* covers a few megabytes of whole texts and has one
row of positions per term. This spreads the postings of even the most frequent term evenly, avoids
a shuffle at build time, and lets a search intersect posting lists independently in each segment.

A word is a run of digits, ASCII letters and non-ASCII characters, with A to Z lowercased.
"""

import string
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit, octet_length, pmod, xxhash64

from cabtrace.llm.blocks import (
    NON_ASCII,
    Block,
    Runs,
    iter_blocks,
    bounded_slices,
    lengths_to_offsets,
    byte_class,
    offsets_to_parent_indices,
    concat_ranges,
    sanitize_utf8,
)
from cabtrace.operators.skew import size_aware_join
from cabtrace.sources.scratch import materialize

INDEX_SCHEMA = "segment long, term string, positions array<int>, doc_ids array<long>"
# Words are never empty, so the empty term is reserved for each segment's document start offsets.
DIRECTORY_TERM = ""

_WORD_BYTE_CLASS = byte_class(
    (string.ascii_lowercase + string.digits).encode() + NON_ASCII
)
# These options make Parquet store the ascending positions as bit-packed deltas.
DELTA_ENCODING = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}
_POSITION_MASK = 0xFFFFFFFF
_CANDIDATE_BATCH_SIZE = 1 << 20


def tokenize_words(block: Block) -> Runs:
    return block.lower().runs(_WORD_BYTE_CLASS)


def build_index(
    documents: DataFrame, output_path: str | None = None, segment_bytes: int = 4 << 20
) -> DataFrame:
    """Build, persist and return an index of every word in the (doc_id, text) rows.

    The index is written to `output_path`, which must not exist yet, and can be reloaded with
    `spark.read.parquet`. Without a path, it lasts only for this run. Null texts have no words. Each
    row is a document, even if its doc_id is null or duplicated. A task needs about 15 bytes of
    memory per byte of its longest text.
    """
    texts = documents.select(
        col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    postings = texts.mapInArrow(
        partial(_build_postings, segment_bytes=segment_bytes), INDEX_SCHEMA
    )
    if output_path is None:
        return materialize(postings, "phrase-index", DELTA_ENCODING)
    postings.write.options(**DELTA_ENCODING).parquet(output_path)
    return documents.sparkSession.read.schema(INDEX_SCHEMA).parquet(output_path)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return doc_id and n_words for every document, keyed by `segment` and `place` within it."""
    entry = "bigint(i) AS place, id AS doc_id, bigint(positions[i + 1] - positions[i]) AS n_words"
    entries = expr(f"transform(doc_ids, (id, i) -> struct({entry}))")
    return index.filter(col("term") == DIRECTORY_TERM).select(
        "segment", inline(entries)
    )


def find_matches(
    index: DataFrame,
    items: DataFrame,
    window: int,
    slop: int = 0,
    query_bytes: int = 4 << 20,
) -> DataFrame:
    """Find document spans that match `window` consecutive words of an (item_id, text) item.

    Shorter items must match in full. With `slop`, the words must appear in order but may have up to
    that many other words between them. Returns segment, place, doc_id, item_id and the zero-based
    word range [start, end) in the document. Overlapping matches of the same item are merged.

    Items are searched in blocks of about `query_bytes` of text, with one index scan per block.
    """
    distinct_items = items.select(
        "item_id", sanitize_utf8("text").alias("text")
    ).distinct()
    texts = materialize(distinct_items, "items")
    n_blocks = (
        texts.agg(F.sum(octet_length("text") + 64)).first()[0] or 0
    ) // query_bytes + 1
    block = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    block_matches = [
        _search(index, texts.filter(block == block_id), window, slop)
        for block_id in range(n_blocks)
    ]
    return reduce(DataFrame.union, block_matches)


def _build_postings(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    segment_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        for rows, block in iter_blocks(batch["text"], segment_bytes):
            words = tokenize_words(block)
            term_positions = (
                np.sort(words.ids << 32 | np.arange(len(words.ids))) & _POSITION_MASK
            )
            positions = np.concatenate([words.bounds, term_positions]).astype(np.int32)
            lengths = np.append(len(words.bounds), np.bincount(words.ids))
            doc_ids = batch["doc_id"][rows]
            doc_id_offsets = np.append(0, np.full(len(lengths), len(doc_ids)))
            terms = [pa.array([DIRECTORY_TERM]), words.vocabulary.cast(pa.string())]
            segment_id += 1
            yield pa.record_batch(
                {
                    "segment": np.full(len(lengths), segment_id),
                    "term": pa.concat_arrays(terms),
                    "positions": pa.ListArray.from_arrays(
                        lengths_to_offsets(lengths), positions
                    ),
                    "doc_ids": pa.ListArray.from_arrays(doc_id_offsets, doc_ids),
                }
            )


class Phrases(NamedTuple):
    """Query phrases. `terms` has one row of `vocabulary` indices per window, padded with -1."""

    vocabulary: pa.Array
    terms: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "Phrases":
        words = tokenize_words(Block.of(items["text"].to_pylist()))
        lengths = np.diff(words.bounds)
        window_counts = np.maximum(lengths - window + 1, lengths > 0)
        item_indices = offsets_to_parent_indices(lengths_to_offsets(window_counts))
        positions = concat_ranges(words.bounds[:-1], window_counts)[
            :, None
        ] + np.arange(window)
        in_bounds = positions < words.bounds[item_indices + 1, None]
        terms = np.where(in_bounds, words.ids.take(positions, mode="clip"), -1)
        distinct = np.unique(
            np.column_stack([item_indices, terms]).astype(np.int32), axis=0
        )
        vocabulary = words.vocabulary.cast(pa.string())
        item_ids = items["item_id"].combine_chunks()
        return cls(
            vocabulary, distinct[:, 1:], distinct[:, 0].astype(np.int64), item_ids
        )


def _search(index: DataFrame, items: DataFrame, window: int, slop: int) -> DataFrame:
    spark = index.sparkSession
    phrases = Phrases.of(items.toArrow(), window)
    terms = pa.table(
        {"term": pa.concat_arrays([pa.array([DIRECTORY_TERM]), phrases.vocabulary])}
    )
    postings = size_aware_join(
        index, spark.createDataFrame(terms), ["term"], "left_semi"
    )
    broadcast_phrases = spark.sparkContext.broadcast(tuple(phrases))

    def search_segment(segment: pa.Table) -> pa.Table:
        return _search_segment(segment, Phrases(*broadcast_phrases.value), slop)

    item_type = items.schema["item_id"].dataType.simpleString()
    schema = f"segment long, place long, doc_id long, item_id {item_type}, start long, end long"
    matches = materialize(
        postings.groupBy("segment").applyInArrow(search_segment, schema), "found"
    )
    broadcast_phrases.destroy()
    return matches


def _search_segment(segment: pa.Table, phrases: Phrases, slop: int) -> pa.Table:
    directory = segment.filter(pc.field("term") == DIRECTORY_TERM)
    doc_offsets = directory["positions"][0].values.to_numpy()
    posting_lists = segment.filter(pc.field("term") != DIRECTORY_TERM)
    terms = (
        pc.index_in(posting_lists["term"], phrases.vocabulary)
        .to_numpy()
        .astype(np.int64)
    )
    positions = posting_lists["positions"].combine_chunks()
    packed = (
        np.repeat(terms, positions.value_lengths()) << 32
        | positions.flatten().to_numpy()
    )
    postings = np.append(np.sort(packed), len(phrases.vocabulary) << 32)

    # Offset spans by item index so that only spans of the same item can overlap.
    starts = ends = np.zeros(0, np.int64)
    for rows, match_starts, match_ends in _intersect_postings(
        postings, phrases.terms, slop
    ):
        within_doc = (
            match_ends
            <= doc_offsets[np.searchsorted(doc_offsets, match_starts, "right")]
        )
        offsets = phrases.items[rows[within_doc]] << 32
        starts, ends = _merged(
            np.append(starts, offsets + match_starts[within_doc]),
            np.append(ends, offsets + match_ends[within_doc]),
        )
    doc_indices = np.searchsorted(doc_offsets, starts & _POSITION_MASK, "right") - 1
    return pa.table(
        {
            "segment": pa.repeat(segment["segment"][0], len(doc_indices)),
            "place": doc_indices,
            "doc_id": directory["doc_ids"][0].values.take(doc_indices),
            "item_id": phrases.item_ids.take(starts >> 32),
            "start": (starts & _POSITION_MASK) - doc_offsets[doc_indices],
            "end": (ends & _POSITION_MASK) - doc_offsets[doc_indices],
        }
    )


def _intersect_postings(
    postings: np.ndarray, phrases: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (phrase index, start, end) match arrays from sorted `term << 32 | position` postings.

    Candidate starts are the positions of a phrase's rarest term minus its offset in the phrase.
    Each remaining term, rarest first, filters them to those where it occurs at its expected offset.
    """

    def find_next_position(terms: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        return postings[
            np.searchsorted(postings[:-1], (terms << 32) + min_positions)
        ] - (terms << 32)

    term_starts = np.searchsorted(postings, np.arange((postings[-1] >> 32) + 1) << 32)
    frequencies = np.append(np.diff(term_starts), len(postings)).astype(np.int32)[
        phrases
    ]
    min_freqs = frequencies.min(axis=1)
    candidate_phrases = np.flatnonzero(min_freqs)
    for chunk in bounded_slices(
        min_freqs[candidate_phrases], _CANDIDATE_BATCH_SIZE // (slop + 1)
    ):
        batch = candidate_phrases[chunk]
        terms, by_rarity = phrases[batch].astype(np.int64), np.argsort(
            frequencies[batch], axis=1
        )
        rows = offsets_to_parent_indices(lengths_to_offsets(min_freqs[batch]))
        rarest = terms[np.arange(len(batch)), by_rarity[:, 0]]
        starts = (
            postings[concat_ranges(term_starts[rarest], min_freqs[batch])]
            & _POSITION_MASK
        ) - by_rarity[rows, 0]
        rows = rows.repeat(slop + 1)
        starts = (starts[:, None] - np.arange(slop + 1)).ravel()
        rows = rows[starts >= 0]
        starts = starts[starts >= 0]
        for offsets in by_rarity.T[1:]:
            term = terms[rows, offsets[rows]]
            expected_pos = starts + offsets[rows]
            is_match = (term < 0) | (
                find_next_position(term, expected_pos) <= expected_pos + slop
            )
            rows, starts = rows[is_match], starts[is_match]

        # Terms near their offsets may still be out of order, so verify each candidate term by term.
        ends = starts
        for offset in range(terms.shape[1]):
            term = terms[rows, offset]
            ends = np.where(term < 0, ends, find_next_position(term, ends) + 1)
            is_match = ends - starts <= offset + 1 + (slop if offset else 0)
            rows = rows[is_match]
            starts = starts[is_match]
            ends = ends[is_match]
        yield batch[rows], starts, ends


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open spans. Spans that are only adjacent stay separate."""
    starts, ends = np.sort(starts), np.sort(ends)
    breaks = np.flatnonzero(starts[1:] >= ends[:-1])
    return np.append(starts[:1], starts[breaks + 1]), np.append(ends[breaks], ends[-1:])
