"""Find and remove passages duplicated across documents using Aho-Corasick automata.

1. Scan each text for anchors. Only *excerpts* whose anchors occur in multiple documents can contain
   a repeat. Identical excerpts are deduplicated and processed once.
2. Verify which windows are repeated, and merge adjacent ones that always co-occur into a *passage*.
   Every occurrence of such a window is therefore contained in an occurrence of its passage.
   A stretch of windows that is identical wherever its anchor occurs is verified as a single *unit*.
3. Partition the passages into shards of bounded size, and compile each shard into an automaton.
4. Match each excerpt against the automata with a passage that could start in it. Matching compares
   the actual words and returns passage positions. A hot shard is replicated across several tasks.

The cost is linear in corpus size: there is no text-shard cross join, and no automaton is broadcast.
"""

from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from cabtrace.llm.blocks import (
    NOT_SPACE,
    Block,
    binary_array,
    iter_blocks,
    lengths_to_offsets,
    offsets_to_parent_indices,
    sums,
    sanitize_utf8,
)
from cabtrace.llm.windows import MAX_STRETCH_WINDOWS, Windows, join_word_spans
from cabtrace.operators.skew import size_aware_join
from cabtrace.session import get_shuffle_partitions
from cabtrace.sources.scratch import materialize, materialize_only, release

WINDOW_WORDS = 50

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_FINGERPRINT_COLUMNS = ["high", "low"]
# Also limits passage length, and therefore automaton depth.
_WINDOWS_PER_EXCERPT = 512
# A stretch is packed into one integer: start * _START_FACTOR + length * 2 + is_unit.
_START_FACTOR = 4 * MAX_STRETCH_WINDOWS
_UNIT_SCHEMA = """excerpt long, first_id long, last_id long, start int, length int, high long,
    low int, next long"""
_HASH_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}
# Computing windows takes many passes over a block, so keep blocks small enough for the CPU cache.
_BLOCK_BYTES = 256 << 10

Batches = Iterator[pa.RecordBatch]


def remove_repeats(
    documents: DataFrame, window: int = WINDOW_WORDS, **size_options: int
) -> DataFrame:
    """Return all rows, removing the words of any window that also occurs under a lower doc_id.

    Windows are compared on the input texts, so the first occurrence of a passage is retained, as
    are repeats within one document. Retained words keep their trailing whitespace. Adds or replaces
    the n_words and n_removed columns, and updates `n_chars` if present. A null text stays null and
    has zero words. Rows with the same doc_id are not deduplicated against each other, and text with
    a null doc_id is unchanged. A task needs about 20 bytes of memory per byte of its longest text.
    """

    def collect_duplicate_spans() -> DataFrame:
        duplicates = find_repeats(documents, window, **size_options).filter(
            "first_id < doc_id"
        )
        spans = expr("sort_array(collect_list((start, end))) AS spans")
        return (
            duplicates.groupBy(_DOCUMENT_KEY)
            .agg(spans)
            .select(*_DOCUMENT_KEY, "spans.start", "spans.end")
        )

    @arrow_udf("text string, n_words long, n_removed long")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, starts, ends in batches:
            for rows, block in iter_blocks(texts):
                yield _remove_spans(
                    block, starts[rows].to_pylist(), ends[rows].to_pylist()
                )

    keyed = documents.select("doc_id", xxhash64("text"), struct("*")).toDF(
        *_DOCUMENT_KEY, "row"
    )
    with_spans = size_aware_join(
        keyed,
        materialize_only(collect_duplicate_spans, "repeat-spans"),
        _DOCUMENT_KEY,
        "left",
    )
    columns = {name: col("row")[name] for name in documents.columns}
    columns["text"] = coalesce("cut.text", "row.text")
    if "n_chars" in columns:
        length = F.length("cut.text").cast(documents.schema["n_chars"].dataType)
        columns["n_chars"] = coalesce(length, "row.n_chars")
    columns |= {name: col("cut")[name] for name in ("n_words", "n_removed")}
    deduplicated = with_spans.select(
        "row", remove_spans_udf(sanitize_utf8("row.text"), "start", "end").alias("cut")
    )
    return deduplicated.select([value.alias(name) for name, value in columns.items()])


def find_repeats(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = 1 << 20,
    excerpts_per_task: int = 2048,
) -> DataFrame:
    """Find spans of at least `window` words in (doc_id, text) rows that occur in another document.

    Returns doc_id, text_hash (the xxhash64 of the text), the zero-based word range [start, end),
    and first_id, the lowest doc_id containing these windows. The first occurrence is included.
    Spans within a text may overlap. An automaton uses about 100 times `shard_bytes` of memory.
    """
    candidates = materialize_only(
        partial(_extract_candidate_excerpts, documents, window), "placed-excerpts"
    )
    id_bounds = [F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")]
    distinct = candidates.groupBy("digest", "words", "unit_lengths").agg(*id_bounds)
    with_ids = distinct.withColumn("excerpt", monotonically_increasing_id())
    excerpts = materialize(with_ids, "excerpts")

    unit_rows = excerpts.drop("digest").mapInArrow(
        partial(_list_units, window=window), _UNIT_SCHEMA
    )
    units = materialize(unit_rows, "units", _HASH_WRITE_OPTIONS)
    passages = materialize(_build_passages(units, excerpts, window), "passages")
    total_bytes = passages.agg(F.sum(octet_length("words"))).first()[0] or 0
    n_shards = max(
        total_bytes // shard_bytes + 1, get_shuffle_partitions(documents.sparkSession)
    )
    sharded_passages = passages.withColumn(
        "shard", pmod(xxhash64("excerpt"), lit(n_shards))
    )

    shard_lookup = sharded_passages.select(*_FINGERPRINT_COLUMNS, "shard")
    matched_units = size_aware_join(
        units, shard_lookup, _FINGERPRINT_COLUMNS, spread_by=["excerpt"]
    )
    routes = materialize(
        matched_units.select("excerpt", "shard").distinct(), "excerpt-routes"
    )
    release(units)
    task_size = min(2 * routes.count() // n_shards + 1, excerpts_per_task)
    occurrences = materialize(
        _find_occurrences(sharded_passages, excerpts, routes, task_size), "occurrences"
    )
    release(passages, excerpts, routes)
    document_spans = size_aware_join(
        candidates.drop("words"),
        occurrences,
        ["digest"],
        spread_by=["doc_id", "offset"],
    )
    return document_spans.selectExpr(
        *_DOCUMENT_KEY, "offset + start AS start", "offset + end AS end", "first_id"
    )


def _extract_candidate_excerpts(documents: DataFrame, window: int) -> DataFrame:
    """Return excerpts (`offset`, `words`) covering all windows with a cross-document anchor."""
    texts = documents.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        sanitize_utf8("text").alias("text"),
    )
    schema = "doc_id long, text_hash long, anchor long, content long, stretch long"
    stretch_rows = texts.mapInArrow(partial(_list_stretches, window=window), schema)
    stretches = materialize(stretch_rows, "anchors", _HASH_WRITE_OPTIONS)
    shared_anchors = stretches.groupBy("anchor").agg(
        expr("min(doc_id) < max(doc_id) AS recurs"),
        expr("int(min(content) = max(content)) AS is_unit"),
    )
    shared_anchors = materialize(
        shared_anchors.filter("recurs").drop("recurs"), "shared-anchors"
    )
    candidates = (
        size_aware_join(
            stretches, shared_anchors, ["anchor"], spread_by=["doc_id", "stretch"]
        )
        .groupBy(_DOCUMENT_KEY)
        .agg(expr("sort_array(collect_set(stretch + is_unit)) AS stretches"))
    )
    return (
        size_aware_join(
            texts, materialize(candidates, "suspect-stretches"), _DOCUMENT_KEY
        )
        .mapInArrow(
            partial(_build_excerpt_batches, window=window),
            "doc_id long, text_hash long, offset long, words string, unit_lengths binary",
        )
        .withColumn("digest", unhex(sha2("words", 256)))
    )


def _build_passages(units: DataFrame, excerpts: DataFrame, window: int) -> DataFrame:
    """Merge units into passages with `words`, first_id, `excerpt` and a first-window fingerprint.

    A unit always co-occurs with its successor if it is always followed by the same word and both
    have the same occurrence count.
    """
    repeated_units = (
        units.groupBy(*_FINGERPRINT_COLUMNS, "length")
        .agg(
            expr("min_by(excerpt, first_id) AS excerpt"),
            expr("min_by(start, first_id) AS start"),
            expr("count(*) AS uses"),
            expr("min(next) < max(next) AS forks"),
            expr("min(first_id) < max(last_id) AS recurs"),
        )
        .filter("recurs")
    )
    window_spec = Window.partitionBy("excerpt").orderBy("start")
    unit_end = expr("start + length")
    is_adjacent = lead("start").over(window_spec).eqNullSafe(unit_end)
    merges_with_next = (
        is_adjacent & (lead("uses").over(window_spec) == col("uses")) & ~col("forks")
    )
    last_window_start = (
        when(col("joined"), lead(unit_end).over(window_spec)).otherwise(unit_end) - 1
    )
    return (
        repeated_units.withColumn("joined", merges_with_next)
        .withColumn("opens", ~lag("joined", default=False).over(window_spec))
        .filter("opens OR NOT joined")
        .withColumn("end", last_window_start + window)
        .filter("opens")
        .join(excerpts.hint("merge"), "excerpt")
        .selectExpr(
            *_FINGERPRINT_COLUMNS,
            "excerpt",
            "first_id",
            "substring_index(substring_index(words, ' ', end), ' ', start - end) AS words",
        )
    )


def _find_occurrences(
    passages: DataFrame, excerpts: DataFrame, routes: DataFrame, excerpts_per_task: int
) -> DataFrame:
    """Match each excerpt against the passage shards assigned to it in `routes`."""
    lane_count = expr(f"(count(*) - 1) DIV {excerpts_per_task} + 1 AS lanes")
    lanes = materialize(routes.groupBy("shard").agg(lane_count), "shard-lanes")
    replicated_passages = size_aware_join(passages, lanes, ["shard"]).selectExpr(
        "shard", "explode(sequence(0, lanes - 1)) AS lane", "first_id", "words"
    )
    salted_excerpts = (
        size_aware_join(routes, lanes, ["shard"], spread_by=["excerpt"])
        .join(excerpts.hint("merge"), "excerpt")
        .selectExpr("shard", "pmod(hash(excerpt), lanes) AS lane", "digest", "words")
    )
    keys = ["shard", "lane"]
    n_partitions = get_shuffle_partitions(routes.sparkSession)
    left, right = (
        df.repartition(n_partitions, *keys).groupBy(keys)
        for df in (replicated_passages, salted_excerpts)
    )
    schema = "digest binary, start long, end long, first_id long"
    return left.cogroup(right).applyInArrow(_run_automaton, schema)


def _run_automaton(passages: pa.Table, excerpts: pa.Table) -> pa.Table:
    """Find all occurrences of a shard's passages, merging overlaps with the same first_id."""
    automaton = ahocorasick.Automaton()
    for words, first_id in zip(
        passages["words"].to_pylist(), passages["first_id"].to_pylist()
    ):
        automaton.add_word(_as_symbols(words), (words.count(" ") + 1, first_id))
    automaton.make_automaton()

    spans = []
    for row, words in enumerate(excerpts["words"]):
        symbols = _as_symbols(words.as_py())
        prev_pos = 0
        end = 0
        for pos, (length, first_id) in automaton.iter(symbols):
            prev_pos, end = pos, end + symbols.count(" ", prev_pos, pos)
            last = spans[-1] if spans else None
            if (
                last
                and last[0] == row
                and last[3] == first_id
                and last[2] >= end - length
            ):
                last[1:3] = min(last[1], end - length), end
            else:
                spans.append([row, end - length, end, first_id])
    rows, *columns = np.array(spans, np.int64).reshape(-1, 4).T
    names = ["digest", "start", "end", "first_id"]
    return pa.table([excerpts["digest"].take(rows), *columns], names)


def _as_symbols(words: str) -> str:
    """Encode one symbol per byte to limit trie fan-out, padded with spaces to match whole words."""
    return f" {words} ".encode().decode("latin-1")


def _list_stretches(batches: Batches, window: int) -> Batches:
    for batch in batches:
        for rows, block in iter_blocks(batch["text"], _BLOCK_BYTES):
            windows = Windows(block, window)
            first_windows, lengths, anchors, contents = windows.stretches()
            keys = batch[rows].select(_DOCUMENT_KEY).take(windows.owner[first_windows])
            packed = windows.start[first_windows] * _START_FACTOR + 2 * lengths
            yield _append_columns(
                keys, anchor=anchors, content=contents, stretch=packed
            )


def _build_excerpt_batches(batches: Batches, window: int) -> Batches:
    """Merge adjacent stretches into excerpts, storing each unit's length as one byte."""
    for batch in batches:
        for rows, block in iter_blocks(batch["text"]):
            stretches = batch["stretches"][rows]
            text_indices = offsets_to_parent_indices(
                lengths_to_offsets(stretches.value_lengths().to_numpy())
            )
            starts, remainders = np.divmod(
                stretches.flatten().to_numpy(), _START_FACTOR
            )
            lengths, is_unit = np.divmod(remainders, 2)
            is_run_start = (text_indices != np.roll(text_indices, 1)) | (
                starts != np.roll(starts + lengths, 1)
            )
            chunk_ids = (
                starts - starts[is_run_start][is_run_start.cumsum() - 1]
            ) // _WINDOWS_PER_EXCERPT
            first_stretches = np.flatnonzero(
                is_run_start | (chunk_ids != np.roll(chunk_ids, 1))
            )
            bounds = np.append(first_stretches, len(starts))
            n_units = np.where(is_unit, 1, lengths)
            unit_lengths = np.repeat(lengths // n_units, n_units).astype(np.uint8)
            locations = (text_indices[first_stretches], starts[first_stretches])
            yield _append_columns(
                batch[rows].select(_DOCUMENT_KEY).take(locations[0]),
                offset=locations[1],
                words=join_word_spans(
                    block, *locations, sums(lengths, bounds) + window - 1
                ),
                unit_lengths=binary_array(
                    unit_lengths, lengths_to_offsets(n_units)[bounds]
                ).cast(pa.binary()),
            )


def _list_units(batches: Batches, window: int) -> Batches:
    """Emit one row per unit of each excerpt, with the 96-bit fingerprint of its first window."""
    for batch in batches:
        for rows, block in iter_blocks(batch["words"], _BLOCK_BYTES):
            windows = Windows(block, window)
            lengths = np.frombuffer(
                Block.of(batch["unit_lengths"][rows]).data, np.uint8
            )
            first_windows = lengths_to_offsets(lengths)[:-1]
            yield _append_columns(
                batch[rows]
                .select(["excerpt", "first_id", "last_id"])
                .take(windows.owner[first_windows]),
                start=windows.start[first_windows].astype(np.int32),
                length=lengths.astype(np.int32),
                high=windows.fingerprints()[first_windows],
                low=windows.fingerprints(seed=1)[first_windows].astype(np.int32),
                next=windows.followers()[first_windows + lengths - 1],
            )


def _append_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | columns)


def _remove_spans(
    block: Block, starts: list[list[int] | None], ends: list[list[int] | None]
) -> pa.Array:
    """Remove sorted word spans, returning each text (null if no spans), n_words and n_removed."""
    offsets, _ = block.run_extents(NOT_SPACE)
    bounds = np.searchsorted(offsets, block.bounds)
    texts = [None] * len(starts)
    n_removed = np.zeros(len(starts), np.int64)
    for row in (row for row, spans in enumerate(starts) if spans):
        word_offsets = np.append(
            offsets[bounds[row] : bounds[row + 1]], block.bounds[row + 1]
        )
        segments, pos, prev_end = [], block.bounds[row], 0
        for start, end in zip(starts[row], ends[row]):
            if end > prev_end:
                segments.append(block.data[pos : word_offsets[start]])
                n_removed[row] += end - max(start, prev_end)
                pos, prev_end = word_offsets[end], end
        texts[row] = b"".join([*segments, block.data[pos : word_offsets[-1]]])
    columns = [pa.array(texts, pa.string()), np.diff(bounds), n_removed]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
