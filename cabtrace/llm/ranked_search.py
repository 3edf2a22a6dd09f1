"""Exact top-k BM25 search with integer scores over a document-partitioned inverted index.

Each index *segment* covers a few megabytes of whole documents, so postings are evenly distributed
even for the most frequent terms. A search hashes segments to shards, builds impact lists from the
query terms' postings, and runs the Best Position Algorithm on each shard. Each task reuses its k-th
best scores as thresholds across shards, so later shards terminate earlier and emit fewer
candidates. The candidates are then merged. Term weights and lengths use corpus-wide statistics.

For N non-empty documents containing L terms in total, with k1 = 1.2 and b = 0.25:

    weight = floor(1000 ln((2 N + 2) / (2 df + 1)))
    impact = (10**9 tf) div (1000 tf + 12 (75 + (25 n N) div L))

A term is a run of digits, ASCII letters and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from cabtrace.llm.best_position import ImpactLists
from cabtrace.llm.blocks import (
    Block,
    iter_blocks,
    lengths_to_offsets,
    offsets_to_parent_indices,
    sanitize_utf8,
)
from cabtrace.llm.phrase_index import DELTA_ENCODING, DIRECTORY_TERM, tokenize_words
from cabtrace.operators.relational import union_all
from cabtrace.operators.skew import size_aware_join
from cabtrace.session import get_shuffle_partitions
from cabtrace.sources.scratch import materialize

# Each segment has one row per term, plus a directory row whose `counts` are the document lengths.
INDEX_SCHEMA = """segment long, term string, df int, places array<int>, counts array<int>,
    doc_ids array<long>"""


class BM25Params(NamedTuple):
    """Corpus statistics and the BM25 parameters k1 and b."""

    documents: int
    terms: int
    k1_tenths: int
    b_percent: int

    def weights(self, doc_freq: np.ndarray) -> np.ndarray:
        return np.floor(
            1000 * np.log((2 * self.documents + 2) / (2 * doc_freq + 1))
        ).astype(np.int64)

    def impacts(
        self, term_freq: np.ndarray, doc_indices: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        # Use Python integers because the product can overflow int64.
        scaled_lengths = (
            lengths.astype(object)
            * (self.b_percent * self.documents)
            // max(self.terms, 1)
        )
        length_norm = self.k1_tenths * (
            100 - self.b_percent + scaled_lengths.astype(np.int64)
        )
        return 10**9 * term_freq // (1000 * term_freq + length_norm[doc_indices])


def build_term_index(
    documents: DataFrame, output_path: str | None = None, segment_bytes: int = 4 << 20
) -> DataFrame:
    """Build, store and return an inverted index of term frequencies from (doc_id, text) rows.

    If given, `output_path` must be a new directory and can be reloaded with `spark.read.parquet`.
    Otherwise the index lasts only for this run. Null texts have no terms. Each row is a separate
    document, even if its doc_id is null or duplicated. Each task needs about 15 bytes of memory per
    byte of its longest text.
    """
    texts = documents.select(
        col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    postings = texts.mapInArrow(
        partial(_count_terms, segment_bytes=segment_bytes), INDEX_SCHEMA
    )
    if output_path is None:
        return materialize(postings, "term-index", DELTA_ENCODING)
    postings.write.options(**DELTA_ENCODING).parquet(output_path)
    return documents.sparkSession.read.schema(INDEX_SCHEMA).parquet(output_path)


def search(
    index: DataFrame,
    items: DataFrame,
    k: int = 20,
    k1_tenths: int = 12,
    b_percent: int = 25,
    query_bytes: int = 1 << 20,
    shard_postings: int = 1 << 20,
) -> DataFrame:
    """Return (item_id, rank, doc_id, score) for the top `k` documents per (item_id, text) query.

    Terms are weighted by their frequency in the query. Only positive scores are returned, so an
    item with null text or only unknown terms yields no rows. Ties are broken by doc_id, nulls last.
    `items` is deduplicated, and texts that share an item_id (including null) form a single query.

    Queries run in blocks of about `query_bytes` of text, and each block scans the index twice.
    Runtime grows with the number of distinct query terms, but lookups use bounded memory.
    """
    lengths = index.filter(col("term") == DIRECTORY_TERM).select(
        explode("counts").alias("n")
    )
    corpus_stats = lengths.selectExpr("count_if(n > 0)", "zeroifnull(sum(n))").first()
    bm25 = BM25Params(*corpus_stats, k1_tenths, b_percent)

    distinct_items = items.select(
        "item_id", sanitize_utf8("text").alias("text")
    ).distinct()
    texts = materialize(distinct_items, "items")
    n_blocks = (
        texts.agg(F.sum(octet_length("text") + 64)).first()[0] or 0
    ) // query_bytes + 1
    block_id = pmod(xxhash64("item_id"), lit(n_blocks))
    candidates = union_all(
        _search_shards(index, texts.filter(block_id == i), k, bm25, shard_postings)
        for i in range(n_blocks)
    )
    rank_window = Window.partitionBy("item_id").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    rank = row_number().over(rank_window).alias("rank")
    return candidates.select("item_id", rank, "doc_id", "score").filter(
        col("rank") <= k
    )


def _count_terms(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    segment_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        for rows, block in iter_blocks(batch["text"], segment_bytes):
            words = tokenize_words(block)
            doc_ids = batch["doc_id"][rows]
            postings, counts = np.unique(
                words.ids << 32 | offsets_to_parent_indices(words.bounds),
                return_counts=True,
            )
            doc_freq = np.append(len(doc_ids), np.bincount(postings >> 32)).astype(
                np.int32
            )
            doc_indices = np.append(
                np.arange(len(doc_ids)), postings & 0xFFFFFFFF
            ).astype(np.int32)
            counts = np.append(np.diff(words.bounds), counts).astype(np.int32)
            doc_id_offsets = np.append(0, np.full(len(doc_freq), len(doc_ids)))
            terms = [pa.array([DIRECTORY_TERM]), words.vocabulary.cast(pa.string())]
            segment_id += 1
            yield pa.record_batch(
                {
                    "segment": np.full(len(doc_freq), segment_id),
                    "term": pa.concat_arrays(terms),
                    "df": doc_freq,
                    "places": pa.ListArray.from_arrays(
                        lengths_to_offsets(doc_freq), doc_indices
                    ),
                    "counts": pa.ListArray.from_arrays(
                        lengths_to_offsets(doc_freq), counts
                    ),
                    "doc_ids": pa.ListArray.from_arrays(doc_id_offsets, doc_ids),
                }
            )


def _search_shards(
    index: DataFrame, items: DataFrame, k: int, bm25: BM25Params, shard_postings: int
) -> DataFrame:
    """Return a superset of the top `k` (item_id, doc_id, score) rows for each query in a block."""
    spark = index.sparkSession
    query_text = array_join(collect_list("text"), " ").alias("text")
    queries = items.groupBy("item_id").agg(query_text).toArrow()
    words = tokenize_words(Block.of(queries["text"].to_pylist()))
    n_terms = len(words.vocabulary)
    terms = pa.concat_arrays(
        [words.vocabulary.cast(pa.string()), pa.array([DIRECTORY_TERM])]
    )
    term_lookup = spark.createDataFrame(
        pa.table({"term": terms, "number": np.arange(n_terms + 1)})
    )
    postings = size_aware_join(
        index, term_lookup, ["term"], spread_by=["segment"]
    ).drop("term")

    term_stats = postings.groupBy("number").agg(F.sum("df").alias("df")).toArrow()
    doc_freq = np.zeros(n_terms + 1, np.int64)
    doc_freq[term_stats["number"].to_numpy()] = term_stats["df"].to_numpy()
    item_ids = queries["item_id"].combine_chunks()
    query_broadcast = spark.sparkContext.broadcast(
        (item_ids, words.ids, words.bounds, bm25.weights(doc_freq))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _top_k_candidates(
            _group_by_shard(batches), *query_broadcast.value, bm25, k
        )

    n_partitions = get_shuffle_partitions(spark)
    n_shards = max(int(doc_freq.sum()) // shard_postings + 1, n_partitions)
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long"
    return (
        postings.withColumn(
            "shard", pmod(xxhash64("segment"), lit(n_shards)).cast("int")
        )
        .repartitionById(n_partitions, "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(search_partition, schema)
    )


def _group_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per shard. The input must be sorted by shard."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.flatnonzero(np.diff(batch["shard"].to_numpy(), prepend=-1))
            yield from (
                batch[start:end] for start, end in pairwise([*starts, len(batch)])
            )

    for _, group in groupby(split_batches(), lambda chunk: chunk["shard"][0].as_py()):
        yield pa.Table.from_batches(group)


def _top_k_candidates(
    shards: Iterator[pa.Table],
    item_ids: pa.Array,
    item_terms: np.ndarray,
    item_bounds: np.ndarray,
    weights: np.ndarray,
    bm25: BM25Params,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's top `k` documents per query, pruning any below the running k-th score."""
    queries = [
        np.unique(term_ids[weights[term_ids] > 0], return_counts=True)
        for term_ids in (item_terms[start:end] for start, end in pairwise(item_bounds))
    ]
    top_scores = [np.empty(0, np.int64)] * len(queries)
    for shard in shards:
        doc_ids, impact_lists = _build_impact_lists(shard, len(weights) - 1, bm25)
        candidates = [np.empty((3, 0), np.int64)]
        for i, (terms, term_counts) in enumerate(queries):
            min_score = top_scores[i][0] if len(top_scores[i]) == k else 1
            doc_indices, scores, _ = impact_lists.top(
                terms, weights[terms] * term_counts, k, min_score
            )
            top_scores[i] = np.sort(np.append(top_scores[i], scores))[-k:]
            candidates.append(
                np.stack([np.full(len(doc_indices), i), doc_indices, scores])
            )
        item_indices, doc_indices, scores = np.concatenate(candidates, axis=1)
        columns = [item_ids.take(item_indices), doc_ids.take(doc_indices), scores]
        yield from pa.table(columns, ["item_id", "doc_id", "score"]).to_batches()


def _build_impact_lists(
    shard: pa.Table, n_terms: int, bm25: BM25Params
) -> tuple[pa.Array, ImpactLists]:
    """Return a shard's sorted doc_ids and the impact lists that index into them."""
    directory = shard.filter(pc.field("number") == n_terms).sort_by("segment")
    postings = shard.filter(pc.field("number") < n_terms)
    doc_ids = pc.list_flatten(directory["doc_ids"]).combine_chunks()
    sort_order = pc.sort_indices(doc_ids).to_numpy()

    segments = np.searchsorted(
        directory["segment"].to_numpy(), postings["segment"].to_numpy()
    )
    doc_freq = postings["df"].to_numpy()
    segment_offsets = np.repeat(
        lengths_to_offsets(directory["df"].to_numpy())[segments], doc_freq
    )
    doc_indices = segment_offsets + pc.list_flatten(postings["places"]).to_numpy()
    term_freq = pc.list_flatten(postings["counts"]).to_numpy().astype(np.int64)
    impacts = bm25.impacts(
        term_freq, doc_indices, pc.list_flatten(directory["counts"]).to_numpy()
    )
    terms = np.repeat(postings["number"].to_numpy(), doc_freq)
    return doc_ids.take(sort_order), ImpactLists(
        terms, np.argsort(sort_order)[doc_indices], impacts, n_terms
    )
