"""Bloom filter semi join: filter a large table by a large key set without shuffling the table.

A Bloom filter is about a tenth of the size of its keys. It is built and probed with Spark
expressions and stored as a table of bit *pages*, with all bits for a key in one page. The few
candidate rows that pass are then joined with the keys to remove false positives.
"""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)

from cabtrace.operators.ordered import assign_range_blocks
from cabtrace.operators.relational import union_all
from cabtrace.operators.skew import fits_in_broadcast
from cabtrace.sources.scratch import materialize
from cabtrace.sources.tables import side_by_side

_PAGE_WORDS = 512
_PAGE_BITS = 64 * _PAGE_WORDS
# At or below this row-to-key ratio, shuffling the table costs no more than using the filter.
_MIN_FILTER_RATIO = 4


class BloomFilter(NamedTuple):
    """Bloom filter parameters: the number of pages and the number of hash probes per key."""

    pages: int
    probes: int

    @classmethod
    def sized(cls, n_keys: int, false_positive_rate: float) -> "BloomFilter":
        probes = max(math.ceil(-math.log2(false_positive_rate)), 1)
        return cls(int(n_keys * probes / math.log(2)) // _PAGE_BITS + 1, probes)

    def build(self, keys_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Build the filter's pages. Each key is shuffled once, as a hash."""
        all_pages_df = keys_df.sparkSession.range(self.pages).selectExpr(
            "id", "bigint(NULL)"
        )
        bit_masks = [
            f"({bit} DIV 64 AS word, 1L << int({bit} % 64) AS bits)"
            for bit in self._bits()
        ]
        zero_words_sql = (
            f"transform(sequence(0L, {_PAGE_WORDS - 1}), word -> (word, 0L AS bits))"
        )
        return (
            self._hashed(keys_df, key_cols)
            .select("_page", "_hash")
            .union(all_pages_df)
            .repartition("_page")
            .selectExpr(
                "_page",
                f"inline(if(_hash IS NULL, {zero_words_sql}, array({', '.join(bit_masks)})))",
            )
            .groupBy("_page", "word")
            .agg(bit_or("bits").alias("bits"))
            .groupBy("_page")
            .agg(expr("sort_array(collect_list((word, bits))).bits AS _words"))
        )

    def passing(
        self, df: DataFrame, key_cols: Sequence[str], pages_df: DataFrame
    ) -> DataFrame:
        """Return the rows whose key may be in the filter, without shuffling them."""
        bit_checks = [
            f"bit_get(_words[int({bit} DIV 64)], int({bit} % 64)) = 1"
            for bit in self._bits()
        ]
        joined_df = self._hashed(df, key_cols).join(broadcast(pages_df), "_page")
        return joined_df.filter(" AND ".join(bit_checks)).select(df.columns)

    def _hashed(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        hashed_df = df.withColumn("_hash", xxhash64(*key_cols))
        return hashed_df.withColumn("_page", pmod("_hash", lit(self.pages)))

    def _bits(self) -> list[str]:
        return [
            f"(xxhash64(_hash, {probe}) & {_PAGE_BITS - 1})"
            for probe in range(self.probes)
        ]


def bloom_semi_join(
    df: DataFrame,
    keys_df: DataFrame,
    key_cols: Sequence[str],
    max_filter_bytes: int = 32 << 20,
    exact: bool = True,
) -> DataFrame:
    """Semi join two materialized tables, with shuffle size proportional to the distinct key count.

    Uses a broadcast join if the keys are small enough. Callers that compare rows with the keys later
    can pass `exact=False` to skip the final join and get the candidates from `apply_bloom_filter`.
    """
    if fits_in_broadcast(keys_df):
        return df.join(broadcast(keys_df), list(key_cols), "left_semi")
    candidates_df = apply_bloom_filter(df, keys_df, key_cols, max_filter_bytes)
    return (
        candidates_df.join(keys_df, list(key_cols), "left_semi")
        if exact
        else candidates_df
    )


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str], max_filter_bytes: int
) -> DataFrame:
    """Return all rows with a matching key, plus at most a few false positives per key.

    No broadcast exceeds `max_filter_bytes`, rounded up to a page. If a single filter would, the keys
    are range-partitioned on the first key column, with one filter and scan per range. A table
    clustered by that column benefits from data skipping on each scan.
    """
    n_keys, n_rows = keys_df.count(), df.count()
    if n_rows <= _MIN_FILTER_RATIO * n_keys:
        return df
    false_positive_rate = max(n_keys, 1) / (2 * n_rows)
    max_pages = math.ceil(8 * max_filter_bytes / _PAGE_BITS)
    # Range boundaries are estimated from a sample, so target half capacity to leave headroom.
    n_ranges = math.ceil(
        2 * BloomFilter.sized(n_keys, false_positive_rate).pages / max_pages
    )
    valid_keys_df = keys_df.dropna(subset=list(key_cols))
    bucketed_df = assign_range_blocks(
        valid_keys_df, key_cols[:1], valid_keys_df, n_ranges
    )
    range_col = col(key_cols[0])

    def filter_range(key_range: Row) -> DataFrame:
        bloom_filter = BloomFilter.sized(key_range.size, false_positive_rate)
        bloom_filter = bloom_filter._replace(pages=min(bloom_filter.pages, max_pages))
        pages_df = bloom_filter.build(
            valid_keys_df.filter(range_col.between(key_range.low, key_range.high)),
            key_cols,
        )
        in_range_df = df.filter(range_col.between(key_range.low, key_range.high))
        return materialize(
            bloom_filter.passing(in_range_df, key_cols, pages_df), "likely-rows"
        )

    range_aggs = [
        F.min(range_col).alias("low"),
        F.max(range_col).alias("high"),
        count("*").alias("size"),
    ]
    key_ranges = bucketed_df.groupBy("_block").agg(*range_aggs).collect()
    candidate_dfs = side_by_side(
        df.sparkSession, [partial(filter_range, key_range) for key_range in key_ranges]
    )
    return union_all([df.limit(0), *candidate_dfs])
