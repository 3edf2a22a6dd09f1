"""A compact, mergeable summary of a table's most frequent keys.

Implements the Misra-Gries summary, merged as in Agarwal et al. ("Mergeable Summaries", 2012). With
a capacity of k keys, no count is underestimated by more than 1 / (k + 1) of the total row count,
regardless of the number or order of merges.
"""

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cabtrace.operators.relational import top_k
from cabtrace.session import get_shuffle_partitions


class HeavyHitters(NamedTuple):
    """Approximate key counts over `total` rows.

    A key's true count exceeds its entry in `counts` (0 if absent) by at most `error`.
    """

    total: int
    error: int
    counts: Mapping[int, int]

    @classmethod
    def of(cls, counts: DataFrame, key_col: str, total_rows: int) -> "HeavyHitters":
        """Build a summary from a table of `count` per key, or from its `get_most_frequent` rows."""
        exact_summary = cls(
            total_rows,
            0,
            dict(get_most_frequent(counts).select(key_col, "count").collect()),
        )
        return exact_summary.pruned(get_summary_capacity(counts.sparkSession))

    def merge(self, other: "HeavyHitters", capacity: int) -> "HeavyHitters":
        counts = Counter(self.counts) + Counter(other.counts)
        return HeavyHitters(
            self.total + other.total, self.error + other.error, counts
        ).pruned(capacity)

    def pruned(self, capacity: int) -> "HeavyHitters":
        """Decrement all counts by the smallest amount that leaves at most `capacity` keys."""
        decrement = max(
            sorted(self.counts.values(), reverse=True)[capacity:], default=0
        )
        pruned_counts = {
            key: count - decrement
            for key, count in self.counts.items()
            if count > decrement
        }
        return HeavyHitters(self.total, self.error + decrement, pruned_counts)

    def above(self, threshold: int) -> list[int] | None:
        """Return all keys whose count may exceed `threshold`, or None if `error` is too large."""
        if self.error > threshold:
            return None
        return [
            key for key, count in self.counts.items() if count + self.error > threshold
        ]


def get_summary_capacity(spark: SparkSession) -> int:
    """Return a capacity that detects any key with a quarter of an average task's rows.

    Includes headroom for a somewhat larger cluster.
    """
    return max(1024, 8 * get_shuffle_partitions(spark))


def get_most_frequent(counts: DataFrame) -> DataFrame:
    """Return the top rows by `count`, as many as are needed to build a summary."""
    return top_k(counts, ["-count"], get_summary_capacity(counts.sparkSession) + 1)
