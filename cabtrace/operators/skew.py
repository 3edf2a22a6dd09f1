"""Hot key detection and skew-aware joins.

Row counts per key are estimated from a sample. The estimate only affects partitioning: every row
is processed, and no result depends on it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from cabtrace.session import (
    get_max_broadcast_bytes,
    get_max_rows_per_key,
    get_shuffle_partitions,
    estimate_task_count,
)

# Expected number of sampled rows for a key whose row count equals the threshold.
_SAMPLES_AT_THRESHOLD = 50


def weighted_sample(df: DataFrame, threshold: int) -> DataFrame:
    """Sample enough rows to detect keys with `threshold` rows. `stands_for` is the row's weight."""
    fraction = min(1.0, _SAMPLES_AT_THRESHOLD / threshold)
    return df.sample(fraction, seed=1).withColumn("stands_for", lit(1 / fraction))


def find_large_keys(
    df: DataFrame, key_cols: Sequence[str], threshold: int
) -> DataFrame:
    """Return the keys whose estimated row count exceeds `threshold`."""
    sizes = (
        weighted_sample(df, threshold)
        .groupBy(*key_cols)
        .agg(F.sum("stands_for").alias("size"))
    )
    return sizes.filter(f"size > {threshold}").drop("size")


def find_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> list[int]:
    """Return the hashes of keys that would overload a single shuffle task.

    A hot key has over half the average rows per task, so there are at most about two per task.
    `df` is scanned twice and should be a stored or materialized table.
    """
    threshold = get_hot_key_threshold(df.sparkSession, df.count())
    return (
        []
        if threshold is None
        else collect_key_hashes(find_large_keys(df, key_cols, threshold), key_cols)
    )


def get_hot_key_threshold(spark: SparkSession, total_rows: int) -> int | None:
    """Return the row count above which a key is hot.

    Return None if even a third of `total_rows` is within the per-key limit.
    """
    limit = get_max_rows_per_key(spark)
    return (
        max(limit, total_rows // (2 * estimate_task_count(spark, total_rows)))
        if total_rows > 3 * limit
        else None
    )


def collect_key_hashes(keys_df: DataFrame, key_cols: Sequence[str]) -> list[int]:
    return [row[0] for row in keys_df.select(xxhash64(*key_cols)).collect()]


def is_hot_key(key_cols: Sequence[str], hot: Sequence[int]) -> Column:
    """Check whether a row's key hash is in `hot`, as returned by `find_hot_keys`."""
    return xxhash64(*key_cols).isin(list(hot))


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key_cols: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    hot: Sequence[int] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join a fact table with many rows per key to a lookup table with few, salting hot keys.

    Supports inner, left, semi and anti joins. Facts with a hot key are salted by the `spread_by`
    columns, and only that key's lookup rows are replicated to every salt. `hot` holds hashes from
    `find_hot_keys` and is computed from `facts` by default. Pass `tasks` to set the partition count
    of both sides instead of letting Spark choose it.
    """

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if tasks:
            left = left.repartition(tasks, *on)
            right = right.repartition(tasks, *on)
        return left.join(right, on, how)

    hot = find_hot_keys(facts, key_cols) if hot is None else hot
    if not hot:
        return join(facts, lookup, list(key_cols))
    num_partitions = tasks or get_shuffle_partitions(facts.sparkSession)
    num_salts = when(is_hot_key(key_cols, hot), 4 * num_partitions).otherwise(1)
    salted_facts = facts.withColumn("_salt", pmod(F.hash(*spread_by), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return join(salted_facts, replicated_lookup, [*key_cols, "_salt"]).drop("_salt")


def fits_in_broadcast(df: DataFrame) -> bool:
    """Check whether a stored table is small enough to broadcast by summing its row sizes.

    Columns must be scalars or numeric arrays.
    """
    sizes = [
        octet_length(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    sizes += [
        8 * (size(name) + 2) for name, dtype in df.dtypes if dtype.startswith("array")
    ]
    row_bytes = sum(map(zeroifnull, sizes), lit(8 * (1 + len(df.columns))))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= get_max_broadcast_bytes(
        df.sparkSession
    )


def size_aware_join(
    facts: DataFrame,
    lookup: DataFrame,
    key_cols: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join facts to a stored lookup table, broadcasting it if small enough to avoid a shuffle.

    Larger tables fall back to `lookup_join`. Pass `spread_by` if `facts` may have hot keys.
    """
    if fits_in_broadcast(lookup):
        return facts.join(broadcast(lookup), list(key_cols), how)
    return lookup_join(
        facts, lookup, key_cols, spread_by, how, hot=None if spread_by else []
    )
