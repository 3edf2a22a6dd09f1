"""Ordering and set operations shared by several jobs.

`order_by` is a list of column names; a leading '-' sorts that column descending. Nulls sort last.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, xxhash64

from cabtrace.session import get_shuffle_partitions


def _sort_columns(order_by: Sequence[str]) -> list[Column]:
    return [
        desc_nulls_last(key[1:]) if key.startswith("-") else asc_nulls_last(key)
        for key in order_by
    ]


def sort_result(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort `df`, or return it unchanged if `order_by` is empty."""
    return df.orderBy(_sort_columns(order_by)) if order_by else df


def top_k(df: DataFrame, order_by: Sequence[str], k: int) -> DataFrame:
    """Return the top `k` rows. Spark keeps `k` rows per task and avoids a full sort."""
    return sort_result(df, order_by).limit(k)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group. Spark applies the limit per task before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*group_by).orderBy(_sort_columns(order_by))
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def repartition_for_fanout(df: DataFrame, *cols: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    Spark sizes tasks by input bytes and would otherwise process a small table in a single task.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), xxhash64(*cols))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def find_rows_to_insert(
    df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key missing from `existing_df`. Appending them is an insert-if-absent."""
    return df.dropDuplicates(list(key_cols)).join(
        existing_df.select(*key_cols), list(key_cols), "left_anti"
    )


def with_run_id(fixes: DataFrame, group_by: Sequence[str], along: str) -> DataFrame:
    """Add a `run` id shared by a group's fixes with consecutive `along` values (gaps and islands).

    `along` must be unique within a group. `group_by` must include the trip, so that no group is
    longer than one track.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(along))
    return fixes.withColumn("run", col(along).cast("bigint") - row_number)
