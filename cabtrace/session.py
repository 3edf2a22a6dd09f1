"""SparkSession defaults and performance tuning settings."""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

MAX_ROWS_PER_KEY_CONF = "spark.cabtrace.maxRowsPerKey"
MAX_BROADCAST_BYTES_CONF = "spark.cabtrace.maxBroadcastBytes"
ROWS_PER_TASK_CONF = "spark.cabtrace.rowsPerTask"
STORE_BUCKETS_CONF = "spark.cabtrace.storeBuckets"


def get_session(app_name: str = "cabtrace") -> SparkSession:
    """Get or create a SparkSession. Master, memory and partitions come from spark-submit."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    set_defaults(spark, {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"})
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting unless the cluster or the user has already configured it."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(
    spark: SparkSession, row_count: int, multiple_of: int | None = None
) -> int:
    """Estimate how many tasks are needed for each to sort its partition in memory.

    Spark coalesces partitions by compressed size and does not add more as a table grows. The result
    is a multiple of `multiple_of`, which defaults to the number of shuffle partitions.
    """
    base_tasks = multiple_of or get_shuffle_partitions(spark)
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_CONF, "1000000"))
    return base_tasks * max(math.ceil(row_count / (base_tasks * rows_per_task)), 1)


def get_store_buckets(spark: SparkSession) -> int:
    """Return the bucket count for a new store.

    In local mode the default is capped at the core count, since extra buckets only add files.
    """
    context = spark.sparkContext
    buckets = get_shuffle_partitions(spark)
    if context.master.startswith("local"):
        buckets = min(buckets, context.defaultParallelism)
    return int(spark.conf.get(STORE_BUCKETS_CONF, str(buckets)))


def get_max_rows_per_key(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(MAX_ROWS_PER_KEY_CONF, "200000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the measured size in bytes above which a table is shuffled instead of broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_CONF, str(64 << 20)))
