"""Corpus table access and DataFrame transformations shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, octet_length, struct, xxhash64

from cabtrace.llm.blocks import sanitize_utf8
from cabtrace.operators.skew import size_aware_join
from cabtrace.sources.scratch import materialize
from cabtrace.sources.tables import table_path


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark`, `pages` or `conversations` table."""
    return spark.read.parquet(table_path(data_dir, name))


def find_duplicate_keys(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Materialize each `key` that has multiple distinct ids, with the lowest id as `first_id`."""
    ranges_df = df.groupBy(key).agg(
        F.min(id_col).alias("first_id"), F.max(id_col).alias("last")
    )
    return materialize(
        ranges_df.filter("first_id < last").drop("last"), f"shared-{key}"
    )


def exclude_documents(
    documents_df: DataFrame, excluded_df: DataFrame, key: Column | str = "doc_id"
) -> DataFrame:
    """Drop rows whose `key` matches a doc_id in `excluded_df`, preserving all columns."""
    ids_df = materialize(excluded_df.select("doc_id"), "unwanted-ids")
    keyed_df = documents_df.select(key, struct("*")).toDF("doc_id", "row")
    return size_aware_join(keyed_df, ids_df, ["doc_id"], "left_anti").select("row.*")


def sample_training_examples(
    examples_df: DataFrame, max_rows: int, max_bytes: int
) -> list[tuple]:
    """Sample up to `max_rows` distinct (text, label) pairs totalling at most `max_bytes` of text.

    `examples_df` has doc_id, text and label. The sample is stratified: each label gets an equal
    share of both limits, so rare labels stay represented. Rows are selected by a hash of doc_id, so
    the result is independent of partitioning. Rows without a label or text are dropped, and texts
    are never truncated.
    """
    valid_df = examples_df.select(
        sanitize_utf8("text").alias("text"),
        "label",
        octet_length(sanitize_utf8("text")).alias("bytes"),
        (xxhash64("doc_id") / 2.0**64 + 0.5).alias("lot"),
    ).filter(col("label").isNotNull() & col("bytes").between(1, max_bytes))
    max_rate = least(max_rows / count("*"), max_bytes / F.sum("bytes"))
    rates_df = materialize(
        valid_df.groupBy("label").agg(max_rate.alias("room")), "label-shares"
    )
    df = size_aware_join(valid_df, rates_df, ["label"], spread_by=["lot"])
    df = df.withColumn("lot", col("lot") * rates_df.count() / col("room")).filter(
        "lot <= 1"
    )
    order = ["lot", "label", "text"]
    cumsum = F.sum("bytes").over(
        Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    )
    sample_df = df.orderBy(*order).limit(max_rows).withColumn("so_far", cumsum)
    rows = (
        sample_df.filter(col("so_far") <= max_bytes).select("text", "label").collect()
    )
    return list(dict.fromkeys(map(tuple, rows)))
