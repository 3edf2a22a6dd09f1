"""Detect and remove training documents that contain benchmark passages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, sort_array, struct, xxhash64

from cabtrace.llm.corpus import exclude_documents
from cabtrace.llm.phrase_index import build_index, find_matches, indexed_documents

WINDOW_WORDS = 10

_COVERED_WORDS_EXPR = """aggregate(
    spans,
    struct(0L AS total, 0L AS reach),
    (seen, span) -> struct(
        seen.total + greatest(span.end - greatest(span.start, seen.reach), 0) AS total,
        greatest(seen.reach, span.end) AS reach),
    seen -> seen.total)"""


def measure_contamination(
    index_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Measure how much each document in a phrase index overlaps with the benchmark items.

    Returns doc_id, n_words, n_hit (words covered by any match from `find_matches`), the sorted
    matching item_ids, their word `spans`, and `contaminated`. Items without words never match;
    items with a null item_id count towards n_hit but are omitted from item_ids.
    """
    matches_df = find_matches(index_df, benchmark_df, window, slop)
    doc_matches_df = matches_df.groupBy("segment", "place").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        sort_array(collect_set(struct("start", "end"))).alias("spans"),
    )
    documents_df = indexed_documents(index_df).join(
        doc_matches_df, ["segment", "place"], "left"
    )
    return documents_df.selectExpr(
        "doc_id",
        "n_words",
        f"coalesce({_COVERED_WORDS_EXPR}, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(spans, array()) AS spans",
        "spans IS NOT NULL AS contaminated",
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop rows whose text matches any benchmark item, preserving all columns.

    Rows are keyed by a hash of doc_id and text, so each is evaluated on its own text even if its
    doc_id is null or duplicated.
    """
    row_key = xxhash64("doc_id", "text")
    index_df = build_index(documents_df.select(row_key.alias("doc_id"), "text"))
    contaminated_df = (
        find_matches(index_df, benchmark_df, window, slop).select("doc_id").distinct()
    )
    return exclude_documents(documents_df, contaminated_df, row_key)
