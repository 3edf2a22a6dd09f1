"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages but the last preserve the input columns. Empty input produces empty output.
Text is never truncated; see each operator's docstring for its memory use on very long documents.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cabtrace.llm import bpe, quality
from cabtrace.llm.corpus import read_corpus
from cabtrace.llm.decontamination import drop_contaminated
from cabtrace.llm.files import tokenizer_file
from cabtrace.llm.near_duplicates import drop_near_duplicates
from cabtrace.llm.queries import RANKS
from cabtrace.llm.secret_scan import redact_secrets
from cabtrace.session import get_session
from cabtrace.sources.results import save_result
from cabtrace.sources.scratch import materialize_only, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or mostly boilerplate.

    The line model is trained on the labelled documents in `sf_dir`. Rows are evaluated
    independently, so duplicates are either all kept or all dropped.
    """
    training_df = read_corpus(spark, sf_dir)
    labels_df = read_corpus(spark, sf_dir, "labels")
    return quality.filter_by_quality(
        docs, quality.fit_line_model(training_df, labels_df)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest doc_id per near-duplicate cluster (80% similarity of five-word shingles).

    Duplicate rows are reduced to one. Texts with no words and rows with no doc_id are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a shorter item in full.

    Null texts and null items are treated as empty. Rows that share a doc_id are either all kept or
    all dropped.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask plaintext and encoded secrets. All rows are kept; rows without secrets are unchanged."""
    return redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row, returning doc_id, ids and n_tokens. Null text produces no token IDs."""
    token_ids = bpe.encode("text", bpe.read_ranks(tokenizer_file(RANKS)))
    return docs.select("doc_id", token_ids.alias("ids")).selectExpr(
        "*", "bigint(size(ids)) AS n_tokens"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared checkpoint directory, so losing an
    executor recomputes at most part of one stage. Intermediate tables are released as soon as they
    are no longer needed.
    """
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        output_df = materialize_only(partial(stage, spark, docs, sf_dir), name)
        release(docs)
        docs = output_df
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("out", help="folder for the table token_ids")
    args = parser.parse_args()
    save_result(run(get_session("corpus pipeline"), args.tables), args.out, "token_ids")


if __name__ == "__main__":
    main()
