"""Queries that run each operator on a full table and return output digests for comparison."""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    length,
    lit,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    trim,
)
from pyspark.sql.pandas.types import to_arrow_schema

from cabtrace.llm import bpe, chat, language, quality, warc
from cabtrace.llm.blocks import sanitize_utf8
from cabtrace.llm.corpus import read_corpus
from cabtrace.llm.decontamination import measure_contamination
from cabtrace.llm.files import tokenizer_file
from cabtrace.llm.near_duplicates import cluster_near_duplicates
from cabtrace.llm.phrase_index import build_index
from cabtrace.llm.ranked_search import build_term_index, search
from cabtrace.llm.repair import FAULTS
from cabtrace.llm.repeats import remove_repeats
from cabtrace.llm.secret_scan import PATTERNS, find_secrets
from cabtrace.llm.token_files import read_token_files, write_token_files
from cabtrace.sources.scratch import scratch_folder

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
END_ID = 2
REPAIR_COUNTS = ["gaps", *FAULTS, "illegal", "cost"]


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write seekable token files and read back each document's offset, token count and CRC-32."""
    output_path = out_dir or scratch_folder(spark, "tokens")
    tokenizer = tokenizer_file(TOKENIZER, tokenizer_dir)
    write_token_files(read_corpus(spark, data_dir), output_path, tokenizer, END_ID)
    return read_token_files(spark, output_path, packed=True).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a line model on `labels` and return each document's quality metrics and filter result."""
    documents = read_corpus(spark, data_dir)
    model = quality.fit_line_model(documents, read_corpus(spark, data_dir, "labels"))
    reports = documents.select(
        "doc_id", quality.assess_quality("text", model).alias("report")
    )
    n_boilerplate = (
        size("report.boilerplate_lines").cast("long").alias("n_boilerplate_lines")
    )
    return reports.select("doc_id", "report.*", n_boilerplate).drop("boilerplate_lines")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token IDs and decoded bytes."""
    ranks = bpe.read_ranks(tokenizer_file(RANKS, tokenizer_dir))
    encoded = read_corpus(spark, data_dir).select(
        "doc_id", bpe.encode("text", ranks).alias("ids")
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(bpe.decode("ids", ranks), 256).alias("decoded_sha256"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using two-word shingles and an 80% similarity threshold."""
    return cluster_near_duplicates(
        read_corpus(spark, data_dir), shingle_words=2, min_percent=80
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's language, holding out a quarter of the documents from training."""
    documents = read_corpus(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = language.fit_language_model(documents.where(~held_out))
    prediction = language.detect_language("text", model).alias("guess")
    return documents.select(
        "doc_id", held_out.alias("held_out"), prediction
    ).selectExpr(
        "doc_id",
        "held_out",
        "guess.language AS lang_pred",
        "guess.score",
        "guess.accepted",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from the benchmark."""
    index = build_index(read_corpus(spark, data_dir))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return measure_contamination(
        index, read_corpus(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's plaintext secrets by kind and list plaintext and `decoded_` spans."""

    def format_spans(secrets_col: str) -> Column:
        kind = "if(size(s.encodings) = 0, s.kind, 'decoded_' || s.kind)"
        spans = expr(
            f"transform({secrets_col}, s -> concat_ws(':', {kind}, s.start, s.end))"
        )
        return array_join(spans, ",")

    scanned = read_corpus(spark, data_dir).select(
        "doc_id", find_secrets("text").alias("secrets")
    )
    return scanned.withColumn(
        "plain", expr("filter(secrets, s -> size(s.encodings) = 0)")
    ).select(
        "doc_id",
        *(
            expr(f"bigint(size(filter(plain, s -> s.kind = '{kind}')))").alias(
                f"n_{kind}"
            )
            for kind in PATTERNS
        ),
        sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC files and read back payload sizes, digests and revisit targets."""
    output_path = out_dir or scratch_folder(spark, "archives")
    files = warc.write_archives(read_corpus(spark, data_dir, "pages"), output_path)
    records = warc.quarantine_gaps(
        warc.read_archives(files).drop("payload"), output_path
    )
    return warc.resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 50-word passages and return a digest of each document's remaining text."""
    cleaned_text = sanitize_utf8("text")
    # Literal replacements are several times faster than a regex matching all whitespace.
    for control_char in "\t\n\v\f\r":
        cleaned_text = replace(cleaned_text, lit(control_char), lit(" "))
    normalized_text = regexp_replace(cleaned_text, "   *", " ")
    return remove_repeats(read_corpus(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized_text), 256).alias("kept_sha256"),
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item."""
    index = build_term_index(read_corpus(spark, data_dir))
    return search(index, read_corpus(spark, data_dir, "benchmark"), k=20)


def compute_repair_digests(repaired: DataFrame) -> DataFrame:
    """Return one row per repaired conversation, with its turns replaced by a digest.

    SHA-256 digests cannot be merged, so multipart conversations are hashed incrementally in order.
    """
    lines_expr = (
        r"array_join(transform(turns, t -> t.role || ':' || t.text), '\n') AS lines"
    )
    parts = repaired.selectExpr("conv_id", "part", *REPAIR_COUNTS, "audit", lines_expr)
    unsplit_digests = parts.where("part IS NULL").selectExpr(
        "conv_id", *REPAIR_COUNTS, "audit", "sha2(lines, 256) AS repaired_sha256"
    )
    return _union_aggregated_parts(unsplit_digests, parts, _merge_repair_parts)


def _merge_repair_parts(parts: Iterator[dict]) -> dict:
    counts = Counter()
    audits = []
    hasher = hashlib.sha256()
    separator = b""
    for part in parts:
        counts.update({name: part[name] or 0 for name in REPAIR_COUNTS})
        audits.append(part["audit"])
        if part["lines"]:
            hasher.update(separator + part["lines"].encode())
            separator = b"\n"
    return {**counts, "audit": "".join(audits), "repaired_sha256": hasher.hexdigest()}


def compute_chat_digests(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and return sizes and digests of their turns and loss masks.

    SHA-256 digests cannot be merged, so multipart conversations are hashed incrementally in order.
    """
    turns_with_role = "filter(turns, t -> t.role IS NOT NULL)"
    transcript_expr = rf"array_join(transform({turns_with_role}, t -> t.role || '\n' || t.text || '\n'), '')"
    parts = formatted.withColumn("turns", chat.parse_turns("text")).select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        expr("filter(turns, t -> t.role IS NULL).text AS continued"),
        expr(f"{transcript_expr} AS said"),
        expr("try_element_at(turns, -1).role AS last_role"),
        chat.extract_loss_text(col("text"), col("loss_spans")).alias("loss"),
        length("text").cast("long").alias("formatted_chars"),
    )
    unsplit_digests = parts.where("part IS NULL").selectExpr(
        "conv_id",
        "n_turns",
        "sha2(said, 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
    )
    return _union_aggregated_parts(unsplit_digests, parts, _digest_parts)


def _digest_parts(parts: Iterator[dict]) -> dict:
    turns_hasher, loss_hasher, counts, role = (
        hashlib.sha256(),
        hashlib.sha256(),
        Counter(),
        None,
    )
    for part in parts:
        turns_hasher.update(
            "".join(f"{role}\n{text}\n" for text in part["continued"]).encode()
        )
        role = role if part["last_role"] is None else part["last_role"]
        turns_hasher.update(part["said"].encode())
        loss_hasher.update(part["loss"].encode())
        counts.update({name: part[name] for name in ("n_turns", "formatted_chars")})
        counts["loss_chars"] += len(part["loss"])
    return {
        **counts,
        "turns_sha256": turns_hasher.hexdigest(),
        "loss_sha256": loss_hasher.hexdigest(),
    }


def _union_aggregated_parts(
    unsplit: DataFrame, parts: DataFrame, merge_fn: Callable[[Iterator[dict]], dict]
) -> DataFrame:
    """Reduce each split conversation's ordered `parts` with `merge_fn` and union with `unsplit`."""
    schema = unsplit.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **merge_fn(group)}], arrow_schema
            )

    multipart = parts.where("part IS NOT NULL").repartition("conv_id")
    return unsplit.union(
        multipart.sortWithinPartitions("conv_id", "part").mapInArrow(
            aggregate_partition, schema
        )
    )
