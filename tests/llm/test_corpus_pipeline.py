import base64
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cabtrace.llm import bpe
from cabtrace.llm.files import tokenizer_file
from cabtrace.llm.queries import RANKS
from cabtrace.sources.scratch import materialize
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.test_bpe import make_tiktoken_encoding
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TRAILING_WHITESPACE_TEXTS,
    documents,
    generate_prose,
)

pytestmark = pytest.mark.side_by_side


def decode_rows(df) -> list[tuple]:
    id_to_token = {
        rank: token for token, rank in bpe.read_ranks(tokenizer_file(RANKS)).items()
    }
    return [
        (row[0], b"".join(map(id_to_token.get, row[1])).decode())
        for row in collect_rows(df)
    ]


def test_each_stage_handles_target_cases_and_preserves_clean_documents(spark, tiny_dir):
    passage = pq.read_table(f"{tiny_dir}/benchmark.parquet")["text"][0].as_py()
    # This is a fake credential for testing.
    encoded_secret = base64.b64encode(b"secret=made-up-for-a-test12").decode()
    clean_rows = [
        (1, generate_prose(1)),
        (2, generate_prose(2, 50_000)),
        (None, generate_prose(3)),
    ]
    rows = [
        *clean_rows,
        (1, generate_prose(1)),
        (3, generate_prose(4).replace(" ", " | ")),
        (4, generate_prose(1)),
        (5, f"{generate_prose(1)} More."),
        (6, f"{generate_prose(6)}\n{passage}"),
        (7, f"{generate_prose(7)} {encoded_secret}"),
        *enumerate(EDGE_CASE_TEXTS, start=100),
    ]
    docs_df, ids_per_stage = documents(spark, rows), []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, tiny_dir), name)
        ids_per_stage.append(
            sorted(doc_id or 0 for (doc_id,) in collect_rows(docs_df.select("doc_id")))
        )
    assert ids_per_stage[:3] == [
        [0, 1, 1, 2, 4, 5, 6, 7],
        [0, 1, 2, 6, 7],
        [0, 1, 2, 7],
    ]
    assert dict(decode_rows(docs_df)) == dict(
        [*clean_rows, (7, f"{generate_prose(7)} [REDACTED]")]
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_token_ids_match_tiktoken_with_trailing_whitespace(spark, tiny_dir, partitions):
    docs_df = documents(spark, enumerate(TRAILING_WHITESPACE_TEXTS)).repartition(
        partitions
    )
    encode = make_tiktoken_encoding(
        bpe.read_ranks(tokenizer_file(RANKS))
    ).encode_ordinary
    tokens_df = corpus_pipeline.tokenize(spark, docs_df, tiny_dir).select(
        "doc_id", "ids"
    )
    assert_rows_equal(tokens_df, enumerate(map(encode, TRAILING_WHITESPACE_TEXTS)))


@pytest.mark.parametrize("count", [0, 60])
def test_pipeline_end_to_end(spark, tiny_dir, tmp_path, count):
    input_table: pa.Table = pq.read_table(f"{tiny_dir}/documents.parquet")[:count]
    pq.write_table(input_table, tmp_path / "documents.parquet")
    for name in ("labels", "benchmark"):
        shutil.copyfile(f"{tiny_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    text_by_id = dict(
        zip(input_table["doc_id"].to_pylist(), input_table["text"].to_pylist())
    )
    result = decode_rows(corpus_pipeline.run(spark, str(tmp_path)))
    assert count / 2 <= len(result) <= count
    assert all(
        text == text_by_id[doc_id] or "[REDACTED]" in text for doc_id, text in result
    )
