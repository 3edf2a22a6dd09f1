import hashlib
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct

from cabtrace.llm import bpe, queries
from cabtrace.llm.blocks import Block
from cabtrace.llm.files import tokenizer_file
from cabtrace.llm.pieces import SPLIT_PATTERN, PieceCache
from tests.helpers import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TRAILING_WHITESPACE_TEXTS,
    evaluate_column,
    documents,
)

EDGE_CASE_TEXT = st.text(
    " \n\t\r'stdlre.,0éß中\u00a0\u0085\u2003—\u3000\x1c\x00", max_size=30
)


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_texts(merger: bpe.BytePairMerger, texts: list[str]) -> list[list[int]]:
    ids, offsets = PieceCache(merger.encode_pieces).encode(Block.of(texts))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return bpe.read_ranks(tokenizer_file(queries.RANKS))


@pytest.fixture(scope="module")
def both(ranks) -> tuple[bpe.BytePairMerger, tiktoken.Encoding]:
    return bpe.BytePairMerger(ranks), make_tiktoken_encoding(ranks)


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(EDGE_CASE_TEXT, min_size=1, max_size=8))
@example(texts=["\n\n", "0"])
@example(texts=["End.  ", "Next"])
def test_token_ids_match_tiktoken(both, texts):
    assert encode_texts(both[0], texts) == list(map(both[1].encode_ordinary, texts))


def test_encodes_very_long_pre_tokens(both):
    letters = "".join(random.Random(1).choices("aeinrst", k=30_000))
    texts = [
        letters,
        "a" * 20_001,
        "=" * 10_000,
        " " * 5_000 + "x",
        "中文" * 3_000,
        "1" * 9_999,
    ]
    assert encode_texts(both[0], texts) == list(map(both[1].encode_ordinary, texts))


@pytest.mark.parametrize("seed", range(20))
def test_supports_arbitrary_merge_rank_order(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(25)
    ]
    tokens = dict.fromkeys([*(bytes([byte]) for byte in range(256)), *multibyte_tokens])
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 40))) for _ in range(30)]
    assert encode_texts(bpe.BytePairMerger(ranks), texts) == list(
        map(make_tiktoken_encoding(ranks).encode_ordinary, texts)
    )


def test_rank_queue_pops_in_order_across_levels():
    queue = bpe.RankQueue(300_000)
    queue.push(np.array([299_999, 64, 4_096, 63, 0, 64]), np.arange(6))
    popped = []
    while queue:
        rank, positions = queue.pop()
        popped.append((rank, sorted(positions)))
    assert popped == [(0, [4]), (63, [3]), (64, [1, 5]), (4_096, [2]), (299_999, [0])]


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "texts", [[], [None], [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "long text " * 500_000]]
)
def test_column_encode_decode_round_trip(spark, ranks, both, texts):
    ids = bpe.encode("text", ranks)
    actual = evaluate_column(
        spark, struct(ids.alias("ids"), bpe.decode(ids, ranks).alias("data")), texts
    )
    expected_texts = [text or "" for text in texts]
    assert actual == [
        {"ids": both[1].encode_ordinary(t), "data": t.encode()} for t in expected_texts
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize("partitions", [1, 5])
def test_token_ids_are_independent_of_next_row(spark, ranks, both, partitions):
    docs_df = documents(spark, enumerate(TRAILING_WHITESPACE_TEXTS)).repartition(
        partitions
    )
    expected = enumerate(map(both[1].encode_ordinary, TRAILING_WHITESPACE_TEXTS))
    assert_rows_equal(docs_df.select("doc_id", bpe.encode("text", ranks)), expected)


@pytest.mark.side_by_side
def test_decode_raises_on_unknown_token_id(spark):
    with pytest.raises(Exception, match="not in the vocabulary"):
        evaluate_column(spark, bpe.decode(lit([1]), {b"a": 0, b"b": 2}), ["a"])


@pytest.mark.side_by_side
def test_report_matches_tiktoken_on_sample_documents(spark, tiny_dir, both):
    expected = []
    for row in pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist():
        ids = both[1].encode_ordinary(row["text"])
        texts = (" ".join(map(str, ids)), row["text"])
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows_equal(queries.bpe_round_trip(spark, tiny_dir), expected)
