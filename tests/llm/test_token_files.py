import io
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cabtrace.llm import queries
from cabtrace.llm.blocks import Block
from cabtrace.llm.files import tokenizer_file
from cabtrace.llm.seekable import CorruptFileError, TokenReader, TokenWriter
from cabtrace.llm.token_files import (
    make_block_encoder,
    read_token_files,
    write_token_files,
)
from tests.helpers import assert_rows_equal, collect_rows, create_isolated_session
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TRAILING_WHITESPACE_TEXTS,
    documents,
    generate_prose,
)

TOKENIZER_PATH = tokenizer_file(queries.TOKENIZER)
EDGE_CASE_TEXT = st.text(" \n\t\r'stdlre.,0éß中 \u0085 —　\x1c\x00")


@pytest.fixture(scope="module")
def whole_ids():
    tokenizer = Tokenizer.from_file(str(TOKENIZER_PATH))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def by_pieces():
    return make_block_encoder(TOKENIZER_PATH.read_text(encoding="utf-8"))


def make_three_document_file(id_bytes: int = 2) -> bytearray:
    """Build a file of token IDs 0-299, with documents of 100, 150 and 50 tokens and 100-token frames."""
    sink = io.BytesIO()
    writer = TokenWriter(sink, id_bytes, frame_tokens=100)
    writer.add(pa.array([5, 6, 7]), np.arange(300), np.array([100, 150, 50]))
    writer.finish()
    return bytearray(sink.getvalue())


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(EDGE_CASE_TEXT | st.text(), min_size=1, max_size=8))
@example(texts=["\n\n", "0"])
def test_block_encoder_matches_full_text_tokenization(whole_ids, by_pieces, texts):
    token_ids, offsets = by_pieces(Block.of(texts))
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == list(
        map(whole_ids, texts)
    )


def test_falls_back_to_full_text_encoding_for_other_pre_tokenizers():
    tokenizer_json = tokenizer_file("word_bpe_49k.json").read_text("utf-8")
    text = "It's  A test,\nok"
    expected = (
        Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )
    assert make_block_encoder(tokenizer_json)(Block.of([text]))[0].tolist() == expected


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_standard_zstd_decompressor_returns_raw_token_ids(id_bytes):
    data = bytes(make_three_document_file(id_bytes))
    decompressed = (
        zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    )
    assert np.frombuffer(decompressed, f"<u{id_bytes}").tolist() == list(range(300))
    assert TokenReader(pa.BufferReader(data)).ids(1).tolist() == list(range(100, 250))


def test_detects_corrupt_frame_without_affecting_other_documents():
    data = make_three_document_file()
    data[60] ^= 1
    reader = TokenReader(pa.BufferReader(bytes(data)))
    assert reader.ids(2).tolist() == list(range(250, 300))
    with pytest.raises(CorruptFileError, match="Frame 0"):
        reader.ids(0)


@pytest.mark.parametrize(
    "damage",
    [
        lambda d: d[:-1],
        lambda d: d[1:],
        lambda d: b"",
        lambda d: d[:-70] + b"?" + d[-69:],
    ],
)
def test_rejects_corrupt_seek_table_or_directory(damage):
    with pytest.raises(CorruptFileError):
        TokenReader(pa.BufferReader(bytes(damage(make_three_document_file()))))


@pytest.mark.side_by_side
def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path, whole_ids):
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, "word" * 300_000], start=-3),
        (40, "same"),
    ]
    rows += [(40, "same"), *((50 + n, f" {n}") for n in range(20))]
    output_dir = str(tmp_path / "token files")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    write_token_files(
        documents(session, rows[::-1]),
        output_dir,
        TOKENIZER_PATH,
        end_id=2,
        frame_tokens=500,
    )
    assert len(list((tmp_path / "token files").glob("*.zst"))) == 3
    (tmp_path / "token files" / "part-0000000-00000-lost.tokens.zst").write_bytes(
        b"half a file"
    )

    expected, offset = [], 0
    for doc_id, text in rows:
        expected.append((doc_id, offset, [*whole_ids(text), 2]))
        offset += len(expected[-1][2])
    assert (
        sorted(
            collect_rows(read_token_files(session, output_dir)), key=lambda row: row[1]
        )
        == expected
    )
    requested_df = documents(
        session, [(40, ""), (40, ""), (55, ""), (999, ""), (None, "")]
    )
    expected_subset = [row for row in expected if row[0] in (40, 55)]
    assert_rows_equal(
        read_token_files(session, output_dir, requested_df), expected_subset
    )
    with pytest.raises(FileExistsError):
        write_token_files(requested_df, output_dir, TOKENIZER_PATH, end_id=2)


@pytest.mark.side_by_side
def test_rolls_over_to_new_file_at_token_limit(spark, tmp_path):
    docs_df = documents(spark, [(1, generate_prose(1) * 4_000)] * 3)
    write_token_files(
        docs_df, str(tmp_path), TOKENIZER_PATH, end_id=70_000, file_tokens=1_000
    )
    assert len(list(tmp_path.glob("*.zst"))) == 3
    tokens_df = read_token_files(spark, str(tmp_path))
    assert_rows_equal(
        tokens_df.selectExpr("start / size(ids)", "element_at(ids, -1)"),
        [(0.0, 70_000), (1.0, 70_000), (2.0, 70_000)],
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("partitions", [1, 5])
def test_token_ids_do_not_depend_on_next_document(
    spark, tmp_path, whole_ids, partitions
):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    session = create_isolated_session(
        spark, {"spark.sql.shuffle.partitions": partitions, **no_coalesce_conf}
    )
    write_token_files(
        documents(session, enumerate(TRAILING_WHITESPACE_TEXTS)),
        str(tmp_path),
        TOKENIZER_PATH,
        end_id=2,
    )
    expected = [
        (n, [*whole_ids(text), 2]) for n, text in enumerate(TRAILING_WHITESPACE_TEXTS)
    ]
    assert_rows_equal(
        read_token_files(session, str(tmp_path)).select("doc_id", "ids"), expected
    )


@pytest.mark.side_by_side
def test_no_documents(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), TOKENIZER_PATH, end_id=2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


@pytest.mark.side_by_side
def test_round_trip_report_on_sample_documents(spark, tiny_dir, whole_ids):
    expected, offset = [], 0
    for row in (
        pq.read_table(f"{tiny_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        token_ids = np.array([*whole_ids(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert_rows_equal(queries.token_file_round_trip(spark, tiny_dir), expected)
