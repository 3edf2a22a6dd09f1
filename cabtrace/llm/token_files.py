"""Store a tokenized corpus as seekable files sorted by doc_id, with random access to documents."""

import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, xxhash64
from tokenizers import Tokenizer, pre_tokenizers

from cabtrace.llm.blocks import (
    Block,
    binary_array,
    iter_blocks,
    bounded_slices,
    lengths_to_offsets,
    sanitize_utf8,
)
from cabtrace.llm.files import (
    CATALOG,
    create_file,
    create_output_folder,
    open_file,
    read_catalog,
    task_file_name,
)
from cabtrace.llm.pieces import PieceCache
from cabtrace.llm.seekable import CorruptFileError, TokenReader, TokenWriter
from cabtrace.operators.ordered import running_total
from cabtrace.session import get_shuffle_partitions
from cabtrace.sources.files import get_qualified_uri
from cabtrace.sources.scratch import materialize
from cabtrace.sources.tables import append_parquet

_TOKENS_PER_BATCH = 1 << 20
_TEXTS_PER_CALL = 128
# The symbol for the NUL byte in a byte-level vocabulary.
_NUL_SYMBOL = "\u0100"


def make_block_encoder(
    tokenizer_json: str,
) -> Callable[[Block], tuple[np.ndarray, np.ndarray]]:
    """Return a function that encodes a block of texts into token ids and per-text offsets.

    `tokenizer_json` is a serialized `tokenizers` tokenizer. Truncation and padding are disabled and
    no special tokens are added. Special token strings are encoded as ordinary text, so documents
    cannot inject special tokens.
    """
    # Each task has one core, so the library's thread pool would only waste time and memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _is_plain_byte_level(json.loads(tokenizer_json)):
        return PieceCache(partial(_encode_pieces, tokenizer)).encode

    def encode_whole_texts(block: Block) -> tuple[np.ndarray, np.ndarray]:
        encoded = list(
            _encode_texts(tokenizer, [text.decode() for text in block.texts()])
        )
        return (
            np.frombuffer(b"".join(encoded), np.int32),
            lengths_to_offsets(list(map(len, encoded))) // 4,
        )

    return encode_whole_texts


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether this is plain byte-level BPE with the default regex and no merges of NUL."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", []))
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and not any(map(model.get, unsupported_options))
        and [token for token in model["vocab"] if _NUL_SYMBOL in token] == [_NUL_SYMBOL]
    )


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> Iterator[bytes]:
    for batch in batched(texts, _TEXTS_PER_CALL):
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            yield array("i", encoding.ids).tobytes()


def _encode_pieces(tokenizer: Tokenizer, pieces: list[str]) -> Iterator[bytes]:
    """Encode like `_encode_texts`, with a fast path for single words that need no more splitting.

    For short inputs, the library's per-text overhead exceeds the cost of the BPE merges. Words are
    therefore joined with NUL separators and passed to the model in batches.
    """
    word_tokenizer = Tokenizer(tokenizer.model)
    word_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    word_mask = [piece.removeprefix(" ").isalpha() for piece in pieces]
    joined_words = [
        "\0".join([*batch, ""])
        for batch in batched(compress(pieces, word_mask), _TEXTS_PER_CALL)
    ]
    ids = np.frombuffer(b"".join(_encode_texts(word_tokenizer, joined_words)), np.int32)
    nul_indices = np.flatnonzero(ids == tokenizer.token_to_id(_NUL_SYMBOL))
    offsets = 4 * np.append(0, nul_indices - np.arange(len(nul_indices)))
    encoded_words = Block(np.delete(ids, nul_indices).tobytes(), offsets).texts()
    encoded_others = _encode_texts(
        tokenizer, [piece for piece, is_word in zip(pieces, word_mask) if not is_word]
    )
    return (next(encoded_words if is_word else encoded_others) for is_word in word_mask)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: Path | str,
    end_id: int,
    frame_tokens: int = 16_384,
    file_tokens: int = 1 << 27,
) -> None:
    """Tokenize each document in full, append `end_id`, and write the ids in ascending doc_id order.

    A null or empty text produces only `end_id`. No rows are dropped: null doc_ids sort first, and
    duplicate doc_ids are ordered by text hash. The writer rolls over to a new file after the block
    that reaches `file_tokens`. The catalog lists doc_id, file and n_tokens. A task needs about 50
    bytes of memory per byte of its longest text, and more if that text has no spaces.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_bytes = 2 if max_token_id < 1 << 16 else 4
    uri = create_output_folder(documents.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = make_block_encoder(tokenizer_json)
        blocks = (
            (batch["doc_id"][row_slice], block)
            for batch in batches
            for row_slice, block in iter_blocks(batch["text"])
        )
        for file_index, first_block in enumerate(blocks):
            file_name = task_file_name(file_index, ".tokens.zst")
            with create_file(f"{uri}/{file_name}") as sink:
                writer = TokenWriter(sink, id_bytes, frame_tokens)
                for doc_ids, block in chain([first_block], blocks):
                    ids, offsets = encode(block)
                    lengths = np.diff(offsets) + 1
                    writer.add(doc_ids, np.insert(ids, offsets[1:], end_id), lengths)
                    file_names = pa.repeat(file_name, len(lengths))
                    yield pa.record_batch(
                        {"doc_id": doc_ids, "file": file_names, "n_tokens": lengths}
                    )
                    if writer.n_tokens >= file_tokens:
                        break
                writer.finish()

    texts = documents.select(
        col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    catalog = sorted_texts.mapInArrow(
        write_partition, "doc_id long, file string, n_tokens long"
    )
    append_parquet(catalog, f"{folder}/{CATALOG}")


def read_token_files(
    spark: SparkSession,
    folder: str,
    requested_docs: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read doc_id, start and ids for all documents, or only the doc_ids in `requested_docs`.

    `start` is the document's token offset across the whole folder. Only files and frames that
    contain a requested document are read. A frame checksum mismatch fails the job. The ids are an
    array or, if `packed`, a binary value of little-endian 32-bit integers.
    """
    catalog = read_catalog(spark, folder)
    file_sizes = materialize(
        catalog.groupBy("file").agg(F.sum("n_tokens").alias("size")), "file-sizes"
    )
    files = running_total(file_sizes, ["file"], "size", "end").selectExpr(
        "file", "end - size AS start"
    )
    if requested_docs is not None:
        matched_docs = catalog.join(
            requested_docs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        doc_ids_by_file = matched_docs.groupBy("file").agg(
            collect_set("doc_id").alias("doc_ids")
        )
        files = files.join(doc_ids_by_file, "file").repartition(
            get_shuffle_partitions(spark)
        )
    read_partition = partial(
        _read_files, uri=get_qualified_uri(spark, folder), packed=packed
    )
    ids_type = "binary" if packed else "array<int>"
    return files.mapInArrow(read_partition, f"doc_id long, start long, ids {ids_type}")


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        try:
            with open_file(f"{uri}/{row['file']}") as source:
                reader = TokenReader(source)
                yield from _read_documents(
                    reader, row["start"], row.get("doc_ids"), packed
                )
        except CorruptFileError as error:
            raise CorruptFileError(f"{row['file']}: {error}") from error


def _read_documents(
    reader: TokenReader, file_start: int, doc_ids: list[int] | None, packed: bool
) -> Iterator[pa.RecordBatch]:
    documents = reader.documents
    indices = np.arange(len(documents))
    if doc_ids is not None:
        indices = indices[
            np.isin(documents["doc_id"], doc_ids) & ~documents["id_is_null"]
        ]
    for row_slice in bounded_slices(documents["n_tokens"][indices], _TOKENS_PER_BATCH):
        batch_indices = indices[row_slice]
        ids = np.concatenate([reader.ids(index) for index in batch_indices]).astype(
            "<i4"
        )
        offsets = lengths_to_offsets(documents["n_tokens"][batch_indices])
        ids_per_doc = (
            binary_array(ids, 4 * offsets)
            if packed
            else pa.ListArray.from_arrays(offsets, ids)
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"][batch_indices],
                    mask=documents["id_is_null"][batch_indices],
                ),
                "start": file_start + reader.starts[batch_indices],
                "ids": ids_per_doc.cast(pa.binary()) if packed else ids_per_doc,
            }
        )
