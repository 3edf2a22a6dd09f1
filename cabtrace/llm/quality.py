"""Document quality filtering based on length, repetition and content ratio thresholds.

A conditional random field (CRF) labels each line as content or boilerplate. It uses structural
rather than lexical features, so one model works for all languages. Lines are decoded jointly, so a
short line within prose can remain content and a normal-looking line in a menu can be boilerplate.
"""

import string
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrace.llm.blocks import (
    NOT_SPACE,
    WHITE_SPACE,
    Block,
    Runs,
    negated_byte_class,
    lengths_to_offsets,
    byte_class,
    offsets_to_parent_indices,
    map_text_blocks,
    sums,
)
from cabtrace.llm.corpus import sample_training_examples
from cabtrace.llm.crf import LinearChainCRF, fit_crf
from cabtrace.operators.skew import size_aware_join
from cabtrace.sources.scratch import materialize

SYMBOLS = b"#*$%&|<>"

_NOT_NEWLINE = negated_byte_class(b"\n")
_CHARACTER_START = negated_byte_class([*WHITE_SPACE, *range(0x80, 0xC0)])
_SYMBOL = byte_class(SYMBOLS)
_OTHER_CLASSES = [
    byte_class(string.ascii_uppercase.encode()),
    byte_class(string.digits.encode()),
    byte_class(set(string.punctuation.encode()) - set(SYMBOLS + b".,'\"")),
]

# Short, frequent lines in high-quality training texts are treated as headers or footers.
_TEMPLATE_MAX_WORDS = 15
_TEMPLATE_MIN_TEXTS = 3
_TEMPLATE_MIN_SHARE = 0.01

_REPORT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"""


class QualityThresholds(NamedTuple):
    """Thresholds a text must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


class LineStats(NamedTuple):
    """Statistics for each non-blank line in a block. The lines of text `i` start at `bounds[i]`."""

    bounds: np.ndarray
    ids: np.ndarray
    numbers: np.ndarray
    words: np.ndarray
    chars: np.ndarray
    symbols: np.ndarray
    repeat_words: np.ndarray
    is_duplicate: np.ndarray
    features: np.ndarray


def assess_quality(
    text: Column | str,
    model: LinearChainCRF,
    limits: QualityThresholds = QualityThresholds(),
) -> Column:
    """Return a struct of quality metrics and the filter result. Words split on ASCII whitespace.

    - n_words, word_chars: number of words and total code points in those words.
    - n_symbols: number of characters that are in `SYMBOLS`.
    - n_dup_lines: number of non-blank lines that duplicate an earlier line.
    - n_repeat_words: number of words covered by a repeated trigram.
    - base_failed: whether the text has too few words or too much repetition.
    - content_share: fraction of word_chars on content lines.
    - boilerplate_lines: zero-based line numbers of the boilerplate lines.
    - kept: whether base_failed is false and content_share meets the threshold.

    Null or blank texts have all-zero metrics and are not kept. Each task needs about 20 bytes of
    memory per byte of its longest text.
    """
    return map_text_blocks(
        text, partial(_assess_block, model=model, limits=limits), _REPORT_SCHEMA
    )


def filter_by_quality(
    documents: DataFrame,
    model: LinearChainCRF,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass `assess_quality`, unchanged. Runs per row, with no shuffle."""
    return documents.where(assess_quality("text", model, limits)["kept"])


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 2_000,
    max_bytes: int = 16 << 20,
) -> LinearChainCRF:
    """Fit the line classifier on a sample of documents with a `quality` label of 0 or 1.

    The sample is capped by `max_documents` and `max_bytes`. Conflicting labels resolve to the
    minimum. With no labels, the model classifies every line as content.
    """
    doc_labels = labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("label"))
    texts = documents.select("doc_id", "text")
    examples = size_aware_join(
        texts, materialize(doc_labels, "quality-labels"), ["doc_id"]
    )
    return fit_on_texts(sample_training_examples(examples, max_documents, max_bytes))


def fit_on_texts(examples: Sequence[tuple[str, bool]]) -> LinearChainCRF:
    """Fit the line classifier on (text, is_good) pairs.

    All lines of low-quality texts, and short lines shared by many texts, are labeled boilerplate.
    Texts are concatenated so the model learns transitions between content and boilerplate.
    """
    lines = compute_line_features(Block.of([text for text, _ in examples]))
    is_good = np.array([label for _, label in examples], bool)[
        offsets_to_parent_indices(lines.bounds)
    ]
    doc_freq = np.bincount(lines.ids, ~lines.is_duplicate)[lines.ids]
    is_frequent = doc_freq >= max(
        _TEMPLATE_MIN_TEXTS, _TEMPLATE_MIN_SHARE * len(examples)
    )
    return fit_crf(
        lines.features, ~is_good | is_frequent & (lines.words <= _TEMPLATE_MAX_WORDS)
    )


def compute_line_features(block: Block) -> LineStats:
    words = block.runs(NOT_SPACE)
    all_lines = block.runs(_NOT_NEWLINE)
    first_words = np.searchsorted(words.byte_starts, all_lines.byte_starts)
    has_word = np.diff(first_words, append=len(words.ids)) > 0
    ids = all_lines.ids[has_word]
    starts = all_lines.byte_starts[has_word]
    word_bounds = np.append(first_words[has_word], len(words.ids))
    byte_bounds = np.append(starts, len(block.data))
    bounds = np.searchsorted(starts, block.bounds)
    text_indices = offsets_to_parent_indices(bounds)
    line_indices = np.arange(len(ids))

    newlines = np.flatnonzero(~block.mask(_NOT_NEWLINE))
    line_numbers = (
        np.searchsorted(newlines, starts)
        - np.searchsorted(newlines, block.bounds)[text_indices]
    )
    n_words = np.diff(word_bounds)
    repeats = sums(_in_repeated_trigram(words), word_bounds)
    is_duplicate = pd.Index(text_indices * len(all_lines.vocabulary) + ids).duplicated()
    chars, symbols, *other_counts = (
        sums(block.mask(char_class), byte_bounds)
        for char_class in (_CHARACTER_START, _SYMBOL, *_OTHER_CLASSES)
    )
    is_short = n_words <= _TEMPLATE_MAX_WORDS
    # Smooth the ratios so a single character does not dominate a short line.
    features = [
        np.ones(len(ids)),
        *(count / (chars + 20) for count in other_counts),
        *(np.minimum(count / (n_words + 3), 1) for count in (symbols, repeats)),
        is_duplicate,
        is_short,
        is_short & (line_indices == bounds[text_indices]),
        is_short & (line_indices == bounds[text_indices + 1] - 1),
    ]
    counts = (n_words, chars, symbols, repeats, is_duplicate)
    return LineStats(bounds, ids, line_numbers, *counts, np.column_stack(features))


def _in_repeated_trigram(words: Runs) -> np.ndarray:
    """Return a mask of the words covered by a trigram that repeats within the same text."""
    text_indices = offsets_to_parent_indices(words.bounds)
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    codes = text_indices[starts] * vocab_size + words.ids[starts]
    for offset in (1, 2):
        codes = pd.factorize(codes * vocab_size + words.ids[starts + offset])[0]
        is_repeated = np.bincount(codes)[codes] > 1
        starts = starts[is_repeated]
        codes = codes[is_repeated]
    word_mask = np.zeros(len(text_indices), bool)
    word_mask[starts[:, None] + np.arange(3)] = True
    return word_mask


def _assess_block(
    block: Block, model: LinearChainCRF, limits: QualityThresholds
) -> list:
    lines = compute_line_features(block)
    is_boilerplate = model.viterbi(lines.features, lines.bounds)
    sum_per_text = partial(sums, bounds=lines.bounds)
    words, chars, repeats = map(
        sum_per_text, (lines.words, lines.chars, lines.repeat_words)
    )
    base_failed = (words < limits.min_words) | (
        100 * repeats > limits.max_repeat_percent * words
    )
    content_share = sum_per_text(lines.chars * ~is_boilerplate) / np.maximum(chars, 1)
    boilerplate_offsets = lengths_to_offsets(sum_per_text(is_boilerplate))
    return [
        words,
        chars,
        sum_per_text(lines.symbols),
        sum_per_text(lines.is_duplicate),
        repeats,
        base_failed,
        ~base_failed & (content_share >= limits.min_content_share),
        content_share,
        pa.ListArray.from_arrays(boilerplate_offsets, lines.numbers[is_boilerplate]),
    ]
