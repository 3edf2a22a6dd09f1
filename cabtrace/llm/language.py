"""Language identification from the mean embedding of a text's hashed character n-grams.

The embeddings and a linear softmax classifier are trained jointly with SGD (Joulin et al., "Bag of
Tricks for Efficient Text Classification", 2017). A holdout set is then used to fit a
length-dependent score calibration and the threshold below which a prediction is rejected.
"""

import string
from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame

from cabtrace.llm.blocks import (
    NON_ASCII,
    Block,
    Runs,
    byte_class,
    offsets_to_parent_indices,
    map_text_blocks,
    concat_ranges,
    sums,
)
from cabtrace.llm.corpus import sample_training_examples

UNDETERMINED = "und"

_WORD_BYTE_CLASS = byte_class(string.ascii_letters.encode() + NON_ASCII)
_LETTER = regex.compile(r"\p{L}")
_CHARACTER_START = regex.compile(rb"(?![\x80-\xbf])")
_MAX_NGRAM_LENGTH = 4
_SLICE_BYTES = 1 << 20
_MAX_EXCERPT_LENGTH = 128
_MIN_KNOWN_NGRAM_RATIO = 0.5
_HASH_FACTOR = np.uint32(0x9E3779B1)
_CALIBRATION_HOLDOUT_INTERVAL = 5
_CALIBRATION_EXCERPTS = 3_000


class TrainingConfig(NamedTuple):
    """Training sample limits, model size and SGD hyperparameters."""

    max_documents: int = 4_000
    max_bytes: int = 16 << 20
    hash_bits: int = 17
    dimensions: int = 16
    steps: int = 20_000
    learning_rate: float = 2.0
    min_precision: float = 0.99
    seed: int = 0


class Subwords(NamedTuple):
    """A block's n-gram hash buckets: one row per character of each distinct word, one column per n.

    The rows of word `i` start at `bounds[i]`. Bucket 0 marks an n-gram that overruns its word.
    """

    words: Runs
    buckets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, block: Block, hash_bits: int) -> "Subwords":
        words = block.runs(_WORD_BYTE_CLASS)
        lowercased = pc.utf8_lower(words.vocabulary.cast(pa.string()))
        delimited = Block.of(
            pc.binary_join_element_wise("<", lowercased, ">", "")
        ).data.decode()
        code_points = np.frombuffer(delimited.encode("utf-32-le"), np.uint32)
        bounds = np.append(np.flatnonzero(code_points == ord("<")), len(code_points))
        chars_left = bounds[offsets_to_parent_indices(bounds) + 1] - np.arange(
            len(code_points)
        )
        hashes, columns = np.zeros_like(code_points), []
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = (
                hashes ^ hashes >> 15 ^ np.roll(code_points, -offset)
            ) * _HASH_FACTOR
            columns.append(((hashes >> 32 - hash_bits) + 1) * (offset < chars_left))
        return cls(words, np.column_stack(columns), bounds)

    def totals(self, table: np.ndarray) -> np.ndarray:
        """Look up each n-gram's row in `table` and sum the rows per text."""
        by_character = sum(table.take(column, axis=0) for column in self.buckets.T)
        by_word = sums(by_character, self.bounds, float)
        by_text = [
            sums(column[self.words.ids], self.words.bounds, float)
            for column in by_word.T
        ]
        return np.column_stack(by_text)

    def excerpts(
        self, texts: np.ndarray, rng: np.random.Generator
    ) -> Iterator[np.ndarray]:
        """Yield the buckets of a random word span from each of `texts`, favouring short spans."""
        word_counts = np.diff(self.words.bounds)[texts]
        lengths = np.minimum(
            word_counts, _MAX_EXCERPT_LENGTH ** rng.random(len(texts))
        ).astype(int)
        starts = self.words.bounds[texts] + rng.integers(word_counts - lengths + 1)
        word_lengths = np.diff(self.bounds)
        for start, length in zip(starts, lengths):
            word_ids = self.words.ids[start : start + length]
            buckets = self.buckets[
                concat_ranges(self.bounds[word_ids], word_lengths[word_ids])
            ]
            yield buckets[buckets > 0]


class Calibration(NamedTuple):
    """Scales logits by `scale * n_grams ** growth`, since longer texts give stronger evidence."""

    scale: float = 1.0
    growth: float = 0.0
    min_score: float = 0.0

    def probabilities(self, logits: np.ndarray, n_grams: np.ndarray) -> np.ndarray:
        return _softmax(logits * self.scale * n_grams[:, None] ** self.growth)


class LanguageModel(NamedTuple):
    """A trained language classifier. Its size depends on `TrainingConfig`, not on corpus size."""

    languages: np.ndarray
    hash_bits: int
    embeddings: np.ndarray
    output: np.ndarray
    calibration: Calibration

    def predict(self, block: Block) -> list[np.ndarray]:
        is_ngram = np.arange(len(self.embeddings)) > 0
        table = np.column_stack(
            [self.embeddings, self.embeddings.any(axis=1), is_ngram]
        )
        totals, has_letter = 0, False
        for sign, chunk in _iter_signed_slices(block):
            totals = totals + sign * Subwords.of(chunk, self.hash_bits).totals(table)
            has_letter |= np.array(
                [bool(_LETTER.search(text.decode())) for text in chunk.texts()]
            )
        means = totals[:, :-1] / np.maximum(totals[:, -1:], 1)
        n_grams = totals[:, -1]
        probs = self.calibration.probabilities(means[:, :-1] @ self.output, n_grams)
        languages = np.where(
            has_letter, self.languages[probs.argmax(axis=1)], UNDETERMINED
        )
        detected = languages != UNDETERMINED
        scores = probs.max(axis=1) * detected
        has_coverage = means[:, -1] >= _MIN_KNOWN_NGRAM_RATIO
        return [
            languages,
            scores,
            detected & has_coverage & (scores >= self.calibration.min_score),
        ]


def detect_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of the text's most likely `language`, its probability `score` and `accepted`.

    A prediction is rejected if its score is below the calibrated threshold, or if most of the
    text's n-grams were unseen in training, e.g. for a different script. Null texts and texts with
    no letters get "und" with score 0 and are also rejected. The whole text is scored; long texts
    are aggregated slice by slice, so a task needs about 150 MB plus a few copies of the text.
    """
    return map_text_blocks(
        text, model.predict, "language string, score double, accepted boolean"
    )


def fit_language_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on a bounded sample of the labelled (doc_id, text, lang) rows.

    doc_id is only used for sampling. With no labelled rows, the model always predicts "und".
    """
    examples = documents.selectExpr("doc_id", "text", "lang AS label")
    sample = sample_training_examples(examples, config.max_documents, config.max_bytes)
    return fit_on_texts(sample, config)


def fit_on_texts(
    examples: Sequence[tuple[str, str]], config: TrainingConfig
) -> LanguageModel:
    """Train a model on (text, language) pairs."""
    examples = [example for example in examples if _LETTER.search(example[0])]
    examples = sorted(examples, key=lambda example: example[1]) or [
        (UNDETERMINED, UNDETERMINED)
    ]
    languages, labels = np.unique(
        [language for _, language in examples], return_inverse=True
    )
    subwords = Subwords.of(Block.of([text for text, _ in examples]), config.hash_bits)
    index_in_language = np.arange(len(labels)) - np.searchsorted(labels, labels)
    is_holdout = (index_in_language + 1) % _CALIBRATION_HOLDOUT_INTERVAL == 0
    rng = np.random.default_rng(config.seed)

    embeddings = np.zeros((2**config.hash_bits + 1, config.dimensions), np.float32)
    output = rng.normal(0, 1, (config.dimensions, len(languages))).astype(np.float32)
    text_ids = rng.choice(np.flatnonzero(~is_holdout), config.steps)
    lr_schedule = np.linspace(
        config.learning_rate, 0, config.steps, endpoint=False, dtype=np.float32
    )
    for buckets, label, lr in zip(
        subwords.excerpts(text_ids, rng), labels[text_ids], lr_schedule
    ):
        _sgd_step(embeddings, output, buckets, label, lr)

    calibration = Calibration()
    if is_holdout.any():
        text_ids = rng.choice(np.flatnonzero(is_holdout), _CALIBRATION_EXCERPTS)
        excerpts = list(subwords.excerpts(text_ids, rng))
        logits = (
            np.array([embeddings[buckets].mean(axis=0) for buckets in excerpts])
            @ output
        )
        n_grams = np.array(list(map(len, excerpts)))
        calibration = _calibrate(
            logits, n_grams, labels[text_ids], config.min_precision
        )
    # With fewer languages than dimensions, QR shrinks the embeddings without changing the logits.
    basis, output = np.linalg.qr(output)
    return LanguageModel(
        languages, config.hash_bits, embeddings @ basis, output, calibration
    )


def _iter_signed_slices(block: Block) -> Iterator[tuple[int, Block]]:
    """Yield (sign, slice) pairs whose signed n-gram counts sum exactly to those of `block`.

    Slices overlap by more than one n-gram. Subtracting the overlaps also cancels the spurious word
    boundary markers added when a slice splits a word.
    """

    def next_char_boundary(offset: int) -> int:
        return _CHARACTER_START.search(block.data, offset).start()

    def slice_block(start: int, end: int) -> Block:
        return Block(block.data[start:end], np.clip(block.bounds, start, end) - start)

    start = 0
    for split in range(_SLICE_BYTES, len(block.data), _SLICE_BYTES):
        overlap = next_char_boundary(split), next_char_boundary(
            split + 4 * _MAX_NGRAM_LENGTH
        )
        yield 1, slice_block(start, overlap[1])
        yield -1, slice_block(*overlap)
        start = overlap[0]
    yield 1, slice_block(start, len(block.data))


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def _sgd_step(
    embeddings: np.ndarray,
    output: np.ndarray,
    buckets: np.ndarray,
    label: int,
    lr: float,
) -> None:
    """Apply one in-place SGD update for the cross-entropy loss of a single example."""
    rows, counts = np.unique(buckets, return_counts=True)
    frequencies = (counts / len(buckets)).astype(np.float32)
    mean = frequencies @ embeddings[rows]
    error = _softmax(mean @ output)
    error[label] -= 1
    embeddings[rows] -= frequencies[:, None] * (lr * output @ error)
    # Every example updates the output layer, so its step is damped for stability.
    output -= mean[:, None] * (lr * error / (10 + 10 * mean @ mean))


def _calibrate(
    logits: np.ndarray, n_grams: np.ndarray, labels: np.ndarray, min_precision: float
) -> Calibration:
    """Find the scaling that minimises log loss and the lowest threshold meeting `min_precision`."""

    def log_loss(calibration: Calibration) -> float:
        probs = calibration.probabilities(logits, n_grams)[
            np.arange(len(labels)), labels
        ]
        return -np.log(probs + 1e-9).mean()

    grid = product(np.geomspace(0.02, 5, 25), np.linspace(0, 0.75, 4))
    best = min((Calibration(*params) for params in grid), key=log_loss)
    scores = best.probabilities(logits, n_grams).max(axis=1)
    order = np.argsort(-scores)
    precision = np.cumsum((logits.argmax(axis=1) == labels)[order]) / np.arange(
        1, len(order) + 1
    )
    return best._replace(
        min_score=scores[order][precision >= min_precision].min(initial=1.0)
    )
