import math
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from cabtrace.llm import language, queries
from cabtrace.llm.blocks import Block
from tests.helpers import collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, evaluate_column, documents


@pytest.fixture(scope="module")
def examples(small_dir) -> list[tuple[str, str]]:
    table = pq.read_table(f"{small_dir}/documents.parquet")
    return list(
        dict.fromkeys(zip(table["text"].to_pylist(), table["lang"].to_pylist()))
    )


@pytest.fixture(scope="module")
def model(examples) -> language.LanguageModel:
    return language.fit_on_texts(examples[:500], language.TrainingConfig())


def test_accuracy_on_unseen_documents(examples, model):
    texts, labels = zip(*examples[500:])
    predictions, _, accepted = model.predict(Block.of(texts))
    assert np.mean(predictions == labels) > 0.99 and accepted.mean() > 0.98


def test_single_word_scores_are_calibrated_and_low_confidence_is_rejected(
    examples, model
):
    words, labels = zip(
        *((w, lang) for text, lang in examples[500:] for w in text.split()[20:40])
    )
    predictions, scores, accepted = model.predict(Block.of(words))
    correct = predictions == labels
    assert scores.mean() == pytest.approx(correct.mean(), abs=0.03)
    assert (
        correct[accepted].mean() > 0.93
        and correct[(scores > 0) & (scores < 0.7)].mean() < 0.75
    )


def reference_predict_language(
    model: language.LanguageModel, text: str
) -> tuple[str, float]:
    embeddings = []
    for word in re.findall(r"[A-Za-z\x80-\U0010ffff]+", text):
        padded_word = f"<{''.join(character.lower()[0] for character in word)}>"
        for start in range(len(padded_word)):
            ngram_hash = 0
            for character in padded_word[start : start + 4]:
                ngram_hash = (
                    (ngram_hash ^ ngram_hash >> 15 ^ ord(character))
                    * 0x9E3779B1
                    % 2**32
                )
                embeddings.append(
                    model.embeddings[(ngram_hash >> 32 - model.hash_bits) + 1].tolist()
                )
    mean = [sum(column) / len(embeddings) for column in zip(*embeddings)]
    scale = model.calibration.scale * len(embeddings) ** model.calibration.growth
    logits = [scale * math.sumprod(mean, column) for column in model.output.T.tolist()]
    score = 1 / sum(math.exp(logit - max(logits)) for logit in logits)
    return model.languages[logits.index(max(logits))], score


@pytest.mark.parametrize("slice_bytes", [1 << 20, 23])
def test_predictions_match_reference_regardless_of_slice_size(
    examples, model, monkeypatch, slice_bytes
):
    monkeypatch.setattr(language, "_SLICE_BYTES", slice_bytes)
    texts = [
        *(text[: 2 + n] for n, (text, _) in enumerate(examples[500:560])),
        *EDGE_CASE_TEXTS[3:],
    ]
    texts = [text for text in [*texts, "😀é中a" * 40] if any(map(str.isalpha, text))]
    expected_langs, expected_scores = zip(
        *(reference_predict_language(model, text) for text in texts)
    )
    predictions, scores, _ = model.predict(Block.of(texts))
    assert tuple(predictions) == expected_langs and scores == pytest.approx(
        expected_scores, abs=1e-4
    )


def test_unseen_script_gets_known_label_but_is_rejected(model):
    predictions, _, accepted = model.predict(
        Block.of(["Это написано совсем другими буквами. " * 50])
    )
    assert predictions[0] in model.languages and not accepted[0]


def test_higher_min_precision_rejects_more_predictions(examples):
    words = Block.of(
        [word for text, _ in examples[500:600] for word in text.split()[:20]]
    )
    configs = (
        language.TrainingConfig(steps=1_500, min_precision=precision)
        for precision in (0.5, 0.995)
    )
    lenient, strict = (
        language.fit_on_texts(examples[:200], config).predict(words)[2]
        for config in configs
    )
    assert strict.sum() < 0.95 * lenient.sum() and not (strict & ~lenient).any()


@pytest.mark.side_by_side
def test_handles_edge_cases_and_scores_long_text_without_truncation(
    spark, examples, model
):
    text_by_lang = {
        lang: text for text, lang in examples if len(text) > 1_000 and text[1].islower()
    }
    texts = [
        *EDGE_CASE_TEXTS,
        "€ 12 ½",
        text_by_lang["en"][:1_000] * 1_000 + text_by_lang["de"][:1_000] * 4_000,
    ]
    predictions = evaluate_column(spark, language.detect_language("text", model), texts)
    for text, prediction in zip(texts, predictions):
        if any(map(str.isalpha, text or "")):
            assert (
                prediction["language"] in text_by_lang
                and 0.25 <= prediction["score"] <= 1
            )
        else:
            assert prediction == {"language": "und", "score": 0, "accepted": False}
    assert predictions[-1]["language"] == "de"
    assert (
        evaluate_column(spark, language.detect_language("text", model), [None])[0][
            "language"
        ]
        == "und"
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(("lang", "expected"), [(None, "und"), ("xx", "xx")])
def test_trains_with_zero_or_one_language(spark, lang, expected):
    docs_df = documents(spark, [(1, "abc"), (1, "abc"), (None, None)])
    docs_df = docs_df.withColumn("lang", lit(lang).cast("string"))
    fitted_model = language.fit_language_model(
        docs_df, language.TrainingConfig(steps=10)
    )
    assert evaluate_column(
        spark, language.detect_language("text", fitted_model)["language"], ["text"]
    ) == [expected]
    assert (
        evaluate_column(spark, language.detect_language("text", fitted_model), []) == []
    )


@pytest.mark.side_by_side
def test_report_does_not_train_on_held_out_labels(spark, tiny_dir, tmp_path):
    docs_pdf = (
        pq.read_table(f"{tiny_dir}/documents.parquet").to_pandas().sort_values("doc_id")
    )
    held_out = docs_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    docs_pdf.assign(lang=docs_pdf.lang.mask(held_out, "wrong")).to_parquet(
        tmp_path / "documents.parquet"
    )
    rows = sorted(collect_rows(queries.language_report(spark, str(tmp_path))))
    assert [row[1] for row in rows] == held_out.tolist()
    assert (docs_pdf.lang == [row[2] for row in rows])[held_out].mean() > 0.95
