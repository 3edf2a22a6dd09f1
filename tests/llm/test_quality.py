import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from cabtrace.llm import quality, queries
from cabtrace.llm.corpus import read_corpus, sample_training_examples
from cabtrace.llm.crf import LinearChainCRF
from cabtrace.sources.tables import create_small_df
from tests.helpers import collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, evaluate_column, documents, generate_prose

MENU = "\n".join(" | ".join(generate_prose(seed, 12).split()) for seed in range(20, 26))


def base_figures(text: str | None) -> tuple:
    word_re = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_re.findall(text or "")
    lines = list(filter(word_re.search, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def score_all_labellings(
    model: LinearChainCRF, features: np.ndarray
) -> dict[tuple, float]:
    return {
        labels: features @ model.weights @ labels
        + sum(model.transitions[label_pair] for label_pair in pairwise(labels))
        for labels in product((0, 1), repeat=len(features))
    }


def reference_content_share(model: LinearChainCRF, text: str) -> float:
    lines = [line for line in text.split("\n") if line.split()]
    words = text.split()
    trigrams = list(zip(words, words[1:], words[2:]))
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for n in range(3)
    }
    features, char_counts, word_offset = [], [], 0
    for line_index, line in enumerate(lines):
        n_words, n_chars = len(line.split()), len("".join(line.split()))
        char_classes = ["[A-Z]", "[0-9]", r"[!()+\-/:;=?@\[\\\]^_`{}~]"]
        repeated_in_line = repeated_positions.intersection(
            range(word_offset, word_offset + n_words)
        )
        noise_counts = [len(re.findall("[#*$%&|<>]", line)), len(repeated_in_line)]
        is_short = n_words <= 15
        features.append(
            [
                1,
                *(
                    len(re.findall(pattern, line)) / (n_chars + 20)
                    for pattern in char_classes
                ),
            ]
            + [min(count / (n_words + 3), 1) for count in noise_counts]
            + [line in lines[:line_index], is_short, is_short and line_index == 0]
            + [is_short and line_index == len(lines) - 1]
        )
        char_counts.append(n_chars)
        word_offset += n_words
    scores = score_all_labellings(model, np.array(features, float))
    return 1 - np.average(max(scores, key=scores.get), weights=char_counts)


@pytest.fixture(scope="module")
def model(spark, small_dir) -> LinearChainCRF:
    labels_df = read_corpus(spark, small_dir, "labels").filter("doc_id % 2 = 0")
    return quality.fit_line_model(read_corpus(spark, small_dir), labels_df)


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(8, 3))
    scores = score_all_labellings(model, features[:7])
    singleton_scores = score_all_labellings(model, features[7:])
    expected_labels = (
        *max(scores, key=scores.get),
        *max(singleton_scores, key=singleton_scores.get),
    )
    assert tuple(model.viterbi(features, np.array([0, 7, 7, 8]))) == expected_labels
    expected_marginals = np.average(
        list(scores), axis=0, weights=np.exp(list(scores.values()))
    )
    assert model.marginals(features[None, :7])[0][0] == pytest.approx(
        expected_marginals
    )


@pytest.mark.side_by_side
def test_base_metrics_on_edge_case_texts(spark, model):
    half_repeated = " ".join(f"w{n}" for n in range(30)) + " a" * 30
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        "a a a a",
        half_repeated,
        f"{half_repeated} a",
        generate_prose(1, 49),
        generate_prose(1, 50),
    ]
    texts.append(generate_prose(2, 700_000))
    reports = evaluate_column(spark, quality.assess_quality("text", model), texts)
    assert [tuple(report.values())[:6] for report in reports] == list(
        map(base_figures, texts)
    )
    assert [report["kept"] for report in reports[-3:]] == [False, True, True]
    assert not any(report["kept"] and report["base_failed"] for report in reports)


@pytest.mark.side_by_side
def test_filters_by_content_share(spark, model):
    texts = [
        f"{generate_prose(1, 300)}\n\n{MENU}",
        f"{generate_prose(1, 30)}\n{MENU}",
        generate_prose(3).replace(" ", "### "),
    ]
    mostly_prose, mostly_menu, symbols = evaluate_column(
        spark, quality.assess_quality("text", model), texts
    )
    assert (mostly_prose["kept"], mostly_prose["boilerplate_lines"]) == (
        True,
        list(range(11, 17)),
    )
    assert (mostly_menu["base_failed"], mostly_menu["kept"]) == (False, False)
    assert (symbols["base_failed"], symbols["content_share"]) == (False, 0)


@pytest.mark.side_by_side
def test_assessment_matches_reference_implementation(spark, model):
    rng, lines = random.Random(1), [
        *generate_prose(1, 150).split("\n"),
        *MENU.split("\n"),
    ]
    lines += [
        "",
        "HOME (2024) - Log in!",
        "#### $$$ 100%",
        "é a b é a b é a b",
        "Short one.",
    ]
    texts = [
        "\n".join([*rng.choices(lines, k=rng.randint(1, 8)), "End."]) for _ in range(80)
    ]
    reports = evaluate_column(spark, quality.assess_quality("text", model), texts)
    expected_shares = [reference_content_share(model, text) for text in texts]
    expected_kept = [
        share >= 0.5 and not base_figures(text)[-1]
        for text, share in zip(texts, expected_shares)
    ]
    assert [report["content_share"] for report in reports] == pytest.approx(
        expected_shares
    )
    assert [report["kept"] for report in reports] == expected_kept and 10 < sum(
        expected_kept
    ) < 70


@pytest.mark.side_by_side
def test_accuracy_on_holdout_set(spark, small_dir, model):
    holdout_labels_df = read_corpus(spark, small_dir, "labels").filter("doc_id % 2 = 1")
    holdout_df = read_corpus(spark, small_dir).join(holdout_labels_df, "doc_id")
    holdout_df = holdout_df.select(
        "quality", quality.assess_quality("text", model).alias("report")
    )
    base_passed_df = holdout_df.filter("NOT report.base_failed")
    counts = Counter(collect_rows(base_passed_df.select("quality", "report.kept")))
    assert counts[1, False] == 0 and counts[1, True] > 100
    assert counts[0, True] <= 0.1 * counts[0, False]


@pytest.mark.side_by_side
def test_only_base_thresholds_apply_without_usable_labels(spark):
    docs_df = documents(
        spark, [(1, MENU), (None, generate_prose(1)), (3, None), (1, MENU)]
    )
    labels_df = create_small_df(
        spark, [(1, None), (None, 0), (3, 0)], "doc_id long, quality int"
    )
    neutral_model = quality.fit_line_model(docs_df, labels_df)
    filtered_df = quality.filter_by_quality(docs_df, neutral_model)
    assert filtered_df.columns == docs_df.columns
    assert Counter(collect_rows(filtered_df.select("doc_id"))) == {(1,): 2, (None,): 1}
    assert quality.filter_by_quality(documents(spark, []), neutral_model).isEmpty()


@pytest.mark.side_by_side
def test_training_sample_is_bounded_and_keeps_rare_labels(spark):
    examples_df = spark.range(3_000).selectExpr(
        "id AS doc_id", "lpad(id, 10) AS text", "id < 20 AS label"
    )
    sample = sample_training_examples(examples_df, max_rows=100, max_bytes=10_000)
    assert 50 < len(sample) <= 100 and sum(label for _, label in sample) == 20
    assert sample_training_examples(examples_df.repartition(3), 100, 10_000) == sample
    assert (
        10
        < len(sample_training_examples(examples_df, max_rows=100, max_bytes=300))
        <= 30
    )


@pytest.mark.side_by_side
def test_quality_report_on_sample_documents(spark, tiny_dir):
    input_rows = pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    actual = {
        row[0]: row[1:7]
        for row in collect_rows(queries.quality_report(spark, tiny_dir))
    }
    assert actual == {row["doc_id"]: base_figures(row["text"]) for row in input_rows}
