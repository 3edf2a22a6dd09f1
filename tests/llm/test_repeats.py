import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cabtrace.llm import queries, sql
from cabtrace.llm.blocks import Block
from cabtrace.llm.repeats import find_repeats, remove_repeats
from cabtrace.llm.windows import Windows
from tests.helpers import assert_matches_sql, assert_rows_equal, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    session_without_broadcasts,
)


def brute_force_remove_repeats(rows: list[tuple], window: int) -> list[tuple]:
    """Return (doc_id, deduplicated text, n_words, n_removed) for each row."""
    word_matches = [
        list(re.finditer(r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]*", t or ""))
        for _, t in rows
    ]
    min_doc_ids, expected = {}, []

    def get_ngrams(words: list[re.Match]) -> list[tuple]:
        tokens = [word[1] for word in words]
        return [tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]

    for (doc_id, _), words in zip(rows, word_matches):
        for ngram in get_ngrams(words) if doc_id is not None else []:
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for (doc_id, text), words in zip(rows, word_matches):
        doc_ngrams = enumerate(get_ngrams(words) if doc_id is not None else [])
        removed_positions = {
            i + n
            for i, ngram in doc_ngrams
            if min_doc_ids[ngram] < doc_id
            for n in range(window)
        }
        if removed_positions:
            remaining_words = (
                word[0] for i, word in enumerate(words) if i not in removed_positions
            )
            text = text[: words[0].start()] + "".join(remaining_words)
        expected.append((doc_id, text, len(words), len(removed_positions)))
    return expected


def assert_matches_brute_force(spark, rows: list[tuple], window: int, **kwargs) -> None:
    result_df = remove_repeats(documents(spark, rows), window, **kwargs)
    assert_rows_equal(
        result_df["doc_id", "text", "n_words", "n_removed"],
        brute_force_remove_repeats(rows, window),
    )


@given(
    texts=st.lists(st.text("ab \n", max_size=40), max_size=5), width=st.integers(1, 7)
)
def test_windows_share_fingerprint_and_anchor_iff_equal(texts, width):
    windows = Windows(Block.of([*texts, ""]), width)
    signatures = {}
    for text_index, start, *signature in zip(
        windows.owner, windows.start, windows.fingerprints(), windows.anchors()
    ):
        assert (
            signatures.setdefault(
                tuple(texts[text_index].split()[start : start + width]), signature
            )
            == signature
        )
    assert len({fingerprint for fingerprint, _ in signatures.values()}) == len(
        signatures
    )


@pytest.mark.side_by_side
def test_reports_every_occurrence_with_first_doc_id(spark):
    rows = [
        (5, "x a b c d y"),
        (3, "a b c d"),
        (9, "b c d z a b c"),
        (7, "p q r p q r"),
    ]
    spans_df = find_repeats(documents(spark, rows), window=3).drop("text_hash")
    assert_rows_equal(
        spans_df, [(3, 0, 4, 3), (5, 1, 5, 3), (9, 0, 3, 3), (9, 4, 7, 3)]
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("window", [1, 4, 9])
def test_overlapping_repeats_across_many_shards_and_tasks(spark, window):
    rng = random.Random(window)
    vocab = ["a", "b", "ab", "é"][: 12 // window + 1]
    rows = [
        (n // 2, " ".join(rng.choices(vocab, k=rng.randrange(40)))) for n in range(40)
    ]
    size_limits = {"shard_bytes": 300, "excerpts_per_task": 8}
    assert_matches_brute_force(
        session_without_broadcasts(spark), rows, window, **size_limits
    )


@pytest.mark.side_by_side
def test_edge_cases_long_duplicates_and_frequent_passage(spark):
    rng = random.Random(1)
    long_text = generate_prose(1, 3_000)
    passage = generate_prose(2, 60)
    edited_words = [
        word if rng.random() > 0.01 else "new" for word in long_text.split()
    ]
    huge_word_text = f"{generate_prose(3, 30)} {'x' * 2_000_000}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2, start=100),
        *[
            (1, long_text),
            (1, long_text),
            (2, long_text),
            (3, "\t ".join(edited_words)),
            (None, long_text),
            (-4, long_text[999:]),
        ],
        *(
            (
                200 + n,
                f"{generate_prose(n + 10, n)} {passage}\n{generate_prose(n + 90, 70 - n)}",
            )
            for n in range(70)
        ),
        *[
            (300, " ".join(passage.split()[:49])),
            (301, passage.upper()),
            (302, f"x{passage}x"),
        ],
        *(
            (400 + n, f"{huge_word_text}{n // 2} {generate_prose(4, 30)}")
            for n in range(3)
        ),
        *[(500, "same " * 20_000), (501, "same " * 50), (502, "same " * 49)],
    ]
    assert_matches_brute_force(spark, rows, 50)


@pytest.mark.side_by_side
def test_preserves_other_columns_and_updates_n_chars(spark):
    input_df = documents(spark, [(1, "a b c"), (2, "é a b  z")]).selectExpr(
        "*", "-1 AS n_chars"
    )
    result_df = remove_repeats(input_df, window=2)
    assert result_df.columns == [*input_df.columns, "n_removed"]
    assert_rows_equal(
        result_df["text", "n_chars", "row"],
        [("a b c", -1, "extra"), ("é z", 3, "extra")],
    )


@pytest.mark.side_by_side
def test_no_documents(spark):
    assert collect_rows(remove_repeats(documents(spark, []))) == []


@pytest.mark.side_by_side
def test_repeat_report_matches_sql_on_sample_documents(spark, small_dir):
    assert_matches_sql(
        queries.repeat_report(spark, small_dir), sql.REPEAT_REMOVAL_SQL, small_dir
    )
