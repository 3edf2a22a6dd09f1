import random
import re
from collections import Counter

import pytest

from cabtrace.llm import queries, sql
from cabtrace.llm.decontamination import measure_contamination, drop_contaminated
from cabtrace.llm.phrase_index import build_index, find_matches
from cabtrace.sources.tables import create_small_df
from tests.helpers import assert_matches_sql, assert_rows_equal, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
    session_without_broadcasts,
)

pytestmark = pytest.mark.side_by_side


def make_benchmark_df(spark, items: list[tuple]):
    return with_clashing_columns(
        create_small_df(spark, items, "item_id long, text string")
    )


def words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_hits(
    text: str | None, item: str | None, window: int, slop: int
) -> set[int]:
    doc_words = words(text)
    item_words = words(item)
    hit_positions = set()
    size = min(window, len(item_words))
    for phrase in {
        tuple(item_words[pos : pos + size])
        for pos in range(len(item_words) - size + 1)
        if size
    }:
        for start in (pos for pos, word in enumerate(doc_words) if word == phrase[0]):
            matched = 0
            for pos in range(start, min(start + size + slop, len(doc_words))):
                matched += doc_words[pos] == phrase[matched]
                if matched == size:
                    hit_positions.update(range(start, pos + 1))
                    break
    return hit_positions


@pytest.mark.parametrize(("window", "slop"), [(6, 0), (5, 2), (1, 0)])
def test_finds_matches_across_segments_and_query_blocks(spark, tmp_path, window, slop):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 40))) for _ in range(80)]
    items = [" ".join(rng.choices("abcde", k=rng.randint(3, 12))) for _ in range(25)]
    build_index(
        documents(spark, enumerate(texts)), str(tmp_path / "index"), segment_bytes=400
    )
    session = session_without_broadcasts(spark)
    index_df = session.read.parquet(str(tmp_path / "index"))
    item_rows = list(enumerate(items))
    matches_df = find_matches(
        index_df, make_benchmark_df(session, item_rows), window, slop, query_bytes=1_200
    )
    actual = [
        (*row[2:4], pos) for row in collect_rows(matches_df) for pos in range(*row[4:])
    ]
    assert actual and sorted(actual) == [
        (doc_id, item_id, pos)
        for doc_id, text in enumerate(texts)
        for item_id, item in item_rows
        for pos in sorted(brute_force_hits(text, item, window, slop))
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    passage = generate_prose(1, 25)
    items = [
        (1, passage),
        (1, passage),
        (10, passage.upper()),
        (2, "One!"),
        (None, "two, words"),
    ]
    items += [(3, None), (4, "?!"), (5, "中文字符 😀👍🏽"), (6, "la " * 500)]
    tokens = passage.split()
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(tokens[:9]),
        " ".join(tokens[9:18]),
        "-".join(tokens[3:13]),
    ]
    texts.append("la " * 20_000)
    rows = [
        *enumerate([*texts, f"{generate_prose(2, 30_000)} {passage}"]),
        (None, "one"),
        (3, "one"),
    ]
    expected = []
    for doc_id, text in rows:
        hits = {item_id: brute_force_hits(text, item, 10, 0) for item_id, item in items}
        n_hit = len(set().union(*hits.values()))
        item_ids = sorted(
            item_id for item_id, hit in hits.items() if hit and item_id is not None
        )
        expected.append((doc_id, len(words(text)), n_hit, item_ids, n_hit > 0))
    actual_df = measure_contamination(
        build_index(documents(spark, rows)), make_benchmark_df(spark, items)
    )
    assert_rows_equal(actual_df.drop("spans"), expected)


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_or_null_input_has_no_matches(spark, rows, items):
    actual_df = measure_contamination(
        build_index(documents(spark, rows)), make_benchmark_df(spark, items)
    )
    assert_rows_equal(
        actual_df.select("n_hit", "item_ids", "contaminated"),
        [(0, [], False)] * len(rows),
    )


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    contaminated_text = f"{generate_prose(2)} {generate_prose(1, 12)}"
    clean_rows = [(1, generate_prose(2)), (None, None), (2, "x"), (2, "x")]
    docs_df = documents(
        spark, [(1, contaminated_text), (None, contaminated_text), *clean_rows]
    )
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(7, generate_prose(1, 12))])
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in collect_rows(clean_df)) == Counter(clean_rows)


def test_report_matches_sql_on_sample_documents(spark, tiny_dir):
    report_df = queries.contamination_report(spark, tiny_dir)
    assert not report_df.filter("contaminated").isEmpty()
    assert_matches_sql(report_df, sql.CONTAMINATED_WORDS_SQL, tiny_dir)
