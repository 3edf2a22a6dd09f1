import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from cabtrace.llm import queries, sql
from cabtrace.llm.best_position import ImpactLists
from cabtrace.llm.ranked_search import build_term_index, search
from cabtrace.sources.tables import create_small_df
from tests.helpers import assert_matches_sql, assert_rows_equal, create_isolated_session
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
    session_without_broadcasts,
)


def make_items_df(spark, items: list[tuple]):
    return with_clashing_columns(
        create_small_df(spark, items, "item_id string, text string")
    )


def count_terms(text: str | None) -> Counter:
    pattern = rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    return Counter(re.findall(pattern, (text or "").encode().lower()))


def brute_force_search(rows: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    corpus = [(doc_id, terms) for doc_id, text in rows if (terms := count_terms(text))]
    n_docs = len(corpus)
    total_terms = sum(terms.total() for _, terms in corpus)
    doc_freq = Counter(term for _, terms in corpus for term in terms)

    def bm25_score(query: Counter, terms: Counter) -> int:
        length_norm = 75 + 25 * terms.total() * n_docs // total_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * terms[term] // (1000 * terms[term] + 12 * length_norm))
            for term in query.elements()
        )

    queries_by_item = defaultdict(Counter)
    expected = []
    for item_id, text in set(items):
        queries_by_item[item_id] += count_terms(text)
    for item_id, query in queries_by_item.items():
        ranked = sorted(
            (-bm25_score(query, t), doc_id is None, doc_id or 0) for doc_id, t in corpus
        )
        expected += [
            (item_id, rank, None if is_null_id else doc_id, -neg_score)
            for rank, (neg_score, is_null_id, doc_id) in enumerate(ranked[:k], start=1)
            if neg_score
        ]
    return expected


def make_impact_lists(impacts: np.ndarray) -> ImpactLists:
    docs, terms = np.nonzero(impacts)
    return ImpactLists(terms, docs, impacts[docs, terms], impacts.shape[1])


@given(
    impacts=arrays(np.int64, (60, 4), elements=st.integers(0, 4)), k=st.integers(1, 70)
)
def test_top_k_matches_exhaustive_scoring(impacts, k):
    terms = np.array([0, 1, 3])
    weights = np.array([2, 1, 1])
    scores = impacts[:, terms] @ weights
    expected = [doc for doc in np.argsort(-scores, kind="stable")[:k] if scores[doc]]
    result = make_impact_lists(impacts).top(terms, weights, k)
    assert (list(result.docs), list(result.scores)) == (
        expected,
        list(scores[expected]),
    )


@given(
    impacts=arrays(np.int64, (60, 3), elements=st.integers(0, 4)),
    floor=st.integers(1, 13),
)
def test_score_floor_excludes_only_lower_scores(impacts, floor):
    scores = impacts.sum(axis=1)
    expected = [
        doc for doc in np.argsort(-scores, kind="stable")[:9] if scores[doc] >= floor
    ]
    assert (
        list(
            make_impact_lists(impacts).top(np.arange(3), np.ones(3, int), 9, floor).docs
        )
        == expected
    )


def test_score_floor_from_other_shards_terminates_search_earlier():
    impacts = np.random.default_rng(1).integers(1, 1_000, (200_000, 3))
    floor = np.sort(impacts.sum(axis=1))[-20]
    query = (np.arange(3), np.ones(3, int), 20)
    shard = make_impact_lists(impacts[:2_000])
    assert 2 * shard.top(*query, floor).scored < shard.top(*query).scored


def test_query_with_thousands_of_terms_uses_bounded_memory():
    size, rng = 5_000, np.random.default_rng(2)
    docs, terms = np.divmod(rng.choice(size * size, 50_000, replace=False), size)
    impacts = rng.integers(1, 1_000, len(docs))
    impact_lists = ImpactLists(terms, docs, impacts, size)
    tracemalloc.start()
    result = impact_lists.top(np.arange(size), np.ones(size, int), k=20)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert list(result.docs) == list(
        np.argsort(-np.bincount(docs, impacts), kind="stable")[:20]
    )
    assert peak_bytes < 20 << 20


def test_best_position_threshold_terminates_before_sorted_access_threshold():
    # Sorted access reads four entries per list, giving a threshold of 97 + 97, above the top score.
    # Random access covers the next four entries of both lists, lowering the threshold to 7 + 7.
    top_impacts = [[100 - n, 10 - n] for n in range(4)]
    impacts = np.array([*top_impacts, *np.fliplr(top_impacts), *[[1, 1]] * 100])
    result = make_impact_lists(impacts).top(np.array([0, 1]), np.array([1, 1]), k=2)
    assert (list(result.docs), result.scored) == ([0, 4], 8)


def test_tie_with_threshold_does_not_terminate_search():
    impacts = np.full((5_000, 1), 7)
    assert list(
        make_impact_lists(impacts).top(np.array([0]), np.array([1]), k=3).docs
    ) == [0, 1, 2]


@pytest.mark.side_by_side
@pytest.mark.parametrize("small_blocks", [False, True])
def test_ranking_matches_brute_force_on_edge_cases_and_ties(
    spark, tmp_path, small_blocks
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(n % 60, 5 + n % 40) for n in range(200)),
        "ba " * 400_000,
    ]
    doc_ids = random.Random(3).sample(range(-500, 500), len(texts))
    rows = [*zip(doc_ids, texts), *[(None, "two words"), (600, "Two WORDS")] * 2]
    items = [
        (str(n), text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "ba ba ke", "unknown"])
    ]
    items += [
        (None, generate_prose(1, 9)),
        ("twice", "one"),
        ("twice", "one"),
        ("twice", generate_prose(2, 300)),
    ]
    session = session_without_broadcasts(spark) if small_blocks else spark
    if small_blocks:
        build_term_index(
            documents(session, rows), str(tmp_path / "index"), segment_bytes=2_000
        )
        index_df = session.read.parquet(str(tmp_path / "index"))
        result_df = search(
            index_df,
            make_items_df(session, items),
            5,
            query_bytes=2_000,
            shard_postings=300,
        )
    else:
        result_df = search(
            build_term_index(documents(session, rows)), make_items_df(session, items), 5
        )
    assert_rows_equal(result_df, brute_force_search(rows, items, 5))


@pytest.mark.side_by_side
def test_breaks_ties_by_doc_id_across_shards_in_one_task(spark):
    conf = {
        "spark.sql.shuffle.partitions": 1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    session = create_isolated_session(spark, conf)
    doc_ids = random.Random(5).sample(range(300), 300)
    rows = [(doc_id, generate_prose(doc_id % 4, 12)) for doc_id in doc_ids]
    items = [(str(n), generate_prose(n, 6)) for n in range(5)]
    index_df = build_term_index(documents(session, rows), segment_bytes=300)
    result_df = search(index_df, make_items_df(session, items), 3, shard_postings=50)
    assert_rows_equal(result_df, brute_force_search(rows, items, 3))


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [("a", "one")]), ([(1, None)], [("a", "one")]), ([(1, "one")], [])],
)
def test_empty_index_or_query_set_returns_no_results(spark, rows, items):
    assert_rows_equal(
        search(build_term_index(documents(spark, rows)), make_items_df(spark, items)),
        [],
    )


@pytest.mark.side_by_side
def test_search_matches_sql_on_sample_documents(spark, small_dir):
    assert_matches_sql(
        queries.benchmark_search(spark, small_dir), sql.TOP_DOCUMENTS_SQL, small_dir
    )
