import random
from collections import Counter
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest

from cabtrace.llm import queries, set_sketch, sql
from cabtrace.llm.bitmaps import find_similarity_candidates, sizes_and_bitmaps
from cabtrace.llm.blocks import Block
from cabtrace.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.helpers import assert_matches_sql, assert_rows_equal, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    session_without_broadcasts,
)


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{n}" for n in range(start, end))


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"new{rng.random()}"
    return " ".join(words)


def make_template_page(rng: random.Random) -> str:
    return " ".join(
        f"w{n}" if n % 6 else f"w{n}-{rng.randrange(4)}" for n in range(300)
    )


def sketches(*texts: str) -> np.ndarray:
    return set_sketch.compute_sketches(
        set_sketch.build_shingle_sets(Block.of(texts), 1)
    )


def brute_force_clusters(rows: list[tuple], width: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingles
    ]


def test_merged_sketches_equal_sketch_of_union():
    spans = [(0, 9), (5, 4_000), (0, 4_000), (9, 10), (0, 10)]
    a, b, union, singleton, a_with_singleton = sketches(
        *(make_numbered_words(*span) for span in spans)
    )
    assert (set_sketch.merge(a, b) == union).all()
    assert (set_sketch.merge(a, singleton) == a_with_singleton).all()


@pytest.mark.parametrize("size", [10, 1_000, 50_000])
def test_maximum_likelihood_estimate_approximates_jaccard_similarity(size):
    shifts = np.array([0, 1, 3, 6, 10]) * size // 10
    grid = np.linspace(0, 1, 101)
    registers = sketches(
        *(make_numbered_words(shift, size + shift) for shift in shifts)
    )
    sketch_args = (registers[0], size, registers, np.full(5, size))
    estimates = grid[set_sketch.log_likelihoods(*sketch_args, grid).argmax(axis=1)]
    assert estimates == pytest.approx((size - shifts) / (size + shifts), abs=0.07)
    assert set_sketch.may_reach_threshold(*sketch_args, 0.8).tolist() == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_pairs_at_threshold_share_lsh_band_and_pass_sketch_filter():
    starts = range(0, 100_000, 50)
    registers = sketches(
        *(
            make_numbered_words(start, start + size)
            for start in starts
            for size in (40, 50)
        )
    )
    smaller, larger = registers[::2], registers[1::2]
    assert (smaller == larger).reshape(-1, 64, 8).all(axis=2).any(axis=1).all()
    for a, b in zip(smaller, larger):
        assert set_sketch.may_reach_threshold(a, 40, b[None], np.array([50]), 0.8).all()


@pytest.mark.parametrize("min_percent", [30, 80])
def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(min_percent):
    rng = random.Random(3)
    spans = [
        (start, start + rng.randint(1, 300)) for start in rng.choices(range(40), k=150)
    ]
    texts = [
        *(make_numbered_words(*span) for span in spans),
        *(make_template_page(rng) for _ in range(50)),
    ]
    sizes, bitmaps = sizes_and_bitmaps(Block.of(texts), 2)
    candidates = find_similarity_candidates(
        sizes, bitmaps.to_pylist(), min_percent, np.arange(len(texts))
    )
    candidate_pairs = {(i, j) for i, neighbours in candidates for j in neighbours}
    shingles = [set(pairwise(text.split())) or {text} for text in texts]
    pairs = permutations(enumerate(shingles), 2)
    similar_pairs = {
        (i, j)
        for (i, a), (j, b) in pairs
        if 100 * len(a & b) >= min_percent * len(a | b)
    }
    assert similar_pairs <= candidate_pairs
    assert (
        min_percent < 80
        or len(candidate_pairs) < 1.3 * len(similar_pairs)
        and max(candidate_pairs)[0] < len(spans)
    )


@pytest.mark.side_by_side
def test_clusters_template_pages_with_low_cardinality_slots(spark):
    rng = random.Random(4)
    pages = [make_template_page(rng) for _ in range(250)]
    rows = list(
        enumerate(
            [
                *pages,
                *(
                    apply_random_edits(page, n, rng)
                    for n, page in enumerate(pages[:25])
                ),
            ]
        )
    )
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), shingle_words=2, block_bytes=20_000
    )
    assert_rows_equal(clusters_df, brute_force_clusters(rows, 2))


@pytest.mark.side_by_side
def test_clusters_edge_cases_transitive_chains_and_pairs_at_threshold(spark):
    long_text = generate_prose(9, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Two\n WORDS",
        "ünïcödé",
        "ÜNÏCÖDÉ",
        long_text,
        f"{long_text} x",
    ]
    texts += [
        make_numbered_words(0, 54),
        make_numbered_words(0, 44),
        make_numbered_words(100, 154),
        make_numbered_words(100, 143),
    ]
    texts += [
        make_numbered_words(1_000 + 8 * step, 1_100 + 8 * step) for step in range(30)
    ]
    rows = list(zip(random.Random(1).sample(range(-50, 50), len(texts)), texts))
    assert_rows_equal(
        cluster_near_duplicates(documents(spark, rows)), brute_force_clusters(rows, 5)
    )


@pytest.mark.side_by_side
def test_clusters_large_groups_near_threshold_across_blocks(spark):
    rng = random.Random(2)
    texts = [generate_prose(1)] * 40 + [
        apply_random_edits(generate_prose(1), rng.randint(1, 11), rng)
        for _ in range(120)
    ]
    texts += [
        apply_random_edits(generate_prose(2), rng.randint(3, 5), rng) for _ in range(80)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    expected = brute_force_clusters(rows, 2)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 150
    docs_df = documents(session_without_broadcasts(spark), rows)
    assert_rows_equal(
        cluster_near_duplicates(docs_df, shingle_words=2, block_bytes=30_000), expected
    )


@pytest.mark.side_by_side
def test_avoids_all_pairs_comparison_for_template_pages(spark):
    # Every pair has 75% Jaccard similarity. Comparing all block pairs would take ~300,000 tiles.
    rows = [
        (
            n,
            f"{make_numbered_words(0, 31)} {make_numbered_words(100 + 5 * n, 105 + 5 * n)}",
        )
        for n in range(3_000)
    ]
    rows.append((3_000, f"{rows[77][1]} more"))
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), shingle_words=2, block_bytes=9_000
    )
    assert_rows_equal(clusters_df.filter("NOT kept"), [(3_000, 36, 77, False)])


@pytest.mark.side_by_side
def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (5, generate_prose(1)),
        (5, generate_prose(1)),
        (7, generate_prose(1)),
        (8, None),
        (9, None),
        (None, generate_prose(1)),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = {(doc_id, "extra"): 1 for doc_id in (5, 8, 9, None)}
    assert Counter(collect_rows(deduplicated_df.select("doc_id", "kept"))) == expected


@pytest.mark.side_by_side
def test_report_matches_sql_on_sample_documents(spark, tiny_dir):
    report_df = queries.near_duplicate_report(spark, tiny_dir)
    assert_matches_sql(report_df, sql.NEAR_DUPLICATE_CLASSES_SQL, tiny_dir)
