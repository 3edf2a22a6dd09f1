import random
from datetime import datetime, timedelta

import pytest

from cabtrace.llm.url_lists import ACTIONS, flag_blocked_captures
from cabtrace.sources.tables import create_small_df
from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm.texts import with_clashing_columns, session_without_broadcasts

pytestmark = pytest.mark.side_by_side

ENTRIES_SCHEMA = (
    "list_name string, pattern string, action string, "
    "listed_at timestamp_ntz, expires_at timestamp_ntz"
)


def day(offset: float | None) -> datetime | None:
    return None if offset is None else datetime(2024, 3, 1) + timedelta(days=offset)


def run_judge_captures(spark, captures: list[tuple], entries: list[tuple]):
    capture_rows = [
        (i, url, day(fetch_day)) for i, (url, fetch_day) in enumerate(captures)
    ]
    captures_df = create_small_df(
        spark, capture_rows, "place long, url string, fetched_at timestamp_ntz"
    )
    entries_df = create_small_df(
        spark,
        [(*fields, day(start), day(end)) for *fields, start, end in entries],
        ENTRIES_SCHEMA,
    )
    return flag_blocked_captures(with_clashing_columns(captures_df), entries_df)


def test_flags_example_captures(spark):
    # The sites and list entries are synthetic test data.
    entries = [
        ("abuse", "Bad.example", "block", 10, None),
        ("abuse", "bad.example", "block", 10, None),
        ("abuse", "bad.example", "remove", 20, None),
        ("abuse", "bad.example", " BLOCK ", 30, 35),
        (None, "https://bad.example/docs/", "allow", 0, None),
        ("a", "tie.example", "allow", 1, None),
        ("b", "tie.example", "block", 0, None),
        ("a", "[::1]", "block", 0, None),
        ("a", None, "block", 0, None),
        ("a", "undated.example", "block", None, None),
        ("a", "unknown.example", None, 0, None),
    ]
    cases = [
        ("http://bad.example/", 9.999, False, None),
        ("http://bad.example/", 10, True, "bad.example"),
        ("http://bad.example/", 10, True, "bad.example"),
        ("http://bad.example/", 20, False, None),
        ("http://bad.example/", 34, True, "bad.example"),
        ("http://bad.example/", 35, False, None),
        (" HTTPS://me:pw@A.b.BAD.example.:8080/x?y#z", 15, True, "bad.example"),
        ("bad.example:80/docs/page", 15, False, "bad.example/docs"),
        ("http://bad.example/docs2", 15, True, "bad.example"),
        ("http://bad.example" + "/deep" * 20_000, 15, True, "bad.example"),
        ("http://notbad.example/bad.example", 15, False, None),
        ("http://bad.example@good.example/", 15, False, None),
        ("http://tie.example", 5, True, "tie.example"),
        ("http://[::1]:80/", 5, True, "[::1]"),
        ("http://undated.example", 5, False, None),
        ("http://unknown.example", 5, False, None),
        ("http://bad.example/", None, False, None),
        (None, 15, False, None),
        ("", 15, False, None),
    ]
    result_df = run_judge_captures(spark, [case[:2] for case in cases], entries)
    expected = [(i, *case[2:], "extra") for i, case in enumerate(cases)]
    assert_rows_equal(result_df.select("place", "blocked", "pattern", "slot"), expected)
    assert "Python" not in get_physical_plan(result_df)


def test_hot_key_with_long_history_matches_brute_force(spark):
    rng = random.Random(3)
    patterns = ["example", "hot.example", "hot.example/a", "www.hot.example"]
    entries = [
        (*map(rng.choice, ("xy", patterns, ACTIONS)), start, start + rng.randint(0, 9))
        for start in rng.choices(range(100), k=200)
    ]
    patterns_by_url = {
        "hot.example/a/b": patterns[:3],
        "www.hot.example/a": patterns,
        "other.example": patterns[:1],
    }
    captures = [
        (rng.choice(list(patterns_by_url)), rng.randint(-5, 115)) for _ in range(400)
    ]

    def get_expected_decision(url: str, fetch_day: int) -> tuple:
        latest_entries = {}
        for list_name, pattern, action, start, end in entries:
            if pattern in patterns_by_url[url] and start <= fetch_day:
                entry = (start, ACTIONS.index(action), end)
                latest_entries[list_name, pattern] = max(
                    entry, latest_entries.get((list_name, pattern), entry)
                )
        active_entries = [
            (patterns.index(pattern), ACTIONS[action] == "block", pattern)
            for (_, pattern), (_, action, end) in latest_entries.items()
            if action and fetch_day < end
        ]
        return max(active_entries, default=(0, False, None))[1:]

    result_df = run_judge_captures(session_without_broadcasts(spark), captures, entries)
    expected = [
        (i, *get_expected_decision(*capture)) for i, capture in enumerate(captures)
    ]
    assert_rows_equal(result_df.select("place", "blocked", "pattern"), expected)


def test_no_entries(spark):
    assert_rows_equal(
        run_judge_captures(spark, [("http://a.example", 1)], []).select("blocked"),
        [(False,)],
    )


def test_no_captures(spark):
    assert run_judge_captures(
        spark, [], [("a", "a.example", "block", 0, None)]
    ).isEmpty()
