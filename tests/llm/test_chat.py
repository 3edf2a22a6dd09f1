import hashlib
import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, size

from cabtrace.llm import chat
from cabtrace.llm.queries import compute_chat_digests
from cabtrace.sources.tables import create_small_df
from tests.helpers import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    evaluate_column,
    with_clashing_columns,
    session_without_broadcasts,
)

pytestmark = pytest.mark.side_by_side

# All chat turns in this module are synthetic test data.
FRAGMENTS = [
    *chat.CONTROL_STRINGS,
    "<",
    "[",
    "\\",
    "s>",
    "/s>",
    "msg>",
    "INST]",
    "$1",
    "\n",
    "😀",
]
FRAGMENTS.append("\ufeff")


def make_adversarial_texts(count: int) -> list[str]:
    rng = random.Random(count)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 6))) for _ in range(count)]


def make_turns_df(spark, rows: list[tuple]):
    schema = "conv_id long, turn long, role string, text string"
    return with_clashing_columns(
        create_small_df(spark, rows, schema).withColumn("place", lit("x"))
    )


def render_untruncated_text(turns: list[tuple[str, str]]) -> str:
    def escape(text: str) -> str:
        return re.sub(r"<(?=\\*(?:/?s|msg)>)|\[(?=\\*/?INST\])", r"\g<0>\\", text)

    return "".join(
        f"<s>{escape(role)}{''.join(f'<msg>{escape(text)}' for _, text in block)}</s>"
        for role, block in groupby(turns, lambda turn: turn[0])
    )


def test_formats_conversation_with_loss_spans(spark):
    roles = ["user", "user", "assistant", "assistant", "user"]
    turns = zip(roles, ["Hi", "é?</s>", "Yes", "<s>", None])
    rows = [(1, turn, *pair) for turn, pair in enumerate(turns)][::-1]
    formatted_df = chat.format_conversations(make_turns_df(spark, rows))
    assert (
        "Python" not in get_physical_plan(formatted_df)
        and get_physical_plan(formatted_df).count("Exchange hash") == 1
    )
    text = r"<s>user<msg>Hi<msg>é?<\/s></s><s>assistant<msg>Yes<msg><\s></s><s>user<msg></s>"
    spans = [{"start": 47, "end": 50}, {"start": 55, "end": 59}]
    assert collect_rows(formatted_df) == [(1, None, text, spans)]


def test_escapes_control_strings_reversibly(spark):
    texts = [*make_adversarial_texts(500), "<" + "\\" * 100_000 + "s>"]
    escaped_col = chat.escape(col("text"))
    escaped, unescaped = zip(
        *evaluate_column(spark, array(escaped_col, chat.unescape(escaped_col)), texts)
    )
    assert list(unescaped) == texts
    assert not any(
        control in text for control in chat.CONTROL_STRINGS for text in escaped
    )


@pytest.mark.parametrize("part_bytes", [1 << 30, 600])
def test_edge_case_conversations_round_trip(spark, part_bytes):
    rng = random.Random(4)
    roles = ["user", "assistant", "assistant", None, "", "<msg>\n</s>"]
    rows = [
        (
            rng.choice([1, 1, 1, 2, None, n]),
            rng.choice([n, n, 7, None]),
            rng.choice(roles),
            text,
        )
        for n, text in enumerate(
            [*make_adversarial_texts(200), *EDGE_CASE_TEXTS, "long " * 400_000]
        )
    ]
    rows += rows[:20]
    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (t is None, t or 0, r or "", s or "") for c, t, r, s in rows if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            hashlib.sha256(t.encode()).hexdigest() for t in (transcript, loss_text)
        )
        n_chars = len(render_untruncated_text([turn[2:] for turn in turns]))
        expected.append(
            (
                conv_id,
                len(turns),
                transcript_digest,
                len(loss_text),
                loss_digest,
                n_chars,
            )
        )

    turns_df = make_turns_df(session_without_broadcasts(spark), rows)
    formatted_df = chat.format_conversations(turns_df, part_bytes=part_bytes)
    assert_rows_equal(compute_chat_digests(formatted_df), expected)
    max_turns = formatted_df.select(F.max(size(chat.parse_turns("text")))).first()[0]
    assert max_turns <= part_bytes // len("<s><msg></s>") + 1


def test_parts_concatenate_to_full_text_regardless_of_other_conversations(spark):
    turns = [
        (role, f"turn {n}") for n, role in enumerate(["user"] * 2 + ["assistant"] * 10)
    ]
    target_rows, other_rows = (
        [(conv_id, n, *turn) for n, turn in enumerate(turns)] for conv_id in (2, 1)
    )

    def collect_parts(rows: list[tuple]) -> list[tuple]:
        formatted_df = chat.format_conversations(
            make_turns_df(spark, rows), part_bytes=80
        )
        return sorted(
            collect_rows(formatted_df.filter("conv_id = 2").select("part", "text"))
        )

    baseline = collect_parts(target_rows)
    assert len(baseline) > 3 and "".join(
        text for _, text in baseline
    ) == render_untruncated_text(turns)
    assert collect_parts(target_rows + other_rows[:4]) == baseline


def test_many_short_turns_fit_in_one_row(spark):
    turns = [
        (("user", "assistant", "assistant")[n % 3], f"é{n}") for n in range(10_000)
    ]
    rows = [(1, n, *turn) for n, turn in enumerate(turns)]
    formatted_df = chat.format_conversations(make_turns_df(spark, rows))
    loss_text = chat.extract_loss_text(col("text"), col("loss_spans"))
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    assert "Python" not in get_physical_plan(formatted_df)
    assert collect_rows(formatted_df.select("part", "text", loss_text)) == [
        (None, render_untruncated_text(turns), assistant_text)
    ]


def test_empty_input_returns_no_rows(spark):
    assert compute_chat_digests(
        chat.format_conversations(make_turns_df(spark, []))
    ).isEmpty()
