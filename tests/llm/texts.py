"""Helpers for building small text DataFrames. All texts in these tests are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from cabtrace.session import MAX_BROADCAST_BYTES_CONF, MAX_ROWS_PER_KEY_CONF
from cabtrace.sources.tables import create_small_df
from tests.helpers import create_isolated_session

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "two words",
    "...!?",
    "It's  John's; they'll   go\n\n\n there \n",
    "no\u00a0break \u2003em\u3000wide \u0085next \x1cseparator\x00nul",
    "Ünïcödé ÉÀ İß 中文字符 😀👍🏽 e\u0301 ١٢٣ 12,5%",
    "same\nsame\n \n \nsame\r\nsame",
    "<|endoftext|> </s> #*$%&|<>",
]

TRAILING_WHITESPACE_TEXTS = [
    f"Text {n}.{suffix}" for n, suffix in enumerate(["\n\n", "  ", " \n", "\n\n\n"] * 5)
]

# Column names the operators use internally, added to inputs to catch name collisions.
CLASHING_COLUMNS = """first_id digest bucket component kept count weight part block row label term segment
    start ids summary blocked pattern slot at text_hash cut words shard fault n_words""".split()


def generate_prose(seed: int, n_words: int = 120, words_per_line: int = 30) -> str:
    """Generate sentences of random pseudo-words, different for each seed."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo du pa the an in or".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    lines = (
        " ".join(words[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that clash with internal names."""
    return with_clashing_columns(
        create_small_df(spark, list(rows), "doc_id long, text string")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS)
    ).coalesce(2)


def evaluate_column(
    spark: SparkSession, column: Column, texts: list[str | None]
) -> list:
    """Evaluate `column` for each text and return the values in input order."""
    table = (
        documents(spark, enumerate(texts))
        .select("doc_id", column)
        .toArrow()
        .sort_by("doc_id")
    )
    return table.column(1).to_pylist()


def session_without_broadcasts(spark: SparkSession) -> SparkSession:
    """Create a session that forces every join onto its code path for large tables and skewed keys."""
    conf = {
        MAX_BROADCAST_BYTES_CONF: 0,
        MAX_ROWS_PER_KEY_CONF: 5,
        "spark.sql.shuffle.partitions": 2,
    }
    return create_isolated_session(
        spark, {**conf, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
