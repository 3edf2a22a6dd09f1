"""Order conversation turns deterministically and split them into parts that fit in one task."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, octet_length, substring

from cabtrace.llm.blocks import sanitize_utf8
from cabtrace.operators.ordered import running_total
from cabtrace.operators.skew import size_aware_join
from cabtrace.sources.scratch import materialize

PART_BYTES = 1 << 20
# Sort keys for a conversation's turns. `place` is the turn number, with a sentinel for null.
TURN_ORDER = ["place", "role", "text"]

# Upper bound on the size of the markers around a formatted turn.
_MARKER_BYTES = 12


class SplitConversations(NamedTuple):
    """Turns with the columns conv_id, conv_key, part, turn, place, role and text.

    `whole` holds the conversations that fit in one part, with a null `part`. `long` holds the
    rest, or is None if there are none.
    """

    whole: DataFrame
    long: DataFrame | None


def split_conversations(
    turns: DataFrame, part_bytes: int, nulls_first: bool = False
) -> SplitConversations:
    """Split conversations over `part_bytes` at turn boundaries into parts of roughly that size.

    Only oversized conversations are sorted, and the sort is distributed across tasks. A null role
    or text becomes an empty string, and rows with a null conv_id form one conversation.
    """
    normalized = turns.select(
        "conv_id",
        expr("coalesce('#' || string(conv_id), '') AS conv_key"),
        col("turn").cast("long"),
        coalesce("turn", lit(-(2**63) if nulls_first else 2**63 - 1)).alias("place"),
        sanitize_utf8("role").alias("role"),
        sanitize_utf8("text").alias("text"),
    )
    turn_bytes = (
        octet_length("role") + octet_length("text").cast("long") + _MARKER_BYTES
    )
    conv_sizes = normalized.groupBy("conv_key").agg(F.sum(turn_bytes).alias("size"))
    oversized = materialize(conv_sizes.filter(f"size > {part_bytes}"), "long-chats")
    unsplit_turns = normalized.withColumn("part", lit(None).cast("long"))
    if oversized.isEmpty():
        return SplitConversations(unsplit_turns, None)

    cumulative_sizes = running_total(oversized, ["conv_key"], "size", "total")
    start_offsets = materialize(
        cumulative_sizes.selectExpr("conv_key", "total - size AS start"), "chat-starts"
    )
    long_df = size_aware_join(
        normalized, start_offsets, ["conv_key"], spread_by=TURN_ORDER
    )
    # Partition on a text prefix too, so turns with the same number can go to different tasks.
    long_df = long_df.withColumn("opening", substring("text", 1, 64))
    long_df = running_total(
        long_df, ["conv_key", "place", "role", "opening"], turn_bytes, "total", ["text"]
    )
    long_df = long_df.selectExpr(
        *normalized.columns, f"(total - start) DIV {part_bytes} AS part"
    )
    short_df = size_aware_join(
        unsplit_turns, oversized, ["conv_key"], "left_anti", TURN_ORDER
    )
    return SplitConversations(short_df, materialize(long_df, "long-chat-turns"))
