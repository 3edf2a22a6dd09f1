"""Format conversations as training text with a loss mask, using only native Spark expressions.

Consecutive turns with the same role are merged into a block, where each keeps its own marker:

    <s>user<msg>Hello<msg>Anyone there?</s><s>assistant<msg>Yes.</s>

A control string in a role or text is escaped by inserting a backslash after its first character,
even if it already has backslashes there. This prevents turn injection and is fully reversible.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    decode,
    encode,
    expr,
    flatten,
    floor,
    get,
    lag,
    lead,
    lit,
    log2,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from cabtrace.functions.columns import equal_value_runs
from cabtrace.llm.turns import TURN_ORDER, PART_BYTES, split_conversations
from cabtrace.operators.skew import size_aware_join
from cabtrace.sources.scratch import materialize

OPEN, MESSAGE, CLOSE = "<s>", "<msg>", "</s>"
# The template's markers, and the instruction markers that common chat tokenizers reserve.
CONTROL_STRINGS = (OPEN, MESSAGE, CLOSE, "[INST]", "[/INST]")

# Prepended to each UTF-32 slice so that decoding strips this BOM rather than one in the text.
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")

# Matches the first character of a control string, however many times it has been escaped.
_ESCAPE_POINT = "|".join(
    rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
    for control in CONTROL_STRINGS
)


def escape(text: Column) -> Column:
    return regexp_replace(text, f"({_ESCAPE_POINT})", r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"({_ESCAPE_POINT})\\", "$1")


def format_conversations(
    turns_df: DataFrame, loss_role: str = "assistant", part_bytes: int = PART_BYTES
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as (conv_id, part, text, loss_spans).

    loss_spans holds the [start, end) code point range of each `loss_role` text, excluding markers.
    Each conversation becomes one row with a null `part`. If its roles, texts and markers exceed
    `part_bytes`, it is split at turn boundaries into rows of about that size, ordered by `part`, so
    that no task has to hold all of it. The parts concatenate to the full text, so a block may open
    in one part and close in a later one. Span offsets are relative to their own part.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and then text, and duplicate rows are kept. Rows with a null conv_id form one conversation. Each
    turn must fit in a task's memory.
    """
    unsplit_df, split_df = split_conversations(turns_df, part_bytes)
    df = unsplit_df.selectExpr("*", "true AS opens", "true AS closes")
    if split_df is not None:
        boundaries_df = materialize(
            _role_changes_at_part_boundaries(split_df), "chat-part-edges"
        )
        df = df.unionByName(
            size_aware_join(split_df, boundaries_df, ["conv_key", "part"])
        )

    def format_block(run: Column) -> Column:
        block_turns = F.slice("turns", run["first"] + 1, run["last"] - run["first"] + 1)
        return _pieces(col("roles")[run["first"]], block_turns["text"], loss_role)

    trim_sql = "slice(all_pieces, 2 - int(opens), size(all_pieces) - 2 + int(opens) + int(closes))"
    return (
        df.groupBy("conv_id", "part", "opens", "closes")
        .agg(sort_array(collect_list(struct(*TURN_ORDER))).alias("turns"))
        .withColumn("roles", transform("turns", lambda turn: turn["role"]))
        .withColumn(
            "all_pieces", flatten(transform(equal_value_runs("roles"), format_block))
        )
        .withColumn("pieces", expr(trim_sql))
        .select(
            "conv_id",
            "part",
            array_join("pieces.text", "").alias("text"),
            _loss_spans(col("pieces")).alias("loss_spans"),
        )
    )


def parse_turns(text: Column | str) -> Column:
    """Parse formatted text back into its original (role, text) turns, in order.

    Turns that continue a block from an earlier part get a null role; their actual role is the most
    recent non-null one.
    """

    def parse_block(block: Column, index: Column) -> Column:
        role = when((index > 0) | ~startswith(text, lit(MESSAGE)), unescape(block[0]))
        return transform(
            F.slice(block, 2, size(block)),
            lambda message: struct(role.alias("role"), unescape(message).alias("text")),
        )

    blocks = array_remove(split(text, f"{re.escape(OPEN)}|{re.escape(CLOSE)}"), "")
    split_blocks = transform(blocks, lambda block: split(block, re.escape(MESSAGE)))
    return flatten(transform(split_blocks, parse_block))


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Extract, unescape and concatenate the text covered by the loss mask.

    The text is encoded once as fixed-width UTF-32 to avoid scanning from the start for each span.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        start = 4 * span["start"] + 1
        length = 4 * (span["end"] - span["start"])
        span_bytes = substring(utf32, start.cast("int"), length.cast("int"))
        return unescape(decode(concat(lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32"))

    def concat_spans(utf32: Column) -> Column:
        return array_join(
            transform(loss_spans, lambda span: extract_span(utf32, span)), ""
        )

    return transform(array(encode(text, "UTF-32")), concat_spans)[0]


def _role_changes_at_part_boundaries(turns_df: DataFrame) -> DataFrame:
    """Flag whether the role changes at the start (`opens`) and end (`closes`) of each part."""
    sort_key = struct("place", "role")
    window = Window.partitionBy("conv_key").orderBy("part")
    roles_df = turns_df.groupBy("conv_key", "part").agg(
        F.min(sort_key)["role"].alias("first_role"),
        F.max(sort_key)["role"].alias("last_role"),
    )
    return roles_df.select(
        "conv_key",
        "part",
        (~lag("last_role").over(window).eqNullSafe(col("first_role"))).alias("opens"),
        (~lead("first_role").over(window).eqNullSafe(col("last_role"))).alias("closes"),
    )


def _pieces(role: Column, texts: Column, loss_role: str) -> Column:
    """Build a block's markers and texts, each with a `trained` flag for the loss mask."""

    def make_piece(text: Column, trained: Column | bool = False) -> Column:
        return array(struct(text.alias("text"), lit(trained).alias("trained")))

    def format_message(text: Column) -> Column:
        return concat(
            make_piece(lit(MESSAGE)), make_piece(escape(text), role == loss_role)
        )

    header = make_piece(concat(lit(OPEN), escape(role)))
    return concat(
        header, flatten(transform(texts, format_message)), make_piece(lit(CLOSE))
    )


def _loss_spans(pieces: Column) -> Column:
    def make_span(piece: Column, end: Column) -> Column:
        start = end - F.length(piece["text"])
        return when(piece["trained"], struct(start.alias("start"), end.alias("end")))

    lengths = transform(pieces, lambda piece: F.length(piece["text"]).cast("long"))
    return array_compact(
        zip_with(pieces, _prefix_sums(lengths, size(pieces)), make_span)
    )


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan; appending one at a time would be quadratic."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(acc, lambda x, i: x + zeroifnull(get(acc, i - stride)))

    return aggregate(sequence(lit(0), floor(log2(count))), values, scan_step)
