"""Read CSV files as *logical lines* in parallel splits, even with multiline or malformed records.

A quoted field may contain line breaks, so a record boundary depends on every preceding quote. Spark
therefore reads such a file in one task, and one missing quote corrupts all later records. This
module reads physical lines instead and resolves the quote state afterwards:

1. A well-formed line with a quoted value cannot be inside a field, where quotes are doubled, so it
   is a complete record. All other lines are *ambiguous* and are kept in the `loose` column.
2. A multiline record spans from one line with an odd quote count to the next. A running count of
   such lines, across splits, gives each candidate span an ID (the `stretch` column).
3. A span is merged only if it matches the header's field count and contains no line that is a
   record on its own. Otherwise the quote state is reset and its lines stay separate.

A truncated line or stray quote therefore affects only that line. Only ambiguous lines are shuffled,
and only if at least one line has an odd quote count.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    forall,
    ifnull,
    isnotnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substring,
    when,
)

from cabtrace.operators.ordered import running_max, running_total
from cabtrace.operators.relational import union_all
from cabtrace.operators.skew import size_aware_join
from cabtrace.sources.scratch import COMPACT_PARQUET_OPTIONS, materialize

# An RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'

_SPLIT_KEY = ["file", "split_start"]
_LINE_KEY = [*_SPLIT_KEY, "place"]


class HeaderSpec(NamedTuple):
    """The recognised header `names`, and the `keys` among them whose values are always integers."""

    names: Sequence[str]
    keys: Sequence[str]


def scan_lines(
    spark: SparkSession,
    path: str,
    header_spec: HeaderSpec,
    transform: Callable[[DataFrame], DataFrame],
    line_sep: str = "\n",
    recursive: bool = False,
    tallied: str | None = None,
) -> DataFrame:
    """Scan `path` once, apply `transform` to the logical lines and materialize the result.

    `transform` derives columns from `text` (the line without its terminator) and `fields` (still
    quoted, null for a malformed line). Both are dropped afterwards. Each row also has `file`,
    `split_start`, a unique `place` that increases within the split, and `blank`.

    Lines matching the SQL predicate `tallied` get a counter in the `tally` column during the scan,
    so they can be numbered without a sort. `tally` is null for multiline records.
    """

    def parse_and_transform(lines: DataFrame) -> DataFrame:
        parsed_df = _with_fields(
            lines.withColumn("text", _strip_carriage_return("value")), "text", "fields"
        )
        return transform(parsed_df.withColumns(_build_line_metadata(header_spec))).drop(
            "value", "text", "fields"
        )

    physical_lines_df = spark.read.text(
        path, lineSep=line_sep, recursiveFileLookup=recursive
    ).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS place",
        "make_valid_utf8(value) AS value",
    )
    observation = Observation()
    observed_df = parse_and_transform(physical_lines_df).observe(
        observation, count_if(_has_odd_quotes("loose")).alias("odd")
    )
    if tallied:
        match_counter = when(expr(tallied), monotonically_increasing_id())
        observed_df = observed_df.withColumn("tally", match_counter)
    lines = materialize(observed_df, "file-lines", COMPACT_PARQUET_OPTIONS)
    if not observation.get["odd"]:
        return lines

    fragments_df = materialize(
        _find_multiline_record_lines(lines, header_spec.keys), "record-lines"
    )
    sorted_lines = sort_array(
        collect_list(struct("line_no", *_LINE_KEY, "loose"))
    ).alias("lines")
    merged_df = (
        fragments_df.groupBy("stretch")
        .agg(sorted_lines)
        .select(
            *(col("lines")[0][name].alias(name) for name in _LINE_KEY),
            array_join("lines.loose", line_sep).alias("value"),
        )
    )
    standalone_df = lines.filter("loose IS NOT NULL").join(
        fragments_df.select("place"), "place", "left_anti"
    )
    resolved_df = standalone_df.unionByName(
        parse_and_transform(merged_df), allowMissingColumns=True
    )
    return lines.filter("loose IS NULL").unionByName(
        materialize(resolved_df, "settled-lines")
    )


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field, returning null if the result is empty."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each `file` with its header's `names`, `header_place` and `quoted` flag.

    `names` is empty if the first line is malformed or contains no name from the `HeaderSpec`.
    """
    first_lines_df = (
        lines.filter("split_start = 0")
        .groupBy("file")
        .agg(
            F.min("place").alias("header_place"),
            coalesce(min_by("heading", "place"), array()).alias("fields"),
        )
    )
    names = F.transform("fields", lambda field: ifnull(unquote_field(field), lit("")))
    all_quoted = forall("fields", lambda field: field.startswith('"'))
    return first_lines_df.select(
        "file", "header_place", names.alias("names"), all_quoted.alias("quoted")
    )


def number_in_file_order(
    lines: DataFrame, name: str, skip_headers: bool = False, counter: str = "place"
) -> DataFrame:
    """Prepend a 1-based row number, running across all files, to `scan_lines` output.

    Cumulative split sizes give each split's offset, and `counter` (`place` or `tally`) gives the
    position within it. Only splits with gaps in the counter are sorted, each independently.
    """
    has_gaps = (
        f"count({counter}) < count(*) OR max({counter}) - min({counter}) >= count(*)"
    )
    split_stats_df = lines.groupBy(_SPLIT_KEY).agg(
        F.min(counter).alias("lowest"),
        expr(has_gaps).alias("has_holes"),
        expr(f"int({skip_headers} AND split_start = 0) AS skipped"),
        expr("count(*) AS size"),
    )
    # This unpartitioned window has only one row per split, as many as Spark planned for the scan.
    offset = F.sum(expr("size - skipped")).over(Window.orderBy(_SPLIT_KEY)) - col(
        "size"
    )
    observation = Observation()
    offsets_df = split_stats_df.withColumn("shift", offset).observe(
        observation, count_if("has_holes").alias("holes")
    )
    joined_df = lines.join(
        materialize(offsets_df.drop("size"), "split-shifts"), _SPLIT_KEY
    )
    ranks = {"NOT has_holes": expr(f"{counter} - lowest + 1")}
    if observation.get["holes"]:
        ranks["has_holes"] = row_number().over(
            Window.partitionBy(_SPLIT_KEY).orderBy("place")
        )
    ranked_df = union_all(
        joined_df.filter(condition).withColumn(name, rank)
        for condition, rank in ranks.items()
    )
    numbered_df = ranked_df.filter(f"{name} > skipped").withColumn(
        name, expr(f"shift + {name}")
    )
    return numbered_df.select(name, *lines.columns)


def _strip_carriage_return(line_col: str) -> Column:
    return expr(
        rf"if(endswith({line_col}, '\r'), left({line_col}, length({line_col}) - 1), {line_col})"
    )


def _has_odd_quotes(line_col: str) -> Column:
    return (octet_length(line_col) - octet_length(replace(line_col, lit('"')))) % 2 == 1


def _with_fields(lines: DataFrame, text_col: str, name: str) -> DataFrame:
    matches = regexp_extract_all(
        concat(text_col, lit(",")), lit(rf"\G({FIELD_PATTERN}),"), 1
    )
    is_full_match = array_join(name, ",") == col(text_col)
    return lines.withColumn(name, matches).withColumn(
        name, when(is_full_match, col(name))
    )


def _build_line_metadata(header_spec: HeaderSpec) -> dict[str, Column]:
    has_header_name = reduce(or_, map(col("text").contains, header_spec.names))
    is_unambiguous = isnotnull("fields") & col("text").rlike(r'(?<![^,])"[^",]')
    return {
        "blank": col("text").rlike(r"\A\s*+\z"),
        "heading": when((col("split_start") == 0) & has_header_name, col("fields")),
        "loose": when(~is_unambiguous, col("value")),
    }


def _find_multiline_record_lines(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the physical lines of multiline records, with `stretch` identifying each record."""
    ambiguous_df = materialize(_count_candidate_delimiters(lines, keys), "loose-lines")
    counted_df = running_total(
        ambiguous_df, ["line_no"], col("odd").cast("int"), "opened"
    )
    # A line with an odd quote count may close the previous span or open a new one.
    candidate_spans_sql = """inline(if(odd, array((opened - 1 AS stretch, as_later AS commas),
                                    (opened AS stretch, as_first AS commas)),
                         array((opened AS stretch, as_later AS commas))))"""
    span_lines_df = materialize(
        counted_df.selectExpr("*", candidate_spans_sql), "stretch-lines"
    )
    is_valid = """count_if(odd) = 2 AND min(xxhash64(file)) = max(xxhash64(file))
        AND count(commas) = max(line_no) - min(line_no) + 1 AND sum(commas) + 1 = max(width)"""
    spans_df = span_lines_df.groupBy("stretch").agg(expr(is_valid).alias("sound"))
    # Adjacent spans share a line, so after each invalid span only every other one is a record.
    reset_marker = expr("if(sound, 0, stretch)")
    last_reset_df = running_max(
        materialize(spans_df, "stretches"), ["stretch"], reset_marker, "reset"
    )
    records_df = materialize(
        last_reset_df.filter("(stretch - reset) % 2 = 1").select("stretch"), "records"
    )
    return size_aware_join(
        span_lines_df, records_df, ["stretch"], "left_semi", spread_by=["line_no"]
    )


def _count_candidate_delimiters(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each ambiguous line's delimiters as a first (`as_first`) or later (`as_later`) line.

    A count is null if the line cannot take that position in a record. A file with a fully quoted
    header has no unquoted records, so its fields may contain any text.
    """
    key_positions = array(
        *(array_position("names", key).cast("int") - 1 for key in keys)
    )
    headers_df = extract_file_headers(lines).select(
        "file",
        "quoted",
        size("names").alias("width"),
        key_positions.alias("key_places"),
    )
    numbered_df = number_in_file_order(
        lines.select(*_LINE_KEY, "loose"), "line_no", skip_headers=True
    )
    headers_df = materialize(headers_df, "headers")
    quote = lit('"')
    candidates_df = size_aware_join(
        numbered_df.dropna(), headers_df, ["file"], spread_by=["place"]
    ).withColumns({"odd": _has_odd_quotes("loose"), "closed": concat("loose", quote)})
    continuation = when(col("odd"), _strip_carriage_return("loose")).otherwise(
        col("closed")
    )
    parsed_df = _with_fields(
        candidates_df.withColumn("opened", concat(quote, continuation)),
        "closed",
        "first",
    )
    parsed_df = _with_fields(parsed_df, "opened", "later")
    parsed_df = parsed_df.withColumn(
        "swallowed", split(unquote_field(col("later")[0]), ",")
    )
    is_record = r"forall(key_places, at -> coalesce(get(swallowed, at) RLIKE '^-?[0-9]+$', false))"
    return parsed_df.selectExpr(
        "line_no",
        *_LINE_KEY,
        "loose",
        "odd",
        "width",
        "array_size(first) - 1 AS as_first",
        f"if(quoted OR NOT {is_record}, array_size(later) - 1, NULL) AS as_later",
    )
