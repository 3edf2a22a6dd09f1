"""Point-in-time URL filtering: check each capture against the list entries active at fetch time.

An entry has list_name, pattern, action, listed_at and expires_at. A pattern is a domain, which also
matches its subdomains, with an optional path, which matches everything below it. A `block` or
`allow` entry is active from listed_at until it expires or is superseded by another entry for the
same list and pattern; `remove` only ends the previous entry. Timestamps are `timestamp_ntz`. All
logic runs as native Spark expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    trim,
)

from cabtrace.operators.ordered import with_next_row
from cabtrace.operators.skew import size_aware_join
from cabtrace.sources.scratch import materialize

# In ascending precedence, to break ties between entries with the same list, pattern and listed_at.
ACTIONS = ("remove", "allow", "block")

# Optional scheme and user, the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)
_END_OF_TIME_US = 2**62


def _host_labels(url_col: str) -> Column:
    return array_remove(
        split(lower(regexp_extract(url_col, _URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url_col: str) -> Column:
    return array_remove(split(regexp_extract(url_col, _URL_PATTERN, 2), "/"), "")


def _build_url_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _to_epoch_micros(timestamp_col: str) -> Column:
    return expr(
        f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {timestamp_col})"
    )


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the interval [valid_from, valid_to), in epoch microseconds, of each effective entry.

    Patterns are normalized by stripping the scheme, user, port, query and fragment and lowercasing
    the host. Entries without a host, listed_at or a known action are dropped; a null list_name
    becomes "". Entries that differ only in expiry are deduplicated, keeping the latest expiry.
    """
    labels = _host_labels("pattern")
    segments = _path_segments("pattern")
    normalized = entries.select(
        coalesce("list_name", lit("")).alias("list_name"),
        _build_url_pattern(labels, segments).alias("pattern"),
        size(labels).alias("n_labels"),
        size(segments).alias("n_segments"),
        array_position(lit(list(ACTIONS)), lower(trim("action"))).alias("precedence"),
        "listed_at",
        _to_epoch_micros("listed_at").alias("valid_from"),
        coalesce(_to_epoch_micros("expires_at"), lit(_END_OF_TIME_US)).alias("expiry"),
    ).filter("n_labels > 0 AND precedence > 0 AND valid_from IS NOT NULL")
    deduplicated = normalized.groupBy(normalized.columns[:-1]).agg(
        F.max("expiry").alias("expiry")
    )
    history = materialize(deduplicated, "list-entries")
    sort_keys = ["valid_from", "precedence"]
    with_next = with_next_row(
        history, ["pattern", "list_name"], sort_keys, ["valid_from"]
    )
    intervals = with_next.withColumns(
        {
            "action": get(lit(list(ACTIONS)), col("precedence").cast("int") - 1),
            "valid_to": least("expiry", "next.valid_from"),
        }
    )
    effective_intervals = intervals.filter(
        "action != 'remove' AND valid_from < valid_to"
    )
    return effective_intervals.drop("precedence", "expiry", "next")


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `blocked` and the best-matching entry's list_name, pattern and listed_at to each capture.

    Captures have url and fetched_at. Matching entries active at that time are ranked by longest
    domain, then longest path, then `block` over `allow`, then latest listed_at. A capture with no
    match, including one with a null or unparseable url or a null fetched_at, is not blocked.
    Duplicate rows are preserved, and input columns named like the four new ones are replaced.
    """
    intervals = materialize(build_validity_intervals(entries), "list-intervals")
    matches = _as_of_join(_explode_candidate_patterns(captures, intervals), intervals)
    blocked = (col("action") == "block").alias("blocked")
    rank = struct(
        "n_labels", "n_segments", blocked, "listed_at", "list_name", "pattern"
    )
    added_cols = ["blocked", "list_name", "pattern", "listed_at"]
    best_matches = matches.groupBy("url", "fetched_at").agg(F.max(rank).alias("entry"))
    verdicts = best_matches.select(
        "url", "fetched_at", *(f"entry.{name}" for name in added_cols)
    )

    base_df = captures.drop(*added_cols)
    joined = size_aware_join(
        base_df, materialize(verdicts, "url-verdicts"), ["url", "fetched_at"], "left"
    )
    return joined.select(
        base_df["*"], expr("blocked IS TRUE").alias("blocked"), *added_cols[1:]
    )


def _explode_candidate_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each url into its domain suffix and path prefix pairs, up to the max listed depth."""
    max_labels, max_segments = intervals.agg(
        F.max("n_labels"), F.max("n_segments")
    ).first()
    parsed = captures.select(
        "url",
        "fetched_at",
        _to_epoch_micros("fetched_at").alias("at"),
        _host_labels("url").alias("labels"),
        _path_segments("url").alias("segments"),
    ).filter("size(labels) > 0 AND at IS NOT NULL")
    exploded = parsed.withColumn(
        "up", expr(f"explode(sequence(1, least(size(labels), {max_labels or 1})))")
    )
    max_path_depth = f"least(size(segments), {max_segments or 0})"
    exploded = exploded.withColumn(
        "down", expr(f"explode(sequence(0, {max_path_depth}))")
    )
    pattern = _build_url_pattern(
        expr("slice(labels, -up, up)"), expr("slice(segments, 1, down)")
    )
    return exploded.select("url", "fetched_at", "at", pattern.alias("pattern"))


def _as_of_join(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each candidate to the intervals of its pattern that contain its timestamp `at`.

    This is a binned range join: each pattern's history is split into as many equal-width time bins
    as it has intervals, and the bin (`slot`) is part of the join key. For a heavily crawled site
    that is often relisted, the cost then scales with captures plus listings, not their product.
    """
    span = F.max("valid_from") - F.min("valid_from")
    bin_specs = intervals.groupBy("pattern").agg(
        F.min("valid_from").alias("origin"),
        span.alias("span"),
        (floor(span / count("*")) + 1).alias("slot_width"),
    )
    bin_specs = materialize(bin_specs, "list-histories")

    def to_bin(time_expr: str) -> Column:
        return expr(f"least({time_expr} - origin, span) DIV slot_width")

    covered_bins = explode(sequence(to_bin("valid_from"), to_bin("valid_to - 1")))
    binned_intervals = size_aware_join(
        intervals, bin_specs, ["pattern"], spread_by=["valid_from"]
    )
    binned_intervals = materialize(
        binned_intervals.select(*intervals.columns, covered_bins.alias("slot")),
        "list-slots",
    )
    matched_candidates = size_aware_join(
        candidates, bin_specs, ["pattern"], spread_by=["url", "at"]
    )
    binned_candidates = matched_candidates.select(
        *candidates.columns, to_bin("at").alias("slot")
    )
    joined = size_aware_join(
        binned_candidates,
        binned_intervals,
        ["pattern", "slot"],
        spread_by=["url", "at"],
    )
    return joined.filter("valid_from <= at AND at < valid_to")
