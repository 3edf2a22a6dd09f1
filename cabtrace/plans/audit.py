"""Store integrity checks. Parquet enforces no key constraints, and a load can fail partway."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from cabtrace.operators.relational import union_all
from cabtrace.schemas import COORDINATE_COLUMNS, STORE_KEYS
from cabtrace.sources.buckets import MONTH_COLUMN
from cabtrace.store import Store

# Foreign key column -> (rule name, parent table, child tables).
FOREIGN_KEYS = {
    "trip_id": (
        "trip_exists",
        "trips",
        ("trip_paths", "origin_calls", "origin_stands"),
    ),
    "point_id": ("point_exists", "gps_points", ("trip_paths",)),
}


def check_store_constraints(store: Store) -> DataFrame:
    """Return the number of rows checked and violations found for each table and rule."""
    return union_all(
        [
            *(_check_not_null(name, df) for name, df in store.tables().items()),
            *(_check_id_constraints(store, key) for key in FOREIGN_KEYS),
            _check_path_key(store.paths),
            _check_unique_coordinates(store.points),
        ]
    )


def _aggregate_rule_counts(
    counts: DataFrame, *rules: tuple[str, str, str, str]
) -> DataFrame:
    """Return one row per (table, rule, checked_sql, violations_sql), summing both expressions."""
    structs = ", ".join(
        f"('{table}' AS table_name, '{rule}' AS rule_name,"
        f" coalesce(sum({checked_sql}), 0) AS rows_checked, coalesce(sum({violations_sql}), 0) AS violations)"
        for table, rule, checked_sql, violations_sql in rules
    )
    return counts.selectExpr(f"inline(array({structs}))")


def _check_not_null(table_name: str, df: DataFrame) -> DataFrame:
    any_null = " OR ".join(f"{column} IS NULL" for column in df.columns)
    return _aggregate_rule_counts(df, (table_name, "not_null", "1", f"int({any_null})"))


def _check_id_constraints(store: Store, key: str) -> DataFrame:
    """Check the primary and foreign key constraints on one id column.

    Counting each table's rows per id takes a single shuffle and avoids a potentially skewed join.
    """
    rule, parent, children = FOREIGN_KEYS[key]
    tables = [parent, *children]
    counts = (
        union_all(
            store.table(name).select(key, lit(name).alias("source")) for name in tables
        )
        .groupBy(key)
        .agg(*[expr(f"count_if(source = '{name}') AS {name}") for name in tables])
    )
    primary_key_rules = [
        (name, "primary_key", name, f"greatest({name} - 1, 0)")
        for name in tables
        if STORE_KEYS[name] == [key]
    ]
    is_orphan = f"{parent} = 0 OR {key} IS NULL"
    foreign_key_rules = [
        (name, rule, name, f"if({is_orphan}, {name}, 0)") for name in children
    ]
    return _aggregate_rule_counts(counts, *primary_key_rules, *foreign_key_rules)


def _check_path_key(paths: DataFrame) -> DataFrame:
    """Check that (trip_id, idx) is unique, using 64-bit masks to shuffle about one row per trip."""
    bitmasks = paths.groupBy("trip_id", expr("idx >> 6")).agg(
        expr("count(*) AS rows"), expr("bit_or(1L << coalesce(idx & 63, 0)) AS taken")
    )
    return _aggregate_rule_counts(
        bitmasks, ("trip_paths", "primary_key", "rows", "rows - bit_count(taken)")
    )


def _check_unique_coordinates(points: DataFrame) -> DataFrame:
    counts = points.groupBy(COORDINATE_COLUMNS).agg(expr("count(*) AS rows"))
    return _aggregate_rule_counts(
        counts, ("gps_points", "unique_coordinate", "rows", "rows - 1")
    )


def get_table_sizes(store: Store) -> DataFrame:
    """Return each table's name, row count and max_trip_id (null if it has no trip ids)."""
    return union_all(
        df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS rows",
            f"{'max(trip_id)' if 'trip_id' in df.columns else 'bigint(NULL)'} AS max_trip_id",
        )
        for name, df in store.tables().items()
    )


def summarize_paths_by_month(store: Store) -> DataFrame:
    """Return the trip count, path row count and trip id range for each month.

    Requires a store with partitioned paths. Orphaned path rows have no month.
    """
    per_trip = store.as_stored("trip_paths").groupBy("trip_id", MONTH_COLUMN).count()
    return per_trip.groupBy(MONTH_COLUMN).agg(
        expr("count(*) AS trips"),
        expr("sum(count) AS path_rows"),
        expr("min(trip_id) AS min_trip_id"),
        expr("max(trip_id) AS max_trip_id"),
    )


def compare_table_sizes(before: Store, after: Store) -> DataFrame:
    """Return table_name, rows_before, rows_after and the max_trip_id in `after` for each table."""
    sizes_before = get_table_sizes(before).selectExpr(
        "table_name", "rows AS rows_before"
    )
    return sizes_before.join(
        get_table_sizes(after).withColumnRenamed("rows", "rows_after"), "table_name"
    )


def get_dataset_extent(store: Store) -> DataFrame:
    """Return the minimum and maximum start time and id of the stored trips."""
    return store.trips.selectExpr(
        "min(start_time) AS first_start",
        "max(start_time) AS last_start",
        "min(trip_id) AS min_trip_id",
        "max(trip_id) AS max_trip_id",
    )


def get_load_progress(store: Store, range_size: int = 10_000) -> DataFrame:
    """Summarize the store by trip id range. Many trips without a path indicate a partial load."""
    min_trip_id = store.trips.selectExpr("min(trip_id)").scalar()
    range_lo = col("trip_id") - (col("trip_id") - min_trip_id) % range_size
    return (
        store.trips.withColumn("range_lo", range_lo)
        .join(store.path_bounds(), "trip_id", "left")
        .groupBy("range_lo")
        .agg(
            expr(f"range_lo + {range_size - 1} AS range_hi"),
            expr("count(*) AS trips"),
            expr("count_if(n_fixes IS NULL) AS trips_without_path"),
            expr("coalesce(sum(n_fixes), 0) AS path_rows"),
            expr("min(start_time) AS first_start"),
            expr("max(start_time) AS last_start"),
            expr("max(trip_id) AS max_trip_id"),
        )
    )
