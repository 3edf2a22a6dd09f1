"""Call type classification from a trip's start location and time."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, trim, upper, when

from cabtrace.functions.fields import CALL_TYPE_LETTERS
from cabtrace.functions.geo import CITY_PROJECTION, LocalProjection
from cabtrace.functions.times import utc_time
from cabtrace.operators.skew import lookup_join
from cabtrace.operators.tracks import with_endpoints
from cabtrace.sources.scratch import materialize

# Grid resolutions, from taxi stand to district scale. Each has two grids, offset by half a cell.
_CELL_WIDTHS_M = (16, 48, 160, 1_000)


def extract_trip_starts(raw_df: DataFrame) -> DataFrame:
    """Return record_no, start_epoch, start_lon, start_lat and known_type for trips with a GPS fix.

    known_type is the reported call type, trimmed and uppercased, or null if it is invalid.
    """
    normalized_type = upper(trim("call_type"))
    known_type = when(normalized_type.isin(*CALL_TYPE_LETTERS), normalized_type).alias(
        "known_type"
    )
    return with_endpoints(raw_df, min_fixes=1).select(
        "record_no", "start_epoch", "start_lon", "start_lat", known_type
    )


@dataclass(frozen=True)
class CallTypeModel:
    """Predicts the call type with the highest local pickup density, weighted by hour of day.

    Stands form tight clusters and regular callers have fixed addresses, while street hails are
    dispersed. Multi-resolution grid counts capture all three patterns in one aggregation.
    """

    cell_counts: DataFrame
    hour_counts: dict[str, list[int]]
    plane: LocalProjection = CITY_PROJECTION

    @classmethod
    def fit(
        cls, starts_df: DataFrame, projection: LocalProjection = CITY_PROJECTION
    ) -> "CallTypeModel":
        """Fit on the rows from `extract_trip_starts` that have a known_type."""
        count_exprs = [
            expr(f"count_if(known_type = '{t}') AS {t}") for t in CALL_TYPE_LETTERS
        ]
        cell_counts_df = (
            _assign_grid_cells(starts_df, projection).groupBy("cell").agg(*count_exprs)
        )
        rows_by_hour = {
            row[0]: row
            for row in starts_df.groupBy(_start_hour()).agg(*count_exprs).collect()
        }
        hour_counts = {
            call_type: [
                rows_by_hour[hour][call_type] + 1 if hour in rows_by_hour else 1
                for hour in range(24)
            ]
            for call_type in CALL_TYPE_LETTERS
        }
        return cls(
            materialize(cell_counts_df, "call-type-cells"), hour_counts, projection
        )

    def predict(self, starts_df: DataFrame) -> DataFrame:
        """Return record_no, known_type and predicted_type for rows from `extract_trip_starts`."""
        score_structs = []
        for call_type, hourly_counts in self.hour_counts.items():
            # Add a uniform prior (type total / Earth's surface area) for starts with no nearby pickups.
            density = f"coalesce(sum({call_type} / (width * width)), 0) + {sum(hourly_counts)} / 5e14"
            hour_share = f"array({', '.join(map(str, hourly_counts))})[hour] / {sum(hourly_counts)}"
            score_structs.append(
                f"(({density}) * {hour_share} AS score, '{call_type}' AS letter)"
            )
        start_cells_df = _assign_grid_cells(
            starts_df.withColumn("hour", _start_hour()), self.plane
        )
        return (
            lookup_join(
                start_cells_df, self.cell_counts, ["cell"], ["record_no"], "left"
            )
            .groupBy("record_no", "known_type", "hour")
            .agg(expr(f"greatest({', '.join(score_structs)}).letter AS predicted_type"))
            .drop("hour")
        )


def _start_hour() -> Column:
    return F.hour(utc_time("start_epoch"))


def _assign_grid_cells(starts_df: DataFrame, projection: LocalProjection) -> DataFrame:
    """Explode to one row per trip start and grid, adding the cell `width` and hashed `cell` ID."""
    grids_sql = ", ".join(
        f"({width}, {shift}D)" for width in _CELL_WIDTHS_M for shift in (0, 0.5)
    )
    cell_id_sql = "xxhash64(width, shift, floor(east / width + shift), floor(north / width + shift))"
    return (
        starts_df.withColumns(
            {
                "east": projection.east("start_lon"),
                "north": projection.north("start_lat"),
            }
        )
        .selectExpr("*", f"inline(array({grids_sql})) AS (width, shift)")
        .withColumn("cell", expr(cell_id_sql))
    )
