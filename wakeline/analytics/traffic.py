"""Spatial and temporal traffic aggregates: density grids, anchorages, fleet activity and broadcast weather."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    max_by,
    mode,
    timestamp_seconds,
    try_divide,
    when,
)

from wakeline.analytics.fixes import STATIONARY_SPEED_KNOTS
from wakeline.analytics.harbours import with_harbour
from wakeline.analytics.tracks import SEGMENT_GAP_SECONDS, compute_steps
from wakeline.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    has_event_time,
    period_number,
    utc_date,
)
from wakeline.operators.dedup import ARRIVAL_ORDER, REPORT_KEY, first_per_key
from wakeline.operators.graphs import connected_components
from wakeline.operators.payloads import weather_reports
from wakeline.operators.registry import RegistryLookup
from wakeline.runtime import checkpoint

ZOOM_LEVELS = (1, 8, 64)

ANCHORAGE_CELLS_PER_DEGREE = 128
MIN_FIXES_PER_CELL = 5


def build_density_grid(
    fixes: DataFrame, levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Compute fix count, vessel count and mean speed per grid cell for each of ``levels`` (cells per degree).

    Fixes are aggregated once per vessel and cell at the finest level, then rolled up to the coarser levels.
    """
    max_level = max(levels)
    if any(max_level % level for level in levels):
        raise ValueError("every zoom level must divide the finest")
    finest_cell = (
        floor(col("latitude") * max_level).alias("y"),
        floor(col("longitude") * max_level).alias("x"),
    )
    vessel_cells = fixes.groupBy(*finest_cell, "mmsi").agg(
        count("*").alias("fixes"),
        F.sum("sog").alias("knots"),
        count("sog").alias("speeds"),
    )
    cell = (
        expr(
            f"CAST(floor({axis} * cells_per_degree / {max_level}) AS INT) AS cell_{axis}"
        )
        for axis in "yx"
    )
    return (
        vessel_cells.withColumn("cells_per_degree", explode(lit(list(levels))))
        .groupBy("cells_per_degree", *cell)
        .agg(
            F.sum("fixes").alias("fix_count"),
            count_distinct("mmsi").alias("vessel_count"),
            try_divide(F.sum("knots"), F.sum("speeds")).alias("mean_sog"),
        )
    )


def detect_anchorages(
    fixes: DataFrame,
    harbours: DataFrame,
    cells_per_degree: int = ANCHORAGE_CELLS_PER_DEGREE,
    min_fixes: int = MIN_FIXES_PER_CELL,
) -> DataFrame:
    """Cluster adjacent dense cells of stationary fixes outside harbours, keyed by their south-western cell."""
    grid_width = 360 * cells_per_degree
    # Cell ids are row-major from the south-west, so a cluster's minimum id is its south-western cell.
    row = floor(col("latitude") * cells_per_degree) + grid_width // 4
    column = (floor(col("longitude") * cells_per_degree) + grid_width // 2) % grid_width
    stationary = with_harbour(
        fixes.filter(col("sog") < STATIONARY_SPEED_KNOTS), harbours
    ).filter("harbour_id IS NULL")
    vessel_cells = checkpoint(
        stationary.groupBy((row * grid_width + column).alias("node"), "mmsi").agg(
            count("*").alias("fixes")
        )
    )
    dense_cells = (
        vessel_cells.groupBy("node")
        .agg(F.sum("fixes").alias("fixes"))
        .filter(col("fixes") >= min_fixes)
    )

    # The self-loop preserves isolated cells. Edges are undirected, so only the four forward neighbours are needed.
    neighbours_sql = ", ".join(
        f"(node DIV {grid_width} + {dy}) * {grid_width} + pmod(node + {dx}, {grid_width})"
        for dy, dx in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))
    )
    edges = dense_cells.selectExpr(
        "node AS source", f"explode(array({neighbours_sql})) AS target"
    )
    edges = edges.join(dense_cells.selectExpr("node AS target"), "target", "left_semi")
    return (
        vessel_cells.join(connected_components(edges), "node")
        .groupBy(
            expr(
                f"CAST(component DIV {grid_width} - {grid_width // 4} AS INT) AS cell_y"
            ),
            expr(
                f"CAST(component % {grid_width} - {grid_width // 2} AS INT) AS cell_x"
            ),
        )
        .agg(
            count_distinct("node").alias("cell_count"),
            F.sum("fixes").alias("fix_count"),
            count_distinct("mmsi").alias("vessel_count"),
        )
    )


def summarise_fleet_days(fixes: DataFrame, registry: DataFrame) -> DataFrame:
    """Aggregate vessel counts, distance and time under way per UTC day, fleet and ship class.

    Each step is attributed to its ending fix. Jumps and steps across a reporting gap add no distance or time.
    """
    lookup = RegistryLookup(
        registry, {"fleet_name": "fleet_name", "ship_class": "ship_class"}
    )
    is_valid_step = f"step_seconds < {SEGMENT_GAP_SECONDS} AND NOT is_jump"
    return (
        lookup.enrich(compute_steps(fixes, "sog"), col("second") * MICROS_PER_SECOND)
        .groupBy(
            utc_date(col("second")).alias("event_date"), "fleet_name", "ship_class"
        )
        .agg(
            count_distinct("mmsi").alias("vessel_count"),
            count("*").alias("fix_count"),
            expr(f"sum(IF({is_valid_step}, step_km, 0D)) AS distance_km"),
            expr(
                f"sum(IF({is_valid_step} AND sog >= {STATIONARY_SPEED_KNOTS}, step_seconds, 0L)) AS moving_seconds"
            ),
        )
    )


def aggregate_hourly_weather(records: DataFrame) -> DataFrame:
    """Deduplicate broadcast weather reports and aggregate them per transmitter and hour."""
    reports = weather_reports(records.filter(isnotnull("mmsi") & has_event_time()))
    hour = timestamp_seconds(period_number(col("received_timestamp"), HOUR) * HOUR)
    sector = expr("IF(wind_direction < 360, CAST(wind_direction DIV 45 AS INT), NULL)")
    pressure_time = when(isnotnull("air_pressure"), col("received_timestamp"))
    return (
        first_per_key(reports, REPORT_KEY, ARRIVAL_ORDER)
        .groupBy("mmsi", hour.alias("hour_start"))
        .agg(
            count("*").alias("report_count"),
            avg("wind_speed").alias("mean_wind_speed"),
            F.max("wind_gust").alias("max_wind_gust"),
            F.min("air_temp").alias("min_air_temp"),
            F.max("air_temp").alias("max_air_temp"),
            F.max("wave_height").alias("max_wave_height"),
            max_by("air_pressure", pressure_time).alias("last_air_pressure"),
            mode(sector, deterministic=True).alias("wind_sector"),
        )
    )
