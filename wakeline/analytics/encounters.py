"""Detect close encounters between moving vessels using a spatiotemporal grid join."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    ceil,
    coalesce,
    col,
    cos,
    count,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    struct,
    timestamp_seconds,
    xxhash64,
)

from wakeline.analytics.fixes import COORDINATE_COLUMNS
from wakeline.functions.clock import period_number, utc_date
from wakeline.functions.geo import EARTH_RADIUS_KM, distance_km
from wakeline.runtime import checkpoint, lookup_table

RANGE_KM = 0.5
MAX_TIME_DIFF_SECONDS = 60
MIN_SPEED_KNOTS = 1

# Cells with more fixes than this are salted, spreading busy harbours across tasks to reduce skew.
FIXES_PER_CELL = 500

_CELL_KEYS = ["period", "band", "column"]


def _columns_in_band(band: Column, radius_deg: float) -> Column:
    """Return a latitude band's cell count. Each cell spans at least twice the longitude difference of in-range fixes."""
    max_abs_latitude = least(
        greatest(F.abs(band), F.abs(band + 1)) * 2 * radius_deg + radius_deg, lit(90.0)
    )
    sine = least(
        math.sin(math.radians(radius_deg) / 2) / cos(radians(max_abs_latitude)),
        lit(1.0),
    )
    return greatest(floor(90 / degrees(asin(sine))), lit(1))


def _two_nearest_cells(grid_coord: Column) -> Column:
    """Return the indices of the two unit cells that cover ``grid_coord`` +/- 0.5."""
    return array(floor(grid_coord - 0.5), floor(grid_coord - 0.5) + 1)


def _find_candidate_pairs(
    moving_fixes: DataFrame, radius_deg: float, within_seconds: int, fixes_per_cell: int
) -> DataFrame:
    """Return candidate (``earlier``, ``later``) pairs. Each pair within the radius and time limit appears once.

    One side of the join assigns each fix to a single cell. The other replicates it to every cell that could
    contain a later fix in range. Cells widen toward the poles and wrap at the antimeridian.
    """
    second = col("fix.second")
    period_seconds = 2 * max(within_seconds, 1)
    grid_y = col("fix.latitude") / (2 * radius_deg)
    grid_x = (col("fix.longitude") / 360 + 0.5) * col("columns")
    num_columns = _columns_in_band(col("band"), radius_deg)
    indexed = (
        moving_fixes.withColumns(
            {"period": period_number(second, period_seconds), "band": floor(grid_y)}
        )
        .withColumn("columns", num_columns)
        .select(
            "period",
            "band",
            pmod(floor(grid_x), "columns").alias("column"),
            col("fix").alias("later"),
        )
    )
    periods = sequence(
        period_number(second, period_seconds),
        period_number(second + within_seconds, period_seconds),
    )
    probes = (
        moving_fixes.withColumn("band", explode(_two_nearest_cells(grid_y)))
        .withColumn("columns", num_columns)
        .withColumn(
            "column",
            explode(
                F.slice(
                    _two_nearest_cells(grid_x), 1, least("columns", lit(2)).cast("int")
                )
            ),
        )
        .withColumn("period", explode(periods))
        .select(
            "period",
            "band",
            pmod("column", "columns").alias("column"),
            col("fix").alias("earlier"),
        )
    )

    salt_counts = indexed.groupBy(*_CELL_KEYS).agg(
        ceil(count("*") / fixes_per_cell).alias("salts")
    )
    skewed_cells = lookup_table(salt_counts.filter("salts > 1"))
    num_salts = coalesce("salts", lit(1))
    indexed = indexed.join(skewed_cells, _CELL_KEYS, "left").withColumn(
        "salt", pmod(xxhash64("later"), num_salts)
    )
    probes = probes.join(skewed_cells, _CELL_KEYS, "left").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return probes.join(indexed, [*_CELL_KEYS, "salt"]).select("earlier", "later")


def find_encounters(
    fixes: DataFrame,
    range_km: float = RANGE_KM,
    within_seconds: int = MAX_TIME_DIFF_SECONDS,
    fixes_per_cell: int = FIXES_PER_CELL,
) -> DataFrame:
    """Aggregate contacts (pairs of fixes close in both space and time) by vessel pair and UTC day."""
    moving_fixes = fixes.filter(col("sog") >= MIN_SPEED_KNOTS).select(
        struct("mmsi", "second", *COORDINATE_COLUMNS).alias("fix")
    )
    radius_deg = math.degrees(range_km / EARTH_RADIUS_KM) * 1.001
    contact_time = col("earlier.second")
    return (
        _find_candidate_pairs(
            checkpoint(moving_fixes), radius_deg, within_seconds, fixes_per_cell
        )
        .filter(
            "earlier.mmsi != later.mmsi AND (earlier.second, earlier.mmsi) < (later.second, later.mmsi)"
        )
        .filter(col("later.second") - contact_time <= within_seconds)
        .filter(F.abs(col("later.latitude") - col("earlier.latitude")) <= radius_deg)
        .withColumn("km", distance_km(col("earlier"), col("later")))
        .filter(col("km") <= range_km)
        .groupBy(
            least("earlier.mmsi", "later.mmsi").alias("mmsi_a"),
            greatest("earlier.mmsi", "later.mmsi").alias("mmsi_b"),
            utc_date(contact_time).alias("contact_date"),
        )
        .agg(
            count("*").alias("contact_count"),
            timestamp_seconds(F.min(contact_time)).alias("first_ts"),
            timestamp_seconds(F.max(contact_time)).alias("last_ts"),
            F.min("km").alias("min_distance_km"),
        )
    )
