"""Geometry on a spherical earth. A point is a struct with ``latitude`` and ``longitude`` in degrees."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    atan2,
    col,
    cos,
    degrees,
    hypot,
    nanvl,
    pi,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0
KM_PER_NAUTICAL_MILE = 1.852


def position_struct() -> Column:
    """Return the row's coordinates as a point struct."""
    return struct("latitude", "longitude")


def has_valid_coordinates() -> Column:
    """Return whether the row's coordinates are in range; false for NaN and null if one is missing."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def distance_km(a: Column, b: Column) -> Column:
    """Return the great-circle (haversine) distance; exactly 0 for equal points and null if either is null."""
    sin_half_dlat = sin(radians(b["latitude"] - a["latitude"]) / 2)
    sin_half_dlon = sin(radians(b["longitude"] - a["longitude"]) / 2)
    cos_product = cos(radians(a["latitude"])) * cos(radians(b["latitude"]))
    half_angle = asin(
        sqrt(
            sin_half_dlat * sin_half_dlat
            + cos_product * (sin_half_dlon * sin_half_dlon)
        )
    )
    # For antipodal points, rounding can push the sine just above 1, making asin return NaN.
    return 2 * EARTH_RADIUS_KM * nanvl(half_angle, pi() / 2)


def array_distance_km(
    lat_a: np.ndarray, lon_a: np.ndarray, lat_b: np.ndarray, lon_b: np.ndarray
) -> np.ndarray:
    """NumPy equivalent of ``distance_km`` for use inside a task."""
    sin_half_dlat = np.sin(np.radians(lat_b - lat_a) / 2)
    sin_half_dlon = np.sin(np.radians(lon_b - lon_a) / 2)
    cos_product = np.cos(np.radians(lat_a)) * np.cos(np.radians(lat_b))
    return (
        2
        * EARTH_RADIUS_KM
        * np.arcsin(
            np.sqrt(
                np.minimum(
                    sin_half_dlat * sin_half_dlat
                    + cos_product * (sin_half_dlon * sin_half_dlon),
                    1.0,
                )
            )
        )
    )


def wrap_degrees(angle: Column) -> Column:
    """Normalise an angle to -180..180. The input must be at most 360 degrees out of range."""
    return angle + when(angle > 180, -360.0).when(angle < -180, 360.0).otherwise(0.0)


def array_wrap_degrees(angle: np.ndarray) -> np.ndarray:
    """NumPy equivalent of ``wrap_degrees`` for use inside a task."""
    return angle - 360.0 * (angle > 180) + 360.0 * (angle < -180)


def interpolate(a: Column, b: Column, second: Column) -> Column:
    """Linearly interpolate at ``second`` between points with a ``second`` field, using the shorter longitude arc."""
    fraction = (second - a["second"]) / (b["second"] - a["second"])
    latitude = a["latitude"] + (b["latitude"] - a["latitude"]) * fraction
    longitude = wrap_degrees(
        a["longitude"] + wrap_degrees(b["longitude"] - a["longitude"]) * fraction
    )
    return struct(latitude.alias("latitude"), longitude.alias("longitude"))


def unit_vector(point: Column) -> list[Column]:
    """Convert a point to x, y and z on the unit sphere, avoiding special cases at the poles and antimeridian."""
    latitude = radians(point["latitude"])
    longitude = radians(point["longitude"])
    return [
        cos(latitude) * cos(longitude),
        cos(latitude) * sin(longitude),
        sin(latitude),
    ]


def vector_to_point(x: Column, y: Column, z: Column) -> Column:
    """Convert a Cartesian vector to a point. The vector does not need to be normalised."""
    latitude = degrees(atan2(z, hypot(x, y)))
    longitude = degrees(atan2(y, x))
    return struct(latitude.alias("latitude"), longitude.alias("longitude"))
