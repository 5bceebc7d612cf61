"""Geospatial functions on a spherical Earth. Coordinates are in degrees and distances in metres."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
)

from skirmish.functions import ColumnOrName, as_column

# Mean radius of the Earth.
EARTH_RADIUS_M = 6_371_000.0

MAP_CELLS_PER_DEGREE = 1000.0


def haversine_m(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the great-circle distance in metres: null if any coordinate is null, NaN if any is non-finite."""

    def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.pow(sin(radians(as_column(end) - as_column(start)) / 2), 2)

    hav_angle = haversine(lat1, lat2) + cos(radians(lat1)) * cos(
        radians(lat2)
    ) * haversine(lon1, lon2)
    # Rounding can push `hav_angle` just outside [0, 1] at antipodes or beyond a pole. Clamping
    # discards null and NaN, so propagate them through a term that is zero for finite coordinates.
    clamped = least(greatest(hav_angle, lit(0.0)), lit(1.0))
    null_nan_term = sum(as_column(coord) * 0.0 for coord in (lat1, lon1, lat2, lon2))
    return asin(sqrt(clamped)) * (2 * EARTH_RADIUS_M) + null_nan_term


def midpoint(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the arithmetic mean of two coordinates. Longitudes that straddle the antimeridian average to near 0."""
    return (as_column(a) + as_column(b)) / 2


def to_xyz(
    lat: ColumnOrName = "latitude", lon: ColumnOrName = "longitude"
) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred Cartesian coordinates in metres, which are continuous at the poles and antimeridian."""
    lat_rad, lon_rad = radians(lat), radians(lon)
    xy_radius = cos(lat_rad) * EARTH_RADIUS_M
    return (
        xy_radius * cos(lon_rad),
        xy_radius * sin(lon_rad),
        sin(lat_rad) * EARTH_RADIUS_M,
    )


def to_degrees(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """Convert the Earth-centred direction vector (x, y, z) to latitude and longitude."""
    return F.degrees(atan2(z, sqrt(x * x + y * y))), F.degrees(atan2(y, x))


def is_finite(col: ColumnOrName) -> Column:
    """Check whether a value is finite. False for NaN too, because Spark orders NaN above infinity."""
    return F.abs(col) < math.inf


def is_valid_coordinate(
    lat: ColumnOrName = "latitude", lon: ColumnOrName = "longitude"
) -> Column:
    """Check whether latitude and longitude are both in range."""
    return as_column(lat).between(-90.0, 90.0) & as_column(lon).between(-180.0, 180.0)


def map_cell(degrees: ColumnOrName) -> Column:
    """Return the map grid row or column index for a coordinate. Cells are 0.001 degrees wide."""
    return floor(as_column(degrees) * MAP_CELLS_PER_DEGREE)
