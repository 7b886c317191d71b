"""Geospatial helpers for coordinates, bounding boxes and distances."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    conv,
    cos,
    least,
    lit,
    radians,
    signum,
    sin,
    sqrt,
)

from pinpost.functions.times import floor_div

EARTH_RADIUS_M = 6_371_008.8


@dataclass(frozen=True)
class Box:
    """A latitude and longitude range in degrees. All four bounds are inclusive."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float

    def __post_init__(self) -> None:
        if not (self.lat_min <= self.lat_max and self.lon_min <= self.lon_max):
            raise ValueError(f"The lower bounds must not exceed the upper ones: {self}")

    def contains(self, lat: str = "lat", lon: str = "lon") -> Column:
        """Check whether a point is inside the box. Null or NaN coordinates never match."""
        return _between(lat, self.lat_min, self.lat_max) & _between(
            lon, self.lon_min, self.lon_max
        )


GLOBE = Box(-90.0, 90.0, -180.0, 180.0)

# Approximate bounds of the United Kingdom. Points outside them can't have a postcode.
UNITED_KINGDOM = Box(49.9, 60.9, -8.6, 1.8)


def _between(col_name: str, lower: float, upper: float) -> Column:
    # Parquet predicate pushdown orders -0.0 below 0.0, so a bound at zero must include both.
    return col(col_name).between(float(lower) or -0.0, float(upper) or 0.0)


def distance_m(
    lat1: str = "lat",
    lon1: str = "lon",
    lat2: str = "result_lat",
    lon2: str = "result_lon",
) -> Column:
    """Return the haversine distance in metres between two valid points."""
    sin_half_dlat = sin(radians(col(lat2) - col(lat1)) / 2)
    sin_half_dlon = sin(radians(col(lon2) - col(lon1)) / 2)
    half_chord_squared = (
        sin_half_dlat**2 + cos(radians(lat1)) * cos(radians(lat2)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(half_chord_squared, lit(1.0))))


def unit_vector(lat: str, lon: str) -> tuple[Column, Column, Column]:
    """Convert a point to Cartesian (x, y, z) coordinates on the unit sphere."""
    lat_rad, lon_rad = radians(lat), radians(lon)
    return cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)


def grid_index(degrees_col: str, microdegrees_per_cell: int) -> Column:
    """Return a coordinate's grid cell index after rounding it to the nearest microdegree."""
    microdegrees = (col(degrees_col) * 1e6 + signum(degrees_col) / 2).cast("bigint")
    return floor_div(microdegrees, microdegrees_per_cell).cast("int")


def z_order(lat: str, lon: str) -> Column:
    """Return the Z-order (Morton) code of a valid point, which preserves spatial locality."""

    def spread_bits(degrees_col: str) -> Column:
        # Parsing a binary string as base 4 inserts a zero between adjacent bits.
        quantized = ((col(degrees_col) + 180) * 5e6).cast("bigint")
        return conv(F.bin(quantized), 4, 10).cast("bigint")

    return 2 * spread_bits(lat) + spread_bits(lon)
