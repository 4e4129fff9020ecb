"""Geospatial expressions for coordinate validation, distances and grid cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Each grid cell spans about 870 m from north to south.
CELLS_PER_DEGREE = 128


def is_valid_position(lat: Column, lon: Column) -> Column:
    """Check that the coordinates are in range and not (0, 0), which devices send when they have no GPS fix."""
    return lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the haversine distance in km between two positions given in degrees."""
    sin_half_dlat = F.sin(F.radians(lat2 - lat1) / 2)
    sin_half_dlon = F.sin(F.radians(lon2 - lon1) / 2)
    half_chord = F.sqrt(
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat1))
        * F.cos(F.radians(lat2))
        * sin_half_dlon
        * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def grid_cell(y: Column, x: Column) -> Column:
    """Build a grid cell struct that sorts by row and then by column."""
    return F.struct(y.cast("int").alias("y"), x.cast("int").alias("x"))


def position_to_cell(lat: Column, lon: Column) -> Column:
    """Return the grid cell that contains a position."""
    return grid_cell(F.floor(lat * CELLS_PER_DEGREE), F.floor(lon * CELLS_PER_DEGREE))
