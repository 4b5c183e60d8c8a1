"""Geospatial expressions using a spherical Earth model.

A position is stored in the `latitude` and `longitude` columns, in degrees. A second position in
the same row uses the column prefix `other_`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def distance_km() -> Column:
    """Compute the great-circle (haversine) distance between a row's two positions."""
    haversine = F.expr("""pow(sin(radians(other_latitude - latitude) / 2), 2)
        + cos(radians(latitude)) * cos(radians(other_latitude))
        * pow(sin(radians(other_longitude - longitude) / 2), 2)""")
    return F.asin(F.sqrt(F.least(haversine, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def cartesian_coordinates() -> dict[str, Column]:
    """Convert the position to Earth-centred `x`, `y` and `z` coordinates, in km.

    A 3D grid over these has no discontinuity at the antimeridian and no distortion at the poles.
    """
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    axis_distance = F.cos(latitude) * EARTH_RADIUS_KM
    return {
        "x": axis_distance * F.cos(longitude),
        "y": axis_distance * F.sin(longitude),
        "z": F.sin(latitude) * EARTH_RADIUS_KM,
    }


def grid_cell_3d(cell_size_km: Column | float) -> Column:
    """Return the cubic grid cell that contains a row's `x`, `y` and `z`."""
    return F.struct(*[F.floor(F.col(axis) / cell_size_km).alias(axis) for axis in AXES])


def grid_index(column: str, cell_degrees: float) -> Column:
    """Return the grid cell index of a latitude or longitude, with the origin at zero degrees."""
    return F.floor(F.col(column) / cell_degrees)
