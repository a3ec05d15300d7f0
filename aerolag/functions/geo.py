"""Geospatial expressions for a spherical Earth, with coordinates in degrees."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


@dataclass(frozen=True)
class BoundingBox:
    """A latitude/longitude bounding box with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def contains(self, latitude: Column, longitude: Column) -> Column:
        """Return whether a position is inside the box; false if either coordinate is null."""
        in_bounds = latitude.between(self.south, self.north) & longitude.between(
            self.west, self.east
        )
        return F.coalesce(in_bounds, F.lit(False))


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between two structs with ``latitude`` and ``longitude``."""

    def haversine(axis: str) -> Column:
        return F.pow(F.sin(F.radians(end[axis] - start[axis]) / 2), 2)

    cos_lat_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    half_chord = F.sqrt(
        F.abs(haversine("latitude") + cos_lat_product * haversine("longitude"))
    )
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def unit_vector(position: Column) -> tuple[Column, Column, Column]:
    """Convert a position to an (x, y, z) unit vector, avoiding pole and antimeridian edge cases."""
    latitude = F.radians(position["latitude"])
    longitude = F.radians(position["longitude"])
    return (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )
