"""Distance and proximity helpers using a spherical Earth model. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000.0


def coordinates_in_range() -> Column:
    """Check that `latitude` and `longitude` are both in range."""
    return F.expr("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")


def has_valid_position() -> Column:
    """Check that the coordinates are in range and not (0, 0), the feeds' placeholder for an unknown position."""
    return coordinates_in_range() & F.expr("latitude <> 0 OR longitude <> 0")


def haversine_metres(
    latitude: str, longitude: str, other_latitude: str, other_longitude: str
) -> Column:
    """Return the haversine distance in metres: exactly 0 for identical points, and null if any coordinate is null."""
    haversine = (
        f"pow(sin(radians({other_latitude} - {latitude}) / 2), 2) + cos(radians({latitude}))"
        f" * cos(radians({other_latitude})) * pow(sin(radians({other_longitude} - {longitude}) / 2), 2)"
    )
    return F.expr(f"asin(sqrt(IF({haversine} > 1, 1, {haversine})))") * (
        2 * EARTH_RADIUS_METRES
    )


def to_cartesian_metres() -> list[Column]:
    """Return Earth-centred x, y and z coordinates, which avoid grid discontinuities at the poles and the date line."""
    lat_radians = F.radians("latitude")
    lon_radians = F.radians("longitude")
    xy_radius = F.cos(lat_radians) * EARTH_RADIUS_METRES
    return [
        xy_radius * F.cos(lon_radians),
        xy_radius * F.sin(lon_radians),
        F.sin(lat_radians) * EARTH_RADIUS_METRES,
    ]
