"""Geospatial column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000


def is_valid_coordinate(lon: Column | str, lat: Column | str) -> Column:
    return (F.abs(lon) <= 180) & (F.abs(lat) <= 90)


def haversine_distance_m(
    lon1: Column, lat1: Column, lon2: Column, lat2: Column
) -> Column:
    """Return the haversine distance in metres, which stays accurate for points centimetres apart."""
    sin_half_dlat = F.sin(F.radians(lat2 - lat1) / 2)
    sin_half_dlon = F.sin(F.radians(lon2 - lon1) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat1))
        * F.cos(F.radians(lat2))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.sqrt(haversine), F.lit(1.0)))


def to_ecef_mm(lon: Column | str, lat: Column | str) -> tuple[Column, Column, Column]:
    """Return spherical ECEF x, y and z in whole millimetres, avoiding edge cases at the poles and antimeridian."""
    lon_rad, lat_rad = F.radians(lon), F.radians(lat)
    unit_vector = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    x, y, z = (
        F.rint(component * (EARTH_RADIUS_M * 1000.0)).cast("long")
        for component in unit_vector
    )
    return x, y, z
