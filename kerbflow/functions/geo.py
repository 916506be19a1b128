"""Column expressions for map projection, distances and grid cells."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbflow.functions.numeric import sum_columns

EARTH_RADIUS_KM = 6371.0
CELL_DEGREES = 0.001

# WGS84 ellipsoid and UTM grid constants.
_SEMI_MAJOR_AXIS_M = 6378137.0
_FLATTENING = 1 / 298.257223563
_UTM_SCALE = 0.9996
_FALSE_EASTING_M = 500_000.0

# Krueger's series to third order in the third flattening, accurate to a millimetre
# (Karney 2011, "Transverse Mercator with an accuracy of a few nanometers").
_N = _FLATTENING / (2 - _FLATTENING)
_ECCENTRICITY = math.sqrt(_FLATTENING * (2 - _FLATTENING))
_GRID_RADIUS_M = (
    _UTM_SCALE * _SEMI_MAJOR_AXIS_M / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
)
_SERIES = {
    2: _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16,
    4: 13 * _N**2 / 48 - 3 * _N**3 / 5,
    6: 61 * _N**3 / 240,
}


def utm_conformal_angles(lat: Column, lon: Column, zone: int) -> tuple[Column, Column]:
    """Compute the conformal angles `xi` and `eta`, the first step of projecting into a northern UTM zone.

    Both are null south of the equator, north of 84 degrees and more than 6 degrees from the zone's
    central meridian, which also excludes the (0, 0) coordinates reported by devices without a GPS fix.
    """
    lon_offset = lon - float(6 * zone - 183)
    in_zone = lat.between(0, 84) & lon_offset.between(-6, 6)
    sin_lat = F.sin(F.radians(lat))
    tangent = F.sinh(
        F.atanh(sin_lat) - _ECCENTRICITY * F.atanh(_ECCENTRICITY * sin_lat)
    )
    xi = F.atan2(tangent, F.cos(F.radians(lon_offset)))
    eta = F.atanh(F.sin(F.radians(lon_offset)) / F.sqrt(1 + tangent * tangent))
    return F.when(in_zone, xi), F.when(in_zone, eta)


def utm_easting_northing(xi: Column, eta: Column) -> tuple[Column, Column]:
    """Convert conformal angles to easting and northing on the ellipsoid, the second step of the projection."""
    x = eta + sum_columns(
        alpha * F.cos(k * xi) * F.sinh(k * eta) for k, alpha in _SERIES.items()
    )
    y = xi + sum_columns(
        alpha * F.sin(k * xi) * F.cosh(k * eta) for k, alpha in _SERIES.items()
    )
    return _FALSE_EASTING_M + _GRID_RADIUS_M * x, _GRID_RADIUS_M * y


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance in kilometres between two points given in degrees."""
    hav_lat = F.sin(F.radians(lat2 - lat1) / 2) ** 2
    hav_lon = F.sin(F.radians(lon2 - lon1) / 2) ** 2
    hav_angle = hav_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * hav_lon
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(hav_angle > 1, 1.0).otherwise(hav_angle)))
    )


def cell_index(degrees: Column) -> Column:
    """Return the nearest grid index; a lat/lon index pair identifies a cell about 100 m wide."""
    return F.rint(degrees / CELL_DEGREES).cast("long")
