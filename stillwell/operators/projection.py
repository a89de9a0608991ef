"""UTM to WGS84 conversion using native column expressions.

Uses Krüger's inverse series to third order, accurate to about a millimetre within a zone; see Karney,
"Transverse Mercator with an accuracy of a few nanometers", Journal of Geodesy 85 (2011).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwell.functions.levels import is_finite

# WGS84 ellipsoid and UTM grid parameters.
SEMI_MAJOR_AXIS_M = 6_378_137
FLATTENING = 1 / 298.257223563
CENTRAL_SCALE = 0.9996
FALSE_EASTING_M = 500_000

_N = FLATTENING / (2 - FLATTENING)
_METRES_PER_RADIAN = (
    CENTRAL_SCALE * SEMI_MAJOR_AXIS_M / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
)
_GRID_TO_SPHERE_COEFFS = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96,
    _N**2 / 48 + _N**3 / 15,
    17 * _N**3 / 480,
)
_CONFORMAL_TO_LATITUDE_COEFFS = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3,
    7 * _N**2 / 3 - 8 * _N**3 / 5,
    56 * _N**3 / 15,
)


def with_lon_lat(
    df: DataFrame, easting: str = "easting", northing: str = "northing", zone: int = 32
) -> DataFrame:
    """Add `lon` and `lat` in degrees for a northern UTM zone; both are null unless the inputs are finite."""
    has_finite_coords = is_finite(easting) & is_finite(northing)
    grid_coords = {
        "_xi": F.when(
            has_finite_coords, F.col(northing).cast("double") / _METRES_PER_RADIAN
        ),
        "_eta": (F.col(easting).cast("double") - FALSE_EASTING_M) / _METRES_PER_RADIAN,
    }
    sphere_coords = {
        "_xi": F.expr(
            f"_xi - {_series_expansion_sql(_GRID_TO_SPHERE_COEFFS, 'sin({k} * _xi) * cosh({k} * _eta)')}"
        ),
        "_eta": F.expr(
            f"_eta - {_series_expansion_sql(_GRID_TO_SPHERE_COEFFS, 'cos({k} * _xi) * sinh({k} * _eta)')}"
        ),
    }
    geographic_coords = {
        "lon": F.expr(f"{6 * zone - 183} + degrees(atan2(sinh(_eta), cos(_xi)))"),
        "lat": F.expr(
            f"degrees(_chi + {_series_expansion_sql(_CONFORMAL_TO_LATITUDE_COEFFS, 'sin({k} * _chi)')})"
        ),
    }
    return (
        df.withColumns(grid_coords)
        .withColumns(sphere_coords)
        .withColumn("_chi", F.expr("asin(sin(_xi) / cosh(_eta))"))
        .withColumns(geographic_coords)
        .drop("_xi", "_eta", "_chi")
    )


def _series_expansion_sql(coefficients: tuple[float, ...], term_template: str) -> str:
    """Build SQL that sums each coefficient times `term_template`, substituting 2, 4, 6 for `{k}`."""
    terms = (
        f"{coefficient!r}D * {term_template.format(k=2 * j)}"
        for j, coefficient in enumerate(coefficients, start=1)
    )
    return f"({' + '.join(terms)})"
