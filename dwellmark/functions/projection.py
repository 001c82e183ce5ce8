"""Convert UTM coordinates to longitude and latitude using native column arithmetic.

The inverse projection is Krüger's series to fifth order, as given in C. F. F. Karney, "Transverse
Mercator with an accuracy of a few nanometers", Journal of Geodesy 85 (2011).
"""

from dwellmark.functions.sql import literal

WGS84_EPSG = 4326
FIRST_UTM_CODE, LAST_UTM_CODE = 25828, 25838

# GRS80 ellipsoid and UTM grid parameters.
_SEMI_MAJOR_AXIS = 6378137.0
_FLATTENING = 1 / 298.257222101
_SCALE = 0.9996
_FALSE_EASTING = 500000.0

_N = _FLATTENING / (2 - _FLATTENING)
_METRES_PER_RADIAN = _SCALE * _SEMI_MAJOR_AXIS / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)

# Series coefficients for mapping grid coordinates to the conformal sphere.
_BETA = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360 - 81 * _N**5 / 512,
    _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440 + 46 * _N**5 / 105,
    17 * _N**3 / 480 - 37 * _N**4 / 840 - 209 * _N**5 / 4480,
    4397 * _N**4 / 161280 - 11 * _N**5 / 504,
    4583 * _N**5 / 161280,
)
# Series coefficients for converting conformal latitude to geographic latitude.
_DELTA = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45 + 26 * _N**5 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45 + 2704 * _N**5 / 315,
    56 * _N**3 / 15 - 136 * _N**4 / 35 - 1262 * _N**5 / 105,
    4279 * _N**4 / 630 - 332 * _N**5 / 35,
    4174 * _N**5 / 315,
)


def is_supported_epsg(epsg: str) -> str:
    """Check whether an EPSG code is WGS84 or one of the northern UTM zones 28 to 38 on GRS80."""
    is_utm = f"{epsg} BETWEEN {FIRST_UTM_CODE} AND {LAST_UTM_CODE}"
    return f"coalesce({epsg} = {WGS84_EPSG} OR {is_utm}, false)"


def to_degrees(ring: str, epsg: str) -> str:
    """Convert an array of ``[x, y]`` positions in a supported CRS to ``[longitude, latitude]``.

    Each step is a separate ``transform``, so intermediate values are computed once and referenced by name.
    """
    metres_per_radian = literal(_METRES_PER_RADIAN)
    scaled = f"struct(p[1] / {metres_per_radian} AS xi, (p[0] - {literal(_FALSE_EASTING)}) / {metres_per_radian} AS eta)"
    spherical = f"""struct(
        p.xi - {_series_expr(_BETA, "sin({k} * p.xi) * cosh({k} * p.eta)")} AS xi,
        p.eta - {_series_expr(_BETA, "cos({k} * p.xi) * sinh({k} * p.eta)")} AS eta)"""
    conformal = """struct(
        atan2(sinh(p.eta), cos(p.xi)) AS from_meridian, asin(sin(p.xi) / cosh(p.eta)) AS chi)"""
    geographic = f"""array(
        {epsg} % 100 * 6 - 183 + degrees(p.from_meridian),
        degrees(p.chi + {_series_expr(_DELTA, "sin({k} * p.chi)")}))"""
    converted = ring
    for step in (scaled, spherical, conformal, geographic):
        converted = f"transform({converted}, p -> {step})"
    return f"if({epsg} = {WGS84_EPSG}, {ring}, {converted})"


def _series_expr(coefficients: tuple[float, ...], term_template: str) -> str:
    terms = (
        f"{literal(coefficient)} * {term_template.format(k=2 * order)}"
        for order, coefficient in enumerate(coefficients, start=1)
    )
    return "(" + " + ".join(terms) + ")"
