"""Coordinate parsing and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from layerflow.functions.text import is_blank, strip_space

EARTH_RADIUS_KM = 6371.0088
_DECIMAL_PATTERN = "\\A[+-]?[0-9]+(\\.[0-9]+)?\\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c) -> Column:
    """The number in text that is a plain decimal (sign, digits, fraction; no exponent), else null."""
    s = strip_space(_col(c))
    return F.when(s.rlike(_DECIMAL_PATTERN), s.try_cast("double"))


def coordinate_status(lon_text, lat_text) -> Column:
    """'missing', 'unparsable', 'out_of_range' or 'ok', the first that applies."""
    lon_text, lat_text = _col(lon_text), _col(lat_text)
    lon, lat = parse_decimal(lon_text), parse_decimal(lat_text)
    missing = lon_text.isNull() | lat_text.isNull() | is_blank(lon_text) | is_blank(lat_text)
    return (F.when(missing, F.lit("missing"))
            .when(lon.isNull() | lat.isNull(), F.lit("unparsable"))
            .when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), F.lit("out_of_range"))
            .otherwise(F.lit("ok")))


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in kilometres between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
