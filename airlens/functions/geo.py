"""Great-circle distance and custom-point keys."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

EARTH_RADIUS_KM = 6371.0088
VN_LAT = (7.0, 24.0)
VN_LON = (102.0, 116.0)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance on a sphere of radius 6371.0088 km, the arcsine argument capped at 1."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _format_key(lat: pd.Series, lon: pd.Series) -> pd.Series:
    keys = [
        f"custom_{a:.5f}_{b:.5f}".replace(".", "p").replace("-", "m") if pd.notna(a) and pd.notna(b) else None
        for a, b in zip(lat, lon)
    ]
    return pd.Series(keys, dtype=object)


_format_key_udf = F.pandas_udf(_format_key, StringType())


def point_key(lat: Column, lon: Column) -> Column:
    """``custom_<lat>_<lon>`` at 5 decimals, with ``.`` as ``p`` and ``-`` as ``m``.

    Rounding to 5 decimals must follow the exact binary value of the double
    (14.912465 is stored just below ...465 and becomes 14.91246); Spark's
    ``format_string`` rounds the shortest decimal text instead, so this small
    formatting step runs as an Arrow-batched Pandas UDF.
    """
    return _format_key_udf(lat, lon)
