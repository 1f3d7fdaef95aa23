"""Calendar expressions: Vietnam wall clock, UTC date, business date and forecast lead.

Vietnam keeps UTC+7 all year, so the wall clock is a fixed shift of the
instant.  The business day used by the daily index runs from 01:00 to 00:59
local time, i.e. it is the date of (local time - 1 hour).  The two calendars
(``_utc`` and ``_vn``) must never be joined to each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VN_UTC_OFFSET_HOURS = 7
BUSINESS_DAY_SHIFT_HOURS = 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hours(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(n))


def local_wall_clock(ts, offset_hours: int = VN_UTC_OFFSET_HOURS) -> Column:
    """The UTC instant as a zoneless local wall clock (session zone is UTC)."""
    return (_col(ts) + hours(offset_hours)).cast("timestamp_ntz")


def utc_date(ts) -> Column:
    return F.to_date(_col(ts))


def business_date(ts, offset_hours: int = VN_UTC_OFFSET_HOURS) -> Column:
    """Date of (local time - 1 hour): 18:00Z of D-1 up to 17:59:59.999999Z of D belong to D."""
    return F.to_date(_col(ts) + hours(offset_hours - BUSINESS_DAY_SHIFT_HOURS))


def with_calendars(df: DataFrame, ts: str, prefix: str = "observed", offset_hours: int = VN_UTC_OFFSET_HOURS) -> DataFrame:
    """Add ``<prefix>_at_local``, ``data_date_utc`` and ``data_date_vn`` for the instant column ``ts``."""
    return (
        df.withColumn(f"{prefix}_at_local", local_wall_clock(ts, offset_hours))
        .withColumn("data_date_utc", utc_date(ts))
        .withColumn("data_date_vn", business_date(ts, offset_hours))
    )


def hour_of(ts) -> Column:
    return F.date_trunc("hour", _col(ts))


def lead_hours(issued, valid) -> Column:
    """Hour boundaries crossed from issue to valid time (both truncated to the hour first)."""
    diff = F.unix_seconds(hour_of(valid)) - F.unix_seconds(hour_of(issued))
    return F.floor(diff / F.lit(3600)).cast("bigint")


def lead_band(lead: Column) -> Column:
    """``1-24h`` up to 24 (zero and negative leads included), ``25-48h`` up to 48, else ``49-72h``."""
    return F.when(lead <= 24, "1-24h").when(lead <= 48, "25-48h").otherwise("49-72h")


def minutes_between(later, earlier) -> Column:
    """Signed minutes from ``earlier`` to ``later`` as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(60_000_000.0)


def hours_between(later, earlier) -> Column:
    """Signed hours from ``earlier`` to ``later`` as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3_600_000_000.0)


def round_half_away(x: Column, digits: int = 0) -> Column:
    """Round half away from zero after scaling, as ``round(x, d)`` does in most SQL engines.

    Spark's ``round`` on a double rounds the exact binary value, so
    56.849999999999994 becomes 56.8; scaling first gives 56.9.
    """
    if digits == 0:
        return F.round(x)
    scale = float(10**digits)
    return F.round(x * F.lit(scale)) / F.lit(scale)
