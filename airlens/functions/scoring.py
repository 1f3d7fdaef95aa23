"""Outdoor activity score, decision label, confidence and explanation text.

Score = 100 minus four penalties, floored at 0 and shown to one decimal:
    air          min(70, 1.35 x PM2.5), a missing PM2.5 counted as 50
    rain         min(15, 0.15 x rain probability), missing as 0
    temperature  3 per degree of apparent temperature above 36, or 2 per degree
                 below 15, capped at 15; missing costs nothing
    uv           2 x max(0, UV - 5), missing as 0
The label uses the unrounded score.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airlens.functions.calendar import round_half_away

# Decision labels shown to users, best first, with their lower score bounds.
LABEL_GOOD = "Phù hợp hơn"
LABEL_CONSIDER = "Cân nhắc"
LABEL_LIMIT = "Nên hạn chế"
GOOD_FROM = 70.0
CONSIDER_FROM = 45.0


def air_penalty(pm25: Column) -> Column:
    return F.least(F.lit(70.0), F.coalesce(pm25, F.lit(50.0)) * F.lit(1.35))


def rain_penalty(rain_probability: Column) -> Column:
    return F.least(F.lit(15.0), F.coalesce(rain_probability, F.lit(0.0)) * F.lit(0.15))


def temperature_penalty(apparent: Column) -> Column:
    return (
        F.when(apparent > 36, F.least(F.lit(15.0), (apparent - F.lit(36.0)) * F.lit(3.0)))
        .when(apparent < 15, F.least(F.lit(15.0), (F.lit(15.0) - apparent) * F.lit(2.0)))
        .otherwise(F.lit(0.0))
    )


def uv_penalty(uv: Column) -> Column:
    return F.greatest(F.lit(0.0), F.coalesce(uv, F.lit(0.0)) - F.lit(5.0)) * F.lit(2.0)


def raw_score(pm25: Column, rain_probability: Column, apparent: Column, uv: Column) -> Column:
    """Unrounded score before the floor at 0 (penalties subtracted in a fixed order)."""
    return (
        F.lit(100.0)
        - air_penalty(pm25)
        - rain_penalty(rain_probability)
        - temperature_penalty(apparent)
        - uv_penalty(uv)
    )


def outdoor_score(raw: Column) -> Column:
    return round_half_away(F.greatest(F.lit(0.0), raw), 1)


def decision_label(score: Column) -> Column:
    return (
        F.when(score >= GOOD_FROM, F.lit(LABEL_GOOD))
        .when(score >= CONSIDER_FROM, F.lit(LABEL_CONSIDER))
        .otherwise(F.lit(LABEL_LIMIT))
    )


def confidence_level(pm25: Column, temperature: Column, aligned: Column, lead: Column) -> Column:
    """``MEDIUM`` when PM2.5 and temperature exist, vintages align and lead <= 24 h; else ``LOW``."""
    ok = pm25.isNotNull() & temperature.isNotNull() & F.coalesce(aligned, F.lit(False)) & (lead <= 24)
    return F.when(ok, F.lit("MEDIUM")).otherwise(F.lit("LOW"))


def explanation(pm25: Column, rain_probability: Column, apparent: Column, temperature: Column) -> Column:
    """``PM2.5 <x> µg/m³; mưa <y>%; cảm nhận <z> °C`` (x, y missing as 0; z falls back to air temperature)."""
    return F.concat_ws(
        "",
        F.lit("PM2.5 "),
        round_half_away(F.coalesce(pm25, F.lit(0.0)), 1).cast("string"),
        F.lit(" µg/m³; mưa "),
        round_half_away(F.coalesce(rain_probability, F.lit(0.0)), 0).cast("string"),
        F.lit("%; cảm nhận "),
        round_half_away(F.coalesce(apparent, temperature), 1).cast("string"),
        F.lit(" °C"),
    )
