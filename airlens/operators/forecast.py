"""Forecast serving: newest vintage, pivot, scores, horizon, current conditions, windows and rankings.

A served row carries exactly one air vintage and at most one weather vintage:
the newest issue time **per location** is taken whole, never per pollutant or
hour, so a pollutant missing from the newest vintage stays missing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions import scoring as SC
from airlens.functions.calendar import hour_of, hours, lead_hours, local_wall_clock, minutes_between, round_half_away
from airlens.operators.joins import registry, with_scalars
from airlens.operators.ordering import keep_keys, top_k, with_position

FORECAST_POLLUTANTS = ("pm25", "pm10", "no2", "o3", "so2", "co")
FRESH_HOURS = 7
DELAYED_HOURS = 13


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def newest_vintage(df: DataFrame, location: str = "location_key", issued: str = "forecast_issued_at_utc") -> DataFrame:
    """All rows of each location's greatest issue time.

    The per-location maxima form a key table with one row per place, small
    enough for Spark to broadcast.  Works on raw rows too: choosing the vintage
    before staging keeps the older ones out of the deduplication.
    """
    newest = df.groupBy(location).agg(F.max(issued).alias(issued))
    return df.join(newest, [location, issued], "left_semi")


VINTAGE_COLUMNS = ["location_key", "province_code", "forecast_issued_at_utc", "valid_at_utc", "pollutant", "concentration"]


def latest_vintage(staged_air: DataFrame) -> DataFrame:
    """Air rows of each location's newest vintage."""
    return newest_vintage(staged_air).select(*VINTAGE_COLUMNS)


def pivot_pollutants(air: DataFrame) -> DataFrame:
    """One row per location, vintage and valid hour with ``<pollutant>_ugm3`` columns (absent as NULL)."""
    return air.groupBy("location_key", "province_code", "forecast_issued_at_utc", "valid_at_utc").agg(
        *[
            F.max(F.when(F.col("pollutant") == p, F.col("concentration"))).alias(f"{p}_ugm3")
            for p in FORECAST_POLLUTANTS
        ]
    )


def serving_forecast(staged_air: DataFrame, staged_weather: DataFrame, provinces: DataFrame) -> DataFrame:
    """Serving rows per location and valid hour, scored for outdoor activity.

    Newest air vintage pivoted and inner-joined to the province registry; the
    newest weather vintage left-joined on location and valid hour.  Both issue
    times are kept, with their null-safe equality as ``is_vintage_aligned``.
    """
    return serve_vintage(newest_vintage(staged_air), newest_vintage(staged_weather), provinces)


def serve_vintage(vintage_air: DataFrame, vintage_weather: DataFrame, provinces: DataFrame) -> DataFrame:
    """Serving rows from staged rows that hold one vintage per location."""
    air = pivot_pollutants(vintage_air).withColumnRenamed("forecast_issued_at_utc", "air_forecast_issued_at_utc")
    air = air.join(registry(provinces.select("province_code")), "province_code", "inner")
    weather = vintage_weather.select(
        "location_key",
        "valid_at_utc",
        F.col("forecast_issued_at_utc").alias("weather_forecast_issued_at_utc"),
        "temperature_c",
        "apparent_temperature_c",
        "relative_humidity_pct",
        "precipitation_probability_pct",
        "precipitation_mm",
        "wind_speed_kmh",
        "wind_direction_deg",
        "uv_index",
    )
    joined = air.join(weather, ["location_key", "valid_at_utc"], "left")
    aligned = F.col("air_forecast_issued_at_utc").eqNullSafe(F.col("weather_forecast_issued_at_utc"))
    lead = lead_hours(F.col("air_forecast_issued_at_utc"), F.col("valid_at_utc"))
    pm25, rain = F.col("pm25_ugm3"), F.col("precipitation_probability_pct")
    apparent, uv, temp = F.col("apparent_temperature_c"), F.col("uv_index"), F.col("temperature_c")
    raw = SC.raw_score(pm25, rain, apparent, uv)
    return joined.select(
        "location_key",
        "province_code",
        "valid_at_utc",
        local_wall_clock("valid_at_utc").alias("valid_at_local"),
        "air_forecast_issued_at_utc",
        "weather_forecast_issued_at_utc",
        aligned.alias("is_vintage_aligned"),
        lead.alias("lead_hours"),
        *[f"{p}_ugm3" for p in FORECAST_POLLUTANTS],
        "temperature_c",
        "apparent_temperature_c",
        "relative_humidity_pct",
        "precipitation_probability_pct",
        "precipitation_mm",
        "wind_speed_kmh",
        "wind_direction_deg",
        "uv_index",
        SC.air_penalty(pm25).alias("air_penalty"),
        SC.rain_penalty(rain).alias("rain_penalty"),
        SC.temperature_penalty(apparent).alias("temperature_penalty"),
        SC.uv_penalty(uv).alias("uv_penalty"),
        SC.outdoor_score(raw).alias("outdoor_score"),
        SC.decision_label(raw).alias("decision_label"),
        SC.confidence_level(pm25, temp, aligned, lead).alias("confidence_level"),
        SC.explanation(pm25, rain, apparent, temp).alias("decision_explanation"),
        F.lit("MODELED_ONLY").alias("coverage_tier"),
    )


SERVING_COLUMNS = [
    "location_key",
    "province_code",
    "valid_at_utc",
    "air_forecast_issued_at_utc",
    "weather_forecast_issued_at_utc",
    "is_vintage_aligned",
    "lead_hours",
    *[f"{p}_ugm3" for p in FORECAST_POLLUTANTS],
    "temperature_c",
    "apparent_temperature_c",
    "precipitation_probability_pct",
    "uv_index",
    "outdoor_score",
    "decision_label",
    "confidence_level",
    "decision_explanation",
    "coverage_tier",
]


def forecast_horizon(serving: DataFrame, as_of, horizon_hours: int = 72) -> DataFrame:
    """Rows with hour(as_of) - 1 h <= valid < hour(as_of) + horizon."""
    h = hour_of(_ts(as_of))
    return serving.where(
        (F.col("valid_at_utc") >= h - hours(1)) & (F.col("valid_at_utc") < h + hours(horizon_hours))
    )


def current_conditions(serving: DataFrame, as_of) -> DataFrame:
    """Per location, the served row nearest ``as_of`` in either direction, even when expired.

    Ties at half past go to the earlier valid time.  Ages are signed minutes,
    rounded.  Exhausted when the last valid time is before hour(as_of) - 1 h.
    Freshness follows the age of the air vintage: up to 7 h ``FRESH``, up to
    13 h ``DELAYED``, else ``STALE``.
    """
    at = _ts(as_of)
    distance = F.abs(F.unix_micros(F.col("valid_at_utc")) - F.unix_micros(at))
    others = [c for c in serving.columns if c not in ("location_key", "valid_at_utc")]
    nearest = serving.groupBy("location_key").agg(
        F.min(F.struct(distance.alias("_d"), F.col("valid_at_utc"), *others)).alias("_n"),
        F.max("valid_at_utc").alias("forecast_horizon_end_utc"),
    )
    flat = nearest.select(
        "location_key",
        "forecast_horizon_end_utc",
        F.col("_n.valid_at_utc").alias("valid_at_utc"),
        *[F.col(f"_n.{c}").alias(c) for c in others],
    )
    age_hours = (F.unix_micros(at) - F.unix_micros(F.col("air_forecast_issued_at_utc"))) / F.lit(3_600_000_000.0)
    return flat.select(
        "location_key",
        at.alias("as_of_utc"),
        "valid_at_utc",
        "forecast_horizon_end_utc",
        round_half_away(minutes_between(at, F.col("valid_at_utc"))).cast("bigint").alias("data_age_minutes"),
        round_half_away(minutes_between(at, F.col("air_forecast_issued_at_utc"))).cast("bigint").alias(
            "forecast_age_minutes"
        ),
        (F.col("forecast_horizon_end_utc") < hour_of(at) - hours(1)).alias("is_forecast_horizon_exhausted"),
        F.when(age_hours <= FRESH_HOURS, "FRESH")
        .when(age_hours <= DELAYED_HOURS, "DELAYED")
        .otherwise("STALE")
        .alias("freshness_status"),
        *[c for c in others],
    )


CURRENT_COLUMNS = [
    "location_key",
    "as_of_utc",
    "valid_at_utc",
    "forecast_horizon_end_utc",
    "data_age_minutes",
    "forecast_age_minutes",
    "is_forecast_horizon_exhausted",
    "freshness_status",
    "pm25_ugm3",
    "outdoor_score",
]


def _next_hours(df: DataFrame, as_of, horizon_hours: int) -> DataFrame:
    h = hour_of(_ts(as_of))
    return df.where((F.col("valid_at_utc") >= h) & (F.col("valid_at_utc") < h + hours(horizon_hours)))


def contiguous_windows(serving: DataFrame, as_of, durations: Sequence[int] = (2, 3), horizon_hours: int = 72) -> DataFrame:
    """Every run of 2 or 3 adjacent complete hours per location, scored by its worst hour and ranked.

    Eligible hours lie in [hour(as_of), +72 h) and have PM2.5, both
    temperatures, rain probability and UV.  ``lead`` over eligible hours finds
    the members; a run must be one hour apart at each step, so a missing hour
    is never bridged.  Windows overlap; the end is exclusive.
    """
    eligible = _next_hours(serving, as_of, horizon_hours).where(
        F.col("pm25_ugm3").isNotNull()
        & F.col("temperature_c").isNotNull()
        & F.col("apparent_temperature_c").isNotNull()
        & F.col("precipitation_probability_pct").isNotNull()
        & F.col("uv_index").isNotNull()
    )
    w = Window.partitionBy("location_key").orderBy("valid_at_utc")
    longest = max(durations)
    seq = eligible.select(
        "location_key",
        "valid_at_utc",
        "outdoor_score",
        "confidence_level",
        *[F.lead("valid_at_utc", i).over(w).alias(f"_t{i}") for i in range(1, longest)],
        *[F.lead("outdoor_score", i).over(w).alias(f"_s{i}") for i in range(1, longest)],
        *[F.lead("confidence_level", i).over(w).alias(f"_c{i}") for i in range(1, longest)],
    )
    parts = []
    for d in durations:
        adjacent = F.lit(True)
        for i in range(1, d):
            adjacent = adjacent & (F.col(f"_t{i}") == F.col("valid_at_utc") + hours(i))
        times = [F.col("valid_at_utc")] + [F.col(f"_t{i}") for i in range(1, d)]
        scores = [F.col("outdoor_score")] + [F.col(f"_s{i}") for i in range(1, d)]
        confs = [F.col("confidence_level")] + [F.col(f"_c{i}") for i in range(1, d)]
        worst = F.least(*scores)
        worst_hour = None
        for t, s in zip(times, scores):
            worst_hour = F.when(s == worst, t) if worst_hour is None else worst_hour.when(s == worst, t)
        low = None
        for c in confs:
            is_low = c == "LOW"
            low = is_low if low is None else (low | is_low)
        parts.append(
            seq.where(adjacent).select(
                "location_key",
                F.col("valid_at_utc").alias("window_start_utc"),
                (F.col("valid_at_utc") + hours(d)).alias("window_end_utc"),
                F.lit(d).cast("int").alias("duration_hours"),
                scores[0].alias("first_hour_score"),
                scores[1].alias("second_hour_score"),
                (scores[2] if d >= 3 else F.lit(None).cast("double")).alias("third_hour_score"),
                worst.alias("window_score"),
                worst_hour.alias("worst_hour_utc"),
                F.when(low, "LOW").otherwise("MEDIUM").alias("confidence_level"),
                SC.decision_label(worst).alias("decision_label"),
            )
        )
    windows = parts[0]
    for p in parts[1:]:
        windows = windows.unionByName(p)
    rank = F.row_number().over(
        Window.partitionBy("location_key", "duration_hours").orderBy(F.col("window_score").desc(), "window_start_utc")
    )
    return windows.withColumn("suitability_rank", rank.cast("int"))


def best_hours(serving: DataFrame, as_of, k: int = 5, horizon_hours: int = 72) -> DataFrame:
    """Top k hours per location in the next 72 hours, among hours with PM2.5 and temperature."""
    rows = _next_hours(serving, as_of, horizon_hours).where(
        F.col("pm25_ugm3").isNotNull() & F.col("temperature_c").isNotNull()
    )
    ranked = top_k(rows, ["location_key"], [F.col("outdoor_score").desc(), F.col("valid_at_utc")], k, "hour_rank")
    return ranked.select("location_key", "valid_at_utc", "outdoor_score", "decision_label", "hour_rank")


def best_windows(windows: DataFrame, k: int = 5) -> DataFrame:
    """Top k windows per location and duration."""
    return windows.where(F.col("suitability_rank") <= k).select(
        "location_key", "duration_hours", "suitability_rank", "window_start_utc", "window_score"
    )


# Sort keys per activity, each ascending unless marked descending; nulls last.
ACTIVITY_KEYS: dict[str, tuple[tuple[str, bool], ...]] = {
    "general": (("outdoor_score", True),),
    "running": (("pm25_ugm3", False), ("apparent_temperature_c", False)),
    "walking": (("apparent_temperature_c", False), ("pm25_ugm3", False)),
    "outdoor_event": (("precipitation_probability_pct", False), ("pm25_ugm3", False)),
}


def rank_locations(current: DataFrame, activity: str = "general", locations=()) -> DataFrame:
    """Rank current conditions for an activity, nulls last; no ranks at all if any chosen row is exhausted.

    ``locations`` is a list of location keys (empty means all) or a DataFrame of them.
    """
    rows = current if (not isinstance(locations, DataFrame) and not list(locations)) else keep_keys(
        current, "location_key", locations
    )
    keys = ACTIVITY_KEYS.get(activity, ACTIVITY_KEYS["general"])
    order = [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in keys]
    ranked = with_position(rows, [*order, F.col("location_key")], "_rank")
    any_exhausted = rows.agg(F.bool_or("is_forecast_horizon_exhausted").alias("_any_exhausted"))
    out = with_scalars(ranked, any_exhausted)
    return out.select(
        "location_key",
        "outdoor_score",
        "pm25_ugm3",
        F.when(F.coalesce(F.col("_any_exhausted"), F.lit(False)), F.lit(None).cast("int"))
        .otherwise(F.col("_rank"))
        .alias("rank"),
    )


def forecast_summary(horizon_rows: DataFrame) -> DataFrame:
    """Per location: hours available, max PM2.5, best score and longest lead."""
    return horizon_rows.groupBy("location_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("hours"),
        F.max("pm25_ugm3").alias("max_pm25"),
        F.max("outdoor_score").alias("best_score"),
        F.max("lead_hours").cast("bigint").alias("max_lead_hours"),
    )


def serving_health(current: DataFrame, provinces: DataFrame) -> DataFrame:
    """One-row health summary of serving (coverage, freshness, ages, exhaustion, mixed vintages)."""
    stats = current.agg(
        F.count_distinct("province_code").cast("bigint").alias("covered"),
        F.count_if(F.col("freshness_status") == "FRESH").cast("bigint").alias("fresh"),
        F.count_if(F.col("freshness_status") == "DELAYED").cast("bigint").alias("delayed"),
        F.count_if(F.col("freshness_status") == "STALE").cast("bigint").alias("stale"),
        F.max("forecast_age_minutes").cast("bigint").alias("oldest_age_minutes"),
        F.median(F.col("forecast_age_minutes").cast("double")).alias("median_age_minutes"),
        F.max("air_forecast_issued_at_utc").alias("newest_issue_utc"),
        F.count_if(F.col("is_forecast_horizon_exhausted")).cast("bigint").alias("exhausted"),
        F.count_if(~F.col("is_vintage_aligned")).cast("bigint").alias("mixed_vintage"),
    )
    registered = provinces.agg(F.count(F.lit(1)).cast("bigint").alias("registered"))
    return with_scalars(registered, stats).select(
        "registered",
        "covered",
        "fresh",
        "delayed",
        "stale",
        "oldest_age_minutes",
        "median_age_minutes",
        "newest_issue_utc",
        "exhausted",
        "mixed_vintage",
    )


def uncovered_provinces(provinces: DataFrame, serving: DataFrame) -> DataFrame:
    """Registered province codes with no served forecast (set difference)."""
    return provinces.select("province_code").subtract(serving.select("province_code"))


# Metric name -> serving column.
METRIC_COLUMNS = {
    "pm25": "pm25_ugm3",
    "outdoor_score": "outdoor_score",
    "temperature": "temperature_c",
    "rain_probability": "precipitation_probability_pct",
}

# Exclusive upper bounds of each metric's bands, lowest band first.
METRIC_BANDS: dict[str, tuple[float, ...]] = {
    "pm25": (25, 50, 80, 150, 250),
    "outdoor_score": (45, 70),
    "temperature": (20, 27, 32, 36),
    "rain_probability": (20, 50, 80),
}

# Metrics whose severity falls as the value rises.
REVERSED_METRICS = frozenset({"outdoor_score"})

# Direction in which a metric gets worse: True means larger is worse.
WORSE_WHEN_LARGER = {"pm25": True, "temperature": True, "outdoor_score": False, "rain_probability": True}


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def metric_band(value: Column, metric: str) -> Column:
    """Band index 0.. by exclusive upper bounds; reversed for the score; NULL for null, NaN or infinity."""
    bounds = METRIC_BANDS[metric]
    expr = None
    for i, upper in enumerate(bounds):
        cond = value < F.lit(float(upper))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    expr = expr.otherwise(F.lit(len(bounds)))
    if metric in REVERSED_METRICS:
        expr = F.lit(len(bounds)) - expr
    return F.when(_finite(value), expr.cast("int"))


def metric_bands(current: DataFrame, metric: str) -> DataFrame:
    """Band each location's current value; every row is marked expired when any row is exhausted."""
    value = F.col(METRIC_COLUMNS[metric]).cast("double")
    any_exhausted = current.agg(F.bool_or("is_forecast_horizon_exhausted").alias("_any"))
    return with_scalars(current, any_exhausted).select(
        "location_key",
        value.alias("value"),
        metric_band(value, metric).alias("band"),
        F.coalesce(F.col("_any"), F.lit(False)).alias("is_expired"),
    )


def highest_pollutant(current: DataFrame) -> DataFrame:
    """Largest raw concentration among PM2.5, PM10, NO2 and O3 (first wins ties; null and NaN ignored)."""
    names = ["pm25", "pm10", "no2", "o3"]
    vals = {p: F.when(_finite(F.col(f"{p}_ugm3")), F.col(f"{p}_ugm3")) for p in names}
    top = F.greatest(*vals.values())
    name = None
    for p, v in vals.items():
        cond = v.isNotNull() & (v == top)
        name = F.when(cond, F.lit(p)) if name is None else name.when(cond, F.lit(p))
    return current.select("location_key", name.alias("highest_pollutant"), top.alias("highest_concentration"))


def metric_summary(current: DataFrame, metric: str) -> DataFrame:
    """How many locations have a value, its exact median and max, and the sorted missing locations."""
    value = F.col(METRIC_COLUMNS[metric]).cast("double")
    ok = value.isNotNull() & ~F.isnan(value)
    return current.agg(
        F.count_if(ok).cast("bigint").alias("present"),
        F.count_if(~ok | value.isNull()).cast("bigint").alias("missing"),
        F.median(F.when(ok, value)).alias("median"),
        F.max(F.when(ok, value)).alias("max"),
        F.sort_array(F.collect_list(F.when(~ok | value.isNull(), F.col("location_key")))).alias("missing_locations"),
    )


def worst_first(current: DataFrame, metric: str) -> DataFrame:
    """Locations ordered by the metric's bad direction, nulls last, ties by location key."""
    value = F.col(METRIC_COLUMNS[metric]).cast("double")
    order = value.desc_nulls_last() if WORSE_WHEN_LARGER[metric] else value.asc_nulls_last()
    rows = current.select("location_key", value.alias("value"))
    return with_position(rows, [order, F.col("location_key")]).select("position", "location_key", "value")
