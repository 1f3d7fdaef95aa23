"""Forecasts for user-requested points, fetched on demand.

Each fetch holds two provider responses for one point: air quality and weather.
A point is served from its newest fetch in which both are valid, so an error or
a truncated answer leaves the one before it in use.  Hours are scored like
serving, but lead is whole elapsed hours since the fetch (never below 0) and
confidence has no vintage test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions import scoring as SC
from airlens.functions.calendar import local_wall_clock
from airlens.operators.places import validate_points
from airlens.sources import payloads as PL

# Provider variable -> column of a point's forecast.
AIR_COLUMNS = {variable: f"{code}_ugm3" for variable, code in PL.POLLUTANT_CODES.items()}
WEATHER_COLUMNS = {
    "temperature_2m": "temperature_c",
    "apparent_temperature": "apparent_temperature_c",
    "relative_humidity_2m": "relative_humidity_pct",
    "precipitation_probability": "precipitation_probability_pct",
    "precipitation": "precipitation_mm",
    "wind_speed_10m": "wind_speed_kmh",
    "wind_direction_10m": "wind_direction_deg",
    "uv_index": "uv_index",
}


def newest_valid_fetches(fetches: DataFrame) -> DataFrame:
    """Per point, the newest fetch whose two responses are both valid; ties go to the greater fetch id."""
    air = PL.is_complete_hourly(F.col("air_response"), PL.SOURCE_AIR_FORECAST)
    weather = PL.is_complete_hourly(F.col("weather_response"), PL.SOURCE_WEATHER_FORECAST)
    return (
        fetches.where(air & weather)
        .groupBy("point_id")
        .agg(F.max(F.struct("fetched_at_utc", "fetch_id", "air_response", "weather_response")).alias("_f"))
        .select("point_id", "_f.*")
    )


def point_forecast(points: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per valid point, the hours that its air and weather forecasts share, scored for outdoor activity.

    Points without a valid fetch have no rows.  Both responses stand in one row, so an hour's weather is looked up
    there, without a join.
    """
    valid = validate_points(points).where("is_valid").withColumnsRenamed(
        {"latitude": "requested_latitude", "longitude": "requested_longitude", "location_key": "point_key"}
    )
    parsed = (
        newest_valid_fetches(fetches)
        .join(valid, "point_id")
        .withColumn("_air", F.from_json("air_response", PL.HOURLY_SCHEMA))
        .withColumn("_weather", F.from_json("weather_response", PL.HOURLY_SCHEMA))
        .withColumn("_weather_times", F.transform("_weather.hourly.time", PL.parse_instant))
        .select("*", F.posexplode("_air.hourly.time").alias("_at", "_time"))
        .withColumn("valid_at_utc", PL.parse_instant(F.col("_time")))
        .withColumn("_weather_at", F.array_position("_weather_times", F.col("valid_at_utc")).cast("int") - 1)
        .where("_weather_at >= 0")
    )
    elapsed = F.floor((F.unix_seconds("valid_at_utc") - F.unix_seconds("fetched_at_utc")) / 3600)
    rows = parsed.select(
        "point_id",
        "point_key",
        "fetch_id",
        "requested_at_utc",
        "requested_latitude",
        "requested_longitude",
        F.col("_air.latitude").alias("air_grid_latitude"),
        F.col("_air.longitude").alias("air_grid_longitude"),
        F.col("_weather.latitude").alias("weather_grid_latitude"),
        F.col("_weather.longitude").alias("weather_grid_longitude"),
        F.col("fetched_at_utc").alias("forecast_issued_at_utc"),
        "valid_at_utc",
        local_wall_clock("valid_at_utc").alias("valid_at_local"),
        F.greatest(elapsed, F.lit(0)).cast("bigint").alias("lead_hours"),
        *[F.get(F.col(f"_air.hourly.{v}"), F.col("_at")).alias(c) for v, c in AIR_COLUMNS.items()],
        *[F.get(F.col(f"_weather.hourly.{v}"), F.col("_weather_at")).alias(c) for v, c in WEATHER_COLUMNS.items()],
    )
    pm25, rain = F.col("pm25_ugm3"), F.col("precipitation_probability_pct")
    apparent, temp = F.col("apparent_temperature_c"), F.col("temperature_c")
    raw = SC.raw_score(pm25, rain, apparent, F.col("uv_index"))
    medium = pm25.isNotNull() & temp.isNotNull() & (F.col("lead_hours") <= 24)
    return rows.select(
        "*",
        SC.outdoor_score(raw).alias("outdoor_score"),
        SC.decision_label(raw).alias("decision_label"),
        F.when(medium, "MEDIUM").otherwise("LOW").alias("confidence_level"),
        SC.explanation(pm25, rain, apparent, temp).alias("decision_explanation"),
    )


def point_highlights(point_rows: DataFrame, k: int = 5) -> DataFrame:
    """Per point: the hour nearest the request time, and the top ``k`` hours at or after it by score."""
    distance = F.abs(F.unix_micros(F.col("valid_at_utc")) - F.unix_micros(F.col("requested_at_utc")))
    nearest = point_rows.groupBy("point_id").agg(
        F.min(F.struct(distance.alias("_d"), "valid_at_utc", "outdoor_score", "decision_label")).alias("_n")
    )
    nearest = nearest.select(
        "point_id",
        F.lit("nearest").alias("highlight"),
        F.lit(1).alias("rank"),
        F.col("_n.valid_at_utc").alias("valid_at_utc"),
        F.col("_n.outdoor_score").alias("outdoor_score"),
        F.col("_n.decision_label").alias("decision_label"),
    )
    later = point_rows.where(F.col("valid_at_utc") >= F.col("requested_at_utc"))
    rank = F.row_number().over(
        Window.partitionBy("point_id").orderBy(F.col("outdoor_score").desc(), "valid_at_utc")
    )
    top = (
        later.withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= k)
        .select("point_id", F.lit("top").alias("highlight"), "rank", "valid_at_utc", "outdoor_score", "decision_label")
    )
    return nearest.unionByName(top)
