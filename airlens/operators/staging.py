"""Staging: type, deduplicate and normalise the raw tables.

Raw history tables are append-only logs: a re-fetched reading arrives again
with the same natural key, a later ``loaded_at_utc`` and possibly a revised
value.  Staging keeps the current version of each key.  The choice is a
grouped ``max`` over a struct led by ``loaded_at_utc``: deterministic, one
shuffle, and exact repeats collapse for free.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.functions.calendar import hour_of

UGM3 = "µg/m³"
MGM3 = "mg/m³"

# Unit spellings that mean micrograms per cubic metre (after trim and lower-case).
UGM3_SPELLINGS = ("ug/m3", "ugm3", "µg/m3", "ug/m³", "micrograms per cubic meter", "µg/m³")
# Unit spellings that mean milligrams per cubic metre.
MGM3_SPELLINGS = ("mg/m3",)

MEASUREMENT_KEY = ["city_key", "station_id", "pollutant", "observed_at_utc", "source_name"]
WEATHER_KEY = ["city_key", "observed_at_utc"]


def normalise_unit(unit: Column) -> Column:
    """Trim and lower-case; map known spellings to ``µg/m³`` / ``mg/m³``; NULL to ``unknown``."""
    u = F.lower(F.trim(unit))
    return (
        F.when(unit.isNull(), F.lit("unknown"))
        .when(u.isin(*UGM3_SPELLINGS), F.lit(UGM3))
        .when(u.isin(*MGM3_SPELLINGS), F.lit(MGM3))
        .otherwise(u)
    )


def latest_version(df: DataFrame, keys: list[str], order_col: str, partition_cols: list[str] | None = None) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_col`` (ties broken by the other columns).

    With ``partition_cols`` the input is first hash-partitioned on those
    columns (a subset of ``keys``); later aggregations whose keys include the
    same columns then reuse that partitioning instead of shuffling again.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    if partition_cols:
        df = df.repartition(*partition_cols)
    latest = df.groupBy(*keys).agg(F.max(F.struct(order_col, *others)).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [order_col, *others]])


def stage_measurements(raw: DataFrame) -> DataFrame:
    """Current version per natural key, typed and with normalised units; values never converted.

    Also carries ``observed_hour_utc``, ``station_name`` and the grid position,
    which the marts need.  The data is partitioned by (city, hour) so the
    city-hour mart aggregates and joins weather without another shuffle.
    """
    keyed = raw.withColumn("observed_hour_utc", hour_of("observed_at_utc"))
    cols = [
        "station_name",
        "sensor_id",
        "unit",
        "value",
        "flagged",
        "station_latitude",
        "station_longitude",
        "grid_latitude",
        "grid_longitude",
        "source_type",
    ]
    latest = latest_version(
        keyed.select(*MEASUREMENT_KEY, "observed_hour_utc", "loaded_at_utc", *cols),
        MEASUREMENT_KEY + ["observed_hour_utc"],
        "loaded_at_utc",
        partition_cols=["city_key", "observed_hour_utc"],
    )
    return latest.select(
        "city_key",
        "station_id",
        "station_name",
        F.col("sensor_id").cast("bigint").alias("sensor_id"),
        "pollutant",
        normalise_unit(F.col("unit")).alias("unit"),
        "observed_at_utc",
        "observed_hour_utc",
        F.col("value").cast("double").alias("concentration"),
        F.coalesce(F.col("flagged"), F.lit(False)).alias("flagged"),
        "station_latitude",
        "station_longitude",
        "grid_latitude",
        "grid_longitude",
        "source_name",
        "source_type",
        "loaded_at_utc",
    )


MEASUREMENT_COLUMNS = [
    "city_key",
    "station_id",
    "sensor_id",
    "pollutant",
    "unit",
    "observed_at_utc",
    "concentration",
    "flagged",
    "station_latitude",
    "station_longitude",
    "source_name",
    "source_type",
]


def stage_weather(raw: DataFrame) -> DataFrame:
    """Current version per city hour with unit-suffixed names; values and sentinels unchanged.

    Partitioned by (city, hour) like the measurements, so the city-hour join is co-located.
    """
    keyed = raw.withColumn("observed_hour_utc", hour_of("observed_at_utc"))
    cols = ["temperature_2m", "relative_humidity_2m", "precipitation", "wind_speed_10m", "wind_direction_10m"]
    latest = latest_version(
        keyed.select(*WEATHER_KEY, "observed_hour_utc", "loaded_at_utc", *cols),
        WEATHER_KEY + ["observed_hour_utc"],
        "loaded_at_utc",
        partition_cols=["city_key", "observed_hour_utc"],
    )
    return latest.select(
        "city_key",
        "observed_at_utc",
        "observed_hour_utc",
        F.col("temperature_2m").alias("temperature_c"),
        F.col("relative_humidity_2m").alias("relative_humidity_pct"),
        F.col("precipitation").alias("precipitation_mm"),
        F.col("wind_speed_10m").alias("wind_speed_kmh"),
        F.col("wind_direction_10m").alias("wind_direction_deg"),
    )


WEATHER_COLUMNS = [
    "city_key",
    "observed_at_utc",
    "temperature_c",
    "relative_humidity_pct",
    "precipitation_mm",
    "wind_speed_kmh",
    "wind_direction_deg",
]


def pad_province_code(code: Column) -> Column:
    return F.lpad(code, 2, "0")


def _one_per_key(df: DataFrame, keys: list[str], ranked: list[str]) -> DataFrame:
    """One row per key; conflicting rows resolve to the greatest ``ranked`` tuple (exact repeats collapse).

    Rows of a vintage move together: alike as they are, they take less room in the shuffle, and they are sorted only once.
    """
    best = df.repartition("location_key", "forecast_issued_at_utc").groupBy(*keys).agg(F.max(F.struct(*ranked)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in ranked])


FORECAST_KEY = ["location_key", "forecast_issued_at_utc", "valid_at_utc", "source_name"]


def stage_air_forecast(raw: DataFrame) -> DataFrame:
    """Padded codes, lower-case pollutants, unit ``µg/m³``, non-null values, one row per key.

    Exact repeats collapse.  Rows that share a key but disagree on the value
    resolve to the greatest value, so the key stays unique for serving and
    verification.
    """
    rows = raw.where(F.col("value").isNotNull()).select(
        "location_key",
        pad_province_code(F.col("province_code")).alias("province_code"),
        "forecast_issued_at_utc",
        "valid_at_utc",
        F.lower(F.col("pollutant")).alias("pollutant"),
        F.col("value").alias("concentration"),
        "source_name",
    )
    one = _one_per_key(rows, FORECAST_KEY + ["pollutant"], ["concentration", "province_code"])
    return one.select(
        "location_key",
        "province_code",
        "forecast_issued_at_utc",
        "valid_at_utc",
        "pollutant",
        "concentration",
        F.lit(UGM3).alias("unit"),
        "source_name",
    )


WEATHER_FORECAST_MEASURES = [
    "temperature_c",
    "apparent_temperature_c",
    "relative_humidity_pct",
    "precipitation_probability_pct",
    "precipitation_mm",
    "wind_speed_kmh",
    "wind_direction_deg",
    "uv_index",
]


def stage_weather_forecast(raw: DataFrame) -> DataFrame:
    """Padded codes and unit-suffixed names; null measurements kept; one row per key.

    Exact repeats collapse; rows that share a key but disagree resolve to the
    greatest tuple of measurements.
    """
    rows = raw.select(
        "location_key",
        pad_province_code(F.col("province_code")).alias("province_code"),
        "forecast_issued_at_utc",
        "valid_at_utc",
        F.col("temperature_2m").alias("temperature_c"),
        F.col("apparent_temperature").alias("apparent_temperature_c"),
        F.col("relative_humidity_2m").alias("relative_humidity_pct"),
        F.col("precipitation_probability").alias("precipitation_probability_pct"),
        F.col("precipitation").alias("precipitation_mm"),
        F.col("wind_speed_10m").alias("wind_speed_kmh"),
        F.col("wind_direction_10m").alias("wind_direction_deg"),
        "uv_index",
        "source_name",
    )
    one = _one_per_key(rows, FORECAST_KEY, WEATHER_FORECAST_MEASURES + ["province_code"])
    return one.select(
        "location_key",
        "province_code",
        "forecast_issued_at_utc",
        "valid_at_utc",
        *WEATHER_FORECAST_MEASURES,
        "source_name",
    )


def stage_station_model(raw: DataFrame) -> DataFrame:
    """Model values at station positions: trimmed, lower-cased pollutant and unit, no spelling map."""
    return raw.select(
        "station_id",
        "city_key",
        F.lower(F.trim(F.col("pollutant"))).alias("pollutant"),
        F.lower(F.trim(F.col("unit"))).alias("unit"),
        "observed_at_utc",
        F.col("value").alias("concentration"),
        "station_latitude",
        "station_longitude",
        "grid_latitude",
        "grid_longitude",
        "source_name",
        F.lit("modeled_at_station").alias("source_type"),
    )


RUN_COUNTERS = [
    "requested_location_count",
    "succeeded_location_count",
    "failed_location_count",
    "raw_objects_created",
    "raw_objects_reused",
    "weather_forecast_rows",
    "air_quality_forecast_rows",
]


def stage_runs(raw: DataFrame) -> DataFrame:
    """Fill what old audit rows lack: counters 0, pipeline ``historical``, status ``SUCCESS``, empty error text."""
    filled = {c: F.coalesce(F.col(c), F.lit(0)).cast("int") for c in RUN_COUNTERS}
    filled["pipeline_name"] = F.coalesce(F.col("pipeline_name"), F.lit("historical"))
    filled["status"] = F.coalesce(F.col("status"), F.lit("SUCCESS"))
    filled["error_summary"] = F.coalesce(F.col("error_summary"), F.lit(""))
    return raw.withColumns(filled)
