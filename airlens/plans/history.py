"""History jobs over a data directory: staged tables, city hours, index marts and summaries.

Each function takes ``(spark, data_dir)``, reads the raw tables it needs and
returns the mart as a lazy DataFrame with the published column set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.operators import history as H
from airlens.operators import index as X
from airlens.operators import spells as P
from airlens.operators import staging as S
from airlens.plans import defaults as D
from airlens.sources.tables import Tables


def staged_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stage_measurements(Tables(spark, data_dir).air_quality_hourly)


def staged_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stage_weather(Tables(spark, data_dir).weather_hourly)


def city_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.city_hourly(staged_measurements(spark, data_dir), staged_weather(spark, data_dir))


def nowcast_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.nowcast(X.hourly_spine(city_hours(spark, data_dir)))


def stage_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_measurements(spark, data_dir).select(*S.MEASUREMENT_COLUMNS)


def stage_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_weather(spark, data_dir).select(*S.WEATHER_COLUMNS)


def stage_station_model(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = S.stage_station_model(Tables(spark, data_dir).air_quality_at_station_hourly)
    return staged.select("station_id", "city_key", "pollutant", "unit", "observed_at_utc", "concentration", "source_type")


def flagged_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.flagged_quarantine(staged_measurements(spark, data_dir))


def city_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_hours(spark, data_dir).drop("wind_direction_deg")


def city_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.city_daily(city_hours(spark, data_dir))


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.daily_coverage(city_hours(spark, data_dir))


def hourly_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.hourly_spine(city_hours(spark, data_dir))


def nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    return nowcast_frame(spark, data_dir).select(*X.NOWCAST_COLUMNS)


def ozone_8h(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.ozone_8h(nowcast_frame(spark, data_dir))


def aqi_sub_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.aqi_sub_index(city_hours(spark, data_dir))


def aqi_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.aqi_hourly(nowcast_frame(spark, data_dir))


def aqi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.aqi_daily(nowcast_frame(spark, data_dir)).drop("category")


def published_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishable observed daily index over the whole history for every city present."""
    daily = X.aqi_daily(nowcast_frame(spark, data_dir))
    return X.published_aqi(daily, None, None, None, "observed")


def published_aqi_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishable hourly index of all cities and sources with labels, colours and advice."""
    return X.published_aqi_hourly(X.aqi_hourly(nowcast_frame(spark, data_dir)))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of unhealthy air over the whole history."""
    return P.pollution_episodes(X.aqi_hourly(nowcast_frame(spark, data_dir)))


def station_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each observing station and pollutant can be trusted."""
    return P.station_quality(staged_measurements(spark, data_dir))


def weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.weather_correlation(city_hours(spark, data_dir))


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.stations(staged_measurements(spark, data_dir))


def coverage_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed coverage per city present and UTC day of the whole history range."""
    return H.coverage_grid(city_hours(spark, data_dir), None, None, (), "observed")


def data_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.data_extent(city_hours(spark, data_dir))


def history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM2.5 summary of the observed history for every city present."""
    hourly = city_hours(spark, data_dir)
    sliced = H.history_slice(hourly, None, None, None, "pm25", "observed")
    return H.history_summary(sliced)


def incomplete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.incomplete_days(H.daily_coverage(city_hours(spark, data_dir)))
