"""Forecast jobs over a data directory: staging, serving, clock-relative views, rankings and verification.

Clock-relative views are evaluated at ``defaults.AS_OF``; the operators take
any instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlens.operators import forecast as FC
from airlens.operators import staging as S
from airlens.operators import verification as V
from airlens.operators.conditions import current_air_quality as current_quality
from airlens.plans import defaults as D
from airlens.plans.history import city_hours, staged_measurements
from airlens.sources.tables import Tables


def staged_air_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stage_air_forecast(Tables(spark, data_dir).air_quality_forecast_hourly)


def staged_weather_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stage_weather_forecast(Tables(spark, data_dir).weather_forecast_hourly)


def _newest_air(tables: Tables) -> DataFrame:
    """Staged air rows of each location's newest vintage; an issue time without any value is not a vintage."""
    return S.stage_air_forecast(FC.newest_vintage(tables.air_quality_forecast_hourly.where("value IS NOT NULL")))


def serve(tables: Tables, provinces: DataFrame) -> DataFrame:
    """Serving rows of each location's newest vintage in the stored forecasts."""
    weather = S.stage_weather_forecast(FC.newest_vintage(tables.weather_forecast_hourly))
    return FC.serve_vintage(_newest_air(tables), weather, provinces)


def serving(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return serve(tables, tables.provinces)


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.current_conditions(serving(spark, data_dir), D.AS_OF)


def windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.contiguous_windows(serving(spark, data_dir), D.AS_OF)


def stage_air_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_air_forecast(spark, data_dir)


def stage_weather_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_weather_forecast(spark, data_dir).drop("source_name")


def latest_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _newest_air(Tables(spark, data_dir)).select(*FC.VINTAGE_COLUMNS)


def serving_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving(spark, data_dir).select(*FC.SERVING_COLUMNS)


def forecast_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = FC.forecast_horizon(serving(spark, data_dir), D.AS_OF, D.HORIZON_HOURS)
    return rows.select("location_key", "valid_at_utc", "pm25_ugm3", "outdoor_score", "decision_label")


def current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(spark, data_dir).select(*FC.CURRENT_COLUMNS)


def current_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best value now per location and pollutant: a reading if one is fresh enough, else the model."""
    return current_quality(city_hours(spark, data_dir), staged_air_forecast(spark, data_dir), D.AS_OF)


def contiguous_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows(spark, data_dir)


def best_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.best_hours(serving(spark, data_dir), D.AS_OF, D.TOP_K)


def best_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.best_windows(windows(spark, data_dir), D.TOP_K)


def rank_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All locations ranked for running (PM2.5, then apparent temperature)."""
    return FC.rank_locations(current(spark, data_dir), "running")


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.forecast_summary(FC.forecast_horizon(serving(spark, data_dir), D.AS_OF, D.HORIZON_HOURS))


def serving_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.serving_health(current(spark, data_dir), Tables(spark, data_dir).provinces)


def uncovered_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.uncovered_provinces(Tables(spark, data_dir).provinces, serving(spark, data_dir))


def metric_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.metric_bands(current(spark, data_dir), "pm25")


def highest_pollutant(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.highest_pollutant(current(spark, data_dir))


def metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.metric_summary(current(spark, data_dir), "pm25")


def worst_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.worst_first(current(spark, data_dir), "pm25")


def verification(spark: SparkSession, data_dir: str, hourly: DataFrame | None = None) -> DataFrame:
    """All vintages against the observed city hours; ``hourly`` has them if they are stored already."""
    hourly = city_hours(spark, data_dir) if hourly is None else hourly
    return V.verify_forecast(staged_air_forecast(spark, data_dir), hourly, D.AS_OF, D.VERIFICATION_CUTOFF_HOURS)


def analysis_pairs(spark: SparkSession, data_dir: str, hourly: DataFrame | None = None) -> DataFrame:
    """All vintages against the modeled city hours; ``hourly`` has them if they are stored already."""
    hourly = city_hours(spark, data_dir) if hourly is None else hourly
    return V.pair_with_analysis(staged_air_forecast(spark, data_dir), hourly, D.AS_OF, D.VERIFICATION_CUTOFF_HOURS)


def verify_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return verification(spark, data_dir)


def station_discrepancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.station_discrepancy(verification(spark, data_dir), D.MIN_PAIRS)


def pair_with_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis_pairs(spark, data_dir).drop("lead_hours", "forecast_unit")


def forecast_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.forecast_drift(analysis_pairs(spark, data_dir), D.MIN_PAIRS)


def forecast_lead_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.forecast_lead_profile(verification(spark, data_dir))


def _station_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stage_station_model(Tables(spark, data_dir).air_quality_at_station_hourly)


def station_model_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.station_model_samples(staged_measurements(spark, data_dir), _station_model(spark, data_dir))


def representativeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.representativeness(_station_model(spark, data_dir), city_hours(spark, data_dir), D.MIN_PAIRS)
