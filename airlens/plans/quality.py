"""Data-quality jobs over a data directory; each returns violating rows (empty means the check holds)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlens.operators import forecast as FC
from airlens.operators import history as H
from airlens.operators import index as X
from airlens.operators import quality as Q
from airlens.operators import staging as S
from airlens.operators import verification as V
from airlens.plans import defaults as D
from airlens.plans import forecast as fplans
from airlens.plans import history as hplans
from airlens.sources.sinks import keep
from airlens.sources.tables import Tables

FORECAST_POLLUTANT_VALUES = ("pm25", "pm10", "no2", "o3", "so2", "co")


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-null and accepted-values rules over staged tables and the main marts."""
    t = Tables(spark, data_dir)
    measurements = S.stage_measurements(t.air_quality_hourly)
    hourly = hplans.city_hours(spark, data_dir)
    air = S.stage_air_forecast(t.air_quality_forecast_hourly)
    weather_fc = S.stage_weather_forecast(t.weather_forecast_hourly)
    runs = S.stage_runs(t.pipeline_runs)
    return Q.check_columns(
        {
            "stage_measurements": (
                measurements,
                ["city_key", "station_id", "pollutant", "observed_at_utc", "source_name", "source_type", "unit", "flagged"],
                {"source_type": ("observed", "modeled")},
            ),
            "stage_weather": (S.stage_weather(t.weather_hourly), ["city_key", "observed_at_utc"], {}),
            "city_hourly": (
                hourly,
                ["city_key", "pollutant", "unit", "observed_hour_utc", "station_count", "included_measurement_count"],
                {"source_type": ("observed", "modeled")},
            ),
            "stage_air_forecast": (
                air,
                ["location_key", "province_code", "forecast_issued_at_utc", "valid_at_utc", "pollutant", "concentration"],
                {"pollutant": FORECAST_POLLUTANT_VALUES},
            ),
            "stage_weather_forecast": (
                weather_fc,
                ["location_key", "province_code", "forecast_issued_at_utc", "valid_at_utc"],
                {},
            ),
            "stage_runs": (
                runs,
                ["run_id", "data_date", "pipeline_name", "status"],
                {"status": ("SUCCESS", "PARTIAL", "FAILED"), "pipeline_name": ("historical", "forecast")},
            ),
        }
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return Q.check_references(
        {"air_quality_forecast_hourly": t.air_quality_forecast_hourly, "weather_forecast_hourly": t.weather_forecast_hourly},
        t.provinces,
    )


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return Q.check_freshness(
        {
            "weather_hourly": (t.weather_hourly, "observed_at_utc", 36.0, 72.0),
            "air_quality_hourly": (t.air_quality_hourly, "observed_at_utc", 36.0, 72.0),
            "air_quality_forecast_hourly": (t.air_quality_forecast_hourly, "forecast_issued_at_utc", 18.0, 36.0),
            "weather_forecast_hourly": (t.weather_forecast_hourly, "forecast_issued_at_utc", 18.0, 36.0),
            "pipeline_runs": (t.pipeline_runs, "finished_at_utc", 36.0, 72.0),
        },
        D.AS_OF,
    )


def check_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    fk = ["location_key", "forecast_issued_at_utc", "valid_at_utc", "source_name"]
    return Q.check_grain(
        {
            "air_quality_hourly": (t.air_quality_hourly, S.MEASUREMENT_KEY),
            "weather_hourly": (t.weather_hourly, S.WEATHER_KEY),
            "air_quality_forecast_hourly": (t.air_quality_forecast_hourly, fk + ["pollutant"]),
            "weather_forecast_hourly": (t.weather_forecast_hourly, fk),
            "pipeline_runs": (t.pipeline_runs, ["run_id", "data_date"]),
        }
    )


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_ranges(hplans.city_hours(spark, data_dir), D.AS_OF)


def check_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_volume(H.daily_coverage(hplans.city_hours(spark, data_dir)))


def check_station_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_station_positions(H.stations(hplans.staged_measurements(spark, data_dir)))


def check_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_run_audit(S.stage_runs(Tables(spark, data_dir).pipeline_runs))


def check_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_registry(Tables(spark, data_dir).provinces)


def check_flag_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_flag_exclusion(hplans.staged_measurements(spark, data_dir), hplans.city_hours(spark, data_dir))


def check_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_nowcast(hplans.nowcast_frame(spark, data_dir))


def check_aqi_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    nc = hplans.nowcast_frame(spark, data_dir)
    return Q.check_aqi_scale(X.aqi_hourly(nc), X.aqi_daily(nc))


def check_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_vintages(fplans.serving(spark, data_dir))


def check_current(spark: SparkSession, data_dir: str) -> DataFrame:
    serving = fplans.serving(spark, data_dir)
    return Q.check_current(FC.current_conditions(serving, D.AS_OF), serving, D.AS_OF)


def check_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    serving = fplans.serving(spark, data_dir)
    return Q.check_windows(FC.contiguous_windows(serving, D.AS_OF), serving, D.AS_OF)


def check_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rule reads the pairs and the observed hours anew, so both are computed once and stored."""
    hourly = keep(V.observed_hours(hplans.city_hours(spark, data_dir)).select(*H.CITY_HOUR_KEY, "concentration"), "observed-hours")
    pairs = keep(fplans.verification(spark, data_dir, hourly), "verification")
    return Q.check_verification(pairs, hourly, D.AS_OF, D.VERIFICATION_CUTOFF_HOURS)


def check_sample_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rule reads the pairs and their summary anew, so what they rest on is computed once and stored."""
    hourly = keep(hplans.city_hours(spark, data_dir).select(*H.CITY_HOUR_KEY, "concentration"), "city-hours")
    verification = keep(fplans.verification(spark, data_dir, hourly), "verification")
    pairs = keep(fplans.analysis_pairs(spark, data_dir, hourly), "analysis-pairs")
    return Q.check_sample_gate(
        {
            "station_discrepancy": (
                V.station_discrepancy(verification, D.MIN_PAIRS),
                verification,
                "paired_hours",
                ["mean_abs_discrepancy_ugm3", "rms_discrepancy_ugm3", "mean_signed_discrepancy_ugm3",
                 "mean_forecast_ugm3", "mean_observed_ugm3"],
                ["paired_hours", "pending_hours", "unverifiable_hours"],
            ),
            "forecast_drift": (
                V.forecast_drift(pairs, D.MIN_PAIRS),
                pairs,
                "paired_hours",
                ["mean_abs_drift_ugm3", "rms_drift_ugm3", "mean_signed_drift_ugm3", "mean_forecast_ugm3",
                 "mean_analysis_ugm3"],
                ["paired_hours", "pending_hours", "unpairable_hours"],
            ),
        },
        D.MIN_PAIRS,
    )


def check_pair_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_pair_units(fplans.analysis_pairs(spark, data_dir))


def check_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_decomposition(fplans.representativeness(spark, data_dir))


def check_utc_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    hourly = hplans.city_hours(spark, data_dir)
    return Q.check_utc_dates(H.city_daily(hourly), hourly)
