"""Jobs that write tables: history and forecast refreshes, deploy copies, exports, archive.

Each ``run_*`` function takes explicit input and output folders.  Marts are
written and read back, so later marts and the data checks read stored tables
instead of recomputing the lineage.  The query-shaped wrappers at the bottom
take ``(spark, data_dir)`` and write into a fresh folder under the shared
checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.operators import correction as C
from airlens.operators import forecast as FC
from airlens.operators import history as H
from airlens.operators import index as X
from airlens.operators import quality as Q
from airlens.operators import runs as R
from airlens.operators import staging as S
from airlens.operators import verification as V
from airlens.operators.forecast import newest_vintage
from airlens.operators.joins import with_scalars
from airlens.plans import defaults as D
from airlens.plans.forecast import verification
from airlens.session import checkpoint_root
from airlens.sources import archive as A
from airlens.sources.sinks import export_table, scratch_dir
from airlens.sources.tables import Tables


@dataclass
class BuildResult:
    """What a refresh wrote, the violations its checks found, and whether the build failed."""

    output: DataFrame
    tables: dict[str, str]
    violations: dict[str, int] = field(default_factory=dict)
    report: dict[str, int] = field(default_factory=dict)

    @property
    def failed(self) -> bool:
        return any(n > 0 for n in self.violations.values())


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _report(spark: SparkSession, warehouse: str, found: dict[str, int], fatal: bool) -> None:
    """Store how many rows each check found, and whether the build failed for it."""
    rows = [(name, n, fatal and n > 0) for name, n in found.items()]
    _store(spark.createDataFrame(rows, "check_name string, violations long, failed boolean"), f"{warehouse}/check_report")


def run_history_refresh(spark: SparkSession, data_dir: str, warehouse: str) -> BuildResult:
    """Rebuild the history marts from the raw tables and run the history data checks.

    Raw schemas are conformed on read (absent columns NULL, absent optional
    tables empty).  A rerun overwrites the same marts with the same rows.  What
    the checks find is stored in ``check_report``; the marts stay as built.
    """
    t = Tables(spark, data_dir)
    paths = {name: f"{warehouse}/{name}" for name in (
        "stage_measurements", "stage_weather", "stage_station_model", "stage_runs",
        "city_hourly", "nowcast", "aqi_hourly", "aqi_daily",
        "daily_coverage", "flagged_quarantine", "run_facts",
    )}
    measurements = _store(S.stage_measurements(t.air_quality_hourly), paths["stage_measurements"])
    weather = _store(S.stage_weather(t.weather_hourly), paths["stage_weather"])
    _store(S.stage_station_model(t.air_quality_at_station_hourly), paths["stage_station_model"])
    runs = _store(S.stage_runs(t.pipeline_runs), paths["stage_runs"])
    hourly = _store(H.city_hourly(H.by_city_hour(measurements), H.by_city_hour(weather)), paths["city_hourly"])
    nowcast = _store(X.nowcast(X.hourly_spine(hourly)), paths["nowcast"])
    hourly_index = _store(X.aqi_hourly(nowcast), paths["aqi_hourly"])
    daily_index = _store(X.aqi_daily(nowcast), paths["aqi_daily"])
    coverage = _store(H.daily_coverage(hourly), paths["daily_coverage"])
    _store(H.flagged_quarantine(measurements), paths["flagged_quarantine"])
    _store(R.run_facts(runs), paths["run_facts"])
    checks = {
        "check_flag_exclusion": Q.check_flag_exclusion(measurements, hourly),
        "check_nowcast": Q.check_nowcast(nowcast),
        "check_aqi_scale": Q.check_aqi_scale(hourly_index, daily_index),
        "check_utc_dates": Q.check_utc_dates(H.city_daily(hourly), hourly),
        "check_volume": Q.check_volume(coverage),
    }
    violations = {name: df.count() for name, df in checks.items()}
    _report(spark, warehouse, violations, fatal=True)
    output = daily_index.select(
        "city_key", "source_name", "source_type", "data_date_vn", "aqi_daily", "dominant_pollutant", "is_publishable"
    )
    return BuildResult(output, paths, violations)


def run_forecast_refresh(spark: SparkSession, data_dir: str, warehouse: str, as_of=D.AS_OF) -> BuildResult:
    """Rebuild forecast serving and its clock-relative tables for ``as_of``; checks are reported, not fatal."""
    t = Tables(spark, data_dir)
    paths = {name: f"{warehouse}/{name}" for name in (
        "serving_forecast", "current_conditions", "contiguous_windows", "best_hours",
        "verify_forecast", "station_discrepancy",
    )}
    air = S.stage_air_forecast(t.air_quality_forecast_hourly)
    serving = _store(
        FC.serving_forecast(air, S.stage_weather_forecast(t.weather_forecast_hourly), t.provinces),
        paths["serving_forecast"],
    )
    _store(FC.current_conditions(serving, as_of), paths["current_conditions"])
    _store(FC.contiguous_windows(serving, as_of), paths["contiguous_windows"])
    _store(FC.best_hours(serving, as_of, D.TOP_K), paths["best_hours"])
    # Verification reads the city hours twice (the set of observed series and the values at each
    # valid hour); a checkpoint in the shared folder computes them from the raw readings once.
    checkpoint_root(spark)
    hourly = H.city_hourly(S.stage_measurements(t.air_quality_hourly), S.stage_weather(t.weather_hourly)).checkpoint()
    verification = _store(V.verify_forecast(air, hourly, as_of, D.VERIFICATION_CUTOFF_HOURS), paths["verify_forecast"])
    _store(V.station_discrepancy(verification, D.MIN_PAIRS), paths["station_discrepancy"])
    checks = {
        "check_vintages": Q.check_vintages(serving),
        "uncovered_provinces": FC.uncovered_provinces(t.provinces, serving),
    }
    output = serving.select("location_key", "valid_at_utc", "air_forecast_issued_at_utc", "outdoor_score")
    # Mixed vintages and uncovered provinces are reported but do not fail the build.
    report = {name: df.count() for name, df in checks.items()}
    _report(spark, warehouse, report, fatal=False)
    return BuildResult(output, paths, {}, report)


def run_deploy_prune(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write copies of the forecast tables holding each location's newest vintage; report counts.

    Air and weather are pruned independently; the source tables are only read.
    """
    t = Tables(spark, data_dir)
    parts = []
    for name, df in (("air_quality_forecast_hourly", t.air_quality_forecast_hourly),
                     ("weather_forecast_hourly", t.weather_forecast_hourly)):
        kept = newest_vintage(df)
        kept.write.mode("overwrite").parquet(f"{out_dir}/{name}.parquet")
        stored = spark.read.parquet(f"{out_dir}/{name}.parquet")
        vintage = F.struct("location_key", "forecast_issued_at_utc")
        before = df.agg(F.count(F.lit(1)).alias("rows_before"), F.count_distinct(vintage).alias("vintages_before"))
        after = stored.agg(F.count(F.lit(1)).alias("rows_after"), F.count_distinct(vintage).alias("vintages_after"))
        parts.append(with_scalars(before, after).select(
            F.lit(name).alias("table_name"),
            F.col("rows_before").cast("bigint"), F.col("rows_after").cast("bigint"),
            F.col("vintages_before").cast("bigint"), F.col("vintages_after").cast("bigint"),
        ))
    return parts[0].unionByName(parts[1])


def run_export_history(spark: SparkSession, data_dir: str, out_dir: str, start, end) -> DataFrame:
    """Export the city-hour mart for an inclusive UTC date slice as CSV (header) and JSON lines (explicit nulls)."""
    t = Tables(spark, data_dir)
    hourly = H.city_hourly(S.stage_measurements(t.air_quality_hourly), S.stage_weather(t.weather_hourly))
    rows = H.history_slice(hourly, start, end, None).select(
        "city_key", "pollutant", "unit", "source_name", "source_type",
        F.col("observed_hour_utc").alias("observed_at_utc"), "concentration",
    )
    stored = _store(rows, f"{out_dir}/rows")
    # Files keep the order of the sort that writes them; rows read back from a table have none.
    oldest_first = stored.orderBy("observed_at_utc", "city_key", "pollutant", "unit", "source_name", "source_type")
    export_table(oldest_first, f"{out_dir}/csv", "csv")
    export_table(oldest_first, f"{out_dir}/json", "json")
    return stored


def run_forecast_correction(spark: SparkSession, data_dir: str, out_dir: str, split_at=D.SPLIT_AT) -> DataFrame:
    """Learn corrections from the pairs before ``split_at``, store them, and apply them to the verified forecasts after it.

    ``<out_dir>/correction`` holds the learned lines, for ``correct_forecasts`` to use on forecasts to come.
    """
    pairs = _store(verification(spark, data_dir).where("verification_status = 'VERIFIED'"), f"{out_dir}/pairs")
    correction = _store(C.learn_correction(C.before(pairs, split_at)), f"{out_dir}/correction")
    later = pairs.where(F.col("forecast_issued_at_utc") >= F.lit(split_at))
    return C.correct_forecasts(later, correction)


def run_archive(spark: SparkSession, payloads: DataFrame, root: str) -> DataFrame:
    """Give payloads their archive identity and write the created envelopes once under their keys."""
    ident = A.archive_identity(payloads)
    A.write_archive(ident.where((F.col("status") == "created") & F.col("is_valid_partition") & F.col("archive_key").isNotNull()), root)
    return ident.select(*A.ARCHIVE_COLUMNS)


def daily_history_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_history_refresh(spark, data_dir, scratch_dir(spark, "history-refresh")).output


def forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_forecast_refresh(spark, data_dir, scratch_dir(spark, "forecast-refresh")).output


def deploy_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_deploy_prune(spark, data_dir, scratch_dir(spark, "deploy"))


def export_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_export_history(spark, data_dir, scratch_dir(spark, "export"), None, None)


def archive_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_archive(spark, Tables(spark, data_dir).raw_payloads, scratch_dir(spark, "archive"))


def forecast_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = run_forecast_correction(spark, data_dir, scratch_dir(spark, "correction"))
    return rows.select(
        "location_key", "pollutant", "forecast_issued_at_utc", "valid_at_utc",
        "forecast_concentration", "observed_concentration", "corrected_concentration",
    )


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all payloads and read them back from the store."""
    root = scratch_dir(spark, "archive")
    run_archive(spark, Tables(spark, data_dir).raw_payloads, root)
    return A.read_archive(spark, root).drop("metadata")
