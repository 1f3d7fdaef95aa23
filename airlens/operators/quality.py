"""Data-quality checks.  Each returns the violating rows, so an empty result means the check holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions.calendar import hours, hours_between, utc_date
from airlens.operators.forecast import _ts
from airlens.operators.joins import with_scalars
from airlens.operators.staging import UGM3

ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_references(forecasts: dict[str, DataFrame], provinces: DataFrame) -> DataFrame:
    """Padded province codes of forecast tables with no province in the registry."""
    codes = provinces.select("province_code")
    parts = []
    for name, df in forecasts.items():
        padded = df.where(F.col("province_code").isNotNull()).select(
            F.lpad(F.col("province_code"), 2, "0").alias("province_code")
        ).distinct()
        parts.append(padded.join(codes, "province_code", "left_anti").select(F.lit(name).alias("table_name"), "province_code"))
    return _union(parts)


def check_freshness(tables: dict[str, tuple[DataFrame, str, float, float]], as_of) -> DataFrame:
    """Newest instant, age in hours and grade (pass, warn, error) per table and its (warn, error) limits."""
    at = _ts(as_of)
    parts = []
    for name, (df, column, warn, error) in tables.items():
        newest = df.agg(F.max(column).alias("newest_utc"))
        age = hours_between(at, F.col("newest_utc"))
        parts.append(
            newest.select(
                F.lit(name).alias("table_name"),
                "newest_utc",
                age.alias("age_hours"),
                F.when(age > error, "error").when(age > warn, "warn").otherwise("pass").alias("grade"),
            )
        )
    return _union(parts)


def _key_text(cols: list[str], df: DataFrame) -> Column:
    types = dict(df.dtypes)
    parts = []
    for c in cols:
        if types[c].startswith("timestamp"):
            parts.append(F.coalesce(F.date_format(F.col(c), ISO_UTC), F.lit("")))
        else:
            parts.append(F.coalesce(F.col(c).cast("string"), F.lit("")))
    return F.concat_ws("|", *parts)


def check_grain(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Natural keys occurring more than once, per table, with the key rendered as text."""
    parts = []
    for name, (df, keys) in tables.items():
        dup = df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).where(F.col("rows") > 1)
        parts.append(dup.select(F.lit(name).alias("table_name"), _key_text(keys, dup).alias("key_text"), "rows"))
    return _union(parts)


RANGE_REASONS = (
    "negative_concentration",
    "negative_wind",
    "negative_rain",
    "humidity_range",
    "temperature_range",
    "future_time",
)


def check_ranges(hourly: DataFrame, as_of) -> DataFrame:
    """City hours with impossible values or future timestamps; the first failing test names the reason."""
    at = _ts(as_of)
    reason = (
        F.when(F.col("concentration") < 0, "negative_concentration")
        .when(F.col("wind_speed_kmh") < 0, "negative_wind")
        .when(F.col("precipitation_mm") < 0, "negative_rain")
        .when((F.col("relative_humidity_pct") < 0) | (F.col("relative_humidity_pct") > 100), "humidity_range")
        .when((F.col("temperature_c") < -30) | (F.col("temperature_c") > 60), "temperature_range")
        .when(F.col("observed_hour_utc") > at + hours(1), "future_time")
    )
    keys = ["city_key", "pollutant", "unit", "source_name", "source_type", "observed_hour_utc"]
    return hourly.select(*keys, reason.alias("reason")).where(F.col("reason").isNotNull())


def check_volume(coverage: DataFrame) -> DataFrame:
    """Modeled series days under 24 hours, except on the latest modeled date."""
    modeled = coverage.where(F.col("source_type") == "modeled")
    latest = modeled.agg(F.max("data_date_utc").alias("_latest"))
    return (
        with_scalars(modeled, latest)
        .where((F.col("hours_present") < 24) & (F.col("data_date_utc") < F.col("_latest")))
        .select("city_key", "pollutant", "data_date_utc", "hours_present")
    )


def check_station_positions(stations: DataFrame) -> DataFrame:
    """Stations reporting more than one position."""
    return (
        stations.where(F.col("has_position"))
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("positions"))
        .where(F.col("positions") > 1)
    )


def check_run_audit(staged_runs: DataFrame) -> DataFrame:
    """Audit rows whose object or location counters, or whose status, contradict each other."""
    req, ok, bad = (F.col(c) for c in ("requested_location_count", "succeeded_location_count", "failed_location_count"))
    expected = F.when((req > 0) & (ok == 0), "FAILED").when(bad == 0, "SUCCESS").when((ok > 0) & (bad > 0), "PARTIAL")
    checks = {
        "object_mismatch": (F.col("raw_objects_created") + F.col("raw_objects_reused")) != F.col("raw_objects"),
        "location_mismatch": (ok + bad) != req,
        "status_mismatch": expected.isNotNull() & (F.col("status") != expected),
    }
    parts = [
        staged_runs.where(F.coalesce(cond, F.lit(False))).select("run_id", "data_date", F.lit(name).alias("reason"))
        for name, cond in checks.items()
    ]
    return _union(parts)


def check_registry(provinces: DataFrame, expected_provinces: int = 34, expected_municipalities: int = 6) -> DataFrame:
    """Registry measures that differ from expectation (count, municipalities, duplicate keys)."""
    dup_keys = provinces.groupBy("province_key").count().where(F.col("count") > 1).agg(
        F.count(F.lit(1)).cast("bigint").alias("duplicate_keys")
    )
    stats = provinces.agg(
        F.count_distinct("province_code").cast("bigint").alias("province_count"),
        F.count_if(F.col("unit_type") == "municipality").cast("bigint").alias("municipality_count"),
    )
    stats = with_scalars(stats, dup_keys)
    rows = stats.select(
        F.explode(
            F.array(
                F.struct(F.lit("province_count").alias("measure"), F.col("province_count").alias("actual"),
                         F.lit(expected_provinces).cast("bigint").alias("expected")),
                F.struct(F.lit("municipality_count").alias("measure"), F.col("municipality_count").alias("actual"),
                         F.lit(expected_municipalities).cast("bigint").alias("expected")),
                F.struct(F.lit("duplicate_keys").alias("measure"), F.col("duplicate_keys").alias("actual"),
                         F.lit(0).cast("bigint").alias("expected")),
            )
        ).alias("m")
    ).select("m.*")
    return rows.where(F.col("actual") != F.col("expected"))


def check_flag_exclusion(measurements: DataFrame, hourly: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Published city-hour means that are null, differ from the recomputed unflagged mean or rest on no reading."""
    keys = ["city_key", "pollutant", "unit", "source_name", "source_type", "observed_hour_utc"]
    clean = ~F.col("flagged") & F.col("concentration").isNotNull()
    recount = measurements.groupBy(*keys).agg(
        F.avg(F.when(clean, F.col("concentration"))).alias("_mean"), F.count_if(clean).alias("_n")
    )
    joined = hourly.select(*keys, "concentration").join(recount, keys, "left")
    empty = (F.coalesce(F.col("_n"), F.lit(0)) == 0) | F.col("concentration").isNull()
    bad = empty | (F.abs(F.col("concentration") - F.col("_mean")) > tolerance)
    return joined.where(F.coalesce(bad, F.lit(False))).select(*keys)


def check_nowcast(nowcast_df: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Weights outside [0.5, 1], and series' second hours that break (c0 + w c1) / (1 + w)."""
    series = ["city_key", "pollutant", "source_name", "source_type"]
    keys = [*series, "observed_hour_utc"]
    w = Window.partitionBy(*series).orderBy("observed_hour_utc")
    ranked = nowcast_df.select(
        *keys,
        "concentration",
        "nowcast_weight",
        "nowcast_concentration",
        F.lag("concentration").over(w).alias("_c1"),
        F.row_number().over(w).alias("_n"),
    )
    c0, c1, wt = F.col("concentration"), F.col("_c1"), F.col("nowcast_weight")
    expected = (c0 + wt * c1) / (F.lit(1.0) + wt)
    second = (
        (F.col("_n") == 2)
        & c0.isNotNull()
        & c1.isNotNull()
        & (F.col("nowcast_concentration").isNull() | (F.abs(F.col("nowcast_concentration") - expected) > tolerance))
    )
    reasons = F.array(
        F.when(wt.isNotNull() & ~wt.between(0.5, 1.0), F.lit("weight_out_of_range")), F.when(second, F.lit("second_hour_formula"))
    )
    return ranked.select(*keys, F.explode(F.array_compact(reasons)).alias("reason"))


def check_aqi_scale(hourly_index: DataFrame, daily_index: DataFrame) -> DataFrame:
    """Index values outside 0..500 or without a category, hourly and daily."""
    def bad(col: str) -> Column:
        return F.col(col).isNotNull() & ((F.col(col) < 0) | (F.col(col) > 500) | F.col("category").isNull())

    h = hourly_index.where(bad("aqi_hourly")).select(
        F.lit("hourly").alias("grain"), "city_key", "source_name", "source_type",
        F.col("observed_hour_utc").alias("period"), F.col("aqi_hourly").alias("aqi"),
    )
    d = daily_index.where(bad("aqi_daily")).select(
        F.lit("daily").alias("grain"), "city_key", "source_name", "source_type",
        F.col("data_date_vn").cast("timestamp").alias("period"), F.col("aqi_daily").alias("aqi"),
    )
    return h.unionByName(d)


def check_vintages(serving: DataFrame) -> DataFrame:
    """Locations whose served rows mix more than one air or weather vintage."""
    counts = serving.groupBy("location_key").agg(
        F.count_distinct("air_forecast_issued_at_utc").cast("bigint").alias("air_vintages"),
        F.count_distinct("weather_forecast_issued_at_utc").cast("bigint").alias("weather_vintages"),
    )
    return counts.where((F.col("air_vintages") > 1) | (F.col("weather_vintages") > 1))


def check_current(current: DataFrame, serving: DataFrame, as_of) -> DataFrame:
    """Missing locations, exhausted rows not on the horizon end, healthy rows over an hour from ``as_of``."""
    at = _ts(as_of)
    missing = serving.select("location_key").distinct().join(current.select("location_key"), "location_key", "left_anti")
    parts = [missing.select("location_key", F.lit("missing_location").alias("reason"))]
    exhausted = F.col("is_forecast_horizon_exhausted")
    parts.append(
        current.where(exhausted & (F.col("valid_at_utc") != F.col("forecast_horizon_end_utc"))).select(
            "location_key", F.lit("exhausted_not_last").alias("reason")
        )
    )
    far = F.abs(F.unix_micros(F.col("valid_at_utc")) - F.unix_micros(at)) > F.lit(3_600_000_000)
    parts.append(current.where(~exhausted & far).select("location_key", F.lit("healthy_far").alias("reason")))
    return _union(parts)


def check_windows(windows: DataFrame, serving: DataFrame, as_of, horizon_hours: int = 72) -> DataFrame:
    """Windows with a member hour missing or ineligible, a wrong end, or a score not equal to the worst member."""
    h = F.date_trunc("hour", _ts(as_of))
    eligible = serving.where(
        (F.col("valid_at_utc") >= h)
        & (F.col("valid_at_utc") < h + hours(horizon_hours))
        & F.col("pm25_ugm3").isNotNull()
        & F.col("temperature_c").isNotNull()
        & F.col("apparent_temperature_c").isNotNull()
        & F.col("precipitation_probability_pct").isNotNull()
        & F.col("uv_index").isNotNull()
    ).select("location_key", F.col("valid_at_utc").alias("member_utc"), F.col("outdoor_score").alias("_member_score"))
    keys = ["location_key", "window_start_utc", "duration_hours"]
    members = windows.select(*keys, "window_end_utc", "window_score",
                             F.explode(F.sequence(F.lit(0), F.col("duration_hours") - 1)).alias("_i"))
    members = members.withColumn("member_utc", F.col("window_start_utc") + F.make_dt_interval(F.lit(0), F.col("_i")))
    joined = members.join(eligible, ["location_key", "member_utc"], "left")
    per = joined.groupBy(*keys, "window_end_utc", "window_score").agg(
        F.count("_member_score").alias("_found"), F.min("_member_score").alias("_worst")
    )
    parts = [
        per.where(F.col("_found") < F.col("duration_hours")).select(*keys, F.lit("non_adjacent").alias("reason")),
        per.where(
            F.col("window_end_utc") != F.col("window_start_utc") + F.make_dt_interval(F.lit(0), F.col("duration_hours"))
        ).select(*keys, F.lit("wrong_end").alias("reason")),
        per.where(F.abs(F.col("window_score") - F.col("_worst")) > 1e-4).select(
            *keys, F.lit("score_mismatch").alias("reason")
        ),
    ]
    return _union(parts)


def check_verification(verification: DataFrame, hourly: DataFrame, as_of, cutoff_hours: int = 168) -> DataFrame:
    """Verification states that contradict the observation or the cutoff, and rows of never-observed series."""
    cutoff = _ts(as_of) - hours(cutoff_hours)
    observed = hourly.where((F.col("source_type") == "observed") & (F.col("unit") == UGM3))
    values = observed.where(F.col("concentration").isNotNull()).select(
        F.col("city_key").alias("location_key"), "pollutant", F.col("observed_hour_utc").alias("valid_at_utc"),
        F.lit(True).alias("_has_obs"),
    ).distinct()
    series = observed.select(F.col("city_key").alias("location_key"), "pollutant").distinct()
    keys = ["location_key", "pollutant", "forecast_issued_at_utc", "valid_at_utc"]
    v = verification.join(values, ["location_key", "pollutant", "valid_at_utc"], "left")
    status = F.col("verification_status")
    has_obs = F.coalesce(F.col("_has_obs"), F.lit(False))
    parts = [
        v.where((status == "VERIFIED") & F.col("observed_concentration").isNull()).select(
            *keys, F.lit("verified_without_observation").alias("reason")),
        v.where((status != "VERIFIED") & has_obs).select(*keys, F.lit("observation_not_used").alias("reason")),
        v.where((status == "PENDING") & (F.col("valid_at_utc") <= cutoff)).select(
            *keys, F.lit("pending_past_cutoff").alias("reason")),
        v.where((status == "UNVERIFIABLE") & (F.col("valid_at_utc") > cutoff)).select(
            *keys, F.lit("unverifiable_before_cutoff").alias("reason")),
        verification.join(series, ["location_key", "pollutant"], "left_anti").select(
            *keys, F.lit("series_never_observed").alias("reason")),
    ]
    return _union(parts)


def check_sample_gate(
    summaries: dict[str, tuple[DataFrame, DataFrame, str, list[str], list[str]]], min_pairs: int = 30
) -> DataFrame:
    """Figures published below the floor, withheld above it, or state counts that do not add up.

    ``summaries`` maps a name to (summary, pairs, paired count column, mean
    columns, state count columns).
    """
    keys = ["location_key", "pollutant", "lead_band"]
    parts = []
    for name, (summary, pairs, paired_col, means, states) in summaries.items():
        underlying = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
        s = summary.join(underlying, keys, "left")
        any_mean = F.lit(False)
        some_null = F.lit(False)
        for m in means:
            any_mean = any_mean | F.col(m).isNotNull()
            some_null = some_null | F.col(m).isNull()
        state_sum = None
        for c in states:
            state_sum = F.col(c) if state_sum is None else state_sum + F.col(c)
        paired = F.col(paired_col)
        checks = {
            "published_below_floor": any_mean & (paired < min_pairs),
            "withheld_above_floor": some_null & (paired >= min_pairs) & (paired > 0),
            "counts_mismatch": state_sum != F.coalesce(F.col("_rows"), F.lit(0)),
        }
        for reason, cond in checks.items():
            parts.append(
                s.where(F.coalesce(cond, F.lit(False))).select(
                    F.lit(name).alias("summary"), *keys, F.lit(reason).alias("reason")
                )
            )
    return _union(parts)


def check_pair_units(pairs: DataFrame) -> DataFrame:
    """Paired forecast-analysis rows whose analysis unit is not the forecast's µg/m³."""
    bad = pairs.where((F.col("pairing_status") == "PAIRED") & ~F.col("analysis_unit").eqNullSafe(F.lit(UGM3)))
    return bad.groupBy("location_key", "pollutant", "analysis_unit").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def check_decomposition(repr_df: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Representativeness rows whose two terms miss the total gap by more than ``tolerance``."""
    terms = ["total_gap", "spatial_term", "station_term"]
    present = F.col(terms[0]).isNotNull() & F.col(terms[1]).isNotNull() & F.col(terms[2]).isNotNull()
    miss = F.abs(F.col("spatial_term") + F.col("station_term") - F.col("total_gap")) > tolerance
    return repr_df.where(present & miss).select("station_id", "city_key", "pollutant")


def check_utc_dates(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """UTC-dated daily rows whose hour count disagrees with a recount from the hourly timestamps."""
    keys = ["city_key", "pollutant", "unit", "source_name", "source_type", "data_date_utc"]
    recount = hourly.groupBy(
        "city_key", "pollutant", "unit", "source_name", "source_type", utc_date("observed_hour_utc").alias("data_date_utc")
    ).agg(F.count_distinct("observed_hour_utc").alias("_n"))
    joined = daily.join(recount, keys, "left")
    return joined.where(F.col("_n").isNull() | (F.col("_n") != F.col("hours"))).select(*keys)


def check_columns(tables: dict[str, tuple[DataFrame, list[str], dict[str, tuple[str, ...]]]]) -> DataFrame:
    """Breaches of not-null and accepted-values rules: one aggregate per table, then one row per failing rule.

    ``tables`` maps a name to (frame, not-null columns, {column: accepted values}).
    """
    parts = []
    for name, (df, not_null, accepted) in tables.items():
        rules = []
        for c in not_null:
            rules.append((c, "not_null", F.count_if(F.col(c).isNull())))
        for c, values in accepted.items():
            rules.append((c, "accepted_values", F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*values))))
        if not rules:
            continue
        counts = df.agg(*[expr.cast("bigint").alias(f"r{i}") for i, (_, _, expr) in enumerate(rules)])
        rows = counts.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"r{i}").alias("failing_rows"))
                        for i, (c, rule, _) in enumerate(rules)
                    ]
                )
            ).alias("x")
        ).select(F.lit(name).alias("table_name"), "x.*")
        parts.append(rows.where(F.col("failing_rows") > 0))
    return _union(parts)
