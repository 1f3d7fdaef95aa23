"""Forecast verification, model drift and station representativeness.

Every stored vintage is paired with what was later observed (or with the
model's own analysis) for its valid hour.  An observation verifies a forecast
at any age: the cutoff only decides whether a still-unmatched row is pending or
unverifiable, so it must never become a watermark that drops late rows.
Gap statistics are called discrepancy or drift, not accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.functions.calendar import hour_of, hours, lead_band, lead_hours
from airlens.operators.forecast import _ts
from airlens.operators.staging import UGM3


def _pair(
    staged_air: DataFrame,
    reference: DataFrame,
    as_of,
    cutoff_hours: int,
    states: tuple[str, str, str],
    keep_unit: bool,
    series: DataFrame | None = None,
) -> DataFrame:
    """Shared pairing: restrict to series the reference ever had, left-join the reference value at the valid hour.

    ``series`` (location_key, pollutant) names them when ``reference`` holds only some of its hours.

    The series set and the values come from one projection with the same
    not-null keys, so both branches plan the same reference subtree and Spark
    reuses its exchange instead of building the reference twice.
    """
    ref_cols = [
        F.col("city_key").alias("location_key"),
        "pollutant",
        F.col("observed_hour_utc").alias("valid_at_utc"),
        F.col("concentration").alias("_ref_value"),
    ]
    if keep_unit:
        ref_cols.append(F.col("unit").alias("_ref_unit"))
    keyed = reference.where(
        F.col("city_key").isNotNull() & F.col("pollutant").isNotNull() & F.col("observed_hour_utc").isNotNull()
    ).select(*ref_cols)
    if series is None:
        series = keyed.groupBy("location_key", "pollutant").agg(
            *[F.count(c).alias(f"_n{i}") for i, c in enumerate(keyed.columns[2:])]
        ).select("location_key", "pollutant")
    forecasts = staged_air.join(series, ["location_key", "pollutant"], "left_semi")
    values = keyed.withColumn("_matched", F.col("_ref_value").isNotNull())
    joined = forecasts.join(values, ["location_key", "pollutant", "valid_at_utc"], "left")
    matched, pending, unmatched = states
    cutoff = _ts(as_of) - hours(cutoff_hours)
    status = (
        F.when(F.coalesce(F.col("_matched"), F.lit(False)), F.lit(matched))
        .when(F.col("valid_at_utc") > cutoff, F.lit(pending))
        .otherwise(F.lit(unmatched))
    )
    lead = lead_hours(F.col("forecast_issued_at_utc"), F.col("valid_at_utc"))
    diff = F.col("concentration") - F.col("_ref_value")
    out = joined.select(
        "location_key",
        "pollutant",
        "forecast_issued_at_utc",
        "valid_at_utc",
        lead.alias("lead_hours"),
        lead_band(lead).alias("lead_band"),
        F.col("concentration").alias("forecast_concentration"),
        F.col("_ref_value").alias("reference_concentration"),
        status.alias("status"),
        diff.alias("difference"),
        F.abs(diff).alias("abs_difference"),
        *([F.col("_ref_unit").alias("reference_unit")] if keep_unit else []),
    )
    return out


def observed_hours(hourly: DataFrame) -> DataFrame:
    """City hours that can verify a forecast."""
    return hourly.where((F.col("source_type") == "observed") & (F.col("unit") == UGM3))


def verify_forecast(
    staged_air: DataFrame, hourly: DataFrame, as_of, cutoff_hours: int = 168, series: DataFrame | None = None
) -> DataFrame:
    """Pair every vintage with the observed µg/m³ city-hour value: VERIFIED, PENDING or UNVERIFIABLE.

    With only some city hours at hand, ``series`` names the (location_key, pollutant) that were ever observed.
    """
    pairs = _pair(staged_air, observed_hours(hourly), as_of, cutoff_hours, ("VERIFIED", "PENDING", "UNVERIFIABLE"), False, series)
    return pairs.select(
        "location_key",
        "pollutant",
        "forecast_issued_at_utc",
        "valid_at_utc",
        "lead_hours",
        "lead_band",
        "forecast_concentration",
        F.col("reference_concentration").alias("observed_concentration"),
        F.col("status").alias("verification_status"),
        F.col("difference").alias("discrepancy_ugm3"),
        F.col("abs_difference").alias("abs_discrepancy_ugm3"),
    )


def pair_with_analysis(staged_air: DataFrame, hourly: DataFrame, as_of, cutoff_hours: int = 168) -> DataFrame:
    """Pair every vintage with the model's later analysis (modeled city hours, any unit): PAIRED, PENDING, UNPAIRABLE."""
    modeled = hourly.where(F.col("source_type") == "modeled")
    pairs = _pair(staged_air, modeled, as_of, cutoff_hours, ("PAIRED", "PENDING", "UNPAIRABLE"), True)
    return pairs.select(
        "location_key",
        "pollutant",
        "forecast_issued_at_utc",
        "valid_at_utc",
        F.col("reference_unit").alias("analysis_unit"),
        "lead_band",
        "lead_hours",
        "forecast_concentration",
        F.lit(UGM3).alias("forecast_unit"),
        F.col("reference_concentration").alias("analysis_concentration"),
        F.col("status").alias("pairing_status"),
        F.col("difference").alias("drift_ugm3"),
        F.col("abs_difference").alias("abs_drift_ugm3"),
    )


def _gated(value: Column, sufficient: Column) -> Column:
    return F.when(sufficient, value)


def _gap_statistics(
    pairs: DataFrame, status: str, states: tuple[str, str, str], diff: str, ref: str, min_pairs: int
) -> DataFrame:
    """State counts and gap figures per group; the mean forecast is over all rows, the other figures over matched ones."""
    matched, pending, unmatched = states
    is_matched = F.col(status) == matched
    paired = F.count_if(is_matched)
    agg = pairs.groupBy("location_key", "pollutant", "lead_band").agg(
        paired.cast("bigint").alias("paired"),
        F.count_if(F.col(status) == pending).cast("bigint").alias("pending"),
        F.count_if(F.col(status) == unmatched).cast("bigint").alias("unmatched"),
        F.count_distinct("forecast_issued_at_utc").cast("bigint").alias("vintages"),
        F.min("valid_at_utc").alias("first_valid_utc"),
        F.max("valid_at_utc").alias("last_valid_utc"),
        F.avg(F.when(is_matched, F.abs(F.col(diff)))).alias("mean_abs"),
        F.sqrt(F.avg(F.when(is_matched, F.col(diff) * F.col(diff)))).alias("rms"),
        F.avg(F.when(is_matched, F.col(diff))).alias("mean_signed"),
        F.avg("forecast_concentration").alias("mean_forecast"),
        F.avg(F.when(is_matched, F.col(ref))).alias("mean_reference"),
    )
    sufficient = F.col("paired") >= min_pairs
    return agg.select(
        "*",
        sufficient.alias("has_sufficient_sample"),
        *[_gated(F.col(c), sufficient).alias(f"g_{c}") for c in ("mean_abs", "rms", "mean_signed", "mean_forecast", "mean_reference")],
    )


def station_discrepancy(verification: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Per location, pollutant and lead band: state counts and gap statistics, withheld below ``min_pairs``."""
    s = _gap_statistics(
        verification,
        "verification_status",
        ("VERIFIED", "PENDING", "UNVERIFIABLE"),
        "discrepancy_ugm3",
        "observed_concentration",
        min_pairs,
    )
    ratio = F.when(
        F.col("has_sufficient_sample") & (F.col("g_mean_reference") != 0),
        F.round(F.col("g_mean_forecast") / F.col("g_mean_reference") * 100) / 100,
    )
    return s.select(
        "location_key",
        "pollutant",
        "lead_band",
        F.col("paired").alias("paired_hours"),
        F.col("pending").alias("pending_hours"),
        F.col("unmatched").alias("unverifiable_hours"),
        "vintages",
        "first_valid_utc",
        "last_valid_utc",
        "has_sufficient_sample",
        F.col("g_mean_abs").alias("mean_abs_discrepancy_ugm3"),
        F.col("g_rms").alias("rms_discrepancy_ugm3"),
        F.col("g_mean_signed").alias("mean_signed_discrepancy_ugm3"),
        F.col("g_mean_forecast").alias("mean_forecast_ugm3"),
        F.col("g_mean_reference").alias("mean_observed_ugm3"),
        ratio.alias("forecast_to_observed_ratio"),
    )


def forecast_drift(pairs: DataFrame, min_pairs: int = 30) -> DataFrame:
    """The discrepancy statistics computed over forecast-analysis pairs (no ratio)."""
    s = _gap_statistics(
        pairs, "pairing_status", ("PAIRED", "PENDING", "UNPAIRABLE"), "drift_ugm3", "analysis_concentration", min_pairs
    )
    return s.select(
        "location_key",
        "pollutant",
        "lead_band",
        F.col("paired").alias("paired_hours"),
        F.col("pending").alias("pending_hours"),
        F.col("unmatched").alias("unpairable_hours"),
        "vintages",
        "has_sufficient_sample",
        F.col("g_mean_abs").alias("mean_abs_drift_ugm3"),
        F.col("g_rms").alias("rms_drift_ugm3"),
        F.col("g_mean_signed").alias("mean_signed_drift_ugm3"),
        F.col("g_mean_forecast").alias("mean_forecast_ugm3"),
        F.col("g_mean_reference").alias("mean_analysis_ugm3"),
    )


def forecast_lead_profile(verification: DataFrame) -> DataFrame:
    """Per pollutant and lead hour over verified rows: count, mean, mean absolute, RMS and sample stddev of the gap."""
    v = verification.where(F.col("verification_status") == "VERIFIED")
    d = F.col("discrepancy_ugm3")
    return v.groupBy("pollutant", "lead_hours").agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        F.avg(d).alias("mean_signed"),
        F.avg(F.abs(d)).alias("mean_abs"),
        F.sqrt(F.avg(d * d)).alias("rms"),
        F.stddev_samp(d).alias("stddev"),
    )


def station_model_samples(measurements: DataFrame, station_model: DataFrame) -> DataFrame:
    """One sampling point per distinct positioned station, attached to that station's model rows."""
    points = (
        measurements.where(
            (F.col("source_type") == "observed")
            & F.col("station_latitude").isNotNull()
            & F.col("station_longitude").isNotNull()
        )
        .select("station_id", "city_key", "station_latitude", "station_longitude")
        .distinct()
    )
    model = station_model.select("station_id", "city_key", "pollutant", "observed_at_utc", "concentration")
    return points.join(model, ["station_id", "city_key"], "inner").select(
        "station_id",
        "city_key",
        "station_latitude",
        "station_longitude",
        "pollutant",
        "observed_at_utc",
        "concentration",
        F.lit("modeled_at_station").alias("source_type"),
    )


def representativeness(station_model: DataFrame, hourly: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Split the anchor model's gap to observations into anchor-to-station-model and station-model-to-observed parts.

    Per station and pollutant: over all joined hours, the signed and absolute
    mean of anchor - station model; over observed hours only, total gap
    (anchor - observed) = spatial term (anchor - station model) + station term
    (station model - observed).  Each sample has its own floor of ``min_pairs``.
    The observation is the city's observed mean, not that station's reading.
    """
    sm = station_model.where((F.col("unit") == UGM3) & F.col("concentration").isNotNull()).select(
        "station_id",
        "city_key",
        "pollutant",
        hour_of("observed_at_utc").alias("observed_hour_utc"),
        F.col("concentration").alias("_station"),
    )
    ug = hourly.where((F.col("unit") == UGM3) & F.col("concentration").isNotNull())
    anchor = ug.where(F.col("source_type") == "modeled").select(
        "city_key", "pollutant", "observed_hour_utc", F.col("concentration").alias("_anchor")
    )
    observed = ug.where(F.col("source_type") == "observed").select(
        "city_key", "pollutant", "observed_hour_utc", F.col("concentration").alias("_observed")
    )
    key = ["city_key", "pollutant", "observed_hour_utc"]
    joined = sm.join(anchor, key, "inner").join(observed, key, "left")
    has_obs = F.col("_observed").isNotNull()
    a_s = F.col("_anchor") - F.col("_station")
    agg = joined.groupBy("station_id", "city_key", "pollutant").agg(
        F.count(F.lit(1)).cast("bigint").alias("model_hours"),
        F.avg(a_s).alias("_ms"),
        F.avg(F.abs(a_s)).alias("_ma"),
        F.count_if(has_obs).cast("bigint").alias("observed_hours"),
        F.avg(F.when(has_obs, F.col("_anchor") - F.col("_observed"))).alias("_tg"),
        F.avg(F.when(has_obs, a_s)).alias("_sp"),
        F.avg(F.when(has_obs, F.col("_station") - F.col("_observed"))).alias("_st"),
    )
    model_ok = F.col("model_hours") >= min_pairs
    obs_ok = F.col("observed_hours") >= min_pairs
    return agg.select(
        "station_id",
        "city_key",
        "pollutant",
        "model_hours",
        F.when(model_ok, F.col("_ms")).alias("mean_signed_anchor_minus_station"),
        F.when(model_ok, F.col("_ma")).alias("mean_abs_anchor_minus_station"),
        "observed_hours",
        F.when(obs_ok, F.col("_tg")).alias("total_gap"),
        F.when(obs_ok, F.col("_sp")).alias("spatial_term"),
        F.when(obs_ok, F.col("_st")).alias("station_term"),
    )
