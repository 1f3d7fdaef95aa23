"""The best value now for each place and pollutant, labelled by where it comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.functions.aqi import POLLUTANT_ORDER
from airlens.functions.calendar import hour_of, hours_between
from airlens.operators.forecast import _ts, newest_vintage
from airlens.operators.staging import UGM3


def current_air_quality(hourly: DataFrame, staged_air: DataFrame, as_of, recent_hours: float = 3, delayed_hours: float = 24) -> DataFrame:
    """One row per location and pollutant: a recent reading, else a delayed one, else the model, else an older reading.

    ``coverage_tier`` names which of them it is: OBSERVED_RECENT, OBSERVED_DELAYED, MODELED_ONLY or OBSERVED_STALE; with
    none of them it is NO_DATA and the value is null.  The model's value is that of the newest vintage issued by
    ``as_of``, for the hour of ``as_of``.  Readings and model values are never averaged; of several sources in one hour
    the first by name counts.
    """
    now, key = _ts(as_of), ["location_key", "pollutant"]
    known = hourly.where(
        (F.col("source_type") == "observed")
        & (F.col("unit") == UGM3)
        & F.col("concentration").isNotNull()
        & F.col("pollutant").isin(*POLLUTANT_ORDER)
        & (F.col("observed_hour_utc") <= now)
    )
    # The least of these is the newest hour's first source.
    order = F.struct(-F.unix_micros("observed_hour_utc"), "source_name")
    readings = known.groupBy(F.col("city_key").alias("location_key"), "pollutant").agg(
        F.min_by(F.struct(F.col("concentration").alias("value"), F.col("observed_hour_utc").alias("hour")), order).alias("read")
    )
    vintage = newest_vintage(staged_air.where(F.col("forecast_issued_at_utc") <= now)).where(F.col("pollutant").isin(*POLLUTANT_ORDER))
    this_hour = F.col("valid_at_utc") == hour_of(now)
    model = vintage.groupBy(*key).agg(F.min_by("concentration", F.when(this_hour, F.col("source_name"))).alias("model"))
    age = hours_between(now, F.col("read.hour"))
    tier = (
        F.when(age <= recent_hours, "OBSERVED_RECENT")
        .when(age <= delayed_hours, "OBSERVED_DELAYED")
        .when(F.col("model").isNotNull(), "MODELED_ONLY")
        .when(F.col("read").isNotNull(), "OBSERVED_STALE")
        .otherwise("NO_DATA")
    )
    modeled, observed = F.col("coverage_tier") == "MODELED_ONLY", F.col("coverage_tier").startswith("OBSERVED")
    return (
        readings.join(model, key, "full")
        .withColumn("coverage_tier", tier)
        .select(
            *key,
            F.when(modeled, F.col("model")).when(observed, F.col("read.value")).alias("value_ugm3"),
            F.when(modeled, hour_of(now)).when(observed, F.col("read.hour")).alias("valid_at_utc"),
            F.when(modeled, "modeled").when(observed, "observed").alias("source_type"),
            "coverage_tier",
        )
    )
