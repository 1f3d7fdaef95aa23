"""Runs in hourly series: spells of unhealthy air, station outages and stuck values.

A series is walked once, in a window over its own rows; runs are then summed per series.  Windows spill to disk, so a
long history needs no more memory than a short one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions.calendar import hours
from airlens.operators.ordering import by_series

STATION_SERIES = ["city_key", "station_id", "pollutant", "source_name"]


def with_run_start(df: DataFrame, series: Sequence[str], hour: str, name: str = "run_start") -> DataFrame:
    """Add the first hour of the run of consecutive hours that each row belongs to.

    A series must hold each hour once.  Within a run, the hour and the row's number rise together, so their difference
    tells runs apart.
    """
    number = F.row_number().over(Window.partitionBy(*series).orderBy(hour))
    numbered = df.withColumn("_run", F.unix_seconds(hour) / 3600 - number)
    return numbered.withColumn(name, F.min(hour).over(Window.partitionBy(*series, "_run"))).drop("_run")


def pollution_episodes(hourly_index: DataFrame, min_index: int = 151) -> DataFrame:
    """Each city's spells of unhealthy air: consecutive publishable hours with an index of at least ``min_index``.

    A lower, unpublishable or missing hour ends a spell.  The peak is the first hour with the spell's highest index, and
    the pollutant is the one that dominated then.
    """
    series = ["city_key", "source_name", "source_type"]
    bad = hourly_index.where(F.col("is_publishable") & (F.col("aqi_hourly") >= min_index))
    index, hour = F.col("aqi_hourly"), F.col("observed_hour_utc")
    peak = F.max_by(F.struct("aqi_hourly", "observed_hour_utc", "dominant_pollutant"), F.struct(index, -F.unix_seconds(hour)))
    return (
        with_run_start(bad, series, "observed_hour_utc", "start_utc")
        .groupBy(*series, "start_utc")
        .agg((F.max(hour) + hours(1)).alias("end_utc"), F.count("*").alias("hours"), peak.alias("peak"), F.avg(index).alias("mean_aqi"))
        .select(
            *series,
            "start_utc",
            "end_utc",
            "hours",
            F.col("peak.aqi_hourly").alias("peak_aqi"),
            F.col("peak.observed_hour_utc").alias("peak_hour_utc"),
            F.col("peak.dominant_pollutant").alias("dominant_pollutant"),
            "mean_aqi",
        )
    )


def _hours_between(later: Column, earlier: Column) -> Column:
    return ((F.unix_seconds(later) - F.unix_seconds(earlier)) / 3600).cast("bigint")


def station_quality(measurements: DataFrame) -> DataFrame:
    """Availability, flagged share, longest outage and longest stuck value per observing station and pollutant.

    A reading is usable if it is unflagged and neither null nor negative.  Expected hours run from the hour of a series'
    first reading to that of its last, usable or not.  A value is stuck while usable readings in a row equal it exactly;
    unusable ones between them are skipped.
    """
    usable = ~F.col("flagged") & (F.col("concentration") >= 0)
    rows = measurements.where(F.col("source_type") == "observed").select(
        *STATION_SERIES, "observed_at_utc", "flagged", F.col("observed_hour_utc").alias("hour"), F.when(usable, F.col("concentration")).alias("value")
    )
    rows = by_series(rows, STATION_SERIES)
    order = Window.partitionBy(*STATION_SERIES).orderBy("observed_at_utc")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col("value").isNotNull(), F.struct("value", "hour"))
    walked = rows.withColumn("last", F.last(known, ignorenulls=True).over(before))
    changed = F.col("value").isNotNull() & ~F.coalesce(F.col("last.value") == F.col("value"), F.lit(False))
    runs = walked.withColumn("run", F.sum(changed.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    usable_hour = F.when(F.col("value").isNotNull(), F.col("hour"))
    new_hour = usable_hour.isNotNull() & ~F.coalesce(F.col("last.hour") == F.col("hour"), F.lit(False))
    by_run = runs.groupBy(*STATION_SERIES, "run").agg(
        F.min("hour").alias("first"),
        F.max("hour").alias("last"),
        F.count("*").alias("readings"),
        F.count_if("flagged").alias("flagged"),
        F.count("value").alias("equal"),
        F.count_if(new_hour).alias("usable_hours"),
        F.min(usable_hour).alias("first_usable"),
        F.max(usable_hour).alias("last_usable"),
        F.max(F.when(usable_hour.isNotNull(), _hours_between(F.col("hour"), F.col("last.hour")) - 1)).alias("gap"),
    )
    total = by_run.groupBy(*STATION_SERIES).agg(
        F.min("first").alias("first_hour_utc"),
        F.max("last").alias("last_hour_utc"),
        F.sum("usable_hours").alias("usable_hours"),
        (F.sum("flagged") / F.sum("readings")).alias("flagged_share"),
        F.min("first_usable").alias("first_usable"),
        F.max("last_usable").alias("last_usable"),
        F.max("gap").alias("gap"),
        F.max("equal").alias("longest_constant_readings"),
    )
    first, last = F.col("first_hour_utc"), F.col("last_hour_utc")
    expected = _hours_between(last, first) + 1
    edges = F.greatest(_hours_between(F.col("first_usable"), first), _hours_between(last, F.col("last_usable")))
    return total.select(
        *STATION_SERIES,
        "first_hour_utc",
        "last_hour_utc",
        expected.alias("expected_hours"),
        "usable_hours",
        (F.col("usable_hours") / expected).alias("availability"),
        "flagged_share",
        F.greatest(F.when(F.col("usable_hours") == 0, expected), edges, "gap", F.lit(0).cast("bigint")).alias("longest_gap_hours"),
        "longest_constant_readings",
    )
