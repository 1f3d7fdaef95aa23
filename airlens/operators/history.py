"""History marts: city hours, daily aggregates, coverage and extents.

``city_hourly`` is the base of everything on the history side: it collapses
station readings into one value per city, pollutant, unit, source and hour,
leaving flagged readings out of the mean while counting them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.functions.calendar import local_wall_clock, utc_date, with_calendars
from airlens.operators.joins import with_scalars
from airlens.operators.ordering import keep_keys, with_position
from airlens.operators.staging import UGM3

CITY_HOUR_KEY = ["city_key", "pollutant", "unit", "source_name", "source_type", "observed_hour_utc"]
SERIES = ["city_key", "pollutant", "source_name", "source_type"]


def city_weather_hourly(weather: DataFrame) -> DataFrame:
    """Staged weather collapsed to city-hour: rain summed, the rest averaged."""
    return weather.groupBy("city_key", "observed_hour_utc").agg(
        F.avg("temperature_c").alias("temperature_c"),
        F.avg("relative_humidity_pct").alias("relative_humidity_pct"),
        F.sum("precipitation_mm").alias("precipitation_mm"),
        F.avg("wind_speed_kmh").alias("wind_speed_kmh"),
        F.avg("wind_direction_deg").alias("wind_direction_deg"),
    )


def by_city_hour(stored: DataFrame) -> DataFrame:
    """Bring stored readings or weather together as staging does, so that ``city_hourly`` shuffles them no further."""
    return stored.repartition("city_key", "observed_hour_utc")


def city_hourly(measurements: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean of unflagged readings per city, pollutant, unit, source and hour, with weather.

    station_count counts distinct unflagged stations, included_measurement_count
    the unflagged rows and excluded_flagged_count the flagged ones.  Hours with
    no unflagged reading are dropped.  Both inputs come from staging already
    partitioned by (city, hour), so the aggregate and the weather join reuse it.
    """
    unflagged = ~F.col("flagged")
    agg = (
        measurements.groupBy(*CITY_HOUR_KEY)
        .agg(
            F.avg(F.when(unflagged, F.col("concentration"))).alias("concentration"),
            F.count_distinct(F.when(unflagged, F.col("station_id"))).alias("station_count"),
            F.count_if(unflagged).alias("included_measurement_count"),
            F.count_if(F.col("flagged")).alias("excluded_flagged_count"),
        )
        .where(F.col("included_measurement_count") > 0)
    )
    joined = agg.join(city_weather_hourly(weather), ["city_key", "observed_hour_utc"], "left")
    return joined.select(
        *CITY_HOUR_KEY,
        local_wall_clock("observed_hour_utc").alias("observed_at_local"),
        "concentration",
        F.col("station_count").cast("bigint").alias("station_count"),
        F.col("included_measurement_count").cast("bigint").alias("included_measurement_count"),
        F.col("excluded_flagged_count").cast("bigint").alias("excluded_flagged_count"),
        "temperature_c",
        "relative_humidity_pct",
        "precipitation_mm",
        "wind_speed_kmh",
        "wind_direction_deg",
    )


def city_daily(hourly: DataFrame) -> DataFrame:
    """Per city series, unit and UTC date: concentration statistics, hours present and daily weather."""
    return hourly.groupBy(
        "city_key", "pollutant", "unit", "source_name", "source_type", utc_date("observed_hour_utc").alias("data_date_utc")
    ).agg(
        F.avg("concentration").alias("mean_concentration"),
        F.max("concentration").alias("max_concentration"),
        F.min("concentration").alias("min_concentration"),
        F.count_distinct("observed_hour_utc").cast("bigint").alias("hours"),
        F.avg("temperature_c").alias("mean_temperature_c"),
        F.avg("relative_humidity_pct").alias("mean_relative_humidity_pct"),
        F.avg("wind_speed_kmh").alias("mean_wind_speed_kmh"),
        F.sum("precipitation_mm").alias("total_precipitation_mm"),
    )


def daily_coverage(hourly: DataFrame) -> DataFrame:
    """Hours present per series and UTC date (units merged), coverage ratio and missing hours."""
    n = F.count_distinct("observed_hour_utc").cast("bigint")
    agg = hourly.groupBy(*SERIES, utc_date("observed_hour_utc").alias("data_date_utc")).agg(n.alias("hours_present"))
    return agg.select(
        "*",
        F.least(F.col("hours_present") / F.lit(24.0), F.lit(1.0)).alias("coverage_ratio"),
        (F.lit(24) - F.least(F.col("hours_present"), F.lit(24))).cast("bigint").alias("missing_hours"),
    )


def flagged_quarantine(measurements: DataFrame) -> DataFrame:
    """Flagged readings (left out of every mart) with local time and both calendars."""
    flagged = measurements.where(F.col("flagged"))
    return with_calendars(flagged, "observed_at_utc").select(
        "city_key",
        "station_id",
        "pollutant",
        "observed_at_utc",
        "source_name",
        "concentration",
        "unit",
        "observed_at_local",
        "data_date_utc",
        "data_date_vn",
    )


def stations(measurements: DataFrame) -> DataFrame:
    """Distinct observing stations per position; a moved station gives one row per position."""
    return (
        measurements.where(F.col("source_type") == "observed")
        .select(
            "station_id",
            "station_name",
            "city_key",
            "station_latitude",
            "station_longitude",
            "source_name",
            "source_type",
        )
        .distinct()
        .select(
            "station_id",
            "station_name",
            "city_key",
            "station_latitude",
            "station_longitude",
            "source_name",
            (F.col("station_latitude").isNotNull() & F.col("station_longitude").isNotNull()).alias("has_position"),
        )
    )


def weather_correlation(hourly: DataFrame) -> DataFrame:
    """Pearson r of hourly PM2.5 with temperature, humidity, wind and rain per city and source.

    Written as covariance over the product of standard deviations on pairwise
    complete rows; a constant column (a dry spell) gives NULL, never an error or NaN.
    """
    pm = hourly.where((F.col("pollutant") == "pm25") & (F.col("unit") == UGM3))
    y = F.col("concentration")

    def r(x_name: str):
        x = F.col(x_name)
        # regr_* aggregates use only rows where both sides are non-null.
        n = F.regr_count(y, x)
        sxx = F.regr_sxx(y, x)
        syy = F.regr_syy(y, x)
        value = F.try_divide(F.regr_sxy(y, x), F.sqrt(sxx * syy))
        return F.when((n >= 2) & (sxx > 0) & (syy > 0), value)

    return pm.groupBy("city_key", "source_name", "source_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("paired_hours"),
        r("temperature_c").alias("r_temperature"),
        r("relative_humidity_pct").alias("r_humidity"),
        r("wind_speed_kmh").alias("r_wind_speed"),
        r("precipitation_mm").alias("r_precipitation"),
    )


def data_extent(hourly: DataFrame) -> DataFrame:
    """First and last UTC date, and the sorted distinct cities, pollutants and source types."""
    return hourly.agg(
        F.min(utc_date("observed_hour_utc")).alias("first_date"),
        F.max(utc_date("observed_hour_utc")).alias("last_date"),
        F.sort_array(F.collect_set("city_key")).alias("cities"),
        F.sort_array(F.collect_set("pollutant")).alias("pollutants"),
        F.sort_array(F.collect_set("source_type")).alias("source_types"),
    )


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def in_dates(day: Column, start, end) -> Column:
    """Whether a date lies in an inclusive range; a side that is None is open."""
    test = F.lit(True)
    if start is not None:
        test = test & (day >= F.lit(_as_date(start)))
    if end is not None:
        test = test & (day <= F.lit(_as_date(end)))
    return test


def history_slice(
    hourly: DataFrame,
    start,
    end,
    cities,
    pollutant: str | None = None,
    source_type: str | None = None,
) -> DataFrame:
    """City-hour rows in an inclusive UTC date range for the chosen cities (none chosen gives none).

    ``cities`` is a list of city keys, a DataFrame with a ``city_key`` column, or None for all.  A start or end of
    None leaves that side open.
    """
    cond = in_dates(utc_date("observed_hour_utc"), start, end)
    if pollutant is not None:
        cond = cond & (F.col("pollutant") == pollutant)
    if source_type is not None:
        cond = cond & (F.col("source_type") == source_type)
    rows = hourly.where(cond)
    return rows if cities is None else keep_keys(rows, "city_key", cities)


def history_summary(slice_df: DataFrame) -> DataFrame:
    """Distinct hours, mean and max concentration and the largest station count per city."""
    return slice_df.groupBy("city_key").agg(
        F.count_distinct("observed_hour_utc").cast("bigint").alias("hours"),
        F.avg("concentration").alias("mean_concentration"),
        F.max("concentration").alias("max_concentration"),
        F.max("station_count").cast("bigint").alias("max_station_count"),
    )


def coverage_grid(hourly: DataFrame, start, end, cities: Sequence[str] = (), source_type: str | None = None) -> DataFrame:
    """Distinct hours present and missing per location and UTC day in range, empty days included.

    The (location, day) grid is generated from the selected locations and a date
    sequence, then left-joined to the counted hours; with no selection it uses
    the locations present in the slice.  A start or end of None stands for the
    first or last day in the slice.
    """
    day = utc_date("observed_hour_utc")
    rows = hourly.where(in_dates(day, start, end))
    if source_type is not None:
        rows = rows.where(F.col("source_type") == source_type)
    counted = rows.groupBy("city_key", day.alias("data_date_utc")).agg(
        F.count_distinct("observed_hour_utc").cast("bigint").alias("hours_present")
    )
    spark = hourly.sparkSession
    if cities:
        locations = spark.createDataFrame([(c,) for c in dict.fromkeys(cities)], "city_key string")
    else:
        locations = rows.select("city_key").distinct()
    first = F.min("data_date_utc") if start is None else F.lit(_as_date(start))
    last = F.max("data_date_utc") if end is None else F.lit(_as_date(end))
    bounds = counted.agg(first.alias("_first"), last.alias("_last"))
    days = F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 DAY")))
    grid = with_scalars(locations, bounds).select("city_key", days.alias("data_date_utc"))
    out = grid.join(counted, ["city_key", "data_date_utc"], "left")
    present = F.coalesce(F.col("hours_present"), F.lit(0)).cast("bigint")
    return out.select(
        "city_key",
        "data_date_utc",
        present.alias("hours_present"),
        F.greatest(F.lit(24) - present, F.lit(0)).cast("bigint").alias("missing_hours"),
    )


def incomplete_days(coverage: DataFrame) -> DataFrame:
    """Series days with missing hours, worst first, numbered 1..n."""
    rows = coverage.where(F.col("missing_hours") > 0).select(
        "city_key", "pollutant", "source_name", "source_type", "data_date_utc", "missing_hours"
    )
    order = [F.col("missing_hours").desc(), "city_key", "pollutant", "source_name", "source_type", "data_date_utc"]
    return with_position(rows, order).select(
        "position", "city_key", "pollutant", "source_name", "source_type", "data_date_utc", "missing_hours"
    )
