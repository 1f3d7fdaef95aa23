"""Vietnam air-quality index: gap-filled spine, Nowcast, 8-hour ozone, hourly and daily index.

The spine, the Nowcast and the 8-hour ozone mean are sliding windows over one
series (city, pollutant, source).  After the city-hour aggregation a series
holds at most one row per hour (8,760 a year), so per-series windows stay
small whatever the raw volume.  The spine is generated from each observed hour
and the gap up to the next one, inside the same window partitioning that the
Nowcast then reuses, so gap filling needs no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions import aqi as rules
from airlens.functions.calendar import business_date, local_wall_clock, utc_date
from airlens.operators.history import SERIES
from airlens.operators.ordering import by_series, keep_keys
from airlens.operators.staging import UGM3

NOWCAST_HOURS = 12
OZONE_8H_HOURS = 8
OZONE_8H_MIN_READINGS = 6
OZONE_8H_CEILING = 400.0
DAILY_MIN_PM_HOURS = 18


def _series_window() -> Window:
    return Window.partitionBy(*SERIES).orderBy("observed_hour_utc")


def hourly_spine(hourly: DataFrame) -> DataFrame:
    """Every hour from each series' first to last µg/m³ reading; gaps carry NULL concentration."""
    base = by_series(hourly.where(F.col("unit") == UGM3).select(*SERIES, "observed_hour_utc", "concentration"), SERIES)
    nxt = F.lead("observed_hour_utc").over(_series_window())
    gap = (F.unix_seconds(nxt) - F.unix_seconds(F.col("observed_hour_utc"))) / 3600
    with_gap = base.withColumn("_gap", F.coalesce(gap.cast("int"), F.lit(1)))
    stepped = with_gap.withColumn("_k", F.explode(F.sequence(F.lit(0), F.col("_gap") - F.lit(1))))
    observed = F.col("_k") == 0
    return stepped.select(
        *SERIES,
        (F.col("observed_hour_utc") + F.make_dt_interval(F.lit(0), F.col("_k"))).alias("observed_hour_utc"),
        F.when(observed, F.col("concentration")).alias("concentration"),
        observed.alias("is_observed"),
    )


def nowcast(spine: DataFrame) -> DataFrame:
    """Gap-aware 12-hour Nowcast per series and hour, plus the trailing 8-hour mean inputs.

    w = max(min / max, 0.5) over the present values of the last 12 hours (1 when
    the max is 0 or nothing is present); value = sum(w^i c_i) / sum(w^i) over
    present hours, NULL unless 2 of the latest 3 hours are present.  The same
    window pass also yields the 8-hour ozone mean, so the daily index needs no
    second sort.  Lags, then the weight, then the value are separate projections
    so each is computed once per row.
    """
    w = _series_window()
    c = F.col("concentration")
    frame8 = w.rowsBetween(-(OZONE_8H_HOURS - 1), 0)
    lagged = spine.select(
        *SERIES,
        "observed_hour_utc",
        "concentration",
        *[F.lag(c, i).over(w).alias(f"_c{i}") for i in range(1, NOWCAST_HOURS)],
        F.count(c).over(frame8).cast("int").alias("readings_8h"),
        F.avg(c).over(frame8).alias("_avg8"),
    )
    lags = [F.col("concentration")] + [F.col(f"_c{i}") for i in range(1, NOWCAST_HOURS)]
    lo, hi = F.least(*lags), F.greatest(*lags)
    present3 = lags[0].isNotNull().cast("int") + lags[1].isNotNull().cast("int") + lags[2].isNotNull().cast("int")
    weighted = lagged.select(
        "*",
        present3.cast("int").alias("recent_three_count"),
        F.greatest(F.coalesce(lo / F.when(hi != 0, hi), F.lit(1.0)), F.lit(0.5)).alias("nowcast_weight"),
    )
    weight = F.col("nowcast_weight")
    num = None
    den = None
    for i, col in enumerate(lags):
        wi = F.pow(weight, F.lit(float(i)))
        term_n = F.when(col.isNotNull(), wi * col).otherwise(F.lit(0.0))
        term_d = F.when(col.isNotNull(), wi).otherwise(F.lit(0.0))
        num = term_n if num is None else num + term_n
        den = term_d if den is None else den + term_d
    return weighted.select(
        *SERIES,
        "observed_hour_utc",
        "concentration",
        "recent_three_count",
        "nowcast_weight",
        F.when(F.col("recent_three_count") >= 2, num / den).alias("nowcast_concentration"),
        "readings_8h",
        F.when(F.col("readings_8h") >= OZONE_8H_MIN_READINGS, F.col("_avg8")).alias("mean_8h"),
    )


NOWCAST_COLUMNS = [
    *SERIES,
    "observed_hour_utc",
    "concentration",
    "recent_three_count",
    "nowcast_weight",
    "nowcast_concentration",
]


def ozone_8h(nowcast_df: DataFrame) -> DataFrame:
    """Trailing 8-hour ozone mean (valid with 6 readings), dated by its last hour's business date."""
    return nowcast_df.where(F.col("pollutant") == "o3").select(
        "city_key",
        "source_name",
        "source_type",
        "observed_hour_utc",
        F.col("readings_8h").alias("readings"),
        F.col("mean_8h").alias("o3_8h_mean"),
        business_date("observed_hour_utc").alias("data_date_vn"),
    )


def aqi_sub_index(hourly: DataFrame, breakpoints: dict | None = None) -> DataFrame:
    """Sub-index of each µg/m³ city-hour concentration on its pollutant's hourly scale."""
    rows = hourly.where((F.col("unit") == UGM3) & F.col("pollutant").isin(*rules.POLLUTANT_ORDER))
    return rows.select(
        *SERIES,
        "observed_hour_utc",
        "concentration",
        rules.sub_index_by_pollutant(F.col("concentration"), F.col("pollutant"), breakpoints).alias("sub_index"),
    )


def _index_columns(subs: dict[str, Column]) -> list[Column]:
    top, dominant = rules.largest_with_name(subs)
    scored = None
    for col in subs.values():
        one = col.isNotNull().cast("int")
        scored = one if scored is None else scored + one
    particulate = subs["pm25"].isNotNull() | subs["pm10"].isNotNull()
    return [top, dominant, scored.cast("int"), particulate]


def _is(pollutant: str) -> Column:
    return F.col("pollutant") == pollutant


def _pick(pollutant: str, col: str) -> Column:
    return F.max(F.when(F.col("pollutant") == pollutant, F.col(col)))


def aqi_hourly(nowcast_df: DataFrame, breakpoints: dict | None = None) -> DataFrame:
    """Hourly index per city, source and hour: PM from the Nowcast, NO2 and O3 from the hour's value."""
    wide = nowcast_df.groupBy("city_key", "source_name", "source_type", "observed_hour_utc").agg(
        _pick("pm25", "nowcast_concentration").alias("nowcast_pm25"),
        _pick("pm10", "nowcast_concentration").alias("nowcast_pm10"),
        _pick("no2", "concentration").alias("no2_1h"),
        _pick("o3", "concentration").alias("o3_1h"),
    )
    subs = {
        "pm25": rules.sub_index(F.col("nowcast_pm25"), "pm25", breakpoints),
        "pm10": rules.sub_index(F.col("nowcast_pm10"), "pm10", breakpoints),
        "no2": rules.sub_index(F.col("no2_1h"), "no2", breakpoints),
        "o3": rules.sub_index(F.col("o3_1h"), "o3_1h", breakpoints),
    }
    with_subs = wide.select("*", *[v.alias(f"aqi_{k}") for k, v in subs.items()])
    named = {k: F.col(f"aqi_{k}") for k in subs}
    top, dominant, scored, particulate = _index_columns(named)
    return with_subs.select(
        "city_key",
        "source_name",
        "source_type",
        "observed_hour_utc",
        top.cast("int").alias("aqi_hourly"),
        dominant.alias("dominant_pollutant"),
        "aqi_pm25",
        "aqi_pm10",
        "aqi_no2",
        "aqi_o3",
        "nowcast_pm25",
        "nowcast_pm10",
        scored.alias("scored_pollutant_count"),
        particulate.alias("has_particulate_input"),
        particulate.alias("is_publishable"),
        rules.category(top).alias("category"),
    )


def aqi_daily(nowcast_df: DataFrame, breakpoints: dict | None = None) -> DataFrame:
    """Daily index per city, source and business date.

    Inputs: 24-hour PM means, NO2 and O3 hourly maxima, and the largest valid
    8-hour ozone mean not above 400.  O3 takes the larger of its two
    sub-indices.  Publishable when either PM has at least 18 hours.
    """
    day = business_date("observed_hour_utc")
    conc = F.col("concentration")
    daily = nowcast_df.groupBy("city_key", "source_name", "source_type", day.alias("data_date_vn")).agg(
        # Nine digits: a mean at exactly half an index point must not fall below it by the order of summing.
        F.round(F.avg(F.when(_is("pm25"), conc)), 9).alias("pm25_mean_24h"),
        F.round(F.avg(F.when(_is("pm10"), conc)), 9).alias("pm10_mean_24h"),
        F.max(F.when(_is("no2"), conc)).alias("no2_max_1h"),
        F.max(F.when(_is("o3"), conc)).alias("o3_max_1h"),
        F.round(F.max(F.when(_is("o3") & (F.col("mean_8h") <= OZONE_8H_CEILING), F.col("mean_8h"))), 9).alias("o3_max_8h"),
        F.count_if(_is("pm25") & conc.isNotNull()).cast("bigint").alias("pm25_hours"),
        F.count_if(_is("pm10") & conc.isNotNull()).cast("bigint").alias("pm10_hours"),
    )
    o3 = F.greatest(
        rules.sub_index(F.col("o3_max_1h"), "o3_1h", breakpoints),
        rules.sub_index(F.col("o3_max_8h"), "o3_8h", breakpoints),
    )
    subs = {
        "pm25": rules.sub_index(F.col("pm25_mean_24h"), "pm25", breakpoints),
        "pm10": rules.sub_index(F.col("pm10_mean_24h"), "pm10", breakpoints),
        "no2": rules.sub_index(F.col("no2_max_1h"), "no2", breakpoints),
        "o3": o3,
    }
    with_subs = daily.select("*", *[v.alias(f"aqi_{k}") for k, v in subs.items()])
    named = {k: F.col(f"aqi_{k}") for k in subs}
    top, dominant, _, particulate = _index_columns(named)
    publishable = (F.col("pm25_hours") >= DAILY_MIN_PM_HOURS) | (F.col("pm10_hours") >= DAILY_MIN_PM_HOURS)
    return with_subs.select(
        "city_key",
        "source_name",
        "source_type",
        "data_date_vn",
        top.cast("int").alias("aqi_daily"),
        dominant.alias("dominant_pollutant"),
        "aqi_pm25",
        "aqi_pm10",
        "aqi_no2",
        "aqi_o3",
        "pm25_mean_24h",
        "pm10_mean_24h",
        "no2_max_1h",
        "o3_max_1h",
        "o3_max_8h",
        "pm25_hours",
        "pm10_hours",
        particulate.alias("has_particulate_input"),
        publishable.alias("is_publishable"),
        rules.category(top).alias("category"),
    )


def published_aqi_hourly(hourly_index: DataFrame, start=None, end=None, cities=None, source_type: str | None = None) -> DataFrame:
    """Publishable hourly index rows with local time, labels, colour and advice, in the order of hour and city.

    ``start`` and ``end`` are inclusive UTC dates; ``cities`` is a list of city keys (empty gives no rows), a DataFrame
    of them, or None for all.
    """
    from airlens.operators.history import in_dates

    chosen = F.col("is_publishable") & F.col("aqi_hourly").isNotNull() & in_dates(utc_date("observed_hour_utc"), start, end)
    if source_type is not None:
        chosen = chosen & (F.col("source_type") == source_type)
    rows = hourly_index.where(chosen)
    if cities is not None:
        rows = keep_keys(rows, "city_key", cities)
    named = rows.select(
        "city_key",
        "source_name",
        "source_type",
        "observed_hour_utc",
        local_wall_clock("observed_hour_utc").alias("observed_at_local"),
        "aqi_hourly",
        "dominant_pollutant",
    )
    return rules.with_advice(named, "aqi_hourly").orderBy("observed_hour_utc", "city_key")


def published_aqi(daily: DataFrame, start, end, cities, source_type: str, advice: bool = False) -> DataFrame:
    """Publishable, non-null daily rows for chosen cities and business dates, newest first.

    ``cities`` is a list of city keys (empty gives no rows), a DataFrame of them, or None for all.  A start or end
    of None leaves that side open.  With ``advice`` the rows carry the labels, colour and advice of the hourly index.
    """
    from airlens.operators.history import in_dates

    rows = daily.where(
        F.col("is_publishable")
        & F.col("aqi_daily").isNotNull()
        & (F.col("source_type") == source_type)
        & in_dates(F.col("data_date_vn"), start, end)
    )
    if cities is not None:
        rows = keep_keys(rows, "city_key", cities)
    columns = ["city_key", "source_type", "data_date_vn", "aqi_daily", "dominant_pollutant"]
    if advice:
        rows, columns = rules.with_advice(rows, "aqi_daily"), [*columns, *rules.ADVICE_COLUMNS]
    return rows.select(*columns).orderBy(F.col("data_date_vn").desc(), "city_key")
