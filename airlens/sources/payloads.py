"""Archived provider payloads: validation and decoding into rows.

Each archived payload is an envelope ``{object_key, metadata, response}`` whose
``response`` is the provider's JSON text.  Validation rejects a whole payload
with a reason instead of raising; decoding turns parallel hourly arrays (or
result lists) into rows with built-in JSON and array functions, so it runs on
the executors in parallel over any number of payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hourly variables each source must carry, in response order.
MODEL_AIR_VARIABLES = ("pm2_5", "pm10", "nitrogen_dioxide", "ozone")
AIR_FORECAST_VARIABLES = MODEL_AIR_VARIABLES + ("sulphur_dioxide", "carbon_monoxide")
WEATHER_VARIABLES = ("temperature_2m", "relative_humidity_2m", "precipitation", "wind_speed_10m", "wind_direction_10m")
WEATHER_FORECAST_VARIABLES = (
    "temperature_2m",
    "apparent_temperature",
    "relative_humidity_2m",
    "precipitation_probability",
    "precipitation",
    "wind_speed_10m",
    "wind_direction_10m",
    "uv_index",
)

SOURCE_MODEL_AIR = "open_meteo_air_quality"
SOURCE_AIR_FORECAST = "open_meteo_air_quality_forecast"
SOURCE_WEATHER = "open_meteo_weather"
SOURCE_WEATHER_FORECAST = "open_meteo_weather_forecast"
SOURCE_SENSOR_HOURS = "openaq_sensor_hours"
SOURCE_LOCATIONS = "openaq_locations"
SOURCE_GEOCODER = "open_meteo_geocoding"

HISTORY_SOURCES = (SOURCE_MODEL_AIR, SOURCE_WEATHER, SOURCE_LOCATIONS, SOURCE_SENSOR_HOURS)
FORECAST_SOURCES = (SOURCE_AIR_FORECAST, SOURCE_WEATHER_FORECAST)

HOURLY_VARIABLES: dict[str, tuple[str, ...]] = {
    SOURCE_MODEL_AIR: MODEL_AIR_VARIABLES,
    SOURCE_AIR_FORECAST: AIR_FORECAST_VARIABLES,
    SOURCE_WEATHER: WEATHER_VARIABLES,
    SOURCE_WEATHER_FORECAST: WEATHER_FORECAST_VARIABLES,
}

# Provider variable -> pollutant code.
POLLUTANT_CODES = {
    "pm2_5": "pm25",
    "pm10": "pm10",
    "nitrogen_dioxide": "no2",
    "ozone": "o3",
    "sulphur_dioxide": "so2",
    "carbon_monoxide": "co",
}

_ALL_HOURLY = sorted({v for vs in HOURLY_VARIABLES.values() for v in vs})
HOURLY_SCHEMA = (
    "latitude double, longitude double, hourly struct<time: array<string>, "
    + ", ".join(f"{v}: array<double>" for v in _ALL_HOURLY)
    + ">"
)
SENSOR_HOURS_SCHEMA = (
    "results array<struct<value: double, flagInfo: struct<hasFlags: boolean>, "
    "parameter: struct<name: string, units: string>, period: struct<datetimeFrom: struct<utc: string>>>>"
)
LOCATIONS_SCHEMA = (
    "results array<struct<id: bigint, name: string, datetimeLast: struct<utc: string>, "
    "coordinates: struct<latitude: string, longitude: string>, "
    "sensors: array<struct<id: bigint, parameter: struct<name: string>>>>>"
)
GEOCODER_SCHEMA = (
    "results array<struct<id: string, name: string, latitude: string, longitude: string, country_code: string, "
    "country: string, admin1: string, admin2: string, admin3: string, admin4: string, timezone: string, "
    "feature_code: string>>"
)

REJECT_REASONS = (
    "not_json",
    "missing_hourly",
    "missing_time",
    "missing_variable",
    "length_mismatch",
    "missing_results",
    "bad_result",
)


def parse_instant(text: Column) -> Column:
    """ISO-8601 text to an instant; zoneless text is UTC and a trailing ``Z`` means the same."""
    return F.coalesce(
        text.try_cast("timestamp"),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS]X")),
    )


def _kind() -> Column:
    return F.col("metadata.source")


def is_json_object(text: Column) -> Column:
    return F.json_object_keys(text).isNotNull()


def is_complete_hourly(response: Column, source: str) -> Column:
    """Whether a response of an hourly source passes ``validate_payloads``, for responses stored without an envelope."""

    def complete(parsed: Column) -> Column:
        time = parsed["hourly"]["time"]
        whole = time.isNotNull()
        for variable in HOURLY_VARIABLES[source]:
            whole = whole & (F.size(parsed["hourly"][variable]) == F.size(time))
        return F.coalesce(whole, F.lit(False))

    # Passing the parsed response as an array element parses it once for all variables.
    return is_json_object(response) & F.exists(F.array(F.from_json(response, HOURLY_SCHEMA)), complete)


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Every payload with ``is_valid`` and the first failing check as ``reject_reason``.

    Hourly sources need ``hourly.time`` and each of their variables as arrays
    as long as ``time``.  Sensor hours need a ``results`` array whose valued
    results carry a parameter name and a period start.  Station locations and
    geocoder results need only parse.
    """
    kind = _kind()
    resp = F.col("response")
    hourly = F.from_json(resp, HOURLY_SCHEMA)
    sensor = F.from_json(resp, SENSOR_HOURS_SCHEMA)
    parsed = payloads.select(
        "object_key",
        "metadata",
        "response",
        kind.alias("kind"),
        is_json_object(resp).alias("_is_json"),
        F.get_json_object(resp, "$.hourly").isNotNull().alias("_has_hourly"),
        F.when(kind.isin(*HOURLY_VARIABLES), hourly).alias("_h"),
        F.when(kind == SOURCE_SENSOR_HOURS, sensor).alias("_s"),
    )
    time_len = F.size(F.col("_h.hourly.time"))
    missing_var = F.lit(False)
    mismatch = F.lit(False)
    for source, variables in HOURLY_VARIABLES.items():
        miss = F.lit(False)
        bad_len = F.lit(False)
        for v in variables:
            arr = F.col(f"_h.hourly.{v}")
            miss = miss | arr.isNull()
            bad_len = bad_len | (F.size(arr) != time_len)
        missing_var = F.when(F.col("kind") == source, miss).otherwise(missing_var)
        mismatch = F.when(F.col("kind") == source, bad_len).otherwise(mismatch)
    results = F.col("_s.results")
    bad_result = F.exists(
        results,
        lambda r: r["value"].isNotNull()
        & (r["parameter"]["name"].isNull() | r["period"]["datetimeFrom"]["utc"].isNull()),
    )
    is_hourly = F.col("kind").isin(*HOURLY_VARIABLES)
    is_sensor = F.col("kind") == SOURCE_SENSOR_HOURS
    reason = (
        F.when(~F.col("_is_json"), F.lit("not_json"))
        .when(is_hourly & ~F.col("_has_hourly"), F.lit("missing_hourly"))
        .when(is_hourly & F.col("_h.hourly.time").isNull(), F.lit("missing_time"))
        .when(is_hourly & missing_var, F.lit("missing_variable"))
        .when(is_hourly & mismatch, F.lit("length_mismatch"))
        .when(is_sensor & results.isNull(), F.lit("missing_results"))
        .when(is_sensor & bad_result, F.lit("bad_result"))
    )
    return parsed.select(
        "object_key",
        "metadata",
        "response",
        "kind",
        reason.isNull().alias("is_valid"),
        reason.alias("reject_reason"),
    )


def valid_of(payloads: DataFrame, source: str) -> DataFrame:
    """Valid payloads of one source (with their envelope); payloads that were validated before are not parsed again."""
    chosen = payloads.where(_kind() == source)
    checked = chosen if "is_valid" in payloads.columns else validate_payloads(chosen)
    return checked.where(F.col("is_valid")).select("object_key", "metadata", "response")


def _hourly_rows(valid: DataFrame, variables: tuple[str, ...]) -> DataFrame:
    """One row per time element of valid hourly payloads, with each variable's element (nulls kept)."""
    h = valid.select(
        "object_key",
        F.col("metadata.city_key").alias("city_key"),
        parse_instant(F.col("metadata.ingestion_timestamp_utc")).alias("ingested_at_utc"),
        F.from_json("response", HOURLY_SCHEMA).alias("_r"),
    )
    exploded = h.select(
        "object_key",
        "city_key",
        "ingested_at_utc",
        F.col("_r.latitude").alias("grid_latitude"),
        F.col("_r.longitude").alias("grid_longitude"),
        F.col("_r.hourly").alias("_hourly"),
        F.posexplode("_r.hourly.time").alias("_pos", "_time"),
    )
    return exploded.select(
        "object_key",
        "city_key",
        "ingested_at_utc",
        "grid_latitude",
        "grid_longitude",
        parse_instant(F.col("_time")).alias("time_utc"),
        *[F.get(F.col(f"_hourly.{v}"), F.col("_pos")).alias(v) for v in variables],
    )


def latest_payload_wins(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the payload with the latest ingestion time wins, ties by the greatest object key."""
    others = [c for c in rows.columns if c not in keys and c not in ("ingested_at_utc", "object_key")]
    best = rows.groupBy(*keys).agg(F.max(F.struct("ingested_at_utc", "object_key", *others)).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in ["ingested_at_utc", "object_key", *others]])


def decode_model_history_wide(payloads: DataFrame) -> DataFrame:
    """Valid model air-history payloads as one wide row per payload element."""
    return _hourly_rows(valid_of(payloads, SOURCE_MODEL_AIR), MODEL_AIR_VARIABLES)


def decode_air_forecast_wide(payloads: DataFrame) -> DataFrame:
    """Valid air-forecast payloads as one wide row per payload element, stamped with the issue time."""
    rows = _hourly_rows(valid_of(payloads, SOURCE_AIR_FORECAST), AIR_FORECAST_VARIABLES)
    return rows.withColumnRenamed("city_key", "location_key").withColumn(
        "forecast_issued_at_utc", F.col("ingested_at_utc")
    )


def pollutants_to_long(wide: DataFrame, columns: dict[str, str], keep: list[str]) -> DataFrame:
    """Melt ``columns`` (wide name -> pollutant code) into one row per non-null value."""
    melted = wide.unpivot(keep, list(columns), "_variable", "value")
    mapping = F.create_map(*[x for k, v in columns.items() for x in (F.lit(k), F.lit(v))])
    return melted.where(F.col("value").isNotNull()).select(
        *keep, mapping[F.col("_variable")].alias("pollutant"), "value"
    )


def weather_rows(payloads: DataFrame) -> DataFrame:
    """Valid weather-history payloads as one wide row per payload element."""
    rows = _hourly_rows(valid_of(payloads, SOURCE_WEATHER), WEATHER_VARIABLES)
    return rows.withColumnRenamed("time_utc", "observed_at_utc").withColumn("source_name", F.lit("open_meteo"))


def weather_forecast_rows(payloads: DataFrame) -> DataFrame:
    """Valid weather-forecast payloads as one wide row per payload element, stamped with the issue time."""
    rows = _hourly_rows(valid_of(payloads, SOURCE_WEATHER_FORECAST), WEATHER_FORECAST_VARIABLES)
    return rows.withColumnsRenamed({"city_key": "location_key", "time_utc": "valid_at_utc"}).withColumns(
        {"forecast_issued_at_utc": F.col("ingested_at_utc"), "source_name": F.lit("open_meteo")}
    )


def decode_weather_history(payloads: DataFrame) -> DataFrame:
    """Valid weather-history payloads to one wide row per city and hour (latest payload wins)."""
    merged = latest_payload_wins(weather_rows(payloads), ["city_key", "observed_at_utc"])
    return merged.select(
        "city_key", "observed_at_utc", *WEATHER_VARIABLES, "grid_latitude", "grid_longitude", "source_name"
    )


def decode_weather_forecast(payloads: DataFrame) -> DataFrame:
    """Valid weather-forecast payloads to one wide row per location, issue time and valid hour."""
    keys = ["location_key", "forecast_issued_at_utc", "valid_at_utc"]
    merged = latest_payload_wins(weather_forecast_rows(payloads), keys)
    return merged.select(*keys, *WEATHER_FORECAST_VARIABLES, "grid_latitude", "grid_longitude")


def _parsed(payloads: DataFrame, source: str, schema: str) -> DataFrame:
    rows = payloads.where((_kind() == source) & is_json_object(F.col("response")))
    return rows.select("object_key", "metadata", F.from_json("response", schema).alias("_r"))


def sensor_readings(payloads: DataFrame) -> DataFrame:
    """Sensor-hour results timed at the period start, with their payload's city and ingestion time.

    Results without a value or a start are left out.
    """
    parsed = _parsed(payloads, SOURCE_SENSOR_HOURS, SENSOR_HOURS_SCHEMA)
    rows = parsed.select("object_key", "metadata", F.explode("_r.results").alias("r"))
    start = F.col("r.period.datetimeFrom.utc")
    return rows.where(F.col("r.value").isNotNull() & start.isNotNull()).select(
        "object_key",
        F.col("metadata.api_request_parameters")["sensor_id"].try_cast("bigint").alias("sensor_id"),
        parse_instant(start).alias("observed_at_utc"),
        F.lower(F.col("r.parameter.name")).alias("pollutant"),
        F.coalesce(F.col("r.parameter.units"), F.lit("unknown")).alias("unit"),
        F.col("r.value").alias("value"),
        F.coalesce(F.col("r.flagInfo.hasFlags"), F.lit(False)).alias("flagged"),
        F.col("metadata.city_key").alias("city_key"),
        parse_instant(F.col("metadata.ingestion_timestamp_utc")).alias("ingested_at_utc"),
    )


def decode_sensor_hours(payloads: DataFrame) -> DataFrame:
    """Sensor-hour results to observed rows timed at the period start (valued, timed results only)."""
    return sensor_readings(payloads).drop("city_key", "ingested_at_utc").distinct()


def sensor_stations(payloads: DataFrame) -> DataFrame:
    """The station of every listed sensor, selected for its city or not; repeated listings stay."""
    parsed = _parsed(payloads, SOURCE_LOCATIONS, LOCATIONS_SCHEMA).select(
        "object_key",
        parse_instant(F.col("metadata.ingestion_timestamp_utc")).alias("ingested_at_utc"),
        F.explode("_r.results").alias("s"),
    )
    lat, lon = _finite_double(F.col("s.coordinates.latitude")), _finite_double(F.col("s.coordinates.longitude"))
    both = lat.isNotNull() & lon.isNotNull()
    return parsed.select("*", F.explode("s.sensors.id").alias("sensor_id")).where("sensor_id IS NOT NULL").select(
        "sensor_id",
        F.col("s.id").cast("string").alias("station_id"),
        F.col("s.name").alias("station_name"),
        F.when(both, lat).alias("station_latitude"),
        F.when(both, lon).alias("station_longitude"),
        "ingested_at_utc",
        "object_key",
    )


TARGET_POLLUTANTS = ("pm25", "pm10", "no2", "o3")


def _finite_double(text: Column) -> Column:
    value = F.trim(text).try_cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def select_sensors(payloads: DataFrame) -> DataFrame:
    """Per city and target pollutant, the first matching sensor of the most recently reporting station.

    Recency compares ``datetimeLast.utc`` as text, missing last; ties go to
    payload order (object key, then position in results).  A half or malformed
    coordinate nulls both parts.
    """
    parsed = _parsed(payloads, SOURCE_LOCATIONS, LOCATIONS_SCHEMA)
    stations = parsed.select(
        "object_key",
        F.col("metadata.city_key").alias("city_key"),
        F.posexplode("_r.results").alias("_rpos", "s"),
    )
    sensors = stations.select(
        "object_key",
        "city_key",
        "_rpos",
        "s",
        F.posexplode("s.sensors").alias("_spos", "sensor"),
    ).withColumn("pollutant", F.regexp_replace(F.lower(F.col("sensor.parameter.name")), r"\.", ""))
    matching = sensors.where(F.col("pollutant").isin(*TARGET_POLLUTANTS))
    first_sensor = matching.groupBy("city_key", "pollutant", "object_key", "_rpos").agg(
        F.min(F.struct("_spos", F.col("sensor.id").alias("sensor_id"), "s")).alias("_f")
    )
    w = Window.partitionBy("city_key", "pollutant").orderBy(
        F.col("_f.s.datetimeLast.utc").desc_nulls_last(), "object_key", "_rpos"
    )
    chosen = first_sensor.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    lat = _finite_double(F.col("_f.s.coordinates.latitude"))
    lon = _finite_double(F.col("_f.s.coordinates.longitude"))
    both = lat.isNotNull() & lon.isNotNull()
    return chosen.select(
        "city_key",
        "pollutant",
        F.col("_f.s.id").alias("station_id"),
        F.col("_f.s.name").alias("station_name"),
        F.col("_f.sensor_id").alias("sensor_id"),
        F.when(both, lat).alias("station_latitude"),
        F.when(both, lon).alias("station_longitude"),
        F.col("_f.s.datetimeLast.utc").alias("last_reported_utc"),
    )


def _blank_to_null(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t != "", t)


def decode_places(payloads: DataFrame, country: str = "VN") -> DataFrame:
    """Geocoder results to place candidates in ``country`` with a composed label.

    The label joins name, admin4, admin3, admin2 and admin1 with ``, ``,
    skipping missing parts and parts equal (case-insensitively) to one already
    included.
    """
    parsed = _parsed(payloads, SOURCE_GEOCODER, GEOCODER_SCHEMA)
    rows = parsed.select("object_key", F.posexplode("_r.results").alias("position", "r"))
    lat = _finite_double(F.col("r.latitude"))
    lon = _finite_double(F.col("r.longitude"))
    keep = (F.upper(F.trim(F.col("r.country_code"))) == country.upper()) & lat.isNotNull() & lon.isNotNull()
    parts = F.filter(
        F.array(*[_blank_to_null(F.col(f"r.{c}")) for c in ("name", "admin4", "admin3", "admin2", "admin1")]),
        lambda x: x.isNotNull(),
    )
    unique_parts = F.aggregate(
        parts,
        F.array().cast("array<string>"),
        lambda acc, x: F.when(F.exists(acc, lambda y: F.lower(y) == F.lower(x)), acc).otherwise(
            F.concat(acc, F.array(x))
        ),
    )
    return rows.where(keep).select(
        "object_key",
        F.col("position").cast("int").alias("position"),
        _blank_to_null(F.col("r.id")).alias("place_id"),
        _blank_to_null(F.col("r.name")).alias("name"),
        F.array_join(unique_parts, ", ").alias("label"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        _blank_to_null(F.col("r.admin1")).alias("admin1"),
        _blank_to_null(F.col("r.feature_code")).alias("feature_code"),
    )


def model_history_long(payloads: DataFrame) -> DataFrame:
    """Model air-history payloads as one row per non-null element; repeats stay."""
    return pollutants_to_long(
        decode_model_history_wide(payloads),
        {v: POLLUTANT_CODES[v] for v in MODEL_AIR_VARIABLES},
        ["object_key", "city_key", "ingested_at_utc", "grid_latitude", "grid_longitude", "time_utc"],
    ).withColumnRenamed("time_utc", "observed_at_utc")


def history_rows(payloads: DataFrame) -> DataFrame:
    """Model air-history payloads decoded, melted and merged into long history rows.

    Natural key (city, station ``modeled_grid``, pollutant, hour, source); when
    payloads disagree the latest ingestion wins, ties by the greatest object key,
    so replaying a payload or a copy of it changes nothing.
    """
    long = model_history_long(payloads)
    merged = latest_payload_wins(long, ["city_key", "pollutant", "observed_at_utc"])
    return merged.select(
        "city_key",
        F.lit("modeled_grid").alias("station_id"),
        "pollutant",
        "observed_at_utc",
        "value",
        F.lit("µg/m³").alias("unit"),
        "grid_latitude",
        "grid_longitude",
        F.lit("open_meteo_cams").alias("source_name"),
        F.lit("modeled").alias("source_type"),
        "ingested_at_utc",
        "object_key",
    )


def forecast_rows(payloads: DataFrame) -> DataFrame:
    """Air-forecast payloads decoded into long vintage rows; repeats collapse, a new issue time adds a vintage."""
    wide = decode_air_forecast_wide(payloads)
    long = pollutants_to_long(
        wide,
        {v: POLLUTANT_CODES[v] for v in AIR_FORECAST_VARIABLES},
        [
            "object_key",
            "location_key",
            "ingested_at_utc",
            "forecast_issued_at_utc",
            "grid_latitude",
            "grid_longitude",
            "time_utc",
        ],
    ).withColumnRenamed("time_utc", "valid_at_utc")
    merged = latest_payload_wins(long, ["location_key", "forecast_issued_at_utc", "valid_at_utc", "pollutant"])
    return merged.select(
        "location_key",
        "forecast_issued_at_utc",
        "valid_at_utc",
        "pollutant",
        "value",
        F.lit("µg/m³").alias("unit"),
        "grid_latitude",
        "grid_longitude",
        F.lit("open_meteo_cams").alias("source_name"),
        "ingested_at_utc",
        "object_key",
    )
