"""Declared schemas of the raw tables and a conforming reader.

Reading with a declared schema conforms evolving inputs: a column absent from
the files comes back as a typed NULL, and an optional table that is absent
comes back as a typed empty DataFrame.  Parquet filters and projections on the
result still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airlens.session import use_utc

SCHEMAS: dict[str, str] = {
    "provinces": (
        "province_code string, province_key string, province_name string, unit_type string, "
        "anchor_name string, latitude double, longitude double, timezone_name string"
    ),
    "air_quality_hourly": (
        "city_key string, station_id string, station_name string, sensor_id bigint, pollutant string, "
        "unit string, observed_at_utc timestamp, value double, flagged boolean, station_latitude double, "
        "station_longitude double, grid_latitude double, grid_longitude double, source_name string, "
        "source_type string, loaded_at_utc timestamp"
    ),
    "weather_hourly": (
        "city_key string, observed_at_utc timestamp, temperature_2m double, relative_humidity_2m double, "
        "precipitation double, wind_speed_10m double, wind_direction_10m double, grid_latitude double, "
        "grid_longitude double, source_name string, loaded_at_utc timestamp"
    ),
    "air_quality_at_station_hourly": (
        "station_id string, city_key string, pollutant string, unit string, observed_at_utc timestamp, "
        "value double, station_latitude double, station_longitude double, grid_latitude double, "
        "grid_longitude double, source_name string, source_type string"
    ),
    "air_quality_forecast_hourly": (
        "location_key string, province_code string, forecast_issued_at_utc timestamp, "
        "valid_at_utc timestamp, pollutant string, value double, unit string, grid_latitude double, "
        "grid_longitude double, source_name string, source_type string, resolution_note string"
    ),
    "weather_forecast_hourly": (
        "location_key string, province_code string, forecast_issued_at_utc timestamp, "
        "valid_at_utc timestamp, temperature_2m double, apparent_temperature double, "
        "relative_humidity_2m double, precipitation_probability double, precipitation double, "
        "wind_speed_10m double, wind_direction_10m double, uv_index double, grid_latitude double, "
        "grid_longitude double, source_name string"
    ),
    "pipeline_runs": (
        "run_id string, data_date date, started_at_utc timestamp, finished_at_utc timestamp, "
        "duration_seconds double, raw_backend string, include_openaq boolean, raw_objects int, "
        "weather_rows int, observed_air_quality_rows int, modeled_air_quality_rows int, "
        "pipeline_version string, pipeline_name string, status string, requested_location_count int, "
        "succeeded_location_count int, failed_location_count int, raw_objects_created int, "
        "raw_objects_reused int, weather_forecast_rows int, air_quality_forecast_rows int, "
        "error_category string, error_summary string"
    ),
    "raw_payloads": (
        "object_key string, metadata struct<source: string, city_key: string, requested_at: string, "
        "ingestion_timestamp_utc: string, interval_start: string, interval_end: string, "
        "airflow_run_id: string, api_request_parameters: map<string, string>, pipeline_version: string>, "
        "response string"
    ),
    "alert_rules": (
        "subscription_id string, location_key string, metric string, threshold double, direction string, "
        "quiet_start int, quiet_end int, cooldown_minutes int, max_data_age_minutes int"
    ),
    "alert_snapshots": (
        "location_key string, metric string, valid_at_utc timestamp, fetched_at_utc timestamp, "
        "value double, source_type string, coverage_tier string"
    ),
    "place_queries": "query_id bigint, query string, submitted_at_utc timestamp",
    "custom_points": (
        "point_id bigint, name string, latitude double, longitude double, requested_at_utc timestamp"
    ),
    "place_hits": (
        "hit_id bigint, query_id bigint, result_rank int, place_id string, name string, latitude double, "
        "longitude double, country_code string, feature_code string"
    ),
    "point_fetches": (
        "fetch_id bigint, point_id bigint, fetched_at_utc timestamp, air_response string, weather_response string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Where a table lives under a data directory (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark's file system has the path, wherever the path lies."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def any_path(spark: SparkSession, pattern: str) -> bool:
    """Whether Spark's file system has a path of this pattern."""
    sought = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(sought.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(sought))


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """The path as the operating system knows it, or None if Spark reaches it in another way."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def schema_of(name: str) -> StructType:
    """The declared schema of a raw table."""
    return StructType.fromDDL(SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str, optional: bool = False) -> DataFrame:
    """Read a raw table conformed to its declared schema.

    ``optional`` tables that do not exist give an empty DataFrame of the same
    schema, so downstream marts still build.
    """
    use_utc(spark)
    path = table_path(data_dir, name)
    schema = schema_of(name)
    if optional and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def stream_files(
    spark: SparkSession, name: str, path: str, file_glob: str = "*.parquet", files_per_trigger: int | None = 1
) -> DataFrame:
    """Files of a raw table as a stream, from a folder at any depth or from a single file.

    Without ``files_per_trigger``, each batch takes all files that are there, in whatever order they were written.
    """
    reader = spark.readStream.schema(schema_of(name)).option("pathGlobFilter", file_glob).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


class Tables:
    """Lazy accessor for the raw tables of one data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name, optional=(name == "air_quality_at_station_hourly"))
