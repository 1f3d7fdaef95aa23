"""Late observations as a stream: restate the city hours and verification rows they touch.

Observations arrive hours to weeks late and out of order.  Each micro-batch
upserts its raw rows, recomputes the city hours of the (city, hour) groups it
touched, and restates the verification rows of exactly these hours.  Only when a
series (location, pollutant) is observed for the first time, or loses its last
usable reading, do all its rows change.  No watermark drops late rows: an
observation verifies a forecast at any age, so the verification cutoff is only a
status rule, never a state limit.  After the stream drains, the verification
table equals the batch result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airlens.functions.calendar import hour_of, utc_date
from airlens.operators import history as H
from airlens.operators import staging as S
from airlens.operators import verification as V
from airlens.session import checkpoint_root
from airlens.sources.sinks import merge_by_key, replace_groups, table_exists, touched_partitions
from airlens.sources.tables import Tables, stream_files

VERIFICATION_COLUMNS = [
    "location_key",
    "pollutant",
    "forecast_issued_at_utc",
    "valid_at_utc",
    "verification_status",
    "observed_concentration",
    "discrepancy_ugm3",
]


SERIES = ["location_key", "pollutant"]


def _staged_forecasts(spark: SparkSession, data_dir: str, warehouse: str) -> DataFrame:
    """All forecasts, staged once per warehouse and stored by valid date."""
    path = f"{warehouse}/staged_forecasts"
    if not table_exists(spark, path):
        staged = S.stage_air_forecast(Tables(spark, data_dir).air_quality_forecast_hourly)
        dated = staged.withColumn("valid_date", utc_date("valid_at_utc"))
        dated.hint("rebalance", "valid_date").write.mode("overwrite").partitionBy("valid_date").parquet(path)
    return spark.read.parquet(path)


def _restate_hours(batch: DataFrame, data_dir: str, warehouse: str) -> DataFrame:
    """Merge the batch's readings and recompute the city hours that they belong to; returns these."""
    spark = batch.sparkSession
    raw_path, hourly_path = f"{warehouse}/raw_observations", f"{warehouse}/city_hourly"
    merge_by_key(batch.withColumn("observed_date", utc_date("observed_at_utc")), raw_path, S.MEASUREMENT_KEY, ["loaded_at_utc"], "observed_date")
    hour = hour_of("observed_at_utc")
    touched = batch.select("city_key", hour.alias("observed_hour_utc"), utc_date("observed_at_utc").alias("observed_date")).distinct()
    raw = touched_partitions(spark.read.parquet(raw_path), touched, "observed_date").withColumn("observed_hour_utc", hour)
    keys = ["city_key", "observed_hour_utc"]
    readings = raw.join(touched, keys, "left_semi").drop("observed_hour_utc", "observed_date")
    weather = S.stage_weather(Tables(spark, data_dir).weather_hourly).join(touched, keys, "left_semi")
    restated = H.city_hourly(S.stage_measurements(readings), weather).withColumn("observed_date", utc_date("observed_hour_utc")).checkpoint()
    # Groups with no unflagged reading vanish from the mart, so every touched (city, hour) group is replaced.
    replace_groups(restated, hourly_path, keys, "observed_date", touched)
    return restated


def reconcile_batch(batch: DataFrame, data_dir: str, warehouse: str, as_of, cutoff_hours: int) -> None:
    """Bring the warehouse's tables up to date with a batch of readings; repeating a batch changes nothing."""
    spark = batch.sparkSession
    checkpoint_root(spark)
    series_path = f"{warehouse}/observed_series"
    restated = _restate_hours(batch, data_dir, warehouse)
    own = batch.where(F.col("source_type") == "observed")
    hours = own.select(F.col("city_key").alias("location_key"), "pollutant", hour_of("observed_at_utc").alias("valid_at_utc")).distinct()

    observed = V.observed_hours(restated).select(F.col("city_key").alias("location_key"), "pollutant").distinct()
    known = spark.read.parquet(series_path) if table_exists(spark, series_path) else spark.createDataFrame([], "location_key string, pollutant string, series_group int")
    known = known.where(F.col("location_key").isNotNull()).select(*SERIES).checkpoint()
    # A known series without a value in the batch's hours may still have one elsewhere.
    doubtful = hours.select(*SERIES).distinct().join(observed, SERIES, "left_anti").join(known, SERIES, "left_semi").checkpoint()
    gone = doubtful
    if not doubtful.isEmpty():
        elsewhere = V.observed_hours(spark.read.parquet(f"{warehouse}/city_hourly")).withColumnRenamed("city_key", "location_key")
        gone = doubtful.join(elsewhere, SERIES, "left_anti").checkpoint()
    changed = observed.join(known, SERIES, "left_anti").unionByName(gone).checkpoint()

    staged = _staged_forecasts(spark, data_dir, warehouse)
    days = hours.select(utc_date("valid_at_utc").alias("valid_date")).distinct()
    touched = touched_partitions(staged, days, "valid_date").join(hours, [*SERIES, "valid_at_utc"], "left_semi").join(changed, SERIES, "left_anti")
    if not changed.isEmpty():
        touched = touched.unionByName(staged.join(changed, SERIES, "left_semi"))
    touched = touched.checkpoint()
    current = known.unionByName(observed).distinct().join(gone, SERIES, "left_anti")
    verified = V.verify_forecast(touched.drop("valid_date"), restated, as_of, cutoff_hours, current).select(*VERIFICATION_COLUMNS)
    verified = verified.withColumn("valid_date", utc_date("valid_at_utc"))
    group = [*SERIES, "valid_at_utc"]
    replace_groups(verified, f"{warehouse}/verification", group, "valid_date", touched.select(*group, "valid_date").distinct())
    # Last, so that a batch that failed before finds its new series new again.
    split = F.pmod(F.xxhash64(*SERIES), F.lit(4)).cast("int")
    replace_groups(changed.join(gone, SERIES, "left_anti").withColumn("series_group", split), series_path, SERIES, "series_group", changed.withColumn("series_group", split))


def start_reconcile_stream(
    spark: SparkSession,
    folder: str,
    data_dir: str,
    warehouse: str,
    checkpoint: str,
    as_of,
    cutoff_hours: int = 168,
    file_glob: str = "*.parquet",
    files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Start the late-data stream over observation files in ``folder`` and drain what is available.

    Without ``files_per_trigger``, all files that are there make one batch, so each hour they touch is restated once.
    """
    return (
        stream_files(spark, "air_quality_hourly", folder, file_glob, files_per_trigger)
        .writeStream.foreachBatch(lambda df, epoch: reconcile_batch(df, data_dir, warehouse, as_of, cutoff_hours))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def reconciled_verification(spark: SparkSession, warehouse: str) -> DataFrame:
    rows = spark.read.parquet(f"{warehouse}/verification")
    return rows.where(F.col("location_key").isNotNull()).select(*VERIFICATION_COLUMNS)
