"""Optional tables, blank names and sample floors."""

import math

from pyspark.sql import functions as F

from airlens.operators import index, quality
from airlens.sources.tables import read_table


def test_optional_table_is_found_by_path_and_by_address(spark, sf0001, tmp_path):
    name = "air_quality_at_station_hourly"
    rows = read_table(spark, sf0001, name).count()
    assert rows > 0
    assert read_table(spark, sf0001, name, optional=True).count() == rows
    assert read_table(spark, f"file://{sf0001}", name, optional=True).count() == rows
    for absent in (str(tmp_path), f"file://{tmp_path}"):
        assert read_table(spark, absent, name, optional=True).count() == 0


def test_a_single_withheld_mean_is_reported(spark):
    summary = spark.createDataFrame([("a", "pm25", "0-24", 40, 1.0, None)], "location_key string, pollutant string, lead_band string, paired int, m1 double, m2 double")
    pairs = summary.select("location_key", "pollutant", "lead_band", F.explode(F.sequence(F.lit(1), F.lit(40))))
    got = quality.check_sample_gate({"s": (summary, pairs, "paired", ["m1", "m2"], ["paired"])}).collect()
    assert [row.reason for row in got] == ["withheld_above_floor"]


def test_nowcast_by_hand(spark):
    """A falling series, a gap, a zero maximum, and too few recent hours."""
    series = {"fall": [40.0, 20.0, 10.0], "gap": [30.0, None, 20.0], "zero": [0.0, 0.0], "old": [5.0, None, None, 8.0]}
    rows = [(city, hour, value) for city, values in series.items() for hour, value in enumerate(values)]
    spine = spark.createDataFrame(rows, "city_key string, hour int, concentration double").select(
        "city_key", F.lit("pm25").alias("pollutant"), F.lit("s").alias("source_name"), F.lit("observed").alias("source_type"),
        F.timestamp_seconds(F.col("hour") * 3600).alias("observed_hour_utc"), "concentration", F.col("concentration").isNotNull().alias("is_observed"),
    )
    last = {r.city_key: r for r in index.nowcast(spine).orderBy("observed_hour_utc").collect()}
    assert math.isclose(last["fall"].nowcast_concentration, (10 + 20 / 2 + 40 / 4) / 1.75)
    assert math.isclose(last["gap"].nowcast_concentration, (20 + 30 * (2 / 3) ** 2) / (1 + (2 / 3) ** 2))
    assert (last["zero"].nowcast_weight, last["zero"].nowcast_concentration) == (1.0, 0.0)
    assert (last["old"].recent_three_count, last["old"].nowcast_concentration) == (1, None)
