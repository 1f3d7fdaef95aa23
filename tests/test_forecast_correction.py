"""Corrections learned from past forecasts and readings."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlens.operators import correction as C
from airlens.plans import refresh

SPLIT = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = "location_key string, pollutant string, lead_band string, forecast_issued_at_utc timestamp, valid_at_utc timestamp, forecast_concentration double, observed_concentration double, verification_status string"


def made_up_pairs(spark, late_reading: float):
    """Stations at ``half`` report half the forecast; ``rare`` has two pairs only, and readings after the split vary."""
    rng, rows = np.random.default_rng(0), []
    for n in range(600):
        when = SPLIT + dt.timedelta(hours=n - 500)
        forecast = float(rng.uniform(10, 200))
        for place, reading in (("half", forecast / 2), ("same", forecast)):
            rows.append((place, "pm25", "1-24h", when, when, forecast, reading if when < SPLIT else late_reading, "VERIFIED"))
    rows += [("rare", "pm25", "1-24h", SPLIT - dt.timedelta(hours=n), SPLIT - dt.timedelta(hours=n), 100.0, 5000.0, "VERIFIED") for n in (1, 2)]
    later = SPLIT + dt.timedelta(hours=5)
    rows += [(place, pollutant, "49-72h", later, later, value, 1.0, "VERIFIED") for place, pollutant, value in
             [("new", "pm25", 100.0), ("half", "o3", 70.0), ("rare", "pm25", 100.0), ("half", "pm25", 0.0), ("half", "pm25", -3.0), ("half", "o3", -3.0)]]
    return spark.createDataFrame(rows, SCHEMA)


def corrected(pairs):
    rows = C.correct_forecasts(pairs.where(F.col("forecast_issued_at_utc") >= F.lit(SPLIT)), C.learn_correction(C.before(pairs, SPLIT)))
    return {(r.location_key, r.pollutant, r.valid_at_utc, r.forecast_concentration): r.corrected_concentration for r in rows.collect()}


def test_places_are_corrected_apart_and_later_readings_change_nothing(spark):
    got = corrected(made_up_pairs(spark, 1.0))
    assert got == corrected(made_up_pairs(spark, 900.0)) and len(got) == 206
    shares = {place: np.median([value / key[3] for key, value in got.items() if key[0] == place and key[1] == "pm25" and key[3] > 10]) for place in ("half", "same", "new", "rare")}
    assert shares["half"] == pytest.approx(0.55, abs=0.06) and shares["same"] == pytest.approx(0.92, abs=0.08)
    assert shares["half"] < shares["new"] < shares["same"]  # an unknown place follows its pollutant
    assert shares["rare"] < 1.5  # two extreme readings say little
    by_value = {key[:2] + key[3:]: value for key, value in got.items()}
    assert by_value["half", "o3", 70.0] == 70.0 and by_value["half", "o3", -3.0] == 0.0
    assert min(got.values()) >= 0 and np.isfinite(list(got.values())).all()
    assert corrected(made_up_pairs(spark, 1.0).where(F.col("valid_at_utc") >= F.lit(SPLIT))) == {key: max(key[3], 0.0) for key in got}


def test_corrected_forecasts_are_closer_to_the_readings(spark, sf01, tmp_path):
    rows = refresh.run_forecast_correction(spark, sf01, str(tmp_path))
    gap = lambda name: F.avg(F.abs(F.col(name) - F.col("observed_concentration"))).alias(name)
    by_pollutant = rows.groupBy("pollutant").agg(F.count("*").alias("n"), gap("corrected_concentration"), gap("forecast_concentration")).collect()
    assert sum(r.n for r in by_pollutant) > 1000
    assert all(r.corrected_concentration < 0.95 * r.forecast_concentration for r in by_pollutant if r.n > 1000), by_pollutant
    assert spark.read.parquet(f"{tmp_path}/correction").count() > 0
