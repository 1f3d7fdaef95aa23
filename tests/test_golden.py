"""Hand-computed vectors for the index, calendars, scores, alerts, folding, geography and payloads."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from airlens.functions import aqi as rules
from airlens.functions.calendar import business_date, lead_band, lead_hours
from airlens.functions.scoring import decision_label, outdoor_score, raw_score
from airlens.functions.text import fold_name, redact_and_cut
from airlens.operators import forecast as FC
from airlens.sources import payloads as PL

UTC = dt.timezone.utc


def _one(df, col):
    return [r[col] for r in df.collect()]


@pytest.mark.parametrize(
    "scale,value,expected",
    [
        ("pm25", 0.0, 0), ("pm25", 20.3, 41), ("pm25", 25.0, 50), ("pm25", 55.7, 110), ("pm25", 5000.0, 500),
        ("o3_1h", 114.6, 36), ("o3_1h", 136.1, 43), ("o3_8h", 89.3, 45), ("no2", 130.8, 65), ("no2", 118.7, 59),
        ("o3_8h", 400.0, None), ("o3_8h", 399.9, 300), ("pm25", -1.0, None), ("pm25", None, None),
    ],
)
def test_sub_index_vectors(spark, scale, value, expected):
    df = spark.createDataFrame([(value,)], "c double")
    assert _one(df.select(rules.sub_index(F.col("c"), scale).alias("i")), "i") == [expected]


def test_categories(spark):
    df = spark.createDataFrame([(0,), (50,), (51,), (150,), (201,), (500,), (None,)], "i int")
    got = _one(df.select(rules.category(F.col("i")).alias("c")), "c")
    assert got == ["Good", "Good", "Moderate", "Unhealthy for sensitive groups", "Very unhealthy", "Hazardous", None]


def test_business_date_boundaries(spark):
    times = [
        dt.datetime(2026, 7, 26, 17, 59, 59, tzinfo=UTC),
        dt.datetime(2026, 7, 26, 18, 0, 0, tzinfo=UTC),
        dt.datetime(2026, 7, 27, 16, 59, 59, tzinfo=UTC),
        dt.datetime(2026, 7, 27, 17, 0, 0, tzinfo=UTC),
    ]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    got = _one(df.select(business_date("ts").alias("d")), "d")
    assert got == [dt.date(2026, 7, 26), dt.date(2026, 7, 27), dt.date(2026, 7, 27), dt.date(2026, 7, 27)]


def test_lead_hours_truncate_both_ends(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, 0, 40, tzinfo=UTC), dt.datetime(2025, 1, 2, 1, 0, tzinfo=UTC))], "i timestamp, v timestamp"
    )
    row = df.select(lead_hours(F.col("i"), F.col("v")).alias("l")).first()
    assert row.l == 25
    bands = spark.createDataFrame([(0,), (24,), (25,), (48,), (49,), (80,)], "l long")
    assert _one(bands.select(lead_band(F.col("l")).alias("b")), "b") == ["1-24h", "1-24h", "25-48h", "25-48h",
                                                                         "49-72h", "49-72h"]


@pytest.mark.parametrize(
    "pm25,rain,apparent,uv,expected",
    [(10, 10, 32, 0, 85.0), (12, 100, 38, 8, 56.8), (10, 100, 38, 8, 59.5), (None, None, None, None, 32.5)],
)
def test_outdoor_score_vectors(spark, pm25, rain, apparent, uv, expected):
    values = tuple(None if v is None else float(v) for v in (pm25, rain, apparent, uv))
    df = spark.createDataFrame([values], "p double, r double, a double, u double")
    raw = raw_score(F.col("p"), F.col("r"), F.col("a"), F.col("u"))
    row = df.select(outdoor_score(raw).alias("s"), decision_label(raw).alias("l")).first()
    assert row.s == expected
    assert row.l == ("Phù hợp hơn" if expected >= 70 else "Cân nhắc" if expected >= 45 else "Nên hạn chế")


def _rule_rows(spark):
    # Made-up subscription and snapshots for the test.
    rules_df = spark.createDataFrame(
        [("sub-1", "hanoi", "pm25", 35.0, " Above", 79200, 21600, 180, 180)],
        "subscription_id string, location_key string, metric string, threshold double, direction string, "
        "quiet_start int, quiet_end int, cooldown_minutes int, max_data_age_minutes int",
    )
    return rules_df


def _snapshot(spark, value, fetched, tier="MODELED_ONLY"):
    return spark.createDataFrame(
        [("hanoi", "pm25", dt.datetime(2026, 7, 27, 5, 0, tzinfo=UTC), fetched, value, "modeled", tier)],
        "location_key string, metric string, valid_at_utc timestamp, fetched_at_utc timestamp, value double, "
        "source_type string, coverage_tier string",
    )


def test_fold_and_redact(spark):
    # Made-up error text with a fake secret for the test.
    df = spark.createDataFrame(
        [("  ĐÀ   NẴNG ", "failed https://api.example/v1?key=SECRET123&x=1 then http://h.example/p done")],
        "q string, e string",
    )
    row = df.select(fold_name(F.col("q")).alias("f"), redact_and_cut(F.col("e")).alias("r")).first()
    assert row.f == "da nang"
    assert "SECRET123" not in row.r and row.r.count("?<redacted>") == 1
    long = spark.createDataFrame([("x" * 900,)], "e string")
    assert len(long.select(redact_and_cut(F.col("e")).alias("r")).first().r) == 500


def _provinces(spark):
    # A small registry made up for the test.
    return spark.createDataFrame(
        [
            ("48", "da_nang", "Thành phố Đà Nẵng", "municipality", "Trung tâm Đà Nẵng", 16.0544, 108.2022, "Asia/Ho_Chi_Minh"),
            ("64", "gia_lai", "Tỉnh Gia Lai", "province", "Pleiku", 13.9833, 108.0, "Asia/Ho_Chi_Minh"),
            ("10", "lao_cai", "Tỉnh Lào Cai", "province", "Lào Cai", 22.4856, 103.9707, "Asia/Ho_Chi_Minh"),
        ],
        "province_code string, province_key string, province_name string, unit_type string, anchor_name string, "
        "latitude double, longitude double, timezone_name string",
    )


def _payload(spark, source, response, city="hoi_an", params=None):
    meta = {"source": source, "city_key": city, "requested_at": "2026-07-27T00:00:00.000000+00:00",
            "ingestion_timestamp_utc": "2026-07-27T00:00:02.000000+00:00", "interval_start": None,
            "interval_end": None, "airflow_run_id": None, "api_request_parameters": params or {},
            "pipeline_version": "0"}
    from airlens.sources.tables import schema_of

    return spark.createDataFrame([(f"k-{source}", meta, response)], schema_of("raw_payloads"))


def test_validation_rejects_short_arrays(spark):
    # Made-up provider responses for the test.
    short = json.dumps({"hourly": {"time": ["2026-07-27T00:00", "2026-07-27T01:00"], "pm2_5": [1.0],
                                   "pm10": [1, 2], "nitrogen_dioxide": [1, 2], "ozone": [1, 2]}})
    df = _payload(spark, PL.SOURCE_MODEL_AIR, short)
    assert PL.validate_payloads(df).first().reject_reason == "length_mismatch"
    assert PL.validate_payloads(_payload(spark, PL.SOURCE_MODEL_AIR, '{"hourly": {"time": [')).first().reject_reason \
        == "not_json"
    assert PL.validate_payloads(_payload(spark, PL.SOURCE_MODEL_AIR, '{"error": true}')).first().reject_reason \
        == "missing_hourly"


def test_geocoder_label(spark):
    # Made-up geocoder results for the test: one valid, one foreign, one malformed.
    response = json.dumps({"results": [
        {"id": "1", "name": "Hội An", "latitude": "15.88", "longitude": "108.33", "country_code": "vn",
         "admin1": "Đà Nẵng", "admin2": " ", "admin3": None, "admin4": "hội an", "feature_code": "PPLA2"},
        {"id": "2", "name": "Hoi An", "latitude": "1", "longitude": "2", "country_code": "LA"},
        {"id": "3", "name": "Broken", "latitude": "n/a", "longitude": "108", "country_code": "VN"},
    ]})
    rows = PL.decode_places(_payload(spark, PL.SOURCE_GEOCODER, response)).collect()
    assert len(rows) == 1 and rows[0].label == "Hội An, Đà Nẵng" and rows[0].position == 0


def test_history_decode_and_replay(spark):
    # Made-up model history payload for the test (a trailing Z time and a null element).
    response = json.dumps({"latitude": 15.9, "longitude": 108.3, "hourly": {
        "time": ["2026-07-27T00:00", "2026-07-27T01:00Z"], "pm2_5": [10.0, None], "pm10": [20.0, 21.0],
        "nitrogen_dioxide": [5.0, 6.0], "ozone": [30.0, 31.0]}})
    one = _payload(spark, PL.SOURCE_MODEL_AIR, response)
    rows = PL.history_rows(one)
    assert rows.count() == 7
    twice = one.unionByName(one.withColumn("object_key", F.lit("copy")))
    assert PL.history_rows(twice).count() == 7
    hours = {r.observed_at_utc for r in rows.select("observed_at_utc").distinct().collect()}
    assert len(hours) == 2


def test_latest_vintage_does_not_borrow(spark):
    t1 = dt.datetime(2025, 3, 1, 0, 40, tzinfo=UTC)
    t2 = dt.datetime(2025, 3, 1, 6, 40, tzinfo=UTC)
    v = dt.datetime(2025, 3, 1, 7, 0, tzinfo=UTC)
    air = spark.createDataFrame(
        [("x", "48", t1, v, "o3", 50.0), ("x", "48", t1, v, "pm25", 10.0), ("x", "48", t2, v, "pm25", 12.0)],
        "location_key string, province_code string, forecast_issued_at_utc timestamp, valid_at_utc timestamp, "
        "pollutant string, concentration double",
    )
    rows = FC.latest_vintage(air).collect()
    assert [(r.pollutant, r.concentration) for r in rows] == [("pm25", 12.0)]
