"""Spells, station quality, current air quality and gap figures on hand-made rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from airlens.operators import conditions, index, quality, spells, verification

UTC = dt.timezone.utc
START = dt.datetime(2025, 1, 30, 20, tzinfo=UTC)
UG = "µg/m³"


def at(hour: float) -> dt.datetime:
    return START + dt.timedelta(hours=hour)


def naive(time: dt.datetime | None) -> dt.datetime | None:
    return time and time.astimezone(UTC).replace(tzinfo=None)


@pytest.fixture(autouse=True)
def utc_zone(monkeypatch):
    import time

    monkeypatch.setenv("TZ", "UTC")
    time.tzset()


def test_episodes_match_brute_force(spark):
    """Random series with missing and unpublishable hours, over two midnights and a month's end."""
    rng = random.Random(1)
    series = {(city, "s", "observed"): {h: (rng.choice([90, 151, 160, 300]), rng.random() < 0.9) for h in range(80) if rng.random() < 0.9} for city in "abc"}
    rows = [(*key, at(h), aqi, f"p{h}", ok) for key, hours in series.items() for h, (aqi, ok) in hours.items()] + [("a", "s", "observed", at(200), None, None, True)]
    schema = "city_key string, source_name string, source_type string, observed_hour_utc timestamp, aqi_hourly int, dominant_pollutant string, is_publishable boolean"
    wanted = []
    for key, hours in series.items():
        run = []
        for h in range(81):
            aqi, ok = hours.get(h, (0, True))
            if ok and aqi >= 151:
                run.append((aqi, h))
            elif run:
                top, hour = max(run, key=lambda x: (x[0], -x[1]))
                wanted.append((*key, at(run[0][1]), at(h), len(run), top, at(hour), f"p{hour}", sum(a for a, _ in run) / len(run)))
                run = []
    got = spells.pollution_episodes(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got)) == sorted(tuple(naive(x) if isinstance(x, dt.datetime) else x for x in row) for row in wanted)
    assert 1 in {r.hours for r in got} and max(r.hours for r in got) > 4


def readings(spark, rows):
    schema = "city_key string, station_id string, pollutant string, source_name string, source_type string, observed_at_utc timestamp, observed_hour_utc timestamp, concentration double, flagged boolean, unit string"
    return spark.createDataFrame([("c", s, "pm25", "n", "observed", at(h), at(int(h)), v, f, UG) for s, h, v, f in rows], schema)


def test_station_quality_matches_brute_force(spark):
    rng = random.Random(2)
    rows = [(s, h, rng.choice([1.0, 1.0, 2.0, -1.0, None]), rng.random() < 0.1) for s in "abcdefgh" for h in sorted(rng.sample([x / 2 for x in range(100)], 40))]
    rows += [("bad", 0, None, False), ("bad", 4, 5.0, True), ("one", 3, 0.0, False)]
    got = {r.station_id: r for r in spells.station_quality(readings(spark, rows)).collect()}
    for station in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == station]
        usable = [(h, v) for _, h, v, flagged in own if not flagged and v is not None and v >= 0]
        first, last = int(own[0][1]), int(own[-1][1])
        there = {int(h) for h, _ in usable}
        gap = longest = run = 0
        for h in range(first, last + 1):
            gap = 0 if h in there else gap + 1
            longest = max(longest, gap)
        stuck, before = 0, None
        for _, value in usable:
            run = run + 1 if value == before else 1
            stuck, before = max(stuck, run), value
        r = got[station]
        assert (r.first_hour_utc, r.last_hour_utc) == (naive(at(first)), naive(at(last)))
        assert (r.expected_hours, r.usable_hours, r.longest_gap_hours, r.longest_constant_readings) == (last - first + 1, len(there), longest, stuck)
        assert r.availability == len(there) / (last - first + 1) and r.flagged_share == sum(x[3] for x in own) / len(own)
    assert (got["bad"].longest_gap_hours, got["bad"].longest_constant_readings) == (5, 0)


def test_the_best_value_now_falls_back_step_by_step(spark):
    """At 30.5 hours, readings of 3 and 24 hours' age still count as recent and delayed."""
    ages = {"recent": 27.5, "delayed": 27, "still": 6.5, "modeled": 6, "stale": 0, "late": 31}
    hourly = [(k, "pm25", UG, "b", "observed", at(h), 10.0) for k, h in ages.items()] + [
        ("recent", "pm25", UG, "a", "observed", at(27.5), 11.0),
        ("recent", "pm25", UG, "a", "observed", at(29), None),
        ("recent", "pm25", "ppb", "a", "observed", at(29), 3.0),
        ("recent", "co", UG, "a", "observed", at(29), 3.0),
        ("recent", "pm25", UG, "a", "modeled", at(29), 4.0),
    ]
    schema = "city_key string, pollutant string, unit string, source_name string, source_type string, observed_hour_utc timestamp, concentration double"
    air = [(k, issued, at(30 + ahead), "pm25", 50.0 + issued.hour, "m") for k in ("recent", "still", "modeled", "late") for issued in (at(20), at(25), at(40)) for ahead in (0, 1)]
    air += [("stale", at(25), at(31), "pm25", 60.0, "m"), ("none", at(25), at(31), "o3", 60.0, "m"), ("none", at(20), at(30), "pm10", 60.0, "m")]
    forecasts = spark.createDataFrame(air, "location_key string, forecast_issued_at_utc timestamp, valid_at_utc timestamp, pollutant string, concentration double, source_name string")
    got = conditions.current_air_quality(spark.createDataFrame(hourly, schema), forecasts, at(30.5)).collect()
    model = 50.0 + at(25).hour
    assert {(r.location_key, r.pollutant): tuple(r)[2:] for r in got} == {
        ("recent", "pm25"): (11.0, naive(at(27.5)), "observed", "OBSERVED_RECENT"),
        ("delayed", "pm25"): (10.0, naive(at(27)), "observed", "OBSERVED_DELAYED"),
        ("still", "pm25"): (10.0, naive(at(6.5)), "observed", "OBSERVED_DELAYED"),
        ("modeled", "pm25"): (model, naive(at(30)), "modeled", "MODELED_ONLY"),
        ("late", "pm25"): (model, naive(at(30)), "modeled", "MODELED_ONLY"),
        ("stale", "pm25"): (10.0, naive(at(0)), "observed", "OBSERVED_STALE"),
        ("none", "o3"): (None, None, None, "NO_DATA"),
    }


def test_daily_index_offers_the_same_advice(spark):
    daily = spark.createDataFrame([("c", "observed", dt.date(2025, 1, 1), 160, "pm25", True)], "city_key string, source_type string, data_date_vn date, aqi_daily int, dominant_pollutant string, is_publishable boolean")
    hourly = spark.createDataFrame([("c", "s", "observed", at(0), 199, "pm25", True)], "city_key string, source_name string, source_type string, observed_hour_utc timestamp, aqi_hourly int, dominant_pollutant string, is_publishable boolean")
    by_day, by_hour = index.published_aqi(daily, None, None, None, "observed", advice=True).first(), index.published_aqi_hourly(hourly).first()
    assert by_day[5:] == by_hour[7:] and by_hour.category_vi == "Xau"
    assert index.published_aqi_hourly(hourly, cities=[]).count() == index.published_aqi_hourly(hourly, start="2025-02-01").count() == 0


def test_mean_forecast_counts_unverified_rows(spark):
    rows = [("c", "pm25", "1-24h", at(0), at(h), f, o, "VERIFIED" if o else "PENDING", o and f - o, o and abs(f - o)) for h, f, o in [(1, 10.0, 5.0), (2, 40.0, None)]]
    schema = "location_key string, pollutant string, lead_band string, forecast_issued_at_utc timestamp, valid_at_utc timestamp, forecast_concentration double, observed_concentration double, verification_status string, discrepancy_ugm3 double, abs_discrepancy_ugm3 double"
    r = verification.station_discrepancy(spark.createDataFrame(rows, schema), min_pairs=1).first()
    assert (r.mean_forecast_ugm3, r.mean_observed_ugm3, r.forecast_to_observed_ratio, r.mean_signed_discrepancy_ugm3) == (25.0, 5.0, 5.0, 5.0)


def test_a_null_mean_over_a_valid_reading_is_reported(spark):
    good = readings(spark, [("s", 1, 4.0, False), ("s", 2, 4.0, False)])
    hourly = good.withColumn("concentration", F.when(F.hour("observed_at_utc") == at(1).hour, 4.0))
    assert [r.observed_hour_utc for r in quality.check_flag_exclusion(good, hourly).collect()] == [naive(at(2))]


def test_anchor_hours_without_a_value_are_left_out(spark):
    hours = range(40)
    model = spark.createDataFrame([("s", "c", "pm25", UG, at(h), 3.0) for h in hours], "station_id string, city_key string, pollutant string, unit string, observed_at_utc timestamp, concentration double")
    rows = [("c", "pm25", UG, kind, at(h), None if kind == "modeled" and h < 5 else 7.0) for h in hours for kind in ("modeled", "observed")]
    hourly = spark.createDataFrame(rows, "city_key string, pollutant string, unit string, source_type string, observed_hour_utc timestamp, concentration double")
    found = verification.representativeness(model, hourly)
    r = found.first()
    assert (r.model_hours, r.observed_hours, r.total_gap, r.spatial_term, r.station_term) == (35, 35, 0.0, 4.0, -4.0)


def test_series_keep_their_own_partitions(spark):
    """Small partitions of series aren't merged: sorted, they'd take far more memory than their compressed size tells."""
    hours = [(f"city{n}", "pm25", "s", "observed", UG, at(h), float(h)) for n in range(40) for h in range(3)]
    hourly = spark.createDataFrame(hours, "city_key string, pollutant string, source_name string, source_type string, unit string, observed_hour_utc timestamp, concentration double")
    readings = hourly.withColumns({"station_id": F.upper("city_key"), "flagged": F.col("concentration") > 90, "observed_at_utc": F.col("observed_hour_utc")})
    wanted = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for rows in (quality.check_nowcast(index.nowcast(index.hourly_spine(hourly))), spells.station_quality(readings)):
        assert rows.rdd.getNumPartitions() == wanted > 1
