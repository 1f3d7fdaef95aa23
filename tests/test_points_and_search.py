"""Forecasts of custom points from their own fetches, and merged place search, on rows made up for the tests."""

import json
from datetime import datetime, timedelta

from airlens.operators import points
from airlens.plans import operations
from airlens.sources import payloads as PL
from airlens.sources.tables import SCHEMAS

START = datetime(2025, 3, 1, 6)


def response(source, first=0, hours=4, **changes):
    """A provider response; every variable counts up from 1, unless ``changes`` gives its values or None to omit it."""
    hourly = {"time": [(START + timedelta(hours=first + h)).strftime("%Y-%m-%dT%H:%M") for h in range(hours)]}
    hourly |= {v: [float(first + h + 1) for h in range(hours)] for v in PL.HOURLY_VARIABLES[source]}
    hourly |= changes
    return json.dumps({"latitude": 10.5, "longitude": 106.5, "hourly": {k: v for k, v in hourly.items() if v is not None}})


def air(**changes):
    return response(PL.SOURCE_AIR_FORECAST, **changes)


def weather(**changes):
    return response(PL.SOURCE_WEATHER_FORECAST, **changes)


def forecast(spark, fetches, point=(1, "Home", 10.0, 106.0, START)):
    own = spark.createDataFrame([point], SCHEMAS["custom_points"])
    rows = points.point_forecast(own, spark.createDataFrame(fetches, SCHEMAS["point_fetches"]))
    return sorted(rows.collect(), key=lambda r: r.valid_at_utc)


def test_newest_valid_fetch_serves_the_point(spark):
    later = START + timedelta(minutes=30)
    broken = [
        (air()[:-9], weather()),
        (None, weather()),
        (air(), '{"error": true}'),
        (air(ozone=None), weather()),
        (air(), weather(uv_index=[1.0])),
        (air(), "[]"),
    ]
    fetches = [(1, 1, START, air(pm10=[7.0] * 4), weather()), (2, 1, later, air(pm10=[8.0] * 4), weather())]
    fetches += [(3 + n, 1, later + timedelta(hours=n + 1), *pair) for n, pair in enumerate(broken)]
    rows = forecast(spark, fetches)
    assert [(r.fetch_id, r.pm10_ugm3, r.lead_hours) for r in rows] == [(2, 8.0, 0), (2, 8.0, 0), (2, 8.0, 1), (2, 8.0, 2)]
    assert forecast(spark, fetches[2:]) == []


def test_hours_join_by_instant(spark):
    zoned = [(START + timedelta(hours=h)).strftime("%Y-%m-%dT%H:%MZ") for h in range(4)]
    rows = forecast(spark, [(1, 1, START, air(time=zoned, pm2_5=[1.0, 2.0, 3.0, None]), weather(first=2))])
    assert [(r.valid_at_utc.hour, r.valid_at_local.hour, r.pm25_ugm3, r.temperature_c) for r in rows] == [(8, 15, 3.0, 3.0), (9, 16, None, 4.0)]
    assert [r.confidence_level for r in rows] == ["MEDIUM", "LOW"]


def test_points_outside_the_country_or_without_name_have_no_forecast(spark):
    fetch = [(1, 1, START, air(), weather())]
    assert forecast(spark, fetch, (1, "Far", 50.0, 10.0, START)) == []
    assert forecast(spark, fetch, (1, " ", 10.0, 106.0, START)) == []


def test_highlights_take_nearest_and_best_hours(spark):
    rows = [(1, START, START + timedelta(hours=h), score, "x") for h, score in ((-1, 99), (1, 50), (2, 80), (3, 80))]
    made = spark.createDataFrame(rows, "point_id long, requested_at_utc timestamp, valid_at_utc timestamp, outdoor_score int, decision_label string")
    found = {(r.highlight, r["rank"]): (r.valid_at_utc - START).total_seconds() / 3600 for r in points.point_highlights(made, 2).collect()}
    assert found == {("nearest", 1): -1, ("top", 1): 2, ("top", 2): 3}


def test_jobs_serve_stored_fetches_and_answers(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        hours = operations.point_forecast(spark, folder)
        assert hours.count() == hours.select("point_id", "valid_at_utc").distinct().count() > 0
        lists = operations.merge_places(spark, folder)
        assert lists.count() == lists.select("query_id", "position").distinct().count() > 0
        assert lists.where("position > 10").count() == 0
