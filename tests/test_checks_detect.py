"""Each data check reports the broken rows it exists for, and nothing for the sound rows beside them.

The inputs are small hand-built marts; the broken rows are made up for the
tests (impossible weights, gaps inside windows, wrong sums) so each reason has
one case that must fire and one neighbour that must not.
"""

import datetime as dt

from airlens.operators import quality as Q
from airlens.plans import quality as checks
from airlens.sources.tables import schema_of

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 3, 1, 0, 0, tzinfo=UTC)
AS_OF = dt.datetime(2025, 3, 1, 5, 30, tzinfo=UTC)


def h(n: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=n)


def naive(n: int) -> dt.datetime:
    """``h(n)`` as collected from a UTC session: a naive UTC datetime."""
    return h(n).replace(tzinfo=None)


def reasons(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_check_nowcast_flags_weight_and_second_hour(spark):
    schema = (
        "city_key string, pollutant string, source_name string, source_type string, observed_hour_utc timestamp, "
        "concentration double, nowcast_weight double, nowcast_concentration double"
    )
    rows = [
        # Sound series: second hour (10 + 0.5 * 20) / 1.5.
        ("hanoi", "pm25", "s", "observed", h(0), 20.0, 1.0, 20.0),
        ("hanoi", "pm25", "s", "observed", h(1), 10.0, 0.5, 20.0 / 1.5),
        # Broken series: second hour ignores the formula, third hour has an impossible weight.
        ("hue", "pm25", "s", "observed", h(0), 20.0, 1.0, 20.0),
        ("hue", "pm25", "s", "observed", h(1), 10.0, 0.5, 12.0),
        ("hue", "pm25", "s", "observed", h(2), 10.0, 0.3, 11.0),
    ]
    got = reasons(Q.check_nowcast(spark.createDataFrame(rows, schema)), "city_key", "observed_hour_utc", "reason")
    assert got == [("hue", naive(1), "second_hour_formula"), ("hue", naive(2), "weight_out_of_range")]


def test_check_windows_flags_gap_end_and_score(spark):
    serving_schema = (
        "location_key string, valid_at_utc timestamp, pm25_ugm3 double, temperature_c double, "
        "apparent_temperature_c double, precipitation_probability_pct double, uv_index double, outdoor_score double"
    )
    serving = spark.createDataFrame(
        [("a", h(n), 10.0, 25.0, 26.0, 10.0, 1.0, float(60 + n)) for n in (5, 6, 7, 9)], serving_schema
    )
    windows_schema = (
        "location_key string, window_start_utc timestamp, duration_hours int, window_end_utc timestamp, "
        "window_score double"
    )
    windows = spark.createDataFrame(
        [
            ("a", h(5), 2, h(7), 65.0),  # sound: worst of 65 and 66
            ("a", h(7), 3, h(10), 67.0),  # hour 8 is missing
            ("a", h(5), 3, h(9), 65.0),  # ends an hour late
            ("a", h(6), 2, h(8), 70.0),  # worst member scores 66
        ],
        windows_schema,
    )
    got = reasons(Q.check_windows(windows, serving, AS_OF), "window_start_utc", "duration_hours", "reason")
    assert got == [(naive(5), 3, "wrong_end"), (naive(6), 2, "score_mismatch"), (naive(7), 3, "non_adjacent")]


def test_check_current_flags_missing_exhausted_and_far(spark):
    serving = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "location_key string")
    current = spark.createDataFrame(
        [
            ("a", False, h(5), h(40)),  # nearest hour to 05:30
            ("b", True, h(2), h(3)),  # exhausted but not on its last hour
            ("c", False, h(1), h(40)),  # healthy yet four hours away
        ],
        "location_key string, is_forecast_horizon_exhausted boolean, valid_at_utc timestamp, "
        "forecast_horizon_end_utc timestamp",
    )
    got = reasons(Q.check_current(current, serving, AS_OF), "location_key", "reason")
    assert got == [("b", "exhausted_not_last"), ("c", "healthy_far"), ("d", "missing_location")]


def test_check_decomposition_and_pair_units(spark):
    rep = spark.createDataFrame(
        [("s1", "hanoi", "pm25", 3.0, 1.0, 2.0), ("s2", "hanoi", "pm25", 3.0, 1.0, 2.5), ("s3", "hanoi", "pm25", None, 1.0, 9.0)],
        "station_id string, city_key string, pollutant string, total_gap double, spatial_term double, station_term double",
    )
    assert reasons(Q.check_decomposition(rep), "station_id") == [("s2",)]
    pairs = spark.createDataFrame(
        [("a", "co", "PAIRED", "mg/m³"), ("a", "co", "PAIRED", "mg/m³"), ("a", "pm25", "PAIRED", "µg/m³"),
         ("a", "no2", "PENDING", "ppb")],
        "location_key string, pollutant string, pairing_status string, analysis_unit string",
    )
    assert reasons(Q.check_pair_units(pairs), "pollutant", "analysis_unit", "rows") == [("co", "mg/m³", 2)]


def test_check_aqi_scale_flags_out_of_range_and_uncategorised(spark):
    hourly = spark.createDataFrame(
        [("hanoi", "s", "observed", h(0), 42, "Good"), ("hanoi", "s", "observed", h(1), 501, "Hazardous"),
         ("hanoi", "s", "observed", h(2), 80, None), ("hanoi", "s", "observed", h(3), None, None)],
        "city_key string, source_name string, source_type string, observed_hour_utc timestamp, aqi_hourly int, "
        "category string",
    )
    daily = spark.createDataFrame(
        [("hanoi", "s", "observed", dt.date(2025, 3, 1), -1, "Good")],
        "city_key string, source_name string, source_type string, data_date_vn date, aqi_daily int, category string",
    )
    got = reasons(Q.check_aqi_scale(hourly, daily), "grain", "aqi")
    assert got == [("daily", -1), ("hourly", 80), ("hourly", 501)]


def test_check_sample_gate_flags_floor_and_counts(spark):
    keys = "location_key string, pollutant string, lead_band string"
    summary = spark.createDataFrame(
        [
            ("a", "pm25", "1-24h", 30, 0, 0, 1.5),  # published at the floor: sound
            ("b", "pm25", "1-24h", 29, 1, 0, 1.5),  # published below the floor
            ("c", "pm25", "1-24h", 31, 0, 0, None),  # withheld above the floor
        ],
        keys + ", paired int, pending int, unmatched int, mean_abs double",
    )
    pairs = spark.createDataFrame(
        [("a", "pm25", "1-24h")] * 30 + [("b", "pm25", "1-24h")] * 30 + [("c", "pm25", "1-24h")] * 30, keys
    )
    gate = Q.check_sample_gate({"s": (summary, pairs, "paired", ["mean_abs"], ["paired", "pending", "unmatched"])})
    got = reasons(gate, "location_key", "reason")
    assert got == [("b", "published_below_floor"), ("c", "counts_mismatch"), ("c", "withheld_above_floor")]


def test_check_flag_exclusion_flags_wrong_and_unsupported_means(spark):
    keys = "city_key string, pollutant string, unit string, source_name string, source_type string, observed_hour_utc timestamp"
    measurements = spark.createDataFrame(
        [
            ("hanoi", "pm25", "µg/m³", "s", "observed", h(0), False, 10.0),
            ("hanoi", "pm25", "µg/m³", "s", "observed", h(0), True, 90.0),
            ("hanoi", "pm25", "µg/m³", "s", "observed", h(1), False, 10.0),
            ("hanoi", "pm25", "µg/m³", "s", "observed", h(2), True, 10.0),
        ],
        keys + ", flagged boolean, concentration double",
    )
    hourly = spark.createDataFrame(
        [
            ("hanoi", "pm25", "µg/m³", "s", "observed", h(0), 10.0),  # flagged reading left out: sound
            ("hanoi", "pm25", "µg/m³", "s", "observed", h(1), 50.0),  # mean differs from the readings
            ("hanoi", "pm25", "µg/m³", "s", "observed", h(2), 10.0),  # rests on a flagged reading only
        ],
        keys + ", concentration double",
    )
    got = reasons(Q.check_flag_exclusion(measurements, hourly), "observed_hour_utc")
    assert got == [(naive(1),), (naive(2),)]


def test_verification_checks_compute_the_city_hours_once(spark, tmp_path):
    """What the rules of a check share is stored, so none of them goes back to the readings; sound pairs break no rule."""
    readings = [("hue", "st", None, 1, "pm25", "ug/m3", h(n), 10.0 + n, False, None, None, None, None, "s", kind, h(9))
                for n in range(4) for kind in ("observed", "modeled")]
    forecasts = [("hue", "46", h(0), h(n), "pm25", 12.0, "ug/m3", 1.0, 1.0, "f", "forecast", None) for n in range(8)]
    tables = {"air_quality_hourly": readings, "air_quality_forecast_hourly": forecasts, "weather_hourly": []}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schema_of(name)).write.parquet(f"{tmp_path}/{name}.parquet")
    for check in (checks.check_verification, checks.check_sample_gate):
        found = check(spark, str(tmp_path))
        assert found.inputFiles() and not any("air_quality_hourly" in path for path in found.inputFiles())
        assert found.count() == 0
