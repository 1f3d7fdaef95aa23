"""Streams against their batch twins, with inputs arriving in several files and a restart."""

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F
from airlens.plans import defaults as D
from airlens.plans import forecast as fplans
from airlens.sources.tables import Tables, schema_of
from airlens.streaming import alert_stream as AS
from airlens.streaming import late_data as LD
from tests.compare import rows_of


def _split(df, folder, order_col, parts):
    """Write ``df`` as ``parts`` files in ``order_col`` order (arrival order for the stream)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(1, parts + 1)]


def _same(a, b, cols):
    ra = sorted(rows_of(a.toPandas(), cols), key=str)
    rb = sorted(rows_of(b.toPandas(), cols), key=str)
    assert ra == rb


def test_late_data_stream_equals_batch(spark, sf001, tmp_path):
    obs = Tables(spark, sf001).air_quality_hourly
    incoming = str(tmp_path / "incoming")
    _split(obs, incoming, "loaded_at_utc", 4)
    wh, ck = str(tmp_path / "wh"), str(tmp_path / "ck")
    files = incoming
    LD.start_reconcile_stream(spark, files, sf001, wh, ck, D.AS_OF, D.VERIFICATION_CUTOFF_HOURS).awaitTermination()
    streamed = LD.reconciled_verification(spark, wh)
    batch = fplans.verify_forecast(spark, sf001).select(*LD.VERIFICATION_COLUMNS)
    assert streamed.count() == batch.count()
    _same(streamed, batch, LD.VERIFICATION_COLUMNS)


def test_a_series_that_loses_its_only_reading_is_forgotten(spark, tmp_path):
    """Made-up readings and forecasts: the reading is flagged later, and comes back after that."""
    data, wh = str(tmp_path / "data"), str(tmp_path / "wh")
    at = pd.Timestamp("2025-03-28 05:00:00", tz="UTC").to_pydatetime()
    forecasts = [(place, "pm25", at - pd.Timedelta(hours=3), at + pd.Timedelta(hours=24 * ahead), 9.0, "m") for place in ("hue", "other") for ahead in (0, 1)]
    spark.createDataFrame(forecasts, "location_key string, pollutant string, forecast_issued_at_utc timestamp, valid_at_utc timestamp, value double, source_name string").write.parquet(f"{data}/air_quality_forecast_hourly.parquet")
    spark.createDataFrame([], schema_of("weather_hourly")).write.parquet(f"{data}/weather_hourly.parquet")

    def arrive(place, loaded, flagged, value=5.0):
        row = [(place, "s", "pm25", "µg/m³", at, value, flagged, "n", "observed", at + pd.Timedelta(hours=loaded))]
        batch = spark.createDataFrame(row, "city_key string, station_id string, pollutant string, unit string, observed_at_utc timestamp, value double, flagged boolean, source_name string, source_type string, loaded_at_utc timestamp")
        batch = spark.createDataFrame([], schema_of("air_quality_hourly")).unionByName(batch, allowMissingColumns=True)
        LD.reconcile_batch(batch, data, wh, D.AS_OF, D.VERIFICATION_CUTOFF_HOURS)
        return sorted((r.location_key, r.verification_status) for r in LD.reconciled_verification(spark, wh).collect())

    both = [("hue", "PENDING"), ("hue", "VERIFIED")]
    assert arrive("hue", 1, False) == both
    assert arrive("hue", 2, True) == []
    assert arrive("other", 2, True) == []
    assert arrive("hue", 3, False) == both == arrive("hue", 3, False)
    files = lambda: {f: f.stat().st_mtime_ns for f in (tmp_path / "wh/verification").glob("*/part-*") if "03-29" in str(f)}
    before = files()
    assert arrive("hue", 4, False, value=7.0) == both and files() == before  # the other day's rows are left alone


def _cooldown_reference(decisions: pd.DataFrame, rules: pd.DataFrame) -> pd.DataFrame:
    """Brute force: walk each rule's rows in time order, remembering the last send."""
    merged = decisions.merge(rules[["subscription_id", "cooldown_minutes"]], on="subscription_id")
    out = []
    for _, group in merged.groupby("subscription_id"):
        group = group.sort_values(["valid_at_utc", "fetched_at_utc", "value"], kind="mergesort", na_position="last")
        last = None
        for row in group.itertuples(index=False):
            decision = row.decision
            if decision == "SEND":
                hour = pd.Timestamp(row.valid_at_utc).floor("h")
                if last is not None and hour - last < pd.Timedelta(minutes=int(row.cooldown_minutes)):
                    decision = "COOLDOWN"
                else:
                    last = hour
            out.append((row.subscription_id, row.valid_at_utc, row.fetched_at_utc, row.value, decision))
    return pd.DataFrame(out, columns=["subscription_id", "valid_at_utc", "fetched_at_utc", "value", "decision"])


def test_cooldown_blocks_sends_until_it_passes():
    t0 = pd.Timestamp("2025-03-01 10:00:00")
    rows = pd.DataFrame(
        {
            "decision": ["SEND", "SEND", "BELOW_THRESHOLD", "SEND", "SEND"],
            "valid_at_utc": [t0, t0 + pd.Timedelta(hours=1), t0 + pd.Timedelta(hours=2),
                             t0 + pd.Timedelta(hours=3), t0 + pd.Timedelta(hours=6)],
            "fetched_at_utc": [t0] * 5,
            "value": [50.0] * 5,
            "cooldown_minutes": [180] * 5,
        }
    )
    out, sent = AS.apply_cooldown(rows, [])
    assert list(out["decision"]) == ["SEND", "COOLDOWN", "BELOW_THRESHOLD", "SEND", "SEND"]
    assert sent == [t0 + pd.Timedelta(hours=h) for h in (0, 3, 6)]
    for hour, decision in ((1, "COOLDOWN"), (-1, "COOLDOWN"), (-4, "SEND"), (9, "SEND")):  # late ones have sends around them
        again, _ = AS.apply_cooldown(rows.iloc[[0]].assign(valid_at_utc=t0 + pd.Timedelta(hours=hour)), sent)
        assert list(again["decision"]) == [decision]


def test_cooldown_over_several_files_with_bounded_state(spark, tmp_path):
    """A made-up snapshot every 6 hours for 40 days, some of them late or repeated, each day in a file of its own."""
    start = pd.Timestamp("2025-01-01 00:00:00", tz="UTC")
    rules = spark.createDataFrame([("r", "hue", "pm25", 35.0, "above", None, None, 720, 10**7)], schema_of("alert_rules"))
    incoming, out, ck = (str(tmp_path / name) for name in ("incoming", "out", "ck"))
    sent = []
    for day in range(40):
        hours = [start + pd.Timedelta(hours=24 * day + h) for h in (0, 6, 12, 18) if (day, h) != (20, 12)]
        hours += [start + pd.Timedelta(hours=24 * 20 + 12)] * (day == 21) + [start] * (day == 30)  # a day late; a month late
        rows = [("hue", "pm25", h.to_pydatetime(), h.to_pydatetime(), 50.0, "modeled", "MODELED_ONLY") for h in hours for _ in range(1 + (day == 5))]
        spark.createDataFrame(rows, schema_of("alert_snapshots")).coalesce(1).write.parquet(f"{incoming}/{day:02}")
    query = AS.start_alert_stream(spark, incoming, rules, out, ck, D.AS_OF)
    query.awaitTermination()
    got = spark.read.parquet(out).toPandas()
    assert len(got) == 160  # each snapshot once, the one that came a month late left out
    sent = sorted(got[got.decision == "SEND"].valid_at_utc)
    assert all(b - a >= pd.Timedelta(hours=12) for a, b in zip(sent, sent[1:])) and len(sent) == 80
    kept = [sum(op["numRowsTotal"] for op in p["stateOperators"]) for p in query.recentProgress if p["stateOperators"]]
    assert max(kept) < 25  # the snapshots of five days and one rule, out of forty days


def _in_files(df, path, parts):
    """Store a table as ``parts`` files."""
    df.repartition(parts).write.parquet(path)
