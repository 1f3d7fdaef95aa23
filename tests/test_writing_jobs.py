"""Jobs that write tables: idempotent ingest, refresh outputs, deploy copies, exports and the archive."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from airlens.operators import staging as S
from airlens.operators.quality import check_run_audit
from airlens.plans import history as hist
from airlens.plans import refresh
from airlens.sources import payloads as PL
from airlens.sources.archive import read_archive
from airlens.sources.sinks import FILES, merge_by_key
from airlens.sources.tables import Tables, schema_of


def _rows(df):
    return sorted(df.drop("loaded_date").toPandas().astype(str).itertuples(index=False, name=None))


def _payload(key, source, response, **parameters):
    """A made-up archived payload of one city."""
    meta = {"source": source, "city_key": "hue", "requested_at": "2025-01-02T00:00:00Z",
            "ingestion_timestamp_utc": f"2025-01-02T00:00:0{key}Z", "api_request_parameters": parameters}
    return key, meta, json.dumps(response)


def _forecast(key, city, issued, value):
    """A made-up air-forecast payload of two hours."""
    hourly = {"time": ["2025-01-02T01:00", "2025-01-02T02:00"]} | {name: [value, value + 1] for name in PL.AIR_FORECAST_VARIABLES}
    return key, {"source": PL.SOURCE_AIR_FORECAST, "city_key": city, "ingestion_timestamp_utc": issued}, json.dumps({"latitude": 16.0, "longitude": 107.0, "hourly": hourly})


def test_history_refresh_writes_marts(spark, sf001, tmp_path):
    wh = str(tmp_path / "marts")
    result = refresh.run_history_refresh(spark, sf001, wh)
    first_count = result.output.count()
    assert first_count == hist.aqi_daily(spark, sf001).count()
    stored = spark.read.parquet(result.tables["city_hourly"])
    assert stored.count() == hist.city_hourly(spark, sf001).count()
    assert set(result.violations) >= {"check_flag_exclusion", "check_nowcast", "check_aqi_scale"}
    report = {row.check_name: row.violations for row in spark.read.parquet(f"{wh}/check_report").collect()}
    assert report == result.violations
    again = refresh.run_history_refresh(spark, sf001, wh)
    assert again.output.count() == first_count


def test_deploy_prune_counts(spark, sf001, tmp_path):
    out = str(tmp_path / "deploy")
    rows = {r.table_name: r for r in refresh.run_deploy_prune(spark, sf001, out).collect()}
    t = Tables(spark, sf001)
    air = rows["air_quality_forecast_hourly"]
    assert air.rows_before == t.air_quality_forecast_hourly.count()
    assert air.vintages_after == t.air_quality_forecast_hourly.select("location_key").distinct().count()
    assert spark.read.parquet(f"{out}/air_quality_forecast_hourly.parquet").count() == air.rows_after
    assert t.air_quality_forecast_hourly.count() == air.rows_before


def test_export_writes_csv_and_json(spark, sf001, tmp_path):
    out = str(tmp_path / "export")
    rows = refresh.run_export_history(spark, sf001, out, "2025-01-01", "2025-01-03")
    n = rows.count()
    csv = spark.read.option("header", "true").csv(f"{out}/csv")
    assert csv.count() == n and "concentration" in csv.columns
    line = next(
        open(os.path.join(f"{out}/json", f)).readline()
        for f in sorted(os.listdir(f"{out}/json"))
        if f.endswith(".json") and os.path.getsize(os.path.join(f"{out}/json", f)) > 0
    )
    record = json.loads(line)
    assert set(record) == set(rows.columns)
    assert "T" in record["observed_at_utc"]


def test_archive_writes_each_key_once(spark, sf001, tmp_path):
    root = str(tmp_path / "archive")
    payloads = Tables(spark, sf001).raw_payloads
    ident = refresh.run_archive(spark, payloads, root).where("is_valid_partition")
    first = {r.archive_key: r.object_key for r in ident.where("status = 'created'").collect()}
    written = {key: [(f.name, f.stat().st_mtime_ns) for f in (tmp_path / "archive" / key).glob("part-*")] for key in first}
    assert all(len(files) == 1 for files in written.values())
    refresh.run_archive(spark, payloads, root)
    assert written == {key: [(f.name, f.stat().st_mtime_ns) for f in (tmp_path / "archive" / key).glob("part-*")] for key in first}
    texts = {r.object_key: r.response for r in payloads.collect()}
    stored = read_archive(spark, root)
    assert {r.archive_key: r.response for r in stored.collect()} == {key: texts[object_key] for key, object_key in first.items()}
    days = sorted(r[0] for r in stored.select("ingestion_date").distinct().collect())
    parts = [read_archive(spark, root, None, a, b) for a, b in ((None, days[0]), (days[0] + dt.timedelta(1), days[-1]))]
    assert sum(part.count() for part in parts) == len(first)


def test_archive_takes_no_job_for_each_source(spark, tmp_path):
    """All envelopes are written in one pass; the payloads are made up."""
    rows = [(f"{n}", {"source": f"source{n}", "city_key": "hue", "ingestion_timestamp_utc": "2025-01-01T00:00:00Z"}, f"text {n}") for n in range(20)]
    spark.sparkContext.setJobGroup("archiving", "Write the archive")
    refresh.run_archive(spark, spark.createDataFrame(rows, schema_of("raw_payloads")), str(tmp_path))
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("archiving")
    spark.sparkContext.setJobGroup("tests", "")
    assert len(jobs) < len(rows)
    assert sorted(row.response for row in read_archive(spark, str(tmp_path)).collect()) == sorted(row[2] for row in rows)


def test_upserted_rows_lie_as_their_files_need_them(spark, tmp_path):
    """A day's rows come out of the merge in few partitions, so that writing them takes no second shuffle."""
    settings = {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    rows = spark.range(4000).selectExpr("concat('city', id % 40) AS city", "id AS hour", "id % 3 AS day", "id AS version")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        merged = merge_by_key(rows.union(rows), str(tmp_path / "table"), ["city", "hour"], ["version"], "day")
        spread = merged.select("day", F.spark_partition_id().alias("at")).distinct().groupBy("day").agg(F.count("at").alias("n")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(spread) == 3 and all(row.n <= FILES for row in spread)
    assert all(len(list(day.glob("part-*"))) <= FILES for day in (tmp_path / "table").glob("day=*"))
    assert spark.read.parquet(str(tmp_path / "table")).count() == 4000


def test_stored_readings_are_shuffled_once_for_city_hours(spark, sf0001, tmp_path):
    t, stored = Tables(spark, sf0001), []
    for name, rows in (("air", S.stage_measurements(t.air_quality_hourly)), ("weather", S.stage_weather(t.weather_hourly))):
        rows.write.parquet(str(tmp_path / name))
        stored.append(hist.H.by_city_hour(spark.read.parquet(str(tmp_path / name))))
    plan = hist.H.city_hourly(*stored)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == len(stored)


def test_whole_archive_is_listed_by_city(spark, tmp_path):
    """Reading all days takes no task for each day of a city; the payloads are made up."""
    days = [(f"city{n}", f"2025-01-0{day}") for n in range(40) for day in (1, 2)]
    rows = [(f"{city} {day}", {"source": "one", "city_key": city, "ingestion_timestamp_utc": f"{day}T00:00:00Z"}, f"text {city} {day}") for city, day in days]
    refresh.run_archive(spark, spark.createDataFrame(rows, schema_of("raw_payloads")), str(tmp_path))
    spark.sparkContext.setJobGroup("listing", "List the archive")
    stored = read_archive(spark, str(tmp_path))
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("tests", "")
    stages = [stage for job in tracker.getJobIdsForGroup("listing") for stage in tracker.getJobInfo(job).stageIds]
    assert sum(tracker.getStageInfo(stage).numTasks for stage in stages) < len(days)
    assert sorted(row.response for row in stored.collect()) == sorted(f"text {city} {day}" for city, day in days)


def test_archive_reads_only_the_chosen_folders(spark, tmp_path):
    """Odd responses come back unchanged; all payloads are made up for this test."""
    texts = ['{"a": 1}', "no json \u2028\r\n\t \\ \"x\" ", "", "Hà Nội 😀"]
    rows = [(str(i), {"source": source, "city_key": "hue", "ingestion_timestamp_utc": f"2025-01-0{i + 1}T23:30:00Z"}, text)
            for source in ("one", "two") for i, text in enumerate(texts)]
    rows.append(("9", {"source": "Not valid", "city_key": "hue", "ingestion_timestamp_utc": "2025-01-01T00:00:00Z"}, "x"))
    rows = [(f"{row[1]['source']}-{row[0]}", *row[1:]) for row in rows]
    refresh.run_archive(spark, spark.createDataFrame(rows, schema_of("raw_payloads")), str(tmp_path))
    chosen = read_archive(spark, str(tmp_path), ["one"], "2025-01-02", "2025-01-03")
    assert all("/raw/one/" in f and ("-01-02/" in f or "-01-03/" in f) for f in chosen.inputFiles()) and len(chosen.inputFiles()) == 2
    assert sorted(r.response for r in read_archive(spark, str(tmp_path), ["one"]).collect()) == sorted(texts)
    assert [r.response for r in chosen.orderBy("ingestion_date").collect()] == texts[1:3]
    for nothing in (([],), (["three"],), (None, "2026-01-01", "2026-01-02"), (None, "2025-01-02", "2025-01-01")):
        assert read_archive(spark, str(tmp_path), *nothing).count() == 0
