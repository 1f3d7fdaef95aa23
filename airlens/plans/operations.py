"""Jobs over a data directory for places, custom points, alerts and run audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.operators import alerts as AL
from airlens.operators import places as PC
from airlens.operators import points as PT
from airlens.operators import runs as R
from airlens.operators import staging as S
from airlens.plans import defaults as D
from airlens.sources import payloads as PL
from airlens.sources.tables import Tables


def validate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return PC.validate_points(Tables(spark, data_dir).custom_points).select("point_id", "is_valid", "location_key")


def nearest_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return PC.nearest_anchor(t.custom_points, t.provinces)


def match_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return PC.match_provinces(t.place_queries, t.provinces).select("query_id", "position", "province_key", "match_rank")


def geocoder_candidates(payloads: DataFrame) -> DataFrame:
    """Decoded geocoder hits with the name each payload was requested for."""
    names = payloads.select(
        "object_key", F.col("metadata.api_request_parameters")["name"].alias("request_name")
    )
    return PL.decode_places(payloads).join(names, "object_key")


def relevant_places(spark: SparkSession, data_dir: str) -> DataFrame:
    cands = geocoder_candidates(Tables(spark, data_dir).raw_payloads)
    return PC.relevant_places(cands).select("object_key", "position", "name")


def merge_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search lists for the stored place queries, from the province registry and the geocoder's stored answers."""
    t = Tables(spark, data_dir)
    return PC.merge_places(t.place_queries, t.provinces, t.place_hits)


def resolve_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return PC.resolve_locations(t.place_queries, t.provinces)


def point_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored hours of every custom point, from its newest valid fetch."""
    t = Tables(spark, data_dir)
    return PT.point_forecast(t.custom_points, t.point_fetches)


def point_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each custom point's hour nearest to the request, and its best hours from then on."""
    return PT.point_highlights(point_forecast(spark, data_dir), D.TOP_K)


def evaluate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return AL.evaluate_alerts(t.alert_rules, t.alert_snapshots, D.AS_OF)


def _staged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stage_runs(Tables(spark, data_dir).pipeline_runs)


def stage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged_runs(spark, data_dir).select(
        "run_id",
        "data_date",
        "pipeline_name",
        "status",
        "requested_location_count",
        "succeeded_location_count",
        "failed_location_count",
        "raw_objects_created",
        "raw_objects_reused",
        "error_summary",
    )


def run_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.run_facts(_staged_runs(spark, data_dir))


def redact_error_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.redact_error_summaries(Tables(spark, data_dir).pipeline_runs)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.run_summary(_staged_runs(spark, data_dir))


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.recent_runs(R.run_facts(_staged_runs(spark, data_dir)), D.RECENT_RUNS)


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows rebuilt from the archive: each run's locations succeed when all their payloads validate."""
    checked = PL.validate_payloads(Tables(spark, data_dir).raw_payloads)
    return R.run_audit(R.payload_outcomes(checked))


def source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.source_health(
        {
            "weather_hourly": (t.weather_hourly, "observed_at_utc"),
            "air_quality_hourly": (t.air_quality_hourly, "observed_at_utc"),
            "air_quality_forecast_hourly": (t.air_quality_forecast_hourly, "forecast_issued_at_utc"),
            "pipeline_runs": (t.pipeline_runs, "finished_at_utc"),
        },
        D.AS_OF,
    )
