"""The payload archive: lineage identities, and a store with one folder per identity.

An identity is (source, city, ingestion date, sanitised run id, digest of the
response).  The digest covers the response text only, so re-archiving the same
response under a retry gets the same identity and is reported as reused.

The identity is also the place: an envelope lies at ``<root>/<archive_key>``, a folder with one file.
Readers name the sources and days they want, and no other folder is listed or opened.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.operators.ordering import by_series
from airlens.session import checkpoint_root
from airlens.sources.payloads import parse_instant
from airlens.sources.tables import any_path, mounted_path, schema_of

PARTITION_VALUE = r"^[a-z0-9][a-z0-9_-]*$"
DIGEST_LENGTH = 12


def safe_run_id(run_id) -> F.Column:
    """Runs of characters outside [A-Za-z0-9._-] become '-', edge '-', '.', '_' are stripped; empty is ``manual``."""
    replaced = F.regexp_replace(run_id, r"[^A-Za-z0-9._-]+", "-")
    stripped = F.regexp_replace(replaced, r"^[-._]+|[-._]+$", "")
    return F.when(F.coalesce(stripped, F.lit("")) == "", F.lit("manual")).otherwise(stripped)


def archive_identity(payloads: DataFrame) -> DataFrame:
    """Archive key, partition validity and created/reused status for every payload."""
    source = F.col("metadata.source")
    city = F.col("metadata.city_key")
    ingestion_date = F.to_date(parse_instant(F.col("metadata.ingestion_timestamp_utc")))
    run = safe_run_id(F.col("metadata.airflow_run_id"))
    digest = F.substring(F.sha2(F.col("response"), 256), 1, DIGEST_LENGTH)
    rows = payloads.select(
        "object_key",
        "metadata",
        "response",
        source.alias("source"),
        city.alias("city_key"),
        ingestion_date.alias("ingestion_date"),
        run.alias("safe_run_id"),
        digest.alias("digest"),
    )
    key = F.concat(
        F.lit("raw/"),
        F.col("source"),
        F.lit("/city="),
        F.col("city_key"),
        F.lit("/ingestion_date="),
        F.date_format(F.col("ingestion_date"), "yyyy-MM-dd"),
        F.lit("/run_id="),
        F.col("safe_run_id"),
        F.lit("-"),
        F.col("digest"),
        F.lit(".json"),
    )
    valid = F.coalesce(F.col("source").rlike(PARTITION_VALUE) & F.col("city_key").rlike(PARTITION_VALUE), F.lit(False))
    keyed = rows.withColumn("archive_key", key).withColumn("is_valid_partition", valid)
    first = F.min("object_key").over(Window.partitionBy("archive_key"))
    return keyed.withColumn("status", F.when(F.col("object_key") == first, "created").otherwise("reused"))


ARCHIVE_COLUMNS = [
    "object_key",
    "source",
    "city_key",
    "ingestion_date",
    "safe_run_id",
    "digest",
    "archive_key",
    "is_valid_partition",
    "status",
]


KEY_IN_PATH = r"(raw/[^/]+/city=[^/]+/ingestion_date=[^/]+/run_id=[^/]+)/[^/]+$"


def _folders(root: str, sources: Iterable[str] | None, days: Iterable[dt.date | str] | None) -> str:
    """Pattern of the folders that hold the envelopes of the sources and days; None stands for all.

    Spark lists the folders of a pattern one task each.  For all days it is given the sources, and a task lists a city.
    """
    one_of = lambda values: "*" if values is None else "{" + ",".join(sorted(set(map(str, values)))) + "}"
    source = f"{root.rstrip('/')}/raw/{one_of(sources)}"
    return source if days is None else f"{source}/city=*/ingestion_date={one_of(days)}"


def _write_files(envelopes: DataFrame, folder: str) -> int:
    """Write each envelope as a JSON line below a folder that all tasks have mounted; returns how many were written.

    A file gets its name when it is complete, so a task that fails or runs twice leaves no part of one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column("archive_key").to_pylist(), batch.column("line").cast(pa.binary()).to_pylist(), strict=True))
        written = 0
        for key, lines in groupby(rows, itemgetter(0)):
            place = os.path.join(folder, key)
            os.makedirs(place, exist_ok=True)
            unfinished = os.path.join(place, f".{uuid.uuid4().hex}")
            with open(unfinished, "xb") as file:
                for _, line in lines:
                    file.write(line + b"\n")
                    written += 1
            os.replace(unfinished, os.path.join(place, "part-00000.json"))
        yield pa.record_batch([pa.array([written], pa.int64())], names=["written"])

    lines = envelopes.select("archive_key", F.to_json(F.struct("metadata", "response")).alias("line"))
    counts = by_series(lines, ["archive_key"]).sortWithinPartitions("archive_key").mapInArrow(run, "written long")
    return counts.agg(F.coalesce(F.sum("written"), F.lit(0))).first()[0]


def write_archive(envelopes: DataFrame, root: str) -> int:
    """Store each envelope once at its archive key; returns how many were new.

    Keys that are already there are known by their folders' names, so stored envelopes are neither opened nor written
    again.  After a failure, the next run adds what is missing.  One writer at a time.

    On a mounted file system the tasks write the files themselves: Spark's writer starts several processes there to set
    the permissions of each file, which takes far longer than writing it.  Elsewhere Spark moves finished folders into place.
    """
    spark = envelopes.sparkSession
    checkpoint_root(spark)
    groups = envelopes.select("source", "ingestion_date").distinct().collect()
    sources = sorted({row.source for row in groups})
    stored = _folders(root, sources, {row.ingestion_date for row in groups})
    new = envelopes
    if groups and any_path(spark, stored):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(stored)
        new = new.join(files.select(F.regexp_extract("path", KEY_IN_PATH, 1).alias("archive_key")), "archive_key", "left_anti")
    if folder := mounted_path(spark, root):
        return _write_files(new, folder)
    new = new.select("source", F.col("city_key").alias("city"), "ingestion_date", F.regexp_extract("archive_key", "run_id=(.*)", 1).alias("run_id"), "metadata", "response").checkpoint()
    for source in sources:
        rows = new.where(F.col("source") == source).drop("source")
        rows.write.mode("append").partitionBy("city", "ingestion_date", "run_id").json(f"{root.rstrip('/')}/raw/{source}")
    return new.count()


def read_archive(spark: SparkSession, root: str, sources: Sequence[str] | None = None, start=None, end=None) -> DataFrame:
    """Stored envelopes of the sources and inclusive UTC ingestion dates; None stands for all, or for an open side.

    Returns archive_key, source, city_key, ingestion_date, ingestion_timestamp_utc, interval_start, interval_end,
    response, and the whole ``metadata``.  With both dates given, only their folders are read.  Sources and dates without
    payloads give no rows.
    """
    first, last = (None if day is None else dt.date.fromisoformat(str(day)) for day in (start, end))
    days = None if first is None or last is None else [first + dt.timedelta(n) for n in range((last - first).days + 1)]
    folders = _folders(root, sources, days)
    schema = ", ".join(f"{name} {schema_of('raw_payloads')[name].dataType.simpleString()}" for name in ("metadata", "response"))
    if sources == [] or days == [] or not any_path(spark, folders):
        rows = spark.createDataFrame([], f"{schema}, archive_key string")
    else:
        rows = spark.read.schema(schema).option("recursiveFileLookup", "true").json(folders)
        rows = rows.withColumn("archive_key", F.regexp_extract("_metadata.file_path", KEY_IN_PATH, 1))
    day = F.to_date(F.regexp_extract("archive_key", "ingestion_date=([^/]+)", 1))
    kept = [day >= F.lit(first)] * (first is not None) + [day <= F.lit(last)] * (last is not None)
    for test in kept:
        rows = rows.where(test)
    return rows.select(
        "archive_key",
        F.regexp_extract("archive_key", "^raw/([^/]+)", 1).alias("source"),
        F.regexp_extract("archive_key", "city=([^/]+)", 1).alias("city_key"),
        day.alias("ingestion_date"),
        "metadata.ingestion_timestamp_utc",
        "metadata.interval_start",
        "metadata.interval_end",
        "response",
        "metadata",
    )
