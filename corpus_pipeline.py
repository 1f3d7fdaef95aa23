"""Turn a folder of documents into encoded training text, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is written and read again before the next one.
Columns that a stage doesn't know pass through unchanged, whatever their names.  Null and blank texts leave in the first
stage; given to a later one alone, they count as equal texts without words.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm import jobs, mixing, near_duplicates, perplexity, pieces, repeated_passages
from airlens.llm.texts import placed
from airlens.session import checkpoint_root


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
KNOWN = ("doc_id", "text", "lang", "source", "n_chars")


def _keeping_columns(stage: Stage) -> Stage:
    """Give columns that the stage doesn't know names of their own while it works, so that they can't clash with its own."""

    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        names = {name: f"further_{at}" for at, name in enumerate(docs.columns) if name not in KNOWN}
        return stage(spark, docs.withColumnsRenamed(names), data_dir).withColumnsRenamed({new: old for old, new in names.items()})

    return run


def _only(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows whose name is in ``kept``, without it."""
    return rows.join(kept.select(F.col("row").alias("kept_row")), rows.row == F.col("kept_row"), "left_semi").drop("row")


@_keeping_columns
def good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a language model of trusted text finds unusual, and blank ones."""
    trusted = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1")
    carry = [name for name in docs.columns if name not in ("doc_id", "lang")]
    return perplexity.classify_quality(docs, trusted, carry=carry).where("kept").select(*docs.columns)


@_keeping_columns
def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest doc_id, or any if none has one."""
    rows = placed(docs, stored=True)
    groups = near_duplicates.near_duplicates(rows, shingle=3, max_bits=2, carry=["row"])
    first = F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    return _only(rows, groups.groupBy("component").agg(first.alias("row")))


@_keeping_columns
def new_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document already has, and drop documents of which nothing is left.

    A document without such passages keeps its text as it is; in others the words left are joined by one blank.
    """
    found = repeated_passages.without_repeats(docs, carry=[name for name in docs.columns if name != "doc_id"])
    cut = F.col("n_removed") > 0
    new = {"text": F.when(cut, F.col("kept")).otherwise(F.col("text")), "n_chars": F.when(cut, F.char_length("kept").cast("long")).otherwise(F.col("n_chars"))}
    return found.where(~cut | (F.col("kept") != "")).select(*(new.get(name, F.col(name)).alias(name) for name in docs.columns))


@_keeping_columns
def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's share of one and a half times the text, repeating documents where a source is short."""
    return mixing.mixed_documents(docs, stored=True).withColumn("n_chars", F.char_length("text").cast("long"))


@_keeping_columns
def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts as SentencePiece ids."""
    return pieces.encode_texts(docs, jobs.piece_model())


STAGES = [
    ("quality classifier", good_text),
    ("near-duplicates", one_of_each_group),
    ("substring dedup", new_passages),
    ("source mixing", mixed_sources),
    ("SentencePiece encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; what lies between them is stored in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for at, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{at}")
        docs = spark.read.parquet(f"{folder}/{at}")
    return STAGES[-1][1](spark, docs, data_dir)
