"""Jobs that apply the text operators to the tables ``documents`` and ``labels`` of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm import centroids, decontamination, fingerprints, language, license_scan, line_rules, mixing, near_duplicates, perplexity, pieces, repeated_passages, toxicity

#: Texts with at least this score count as toxic.
TOXIC_FROM = 0.3
#: File name of the SentencePiece model in the folder that TOKENIZER_DIR names.
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _part(parts: int, chosen: int) -> Column:
    """Whether a document falls into one of several fixed parts by its id; one without id always does."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == chosen, F.lit(True))


def piece_model() -> str:
    """Path of the SentencePiece model file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; a quarter of the documents is held out from learning."""
    docs, held_out = _table(spark, data_dir, "documents"), _part(4, 2)
    model = toxicity.train(docs.where(~held_out), _table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winnowed fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprints.edited_fingerprints(_table(spark, data_dir, "documents"))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled as good, and whether it is kept."""
    trusted = _table(spark, data_dir, "labels").where("quality = 1")
    return perplexity.classify_quality(_table(spark, data_dir, "documents"), trusted)


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return pieces.encode_texts(_table(spark, data_dir, "documents"), piece_model())


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near-duplicates of every document."""
    found = near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that an earlier document already has in passages of 13 words or more."""
    found = repeated_passages.without_repeats(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from learning."""
    docs, held_out = _table(spark, data_dir, "documents"), _part(5, 0)
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a weighted mix of one and a half times the corpus takes of every document."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line rules and repetition figures of every document, and whether it is kept."""
    return line_rules.clean_lines(_table(spark, data_dir, "documents")).drop("cleaned")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = license_scan.scan_licenses(_table(spark, data_dir, "documents"))
    return found.withColumns({name: F.array_join(name, ",") for name in ("base_labels", "labels")}).drop("spans")


def group_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's centroid and distance, with the inertia of its cluster and of all."""
    found = centroids.cluster(_table(spark, data_dir, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ",").cast("binary"), 256)).drop("centroid")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in passages of benchmark items, and of which items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark(docs, _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "found.n_words",
        F.size("found.hit").cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("found.hit") > 0).alias("contaminated"),
    )
