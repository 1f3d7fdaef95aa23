"""Mixing sources to target weights by shuffled documents and exact cuts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.llm.texts import SPACES, placed
from airlens.session import checkpoint_root


def n_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Split ``share`` times all words over the sources by weight: source, source_size, target.

    ``sizes`` has one row (source, source_size) per source.  Sources take the weights in turn, ordered by code point,
    null last.  No target exceeds ``most`` times its source; what a source can't take is shared by the others by
    weight.  Ordered by the level at which they fill up, the sources that are full come first, so running sums give
    the common level of the rest.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    full = Window.orderBy("fills_at", F.col("source").isNull(), F.col("source").cast("binary"))
    everything = Window.partitionBy()
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / (
        F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing))
    )
    levelled = (
        sizes.withColumn("weight", weight.cast("double"))
        .withColumn("room", most * F.col("source_size"))
        .withColumn("fills_at", F.col("room") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
    )
    target = F.when(F.col("level").isNull(), F.col("room")).otherwise(F.least("room", F.col("level") * F.col("weight")))
    return levelled.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3.0, 1.0, 2.0), share: float = 1.5, most: float = 2.0, seed: int = 7, buckets: int = 4096,
    carry: Sequence[str] = (),
) -> DataFrame:
    """How much of each document a weighted mix takes: doc_id, size, source_size, target, copies, partial, taken.

    Documents stand in hash-random order within their source.  The mix runs through that order as often as the target
    needs and stops at the exact word: ``copies`` counts whole passes, ``partial`` the words taken from the last one.
    The order depends on ids and texts only, so reruns agree, however the rows are partitioned.

    Running sums have two levels: the sums of ``buckets`` equal ranges of the random key, and the documents within one
    range.  No task holds a source, so one source may have most of the rows.  Null and blank texts have size 0 and
    take part with nothing; null sources are one source; repeated rows count each time.  Of the other columns, those in ``carry`` follow.
    """
    if most < share:
        raise ValueError("the largest share of a source must leave room for the whole mix")
    checkpoint_root(docs.sparkSession)
    sized = docs.select(
        "doc_id",
        "source",
        n_words(F.col("text")).alias("size"),
        F.xxhash64("doc_id", "text", F.lit(seed)).alias("key"),
        *carry,
    ).withColumn("bucket", F.pmod(F.shiftrightunsigned("key", 40), F.lit(buckets))).checkpoint()
    per_bucket = sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("offset", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
    sizes = per_bucket.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most)
    starts = offsets.alias("o").join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source"))).select(
        F.col("o.source").alias("from_source"), F.col("o.bucket").alias("from_bucket"), "offset", "source_size", "target"
    )
    within = Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        starts, F.col("source").eqNullSafe(F.col("from_source")) & (F.col("bucket") == F.col("from_bucket"))
    )
    budget = F.floor("target")
    copies = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - F.col("copies") * F.col("source_size") - F.col("offset") - F.col("before")
    return (
        placed.withColumn("copies", copies)
        .withColumn("partial", F.greatest(F.lit(0), F.least(F.col("size"), rest)))
        .select(
            "doc_id", "size", "source_size", "target", "copies", "partial", (F.col("copies") * F.col("size") + F.col("partial")).alias("taken"), *carry
        )
    )


def mixed_documents(docs: DataFrame, stored: bool = False, **settings) -> DataFrame:
    """The mix itself, with the columns of ``docs``: each document as often as the mix takes it.

    A document at the cut of its source ends after the last word that the budget allows.  Documents that the mix
    doesn't take, blank ones among them, are left out.  Rows that share a doc_id, or have none, are taken each by itself.
    ``stored`` says that ``docs`` are read from Parquet files as they are, which saves a copy.
    """
    rows = placed(docs, stored)
    plan = mix_sources(rows, **settings, carry=["row"]).select(F.col("row").alias("mix_row"), F.col("size").alias("mix_size"), "copies", "partial")
    whole = F.array_repeat("mix_size", F.col("copies").cast("int"))
    takes = F.when(F.col("partial") > 0, F.concat(whole, F.array("partial"))).otherwise(whole)
    taken = plan.select("mix_row", "mix_size", F.explode(takes).alias("mix_words")).where("mix_words > 0")
    words = F.split(F.regexp_replace("text", "^" + SPACES, ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    cut = F.when(F.col("mix_words") < F.col("mix_size"), F.array_join(F.slice(words, 1, F.col("mix_words").cast("int")), ""))
    columns = [F.coalesce(cut, "text").alias("text") if name == "text" else rows[name] for name in docs.columns]
    return rows.join(taken, rows.row == F.col("mix_row")).select(*columns)
