"""Find benchmark passages in documents and remove them, in DataFrame functions only.

Words are runs of digits, letters a to z and characters beyond ASCII, after A to Z are lower-cased.
"""

from __future__ import annotations

import functools
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.session import checkpoint_root

#: What separates words in the original text, as a class of Java's regular expressions.
_BETWEEN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
#: Distinct benchmark windows that are broadcast at once, some 200 MB; more are looked up in as many passes as they need.
BLOCK_WINDOWS = 1 << 20


def normal_words(text: Column) -> Column:
    """The lower-cased words of a text; a null text has none."""
    spaced = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase + _SEPARATORS, string.ascii_lowercase + " " * len(_SEPARATORS))
    return F.array_remove(F.split(spaced, " "), "")


def _hash(words: Column, start: Column | int, width: int) -> Column:
    # Missing words leave the hash as it is, so a short window has one hash whatever the width asked for.
    return F.xxhash64(*(F.get(words, start + F.lit(k)) for k in range(width)))


def benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Every distinct window of ``width`` words of the items: hash, size, gram (its words) and items (their item_ids).

    An item with fewer words is one window; one without words has none.  An item without item_id is searched for, but
    isn't listed.
    """
    words = benchmark.select(F.col("item_id").cast("string").alias("item_id"), normal_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = words.select("item_id", "words", F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))).alias("start"))
    grams = starts.select("item_id", F.slice("words", F.col("start"), width).alias("words"))
    return (
        grams.select("item_id", _hash(F.col("words"), F.lit(0), width).alias("hash"), F.size("words").alias("size"), F.array_join("words", " ").alias("gram"))
        .groupBy("hash", "size", "gram")
        .agg(F.collect_set("item_id").alias("items"))
    )


def _step(size: int) -> int:
    """So many words apart, pieces of as many words are looked up first: every window of ``size`` words holds one whole."""
    return (size + 1) // 2


def _pieces(windows: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Hashes of the runs of words by which windows are found: hash, size."""
    words = windows.select("size", F.split("gram", " ").alias("words"))
    runs = [
        words.where(F.col("size") == size).select("size", F.explode(F.array(*(_hash(F.col("words"), F.lit(at), _step(size)) for at in range(_step(size))))).alias("hash"))
        for size in sizes
    ]
    return functools.reduce(DataFrame.unionAll, runs).distinct()


def _occurrences(docs: DataFrame, windows: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Places of the documents where a window stands: doc_id, text_hash, start, size, items.

    Only windows around a piece that some benchmark window has are looked up.  That loses none: a window from word i on
    holds the piece that begins at the next multiple of the step, and each window belongs to one piece.
    """

    def hashed(words: Column, size: int) -> Column:
        step = _step(size)
        starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - step, F.lit(step))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.struct(at.alias("at"), F.lit(size).alias("size"), _hash(words, at, step).alias("hash")))

    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), normal_words(F.col("text")).alias("words"))
    placed = words.withColumn("pieces", F.concat(*(hashed(F.col("words"), size) for size in sizes)))
    # The outer form keeps Spark from testing the size of ``pieces`` first, which would compute them twice.
    pieces = placed.select("doc_id", "text_hash", "words", F.explode_outer("pieces").alias("piece")).select("doc_id", "text_hash", "words", "piece.*")
    near = pieces.join(F.broadcast(_pieces(windows, sizes)), ["hash", "size"], "left_semi")
    step = F.floor((F.col("size") + 1) / 2).cast("int")
    first, last = F.greatest(F.col("at") - step + 1, F.lit(0)), F.least(F.col("at"), F.size("words") - F.col("size"))
    starts = F.when(first <= last, F.sequence(first, last))
    places = near.select("doc_id", "text_hash", "words", "size", F.explode_outer(starts).alias("start"))
    longest = max(sizes)
    found = F.xxhash64(*(F.when(F.col("size") > k, F.get("words", F.col("start") + k)) for k in range(longest)))
    known = F.broadcast(windows.select(F.col("hash").alias("known"), "gram", "items"))
    # Not an equality, since Spark would make that a join key and join the words of every window.
    same = F.concat(F.array_join(F.slice("words", F.col("start") + 1, F.col("size")), " "), F.lit(" ")).startswith(F.concat("gram", F.lit(" ")))
    return places.where("start IS NOT NULL").join(known, found == F.col("known")).where(same).select("doc_id", "text_hash", "start", "size", "items")


def find_benchmark(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Look for every window of ``width`` benchmark words in whole documents.

    Returns the documents' own columns and, in place of any column of that name, ``found``: a struct of n_words, hit (positions of the words inside any
    occurrence, from 0, ascending) and items (item_ids with an occurrence, sorted as strings).

    The hashes of the benchmark's windows are broadcast in blocks of bounded size; the documents' windows are looked up
    there, and a hit counts only if its words are the same.  Null and empty texts have no words and no hits.
    Repeated rows and rows without doc_id each get the result of their own text.  An empty benchmark finds nothing.
    """
    checkpoint_root(docs.sparkSession)
    windows = benchmark_windows(benchmark, width).checkpoint()
    counts = {row["size"]: row["n"] for row in windows.groupBy("size").agg(F.count("*").alias("n")).collect()}
    blocks = max(1, -(-sum(counts.values()) // BLOCK_WINDOWS))
    places = functools.reduce(
        DataFrame.unionAll,
        (_occurrences(docs, windows.where(F.pmod("hash", F.lit(blocks)) == block), sorted(counts) or [width]) for block in range(blocks)),
    )
    covered = F.flatten(F.transform("places", lambda p: F.sequence(p["start"], p["start"] + p["size"] - 1)))
    hits = (
        places.groupBy(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_text"))
        .agg(F.collect_set(F.struct("start", "size")).alias("places"), F.collect_set("items").alias("items"))
        .select("hit_id", "hit_text", F.array_sort(F.array_distinct(covered)).alias("hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("hit_items"))
    )
    n_words = F.size(normal_words(F.col("text"))).cast("long")
    rows = docs.select(
        F.struct(*(docs[name] for name in docs.columns)).alias("doc"), n_words.alias("n_words"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_text")
    )
    joined = rows.join(hits, F.col("own_id").eqNullSafe(F.col("hit_id")) & (F.col("own_text") == F.col("hit_text")), "left")
    found = F.struct(
        "n_words",
        F.coalesce("hit", F.array().cast("array<int>")).alias("hit"),
        F.coalesce("hit_items", F.array().cast("array<string>")).alias("items"),
    )
    return joined.select("doc", found.alias("found")).select(*(F.col("doc")[name].alias(name) for name in docs.columns if name != "found"), "found")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, width: int = 10, most: float = 0.5) -> DataFrame:
    """The documents without the benchmark's passages: found words are cut, with what separates them from the word before.

    Documents of which more than the share ``most`` of the words is found are dropped.  Others keep their columns and,
    where nothing is found, their text as it is; nulls too.
    """
    found = find_benchmark(docs.select("doc_id", "text", F.struct(*(docs[name] for name in docs.columns)).alias("doc")), benchmark, width)
    pieces = F.regexp_extract_all("text", F.lit(f"[{_BETWEEN}]*[^{_BETWEEN}]+"), F.lit(0))
    rows = found.where(F.size("found.hit") <= most * F.col("found.n_words")).withColumn("pieces", F.when(F.size("found.hit") > 0, pieces))
    left = F.array_except(F.sequence(F.lit(0), F.col("found.n_words").cast("int") - 1), "found.hit")
    end = F.regexp_extract("text", rf"[{_BETWEEN}]*\z", 0)
    cut = F.concat(F.array_join(F.transform(left, lambda at: F.get("pieces", at)), ""), end)
    text = F.when(F.size("found.hit") > 0, cut).otherwise(F.col("text"))
    return rows.select(*(text.alias(name) if name == "text" else F.col("doc")[name].alias(name) for name in docs.columns))
