"""Document fingerprints by winnowing, in DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.llm.texts import words_of
from airlens.session import checkpoint_root

#: Bits of a packed value that hold the position; a Spark string has fewer words than this allows.
POSITION_BITS = 30
LAST_POSITION = (1 << POSITION_BITS) - 1
#: Stands for a missing doc_id while documents are joined to their neighbours.
NO_ID = -(1 << 63)


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """Use a costly value several times, computed once."""
    return F.transform(F.array(value), then)[0]


def _winnow(words: Column, gram: int, window: int) -> Column:
    """Packed selections (hash, then position from the end) of an array of words."""
    grams = F.greatest(F.size(words) - gram + 1, F.least(F.size(words), F.lit(1)))

    def packed(at: Column) -> Column:
        hashed = F.xxhash64(*(F.get(words, at + i) for i in range(gram)))
        high = F.shiftleft(F.shiftrightunsigned(hashed, POSITION_BITS + 1), POSITION_BITS)
        return high.bitwiseOR((F.lit(LAST_POSITION) - at).cast("long"))

    def minima(values: Column, width: int) -> Column:
        if width == 1:
            return values
        half = (width + 1) // 2
        return _once(minima(values, half), lambda m: F.transform(m, lambda x, i: F.least(x, F.get(m, i + (width - half)))))

    starts = F.when(F.size(words) > 0, F.sequence(F.lit(0), grams - 1)).otherwise(F.array().cast("array<int>"))
    return _once(
        F.transform(starts, packed),
        lambda values: F.array_distinct(F.slice(minima(values, window), 1, F.greatest(F.size(values) - window + 1, F.lit(1)))),
    )


def fingerprint(text: Column, gram: int = 3, window: int = 8) -> Column:
    """The winnowed fingerprint of a text: an array of (hash, position), ordered by position.

    Every run of ``gram`` words is hashed to 33 bits; every ``window`` neighbouring hashes keep their smallest, the
    rightmost of equal ones.  Two texts that share ``gram + window - 1`` words in a row share a hash, and the positions
    (words from 0) say where.  A text with fewer words than ``gram`` is hashed whole; a null or blank text has no entry.
    """
    chosen = _once(words_of(text), lambda words: _winnow(words, gram, window))
    return F.transform(
        chosen,
        lambda v: F.struct(
            F.shiftright(v, POSITION_BITS).alias("hash"), (F.lit(LAST_POSITION) - v.bitwiseAND(F.lit(LAST_POSITION))).cast("int").alias("position")
        ),
    )


def hashes_in(print_: Column) -> Column:
    """The different hashes of a fingerprint, ordered by their first position."""
    return F.array_distinct(print_["hash"])


def as_text(print_: Column) -> Column:
    """A fingerprint as ``hash@position`` entries joined by blanks; hashes are hexadecimal, positions decimal."""
    return F.array_join(F.transform(print_, lambda entry: F.concat(F.hex(entry["hash"]), F.lit("@"), entry["position"].cast("string"))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two arrays of hashes, from 0 to 1; two empty ones are alike."""
    shared = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(shared / (F.size(a) + F.size(b) - shared))


def neighbours(docs: DataFrame) -> DataFrame:
    """Each doc_id with the one before it and that one's length: doc_id, previous_id, previous_chars.

    The first document follows the last.  Ids are range-sorted into partitions, each partition looks up its own
    neighbours, and only its first row needs the partition before; no task sees all ids.
    """
    checkpoint_root(docs.sparkSession)
    ids = (
        docs.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.char_length(F.coalesce("text", F.lit("")))).alias("chars"))
        .repartitionByRange("doc_id")
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    inside = Window.partitionBy("part").orderBy("doc_id")
    last = ids.groupBy("part").agg(F.max(F.struct("doc_id", "chars")).alias("last"))
    parts = Window.orderBy("part")
    everything = parts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    edges = last.select("part", F.coalesce(F.lag("last").over(parts), F.last("last").over(everything)).alias("edge"))
    own = F.lag(F.struct("doc_id", "chars")).over(inside)
    return (
        ids.withColumn("own", own)
        .join(edges, "part")
        .withColumn("previous", F.coalesce("own", "edge"))
        .select("doc_id", F.col("previous.doc_id").alias("previous_id"), F.col("previous.chars").alias("previous_chars"))
    )


def edited_fingerprints(docs: DataFrame, gram: int = 3, window: int = 8) -> DataFrame:
    """Fingerprint every document and a copy whose last quarter comes from the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint and edited_fingerprint (``hash@position`` entries),
    near_edited and near_next (likeness to the edited copy and to the next document).  The next document is the one
    with the next larger doc_id, the smallest after the largest; of rows that share a doc_id the one with the smallest
    text serves as next.  Null texts count as empty, and a row without doc_id has an empty next document.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # A key that is never null keeps Spark from filtering one of the two uses of ``placed``, so both read one shuffle.
    keyed = texts.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("key"), "text")
    placed = keyed.join(neighbours(texts).withColumnRenamed("doc_id", "key"), "key", "left")
    heads = (
        placed.select(
            F.coalesce("previous_id", F.lit(NO_ID)).alias("head_of"),
            F.when(
                F.col("previous_id").isNotNull(),
                F.struct(
                    F.expr("substring(text, 1, CAST(previous_chars DIV 4 AS INT))").alias("head"),
                    hashes_in(fingerprint(F.col("text"), gram, window)).alias("hashes"),
                ),
            ).alias("next"),
        )
        .groupBy("head_of")
        .agg(F.min("next").alias("next"))
    )
    chars = F.char_length("text")
    kept = F.expr("substring(text, 1, char_length(text) - CAST(char_length(text) DIV 4 AS INT))")
    paired = placed.join(heads, placed.key == heads.head_of, "left").select(
        F.when(F.col("key") != NO_ID, F.col("key")).alias("doc_id"),
        "text",
        F.concat(kept, F.coalesce(F.expr("substring(next.head, 1, CAST(char_length(text) DIV 4 AS INT))"), F.lit(""))).alias("edited"),
        F.coalesce("next.hashes", F.array().cast("array<bigint>")).alias("next_hashes"),
    )
    printed = paired.select(
        "doc_id",
        chars.cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("text"), gram, window).alias("own"),
        fingerprint(F.col("edited"), gram, window).alias("other"),
        "next_hashes",
    )
    return printed.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("other")).alias("edited_fingerprint"),
        likeness(hashes_in(F.col("own")), hashes_in(F.col("other"))).alias("near_edited"),
        likeness(hashes_in(F.col("own")), F.col("next_hashes")).alias("near_next"),
    )
