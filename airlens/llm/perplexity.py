"""A quality classifier: perplexity under an interpolated modified Kneser-Ney model of trusted text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.llm.repeated_passages import chunk_bounds
from airlens.llm.texts import hash_words, raw_texts, slices, types_of, written
from airlens.session import checkpoint_root, ship_package

#: Characters (UTF-16 units) of an n-gram, and bits of one; together they fill a long.
ORDER, BITS = 4, 16
#: Bytes of text in one chunk of documents, and those whose n-grams are counted at once; sorting them takes many times as much memory.
CHUNK_BYTES, COUNTED_BYTES = 16 << 20, 1 << 20


def gram_codes(text: str | None) -> np.ndarray:
    """One code per character: itself and the three before it, as they are; a text begins after line breaks."""
    units = np.frombuffer(("\n" * (ORDER - 1) + (text or "")).encode("utf-16-le", "surrogatepass"), np.uint16).astype(np.int64)
    return units[:-3] << 48 | units[1:-2] << 32 | units[2:-1] << 16 | units[3:]


def _pack(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _unpack(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """The documents of a chunk, about ``COUNTED_BYTES`` of text at a time."""
    for packed in table.column("packed"):
        for batch in pa.ipc.open_stream(packed.as_buffer()):
            yield from slices(batch, limit=COUNTED_BYTES)


def _added(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams in order, and the sums of their counts."""
    found, place = np.unique(np.concatenate([*grams, np.zeros(0, np.int64)]), return_inverse=True)
    return found, np.bincount(place, np.concatenate([*counts, np.zeros(0)]), len(found)).astype(np.int64)


def in_chunks(docs: DataFrame, cuts: np.ndarray) -> DataFrame:
    """Deal documents into chunks by ranges of doc_id, compressed: chunk, packed.  Rows without id are dealt by their text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ids = part.column("doc_id")
                chunks = np.searchsorted(cuts, ids.fill_null(0).to_numpy(zero_copy_only=False), "right")
                unnamed = np.flatnonzero(ids.is_null().to_numpy(zero_copy_only=False))
                if len(unnamed):
                    chunks[unnamed] = hash_words(raw_texts(part.take(pa.array(unnamed)))) % np.uint64(len(cuts) + 1)
                full = np.unique(chunks)
                packed = [_pack(part if len(full) == 1 else part.filter(pa.array(chunks == chunk))) for chunk in full]
                yield pa.record_batch([pa.array(full, pa.int32()), pa.array(packed, pa.binary())], names=["chunk", "packed"])

    return docs.mapInArrow(run, "chunk int, packed binary")


def ids_in_chunks(ids: DataFrame, cuts: np.ndarray) -> DataFrame:
    """Deal a column ``taught_id`` like the documents: chunk, taught_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = np.searchsorted(cuts, batch.column("taught_id").to_numpy(zero_copy_only=False), "right")
            yield pa.record_batch([pa.array(chunks, pa.int32()), batch.column("taught_id")], names=["chunk", "taught_id"])

    return ids.select("taught_id").mapInArrow(run, "chunk int, taught_id long")


def chunk_grams(chunks: DataFrame, taught: DataFrame) -> DataFrame:
    """Distinct n-grams of each chunk, and how often the documents listed in ``taught`` (chunk, taught_id) have them: chunk, gram, n."""

    def count(table: pa.Table, taught: pa.Table) -> pa.Table:
        ids, grams, counts = taught.column("taught_id").to_numpy(), [], []
        for part in _unpack(table):
            codes = [gram_codes(text) for text in part.column("text").to_pylist()]
            named = part.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            learned = named & np.isin(part.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False), ids)
            found = _added(codes, [np.repeat(learned, [len(c) for c in codes]).astype(float)])
            grams.append(found[0])
            counts.append(found[1])
        gram, n = _added(grams, counts)
        chunk = (table if table.num_rows else taught).column("chunk")[0].as_py()
        return pa.table({"chunk": pa.array(np.full(len(gram), chunk), pa.int32()), "gram": gram, "n": n})

    return chunks.groupBy("chunk").cogroup(taught.groupBy("chunk")).applyInArrow(count, "chunk int, gram long, n long")


def smoothed(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Join the counts of one order with those of their contexts: (gram, share) and (context, rest).

    ``share`` is the n-gram's discounted part of its context, ``rest`` what the context leaves to the next lower order.
    The three discounts come from the numbers of n-grams seen once to four times.
    """
    times = counts.agg(*(F.count(F.when(F.col("n") == i, 1)).cast("double").alias(f"n{i}") for i in (1, 2, 3, 4)))
    ratio = "n1 / greatest(n1 + 2 * n2, 1)"
    discounts = times.selectExpr(
        *(f"greatest(least({i} - {i + 1} * {ratio} * n{i + 1} / greatest(n{i}, 1), {i} - 0.1), 0.1 * {i}) AS d{i}" for i in (1, 2, 3))
    )
    cut = counts.crossJoin(F.broadcast(discounts)).withColumn("cut", F.expr("CASE n WHEN 1 THEN d1 WHEN 2 THEN d2 ELSE d3 END"))
    cut = cut.withColumn("context", F.shiftrightunsigned("gram", BITS))
    contexts = cut.groupBy("context").agg(F.sum("n").alias("total"), F.sum("cut").alias("freed"))
    return cut.join(contexts, "context").selectExpr("gram", "(n - cut) / total AS share"), contexts.selectExpr("context", "freed / total AS rest")


def gram_costs(grams: DataFrame) -> DataFrame:
    """Bits that each n-gram costs under a model of those with n > 0: gram, cost.

    Lower orders count the different characters before an n-gram instead of its occurrences.  The chances of each order
    are joined to the n-grams that end alike, from single characters up.
    """
    orders = [(grams.select("gram"), grams.where("n > 0"))]
    for order in range(ORDER - 1, 0, -1):
        asked, counts = orders[-1]
        end = F.col("gram").bitwiseAND(F.lit((1 << BITS * order) - 1)).alias("gram")
        orders.append((asked.select(end).distinct(), counts.groupBy(end).agg(F.count("*").alias("n"))))
    lower = None
    for order, (asked, counts) in enumerate(reversed(orders), 1):
        shares, rests = smoothed(counts)
        asked = asked.withColumn("context", F.shiftrightunsigned("gram", BITS)).join(shares, "gram", "left").join(rests, "context", "left")
        if lower is None:
            asked = asked.withColumn("lower", F.lit(1 / (1 << BITS)))
        else:
            asked = asked.withColumn("end", F.col("gram").bitwiseAND(F.lit((1 << BITS * (order - 1)) - 1))).join(lower, "end")
        lower = asked.selectExpr("gram AS end", "coalesce(share, 0) + coalesce(rest, 1) * lower AS lower").checkpoint()
    return lower.selectExpr("end AS gram", "CAST(-log2(lower) AS float) AS cost")


def bits_per_text(chunks: DataFrame, costs: DataFrame, types: str, carry: Sequence[str] = ()) -> DataFrame:
    """Length in characters and bits of each whole text, from the costs of its chunk's n-grams (chunk, gram, cost).

    Returns doc_id, lang, n_units, bits and the columns ``carry``, whose types are ``types``.
    """
    names = ["doc_id", "lang", "n_units", "bits", *carry]

    def add(table: pa.Table, costs: pa.Table) -> pa.Table:
        costs = costs.sort_by("gram")
        grams, cost, done = costs.column("gram").to_numpy(), costs.column("cost").to_numpy(), []
        for part in _unpack(table):
            codes = [gram_codes(text) for text in part.column("text").to_pylist()]
            bits = [float(cost[np.searchsorted(grams, c)].sum(dtype=np.float64)) if len(c) else 0.0 for c in codes]
            columns = [part.column("doc_id"), part.column("lang"), pa.array([len(c) for c in codes], pa.int64()), pa.array(bits, pa.float64())]
            done.append(pa.record_batch([*columns, *map(part.column, carry)], names=names))
        return pa.Table.from_batches(done)

    return chunks.groupBy("chunk").cogroup(costs.groupBy("chunk")).applyInArrow(add, "doc_id long, lang string, n_units long, bits double" + types)


def classify_quality(
    docs: DataFrame, trusted: DataFrame, quantile: float = 0.995, prior_units: int = 200, calibration: int = 8, fewest: int = 30, carry: Sequence[str] = ()
) -> DataFrame:
    """Keep documents whose perplexity per character is usual for trusted text of their language.

    ``trusted`` lists the doc_ids of trusted documents.  One in ``calibration`` of them (by hash) stays out of the model
    and sets the limit: the given quantile of its perplexity within the language.  Languages with fewer than ``fewest``
    such documents share the limit of all, in proportion to what is usual for the language.  Short texts vary more, so each text counts as longer by ``prior_units``
    characters of the usual cost.

    Returns doc_id, lang, n_units, perplexity, most (the limit, null without any trusted document) and kept.  Null and
    blank texts have no characters to judge and are not kept.  Null lang is a language of its own; repeated rows give
    repeated results; of the other columns, those in ``carry`` follow.
    """
    checkpoint_root(docs.sparkSession)
    ship_package(docs.sparkSession)
    trusted = trusted.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("taught_id")).distinct()
    chosen = trusted.withColumn("judge", F.pmod(F.xxhash64("taught_id"), F.lit(calibration)) == 0)
    cuts, _ = chunk_bounds(docs, CHUNK_BYTES)
    chunks = in_chunks(docs.select(*dict.fromkeys(["doc_id", "lang", "text", *carry])), cuts)
    grams = written(chunk_grams(chunks, ids_in_chunks(chosen.where("NOT judge"), cuts)))
    costs = gram_costs(grams.groupBy("gram").agg(F.sum("n").alias("n")).checkpoint())
    scored = written(bits_per_text(chunks, grams.select("chunk", "gram").join(costs, "gram"), types_of(docs, carry), carry))
    judges = scored.select("doc_id", "lang", "n_units", "bits").where("n_units > 0").join(chosen.where("judge"), F.col("doc_id") == F.col("taught_id"))
    usual = judges.agg((F.sum("bits") / F.sum("n_units")).alias("usual"))
    spread = F.expr(f"pow(2, (bits + {prior_units} * coalesce(usual, bits / greatest(n_units, 1))) / (n_units + {prior_units}))")
    limit = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10000))
    measured = judges.crossJoin(F.broadcast(usual)).withColumn("perplexity", spread)
    by_language = measured.groupBy(F.col("lang").alias("limit_lang")).agg(
        F.when(F.count("*") >= fewest, limit).alias("own_limit"), F.expr("pow(2, sum(bits) / sum(n_units))").alias("own_usual")
    )
    compared = measured.join(by_language, F.col("lang").eqNullSafe(F.col("limit_lang"))).withColumn("ratio", F.col("perplexity") / F.col("own_usual"))
    limits = compared.agg(limit.alias("common_limit"), F.percentile_approx("ratio", F.lit(quantile), F.lit(10000)).alias("common_ratio"))
    return (
        scored.crossJoin(F.broadcast(usual))
        .crossJoin(F.broadcast(limits))
        .withColumn("perplexity", spread)
        .join(by_language, F.col("lang").eqNullSafe(F.col("limit_lang")), "left")
        .withColumn("most", F.coalesce("own_limit", F.col("common_ratio") * F.col("own_usual"), "common_limit"))
        .select("doc_id", "lang", "n_units", "perplexity", "most", F.expr("n_units > 0 AND (most IS NULL OR perplexity <= most)").alias("kept"), *carry)
    )
