"""Removing passages that an earlier document already has, by Rabin-Karp hashes of every window of words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.llm.texts import hash_words, raw_texts, rolling_hashes, types_of
from airlens.session import ship_package

#: Bytes of text in one chunk of neighbouring documents, and windows counted in one shard, on average.
CHUNK_BYTES, SHARD_WINDOWS = 12 << 20, 3_000_000


def _pack(hashes: np.ndarray) -> bytes:
    """Sorted hashes as differences, each in as few bytes as the largest one needs."""
    steps = np.diff(hashes, prepend=np.uint64(0))
    width = max(1, (int(steps.max()).bit_length() + 7) // 8)
    return bytes([width]) + steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    width = packed[0]
    steps = np.zeros(((len(packed) - 1) // width, 8), np.uint8)
    steps[:, :width] = np.frombuffer(packed, np.uint8, offset=1).reshape(-1, width)
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64)


class _Chunk:
    """All windows of the documents of one chunk, and which of them repeat within it."""

    def __init__(self, ids: np.ndarray, texts: list[bytes], width: int):
        self.texts, self.lengths, hashed = texts, [], []
        for text in texts:  # words take several times the memory of their text, so only one text's stand at a time
            words = text.split()
            self.lengths.append(len(words))
            hashed.append(rolling_hashes(hash_words(words), width) if len(words) >= width else np.zeros(0, np.uint64))
        self.counts = [len(h) for h in hashed]
        owner = np.repeat(ids, self.counts)
        hashes = np.concatenate([*hashed, np.zeros(0, np.uint64)])
        del hashed
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        first = np.ones(len(hashes), bool)
        first[1:] = hashes[1:] != hashes[:-1]
        self.distinct = hashes[first]
        group = np.cumsum(first) - 1
        owner = owner[order]
        earliest = np.minimum.reduceat(owner, np.flatnonzero(first)) if len(owner) else owner
        self.place = np.empty(len(order), np.int64)
        self.place[order] = group
        self.repeated = np.empty(len(order), bool)
        self.repeated[order] = owner > earliest[group] if len(owner) else False


def chunk_bounds(docs: DataFrame, chunk_bytes: int) -> tuple[np.ndarray, int]:
    """Doc_ids at which chunks of about ``chunk_bytes`` begin, and the bytes of all texts."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(1, -(-total // chunk_bytes))
    cuts = docs.where("doc_id IS NOT NULL").approxQuantile("doc_id", [i / chunks for i in range(1, chunks)], 0.1 / chunks) if chunks > 1 else []
    return np.unique(np.array(cuts, np.int64)), total


def without_repeats(docs: DataFrame, width: int = 13, chunk_bytes: int = CHUNK_BYTES, carry: Sequence[str] = ()) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that also starts in a document with a smaller doc_id.

    Returns doc_id, n_words, n_removed, removed (maximal intervals of word positions, end excluded) and kept (the words
    left, joined by one blank).  All windows are judged on the input.  Null and blank texts have no words; texts
    shorter than a window stay whole.  Rows with equal doc_id don't remove each other's words, and a row without doc_id
    counts as later than all others.  Of the input's
    columns, those in ``carry`` follow.

    Documents are dealt into chunks by ranges of doc_id, so a window's earlier copies lie in its own chunk or in a
    chunk before it.  Chunks send each distinct hash once, in order and without ids, to the shard that counts its part
    of the hash range: a passage in a third of all documents arrives there once per chunk.  Shards answer with one bit
    per hash.  Two different windows share a 64-bit hash with negligible probability.
    """
    ship_package(docs.sparkSession)
    cuts, total = chunk_bounds(docs, chunk_bytes)
    shards = max(1, -(-total // (6 * SHARD_WINDOWS)))
    edges = [min((i << 64) // shards, (1 << 64) - 1) for i in range(1, shards)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
            yield pa.record_batch([pa.array(np.searchsorted(cuts, ids, "right"), pa.int32()), *batch.columns], names=["chunk", *batch.schema.names])

    def chunk_of(table: pa.Table) -> _Chunk:
        ids = table.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
        return _Chunk(ids, raw_texts(table), width)

    def send(table: pa.Table) -> pa.Table:
        chunk = chunk_of(table)
        at = [0, *np.searchsorted(chunk.distinct, np.array(edges, np.uint64)).tolist(), len(chunk.distinct)]
        full = [i for i in range(shards) if at[i] < at[i + 1]]
        number = table.column("chunk")[0].as_py()
        return pa.table(
            {
                "shard": pa.array(full, pa.int32()),
                "chunk": pa.array([number] * len(full), pa.int32()),
                "hashes": pa.array([_pack(chunk.distinct[at[i] : at[i + 1]]) for i in full], pa.binary()),
            }
        )

    def judge(table: pa.Table) -> pa.Table:
        """Mark the hashes that a chunk before has."""
        table = table.sort_by("chunk")
        parts = [_unpack(packed) for packed in table.column("hashes").to_pylist()]
        hashes = np.concatenate(parts)
        order = np.argsort(hashes, kind="stable")
        later = np.zeros(len(hashes), bool)
        later[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
        cut = np.cumsum([len(part) for part in parts])[:-1]
        marks = [np.packbits(part).tobytes() for part in np.split(later, cut)]
        return pa.table(
            {
                "chunk": table.column("chunk"),
                "shard": table.column("shard"),
                "n": pa.array([len(part) for part in parts], pa.int32()),
                "marks": pa.array(marks, pa.binary()),
            }
        )

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = chunk_of(table)
        answers = answers.sort_by("shard")
        marks = [np.unpackbits(np.frombuffer(m, np.uint8), count=n) for m, n in zip(answers.column("marks").to_pylist(), answers.column("n").to_pylist(), strict=True)]
        earlier = np.concatenate([*marks, np.zeros(0, np.uint8)]).astype(bool)
        repeated = chunk.repeated | earlier[chunk.place] if len(chunk.place) else chunk.repeated
        intervals, kept, lost, at = [], [], [], 0
        for text, count in zip(chunk.texts, chunk.counts, strict=True):
            words = text.split()
            starts = np.flatnonzero(repeated[at : at + count])
            at += count
            gaps = np.flatnonzero(np.diff(starts) > width)
            begins = starts[np.concatenate([[0], gaps + 1])].tolist() if len(starts) else []
            ends = (starts[np.concatenate([gaps, [-1]])] + width).tolist() if len(starts) else []
            left, done = [], 0
            for begin, end in zip(begins, ends, strict=True):
                left += words[done:begin]
                done = end
            left += words[done:]
            intervals.append([{"start": a, "end": b} for a, b in zip(begins, ends, strict=True)])
            kept.append(b" ".join(left))
            lost.append(len(words) - len(left))
        return pa.table(
            {
                "doc_id": table.column("doc_id"),
                "n_words": pa.array(chunk.lengths, pa.int64()),
                "n_removed": pa.array(lost, pa.int64()),
                "removed": pa.array(intervals, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                "kept": pa.array(kept, pa.binary()).cast(pa.string()),
                **{name: table.column(name) for name in carry},
            }
        )

    others = [name for name in carry if name != "text"]
    dealt = docs.select("doc_id", "text", *others).mapInArrow(deal, "chunk int, doc_id long, text string" + types_of(docs, others))
    sent = dealt.groupBy("chunk").applyInArrow(send, "shard int, chunk int, hashes binary")
    answers = sent.groupBy("shard").applyInArrow(judge, "chunk int, shard int, n int, marks binary")
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, removed array<struct<start:int,end:int>>, kept string" + types_of(docs, carry)
    )
