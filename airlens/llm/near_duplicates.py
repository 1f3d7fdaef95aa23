"""Near-duplicate documents by SimHash fingerprints, compared at the anchors of a covering code."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.llm.components import connected_components
from airlens.llm.texts import map_texts, raw_texts, types_of
from airlens.session import checkpoint_root, ship_package

#: The binary Golay code: 23 bits, and every word lies within 3 bits of exactly one codeword.
CODE_BITS, CODE_RADIUS = 23, 3
#: Its generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
#: Shingles whose bits are counted at once.
BLOCK = 1 << 17


def simhash(text: bytes, shingle: int) -> bytes:
    """The 64-bit SimHash of a text's word shingles, repeats included; a text without words gives zeros."""
    words = text.lower().split()
    if not words:
        return bytes(8)
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    width = min(shingle, len(words))
    spans = len(words) - width + 1
    starts, ends = starts[:spans].tolist(), (ends[width - 1 :] - 1).tolist()
    digest, counts = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for at in range(0, spans, BLOCK):
        hashes = b"".join([digest(line[a:b], 42) for a, b in zip(starts[at : at + BLOCK], ends[at : at + BLOCK], strict=True)])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(counts * 2 > spans).tobytes()


def fingerprints(docs: DataFrame, shingle: int = 3, carry: Sequence[str] = ()) -> DataFrame:
    """One row (doc_id, fingerprint long, then the columns in ``carry``) per document, from its whole text."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes = b"".join(simhash(text, shingle) for text in raw_texts(batch))
        return pa.record_batch(
            [batch.column("doc_id"), pa.array(np.frombuffer(hashes, ">i8").astype(np.int64)), *(batch.column(name) for name in carry)],
            names=["doc_id", "fingerprint", *carry],
        )

    return map_texts(docs.select("doc_id", "text", *carry), work, "doc_id long, fingerprint long" + types_of(docs, carry))


def _syndromes(values: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator; 0 marks a codeword."""
    rest = values.astype(np.int64)
    for bit in range(CODE_BITS - 1, CODE_BITS - 13, -1):
        rest ^= ((rest >> bit) & 1) * (GENERATOR << (bit - 11))
    return rest


@cache
def _offsets(excess: int) -> list[np.ndarray]:
    """For each syndrome, the bit patterns that lead to a codeword at distance ``CODE_RADIUS + excess``.

    With excess 0, those within the covering radius: exactly one.
    """
    weights = range(CODE_RADIUS + 1) if excess == 0 else [CODE_RADIUS + excess]
    found = np.array([sum(1 << bit for bit in bits) for weight in weights for bits in combinations(range(CODE_BITS), weight)])
    syndrome = _syndromes(found)
    order = np.argsort(syndrome, kind="stable")
    return np.split(found[order], np.cumsum(np.bincount(syndrome, minlength=1 << 11))[:-1])


def _anchors(values: np.ndarray, beyond: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors whose two halves lie at most ``beyond`` bits in all outside the covering radius; (row, anchor)."""
    mask = (1 << CODE_BITS) - 1
    first, second = values & mask, (values >> CODE_BITS) & mask
    first_at, second_at = _syndromes(first), _syndromes(second)
    rows, anchors = [], []
    for i, (a, b, s, t) in enumerate(zip(first.tolist(), second.tolist(), first_at.tolist(), second_at.tolist(), strict=True)):
        for x in range(beyond + 1):
            for y in range(beyond + 1 - x):
                near = ((_offsets(x)[s] ^ a) << CODE_BITS)[:, None] | (_offsets(y)[t] ^ b)
                anchors.append(near.ravel())
                rows.append(np.full(near.size, i))
    return np.concatenate(rows), np.concatenate(anchors)


def at_anchors(prints: DataFrame, beyond: int) -> DataFrame:
    """Replicate each fingerprint to the anchors around it: (anchor, fingerprint).

    The anchors are pairs of Golay codewords for the lower 46 bits.  ``beyond`` 0 gives a fingerprint's home, the one
    anchor within the covering radius; 2 gives 61 anchors on average, whatever the number of documents.
    """
    ship_package(prints.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy(zero_copy_only=False)
            for at in range(0, len(values), 4096):
                part = values[at : at + 4096]
                rows, anchors = _anchors(part, beyond)
                yield pa.record_batch([pa.array(anchors), pa.array(part[rows])], names=["anchor", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(run, "anchor long, fingerprint long")


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """All pairs (a < b) of different fingerprints with at most ``max_bits`` differing bits.

    Two such fingerprints meet at the home of either: what lies within the radius of one lies within the radius plus
    ``max_bits`` of the other.  Each anchor compares its residents with its visitors.  A fingerprint has at most 2,080
    others within two bits, so pairs stay proportional to the distinct fingerprints.
    """
    # Fingerprints are small, but each grows sixtyfold: a fixed number of partitions keeps Spark from merging them into few tasks.
    spread = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    homes = at_anchors(spread, 0).withColumnRenamed("fingerprint", "b")
    visits = at_anchors(spread, max_bits).withColumnRenamed("fingerprint", "a")
    return visits.join(homes, "anchor").where(f"a < b AND bit_count(a ^ b) <= {int(max_bits)}").select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, carry: Sequence[str] = ()) -> DataFrame:
    """Group documents whose SimHash fingerprints link, directly or through others.

    Returns doc_id, fingerprint (long), component_id, the smallest doc_id of the group, and component, a fingerprint
    that names the group even if no member has a doc_id.  Equal fingerprints are one
    node of the graph, so a large group of copies costs no more than one document.  Null and blank texts have
    fingerprint 0 and form a group like any other.  A row without doc_id keeps a null doc_id and gets its group's id,
    null if no member has one.  Repeated rows are repeated in the result.  Of the other columns, those in ``carry`` follow.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, shingle, carry).checkpoint()
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = linked_fingerprints(first, max_bits)
    groups = connected_components(links)
    named = first.join(groups, first.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = named.join(smallest, "component").select("fingerprint", "component", "component_id")
    return marked.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id", "component", *carry)
