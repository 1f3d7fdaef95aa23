"""Words, word hashes and Arrow batches, shared by the text operators.

A word is a run of characters other than the space and the control characters U+0009 to U+000D;
``bytes.split()`` cuts UTF-8 text at exactly these.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.session import checkpoint_root, ship_package

#: Bytes of text that a Python worker turns into words at once.
SLICE_BYTES = 8 << 20
#: Spaces between words, for Java's regular expressions.
SPACES = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text column as an array; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += int(size)
    if start < batch.num_rows:
        yield batch.slice(start)


def written(rows: DataFrame) -> DataFrame:
    """The rows as read again from Parquet files in the shared checkpoint folder."""
    folder = f"{checkpoint_root(rows.sparkSession)}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def placed(rows: DataFrame, stored: bool = False) -> DataFrame:
    """The rows with a name of their own, ``row``: the hash of their Parquet file's path, and their place in it.

    Rows that are read from Parquet as they are (``stored``) need no copy, as every reading names them alike.  Others
    are written to the shared checkpoint folder first, so that repeated rows, also those of joins, get different names.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    if stored:
        try:
            return rows.withColumn("row", place)
        except AnalysisException:  # the rows don't come from files
            pass
    return written(rows).withColumn("row", place)


def types_of(rows: DataFrame, names: Sequence[str]) -> str:
    """The named columns as the end of a schema, each after a comma."""
    return "".join(f", {name} {rows.schema[name].dataType.simpleString()}" for name in names)


def map_texts(rows: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``work`` to bounded slices of the rows, which have a column ``text``."""
    ship_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield work(part)

    return rows.mapInArrow(run, schema)


def raw_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [text or b"" for text in batch.column(column).cast(pa.binary()).to_pylist()]


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), dtype=">u8").astype(np.uint64)


def rolling_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every window of ``width`` word hashes, modulo 2**64, with its bits mixed at the end."""
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    rolled = np.zeros(count, np.uint64)
    for at in range(width):
        rolled *= np.uint64(0x9E3779B97F4A7C15)
        rolled += words[at : at + count]
    rolled ^= rolled >> np.uint64(32)
    rolled *= np.uint64(0xD6E8FEB86659FD93)
    rolled ^= rolled >> np.uint64(32)
    return rolled
