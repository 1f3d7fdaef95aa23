"""Whole-number vectors from columns of arrays, shared by the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


#: Components must stay below this, so that sums of products fit 64 bits.
LIMIT = 1 << 27


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and holds neither nulls nor infinite or undefined numbers."""
    numbers = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(numbers, F.lit(False))


def whole(vector: Column, scale: int) -> Column:
    """Each component x as the integer floor(scale * x)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of an Arrow column of long arrays as rows; components that a shorter one lacks are zero.

    A component of ``LIMIT`` or more stops the job with an error, since results could not be exact.
    """
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy()
    if len(values) and max(values.max(), -values.min()) >= LIMIT:
        raise ValueError(f"a scaled component reaches {LIMIT}")
    if np.all(sizes == width):
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out
