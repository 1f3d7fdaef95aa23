"""Correct forecasts to what stations will report, from past pairs of forecasts and readings.

Stations and the model differ by place, pollutant and lead time, and a forecast says less than it seems to: high ones tend
to be followed by lower readings, low ones by higher.  Both are learned as a line between the logarithms of forecast and
reading, which a few extreme readings hardly move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.operators.forecast import _ts

#: Groups that a line is learned for, from wide to narrow; each learns from the one before it.
LEVELS = (("pollutant",), ("pollutant", "location_key"), ("pollutant", "location_key", "lead_band"))
_SUMS = ("n", "x", "y", "xx", "xy")


def _log(value: Column) -> Column:
    return F.log1p(F.greatest(value, F.lit(0.0)))


def learn_correction(pairs: DataFrame, weight: float = 100) -> DataFrame:
    """Slope and intercept for each pollutant, for each of its locations, and for each of their lead bands.

    ``pairs`` are verified forecasts.  Only sums are kept per group, so learning is one aggregation whatever the number
    of pairs.  The sums of a group are joined by those of the wider group, scaled to ``weight`` pairs: a group with few
    pairs follows the wider one, a group with many its own.  Columns: pollutant, location_key and lead_band (null in
    wider groups), pairs, slope, intercept.
    """
    x, y = _log(F.col("forecast_concentration")), _log(F.col("observed_concentration"))
    each = dict(zip(_SUMS, (F.lit(1.0), x, y, x * x, x * y)))
    narrow = pairs.groupBy(*LEVELS[-1]).agg(*(F.sum(value).alias(name) for name, value in each.items()))
    found, wider, wider_key = [], None, ()
    for key in LEVELS:
        level = narrow.groupBy(*key).agg(*(F.sum(name).alias(name) for name in _SUMS)).withColumn("pairs", F.col("n").cast("bigint"))
        if wider is not None:
            prior = wider.select(*wider_key, *(F.col(name).alias(f"wide_{name}") for name in _SUMS))
            own = {name: F.col(name) + F.col(f"wide_{name}") / F.col("wide_n") * weight for name in _SUMS}
            level = level.join(prior, list(wider_key)).select(*key, "pairs", *(value.alias(name) for name, value in own.items()))
        spread = F.col("n") * F.col("xx") - F.col("x") * F.col("x")
        slope = F.when(spread > 1e-9 * F.col("n"), (F.col("n") * F.col("xy") - F.col("x") * F.col("y")) / spread).otherwise(0.0)
        lines = level.withColumn("slope", F.least(F.greatest(slope, F.lit(0.0)), F.lit(1.0)))
        found.append(lines.withColumn("intercept", (F.col("y") - F.col("slope") * F.col("x")) / F.col("n")))
        wider, wider_key = level, key
    columns = [*LEVELS[-1], "pairs", "slope", "intercept"]
    rows = [level.select(*(F.col(name) if name in level.columns else F.lit(None).cast("string").alias(name) for name in columns)) for level in found]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def correct_forecasts(forecasts: DataFrame, correction: DataFrame) -> DataFrame:
    """Add ``corrected_concentration`` by the narrowest group that a forecast's place, pollutant and lead band fall in.

    A pollutant without earlier pairs keeps its forecast.  The result is never null or negative.
    """
    rows, choices = forecasts, []
    for at, key in reversed(list(enumerate(LEVELS))):
        empty = [F.col(name).isNotNull() if name in key else F.col(name).isNull() for name in LEVELS[-1]]
        level = correction.where(empty[0] & empty[1] & empty[2]).select(*key, F.struct("slope", "intercept").alias(f"_line{at}"))
        rows = rows.join(level, list(key), "left")
        choices.append(F.col(f"_line{at}"))
    line = F.coalesce(*choices)
    value = F.expm1(line["intercept"] + line["slope"] * _log(F.col("forecast_concentration")))
    raw = F.coalesce(F.col("forecast_concentration"), F.lit(0.0))
    corrected = F.greatest(F.coalesce(value, raw), F.lit(0.0))
    return rows.withColumn("corrected_concentration", corrected).select(*forecasts.columns, "corrected_concentration")


def before(pairs: DataFrame, split_at) -> DataFrame:
    """Pairs whose reading was there by ``split_at``."""
    return pairs.where((F.col("verification_status") == "VERIFIED") & (F.col("valid_at_utc") < _ts(split_at)))
