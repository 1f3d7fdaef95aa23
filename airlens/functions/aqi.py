"""VN_AQI rules: breakpoint scales, sub-index interpolation and categories.

The rules are data.  Each scale lists its concentration breakpoints (µg/m³)
against the index points; adjacent pairs bound one half-open segment
``bp_low <= c < bp_high``.  Above the last breakpoint the last segment still
applies (open above), except for ``o3_8h`` whose last breakpoint (400) closes
the scale.  The sub-index is the linear interpolation on the segment, rounded
half away from zero and clamped to 0..500; null, negative or unmatched input
gives NULL.

The expressions are built from these lists as a CASE over segment bounds plus
constant arrays, so a lookup costs no join or shuffle and stays inside
whole-stage code generation.  Callers may
pass their own tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Index points shared by all scales.
INDEX_POINTS = (0, 50, 100, 150, 200, 300, 400, 500)

# Concentration breakpoints per scale, aligned with INDEX_POINTS (µg/m³).
BREAKPOINTS: dict[str, tuple[float, ...]] = {
    "pm25": (0, 25, 50, 80, 150, 250, 350, 500),
    "pm10": (0, 50, 150, 250, 350, 420, 500, 600),
    "no2": (0, 100, 200, 700, 1200, 2350, 3100, 3850),
    "o3_1h": (0, 160, 200, 300, 400, 800, 1000, 1200),
    "o3_8h": (0, 100, 120, 170, 210, 400),
}

# Scales whose last segment does not extend above the last breakpoint.
CLOSED_SCALES = frozenset({"o3_8h"})

# Index categories, bounds inclusive: lowest and highest index, English and Vietnamese label, display colour, and the
# advice of decision 1459/QD-TCMT (in Vietnamese without accents) for everyone and for sensitive groups.
CATEGORIES: tuple[tuple[int, int, str, str, str, str, str], ...] = (
    (
        0, 50, "Good", "Tot", "#00E400",
        "Tu do thuc hien cac hoat dong ngoai troi.",
        "Tu do thuc hien cac hoat dong ngoai troi.",
    ),
    (
        51, 100, "Moderate", "Trung binh", "#FFFF00",
        "Tu do thuc hien cac hoat dong ngoai troi.",
        "Theo doi trieu chung ho hoac kho tho, van co the hoat dong ben ngoai.",
    ),
    (
        101, 150, "Unhealthy for sensitive groups", "Kem", "#FF7E00",
        "Nguoi co trieu chung dau mat, ho, dau hong nen giam hoat dong ngoai troi.",
        "Giam hoat dong manh va thoi gian o ngoai troi.",
    ),
    (
        151, 200, "Unhealthy", "Xau", "#FF0000",
        "Giam hoat dong manh ngoai troi, nghi ngoi nhieu hon trong nha.",
        "Nen o trong nha; neu ra ngoai hay deo khau trang dat tieu chuan.",
    ),
    (
        201, 300, "Very unhealthy", "Rat xau", "#8F3F97",
        "Han che toi da hoat dong ngoai troi, chuyen vao trong nha.",
        "Nen o trong nha va giam hoat dong manh.",
    ),
    (
        301, 500, "Hazardous", "Nguy hai", "#7E0023",
        "O trong nha, dong cua ra vao va cua so.",
        "O trong nha, dong cua ra vao va cua so.",
    ),
)
ADVICE_COLUMNS = ("category_en", "category_vi", "colour_hex", "advice_general_vi", "advice_sensitive_vi")

# Pollutant order used to break ties for the dominant pollutant.
POLLUTANT_ORDER = ("pm25", "pm10", "no2", "o3")


def segments(scale: str, breakpoints: dict | None = None):
    """(bp_low, bp_high, aqi_low, aqi_high, is_top) rows of one scale."""
    bps = (breakpoints or BREAKPOINTS)[scale]
    closed = scale in CLOSED_SCALES
    rows = []
    for i in range(len(bps) - 1):
        top = (i == len(bps) - 2) and not closed
        rows.append((float(bps[i]), float(bps[i + 1]), INDEX_POINTS[i], INDEX_POINTS[i + 1], top))
    return rows


def sub_index(concentration: Column, scale: str, breakpoints: dict | None = None) -> Column:
    """Integer sub-index of ``concentration`` on ``scale`` (NULL when out of scale).

    A short CASE picks the segment number; the segment's bounds come from
    constant arrays, so the interpolation is written once per call and the
    generated code stays small.
    """
    segs = segments(scale, breakpoints)
    seg = None
    for i, (_, bp_high, _, _, top) in enumerate(segs):
        cond = F.lit(True) if top else concentration < F.lit(bp_high)
        seg = F.when(cond, F.lit(i)) if seg is None else seg.when(cond, F.lit(i))
    seg = F.when(concentration >= F.lit(segs[0][0]), seg)
    bp_low = F.get(F.array(*[F.lit(s[0]) for s in segs]), seg)
    bp_high = F.get(F.array(*[F.lit(s[1]) for s in segs]), seg)
    aqi_low = F.get(F.array(*[F.lit(float(s[2])) for s in segs]), seg)
    aqi_high = F.get(F.array(*[F.lit(float(s[3])) for s in segs]), seg)
    value = (aqi_high - aqi_low) / (bp_high - bp_low) * (concentration - bp_low) + aqi_low
    # greatest/least skip NULLs, so an unmatched value must stay NULL explicitly.
    return F.when(seg.isNotNull(), F.least(F.greatest(F.round(value), F.lit(0.0)), F.lit(500.0)).cast("int"))


def sub_index_by_pollutant(concentration: Column, pollutant: Column, breakpoints: dict | None = None) -> Column:
    """Sub-index choosing the hourly scale from the pollutant name (o3 uses ``o3_1h``)."""
    scale_of = {"pm25": "pm25", "pm10": "pm10", "no2": "no2", "o3": "o3_1h"}
    expr = None
    for pollutant_name, scale in scale_of.items():
        cond = pollutant == F.lit(pollutant_name)
        value = sub_index(concentration, scale, breakpoints)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def _of_band(index: Column, values: list, categories) -> Column:
    """The value that belongs to the band of an integer index; NULL outside every band."""
    expr = None
    for (low, high, *_), value in zip(categories, values):
        cond = index.between(low, high)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def category(index: Column, categories=CATEGORIES) -> Column:
    """English category label of an integer index; NULL outside every band."""
    return _of_band(index, [row[2] for row in categories], categories)


def with_advice(df: DataFrame, index: str, categories=CATEGORIES) -> DataFrame:
    """Add what readers see beside an index, hourly or daily: labels, colour and health advice."""
    texts = {name: [row[at] for row in categories] for at, name in enumerate(ADVICE_COLUMNS, start=2)}
    return df.withColumns({name: _of_band(F.col(index), values, categories) for name, values in texts.items()})


def largest_with_name(values: dict[str, Column]) -> tuple[Column, Column]:
    """Largest non-null value and the name of the first column holding it (dict order breaks ties)."""
    top = F.greatest(*values.values())
    name = None
    for key, col in values.items():
        cond = col.isNotNull() & (col == top)
        name = F.when(cond, F.lit(key)) if name is None else name.when(cond, F.lit(key))
    return top, name


def breakpoint_table(spark: SparkSession, breakpoints: dict | None = None) -> DataFrame:
    """The breakpoint rules as a small DataFrame (one row per scale segment)."""
    rows = [
        (scale, lo, hi, alo, ahi, top)
        for scale in (breakpoints or BREAKPOINTS)
        for (lo, hi, alo, ahi, top) in segments(scale, breakpoints)
    ]
    return spark.createDataFrame(
        rows, "aqi_scale_key string, bp_low double, bp_high double, aqi_low int, aqi_high int, is_top_level boolean"
    )


def category_table(spark: SparkSession, categories=CATEGORIES) -> DataFrame:
    """The index categories as a small DataFrame, for readers that join them themselves."""
    return spark.createDataFrame(list(categories), f"aqi_low int, aqi_high int, {', '.join(f'{name} string' for name in ADVICE_COLUMNS)}")
