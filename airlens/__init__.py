"""airlens: Spark-native air-quality and weather analytics.

The package turns raw hourly air-quality, weather and forecast tables into
Vietnam air-quality indices (VN_AQI), versioned forecast serving, outdoor
activity scores, forecast verification, alerts, place matching and data-quality
checks.  Every operator is a function from DataFrames to a DataFrame, so it runs
the same on a laptop and on a cluster; nothing reads the clock and nothing is
collected to the driver except scalar guards (for example a broadcast size check).

Layout:
    sources/    table readers with declared schemas, payload decoding, archive, sinks
    functions/  column expressions (calendars, scores, folding, distance, keys)
    operators/  DataFrame -> DataFrame building blocks, grouped by domain
    plans/      whole jobs over a data directory (refreshes, ingest, exports)
    streaming/  Structured Streaming twins of the incremental jobs
"""

__version__ = "0.1.0"
