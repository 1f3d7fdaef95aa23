"""Global positions and top-k against a brute-force numbering, across many partitions."""

import random

from pyspark.sql import functions as F

from airlens.operators.ordering import keep_keys, top_k, with_position


def test_positions_follow_the_total_order_across_partitions(spark):
    rng = random.Random(7)
    # Repeated scores and null scores so the order needs its tie-breaking key.
    rows = [(i, rng.choice([None, 1.0, 2.5, 2.5, 7.0, float(rng.randint(0, 50))])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, score double").repartition(13)
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = with_position(df, [F.col("score").desc_nulls_last(), F.col("id")]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    assert sorted((r["position"], r["id"]) for r in got) == [(i + 1, r[0]) for i, r in enumerate(expected)]


def test_every_row_is_numbered_once_when_rows_are_wide(spark):
    n = 300_000
    rows = spark.range(n, numPartitions=9).select(
        (F.col("id") * 7919 % 1000).alias("score"), "id", F.sha2(F.col("id").cast("string"), 256).alias("extra")
    )
    got = with_position(rows, [F.col("score"), F.col("id")])
    figures = got.agg(F.count("*"), F.count_distinct("id"), F.count_distinct("position"), F.min("position"), F.max("position"))
    assert tuple(figures.first()) == (n, n, n, 1, n)


def test_top_k_per_group_and_key_filters(spark):
    rows = [(g, i, float((i * 7) % 5)) for g in ("a", "b", "c") for i in range(20)]
    df = spark.createDataFrame(rows, "g string, i int, s double")
    got = top_k(df, ["g"], [F.col("s").desc(), F.col("i")], 3, "rank").collect()
    for g in ("a", "b", "c"):
        mine = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:3]
        assert sorted((r["rank"], r["i"]) for r in got if r["g"] == g) == [(k + 1, r[1]) for k, r in enumerate(mine)]
    assert keep_keys(df, "g", []).count() == 0
    assert keep_keys(df, "g", ["a"]).count() == 20
    assert keep_keys(df, "g", spark.createDataFrame([("b",), ("b",), ("z",)], "g string")).count() == 20
