"""Accent folding in Spark against plain-Python NFKD folding, over stored texts and generated ones."""

import os
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airlens.functions.text import fold_name

# Vietnamese letters in both cases, ASCII, digits and white space of several kinds
# (tab, newline, no-break, ideographic, narrow no-break, en quad).
ALPHABET = (
    "aăâbcdđeêghiklmnoôơpqrstuưvxyAĂÂBCDĐEÊGHIKLMNOÔƠPQRSTUƯVXY"
    "àáảãạằắẳẵặầấẩẫậèéẻẽẹềếểễệìíỉĩịòóỏõọồốổỗộờớởỡợùúủũụừứửữựỳýỷỹỵ"
    "ÀÁẢÃẠẰẮẲẴẶẦẤẨẪẬÈÉẺẼẸỀẾỂỄỆÌÍỈĨỊÒÓỎÕỌỒỐỔỖỘỜỚỞỠỢÙÚỦŨỤỪỨỬỮỰỲÝỶỸỴ"
    "0123456789 -.,'\t\n 　  "
)


EXPECTED = {
    "Thành phố Hà Nội": "thanh pho ha noi",
    "  ĐÀ\tNẴNG\u3000": "da nang",
    "Straße STRASSE ẞ": "strasse strasse ss",
    "Ｈａ　Ｎｏｉ": "ha noi",
    "ﬁn ﬀ ĳ": "fin ff ij",
    "e\u0301 İ ΑΣ ς": "e i ασ σ",
    "한": "\u1112\u1161\u11ab",
    "𝐇𝐮𝐞 ½": "Hue 1\u20442",  # styled letters are decomposed after their case is folded
}


def fold_python(text):
    text = "".join(c for c in unicodedata.normalize("NFKD", text.casefold().replace("đ", "d")) if not unicodedata.combining(c))
    return " ".join(text.split())


def test_names_fold_as_written_here(spark):
    assert _folded(spark, list(EXPECTED)) == EXPECTED


def _folded(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return {r["t"]: r["f"] for r in df.select("t", fold_name(F.col("t")).alias("f")).collect()}


def test_stored_texts_fold_like_nfkd(spark, sf001, odd_dir):
    texts = set()
    for base in (sf001, odd_dir):
        queries = spark.read.parquet(os.path.join(base, "place_queries.parquet"))
        provinces = spark.read.parquet(os.path.join(base, "provinces.parquet"))
        payloads = spark.read.parquet(os.path.join(base, "raw_payloads.parquet"))
        for df, col in ((queries, F.col("query")), (provinces, F.col("province_name")),
                        (provinces, F.col("anchor_name")), (payloads, F.col("metadata.api_request_parameters")["name"])):
            texts |= {r["t"] for r in df.select(col.alias("t")).distinct().collect() if r["t"] is not None}
    folded = _folded(spark, sorted(texts))
    assert {t: folded[t] for t in texts if folded[t] != fold_python(t)} == {}


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=50, max_size=50))
def test_generated_texts_fold_like_nfkd(spark, texts):
    folded = _folded(spark, texts)
    assert {t: folded[t] for t in texts if folded[t] != fold_python(t)} == {}
