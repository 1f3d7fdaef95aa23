"""Licence notices in texts: fixed phrases, and templates found by votes of word n-grams on diagonals."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.llm.texts import hash_words, map_texts, raw_texts, rolling_hashes
from airlens.session import checkpoint_root

#: Phrases that name a licence wherever their words stand together.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Wording of common licence notices, by label.
TEMPLATES = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    "mit": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction',
    ),
    "gpl-3.0": (
        "licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "gpl-2.0": (
        "licensed under the GNU General Public License, version 2",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    "lgpl-2.1": ("licensed under the GNU Lesser General Public License, version 2.1",),
    "lgpl-3.0": ("licensed under the GNU Lesser General Public License, version 3",),
    "agpl-3.0": ("licensed under the GNU Affero General Public License, version 3",),
    "mpl-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the Mozilla Public License, version 2.0"),
    "isc": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",),
    "cc0-1.0": ("released under CC0 1.0 Universal", "dedicated to the public domain under the Creative Commons CC0 1.0 Universal"),
    "cc-by-4.0": ("Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    "cc-by-nc-4.0": ("Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "cc-by-sa-4.0": ("Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "bsd": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",),
    "public-domain": ("This is free and unencumbered software released into the public domain", "released into the public domain"),
}
#: Words that tell one licence from another, and what they stand for; numbers other than 0 do so too.
MARKS = {
    **{"apache": "apache", "mit": "mit", "affero": "affero", "lesser": "lesser"},
    **dict.fromkeys(("nc", "noncommercial", "commercial"), "nc"),
    **dict.fromkeys(("sa", "sharealike", "alike"), "sa"),
    **dict.fromkeys(("nd", "noderivatives", "derivatives", "noderivs", "derivs"), "nd"),
}
#: Words of one n-gram.
GRAM = 4
_BLANKS = bytes(code if code >= 128 or chr(code).isalnum() else 32 for code in range(256))


def scan_words(text: bytes) -> list[bytes]:
    """Lower-case words of letters and digits; ASCII characters of other kinds separate them."""
    return text.lower().translate(_BLANKS).split()


def phrase_places(words: list[bytes], phrase: bytes) -> list[int]:
    """Positions of words at which a phrase begins."""
    line, places = b" %b " % b" ".join(words), []
    at, counted, place = line.find(b" %b " % phrase), 0, 0
    while at >= 0:
        place += line.count(b" ", counted, at)
        places.append(place)
        counted, at = at, line.find(b" %b " % phrase, at + 1)
    return places


def stretches(words: list[bytes], places: list[int], reach: int) -> list[dict]:
    """The words within ``reach`` of the places (ascending), each word once: runs of words with their first position."""
    runs: list[list[int]] = []
    for at in places:
        begin, end = max(0, at - reach), min(len(words), at + reach)
        if runs and begin <= runs[-1][1]:
            runs[-1][1] = end
        else:
            runs.append([begin, end])
    return [{"from": begin, "words": [word.decode() for word in words[begin:end]]} for begin, end in runs]


def template_grams(spark: SparkSession, wordings: list[list[str]]) -> DataFrame:
    """Every n-gram position of the templates: hash, template, template_at.

    As large as the templates' wording, so it may be broadcast.
    """
    rows = [
        (value, number, at)
        for number, words in enumerate(wordings)
        for at, value in enumerate(rolling_hashes(hash_words([word.encode() for word in words]), GRAM).astype(np.int64).tolist())
    ]
    return spark.createDataFrame(rows, "hash long, template int, template_at int")


def align(words: list[str], template: list[str], gap: int) -> tuple[int, int, int]:
    """The place at which a template's words stand best in the given order: matched words, begin and end.

    At most ``gap`` other words may stand between two matched ones.  Two other words weigh as much as a matched one.
    """
    places: dict[str, list[int]] = {}
    for at, word in enumerate(template):
        places.setdefault(word, []).append(at)
    chains: list[list[tuple[int, int, int, int]]] = []
    best = (0, 0, 0, 0)
    for at, word in enumerate(words):
        own = []
        for place in places.get(word, ()):
            worth, matched, begin = 2, 1, -at
            for back, row in enumerate(reversed(chains[-gap - 1 :])):
                for before, *chain in row:
                    if before < place:
                        worth, matched, begin = max((worth, matched, begin), (chain[0] + 2 - back, chain[1] + 1, chain[2]))
            own.append((place, worth, matched, begin))
            best = max(best, (worth, matched, begin, at + 1))
        chains.append(own)
    return best[1], -best[2], best[3]


def same_marks(words: list[str], template: list[str]) -> bool:
    """Whether the words name the template's licence, version and conditions, and no others.

    Numbers matter only if the template has some.
    """
    numbered = any(word.isdecimal() for word in template)
    found, wanted = ([MARKS.get(word, word) for word in part if word in MARKS or (numbered and word.isdecimal() and word != "0")] for part in (words, template))
    return found == wanted


def best_apart(spans: list[dict]) -> list[dict]:
    """The spans with the most matched words, without those that overlap a better one; in order of their begin."""
    begins, kept = [], []
    for span in sorted(spans, key=lambda s: (-s["matched"], s["end"] - s["begin"], -s["share"], s["begin"], s["label"])):
        at = bisect(begins, span["begin"])
        if (at == 0 or kept[at - 1]["end"] <= span["begin"]) and (at == len(kept) or kept[at]["begin"] >= span["end"]):
            begins.insert(at, span["begin"])
            kept.insert(at, span)
    return kept


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, tuple[str, ...]] = TEMPLATES, drift: int = 3, least: float = 0.8) -> DataFrame:
    """Find licence notices in whole texts.

    Fixed phrases are looked up word by word.  For the templates, hashes of all runs of four words are joined to the
    templates' positions.  Each match votes for its diagonal, the distance between the two positions.  Diagonals at most
    ``drift`` words apart merge, so a few words may be added or missing.  Around a merged diagonal the whole template is
    aligned with the text.  It counts if at least the share ``least`` of its words stand there in order, with few others
    in between, and if version and conditions are the template's.  Where notices overlap, the best one counts.

    Returns doc_id, n_words, n_base (places of phrases), first_word and last_word (the first and last of them, null
    without any), base_labels and labels (sorted arrays; labels also has the templates'), spans (label, begin, end,
    share of each notice) and score (the best share, 1 with a phrase, else 0).  Null and empty texts have no words.  One
    row per input row; other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    named = [(label, [word.decode() for word in scan_words(wording.encode())]) for label, own in templates.items() for wording in own]
    grams = template_grams(spark, [words for _, words in named])
    known = np.array(sorted({row.hash for row in grams.select("hash").collect()}), np.int64).astype(np.uint64)
    likely = np.zeros(1 << 16, bool)
    likely[known & np.uint64(0xFFFF)] = True

    def added(size: int) -> int:
        """Other words that may stand within a notice of so many words."""
        return max(drift, int((1 - least) * size))

    longest = max((len(words) for _, words in named), default=0)
    reach = longest + added(longest)

    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text in raw_texts(batch):
            words = scan_words(text)
            hashes = rolling_hashes(hash_words(words), GRAM)
            near = np.flatnonzero(likely[hashes & np.uint64(0xFFFF)])
            near = near[np.isin(hashes[near], known)]
            places = near.tolist()
            hits = [{"hash": value, "at": at} for at, value in zip(places, hashes[near].astype(np.int64).tolist(), strict=True)]
            around = stretches(words, places, reach)
            found = {phrase: phrase_places(words, phrase.encode()) for phrase in phrases}
            places = [at for own in found.values() for at in own]
            labels = sorted({phrases[phrase] for phrase, own in found.items() if own})
            rows.append((len(words), len(places), min(places, default=None), max(places, default=None), labels, hits, around))
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), types, strict=True)]
        return pa.record_batch([batch.column("doc_id"), *columns], names=["doc_id", *counted, "hits", "around"])

    counted = ("n_words", "n_base", "first_word", "last_word", "base_labels")
    hit, run = pa.struct([("hash", pa.int64()), ("at", pa.int32())]), pa.struct([("from", pa.int32()), ("words", pa.list_(pa.string()))])
    types = [pa.int64()] * 4 + [pa.list_(pa.string()), pa.list_(hit), pa.list_(run)]
    counts = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels array<string>"
    schema = f"{counts}, hits array<struct<hash:long,at:int>>, around array<struct<from:int,words:array<string>>>"
    scanned = map_texts(docs.select("doc_id", "text"), read, schema).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    votes = (
        scanned.select("row", F.explode("hits").alias("hit"))
        .join(F.broadcast(grams), F.col("hit.hash") == F.col("hash"))
        .select("row", "template", (F.col("hit.at") - F.col("template_at")).alias("diagonal"))
        .distinct()
    )
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > drift, F.lit(True)).cast("int")
    bands = (
        votes.withColumn("apart", apart)
        .withColumn("band", F.sum("apart").over(order))
        .groupBy("row", "template", "band")
        .agg(F.min("diagonal").alias("low"), F.max("diagonal").alias("high"))
        .groupBy(F.col("row").alias("found_in"))
        .agg(F.collect_list(F.struct("template", "low", "high")).alias("bands"))
    )

    def notices(bands: list[dict], around: list[dict]) -> list[dict]:
        """The notices of one text: templates that stand whole enough on their merged diagonals."""
        found, begins = {}, [run["from"] for run in around]
        for band in bands:
            label, template = named[band["template"]]
            most, low = added(len(template)), band["low"]
            run = around[bisect(begins, max(0, low - most)) - 1]
            start = max(0, low - most - run["from"])
            words = run["words"][start : max(0, band["high"] + len(template) + most - run["from"])]
            matched, begin, end = align(words, template, drift)
            if end - begin - matched <= most and matched >= least * len(template) and same_marks(words[begin:end], template):
                at = run["from"] + start
                span = {"label": label, "begin": at + begin, "end": at + end, "share": matched / len(template), "matched": matched}
                found[tuple(span.values())] = span
        return best_apart(list(found.values()))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("label", pa.string()), ("begin", pa.int32()), ("end", pa.int32()), ("share", pa.float64())]))
        for batch in batches:
            bands, around = batch.column("bands"), batch.column("around")
            spans = [notices(bands[i].as_py(), around[i].as_py()) if bands[i].is_valid else [] for i in range(len(bands))]
            yield pa.record_batch([*(batch.column(name) for name in ("doc_id", *counted)), pa.array(spans, kind)], names=["doc_id", *counted, "spans"])

    judged = (
        scanned.join(bands, scanned.row == bands.found_in, "left")
        .select("doc_id", *counted, "bands", F.when(F.col("bands").isNotNull(), F.col("around")).alias("around"))
        .mapInArrow(verify, f"{counts}, spans array<struct<label:string,begin:int,end:int,share:double>>")
    )
    return judged.select(
        "doc_id",
        *counted,
        F.array_sort(F.array_union("base_labels", "spans.label")).alias("labels"),
        "spans",
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.share"), F.lit(0.0))).alias("score"),
    )
