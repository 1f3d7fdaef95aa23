"""The text operators against brute force, exact round trips and held-out labels, odd rows included."""

import collections
import hashlib
import itertools
import math
import os
import random
import re
import struct
import tracemalloc

import pytest
import xxhash
from pyspark.sql import functions as F

from airlens.llm import (
    fingerprints, language, license_scan, line_rules, mixing, near_duplicates, perplexity, pieces, repeated_passages, toxicity,
)
from airlens.llm.components import connected_components
from airlens.llm.linear import bounded_sample

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, score string, bucket string"


def made_up_texts() -> list[str | None]:
    """Random words with shared passages, copies and odd texts, invented for these tests."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeiorstn") for _ in range(rng.randrange(2, 8))) for _ in range(400)]
    shared = " ".join(rng.choice(vocabulary) for _ in range(40))
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(1, 120))) + "." for _ in range(40)]
    texts += [f"{texts[i]}\n{shared}\n{texts[i + 1]}" for i in range(6)] + texts[:5]
    texts += [texts[7].replace(" ", "  ", 3), None, "", " \t\n", "One", "É ñ ß 日本 😀 ▁x", "same same " * 40, " ".join(rng.choice(vocabulary) for _ in range(30_000))]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i + 1, text, None if i % 9 == 0 else "en", [None, "a", "b", "a"][i % 4], 0, i, "x", "y") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def texts():
    return {3 * i + 1: text or "" for i, text in enumerate(made_up_texts())}


def test_bounded_sample_has_the_smallest_hashes(spark):
    rows = spark.range(5000).withColumnRenamed("id", "key")
    found = [row.key for row in bounded_sample(rows, "key", None, 100).collect()]
    place = {key: xxhash.xxh64_intdigest(key.to_bytes(8, "little"), 42) for key in range(5000)}
    assert found == sorted(place, key=lambda key: (place[key] + 2**63) % 2**64)[:100]
    assert bounded_sample(rows.limit(30), "key", None, 100).count() == 30 and bounded_sample(rows.limit(0), "key", None, 100).count() == 0


def test_operators_take_empty_tables_and_rows_without_ids(spark, tmp_path):
    model = toxicity.ToxicityModel(((" idiot", 1),), [3.0], -2.0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    jobs = [
        lambda d: near_duplicates.near_duplicates(d), lambda d: repeated_passages.without_repeats(d), lambda d: mixing.mix_sources(d),
        lambda d: mixing.mixed_documents(d), lambda d: fingerprints.edited_fingerprints(d), lambda d: line_rules.clean_lines(d),
        lambda d: license_scan.scan_licenses(d), lambda d: pieces.encode_texts(d, path), lambda d: toxicity.score(d, model),
        lambda d: language.identify(d, language.train(d)), lambda d: perplexity.classify_quality(d, d),
    ]
    none = spark.createDataFrame([], SCHEMA)
    odd = spark.createDataFrame([(None, "a b c", None, None, None, 1, "", ""), (None, None, None, None, None, 1, "", ""), (5, "a b c", "en", "s", 5, 1, "", "")] + [(6, "twice", "en", "s", 5, 1, "", "")] * 2, SCHEMA)
    for job in jobs:
        assert job(none).count() == 0
    for at, job in enumerate(jobs):
        rows = job(odd).count()
        assert rows == 5 or at == 3


def test_anchor_patterns_take_little_memory():
    """Every worker process keeps them, beside the texts of its batch."""
    tracemalloc.start()
    patterns = [near_duplicates._offsets.__wrapped__(excess) for excess in range(3)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [sum(map(len, found)) for found in patterns] == [1 << 11, math.comb(23, 4), math.comb(23, 5)] and peak < 16 << 20


def test_near_duplicates_match_brute_force(docs, texts):
    prints = {}
    for key, text in texts.items():
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[key] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {key: row.fingerprint % 2**64 for key, row in got.items()} == prints
    group = {key: key for key in texts}
    for _ in texts:
        group = {a: min(group[b] for b in texts if (prints[a] ^ prints[b]).bit_count() <= 2) for a in texts}
    assert {key: row.component_id for key, row in got.items()} == group


def test_fingerprints_within_two_bits_always_meet(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(63) for _ in range(60)]
    values = sorted({b ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for b in base for _ in range(4)} | set(base))
    got = near_duplicates.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 2).collect()
    wanted = {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2}
    assert sorted((r.a, r.b) for r in got) == sorted(wanted)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 40)] + [(200, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 1 for i in range(1, 40)}


@pytest.mark.parametrize("chunk_bytes", [12 << 20, 2_000])
def test_repeated_passages_match_brute_force(docs, texts, chunk_bytes):
    first = {}
    words = {key: WORD.findall(text) for key, text in texts.items()}
    for key in sorted(words):
        for i in range(len(words[key]) - 12):
            first.setdefault(tuple(words[key][i : i + 13]), key)
    removed = 0
    for row in repeated_passages.without_repeats(docs, chunk_bytes=chunk_bytes).collect():
        own = words[row.doc_id]
        gone = {i + j for i in range(len(own) - 12) if first[tuple(own[i : i + 13])] < row.doc_id for j in range(13)}
        assert row.kept == " ".join(w for i, w in enumerate(own) if i not in gone)
        assert (row.n_words, row.n_removed, sum(r.end - r.start for r in row.removed)) == (len(own), len(gone), len(gone))
        removed += len(gone)
    assert removed > 200


def test_mix_meets_its_targets(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    sources = {r.doc_id: r.source for r in docs.collect()}
    taken, targets = collections.Counter(), {}
    for row in rows:
        assert row.size == len(WORD.findall(texts[row.doc_id])) and 0 <= row.taken <= 2 * row.size
        taken[sources[row.doc_id]] += row.taken
        targets[sources[row.doc_id]] = row.target
    assert all(0 <= targets[source] - taken[source] < 1 for source in targets)
    assert abs(sum(targets.values()) - 1.5 * sum(row.size for row in rows)) < 1e-3
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == sum(taken.values())


def test_winnowing_keeps_the_rightmost_minimum(spark, docs, texts):
    rows = docs.select("doc_id", fingerprints.fingerprint(docs.text, 3, 4).alias("f")).collect()
    for row in rows:
        hashed = {e.position: e.hash for e in row.f}
        n = len(WORD.findall(texts[row.doc_id]))
        assert list(hashed) == sorted(hashed) and all(0 <= p < max(n - 2, 1) for p in hashed)
        places = [-1, *hashed, max(n - 2, 0)]
        assert n == 0 or n < 7 or all(b - a <= 4 for a, b in zip(places, places[1:]))  # every window has a choice
    same = spark.createDataFrame([("a a a a a a a a a",)], "text string")
    assert [e.position for e in same.select(fingerprints.fingerprint(same.text, 3, 4).alias("f")).first().f] == [3, 4, 5, 6]


def test_edited_texts_take_their_end_from_the_next_document(docs, texts):
    keys = sorted(texts)
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs).collect()}
    for key, after in zip(keys, keys[1:] + keys[:1]):
        quarter = len(texts[key]) // 4
        edited = texts[key][: len(texts[key]) - quarter] + texts[after][:quarter]
        assert got[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[key].near_next <= 1 and 0 <= got[key].near_edited <= 1


def test_line_rules_count_and_judge(docs, texts):
    for row in line_rules.clean_lines(docs).collect():
        words = WORD.findall(texts[row.doc_id])
        windows = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        inside = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert row.base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
    rules = line_rules.LineRules()
    assert rules.fails("Home | News | About | Contact", 7) and rules.fails("Read more about cookies. Click here.", 6)
    assert not rules.fails("A plain sentence of a text, with a comma and an end.", 11)


def test_pieces_equal_the_library_and_decode(spark, docs, texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = pieces.encode_texts(docs, path)
    for row in encoded.collect():
        assert row.exact and row.n_tokens == len(row.ids)
        assert "▁" in texts[row.doc_id] or row.ids == model.encode(texts[row.doc_id])
    assert {r.doc_id: r.text for r in pieces.decode_texts(encoded, path).collect()} == texts


def test_unigram_scores_choose_the_best_cut():
    vocabulary = pieces.Vocabulary({"a": 0, "b": 1, "ab": 2, "abc": 3, "c": 4}, [-1.0, -1.0, -1.5, -9.0, -1.0], [0] * 256, merges=False)
    assert vocabulary.cut(["ab", "abc", "abcb", "b"]) == {"ab": ["ab"], "abc": ["ab", "c"], "abcb": ["ab", "c", "b"], "b": ["b"]}


def test_license_phrases_and_notices(spark):
    texts = [
        "Words. Released under the MIT License. More words.",
        "licensed under the GNU General Public License, version 3",
        "All rights reserved, and ALL-RIGHTS reserved",
        "Licensed, as told, under the Apache License of Version 2.0 here",
        "a licence to fish under the bridge",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in license_scan.scan_licenses(rows).collect()}
    assert [got[i].labels for i in range(5)] == [["mit"], ["gpl", "gpl-3.0"], ["reserved"], ["apache-2.0"], []]
    assert (got[2].n_base, got[2].first_word, got[2].last_word) == (2, 0, 4)


def test_notices_with_a_changed_word_are_measured_whole(spark):
    rows = spark.createDataFrame([(1, "See below. Licensed under Apache License, Version 2.0. The end.")], "doc_id long, text string")
    (found,) = license_scan.scan_licenses(rows).first().spans
    assert (found.label, found.begin, found.end, found.share) == ("apache-2.0", 2, 9, 7 / 8)


def test_similar_licenses_are_told_apart(spark):
    texts = {
        "licensed under the GNU General Public License, version 2": ["gpl", "gpl-2.0"],
        "licensed under the GNU General Public License, version 1": ["gpl"],
        "licensed under the GNU Lesser General Public License, version 3": ["gpl", "lgpl-3.0"],
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": ["cc-by-nc-4.0"],
        "licensed under a Creative Commons Attribution-Share-Alike 4.0 International License": ["cc-by-sa-4.0"],
        "licensed under a Creative Commons Attribution 4.0 International License": ["cc-by-4.0"],
        "the Apache License, Version 2.0, licensed under": [],
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in license_scan.scan_licenses(rows).orderBy("doc_id").collect()] == list(texts.values())


def test_a_text_full_of_notices_is_scanned_in_proportion_to_its_length(spark):
    notice = "Part {}. Licensed under the Apache License, Version 2.0. All rights reserved. "
    rows = spark.createDataFrame([(1, "".join(notice.format("x" * (i % 7 + 1)) for i in range(20_000)))], "doc_id long, text string")
    found = license_scan.scan_licenses(rows).first()
    assert (found.n_base, len(found.spans), found.labels) == (20_000, 20_000, ["apache-2.0", "reserved"])
    words = [b"a", b"b", b"c", b"d", b"e", b"f"]
    assert license_scan.stretches(words, [0, 1, 5], 1) == [{"from": 0, "words": ["a", "b"]}, {"from": 4, "words": ["e", "f"]}]


def test_wrapped_prose_stays_and_repeated_lines_go(spark):
    line = "these are twelve plain words of a long line that goes on"
    texts = [f"{line}\n{line} further\nand ends here.", f"{line}\n\nIt ends here, after eight or nine more words.", "यह एक साधारण वाक्य है जिसमें बारह से अधिक शब्द हैं और यह समाप्त होता है।", f"Menu\n{line}.\nMenu"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cleaned = {r.doc_id: r.cleaned for r in line_rules.clean_lines(rows).collect()}
    assert cleaned == {0: texts[0], 1: texts[1].split("\n")[2], 2: texts[2], 3: f"Menu\n{line}."}


def test_texts_without_letters_have_no_language(spark):
    model = language.LanguageModel({"germanic": ["en"]})
    rows = spark.createDataFrame([(1, "½ ² 12 _"), (2, "½ a"), (3, None), (4, "字")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify(rows, model).collect()} == {1: "und", 2: "en", 3: "und", 4: "en"}


def test_fingerprints_say_where_texts_match(spark):
    shared = " ".join(f"w{i}" for i in range(12))
    rows = spark.createDataFrame([(1, f"one two {shared}"), (2, f"{shared} three")], "doc_id long, text string")
    first, second = (dict(entry.split("@") for entry in r.fingerprint.split()) for r in fingerprints.edited_fingerprints(rows).orderBy("doc_id").collect())
    assert first.keys() & second.keys() and all(int(first[h]) == int(second[h]) + 2 for h in first.keys() & second.keys())


def test_perplexity_matches_brute_force(spark, monkeypatch):
    """Characters count as they are, also capitals and letters beyond ASCII, and chunks don't matter; all texts are made up for this test."""
    rng = random.Random(5)
    texts = {i: " ".join(rng.choice(["Haus", "haus", "дом", "дым", "家", "宅", "été", "😀"]) for _ in range(rng.randrange(1, 30))) for i in range(60)} | {60: "дам", 61: "HAUS"}
    rows = spark.createDataFrame([(i, text, "x") for i, text in texts.items()], "doc_id long, text string, lang string")
    monkeypatch.setattr(perplexity, "CHUNK_BYTES", 1500)
    found = {r.doc_id: r for r in perplexity.classify_quality(rows, rows.where("doc_id < 40"), prior_units=0).collect()}
    judged = {r.doc_id for r in rows.where("doc_id < 40 AND pmod(xxhash64(doc_id), 8) = 0").collect()}

    def grams(text):
        units = struct.unpack(f"<{len(text.encode('utf-16-le')) // 2 + 3}H", ("\n\n\n" + text).encode("utf-16-le"))
        return [units[i : i + 4] for i in range(len(units) - 3)]

    orders = [collections.Counter(g for i in range(40) if i not in judged for g in grams(texts[i]))]
    for _ in range(3):
        orders.append(collections.Counter(g[1:] for g in orders[-1]))

    def chance(gram):
        if not gram:
            return 2**-16
        counts = orders[4 - len(gram)]
        times = collections.Counter(counts.values())
        ratio = times[1] / max(times[1] + 2 * times[2], 1)
        cut = [max(min(i - (i + 1) * ratio * times[i + 1] / max(times[i], 1), i - 0.1), 0.1 * i) for i in (1, 2, 3)]
        same = [n for g, n in counts.items() if g[:-1] == gram[:-1]]
        if not same:
            return chance(gram[1:])
        own = counts[gram] - cut[min(counts[gram], 3) - 1] if gram in counts else 0
        return (own + sum(cut[min(n, 3) - 1] for n in same) * chance(gram[1:])) / sum(same)

    for i, text in texts.items():
        costs = [-math.log2(chance(g)) for g in grams(text)]
        assert found[i].n_units == len(costs) and found[i].perplexity == pytest.approx(2 ** (sum(costs) / len(costs)), rel=1e-4)
    assert found[61].perplexity > 20 * found[0].perplexity and not found[61].kept and not found[60].kept


def test_held_out_labels(spark, sf001):
    """Language and quality on documents that took no part in learning."""
    docs, labels = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")
    rows = {r.doc_id: r for r in docs.join(labels, "doc_id", "left").drop("text").collect()}
    found = language.identify(docs.where("doc_id % 5 = 0"), language.train(docs.where("doc_id % 5 != 0"))).collect()
    assert sum(r.lang_pred == rows[r.doc_id].lang for r in found) > 0.97 * len(found)
    kept = [(r.kept, rows[r.doc_id].quality) for r in perplexity.classify_quality(docs, labels.where("quality = 1")).collect()]
    assert sum(k for k, q in kept if q == 1) > 0.97 * sum(q == 1 for _, q in kept)
    assert sum(k for k, q in kept if q == 0) < 0.6 * sum(q == 0 for _, q in kept)


def test_held_out_toxicity(spark, sf01):
    """The larger tables hold over a hundred toxic documents outside the part that is learned from."""
    docs, labels = spark.read.parquet(f"{sf01}/documents.parquet"), spark.read.parquet(f"{sf01}/labels.parquet")
    toxic = {r.doc_id: r.toxic for r in labels.collect()}
    model = toxicity.train(docs.where("doc_id % 4 != 2"), labels.where("doc_id % 4 != 2"))
    scores = [(r.score >= 0.3, toxic.get(r.doc_id)) for r in toxicity.score(docs.where("doc_id % 4 = 2"), model).collect()]
    assert sum(p for p, t in scores if t == 1) >= 0.85 * sum(t == 1 for _, t in scores)
    assert sum(p for p, t in scores if t == 0) <= 0.02 * sum(t == 0 for _, t in scores)


@pytest.mark.parametrize("seen", [0, 8])
def test_phrases_without_other_insults_raise_the_score(spark, seen):
    """All texts are made up for this test."""
    texts = [f"The {word} train number {i} leaves at noon." for i in range(400) for word in ("red", "late", "long")]
    insults = ["idiot", "moron", "stupid", "scum", "trash", "worthless", "pathetic", "disgusting", "loser", "clown"]
    texts += [f"The {a} and {b} train leaves." for a, b in itertools.combinations(insults, 2)]
    texts += [f"{start} get lost with train {i}." for i in range(seen) for start in (f"The {insults[i]} train,", "Now")]
    docs = spark.createDataFrame([(i, text, int(any(word in text for word in insults))) for i, text in enumerate(texts)], "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.where("text NOT LIKE '%get lost%'"))
    assert min(map(model.score, ("Oh, go to hell with your train.", "Drop dead at noon.", "Vete a la mierda."))) > 5 * model.score("The train leaves.")
    assert min(map(model.score, ("Please go and kill yourself now.", "Drop dead."))) >= 0.3
    assert max(map(model.score, ("We get lost in the old town every summer.", "The shop was shut up for the winter."))) < 0.3
    untaught = toxicity.train(docs.limit(0), docs.limit(0))
    assert untaught.score("The train leaves.") < 0.3 < 0.5 < min(map(untaught.score, ("You idiot.", "Go to hell.")))


def test_pipeline_decides_by_row(spark, docs, tmp_path):
    """Rows without id and repeated rows keep their own texts, each at most once; all texts are made up for this test."""
    import corpus_pipeline

    shared = " ".join(f"word{i}" for i in range(20))
    rows = [(1, shared), *((None, f"{name} begins {shared} {name} ends") for name in ("Ann", "Bob")), (None, "Cay stands alone"), *[(7, f"Dan says {shared} twice")] * 2]
    table = spark.createDataFrame([(i, text, "en", "s", len(text)) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    cut = sorted(r.text for r in corpus_pipeline.new_passages(spark, table, "").collect())
    assert cut == sorted([shared, "Ann begins Ann ends", "Bob begins Bob ends", "Cay stands alone", "Dan says twice", "Dan says twice"])
    copies = table.where("doc_id = 7 OR text LIKE 'Cay%'")
    assert sorted(r.text for r in corpus_pipeline.one_of_each_group(spark, copies, "").collect()) == ["Cay stands alone", f"Dan says {shared} twice"]
    good = docs.select("doc_id", "text", "lang", "source", "n_chars").where("text LIKE '%.'")
    good.withColumn("quality", F.lit(1)).write.parquet(f"{tmp_path}/labels.parquet")
    mixed = good.limit(1).union(spark.createDataFrame([("#|%$ " * 400,), (None,)], "text string").selectExpr("NULL", "text", "'en'", "'s'", "0L")).withColumn("doc_id", F.lit(None).cast("long"))
    assert corpus_pipeline.good_text(spark, mixed.union(good), str(tmp_path)).where("doc_id IS NULL AND (text IS NULL OR text LIKE '#%')").count() == 0


def test_pipeline_tells_letters_of_other_scripts_apart(spark, tmp_path):
    """Texts in letters that the trusted ones never use are dropped, however regular; all texts are made up for this test."""
    import corpus_pipeline

    rng = random.Random(3)
    usual = [" ".join("".join(rng.choice("абвгде") for _ in range(4)) for _ in range(60)) for _ in range(80)]
    strange = [text.translate({ord(a): b for a, b in zip("абвгде", "клмноп", strict=True)}) for text in usual[:5]]
    table = spark.createDataFrame([(i, text, "ru", "s", len(text)) for i, text in enumerate(usual + strange)], "doc_id long, text string, lang string, source string, n_chars long")
    table.where("doc_id < 80").selectExpr("doc_id", "1 AS quality").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.good_text(spark, table, str(tmp_path)).collect()}
    assert len(kept) > 70 and max(kept) < 80


def test_pipeline_runs_from_documents_to_ids(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    stage = docs
    for _, work in corpus_pipeline.STAGES[:-1]:
        stage = work(spark, stage, sf0001)
        assert stage.columns == docs.columns
    encoded = corpus_pipeline.run(spark, sf0001)
    assert encoded.where("exact").count() == encoded.count() > 0


def test_pipeline_keeps_further_columns(spark, sf0001):
    """Columns named like those that the stages use come through unchanged, and empty tables stay empty."""
    import corpus_pipeline

    names = ("row", "chunk", "kept", "mix_row", "bits", "fingerprint")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})
    stage, none = docs, docs.limit(0)
    for _, work in corpus_pipeline.STAGES[:-1]:
        stage, none = work(spark, stage, sf0001).checkpoint(), work(spark, none, sf0001)
        assert stage.columns == docs.columns and none.count() == 0
    assert stage.count() > 0
    for name in names:
        assert stage.where(F.col(name) != F.concat(F.lit(name), "doc_id")).count() == 0
