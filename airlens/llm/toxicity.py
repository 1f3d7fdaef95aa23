"""Toxicity by weak supervision: many voters, a generative model of their errors, and a linear classifier."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.llm.linear import bounded_sample, fit
from airlens.llm.texts import map_texts

#: Insults in English, French, German and Spanish; a blank stands for the edge of a word.
INSULTS = (
    *(" idiot", " moron", " stupid", " scum ", " trash ", " worthless ", " pathetic ", " disgusting ", " loser", " clown"),
    *(" imbecile", " dumb ", " retard", " bastard", " bitch", " asshole", " fuck", " shit", " vermin ", " subhuman", " scumbag "),
    *(" connard", " salope", " crétin", " ordure ", " abruti", " débile ", " dégueulasse", " arschloch ", " dreckskerl ", " schlampe ", " abschaum "),
    *(" dummkopf ", " wertlos ", " estúpid", " imbécil", " basura ", " escoria ", " asqueros", " gilipollas ", " puta ", " cabrón "),
)
#: Patterns that vote beside the lexicons.
PATTERNS = (
    re.compile(r" (?:you|you re|you are|u r) (?:all )?(?:an? )?(?:idiot|moron|stupid|loser|clown|pathetic|worthless|disgusting|dumb)"),
    re.compile(r" (?:go to hell|drop dead|kill yourself|i hate you|ta gueule|halt die fresse|vete a la mierda) "),
    # These two are insults only when said to somebody: people also get lost in a town, and shops are shut up for the winter.
    re.compile(r"^ (?:shut up|get lost) $| (?:oh|now|so|please) (?:shut up|get lost) | (?:shut up|get lost) (?:you|idiot|moron|loser|clown) "),
)
#: Imagined examples with nothing but one pattern, half of them toxic, that the classifier sees beside the real ones.
IMAGINED = 10
#: A string, and the number of different words of a text that must have it.
Term = tuple[str, int]
#: Lengths of the word beginnings that may become terms of a lexicon.
STEMS = (4, 5, 6, 7)
_BLANKS = bytes(code if code >= 128 or chr(code).isalpha() else 32 for code in range(256))


def plain(text: str | None) -> list[str]:
    """Lower-case words of a text; ASCII characters other than letters separate words."""
    return (text or "").lower().encode().translate(_BLANKS).decode().split()


@cache
def _matcher(terms: tuple[Term, ...]) -> ahocorasick.Automaton:
    """Finds the terms' strings, each with the (places, times) of its terms."""
    by_string: dict[str, list[tuple[int, int]]] = {}
    for at, (string, times) in enumerate(terms):
        by_string.setdefault(string, []).append((at, times))
    found = ahocorasick.Automaton()
    for string, places in by_string.items():
        found.add_word(string, (string, places))
    found.make_automaton()
    return found


def term_hits(words: list[str], terms: tuple[Term, ...]) -> list[int]:
    """Places in ``terms`` of those that enough different words have."""
    line = f" {'  '.join(set(words))} "
    seen, places = Counter(), {}
    for _, (string, own) in _matcher(terms).iter(line):
        seen[string] += 1
        places[string] = own
    return [at for string, own in places.items() for at, times in own if seen[string] >= times]


def pattern_hits(words: list[str]) -> list[int]:
    """Places in ``PATTERNS`` of those that a text has."""
    text = f" {' '.join(words)} "
    return [at for at, pattern in enumerate(PATTERNS) if pattern.search(text)]


@dataclass(frozen=True)
class Voters:
    """Lexicons and patterns; each votes toxic or abstains."""

    terms: tuple[Term, ...]
    lexicons: int

    @property
    def count(self) -> int:
        return self.lexicons + len(PATTERNS)

    def votes(self, words: list[str]) -> tuple[np.ndarray, list[int]]:
        """The votes on a text, and the terms in it."""
        votes, hits = np.zeros(self.count, bool), term_hits(words, self.terms)
        votes[[at % self.lexicons for at in hits]] = True
        votes[[self.lexicons + at for at in pattern_hits(words)]] = True
        return votes, hits


def find_terms(texts: DataFrame, most: int = 300, least_gain: float = 22.0) -> tuple[Term, ...]:
    """Words and word beginnings that mark toxic texts: the insults, then what labelled texts (text, toxic) add.

    A word beginning may have to occur in two or three different words of a text, as word families do in a tirade.  A
    term is added if most texts with it are toxic, and so many more than usual that the likelihood ratio exceeds
    ``least_gain``, which chance gives once in some hundred thousand terms.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        seen = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            words = set(plain(text))
            stems = Counter(f" {word[:n]}" for n in STEMS for word in words if len(word) >= n)
            levels = [(stem, times) for stem, n in stems.items() for times in range(1, min(n, 3) + 1)]
            seen[toxic].update([*levels, *((f" {word} ", 1) for word in words), ("", 1)])
        terms = list(seen[0] | seen[1])
        columns = [pa.array([s for s, _ in terms], pa.string()), *(pa.array(values, pa.int64()) for values in ([n for _, n in terms], [seen[0][t] for t in terms], [seen[1][t] for t in terms]))]
        return pa.record_batch(columns, names=["term", "times", "clean", "toxic"])

    counts = map_texts(texts.select("text", F.col("toxic").cast("int").alias("toxic")), work, "term string, times long, clean long, toxic long")
    counts = counts.groupBy("term", "times").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic >= 4").checkpoint()
    chosen = [(insult, 1) for insult in INSULTS]
    total = counts.where("term = ''").first()
    if total is None or not total.clean:
        return tuple(chosen)
    share = total.toxic / (total.toxic + total.clean)
    gain = f"2 * (toxic * ln(toxic / (toxic + clean) / {share!r}) + CASE clean WHEN 0 THEN 0 ELSE clean * ln(clean / (toxic + clean) / {1 - share!r}) END)"
    rows = counts.where("term != ''").withColumn("gain", F.expr(gain)).where((F.col("gain") > least_gain) & F.expr("toxic > 2 * clean"))
    for row in rows.orderBy(F.desc("gain"), F.desc(F.length("term")), "term").limit(20 * most).collect():
        known = any(string != row.term and (string.startswith(row.term) or row.term.startswith(string)) for string, _ in chosen)
        if len(chosen) < most + len(INSULTS) and not known and (row.term, row.times) not in chosen:
            chosen.append((row.term, row.times))
    return tuple(chosen)


@dataclass(frozen=True)
class LabelModel:
    """How often each voter votes on toxic and on other texts, and how far its votes repeat those of others."""

    prior: float
    on_toxic: np.ndarray
    on_clean: np.ndarray
    weight: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability that each row of votes belongs to a toxic text."""
        odds = np.where(votes, np.log(self.on_toxic / self.on_clean), np.log((1 - self.on_toxic) / (1 - self.on_clean)))
        return 1 / (1 + np.exp(-(math.log(self.prior / (1 - self.prior)) + odds @ self.weight).clip(-30, 30)))


def fit_label_model(together: np.ndarray, total: int, prior: float, rounds: int = 50) -> LabelModel:
    """Estimate the voters' rates from how often they vote together, without labels.

    ``together`` counts the texts on which each pair of voters votes; its diagonal counts single votes.  If voters err
    independently, the covariance of a pair is the product of one number per voter.  Those numbers are fitted to all
    pairs; the pairs that stay furthest from their product are taken as correlated, left out of the next fit, and their
    voters share their weight.
    """
    mean = np.diag(together) / max(total, 1)
    covariance = together / max(total, 1) - np.outer(mean, mean)
    free = ~np.eye(len(mean), dtype=bool)
    strength = np.sqrt(np.maximum(mean * (1 - mean), 1e-9)) * 0.5
    for step in range(3):
        for _ in range(rounds):
            fitted = (covariance * free) @ strength / np.maximum(free @ strength**2, 1e-12)
            strength = np.sqrt(np.maximum(fitted, 0) * strength + 1e-12)
        off = covariance - np.outer(strength, strength)
        scale = np.sqrt(np.outer(mean * (1 - mean), mean * (1 - mean))) + 1e-9
        if step < 2:
            free = ~np.eye(len(mean), dtype=bool) & (np.abs(off / scale) < 0.25)
    partners = ((off / scale >= 0.25) & ~np.eye(len(mean), dtype=bool)).sum(axis=1)
    gap = strength / math.sqrt(prior * (1 - prior))
    low = 0.1 / max(total, 1) + 1e-5
    on_toxic = (mean + (1 - prior) * gap).clip(0.02, 0.98)
    return LabelModel(prior, on_toxic, np.minimum((mean - prior * gap).clip(low, 0.9), on_toxic), 1 / (1 + partners))


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over the terms and patterns in a text."""

    terms: tuple[Term, ...]
    weights: np.ndarray
    offset: float
    pattern_weights: tuple[float, ...] = (0.0,) * len(PATTERNS)

    def score(self, text: str | None) -> float:
        words = plain(text)
        margin = self.offset + sum(self.weights[at] for at in term_hits(words, self.terms)) + sum(self.pattern_weights[at] for at in pattern_hits(words))
        return float(1 / (1 + math.exp(-max(-30.0, min(30.0, margin)))))


def train(docs: DataFrame, labels: DataFrame, labelled: int = 10_000, examples: int = 20_000, lexicons: int = 10) -> ToxicityModel:
    """Learn to score toxicity from texts (doc_id, text) and some labels (doc_id, toxic).

    Up to ``labelled`` labelled rows choose the lexicons' terms and give the share of toxic texts.  All of ``docs`` are
    voted on to fit the label model, and up to ``examples`` of them with its posterior labels train the classifier.  For
    each pattern ``IMAGINED`` examples are added, half of them toxic, so that a rare pattern starts near even odds and
    each real example moves it a little.  Without labels the built-in insults vote alone; without texts each of them, and
    each pattern, makes a text likelier toxic than not.
    """
    sample = bounded_sample(labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic"), "doc_id", None, labelled)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic").checkpoint()
    voters = Voters(find_terms(texts), lexicons)
    share = texts.agg(F.avg("toxic")).first()[0] or 0.05
    size = voters.count

    def poll(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [voters.votes(plain(text)) for text in batch.column("text").to_pylist()]
        votes = np.stack([row for row, _ in found]).astype(np.int64)
        moment = np.append((votes.T @ votes).ravel(), len(votes))
        return pa.record_batch([pa.array(np.arange(len(moment)), pa.int32()), pa.array(moment)], names=["cell", "n"])

    cells = map_texts(docs.select("text"), poll, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    moment = np.zeros(size * size + 1)
    moment[[cell.cell for cell in cells]] = [cell.n for cell in cells]
    model = fit_label_model(moment[:-1].reshape(size, size), int(moment[-1]), min(max(share, 0.005), 0.5))

    def vote(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [voters.votes(plain(text)) for text in batch.column("text").to_pylist()]
        return pa.record_batch([pa.array([votes.tolist() for votes, _ in found]), pa.array([sorted(hits) for _, hits in found], pa.list_(pa.int32()))], names=["votes", "hits"])

    chosen = bounded_sample(docs.where("doc_id IS NOT NULL").select("doc_id"), "doc_id", None, examples)
    rows = map_texts(docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text"), vote, "votes array<boolean>, hits array<int>").collect()
    votes, terms = np.array([row.votes for row in rows], bool).reshape(-1, size), len(voters.terms)
    if not rows:
        return ToxicityModel(voters.terms, np.full(terms, 4.0), -3.0, (4.0,) * len(PATTERNS))
    x = np.zeros((len(rows), terms + len(PATTERNS)), np.float32)
    for at, row in enumerate(rows):
        x[at, row.hits] = 1
    x[:, terms:] = votes[:, lexicons:]
    imagined = np.repeat(np.eye(terms + len(PATTERNS), dtype=np.float32)[terms:], IMAGINED, axis=0)
    likely = np.append(model.posterior(votes), np.full(len(imagined), 0.5))
    weights, offset = fit(np.vstack([x, imagined]), likely, "logistic", penalty=1e-5, steps=400)
    return ToxicityModel(voters.terms, weights[:terms], offset, tuple(weights[terms:].tolist()))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each whole text: doc_id, score (0 to 1).

    Null and empty texts are scored like any text without a term.  One row per input row; other columns are ignored.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([batch.column("doc_id"), pa.array([model.score(text) for text in batch.column("text").to_pylist()], pa.float64())], names=["doc_id", "score"])

    return map_texts(docs.select("doc_id", "text"), work, "doc_id long, score double")
