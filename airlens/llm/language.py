"""Language identification in two steps: the family first, then the language within it."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.llm.linear import bounded_sample, fit
from airlens.llm.texts import map_texts

#: Language families by ISO 639-1 code; other languages form one more family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fo", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "sinitic": ("yue", "zh"),
}
#: Hash slots of the character n-grams.
SLOTS = 4096
_IS_LETTER = np.array([chr(c).isalpha() or 0xD800 <= c < 0xE000 for c in range(1 << 16)])


def family_of(language: str) -> str:
    """The family of a language code; regional codes such as ``pt-BR`` count as their language."""
    code = re.split(r"[-_]", language.lower())[0]
    return next((family for family, codes in FAMILIES.items() if code in codes), "other")


def features(text: str | None) -> np.ndarray:
    """Unit vector of the whole text's hashed letter bigrams and trigrams, damped by square roots."""
    units = np.frombuffer(f" {text or ''} ".lower().encode("utf-16-le", "surrogatepass"), np.uint16)
    units = np.where(_IS_LETTER[units], units, 32).astype(np.uint32)
    units = units[np.concatenate([[True], (units[1:] != 32) | (units[:-1] != 32)])]
    pairs = units[:-1] * np.uint32(2654435761) + units[1:] * np.uint32(40503)
    triples = pairs[:-1] * np.uint32(2246822519) + units[2:] * np.uint32(3266489917)
    counts = np.bincount(np.concatenate([pairs, triples]) >> np.uint32(20), minlength=SLOTS)
    root = np.sqrt(counts).astype(np.float32)
    return root / (np.linalg.norm(root) or 1)


@dataclass
class LanguageModel:
    """One-versus-one linear machines between families, and between the languages of each family."""

    families: dict[str, list[str]] = field(default_factory=dict)
    machines: dict[tuple[str, str], tuple[np.ndarray, float]] = field(default_factory=dict)

    def _vote(self, x: np.ndarray, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The winner's place in ``names`` and its weakest duel as a probability, for each row."""
        if len(names) == 1:
            return np.zeros(len(x), int), np.ones(len(x))
        odds = np.full((len(x), len(names), len(names)), np.inf)
        for i, j in combinations(range(len(names)), 2):
            weights, offset = self.machines[names[i], names[j]]
            odds[:, i, j] = x @ weights + offset
            odds[:, j, i] = -odds[:, i, j]
        wins = (odds > 0).sum(axis=2) + 0.5 * np.tanh(odds.clip(-50, 50).min(axis=2))
        best = wins.argmax(axis=1)
        return best, 1 / (1 + np.exp(-3 * odds[np.arange(len(x)), best].min(axis=1).clip(-10, 10)))

    def predict(self, x: np.ndarray) -> tuple[list[str], np.ndarray]:
        names = list(self.families)
        family, sure = self._vote(x, names)
        languages = np.empty(len(x), object)
        for i, name in enumerate(names):
            rows = np.flatnonzero(family == i)
            if len(rows):
                best, within = self._vote(x[rows], self.families[name])
                languages[rows] = np.array(self.families[name], object)[best]
                sure[rows] *= within
        return languages.tolist(), sure


def train(examples: DataFrame, per_language: int = 400) -> LanguageModel:
    """Fit the machines to at most ``per_language`` rows (doc_id, text, lang) of each language.

    Rows without lang are ignored; with no rows the model knows no language.  The driver receives one vector of 16 KB
    per sampled row.
    """
    chosen = bounded_sample(examples.where("lang IS NOT NULL").select("doc_id", "lang"), "doc_id", "lang", per_language)
    texts = examples.where("lang IS NOT NULL").select("doc_id", "text", "lang").join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = [features(text).tobytes() for text in batch.column("text").to_pylist()]
        return pa.record_batch([batch.column("lang"), pa.array(vectors, pa.binary())], names=["lang", "vector"])

    rows = sorted(map(tuple, map_texts(texts, work, "lang string, vector binary").collect()))
    model = LanguageModel()
    if not rows:
        return model
    labels = np.array([lang for lang, _ in rows], object)
    x = np.stack([np.frombuffer(vector, np.float32) for _, vector in rows])
    for language in sorted(set(labels)):
        model.families.setdefault(family_of(language), []).append(language)
    groups = np.array([family_of(language) for language in labels], object)
    for names, own in [(list(model.families), groups), *((languages, labels) for languages in model.families.values())]:
        for a, b in combinations(names, 2):
            rows_ab = np.flatnonzero((own == a) | (own == b))
            model.machines[a, b] = fit(x[rows_ab], np.where(own[rows_ab] == a, 1.0, -1.0), "hinge")
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each whole text: doc_id, lang_pred, score (0 to 1).

    A text that is null or has no letter gets ``und`` with score 0, and so does every text if the model knows no
    language.  One row per input row; other columns are ignored.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").to_pylist()
        languages, scores = ["und"] * len(texts), np.zeros(len(texts))
        for at in range(0, len(texts), 1024):
            rows = [i for i in range(at, min(at + 1024, len(texts))) if any(map(str.isalpha, texts[i] or ""))]
            if rows and model.families:
                found, sure = model.predict(np.stack([features(texts[i]) for i in rows]))
                scores[rows] = sure
                for i, language in zip(rows, found, strict=True):
                    languages[i] = language
        return pa.record_batch([batch.column("doc_id"), pa.array(languages), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    return map_texts(docs.select("doc_id", "text"), work, "doc_id long, lang_pred string, score double")
