"""Quality rules that clean a text line by line before judging the document."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airlens.llm.texts import hash_words, map_texts, raw_texts, rolling_hashes

#: Characters that mark up or decorate text.
SYMBOLS = b"#*$%&|<>"
#: Characters that end a sentence, and those that may follow them.
SENTENCE_ENDS, CLOSERS = (".", "!", "?", "…", "。", "！", "？", ":", ";", "।", "॥", "؟", "۔"), "\"'”’»)]*_ \t\r\v\f"
#: Phrases of menus, consent notices and page footers.
BOILERPLATE = re.compile(
    r"cookie policy|privacy policy|terms of (?:use|service)|enable javascript|javascript is (?:disabled|required)|all rights reserved"
    r"|click here|read more|sign up|log ?in\b|subscribe (?:now|to our)|follow us on|share (?:this|on)\b|skip to (?:main )?content|lorem ipsum",
    re.IGNORECASE,
)
SEPARATORS = re.compile(r"(?:^|\s)[|»›>•·/](?=\s|$)")


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the document's loss."""

    #: A line with more separators than this share of its words is navigation.
    navigation: float = 0.2
    #: A line with more symbols than this share of its words is decoration.
    symbols: float = 0.3
    #: A line of at least this many words must end a sentence, or be followed without a blank line by lines of which one does.
    unended_words: int = 12
    #: A short line with a boilerplate phrase goes; in a longer one the phrase may be part of a sentence.
    boilerplate_words: int = 20
    #: A line of at least this many words written in capitals goes.
    capital_words: int = 5
    #: A document that loses more than this share of its words is rejected.
    most_lost: float = 0.5

    def fails(self, line: str, n_words: int, goes_on: bool = False) -> bool:
        """Whether a line with ``n_words`` words is not running text; ``goes_on`` if a sentence may end on a later line."""
        if sum(map(line.count, "#*$%&|<>")) > self.symbols * n_words or len(SEPARATORS.findall(line)) > self.navigation * n_words:
            return True
        if n_words >= self.capital_words and line.isupper():
            return True
        if n_words >= self.unended_words and not goes_on and not line.rstrip(CLOSERS).endswith(SENTENCE_ENDS):
            return True
        return n_words <= self.boilerplate_words and BOILERPLATE.search(line) is not None


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words inside windows of ``width`` words that the text has at least twice, the first one included."""
    if len(words) <= width:
        return 0
    hashes = rolling_hashes(hash_words(words), width)
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    if not same.any():
        return 0
    covered = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    covered[starts] += 1
    covered[starts + width] -= 1
    return int((np.cumsum(covered) > 0).sum())


def _judge(text: bytes, rules: LineRules) -> tuple:
    words = text.split()
    n_words, repeats = len(words), repeated_words(words)
    lines, ended = [], False
    for line in reversed(text.split(b"\n")):
        n = len(line.split())
        if n:
            lines.append((line, n, ended))
        ended = n > 0 and (ended or line.decode().rstrip(CLOSERS).endswith(SENTENCE_ENDS))
    word_chars = len(b"".join(words).decode())
    duplicates = len(lines) - len({line for line, _, _ in lines})
    failed = n_words < 10 or 100 * repeats > 20 * n_words
    good, seen = [], set()
    for line, n, goes_on in reversed(lines):
        if line not in seen and not rules.fails(line.decode(), n, goes_on):
            good.append((line, n))
            seen.add(line)
    left = sum(n for _, n in good)
    kept = not failed and left >= (1 - rules.most_lost) * n_words
    return n_words, word_chars, sum(map(text.count, (SYMBOLS[i : i + 1] for i in range(len(SYMBOLS))))), duplicates, repeats, failed, left, kept, b"\n".join(line for line, _ in good)


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Clean each text by lines and reject documents that lose too much.

    Lines fail as navigation, decoration, boilerplate, capitals, unended sentences or as a repeat of an earlier line.
    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (fewer than 10 words, or
    over a fifth of them in repeated five-word windows), n_left (words in the lines left), kept and cleaned (those
    lines).  Null and blank texts have no words and are rejected.  One row per input row; other columns are ignored.
    """
    types = [pa.int64()] * 5 + [pa.bool_(), pa.int64(), pa.bool_(), pa.binary()]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "n_left", "kept", "cleaned"]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [_judge(text, rules) for text in raw_texts(batch)]
        columns = [pa.array(values, kind) for values, kind in zip(zip(*found, strict=True), types, strict=True)]
        return pa.record_batch([batch.column("doc_id"), *columns[:-1], columns[-1].cast(pa.string())], names=["doc_id", *names])

    return map_texts(
        docs.select("doc_id", "text"),
        work,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, n_left long, kept boolean, cleaned string",
    )
