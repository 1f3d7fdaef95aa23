"""Text expressions: accent folding for place search and URL query-string redaction."""

from __future__ import annotations

import functools
import itertools
import json
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points that case-folding or compatibility decomposition can change: the basic plane without private use, and the
# blocks beyond it with styled letters, enclosed letters and compatibility ideographs.
_FOLDABLE = (range(0x00, 0xD800), range(0xF900, 0x10000), range(0x1D400, 0x1D800), range(0x1F100, 0x1F300), range(0x2F800, 0x2FA20))


@functools.cache
def _fold_tables() -> tuple[str, str, dict[str, str]]:
    """What each character folds to: two strings for ``translate``, and those that become several characters.

    Characters that vanish stand at the end of the first string, without a partner in the second.
    """
    one, several, gone = {}, {}, []
    for code in itertools.chain(*_FOLDABLE):
        char = chr(code)
        folded = char.casefold().replace("đ", "d")
        folded = "".join(c for c in unicodedata.normalize("NFKD", folded) if not unicodedata.combining(c))
        if not folded:
            gone.append(char)
        elif len(folded) > 1:
            several[char] = folded
        elif folded != char:
            one[char] = folded
    return "".join([*one, *gone]), "".join(one.values()), several


def _as_class(chars: Iterable[str]) -> str:
    """A class of Java's regular expressions that holds exactly these characters."""
    runs: list[list[int]] = []
    for code in sorted(map(ord, chars)):
        if runs and code == runs[-1][1] + 1:
            runs[-1][1] = code
        else:
            runs.append([code, code])
    return "[" + "".join(f"\\x{{{low:X}}}-\\x{{{high:X}}}" for low, high in runs) + "]"


# White space as Unicode defines it: ASCII white space, every space, line and
# paragraph separator (no-break and ideographic spaces included, which
# compatibility decomposition turns into plain spaces), the information
# separators and the next-line control.
WHITE_SPACE_RUN = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]+"


def fold_name(text: Column) -> Column:
    """Case-fold, map đ to d, decompose for compatibility, strip accents, collapse white space and trim.

    One pass replaces single characters.  Only texts with characters that become several, such as ß, ligatures or
    Hangul syllables, are taken apart.
    """
    source, target, several = _fold_tables()
    longer = F.from_json(F.lit(json.dumps(several)), "map<string, string>")
    spelled = F.array_join(F.transform(F.split(text, ""), lambda c: F.coalesce(F.try_element_at(longer, c), c)), "")
    folded = F.translate(F.when(text.rlike(_as_class(several)), spelled).otherwise(text), source, target)
    return F.trim(F.regexp_replace(folded, WHITE_SPACE_RUN, " "))


URL_QUERY = r"(https?://[^\s?]*)\?[^\s]*"
REDACTED = "?<redacted>"
SUMMARY_LIMIT = 500


def redact_urls(text: Column) -> Column:
    """Replace the query string of every http(s) address with ``?<redacted>``."""
    return F.regexp_replace(text, URL_QUERY, "$1" + REDACTED)


def redact_and_cut(text: Column, limit: int = SUMMARY_LIMIT) -> Column:
    return F.substring(redact_urls(text), 1, limit)
