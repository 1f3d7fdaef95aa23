"""SentencePiece encoding and decoding by a forward pass over a trie of distinct words."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from airlens.llm.texts import slices
from airlens.session import ship_package

#: Stands for a blank in a model file's pieces; here they have the blank itself.
MARK = "▁"
#: A marked word: the blanks before it and what follows up to the next blank; a line break stands alone.
WORD = re.compile(r" +[^ \n]*|[^ \n]+|\n")
#: Words whose pieces a Python worker remembers, and bytes of text that it encodes at once.
REMEMBERED, SLICE_BYTES = 1_000_000, 1 << 20


def _ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Join the runs ``values[start : start + length]`` named by ``which``."""
    sizes = lengths[which]
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[which] - ends + sizes, sizes)]


@dataclass
class Vocabulary:
    """Pieces with their scores, and the forward pass that cuts words into them.

    A unigram model wants the cut with the largest sum of scores.  A merging model (byte-pair encoding) wants the cut that
    its merges reach; there, a piece may follow another only if merging both together leaves them apart, and exactly one
    chain of such pieces covers each prefix.  Either way, what is known of a prefix serves every word that begins with it.
    """

    pieces: dict[str, int]
    scores: list[float]
    byte_ids: list[int]
    merges: bool
    #: Every ending of a piece, with the piece's id if it is one itself, else -1.
    endings: dict[str, int] = field(default_factory=dict)
    #: The piece of each id.
    spelled: dict[int, str] = field(default_factory=dict)
    _apart: dict[int, bool] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.endings = {piece[at:]: -1 for piece in self.pieces for at in range(len(piece))} | self.pieces
        self.spelled = {at: piece for piece, at in self.pieces.items()}

    def merged(self, text: str) -> list[str]:
        """Cut a short text by merging the best-scored neighbours, leftmost first."""
        parts = list(text)
        while True:
            best = max(((self.scores[at], -i) for i in range(len(parts) - 1) if (at := self.pieces.get(parts[i] + parts[i + 1])) is not None), default=None)
            if best is None:
                return parts
            parts[-best[1] : 2 - best[1]] = [parts[-best[1]] + parts[1 - best[1]]]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether piece ``right`` may follow ``left`` in a merging model.

        -1 on the left stands for the beginning of a word or a character unknown to the model, which nothing merges with.
        """
        pair = (left + 1) * len(self.scores) + right
        if (known := self._apart.get(pair)) is None:
            if len(self._apart) > REMEMBERED:
                self._apart.clear()
            parts = [self.spelled[at] for at in (left, right) if at >= 0]
            known = self._apart[pair] = self.merged("".join(parts)) == parts
        return known

    def cut(self, words: list[str]) -> dict[str, list[str]]:
        """Cut sorted distinct words into pieces, keeping the forward pass of the prefix shared with the word before.

        Sorted words visit their trie depth-first.  At each end of a prefix stand its best score, and where its last
        piece begins and which it is.
        """
        found, before = {}, ""
        state: list[tuple[float, int, int]] = [(0.0, 0, -1)]
        for word in words:
            shared = len(os.path.commonprefix((before, word)))
            del state[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                state.append(self._last_piece(word, end, state))
            parts, end = [], len(word)
            while end:
                start = state[end][1]
                parts.append(word[start:end])
                end = start
            found[word], before = parts[::-1], word
        return found

    def _last_piece(self, word: str, end: int, state: list[tuple[float, int, int]]) -> tuple[float, int, int]:
        """Score, start and id of the last piece of the prefix that ends at ``end``; an unknown character stands alone, as -1."""
        piece_at, start = self.endings.get, end - 1
        choices = [(start, self.pieces.get(word[start], -1))]
        while start and (at := piece_at(word[start - 1 : end])) is not None:
            start -= 1
            if at >= 0:
                choices.append((start, at))
        if self.merges:
            while len(choices) > 1:  # the longest that may stand there; if no other may, the single character does
                start, at = choices.pop()
                if self.stay_apart(state[start][2], at):
                    return 0.0, start, at
            return 0.0, *choices[0]
        return max((state[start][0] + (self.scores[at] if at >= 0 else -1e6), start, at) for start, at in choices)

    def ids(self, parts: list[str]) -> list[int]:
        """Ids of pieces; a character without a piece is spelled in bytes."""
        found = []
        for part in parts:
            at = self.pieces.get(part)
            found += [at] if at is not None else [self.byte_ids[byte] for byte in part.encode()]
        return found


@cache
def load(path: str) -> tuple[Vocabulary, np.ndarray, np.ndarray, np.ndarray]:
    """A model file's vocabulary, and the bytes that each id stands for (bytes, starts, lengths)."""
    model = SentencePieceProcessor(model_file=path)
    pieces, scores, byte_ids, spelled = {}, [], [0] * 256, []
    for at in range(model.get_piece_size()):
        piece = model.id_to_piece(at)
        scores.append(model.get_score(at))
        if model.is_byte(at):
            byte_ids[int(piece[3:-1], 16)] = at
            spelled.append(bytes([int(piece[3:-1], 16)]))
        elif model.is_control(at) or model.is_unknown(at) or model.is_unused(at):
            spelled.append(b"")
        else:
            piece = piece.replace(MARK, " ")
            pieces[piece] = at
            spelled.append(piece.encode())
    own = [scores[at] for at in pieces.values()]
    merges = all(score == int(score) for score in own)  # the order of the merges; a unigram model has log-probabilities
    lengths = np.array([len(s) for s in spelled])
    return Vocabulary(pieces, scores, byte_ids, merges), np.frombuffer(b"".join(spelled), np.uint8), np.cumsum(lengths) - lengths, lengths


class Encoder:
    """Encodes and decodes texts, remembering the words that it has cut."""

    def __init__(self, path: str):
        self.vocabulary, *self.spelling = load(path)
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.flat, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _learn(self, words: set[str]) -> None:
        if len(self.places) > REMEMBERED:
            self._forget()
        new = sorted(words - self.places.keys())
        self.places |= zip(new, range(len(self.places), len(self.places) + len(new)), strict=True)
        cut = self.vocabulary.cut(new)
        ids = [self.vocabulary.ids(cut[word]) for word in new]
        self.flat = np.concatenate([self.flat, np.fromiter((at for own in ids for at in own), np.int32)])
        self.lengths = np.concatenate([self.lengths, np.fromiter(map(len, ids), np.int64, len(ids))])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        marked = [WORD.findall(" " + text) if text else [] for text in texts]
        words = [word for one in marked for word in one]
        self._learn(set(words))
        which = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        ids = _ragged(self.flat, np.cumsum(self.lengths) - self.lengths, self.lengths, which)
        ends = np.concatenate([[0], np.cumsum(self.lengths[which])])
        return ids, np.diff(ends[np.concatenate([[0], np.cumsum([len(one) for one in marked])]).astype(int)])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """UTF-8 texts of rows of ids; the blank that encoding put first is taken off."""
        values, starts, lengths = self.spelling
        line = _ragged(values, starts, lengths, ids).tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths[ids])])[np.concatenate([[0], np.cumsum(counts)]).astype(int)].tolist()
        return [line[a + 1 : b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


@cache
def encoder_of(path: str) -> Encoder:
    """The encoder that all tasks of a Python worker share."""
    return Encoder(path)


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each whole text with a SentencePiece model file: doc_id, n_tokens, ids, exact.

    ``model_path`` names a file that every executor can read.  ``exact`` tells that decoding the ids gives the text
    back.  Null and empty texts have no ids.  One row per input row; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        encoder = encoder_of(model_path)
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                texts = [text or "" for text in part.column("text").to_pylist()]
                ids, counts = encoder.encode(texts)
                exact = [a == b.encode() for a, b in zip(encoder.decode(ids, counts), texts, strict=True)]
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32())), pa.array(exact)],
                    names=["doc_id", "n_tokens", "ids", "exact"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids array<int>, exact boolean")


def decode_texts(encoded: DataFrame, model_path: str) -> DataFrame:
    """Turn rows (doc_id, ids) back into texts: doc_id, text.  Null and empty ids give an empty text."""
    ship_package(encoded.sparkSession)

    def run(batches):
        encoder = encoder_of(model_path)
        for batch in batches:
            rows = [np.array(ids or [], np.int64) for ids in batch.column("ids").to_pylist()]
            texts = encoder.decode(np.concatenate([*rows, np.zeros(0, np.int64)]), np.array([len(ids) for ids in rows]))
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")
