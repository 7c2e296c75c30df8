"""Token counts of a SentencePiece BPE model, without building the tokens.

Text is split into words that no piece can span.  The words not seen lately are
held together in one flat symbol array.  Each round finds every word's
lowest-ranked pair and merges it in all words at once; words without a pair left
drop out.  What remains of a word are its tokens, where a character that is no
piece counts one token per byte.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
# A piece holds the space sign only in front, so a word starts with its spaces.
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
NO_PAIR = np.iinfo(np.int64).max
CACHED_WORDS = 500_000
# Words, and symbols, that are held at once.
BATCH_WORDS = 400_000
BATCH_SYMBOLS = 2_000_000


class PieceCounter:
    """Counts tokens as the model in the given bytes would."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(self.model.get_piece_size())
                 if not (self.model.is_control(i) or self.model.is_unknown(i)
                         or self.model.is_byte(i) or self.model.is_unused(i))]
        pieces = {self.model.id_to_piece(i): self.model.get_score(i) for i in plain}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("the model has pieces that span words")
        # Symbols: every piece, and every character that only occurs inside one.
        chars = sorted({c for p in pieces for c in p} - pieces.keys())
        symbol = {p: i for i, p in enumerate([*pieces, *chars])}
        self.cost = np.array([1] * len(pieces) + [len(c.encode()) for c in chars], np.int64)
        self.by_char = np.full(0x110000, -1, np.int32)
        for text, i in symbol.items():
            if len(text) == 1:
                self.by_char[ord(text)] = i
        order = {score: rank for rank, score in enumerate(sorted(set(pieces.values()), reverse=True))}
        # Every split of a piece into two symbols is a pair that makes the piece.
        pairs = sorted((symbol[p[:i]] << 32 | symbol[p[i:]], order[score], symbol[p])
                       for p, score in pieces.items() for i in range(1, len(p))
                       if p[:i] in symbol and p[i:] in symbol)
        self.keys, self.ranks, self.made = (np.array(column, np.int64) for column in zip(*pairs))
        own = np.full(len(symbol), -1, np.int64)
        own[self.made] = self.ranks
        # A piece is early if it has a pair that ranks before the piece itself; the
        # others can be merged in all their places at once with the same result.
        self.early = np.zeros(len(symbol), bool)
        for side in (self.keys >> 32, self.keys & 0xFFFFFFFF):
            self.early[side[self.ranks < own[side]]] = True
        self.counts: dict[str, int] = {}

    def pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair and the piece that it makes."""
        key = left.astype(np.int64) << 32 | np.maximum(right, 0)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = (self.keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self.ranks[at], NO_PAIR), self.made[at]

    def count_words(self, words: list[str]) -> np.ndarray:
        """Tokens of each (non-empty) word."""
        chars = np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32)
        symbols = self.by_char[chars]
        lengths = np.array([*map(len, words)])
        word = np.repeat(np.arange(len(words)), lengths)
        # A character outside all pieces stays as it is: one token per byte.
        size = 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)
        total = np.bincount(word, np.where(symbols < 0, size, 0), len(words)).astype(np.int64)

        def pairs(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            after = np.minimum(at + 1, len(symbols) - 1)
            rank, made = self.pair(symbols[at], symbols[after])
            return np.where((after > at) & (word[after] == word[at]), rank, NO_PAIR), made

        rank, made = pairs(np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            run = np.diff(starts, append=len(word))
            lowest = np.minimum.reduceat(rank, starts)
            going = np.repeat(lowest < NO_PAIR, run)
            done = ~going & (symbols >= 0)
            total += np.bincount(word[done], self.cost[symbols[done]], len(words)).astype(np.int64)
            best = (rank == np.repeat(lowest, run))[going]
            symbols, word, rank, made = symbols[going], word[going], rank[going], made[going]
            if not len(symbols):
                break
            hit = np.flatnonzero(best)
            first = np.diff(word[hit], prepend=-1) > 0
            # Of pairs that overlap in a row, every other one from the left.
            new_row = first | (np.diff(hit, prepend=-2) > 1)
            row_start = np.maximum.accumulate(np.where(new_row, np.arange(len(hit)), 0))
            free = (np.arange(len(hit)) - row_start) % 2 == 0
            hit = hit[first | (free & ~self.early[made[hit]])]
            symbols[hit] = made[hit]
            stays = np.ones(len(symbols), bool)
            stays[hit + 1] = False
            place = np.cumsum(stays) - 1
            symbols, word, rank, made = symbols[stays], word[stays], rank[stays], made[stays]
            changed = np.unique(np.concatenate([place[hit], np.maximum(place[hit] - 1, 0)]))
            rank[changed], made[changed] = pairs(changed)
        return total

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; 0 for a null or empty one."""
        split = []
        for text in texts:
            text = self.model.normalize(text) if text else ""
            split.append(WORDS.findall(text))
        new = list({w for words in split for w in words} - self.counts.keys())
        if len(self.counts) + len(new) > CACHED_WORDS:
            self.counts = {}
            new = list({w for words in split for w in words})
        ends = np.cumsum([*map(len, new)]) // BATCH_SYMBOLS if new else np.zeros(0)
        borders = [0, *(np.flatnonzero(np.diff(ends)) + 1), len(new)]
        for start, end in zip(borders, borders[1:]):
            if end > start:
                self.counts.update(zip(new[start:end], self.count_words(new[start:end]).tolist()))
        return [sum(map(self.counts.__getitem__, words)) for words in split]


def token_counter(spark: SparkSession, path: str):
    """A column function that counts the tokens of a text (``long``)."""
    with open(path, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(shared.value)
        for texts in batches:
            found, held, size = [], [], 0
            for text in texts:
                held.append(text.as_py())
                size += len(held[-1] or "")
                if size >= 4 * BATCH_WORDS:
                    found += counter.count(held)
                    held, size = [], 0
            yield pa.array(found + counter.count(held), pa.int64())

    def counted(text: str | Column) -> Column:
        return count(text)

    return counted
