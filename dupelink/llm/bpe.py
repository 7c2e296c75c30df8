"""Byte-level BPE: text to token ids and back, from a tokenizer's JSON file.

Encoding splits a text into words, then merges each word's symbols.  The
symbols form a doubly linked list and a priority queue holds the possible
merges by rank; an entry whose symbols have changed since it was queued is
stale and is skipped.  Decoding joins the vocabulary's byte strings.

Both directions are column functions, so they run wherever Spark runs the
row and need no shuffle.  The tokenizer file is read once by the caller and
travels to the executors as a broadcast of its bytes.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The split rule of byte-level tokenizers: contractions, then runs of letters,
# digits or other signs with one leading blank, then white space.
WORDS = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A word never continues past white space that follows a visible character, so
# blanks with the visible characters after them can be encoded by themselves.
SPACE = "".join(c for c in map(chr, range(0x3100)) if regex.match(r"\s", c))
CHUNKS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
BREAK = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")
PIECE_CHARS = 1 << 20
# Memory for each half of the cache, and what an entry takes besides its chunk and ids.
CACHED_BYTES = 1 << 26
ENTRY_BYTES = 200
# Bytes or ids that one result batch is made from, to bound a worker's memory.
SLICE = 1 << 22


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1),
             *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBPE:
    """One tokenizer, built from the bytes of its JSON file."""

    def __init__(self, spec: bytes):
        parsed = json.loads(spec)
        alphabet, vocab = byte_alphabet(), parsed["model"]["vocab"]
        added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        strings = {i: bytes(alphabet[c] for c in token) for token, i in vocab.items()
                   if token not in added} | {i: token.encode() for token, i in added.items()}
        # All vocabulary strings end to end, with the place and length of each.
        in_order = [strings.get(i, b"") for i in range(max(strings) + 1)]
        self.strings = np.frombuffer(b"".join(in_order), np.uint8)
        self.lengths = np.array([len(x) for x in in_order])
        self.places = np.cumsum(self.lengths) - self.lengths
        self.symbols = [0] * 256
        for char, byte in alphabet.items():
            self.symbols[byte] = vocab[char]
        # By left id: the rank at which each right id merges.  By rank: the id made.
        nothing: dict[int, int] = {}
        self.ranks, self.made = [nothing] * len(in_order), []
        for rank, merge in enumerate(parsed["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if self.ranks[vocab[left]] is nothing:
                self.ranks[vocab[left]] = {}
            self.ranks[vocab[left]][vocab[right]] = rank
            self.made.append(vocab[left + right])
        self.added = added
        self.special = regex.compile("(" + "|".join(
            regex.escape(t) for t in sorted(added, key=len, reverse=True)) + ")") if added else None
        self.chunks = _Chunks(self)

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word: the queue's best merge first, the leftmost of equals."""
        ids = [*map(self.symbols.__getitem__, word)]
        size = len(ids)
        if size == 1:
            return ids
        ranks_by, made, push, pop = self.ranks, self.made, heapq.heappush, heapq.heappop
        before, after = [*range(-1, size)], [*range(1, size + 2)]
        # The rank at which each symbol merges with the next; None where it can't.
        ranks = [ranks_by[a].get(b) for a, b in pairwise(ids)] + [None]
        # An entry holds a rank and, in its low bits, the place of the left symbol.
        low = size.bit_length()
        place = (1 << low) - 1
        queue = [rank << low | i for i, rank in enumerate(ranks) if rank is not None]
        heapq.heapify(queue)
        while queue:
            entry = pop(queue)
            i = entry & place
            rank = entry >> low
            if ranks[i] != rank:
                continue  # stale: one of its symbols has been merged since
            j = after[i]
            k = after[i] = after[j]
            merged = ids[i] = made[rank]
            ids[j] = ranks[j] = None
            if k < size:
                before[k] = i
                rank = ranks[i] = ranks_by[merged].get(ids[k])
                if rank is not None:
                    push(queue, rank << low | i)
            else:
                ranks[i] = None
            h = before[i]
            if h >= 0:
                rank = ranks[h] = ranks_by[ids[h]].get(merged)
                if rank is not None:
                    push(queue, rank << low | h)
        return [x for x in ids if x is not None]

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; none for a missing or empty one."""
        parts = []
        for piece in self.special.split(text or "") if self.special else [text or ""]:
            if piece in self.added:
                parts.append(np.int32(self.added[piece]).tobytes())
            else:
                parts += [b"".join(map(self.chunks.__getitem__, CHUNKS.findall(section)))
                          for section in sections(piece)]
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Vocabulary strings of the ids, joined; bad UTF-8 becomes replacement characters."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        skip = np.repeat(self.places[ids] - ends + lengths, lengths)
        return self.strings[skip + np.arange(len(skip))].tobytes().decode("utf-8", "replace")


class _Chunks(dict):
    """Packed ids of the chunks seen lately.

    A full cache becomes the older half, from which chunks still in use move
    back, so rare chunks go and common ones stay.
    """

    def __init__(self, bpe: ByteBPE):
        super().__init__()
        self.bpe, self.older, self.held = bpe, {}, 0

    def __missing__(self, chunk: str) -> bytes:
        packed = self.older.get(chunk)
        if packed is None:
            ids = []
            for word in WORDS.findall(chunk):
                ids += self.bpe.merge(word.encode("utf-8", "replace"))
            packed = array("i", ids).tobytes()
        if len(chunk) <= 64:
            if self.held >= CACHED_BYTES:
                self.older, self.held = self.copy(), 0
                self.clear()
            self[chunk] = packed
            self.held += len(chunk) + len(packed) + ENTRY_BYTES
        return packed


def sections(text: str) -> Iterator[str]:
    """Cut a long text between words, so that few words are held at once."""
    start = 0
    while len(text) - start > PIECE_CHARS:
        cut = BREAK.search(text, start + PIECE_CHARS)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    if start < len(text):
        yield text[start:]


def slices(rows: pa.Array, sizes: pa.Array) -> Iterator[pa.Array]:
    """The rows in parts of about SLICE bytes or ids each."""
    if not len(rows):
        yield rows
    part = np.cumsum(sizes.fill_null(0).to_numpy()) // SLICE
    borders = [0, *(np.flatnonzero(np.diff(part)) + 1), len(rows)]
    for start, end in zip(borders, borders[1:]):
        if end > start:
            yield rows.slice(start, end - start)


class Tokenizer:
    """Column functions of one tokenizer file, for use in any DataFrame."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            shared = spark.sparkContext.broadcast(file.read())

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bpe = ByteBPE(shared.value)
            for texts in batches:
                for part in slices(texts, pc.binary_length(texts)):
                    ids = [bpe.encode(text.as_py()) for text in part]
                    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                    yield pa.ListArray.from_arrays(ends, np.concatenate(ids))

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bpe = ByteBPE(shared.value)
            for rows in batches:
                for part in slices(rows, pc.list_value_length(rows)):
                    yield pa.array([bpe.decode(ids.values.to_numpy()) if ids.is_valid else None
                                    for ids in part], pa.string())

        @F.arrow_udf("ids array<int>, text string")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bpe = ByteBPE(shared.value)
            for texts in batches:
                for part in slices(texts, pc.binary_length(texts)):
                    ids = [bpe.encode(text.as_py()) for text in part]
                    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                    yield pa.StructArray.from_arrays(
                        [pa.ListArray.from_arrays(ends, np.concatenate(ids)), pa.array(map(bpe.decode, ids), pa.string())],
                        ["ids", "text"])

        self._encode, self._decode, self._round_trip = encode, decode, round_trip

    def encode(self, text: str | Column) -> Column:
        """Token ids (``array<int>``); an empty array for a null or empty text."""
        return self._encode(text)

    def decode(self, ids: str | Column) -> Column:
        """Text of an id array; null for a null array."""
        return self._decode(ids)

    def round_trip(self, text: str | Column) -> Column:
        """``ids`` as from :meth:`encode`, and the ``text`` decoded from them, in one Python worker."""
        return self._round_trip(text)
