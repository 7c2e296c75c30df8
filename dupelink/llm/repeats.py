"""Long passages that documents repeat from earlier ones, found on a compacted word graph.

Every run of ``WINDOW`` words is an edge of a De Bruijn graph whose nodes are the
runs one word shorter.  Three steps keep that graph small:

1. Each window is named by the smallest hash among its ``ANCHOR``-word runs, so
   equal windows have equal names.  Consecutive windows of one name form a path.
   Paths whose name occurs in one document only repeat nothing and go.
2. A path that reads the same wherever its name occurs has no branch, and stays
   compact as one row.  Only branching paths are taken apart into single edges.
3. Joins give each path or edge its source, the first document that holds it.  Words
   are removed only where a second hash of the text agrees with that at the source.

Rows have a fixed size and groups are aggregated before they are shuffled, so a
passage that a third of all documents share costs one row per document and path.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dupelink.session import scratch_dir

WINDOW = 50
ANCHOR = 20
# Bytes of text that one numpy step handles, unless a single text is longer.
SLICE = 2_000_000
BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))

PIECE = "key long, check long, doc long, at int, windows int"
DROPPED = "array<struct<at:int,windows:int,check:long>>"


class RollingHash:
    """Hashes of many spans of one array at once, from running sums of ``value * base**place``."""

    def __init__(self, base: int):
        self.bases = base, pow(base, -1, 1 << 64)
        self.tables = [np.ones(1, np.uint64)] * 2

    def spans(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of ``values[start:end]`` for every pair of bounds; equal spans have equal hashes."""
        while len(self.tables[0]) <= len(values):
            self.tables = [np.concatenate([t, t * np.uint64(pow(b, len(t), 1 << 64))])
                           for b, t in zip(self.bases, self.tables)]
        up, down = self.tables
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:len(values)], out=sums[1:])
        return scramble((sums[end] - sums[start]) * down[start])


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread each value's bits over all 64."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


LETTERS, FIRST, SECOND = map(RollingHash, (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:len(values) - width + step], values[width - step:])


class Words:
    """Hashes of the words of several texts, one after the other."""

    def __init__(self, texts: list[bytes]):
        letters = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        blank = np.concatenate([[True], BLANK[letters]])
        start, end = np.flatnonzero(blank[:-1] & ~blank[1:]), np.flatnonzero(~blank[:-1] & blank[1:])
        self.hashes = LETTERS.spans(letters.astype(np.uint64) + np.uint64(1), start, end)
        borders = np.cumsum([0] + [len(t) + 1 for t in texts])
        #: Place of each text's first word, and the text of each word.
        self.first = np.searchsorted(start, borders)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def check(self, at: np.ndarray, windows: np.ndarray, window: int) -> np.ndarray:
        """The second hash of so many windows from a place on."""
        return SECOND.spans(self.hashes, at, at + windows + window - 1).view(np.int64)


class Paths:
    """All windows of some texts, and the paths they form."""

    def __init__(self, words: Words, window: int):
        count = max(0, len(words.hashes) - window + 1)
        inside = words.text[:count] == words.text[window - 1:] if count else np.zeros(0, bool)
        #: Places of windows that lie within one text, and their names.
        self.at = np.flatnonzero(inside)
        if not len(self.at):
            self.name, self.start, self.windows = np.zeros(0, np.int64), self.at, self.at
            return
        width = min(ANCHOR, window)
        places = np.arange(len(words.hashes) - width + 1)
        names = sliding_least(FIRST.spans(words.hashes, places, places + width), window - width + 1)
        self.name = names[self.at].view(np.int64)
        text = words.text[self.at]
        new = np.concatenate([[True], (self.name[1:] != self.name[:-1]) | (text[1:] != text[:-1])])
        #: Index of each path's first window, and its number of windows.
        self.start = np.flatnonzero(new)
        self.windows = np.diff(np.append(self.start, len(self.at)))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut so that each holds about SLICE bytes of ``text``."""
    for batch in batches:
        sizes = [len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch["text"]]
        part = np.cumsum(sizes) // SLICE
        borders = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
        for start, end in zip(borders, borders[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def _texts(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.to_pylist()]


def _table(schema: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                      [field.split()[0] for field in schema.split(", ")])


def find_paths(documents: DataFrame, window: int) -> DataFrame:
    """``name``, ``content`` and ``doc`` of every path of ``doc``'s ``text``."""
    schema = "name long, content long, doc long"

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            words = Words(_texts(batch["text"]))
            found = Paths(words, window)
            at = found.at[found.start]
            content = FIRST.spans(words.hashes, at, at + found.windows + window - 1)
            yield _table(schema, found.name[found.start], content.view(np.int64),
                         batch["doc"].to_numpy()[words.text[at]])

    return documents.mapInArrow(paths, schema)


def cut_pieces(documents: DataFrame, window: int) -> DataFrame:
    """Shared paths of every text: whole, or edge by edge where they branch.

    ``documents`` holds ``doc``, ``text`` and the names of its shared paths, those
    ``whole`` everywhere and those that are ``split``.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            words = Words(_texts(batch["text"]))
            found = Paths(words, window)
            whole, split = (np.unique(batch[c].flatten().to_numpy()) for c in ("whole", "split"))
            kept = np.isin(found.name[found.start], whole)
            edges = found.at[np.isin(found.name, split)]
            at = np.concatenate([found.at[found.start[kept]], edges])
            windows = np.concatenate([found.windows[kept], np.ones(len(edges), np.int64)])
            key = FIRST.spans(words.hashes, at, at + windows + window - 1)
            yield _table(PIECE, key.view(np.int64), words.check(at, windows, window),
                         batch["doc"].to_numpy()[words.text[at]],
                         (at - words.first[words.text[at]]).astype(np.int32), windows.astype(np.int32))

    return documents.mapInArrow(pieces, PIECE)


def repeated_pieces(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where ``doc`` repeats windows that a smaller ``doc`` holds.

    Each row tells the first word ``at`` and the number of ``windows`` from there on,
    the ``source`` document with the place ``source_at`` of its copy, and the ``check``
    hash of the words there.  Rows without ``doc`` take no part.
    """
    spark = documents.sparkSession
    documents = documents.where("doc IS NOT NULL AND text IS NOT NULL").select(
        "doc", F.col("text").cast("binary").alias("text"))
    folder = scratch_dir(spark, "repeats")
    find_paths(documents, window).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    # Aggregates are pinned before they are joined back, so that a hot key can be split.
    shared = (paths.groupBy("name").agg(
        F.min("doc").alias("lo"), F.max("doc").alias("hi"),
        (F.min("content") < F.max("content")).alias("branches"))
        .where("lo < hi").select("name", "branches").checkpoint())
    names = lambda which: F.collect_set(F.when(which, F.col("name")))
    held = paths.join(shared, "name").groupBy("doc").agg(
        names(~F.col("branches")).alias("whole"), names(F.col("branches")).alias("split"))
    cut_pieces(documents.join(held, "doc"), window).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    sources = (pieces.groupBy("key", "check").agg(
        F.min("doc").alias("source"), F.max("doc").alias("last"), F.min_by("at", "doc").alias("source_at"))
        .where("source < last").drop("last").checkpoint())
    return pieces.join(sources, ["key", "check"]).where("source < doc").drop("key")


def _clean(window: int) -> Column:
    """A function of a text and its repeated pieces: words, words removed, and the text that is left."""

    @F.arrow_udf("n_words long, n_removed long, kept_text string")
    def clean(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, pieces in batches:
            n_words, n_removed, kept = [], [], []
            for text, found in zip(column, pieces):
                text = text.as_py() or b""
                words = text.split()
                n_words.append(len(words))
                removed = covered(text, found.values, len(words), window) if found.is_valid else None
                n_removed.append(0 if removed is None else int(removed.sum()))
                kept.append(b" ".join(words if removed is None else compress(words, ~removed)))
            yield pa.StructArray.from_arrays(
                [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "kept_text"])

    return clean


def covered(text: bytes, pieces: pa.StructArray, size: int, window: int) -> np.ndarray:
    """Which words lie in a piece whose second hash is the one found at its source."""
    at, windows, check = (pieces.field(name).to_numpy().astype(np.int64) for name in ("at", "windows", "check"))
    fits = at + windows + window - 1 <= size
    at, windows, check = at[fits], windows[fits], check[fits]
    same = Words([text]).check(at, windows, window) == check
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, at[same], 1)
    np.add.at(change, (at + windows + window - 1)[same], -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeats(df: DataFrame, text: str = "text", row_id: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text``: the words that repeat no earlier document.

    A word goes if one of the runs of ``window`` words around it also stands in a document
    with a smaller id; all runs are judged on the text as given.  Kept words are joined by
    one blank.  Null and empty texts have no words.  A row without an id stays whole and is
    no source; rows that share an id don't repeat each other.  Other columns pass through,
    except that the three added names replace columns so called.
    """
    added = ("n_words", "n_removed", "kept_text")
    kept = [c for c in df.columns if c.lower() not in added]
    # The text lies in the row only, so that the join by document moves it once.
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"),
                     F.col(f"`{row_id}`").cast("long").alias("doc"))
    words = F.col("row").getField(text)
    found = (repeated_pieces(rows.select("doc", words.alias("text")), window)
             .groupBy("doc").agg(F.collect_list(F.struct("at", "windows", "check")).alias("pieces")))
    cleaned = rows.join(found, "doc", "left").select(
        "row", _clean(window)(words.cast("binary"), F.col("pieces")).alias("clean"))
    return cleaned.select(*[F.col("row").getField(c).alias(c) for c in kept],
                          *[F.col("clean").getField(c).alias(c) for c in added])
