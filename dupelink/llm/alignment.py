"""Which tokens of two tokenizers cover the same text, and how common each pairing is.

Two tokens are linked where their bytes overlap.  A first pass over the corpus counts
the links of every pair of token ids.  The distinct pairs get a minimal perfect hash, so
that counts are plain vectors: each task fills one, and a tree of additions sums them.
A second pass aligns the texts again and looks its pairs up; the table keeps the pairs
themselves, so a pair that was never counted is told from one that was.

Neither tokenizer has tokens across certain white space, so a text is aligned chunk by
chunk and each distinct chunk once per task.  The table grows with the vocabularies, not
with the corpus; one that is too large for a task is used part by part.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dupelink.llm.bpe import SPACE, WORDS, byte_alphabet, slices
from dupelink.llm.repeats import scramble
from dupelink.session import scratch_dir

# Chunks end before a blank or line break that follows a visible character; a line break
# that a visible character follows is a chunk by itself.
OTHER_SPACE = SPACE.replace(" ", "").replace("\n", "")
CHUNKS = re.compile(f"[{SPACE}]+(?=\n[^{SPACE}])|\n(?=[^{SPACE}])"
                    f"|[{SPACE}]*[^{SPACE}]+(?:[{OTHER_SPACE}][{SPACE}]*[^{SPACE}]*)*|[{SPACE}]+")
# Distinct chunks, and characters in them, that a task remembers.
CACHED_CHUNKS = 600_000
CACHED_CHARS = 1 << 25
# Pairs in one lookup table: 17 bytes each in every task.
TABLE_PAIRS = 4_000_000

NUMBERS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
RESULT = ", ".join(f"{name} long" for name in NUMBERS) + ", groups string"


class Aligner:
    """Aligns chunks of text under a byte-level BPE file (A) and a SentencePiece model (B)."""

    def __init__(self, spec: bytes, model: bytes):
        alphabet, parsed = byte_alphabet(), json.loads(spec)
        special = {token["content"] for token in parsed["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): i
                 for token, i in parsed["model"]["vocab"].items() if token not in special}
        merged = [ranks[bytes(alphabet[c] for c in "".join(merge).replace(" ", ""))] for merge in parsed["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the file's token ids don't follow the order of its merges")
        self.a = tiktoken.Encoding("a", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.b.get_piece_size())
        pieces = [self.b.id_to_piece(i) for i in ids]
        if any("\n" in p or "▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the model has pieces that span chunks")
        a_strings = [b""] * (max(ranks.values()) + 1)
        for raw, i in ranks.items():
            a_strings[i] = raw
        #: The bytes of each side's tokens, and their number.
        self.strings = a_strings, [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                                   for i, p in zip(ids, pieces)]
        self.lengths = [np.array([*map(len, side)]) for side in self.strings]

    def align(self, chunks: list[str]) -> Alignment:
        """Tokens and links of each chunk; none for a chunk that a tokenizer doesn't give back unchanged."""
        # The model puts a blank in front of what it encodes; a line break keeps it off the chunk.
        sides = ([*map(self.a.encode_ordinary, chunks)],
                 [ids[2:] for ids in self.b.encode(["\n" + c for c in chunks], num_threads=1)])
        raw = [c.encode() for c in chunks]
        sizes = np.array([*map(len, raw)])
        good = np.ones(len(chunks), bool)
        for side, strings in zip(sides, self.strings):
            joined = [b"".join(map(strings.__getitem__, ids)) for ids in side]
            if joined != raw:
                good &= np.array([*map(bytes.__eq__, joined, raw)])
        for at in np.flatnonzero(~good):
            for side in sides:
                side[at] = []
        return Alignment(sides, self.lengths, np.cumsum(sizes * good))


class Alignment:
    """Links between the tokens of some chunks that lie end to end."""

    def __init__(self, sides: tuple[list[list[int]], ...], lengths: list[np.ndarray], chunk_ends: np.ndarray):
        self.ids = [np.fromiter(chain.from_iterable(side), np.int64) for side in sides]
        self.ends = [np.cumsum(size[ids]) for size, ids in zip(lengths, self.ids)]
        # Between two neighbouring ends lies one token of each side, and each link is one such stretch.
        cuts = np.sort(np.concatenate(self.ends), kind="stable")
        twice = cuts[1:] == cuts[:-1]
        self.common, cuts = cuts[1:][twice], cuts[np.append(~twice, True)] if len(cuts) else cuts
        in_a, in_b = (ids[np.searchsorted(ends, cuts)] for ids, ends in zip(self.ids, self.ends))
        #: The linked ids of every link in one number, and the chunk it lies in.
        self.pairs = in_a << 32 | in_b
        self.chunk = np.searchsorted(chunk_ends, cuts)
        count = lambda x: np.bincount(x, minlength=len(chunk_ends))
        self.numbers = np.column_stack([*([*map(len, side)] for side in sides),
                                        count(np.searchsorted(chunk_ends, self.common)), count(self.chunk)])

    def groups(self) -> list[str]:
        """Ids of each chunk's groups: both sides' tokens between places where both have an end."""
        sides = []
        for ids, ends in zip(self.ids, self.ends):
            words, stops = [*map(str, ids.tolist())], np.searchsorted(ends, self.common, "right").tolist()
            sides.append([",".join(words[i:j]) for i, j in zip([0, *stops], stops)])
        each = [f"{a}|{b}" for a, b in zip(*sides)]
        stops = np.cumsum(self.numbers[:, 2]).tolist()
        return [";".join(each[i:j]) for i, j in zip([0, *stops], stops)]


class PerfectHash:
    """Numbers the given distinct keys from 0 without gaps, in a few bits per key.

    Each level marks the places that one key alone hashes to; the others try the next.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, number = [], 0
        while len(keys):
            places = 64 * ceil(len(keys) / 32)
            at = self._place(keys, len(self.levels), places)
            alone = np.bincount(at, minlength=places) == 1
            words = np.packbits(alone, bitorder="little").view(np.uint64)
            before = number + np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            self.levels.append((places, words, before))
            number += int(alone.sum())
            keys = keys[~alone[at]]

    @staticmethod
    def _place(keys: np.ndarray, level: int, places: int) -> np.ndarray:
        salt = np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))
        return (scramble(keys.astype(np.uint64) ^ salt) % np.uint64(places)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; any number, or -1, for keys that weren't given."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (places, words, before) in enumerate(self.levels):
            at = self._place(keys[left], level, places)
            word, bit = words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[hit]] = (before[at >> 6] + lower)[hit]
            left = left[~hit]
        return out


class PairTable:
    """Link counts of id pairs, and which pairs are the commonest of their B id."""

    def __init__(self, numbering: PerfectHash, keys: np.ndarray, counts: np.ndarray):
        self.numbering = numbering
        place = numbering(keys)
        self.keys = np.empty(len(keys), np.int64)
        self.keys[place] = keys
        self.counts = counts
        b = self.keys & 0xFFFFFFFF
        highest = np.zeros(b.max(initial=0) + 1, np.int64)
        np.maximum.at(highest, b, counts)
        self.best = counts == highest[b]

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each pair is its B id's commonest, and its count; 0 for pairs not in the table."""
        if not len(self.keys):
            return np.zeros(len(pairs), bool), np.zeros(len(pairs), np.int64)
        place = self.numbering(pairs)
        known = self.keys[place] == pairs
        return self.best[place] & known, np.where(known, self.counts[place], 0)


class _Places(dict):
    """Numbers chunks as they come, and lists the ``new`` ones."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, chunk: str) -> int:
        place = self[chunk] = len(self)
        self.new.append(chunk)
        return place


class ChunkCache:
    """Alignments of the chunks that a task has seen lately."""

    def __init__(self, aligner: Aligner, table: PairTable | None = None):
        self.aligner, self.table = aligner, table
        self.clear()

    def clear(self) -> None:
        self.place = _Places()
        self.chars, self.links, self.groups = 0, [], []
        self.numbers = np.zeros((0, len(NUMBERS)), np.int64)

    def full(self) -> bool:
        return len(self.place) > CACHED_CHUNKS or self.chars > CACHED_CHARS

    def find(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all chunks of the texts, and where each text's chunks end."""
        split = [CHUNKS.findall(f" {text}") if text else [] for text in texts]
        ends = np.cumsum([0, *map(len, split)])
        found = np.fromiter(map(self.place.__getitem__, chain.from_iterable(split)), np.int64, ends[-1])
        if self.place.new:
            self._add(self.place.new)
            self.place.new = []
        return found, ends

    def _add(self, chunks: list[str]) -> None:
        found, start = self.aligner.align(chunks), len(self.place) - len(chunks)
        self.chars += sum(map(len, chunks))
        looked_up = np.zeros((len(chunks), 2), np.int64)
        if self.table:
            for side, values in enumerate(self.table.find(found.pairs)):
                np.add.at(looked_up[:, side], found.chunk, values)
            self.groups += found.groups()
        else:
            self.links.append((found.pairs, found.chunk + start))
        self.numbers = np.concatenate([self.numbers, np.hstack([found.numbers, looked_up])])

    def totals(self, chunks: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sums over each text's chunks, and which texts both tokenizers give back."""
        sums = np.zeros((len(chunks) + 1, len(NUMBERS) + 1), np.int64)
        np.cumsum(self.numbers[chunks], axis=0, out=sums[1:, :-1])
        np.cumsum(self.numbers[chunks, 0] == 0, out=sums[1:, -1])
        found = sums[ends[1:]] - sums[ends[:-1]]
        return found[:, :-1], found[:, -1] == 0


def count_pairs(texts: DataFrame, spec, model) -> DataFrame:
    """``pair`` and ``links`` of the texts in the only column; each task returns its own counts."""

    def counted(cache: ChunkCache, times: np.ndarray) -> pa.RecordBatch:
        pairs, chunk = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*cache.links) if cache.links else ((), ())))
        distinct, at = np.unique(pairs, return_inverse=True)
        links = np.zeros(len(distinct), np.int64)
        np.add.at(links, at, times[chunk])
        return pa.RecordBatch.from_arrays([pa.array(distinct[links > 0]), pa.array(links[links > 0])], ["pair", "links"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, times = ChunkCache(Aligner(spec.value, model.value)), np.zeros(0, np.int64)
        for batch in batches:
            for part in slices(batch[0], pc.binary_length(batch[0])):
                chunks, ends = cache.find(part.to_pylist())
                _, good = cache.totals(chunks, ends)
                seen = np.bincount(chunks[np.repeat(good, np.diff(ends))], minlength=len(cache.place))
                seen[:len(times)] += times
                times = seen
                if cache.full():
                    yield counted(cache, times)
                    cache.clear()
                    times = np.zeros(0, np.int64)
        yield counted(cache, times)

    return texts.mapInArrow(count, "pair long, links long")


def build_table(counted: DataFrame) -> PairTable:
    """Sum the tasks' ``links`` of every ``pair`` into one table."""
    keys = np.sort(counted.select("pair").distinct().toArrow()["pair"].to_numpy())
    numbering = PerfectHash(keys)

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(keys), np.int64)
        for batch in batches:
            np.add.at(counts, numbering(batch["pair"].to_numpy()), batch["links"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()])], ["counts"])

    vectors = counted.mapInArrow(dense, "counts binary").rdd.map(lambda row: np.frombuffer(row[0], np.int64))
    return PairTable(numbering, keys, vectors.treeReduce(np.add) if len(keys) else np.zeros(0, np.int64))


def align_tokens(df: DataFrame, byte_bpe_path: str, piece_path: str, text: str = "text",
                 table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """Add ``tokens``: how the two tokenizers' tokens of ``text`` line up.

    Its fields are the tokens of both sides, ``n_a`` and ``n_b``; ``n_groups`` between common
    ends and the ids in ``groups``, as ``a1,a2|b1;a3|b2``; ``n_links``, ``n_best`` of them to
    the A id that the corpus links most often to the B id (ties count), and ``count_sum``, the
    links' counts over the corpus.  All are 0 and empty for a text that is null or empty or that
    a tokenizer changes.  Other columns pass through; one called ``tokens`` is replaced.
    """
    spark = df.sparkSession
    shared = []
    for path in (byte_bpe_path, piece_path):
        with open(path, "rb") as file:
            shared.append(spark.sparkContext.broadcast(file.read()))
    spec, model = shared
    folder = scratch_dir(spark, "alignment")
    count_pairs(df.select(F.col(f"`{text}`")), spec, model).write.parquet(f"{folder}/pairs")
    counted = spark.read.parquet(f"{folder}/pairs")
    # All pairs of one B id belong to the same part, which so knows the commonest.
    parts = ceil(counted.select("pair").distinct().count() / table_pairs) or 1
    part = F.pmod(F.xxhash64(F.col("pair").bitwiseAND(0xFFFFFFFF)), F.lit(parts))
    for number in range(parts):
        table = spark.sparkContext.broadcast(build_table(counted.where(part == number)))
        found = _look_up(spec, model, table)(F.col(f"`{text}`"))
        if number:
            df = df.withColumn("_more", found).withColumn("tokens", F.col("tokens").withField(
                "n_best", F.col("tokens.n_best") + F.col("_more.n_best")).withField(
                "count_sum", F.col("tokens.count_sum") + F.col("_more.count_sum"))).drop("_more")
        else:
            df = df.withColumn("tokens", found)
        if number < parts - 1:
            df.write.parquet(f"{folder}/{number}")
            df = spark.read.parquet(f"{folder}/{number}")
    return df


def _look_up(spec, model, table):
    @F.arrow_udf(RESULT)
    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = ChunkCache(Aligner(spec.value, model.value), table.value)
        for texts in batches:
            for part in slices(texts, pc.binary_length(texts)):
                chunks, ends = cache.find(part.to_pylist())
                totals, good = cache.totals(chunks, ends)
                totals[~good] = 0
                named = [*map(cache.groups.__getitem__, chunks.tolist())]
                groups = [";".join(named[i:j]) if ok else ""
                          for i, j, ok in zip(ends.tolist(), ends[1:].tolist(), good.tolist())]
                yield pa.StructArray.from_arrays([*map(pa.array, totals.T), pa.array(groups, pa.string())],
                                                 [*NUMBERS, "groups"])
                if cache.full():
                    cache.clear()

    return look_up
