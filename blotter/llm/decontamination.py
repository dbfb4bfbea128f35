"""Documents that contain a benchmark item, found by SimHash windows and verified exactly.

Both sides are cut into lower-cased words (ASCII punctuation separates them) and shingles of
``SHINGLE_WORDS`` words. A document's windows as long as an item are fingerprinted with
SimHash, items are looked up in a multi-index of fingerprint blocks (two fingerprints within
``radius`` bits agree in one of the blocks up to ``radius // blocks`` bits, so every pair
within the radius is found), and each candidate is verified by the weighted similarity of the
shingles: the sum of the smaller counts over the sum of the larger ones.

Windows that hold too few of the benchmark's shingles to reach the similarity are skipped
before they are fingerprinted; most documents end there. Items are sent to the executors in
blocks of at most ``ITEM_BLOCK_BYTES`` of text, one pass over the documents' words per block.

A text shorter than an item is one window, if it has enough shingles to reach the similarity.

Null texts and items without words match nothing. An item shorter than a shingle is one
shingle. Items without an id are told apart by their words. Rows are judged on their own, so
repeated rows get equal results.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.tables import load_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 24
BLOCKS = 8
ITEM_BLOCK_BYTES = 8_000_000

_SEPARATORS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
_MATCHES = "array<struct<item_id: bigint, similarity: double, first_word: bigint, n_words: bigint>>"


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of a text; only ASCII letters change case."""
    return (text or "").encode().lower().translate(_SEPARATORS).split()


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash for each run of ``size`` words; a shorter text is one run."""
    size = min(size, len(words))
    each = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = len(each) - size + 1
    mixed = np.zeros(n, np.uint64)
    for i in range(size):
        mixed = (mixed ^ each[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def _bit_sums(hashes: np.ndarray) -> np.ndarray:
    """Running sums of the hash bits as +1 and -1, with a leading row of zeros."""
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    return np.vstack([np.zeros((1, 64), np.int32), np.cumsum(2 * bits - 1, axis=0, dtype=np.int32)])


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1).view(">u8").ravel().astype(np.uint64)


class ItemIndex:
    """Benchmark items by their number of shingles, with a block index of their fingerprints."""

    def __init__(self, items: list[tuple[int | None, str]], size: int, similarity: float, radius: int, blocks: int):
        self.size, self.similarity, self.radius, self.blocks = size, similarity, radius, blocks
        self.width = 64 // blocks
        self.flips = [sum(1 << b for b in bits) for n in range(radius // blocks + 1) for bits in combinations(range(self.width), n)]
        self.known: set[bytes] = set()
        self.by_length: dict[int, list[tuple[tuple, int, Counter]]] = defaultdict(list)
        self.tables: dict[int, list[dict[int, list[int]]]] = {}
        short = size
        for item_id, text in items:
            if words := words_of(text):
                short = min(short, len(words))
                self.known.update(words)
                hashes = shingle_hashes(words, size)
                print_ = int(_fingerprints(_bit_sums(hashes)[-1:])[0])
                key = (1, 0, b" ".join(words)) if item_id is None else (0, item_id, b"")
                self.by_length[len(words)].append((key, print_, Counter(hashes.tolist())))
        self.run = short
        #: Shingles that a text shares at least with any item it contains.
        self.fewest = min((similarity * max(1, n - size + 1) for n in self.by_length), default=1)
        for length, entries in self.by_length.items():
            tables = [defaultdict(list) for _ in range(blocks)]
            for i, (_, print_, _) in enumerate(entries):
                for table, value in zip(tables, self._parts(print_)):
                    table[value].append(i)
            self.tables[length] = tables
        every = {h for entries in self.by_length.values() for _, _, counts in entries for h in counts}
        self.shingles = np.sort(np.fromiter(every, np.uint64, len(every)))
        #: The shingles of the items of one length.
        self.of_length = {
            n: np.array(sorted({h for _, _, counts in entries for h in counts}), np.uint64)
            for n, entries in self.by_length.items()
        }

    def _parts(self, print_: int) -> list[int]:
        return [print_ >> (i * self.width) & (1 << self.width) - 1 for i in range(self.blocks)]

    def near(self, length: int, print_: int) -> set[int]:
        """Items of that length whose fingerprint lies within the radius."""
        found: set[int] = set()
        for table, value in zip(self.tables[length], self._parts(print_)):
            if len(table) < len(self.flips):
                close = [v for v in table if (v ^ value).bit_count() <= self.radius // self.blocks]
            else:
                close = [v for f in self.flips if (v := value ^ f) in table]
            found.update(*[table[v] for v in close])
        return {i for i in found if (self.by_length[length][i][1] ^ print_).bit_count() <= self.radius}

    def _windows(self, words: list[bytes]) -> Iterator[tuple[int, int, np.ndarray]]:
        """Item length, shingles in a window and shingle hashes, for every length that fits."""
        full = shingle_hashes(words, self.size) if len(words) >= self.size else None
        for length in self.by_length:
            if self.size <= length <= len(words):
                yield length, length - self.size + 1, full
            elif length < self.size and length <= len(words):
                yield length, 1, shingle_hashes(words, length)
            elif full is not None and len(full) >= self.similarity * (length - self.size + 1):
                yield length, len(full), full

    def matches(self, text: str | None) -> list[dict]:
        """The best window of every item that the text contains."""
        words = words_of(text)
        known = np.fromiter(map(self.known.__contains__, words), bool, len(words))
        # A shingle of an item needs as many known words in a row; too few such places end the search.
        ends = np.cumsum(np.r_[0, known])
        if len(words) < self.run or (ends[self.run :] - ends[: -self.run] == self.run).sum() < self.fewest:
            return []
        best: dict[tuple, dict] = {}
        hits, of = None, None
        for length, count, hashes in self._windows(words):
            if hashes is not of:
                at = np.searchsorted(self.shingles, hashes).clip(max=len(self.shingles) - 1)
                hits, of = np.flatnonzero(self.shingles[at] == hashes), hashes
            if len(hits) < self.similarity * count:
                continue
            own = self.of_length[length]
            same = own[np.searchsorted(own, hashes[hits]).clip(max=len(own) - 1)] == hashes[hits]
            if same.sum() < self.similarity * count:
                continue
            shared = np.zeros(len(hashes) + 1, np.int64)
            shared[hits + 1] = same
            shared = np.cumsum(shared)
            windows = np.flatnonzero(shared[count:] - shared[:-count] >= self.similarity * count)
            if not len(windows):
                continue
            low, high = windows[0], windows[-1] + count
            sums = _bit_sums(hashes[low:high])
            prints = _fingerprints(sums[windows - low + count] - sums[windows - low])
            for start, print_ in zip(windows.tolist(), prints.tolist()):
                for i in self.near(length, print_):
                    key, _, counts = self.by_length[length][i]
                    own = Counter(hashes[start : start + count].tolist())
                    same = (own & counts).total()
                    similarity = same / (count + counts.total() - same)
                    if similarity >= self.similarity and similarity > best.get(key, {"similarity": 0})["similarity"]:
                        item_id, n_words = None if key[0] else key[1], min(length, len(words))
                        best[key] = {"item_id": item_id, "similarity": similarity, "first_word": start, "n_words": n_words}
        return [best[k] for k in sorted(best)]


def _matcher(index: Broadcast):
    """A column function that gives the matches of a text with the items of ``index``."""
    fields = {"item_id": pa.int64(), "similarity": pa.float64(), "first_word": pa.int64(), "n_words": pa.int64()}

    @F.arrow_udf(_MATCHES)
    def matches(texts: pa.Array) -> pa.Array:
        find = index.value.matches
        return pa.array([find(t.as_py()) for t in texts], pa.list_(pa.struct(list(fields.items()))))

    return matches


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    size: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    radius: int = RADIUS,
    item_block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with ``benchmark_matches``: the items each text contains and where.

    ``benchmark`` has ``item_id`` and ``text``. A column of that name is replaced.
    """
    items = benchmark.where("text is not null").select("item_id", "text")
    identity = F.coalesce(F.col("item_id").cast("string"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // item_block_bytes + 1
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64(identity), F.lit(blocks)) == block).collect()
        index = ItemIndex([tuple(r) for r in part], size, similarity, radius, BLOCKS)
        found.append(_matcher(docs.sparkSession.sparkContext.broadcast(index))(F.col("text")))
    return docs.withColumn("benchmark_matches", F.concat(*found) if blocks > 1 else found[0])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **parameters: float) -> DataFrame:
    """The documents that contain no benchmark item, all columns kept."""
    marked = with_benchmark_matches(docs, benchmark, **parameters)
    return marked.where(F.size("benchmark_matches") == 0).select(*docs.columns)


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for every benchmark item that a document contains."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = with_benchmark_matches(docs, load_table(spark, tables_dir, "benchmark"))
    return marked.select("doc_id", F.inline("benchmark_matches"))
