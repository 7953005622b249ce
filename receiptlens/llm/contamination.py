"""Benchmark items inside documents.

Every window of a document that is as long as an item could hold it.  Windows
that share a word shingle with an item of their length get a SimHash
fingerprint; the fingerprints of the items are indexed in blocks, of which at
least one lies within a few bits for any pair inside the radius, so the lookup
misses none of those.  Candidates are verified with the exact similarity of the
two bags of shingles, repeats counted.  A document that is shorter than an item
is compared with it as a whole.
"""

from __future__ import annotations

import functools
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.llm.texts import documents, free_names, plain_words, prepare, row_key
from receiptlens.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR = 0.8
#: Largest Hamming distance of a candidate.  Bags with a similarity of 0.8 differ in about 10 of 64 bits.
RADIUS = 20
BLOCKS = 7
#: Items sent to the executors at a time; larger benchmarks take several passes.
ITEMS_AT_ONCE = 20_000

EDGES = [64 * k // BLOCKS for k in range(BLOCKS + 1)]


def shingles(text: str) -> np.ndarray:
    """A 64-bit hash of every run of five words."""
    words = plain_words(text)
    n = len(words) - SHINGLE_WORDS + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    mixed = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        mixed = (mixed ^ h[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def prints(hashes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of every window of ``size`` consecutive shingles, as 64 bits."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    ones = np.vstack([np.zeros((1, 64), np.int64), bits.cumsum(axis=0, dtype=np.int64)])
    return 2 * (ones[size:] - ones[:-size]) > size


def _blocks(bits: np.ndarray) -> list[tuple[int, ...]]:
    return [tuple(bits[a:b].astype(int)) for a, b in zip(EDGES, EDGES[1:])]


class Items:
    """Benchmark items of at least five words, indexed by shingle and by fingerprint block."""

    def __init__(self, rows: tuple[tuple[int, str], ...]):
        self.items = [(item, s) for item, text in rows if len(s := shingles(text or ""))]
        self.bags = [Counter(s.tolist()) for _, s in self.items]
        self.prints = np.array([prints(s, len(s))[0] for _, s in self.items]).reshape(-1, 64)
        self.sizes = defaultdict(set)  # shingle -> sizes of the items that hold it
        self.holders = defaultdict(list)  # shingle -> items that hold it
        self.index = defaultdict(set)  # (size, block number, block) -> items within the block's share of the radius
        for k, (_, s) in enumerate(self.items):
            for one in s.tolist():
                self.sizes[one].add(len(s))
            for one in self.bags[k]:
                self.holders[one].append(k)
            for b, block in enumerate(_blocks(self.prints[k])):
                for flips in (f for n in range(RADIUS // BLOCKS + 1) for f in combinations(range(len(block)), n)):
                    self.index[len(s), b, tuple(bit ^ (i in flips) for i, bit in enumerate(block))].add(k)
        self.longest = max((len(s) for _, s in self.items), default=0)
        self.marked = np.zeros(1 << 20, bool)
        self.marked[[one >> 44 for one in self.sizes]] = True

    def found_in(self, text: str) -> dict[int, tuple[float, int]]:
        """item_id -> (similarity, first word) of the best window for every item in a text."""
        own, best = shingles(text), {}
        seeds = defaultdict(set)
        for p in np.flatnonzero(self.marked[own >> np.uint64(44)]).tolist():
            for size in self.sizes.get(int(own[p]), ()):
                seeds[size].update(range(max(0, p - size + 1), min(p, len(own) - size) + 1))
        for size, starts in seeds.items():
            for group in np.split(s := np.array(sorted(starts), np.int64), np.flatnonzero(np.diff(s) > 1) + 1):
                if not len(group):
                    continue
                low = int(group[0])
                for i, bits in enumerate(prints(own[low:int(group[-1]) + size], size)):
                    near = set().union(*(self.index.get((size, b, block), ()) for b, block in enumerate(_blocks(bits))))
                    for k in near:
                        if (bits != self.prints[k]).sum() <= RADIUS:
                            common = (Counter(own[low + i:low + i + size].tolist()) & self.bags[k]).total()
                            similar = common / (2 * size - common)
                            if similar >= SIMILAR:
                                item = self.items[k][0]
                                best[item] = max(best.get(item, (0.0, 0)), (similar, -(low + i)))
        if len(own) < self.longest:
            whole = Counter(own.tolist())
            for k in {k for one in whole for k in self.holders.get(one, ())}:
                item, s = self.items[k]
                if len(own) < len(s) and len(own) >= SIMILAR * len(s):
                    common = (whole & self.bags[k]).total()
                    similar = common / (len(own) + len(s) - common)
                    if similar >= SIMILAR:
                        best[item] = max(best.get(item, (0.0, 0)), (similar, 0))
        return {item: (similar, -start) for item, (similar, start) in best.items()}


@functools.lru_cache(maxsize=1)
def indexed(rows: tuple[tuple[int, str], ...]) -> Items:
    """The items' index; a worker process keeps it for its next tasks."""
    return Items(rows)


def _found(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The result of ``contaminated`` and a hash of each text."""
    prepare(docs.sparkSession)
    schema = "doc_id long, text_hash long, item_id long, similarity double, first_word int"

    def search(rows):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            items = indexed(rows)
            for batch in batches:
                found = [(doc, key, item, similar, start) for doc, key, text in zip(batch["doc_id"], batch["text_hash"], batch["text"]) if text
                         for item, (similar, start) in sorted(items.found_in(text).items())]
                made = pd.DataFrame(found, columns=["doc_id", "text_hash", "item_id", "similarity", "first_word"])
                yield made.astype({"doc_id": "Int64", "text_hash": "int64", "item_id": "Int64"})

        return docs.select(row_key().alias("key"), "text").select("key.*", "text").mapInPandas(run, schema)

    rows = benchmark.where("item_id IS NOT NULL").selectExpr("cast(item_id as bigint)", "text").toLocalIterator()
    found = None
    while part := tuple(tuple(r) for r in islice(rows, ITEMS_AT_ONCE)):
        found = search(part) if found is None else found.unionByName(search(part))
    return found if found is not None else docs.sparkSession.createDataFrame([], schema)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, similarity and first_word for every benchmark item that a document holds.

    Items of fewer than five words, NULL texts and empty texts match nothing.
    Repeated rows are reported each; an empty table on either side gives an
    empty result.
    """
    return _found(docs, benchmark).drop("text_hash")


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; other columns stay as they are.

    Every row is judged by its own text, whether its doc_id is NULL or repeated.
    """
    (gone,) = free_names(docs, "gone")
    found = _found(docs, benchmark).select(F.struct("doc_id", "text_hash").alias(gone)).distinct()
    return docs.join(found, row_key() == F.col(gone), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return contaminated(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
