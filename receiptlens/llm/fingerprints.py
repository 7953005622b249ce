"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of 64 bits are linked at a Hamming distance of at most three.
They are cut into two halves, so one half of any linked pair differs by one bit
at most.  Each half is indexed under its 32 variants with one bit left out:
halves that differ by one bit share the variant without it.  An equality join
on the variants finds the candidates, which are then verified.

Buckets of more than ``BUCKET`` fingerprints are not compared pair by pair.
Their members are linked through points in between: fingerprints within three
bits always have a point that is one bit or less from one and two or less from
the other, so everything within two bits of a point is linked to a fingerprint
within one bit of it.  That work grows in proportion to the members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from receiptlens.llm.components import components
from receiptlens.llm.texts import documents, free_names, per_text, row_key, with_results
from receiptlens.session import ensure_checkpoint_dir

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
#: Largest bucket of one variant that is compared pair by pair.
BUCKET = 200

#: All 64-bit masks with at most two bits set, those with at most one first.
NEAR = np.array([sum(1 << b for b in bits) for n in range(3) for bits in combinations(range(64), n)], np.uint64)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash over the word shingles of a text, as a signed 64-bit number; 0 without words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    n = max(1, len(words) - shingle_words + 1)
    starts = [0, *ends[:n - 1].tolist()]
    stops = (ends[-n:] - 1).tolist()
    hashes = np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, map(slice, starts, stops)), repeat(SEED)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 4096):
        ones += np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprinter(shingle_words: int = SHINGLE_WORDS):
    def start():
        return lambda texts: pd.DataFrame({"fingerprint": [fingerprint(t, shingle_words) for t in texts]}, dtype="int64")

    return per_text(start, "fingerprint long")


def variants(prints: DataFrame) -> DataFrame:
    """One row per fingerprint, half and left-out bit: ``variant`` and ``print``."""
    cut = prints.select("print", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit"))
    # The half that holds the left-out bit, with that bit cleared, hashed with the bit's number.
    return cut.select(F.expr("""
        xxhash64(bit, if(bit < 32, print & 4294967295L, shiftrightunsigned(print, 32))
                      & ~shiftleft(1L, bit % 32))""").alias("variant"), "print")


def _in_between(prints: DataFrame) -> DataFrame:
    """Links between fingerprints of large buckets, through the points around them."""

    def points(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                own = batch["print"].to_numpy()[at:at + 256].view(np.uint64)
                yield pd.DataFrame({"point": (own[:, None] ^ NEAR).ravel().view(np.int64),
                                    "print": np.repeat(own, len(NEAR)).view(np.int64),
                                    "close": np.tile(np.arange(len(NEAR)) <= 64, len(own))})

    around = prints.mapInPandas(points, "point long, print long, close boolean")
    met = around.groupBy("point").agg(F.min(F.when(F.col("close"), F.col("print"))).alias("a"),
                                      F.collect_set("print").alias("prints"))
    # A point has at most one fingerprint per mask around it, so its set is bounded.
    return met.where("a IS NOT NULL AND size(prints) > 1").select("a", F.explode("prints").alias("b")).where("a != b").distinct()


def links(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that connect all those within three bits of each other."""
    spark = prints.sparkSession
    ensure_checkpoint_dir(spark)
    # The index has 64 rows per fingerprint, so the few bytes of a fingerprint are spread over all tasks first.
    # They are dealt by a hash: rows grouped by fingerprint would count as dealt by it and stay together in a few tasks.
    spread = prints.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), F.xxhash64("print"))
    crowded = variants(spread).groupBy("variant").count().where(F.col("count") > BUCKET).select("variant").checkpoint()
    # Both sides of the join read one shuffle of the index.
    calm = variants(spread).repartition("variant").join(crowded, "variant", "left_anti")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    found = (calm.select("variant", F.col("print").alias("a")).join(calm.select("variant", F.col("print").alias("b")), "variant")
             .where((F.col("a") < F.col("b")) & near).select("a", "b"))
    if crowded.isEmpty():
        return found
    return found.unionByName(_in_between(variants(spread).join(crowded, "variant").select("print").distinct()))


def _grouped(docs: DataFrame, shingle_words: int, *more: Column) -> DataFrame:
    """The result of ``near_duplicates``, the ``more`` columns and ``root``, a fingerprint that names the component."""
    ensure_checkpoint_dir(docs.sparkSession)
    printed = with_results(docs, fingerprinter(shingle_words), *more).checkpoint()
    first = printed.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("first"))
    rooted = first.join(components(links(first.select("print"))), F.col("print") == F.col("node"), "left")
    rooted = rooted.select("print", "first", F.coalesce("root", "print").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select(F.col("print").alias("fingerprint"), "root", "component_id")
    return printed.join(named, "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint and component_id of every document.

    ``component_id`` is the smallest doc_id that can be reached over links of at
    most three differing bits.  Texts without words (NULL too) have fingerprint
    zero and are linked like any other.  Repeated rows give a row each; a NULL
    doc_id is linked but never names a component that has another id.
    """
    return _grouped(docs, shingle_words).select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of every component, the one with the smallest doc_id; other columns stay as they are.

    A row without a doc_id stays only if no row of its component has one.
    """
    key, kept, place = free_names(docs, "row_key", "kept_key", "place")
    rows = _grouped(docs, shingle_words, row_key())
    first = rows.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), F.col("more_0").alias("key"))).alias("first"))
    left = docs.withColumn(key, row_key()).join(first.select(F.col("first.key").alias(kept)), F.col(key) == F.col(kept), "left_semi")
    # Rows that repeat both id and text have one key.
    order = Window.partitionBy(key).orderBy(key)
    return left.withColumn(place, F.row_number().over(order)).where(F.col(place) == 1).select(*docs.columns)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint, as 16 hexadecimal digits, and component of every document."""
    return near_duplicates(documents(spark, data_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
