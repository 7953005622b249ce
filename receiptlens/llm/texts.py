"""Shared helpers of the text operators.

Operators read the columns ``doc_id`` and ``text`` of a documents table.  Other
columns are never inputs, so a table may carry any others under any names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.session import ship_package
from receiptlens.sources.tables import read_table

#: Characters worked on at a time inside a task, so that memory does not grow with the Arrow batch.
SLICE_CHARS = 1_000_000
#: Largest Arrow batch between the JVM and a Python worker.
BATCH_BYTES = 8 << 20


#: Turns every ASCII byte that is not a letter or digit into a blank.
WORDS_ONLY = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def plain_words(text: str) -> list[bytes]:
    """The words of a text in lower case, split at blanks and ASCII punctuation."""
    return text.lower().encode("utf-8", "replace").translate(WORDS_ONLY).split()


def prepare(spark: SparkSession) -> None:
    """Make the package known to Python workers, and let them take texts in batches of a few megabytes."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """The wanted names, each lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        out.append(name)
    return out


def row_key() -> Column:
    """The id and a hash of the text, as one value that equals itself when the id is NULL."""
    return F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"))


def in_fold(folds: int, remainder: int) -> Column:
    """True where crc32 of the id, written as text, leaves ``remainder``; false for a NULL id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == remainder, F.lit(False))


def slices(texts: list[str], chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Consecutive pieces of a list of texts, each of about ``chars`` characters (one text at least)."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= chars:
            yield held
            held, size = [], 0
    if held:
        yield held


def per_text(start: Callable[[], Callable[[list[str]], pd.DataFrame]], schema: str) -> Callable[[str], Column]:
    """A column function that works on whole texts, NULL read as empty.

    ``start`` runs once per task and returns a function from a list of texts to
    a frame with one row per text, in order.
    """

    @F.pandas_udf(schema)
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        work = start()
        for batch in batches:
            parts = [work(part) for part in slices(batch.fillna("").tolist())]
            yield pd.concat(parts, ignore_index=True) if parts else work([])

    return apply


def with_results(docs: DataFrame, function: Callable[[str], Column], *more: Column) -> DataFrame:
    """``doc_id``, the ``more`` columns and the fields that ``function`` makes of the text."""
    prepare(docs.sparkSession)
    extra = [f"more_{i}" for i in range(len(more))]
    made = docs.select("doc_id", *[c.alias(n) for c, n in zip(more, extra)], function("text").alias("made"))
    return made.select("doc_id", *extra, "made.*")


def labelled_sample(docs: DataFrame, targets: DataFrame, rows: int) -> DataFrame:
    """``text`` and ``target`` of at most ``rows`` labelled documents, picked by a hash of their id.

    ``targets`` holds ``doc_id`` and ``target``.  Only its picked rows, at most
    ``rows``, are broadcast to find their texts.
    """
    picked = (targets.where("doc_id IS NOT NULL AND target IS NOT NULL")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "target").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", "target")


def fit_in_task(sample: DataFrame, fit: Callable[[list[str], list], bytes]) -> bytes:
    """Run ``fit(texts, targets)`` over a bounded sample in one executor task; returns the model's bytes.

    The sample is put in the order of a hash of the ids first, so the same rows always give the same model.
    """
    prepare(sample.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches) or [pd.DataFrame({"text": [], "target": []})], ignore_index=True)
        yield pd.DataFrame({"model": [fit(rows["text"].fillna("").tolist(), rows["target"].tolist())]})

    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text", "target")
    found = ordered.select("text", "target").mapInPandas(run, "model binary").collect()
    return bytes(found[0]["model"]) if found else fit([], [])
