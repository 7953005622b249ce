"""Toxicity scores from a sparse linear model over hashed word n-grams and skip-grams.

The model is a logistic regression trained with FTRL-proximal: every
coordinate has its own learning rate and an L1 penalty keeps most weights at
zero, so what is sent to the executors is a short list of (feature, weight).
Features are the words of a text (ASCII punctuation dropped, lower case), the
pairs of neighbouring words, and the pairs with one or two words between.
Each feature counts once per text.
"""

from __future__ import annotations

import pickle
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.llm.texts import documents, fit_in_task, in_fold, labelled_sample, per_text, plain_words, with_results
from receiptlens.sources.tables import read_table

BITS = 20
#: Labelled documents that are learned from, at most.
SAMPLE_ROWS = 12_000
TOXIC_FROM = 0.7
ALPHA, BETA, L1, L2, PASSES = 0.3, 1.0, 2.0, 1.0, 2

def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature) of every occurrence; feature 0 is present in every text."""
    words = [plain_words(t) for t in texts]
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    h = np.fromiter((zlib.crc32(w) for ws in words for w in ws), dtype=np.uint64, count=int(sizes.sum()))
    owners, found = [np.arange(len(texts)), owner], [np.zeros(len(texts), np.uint64), h]
    for gap in (1, 2, 3):
        same = owner[gap:] == owner[:-gap]
        owners.append(owner[gap:][same])
        found.append((h[:-gap] * np.uint64(0x9E3779B97F4A7C15) + h[gap:] * np.uint64(2 * gap + 1))[same])
    mixed = np.concatenate(found[1:]) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - BITS)
    return np.concatenate(owners), np.concatenate([found[0], np.maximum(mixed, 1)]).astype(np.int64)


def fit(texts: list[str], labels: list[int]) -> bytes:
    """Learn the weights; returns the pickled (features, weights) that are not zero."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(at):
        zs = z[at]
        shrunk = np.sign(zs) * np.maximum(np.abs(zs) - np.where(at == 0, 0, L1), 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    seen = [np.unique(features([t])[1]) for t in texts]
    for _ in range(PASSES):
        for at, y in zip(seen, labels):
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - y
            rate = (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / ALPHA
            z[at] += error - rate * w
            n[at] += error * error
    every = weights(np.arange(1 << BITS))
    kept = np.flatnonzero(every)
    return pickle.dumps((kept.astype(np.int32), every[kept].astype(np.float32)))


def scorer(model: bytes):
    """Column function from a text to its ``score``, the probability that it is toxic."""

    def start():
        at, weight = pickle.loads(model)
        dense = np.zeros(1 << BITS, np.float32)
        dense[at] = weight

        def work(texts):
            owner, feature = features(texts)
            hit = dense[feature] != 0
            pairs = np.unique((owner[hit] << BITS) | feature[hit])
            total = np.bincount(pairs >> BITS, weights=dense[pairs & ((1 << BITS) - 1)], minlength=len(texts))
            return pd.DataFrame({"score": 1 / (1 + np.exp(-np.clip(total, -30, 30)))})

        return work

    return per_text(start, "score double")


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> bytes:
    """Learn from at most ``rows`` documents with a 0/1 ``toxic`` in ``labels``."""
    return fit_in_task(labelled_sample(docs, labels.select("doc_id", F.col("toxic").alias("target")), rows), fit)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted.

    Learns from labelled documents outside the held-out third.  NULL and empty
    texts get the score of a text without any known word; repeated rows are
    scored each; an empty table gives an empty result.
    """
    docs = documents(spark, data_dir)
    model = train(docs, read_table(spark, data_dir, "labels").where(~in_fold(3, 1)))
    scored = with_results(docs, scorer(model), in_fold(3, 1))
    return scored.select("doc_id", F.col("more_0").alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
