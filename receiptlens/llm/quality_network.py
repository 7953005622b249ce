"""Document quality from a small byte-level convolutional network written in numpy.

A text's UTF-8 bytes are cut into overlapping chunks that together cover all of
it.  Learned filters of four bytes slide over each chunk; each filter's largest
response is kept (max-pooling), a hidden layer turns the pooled responses into
the chunk's log-odds, and the mean over all chunks gives one probability.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.llm.texts import documents, fit_in_task, in_fold, labelled_sample, per_text, with_results
from receiptlens.sources.tables import read_table

CHUNK, WIDTH, FILTERS, HIDDEN = 256, 4, 24, 16
STEP = CHUNK - WIDTH + 1
#: Labelled documents that are learned from, at most.
SAMPLE_ROWS = 8_000
GOOD_FROM = 0.3
PASSES, BATCH, RATE = 4, 32, 0.005


def chunks(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The chunks of all texts as rows of bytes, and the number of each chunk's text; zeros fill the last chunk."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    flat = np.frombuffer(b"".join(b + bytes(CHUNK) for b in raw) or bytes(CHUNK), np.uint8)
    counts = np.array([max(1, -(-(len(b) - WIDTH + 1) // STEP)) for b in raw], np.int64)
    begins = np.cumsum([0] + [len(b) + CHUNK for b in raw])[:-1].astype(np.int64)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(begins, counts) + within * STEP
    return np.lib.stride_tricks.sliding_window_view(flat, CHUNK)[starts], np.repeat(np.arange(len(texts)), counts)


def pooled(tables: np.ndarray, codes: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest response of every filter in every chunk, and the place where it was.

    ``codes`` has a row per place and a column per chunk; a response at place p
    sums ``tables[k][codes[p + k * gap]]``.
    """
    n = codes.shape[1]
    best, where = np.full((n, FILTERS), -np.inf, np.float32), np.zeros((n, FILTERS), np.int64)
    here, more, better = np.empty_like(best), np.empty_like(best), np.empty(best.shape, bool)
    for p in range(STEP):
        tables[0].take(codes[p], axis=0, out=here, mode="clip")
        for k in range(1, len(tables)):
            tables[k].take(codes[p + k * gap], axis=0, out=more, mode="clip")
            np.add(here, more, out=here)
        np.greater(here, best, out=better)
        np.copyto(best, here, where=better)
        np.copyto(where, p, where=better)
    return best, where


def log_odds(net: dict, peaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(np.maximum(peaks + net["b0"], 0) @ net["w1"] + net["b1"], 0)
    return hidden @ net["w2"] + net["b2"], hidden


def fit(texts: list[str], labels: list[int]) -> bytes:
    """Train with Adam on small batches of whole documents; returns the pickled weights."""
    rng = np.random.default_rng(7)
    net = {"table": rng.normal(0, 0.3, (WIDTH, 256, FILTERS)), "b0": np.zeros(FILTERS),
           "w1": rng.normal(0, 0.3, (FILTERS, HIDDEN)), "b1": np.zeros(HIDDEN),
           "w2": rng.normal(0, 0.3, HIDDEN), "b2": np.zeros(1)}
    net = {k: v.astype(np.float32) for k, v in net.items()}
    first, second = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    y, step = np.array(labels, np.float32), 0
    for _ in range(PASSES):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            batch, step = order[at:at + BATCH], step + 1
            x, owner = chunks([texts[i] for i in batch])
            peaks, where = pooled(net["table"], x.T.astype(np.intp), 1)
            odds, hidden = log_odds(net, peaks)
            per_text_chunks = np.bincount(owner, minlength=len(batch))
            doc = np.bincount(owner, weights=odds, minlength=len(batch)) / per_text_chunks
            error = (1 / (1 + np.exp(-np.clip(doc, -30, 30))) - y[batch]) / len(batch)
            d_odds = (error / per_text_chunks)[owner].astype(np.float32)
            d_hidden = np.outer(d_odds, net["w2"]) * (hidden > 0)
            active = np.maximum(peaks + net["b0"], 0)
            d_pooled = (d_hidden @ net["w1"].T) * (active > 0)
            grads = {"w2": hidden.T @ d_odds, "b2": d_odds.sum(keepdims=True), "w1": active.T @ d_hidden,
                     "b1": d_hidden.sum(0), "b0": d_pooled.sum(0), "table": np.zeros_like(net["table"])}
            rows, filters = np.arange(len(x))[:, None], np.arange(FILTERS)[None, :]
            for j in range(WIDTH):
                np.add.at(grads["table"][j], (x[rows, where + j], filters), d_pooled)
            for k, g in grads.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                net[k] -= RATE * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return pickle.dumps(net)


def scorer(model: bytes):
    """Column function from a text to its ``score``, the probability of good quality."""

    def start():
        net = pickle.loads(model)
        # One table row per pair of bytes halves the lookups.
        pairs = [(net["table"][k][:, None] + net["table"][k + 1][None]).reshape(65536, FILTERS) for k in (0, 2)]

        def work(texts):
            x, owner = chunks(texts)
            peaks = np.empty((len(x), FILTERS), np.float32)
            for i in range(0, len(x), 512):
                codes = x[i:i + 512].T.astype(np.intp)
                peaks[i:i + 512] = pooled(pairs, codes[:-1] * 256 + codes[1:], 2)[0]
            odds, _ = log_odds(net, peaks)
            mean = np.bincount(owner, weights=odds, minlength=len(texts)) / np.maximum(np.bincount(owner, minlength=len(texts)), 1)
            return pd.DataFrame({"score": 1 / (1 + np.exp(-np.clip(mean, -30, 30)))})

        return work

    return per_text(start, "score double")


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> bytes:
    """Learn from at most ``rows`` documents with a 0/1 ``quality`` in ``labels``."""
    return fit_in_task(labelled_sample(docs, labels.select("doc_id", F.col("quality").alias("target")), rows), fit)


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted.

    Learns from labelled documents outside the held-out fifth.  NULL and empty
    texts are scored as one chunk of zeros; repeated rows are scored each; an
    empty table gives an empty result.
    """
    docs = documents(spark, data_dir)
    model = train(docs, read_table(spark, data_dir, "labels").where(~in_fold(5, 0)))
    scored = with_results(docs, scorer(model), in_fold(5, 0))
    return scored.select("doc_id", F.col("more_0").alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
