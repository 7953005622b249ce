"""Periodic runs against a search of every period.  All texts are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from receiptlens.llm import periodic_runs


def every_run(words):
    """(start, length, period) of all stretches that repeat four times and have six words, by trying each period."""
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        same = [words[i] == words[i + period] for i in range(n - period)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                length = i + period - start
                smaller = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
                if length >= max(6, 4 * period) and not smaller:
                    found.append((start, length, period))
                start = None
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(rng):
    words = []
    for _ in range(rng.randrange(4)):
        phrase = [rng.choice("abc") for _ in range(rng.randrange(1, 7))]
        words += [rng.choice("abcd") for _ in range(rng.randrange(4))] + (phrase * 9)[:rng.randrange(1, 9 * len(phrase))]
    return words


def test_lyndon_lengths_equal_a_plain_search():
    rng = random.Random(1)
    for _ in range(300):
        codes = [rng.randrange(3) for _ in range(rng.randrange(1, 14))]
        plain = [max(j - i for j in range(i + 1, len(codes) + 1) if all(codes[i:j] < codes[k:j] for k in range(i + 1, j)))
                 for i in range(len(codes))]
        assert periodic_runs.lyndon_lengths(codes) == plain


def test_runs_and_collapsed_texts_equal_a_plain_search(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "one", "la " * 6, "la " * 5, "日 本 " * 4, *(" ".join(repetitive(rng)) for _ in range(300))]
    rows = [*enumerate(texts), (4, texts[4]), (None, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).withColumn("runs", F.lit(0))
    got = periodic_runs.periodic_runs(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        words = (texts[4 if row.doc_id is None else row.doc_id] or "").split()
        want = every_run(words)
        repeated = {i for start, length, period in want for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == want
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_long_texts_take_time_in_proportion():
    n = 200_000
    assert periodic_runs.runs(np.zeros(n, np.int64)) == [(0, n, 1)]
    assert periodic_runs.runs(np.arange(n) % 1000) == [(0, n, 1000)]
    assert periodic_runs.runs(np.arange(n)) == []


def test_no_documents(spark):
    assert periodic_runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
