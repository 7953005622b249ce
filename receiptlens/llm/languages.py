"""Language of texts and of the spans inside mixed-language texts.

A word (a run of letters) gets a score per language from its letter trigrams,
after its script has ruled out the languages that are not written in it.  A
Viterbi pass over the words, with a penalty for every change of language,
labels spans; the language with the most words is the text's.
"""

from __future__ import annotations

import functools
import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.llm.texts import documents, fit_in_task, free_names, in_fold, labelled_sample, per_text, prepare, with_results

UNKNOWN = "und"
TRIGRAMS = 1 << 18
#: What a change of language costs, in natural-log units of word scores.
SWITCH = 12.0
#: Documents that are learned from, at most.
SAMPLE_ROWS = 8_000
#: A language is written in a script if this share of its learned letters is.
SCRIPT_SHARE = 0.01

#: First code point of consecutive ranges and the script each range belongs to; 0 stands for any other script.
SCRIPT_STARTS = [
    (0x0000, 1),  # Latin
    (0x0370, 2),  # Greek
    (0x0400, 3),  # Cyrillic
    (0x0530, 4),  # Armenian
    (0x0590, 5),  # Hebrew
    (0x0600, 6),  # Arabic
    (0x0780, 0),
    (0x0900, 7),  # Indic
    (0x0E00, 8),  # Thai and Lao
    (0x0F00, 0),
    (0x10A0, 9),  # Georgian
    (0x1100, 10),  # Hangul
    (0x1200, 0),
    (0x1E00, 1),  # Latin
    (0x1F00, 2),  # Greek
    (0x2000, 0),
    (0x3040, 11),  # Kana
    (0x3100, 0),
    (0x3400, 12),  # Han
    (0xA000, 0),
    (0xAC00, 10),  # Hangul
    (0xD7B0, 0),
]
SCRIPTS = 13


@functools.cache
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def words_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Trigram of every letter, where each word starts among them, each word's text and its script."""
    low = [t.lower() for t in texts]
    c = np.frombuffer(("\n" + "\n".join(low) + "\n").encode("utf-32-le", "replace"), np.uint32)
    is_letter = letters()[c]
    c = np.where(is_letter, c, 0).astype(np.uint64)
    at = np.flatnonzero(is_letter)
    mixed = c[at - 1] * np.uint64(0x9E3779B97F4A7C15) + c[at] * np.uint64(0xC2B2AE3D27D4EB4F) + c[at + 1] * np.uint64(0x165667B19E3779F9)
    starts = np.flatnonzero(~is_letter[at - 1])
    ends = np.cumsum([len(t) + 1 for t in low])
    first = at[starts]
    owner = np.searchsorted(ends, first - 1, side="right")
    firsts = np.array([a for a, _ in SCRIPT_STARTS])
    script = np.array([s for _, s in SCRIPT_STARTS])[np.searchsorted(firsts, c[first], side="right") - 1]
    return (mixed >> np.uint64(46)).astype(np.int64), starts, owner, script


def fit(texts: list[str], langs: list[str]) -> bytes:
    """Trigram log-probabilities per language and the scripts that each is written in."""
    names = sorted(set(langs))
    table, uses = np.zeros((TRIGRAMS, len(names)), np.float32), np.zeros((SCRIPTS, len(names)), bool)
    for k, name in enumerate(names):
        counts, scripts = np.full(TRIGRAMS, 0.1), np.zeros(SCRIPTS)
        for text, lang in zip(texts, langs):
            if lang == name:
                trigram, starts, _, script = words_of([text])
                counts += np.bincount(trigram, minlength=TRIGRAMS) if len(trigram) > 10_000 else 0
                if len(trigram) <= 10_000:
                    np.add.at(counts, trigram, 1)
                scripts += np.bincount(script, weights=np.diff(starts, append=len(trigram)), minlength=SCRIPTS)
        table[:, k] = np.log(counts / counts.sum())
        uses[:, k] = scripts > SCRIPT_SHARE * max(scripts.sum(), 1)
    return pickle.dumps((names, table, uses))


def one_language(scores: np.ndarray) -> int | None:
    """The language of all words if no change of language can pay, else None.

    If no stretch of words gains more than half a penalty in another language,
    every path with changes loses at least as much as it gains.
    """
    best = int(scores.sum(axis=0).argmax())
    gains = np.cumsum(np.vstack([np.zeros(scores.shape[1]), scores - scores[:, [best]]]), axis=0)
    return best if (gains - np.minimum.accumulate(gains, axis=0)).max() <= SWITCH / 2 else None


def best_path(scores: np.ndarray) -> np.ndarray:
    """Viterbi: the language of every word on the path with the highest score less penalties."""
    n, value = len(scores), scores[0].astype(float).tolist()
    came, ks = [], range(scores.shape[1])
    for row in scores[1:].tolist():
        top = max(ks, key=value.__getitem__)
        least = value[top] - SWITCH
        came.append([k if value[k] >= least else top for k in ks])
        value = [(v if v >= least else least) + s for v, s in zip(value, row)]
    path = np.empty(n, np.int64)
    path[-1] = k = max(ks, key=value.__getitem__)
    for i in range(n - 2, -1, -1):
        path[i] = k = came[i][k]
    return path


def labeller(model: bytes):
    """Column function from a text to ``lang_pred``, ``score``, ``span_ends`` and ``span_langs``.

    ``score`` is the share of words in the predicted language.  Span i runs from
    the end of the one before up to word number ``span_ends[i]``.  A model that
    has learned no language leaves all words in one span of unknown language.
    """

    def start():
        names, table, uses = pickle.loads(model)

        def label(scores):
            if not len(scores):
                return UNKNOWN, 0.0, [], []
            if not names:
                return UNKNOWN, 0.0, [len(scores)], [UNKNOWN]
            if (only := one_language(scores)) is not None:
                return names[only], 1.0, [len(scores)], [names[only]]
            path = best_path(scores)
            ends = np.append(np.flatnonzero(np.diff(path)) + 1, len(path))
            counts = np.bincount(path, minlength=len(names))
            return names[counts.argmax()], counts.max() / len(path), ends.tolist(), [names[k] for k in path[ends - 1]]

        def work(texts):
            trigram, starts, owner, script = words_of(texts)
            scores = np.add.reduceat(table.take(trigram, axis=0), starts, axis=0) if len(starts) else np.zeros((0, len(names)))
            allowed = uses[script]
            scores = np.where(allowed | ~allowed.any(axis=1, keepdims=True), scores, scores.min(initial=0) - SWITCH)
            cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
            return pd.DataFrame([label(scores[a:b]) for a, b in zip(cuts[:-1], cuts[1:])],
                                columns=["lang_pred", "score", "span_ends", "span_langs"])

        return work

    return per_text(start, "lang_pred string, score double, span_ends array<int>, span_langs array<string>")


def train(docs: DataFrame, rows: int = SAMPLE_ROWS) -> bytes:
    """Learn from at most ``rows`` documents whose ``lang`` is not NULL."""
    return fit_in_task(labelled_sample(docs, docs.select("doc_id", F.col("lang").alias("target")), rows), fit)


def with_known_language(docs: DataFrame, model: bytes) -> DataFrame:
    """The documents that can have a language, learned or not; those without a single letter go."""
    prepare(docs.sparkSession)
    (found,) = free_names(docs, "found_language")
    return docs.withColumn(found, labeller(model)("text")).where(F.size(F.col(found)["span_ends"]) > 0).drop(found)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score and the spans.

    Learns from documents outside the held-out quarter.  NULL texts and texts
    without a letter are ``und`` with score 0; repeated rows are labelled each;
    an empty table gives an empty result.
    """
    docs = documents(spark, data_dir)
    labelled = with_results(docs, labeller(train(docs.where(~in_fold(4, 2)))), in_fold(4, 2))
    return labelled.withColumnRenamed("more_0", "held_out")
