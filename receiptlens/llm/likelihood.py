"""Probability of a text under a subword model that sums over all segmentations.

The pieces of an existing vocabulary get probabilities; a word's probability is
the sum over all ways to cut it into pieces of the product of their
probabilities, computed by a forward recursion in log space.  No piece runs
across the start of a word, so a text's log-probability is the sum over its
words and its end.

The vocabulary's own scores order the pieces and give the first estimate of
their probabilities.  Expectation maximisation over the word counts of the
training texts then fits them to the corpus.

Word counts can be as large as the corpus.  Only the ``FREQUENT`` most frequent
words are sent to the executors; all other words are joined with their counts.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from receiptlens.llm.texts import documents, in_fold, prepare, slices
from receiptlens.session import ensure_checkpoint_dir

#: Most frequent training words whose counts are held in every task.
FREQUENT = 150_000
#: Passes of expectation maximisation before the one over all words, and how many frequent words they see.
FIRST_PASSES, FITTED_FIRST = 6, 20_000
#: Expected count given to every piece beside what the corpus shows.
LEAST_COUNT = 0.01
#: Words solved in one go when all words are fitted, and characters of text scored in one go: larger arrays cost less per word.
SOLVED_TOGETHER, SCORED_TOGETHER = 40_000, 4_000_000

FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[bytes]:
    """Words in lower case (A-Z), split at ASCII white space, as UTF-8."""
    return text.encode("utf-8", "replace").lower().split()


class Lattice:
    """Pieces with natural-log probabilities, and the recursions over all segmentations of words.

    ``pieces`` starts with the end of a text, followed by one stand-in for the bytes of
    characters outside the vocabulary, then the pieces with a leading mark at words' starts.
    """

    def __init__(self, pieces: list[str], log_p: np.ndarray):
        self.log_p = log_p
        self.longest = max(map(len, pieces))
        keys = np.array([self._key(p) for p in pieces], np.uint64)
        keys[:2] = 0
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.marked = np.zeros(1 << 20, bool)
        self.marked[self.keys >> np.uint64(44)] = True

    @staticmethod
    def _key(piece: str) -> int:
        h = 0
        for c in piece:
            h = (h * int(FACTOR) + ord(c) + 1) % 2**64
        return h

    def _arcs(self, chars: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """For words of one length, by end: begin, end, and the words, pieces and log-probabilities of the arcs between."""
        n, length = chars.shape
        before = np.zeros((n, length + 1), np.uint64)
        for i in range(length):
            before[:, i + 1] = before[:, i] * FACTOR + chars[:, i] + np.uint64(1)
        powers = [pow(int(FACTOR), k, 2**64) for k in range(self.longest + 1)]
        for end in range(1, length + 1):
            for begin in range(max(0, end - self.longest), end):
                key = before[:, end] - before[:, begin] * np.uint64(powers[end - begin])
                at = np.flatnonzero(self.marked[key >> np.uint64(44)])
                place = np.minimum(np.searchsorted(self.keys, key[at]), len(self.keys) - 1)
                same = self.keys[place] == key[at]
                at, piece = at[same], self.order[place[same]]
                yield begin, end, at, piece, self.log_p[piece]
                if end - begin == 1:
                    other = np.setdiff1d(np.arange(n), at, assume_unique=True)
                    c = chars[other, begin]
                    size = 1 + (c > 0x7F).astype(int) + (c > 0x7FF) + (c > 0xFFFF)
                    yield begin, end, other, np.ones(len(other), np.int64), size * self.log_p[1]

    def refitted(self, used: np.ndarray, texts: int) -> np.ndarray:
        """Log-probabilities in proportion to the expected uses of the pieces and the number of texts that end."""
        total = used + LEAST_COUNT
        total[0] += texts
        return np.log(total / total.sum())

    def _by_length(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        marked = ["▁" + w.decode("utf-8", "replace") for w in words]
        sizes = np.fromiter(map(len, marked), np.int64, len(marked))
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            joined = "".join([marked[i] for i in at])
            yield at, np.frombuffer(joined.encode("utf-32-le"), np.uint32).reshape(-1, size).astype(np.uint64)

    def log_probability(self, words: list[bytes]) -> np.ndarray:
        """Natural-log probability of each word, all segmentations summed."""
        out = np.zeros(len(words))
        for at, chars in self._by_length(words):
            forward = np.full((chars.shape[1] + 1, len(at)), -np.inf)
            forward[0] = 0
            for begin, end, w, _, log_p in self._arcs(chars):
                forward[end, w] = np.logaddexp(forward[end, w], forward[begin, w] + log_p)
            out[at] = forward[-1]
        return out

    def expected(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected to be used in the words, each occurring ``counts`` times."""
        out = np.zeros(len(self.log_p))
        for at, chars in self._by_length(words):
            length, arcs = chars.shape[1], list(self._arcs(chars))
            forward, backward = np.full((2, length + 1, len(at)), -np.inf)
            forward[0] = backward[-1] = 0
            for begin, end, w, _, log_p in arcs:
                forward[end, w] = np.logaddexp(forward[end, w], forward[begin, w] + log_p)
            for begin, end, w, _, log_p in reversed(arcs):
                backward[begin, w] = np.logaddexp(backward[begin, w], log_p + backward[end, w])
            for begin, end, w, piece, log_p in arcs:
                np.add.at(out, piece, np.exp(forward[begin, w] + log_p + backward[end, w] - forward[-1, w]) * counts[at[w]])
        return out


def vocabulary(model_path: str) -> tuple[list[str], np.ndarray]:
    """The end of a text, the stand-in for bytes and all plain pieces, with probabilities that follow their order by score."""
    model = SentencePieceProcessor(model_file=model_path)
    plain = [i for i in range(model.vocab_size())
             if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or "▁" in model.id_to_piece(i)[1:])]
    plain.sort(key=lambda i: -model.get_score(i))
    first = 1 / (np.arange(len(plain) + 2) + 10.0)
    return ["", "", *map(model.id_to_piece, plain)], np.log(first / first.sum())


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts, counted per batch before the shuffle."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter = Counter()
            for text in batch["text"].fillna(""):
                found.update(words_of(text))
            yield pd.DataFrame({"word": list(found.keys()), "n": list(found.values())})

    return docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, most: int) -> pd.DataFrame:
    """The words of the highest counts, most frequent first; words of one count are taken all or not at all.

    The least count is found first, from the number of words per count, so only the chosen words reach the driver.
    """
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(most).toPandas()
    fitting = sizes["n"][sizes["words"].cumsum() <= most]
    chosen = counts.where(F.col("n") >= int(fitting.min())) if len(fitting) else counts.limit(0)
    return chosen.toPandas().sort_values(["n", "word"], ascending=[False, True], ignore_index=True)


def fitted(counts: DataFrame, frequent: pd.DataFrame, texts: int, pieces: list[str], log_p: np.ndarray) -> np.ndarray:
    """Piece log-probabilities by expectation maximisation over the word counts.

    The first passes see the frequent words only, the last one sees all words.
    """
    for _ in range(FIRST_PASSES):
        lattice = Lattice(pieces, log_p)
        log_p = lattice.refitted(lattice.expected(frequent["word"].tolist(), frequent["n"].to_numpy(float)), texts)

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice, total = Lattice(pieces, log_p), np.zeros(len(pieces))
        held: list[pd.DataFrame] = []
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
            if held and (batch is None or sum(map(len, held)) >= SOLVED_TOGETHER):
                words = pd.concat(held, ignore_index=True)
                total += lattice.expected(words["word"].tolist(), words["n"].to_numpy(float))
                held = []
        used = np.flatnonzero(total)
        yield pd.DataFrame({"piece": used, "n": total[used]})

    found = counts.mapInPandas(expect, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
    used = np.zeros(len(pieces))
    used[found["piece"].to_numpy(np.int64)] = found["n"].to_numpy(float)
    return Lattice(pieces, log_p).refitted(used, texts)


def likelihoods(docs: DataFrame, training: DataFrame, model_path: str) -> DataFrame:
    """Log10 probabilities of all documents, learned from the texts in ``training``.

    Returns doc_id, text_key, n_tokens, n_known, train_tokens, base_score (words
    counted with one added to each) and score (the subword model).  NULL and
    empty texts consist of their end only.  Repeated rows of one doc_id and text
    give one row; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    prepare(spark)
    counts = word_counts(training).checkpoint()
    texts = training.count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, kinds = total + texts, distinct + (texts > 0)
    pieces, log_p = vocabulary(model_path)
    frequent = most_frequent(counts, FREQUENT)
    log_p = fitted(counts, frequent.head(FITTED_FIRST), texts, pieces, log_p)
    known = spark.sparkContext.broadcast((frequent["word"].tolist(), frequent["n"].to_numpy(np.int64),
                                          Lattice(pieces, log_p).log_probability(frequent["word"].tolist())))
    base = float(np.log10(tokens + kinds + 1)) if tokens else 0.0

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, n, word_log_p = known.value
        number, rest, lattice = dict(zip(words, range(len(words)))), len(words), Lattice(pieces, log_p)
        log_n, word_log_p = np.append(np.log10(n + 1.0), 0.0), np.append(word_log_p, 0.0)
        for batch in batches:
            at = 0
            for part in slices(batch["text"].fillna("").tolist(), SCORED_TOGETHER):
                cut = [words_of(t) for t in part]
                sizes = np.fromiter(map(len, cut), np.int64, len(cut))
                flat = list(chain.from_iterable(cut))
                found = np.fromiter(map(number.get, flat, repeat(rest)), np.int64, len(flat))
                owner = np.repeat(np.arange(len(cut)), sizes)
                sums = lambda weights: np.bincount(owner, weights=weights, minlength=len(cut))
                rare = np.flatnonzero(found == rest)
                place: dict[bytes, int] = {}
                which = np.fromiter((place.setdefault(flat[i], len(place)) for i in rare.tolist()), np.int64, len(rare))
                rare_words = np.fromiter(place, object, len(place))
                rare_log_p = lattice.log_probability(list(place))
                own = word_log_p[found]
                own[rare] = rare_log_p[which] if len(rare) else 0
                ids, keys = batch["doc_id"].iloc[at:at + len(part)], batch["text_key"].iloc[at:at + len(part)]
                at += len(part)
                yield pd.DataFrame({
                    "doc_id": ids.astype("Int64").to_numpy(), "text_key": keys.to_numpy(), "word": None, "rows": 1, "n_tokens": sizes + 1,
                    "n_known": sums(found != rest).astype(np.int64), "counts_log": sums(log_n[found]), "log_p": sums(own)})
                # Words that are not held here: one row per text and word.
                pairs, times = np.unique(owner[rare] * (len(rare_words) + 1) + which, return_counts=True)
                text, word = np.divmod(pairs, len(rare_words) + 1)
                yield pd.DataFrame({
                    "doc_id": ids.astype("Int64").to_numpy()[text], "text_key": keys.to_numpy()[text], "word": rare_words[word],
                    "rows": 0, "n_tokens": 0, "n_known": times, "counts_log": 0.0, "log_p": 0.0})

    schema = "doc_id long, text_key long, word binary, rows long, n_tokens long, n_known long, counts_log double, log_p double"
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    scored = keyed.mapInPandas(score, schema).join(counts.withColumnRenamed("word", "counted"), F.col("word") == F.col("counted"), "left")
    rare = F.col("word").isNotNull()
    summed = scored.groupBy("doc_id", "text_key").agg(
        F.sum("rows").alias("rows"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.when(rare & F.col("n").isNull(), 0).otherwise(F.col("n_known"))).alias("n_known"),
        F.sum(F.col("counts_log") + F.when(rare, F.col("n_known") * F.log10(F.coalesce("n", F.lit(0)) + 1)).otherwise(0)).alias("counts_log"),
        F.sum("log_p").alias("log_p"))
    each = lambda c: F.col(c) / F.col("rows")
    n_tokens = each("n_tokens").cast("long")
    return summed.select(
        "doc_id", "text_key", n_tokens.alias("n_tokens"), (each("n_known").cast("long") + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (each("counts_log") + float(np.log10(texts + 1)) - n_tokens * base).alias("base_score"),
        ((each("log_p") + float(log_p[0])) / float(np.log(10))).alias("score"))


def text_likelihoods(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Log10 probability of every document; a seventh of the documents is held out from learning."""
    docs = documents(spark, data_dir)
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return likelihoods(docs, docs.where(~in_fold(7, 2)), path).select(
        "doc_id", in_fold(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
