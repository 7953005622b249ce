"""Stretches of a text that repeat a phrase over and over.

A run is a stretch of words with a smallest period (words that far apart are
the same) that cannot be made longer on either side.  Every run holds a Lyndon
word as long as its period, which is the longest Lyndon word that starts at its
place, either in the order of the words or in the opposite order.  So the runs
are found from two arrays with the lengths of those Lyndon words:

* Words are put into groups as for suffix sorting.  From the greatest group
  down, each member is tied to the nearest earlier place of a smaller group,
  which moves up behind its own group and takes over the member's Lyndon word.
  When all groups are done, the lengths are there; suffixes are never sorted.
* Each Lyndon word is extended on both sides for as long as the words one
  period apart agree.

Only runs of four repeats or more count.  Each of their words occurs four times
inside them, so words that are rarer in their surroundings are set aside first.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from receiptlens.llm.texts import per_text, with_results

LEAST_WORDS = 6
LEAST_REPEATS = 4


def lyndon_lengths(codes: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place of a sequence of numbers."""
    n, counts = len(codes), Counter(codes)
    # A group is known by the number of places in smaller groups; end and begin lead from one side of it to the other.
    end, begin, members, first, at = {}, {}, {}, {}, 0
    for code in sorted(counts):
        first[code], end[at], begin[at + counts[code]], members[at] = at, at + counts[code], at, []
        at += counts[code]
    group = [first[c] for c in codes]
    for i, g in enumerate(group):
        members[g].append(i)
    length, before, top = [1] * n, [-1] * n, n
    while top:
        top = g = begin[top]
        ties: dict[int, int] = defaultdict(int)
        own = sorted(i for i in members.pop(g) if group[i] == g)
        for i in own:
            j = i - 1
            while j >= 0 and group[j] >= g:
                j = before[j]
            before[i] = j
            if j >= 0:
                ties[j] += 1
        moved: dict[tuple[int, int], list[int]] = defaultdict(list)
        for j, times in ties.items():
            moved[-times, group[j]].append(j)
            length[j] += times * length[own[0]]
        for (_, old), places in sorted(moved.items()) if len(moved) > 1 else moved.items():
            stop = end[old]
            new = stop - len(places)
            members[new] = places
            if new != old:
                end[new], begin[stop], end[old], begin[new] = stop, new, new, old
                for j in places:
                    group[j] = new
    return length


def _agreement(codes: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words agree from places ``a`` and ``b`` on, going up (step 1) or down (step -1); a is less than b."""
    most, done, size = (len(codes) - b if step > 0 else a + 1), 0, 16
    while done < most:
        size = min(size * 4, most - done)
        low_a, low_b = (a + done, b + done) if step > 0 else (a - done - size + 1, b - done - size + 1)
        differ = np.flatnonzero((codes[low_a:low_a + size] != codes[low_b:low_b + size])[::step])
        if len(differ):
            return done + int(differ[0])
        done += size
    return done


def runs(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs in a sequence of numbers, in order."""
    found = set()
    for ranked in (codes, codes.max(initial=0) - codes):
        lengths = np.array(lyndon_lengths(ranked.tolist()), np.int64)
        places = np.arange(len(codes))
        # A long run holds the word at least once with a whole repeat behind it.
        roots = np.flatnonzero(places + 2 * lengths <= len(codes))
        roots = roots[codes[roots] == codes[roots + lengths[roots]]]
        reached: dict[int, int] = {}
        for i, period in zip(roots.tolist(), lengths[roots].tolist()):
            if i + period <= reached.get(period, 0):
                continue
            start = i - _agreement(codes, i - 1, i + period - 1, -1)
            stop = i + period + _agreement(codes, i, i + period, 1)
            if stop - start >= 2 * period:
                reached[period] = stop
                if stop - start >= max(LEAST_WORDS, LEAST_REPEATS * period):
                    found.add((start, stop - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _candidates(codes: np.ndarray, texts: np.ndarray) -> Iterator[np.ndarray]:
    """The stretches of places (of all texts in a row) that can hold a run: each word is there often enough."""
    places, part = np.arange(len(codes)), texts
    while len(places):
        _, which, counts = np.unique(part * (int(codes.max()) + 1) + codes[places], return_inverse=True, return_counts=True)
        often = counts[which] >= LEAST_REPEATS
        cut = np.diff(places[often]) != 1
        cut |= np.diff(part[often]) != 0
        new = np.concatenate([[0], np.cumsum(cut)])[:often.sum()]
        wide = np.bincount(new, minlength=1)[new] >= LEAST_WORDS
        if often.all() and wide.all():
            yield from np.split(places, np.flatnonzero(np.diff(new)) + 1)
            return
        places, part = places[often][wide], new[wide]


def runs_of_texts(texts: list[str]) -> tuple[list[list[bytes]], list[list[tuple[int, int, int]]]]:
    """The words and the runs of each text."""
    words = [t.encode("utf-8", "replace").split() for t in texts]
    known: dict[bytes, int] = defaultdict(lambda: len(known))
    sizes = [len(w) for w in words]
    codes = np.fromiter((known[w] for ws in words for w in ws), np.int64, sum(sizes))
    owner, begins = np.repeat(np.arange(len(texts)), sizes), np.cumsum([0, *sizes])
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for places in _candidates(codes, owner):
        text = int(owner[places[0]])
        shift = int(places[0] - begins[text])
        _, ranks = np.unique(codes[places], return_inverse=True)
        found[text] += [(start + shift, length, period) for start, length, period in runs(ranks)]
    return words, found


def collapse(words: list[bytes], found: list[tuple[int, int, int]]) -> str:
    """The words without those that any run repeats, joined by blanks."""
    if found:
        stays = np.ones(len(words), bool)
        for start, length, period in found:
            stays[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(stays)]
    return b" ".join(words).decode()


def _finder():
    def work(texts: list[str]) -> pd.DataFrame:
        words, found = runs_of_texts(texts)
        columns = {name: pd.Series([[run[k] for run in own] for own in found], dtype=object)
                   for k, name in enumerate(("starts", "lengths", "periods"))}
        return pd.DataFrame(columns | {"collapsed": pd.Series([collapse(w, f) for w, f in zip(words, found)], dtype=object)})

    return work


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, ``runs`` (an array of start, length and period, in order) and ``collapsed`` (the text without repeats).

    Words are what stands between ASCII blanks, numbered from 0.  NULL, empty
    and blank texts have no runs and collapse to an empty text; repeated rows
    are treated each; an empty table gives an empty result.
    """
    found = with_results(docs, per_text(_finder, "starts array<long>, lengths array<long>, periods array<long>, collapsed string"))
    return found.selectExpr("doc_id", """transform(arrays_zip(starts, lengths, periods),
        r -> named_struct('start', r.starts, 'length', r.lengths, 'period', r.periods)) AS runs""", "collapsed")
