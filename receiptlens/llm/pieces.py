"""SentencePiece encoding and decoding as a weighted finite-state transducer.

A model file is compiled once: its normaliser (longest entries of the character
map first, blanks to marks, a mark in front), an arc per piece with the piece's
score as weight, and arcs to byte pieces for characters outside the vocabulary.
Composed with a text, the arcs span a lattice of segmentations; its shortest
path in the tropical semiring (lowest sum, best alternative) is the encoding.

BPE models allow only some paths: neighbouring pieces must be a pair that the
model's merges would leave apart.  That leaves one arc into every place, and
makes the result equal to applying the merges one after another.  No piece runs
across the start of a word, so words are solved on their own and remembered,
without the punctuation after them if no piece spans the two.
An automaton over all pieces (Aho-Corasick) tells which arcs end at a place.

The paths to the places of a word depend only on what comes before them.  New
words are solved in alphabetical order, and each takes over the paths through
the beginning that it shares with the one before.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections import deque
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from receiptlens.llm.texts import documents, per_text, with_results

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, USER, BYTE = 1, 2, 3, 4, 6
#: Solved parts of words, and pairs of pieces, kept per worker process.
REMEMBERED, REMEMBERED_PAIRS = 600_000, 200_000
#: Letters after which words may be cut.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"


class Normaliser:
    """Character map and treatment of blanks of a model.

    The map is stored as a double array of 32-bit units behind its size in
    bytes, followed by the replacements, each closed by a zero byte.  In a unit,
    the low 8 bits are the label, bit 8 tells that a value follows, bits 10 up
    are the offset to the children, in steps of 256 if bit 9 is set.
    """

    def __init__(self, rules: sentencepiece_model_pb2.NormalizerSpec):
        data = rules.precompiled_charsmap
        size = int.from_bytes(data[:4], "little")
        self.units = array("I", data[4:4 + size]).tolist()
        self.replacements = data[4 + size:]
        self.squeeze, self.prefix = rules.remove_extra_whitespaces, " " if rules.add_dummy_prefix else ""

    def _longest(self, data: bytes, at: int) -> tuple[int, bytes | None]:
        """Length and replacement of the longest entry that starts at a place."""
        offset = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        found, place = (0, None), offset(self.units[0])
        for n, byte in enumerate(data[at:], 1):
            place ^= byte
            unit = self.units[place]
            if unit & 0x800000FF != byte:
                break
            place ^= offset(unit)
            if unit >> 8 & 1:
                begin = self.units[place] & 0x7FFFFFFF
                found = n, self.replacements[begin:self.replacements.index(0, begin)]
        return found

    def __call__(self, text: str) -> str:
        if self.units:
            data, at, parts = text.encode("utf-8", "replace"), 0, []
            while at < len(data):
                size, new = self._longest(data, at)
                if new is None:
                    size = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
                    new = data[at:at + size]
                parts.append(new)
                at += size
            text = b"".join(parts).decode()
        text = text.replace(MARK, " ")
        if self.squeeze:
            text = " ".join(filter(None, text.split(" ")))
        return self.prefix + text if text else ""


class Transducer:
    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        if spec.trainer_spec.model_type not in (1, 2):
            raise ValueError("only unigram and BPE models are supported")
        self.normalise = Normaliser(spec.normalizer_spec)
        self.merges = spec.trainer_spec.model_type == 2
        self.arcs = {p.piece: (i, p.score) for i, p in enumerate(spec.pieces) if p.type in (NORMAL, USER)}
        self.unknown = next(i for i, p in enumerate(spec.pieces) if p.type == UNKNOWN)
        self.byte = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == BYTE}
        self.worst = min(score for _, score in self.arcs.values()) - 10
        self.raw = [bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else b"" if p.type == CONTROL else
                    p.piece.replace(MARK, " ").encode() for p in spec.pieces]
        # Words can be cut between a letter and such a mark if no piece holds the two side by side.
        inside = set(re.findall(f"(?<=[{LETTERS}]).", "\n".join(self.arcs)))
        marks = "".join(c for c in ".,:;!?#$%&*|\n" if c not in inside)
        self.cut = re.compile(f"(?<=[{LETTERS}])(?=[{re.escape(marks)}])" if marks else "(?!)")
        #: Ids of solved parts as bytes: those met lately, and those before them, which are forgotten unless they are met again.
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.halves: dict[str, tuple[str, str]] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        if self.merges:  # pieces that merging never makes have no arcs
            self.weights = {piece: -score for piece, (_, score) in self.arcs.items() if len(piece) == 1 or self._halves(piece)[0]}
        else:
            self.weights = {piece: -score for piece, (_, score) in self.arcs.items()}
        #: Ids of the pieces, as bytes.
        self.codes = {piece: array("i", [i]).tobytes() for piece, (i, _) in self.arcs.items()}
        self.root = self._automaton()
        #: The word solved last, and for each of its places the weight and the last piece of the best path and the automaton's state.
        self.solved: tuple[str, list[float], list[str], list[list]] = "", [0.0], [""], [self.root]

    def _automaton(self) -> list:
        """The first state.  A state holds the next ones by character, the state of its longest proper ending, and the arcs that end there.

        Arcs are given as length, piece and weight, longest first.
        """
        root: list = [{}, None, ()]
        for piece, weight in self.weights.items():
            state = root
            for c in piece:
                state = state[0].setdefault(c, [{}, root, ()])
            state[2] = ((len(piece), piece, weight),)
        waiting = deque(root[0].items())
        for c, state in root[0].items():
            state[2] = state[2] or self._spelled(c)
        while waiting:
            _, state = waiting.popleft()
            for c, longer in state[0].items():
                ending = state[1]
                while ending is not None and c not in ending[0]:
                    ending = ending[1]
                longer[1] = ending[0][c] if ending else root
                longer[2] += longer[1][2] or self._spelled(c)
                waiting.append((c, longer))
        return root

    def _spelled(self, c: str) -> tuple[tuple[int, str, float]]:
        """The arc of a character outside the vocabulary, which is spelled out in bytes."""
        return ((1, c, -self.worst),)

    def _halves(self, piece: str) -> tuple[str, str]:
        """The two parts that the last merge of a piece joins; for pieces that merging never makes, ("", "")."""
        found = self.halves.get(piece)
        if found is None:
            parts, found = list(piece), ("", "")
            while len(parts) > 1:
                joins = [(-self.arcs[a + b][1], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.arcs]
                if not joins:
                    found = ("", "")
                    break
                _, i = min(joins)
                found = (parts[i], parts[i + 1])
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.halves[piece] = found
        return found

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether the model's merges leave two neighbouring pieces as they are.

        Undoes the merges on both sides of the border, latest first.  If the
        parts that face each other at some time could have been joined before
        the merge that was undone, the pieces would never have come about.
        """
        limit, ties = float("inf"), False
        while True:
            joined = self.arcs.get(left + right)
            if joined is not None and (-joined[1] < limit or ties and -joined[1] == limit):
                return False
            l = -self.arcs[left][1] if len(left) > 1 else -1.0
            r = -self.arcs[right][1] if len(right) > 1 else -1.0
            if l < 0 and r < 0:
                return True
            if l > r:
                limit, ties, left = l, False, self._halves(left)[1]
            else:  # of equal merges the left one comes first
                limit, ties, right = r, True, self._halves(right)[0]

    def _follows(self, left: str, right: str) -> bool:
        """``_stay_apart``, remembered."""
        found = self.apart.get((left, right))
        if found is None:
            if len(self.apart) >= REMEMBERED_PAIRS:
                self.apart.clear()
            found = self.apart[left, right] = self._stay_apart(left, right)
        return found

    def shortest_path(self, word: str) -> list[str]:
        """The pieces on the cheapest path through a word's lattice.

        Every place keeps the best path that leads to it, as its weight and its last piece.
        Those of the beginning that the word shares with the one solved before are taken over.
        """
        merges, follows, apart, root = self.merges, self._follows, self.apart, self.root
        before, costs, last, states = self.solved
        shared = 0
        for a, b in zip(before, word):
            if a != b:
                break
            shared += 1
        del costs[shared + 1:], last[shared + 1:], states[shared + 1:]
        self.solved, state = (word, costs, last, states), states[shared]
        for end, c in enumerate(word[shared:], shared + 1):
            longer = state[0].get(c)
            while longer is None and state is not root:
                state = state[1]
                longer = state[0].get(c)
            state = longer or root
            best, piece = float("inf"), ""
            for size, arc, weight in state[2] or self._spelled(c):
                begin = end - size
                if merges:
                    if not begin or apart.get((last[begin], arc)) or follows(last[begin], arc):
                        best, piece = costs[begin] + weight, arc
                        break  # the merges allow no other arc to this place
                elif costs[begin] + weight < best:
                    best, piece = costs[begin] + weight, arc
            costs.append(best)
            last.append(piece)
            states.append(state)
        path, end = [], len(word)
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def _spelled_code(self, c: str) -> bytes:
        """The ids of a character outside the vocabulary."""
        return array("i", [self.byte[b] for b in c.encode("utf-8", "replace")] if self.byte else [self.unknown]).tobytes()

    def _solve(self, words: set[str]) -> dict[str, bytes]:
        """The ids of words, as bytes.  Parts that are not remembered are solved."""
        if len(self.recent) > REMEMBERED // 2:
            self.recent, self.older = {}, self.recent
        recent, older, codes = self.recent, self.older, self.codes
        cuts = {word: self.cut.split(word) for word in words if word not in recent and word not in older}
        new = []
        for part in chain(words - cuts.keys(), set(chain.from_iterable(cuts.values()))):
            if part not in recent:
                if part in older:
                    recent[part] = older[part]
                else:
                    new.append(part)
        for part in sorted(new):
            recent[part] = b"".join([codes.get(piece) or self._spelled_code(piece) for piece in self.shortest_path(part.replace(" ", MARK))])
        return {word: b"".join(map(recent.__getitem__, cuts[word])) if word in cuts else recent[word] for word in words}

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of texts that have been normalised."""
        words = [[" " + w for w in t[1:].split(" ")] if t[:1] == " " and t[-1] != " " and "  " not in t else
                 re.findall(r" *[^ ]+| +$", t) for t in texts]
        ids = self._solve(set(chain.from_iterable(words)))
        return [np.frombuffer(b"".join(map(ids.__getitem__, w)), np.int32) for w in words]

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "replace")[len(self.normalise.prefix):]


@functools.lru_cache(maxsize=1)
def compiled(model: bytes) -> Transducer:
    """The model's transducer; a worker process keeps it, with the words it has solved, for its next tasks."""
    return Transducer(model)


def encoder(model: bytes):
    """Column function from a text to its ``piece_ids`` and whether they decode to the normalised text (``round_trip``)."""

    def start():
        machine = compiled(model)

        def work(texts):
            shown = [machine.normalise(t) for t in texts]
            ids = machine.encode_all(shown)
            same = [machine.decode(i) == t[len(machine.normalise.prefix):] for i, t in zip(ids, shown)]
            return pd.DataFrame({"piece_ids": pd.Series(ids, dtype=object), "round_trip": pd.Series(same, dtype=bool)})

        return work

    return per_text(start, "piece_ids array<int>, round_trip boolean")


def decoder(model: bytes):
    """Column function from piece ids back to the text."""

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        machine = compiled(model)
        return ids.map(lambda i: None if i is None else machine.decode(np.asarray(i, np.int64)))

    return decode


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, piece_ids and round_trip of every document.

    NULL and empty texts have no pieces; lone surrogates are read as ``?``;
    repeated rows are encoded each; an empty table gives an empty result.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    return with_results(docs, encoder(model))


def sentence_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document; the model file lies in ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_documents(documents(spark, data_dir), os.path.join(folder, "piece_bpe_32k.model"))
