"""Training sequences cut out of single documents, without padding.

The number of tokens of a document is a sum of powers of two.  The document is
cut into pieces of those lengths, longest first, none longer than the longest
sequence.  Each piece is a sequence of its own, so no sequence crosses
documents, and sequences of one length lie together, so that a batch of them
needs no padding.
"""

from __future__ import annotations

import functools
import os
import re
import unicodedata
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from receiptlens.llm.texts import documents, prepare, slices
from receiptlens.session import shared_dir

END = 1
LONGEST = 2048
#: Encoded words kept per worker process, in about 200 MB.
REMEMBERED = 1_000_000
#: Words encoded in one row.
ROW_WORDS = 500
#: Between a Latin letter (but for a dotted capital I, which becomes two characters) and such a mark a new token begins.
BEFORE_MARK = re.compile("(?<=[A-Za-zÀ-ÖØ-öø-įı-ſ])(?=[.,:;!?])")


def _is_plain(word: str) -> bool:
    """Whether a word consists of letters only, also after the tokenizer has normalised it."""
    return word.isalpha() and (word.isascii() or (low := word.lower()).isalpha() and unicodedata.is_normalized("NFC", low))


@functools.lru_cache(maxsize=1)
def encoder(tokenizer: str, end: int = END):
    """A function from texts to one array with the ids of all and the place where each text begins, and the last ends.

    ``tokenizer`` is the JSON text of a tokenizer that drops blanks and marks the
    ends of words, so that each word is encoded on its own, and only once.  A
    worker process keeps the words for its next tasks.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    machine = Tokenizer.from_str(tokenizer)
    known: dict[str, bytes] = {"": b""}
    closing = np.zeros(machine.get_vocab_size(), bool)
    closing[[i for token, i in machine.get_vocab().items() if token.endswith("</w>")]] = True

    def learn(words: set[str]) -> None:
        """Encode words; those of letters go in rows of many, and the ids are cut behind each word's last token."""
        plain = [w for w in words if _is_plain(w)]
        others = list(words.difference(plain))
        for word, found in zip(others, machine.encode_batch_fast(others, add_special_tokens=False)):
            known[word] = array("I", found.ids).tobytes()
        rows = [plain[i:i + ROW_WORDS] for i in range(0, len(plain), ROW_WORDS)]
        for row, found in zip(rows, machine.encode_batch_fast([" ".join(r) for r in rows], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            cuts = (4 * (np.flatnonzero(closing[ids]) + 1)).tolist()
            known.update(zip(row, map(ids.tobytes().__getitem__, map(slice, [0, *cuts], cuts))))

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # The closing id is appended as a word of its own, which no text holds.
        split = pc.ascii_split_whitespace(pa.array([t + " \0\0end" for t in texts], pa.large_string()))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(known) >= REMEMBERED:
            known.clear()
        known.update({"": b"", "\0\0end": array("I", [end]).tobytes()})
        new = set(words).difference(known)
        cut = {w: parts for w in new if not w.isalpha() and len(parts := BEFORE_MARK.split(w)) > 1 and "<|" not in w}
        learn(new.difference(cut).union(*cut.values()).difference(known))
        for word, parts in cut.items():
            known[word] = b"".join(map(known.__getitem__, parts))
        found = list(map(known.__getitem__, words))
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        which = coded.indices.to_numpy()
        counts = sizes[which]
        ends = np.concatenate([[0], np.cumsum(counts)])
        shift = (np.cumsum(sizes) - sizes)[which] - ends[:-1]
        ids = np.frombuffer(b"".join(found), "<u4")[np.arange(ends[-1]) + np.repeat(shift, counts)]
        return ids, ends[split.offsets.to_numpy()]

    return encode


def piece_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """Powers of two up to ``longest``, itself one, that add up to ``tokens``, largest first."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack(docs: DataFrame, folder: str, tokenizer: str, end: int = END, longest: int = LONGEST) -> DataFrame:
    """Write all sequences to ``folder``, one sub-folder per length, and return them.

    Columns: doc_id, start (the document's ids before the piece), doc_tokens, ids
    (little-endian unsigned 32-bit numbers), sequence_id and length.  NULL and
    empty texts hold the end id alone; repeated rows are packed each; an empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    prepare(spark)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer, end)
        for batch in batches:
            docs_of = iter(batch["doc_id"].tolist())
            for texts in slices(batch["text"].fillna("").tolist()):
                ids, places = encode(texts)
                data, rows = ids.tobytes(), []
                for doc, a, b in zip(docs_of, places.tolist(), places[1:].tolist()):
                    at = a
                    for size in piece_lengths(b - a, longest):
                        rows.append((doc, at - a, b - a, data[4 * at:4 * (at + size)], size))
                        at += size
                yield pd.DataFrame(rows, columns=["doc_id", "start", "doc_tokens", "ids", "length"])

    schema = "doc_id string, start long, doc_tokens long, ids binary, length int"
    pieces = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(run, schema)
    (pieces.select(F.col("doc_id").cast("long").alias("doc_id"), "start", "doc_tokens", "ids", F.monotonically_increasing_id().alias("sequence_id"), "length")
     .write.partitionBy("length").parquet(folder))
    stored = "doc_id long, start long, doc_tokens long, ids binary, sequence_id long, length int"
    return spark.read.schema(stored).parquet(folder)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents under the shared folder; where each piece comes from and lies, and the CRC-32 of its ids."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    sequences = pack(documents(spark, data_dir), shared_dir(spark, "packed-sequences", uuid.uuid4().hex), tokenizer)
    return sequences.select("doc_id", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                            "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))
