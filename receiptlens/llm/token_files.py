"""Token ids of a corpus in files that give access to single documents.

A file is a sequence of independent zstandard frames, one per document, each
holding the ids as little-endian unsigned 32-bit integers.  A skippable frame
with the documents' ids follows, and last a seek table in the public seekable
format: per frame its compressed size, its full size and a checksum (the low 32
bits of the content's XXH64).  A reader takes the table from the end of the
file and then reads and decompresses only the frames it wants.

Files are in ascending order of doc_id, NULL first.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from receiptlens.llm.texts import documents, prepare, slices
from receiptlens.session import shared_dir

END = 2
IDS_MAGIC, TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5D, 0x184D2A5E, 0x8F92EAB1
ENTRY = np.dtype([("packed", "<u4"), ("full", "<u4"), ("checksum", "<u4")])
NO_ID = np.iinfo(np.int64).min
#: Encoded words kept per worker process, in about 200 MB.
REMEMBERED = 1_000_000

#: Places inside a blank-separated word where byte-level BPE starts anew: before punctuation, after a line's end.
INNER_CUTS = re.compile(r"(?<=[^\W\d_])(?=[.,:;!?#$%&*\n])|(?<=\S\n)(?=\S)")

#: Stands between words while texts are split.
MARK = "\0"


def mark_words(text: str) -> str:
    """Put the mark before every blank that stands between two visible characters."""
    return re.sub(r"(?<=\S)(?= \S)", MARK, text) if re.search(r"\s\s", text) else text.replace(" ", MARK + " ")


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer: str, end: int = END):
    """A function from a list of texts to their ids as bytes, each text closed by ``end``.

    Byte-level BPE never joins across a blank that stands between two visible
    characters, so texts are cut there and each distinct word is encoded once.
    A worker process keeps the words for its next tasks.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    machine = Tokenizer.from_str(tokenizer)
    known: dict[str, bytes] = {}
    close = array("I", [end]).tobytes()
    # Tokens of a byte-level vocabulary are written with one character per byte.
    sizes = np.zeros(machine.get_vocab_size(), np.int64)
    for token, i in machine.get_vocab().items():
        sizes[i] = len(token)

    def learn(parts: set[str]) -> None:
        """Encode parts; those of a blank and letters go in rows of many, which is faster, and the ids are cut where the bytes end."""
        together = [p for p in parts if p[:1] == " " and p[1:].isalpha()]
        apart = list(parts.difference(together))
        for part, found in zip(apart, machine.encode_batch_fast(apart, add_special_tokens=False)):
            known[part] = array("I", found.ids).tobytes()
        rows = [together[i:i + 500] for i in range(0, len(together), 500)]
        for row, found in zip(rows, machine.encode_batch_fast(["".join(r) for r in rows], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = np.cumsum([len(p.encode("utf-8", "replace")) for p in row])
            cuts = (4 * (np.searchsorted(np.cumsum(sizes[ids]), ends) + 1)).tolist()
            data = ids.tobytes()
            known.update(zip(row, map(data.__getitem__, map(slice, [0, *cuts], cuts))))

    def encode(texts: list[str]) -> list[bytes]:
        # Texts that hold the mark themselves are encoded whole.
        whole = {i: array("I", machine.encode(t, add_special_tokens=False).ids).tobytes() for i, t in enumerate(texts) if MARK in t}
        marked = pa.array(["" if i in whole else mark_words(t) for i, t in enumerate(texts)], pa.large_string())
        split = pc.split_pattern(marked, MARK)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(known) >= REMEMBERED:
            known.clear()
        new = set(words).difference(known)
        joined = {w: ps for w in new if not w[1:].isalpha() and len(ps := INNER_CUTS.split(w)) > 1}
        learn(new.difference(joined).union(*joined.values()).difference(known))
        for word, ps in joined.items():
            known[word] = b"".join(map(known.__getitem__, ps))
        # The ids of the distinct words lie in one array, from which those of all words are taken in text order.
        found = list(map(known.__getitem__, words))
        sizes_of = np.fromiter(map(len, found), np.int64, len(found)) // 4
        which = coded.indices.to_numpy()
        counts = sizes_of[which]
        ends = np.concatenate([[0], np.cumsum(counts)])
        shift = (np.cumsum(sizes_of) - sizes_of)[which] - ends[:-1]
        ids = np.frombuffer(b"".join(found), "<u4")[np.arange(ends[-1]) + np.repeat(shift, counts)]
        cuts = ends[split.offsets.to_numpy()].tolist()
        return [whole.get(i, ids[a:b].tobytes()) + close for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]

    return encode


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def _checksum(data: bytes) -> int:
    return xxh64_intdigest(data) & 0xFFFFFFFF


def write(docs: DataFrame, folder: str, tokenizer: str, end: int = END) -> DataFrame:
    """Write the token files; returns path, n_documents, n_tokens and start of each file, in order.

    ``tokenizer`` is the JSON text of a tokenizer.  Every attempt of a task
    writes a file under its own name, and only the files returned count.
    """
    spark = docs.sparkSession
    prepare(spark)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, packer = word_encoder(tokenizer, end), zstandard.ZstdCompressor(level=3)
        part = TaskContext.get().partitionId()
        store, root = _store(folder)
        path, ids, entries, tokens = f"part-{part:06d}-{uuid.uuid4().hex}.tok", [], [], 0
        out = None
        for batch in batches:
            out = out or store.open_output_stream(f"{root}/{path}")
            ids.extend(batch["doc_id"].fillna(NO_ID).astype("int64"))
            for texts in slices(batch["text"].fillna("").tolist()):
                for data in encode(texts):
                    frame = packer.compress(data)
                    out.write(frame)
                    entries.append((len(frame), len(data), _checksum(data)))
                    tokens += len(data) // 4
        if out is None:
            return
        listed = np.array(ids, "<i8").tobytes()
        out.write(np.array([IDS_MAGIC, len(listed)], "<u4").tobytes() + listed)
        entries.append((8 + len(listed), 0, _checksum(b"")))
        table = np.array(entries, ENTRY).tobytes()
        out.write(np.array([TABLE_MAGIC, len(table) + 9], "<u4").tobytes() + table)
        out.write(np.array([len(entries)], "<u4").tobytes() + b"\x80" + np.array([SEEKABLE_MAGIC], "<u4").tobytes())
        out.close()
        yield pd.DataFrame({"part": [part], "path": [path], "n_documents": [len(ids)], "n_tokens": [tokens]})

    store, root = _store(folder)
    store.create_dir(root, recursive=True)
    ordered = docs.selectExpr("cast(doc_id as bigint) doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = sorted(ordered.mapInPandas(run, "part int, path string, n_documents long, n_tokens long").collect())
    starts = np.cumsum([0] + [f.n_tokens for f in files]).tolist()
    rows = [(f"{folder}/{f.path}", f.n_documents, f.n_tokens, s) for f, s in zip(files, starts)]
    return spark.createDataFrame(rows, "path string, n_documents long, n_tokens long, start long")


def read_file(path: str, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """(doc_id, tokens before it in the file, ids as bytes) of all or only the ``wanted`` documents of a file."""
    store, name = _store(path)
    unpacker = zstandard.ZstdDecompressor()
    with store.open_input_file(name) as file:
        size = file.size()
        count = int(np.frombuffer(file.read_at(9, size - 9), "<u4", 1)[0])
        entries = np.frombuffer(file.read_at(count * ENTRY.itemsize, size - 9 - count * ENTRY.itemsize), ENTRY)
        packed, full = entries["packed"].astype(np.int64), entries["full"].astype(np.int64)
        at, before = np.cumsum(packed) - packed, (np.cumsum(full) - full) // 4
        ids = np.frombuffer(file.read_at(int(packed[-1]) - 8, int(at[-1]) + 8), "<i8").tolist()
        for i, doc in enumerate(ids):
            if wanted is None or doc in wanted:
                data = unpacker.decompress(file.read_at(int(packed[i]), int(at[i])), max_output_size=int(full[i]))
                if _checksum(data) != entries["checksum"][i]:
                    raise ValueError(f"frame {i} of {path} is damaged")
                yield (None if doc == NO_ID else doc), int(before[i]), data


def read(files: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the ids of every document in the files that ``write`` returned."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                rows = [(doc, start + before, len(data) // 4, zlib.crc32(data)) for doc, before, data in read_file(path)]
                made = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])
                yield made.astype({"doc_id": "Int64"})

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return files.repartition(max(1, files.count()), "path").mapInPandas(run, schema)


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents into files under the shared folder and list what the files hold.

    NULL and empty texts hold the end id alone; repeated rows are stored each;
    an empty table gives no files and an empty result.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    return read(write(documents(spark, data_dir), shared_dir(spark, "token-files", uuid.uuid4().hex), tokenizer))
