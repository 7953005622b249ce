"""ZIP exports holding CSV files of the two record families.

Spark has no ZIP reader, so members are opened on the executors with Python's
``zipfile`` and parsed with ``csv`` inside ``mapInPandas``; nothing is
unpacked to disk and no archive passes through the driver.  Every value is
returned as text (missing-value tokens as NULL); typing and cleaning happen
afterwards in Spark expressions.

Archives come either as rows of a table (``path``, ``arrived``, ``content``)
or as files under a folder or object-store prefix.  Rows are parsed by the task
that reads them, so an archive's bytes are never shuffled or copied.  For files, one task lists
each archive's members from its central directory and the members are then
spread over tasks, each reading only its own member with ranged reads, so a
large archive is read by many tasks.

A member belongs to a family when its path contains the family token
(``receipt_events`` or ``open_events``) and ``.csv``, case-sensitively,
anywhere in the path.  Columns are aligned by header name.
"""

from __future__ import annotations

import csv
import io
import logging
import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.functions.cleaning import NA_TOKENS
from receiptlens.session import ship_package
from receiptlens.sources.stores import open_file, store_settings
from receiptlens.sources.tables import spread_if_narrow

# Family name -> token its member paths contain.
FAMILY_TOKENS = (("receipt", "receipt_events"), ("open", "open_events"))

# Column order of scanned rows when these names occur.
KNOWN_COLUMNS = ("id", "date", "brand_id", "trans_amt", "email_address", "channel", "receipt_id", "headers")

ROWS_PER_BATCH = 20_000
LOG = logging.getLogger(__name__)
_NA = frozenset(NA_TOKENS)


def member_families(name: str) -> list[str]:
    """Families a member path belongs to by the substring test."""
    if ".csv" not in name:
        return []
    return [fam for fam, token in FAMILY_TOKENS if token in name]


def member_family(name: str) -> str | None:
    fams = member_families(name)
    return fams[0] if fams else None


def is_sound(content: bytes) -> bool:
    """Whether the bytes are a ZIP file whose members can all be read and match their checksums."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            return zf.testzip() is None
    except (zipfile.BadZipFile, zlib.error, EOFError, RuntimeError):  # the last: encrypted or unknown compression
        return False


def _until_damage(rows: Iterator[list], content: bytes) -> Iterator[list]:
    """The rows that can be read before an archive turns out to be damaged; anything wrong with a whole archive is an error."""
    try:
        yield from rows
    except Exception:
        if is_sound(content):
            raise


def _text(v: str) -> str | None:
    return None if v in _NA else v


def _open_text(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> io.TextIOWrapper:
    csv.field_size_limit(sys.maxsize)
    return io.TextIOWrapper(zf.open(info), encoding="utf-8-sig", newline="")


def _member_header(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> list[str]:
    with _open_text(zf, info) as fh:
        return next(csv.reader(fh), [])


def _member_rows(zf: zipfile.ZipFile, info: zipfile.ZipInfo, columns: Sequence[str]) -> Iterator[list]:
    """Data rows of one member as [src_row, value per column] (aligned by header name)."""
    with _open_text(zf, info) as fh:
        reader = csv.reader(fh)
        header = next(reader, None)
        if header is None:
            return
        pos = {name: i for i, name in enumerate(header)}
        idx = [pos.get(c) for c in columns]
        for n, rec in enumerate(filter(None, reader)):  # a blank line is no row
            yield [n] + [(_text(rec[i]) if i is not None and i < len(rec) else None) for i in idx]


# Schemas -----------------------------------------------------------------

MEMBER_SCHEMA = "path STRING, member STRING, member_index INT, family STRING, bytes BIGINT"
HEADER_SCHEMA = "path STRING, member STRING, member_index INT, family STRING, column_index INT, column_name STRING"


def _rows_schema(columns: Sequence[str], passthrough: str = "") -> str:
    cols = ", ".join(f"`{c}` STRING" for c in columns)
    extra = f", {passthrough}" if passthrough else ""
    return f"path STRING, member STRING, member_index INT, family STRING, src_row BIGINT{extra}, {cols}"


# Archives given as table rows ------------------------------------------------

def list_members(archives: DataFrame) -> DataFrame:
    """Every member of every archive: path, member, member_index, family (first match) and uncompressed bytes."""
    def fn(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for i, info in enumerate(zf.infolist()):
                        if not info.is_dir():
                            out.append((path, info.filename, i, member_family(info.filename), info.file_size))
            yield pd.DataFrame(out, columns=["path", "member", "member_index", "family", "bytes"])
    ship_package(archives.sparkSession)
    return spread_if_narrow(archives.select("path", "content")).mapInPandas(fn, MEMBER_SCHEMA)


def list_headers(archives: DataFrame, skip_damaged: bool = False) -> DataFrame:
    """Header names of every family member, one row per (member, family, column).

    A damaged archive is an error, or has no members with ``skip_damaged``.
    """
    def fn(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                if skip_damaged and not is_sound(content):
                    continue
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for i, info in enumerate(zf.infolist()):
                        fams = member_families(info.filename)
                        if not fams or info.is_dir():
                            continue
                        header = _member_header(zf, info)
                        for fam in fams:
                            out.extend((path, info.filename, i, fam, j, name) for j, name in enumerate(header))
            yield pd.DataFrame(out, columns=["path", "member", "member_index", "family", "column_index", "column_name"])
    ship_package(archives.sparkSession)
    return spread_if_narrow(archives.select("path", "content")).mapInPandas(fn, HEADER_SCHEMA)


def discover_columns(headers: DataFrame) -> list[str]:
    """Union of header names (a short list), known columns first in their usual order."""
    names = {r["column_name"] for r in headers.select("column_name").distinct().collect()}
    return [c for c in KNOWN_COLUMNS if c in names] + sorted(names - set(KNOWN_COLUMNS))


def scan_rows(archives: DataFrame, columns: Sequence[str], keep_arrived: bool = False,
              names: Sequence[str] | None = None, skip_damaged: bool = False) -> DataFrame:
    """CSV data rows of both families straight out of the archives, values as text.

    The result calls ``columns`` by ``names``, if given, so that members may have columns named like those that the scan adds.
    A damaged archive is an error; with ``skip_damaged`` its rows end where the damage is found, and ``list_headers`` tells
    which archives are whole.
    """
    cols = list(columns)
    names = list(names or cols)
    result = ["path", "member", "member_index", "family", "src_row"] + (["arrived"] if keep_arrived else []) + names

    def parsed(path: str, arrived: list, content: bytes) -> Iterator[list]:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            for i, info in enumerate(zf.infolist()):
                for family in [] if info.is_dir() else member_families(info.filename):
                    for number, *values in _member_rows(zf, info, cols):
                        yield [path, info.filename, i, family, number, *arrived, *values]

    def fn(batches):
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                rows = parsed(row.path, [row.arrived] if keep_arrived else [], row.content)
                if skip_damaged:
                    rows = _until_damage(rows, row.content)
                while part := list(islice(rows, ROWS_PER_BATCH)):
                    yield pd.DataFrame(part, columns=result)

    ship_package(archives.sparkSession)
    wanted = archives.select("path", "content", *(["arrived"] if keep_arrived else []))
    return spread_if_narrow(wanted).mapInPandas(fn, _rows_schema(names, "arrived TIMESTAMP" if keep_arrived else ""))


def family_presence(archives: DataFrame) -> DataFrame:
    """Per archive: number of receipt and open members; an archive lacking a family is visible here."""
    members = list_members(archives)
    counts = (members.groupBy("path")
              .agg(F.count_if(F.col("member").contains("receipt_events") & F.col("member").contains(".csv"))
                   .alias("receipt_members"),
                   F.count_if(F.col("member").contains("open_events") & F.col("member").contains(".csv"))
                   .alias("open_members")))
    return archives.select("path").join(counts, "path", "left").select(
        "path", F.coalesce("receipt_members", F.lit(0)).cast("bigint").alias("receipt_members"),
        F.coalesce("open_members", F.lit(0)).cast("bigint").alias("open_members"))


def report_missing_families(archives: DataFrame, headers: DataFrame) -> list[tuple[str, list[str]]]:
    """Log (and return) archives that hold no readable member of a family.

    Only the archives concerned come back to the driver: one short row each.
    """
    present = headers.groupBy("path").agg(F.collect_set("family").alias("families"))
    missing = (archives.select("path").join(present, "path", "left")
               .select("path", F.array_except(F.array(*[F.lit(f) for f, _ in FAMILY_TOKENS]),
                                              F.coalesce("families", F.array().cast("array<string>"))).alias("missing"))
               .where(F.size("missing") > 0))
    found = [(r["path"], list(r["missing"])) for r in missing.collect()]
    for path, fams in found:
        LOG.warning("archive %s has no member of famil%s %s", path, "y" if len(fams) == 1 else "ies", ", ".join(fams))
    return found


# Archives given as files -------------------------------------------------------

def list_archive_files(spark: SparkSession, root: str, glob: str = "*.zip") -> DataFrame:
    """Archive files under ``root`` whose file name matches ``glob``; contents are not read."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(root).select("path", "length"))


def list_file_members(files: DataFrame, settings: dict[str, str]) -> DataFrame:
    """Members of archive files, read from each file's central directory only; ``settings`` tell how to reach the files' store."""
    ship_package(files.sparkSession)
    def fn(batches):
        for pdf in batches:
            out = []
            for path in pdf["path"]:
                with open_file(path, settings) as fh, zipfile.ZipFile(fh) as zf:
                    for i, info in enumerate(zf.infolist()):
                        if not info.is_dir():
                            out.append((path, info.filename, i, member_family(info.filename), info.file_size))
            yield pd.DataFrame(out, columns=["path", "member", "member_index", "family", "bytes"])
    return files.select("path").repartition(max(1, int(files.sparkSession.conf.get(
        "spark.sql.shuffle.partitions"))), "path").mapInPandas(fn, MEMBER_SCHEMA)


def scan_file_members(members: DataFrame, columns: Sequence[str], settings: dict[str, str]) -> DataFrame:
    """CSV rows of family members; each task opens only the members it was given."""
    cols = list(columns)
    names = ["path", "member", "member_index", "family", "src_row"] + cols

    def fn(batches):
        for pdf in batches:
            for path, member, idx in zip(pdf["path"], pdf["member"], pdf["member_index"]):
                fams = member_families(member)
                if not fams:
                    continue
                buf = []
                with open_file(path, settings) as fh, zipfile.ZipFile(fh) as zf:
                    info = zf.infolist()[int(idx)]
                    for fam in fams:
                        for rec in _member_rows(zf, info, cols):
                            buf.append([path, member, int(idx), fam, rec[0]] + rec[1:])
                            if len(buf) >= ROWS_PER_BATCH:
                                yield pd.DataFrame(buf, columns=names)
                                buf = []
                if buf:
                    yield pd.DataFrame(buf, columns=names)
    ship_package(members.sparkSession)
    fam_members = members.where(F.col("family").isNotNull())
    n = max(1, int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (fam_members.select("path", "member", "member_index")
            .repartition(n, "path", "member").mapInPandas(fn, _rows_schema(cols)))


def file_headers(members: DataFrame, settings: dict[str, str]) -> DataFrame:
    def fn(batches):
        for pdf in batches:
            out = []
            for path, member, idx in zip(pdf["path"], pdf["member"], pdf["member_index"]):
                with open_file(path, settings) as fh, zipfile.ZipFile(fh) as zf:
                    info = zf.infolist()[int(idx)]
                    header = _member_header(zf, info)
                for fam in member_families(member):
                    out.extend((path, member, int(idx), fam, j, name) for j, name in enumerate(header))
            yield pd.DataFrame(out, columns=["path", "member", "member_index", "family", "column_index", "column_name"])
    ship_package(members.sparkSession)
    return members.where(F.col("family").isNotNull()).select("path", "member", "member_index").mapInPandas(
        fn, HEADER_SCHEMA)


def scan_archive_folder(spark: SparkSession, root: str, glob: str = "*.zip",
                        columns: Sequence[str] | None = None) -> DataFrame:
    """CSV rows of both families from every archive file under ``root`` matching ``glob``.

    ``path`` is the file's path relative to ``root``.  Members are read in
    place with ranged reads; object stores take their credentials from the
    session's Hadoop settings, or else from the usual environment.
    """
    settings = store_settings(spark, root)
    members = list_file_members(list_archive_files(spark, root, glob), settings)
    cols = list(columns) if columns else discover_columns(file_headers(members, settings))
    rows = scan_file_members(members, cols, settings)
    prefix = root.rstrip("/") + "/"
    prefix = ("file:" + prefix) if prefix.startswith("/") else prefix
    rel = F.when(F.col("path").startswith(prefix), F.expr(f"substring(path, {len(prefix) + 1})")).otherwise(
        F.col("path"))
    return rows.withColumn("path", rel)
