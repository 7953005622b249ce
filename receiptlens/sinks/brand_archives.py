"""One ZIP export per brand, in the form that archive loads read.

A brand may have a large part of all rows, so its archive is not compressed by
one task.  Rows are range-partitioned by brand and id; every task compresses
the stretches of rows it holds into members of a few megabytes.  One task per
brand then only strings finished members together, holding one batch of them at
a time.  An archive gets its name when it is complete, so a task that is run
again replaces it as a whole.
"""

from __future__ import annotations

import uuid
import zipfile
import zlib
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptlens.operators.lookups import look_up
from receiptlens.session import ship_package
from receiptlens.sources.archives import scan_archive_folder
from receiptlens.sources.stores import locate, store_settings

COLUMNS = {"receipt_events": ["id", "date", "brand_id", "trans_amt", "email_address"],
           "open_events": ["id", "date", "receipt_id", "headers"]}
#: Bytes of CSV text after which a new member begins.
MEMBER_BYTES = 16_000_000
NO_BRAND = "none"


def plain_number(c: str) -> Column:
    """A double as digits, a dot and digits, which reads back as the same number."""
    return F.regexp_replace(F.format_string("%.30f", F.col(c)), r"(\.\d+?)0+$", "$1")


def csv_lines(rows: DataFrame, family: str) -> DataFrame:
    """Rows with their ``archive`` as lines of CSV, every field in quotes and NULLs empty."""
    texts = {"date": F.date_format("date", "yyyy-MM-dd HH:mm:ss.SSSSSS"), "trans_amt": F.when(F.col("trans_amt").isNotNull(), plain_number("trans_amt"))
             if "trans_amt" in rows.columns else None}
    fields = [F.coalesce(texts.get(c, F.col(c).cast("string")), F.lit("")) for c in COLUMNS[family]]
    quoted = [F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')) for field in fields]
    return rows.select("archive", F.lit(family).alias("family"), F.col("id").cast("string").alias("id"), F.concat_ws(",", *quoted).alias("line"))


def header(family: str) -> str:
    return ",".join(COLUMNS[family]) + "\n"


def compress_members(batches: Iterator[pd.DataFrame], size_limit: int) -> Iterator[pd.DataFrame]:
    """Neighbouring lines of an archive and family as compressed members, named by task and number."""
    task, number = TaskContext.get().partitionId(), 0
    lines = (row for batch in batches for row in zip(batch["archive"], batch["family"], batch["line"]))
    for (archive, family), group in groupby(lines, key=lambda row: row[:2]):
        group = iter(group)
        for first in group:
            packer, data, crc, size, line = zlib.compressobj(wbits=-15), [], 0, 0, first
            text = header(family)
            while line is not None:
                raw = f"{text}{line[2]}\n".encode()
                crc, size, text = zlib.crc32(raw, crc), size + len(raw), ""
                data.append(packer.compress(raw))
                line = next(group, None) if size < size_limit else None
            name = f"{family}_{task:06d}_{number:06d}.csv"
            number += 1
            yield pd.DataFrame({"archive": [archive], "family": [family], "member": [name], "crc": [crc], "size": [size],
                                "content": [b"".join(data) + packer.flush()]})


def add_member(target: zipfile.ZipFile, name: str, crc: int, size: int, content: bytes) -> None:
    """Put a member that is compressed already into an archive."""
    info = zipfile.ZipInfo(name)
    info.compress_type, info.CRC, info.file_size, info.compress_size = zipfile.ZIP_DEFLATED, crc, size, len(content)
    info.header_offset = target.fp.tell()
    target.fp.write(info.FileHeader())
    target.fp.write(content)
    target.filelist.append(info)
    target.NameToInfo[name] = info
    target.start_dir = target.fp.tell()


def write_archives(members: DataFrame, root: str) -> DataFrame:
    """String members together, one file ``<archive>.zip`` under ``root`` for each ``archive``; returns the names of the archives."""
    settings = store_settings(members.sparkSession, root)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        store, folder = locate(root, settings)
        for archive, group in groupby(rows, key=lambda row: row.archive):
            unfinished, missing = f"{folder}/{archive}.{uuid.uuid4().hex}.part", set(COLUMNS)
            with store.open_output_stream(unfinished) as out, zipfile.ZipFile(out, "w") as target:
                for row in group:
                    add_member(target, row.member, int(row.crc), int(row.size), row.content)
                    missing.discard(row.family)
                for family in missing:  # a load needs a member of each family
                    target.writestr(f"{family}.csv", header(family))
            store.move(unfinished, f"{folder}/{archive}.zip")
            yield pd.DataFrame({"archive": [archive]})

    store, folder = locate(root, settings)
    store.create_dir(folder, recursive=True)
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return members.repartition(tasks, "archive").sortWithinPartitions("archive", "member").mapInPandas(write, "archive STRING")


def export_brand_archives(receipts: DataFrame, opens: DataFrame, root: str, member_bytes: int = MEMBER_BYTES) -> DataFrame:
    """Write every brand's current receipts and their opens to a ZIP archive of its own under ``root``.

    Receipts without a brand share one archive; opens without a known receipt
    go nowhere.  Returns ``brand_id``, ``path`` and the numbers of ``receipts``
    and ``opens``, counted in the written archives.
    """
    spark = receipts.sparkSession
    ship_package(spark)
    receipts = receipts.withColumn("archive", F.coalesce(F.concat(F.lit("brand-"), F.col("brand_id").cast("string")), F.lit(NO_BRAND)))
    owners = receipts.select(F.col("id").alias("receipt_id"), "archive")
    paired = look_up(opens.select(*COLUMNS["open_events"]), owners, "receipt_id").where(F.col("archive").isNotNull())
    lines = csv_lines(receipts, "receipt_events").unionByName(csv_lines(paired, "open_events"))
    order = ["archive", "family", "id"]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    members = lines.repartitionByRange(tasks, *order).sortWithinPartitions(*order).mapInPandas(
        lambda batches: compress_members(batches, member_bytes), "archive STRING, family STRING, member STRING, crc LONG, size LONG, content BINARY")
    written = write_archives(members, root).checkpoint()  # written once, whatever is asked of the result
    counts = scan_archive_folder(spark, root, "*.zip", ["id"]).groupBy("path").agg(
        F.count_if(F.col("family") == "receipt").alias("receipts"), F.count_if(F.col("family") == "open").alias("opens"))
    return written.withColumn("path", F.concat("archive", F.lit(".zip"))).join(counts, "path").select(
        F.when(F.col("archive") != NO_BRAND, F.substring_index("archive", "brand-", -1).cast("long")).alias("brand_id"),
        F.concat(F.lit(root.rstrip("/") + "/"), "path").alias("path"), "receipts", "opens")
