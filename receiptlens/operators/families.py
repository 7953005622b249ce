"""The two record families, receipts and opens, from raw rows to cleaned versions.

Raw rows carry text as exported.  ``prepare_*`` parses only what the version
order needs (key and date) and keeps the other raw texts; the remaining
cleaning (amount, mailbox, missing tokens) runs in ``finish_*`` after rows have
been resolved, so the regular expressions run once per kept row and Catalyst
drops them entirely from queries that never read those columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptlens.functions import cleaning as C
from receiptlens.operators import versions as V

RECEIPT_OUTPUT = ("id", "date", "brand_id", "trans_amt", "email_address", "src_file", "src_row")
OPEN_OUTPUT = ("id", "date", "receipt_id", "headers", "src_file", "src_row")
#: Columns that ranking and storing versions add.
VERSION_COLUMNS = {"rank", "versions", "row_num", "_kind"}


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _as_bigint(df: DataFrame, col: str):
    """Integer keys as BIGINT: typed integer columns pass through, text (from CSV members)
    is read as an integer, missing tokens and non-integer text as NULL."""
    if df.schema[col].dataType.typeName() in ("long", "integer", "short", "byte"):
        return F.col(col).cast("bigint")
    return C.na_null(F.col(col).cast("string")).try_cast("bigint")


def _is_text(df: DataFrame, col: str) -> bool:
    return df.schema[col].dataType.typeName() == "string"


def unknown_columns(raw: DataFrame, known: Sequence[str]) -> list[Column]:
    """Columns beside the known ones, as they are except that missing-value tokens in text are NULL."""
    names = [c for c in raw.columns if c not in known]
    if clash := {c.lower() for c in names} & VERSION_COLUMNS:
        raise ValueError(f"the stored tables use these column names themselves: {sorted(clash)}")
    return [(C.na_null(F.col(quoted(c))) if raw.schema[c].dataType.typeName() == "string" else F.col(quoted(c))).alias(c) for c in names]


def prepare_receipts(raw: DataFrame, strict_dates: bool = True, extra: Sequence[str | Column] = (),
                     text_keys: bool = False) -> DataFrame:
    """With ``text_keys``, ids that are text stay as they are."""
    parse = C.parse_timestamp if strict_dates else C.try_parse_timestamp
    return raw.select(
        F.col("id") if text_keys and _is_text(raw, "id") else _as_bigint(raw, "id").alias("id"),
        parse("date").alias("date"),
        _as_bigint(raw, "brand_id").alias("brand_id"),
        F.col("trans_amt").alias("_amount_text"),
        F.col("email_address").alias("_address_text"),
        *extra)


def finish_receipts(df: DataFrame) -> DataFrame:
    rest = [c for c in df.columns if c not in ("_amount_text", "_address_text")]
    out = df.select(*map(quoted, rest),
                    C.parse_amount("_amount_text").alias("trans_amt"),
                    C.extract_mailbox("_address_text").alias("email_address"))
    head = [c for c in RECEIPT_OUTPUT if c in out.columns]
    return out.select(*head, *[quoted(c) for c in out.columns if c not in head])


def prepare_opens(raw: DataFrame, strict_dates: bool = True, extra: Sequence[str | Column] = (),
                  text_keys: bool = False) -> DataFrame:
    parse = C.parse_timestamp if strict_dates else C.try_parse_timestamp
    key, reference = (F.col(c) if text_keys and _is_text(raw, c) else _as_bigint(raw, c).alias(c) for c in ("id", "receipt_id"))
    return raw.select(
        key,
        parse("date").alias("date"),
        reference,
        C.na_null("headers").alias("headers"),
        *extra)


def finish_opens(df: DataFrame) -> DataFrame:
    head = [c for c in OPEN_OUTPUT if c in df.columns]
    return df.select(*head, *[quoted(c) for c in df.columns if c not in head])


def current_receipts(raw: DataFrame, tiebreak: Sequence[str] = V.DEFAULT_TIEBREAK,
                     extra: Sequence[str] = ()) -> DataFrame:
    """Cleaned newest version of every receipt id (ingest rules); fails on unreadable dates."""
    keep = list(dict.fromkeys([*tiebreak, *extra]))
    return finish_receipts(V.current_versions(prepare_receipts(raw, extra=keep), tiebreak=tiebreak))


def current_opens(raw: DataFrame, tiebreak: Sequence[str] = V.DEFAULT_TIEBREAK,
                  extra: Sequence[str] = ()) -> DataFrame:
    """Newest version of every open id (ingest rules); fails on unreadable dates."""
    keep = list(dict.fromkeys([*tiebreak, *extra]))
    return finish_opens(V.current_versions(prepare_opens(raw, extra=keep), tiebreak=tiebreak))


def all_receipts(raw: DataFrame) -> DataFrame:
    """Every receipt row, with text keys and unknown columns kept; see ``finish_receipts`` for the rest of the cleaning."""
    return prepare_receipts(raw, extra=["src_file", "src_row", *unknown_columns(raw, RECEIPT_OUTPUT)], text_keys=True)


def all_opens(raw: DataFrame) -> DataFrame:
    return prepare_opens(raw, extra=["src_file", "src_row", *unknown_columns(raw, OPEN_OUTPUT)], text_keys=True)


def ranked_receipts(raw: DataFrame, **kw) -> DataFrame:
    """Every cleaned receipt row with its ``rank`` within its id and the id's ``versions``."""
    return finish_receipts(V.ranked_versions(all_receipts(raw), **kw))


def ranked_opens(raw: DataFrame, **kw) -> DataFrame:
    return finish_opens(V.ranked_versions(all_opens(raw), **kw))
