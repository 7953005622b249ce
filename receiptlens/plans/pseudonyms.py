"""Copies of the receipts and opens that can be shared without telling who the recipients are.

Addresses become tokens: keyed hashes (HMAC-SHA-256) that nobody can compute
from a list of addresses without the secret.  Domains with few recipients would
give them away and are left out, as are the headers of opens except for client
and user agent.
"""

from __future__ import annotations

import hashlib
import hmac
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptlens.functions import cleaning as C
from receiptlens.operators.engagement import header_field
from receiptlens.operators.lookups import look_up
from receiptlens.plans.load import OPENS_TABLE, RECEIPTS_TABLE
from receiptlens.session import shared_dir
from receiptlens.sinks.catalog import TableStore

#: After the '@' of a bare address: a literal in brackets, which may hold an '@' itself, or a name.
DOMAIN = r"@(\[[^\[\]]*\]|[^@]*)\z"


def token(column: str, secret: str) -> Column:
    """Keyed hash of a text column, NULL for NULL.

    The secret travels inside the pickled function.  As a constant of a Spark
    expression it would stand in query plans, and so in event logs.
    """
    if not secret:
        raise ValueError("tokens need a secret")
    key = secret.encode()

    @F.pandas_udf("string")
    def keyed_hash(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: hmac.new(key, text.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return keyed_hash(column)


def pseudonymous_receipts(receipts: DataFrame, secret: str, least_recipients: int = 5) -> DataFrame:
    """Receipts with a token for their recipient, and the recipient's domain if ``least_recipients`` share it."""
    known = receipts.select("id", "date", "brand_id", "trans_amt", C.recipient("email_address").alias("recipient"))
    # Four steps below read the rows. They are resolved once and kept with tokens, not addresses.
    folder = shared_dir(receipts.sparkSession, "receiptlens", "pseudonyms", uuid.uuid4().hex)
    known.select("id", "date", "brand_id", "trans_amt", token("recipient", secret).alias("recipient_token"),
                 F.regexp_extract("recipient", DOMAIN, 1).alias("email_domain")).write.parquet(folder)
    known = receipts.sparkSession.read.parquet(folder)
    shared = (known.where("recipient_token IS NOT NULL").select("email_domain", "recipient_token").distinct()
              .groupBy("email_domain").agg(F.count(F.lit(1)).alias("recipients")).where(F.col("recipients") >= least_recipients))
    return look_up(known, shared, "email_domain").select(
        "id", "date", "brand_id", "trans_amt", "recipient_token",
        F.when(F.col("recipients").isNotNull(), F.col("email_domain")).alias("email_domain"))


def pseudonymous_opens(opens: DataFrame) -> DataFrame:
    return opens.select("id", "date", "receipt_id", *[header_field("headers", c).alias(c) for c in ("client", "user_agent")])


def write_pseudonymous_tables(store: TableStore, receipts: DataFrame, opens: DataFrame, secret: str) -> DataFrame:
    """Replace both copies together; returns the receipts' copy."""
    store.replace({RECEIPTS_TABLE: pseudonymous_receipts(receipts, secret), OPENS_TABLE: pseudonymous_opens(opens)})
    return store.read(RECEIPTS_TABLE)
