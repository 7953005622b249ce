"""Engagement questions over current receipts and current opens.

Inputs are cleaned current tables (one row per receipt id and per open id).
An open is paired with the receipt whose ``id`` equals its ``receipt_id``;
NULL equals nothing.

Hot receipts are expected: one monitoring receipt can collect a large share of
all opens.  Wherever only counts per receipt are needed, the opens are
aggregated per ``receipt_id`` first (partial aggregation folds the hot key on
the map side) and the join then pairs one row per receipt with one row per
receipt.  Only the row-level pairings (``opens_with_receipts``,
``enriched_opens``) join every open, and there adaptive execution splits the
skewed partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptlens.functions import cleaning as C
from receiptlens.operators.median import amount_stats

RECEIPT_COLUMNS = ("id", "date", "brand_id", "trans_amt", "email_address", "src_file", "src_row")


def opens_by_receipt(opens: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per non-NULL ``receipt_id``: ``n_opens`` (open rows) and ``n_open_ids`` (distinct non-NULL open ids).

    Current opens hold one row per open id, so counting non-NULL ids counts
    distinct ids.
    """
    return (opens.where(F.col("receipt_id").isNotNull())
            .groupBy(*group_cols, "receipt_id")
            .agg(F.count(F.lit(1)).alias("n_opens"), F.count("id").alias("n_open_ids")))


def opened_ids(opens: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Distinct non-NULL receipt ids named by opens (map-side de-duplicated)."""
    return opens.where(F.col("receipt_id").isNotNull()).select(*group_cols, "receipt_id").distinct()


def _renamed_keys(df: DataFrame, group_cols: Sequence[str], key: str) -> tuple[DataFrame, list[str], str]:
    """Give join keys fresh names: both join sides often derive from one scan, and
    Spark would otherwise resolve ``left.path == right.path`` to one column."""
    g_names = [f"_g{i}" for i in range(len(group_cols))]
    out = df.select(*[F.col(c).alias(n) for c, n in zip(group_cols, g_names)], F.col(key).alias("_k"),
                    *[c for c in df.columns if c not in (*group_cols, key)])
    return out, g_names, "_k"


def _keyed_join(left: DataFrame, right: DataFrame, group_cols: Sequence[str], left_key: str, right_key: str,
                how: str) -> DataFrame:
    r, g_names, k = _renamed_keys(right, group_cols, right_key)
    cond = [left[left_key] == r[k]] + [left[c] == r[n] for c, n in zip(group_cols, g_names)]
    joined = left.join(r, on=cond, how=how)
    return joined.drop(*g_names, k) if how not in ("left_semi", "left_anti") else joined


def _pair_counts(receipts: DataFrame, opens: DataFrame, how: str, group_cols: Sequence[str] = ()) -> DataFrame:
    per = opens_by_receipt(opens, group_cols)
    return _keyed_join(receipts, per, group_cols, "id", "receipt_id", how)


def with_open_counts(receipts: DataFrame, opens: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Every receipt with ``n_opens``/``n_open_ids`` (0 when unopened) and ``opened``."""
    return (_pair_counts(receipts, opens, "left", group_cols)
            .withColumn("n_opens", F.coalesce("n_opens", F.lit(0)).cast("bigint"))
            .withColumn("n_open_ids", F.coalesce("n_open_ids", F.lit(0)).cast("bigint"))
            .withColumn("opened", F.col("n_opens") > 0))


def avg_opens_all_receipts(receipts: DataFrame, opens: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    return (with_open_counts(receipts.select(*group_cols, "id"), opens, group_cols)
            .groupBy(*group_cols).agg(F.avg("n_open_ids").cast("double").alias("avg_opens")))


def avg_opens_opened_receipts(opens: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Mean distinct open ids per ``receipt_id`` group; orphan and NULL receipt ids count as groups."""
    per = opens.groupBy(*group_cols, "receipt_id").agg(F.count("id").alias("n"))
    return per.groupBy(*group_cols).agg(F.avg("n").cast("double").alias("avg_opens"))


def opened_receipts(receipts: DataFrame, opens: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    return _keyed_join(receipts, opened_ids(opens, group_cols), group_cols, "id", "receipt_id", "left_semi")


def unopened_receipts(receipts: DataFrame, opens: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Receipts whose id is NOT IN the opens' receipt ids, with SQL three-valued logic.

    One NULL receipt id among the opens empties the result; a NULL receipt id
    passes only when there are no opens.  Expressed as an anti join on the
    de-duplicated ids plus a guard (opens and NULL references per group), so
    it shuffles instead of broadcasting the opens.  Without groups the ids are
    found once and checkpointed: the guard, one row read on the driver, and
    the join both come from them.
    """
    g = list(group_cols)
    counts = [F.count(F.lit(1)).alias("_opens"), F.count_if(F.col("receipt_id").isNull()).alias("_null_refs")]
    if not g:
        ids = distinct_opened_ids(opens).checkpoint()
        guard = ids.agg(*counts).first()
        if guard["_opens"] == 0:
            return receipts
        if guard["_null_refs"] > 0:
            return receipts.where(F.lit(False))
        return _keyed_join(receipts.where(F.col("id").isNotNull()), ids, g, "id", "receipt_id", "left_anti")
    unmatched = _keyed_join(receipts, opened_ids(opens, g), g, "id", "receipt_id", "left_anti")
    guard = opens.select(*g, "receipt_id").groupBy(*g).agg(*counts)
    guard = guard.select(*[F.col(c).alias(f"_q{i}") for i, c in enumerate(g)], "_opens", "_null_refs")
    gcond = [unmatched[c] == guard[f"_q{i}"] for i, c in enumerate(g)]
    passed = unmatched.join(guard, on=gcond, how="left")
    keep = (F.coalesce(F.col("_opens"), F.lit(0)) == 0) | (
        (F.col("_null_refs") == 0) & F.col("id").isNotNull())
    return passed.where(keep).select(*[unmatched[c] for c in receipts.columns])


def _stats(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    s = amount_stats(df.select(*group_cols, "trans_amt"), "trans_amt", group_cols)
    return s.select(*group_cols, F.col("avg").alias("trans_amt_avg"), F.col("median").alias("trans_amt_median"))


def opened_amount_stats(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    return _stats(opened_receipts(receipts, opens))


def unopened_amount_stats(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    return _stats(unopened_receipts(receipts, opens))


def _ordered(df: DataFrame, key: str) -> DataFrame:
    return df.orderBy(F.col("interactions").desc(), F.col(key).asc_nulls_last())


def interactions_by(counted: DataFrame, key: str) -> DataFrame:
    """Opens per value of ``key``, most first, from receipts with their ``n_opens`` (NULL if unopened)."""
    paired = counted.where(F.col("n_opens").isNotNull())
    return _ordered(paired.groupBy(key).agg(F.sum("n_opens").cast("bigint").alias("interactions")), key)


def brand_interactions(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    return interactions_by(_pair_counts(receipts.select("id", "brand_id"), opens, "inner"), "brand_id")


def domain_interactions(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    doms = receipts.select("id", C.email_domain("email_address").alias("email_domain"))
    return interactions_by(_pair_counts(doms, opens, "inner"), "email_domain")


def distinct_opened_ids(opens: DataFrame) -> DataFrame:
    return opens.select("receipt_id").distinct()


def opens_with_receipts(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    r = receipts.select(F.col("id").alias("_rid"), F.col("date").alias("receipt_date"),
                        "brand_id", "trans_amt", "email_address")
    o = opens.where(F.col("receipt_id").isNotNull()).select(
        F.col("id").alias("open_id"), F.col("date").alias("open_date"), "receipt_id")
    return (o.join(r, o["receipt_id"] == r["_rid"], "inner")
            .select("open_id", "open_date", "receipt_id", "receipt_date", "brand_id", "trans_amt", "email_address"))


def enriched_opens(receipts: DataFrame, opens: DataFrame, receipt_extra: Sequence[str] = (), open_extra: Sequence[str] = ()) -> DataFrame:
    """Every open with its receipt's fields and stored domain; ``matched`` tells whether one was paired.

    Further columns can be carried along, those of receipts under names that begin with ``receipt_``.
    """
    r = receipts.select(F.col("id").alias("_rid"), F.col("date").alias("receipt_date"),
                        "brand_id", "trans_amt", "email_address",
                        C.email_domain("email_address").alias("email_domain"),
                        *[F.col(c).alias(f"receipt_{c}") for c in receipt_extra])
    o = opens.select(F.col("id").alias("open_id"), F.col("date").alias("open_date"), "receipt_id", "headers", *open_extra)
    return (o.join(r, o["receipt_id"] == r["_rid"], "left")
            .select("open_id", "open_date", "receipt_id", "headers", "receipt_date", "brand_id",
                    "trans_amt", "email_address", "email_domain",
                    F.col("_rid").isNotNull().alias("matched"),
                    *[f"receipt_{c}" for c in receipt_extra], *open_extra))


def opens_per_receipt(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    return (with_open_counts(receipts.select("id", "brand_id"), opens)
            .select("id", "brand_id", F.col("n_open_ids").alias("opens")))


def opens_per_receipt_distribution(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    return (opens_per_receipt(receipts, opens).groupBy("opens")
            .agg(F.count(F.lit(1)).cast("bigint").alias("receipts")))


def orphan_opens(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    nulls = (opens.where(F.col("receipt_id").isNull())
             .select("id", "date", "receipt_id", F.lit("null_receipt_id").alias("reason")))
    ids = receipts.where(F.col("id").isNotNull()).select(F.col("id").alias("_rid"))
    unknown = (opens.where(F.col("receipt_id").isNotNull())
               .join(ids, F.col("receipt_id") == F.col("_rid"), "left_anti")
               .select("id", "date", "receipt_id", F.lit("unknown_receipt").alias("reason")))
    return nulls.unionByName(unknown)


def amount_stats_by_open_status(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    flagged = with_open_counts(receipts.select("id", "trans_amt"), opens)
    flagged = flagged.withColumn("opened", F.col("opened") & F.col("id").isNotNull())
    s = amount_stats(flagged.select("opened", "trans_amt"), "trans_amt", ["opened"])
    both = receipts.sparkSession.createDataFrame([(True,), (False,)], "opened boolean")
    return (both.join(s, on="opened", how="left")
            .select("opened", F.coalesce("rows", F.lit(0)).cast("bigint").alias("receipts"),
                    F.coalesce("amounts", F.lit(0)).cast("bigint").alias("amounts"),
                    F.col("avg").alias("trans_amt_avg"), F.col("median").alias("trans_amt_median")))


def brand_amount_stats_by_open_status(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    flagged = with_open_counts(receipts.select("id", "brand_id", "trans_amt"), opens)
    flagged = flagged.withColumn("opened", F.col("opened") & F.col("id").isNotNull())
    s = amount_stats(flagged.select("brand_id", "opened", "trans_amt"), "trans_amt", ["brand_id", "opened"])
    return s.select("brand_id", "opened", F.col("rows").alias("receipts"),
                    F.col("avg").alias("trans_amt_avg"), F.col("median").alias("trans_amt_median"))


def _open_rate(receipts: DataFrame, opens: DataFrame, key_col, key: str) -> DataFrame:
    flagged = with_open_counts(receipts.select("id", key_col.alias(key)), opens)
    return (flagged.groupBy(key)
            .agg(F.count(F.lit(1)).cast("bigint").alias("receipts"),
                 F.count_if(F.col("opened")).cast("bigint").alias("opened_receipts"),
                 F.sum("n_opens").cast("bigint").alias("opens"))
            .select(key, "receipts", "opened_receipts",
                    (F.col("opened_receipts") / F.col("receipts")).cast("double").alias("open_rate"), "opens"))


def brand_open_rate(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    return _open_rate(receipts, opens, F.col("brand_id"), "brand_id")


def domain_open_rate(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    return _open_rate(receipts, opens, C.email_domain("email_address"), "email_domain")


def opens_by_day(opens: DataFrame) -> DataFrame:
    return (opens.groupBy(F.to_date("date").alias("day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("opens"),
                 F.count_distinct("receipt_id").cast("bigint").alias("receipts")))


def first_open_delay(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    first = (opens.where(F.col("receipt_id").isNotNull() & F.col("date").isNotNull())
             .groupBy("receipt_id").agg(F.min("date").alias("first_open")))
    r = receipts.select("id", "brand_id", F.col("date").alias("receipt_date"))
    delay = C.seconds_between("receipt_date", "first_open")
    return (r.join(first, r["id"] == first["receipt_id"], "inner")
            .select("id", "brand_id", "receipt_date", "first_open", delay.alias("delay_seconds")))


def recipient_engagement(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    keyed = receipts.select("id", C.recipient("email_address").alias("recipient")).where(
        F.col("recipient").isNotNull())
    flagged = with_open_counts(keyed, opens)
    return (flagged.groupBy("recipient")
            .agg(F.count(F.lit(1)).cast("bigint").alias("receipts"),
                 F.count_if(F.col("opened")).cast("bigint").alias("opened_receipts"),
                 F.sum("n_opens").cast("bigint").alias("opens")))


def header_field(headers: str, name: str):
    """String value of a top-level key of JSON object text; NULL for other types, invalid or truncated JSON."""
    # As the only member of an array, text after the object makes the JSON invalid.
    v = F.try_parse_json(F.concat(F.lit("["), F.col(headers), F.lit("]")))
    field = F.try_variant_get(v, f"$[0].{name}", "variant")
    alone = F.try_variant_get(v, "$[1]", "variant").isNull()
    return F.when(alone & (F.schema_of_variant(field) == "STRING"), F.try_variant_get(v, f"$[0].{name}", "string"))


def header_field_counts(opens: DataFrame) -> DataFrame:
    """Opens per (client, user_agent) read from the JSON headers; unreadable headers give NULLs."""
    return (opens.select(header_field("headers", "client").alias("client"),
                         header_field("headers", "user_agent").alias("user_agent"))
            .groupBy("client", "user_agent").agg(F.count(F.lit(1)).cast("bigint").alias("opens")))


def opens_by_hour(opens: DataFrame) -> DataFrame:
    """Current opens per UTC hour of their date (NULL dates left out) and distinct receipts opened."""
    return (opens.where(F.col("date").isNotNull())
            .groupBy(C.hour_start("date").alias("window_start"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("opens"),
                 F.count_distinct("receipt_id").cast("bigint").alias("receipts")))


def brand_first_open_delay(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Per brand: receipts with a dated first open, and the mean and exact median delay to it in seconds."""
    delays = first_open_delay(receipts, opens).where(F.col("delay_seconds").isNotNull())
    s = amount_stats(delays.select("brand_id", "delay_seconds"), "delay_seconds", ["brand_id"])
    return s.select("brand_id", F.col("amounts").alias("opened_receipts"),
                    F.col("avg").alias("delay_avg_seconds"), F.col("median").alias("delay_median_seconds"))
