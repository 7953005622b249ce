"""Version resolution: the newest row per key is current, older rows are history.

Rows sharing a key (all NULL keys form one group) are ordered newest ``date``
first, NULL dates last, then by tie-breaking columns ascending (by default the
source file and the row position in it), which makes the order total and the
result deterministic.

Two plans are used, chosen by what the caller needs:

* ``current_versions`` keeps only the first row per key.  It is written as
  ``row_number() == 1`` so that Catalyst inserts a partial ``WindowGroupLimit``
  before the shuffle: every map task forwards at most one row per key, so a key
  holding a third of all rows still costs one row per task downstream.
* ``ranked_versions`` numbers every row.  Ordinary keys go through one hash
  shuffle on the key.  Keys with more rows than one task should sort (found by
  a pre-aggregated count of the key column, at most ``max_hot_keys`` of them)
  are range-partitioned on (key, order) instead, so their rows spread over many
  tasks; each task numbers its slice and a small table of per-slice counts
  turns local numbers into group-wide ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receiptlens.session import ensure_checkpoint_dir

DEFAULT_TIEBREAK = ("src_file", "src_row")

# A key with more rows than this is split over several tasks when ranking.
HOT_KEY_ROWS = 2_000_000
# At most this many of the largest keys are split; the list is collected to the
# driver and broadcast, so it must stay small whatever the data size.
MAX_HOT_KEYS = 10_000


def version_order(date_col: str = "date", tiebreak: Sequence[str] = DEFAULT_TIEBREAK) -> list[Column]:
    return [F.col(date_col).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def current_versions(df: DataFrame, key: str | Sequence[str] = "id", date_col: str = "date",
                     tiebreak: Sequence[str] = DEFAULT_TIEBREAK) -> DataFrame:
    """The newest row of every key, one row per distinct key (NULL included)."""
    w = Window.partitionBy(*_keys(key)).orderBy(*version_order(date_col, tiebreak))
    return (df.withColumn("_version_pos", F.row_number().over(w))
            .where(F.col("_version_pos") == 1)
            .drop("_version_pos"))


def key_sizes(df: DataFrame, key: str | Sequence[str] = "id") -> DataFrame:
    """Rows per key, NULL a key; partial aggregation makes hot keys cheap."""
    return df.groupBy(*_keys(key)).agg(F.count(F.lit(1)).alias("versions"))


def hot_keys(df: DataFrame, keys: list[str], hot_key_rows: int, max_hot_keys: int) -> list:
    """The largest keys among those with more than ``hot_key_rows`` rows."""
    rows = (key_sizes(df.select(*keys), keys)
            .where(F.col("versions") > hot_key_rows)
            .orderBy(F.col("versions").desc())
            .limit(max_hot_keys)
            .collect())
    return [tuple(r[k] for k in keys) for r in rows]


def ranked_versions(df: DataFrame, key: str | Sequence[str] = "id", date_col: str = "date",
                    tiebreak: Sequence[str] = DEFAULT_TIEBREAK,
                    hot_key_rows: int = HOT_KEY_ROWS, max_hot_keys: int = MAX_HOT_KEYS,
                    slices: int | None = None) -> DataFrame:
    """Every row with ``rank`` (0 = current, 1 = newest superseded, ...) and ``versions`` (group size)."""
    keys = _keys(key)
    order = version_order(date_col, tiebreak)
    hot = hot_keys(df, keys, hot_key_rows, max_hot_keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    w_all = Window.partitionBy(*keys)

    def plain(part: DataFrame) -> DataFrame:
        return (part.withColumn("rank", (F.row_number().over(w) - 1).cast("bigint"))
                .withColumn("versions", F.count(F.lit(1)).over(w_all).cast("bigint")))

    if not hot:
        return plain(df)

    spark = df.sparkSession
    hot_df = F.broadcast(spark.createDataFrame(hot, df.select(*keys).schema)
                         .toDF(*[f"_h{i}" for i in range(len(keys))]))
    hot_cond = [F.col(k).eqNullSafe(F.col(f"_h{i}")) for i, k in enumerate(keys)]
    cold_ranked = plain(df.join(hot_df, hot_cond, "left_anti"))

    # Range boundaries are sampled anew whenever the plan runs.  The slices are stored
    # once, so that ranks and row counts are taken from the same ones.
    ensure_checkpoint_dir(spark)
    n_slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = (df.join(hot_df, hot_cond, "left_semi")
              .repartitionByRange(n_slices, *[F.col(k).asc_nulls_first() for k in keys], *order)
              .withColumn("_slice", F.spark_partition_id()).checkpoint())
    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_slice", *keys).orderBy(*order)) - 1)
    counts = local.groupBy("_slice", *keys).agg(F.count(F.lit(1)).alias("_n"))
    by_key = Window.partitionBy(*keys).orderBy("_slice")
    offsets = counts.select(
        F.col("_slice").alias("_o_slice"), *[F.col(k).alias(f"_o{i}") for i, k in enumerate(keys)],
        F.coalesce(F.sum("_n").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*keys)).alias("_versions"))
    # One row per (slice, hot key): at most slices + max_hot_keys rows, since
    # range partitioning keeps each key's rows in adjacent slices.
    cond = [F.col("_slice") == F.col("_o_slice")] + [F.col(k).eqNullSafe(F.col(f"_o{i}")) for i, k in enumerate(keys)]
    hot_ranked = (local.join(F.broadcast(offsets), cond)
                  .withColumn("rank", (F.col("_local") + F.col("_offset")).cast("bigint"))
                  .withColumn("versions", F.col("_versions").cast("bigint"))
                  .drop("_slice", "_local", "_o_slice", "_offset", "_versions",
                        *[f"_o{i}" for i in range(len(keys))]))
    return cold_ranked.unionByName(hot_ranked)


def history_versions(ranked: DataFrame) -> DataFrame:
    """Superseded rows of a ranked frame, numbered from 1 (newest superseded)."""
    return ranked.where(F.col("rank") > 0).withColumn("row_num", F.col("rank")).drop("rank", "versions")


def duplicate_summary(df: DataFrame, family: str, key: str = "id") -> DataFrame:
    """One row: input, current and history row counts and the number of repeated keys."""
    sizes = key_sizes(df.select(key), key)
    return sizes.agg(
        F.lit(family).alias("family"),
        F.coalesce(F.sum("versions"), F.lit(0)).cast("bigint").alias("input_rows"),
        F.count(F.lit(1)).cast("bigint").alias("current_rows"),
        F.count_if(F.col("versions") > 1).cast("bigint").alias("repeated_ids"),
    ).select("family", "input_rows", "current_rows",
             (F.col("input_rows") - F.col("current_rows")).alias("history_rows"),
             "repeated_ids",
             (F.col("input_rows") > F.col("current_rows")).alias("has_history"))
