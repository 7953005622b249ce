"""Joining rows to a table that holds one row per key, however unevenly the keys are spread.

A shuffle brings all rows of a key into one task.  Keys with more rows than one
task should hold are found by a pre-aggregated count of the key column, at most
``MAX_HOT_KEYS`` of them; their few table rows are broadcast, and only the rows
of all other keys are shuffled.  Rows without a key never leave their task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptlens.operators.versions import HOT_KEY_ROWS, MAX_HOT_KEYS, hot_keys


def look_up(rows: DataFrame, table: DataFrame, key: str, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``rows`` with the other columns of ``table``, which are NULL where it lacks the key or the key is NULL.

    Both frames have a column ``key``; ``table`` holds no key twice.
    """
    table = table.where(F.col(key).isNotNull())
    keyed = rows.where(F.col(key).isNotNull())
    absent = [F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema.fields if f.name != key]
    keyless = rows.where(F.col(key).isNull()).select("*", *absent)
    hot = hot_keys(keyed, [key], hot_key_rows, MAX_HOT_KEYS)
    if not hot:
        found = keyed.join(table, key, "left")
    else:
        names = F.broadcast(rows.sparkSession.createDataFrame(hot, rows.select(key).schema))
        found = (keyed.join(names, key, "left_anti").join(table, key, "left")
                 .unionByName(keyed.join(names, key, "left_semi").join(F.broadcast(table.join(names, key, "left_semi")), key, "left")))
    return found.unionByName(keyless)
