"""Files applied one after another, kept as they came.

Arriving files get numbers in ascending order of their names and their cleaned
rows are appended with that number; nothing stored before is read or written for
that.  Which row is current is decided on reading: the newest version per id, as
of the last file or of any earlier one.  Now and then the appended parts are
merged into one, so that their number stays small.

From the same rows follows what each file changed in the current table, and from
these changes how the opens of each brand or domain moved with every file.  Both
are worked out for the ids that new files touch only, and appended too.

A group of files is committed with one record after all its parts are written,
so a job stopped at any point starts again behind the last record.  A file
applied twice has effect once.  A file with an unreadable date is rejected and
changes nothing; it may come again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from receiptlens.functions import cleaning as C
from receiptlens.operators import versions as V
from receiptlens.plans.incremental import KEYS, SCHEMAS, StateStore, clean, columns_of

#: Appended parts of a table that are merged into one.
PARTS = 16
FILES = "family STRING, src_file STRING, batch BIGINT, rejected BOOLEAN"
MOVES = "receipt_id BIGINT, batch BIGINT, opens BIGINT"


class Ledger:
    def __init__(self, spark: SparkSession, root: str):
        self.store = StateStore(spark, root)
        self.number, self.state = self.store.latest()

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.store.read_many(self.state.get(table, []), schema)

    def _append(self, table: str, rows: DataFrame, schema: str) -> None:
        """Add a part to a table; takes effect with the next commit."""
        parts = [*self.state.get(table, []), self.store.write(rows, table)]
        if len(parts) > PARTS:
            parts = [self.store.write(self.store.read_many(parts, schema), table)]
        self.state[table] = parts

    def files(self) -> DataFrame:
        """family, src_file, batch (its number) and rejected, for every file that came."""
        return self._read("files", FILES)

    def rows(self, family: str) -> DataFrame:
        """All cleaned rows of a family with the number of their file (``batch``)."""
        return self._read(family, SCHEMAS[family] + ", batch BIGINT")

    def current(self, family: str, batch: int | None = None) -> DataFrame:
        """The current table after the last file, or after the one with the given number."""
        rows = self.rows(family) if batch is None else self.rows(family).where(F.col("batch") <= batch)
        return V.current_versions(rows).drop("batch")

    def history(self, family: str) -> DataFrame:
        """Every superseded row, numbered from the newest."""
        return V.history_versions(V.ranked_versions(self.rows(family))).drop("batch")

    def interactions(self, key: str, batch: int | None = None) -> DataFrame:
        """Opens per key after the last file, or after the one with the given number."""
        moved = self._read(f"interactions_{key}", f"{key} {KEYS[key][1]}, batch BIGINT, opens BIGINT")
        moved = moved if batch is None else moved.where(F.col("batch") <= batch)
        return moved.groupBy(key).agg(F.sum("opens").alias("interactions")).where("interactions != 0")

    def apply(self, raw: dict[str, DataFrame], count_by: str | None = None) -> None:
        """Apply the files of one or both families that have not been applied yet, receipts before opens of the same name.

        ``count_by`` ('brand_id' or 'email_domain') names the opens to keep count of; give the same one every time.
        """
        last = int(self.state.get("batch", 0))
        came = None
        for family, rows in raw.items():
            found = rows.groupBy("src_file").agg((F.count_if(C.date_unreadable("date")) > 0).alias("rejected"))
            found = found.select(F.lit(family).alias("family"), "src_file", "rejected")
            came = found if came is None else came.unionByName(found)
        new = came.join(self.files().where("NOT rejected"), ["family", "src_file"], "left_anti")
        # One short row per file.
        order = Window.orderBy("src_file", F.desc("family"))
        new = new.select("family", "src_file", (F.row_number().over(order) + last).cast("bigint").alias("batch"), "rejected").checkpoint()
        if new.isEmpty():
            return
        for family, rows in raw.items():
            numbers = new.where((F.col("family") == family) & ~F.col("rejected")).select(F.col("src_file").alias("file"), "batch")
            cleaned = clean(family, rows.join(numbers, F.col("src_file") == F.col("file"), "left_semi"))
            schema = SCHEMAS[family] + ", batch BIGINT"
            self._append(family, cleaned.join(numbers, F.col("src_file") == F.col("file")).select(*columns_of(schema)), schema)
        if count_by:
            self._count(count_by, last)
        self._append("files", new, FILES)
        self.state["batch"] = new.agg(F.max("batch")).first()[0]
        self.number += 1
        self.store.commit(self.number, self.state)

    def _count(self, key: str, last: int) -> None:
        """Append how the opens per key moved with each file after number ``last``."""
        opens, receipts = self.rows("open"), self.rows("receipt")
        moved = open_moves(changes(_touched(opens, opens.where(F.col("batch") > last).select("id"))).where(F.col("batch") > last))
        self._append("moves", moved, MOVES)
        moves = self._read("moves", MOVES)
        touched = (moves.where(F.col("batch") > last).select(F.col("receipt_id").alias("id"))
                   .unionByName(receipts.where(F.col("batch") > last).select("id"))).where("id IS NOT NULL").distinct()
        held = moves.join(touched.withColumnRenamed("id", "receipt_id"), "receipt_id", "left_semi")
        found = key_moves(changes(receipts.join(touched, "id", "left_semi")), held, key).where(F.col("batch") > last)
        self._append(f"interactions_{key}", found, f"{key} {KEYS[key][1]}, batch BIGINT, opens BIGINT")


def _touched(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """All rows of the given ids, NULL being one."""
    return rows.join(ids.distinct().withColumnRenamed("id", "touched"), F.col("id").eqNullSafe(F.col("touched")), "left_semi")


def changes(rows: DataFrame) -> DataFrame:
    """What each file changed in the current table: ``batch``, ``id`` and the structs ``new`` and ``old`` (NULL: there was none).

    ``rows`` carry the number of their file as ``batch``.  A file's best row per
    id becomes current if it is newer than all that came before.
    """
    columns = [c for c in rows.columns if c != "batch"]
    by_id = Window.partitionBy("id").orderBy("batch")
    ranked = V.ranked_versions(rows)
    best = (ranked.withColumn("place", F.row_number().over(Window.partitionBy("id", "batch").orderBy("rank"))).where("place = 1")
            .withColumn("before", F.min("rank").over(by_id.rowsBetween(Window.unboundedPreceding, -1))))
    won = best.where("before IS NULL OR rank < before").select("batch", "id", F.struct(*columns).alias("new"))
    return won.withColumn("old", F.lag("new").over(by_id))


def open_moves(changed_opens: DataFrame) -> DataFrame:
    """How many current opens each receipt gained or lost with each file."""
    sides = F.explode(F.array(F.struct(F.col("new.receipt_id").alias("receipt_id"), F.lit(1).alias("n")),
                              F.struct(F.col("old.receipt_id").alias("receipt_id"), F.lit(-1).alias("n")))).alias("side")
    return (changed_opens.select("batch", sides).where("side.receipt_id IS NOT NULL")
            .groupBy("side.receipt_id", "batch").agg(F.sum("side.n").alias("opens")).where("opens != 0"))


def key_moves(changed_receipts: DataFrame, moves: DataFrame, key: str) -> DataFrame:
    """How the opens per key moved with each file: a receipt's opens count for the key of its current row."""
    keyed = changed_receipts.where("id IS NOT NULL").select(
        F.col("id").alias("receipt_id"), "batch", F.lit(0).cast("bigint").alias("opens"), F.struct(KEYS[key][0](F.col("new")).alias(key)).alias("held"))
    events = keyed.unionByName(moves.select("receipt_id", "batch", "opens"), allowMissingColumns=True)
    so_far = Window.partitionBy("receipt_id").orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("receipt_id").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    states = events.select("batch", F.sum("opens").over(so_far).alias("n"), F.last("held", True).over(so_far).alias("held"),
                           F.coalesce(F.sum("opens").over(earlier), F.lit(0)).alias("n_before"), F.last("held", True).over(earlier).alias("held_before"))
    sides = F.explode(F.array(F.struct("held", F.col("n").alias("n")), F.struct(F.col("held_before").alias("held"), (-F.col("n_before")).alias("n")))).alias("side")
    return (states.select("batch", sides).where("side.held IS NOT NULL AND side.n != 0")
            .groupBy(F.col(f"side.held.{key}").alias(key), "batch").agg(F.sum("side.n").alias("opens")).where("opens != 0"))


def receipt_change_feed(ledger: Ledger) -> DataFrame:
    """One row per file and receipt id whose current row the file changed, with what it replaced."""
    fed = changes(ledger.rows("receipt"))
    return fed.select("new.src_file", "id", F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"),
                      "new.date", "new.brand_id", "new.trans_amt", "new.email_address", "new.src_row",
                      F.col("old.brand_id").alias("old_brand_id"), F.col("old.trans_amt").alias("old_trans_amt"))
