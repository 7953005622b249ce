"""Conversations brought back into the form of an optional system turn and pairs of user and assistant turns.

Rows can be kept, given the role that is due, or deleted, and empty turns can
be inserted, each at a cost.  The cheapest repair is found as the lightest
derivation of a goal item from weighted deductions:

* An item says that the first rows of a stretch are repaired and which turn was
  the last one.  It weighs as much as its edits, and of equal weights the audit
  (the initials of the edits) that comes first in the alphabet is the lighter.
* A deduction appends an edit to an item, so its result is never lighter than
  the item.  An agenda therefore hands out items in order of weight, and an item
  is final when it is handed out for the first time.

The repairs of a short stretch, from any last turn to any other, are themselves
edits of a longer one.  So a conversation of any length is cut into stretches,
which are solved in parallel and put together from their few results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptlens.llm.texts import prepare
from receiptlens.session import ensure_checkpoint_dir

RETAG, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "."
#: Last turn -> role initials that may follow, the one that edits give first; "" is the beginning.
FOLLOWS = {"": "us", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: A stretch ends after so many rows or characters; so many neighbours are put together at a time.
STRETCH_ROWS, STRETCH_CHARS, NEIGHBOURS = 1000, 4_000_000, 16

#: (last turn before, last turn after) -> (cost, audit)
Repairs = dict[tuple[str, str], tuple[int, str]]


def row_repairs(role: str, fault: str) -> Repairs:
    """What can be done with one row."""
    found: Repairs = {}
    for last, due in FOLLOWS.items():
        found[last, last] = (DELETE, "D")
        if fault not in (BLANK, DUPLICATE):
            more = UNFINISHED if fault == TRUNCATED else 0
            found[last, due[0]] = min(found.get((last, due[0]), (99, "")), (RETAG + more, "R"))
            if role[:1] and role[0] in due:
                found[last, role[0]] = (more, "K")
    return found


def lightest(steps: list[Repairs]) -> Repairs:
    """The lightest repairs of neighbouring stretches together."""
    onward = [{last: [(after, *edit) for (before, after), edit in step.items() if before == last] for last in FOLLOWS} for step in steps]
    found: Repairs = {}
    for first in FOLLOWS:
        agenda, final = [(0, "", 0, first)], set()
        while agenda:
            cost, audit, done, last = heappop(agenda)
            if (done, last) in final:
                continue
            final.add((done, last))
            if done == len(steps):
                found[first, last] = (cost, audit)
            else:
                for after, more, edits in onward[done][last]:
                    if (done + 1, after) not in final:
                        heappush(agenda, (cost + more, audit + edits, done + 1, after))
            if (done, FOLLOWS[last][0]) not in final:
                heappush(agenda, (cost + INSERT, audit + "I", done, FOLLOWS[last][0]))
    return found


def together(steps: list[Repairs]) -> Repairs:
    """``lightest`` for any number of stretches, a few neighbours at a time."""
    while len(steps) > NEIGHBOURS:
        steps = [lightest(steps[i:i + NEIGHBOURS]) for i in range(0, len(steps), NEIGHBOURS)]
    return lightest(steps)


def apply_edits(last: str, edits: str, rows: list[tuple[str, str]]) -> tuple[str, list[tuple[str, str]]]:
    """The last turn and the turns (role, text) that edits make of rows."""
    left, turns = iter(rows), []
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(left)
        if edit != "D":
            last = role[0] if edit == "K" else FOLLOWS[last][0]
            turns.append((role if edit == "K" else ROLES[last], text))
    return last, turns


class Stretch(NamedTuple):
    """Neighbouring rows of a conversation, in the order of ``part`` and ``number``."""
    conv_id: int | None
    part: int
    number: int
    roles: list[str]
    texts: list[str]
    faults: str
    first_turn: int | None
    last_turn: int | None
    turns: int
    illegal: int
    repairs: list[dict]


STRETCH = """conv_id long, part int, number long, roles array<string>, texts array<string>, faults string, first_turn long, last_turn long,
    turns long, illegal long, repairs array<struct<before: string, after: string, cost: long, audit: string>>"""
REPORT = """conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,
    stretches array<struct<part: int, number: long, last: string, edits: string, place: long>>"""
TURNS = "conv_id long, turn long, role string, text string"


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _streamed(frame: DataFrame, work: Callable[[Iterator[dict]], Iterator[tuple]], schema: str) -> DataFrame:
    """Apply ``work`` to the rows of each partition, in order, without holding them all."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in work(_rows(batches)):
            held.append(dict(zip(arrow.names, row)))
            size += 100 + sum(len(v) for v in row if isinstance(v, str)) + (sum(map(len, row.texts)) if isinstance(row, Stretch) else 0)
            if size > STRETCH_CHARS:
                yield pa.RecordBatch.from_pylist(held, arrow)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, arrow)

    return frame.mapInArrow(run, schema)


def _legal(before: str, after: str) -> bool:
    return before[:1] + after[:1] in ("su", "ua", "au")


def _cut(rows: Iterator[dict]) -> Iterator[Stretch]:
    part, number = TaskContext.get().partitionId(), 0

    def made(held: list[dict]) -> Stretch:
        roles, turns = [r["role"] for r in held], [r["turn"] for r in held if r["turn"] is not None]
        repairs = together([row_repairs(r["role"], r["fault"]) for r in held])
        return Stretch(held[0]["conv_id"], part, number, roles, [r["text"] for r in held], "".join(r["fault"] for r in held),
                       turns[0] if turns else None, turns[-1] if turns else None, len(set(turns)),
                       sum(not _legal(a, b) for a, b in zip(roles, roles[1:])),
                       [{"before": a, "after": b, "cost": c, "audit": x} for (a, b), (c, x) in repairs.items()])

    for _, own in groupby(rows, itemgetter("conv_id")):
        held, size = [], 0
        for row in own:
            held.append(row)
            size += len(row["text"])
            if len(held) == STRETCH_ROWS or size > STRETCH_CHARS:
                yield made(held)
                held, size, number = [], 0, number + 1
        if held:
            yield made(held)
            number += 1


def stretches(conversations: DataFrame) -> DataFrame:
    """All rows in order, with their faults and the repairs of every stretch, stored in the checkpoint folder."""
    spark = conversations.sparkSession
    ensure_checkpoint_dir(spark)
    prepare(spark)
    text = F.coalesce("text", F.lit(" "))
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        text.alias("text"), F.md5(text).alias("content"), F.monotonically_increasing_id().alias("row")).checkpoint()
    # A text that one conversation holds again and again is one row per task here, and rows find their mark by their own number.
    first = rows.groupBy("conv_id", "role", "content").agg(F.min(F.struct("turn", "row")).alias("first")).select("first.row", F.lit(True).alias("new"))
    end = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    fault = (F.when(end == "", BLANK).when(F.col("new").isNull(), DUPLICATE).when(~end.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    faulty = rows.join(first, "row", "left").withColumn("fault", fault).withColumn("begin", F.left("text", F.lit(100)))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "begin", "content", "row"]
    ordered = faulty.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "turn", "role", "text", "fault")
    return _streamed(ordered, _cut, STRETCH).checkpoint()


def _solve(rows: Iterator[dict]) -> Iterator[tuple]:
    for conv, own in groupby(rows, itemgetter("conv_id")):
        own = list(own)
        steps = [{(r["before"], r["after"]): (r["cost"], r["audit"]) for r in s["repairs"]} for s in own]
        whole = together(steps)
        cost, audit = min(whole[x] for x in (("", ""), ("", "a")) if x in whole)
        placed, last, at, place = [], "", 0, 0
        for s in own:
            # Insertions go with the row behind them, those at the end with the last row.
            stop, left = at, len(s["faults"])
            while left:
                left -= audit[stop] != "I"
                stop += 1
            edits = audit[at:] if s is own[-1] else audit[at:stop]
            placed.append({"part": s["part"], "number": s["number"], "last": last, "edits": edits, "place": place})
            last, at, place = _last_turn(last, edits, s["initials"]), stop, place + len(edits) - edits.count("D")
        faults = "".join(s["faults"] for s in own)
        dated = [s for s in own if s["turns"]]
        turns = sum(s["turns"] for s in dated) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(dated, dated[1:]))
        illegal = sum(s["illegal"] for s in own) + sum(not _legal(a["initials"][-1], b["initials"][0]) for a, b in zip(own, own[1:]))
        yield (conv, dated[-1]["last_turn"] - dated[0]["first_turn"] + 1 - turns if dated else 0,
               *map(faults.count, (BLANK, DUPLICATE, TRUNCATED)), illegal, cost, audit, placed)


def _last_turn(last: str, edits: str, initials: str) -> str:
    return apply_edits(last, edits, [(i, "") for i in initials])[0]


def _turns(rows: Iterator[dict]) -> Iterator[tuple]:
    for s in rows:
        _, turns = apply_edits(s["last"], s["edits"], list(zip(s["roles"], s["texts"])))
        for place, (role, text) in enumerate(turns, s["place"]):
            yield s["conv_id"], place, role, text


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report with a row per conversation, and the turns (conv_id, turn, role, text) of the repaired conversations.

    Rows are taken in order of ``turn``, NULL first; of equal turns by role and
    text.  The report counts missing turns (``gaps``), rows by their first fault
    (``blank``; ``duplicate``, if the conversation holds role and text earlier;
    ``truncated``, if the last character is no end of a sentence) and neighbours
    whose roles cannot follow each other (``illegal``), and gives the cost and
    the audit of the cheapest repair.  Blank rows and duplicates are always
    deleted.  A NULL role or text is read as a blank; rows with a NULL conv_id
    are one conversation; an empty table gives empty results.
    """
    cut = stretches(conversations)
    # Texts stay where they are: a conversation is put together from a row per stretch.
    short = cut.select("conv_id", "part", "number", "faults", "first_turn", "last_turn", "turns", "illegal", "repairs",
                       F.array_join(F.transform("roles", lambda r: F.rpad(F.left(r, F.lit(1)), 1, " ")), "").alias("initials"))
    report = _streamed(short.repartition("conv_id").sortWithinPartitions("conv_id", "part", "number"), _solve, REPORT).checkpoint()
    edits = report.select(F.explode("stretches").alias("s")).select("s.*")
    turns = _streamed(cut.select("conv_id", "part", "number", "roles", "texts").join(edits, ["part", "number"]), _turns, TURNS)
    return report.drop("stretches"), turns
