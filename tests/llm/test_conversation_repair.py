"""Repair of conversations against trying every repair.  All turns are made up for the tests."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from receiptlens.llm import conversation_repair as repair

ROLES = ["user", "assistant", "system", "tool", " "]


def all_repairs(rows):
    """The cheapest (cost, audit, turns) among all repairs of rows with roles, texts and faults."""
    best = [(10**9, "", [])]

    def extend(i, last, cost, audit, turns):
        if cost > best[0][0]:
            return
        if i == len(rows) and last in ("", "a"):
            best[0] = min(best[0], (cost, audit, turns))
        if i < len(rows):
            role, text, fault = rows[i]
            extend(i + 1, last, cost + 4, audit + "D", turns)
            more = 3 * (fault == "truncated")
            if fault not in ("blank", "duplicate"):
                if last + role[0] in ("s", "u", "su", "ua", "au"):
                    extend(i + 1, role[0], cost + more, audit + "K", [*turns, (role, text)])
                due = "assistant" if last == "u" else "user"
                extend(i + 1, due[0], cost + more + 3, audit + "R", [*turns, (due, text)])
        if audit[-2:] != "II":
            due = "assistant" if last == "u" else "user"
            extend(i, due[0], cost + 3, audit + "I", [*turns, (due, "")])

    extend(0, "", 0, "", [])
    return best[0]


def plain_report(rows):
    """What ``repair`` reports of one conversation, and its repaired turns."""
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, judged = set(), []
    for _, role, text in rows:
        bare = text.rstrip(" \t\n\x0b\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        judged.append((role, text, fault))
    cost, audit, turns = all_repairs(judged)
    dated = {t for t, _, _ in rows if t is not None}
    faults = [f for _, _, f in judged]
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(dated) - min(dated) + 1 - len(dated) if dated else 0
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit), turns


def odd_rows(seed, conversations, most):
    rng = random.Random(seed)
    texts = ["Fine.", "Why?", "so it", "", "\t \n", None, "Ends. \n", "é 日本!", "Fine.\x85"]
    return [(conv, rng.choice([None, *range(9)]), rng.choice([*ROLES[:2] * 4, *ROLES, None]), rng.choice(texts))
            for conv in [None, *range(conversations)] for _ in range(rng.randrange(1, most))]


@pytest.mark.parametrize("longest", [repair.STRETCH_ROWS, 2])
def test_reports_and_turns_equal_the_best_of_all_repairs(spark, monkeypatch, longest):
    monkeypatch.setattr(repair, "STRETCH_ROWS", longest)
    monkeypatch.setattr(repair, "NEIGHBOURS", 2)
    rows = odd_rows(1, 60, 8)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4).withColumn("audit", F.lit(1))
    report, turns = repair.repair(table)
    want = {conv: plain_report([r[1:] for r in own]) for conv, own in groupby(rows, lambda r: r[0])}
    assert {r[0]: tuple(r[1:]) for r in report.collect()} == {conv: found for conv, (found, _) in want.items()}
    got = {}
    for r in sorted(turns.collect(), key=lambda r: r.turn):
        assert r.turn == len(got.setdefault(r.conv_id, []))
        got[r.conv_id].append((r.role, r.text))
    assert got == {conv: left for conv, (_, left) in want.items() if left}


def test_a_conversation_may_span_many_partitions(spark):
    rows = [(7, i, "ua"[i % 2] + "x", f"Number {i}.") for i in range(6000)]
    del rows[3001]
    report, turns = repair.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5))
    assert [tuple(r) for r in report.drop("audit").collect()] == [(7, 1, 0, 0, 0, 1, 3, )]
    assert turns.count() == 6000 and turns.where("text = ''").select("turn").collect() == [(3001,)]


def test_no_conversations(spark):
    report, turns = repair.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == turns.count() == 0
