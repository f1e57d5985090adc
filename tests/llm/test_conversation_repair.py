"""Repairs against every sequence of edits up to a length. All turns are made up for the tests."""

import hashlib
import re
from itertools import product

import pytest

from casaml.llm import conversation_repair as cr

SOLID = re.compile(r"[^\x20\x09-\x0D]")


def faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        solid = SOLID.findall(text)
        out.append("b" if not solid else "d" if (role, text) in seen else "t" if solid[-1] not in ".!?" else ".")
        seen.add((role, text))
    return out


def cheapest(turns, longest):
    """(cost, audit, repaired lines) by trying all edits."""
    marks, best = faults(turns), None
    for n in range(longest + 1):
        for audit in map("".join, product("DIKR", repeat=n)):
            if n - audit.count("I") != len(turns):
                continue
            rows, cost, lines, last = iter(zip(turns, marks)), 0, [], "-"
            for edit in audit:
                role, text = "", ""
                if edit != "I":
                    (_, role, text), mark = next(rows)
                    if edit == "D":
                        cost += 4
                        continue
                    if mark in "bd":
                        break
                    cost += 3 * (mark == "t")
                if edit in "IR":
                    cost += 3
                    role = "assistant" if last == "u" else "user"
                lines.append(f"{role}:{text}")
                last = role[:1]
            else:
                if re.fullmatch("(s?(ua)+)?", "".join(x[:1] for x in lines)) and (best is None or (cost, audit) < best[:2]):
                    best = cost, audit, lines
    return best


def expected(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    marks, numbers = faults(turns), [t[0] for t in turns if t[0] is not None]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, lines = cheapest(turns, len(turns) + 3)
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return (gaps, *(marks.count(m) for m in "bdt"), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


CONVERSATIONS = {
    1: [(0, "system", "Be brief."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
    2: [(0, "user", "a."), (1, "user", "b."), (5, "assistant", "c")],
    3: [(None, "user", "a."), (None, "user", "a."), (3, "assistant", " \t"), (3, "tool", "x?")],
    4: [(0, "assistant", "a."), (1, "system", "b."), (2, "assistant", "c")],
    5: [(0, "system", "alone.")],
    6: [(0, "user", "")],
    7: [(0, "user", "a."), (1, "assistant", "b."), (2, "user", "a."), (3, "assistant", "b."), (3, "assistant", "é")],
    8: [(4, "user", "u"), (2, "user", "v\n."), (2, "system", "w.")],
}


@pytest.mark.parametrize("segment", [1, 2, 1000])
def test_reports_against_all_edits(spark, monkeypatch, segment):
    monkeypatch.setattr(cr, "SEGMENT_TURNS", segment)
    rows = [(c, *t, "x") for c, turns in CONVERSATIONS.items() for t in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segment string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in [*CONVERSATIONS, 9, 1]], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in cr.repair_report(turns, ids).collect()}
    assert got == {c: expected(t) for c, t in CONVERSATIONS.items()} | {9: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())}


def test_repaired_turns(spark):
    rows = [(c, *t) for c, turns in CONVERSATIONS.items() for t in turns] + [(None, 1, None, None), (None, 2, "user", "q?")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    repaired = {}
    for r in cr.repair_conversations(turns).orderBy("conv_id", "position").collect():
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    wanted = {c: cheapest(sorted(t, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2])), len(t) + 3)[2] for c, t in CONVERSATIONS.items()}
    assert repaired == {c: x for c, x in wanted.items() if x} | {None: ["user:q?", "assistant:"]}
    assert cr.repair_conversations(turns.limit(0)).collect() == []


def test_long_conversation_is_split(spark, monkeypatch):
    monkeypatch.setattr(cr, "SEGMENT_TURNS", 50)
    turns = spark.range(2000).selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "if(id = 999, '', concat('t', id % 1900, '.')) AS text")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    parts = cr.segments(turns.repartition(4))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert parts.selectExpr("max(size(turns))").first()[0] == 50
    assert parts.selectExpr("count(DISTINCT segment >> 32)").first()[0] > 1
    row = cr.repair_report(turns, turns).first()
    # The turn without text costs its deletion and an empty turn in its place; the last hundred repeat the first.
    assert (row.blank, row.duplicate, row.truncated, row.illegal, row.cost) == (1, 100, 0, 0, 4 + 3 + 4 * 100)
    assert row.audit == "K" * 999 + "DI" + "K" * 900 + "D" * 100
