"""Repair of conversations whose turns are missing, repeated, empty or in the wrong role, at the least cost.

A sound conversation is an optional system turn followed by exchanges of a user and an assistant turn; one without
turns is sound too. A repair keeps, deletes or reroles each turn and may insert empty ones. Partial repairs are the
items of a weighted deduction system: an item says how many turns are dealt with and which role came last.
Knuth's generalisation of Dijkstra's algorithm takes them from an agenda, lightest (cost, audit) first. The audit is
the string of the edits' initials. Each deduction adds to the cost and lengthens the audit, so an item is final
when it is taken.

A conversation may have any number of turns. All turns are sorted over all tasks and cut into segments of bounded
length. Each segment is solved on its own for every role that may come before it; the solutions are then joined
in order, and the edits are applied to the segments where they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from heapq import heappop, heappush
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from casaml.llm.storage import stored

INSERT_COST, REROLE_COST, TRUNCATED_COST, DELETE_COST = 3, 3, 3, 4
#: Turns that are solved together at most.
SEGMENT_TURNS = 1_000
SPACE = " \t\n\v\f\r"
#: The state before any turn, and the role that must follow each state.
NOTHING = "-"
_NEXT = {NOTHING: "u", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}
_SOUND_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}

_LONG, _TEXT = pa.int64(), pa.string()
_COUNTS = [("blank", _LONG), ("duplicate", _LONG), ("truncated", _LONG), ("illegal", _LONG)]
_SEGMENTS = pa.schema([("conv_id", _LONG), ("segment", _LONG), ("turns", pa.list_(_LONG)), ("roles", pa.list_(_TEXT)), ("texts", pa.list_(_TEXT)),
                       ("initials", _TEXT), ("faults", _TEXT), ("messages", pa.list_(pa.binary()))])
#: What each segment contributes, and its cheapest repair for each pair of roles before and after it.
_SOLVED = pa.schema([("conv_id", _LONG), ("segment", _LONG), ("least", _LONG), ("most", _LONG), ("n_turns", _LONG), ("initials", _TEXT), *_COUNTS,
                     ("ways", pa.list_(pa.struct([("before", _TEXT), ("after", _TEXT), ("cost", _LONG), ("audit", _TEXT)])))])
#: The edits of each segment; the last one of a conversation also has the conversation's figures.
_PLANS = pa.schema([("conv_id", _LONG), ("segment", _LONG), ("before", _TEXT), ("edits", _TEXT), ("gaps", _LONG), *_COUNTS, ("cost", _LONG), ("audit", _TEXT)])
_REPAIRED = pa.schema([("conv_id", _LONG), ("segment", _LONG), ("turns", pa.list_(_LONG)), ("roles", pa.list_(_TEXT)), ("texts", pa.list_(_TEXT)), ("edits", pa.list_(_TEXT))])


def lightest(turns: str, before: str) -> dict[str, tuple[int, str]]:
    """The cheapest (cost, audit) after all turns for each role that may come last, given the role before them.

    A turn is x if it must go, else its role's initial, in upper case if its text is truncated.
    """
    agenda, final = [(0, "", 0, before)], {}
    while agenda:
        cost, audit, at, state = heappop(agenda)
        if (at, state) in final:
            continue
        final[at, state] = cost, audit
        role = _NEXT[state]
        heappush(agenda, (cost + INSERT_COST, audit + "I", at, role))
        if at == len(turns):
            continue
        heappush(agenda, (cost + DELETE_COST, audit + "D", at + 1, state))
        own = turns[at].lower()
        if own != "x":
            kept = cost + TRUNCATED_COST * turns[at].isupper()
            heappush(agenda, (kept + REROLE_COST, audit + "R", at + 1, role))
            if own == role or (own == "s" and state == NOTHING):
                heappush(agenda, (kept, audit + "K", at + 1, own))
    return {state: found for (at, state), found in final.items() if at == len(turns)}


#: Short conversations repeat the same few patterns.
_lightest_of_few = lru_cache(50_000)(lightest)


def _mapped(df: DataFrame, of_rows: Callable[[Iterator[dict]], Iterable[tuple]], schema: pa.Schema, size: int = 1_000) -> DataFrame:
    """The rows that a function makes of each partition's rows, which it gets one after the other."""

    def run(batches):
        rows = iter(of_rows(row for batch in batches for row in batch.to_pylist()))
        while part := list(islice(rows, size)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)

    return df.mapInArrow(run, from_arrow_schema(schema))


def _initial(role: str) -> str:
    """s, u, a, or o for any other."""
    return role[:1] if role[:1] in ("s", "u", "a") else "o"


def _cut(rows: Iterator[dict], most: int) -> Iterator[tuple]:
    """Segments of at most so many turns of one conversation each; faults are blank, truncated or . for none."""
    number = TaskContext.get().partitionId() << 32
    for conv_id, own in groupby(rows, itemgetter("conv_id")):
        while part := list(islice(own, most)):
            texts, faults = [r["text"] for r in part], []
            for text in texts:
                solid = text.strip(SPACE)
                faults.append("b" if not solid else "." if solid[-1] in ".!?" else "t")
            messages = [hashlib.md5(f"{len(r['role'])}:{r['role']}{r['text']}".encode()).digest() for r in part]
            yield (conv_id, number, [r["turn"] for r in part], [r["role"] for r in part], texts,
                   "".join(_initial(r["role"]) for r in part), "".join(faults), messages)
            number += 1


def segments(turns: DataFrame) -> DataFrame:
    """All turns in order, cut into segments. Those of a long conversation are spread over many tasks."""
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role")]
    ordered = rows.repartitionByRange(*order, F.left("text", F.lit(50))).sortWithinPartitions(*order, "text")
    return stored(_mapped(ordered, partial(_cut, most=SEGMENT_TURNS), _SEGMENTS), "segments")


def _repeats(parts: DataFrame) -> DataFrame:
    """segment and again: the places of its turns whose role and text came earlier in the conversation."""
    each = parts.select("conv_id", "segment", F.posexplode("messages").alias("place", "message"))
    first = each.groupBy("conv_id", "message").agg(F.min(F.struct("segment", "place")).alias("first"), F.count("*").alias("n"))
    first = first.where("n > 1").select(F.col("conv_id").alias("id"), F.col("message").alias("same"), "first")
    same = F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("message") == F.col("same"))
    return each.join(first, same).where(F.struct("segment", "place") > F.col("first")).groupBy("segment").agg(F.collect_list("place").alias("again"))


def _solve(rows: Iterator[dict]) -> Iterator[tuple]:
    for row in rows:
        again = {place for place in row["again"] or () if row["faults"][place] != "b"}
        faults = "".join("d" if i in again else f for i, f in enumerate(row["faults"]))
        turns = "".join("x" if f in "bd" else i.upper() if f == "t" else i for i, f in zip(row["initials"], faults))
        numbers = [t for t in row["turns"] if t is not None]
        illegal = sum(pair not in _SOUND_PAIRS for pair in pairwise(row["initials"]))
        solve = _lightest_of_few if len(turns) <= 16 else lightest
        ways = [(before, after, *found) for before in _NEXT for after, found in solve(turns, before).items()]
        yield (row["conv_id"], row["segment"], min(numbers, default=None), max(numbers, default=None), len(set(numbers)), row["initials"],
               faults.count("b"), faults.count("d"), faults.count("t"), illegal, [dict(zip(("before", "after", "cost", "audit"), w)) for w in ways])


def _join(rows: Iterator[dict]) -> Iterator[tuple]:
    """The cheapest repair of each conversation, from those of its segments in order."""
    for conv_id, own in groupby(rows, itemgetter("conv_id")):
        best, steps, parts = {NOTHING: (0, "")}, [], []
        for part in own:
            reached: dict[str, tuple] = {}
            for way in part.pop("ways"):
                if way["before"] in best:
                    cost, audit = best[way["before"]]
                    found = (cost + way["cost"], audit + way["audit"], way["before"], way["audit"])
                    reached[way["after"]] = min(found, reached.get(way["after"], found))
            best = {state: found[:2] for state, found in reached.items()}
            steps.append({state: found[2:] for state, found in reached.items()})
            parts.append(part)
        state = min((s for s in (NOTHING, "a") if s in best), key=best.get)
        cost, audit = best[state]
        edits = []
        for step in reversed(steps):
            before, piece = step[state]
            edits.append((before, piece))
            state = before
        edges = list(pairwise(parts))
        known = [p for p in parts if p["least"] is not None]
        n_turns = sum(p["n_turns"] for p in parts) - sum(a["most"] == b["least"] is not None for a, b in edges)
        gaps = known[-1]["most"] - known[0]["least"] + 1 - n_turns if known else 0
        counts = [sum(p[c] for p in parts) for c, _ in _COUNTS]
        counts[-1] += sum((a["initials"][-1], b["initials"][0]) not in _SOUND_PAIRS for a, b in edges)
        for part, (before, piece) in zip(parts[:-1], edits[:0:-1]):
            yield (conv_id, part["segment"], before, piece) + (None,) * 7
        yield (conv_id, parts[-1]["segment"], *edits[0], gaps, *counts, cost, audit)


def plans(parts: DataFrame) -> DataFrame:
    """The edits of each segment and the figures of each conversation."""
    slim = parts.select("conv_id", "segment", "turns", "initials", "faults")
    solved = _mapped(slim.join(_repeats(parts), "segment", "left"), _solve, _SOLVED)
    return stored(_mapped(solved.repartition("conv_id").sortWithinPartitions("conv_id", "segment"), _join, _PLANS), "repair-plans")


def _edit(rows: Iterator[dict]) -> Iterator[tuple]:
    for row in rows:
        turns, state, out = zip(row["turns"], row["roles"], row["texts"]), row["before"], []
        for edit in row["edits"]:
            if edit == "I":
                state = _NEXT[state]
                out.append((None, _ROLES[state], "", edit))
                continue
            turn, role, text = next(turns)
            if edit == "R":
                state = _NEXT[state]
                out.append((turn, _ROLES[state], text, edit))
            elif edit == "K":
                state = _initial(role)
                out.append((turn, role, text, edit))
        yield (row["conv_id"], row["segment"], *([r[i] for r in out] for i in range(4)))


def _applied(parts: DataFrame, found: DataFrame) -> DataFrame:
    edits = found.select("segment", "before", "edits")
    return _mapped(parts.select("conv_id", "segment", "turns", "roles", "texts").join(edits, "segment"), _edit, _REPAIRED)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, position (rises within a conversation, with gaps), turn, role, text and edit.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns come in order of their number, NULL
    first, and those that share one in order of role and text. A NULL role or text counts as empty. An empty text and a
    message that came before, role and text alike, are deleted. Inserted turns have no number and an empty text. A
    conversation without a turn worth keeping disappears, as does an empty table.
    """
    parts = segments(turns)
    each = F.posexplode(F.arrays_zip("turns", "roles", "texts", "edits")).alias("place", "row")
    # A repair has less than three turns for each one of a segment, so places stay apart.
    position = F.col("segment") * (4 * SEGMENT_TURNS) + F.col("place")
    return _applied(parts, plans(parts)).select("conv_id", "segment", each).select(
        "conv_id", position.alias("position"), F.col("row.turns").alias("turn"), F.col("row.roles").alias("role"), F.col("row.texts").alias("text"), F.col("row.edits").alias("edit"))


def _digests(rows: Iterator[dict]) -> Iterator[tuple]:
    for conv_id, own in groupby(rows, itemgetter("conv_id")):
        hashed, is_first = hashlib.sha256(), True
        for part in own:
            for role, text in zip(part["roles"], part["texts"]):
                hashed.update(f"{'' if is_first else chr(10)}{role}:{text}".encode())
                is_first = False
        yield conv_id, hashed.hexdigest()


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, its cheapest repair and a digest of the repaired turns.

    One row for each distinct conv_id of ``conversations``; one without turns has zeros, an empty audit and the digest of
    nothing. gaps counts the missing turn numbers; blank, duplicate and truncated the turns by first fault; illegal the
    neighbours whose roles can't follow each other. repaired_sha256 is that of the lines ``role:text``. A digest takes
    the turns in order, so one task reads all repaired turns of a conversation, but holds few of them at a time.
    """
    parts = segments(turns)
    found = plans(parts)
    in_order = _applied(parts, found).select("conv_id", "segment", "roles", "texts").repartition("conv_id").sortWithinPartitions("conv_id", "segment")
    digests = _mapped(in_order, _digests, pa.schema([("conv_id", _LONG), ("repaired_sha256", _TEXT)]))
    out = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    for part, names in ((found.where("audit is not null").select("conv_id", *columns), columns), (digests, ["repaired_sha256"])):
        part = part.withColumnRenamed("conv_id", "id")
        out = out.join(part, out["conv_id"].eqNullSafe(part["id"]), "left").drop("id")
    return out.fillna(0, columns).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
