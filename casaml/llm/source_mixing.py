"""Interleaving the sources of a corpus at target weights, by proportionate-fair scheduling.

The output is a sequence of slots, each for one document. Weights are whole numbers of slots in a cycle, so every
cycle meets them exactly and no error is carried on. A source with n of T slots has its k-th document released at slot
floor((k - 1) * T / n) and due by slot ceil(k * T / n). In each slot, the document that is due first goes next among
those released. At every point of the sequence, each source is then less than one document away from its share.

The schedule of one cycle depends on the weights alone and is worked out once. Where a document goes follows
from its number within its source, so the corpus needs no global sort. Numbers come from counts of small
parts of each source, so a source that holds most rows is numbered by many tasks.
"""

from __future__ import annotations

import heapq
import json
import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Slots in a cycle for each source, at least, if the weights need so many; and slots in a cycle of few sources.
SOURCE_SLOTS, CYCLE_SLOTS = 10, 50_000
#: By default, a source's weight is its number of documents to this power, so small sources weigh more than their share.
TEMPERATURE = 0.7
#: Documents that are numbered together, about.
PART_ROWS = 2_000
#: How a row without a source is called.
NO_SOURCE = ""


def slot_shares(weights: dict[str, float]) -> dict[str, int]:
    """Whole slots per cycle for each source, in the exact proportion of the weights as they are written.

    Only weights that would need a longer cycle than the limit are rounded, to one slot at least.
    """
    if any(not w > 0 or math.isinf(w) for w in weights.values()):
        raise ValueError("weights must be positive")
    exact = {s: Fraction(str(w)) for s, w in weights.items()}
    whole = math.lcm(*(x.denominator for x in exact.values()))
    unit = Fraction(math.gcd(*(int(x * whole) for x in exact.values())), whole)
    total, longest = sum(exact.values()), max(CYCLE_SLOTS, SOURCE_SLOTS * len(weights))
    if total / unit > longest:
        return {s: max(1, round(x * longest / total)) for s, x in exact.items()}
    return {s: int(x / unit) for s, x in exact.items()}


def cycle_schedule(shares: dict[str, int]) -> dict[str, list[int]]:
    """The slots of each source in one cycle, earliest deadline first among the released documents."""
    cycle = sum(shares.values())
    releases = sorted((k * cycle // n, -(-(k + 1) * cycle // n), source) for source, n in shares.items() for k in range(n))
    slots: dict[str, list[int]] = {source: [] for source in shares}
    ready: list[tuple[int, str]] = []
    at = 0
    for slot in range(cycle):
        while at < len(releases) and releases[at][0] <= slot:
            heapq.heappush(ready, releases[at][1:])
            at += 1
        slots[heapq.heappop(ready)[1]].append(slot)
    return slots


def _table(documents: DataFrame, rows: list[tuple], schema: str) -> DataFrame:
    """A small table of constants, by source."""
    names = [column.split()[0] for column in schema.split(", ")]
    text = F.lit(json.dumps([dict(zip(names, row)) for row in rows]))
    kind = ", ".join(column.replace(" ", ": ", 1) for column in schema.split(", "))
    return F.broadcast(documents.sparkSession.range(1).select(F.inline(F.from_json(text, f"array<struct<{kind}>>"))))


def mixed_positions(documents: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """The documents with their place in the mixed sequence: source_rank (from 0) and position.

    ``weights`` maps each source to its target weight; without it, weights follow TEMPERATURE. Every row is
    kept and appears once. A position is a slot of the schedule. When a source has no documents left, its slots
    stay empty, so positions then have gaps, and the others keep their proportions. A NULL source is a source
    of its own. A source's documents come in a pseudo-random order that depends on doc_id; rows that share a
    doc_id follow each other in any order. Columns named source_rank and position are replaced. There may be any number of
    sources; one row of each passes the driver.
    """
    documents = documents.drop("source_rank", "position")
    return _placed(documents, weights).select(*(F.col(f"_row.`{c}`").alias(c) for c in documents.columns), "source_rank", "position")


def _placed(documents: DataFrame, weights: dict[str, float] | None) -> DataFrame:
    """The documents as _row, so that their columns clash with none, with source_rank and position."""
    source = F.coalesce(F.col("source").cast("string"), F.lit(NO_SOURCE))
    counts = {r[0]: r[1] for r in documents.groupBy(source.alias("s")).count().collect()}
    if weights is not None and not counts.keys() <= weights.keys():
        raise ValueError(f"no weight for the sources {sorted(counts.keys() - weights.keys())}")
    shares = slot_shares({s: n ** TEMPERATURE if weights is None else weights[s] for s, n in sorted(counts.items())} if counts else {NO_SOURCE: 1})
    parts = _table(documents, [(s, math.ceil(counts.get(s, 1) / PART_ROWS)) for s in shares], "source string, n_parts long")
    schedule = _table(documents, list(cycle_schedule(shares).items()), "source string, slots array<int>")

    rows = documents.select(F.struct(*documents.columns).alias("_row"), source.alias("source"), F.xxhash64("doc_id").alias("order"))
    rows = rows.join(parts, "source").withColumn("part", F.pmod("order", "n_parts"))
    sizes = rows.groupBy("source", "part").count()
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("source", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("source", "part").orderBy("order", "_row.doc_id")) - 1
    ranked = rows.withColumn("within", within).join(offsets, ["source", "part"])
    return (ranked.select("_row", "source", (F.col("offset") + F.col("within")).alias("source_rank")).join(schedule, "source")
            .withColumn("position", F.expr(f"source_rank div size(slots) * {sum(shares.values())} + get(slots, cast(source_rank % size(slots) AS int))")))


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """The documents laid out in mixed order: partition after partition, row after row, as written to files. All columns are kept."""
    placed = _placed(documents, weights).select("_row", "position")
    return placed.repartitionByRange("position").sortWithinPartitions("position").select("_row.*")


def source_mix(spark, sf_dir: str) -> DataFrame:
    """Where each document of the documents table goes when its sources are mixed at tempered weights."""
    return mixed_positions(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source"))
