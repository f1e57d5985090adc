"""Ranked search by words, with bit-sliced Bloom signatures that rule out most documents.

Every document has a signature: a row of bits in which each of its terms sets a few. Terms that occur more often
set further ones, so signatures also tell about how often. The signatures of many documents are stored together,
bit by bit: one bitmap says which of the documents have the first bit set, the next one is for the second, and so on. For
a term of a query, the bitmaps of its bits are combined; what is left are all documents that hold the term, and
a few that don't. Adding up the weights of the terms gives an upper bound of every document's score.

A search reads signatures only, until it comes to the documents that can be among the best: it scores those
with the highest bounds exactly, and then all whose bound reaches the score of the last of them.

A term is a run of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z. Terms are compared by 64-bit
fingerprints.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casaml.llm.storage import stored
from casaml.llm.textbytes import mix, ragged, slices, span_codes, utf8, word_spans

RESULTS = 20
SLICE_BYTES = 6_000_000
#: Numbers of occurrences from which a term sets further bits.
LEVELS = (1, 2, 3, 5, 9)
#: Bits that a term sets, and bits of a signature for each of them, at least; twice as many at most.
TERM_BITS, SPARSENESS = 4, 3
#: Queries that one pass over the signatures answers, at most, and their length together, about.
QUERY_ITEMS, QUERY_BYTES = 256, 200_000
#: Bounds are sums of single-precision numbers, so they count as a little higher.
_SLACK = 1.0001
_FOLD = np.full(256, 0x20, np.uint8)
_FOLD[0x80:] = np.arange(0x80, 0x100)
for _first, _last in ("09", "az"):
    _FOLD[ord(_first): ord(_last) + 1] = np.arange(ord(_first), ord(_last) + 1)
_FOLD[ord("A"): ord("Z") + 1] = _FOLD[ord("a"): ord("z") + 1]

#: Rows hold either the signatures of some documents or, for df, the number of documents with each term.
_INDEX = "bits int, doc_ids array<long>, lengths array<long>, bitmaps binary, terms binary, holders binary"
_INDEX_TYPES = [pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The code of every term and the row that it is in, and how many each row has."""
    data, offsets = utf8(texts)
    folded = _FOLD[data]
    starts, ends, first = word_spans(folded, offsets)
    lengths = np.diff(first)
    return span_codes(folded, starts, ends), np.repeat(np.arange(len(texts)), lengths), lengths


def _counted(codes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each pair of code and row once, with how often it occurs; in order of code."""
    order = np.lexsort((doc, codes))
    codes, doc = codes[order], doc[order]
    heads = np.flatnonzero(np.concatenate([[True], (codes[1:] != codes[:-1]) | (doc[1:] != doc[:-1])])[: len(codes)])
    return codes[heads], doc[heads], np.diff(np.concatenate([heads, [len(codes)]]))


def _places(codes: np.ndarray, level: np.ndarray | int, bits: int) -> np.ndarray:
    """The bits that terms set at a level: a row for each term."""
    mixed = mix(codes, np.broadcast_to(np.asarray(level, np.uint64), codes.shape))
    step = (mixed >> np.uint64(32)) | np.uint64(1)
    return ((mixed[:, None] + np.arange(TERM_BITS, dtype=np.uint64) * step[:, None]) & np.uint64(bits - 1)).astype(np.int64)


def _signatures(batches):
    for batch in slices(batches, "text", SLICE_BYTES):
        codes, doc, lengths = _terms(batch.column("text"))
        if not len(codes):
            continue
        codes, doc, times = _counted(codes, doc)
        heads = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
        rows = [(0, None, None, None, codes[heads].tobytes(), np.diff(np.concatenate([heads, [len(codes)]])).astype(np.int32).tobytes())]
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        levels = np.searchsorted(LEVELS, times, side="right")  # how many each term reaches
        needed = np.bincount(doc, levels, len(batch)) * TERM_BITS * SPARSENESS
        sizes = np.where(needed > 0, 1 << np.ceil(np.log2(np.maximum(needed, 64))).astype(np.int64), 0)
        for bits in np.unique(sizes[sizes > 0]).tolist():
            own = np.flatnonzero(sizes == bits)
            place = np.full(len(batch), -1)
            place[own] = np.arange(len(own))
            mine = np.flatnonzero(place[doc] >= 0)
            each = np.repeat(mine, levels[mine])
            level = np.array(LEVELS)[ragged(levels[mine])]
            is_set = np.zeros((bits, -(-len(own) // 8) * 8), bool)
            is_set[_places(codes[each], level, bits), place[doc[each]][:, None]] = True
            rows.append((bits, ids[own], lengths[own], np.packbits(is_set, axis=1).tobytes(), None, None))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _INDEX_TYPES)], names=["bits", "doc_ids", "lengths", "bitmaps", "terms", "holders"])


@dataclass
class _Queries:
    """Queries that are answered together: their distinct terms, and the terms and weights of each."""

    terms: np.ndarray
    items: list[tuple[np.ndarray, np.ndarray]]
    n_documents: int
    n_terms: int

    def length_factor(self, lengths: np.ndarray) -> np.ndarray:
        return 75 + 25 * lengths * self.n_documents // self.n_terms

    @staticmethod
    def saturated(times: np.ndarray, factor: np.ndarray) -> np.ndarray:
        """What so many occurrences count for; it rises with them."""
        return 1_000_000_000 * times // (1000 * times + 12 * factor)

    def bounds(self, bits: int, lengths: np.ndarray, bitmaps: bytes) -> np.ndarray:
        """No document's score is higher: a row for each query, a column for each document."""
        rows = np.frombuffer(bitmaps, np.uint8).reshape(bits, -1)
        weights = np.zeros((len(self.items), len(self.terms)), np.float32)
        for item, (terms, weight) in enumerate(self.items):
            weights[item, terms] = weight
        factor, out, before = self.length_factor(lengths), np.zeros((len(self.items), len(lengths)), np.float32), 0
        for i, level in enumerate(LEVELS):
            held = np.bitwise_and.reduce(rows[_places(self.terms, level, bits)], axis=1)
            some = np.flatnonzero(held.any(axis=1))
            most = np.minimum(LEVELS[i + 1] - 1, lengths) if i + 1 < len(LEVELS) else lengths
            value = self.saturated(most, factor)
            out += (weights[:, some] @ np.unpackbits(held[some], axis=1, count=len(lengths)).astype(np.float32)) * np.maximum(value - before, 0)
            before = np.maximum(value, before)
        return out * _SLACK


def _bounded(index: DataFrame, queries, least: np.ndarray | None) -> DataFrame:
    """item, doc_id and bound: for each query the documents whose bound reaches ``least``, or else the RESULTS highest of each task."""

    def run(batches):
        own, tops = queries.value, []
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.array(row["doc_ids"], np.int64)
                bounds = own.bounds(row["bits"], np.array(row["lengths"], np.int64), row["bitmaps"])
                if least is None:
                    highest = np.argsort(-bounds, axis=1)[:, :RESULTS]
                    item = np.repeat(np.arange(len(own.items)), highest.shape[1])
                    tops.append((item, ids[highest.ravel()], bounds[item, highest.ravel()]))
                    if len(tops) == 64:
                        tops = [_highest(tops)]
                    continue
                item, doc = np.nonzero((bounds >= least[:, None]) & (bounds > 0))
                yield from _found(item, ids[doc], bounds[item, doc])
        if tops:
            yield from _found(*_highest(tops))

    return index.where("bits > 0").select("bits", "doc_ids", "lengths", "bitmaps").mapInArrow(run, "item int, doc_id long, bound double")


def _highest(tops: list[tuple]) -> tuple[np.ndarray, ...]:
    """The highest bounds of each query."""
    item, doc_id, bound = (np.concatenate(x) for x in zip(*tops))
    order = np.lexsort((-bound, item))
    order = order[ragged(np.bincount(item)) < RESULTS]
    return item[order], doc_id[order], bound[order]


def _found(item: np.ndarray, doc_id: np.ndarray, bound: np.ndarray):
    if len(item):
        yield pa.RecordBatch.from_arrays([pa.array(item.astype(np.int32)), pa.array(doc_id), pa.array(bound.astype(float))], names=["item", "doc_id", "bound"])


def _first(rows: DataFrame, *order) -> DataFrame:
    """The first RESULTS rows of each query, numbered by rank. Those of parts are found first, so no task gets all of a query's."""
    ranked = rows.withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
    for key in (["item", "_part"], ["item"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*key).orderBy(*order))).where(F.col("rank") <= RESULTS)
    return ranked.drop("_part")


def _scored(documents: DataFrame, candidates: DataFrame, queries) -> DataFrame:
    """item, doc_id and score of the candidates, from their whole texts."""
    # Stored, their size is known, so that few of them don't make Spark shuffle all texts.
    wanted = stored(candidates.groupBy("doc_id").agg(F.collect_set("item").alias("items")), "candidates")

    def run(batches):
        own = queries.value
        for batch in slices(batches, "text", SLICE_BYTES):
            codes, doc, lengths = _terms(batch.column("text"))
            at = np.minimum(np.searchsorted(own.terms, codes), max(len(own.terms) - 1, 0))
            known = own.terms[at] == codes
            term, doc, times = _counted(at[known], doc[known])
            order = np.argsort(doc, kind="stable")
            term, times, ends = term[order], times[order], np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=len(batch)))])
            factors, out, held = own.length_factor(lengths), [], np.zeros(len(own.terms), np.int64)
            for i, (doc_id, items) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("items").to_pylist())):
                mine = slice(ends[i], ends[i + 1])
                held[term[mine]] = times[mine]
                for item in items:
                    terms, weights = own.items[item]
                    score = int((weights * own.saturated(held[terms], factors[i])).sum())
                    if score > 0:
                        out.append((item, doc_id, score))
                held[term[mine]] = 0
            if out:  # of each query, the first ones of this text are enough
                item, doc_id, score = np.array(out).T
                order = np.lexsort((doc_id, -score, item))
                order = order[ragged(np.bincount(item)) < RESULTS]
                yield pa.RecordBatch.from_arrays([pa.array(item[order].astype(np.int32)), pa.array(doc_id[order]), pa.array(score[order])], names=["item", "doc_id", "score"])

    return documents.join(wanted, "doc_id").mapInArrow(run, "item int, doc_id long, score long")


def _holders(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each of the terms."""

    def run(batches):
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                codes, counts = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["holders"], np.int32)
                at = np.minimum(np.searchsorted(codes, terms), len(codes) - 1)
                total += np.where(codes[at] == terms, counts[at], 0)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "n"])

    out = np.zeros(len(terms), np.int64)
    for row in index.where("bits = 0").select("terms", "holders").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[row.term] = row.n
    return out


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def build_index(documents: DataFrame) -> DataFrame:
    """The signatures of all documents and the number of documents with each term, stored in the session's shared folder.

    ``documents`` has doc_id, which must not be NULL, and text. Texts without a term aren't indexed.
    """
    return stored(_texts(documents).where("doc_id is not null").mapInArrow(_signatures, _INDEX), "signatures")


def search(index: DataFrame, documents: DataFrame, queries: DataFrame) -> DataFrame:
    """The RESULTS best documents of each query: item_id, rank (from 1), doc_id and score.

    ``queries`` has item_id and text; rows that are equal in both are one. Other columns of either table are ignored. A
    document must score above 0, so a query can have fewer results or none, as a NULL or empty one has. Equal scores go
    by ascending doc_id. Documents that share a doc_id are each ranked by their own text.
    """
    spark, documents = documents.sparkSession, _texts(documents)
    size = index.where("bits > 0").agg(F.sum(F.size("doc_ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    n_documents, n_terms = size[0] or 0, size[1] or 1
    asked = queries.select(F.col("item_id"), F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    n_items, n_bytes = asked.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    n_blocks = max(1, -(-n_items // QUERY_ITEMS), -(-n_bytes // QUERY_BYTES))
    kind, out = asked.schema["item_id"].dataType.simpleString(), []
    for block in range(n_blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).orderBy("item_id", "text").collect()
        codes, item, _ = _terms(pa.array([r.text for r in rows], pa.string()))
        terms, which = np.unique(codes, return_inverse=True)
        if not len(terms) or not n_documents:
            continue
        weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(n) + 1))) for n in _holders(index, terms)])
        asking = []
        for i in range(len(rows)):
            own, times = np.unique(which[item == i], return_counts=True)
            asking.append((own, weights[own] * times))
        shared = spark.sparkContext.broadcast(_Queries(terms, asking, n_documents, n_terms))

        likely = _first(_bounded(index, shared, None).where("bound > 0"), F.desc("bound"), "doc_id")
        scores = _first(_scored(documents, likely, shared), F.desc("score"), "doc_id")
        least = np.zeros(len(rows))
        for row in scores.where(F.col("rank") == RESULTS).collect():
            least[row.item] = row.score
        best = _first(_scored(documents, _bounded(index, shared, least), shared), F.desc("score"), "doc_id")
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"item int, item_id {kind}")
        out.append(best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    if not out:
        return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    found = out[0]
    for more in out[1:]:
        found = found.union(more)
    return found


def benchmark_search(spark, sf_dir: str) -> DataFrame:
    """The documents closest to each benchmark item, by its words."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return search(build_index(documents), documents, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
