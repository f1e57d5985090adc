"""Substring de-duplication by words, with prefix-partitioned suffix trees.

A suffix starts at each word that has a whole window of words before its document ends. Suffixes are
split into groups by a prefix whose length varies: a short prefix where few suffixes share it, a longer
one where many do, so that each group fits into a task's memory. Within a group, sorting the suffixes
by the fingerprint of their path gives the subtree; a node at the depth of a window in which several
suffixes meet is a repeated passage. All its suffixes go, except those of the document with the
smallest id. Adjoining nodes join into maximal repeats when their words are marked in the text.

Before suffixes are shuffled, each task settles what it can: for a passage found several times in its
slice of documents, only the document with the smallest id is sent on. A passage that a third of all
documents share thus arrives once per slice.
"""

from __future__ import annotations

import hashlib
import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaml.llm import suffixes as sx
from casaml.llm.textbytes import run_codes, slices, span_codes, utf8, word_spans

WINDOW_WORDS = 13
#: Text handled at a time by a task, and suffixes that a group should hold at most.
SLICE_BYTES, GROUP_SUFFIXES = 12_000_000, 2_500_000
#: Prefix lengths in words, tried in turn; suffixes that share even the last are spread by their whole window.
PREFIX_WORDS = (2, 4)
PREFIX_BUCKETS = 4096
_SHIFT = np.uint64(64 - int(math.log2(PREFIX_BUCKETS)))


def _suffixes(batch: pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all words; of each suffix: its first word's index, its document's row and position there."""
    data, offsets = utf8(batch.column("text"))
    starts, ends, first = word_spans(data, offsets)
    doc = np.repeat(np.arange(len(batch)), np.diff(first))
    at = np.flatnonzero(np.arange(len(starts)) + window <= first[1:][doc])
    doc = doc[at]
    return span_codes(data, starts, ends), at, doc, at - first[doc]


def _buckets(codes: np.ndarray, at: np.ndarray, words: int) -> np.ndarray:
    return (run_codes(codes, words)[at] >> _SHIFT).astype(np.int64)


def prefix_groups(texts: DataFrame, window: int) -> tuple[dict[int, np.ndarray], int]:
    """For each prefix length, the group of every bucket of prefixes, or -1 where a longer prefix is needed.

    The counts cover all suffixes; the driver gets one number per length and bucket.
    """
    depths = [d for d in PREFIX_WORDS if d < window]

    def count(batches):
        totals = np.zeros((len(depths), PREFIX_BUCKETS), np.int64)
        for batch in slices(batches, "text", SLICE_BYTES):
            codes, at, _, _ = _suffixes(batch, window)
            for row, depth in zip(totals, depths):
                if len(at):
                    row += np.bincount(_buckets(codes, at, depth), minlength=PREFIX_BUCKETS)
        depth, bucket = np.nonzero(totals)
        yield pa.RecordBatch.from_pydict({"depth": pa.array(depth, pa.int32()), "bucket": pa.array(bucket, pa.int32()), "n": totals[depth, bucket]})

    counts = np.zeros((len(depths), PREFIX_BUCKETS), np.int64)
    for r in texts.select("text").mapInArrow(count, "depth int, bucket int, n long").groupBy("depth", "bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.depth, r.bucket] = r.n
    total = int(counts[0].sum()) if depths else 0
    n_groups = max(math.ceil(total / GROUP_SUFFIXES), min(48, total // 100_000), 1)
    limit, share, loads, plan = total / n_groups / 4, 1.0, [(0.0, g) for g in range(n_groups)], {}
    for depth, row in zip(depths, counts):
        plan[depth] = np.full(PREFIX_BUCKETS, -1, np.int32)
        for bucket in np.argsort(-row):
            if row[bucket] <= limit:
                load, group = heapq.heappop(loads)
                plan[depth][bucket] = group
                heapq.heappush(loads, (load + share * row[bucket], group))
        share = row[row > limit].sum() / max(total, 1)
    return plan, n_groups


def repeated_windows(texts: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Word positions at which a window starts that also starts in a document with a smaller id."""
    plan, n_groups = prefix_groups(texts, window)

    def send(batches):
        for i, batch in enumerate(slices(batches, "text", SLICE_BYTES)):
            codes, at, doc, place = _suffixes(batch, window)
            ids, tags = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "tag"))
            paths = run_codes(codes, window)[at] if len(at) else np.zeros(0, np.uint64)
            seen = sx.later(paths, ids[doc])
            yield from sx.packed(np.full(int(seen.sum()), sx.KNOWN - i % n_groups), paths[None, seen][:0], doc[seen], place[seen], ids, tags)
            new = ~seen
            at, doc, place, paths = at[new], doc[new], place[new], paths[new]
            group = np.full(len(at), -1, np.int32)
            for depth, table in plan.items():
                open_ = np.flatnonzero(group < 0)
                if len(open_):
                    group[open_] = table[_buckets(codes, at[open_], depth)]
            group = np.where(group < 0, (paths % np.uint64(n_groups)).astype(np.int32), group)
            yield from sx.packed(group, paths[None], doc, place, ids, tags)

    return sx.repeats(texts.where("doc_id is not null").mapInArrow(send, sx.RECORDS), by_position=False)


def _cut(batches, window: int, columns: list[str]):
    """Add counts and the kept text of each document to ``columns``."""
    for batch in slices(batches, "text", SLICE_BYTES):
        data, offsets = utf8(batch.column("text"))
        starts, ends, first = word_spans(data, offsets)
        n_words = np.diff(first)
        row, at = sx.positions(batch.column("found"), len(batch))
        marks = np.zeros(len(starts) + 1, np.int32)
        np.add.at(marks, first[row] + at, 1)
        np.add.at(marks, first[row] + at + window, -1)
        kept = np.cumsum(marks)[:-1] == 0
        doc = np.repeat(np.arange(len(batch)), n_words)[kept]
        # Kept words with the one byte after each, which becomes a space; a text's last word may have none.
        stop = np.minimum(ends[kept] + 1, offsets[1:][doc])
        edge = np.zeros(len(data) + 1, np.int8)
        edge[starts[kept]] += 1
        edge[stop] -= 1
        chosen = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
        spaced = data.copy()
        gaps = ends[kept]
        spaced[gaps[gaps < stop]] = 0x20
        joined = spaced[chosen].tobytes()
        lengths = np.bincount(doc, stop - starts[kept], len(batch)).astype(np.int64)
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        texts = [joined[a:b].removesuffix(b" ") for a, b in zip(bounds[:-1], bounds[1:])]
        removed = n_words - np.bincount(doc, minlength=len(batch))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(n_words), pa.array(removed), pa.array(texts, pa.binary())], names=[*columns, "n_words", "n_removed", "kept"])


def _digested(batches, window: int):
    for batch in _cut(batches, window, ["doc_id"]):
        digests = [hashlib.sha256(t.as_buffer()).hexdigest() for t in batch.column("kept")]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(digests)], names=["doc_id", "n_words", "n_removed", "kept_sha256"])


def cut_passages(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, tag, n_words, n_removed and kept_text of every document.

    Each word is removed that a window of ``window`` words covers whose word sequence also starts in a
    document with a smaller doc_id; windows are judged on the texts as given. ``kept_text`` has the
    remaining words, unchanged, with single spaces between. NULL and empty texts have no words and give
    an empty text. Rows that share a doc_id are copies of one document and don't remove each other's
    words; rows without a doc_id stay whole. Other columns of the input are ignored.
    """
    texts = sx.tagged(documents)
    marked = sx.with_finds(texts, repeated_windows(texts, window))
    cut = marked.mapInArrow(lambda b: _cut(b, window, ["doc_id"]), "doc_id long, n_words long, n_removed long, kept binary")
    return cut.select("doc_id", "n_words", "n_removed", F.col("kept").cast("string").alias("kept_text"))


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents with their columns, their texts without the passages that ``cut_passages`` removes.

    A text without such a passage keeps its white space. A text that loses all its words goes.
    """
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("tag"))
    texts = rows.withColumn("text", F.col("row.text"))
    marked = sx.with_finds(rows, repeated_windows(texts.drop("row"), window)).withColumn("text", F.when(F.col("found").isNotNull(), F.col("row.text")))
    cut = marked.mapInArrow(lambda b: _cut(b, window, ["row"]), f"row {rows.schema['row'].dataType.simpleString()}, n_words long, n_removed long, kept binary")
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("row.text"))
    return cut.where("n_removed = 0 or n_removed < n_words").select(*[text.alias("text") if c == "text" else F.col(f"row.`{c}`") for c in documents.columns])


def passage_dedup_digest(spark, sf_dir: str) -> DataFrame:
    """Remove repeated passages from the documents table; return counts and a digest of what is kept."""
    texts = sx.tagged(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    marked = sx.with_finds(texts, repeated_windows(texts, WINDOW_WORDS))
    return marked.mapInArrow(lambda b: _digested(b, WINDOW_WORDS), "doc_id long, n_words long, n_removed long, kept_sha256 string")
