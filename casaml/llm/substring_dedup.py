"""Removal of repeated byte strings, with a suffix array refined bucket by bucket.

Suffixes that share their first q bytes form a bucket. A bucket is refined by looking up which bucket
each suffix belongs to some bytes further on, so depths double from one pass to the next: the refined
identifiers of one pass are the later offsets' identifiers of the next. An identifier is a fingerprint
of the string that its bucket shares. It is therefore the same in every task, and no global numbering of
buckets is needed.

Refining every suffix of a corpus would mean shuffling all of them. Three steps avoid that:

1. Every window of 100 bytes names one anchor, the 32-byte string in it with the smallest identifier.
   Equal windows have equal anchors at equal places, so only one suffix in about 35 is an anchor. A window
   whose anchor's bucket has one member repeats nowhere.
2. The windows that share an anchor form a stretch. Where all stretches of a bucket are equal, all but
   the earliest repeat it in full.
3. Only where a bucket holds different stretches, at the edges of repeated text, are the single windows
   refined to their full depth and compared.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaml.llm import suffixes as sx
from casaml.llm.storage import stored
from casaml.llm.textbytes import eight_bytes, mix, ragged, slices, utf8

WINDOW_BYTES = 100
#: Text handled at a time by a task, and text whose anchors one group should hold.
SLICE_BYTES, GROUP_BYTES = 6_000_000, 24_000_000
#: Low bits of an identifier that give way to its place when the smallest of a window is sought.
_PLACE = np.uint64((1 << 31) - 1)


def _initial_bytes(window: int) -> int:
    """The depth of anchors: the power of two from a quarter to half of the window."""
    if not 16 <= window < 1024:
        raise ValueError("windows have 16 to 1023 bytes")
    return 1 << (window.bit_length() - 2)


def _buckets(data: np.ndarray, depth: int) -> np.ndarray:
    """The bucket of every suffix at a depth that is a power of two, refined from its first eight bytes."""
    ids, size = eight_bytes(data)[: max(len(data) - 7, 0)], 8
    while size < depth:
        ids = mix(ids[:-size], ids[size:]) if len(ids) > size else ids[:0].copy()
        size *= 2
    return ids


def _refined(buckets: np.ndarray, depth: int, window: int, at: np.ndarray) -> np.ndarray:
    """The buckets of the suffixes at some places when refined to the depth of a window."""
    over = window - 2 * depth
    return mix(mix(buckets[at], buckets[at + depth]), mix(buckets[at + over], buckets[at + over + depth]))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size:])


def _stretches(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Of each run of windows with one anchor: the anchor's bucket, an identifier of the run's content, the text's row, the first window's place in it, the number of windows."""
    depth = _initial_bytes(window)
    n_windows = np.maximum(np.diff(offsets) - window + 1, 0)
    starts = np.repeat(offsets[:-1], n_windows) + ragged(n_windows)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none, none
    buckets = _buckets(data, depth)
    marked = buckets & ~_PLACE
    marked |= np.arange(len(buckets), dtype=np.uint64)
    anchor = (_least(marked, window - depth + 1)[starts] & _PLACE).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (np.diff(starts) != 1)]))
    n = np.diff(np.concatenate([new, [len(starts)]]))
    first, anchor = starts[new], anchor[new]
    content = mix(_refined(buckets, depth, window, first), _refined(buckets, depth, window, first + n - 1))
    content = mix(content, ((anchor - first) * 1024 + n).astype(np.uint64))
    doc = np.searchsorted(offsets, first, side="right") - 1
    return buckets[anchor], content, doc, first - offsets[doc], n


def _find(at: np.ndarray, n: np.ndarray | int, unsettled: np.ndarray | bool) -> np.ndarray:
    """A run of windows as one number: its place, whether it is still to be compared window by window, its length."""
    return (at * 2 + unsettled) * 1024 + n


def _judged(bucket: np.ndarray, content: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run: whether an earlier one is equal, whether its bucket holds different runs, whether it leads its bucket."""
    order = np.argsort(bucket)
    ordered, contents = bucket[order], content[order]
    heads = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    sizes = np.diff(np.concatenate([heads, [len(order)]]))
    mixed, lead = np.empty(len(order), bool), np.zeros(len(order), bool)
    mixed[order] = np.repeat(np.minimum.reduceat(contents, heads) != np.maximum.reduceat(contents, heads), sizes)
    lead[order[heads]] = True
    return sx.later(mix(bucket, content), rank), mixed, lead


def _compared_runs(texts: DataFrame, window: int, n_groups: int) -> DataFrame:
    """FINDS of runs of windows that repeat an earlier one, or that have to be compared window by window."""

    def send(batches):
        for i, batch in enumerate(slices(batches, "text", SLICE_BYTES)):
            ids, tags = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "tag"))
            bucket, content, doc, at, n = _stretches(*utf8(batch.column("text")), window)
            if not len(bucket):
                continue
            seen, mixed, lead = _judged(bucket, content, sx.ranks(ids[doc], at))
            here = np.flatnonzero(seen | mixed)
            yield from sx.packed(np.full(len(here), sx.KNOWN - i % n_groups), np.zeros((0, len(bucket)), np.uint64), doc[here], _find(at, n, ~seen)[here], ids, tags)
            # Of a bucket whose runs differ, one is enough to tell the other tasks.
            go = np.flatnonzero(np.where(mixed, lead, ~seen))
            yield from sx.packed((bucket[go] % np.uint64(n_groups)).astype(np.int32), np.stack([bucket, content])[:, go], doc[go], _find(at, n, mixed)[go], ids, tags)

    def of_group(table: pa.Table) -> pa.Table:
        known = table["grp"][0].as_py() <= sx.KNOWN
        codes, ids, tags, found = sx.unpacked(table)
        unsettled = (found // 1024) % 2 == 1
        if known:
            hit, seen = np.ones(len(ids), bool), ~unsettled
        else:
            seen, mixed, _ = _judged(codes[0], codes[1], sx.ranks(ids, found // 2048))
            mixed |= np.isin(codes[0], codes[0][unsettled])
            hit = (seen | mixed) & ~unsettled  # runs that differed in their own slice are known already
        return pa.concat_tables(sx.finds(ids[part], tags[part], found[part], kind) for kind, part in ((False, hit & seen), (True, hit & ~seen)))

    return texts.where("doc_id is not null").mapInArrow(send, sx.RECORDS).groupBy("grp").applyInArrow(of_group, sx.FINDS)


def _compared_windows(marked: DataFrame, window: int, n_groups: int) -> DataFrame:
    """FINDS of the single windows that repeat an earlier one, among the runs that need it."""
    depth = _initial_bytes(window)

    def send(batches):
        for i, batch in enumerate(slices(batches, "text", SLICE_BYTES)):
            ids, tags = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "tag"))
            data, offsets = utf8(batch.column("text"))
            doc, found = sx.positions(batch.column("found"), len(batch))
            n = found % 1024
            at, doc = np.repeat(found // 2048, n) + ragged(n), np.repeat(doc, n)
            codes = _refined(_buckets(data, depth), depth, window, offsets[doc] + at) if len(at) else np.zeros(0, np.uint64)
            seen = sx.later(codes, sx.ranks(ids[doc], at))
            for known, part in ((True, np.flatnonzero(seen)), (False, np.flatnonzero(~seen))):
                part = part[np.lexsort((at[part], doc[part]))]
                groups = np.full(len(part), sx.KNOWN - i % n_groups) if known else (codes[part] % np.uint64(n_groups)).astype(np.int32)
                yield from sx.packed(groups, codes[None, part][: 1 - known], doc[part], at[part], ids, tags)

    return sx.repeats(marked.mapInArrow(send, sx.RECORDS), by_position=True)


def _cut(batches, window: int, with_text: bool):
    for batch in slices(batches, "text", SLICE_BYTES):
        data, offsets = utf8(batch.column("text"))
        edge = np.zeros(len(data) + 1, np.int32)
        for column, runs in (("found", True), ("single", False)):
            doc, found = sx.positions(batch.column(column), len(batch))
            at, n = (found // 2048, found % 1024) if runs else (found, 1)
            np.add.at(edge, offsets[doc] + at, 1)
            np.add.at(edge, offsets[doc] + at + n - 1 + window, -1)
        gone = np.cumsum(edge[:-1]) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        begins[inner] = gone[inner]
        n_removed, n_spans = (np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets]) for mask in (gone, begins))
        joined = data[~gone].tobytes()
        bounds = np.concatenate([[0], np.cumsum(np.diff(offsets) - n_removed)])
        texts = [joined[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        kept = pa.array(texts, pa.binary()) if with_text else pa.array([hashlib.sha256(t).hexdigest() for t in texts])
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_bytes": np.diff(offsets), "n_removed": n_removed, "n_spans": n_spans, "kept": kept})


def _applied(documents: DataFrame, window: int, with_text: bool) -> DataFrame:
    texts = sx.tagged(documents)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_groups = max(1, math.ceil(size / GROUP_BYTES), min(48, size // 1_000_000))
    runs = stored(_compared_runs(texts, window, n_groups), "repeated-runs")
    single = _compared_windows(sx.with_finds(texts, runs.where("unsettled"), "inner"), window, n_groups)
    nothing = F.lit(None).cast("binary")
    found = runs.where("not unsettled").withColumn("single", nothing).unionByName(single.withColumns({"single": F.col("found"), "found": nothing}))
    gathered = found.groupBy("doc_id", "tag").agg(F.collect_list("found").alias("found"), F.collect_list("single").alias("single"))
    return texts.join(gathered, ["doc_id", "tag"], "left").mapInArrow(lambda b: _cut(b, window, with_text), f"doc_id long, n_bytes long, n_removed long, n_spans long, kept {'binary' if with_text else 'string'}")


def remove_repeated_strings(documents: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (binary) of every document.

    Each byte is removed that a string of ``window`` bytes covers which also starts earlier: in a document
    with a smaller doc_id, or further up in the same one. Strings are judged on the texts as given and
    don't cross documents. ``n_spans`` counts the maximal removed runs; a cut can fall inside a character,
    so what is kept is given as bytes. NULL counts as an empty text. Rows that share a doc_id count as one
    document whose texts start at the same place. Rows without a doc_id stay whole. Other columns are
    ignored.
    """
    return _applied(documents, window, True)


def substring_dedup_digest(spark, sf_dir: str) -> DataFrame:
    """Remove repeated byte strings from the documents table; return counts and a digest of what is kept."""
    return _applied(spark.read.parquet(f"{sf_dir}/documents.parquet"), WINDOW_BYTES, False).withColumnRenamed("kept", "kept_sha256")
