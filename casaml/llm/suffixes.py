"""Packed suffix records: how fingerprints of text positions travel between tasks.

A record holds the suffixes that one task found for one group: one or more 64-bit codes each, with the
document and place they start at. Places and documents are delta-coded and compressed, so a suffix
with one code takes about ten bytes. ``later`` then finds, among all suffixes of a group, those that
repeat an earlier one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaml.llm.textbytes import binary_rows

RECORDS = "grp int, n int, n_docs int, codes binary, ids binary, tags binary, counts binary, at binary"
#: Places found in one document, as 64-bit integers; a document's finds may come in several rows.
FINDS = "doc_id long, tag int, unsettled boolean, found binary"
_RECORD_TYPES = pa.schema([("grp", pa.int32()), ("n", pa.int32()), ("n_docs", pa.int32())] + [(c, pa.binary()) for c in ("codes", "ids", "tags", "counts", "at")])
_FIND_TYPES = pa.schema([("doc_id", pa.int64()), ("tag", pa.int32()), ("unsettled", pa.bool_()), ("found", pa.binary())])
#: Group of the records whose positions are already known to repeat; spread by adding the slice's number.
KNOWN = -1


def tagged(documents: DataFrame) -> DataFrame:
    """doc_id, text and a tag that tells apart rows which share a doc_id but not their text."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("tag"), F.col("text").cast("string").alias("text"))


def later(codes: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """For each suffix, whether an equal code has a smaller rank."""
    out = np.zeros(len(codes), bool)
    if len(codes) > 1:
        order = np.argsort(codes)
        ordered = codes[order]
        same = ordered[1:] == ordered[:-1]
        heads = np.flatnonzero(np.concatenate([[True], ~same]))
        sizes = np.diff(np.concatenate([heads, [len(codes)]]))
        repeated = np.repeat(sizes > 1, sizes)
        order, heads, sizes = order[repeated], heads[sizes > 1], sizes[sizes > 1]
        if len(order):
            mine = rank[order]
            lowest = np.minimum.reduceat(mine, np.concatenate([[0], np.cumsum(sizes)[:-1]]))
            out[order] = mine > np.repeat(lowest, sizes)
    return out


def _squeeze(values: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(values), codec="zstd", asbytes=True)


def _stretch(data: bytes, n: int, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, n * np.dtype(kind).itemsize, codec="zstd", asbytes=True), kind)


def packed(groups: np.ndarray, codes: np.ndarray, doc: np.ndarray, at: np.ndarray, ids: np.ndarray, tags: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Records of suffixes given in order of document and place. ``codes`` has a row for each kind of code, ``doc`` indexes ``ids`` and ``tags``."""
    if not len(groups):
        return
    order = np.argsort(groups.astype(np.uint16) if groups.min() >= 0 and groups.max() < 65536 else groups, kind="stable")
    ordered = groups[order]
    cuts = np.concatenate([[0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1, [len(order)]])
    rows = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        own = order[a:b]
        where = doc[own]
        first = np.flatnonzero(np.concatenate([[True], where[1:] != where[:-1]]))
        rows.append((int(ordered[a]), b - a, len(first), codes[:, own].tobytes(), _squeeze(ids[where[first]].astype(np.int64)), _squeeze(tags[where[first]].astype(np.int32)),
                     _squeeze(np.diff(np.concatenate([first, [b - a]])).astype(np.int32)), _squeeze(np.diff(at[own], prepend=0).astype(np.int64))))
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _RECORD_TYPES.types)], schema=_RECORD_TYPES)


def unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes, doc_id, tag and place of every suffix of the records."""
    parts = []
    for row in table.to_pylist():
        counts = _stretch(row["counts"], row["n_docs"], np.int32)
        parts.append((np.frombuffer(row["codes"], np.uint64).reshape(-1, row["n"]), np.repeat(_stretch(row["ids"], row["n_docs"], np.int64), counts), np.repeat(_stretch(row["tags"], row["n_docs"], np.int32), counts), np.cumsum(_stretch(row["at"], row["n"], np.int64))))
    return tuple(np.concatenate(x, axis=-1) for x in zip(*parts))


def ranks(ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Numbers in the order of document id and place; equal pairs get equal numbers."""
    order = np.lexsort((at, ids))
    fresh = np.concatenate([[True], (np.diff(ids[order]) != 0) | (np.diff(at[order]) != 0)])
    out = np.empty(len(ids), np.int64)
    out[order] = np.cumsum(fresh[: len(ids)])
    return out


def finds(ids: np.ndarray, tags: np.ndarray, at: np.ndarray, unsettled: bool = False) -> pa.Table:
    """Rows of FINDS: the places, gathered by document. ``unsettled`` marks those that need another look."""
    if not len(ids):
        return _FIND_TYPES.empty_table()
    order = np.lexsort((at, tags, ids))
    ids, tags, at = ids[order], tags[order], at[order]
    first = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (tags[1:] != tags[:-1])]))
    return pa.Table.from_arrays([pa.array(ids[first]), pa.array(tags[first]), pa.array(np.full(len(first), unsettled)), binary_rows(at.astype(np.int64), np.diff(np.concatenate([first, [len(ids)]])))], schema=_FIND_TYPES)


def repeats(records: DataFrame, by_position: bool) -> DataFrame:
    """FINDS of the suffixes whose code an earlier one has: in a document with a smaller doc_id or, if
    ``by_position``, also further up in the same document. Records of known repeats pass through."""

    def of_group(table: pa.Table) -> pa.Table:
        known = table["grp"][0].as_py() <= KNOWN
        codes, ids, tags, at = unpacked(table)
        if not known:
            hit = later(codes[0], ranks(ids, at) if by_position else ids)
            ids, tags, at = ids[hit], tags[hit], at[hit]
        return finds(ids, tags, at)

    return records.groupBy("grp").applyInArrow(of_group, FINDS)


def with_finds(documents: DataFrame, found: DataFrame, how: str = "left") -> DataFrame:
    """The tagged documents, each with ``found``: a list of the binary arrays of its finds. Without any it is NULL or, with ``how`` inner, left out."""
    gathered = found.groupBy("doc_id", "tag").agg(F.collect_list("found").alias("found"))
    return documents.join(gathered, ["doc_id", "tag"], how)


def positions(column: pa.Array, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Row index and position of every find in a ``found`` column."""
    flat = column.flatten()
    if not len(flat):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    offsets = np.frombuffer(flat.buffers()[1], np.int32)[flat.offset: flat.offset + len(flat) + 1]
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(lengths)])
    sizes = (offsets[ends[1:]] - offsets[ends[:-1]]) // 8
    return np.repeat(np.arange(n_rows), sizes), np.frombuffer(flat.buffers()[2], np.int64, int(sizes.sum()), int(offsets[0]))
