"""Vectorised views of Arrow text columns: bytes, words and content fingerprints.

Texts are handled as UTF-8 bytes in NumPy arrays, many documents at a time. A word is a maximal run
of bytes other than space and 0x09-0x0D. Fingerprints are 64-bit values that depend only on the
content, so equal strings get equal fingerprints in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MUL_A, _MUL_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``max_bytes`` of text, or a single longer document."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            base = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
            yield batch.slice(at, to - at)
            at = to


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset at which each text starts, with one more at the end. NULL is empty."""
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset: column.offset + len(column) + 1].astype(np.int64)
    if column.buffers()[2] is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word, with one more at the end."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    solid = ~_IS_SPACE[data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # words don't run on into the next text
    begins[edges] = solid[edges]
    ends[edges - 1] = solid[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Combine two fingerprint arrays into one; the order matters."""
    x = a * _MUL_A
    x += b
    x ^= x >> np.uint64(32)
    x *= _MUL_B
    x ^= x >> np.uint64(29)
    return x


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every offset as one integer; past the end they count as zero."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


def span_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A fingerprint of the bytes of each span."""
    loads, length = eight_bytes(data), ends - starts
    codes = mix(length.astype(np.uint64), loads[starts] & _LOW_BYTES[np.minimum(length, 8)])
    rest, done = np.flatnonzero(length > 8), 8
    while len(rest):
        left = length[rest] - done
        codes[rest] = mix(codes[rest], loads[starts[rest] + done] & _LOW_BYTES[np.minimum(left, 8)])
        done += 8
        rest = rest[left > 8]
    return codes


def run_codes(codes: np.ndarray, length: int, size: int = 1) -> np.ndarray:
    """A fingerprint of every run of ``length`` symbols, from those of every run of ``size``.

    Runs double while they fit; the last step joins two that overlap.
    """
    while 2 * size <= length:
        codes = mix(codes[:-size], codes[size:])
        size *= 2
    over = length - size
    return mix(codes[:-over], codes[over:]) if over else codes


def ragged(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... within each group of the given sizes, one group after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def binary_rows(flat: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value per group of consecutive elements of ``flat``."""
    offsets = np.concatenate([[0], np.cumsum(counts)]) * flat.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(flat))]).cast(pa.binary())
