"""Byte tries of vocabularies, walked for many strings at once."""

from __future__ import annotations

import os

import numpy as np

MODEL_FILE = "piece_bpe_32k.model"


def model_path(folder: str | None = None) -> str:
    """The SentencePiece model in a folder of tokenizer files; by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PairTable:
    """A read-only map from pairs of small integers to integers, looked up in bulk; -1 where there is none."""

    def __init__(self, pairs: dict[tuple[int, int], int]) -> None:
        bits = max(4, len(pairs).bit_length() + 2)
        self.shift = np.uint64(64 - bits)
        keys = np.array([(a << 32) | b for a, b in pairs], np.int64)
        values = np.fromiter(pairs.values(), np.int64, len(pairs))
        self.keys, self.values = np.full((1 << bits) + 64, -1, np.int64), np.full((1 << bits) + 64, -1, np.int64)
        self.reach, at = 1, self._slot(keys)
        while len(keys):  # whoever finds its slot taken moves one on
            free = np.flatnonzero(self.keys[at] == -1)
            slots, first = np.unique(at[free], return_index=True)
            self.keys[slots], self.values[slots] = keys[free[first]], values[free[first]]
            left = self.keys[at] != keys
            keys, values, at = keys[left], values[left], at[left] + 1
            self.reach += len(keys) > 0

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = (a.astype(np.int64) << 32) | b
        at = self._slot(keys)
        out = np.where(self.keys[at] == keys, self.values[at], -1)
        open_ = np.flatnonzero((self.keys[at] != keys) & (self.keys[at] != -1))
        for _ in range(self.reach - 1):
            if not len(open_):
                break
            at[open_] += 1
            found = self.keys[at[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.values[at[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return out


def trie(strings: list[bytes]) -> tuple[dict[tuple[int, int], int], list[int]]:
    """Child of each (node, byte), from node 0, and each string's node."""
    children: dict[tuple[int, int], int] = {}
    ends = []
    for string in strings:
        node = 0
        for byte in string:
            node = children.setdefault((node, byte), len(children) + 1)
        ends.append(node)
    return children, ends
