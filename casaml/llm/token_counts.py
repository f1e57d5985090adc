"""Greedy word-piece counts in linear time, without building the pieces.

A word is cut greedily: always the longest piece of the vocabulary that comes next. The pieces form a trie. Each
node also knows where to go on when no child fits (its failure link) and how many pieces are complete by then.
So every byte of a word is read once, and only counts are kept (Song et al. 2021). Each slice of documents is
reduced to its distinct words first.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaml.llm.textbytes import slices, span_codes, utf8, word_spans
from casaml.llm.trie import PairTable, model_path, trie

SLICE_BYTES = 12_000_000
WORD_START = "▁"


class PieceCounter:
    """Counts the pieces of words. Pieces that begin with WORD_START open a word, the others continue it."""

    def __init__(self, pieces: list[str]) -> None:
        mark = WORD_START.encode()
        words = [p.encode() for p in pieces if p]
        # A zero byte leads to the pieces that continue a word; none begins with it otherwise.
        children, ends = trie([w if w.startswith(mark) else b"\0" + w for w in words] + [mark, b"\0"])
        whole, rest = set(ends[:-2]), ends[-1]
        below: dict[int, list[tuple[int, int]]] = {}
        for (node, byte), child in children.items():
            below.setdefault(node, []).append((byte, child))
        fail, popped = np.full(len(children) + 1, -1, np.int64), np.zeros(len(children) + 1, np.int64)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for byte, child in below.get(node, ()):
                queue.append(child)
                if child == rest:
                    continue
                if child in whole:
                    fail[child], popped[child] = rest, 1
                elif node not in (0, rest):
                    to, count = fail[node], popped[node]
                    while to >= 0 and (to, byte) not in children:
                        count += popped[to]
                        to = fail[to]
                    if to >= 0:
                        fail[child], popped[child] = children[to, byte], count
        self.table, self.fail, self.popped, self.rest = PairTable(children), fail, popped, rest
        self.start = children_walk(children, mark)

    def counts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of each word; -1 for words that the pieces can't make up."""
        order = np.argsort(starts - ends, kind="stable")  # longest first
        starts, length = starts[order], (ends - starts)[order]
        node, total = np.full(len(starts), self.start), np.zeros(len(starts), np.int64)
        for at in range(int(length[0]) if len(length) else 0):
            live = np.arange(np.searchsorted(-length, -at))
            live = live[node[live] >= 0]
            byte = data[starts[live] + at].astype(np.int64)
            while len(live):
                to = self.table(node[live], byte)
                stuck = to < 0
                node[live[~stuck]] = to[~stuck]
                live, byte = live[stuck], byte[stuck]
                total[live] += self.popped[node[live]]
                node[live] = self.fail[node[live]]
                going = node[live] >= 0
                live, byte = live[going], byte[going]
        live = np.flatnonzero((node >= 0) & (node != self.rest))
        while len(live):
            total[live] += self.popped[node[live]]
            node[live] = self.fail[node[live]]
            live = live[(node[live] >= 0) & (node[live] != self.rest)]
        out = np.empty(len(order), np.int64)
        out[order] = np.where(node < 0, -1, total)
        return out


def children_walk(children: dict[tuple[int, int], int], string: bytes) -> int:
    node = 0
    for byte in string:
        node = children[node, byte]
    return node


def count_tokens(documents: DataFrame, pieces: list[str]) -> DataFrame:
    """doc_id, n_words, n_tokens and n_unknown of every document.

    A word that the pieces can't make up counts as one token and as unknown. NULL and empty texts have no words.
    Each row is counted for itself; other columns are ignored.
    """
    counter = documents.sparkSession.sparkContext.broadcast(PieceCounter(pieces))

    def run(batches):
        for batch in slices(batches, "text", SLICE_BYTES):
            data, offsets = utf8(batch.column("text"))
            starts, ends, first = word_spans(data, offsets)
            _, one, which = np.unique(span_codes(data, starts, ends), return_index=True, return_inverse=True)
            counts = counter.value.counts(data, starts[one], ends[one])[which]
            doc = np.repeat(np.arange(len(batch)), np.diff(first))
            total = np.bincount(doc, np.abs(counts), len(batch)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_words": np.diff(first), "n_tokens": total, "n_unknown": np.bincount(doc, counts < 0, len(batch)).astype(np.int64)})

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_words long, n_tokens long, n_unknown long")


def document_token_counts(spark, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Word-piece counts of the documents table, with the text pieces of a public SentencePiece vocabulary."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path(tokenizers))
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), pieces)
