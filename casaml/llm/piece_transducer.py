"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The transducer joins three parts. The normaliser puts a mark before the text and turns spaces into marks. Each
piece of the vocabulary is an arc that reads its string and writes its id; a character that no piece has is read
by an arc that writes its bytes. The state after an arc is the piece it wrote, and two pieces may follow each
other at no cost only if byte-pair merging, given both strings joined, would leave them apart; else the weight is
infinite. Byte-pair encoding is the one path of finite weight, so the shortest path in the tropical semiring finds
it. Each prefix of a text has one best last piece, hence one state per position is enough.

No piece spans a word's end, so the transducer is composed with distinct words, all of a slice at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaml.llm.textbytes import ragged, slices, span_codes, utf8
from casaml.llm.trie import PairTable, model_path, trie

SLICE_BYTES = 6_000_000
MARK = "▁"
_CACHE_BITS = 20


def last_merges(rank: dict[str, float]) -> dict[str, tuple[str, str]]:
    """For each piece of several characters, the two pieces that byte-pair merging joins last to make it."""
    out = {}
    for piece in rank:
        parts = list(piece)
        while len(parts) > 1:
            best = min((rank.get(a + b, float("inf")), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))[1]
            if len(parts) == 2:
                out[piece] = parts[0], parts[1]
            parts[best: best + 2] = [parts[best] + parts[best + 1]]
    return out


class PieceTransducer:
    """A compiled byte-pair model with byte fallback and an identity normaliser. Texts come with marks as spaces."""

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        plain = {model.id_to_piece(i): i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.none = size  # the state at the start and after a byte
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.rank = np.full(size + 1, np.inf)
        self.rank[list(plain.values())] = [-model.get_score(i) for i in plain.values()]
        self.made = np.where([len(model.id_to_piece(i)) > 1 for i in range(size)] + [False], self.rank, -np.inf)
        self.left, self.right = np.full(size + 1, size), np.full(size + 1, size)
        for piece, (a, b) in last_merges({p: self.rank[i] for p, i in plain.items()}).items():
            self.left[plain[piece]], self.right[plain[piece]] = plain[a], plain[b]
        self.joined = PairTable({(plain[p[:k]], plain[p[k:]]): i for p, i in plain.items() for k in range(1, len(p)) if p[:k] in plain and p[k:] in plain})
        strings = [p.replace(MARK, " ").encode() for p in plain]
        children, ends = trie(strings)
        self.children, self.piece_at = PairTable(children), np.full(len(children) + 1, -1)
        self.piece_at[ends] = list(plain.values())
        # ASCII characters that are in no piece stand alone, as spaces after a word begin something new.
        self.alone = np.zeros(256, bool)
        self.alone[[b for b in range(128) if b not in set(b"".join(strings))]] = True
        texts = [b""] * size
        for i, text in [*zip(plain.values(), strings), *((i, bytes([b])) for b, i in enumerate(self.bytes))]:
            texts[i] = text
        self.text, self.text_at = np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        self.pairs, self.free = np.full(1 << _CACHE_BITS, -1), np.zeros(1 << _CACHE_BITS, bool)

    def _apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves two neighbouring pieces apart: no merge across their border comes before those that made them."""
        apart = np.ones(len(a), bool)
        x, x_until = a, np.full(len(a), np.inf)
        while (x != self.none).any():
            y, y_until = b, np.full(len(b), np.inf)
            while (y != self.none).any():
                both = self.joined(x, y)
                when = np.where(both >= 0, self.rank[both], np.inf)
                apart &= ~((both >= 0) & (when >= self.made[x]) & (when >= self.made[y]) & (when < x_until) & (when <= y_until))
                y, y_until = self.left[y], self.rank[y]
            x, x_until = self.right[x], self.rank[x]
        return apart

    def _may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * (self.none + 1) + b
        slot = keys % (1 << _CACHE_BITS)
        new = np.flatnonzero(self.pairs[slot] != keys)
        out = self.free[slot]
        if len(new):
            some, back = np.unique(keys[new], return_inverse=True)
            apart = self._apart(some // (self.none + 1), some % (self.none + 1))
            out[new] = apart[back]
            at = some % (1 << _CACHE_BITS)
            at, first = np.unique(at, return_index=True)
            self.pairs[at], self.free[at] = some[first], apart[first]
        return out

    def paths(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The shortest path of each string: all ids, one string after the other, and how many each has."""
        length = ends - starts
        order = np.argsort(-length, kind="stable")
        base = np.concatenate([[0], np.cumsum(length + 1)])[:-1]
        state = np.full(int((length + 1).sum()), -1)
        state[base] = self.none
        shorter = -length[order]
        for at in range(int(length.max(initial=0))):
            live = order[: np.searchsorted(shorter, -at)]
            live = live[state[base[live] + at] >= 0]
            before, node = state[base[live] + at], np.zeros(len(live), np.int64)
            lead = data[starts[live] + at]
            width = 1 + (lead >= 0xC0).astype(np.int64) + (lead >= 0xE0) + (lead >= 0xF0)
            step = 0
            while len(live):
                node = self.children(node, data[starts[live] + at + step].astype(np.int64))
                step += 1
                piece = np.where(node >= 0, self.piece_at[node], -1)
                # A character without a piece is read byte by byte.
                lone = np.flatnonzero((width == step) & (piece < 0))
                state[base[live[lone]] + at + step] = self.none
                hit = np.flatnonzero(piece >= 0)
                hit = hit[self._may_follow(before[hit], piece[hit])]
                state[base[live[hit]] + at + step] = piece[hit]
                on = np.flatnonzero(((node >= 0) | (width > step)) & (length[live] > at + step))
                live, before, node, width = live[on], before[on], np.where(node[on] >= 0, node[on], len(self.piece_at)), width[on]
        found, live, at = [], np.arange(len(starts)), length.copy()
        sizes = np.diff(self.text_at)
        while len(live := live[at[live] > 0]):
            last = state[base[live] + at[live]]
            byte = (last < 0) | (last == self.none)
            ids = np.where(byte, self.bytes[data[starts[live] + at[live] - 1]], last)
            at[live] -= np.where(byte, 1, sizes[ids])
            found.append((base[live] + at[live], live, ids))
        if not found:
            return np.zeros(0, np.int64), np.zeros(len(starts), np.int64)
        place, of, ids = (np.concatenate(x) for x in zip(*found))
        return ids[np.argsort(place)], np.bincount(of, minlength=len(starts))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of normalised texts, one text after the other, and how many each has."""
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(offsets) - 1, np.int64)
        space, alone = data == 0x20, self.alone[data]
        begins = space | alone
        begins[1:] &= ~space[:-1] | alone[1:]
        begins[1:] |= alone[:-1]
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.concatenate([starts[1:], [len(data)]])
        _, one, which = np.unique(span_codes(data, starts, ends), return_index=True, return_inverse=True)
        ids, n = self.paths(data, starts[one], ends[one])
        first = np.concatenate([[0], np.cumsum(n)])[:-1]
        counts = n[which]
        total = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)]
        return ids[np.repeat(first[which], counts) + ragged(counts)], np.diff(total)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The normalised texts of ids: their bytes and offsets."""
        sizes = np.diff(self.text_at)[ids]
        data = self.text[np.repeat(self.text_at[ids], sizes) + ragged(sizes)]
        return data, np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """The documents' columns, then token_ids, n_tokens and round_trip: whether decoding gives the text back.

    Ids are those of the model's own encoder. NULL texts have NULL ids, empty texts none. Texts that contain the
    character ▁ itself decode to a space there, as the model defines it, and have round_trip false. Columns of the
    names that this adds are replaced.
    """
    transducer = documents.sparkSession.sparkContext.broadcast(PieceTransducer(model_file))
    added = ["token_ids", "n_tokens", "round_trip"]
    columns = [c for c in documents.columns if c not in added]
    # The normaliser: a mark before the text, and marks for spaces.
    marked = documents.select(*columns, F.expr(f"if(text = '', '', concat(' ', replace(text, '{MARK}', ' ')))").alias("_marked"))

    def run(batches):
        for batch in slices(batches, "_marked", SLICE_BYTES):
            column = batch.column("_marked")
            data, offsets = utf8(column)
            ids, counts = transducer.value.encode(data, offsets)
            back, back_offsets = transducer.value.decode(ids, counts)
            texts = pa.LargeStringArray.from_buffers(len(batch), pa.py_buffer(back_offsets + 0), pa.py_buffer(np.ascontiguousarray(back)))
            texts = pa.compute.utf8_slice_codeunits(texts, 1)
            same = pa.compute.equal(texts, batch.column("text").cast(pa.large_string()))
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), ids.astype(np.int32), mask=column.is_null())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), lists, pa.array(counts, mask=column.is_null().to_numpy(zero_copy_only=False)), same], names=[*columns, *added])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in marked.schema.fields[:-1])
    return marked.mapInArrow(run, f"{kept}, token_ids array<int>, n_tokens long, round_trip boolean")


def document_pieces(spark, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The ids of every text of the documents table under a public SentencePiece model."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(documents, model_path(tokenizers)).drop("text")
