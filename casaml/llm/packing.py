"""Packing tokenised documents into sequences of a fixed length, by swap-based local search.

A document longer than a sequence is cut into full pieces and a rest; no other is cut. Pieces are dealt at random
into groups of bounded size, and each group is packed on its own:

1. Longest first, each piece goes to the fullest sequence (bin) that still has room.
2. While there are more bins than a lower bound asks for, the emptiest bin gives its pieces away: it moves one
   into the room of another bin, exchanges one for a shorter one, two for one, or one for two. Each step makes a
   fuller bin fuller and an emptier one emptier, so the sum of squared fills rises until bins are empty or
   no step is left.

Each group then hands on its emptiest bin. Those are packed together in the same way, until one group is left. So
the whole corpus wastes hardly more than one large group would.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaml.llm.storage import stored
from casaml.llm.textbytes import ragged, slices

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
#: The id that ends a document.
END_ID = 0
#: Pieces that are packed together, about.
GROUP_PIECES = 5_000
#: Words whose ids a Python worker remembers, and text that it handles at a time.
REMEMBERED, SLICE_BYTES = 2_000_000, 8_000_000
#: The search of a group ends when so many bins could not be emptied.
PATIENCE = 100
#: Letters up to this one have one lower-case form and no other spelling.
_LAST_PLAIN = "\u012f"
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _as_bytes(ids: Iterable[int]) -> bytes:
    """Little-endian 32-bit integers."""
    return b"".join(i.to_bytes(4, "little") for i in ids)


class _WordIds(dict):
    """The ids of each word as little-endian 32-bit integers, looked up in the tokenizer once.

    The tokenizer drops white space and never joins what stands on both sides of it.
    """

    last: "_WordIds | None" = None

    @classmethod
    def of(cls, definition: str) -> "_WordIds":
        """That of the Python worker, which keeps it for its next tasks."""
        if cls.last is None or cls.last.definition != definition:
            cls.last = cls(definition)
        return cls.last

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.definition, self.tokenizer = definition, Tokenizer.from_str(definition)
        self.byte_letters = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        text = word.decode()
        stem = text.rstrip(string.punctuation)
        if stem.isalpha() and max(stem) <= _LAST_PLAIN:
            if len(stem) < len(text):  # letters and punctuation are never joined
                ids = self[stem.encode()] + self[text[len(stem):].encode()]
            else:  # a single token before merging, so the merges are all there is to do
                letters = text.lower() if text.isascii() else self.byte_letters.pre_tokenize_str(text.lower())[0][0]
                ids = _as_bytes(t.id for t in self.tokenizer.model.tokenize(letters))
        else:
            ids = _as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def encode(self, text: bytes | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or b"").split()))


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer in a folder of tokenizer files; by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """The documents' ids cut into pieces: doc_id, piece, start, length, ids_crc32 and a random number ``lot``;
    with ``with_ids`` also the ids themselves, as 32-bit integers in one binary value."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    width, end = capacity * 4, _as_bytes([END_ID])

    def run(batches):
        word_ids = _WordIds.of(definition.value)
        lots = np.random.default_rng(TaskContext.get().partitionId())
        for batch in slices(batches, "text", SLICE_BYTES):
            rows, parts = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                ids = word_ids.encode(text) + end
                for i, at in enumerate(range(0, len(ids), width)):
                    part = ids[at: at + width]
                    rows.append((doc_id, i, at // 4, len(part) // 4, zlib.crc32(part)))
                    parts.append(part)
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()])]
            columns.append(pa.array(lots.integers(1 << 62, size=len(rows))))
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "lot"]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(parts, pa.binary())] * with_ids, names=names + ["ids"] * with_ids)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, _PIECE + ", lot long" + ", ids binary" * with_ids)


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound of the number of bins: pieces above half a bin need one each, and what doesn't fit beside them more."""
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1)
    n, total = np.concatenate([[0], np.cumsum(count)]), np.concatenate([[0], np.cumsum(count * np.arange(capacity + 1))])
    half, k = capacity // 2, np.arange(capacity // 2 + 1)  # n[x] and total[x]: of pieces shorter than x
    large = n[capacity + 1] - n[half + 1]
    beside = n[capacity - k + 1] - n[half + 1]  # large pieces that leave room for one of length k
    room = beside * capacity - (total[capacity - k + 1] - total[half + 1])
    more = -(-np.maximum(total[half + 1] - total[k] - room, 0) // capacity)
    return int((large + more).max())


def _best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of piece numbers: longest first, each into the fullest bin with room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set while a bin with room r is there
    sizes = lengths.tolist()
    for piece in np.argsort(-lengths, kind="stable").tolist():
        size = sizes[piece]
        fits = open_rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
            bins[at].append(piece)
        else:
            room, at = capacity, len(bins)
            bins.append([piece])
        by_room[room - size].append(at)
        open_rooms |= 1 << (room - size)
    return bins


class _Search:
    """Steps that take pieces from one bin and make others fuller."""

    def __init__(self, lengths: np.ndarray, bins: list[list[int]], capacity: int) -> None:
        self.lengths, self.bins = lengths, bins
        self.home = np.empty(len(lengths), np.int64)
        for at, own in enumerate(bins):
            self.home[own] = at
        self.room = capacity - np.bincount(self.home, lengths, len(bins)).astype(np.int64)
        self.capacity = capacity

    def _exchange(self, given: list[int], taken: list[int], giver: int, taker: int) -> None:
        change = int(self.lengths[given].sum() - self.lengths[taken].sum())
        self.bins[giver] = [p for p in self.bins[giver] if p not in given] + taken
        self.bins[taker] = [p for p in self.bins[taker] if p not in taken] + given
        self.home[given], self.home[taken] = taker, giver
        self.room[giver] += change
        self.room[taker] -= change

    def _best(self, gains: np.ndarray, rooms: np.ndarray) -> tuple[int, int] | None:
        """Row and column of the largest gain for which there is room."""
        fitting = np.where(gains <= rooms, gains, 0)
        best = int(fitting.argmax())
        return divmod(best, gains.shape[1]) if fitting.flat[best] > 0 else None

    def step(self, giver: int) -> bool:
        """Make the bin emptier by one step: a move, or an exchange one for one, two for one or one for two."""
        own = np.array(self.bins[giver])
        # Only bins at least as full may take, so the sum of squares rises; full bins and the empty have no part in it.
        takers = np.flatnonzero((self.room > 0) & (self.room <= self.room[giver]))
        takers = takers[takers != giver]
        if not len(takers):
            return False
        sizes, rooms = self.lengths[own], self.room[takers]
        found = self._best(np.broadcast_to(sizes[:, None], (len(own), len(takers))), rooms[None, :])
        if found:
            self._exchange([int(own[found[0]])], [], giver, int(takers[found[1]]))
            return True
        # Pieces of equal length in bins of equal room are alike, so one of each is enough.
        others = np.array([p for t in takers.tolist() for p in self.bins[t]])
        _, one = np.unique(self.lengths[others] * (self.capacity + 1) + self.room[self.home[others]], return_index=True)
        singles = others[one]
        rooms = self.room[self.home[singles]][None, :]
        found = self._best(sizes[:, None] - self.lengths[singles][None, :], rooms)
        if found:
            self._exchange([int(own[found[0]])], [int(singles[found[1]])], giver, int(self.home[singles[found[1]]]))
            return True
        a, b = np.triu_indices(len(own), 1)
        _, one = np.unique(sizes[a] + sizes[b], return_index=True)
        a, b = a[one], b[one]
        if len(a):
            found = self._best((sizes[a] + sizes[b])[:, None] - self.lengths[singles][None, :], rooms)
            if found:
                taken = int(singles[found[1]])
                self._exchange([int(own[a[found[0]]]), int(own[b[found[0]]])], [taken], giver, int(self.home[taken]))
                return True
        return self._one_for_two(own, takers, giver)

    def _one_for_two(self, own: np.ndarray, takers: np.ndarray, giver: int) -> bool:
        counts = np.array([len(self.bins[t]) for t in takers.tolist()])
        theirs, first = np.array([p for t in takers.tolist() for p in self.bins[t]]), np.cumsum(counts) - counts
        after = np.repeat(first + counts, counts) - np.arange(len(theirs)) - 1  # pieces that follow in the same bin
        a = np.repeat(np.arange(len(theirs)), after)
        b = a + 1 + ragged(after)
        a, b = theirs[a], theirs[b]
        both, rooms = self.lengths[a] + self.lengths[b], self.room[self.home[a]]
        _, one = np.unique(both * (self.capacity + 1) + rooms, return_index=True)
        a, b = a[one], b[one]
        found = self._best(self.lengths[own][:, None] - both[one][None, :], rooms[one][None, :]) if len(a) else None
        if found:
            self._exchange([int(own[found[0]])], [int(a[found[1]]), int(b[found[1]])], giver, int(self.home[a[found[1]]]))
        return found is not None


def pack(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """Bins of piece numbers, as few as the search finds, fullest first. Lengths lie between 1 and the capacity."""
    lengths = np.asarray(lengths, np.int64)
    bins, least = _best_fit(lengths, capacity), least_bins(lengths, capacity)
    search, stuck = _Search(lengths, bins, capacity), set()
    used = len(bins)
    while used > least and len(stuck) < PATIENCE:
        open_bins = [b for b in np.argsort(-search.room, kind="stable")[: PATIENCE + len(bins) - used + 1].tolist() if bins[b] and b not in stuck]
        if not open_bins or not search.room[open_bins[0]]:
            break
        giver = open_bins[0]
        while bins[giver] and search.step(giver):
            pass
        used -= not bins[giver]
        if bins[giver]:
            stuck.add(giver)
    return sorted((own for own in bins if own), key=lambda own: -int(lengths[own].sum()))


def _placer(capacity: int, first_id: int, is_last: bool):
    """The function that packs one group; the last round leaves no bin open."""

    def of_group(key: tuple, table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        bins = pack(lengths, capacity)
        order, sizes = np.concatenate(bins), np.array([len(own) for own in bins])
        number = np.repeat(np.arange(len(bins)), sizes)
        starts = np.cumsum(lengths[order]) - lengths[order]
        offsets = starts - starts[np.repeat(np.cumsum(sizes) - sizes, sizes)]
        table = table.take(pa.array(order)).drop_columns("grp")
        for name, values in (("sequence_id", first_id + (key[0].as_py() << 24) + number), ("offset", offsets), ("is_open", (number == len(bins) - 1) & (not is_last))):
            table = table.append_column(name, pa.array(values))
        return table

    return of_group


def packed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces with sequence_id and offset, their place in a sequence; no sequence is longer than the capacity."""
    kept = [*(c for c in pieces.columns if c != "lot"), "sequence_id", "offset"]
    kinds = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    placed, left = [], stored(pieces, "pieces")
    while True:
        n_groups = max(1, round(left.count() / GROUP_PIECES))
        place = _placer(capacity, len(placed) << 56, n_groups == 1)
        done = left.withColumn("grp", F.pmod("lot", F.lit(n_groups))).groupBy("grp").applyInArrow(place, kinds + ", sequence_id long, offset long, is_open boolean")
        done = stored(done, "packed-pieces")
        placed.append(done.where("not is_open").select(kept))
        if n_groups == 1:
            return reduce(DataFrame.unionByName, placed)
        left = done.where("is_open").select(pieces.columns)


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Where each piece of each document goes: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    ``documents`` has doc_id and text; other columns are ignored. Every row is packed, repeated ones as often as they
    come. A NULL or empty text has only the id that ends a document. An empty table gives no rows.
    """
    return packed(document_pieces(documents, tokenizer_file, capacity, with_ids), capacity)


def packed_sequences(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The sequences to train on: sequence_id and ids, an array of at most ``capacity`` token ids."""
    pieces = pack_documents(documents, tokenizer_file, capacity, with_ids=True)
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))

    def run(batches):
        for batch in batches:
            rows = [np.frombuffer(b"".join(p["ids"] for p in parts), "<u4").astype(np.int32) for parts in batch.column("parts").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("sequence_id"), pa.array(rows, pa.list_(pa.int32()))], names=["sequence_id", "ids"])

    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).mapInArrow(run, "sequence_id long, ids array<int>")


def document_packing(spark, sf_dir: str) -> DataFrame:
    """Pack the whole documents table into training sequences of SEQUENCE_TOKENS tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_path())
