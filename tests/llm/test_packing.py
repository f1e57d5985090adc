"""Packing: pieces against the tokenizer itself, bins against an exhaustive search."""

import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pytest

from casaml.llm import packing


@pytest.fixture(scope="module")
def encode():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]


def fewest_bins(lengths, capacity):
    """By trying every way to fill one bin after the other."""

    @lru_cache(None)
    def fewest(left):
        if not left:
            return 0
        first, rest = left[0], left[1:]
        best = len(left)
        for mask in range(1 << len(rest)):
            own = [x for i, x in enumerate(rest) if mask >> i & 1]
            if first + sum(own) <= capacity:
                best = min(best, 1 + fewest(tuple(x for i, x in enumerate(rest) if not mask >> i & 1)))
        return best

    return fewest(tuple(sorted(lengths, reverse=True)))


def test_few_bins():
    random, exact = np.random.default_rng(3), 0
    for _ in range(60):
        lengths = random.integers(1, 11, size=random.integers(0, 9))
        bins = packing.pack(lengths, 10)
        assert sorted(p for own in bins for p in own) == list(range(len(lengths)))
        assert all(lengths[own].sum() <= 10 for own in bins)
        fewest = fewest_bins(lengths.tolist(), 10)
        assert packing.least_bins(lengths, 10) <= fewest <= len(bins)
        exact += len(bins) == fewest
    assert exact >= 58


def test_search_empties_bins():
    lengths = np.random.default_rng(1).integers(500, 800, 2000)
    assert len(packing.pack(lengths)) < 0.98 * len(packing._best_fit(lengths, 2048))


def check(rows, texts, encode, capacity):
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= capacity
    assert pieces.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = encode(text)
        cuts = [ids[a: a + capacity] for a in range(0, len(ids), capacity)]
        got = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in got] == [
            (i, i * capacity, len(c), zlib.crc32(np.array(c, "<u4").tobytes())) for i, c in enumerate(cuts)]
    return len(sequences)


def test_whole_table(spark, small_dir, encode, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 60)
    rows = packing.document_packing(spark, small_dir).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    total = sum(r.length for r in rows)
    assert check(rows, texts, encode, packing.SEQUENCE_TOKENS) <= -(-total // packing.SEQUENCE_TOKENS) + 2


def test_odd_texts(spark, encode):
    texts = [None, "", " \n", "word", "a <|endoftext|> b<|startoftext|>", "don't\x1cstop\x85now É é  x", "one two three " * 40, "x" * 3000]
    frame = spark.createDataFrame([(i, t, 5, i) for i, t in enumerate(texts)], "doc_id long, text string, length int, lot int")
    check(packing.pack_documents(frame, packing.tokenizer_path(), 16).collect(), dict(enumerate(texts)), encode, 16)
    assert packing.pack_documents(frame.limit(0), packing.tokenizer_path()).collect() == []
    twice = packing.pack_documents(frame.union(frame), packing.tokenizer_path(), 16)
    assert twice.count() == 2 * packing.pack_documents(frame, packing.tokenizer_path(), 16).count()


def test_sequences_hold_the_documents(spark, encode):
    frame = spark.createDataFrame([(i, "some words " * i) for i in range(12)], "doc_id long, text string")
    sequences = [list(r.ids) for r in packing.packed_sequences(frame, packing.tokenizer_path(), 32).collect()]
    assert max(map(len, sequences)) <= 32
    assert sorted(x for s in sequences for x in s) == sorted(x for i in range(12) for x in encode("some words " * i))
