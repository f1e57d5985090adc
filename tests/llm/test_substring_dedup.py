"""Removal of repeated byte strings against a direct reading of its definition."""

import hashlib
import random

import pytest

from casaml.llm.substring_dedup import remove_repeated_strings, substring_dedup_digest


def brute(rows, window):
    seen = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for k in range(len(t) - window + 1):
            if i is not None:
                seen[t[k:k + window]] = min((i, k), seen.get(t[k:k + window], (i, k)))
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - window + 1):
            if i is not None and seen[t[k:k + window]] < (i, k):
                gone[k:k + window] = b"\1" * window
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("window", [16, 100])
def test_matches_definition(spark, window):
    rng = random.Random(window)
    letters = "abcé \n"
    passages = ["".join(rng.choices(letters, k=k)) for k in (window // 2, window, 2 * window, 5 * window)]
    rows = []
    for i in range(150):
        parts = ["".join(rng.choices(letters, k=rng.randrange(0, 60))) for _ in range(3)] + [rng.choice(passages), rng.choice(passages)[3:]]
        rng.shuffle(parts)
        rows.append((1000 - 5 * i, "".join(parts)))
    rows += [(4, None), (6, ""), (7, "a" * 700), (9, "ab" * 300), (8, rows[3][1]), (8, rows[3][1]), (None, passages[3]), (11, passages[3] * 3)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, tag string, found int").repartition(5)
    got = sorted(((*r[:4], bytes(r[4])) for r in remove_repeated_strings(docs, window).collect()), key=repr)
    assert got == brute(rows, window)


def test_empty_table(spark):
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_digest_of_table(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    want = [(*r[:4], hashlib.sha256(r[4]).hexdigest()) for r in brute(rows, 100)]
    assert sorted(map(tuple, substring_dedup_digest(spark, small_dir).collect()), key=repr) == sorted(want, key=repr)
