"""Passage removal against a direct reading of its definition."""

import hashlib
import random
import re

import pytest

from casaml.llm.passage_dedup import cut_passages, remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(rows, window):
    seen = {}
    words = [(i, WORD.findall(t or "")) for i, t in rows]
    for i, w in words:
        for k in range(len(w) - window + 1):
            key = tuple(w[k:k + window])
            if i is not None:
                seen[key] = min(i, seen.get(key, i))
    out = []
    for i, w in words:
        gone = set()
        for k in range(len(w) - window + 1):
            if i is not None and seen[tuple(w[k:k + window])] < i:
                gone.update(range(k, k + window))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("window", [3, 13])
def test_matches_definition(spark, window):
    rng = random.Random(window)
    vocabulary = ["a", "bé", "ccccccccccc", "d.", "ee", " x", "Zz"]
    passages = [" ".join(rng.choices(vocabulary, k=20)) for _ in range(4)]
    rows = []
    for i in range(120):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randrange(0, 40))) for _ in range(3)]
        parts.insert(1, rng.choice(passages))
        rows.append((1000 - 7 * i, rng.choice([" ", "\n", "\t \r"]).join(parts)))
    rows += [(5, None), (6, ""), (7, "  \n "), (8, rows[3][1]), (8, rows[3][1]), (8, passages[0] + " a"), (None, passages[0]), (9, "word " * 3000)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, tag string, found int").repartition(5)
    got = sorted(map(tuple, cut_passages(docs, window).collect()), key=repr)
    want = brute(rows, window)
    assert got == want
    whole = {(r.doc_id, r.text, r.tag, r.found) for r in remove_repeated_passages(docs, window).collect()}
    texts = {(i, t) for i, n, gone, t in want if gone and gone < n} | {(i, t) for i, t in rows if (i, len(WORD.findall(t or '')), 0) in {w[:3] for w in want}}
    assert whole == {(i, t, 'x', 1) for i, t in texts}


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_digest_of_table(spark, small_dir):
    from casaml.llm.passage_dedup import passage_dedup_digest

    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    want = sorted((i, n, gone, hashlib.sha256(t.encode()).hexdigest()) for i, n, gone, t in brute(rows, 13))
    assert sorted(map(tuple, passage_dedup_digest(spark, small_dir).collect())) == want
