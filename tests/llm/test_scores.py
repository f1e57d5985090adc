"""Language-model and toxicity scores: base counts against their definition, models on held-out texts."""

import collections
import itertools
import math
import random
import re
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest

from casaml.llm import context_mixing
from casaml.llm.context_mixing import document_scores, score_texts
from casaml.llm.toxicity import Landmarks, document_toxicity, train_toxicity


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_scores(spark, mid_dir):
    rows = {r.doc_id: r.text for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", lower(t)) + [None] for i, t in rows.items()}
    counts = collections.Counter(w for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in t)
    total = sum(counts.values())
    got = {r.doc_id: r for r in document_scores(spark, mid_dir).collect()}
    assert got.keys() == rows.keys()
    for i, words in tokens.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (zlib.crc32(str(i).encode()) % 5 == 1, len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words))
    held_out = [r for r in got.values() if r.held_out]
    bits = -sum(r.score for r in held_out) / math.log10(2) / sum(len((rows[r.doc_id] or "").encode()) + 1 for r in held_out)
    assert 0 < bits < 2.6, bits


# The texts are random letters, made up for the test, so that nearly every context is a different one.
def test_unlike_contexts_are_told_apart(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices(string.ascii_lowercase + string.digits, k=2000)) for _ in range(300)]
    df = spark.createDataFrame([(3 * i + copy, t) for copy in range(3) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    scores = [r.score for r in score_texts(df, "doc_id % 3 = 2").collect() if r.held_out]
    assert -sum(scores) / math.log10(2) / (2001 * len(scores)) < 1.5


def test_odd_texts(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "A b\n"), (3, "A b\n"), (None, "x"), (4, "a b c " * 9000)], "doc_id long, text string")
    rows = score_texts(df, "doc_id = 2").collect()
    assert sorted(r.n_tokens for r in rows) == [1, 1, 2, 3, 3, 27001]
    assert all(r.score < 0 for r in rows)
    assert score_texts(df.limit(0), "doc_id = 2").collect() == []


def test_grams_of_many_slices_are_counted_in_portions():
    sizes = [3_000_000] * 50 + [20_000_000, 10]
    parts = list(context_mixing._portions(pa.RecordBatch.from_pydict({"n": pa.array(sizes, pa.int32())})))
    assert [n for part in parts for n in part["n"].to_pylist()] == sizes
    assert max(sum(part["n"].to_pylist()) for part in parts) <= 20_000_000 + context_mixing.PORTION
    assert list(context_mixing._portions(pa.RecordBatch.from_pydict({"n": pa.array([], pa.int32())}))) == []


def test_very_many_short_texts_in_a_batch(spark):
    df = spark.range(70_000).selectExpr("id doc_id", "if(id % 2 = 0, 'ab', 'xyz') text").coalesce(1)
    limit = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100000")
    try:
        scores = {r.doc_id: round(r.score, 6) for r in score_texts(df, "doc_id % 5 = 1").collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", limit)
    assert len(scores) == 70_000
    assert [len({scores[i] for i in range(first, 70_000, 2)}) for first in (0, 1)] == [1, 1]


def test_toxicity_on_held_out_texts(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_toxicity(spark, folder).join(labels, "doc_id").where("held_out").collect()
    right = sum(r.toxic and r.predicted for r in rows)
    assert right / sum(r.predicted for r in rows) > 0.8
    assert right / sum(r.toxic for r in rows) > 0.75


def trained(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    return train_toxicity(df.select("doc_id", "text"), df.select("doc_id", "label"))


# The insult and its misspellings are made up for the test.
def test_toxicity_of_misspelt_and_odd_texts(spark):
    clean = ["the garden is green", "we walk to the river", "a quiet evening", "bread and butter"]
    rows = [(i, f"{clean[i // 2 % 4]} you {'scoundrel' if i % 2 else 'reader'} {i}", i % 2) for i in range(80)]
    model = trained(spark, rows)
    tests = [(1, "oh scoundrel"), (2, "oh sco-undrel"), (3, "oh scounxdrel"), (4, "oh garden"), (5, ""), (6, None)]
    score = {r.doc_id: r.score for r in model.scored(spark.createDataFrame(tests, "doc_id long, text string")).collect()}
    assert min(score[1], score[2]) > 0.5 > max(score[4], score[5], score[6])
    assert score[3] > 0.5
    alike = trained(spark, [(1, "a", 1), (2, None, 0)])
    assert alike.scored(spark.createDataFrame([(1, "a")], "doc_id long, text string")).count() == 1


# The ten insults are those of the made-up texts of the tables; letters are put into them at random.
def test_insults_with_letters_put_in_are_toxic(spark, data_root):
    rng, folder = random.Random(2), f"{data_root}/sf0.1"
    insults = ["trash", "pathetic", "idiot", "worthless", "disgusting", "stupid", "clown", "scum", "loser", "moron"]
    tests = [("", 0, "the garden and the reader")]
    for word in insults:
        for n in (0, *[1] * 5, *[2] * 5):
            letters = list(word)
            for _ in range(n):
                letters.insert(rng.randrange(1, len(letters)), rng.choice(string.ascii_lowercase))
            tests.append((word, n, f"the garden {''.join(letters)} and the reader"))
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = train_toxicity(documents, labels.selectExpr("doc_id", "toxic AS label"))
    rows = model.scored(spark.createDataFrame(tests, "word string, n int, text string")).collect()
    known = {r.word for r in rows if r.n == 0 and r.score >= 0.3}
    # Some insults don't suffice alone; those that do must also tell with letters put in.
    assert "" not in known and len(known) >= 7
    for n, least in ((1, 0.95), (2, 0.8)):
        found = [r.score >= 0.3 for r in rows if r.n == n and r.word in known]
        assert sum(found) >= least * len(found), (n, sum(found), len(found))


def test_kernel_against_its_definition():
    words, landmarks = ["abcde", "axbxcxd", "edcba", "xabcdabcdx", "abcd"], ["abcde", "bcda"]

    def sequences(word):
        found = collections.Counter()
        for places in itertools.combinations(range(len(word)), 4):
            if places[-1] - places[0] < 7:
                sequence = "".join(word[p] for p in places)
                found[sequence] = max(found[sequence], 0.8 ** (places[-1] - places[0] - 3))
        return found

    ends = [sum(map(len, words[: i + 1])) for i in range(len(words))]
    starts = [e - len(w) for e, w in zip(ends, words)]
    got = Landmarks(landmarks).kernels(np.frombuffer("".join(words).encode(), np.uint8), np.array(starts), np.array(ends))
    for word, row in zip(words, got):
        for landmark, value in zip(landmarks, row):
            own, other = sequences(word), sequences(landmark)
            kernel = sum(own[s] * other[s] for s in other) / sum(v * v for v in other.values())
            assert value == pytest.approx(0 if kernel < 0.4 else min(kernel / 0.6, 1), rel=1e-5)
