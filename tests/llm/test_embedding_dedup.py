"""Near-duplicate vectors against all pairs of a small table."""

import math

import numpy as np

from casaml.llm import embedding_dedup
from casaml.llm.components import components


def brute(rows, min_cosine=0.93):
    """Links of all pairs, and the smallest id that they lead to."""
    good = [(i, np.array(v, float), c) for i, v, c in rows if i is not None and c is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    root = {i: i for i, *_ in rows}
    links = {i: 0 for i, *_ in rows}
    near = [(a, b) for a, v, c in good for b, w, d in good if a < b and c == d and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= min_cosine]
    for a, b in near:
        links[a] += 1
        links[b] += 1
    for _ in rows:
        for a, b in near:
            root[a] = root[b] = min(root[a], root[b])
    return sorted((i, links[i], root[i], i == root[i] or i is None) for i in links)


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 7)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 16))
    rows = [(i, (centres[i % 12] + 0.15 * rng.standard_normal(16)).astype("float32").tolist(), i % 3) for i in range(200)]
    rows += [(300 + i, rows[0][1], 0) for i in range(30)] + [(400, [2 * x for x in rows[0][1]], 0)]
    rows += [(500, None, 1), (501, [0.0] * 16, 1), (502, [math.nan] + [1.0] * 15, 1), (503, [None] + [1.0] * 15, 1), (504, rows[0][1], None), (505, [], 0), (506, [1.0, 2.0], 0), (507, [1.0, 2.0], 0)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, keys int").repartition(4)
    assert sorted(map(tuple, embedding_dedup.near_duplicate_vectors(df).collect())) == brute(rows)


def test_table(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert sorted(map(tuple, embedding_dedup.embedding_classes(spark, small_dir).collect())) == brute(rows)


def test_empty_table(spark):
    assert embedding_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    got = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)}
