"""Search results against scores of all documents for all queries."""

import math
import re
from collections import Counter

import pytest

from casaml.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked(documents, queries):
    held = [(i, Counter(terms(t))) for i, t in documents if terms(t)]
    n_documents, n_terms = len(held), sum(sum(c.values()) for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    out = []
    for item, text in set(queries):
        scores = []
        for doc_id, counts in held:
            m = 75 + 25 * sum(counts.values()) * n_documents // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms(text))
            scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:20], 1) if score < 0]
    return sorted(out)


def results(spark, documents, queries):
    docs = spark.createDataFrame([(t, i, 1) for i, t in documents], "text string, doc_id long, item int").repartition(3)
    asked = spark.createDataFrame([(i, t, 2) for i, t in queries], "item_id long, text string, doc_id int")
    return sorted(tuple(r) for r in lexical_search.search(lexical_search.build_index(docs), docs, asked).collect())


def test_benchmark_items(spark, small_dir):
    documents, queries = ([tuple(r) for r in spark.read.parquet(f"{small_dir}/{t}.parquet").select(c, "text").collect()] for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(tuple(r) for r in lexical_search.benchmark_search(spark, small_dir).collect()) == ranked(documents, queries)


@pytest.mark.parametrize("block", [1, 256])
def test_odd_texts(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "QUERY_ITEMS", block)
    documents = [(0, None), (1, ""), (2, "?!"), (3, "Éa b"), (4, "éa B,b-b 7"), (5, "word " * 5000), *((i, "same words here") for i in range(6, 50)), (50, "rare")]
    queries = [(1, "b É7 b"), (2, None), (3, " "), (4, "word same"), (5, "unknown"), (6, "rare rare"), (6, "rare rare"), (7, "éa")]
    assert results(spark, documents, queries) == ranked(documents, [q for q in queries if q[1]])
    assert results(spark, [], queries) == results(spark, documents, []) == []
