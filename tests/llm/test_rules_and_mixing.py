"""Quality measures against plain Python; the mixing schedule against its promise."""

import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from casaml.llm import quality_rules
from casaml.llm.source_mixing import cycle_schedule, mix_sources, mixed_positions, slot_shares

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if times[w] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_measures(spark, small_dir):
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a b c a b c", "a a a a a", "é # ü\n\né # ü\né # ü ", "x y z \x0b w"]
    texts += [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality_rules.measures(rows).collect()}
    assert got == {i: measured(t) for i, t in enumerate(texts)}


def test_rules_agree_with_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    verdicts = quality_rules.quality_verdicts(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = verdicts.where("not base_failed").join(labels, "doc_id").collect()
    assert sum(r.kept == bool(r.quality) for r in rows) / len(rows) > 0.97
    kept = quality_rules.keep_good_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in verdicts.where("kept").collect()}
    assert quality_rules.keep_good_documents(kept.limit(0)).collect() == []


@pytest.mark.parametrize("weights", [{"a": 1}, {"a": 0.5, "b": 0.3, "c": 0.2}, {"a": 1, "b": 1, "c": 1}, {f"s{i}": 1 + i % 3 for i in range(2000)}])
def test_schedule_keeps_within_one_document(weights):
    shares = slot_shares(weights)
    slots, cycle = cycle_schedule(shares), sum(shares.values())
    assert sorted(s for own in slots.values() for s in own) == list(range(cycle))
    total = sum(Fraction(str(w)) for w in weights.values())
    for source, own in slots.items():
        weight = Fraction(str(weights[source])) / total
        for turn in (0, 1, 1000):  # cycles follow each other without a drift
            for k, slot in enumerate(own):
                at, done = turn * cycle + slot, turn * len(own) + k
                assert abs(done - at * weight) < 1 and abs(done + 1 - (at + 1) * weight) < 1


def test_positions_follow_the_weights(spark):
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    df = spark.range(3000).selectExpr("id AS doc_id", "element_at(array('a', 'b', 'c'), cast(id % 3 AS int) + 1) AS source")
    placed = sorted((r.position, r.source) for r in mixed_positions(df, weights).collect())
    seen = Counter()
    for n, (position, source) in enumerate(placed[:2000], 1):
        seen[source] += 1
        assert position == n - 1 and all(abs(seen[s] - n * w) < 1 for s, w in weights.items())


def test_mixed_documents(spark, monkeypatch):
    monkeypatch.setattr("casaml.llm.source_mixing.PART_ROWS", 50)
    rows = [(i, "big" if i % 3 else f"s{i % 4}", f"t{i}", 1) for i in range(3000)] + [(1, "big", "t1", 1), (None, None, None, 1)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, position int").repartition(5)
    placed = mixed_positions(df).collect()
    assert len({r.position for r in placed}) == len(placed) == len(rows)
    ranks = defaultdict(list)
    for r in placed:
        ranks[r.source].append(r.source_rank)
    assert all(sorted(x) == list(range(len(x))) for x in ranks.values())
    order = sorted(placed, key=lambda r: r.position)
    own = mix_sources(df.withColumnRenamed("position", "source_rank").withColumn("position", F.col("doc_id")))
    assert own.columns == ["doc_id", "source", "text", "source_rank", "position"]
    assert [(r.doc_id, r.position, r.source_rank) for r in own.collect()] == [(r.doc_id, r.doc_id, 1) for r in order]
    assert mixed_positions(df.limit(0)).collect() == []
    with pytest.raises(ValueError):
        mixed_positions(df, {"big": 1.0})
