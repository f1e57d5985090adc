"""Scores of texts under a context-mixing language model.

The model predicts a text bit by bit. For each of the last one to five bytes as a context, it knows how often
the next bit was 0 and 1; each gives a prediction. A logistic mixer adds up their log-odds with weights that a
gate picks: the longest context that was seen before. A last map corrects the mixed probability by what came
true at that level. Weights and map are learned online: each task predicts its next slice of texts from what it
has read before, and their results are pooled.

Contexts are counted exactly over all training texts, however many there are. No task holds all counts: each
slice of texts sends its distinct strings of six bytes to groups by the three bytes before the last one. There,
all counts of contexts of three bytes and more meet, and each string is predicted once for all texts. Those of
shorter contexts are few in any corpus and known everywhere.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaml.llm import suffixes as sx
from casaml.llm.storage import stored
from casaml.llm.textbytes import binary_rows, eight_bytes, mix, ragged, slices, span_codes, utf8, word_spans

ORDERS = 5
SLICE_BYTES = 8_000_000
#: A task learns its first weights from this much text and then from slices that double in length.
FIRST_SLICE_BYTES = 500_000
#: While weights are learned, counts are in hashed tables with this many slots, as a power of two. They start afresh after so much text.
SLOT_BITS, LEARNER_BYTES = 20, 64_000_000
#: Contexts up to this length are counted in one table; longer ones in groups by their last bytes, one more than this.
SHARED_ORDERS = 2
#: Steps of the map from mixed to final log-odds.
LEVELS, REACH = 33, 8.0
#: Texts in a slice at most, so that a text's place in it fits beside the six bytes of a gram in 64 bits.
SLICE_TEXTS = 1 << 16
#: A task counts short contexts of about so many grams at a time.
PORTION = 8_000_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32


def _grams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each text and its end: the byte after the five before it. Also how many there are of each text."""
    data, offsets = utf8(batch.column("text"))
    # Texts lie apart by an end and a gap as long as a context. Masks mark their places in a tenth of the memory of indexes.
    ends = offsets[1:] + (ORDERS + 1) * np.arange(len(batch))
    inside = np.ones(len(data) + (ORDERS + 1) * len(batch), bool)
    for k in range(1, ORDERS + 1):
        inside[ends + k] = False
    spread = np.zeros(len(inside) + ORDERS + 8, np.uint8)
    starts = inside.copy()
    inside[ends] = False
    spread[ORDERS: ORDERS + len(inside)][inside] = _LOWER[data]
    grams = eight_bytes(spread)[: len(starts)][starts]
    grams &= np.uint64((1 << 48) - 1)
    return grams, np.diff(offsets) + 1


def _heads(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))


def _hashed(grams: np.ndarray, order: int) -> tuple[np.ndarray, np.uint64]:
    """The context before each gram's last byte, multiplied for hashing, and the factor."""
    context = (grams & np.uint64((1 << 40) - 1)) >> np.uint64(8 * (ORDERS - order))
    factor = np.uint64(0x9E3779B97F4A7C15 + 2 * order)
    return (context << np.uint64(8)) * factor, factor


def _slots(hashed: tuple[np.ndarray, np.uint64], node: np.ndarray) -> np.ndarray:
    """Where a context's counts for one of the next byte's bits are: hashed from its bytes and the bits before."""
    context, factor = hashed
    keys = node * factor
    keys += context
    keys ^= keys >> np.uint64(31)
    keys *= np.uint64(0xD6E8FEB86659FD93)
    keys >>= np.uint64(64 - SLOT_BITS)
    return keys.view(np.int64)


def _odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + np.float32(0.3)) / (zeros + np.float32(0.3)))


def _gate(inputs: np.ndarray) -> np.ndarray:
    """The longest context that says something."""
    return np.where(inputs.any(axis=1), ORDERS - np.argmax(inputs[:, ::-1] != 0, axis=1), 0)


def _level(odds: np.ndarray) -> np.ndarray:
    return np.rint((np.clip(odds, -REACH, REACH) + REACH) * ((LEVELS - 1) / (2 * REACH))).astype(np.int64)


def _logistic(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-odds))


class _Learner:
    """Learns the mixer and the final map from predicting each slice before counting its contexts."""

    def __init__(self) -> None:
        self.counts = np.zeros((ORDERS, 1 << SLOT_BITS, 2), np.float32)
        self.weights = np.full((ORDERS + 1, ORDERS), 0.3)
        self.curve = np.tile(np.eye(ORDERS) * 1.0, (ORDERS + 1, 1, 1))
        self.map = np.zeros((ORDERS + 1, LEVELS, 2))
        self.seen = 0

    def read(self, grams: np.ndarray) -> None:
        grams.sort()
        heads = _heads(grams)
        times = np.diff(heads, append=len(grams)).astype(np.float32)
        grams = grams[heads]
        slope, bend = np.zeros_like(self.weights), np.zeros_like(self.curve)
        symbol, hashed = grams >> np.uint64(40), [_hashed(grams, order + 1) for order in range(ORDERS)]
        for bit in range(8):
            value = ((symbol >> np.uint64(7 - bit)) & np.uint64(1)).view(np.int64)
            node = (symbol >> np.uint64(8 - bit)) | np.uint64(1 << bit)
            slots = [_slots(context, node) for context in hashed]
            if self.seen:
                inputs = np.stack([_odds(*self.counts[k].take(slots[k], axis=0).T) for k in range(ORDERS)], axis=1)
                gate = _gate(inputs)
                mixed = np.einsum("ij,ij->i", inputs, self.weights.astype(np.float32).take(gate, axis=0))
                chance = _logistic(mixed)
                self.map += np.bincount((gate * LEVELS + _level(mixed)) * 2 + value, times, self.map.size).reshape(self.map.shape)
                error, spread = times * (value.astype(np.float32) - chance), times * chance * (1 - chance)
                for g in range(1, ORDERS + 1):
                    own = np.flatnonzero(gate == g)
                    x = inputs.take(own, axis=0)
                    slope[g] += x.T @ error[own]
                    bend[g] += (x * spread[own, None]).T @ x
            for k in range(ORDERS):
                np.add.at(self.counts[k].reshape(-1), 2 * slots[k] + value, times)
        # One Newton step a slice, ever smaller as evidence adds up.
        self.curve += bend
        self.weights += np.stack([np.linalg.solve(c, s) for c, s in zip(self.curve, slope)])
        self.seen += int(times.sum())


def _growing(batches):
    """Slices of the texts for one task to learn from, each twice as long as the last up to SLICE_BYTES."""
    size = FIRST_SLICE_BYTES
    for batch in batches:
        while batch.num_rows:
            part = next(slices(iter([batch]), "text", size))
            yield part
            batch, size = batch.slice(part.num_rows), min(2 * size, SLICE_BYTES)


def _learned(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mixer weights and final map, from all training texts."""

    def learn(batches):
        learner = None

        def result():
            values = np.concatenate([[learner.seen], learner.weights.ravel() * learner.seen, learner.map.ravel()])
            return pa.RecordBatch.from_pydict({"values": pa.array([values.tolist()], pa.list_(pa.float64()))})

        for batch in _growing(batches):
            learner = learner or _Learner()
            learner.read(_grams(batch)[0])
            if learner.seen >= LEARNER_BYTES:
                yield result()
                learner = None
        if learner:
            yield result()

    sums = texts.select("text").mapInArrow(learn, "values array<double>").select(F.posexplode("values").alias("at", "value"))
    found = {r[0]: r[1] for r in sums.groupBy("at").agg(F.sum("value")).collect()}
    if not found:
        return np.zeros((ORDERS + 1, ORDERS)), np.zeros((ORDERS + 1, LEVELS))
    pooled = np.array([found[k] for k in sorted(found)])
    weights, levels = np.split(pooled[1:], [(ORDERS + 1) * ORDERS])
    zeros, ones = levels.reshape(ORDERS + 1, LEVELS, 2).transpose(2, 0, 1)
    middle = np.linspace(-REACH, REACH, LEVELS)
    prior = 20 * _logistic(middle)
    return weights.reshape(ORDERS + 1, ORDERS) / max(pooled[0], 1), np.log((ones + prior) / (zeros + 20 - prior))


def _followed(grams: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` bytes before each gram's last byte, and that byte in the lowest bits."""
    context = (grams & np.uint64((1 << 40) - 1)) >> np.uint64(8 * (ORDERS - order))
    return (context << np.uint64(8)) | (grams >> np.uint64(40))


def _counted(followed: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log-odds of each of the last byte's bits after the context and the bits before, and the row of each element in them."""
    own, back = np.unique(followed, return_inverse=True)
    times, odds = np.bincount(back, times, len(own)), np.empty((len(own), 8), np.float16)
    for bit in range(8):
        heads = _heads(own >> np.uint64(8 - bit))
        ones = np.add.reduceat(np.where((own >> np.uint64(7 - bit)) & np.uint64(1), times, 0), heads)
        odds[:, bit] = np.repeat(_odds(np.add.reduceat(times, heads) - ones, ones), np.diff(heads, append=len(own)))
    return odds, back


def _log10_chance(grams: np.ndarray, times: np.ndarray, model) -> np.ndarray:
    """The log10 probability of each gram's last byte after the others. All grams that share three bytes before the last must be given."""
    (known, shared), weights, levels = model
    tables = []
    for order in range(1, ORDERS + 1):
        if order <= SHARED_ORDERS:
            tables.append((shared[order - 1], np.searchsorted(known[order - 1], _followed(grams, order))))
        else:
            tables.append(_counted(_followed(grams, order), times))
    total = np.zeros(len(grams))
    for bit in range(8):
        inputs = np.stack([odds[:, bit].take(row) for odds, row in tables], axis=1).astype(np.float32)
        gate = _gate(inputs)
        mixed = np.einsum("ij,ij->i", inputs, weights.take(gate, axis=0))
        mixed = (mixed + levels[gate, _level(mixed)]) / 2
        total -= np.logaddexp(0, np.where((grams >> np.uint64(47 - bit)) & np.uint64(1), -mixed, mixed))
    return total / math.log(10)


def _groups(grams: np.ndarray, n_groups: int) -> np.ndarray:
    """The group in which a gram is counted, by the bytes just before its last one."""
    context = _followed(grams, SHARED_ORDERS + 1) >> np.uint64(8)
    return (mix(context, context) % np.uint64(n_groups)).astype(np.int64)


def _few(batches):
    """The same texts, at most SLICE_TEXTS in a batch."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_TEXTS):
            yield batch.slice(at, SLICE_TEXTS)


def _sent(texts: DataFrame, n_groups: int) -> DataFrame:
    """For each slice of texts: its distinct grams by group, with how often training texts have them, and in group -1 the texts."""

    def run(batches):
        task = TaskContext.get().partitionId()
        for i, batch in enumerate(slices(_few(batches), "text", SLICE_BYTES)):
            grams, sizes = _grams(batch)
            grams <<= np.uint64(1)
            grams |= np.repeat(~batch.column("held_out").to_numpy(zero_copy_only=False), sizes)
            grams.sort()
            known = grams.astype(np.uint8) & np.uint8(1)
            grams >>= np.uint64(1)
            heads = _heads(grams)
            grams, times = grams[heads], np.add.reduceat(known, heads, dtype=np.int32)
            group = _groups(grams, n_groups)
            order = np.argsort(group, kind="stable")
            heads = _heads(group[order])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.select(["doc_id", "tag", "text"]).schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(batch.select(["doc_id", "tag", "text"]))
            rows = [(-1, 0, sink.getvalue().to_pybytes(), None)]
            for own in np.split(order, heads[1:]):
                rows.append((int(group[own[0]]), len(own), pa.compress(np.diff(grams[own], prepend=np.uint64(0)), codec="zstd", asbytes=True), pa.compress(times[own], codec="zstd", asbytes=True)))
            grp, n, data, times = zip(*rows)
            yield pa.RecordBatch.from_pydict({"slice": pa.array([(task << 24) + i] * len(rows), pa.int64()), "grp": pa.array(grp, pa.int32()), "n": pa.array(n, pa.int32()), "data": pa.array(data, pa.binary()), "times": pa.array(times, pa.binary())})

    return texts.mapInArrow(run, "slice long, grp int, n int, data binary, times binary")


def _received(n: list[int], data: list[bytes], times: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct grams of several slices, how often training texts have them, and where each slice's grams are among them."""
    grams = np.concatenate([np.cumsum(np.frombuffer(pa.decompress(d, 8 * k, codec="zstd"), np.uint64), dtype=np.uint64) for k, d in zip(n, data)])
    found = np.concatenate([np.frombuffer(pa.decompress(t, 4 * k, codec="zstd"), np.int32) for k, t in zip(n, times)])
    grams, back = np.unique(grams, return_inverse=True)
    return grams, np.bincount(back, found, len(grams)), back


def _portions(batch: pa.RecordBatch):
    """The slices' grams in a batch, about PORTION at a time: a batch can hold those of any number of slices."""
    part = np.cumsum(batch.column("n").to_numpy()) // PORTION
    for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(part)) + 1):
        if len(rows):
            yield batch.slice(rows[0], len(rows))


def _shared_counts(sent: DataFrame) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each of the short contexts' lengths: the contexts with a byte after them, sorted, and the log-odds of its bits."""

    def run(batches):
        for batch in batches:
            for part in _portions(batch):
                grams, times, _ = _received(*(part.column(c).to_pylist() for c in ("n", "data", "times")))
                followed, back = np.unique(_followed(grams, SHARED_ORDERS), return_inverse=True)
                yield pa.RecordBatch.from_pydict({"followed": followed.astype(np.int64), "times": np.bincount(back, times, len(followed))})

    rows = sent.select("n", "data", "times").mapInArrow(run, "followed long, times double").groupBy("followed").agg(F.sum("times").alias("times")).toArrow()
    followed, times = rows["followed"].to_numpy().astype(np.uint64), rows["times"].to_numpy()
    known, odds = [], []
    for order in range(1, SHARED_ORDERS + 1):
        part = followed & np.uint64(255) | (followed >> np.uint64(8 * (SHARED_ORDERS - order + 1)) << np.uint64(8))
        known.append(np.unique(part))
        odds.append(_counted(part, times)[0] if len(part) else np.zeros((0, 8), np.float16))
    return known, odds


def _scored(texts: DataFrame, n_groups: int) -> DataFrame:
    """doc_id, tag and score of each text."""
    sent = stored(_sent(texts, n_groups), "byte-strings")
    strings = sent.where("grp >= 0")
    shared = texts.sparkSession.sparkContext.broadcast((_shared_counts(strings), *_learned(texts.where("not held_out"))))

    def predict(table: pa.Table) -> pa.Table:
        n = table["n"].to_pylist()
        grams, times, back = _received(n, table["data"].to_pylist(), table["times"].to_pylist())
        chances = _log10_chance(grams, times, shared.value).astype(np.float32)[back]
        return pa.table({"slice": table["slice"], "grp": table["grp"], "data": binary_rows(chances, np.array(n))})

    def add(table: pa.Table) -> pa.Table:
        rows = sorted(zip(table["grp"].to_pylist(), table["data"].to_pylist()))
        batch = pa.ipc.open_stream(rows[0][1]).read_next_batch()
        grams, sizes = _grams(batch)
        # Sorted with the place of their text, grams need no way back to where they were.
        grams <<= np.uint64(16)
        grams |= np.repeat(np.arange(len(batch), dtype=np.uint64), sizes)
        grams.sort()
        text = grams.astype(np.uint16)
        grams >>= np.uint64(16)
        heads = _heads(grams)
        chances = np.empty(len(heads), np.float32)
        chances[np.argsort(_groups(grams[heads], n_groups), kind="stable")] = np.frombuffer(b"".join(data for _, data in rows[1:]), np.float32)
        each = np.repeat(chances, np.diff(heads, append=len(grams)))
        del grams, heads
        scores = np.bincount(text, each, len(batch))
        return pa.table({"doc_id": batch.column("doc_id"), "tag": batch.column("tag"), "score": scores})

    predicted = strings.groupBy("grp").applyInArrow(predict, "slice long, grp int, data binary")
    return sent.where("grp < 0").select("slice", "grp", "data").union(predicted).groupBy("slice").applyInArrow(add, "doc_id long, tag int, score double")


def _word_sums(texts: DataFrame, n_groups: int) -> DataFrame:
    """Per slice of texts and group of words: the sum of log10(c + 0.5) and the number of known words of each text.

    A word's postings travel with it, so its count c comes to them where all its records meet. Rows with slice -1
    hold the number of training words and of distinct ones.
    """

    def send(batches):
        task = TaskContext.get().partitionId()
        for i, batch in enumerate(slices(batches, "text", SLICE_BYTES)):
            data, offsets = utf8(batch.column("text"))
            starts, ends, first = word_spans(data, offsets)
            codes = span_codes(_LOWER[data], starts, ends)
            doc = np.repeat(np.arange(len(batch), dtype=np.int32), np.diff(first))
            train = ~batch.column("held_out").to_numpy(zero_copy_only=False)
            order = np.argsort(codes)
            codes, doc = codes[order], doc[order]
            heads = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])[: len(codes)])
            sizes = np.diff(np.concatenate([heads, [len(codes)]]))
            known = np.add.reduceat(train[doc].astype(np.int64), heads) if len(heads) else heads
            group = (codes[heads] % np.uint64(n_groups)).astype(np.int64)
            rows = []
            for g in np.unique(group):
                own = np.flatnonzero(group == g)
                postings = doc[np.repeat(heads[own], sizes[own]) + ragged(sizes[own])]
                rows.append((int(g), (task << 24) + i, len(batch), codes[heads[own]].tobytes(), known[own].tobytes(), sizes[own].astype(np.int32).tobytes(), pa.compress(postings, codec="zstd", asbytes=True), None))
            about = pa.table({c: batch.column(c) for c in ("doc_id", "tag", "held_out")}).append_column("n_words", pa.array(np.diff(first)))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, about.schema) as writer:
                writer.write_table(about)
            rows.append((i % n_groups - n_groups, (task << 24) + i, len(batch), None, None, None, None, sink.getvalue().to_pybytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), pa.int64(), pa.int32(), *[pa.binary()] * 5])], names=["grp", "slice", "n_docs", "codes", "known", "sizes", "docs", "about"])

    def meet(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        if rows[0]["about"]:
            return pa.table({"slice": pa.array([r["slice"] for r in rows], pa.int64()), "sums": pa.array([None] * len(rows), pa.binary()), "about": pa.array([r["about"] for r in rows], pa.binary())})
        codes = np.concatenate([np.frombuffer(r["codes"], np.uint64) for r in rows])
        known = np.concatenate([np.frombuffer(r["known"], np.int64) for r in rows])
        words, back = np.unique(codes, return_inverse=True)
        counts = np.bincount(back, known, len(words))
        out, at = [(-1, np.array([known.sum(), np.count_nonzero(counts)], float).tobytes())], 0
        for r in rows:
            n = len(r["codes"]) // 8
            sizes = np.frombuffer(r["sizes"], np.int32)
            c = np.repeat(counts[back[at: at + n]], sizes)
            doc = np.frombuffer(pa.decompress(r["docs"], 4 * int(sizes.sum()), codec="zstd", asbytes=True), np.int32)
            out.append((r["slice"], np.concatenate([np.bincount(doc, np.log10(c + 0.5), r["n_docs"]), np.bincount(doc, c > 0, r["n_docs"])]).tobytes()))
            at += n
        return pa.table({"slice": pa.array([s for s, _ in out], pa.int64()), "sums": pa.array([x for _, x in out], pa.binary()), "about": pa.array([None] * len(out), pa.binary())})

    rows = "grp int, slice long, n_docs int, codes binary, known binary, sizes binary, docs binary, about binary"
    return texts.mapInArrow(send, rows).groupBy("grp").applyInArrow(meet, "slice long, sums binary, about binary")


def _unigrams(texts: DataFrame, n_groups: int) -> tuple[DataFrame, int, int]:
    """doc_id, tag, held_out, n_words, n_known and log_sum of each text; the number of training words and of distinct ones."""
    parts = stored(_word_sums(texts, n_groups), "word-sums")

    def gather(table: pa.Table) -> pa.Table:
        about = next(x for x in table["about"].to_pylist() if x)
        sums = sum(np.frombuffer(x, float) for x in table["sums"].to_pylist() if x)
        out = pa.ipc.open_stream(about).read_all()
        logs, known = np.split(sums, 2) if np.ndim(sums) else (np.zeros(len(out)), np.zeros(len(out)))
        return out.append_column("n_known", pa.array(known.astype(np.int64))).append_column("log_sum", pa.array(logs))

    totals = [np.frombuffer(r.sums, float) for r in parts.where("slice = -1").select("sums").toLocalIterator()]
    n, distinct = np.sum(totals, axis=0) if totals else (0, 0)
    return parts.where("slice >= 0").groupBy("slice").applyInArrow(gather, "doc_id long, tag int, held_out boolean, n_words long, n_known long, log_sum double"), int(n), int(distinct)


def score_texts(documents: DataFrame, held_out: str) -> DataFrame:
    """Score all documents after learning from those for which ``held_out``, an SQL condition on doc_id, is false.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score. Texts are scored
    with A-Z in lower case. Tokens are words and one end of text. base_score is the log10 probability of the tokens by
    their smoothed frequencies; score is the model's log10 probability of the text's bytes and its end. NULL counts as
    an empty text, which has only an end. Rows that share a doc_id are scored each for itself; one without a doc_id
    is held out. Other columns are ignored.
    """
    texts = sx.tagged(documents).withColumn("held_out", F.coalesce(F.expr(held_out), F.lit(True)))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_groups = max(1, math.ceil(size / 20_000_000))
    words, n_words, distinct = _unigrams(texts, n_groups)
    n_ends = texts.where("not held_out").count()
    total, distinct = n_words + n_ends, distinct + (n_ends > 0)
    scores = _scored(texts, n_groups)

    key = [F.coalesce("doc_id", F.lit(-1)).alias("_id"), "tag"]
    scored = scores.groupBy(*key).agg(F.first("score").alias("score"))
    base = F.col("log_sum") + math.log10(n_ends + 0.5) - F.col("n_tokens") * math.log10(total + 0.5 * (distinct + 1))
    out = words.withColumn("_id", key[0]).join(scored, ["_id", "tag"]).withColumn("n_tokens", F.col("n_words") + 1)
    return out.select("doc_id", "held_out", "n_tokens", (F.col("n_known") + int(n_ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def document_scores(spark, sf_dir: str) -> DataFrame:
    """Score the documents table; a fifth of the documents, by id, is held out from learning."""
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), "crc32(string(doc_id)) % 5 = 1")
