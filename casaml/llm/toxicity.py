"""Toxic texts, by a support vector machine over a subsequence string kernel.

The kernel of two words adds up, over all sequences of four letters, how strongly both words hold them in
order; letters in between weaken a sequence but don't remove it. Of a repeated sequence, the strongest counts. It is measured against the landmark word's kernel with
itself, so letters put into an insult take little from it. Other characters inside a word are skipped. The kernel of
a text and a landmark is that of the text's closest word. Nyström's method maps texts to vectors by their kernels
with landmarks, the words that most set toxic sentences apart, and a linear machine is trained on those.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaml.llm.storage import stored
from casaml.llm.textbytes import slices, span_codes, utf8, word_spans

SLICE_BYTES = 8_000_000
#: Labelled documents that training uses at most, picked by a hash of their id.
TRAINING_ROWS = 20_000
LANDMARKS = 128
#: Words that a task remembers, so that each is compared with the landmarks once, and words compared at a time.
REMEMBERED, CHUNK = 3_000_000, 1_000
#: How much each letter in between weakens a sequence, and the longest span of one.
DECAY, SPAN = 0.8, 7
#: Kernels below the first count as 0 and from the second on as 1. Of ordinary words, 1 in 10,000 reaches 0.37; insults
#: with one letter put in reach 0.65, those with two 0.46 or more in 19 of 20 cases.
LEAST_KERNEL, FULL_KERNEL = 0.4, 0.6
#: A landmark is found in so many toxic texts at least and has so many letters at most.
LANDMARK_TEXTS, LANDMARK_LETTERS = 3, 40
MIN_TOXIC_SCORE = 0.3
_LETTER = np.zeros(256, np.uint8)
_LETTER[0x80:] = np.arange(0x80, 0x100)
_LETTER[ord("a"): ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTER[ord("A"): ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
#: The places of each sequence's letters after the first one, from the longest span to the shortest.
_SEQUENCES = sorted(combinations(range(1, SPAN), 3), key=lambda places: -places[-1])
#: Bits of the code of a sequence.
_CODE_BITS = 22


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Letters of all texts; start, end and fingerprint of each distinct word in them; each word's text row and distinct word."""
    data, offsets = utf8(batch.column("text"))
    starts, ends, first = word_spans(data, offsets)
    letters = _LETTER[data]
    kept = np.concatenate([[0], np.cumsum(letters > 0)])
    letters, starts, ends = letters[letters > 0], kept[starts], kept[ends]
    doc = np.repeat(np.arange(len(batch)), np.diff(first))
    real = ends - starts >= 4
    starts, ends, doc = starts[real], ends[real], doc[real]
    codes, one, which = np.unique(span_codes(letters, starts, ends), return_index=True, return_inverse=True)
    return letters, starts[one], ends[one], codes, doc, which


def _sequences(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """All sequences of the words: word, code and weight, a part at a time, weaker ones first."""
    length = ends - starts
    word = np.repeat(np.arange(len(starts)), length)
    at = np.repeat(starts - np.cumsum(length) + length, length) + np.arange(len(word))
    left, padded = ends[word] - at, np.concatenate([letters, np.zeros(SPAN, np.uint8)]).astype(np.uint32)
    for places in _SEQUENCES:
        fits = left > places[-1]
        own = at[fits]
        codes = padded[own]
        for place in places:
            codes = (codes << np.uint32(8)) | padded[own + place]
        yield word[fits], (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - _CODE_BITS), DECAY ** (places[-1] - 3)


@dataclass
class Landmarks:
    """Landmark words, compiled: for each sequence that they hold, its weight in every one of them."""

    words: list[str]

    def __post_init__(self) -> None:
        texts = [w.encode() for w in self.words]
        ends = np.cumsum([len(t) for t in texts])
        parts = list(_sequences(np.frombuffer(b"".join(texts), np.uint8), ends - [len(t) for t in texts], ends))
        codes = np.unique(np.concatenate([c for _, c, _ in parts]))
        self.row = np.zeros(1 << _CODE_BITS, np.int32)
        self.row[codes] = np.arange(1, len(codes) + 1)
        self.weights = np.zeros((len(codes) + 1, len(texts)), np.float32)
        for word, code, weight in parts:
            self.weights[self.row[code], word] = weight
        self.weights /= np.maximum((self.weights ** 2).sum(axis=0), 1e-9)

    def kernels(self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The kernels of words with all landmarks, from 0 to 1."""
        # No kernel is above this bound, so most words need no closer look.
        top, bound = self.weights.max(axis=1), np.zeros(len(starts))
        for word, code, weight in _sequences(letters, starts, ends):
            bound += np.bincount(word, top[self.row[code]] * weight, len(starts))
        close = np.flatnonzero(bound >= LEAST_KERNEL)
        out = np.zeros((len(starts), len(self.words)), np.float32)
        for at in range(0, len(close), CHUNK):
            part = close[at: at + CHUNK]
            held = np.zeros((len(part), len(self.weights)), np.float32)
            for word, code, weight in _sequences(letters, starts[part], ends[part]):
                held[word, self.row[code]] = weight
            out[part] = held @ self.weights
        return np.where(out < LEAST_KERNEL, 0, np.minimum(out / FULL_KERNEL, 1)).astype(np.float32)


class _Memory:
    """Kernels of the words that a Python worker has met. They stay for its next tasks with the same landmarks."""

    last: "_Memory | None" = None

    @classmethod
    def of(cls, landmarks: Landmarks) -> "_Memory":
        if cls.last is None or cls.last.landmarks.words != landmarks.words:
            cls.last = cls(landmarks)
        return cls.last

    def __init__(self, landmarks: Landmarks) -> None:
        self.landmarks = landmarks
        self.codes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.found = np.zeros((1, len(landmarks.words)), np.float32)  # place 0 is for words like no landmark

    def look_up(self, letters, starts, ends, codes) -> np.ndarray:
        """The place in ``found`` of each of the words, whose codes are sorted."""
        if len(self.codes) > REMEMBERED:
            self.__init__(self.landmarks)
        at = np.minimum(np.searchsorted(self.codes, codes), max(len(self.codes) - 1, 0))
        new = np.flatnonzero(self.codes[at] != codes) if len(self.codes) else np.arange(len(codes))
        kernels = self.landmarks.kernels(letters, starts[new], ends[new])
        some = kernels.any(axis=1)
        places = np.where(some, len(self.found) - 1 + np.cumsum(some), 0)
        self.found = np.concatenate([self.found, kernels[some]])
        slots = np.searchsorted(self.codes, codes[new])
        self.codes, self.places = np.insert(self.codes, slots, codes[new]), np.insert(self.places, slots, places)
        return self.places[np.searchsorted(self.codes, codes)]


def _mapped(texts: DataFrame, landmarks: Landmarks, weights: np.ndarray) -> DataFrame:
    """The rows with ``vector``: the kernels of the text and each landmark, times a matrix of weights."""
    shared = texts.sparkSession.sparkContext.broadcast((landmarks, weights))
    columns = [c for c in texts.columns if c != "text"]

    def run(batches):
        landmarks, weights = shared.value
        memory = _Memory.of(landmarks)
        for batch in slices(batches, "text", SLICE_BYTES):
            letters, starts, ends, codes, doc, which = _words(batch)
            places = memory.look_up(letters, starts, ends, codes)[which]
            hit = np.flatnonzero(places)
            out = np.zeros((len(batch), len(landmarks.words)), np.float32)
            np.maximum.at(out, doc[hit], memory.found[places[hit]])
            out = out.astype(float) @ weights
            flat = pa.ListArray.from_arrays(np.arange(0, out.size + 1, out.shape[1], dtype=np.int32), out.ravel())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), flat], names=[*columns, "vector"])

    kinds = dict(texts.dtypes)
    return texts.mapInArrow(run, ", ".join(f"{c} {kinds[c]}" for c in columns) + ", vector array<double>")


def _telling_words(labelled: DataFrame) -> list[str]:
    """The words that toxic texts have most beyond what the others would lead one to expect."""

    def run(batches):
        for batch in slices(batches, "text", SLICE_BYTES):
            letters, starts, ends, _, doc, which = _words(batch)
            pairs = np.unique(doc * max(len(starts), 1) + which)
            doc, which = pairs // max(len(starts), 1), pairs % max(len(starts), 1)
            words = np.array([letters[a:b].tobytes().decode(errors="replace") for a, b in zip(starts, ends)], object)
            yield pa.RecordBatch.from_pydict({"word": pa.array(words[which], pa.string()), "label": batch.column("label").take(pa.array(doc))})

    counts = {r[0]: r[1] for r in labelled.groupBy("label").count().collect()}
    ratio = counts.get(1, 0) / max(counts.get(0, 0), 1)
    found = labelled.select("text", "label").mapInArrow(run, "word string, label int").where(F.length("word") <= LANDMARK_LETTERS)
    found = found.groupBy("word").agg(F.count_if(F.col("label") == 1).alias("a"), F.count_if(F.col("label") == 0).alias("b"))
    expected = (F.col("b") + 0.5) * ratio
    found = found.where(F.col("a") >= LANDMARK_TEXTS).withColumn("gain", (F.col("a") - expected) / F.sqrt(expected + 1)).where("gain > 1.5")
    first = found.orderBy(F.desc("gain"), "word").limit(LANDMARKS).collect()
    return [r.word for r in first]


@dataclass
class ToxicityModel:
    """Landmarks, a weight for each and an offset; their sum goes through a logistic curve."""

    landmarks: Landmarks
    weights: np.ndarray
    offset: float

    def scored(self, texts: DataFrame) -> DataFrame:
        """The rows, their text replaced by ``score``."""
        margin = F.col("vector")[0] + self.offset
        return _mapped(texts, self.landmarks, self.weights[:, None]).withColumn("score", 1 / (1 + F.exp(-margin))).drop("vector")


def train_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the texts of labelled documents: rows of doc_id and text, and of doc_id and label (0 or 1).

    Of more than TRAINING_ROWS labels, that many are used, picked by a hash of doc_id. They are picked without texts,
    so only the texts that are used move. Rows with another label or without a text don't count; repeated ones count as
    often as they come. Without any row, or if nothing tells the labels apart, every text gets the same score.
    """
    used = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(TRAINING_ROWS)
    rows = stored(documents.where("text is not null").select("doc_id", "text").join(F.broadcast(used), "doc_id"), "labelled-texts")
    words = _telling_words(rows)
    share = rows.agg(F.avg("label")).first()[0] or 0.0
    if not words:  # nothing tells the labels apart
        share = min(max(share, 1e-3), 1 - 1e-3)
        return ToxicityModel(Landmarks(["none"]), np.zeros(1), float(np.log(share / (1 - share))))
    return _trained(rows, Landmarks(words))


def _trained(rows: DataFrame, landmarks: Landmarks) -> ToxicityModel:
    """The machine on the kernels with some landmarks."""
    # Nyström: vectors whose products approximate the kernel of two texts.
    texts = [w.encode() for w in landmarks.words]
    ends = np.cumsum([len(t) for t in texts])
    among = landmarks.kernels(np.frombuffer(b"".join(texts), np.uint8), ends - [len(t) for t in texts], ends)
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    root = (vectors / np.sqrt(np.maximum(values, 0.05))) @ vectors.T

    mapped = stored(_mapped(rows.select("label", "text"), landmarks, root), "text-vectors").select(F.col("label").cast("double").alias("label"), array_to_vector("vector").alias("features"))
    machine = LinearSVC(regParam=1e-4, maxIter=100, standardization=False).fit(mapped)
    margins = machine.transform(mapped).select("label", array_to_vector(F.array(vector_to_array("rawPrediction")[1])).alias("features"))
    curve = LogisticRegression(regParam=1e-4).fit(margins)
    slope = float(curve.coefficients[0])
    return ToxicityModel(landmarks, slope * (root @ machine.coefficients.toArray()), slope * machine.intercept + curve.intercept)


def document_toxicity(spark, sf_dir: str) -> DataFrame:
    """Score every document after training on labelled ones, of which a quarter, by id, is held out.

    NULL and empty texts get the score of a text without any telling word.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").withColumn("held_out", held_out)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    model = train_toxicity(documents, labels.where(~held_out))
    return model.scored(documents).withColumn("predicted", (F.col("score") >= MIN_TOXIC_SCORE).cast("int"))
