"""Near-duplicate embeddings, by p-stable hashing for Euclidean distance.

Vectors are scaled to length one, where a cosine fixes a distance. In each of several tables, a vector's
bucket is given by random projections, shifted and cut into steps of equal width. Near vectors share a
bucket in at least one table; within a bucket, cosines are computed exactly. The number of projections
grows with the logarithm of the number of vectors, which keeps buckets of unlike vectors small, and the
number of tables follows from the share of pairs at the threshold that may be missed.

Equal vectors are compared once and counted with their number. A large bucket is cut into blocks, and each
pair of blocks is compared by a task of its own; only counts and one link per vector leave the task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaml.llm.components import components
from casaml.llm.storage import stored
from casaml.llm.textbytes import mix

MIN_COSINE = 0.93
#: Step width of the projections, and the share of pairs at the threshold that no table may bring together.
STEP, MISSED = 2.0, 0.01
#: Vectors in a block of a large bucket.
BLOCK = 1_000
SEED = 20_240_501


def _same_step(distance: float) -> float:
    """The chance that one projection puts two vectors at this distance into the same step."""
    t = STEP / distance
    return math.erf(t / math.sqrt(2)) - math.sqrt(2 / math.pi) / t * (1 - math.exp(-t * t / 2))


def table_plan(n_vectors: int, min_cosine: float) -> tuple[int, int]:
    """Projections per table, and tables."""
    near, far = _same_step(math.sqrt(max(2 - 2 * min_cosine, 1e-6))), _same_step(math.sqrt(2))
    projections = max(2, math.ceil(math.log(max(n_vectors, 2) / 20) / -math.log(far)))
    return projections, math.ceil(math.log(MISSED) / math.log(1 - near ** projections))


def _unit(values: np.ndarray) -> np.ndarray:
    """Rows at length one, in double precision; scaled first, so that squares neither overflow nor vanish."""
    values = values.astype(float)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _bucketed(vectors: DataFrame, projections: int, tables: int) -> DataFrame:
    """The vectors with their bucket in each table."""

    def run(batches):
        planes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                if size not in planes:
                    rng = np.random.default_rng([SEED, size])
                    planes[size] = rng.standard_normal((size, tables * projections)), rng.uniform(0, STEP, tables * projections)
                normal, shift = planes[size]
                steps = np.floor((_unit(_matrix(own.column("vector"))) @ normal + shift) / STEP).astype(np.int64)
                steps = steps.astype(np.uint64).reshape(len(own), tables, projections)
                keys = np.broadcast_to(np.arange(tables, dtype=np.uint64) + np.uint64(size << 20), (len(own), tables))
                for k in range(projections):
                    keys = mix(keys, steps[:, :, k])
                keys = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, tables, dtype=np.int32), keys.astype(np.int64).ravel())
                yield pa.RecordBatch.from_arrays([*own.columns, keys], names=[*own.schema.names, "keys"])

    kinds = dict(vectors.dtypes)
    return vectors.mapInArrow(run, ", ".join(f"{c} {kinds[c]}" for c in vectors.columns) + ", keys array<long>")


def _links(batch: pa.RecordBatch, units: np.ndarray, keys: np.ndarray, min_cosine: float) -> pa.RecordBatch | None:
    """The links between two blocks of a bucket, or within one (side 2), as counts and one link per vector.

    A pair counts in the first table that brings it together.
    """
    side, table = batch.column("side").to_numpy(), batch.column("tab")[0].as_py()
    ids, copies = batch.column("id").to_numpy(), batch.column("copies").to_numpy()
    a, b = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
    near = units[a] @ units[b].T >= min_cosine
    near &= ids[a][:, None] < ids[b][None, :] if side[0] == 2 else ids[a][:, None] != ids[b][None, :]
    i, j = np.nonzero(near)
    i, j = a[i], b[j]
    for earlier in range(table):
        if not len(i):
            return None
        new = keys[i, earlier] != keys[j, earlier]
        i, j = i[new], j[new]
    if not len(i):
        return None
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    root, before = ids.copy(), np.zeros(0)
    while not np.array_equal(root, before):
        before = root.copy()
        np.minimum.at(root, i, before[j])
        np.minimum.at(root, j, before[i])
    hit = np.flatnonzero(links)
    return pa.RecordBatch.from_pydict({"id": ids[hit], "links": links[hit].astype(np.int64), "root": root[hit]})


def _compared(batches, min_cosine: float):
    """Links within the groups of a partition that is sorted by group; a group may go on in the next batch."""
    rest = None
    names = ["label", "tab", "key", "i", "j"]

    def done(batch):
        changes = np.zeros(len(batch) - 1, bool)
        for name in names:
            changes |= np.diff(batch.column(name).to_numpy()) != 0
        return np.concatenate([[0], np.flatnonzero(changes) + 1, [len(batch)]])

    def links(batch, cuts):
        if len(cuts) > 1:
            sizes = batch.column("vector").value_lengths().to_numpy()
            keys = _matrix(batch.column("keys"))
            alike = (sizes == sizes[0]).all()
            units = _unit(_matrix(batch.column("vector"))) if alike else None
            for a, b in zip(cuts[:-1], cuts[1:]):
                if b - a > 1:
                    own = batch.slice(a, b - a)
                    found = _links(own, units[a:b] if alike else _unit(_matrix(own.column("vector"))), keys[a:b], min_cosine)
                    if found is not None:
                        yield found

    for batch in batches:
        if not len(batch):
            continue
        if rest is not None:
            batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        cuts = done(batch)
        yield from links(batch, cuts[:-1])
        rest = batch.slice(cuts[-2])
    if rest is not None:
        yield from links(rest, done(rest))


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of vec_id, embedding and label.

    Two vectors are linked if their labels are equal and not NULL and their cosine, in double precision, is at
    least ``min_cosine``. n_links counts the other vectors that a vector is linked to, component_id is the smallest
    vec_id that links lead to, its own included, and kept is true for that one. Vectors that are NULL, empty or
    zero or hold NULL or non-finite components have no link, nor do vectors of different lengths or without a
    vec_id. Rows that share a vec_id count as one vector. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), F.hash("label").alias("label"), F.col("label").isNotNull().alias("_labelled"))
    usable = "_labelled and vec_id is not null and exists(vector, x -> x <> 0) and forall(vector, x -> x is not null and abs(x) < double('infinity'))"
    rows = rows.withColumn("_usable", F.coalesce(F.expr(usable), F.lit(False)))
    # Equal vectors are compared as one, under the smallest id.
    distinct = stored(rows.where("_usable").select("vec_id", "label", "vector").distinct().groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    projections, tables = table_plan(distinct.count(), min_cosine)
    hashed = stored(_bucketed(distinct, projections, tables), "bucketed-vectors")

    places = hashed.select("id", "label", F.posexplode("keys").alias("tab", "key"))
    sizes = places.groupBy("label", "tab", "key").count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int"))
    members = places.join(sizes, ["label", "tab", "key"]).withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    pairs = members.select("id", "label", "tab", "key", "own", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
    sides = pairs.select("id", "label", "tab", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                         F.expr("case when own = other then 2 when own < other then 0 else 1 end").alias("side"))
    compared = sides.join(hashed, ["id", "label"]).repartition("label", "tab", "key", "i", "j").sortWithinPartitions("label", "tab", "key", "i", "j")
    links = stored(compared.mapInArrow(lambda b: _compared(b, min_cosine), "id long, links long, root long"), "vector-links")

    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    roots = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = distinct.join(counts, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left")
    known = known.select("label", "vector", F.lit(True).alias("_usable"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    out = rows.join(known, ["label", "vector", "_usable"], "left")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn("kept", F.coalesce(F.expr("vec_id = component_id"), F.lit(True)))


def embedding_classes(spark, sf_dir: str) -> DataFrame:
    """Link the near-duplicates of the embeddings table and keep one vector of each class."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
