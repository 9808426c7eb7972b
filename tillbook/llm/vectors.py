"""Near-duplicate vectors by product quantisation, with an exact cosine at the end.

Unit vectors are filed in coarse lists, and what is left after subtracting the
list's centre is coded by subspace.  A query probes every list that can hold a
vector near enough: by the triangle inequality those whose centre lies within
the list's radius plus the wanted distance.  In a list, distances from the
query to the codes come from tables.  A code's own error is known, so a pair is
passed over only when it is certainly too far apart; all others get the exact
cosine in double precision.  No link is lost to the coding.

Equal vectors with equal labels are one node with a count.  Lists are cut into
blocks, tasks compare pairs of blocks, and of the links in a pair of blocks only
counts and a spanning set leave the task.

Vectors that are null, empty, zero or hold null or non-finite components, and
vectors without a label, link with nothing.  Repeated rows are separate vectors
that link with each other.  Vectors of different lengths never link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.links import components
from tillbook.llm.tables import read, stored

COSINE = 0.93
# Rows that the coarse centres and the codebooks are fitted on, at most.
SAMPLE = 8192
SUBSPACE = 4
CODES = 64
BLOCK = 512


def _kmeans(x: np.ndarray, k: int, steps: int = 6) -> np.ndarray:
    """Centres of the rows of ``x``; the same rows always give the same centres."""
    centres = x[np.random.default_rng(5).permutation(len(x))[:k]].copy()
    for _ in range(steps):
        near = nearest(x, centres)
        counts = np.bincount(near, minlength=len(centres))
        for j in range(x.shape[1]):
            sums = np.bincount(near, x[:, j], minlength=len(centres))
            centres[:, j] = np.where(counts > 0, sums / np.maximum(counts, 1), centres[:, j])
    return centres


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of the centre nearest to each row."""
    return ((centres ** 2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)


class Quantiser:
    """Coarse centres and one codebook per group of SUBSPACE dimensions."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.dim = sample.shape[1]
        self.centres = _kmeans(sample, min(lists, len(sample)))
        rest = self._padded(sample - self.centres[nearest(sample, self.centres)])
        self.books = np.stack([_kmeans(part, min(CODES, len(sample)), 4) for part in rest])

    def _padded(self, x: np.ndarray) -> np.ndarray:
        """``x`` by subspace: an array (subspace, row, SUBSPACE)."""
        x = np.pad(x, ((0, 0), (0, -self.dim % SUBSPACE)))
        return x.reshape(len(x), -1, SUBSPACE).transpose(1, 0, 2)

    def encode(self, x: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the rows of ``x`` and the distance of each row from what its codes stand for."""
        rest = self._padded(x - self.centres[lists])
        codes = np.stack([nearest(part, book) for part, book in zip(rest, self.books, strict=True)], axis=1)
        coded = np.stack([book[c] for book, c in zip(self.books, codes.T, strict=True)])
        return codes.astype(np.uint8), np.sqrt(((rest - coded) ** 2).sum(axis=(0, 2)))

    def distances(self, queries: np.ndarray, coarse: int, codes: np.ndarray) -> np.ndarray:
        """Distances from each query to each coded vector of one list, summed from tables."""
        rest = self._padded(queries - self.centres[coarse])
        out = np.zeros((len(queries), len(codes)))
        for part, book, c in zip(rest, self.books, codes.T, strict=True):
            table = ((part[:, None, :] - book[None]) ** 2).sum(axis=2)
            out += table[:, c]
        return np.sqrt(out)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors in double precision as bytes; null where a vector can't link."""
    for batch in batches:
        rows = []
        for vector in batch.column("embedding"):
            values = np.array([np.nan]) if not vector.is_valid or not len(vector.values) else \
                vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
            largest = np.abs(values).max()
            if not np.isfinite(largest) or largest == 0:
                rows.append(None)
            else:
                values = values / largest
                rows.append((values / np.sqrt(values @ values) + 0.0).tobytes())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, pa.binary())],
                                         [*batch.schema.names, "unit"])


def _file(models: dict[int, Quantiser]):
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("size").to_numpy()
            coarse, radius, error = np.zeros((3, len(size)))
            codes = np.empty(len(size), object)
            for dim, model in models.items():
                at = np.flatnonzero(size == dim)
                if len(at):
                    x = np.frombuffer(b"".join(batch.column("unit").take(pa.array(at)).to_pylist())).reshape(-1, dim)
                    lists = nearest(x, model.centres)
                    coarse[at], radius[at] = lists, np.sqrt(((x - model.centres[lists]) ** 2).sum(axis=1))
                    found, error[at] = model.encode(x, lists)
                    codes[at] = [c.tobytes() for c in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(coarse.astype(np.int64)), pa.array(radius), pa.array(error),
                 pa.array(codes, pa.binary())], [*batch.schema.names, "coarse", "radius", "error", "codes"])
    return file


def _probe(models: dict[int, Quantiser], radii: dict[tuple[int, int], float], reach: float):
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("size").to_numpy()
            lists: list[list[int]] = [[] for _ in size]
            for dim, model in models.items():
                held = [c for c in range(len(model.centres)) if (dim, c) in radii]
                widest = np.array([radii[dim, c] for c in held]) + reach
                for i in np.flatnonzero(size == dim):
                    x = np.frombuffer(batch.column("unit")[int(i)].as_py())
                    far = np.sqrt(((model.centres[held] - x) ** 2).sum(axis=1))
                    lists[i] = [held[c] for c in np.flatnonzero(far <= widest)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.list_(pa.int64()))],
                                             [*batch.schema.names, "probes"])
    return probe


def _spanning(a: np.ndarray, b: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Node pairs that connect what ``links`` (row of a, row of b) connects, no more than there are nodes."""
    nodes, at = np.unique(np.concatenate([a[links[:, 0]], b[links[:, 1]]]), return_inverse=True)
    left, right = at.reshape(2, -1)
    least = np.arange(len(nodes))
    while True:
        low = np.minimum(least[left], least[right])
        now = least.copy()
        np.minimum.at(now, left, low)
        np.minimum.at(now, right, low)
        now = now[now]
        if (now == least).all():
            return np.column_stack([nodes, nodes[least]])[least != np.arange(len(nodes))]
        least = now


def _compare(models: dict[int, Quantiser], cosine: float, reach: float):
    """Arrow function linking the queries of a block with the vectors of another."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in range(batch.num_rows):
                dim, coarse = batch.column("size")[row].as_py(), batch.column("coarse")[row].as_py()
                q, v = batch.column("queries")[row].values, batch.column("vectors")[row].values
                x = np.frombuffer(b"".join(q.field("unit").to_pylist())).reshape(-1, dim)
                y = np.frombuffer(b"".join(v.field("unit").to_pylist())).reshape(-1, dim)
                codes = np.frombuffer(b"".join(v.field("codes").to_pylist()), np.uint8).reshape(len(y), -1)
                a, b = q.field("node").to_numpy(), v.field("node").to_numpy()
                far = models[dim].distances(x, coarse, codes)
                pairs = np.argwhere(far <= reach + v.field("error").to_numpy())
                pairs = pairs[a[pairs[:, 0]] != b[pairs[:, 1]]]
                exact = np.concatenate([np.empty(0), *[np.einsum("ij,ij->i", x[p[:, 0]], y[p[:, 1]])
                                                       for p in np.array_split(pairs, len(pairs) // 65536 + 1)]])
                pairs = pairs[exact >= cosine]
                if len(pairs):
                    counts = np.bincount(pairs[:, 0], v.field("n").to_numpy()[pairs[:, 1]], len(x)).astype(np.int64)
                    linked = np.flatnonzero(counts)
                    out += [np.column_stack([a[linked], a[linked], counts[linked]]),
                            np.pad(_spanning(a, b, pairs), ((0, 0), (0, 1)))]
            rows = np.concatenate([np.empty((0, 3), np.int64), *out])
            yield pa.record_batch([pa.array(rows[:, k]) for k in range(3)], ["a", "b", "n"])
    return compare


def _fit(nodes: DataFrame, lists: int | None) -> dict[int, Quantiser]:
    """A quantiser for each length of vectors, from at most SAMPLE of them in all."""
    total = max(1, nodes.count())
    share = F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < max(1, int(1e6 * min(1.0, SAMPLE / total / 1.2)))
    one_each = nodes.groupBy("size").agg(F.first("unit").alias("unit"))
    rows = nodes.where(share).limit(SAMPLE).select("size", "unit").union(one_each.select("size", "unit")).toPandas()
    wanted = lists or int(np.clip(np.sqrt(total) / 4, 1, 4096))
    return {int(size): Quantiser(np.frombuffer(b"".join(found)).reshape(-1, int(size)), wanted)
            for size, found in rows.groupby("size")["unit"]}


def _blocks(rows: DataFrame, keys: list[str], columns: list[str], name: str) -> DataFrame:
    """Rows gathered by ``keys`` in blocks of about BLOCK."""
    counts = rows.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    return rows.join(counts, keys).groupBy(*keys, F.pmod(F.xxhash64("node"), "parts").alias(f"{name}_part")) \
        .agg(F.collect_list(F.struct(*columns)).alias(name))


def near_vectors(rows: DataFrame, cosine: float = COSINE, lists: int | None = None) -> DataFrame:
    """Rows (vec_id, embedding, label) with n_links, component_id and kept.

    Vectors link when their labels are equal and their cosine is at least
    ``cosine``.  component_id is the least vec_id that links reach.
    """
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-9
    units = rows.select("vec_id", "label", "embedding").mapInArrow(
        _units, rows.select("vec_id", "label", "embedding", F.lit(None).cast("binary").alias("unit")).schema)
    units = stored(units.select("vec_id", "label", "unit", F.when(
        F.col("label").isNotNull() & F.col("unit").isNotNull(), F.xxhash64("label", "unit")).alias("node")), "vectors")
    nodes = stored(units.where("node IS NOT NULL").groupBy("node").agg(
        F.first("label").alias("label"), F.first("unit").alias("unit"), F.count("*").alias("n"))
        .withColumn("size", (F.octet_length("unit") / 8).cast("long")), "vectors")
    models = _fit(nodes, lists)
    filed = stored(nodes.mapInArrow(_file(models), nodes.select(
        "*", F.lit(0).cast("long").alias("coarse"), F.lit(0.0).alias("radius"), F.lit(0.0).alias("error"),
        F.lit(b"").alias("codes")).schema), "vectors")
    radii = {(r["size"], r["coarse"]): r["radius"] for r in
             filed.groupBy("size", "coarse").agg(F.max("radius").alias("radius")).collect()}
    probing = filed.select("node", "label", "size", "unit")
    probing = probing.mapInArrow(_probe(models, radii, reach), probing.select(
        "*", F.array().cast("array<long>").alias("probes")).schema)
    queries = probing.select("node", "label", "size", "unit", F.explode("probes").alias("coarse"))
    keys = ["label", "size", "coarse"]
    found = stored(_blocks(queries, keys, ["node", "unit"], "queries")
                   .join(_blocks(filed, keys, ["node", "unit", "codes", "error", "n"], "vectors"), keys)
                   .select("size", "coarse", "queries", "vectors")
                   .mapInArrow(_compare(models, cosine, reach), "a long, b long, n long"), "vectors")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    placed = units.select("vec_id", "node").join(nodes.select("node", "n"), "node", "left") \
        .join(counts, "node", "left").join(components(found.select("a", "b")), "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    least = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("vec_id").alias("least"))
    component = F.coalesce("least", "vec_id")
    return placed.join(least, "component", "left").select(
        "vec_id", (F.coalesce("n", F.lit(1)) - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of the embeddings with equal labels."""
    return near_vectors(read(spark, data_dir, "embeddings"))
