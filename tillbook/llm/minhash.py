"""Near-duplicate documents by circulant MinHash.

A document's set holds its distinct five-word shingles.  One permutation
scatters the shingles over the 32-bit numbers; a second one, shifted round the
circle by k, gives coordinate k of the signature.  Documents that agree on a
whole band of coordinates are candidates, and a link is kept only when the full
sets reach the wanted Jaccard similarity.

Equal sets are one node from the start, and a bucket of similar sets is never
expanded into pairs.  Every set is first compared with one member of its
buckets, which joins the bulk of a group; buckets that still hold several
components then get other hubs, as long as these link many.  What is left is cut into blocks, and a task compares the full sets of
two blocks, giving only as many links as it takes to join their components.

Rows with null or blank text link with nothing.  Repeated rows are copies of
each other; a null id never becomes a component's id unless all are null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import bloom
from tillbook.llm.links import components
from tillbook.llm.tables import read, stored
from tillbook.llm.words import mix, shingles, slices, words

BANDS = 32
ROWS = 4
SIMILARITY = 75
# Sets that are compared at once, and about how many shingles they may hold.
BLOCK = 256
BLOCK_SHINGLES = 1 << 18
# Hubs take further turns while each links at least one in so many of the open sets.
WORTH_A_TURN = 10


def _permute(x: np.ndarray, out: np.ndarray, spare: np.ndarray, by: tuple[int, int]) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers, written to ``out``."""
    for shift, factor in ((16, by[0]), (13, by[1])):
        np.right_shift(x, np.uint32(shift), out=spare)
        np.bitwise_xor(x, spare, out=out)
        np.multiply(out, np.uint32(factor), out=out)
        x = out
    np.right_shift(out, np.uint32(16), out=spare)
    return np.bitwise_xor(out, spare, out=out)


def signatures(values: np.ndarray, starts: np.ndarray, coordinates: int) -> np.ndarray:
    """The circulant MinHash of each non-empty run of 64-bit ``values``, one row per run."""
    spread, shifted, spare = np.empty((3, len(values)), np.uint32)
    _permute((values >> np.uint64(32)).astype(np.uint32), spread, spare, (0x85EBCA6B, 0xC2B2AE35))
    out = np.empty((len(starts), coordinates), np.uint32)
    turned = np.empty_like(spread)
    for k in range(coordinates):
        np.subtract(spread, np.uint32(k), out=turned)
        _permute(turned, shifted, spare, (0x7FEB352D, 0x846CA68B))
        out[:, k] = np.minimum.reduceat(shifted, starts)
    return out


def distinct_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, their bounds, and a hash of each whole set."""
    values, bounds = shingles(words(texts))
    for b, e in zip(bounds[:-1], bounds[1:], strict=True):
        values[b:e].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][bounds[:-1] < len(values)]] = True
    kept = np.concatenate([[0], np.cumsum(new)])[bounds]
    values = values[new]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values), dtype=np.uint64)])
    return values, kept, mix((sums[kept[1:]] - sums[kept[:-1]]) + np.diff(kept).astype(np.uint64))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in slices(batches, "text"):
        values, bounds, ids = distinct_sets(piece.column("text"))
        sizes = np.diff(bounds)
        full = sizes > 0
        bands = np.zeros((0, BANDS), np.uint64)
        if full.any():
            signature = signatures(values, bounds[:-1][full], BANDS * ROWS)
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (full.sum(), BANDS))
            for k in range(ROWS):
                bands = mix(bands * np.uint64(0x100000001B3) + signature[:, k::ROWS])
        lists = pa.ListArray.from_arrays(
            np.concatenate([[0], np.cumsum(np.where(full, BANDS, 0))]).astype(np.int32),
            pa.array(bands.reshape(-1).view(np.int64)))
        yield pa.record_batch([piece.column("doc_id"), piece.column("text_key"), pa.array(sizes),
                               pa.array(ids.view(np.int64), mask=~full), lists],
                              ["doc_id", "text_key", "n_shingles", "set_id", "bands"])


def _sets_of(members: np.ndarray):
    """Arrow function giving the shingles of the sets that may be in the filter ``members``."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given: set[int] = set()
        for piece in slices(batches, "text"):
            values, bounds, ids = distinct_sets(piece.column("text"))
            wanted = np.flatnonzero((np.diff(bounds) > 0) & bloom.might_hold(members, ids))
            new = [int(d) for d in wanted if not (int(ids[d]) in given or given.add(int(ids[d])))]
            arrays = [values[bounds[d]:bounds[d + 1]].view(np.int64) for d in new]
            yield pa.record_batch([pa.array(ids.view(np.int64)[new]), pa.array(arrays, pa.list_(pa.int64()))],
                                  ["set_id", "shingles"])
    return pick


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Those pairs (a, b) whose full sets reach the similarity, in per cent."""
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b")
            .where(100 * common >= similarity * (F.size("x") + F.size("y") - common))
            .select("a", "b"))


def _linked(similarity: int):
    """Arrow function comparing two blocks of whole sets, giving links that join their components.

    A pair is passed over once earlier links of the two blocks have joined it, so there are
    fewer links than sets, however many of these are alike.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty((0, 2), np.int64)]
            for row in range(batch.num_rows):
                x, y = (batch.column(name).slice(row, 1).flatten() for name in ("x", "y"))
                x_id, y_id = x.field("set_id").to_numpy(), y.field("set_id").to_numpy()
                x_n, y_n = x.field("n").to_numpy(), y.field("n").to_numpy()
                component = np.concatenate([x.field("component").to_numpy(), y.field("component").to_numpy()])
                x_in, y_in = component[:len(x_id)], component[len(x_id):]
                shingle = np.unique(np.concatenate([side.field("shingles").flatten().to_numpy() for side in (x, y)]),
                                    return_inverse=True)[1]
                x_at, y_at = (np.concatenate([[0], np.cumsum(n)]) for n in (x_n, y_n))
                x_has, y_has = shingle[:x_at[-1]], shingle[x_at[-1]:]
                own = np.zeros(len(shingle), bool)
                for i in range(len(x_id)):
                    fits = (y_in != x_in[i]) & (100 * np.minimum(y_n, x_n[i]) >= similarity * np.maximum(y_n, x_n[i]))
                    if not fits.any():
                        continue
                    mine = x_has[x_at[i]:x_at[i + 1]]
                    own[mine] = True
                    common = np.add.reduceat(own[y_has], y_at[:-1], dtype=np.int64)
                    own[mine] = False
                    at = np.flatnonzero(fits & (100 * common >= similarity * (y_n + x_n[i] - common)))
                    if len(at):
                        joined, first = np.unique(y_in[at], return_index=True)
                        found.append(np.column_stack([np.full(len(first), x_id[i]), y_id[at[first]]]))
                        component[np.isin(component, joined)] = x_in[i]
            pairs = np.concatenate(found)
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
    return compare


def _distinct_bands(members: DataFrame) -> DataFrame:
    """``members`` without the bands that hold the same sets as another band."""
    one = members.groupBy("band").agg(F.count("*").alias("size"), F.min("set_id").alias("least"),
                                      F.bit_xor(F.xxhash64("set_id")).alias("digest")) \
        .groupBy("size", "least", "digest").agg(F.min("band").alias("band"))
    return members.join(one.select("band"), "band", "left_semi")


def _block_pairs(members: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs of blocks (x, y) of each band's members, with their shingles from ``sets``.

    A block holds about BLOCK sets, or fewer if these are large.
    """
    sizes = members.groupBy("band").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n") / BLOCK_SHINGLES)).alias("blocks"))
    dealt = members.join(sizes, "band").join(sets, "set_id")
    block = F.collect_list(F.struct("set_id", "n", "component", "shingles")).alias("x")
    several = stored(dealt.where("blocks > 1").groupBy(
        "band", F.pmod(F.xxhash64("set_id"), "blocks").alias("block")).agg(block), "minhash")
    other = several.select("band", F.col("block").alias("other"), F.col("x").alias("y"))
    return several.join(other, "band").where("block <= other").select("x", "y") \
        .union(dealt.where("blocks = 1").groupBy("band").agg(block).select("x", F.col("x").alias("y")))


def set_components(docs: DataFrame, signed: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """(node, component) of the sets that link with another set."""
    sets = signed.where("set_id IS NOT NULL").dropDuplicates(["set_id"])
    entries = sets.select("set_id", F.col("n_shingles").alias("n"), F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last")) \
        .where("hub < last")
    members = stored(entries.join(shared, "band").select("band", "set_id", "n", "hub"), "minhash")
    full = stored(docs.select("text").mapInArrow(
        _sets_of(bloom.build(members.select("set_id").distinct())),
        "set_id long, shingles array<long>").dropDuplicates(["set_id"]), "minhash")

    first = members.groupBy(F.col("set_id").alias("a")).agg(F.min("hub").alias("b")).where("a <> b")
    links = stored(_confirmed(first, full, similarity), "minhash")
    turn, linked, open_sets = 0, 1, 1
    # Another hub joins most of what the last one left; the few sets left at the end are compared in blocks.
    while linked * WORTH_A_TURN >= open_sets > 0:
        turn += 1
        members = stored(_undecided(members, components(links), turn), "minhash")
        hubs = members.where(F.col("component") != F.col("hub.component")) \
            .where(100 * F.least("n", "hub.n") >= similarity * F.greatest("n", "hub.n")) \
            .select(F.greatest("set_id", "hub.set_id").alias("a"), F.least("set_id", "hub.set_id").alias("b")).distinct()
        found = stored(_confirmed(hubs, full, similarity), "minhash")
        linked, open_sets = found.count(), members.select("set_id").distinct().count()
        links = links.union(found)
    links = stored(links, "minhash")
    rest = stored(_distinct_bands(stored(_undecided(members, components(links), turn), "minhash")), "minhash")
    found = _block_pairs(rest, full).mapInArrow(_linked(similarity), "a long, b long")
    return components(links.union(found))


def _undecided(members: DataFrame, found: DataFrame, turn: int) -> DataFrame:
    """The members of bands that hold several components, with a hub for each band that changes by ``turn``."""
    placed = members.select("band", "set_id", "n") \
        .join(found.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .withColumn("component", F.coalesce("component", "set_id"))
    mixed = placed.groupBy("band").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.min_by(F.struct("set_id", "n", "component"), F.xxhash64("set_id", F.lit(turn))).alias("hub")).where("low < high")
    return placed.join(mixed.select("band", "hub"), "band")


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with the size of its set and its component.

    component_id is the smallest doc_id reachable over links; kept says whether
    it is the row's own.  text_key (a hash of the text) tells apart rows that
    share an id, and group is the same for all rows of a component.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    signed = stored(docs.mapInArrow(
        _sign, "doc_id long, text_key long, n_shingles long, set_id long, bands array<long>"), "minhash")
    found = set_components(docs, signed, similarity)
    rows = signed.drop("bands").join(found.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .withColumn("group", F.coalesce("component", "set_id"))
    least = rows.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("least", "doc_id"), F.col("least").isNull()).alias("kept"),
        "text_key", "group")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of the documents that share three quarters of their shingles."""
    return near_duplicates(read(spark, data_dir, "documents")) \
        .select("doc_id", "n_shingles", "component_id", "kept")


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate component; rows without words all stay."""
    rows = near_duplicates(docs)
    best = rows.where("group IS NOT NULL").groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("best"))
    # one key for id and text, so that the texts are shuffled once for both steps
    wanted = best.select(F.xxhash64("best.doc_id", "best.text_key").alias("_row"))
    keyed = docs.withColumn("_row", F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64("text")))
    blank = ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    one = keyed.where(~blank).join(wanted, "_row", "left_semi").dropDuplicates(["_row"])
    return one.select(*docs.columns).union(keyed.where(blank).select(*docs.columns))
