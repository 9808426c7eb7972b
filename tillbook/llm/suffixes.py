"""Removing long strings that occur more than once, by a difference-cover suffix sort.

Suffixes only have to be ordered by their first LENGTH bytes.  Those at places
that leave 1 or 2 when divided by three are the sample.  Their first bytes are
sorted and named by rank; three names in a row are sorted and named again, which
triples what a name stands for, until names cover nearly LENGTH bytes.  Any two
suffixes then meet in sampled ones after at most two bytes, so the rest is
merged by those bytes and the names behind them, and equal neighbours are
repeated strings.

Equal strings need not be sorted among all others.  Any LENGTH bytes contain the
least hash of their short runs, so equal strings have equal least runs in the
same place.  Spark brings the pieces of text round equal runs together, and each
group is sorted by itself.  Pieces round a run that occurs once are left out;
those round a very frequent run are cut finer, and grouped by more bytes.  A task
sends the bytes of equal pieces once, and two of them are sorted.  Equal texts are one text.  Null texts are empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm import bloom
from tillbook.llm.tables import read, stored
from tillbook.llm.words import buffer, mix, prefix_sums, rolling, slices, span_hashes

LENGTH = 200
RUN = 50
# Bytes in a first name, and in a name after three rounds of tripling.
FIRST = 6
ROUNDS = 3
COVERED = FIRST * 3 ** ROUNDS
# Runs that occur more often are frequent; a piece round one holds the starts of up to FINE strings.
FREQUENT = 10_000
FINE = 16
# Bytes sorted at once, unless one group has more.
SORTED_BYTES = 1 << 20
# Largest filter of repeated runs, in blocks of eight bytes.
MOST_BLOCKS = 1 << 23


def least_runs(hashes: np.ndarray) -> np.ndarray:
    """For each LENGTH bytes, the place of the run in them whose hash is least."""
    width = LENGTH - RUN + 1
    if len(hashes) < width:
        return np.empty(0, np.int64)
    ranked = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    padded = np.pad(ranked, (0, -len(ranked) % width), constant_values=2**64 - 1).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).reshape(-1)
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    n = len(hashes) - width + 1
    return (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & np.uint64(2**32 - 1)).astype(np.int64)


def _pieces(data: np.ndarray, sums: np.ndarray, offsets: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, first and last start, run and group of the strings with one least run.

    ``frequent`` has the hashes of frequent runs.
    """
    hashes = mix(rolling(sums, RUN))
    at = least_runs(hashes)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(text[:len(at)] == text[LENGTH - 1:LENGTH - 1 + len(at)])
    at, text = at[starts], text[starts]
    part = np.full(len(at), -1)
    if len(frequent):
        often = np.isin(hashes[at], frequent)
        part[often] = (at[often] - starts[often]) // FINE
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1]) | (part[1:] != part[:-1])
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(at))[:len(firsts)] - 1
    at, part = at[firsts], part[firsts]
    run, group = hashes[at], hashes[at]
    fine = part >= 0
    # All strings of a fine piece have these bytes in common.
    begin = at[fine] - part[fine] * FINE
    group[fine] = mix(span_hashes(sums, begin, begin + LENGTH - FINE + 1) + part[fine].astype(np.uint64))
    return text[firsts], starts[firsts], starts[lasts], run, group


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least runs of all texts; ``place`` tells places apart but not those in equal texts."""
    for piece in slices(batches, "text"):
        data, offsets = buffer(piece.column("text"))
        text, first, _, run, _ = _pieces(data, prefix_sums(data), offsets, np.empty(0, np.uint64))
        keys = piece.column("text_key").to_numpy(zero_copy_only=False).view(np.uint64)
        place = mix(keys[text] + mix((first - offsets[text]).astype(np.uint64)))
        yield pa.record_batch([pa.array(run.view(np.int64)), pa.array(place.view(np.int64))], ["run", "place"])


def _piece_rows(members: np.ndarray, frequent: np.ndarray):
    """Arrow function giving the pieces of texts round runs that may occur again."""
    def give(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            data, offsets = buffer(piece.column("text"))
            sums = prefix_sums(data)
            text, first, last, run, group = _pieces(data, sums, offsets, frequent)
            keep = bloom.might_hold(members, run)
            text, first, last, group = text[keep], first[keep], last[keep], group[keep]
            keys = piece.column("text_key").to_numpy(zero_copy_only=False)
            digest = span_hashes(sums, first, last + LENGTH)
            sent = np.zeros(len(digest), bool)
            sent[np.unique(digest, return_index=True)[1]] = True
            raw = [data[b:e + LENGTH].tobytes() if send else None
                   for b, e, send in zip(first.tolist(), last.tolist(), sent.tolist(), strict=True)]
            yield pa.record_batch([pa.array(group.view(np.int64)), pa.array(digest.view(np.int64)), pa.array(keys[text], pa.int64()),
                                   pa.array(first - offsets[text]), pa.array(raw, pa.binary())],
                                  ["group", "digest", "text_key", "begin", "bytes"])
    return give


def _ranks(*columns: np.ndarray) -> np.ndarray:
    """The rank of each row of ``columns`` among the distinct rows."""
    packed = columns[0].astype(np.uint64)
    for column in columns[1:]:
        bits = int(column.max(initial=0)).bit_length()
        if int(packed.max(initial=0)).bit_length() + bits > 64:
            packed = np.unique(packed, return_inverse=True)[1].astype(np.uint64)
        packed = packed << np.uint64(bits) | column.astype(np.uint64)
    return np.unique(packed, return_inverse=True)[1]


def repeated_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the LENGTH-byte strings at ``starts`` in ``data`` are equal to another of them."""
    n = len(data)
    data = np.concatenate([data, np.zeros(LENGTH, np.uint8)]).astype(np.int64)
    sample = np.flatnonzero(np.arange(n) % 3)
    names = np.zeros(n + LENGTH, np.int64)
    names[sample] = _ranks(sum(data[sample + k] << 8 * (FIRST - 1 - k) for k in range(FIRST)))
    for k in range(ROUNDS):
        step = FIRST * 3 ** k
        names[sample] = _ranks(names[sample], names[sample + step], names[sample + 2 * step])
    # A second name, further on, covers what the first one leaves of LENGTH but for two bytes.
    further = (LENGTH - COVERED) // 3 * 3
    repeated = np.zeros(len(starts), bool)
    for skip, one, two in ((0, LENGTH - 2, LENGTH - 1), (1, 0, LENGTH - 1), (2, 0, 1)):
        met = np.flatnonzero((starts + skip) % 3)
        at = starts[met]
        ranks = _ranks(names[at + skip], names[at + skip + further], data[at + one] << 8 | data[at + two])
        repeated[met] |= np.bincount(ranks)[ranks] > 1
    return repeated


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches sorted by group, cut anew so that no group is in two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        groups = batch.column("group").to_numpy()
        before = held[-1].column("group")[-1].as_py() if held else groups[0]
        changes = np.flatnonzero(groups != np.append(before, groups[:-1]))
        if len(changes):
            yield pa.concat_batches([*held, batch.slice(0, changes[-1])])
            held = []
            batch = batch.slice(changes[-1])
        held.append(batch)
    if held:
        yield pa.concat_batches(held)


def _repeated_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text_key, start, end) of the stretches of pieces that repeated strings cover."""
    for batch in _whole_groups(batches):
        data, offsets = buffer(batch.column("bytes"))
        groups, digests, keys, begins = (batch.column(c).to_numpy() for c in ("group", "digest", "text_key", "begin"))
        order = np.lexsort((begins, keys, digests, groups))
        g, d, k, b = groups[order], digests[order], keys[order], begins[order]
        again = np.zeros(len(order), bool)
        again[1:] = (g[1:] == g[:-1]) & (d[1:] == d[:-1]) & (k[1:] == k[:-1]) & (b[1:] == b[:-1])
        order, g, d = order[~again], g[~again], d[~again]
        # The first two of equal pieces are sorted; the others share the result of the first.
        new = np.ones(len(order), bool)
        new[1:] = (g[1:] != g[:-1]) | (d[1:] != d[:-1])
        like = np.flatnonzero(new)[np.cumsum(new) - 1]
        # Equal strings never begin in one piece, so a piece without company holds none.
        alone = np.append(True, g[1:] != g[:-1]) & np.append(g[1:] != g[:-1], True)
        chosen = np.flatnonzero((np.arange(len(order)) - like < 2) & ~alone)
        sent = np.flatnonzero(np.diff(offsets))
        known, at = np.unique(digests[sent], return_index=True)
        source = sent[at][np.searchsorted(known, d[chosen])]
        sizes = np.diff(offsets)[source]
        found: dict[int, list[tuple[int, int]]] = {}
        ends = np.cumsum(sizes)
        edges = np.append(np.flatnonzero(np.append(True, np.diff(g[chosen]) != 0)), len(chosen))
        low = 0
        while low < len(chosen):
            done = ends[low - 1] if low else 0
            fits = np.searchsorted(ends, done + SORTED_BYTES, "right")
            high = edges[max(np.searchsorted(edges, fits, "right") - 1, np.searchsorted(edges, low, "right"))]
            _sort_pieces(data, offsets[source[low:high]], sizes[low:high], chosen[low:high], found)
            low = high
        rows = [(i, b, e) for i, first in enumerate(like.tolist()) for b, e in found.get(first, ())]
        row, b, e = np.array(rows, np.int64).reshape(-1, 3).T
        row = order[row]
        yield pa.record_batch([pa.array(keys[row]), pa.array(begins[row] + b), pa.array(begins[row] + e)],
                              ["text_key", "start", "end"])


def _sort_pieces(data: np.ndarray, begins: np.ndarray, sizes: np.ndarray, names: np.ndarray,
                 found: dict[int, list[tuple[int, int]]]) -> None:
    """Add to ``found``, under the name of each piece, the stretches of it that repeated strings cover."""
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    within = np.arange(len(owner)) - (ends - sizes)[owner]
    starts = np.flatnonzero(within <= (sizes - LENGTH)[owner])
    hit = starts[repeated_starts(data[begins[owner] + within], starts)]
    new = np.ones(len(hit), bool)
    new[1:] = (hit[1:] != hit[:-1] + 1) | (owner[hit[1:]] != owner[hit[:-1]])
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(hit))[:len(firsts)] - 1
    for piece, b, e in zip(names[owner[hit[firsts]]].tolist(), within[hit[firsts]].tolist(),
                           (within[hit[lasts]] + LENGTH).tolist(), strict=True):
        found.setdefault(piece, []).append((b, e))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(text_key, spans) of the bytes of distinct texts that repeated strings cover.

    ``docs`` has text and text_key; spans are sorted and don't touch.
    """
    runs = docs.mapInArrow(_run_rows, "run long, place long")
    again = stored(runs.groupBy("run").agg(F.count("*").alias("n"), F.min("place").alias("a"), F.max("place").alias("b"))
                   .where("a <> b").select("run", "n"), "suffixes")
    frequent = again.where(F.col("n") > FREQUENT).select("run").toArrow().column(0).to_numpy().view(np.uint64)
    blocks = min(MOST_BLOCKS, max(bloom.BLOCKS, 1 << (again.count() // 4).bit_length()))
    members = bloom.build(again.select("run"), blocks)
    pieces = docs.mapInArrow(_piece_rows(members, frequent), "group long, digest long, text_key long, begin long, bytes binary")
    found = pieces.repartition("group").sortWithinPartitions("group") \
        .mapInArrow(_repeated_rows, "text_key long, start long, end long")
    in_text = Window.partitionBy("text_key").orderBy("start")
    new = F.coalesce(F.col("start") > F.lag("end").over(in_text), F.lit(True))
    spans = found.withColumn("new", new.cast("int")).withColumn("span", F.sum("new").over(in_text)) \
        .groupBy("text_key", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return spans.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in slices(batches, "text"):
        kept = []
        for text, spans in zip(piece.column("text").to_pylist(), piece.column("spans").to_pylist(), strict=True):
            raw = (text or "").encode()
            begins, ends = [0, *[s["end"] for s in spans or []]], [*[s["start"] for s in spans or []], len(raw)]
            kept.append(b"".join(raw[b:e] for b, e in zip(begins, ends, strict=True)))
        yield pa.record_batch([piece.column("doc_id"), piece.column("text").cast(pa.binary()), piece.column("spans"),
                               pa.array(kept, pa.binary())], ["doc_id", "bytes", "spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, bytes, spans, kept) of every row: its bytes, the removed spans and what is left."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    found = stored(repeated_spans(docs.select("text", "text_key")), "suffixes")
    copied = stored(docs.where(F.octet_length("text") >= LENGTH).groupBy("text_key").agg(F.count("*").alias("n"))
                    .where("n > 1"), "suffixes")
    size = F.octet_length("text").cast("long")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), size.alias("end")))
    marked = docs.join(found, "text_key", "left").join(copied, "text_key", "left").select(
        "doc_id", "text", F.when(F.col("n").isNotNull(), whole).otherwise(F.col("spans")).alias("spans"))
    return marked.mapInArrow(_keep, "doc_id long, bytes binary, spans array<struct<start: long, end: long>>, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when all strings of LENGTH bytes that occur twice are removed."""
    size, left = F.coalesce(F.octet_length("bytes"), F.lit(0)).cast("long"), F.octet_length("kept")
    return remove_repeats(read(spark, data_dir, "documents")).select(
        "doc_id", size.alias("n_bytes"), (size - left).alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
