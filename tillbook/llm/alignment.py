"""Alignment of the tokens of two tokenizers over the same text.

The byte-level tokenizer (A) and the SentencePiece tokenizer (B) both cut a text
with a space in front into tokens.  Byte offsets where a token of each ends cut
the tokens into groups; tokens of one group are linked.  How many documents hold
a pair of ids linked tells which ids of B stand for an id of A.

A word's tokens end with the word in both, so each distinct word of a slice is
aligned once, as Arrow tables: lists are flattened with their parents' numbers,
running sums within a word give the ends, and hash joins on (word, end) and on
the groups give the links.  A document's links are those of its words.

Texts that are null or empty, and those that a tokenizer does not give back byte
for byte, have no tokens.  Strings of special tokens inside texts are plain text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import bpe, pieces
from tillbook.llm.tables import read, stored
from tillbook.llm.words import buffer, slices

SLICE_BYTES = 2 << 20
#: A pair of ids with more than one in so many of all links in documents is frequent; there can't be more such pairs.
FREQUENT = 1 << 16
LINKS = "array<struct<a: int, b: int, n: int>>"
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _tokens(ids: np.ndarray, bounds: np.ndarray, lengths: np.ndarray, whole: np.ndarray, name: str) -> pa.Table:
    """One row per token of each ``whole`` word: word, end (in bytes from the word's start), the id and its place."""
    lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
    word = pc.list_parent_indices(lists).cast(pa.int32())
    sums = np.concatenate([[0], pc.cumulative_sum(pa.array(lengths)).to_numpy()])
    end = pc.subtract(pa.array(sums[1:]), pa.array(sums[bounds[:-1]]).take(word))
    table = pa.table({"word": word, "end": end, name: pc.list_flatten(lists)}).filter(pa.array(whole).take(word))
    return table.append_column(f"{name}_at", pa.array(np.arange(len(table))))


def _joined(lists: np.ndarray, texts: pa.Array, separator: str) -> pa.Array:
    """One text from each run of ``texts``; ``lists`` are the bounds of the runs."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(lists.astype(np.int32)), texts), separator)


def _byte_level(words: pa.Array, codec: bpe.Codec) -> tuple[np.ndarray, np.ndarray]:
    """Byte-level ids of all words and the n + 1 bounds of the words in them.

    No token reaches from a visible ASCII character to a space, so the words that
    end with one are encoded in a row.
    """
    data, offsets = buffer(words)
    last = data[offsets[1:] - 1]
    closed = (last > 32) & (last < 127)
    row = words.filter(pa.array(closed))
    ids = codec.encoding.encode_to_numpy(bytes(buffer(row)[0]).decode(), disallowed_special=()).astype(np.int64)
    ends = np.searchsorted(np.cumsum(np.diff(codec.bounds)[ids]), buffer(row)[1][1:], "right")
    others = [np.array(codec.encoding.encode_ordinary(w), np.int64) for w in words.filter(pa.array(~closed)).to_pylist()]
    bounds = np.concatenate([[0], ends, len(ids) + np.cumsum([len(o) for o in others], dtype=np.int64)])
    order = np.argsort(np.argsort(~closed, kind="stable"))
    places, ends = pieces.gathered(bounds, order)
    return np.concatenate([ids, *others])[places], np.concatenate([[0], ends])


class Words:
    """The distinct words of a slice with their tokens, groups and links."""

    def __init__(self, words: pa.Array, codec: bpe.Codec, model: pieces.Model):
        a_ids, a_bounds = _byte_level(words, codec)
        b_ids, b_bounds = model.encode_words(words)
        data, offsets = buffer(words)
        a_letters, _ = codec.decode(a_ids)
        b_letters, _ = model.surfaces(b_ids)
        self.n_a, self.n_b = np.diff(a_bounds), np.diff(b_bounds)
        a_lengths, b_lengths = np.diff(codec.bounds)[a_ids], np.diff(model.bounds)[b_ids]
        self.whole = _same(data, offsets, a_letters, a_lengths, a_bounds) & _same(data, offsets, b_letters, b_lengths, b_bounds)

        a = _tokens(a_ids, a_bounds, a_lengths, self.whole, "a")
        b = _tokens(b_ids, b_bounds, b_lengths, self.whole, "b")
        common = a.join(b, ["word", "end"], join_type="inner", use_threads=False).sort_by("a_at")
        # A group reaches to the next common end; the end of a word is always one.
        a_last, b_last = common["a_at"].to_numpy(), common["b_at"].to_numpy()
        self.groups = np.searchsorted(common["word"].to_numpy(), np.arange(len(words) + 1))
        a = a.append_column("group", pa.array(np.searchsorted(a_last, np.arange(len(a)))))
        b = b.append_column("group", pa.array(np.searchsorted(b_last, np.arange(len(b)))))
        links = a.select(["word", "group", "a"]).join(b.select(["group", "b"]), "group", join_type="inner", use_threads=False)
        links = links.sort_by("word")
        self.links = np.searchsorted(links["word"].to_numpy(), np.arange(len(words) + 1))
        self.pairs = links["a"].to_numpy().astype(np.int64) << 32 | links["b"].to_numpy()

        sides = [_joined(np.searchsorted(side["group"].to_numpy(), np.arange(len(common) + 1)),
                         side[name].combine_chunks().cast(pa.string()), ",") for side, name in ((a, "a"), (b, "b"))]
        self.texts = _joined(self.groups, pc.binary_join_element_wise(*sides, "|"), ";")


def _same(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray, lengths: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which words equal the bytes of their tokens."""
    ends = np.concatenate([[0], np.cumsum(lengths)])[bounds]
    same = np.diff(ends) == np.diff(offsets)
    if len(letters) == len(data) and same.all():
        wrong = np.concatenate([[0], np.cumsum(letters != data)])
        return wrong[offsets[1:]] == wrong[offsets[:-1]]
    return np.array([s and np.array_equal(data[b:e], letters[c:d]) for s, b, e, c, d in
                     zip(same, offsets[:-1], offsets[1:], ends[:-1], ends[1:], strict=True)], bool)


def _align(a_path: str, b_path: str):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, model = bpe.codec(a_path), pieces.model(b_path)
        for batch in slices(batches, "text", SLICE_BYTES):
            distinct, at, firsts = pieces.distinct_words(pieces.spaced(batch.column("text")), ascii_only=True)
            words = Words(distinct, codec, model)
            row = np.repeat(np.arange(batch.num_rows), np.diff(firsts))
            whole = np.bincount(row, weights=~words.whole[at], minlength=batch.num_rows) == 0
            at, row = at[whole[row]], row[whole[row]]
            firsts = np.searchsorted(row, np.arange(batch.num_rows + 1))
            columns = [np.bincount(row, weights=n[at], minlength=batch.num_rows).astype(np.int64)
                       for n in (words.n_a, words.n_b, np.diff(words.groups), np.diff(words.links))]
            groups = _joined(firsts, words.texts.take(pa.array(at)), ";")

            places, _ = pieces.gathered(words.links, at)
            held = pa.table({"row": np.repeat(row, np.diff(words.links)[at]), "pair": words.pairs[places]}) \
                .group_by(["row", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("row")
            pair = held["pair"].to_numpy()
            links = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(held["row"].to_numpy(), np.arange(batch.num_rows + 1)).astype(np.int32)),
                pa.StructArray.from_arrays([pa.array((pair >> 32).astype(np.int32)), pa.array(pair.astype(np.int32)),
                                            held["count_all"].combine_chunks().cast(pa.int32())], ["a", "b", "n"]))
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns), groups, links],
                                             [*batch.schema.names, *COUNTS, "groups", "links"])
    return align


def align(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """``docs`` with the aligned tokens of the column text.

    n_a, n_b, n_groups and n_links are numbers of tokens, groups and links;
    ``groups`` lists the ids of each group as ``a1,a2|b1``, joined by semicolons;
    ``links`` holds each linked pair of ids once, with its number of places n.
    Columns of these names that ``docs`` already has are replaced.
    """
    docs = docs.drop(*COUNTS, "groups", "links")
    none = [F.lit(0).cast("long").alias(c) for c in COUNTS]
    schema = docs.select("*", *none, F.lit("").alias("groups"), F.array().cast(LINKS).alias("links")).schema
    return docs.mapInArrow(_align(a_path, b_path), schema)


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = pc.list_flatten(batch.column("links"))
        table = pa.table({"a": pc.struct_field(links, "a"), "b": pc.struct_field(links, "b")})
        yield from table.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")]) \
            .rename_columns(["a", "b", "docs"]).combine_chunks().to_batches()


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, docs, best) of every linked pair of ids: its number of documents, and whether no pair of a has more."""
    counts = stored(aligned.select("links").mapInArrow(_partial_counts, "a int, b int, docs long")
                    .groupBy("a", "b").agg(F.sum("docs").alias("docs")), "alignment")
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    return counts.join(most, "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best"))


def score(aligned: DataFrame) -> DataFrame:
    """``aligned`` without its links, but with n_best and count_sum.

    n_best is the number of links whose pair is the most common one of its id of
    A, ties included; count_sum adds up the numbers of documents of all links.

    Pairs that very many documents hold are few by definition and are looked up
    by broadcast, so that none of them gathers in one task.
    """
    rows = stored(aligned.select(F.monotonically_increasing_id().alias("row"), "links",
                                 F.struct(*[c for c in aligned.columns if c != "links"]).alias("doc")), "alignment")
    counts = stored(pair_counts(rows), "alignment")
    total = counts.agg(F.coalesce(F.sum("docs"), F.lit(0))).first()[0]
    is_frequent = F.col("docs") * FREQUENT > total
    frequent = F.broadcast(counts.where(is_frequent))
    links = rows.select("row", F.inline("links"))
    rest = links.join(frequent.select("a", "b"), ["a", "b"], "left_anti").join(counts.where(~is_frequent), ["a", "b"])
    sums = links.join(frequent, ["a", "b"]).unionByName(rest).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("docs")).alias("count_sum"))
    kept = [f"doc.{c}" for c in rows.schema["doc"].dataType.names if c not in ("n_best", "count_sum")]
    return rows.drop("links").join(sums, "row", "left").select(
        *kept, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")])


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers of tokens, groups and links of every document, and how common its links are."""
    docs = align(read(spark, data_dir, "documents").select("doc_id", "text"), bpe.tokenizer_path(), pieces.model_path())
    digest = F.when(F.col("n_a") == 0, F.lit("")).otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return score(docs.select("doc_id", *COUNTS, digest, "links")) \
        .select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")
