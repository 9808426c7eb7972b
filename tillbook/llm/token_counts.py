"""Token counts under a unigram vocabulary, computed in a trie of pre-tokens.

A text is split into pre-tokens, and the distinct ones of a slice of texts go
into a trie of bytes.  Every node keeps the best unigram score of its prefix and
the number of pieces that give it, computed once from the nodes above, however
many pre-tokens share the prefix.  The number at a pre-token's last node is its
token count; a text's count is the sum over its pre-tokens.  The trie is filled
level by level with numpy, all nodes of a depth at once.

A pre-token is a run of letters (all bytes beyond ASCII count as such), digits,
signs or white space; a space before a word belongs to the word.  Those of more
than LONGEST bytes would make the trie deep for few of them, so each is scored by
itself from its start to its end.  Null and empty texts have no tokens.  A byte that no piece
covers is a token of its own, at the price of the rarest piece.  Of equally good
ways the one with fewer tokens counts.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.tables import read
from tillbook.llm.words import buffer, prefix_sums, slices, span_hashes

VOCABULARY = "byte_bpe_50k.tiktoken"
LONGEST = 64
# Bytes of a long pre-token whose pieces are looked up at once.
STEP = 1 << 16
SLICE_BYTES = 4 << 20

# Kinds of bytes: 0 signs, 1 letters, 2 digits, 3 white space.
_KIND = np.zeros(256, np.uint8)
_KIND[65:91] = _KIND[97:123] = _KIND[128:] = 1
_KIND[48:58] = 2
_KIND[[9, 10, 11, 12, 13, 32]] = 3


def zipf_scores(path: str) -> dict[bytes, float]:
    """Log-probabilities of the pieces of a rank file, falling with the rank by Zipf's law."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
    total = sum(1 / (r + 1) for r in ranks.values())
    return {piece: -math.log((rank + 1) * total) for piece, rank in ranks.items()}


class Pieces:
    """Scores of pieces by the hash of their bytes; clashing ones go to a further table."""

    SLOTS = 18

    def __init__(self, scores: dict[bytes, float]):
        pieces = [p for p in scores if p]
        ends = np.cumsum([0, *map(len, pieces)])
        hashes = span_hashes(prefix_sums(np.frombuffer(b"".join(pieces), np.uint8)), ends[:-1], ends[1:])
        values = np.array([scores[p] for p in pieces])
        self.lengths = sorted({len(p) for p in pieces} | {1})
        self.unknown = values.min() if pieces else 0.0
        self.tables = []
        while len(hashes):
            shift = np.uint64(64 - self.SLOTS - 7 * len(self.tables) % 40)
            slot, first = np.unique(hashes >> shift & np.uint64((1 << self.SLOTS) - 1), return_index=True)
            keys, prices = np.zeros(1 << self.SLOTS, np.uint64), np.full(1 << self.SLOTS, -np.inf)
            keys[slot], prices[slot] = hashes[first], values[first]
            self.tables.append((shift, keys, prices))
            hashes, values = np.delete(hashes, first), np.delete(values, first)

    def scores(self, hashes: np.ndarray) -> np.ndarray:
        """The score of each hash; minus infinity where no piece has it."""
        out = np.full(len(hashes), -np.inf)
        for shift, keys, prices in self.tables:
            slot = hashes >> shift & np.uint64((1 << self.SLOTS) - 1)
            np.copyto(out, prices[slot], where=keys[slot] == hashes)
        return out


def pre_tokens(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pre-tokens of texts begin; ``offsets`` are the bounds of the texts."""
    kind = _KIND[data]
    begins = np.ones(len(data), bool)
    begins[1:] = (kind[1:] != kind[:-1]) & ((data[:-1] != 32) | (kind[1:] == 3))
    begins[:-1] |= (data[:-1] == 32) & (kind[1:] != 3)
    texts = offsets[:-1][np.diff(offsets) > 0]
    begins[texts] = True
    # A space that ends a text has no word behind it.
    last = texts[1:] - 1
    last = last[(data[last] == 32) & (last > 0)]
    begins[last] = kind[last - 1] != 3
    starts = np.flatnonzero(begins)
    return np.union1d(starts, texts)


def count_pieces(sums: np.ndarray, starts: np.ndarray, sizes: np.ndarray, pieces: Pieces) -> np.ndarray:
    """The number of pieces in the best split of each pre-token, by one trie of all of them."""
    counts = np.zeros(len(starts), np.int64)
    best, used = [np.zeros(1)], [np.zeros(1, np.int64)]
    node = [np.zeros(len(starts), np.int64)]
    for depth in range(1, int(sizes.max(initial=0)) + 1):
        deep = np.flatnonzero(sizes >= depth)
        _, first, at = np.unique(span_hashes(sums, starts[deep], starts[deep] + depth),
                                 return_index=True, return_inverse=True)
        one = deep[first]
        end = starts[one] + depth
        above = node[depth - 1][one]
        score, n = best[depth - 1][above] + pieces.unknown, used[depth - 1][above] + 1
        for size in pieces.lengths:
            if size > depth:
                break
            above = node[depth - size][one]
            now = best[depth - size][above] + pieces.scores(span_hashes(sums, end - size, end))
            fewer = used[depth - size][above] + 1
            better = (now > score) | (now == score) & (fewer < n)
            score, n = np.where(better, now, score), np.where(better, fewer, n)
        best.append(score)
        used.append(n)
        node.append(np.zeros(len(starts), np.int64))
        node[depth][deep] = at
        done = deep[sizes[deep] == depth]
        counts[done] = n[node[depth][done]]
    return counts


def count_in_long(sums: np.ndarray, start: int, size: int, pieces: Pieces) -> int:
    """The number of pieces in the best split of one pre-token of any length.

    Only the scores that a piece can still reach are carried from step to step.
    """
    ahead = pieces.lengths[-1]
    best, used = [0.0], [0]
    for step in range(0, size, STEP):
        n = min(STEP, size - step)
        best += [-math.inf] * (n + ahead + 1 - len(best))
        used += [0] * (n + ahead + 1 - len(used))
        found = []
        for length in pieces.lengths:
            at = np.arange(min(n, size - step - length + 1))
            begins = start + step + at
            scores = pieces.scores(span_hashes(sums, begins, begins + length))
            if length == 1:
                scores = np.maximum(scores, pieces.unknown)
            at = at[scores > -np.inf]
            found.append((at, at + length, scores[at]))
        begins, ends, scores = map(np.concatenate, zip(*found, strict=True))
        order = np.argsort(begins, kind="stable")
        for b, e, score in zip(begins[order].tolist(), ends[order].tolist(), scores[order].tolist(), strict=True):
            now, fewer = best[b] + score, used[b] + 1
            if now > best[e] or now == best[e] and fewer < used[e]:
                best[e], used[e] = now, fewer
        best, used = best[n:], used[n:]
    return used[0]


def _count(scores: dict[bytes, float]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(scores)
        for piece in slices(batches, "text", SLICE_BYTES):
            data, offsets = buffer(piece.column("text"))
            starts = pre_tokens(data, offsets)
            sizes = np.diff(np.append(starts, len(data)))
            sums = prefix_sums(data)
            _, first, at = np.unique(span_hashes(sums, starts, starts + sizes), return_index=True, return_inverse=True)
            counts = np.zeros(len(first), np.int64)
            short = sizes[first] <= LONGEST
            counts[short] = count_pieces(sums, starts[first[short]], sizes[first[short]], pieces)
            counts[~short] = [count_in_long(sums, starts[k], sizes[k], pieces) for k in first[~short]]
            counts = counts[at]
            total = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
            bounds = np.searchsorted(starts, offsets)
            yield pa.record_batch([piece.column("doc_id"), pa.array(np.diff(bounds)), pa.array(np.diff(total[bounds]))],
                                  ["doc_id", "n_pre_tokens", "n_tokens"])
    return count


def count_tokens(docs: DataFrame, scores: dict[bytes, float]) -> DataFrame:
    """(doc_id, n_pre_tokens, n_tokens) of every row; ``scores`` are log-probabilities of the pieces."""
    return docs.select("doc_id", "text").mapInArrow(
        _count(scores), "doc_id long, n_pre_tokens long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents under the public 50k vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return count_tokens(read(spark, data_dir, "documents"), zipf_scores(path))
