"""Byte-level BPE encoding and decoding with reuse of chunks that texts share.

A rolling hash cuts texts into chunks at places chosen by their content, so a
passage copied into another document falls into the same chunks there.  A chunk
is encoded once per task and its ids are reused.  The text around each chunk
join is a part of its own, from the last settled boundary on the left to the
first one on the right: between a visible ASCII character and white space no
token can reach across, so each part is encoded once and all ids together are
those of the whole text.  Where a chunk has no settled boundary, the part around
the join grows over it.

A null text counts as empty.  Encoded ids are kept as little-endian unsigned
32-bit numbers in one binary value per text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.tables import read
from tillbook.llm.words import buffer, prefix_sums, rolling, slices

WINDOW = 16
# One place in 2 ** CUT_BITS ends a chunk.
CUT_BITS = 10
CACHE_BYTES = 32 << 20
TOKENIZER = "byte_bpe_50k.json"
# The byte-level split of words, numbers, signs and white space.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, all others for the
    letters from 256 on, in order.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """The encoder and the byte strings of all ids of one tokenizer file."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in piece): i
                 for piece, i in spec["model"]["vocab"].items() if piece not in special}
        self.encoding = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        pieces = {i: p for p, i in ranks.items()} | {i: s.encode() for s, i in special.items()}
        ordered = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.letters = np.frombuffer(b"".join(ordered), np.uint8)
        self.bounds = np.concatenate([[0], np.cumsum([len(p) for p in ordered])])
        self.cache: dict[bytes, np.ndarray] = {}
        self.cached = 0

    def encode(self, part: bytes) -> np.ndarray:
        """The ids of one part, from the cache if another text had it."""
        ids = self.cache.get(part)
        if ids is None:
            text = part.decode("utf-8", "replace")
            ids = self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4")
            self.cached += len(part)
            if self.cached > CACHE_BYTES:
                self.cache, self.cached = {}, len(part)
            self.cache[part] = ids
        return ids

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in a row, and where the bytes of each id end."""
        starts = self.bounds[ids]
        lengths = self.bounds[ids.astype(np.int64) + 1] - starts
        ends = np.cumsum(lengths)
        return self.letters[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)], ends


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def _parts(texts: pa.Array) -> tuple[memoryview, np.ndarray, np.ndarray]:
    """The bytes of all texts and the bounds of the parts to encode, with each text's first part."""
    data, offsets = buffer(texts)
    sums = prefix_sums(data)
    cuts = np.flatnonzero(rolling(sums, WINDOW) >> np.uint64(64 - CUT_BITS) == 0) + WINDOW
    space = (data == 32) | ((data >= 9) & (data <= 13))
    visible = (data > 32) & (data < 127)
    settled = np.flatnonzero(visible[:-1] & space[1:]) + 1
    # Parts end at the last settled boundary before a cut and at the first one behind it.
    after = np.searchsorted(settled, cuts)
    ends = np.concatenate([settled[after[after > 0] - 1], settled[after[after < len(settled)]]])
    bounds = np.unique(np.concatenate([offsets, ends]))
    return memoryview(data), bounds, np.searchsorted(bounds, offsets)


def _encode(path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = codec(path)
        for piece in slices(batches, "text"):
            data, bounds, firsts = _parts(piece.column("text"))
            parts = [tokenizer.encode(bytes(data[b:e])) for b, e in zip(bounds[:-1], bounds[1:], strict=True)]
            sizes = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
            ids = np.concatenate([np.empty(0, "<u4"), *parts]).astype("<u4")
            ends = sizes[firsts]
            packed = pa.Array.from_buffers(pa.binary(), piece.num_rows, [
                None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [*piece.columns, pa.array(np.diff(ends)), packed],
                [*piece.schema.names, "n_tokens", "ids"])
    return encode


def _decode(path: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = codec(path)
        for piece in slices(batches, "ids"):
            packed, offsets = buffer(piece.column("ids"))
            letters, ends = tokenizer.decode(packed.view("<u4"))
            ends = np.concatenate([[0], ends])[offsets // 4]
            texts = pa.Array.from_buffers(pa.binary(), piece.num_rows, [
                None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(letters)])
            try:
                texts = texts.cast(pa.string())
            except pa.ArrowInvalid:  # ids that cut a character in two
                texts = pa.array([t.as_py().decode("utf-8", "replace") for t in texts])
            yield pa.RecordBatch.from_arrays([*piece.columns, texts], [*piece.schema.names, "decoded"])
    return decode


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with n_tokens and ids of the column text, by the tokenizer file of that path."""
    docs = docs.drop("n_tokens", "ids")
    schema = docs.select("*", F.lit(0).cast("long").alias("n_tokens"), F.lit(b"").alias("ids")).schema
    return docs.mapInArrow(_encode(tokenizer), schema)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with the text of its column ids as decoded."""
    encoded = encoded.drop("decoded")
    schema = encoded.select("*", F.lit("").alias("decoded")).schema
    return encoded.mapInArrow(_decode(tokenizer), schema)


def tokenizer_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document."""
    path = tokenizer_path()
    ids = encode(read(spark, data_dir, "documents").select("doc_id", "text"), path).drop("text")
    return decode(ids, path).select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                                    F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
