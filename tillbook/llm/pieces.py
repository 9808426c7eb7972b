"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

Texts are cut into words in front of each run of spaces, and every distinct
word of a slice is encoded once.  The characters of all these words stand in
one flat array of symbols.  A round finds each word's pair of least rank and
merges it, from the left; where no better piece can grow out of the merged one,
all its places in the word merge at once.  Finished words leave the array, and
the rounds end when no pair is left.  The few words that take more than ROUNDS
rounds, such as very long runs of spaces, are encoded by the library itself.

This holds for BPE models that change nothing in a text but its spaces, have no
user-defined or unused pieces and fall back to bytes; others are refused.

A null text counts as empty: its ids are the begin and end ids alone.  Ids are
kept as little-endian unsigned 32-bit numbers in one binary value per text.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.tables import read
from tillbook.llm.words import buffer, mix, slices

MODEL = "piece_bpe_32k.model"
ROUNDS = 256
SPACE = "▁"
# More than any rank: no piece.
NONE = np.int64(1) << 40
# Larger slices hold fewer distinct words a byte.
SLICE_BYTES = 4 << 20
BITS = np.int64(21)

# A byte that is no part of a character becomes one replacement character.
codecs.register_error("each_byte", lambda error: ("�", error.start + 1))


class Lookup:
    """Values of 64-bit keys, in tables that each take the keys that clash in the ones before."""

    SLOTS = 18

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.tables = []
        while len(keys):
            factor = mix(np.array([len(self.tables) + 1], np.uint64)) | np.uint64(1)
            table_keys, table_values = np.full(1 << self.SLOTS, -1), np.full(1 << self.SLOTS, NONE)
            slot = self._slots(keys, factor)
            table_keys[slot], table_values[slot] = keys, values
            self.tables.append((factor, table_keys, table_values))
            clash = table_keys[slot] != keys
            keys, values = keys[clash], values[clash]

    def _slots(self, keys: np.ndarray, factor: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * factor >> np.uint64(64 - self.SLOTS)).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or NONE."""
        out = np.full(len(keys), NONE)
        for factor, table_keys, table_values in self.tables:
            slot = self._slots(keys, factor)
            np.copyto(out, table_values[slot], where=table_keys[slot] == keys)
        return out


class Model:
    """The pieces of a model file, with a table of the pairs that merge into each."""

    def __init__(self, path: str):
        import sentencepiece

        self.library = library = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = library.vocab_size()
        pieces = [library.id_to_piece(i) for i in range(self.size)]
        if any(library.is_unused(i) for i in range(self.size)) or library.normalize(" a  ﬁ ") != SPACE * 2 + "a" + SPACE * 2 + "ﬁ" + SPACE:
            raise ValueError(f"{path} changes texts or has unused pieces")
        special = {i for i in range(self.size) if library.is_control(i) or library.is_unknown(i)}
        self.bytes = np.zeros(256, np.int64)
        for i in range(self.size):
            if library.is_byte(i):
                self.bytes[int(pieces[i][1:-1], 16)] = i
        normal = {p: i for i, p in enumerate(pieces) if i not in special and not library.is_byte(i)}
        if any(a != SPACE and b == SPACE for p in normal for a, b in zip(p, p[1:], strict=False)):
            raise ValueError(f"{path} has pieces that reach over a space between words")

        scores = np.array([library.get_score(i) for i in range(self.size)])
        ranks, counts = np.unique(-scores[list(normal.values())], return_counts=True)
        rank = np.searchsorted(ranks, -scores)
        #: Whether all places of a piece in a word can merge in one round.
        self.together = np.ones(self.size, bool)
        self.symbols = np.arange(0x110000, dtype=np.int64) + self.size
        self.symbols[[ord(p) for p in normal if len(p) == 1]] = [i for p, i in normal.items() if len(p) == 1]
        merges, inside = {}, set()
        for piece, i in normal.items():
            self.together[i] &= counts[min(rank[i], len(counts) - 1)] == 1
            inside.update(zip(piece, piece[1:], strict=False))
            for k in range(1, len(piece)):
                parts = [normal.get(p, self.size + ord(p) if len(p) == 1 else None) for p in (piece[:k], piece[k:])]
                for part in parts:
                    if part is not None and part < self.size and rank[i] <= rank[part]:
                        self.together[part] = False
                if None not in parts:
                    merges[parts[0] << int(BITS) | parts[1]] = i
        merged = np.array(list(merges.values()), np.int64)
        #: Rank and piece of each pair in one number.
        self.pairs = Lookup(np.array(list(merges), np.int64), rank[merged].astype(np.int64) << BITS | merged)
        inside = np.array([ord(a) << int(BITS) | ord(b) for a, b in inside], np.int64)
        self.inside = Lookup(inside, inside)

        surface = [b"" if library.is_control(i) else " ⁇ ".encode() if library.is_unknown(i)
                   else bytes([int(p[1:-1], 16)]) if library.is_byte(i) else p.replace(SPACE, " ").encode()
                   for i, p in enumerate(pieces)]
        self.letters = np.frombuffer(b"".join(surface), np.uint8)
        self.spaced = np.array([p[:1] == SPACE for i, p in enumerate(pieces)])
        self.bounds = np.concatenate([[0], np.cumsum([len(p) for p in surface])])

    def _merge(self, symbols: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places and pieces left of ``symbols`` when no pair within a part merges, and the places of unfinished parts."""
        place, done = np.arange(len(symbols)), []
        pair = np.full(len(symbols), NONE)
        same = np.flatnonzero(parts[1:] == parts[:-1])
        pair[same] = self.pairs.get(symbols[same] << BITS | symbols[same + 1])
        for _ in range(ROUNDS):
            if not len(symbols):
                break
            starts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1]))
            sizes = np.diff(np.append(starts, len(parts)))
            least = np.minimum.reduceat(pair, starts)
            live = np.repeat(least < NONE, sizes)
            if not live.all():
                done.append((place[~live], symbols[~live]))
                symbols, parts, place, pair = symbols[live], parts[live], place[live], pair[live]
                sizes, least = sizes[least < NONE], least[least < NONE]
            if not len(symbols):
                break
            # The same rank may belong to several pieces; the leftmost one then merges alone.
            rank = least >> BITS
            found = np.flatnonzero(pair >> BITS == np.repeat(rank, sizes))
            first = np.append(True, parts[found[1:]] != parts[found[:-1]])
            piece = pair[found[first]] & ((np.int64(1) << BITS) - 1)
            run = np.append(True, np.diff(found) > 1) | first
            step = np.arange(len(found)) - np.maximum.accumulate(np.where(run, np.arange(len(found)), 0))
            found = found[first | (self.together[piece][np.cumsum(first) - 1] & (step % 2 == 0))]
            symbols[found] = pair[found] & ((np.int64(1) << BITS) - 1)
            keep = np.ones(len(symbols), bool)
            keep[found + 1] = False
            found = (np.cumsum(keep) - 1)[found]
            symbols, parts, place, pair = symbols[keep], parts[keep], place[keep], pair[keep]
            near = np.zeros(len(symbols), bool)
            near[found] = True
            near[found[found > 0] - 1] = True
            near = np.flatnonzero(near)
            pair[near] = NONE
            near = near[near + 1 < len(parts)]
            near = near[parts[near] == parts[near + 1]]
            pair[near] = self.pairs.get(symbols[near] << BITS | symbols[near + 1])
        place_done = np.concatenate([np.empty(0, np.int64), *[p for p, _ in done]])
        order = np.argsort(place_done)
        return place_done[order], np.concatenate([np.empty(0, np.int64), *[s for _, s in done]])[order], place

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, which each start with a space, and the n + 1 bounds of the words in them."""
        points = np.frombuffer(bytes(buffer(words)[0]).decode().encode("utf-32-le"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), pc.utf8_length(words).to_numpy())
        points[points == 32] = ord(SPACE)
        # No piece holds these two characters in a row, so nothing merges across.
        cut = (self.inside.get(points[:-1] << BITS | points[1:]) == NONE) | (word[1:] != word[:-1])
        parts = np.concatenate([[0], np.cumsum(cut)])[:len(points)]
        place, symbols, left = self._merge(self.symbols[points], parts)
        late = np.unique(word[left])
        if len(late):
            kept = ~np.isin(word[place], late)
            place, symbols = place[kept], symbols[kept]
        owner = word[place]
        # Characters without a piece become the ids of their bytes.
        raw = symbols >= self.size
        sizes = np.where(raw, 1 + (symbols - self.size > 0x7F) + (symbols - self.size > 0x7FF)
                         + (symbols - self.size > 0xFFFF), 1)
        ids, owner = np.repeat(symbols, sizes), np.repeat(owner, sizes)
        if raw.any():
            text = "".join(map(chr, (symbols[raw] - self.size).tolist())).encode()
            ids[np.repeat(raw, sizes)] = self.bytes[np.frombuffer(text, np.uint8)]
        if len(late):
            more = [np.array(self.library.encode(words[int(w)].as_py()[1:]), np.int64) for w in late]
            owner = np.concatenate([owner, np.repeat(late, [len(m) for m in more])])
            order = np.argsort(owner, kind="stable")
            ids, owner = np.concatenate([ids, *more])[order], owner[order]
        return ids, np.searchsorted(owner, np.arange(len(words) + 1))

    def surfaces(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in a row, and where the bytes of each id end."""
        starts = self.bounds[ids]
        lengths = self.bounds[ids + 1] - starts
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.letters[np.repeat(starts - ends + lengths, lengths) + np.arange(total)], ends


@lru_cache(maxsize=2)
def model(path: str) -> Model:
    return Model(path)


def spaced(texts: pa.Array) -> pa.Array:
    """``texts`` with a space in front of those that are neither null nor empty."""
    texts = pc.fill_null(texts, "")
    return pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise(" ", texts, ""))


def distinct_words(texts: pa.Array, ascii_only: bool = False) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of ``texts``, the word at each place, and the bounds of the texts in these places.

    A word starts at a space after something else; with ``ascii_only``, after a
    visible ASCII character.
    """
    data, offsets = buffer(texts)
    if not len(data):
        return pa.array([], pa.string()), np.empty(0, np.int64), offsets
    before = (data[:-1] > 32) & (data[:-1] < 127) if ascii_only else data[:-1] != 32
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = before & (data[1:] == 32)
    starts[offsets] = True
    cuts = np.flatnonzero(starts)
    found = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)),
                                        pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
    return found.dictionary, found.indices.to_numpy().astype(np.int64), np.searchsorted(cuts, offsets)


def gathered(bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the items of the ``chosen`` lists, one list after another, and the ends of these lists."""
    sizes = (bounds[1:] - bounds[:-1])[chosen]
    ends = np.cumsum(sizes)
    return np.repeat(bounds[:-1][chosen] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0), ends


def _encode(path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = model(path)
        begin, end = pieces.library.bos_id(), pieces.library.eos_id()
        for batch in slices(batches, "text", SLICE_BYTES):
            texts = spaced(pc.replace_substring(batch.column("text"), SPACE, " "))
            distinct, at, firsts = distinct_words(texts)
            ids, bounds = pieces.encode_words(distinct)
            places, ends = gathered(bounds, at)
            ends = np.concatenate([[0], ends])[firsts]
            rows = np.arange(batch.num_rows)
            framed = np.empty(len(places) + 2 * batch.num_rows, "<u4")
            framed[np.arange(len(places)) + 2 * np.repeat(rows, np.diff(ends)) + 1] = ids[places]
            framed[ends[:-1] + 2 * rows], framed[ends[1:] + 2 * rows + 1] = begin, end
            ends = ends + 2 * np.arange(batch.num_rows + 1)
            packed = pa.Array.from_buffers(pa.binary(), batch.num_rows, [
                None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(framed)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.diff(ends)), packed],
                                             [*batch.schema.names, "n_tokens", "ids"])
    return encode


def _decode(path: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = model(path)
        for batch in slices(batches, "ids"):
            packed, offsets = buffer(batch.column("ids"))
            ids = packed.view("<u4").astype(np.int64)
            letters, tokens = pieces.surfaces(ids)
            ends = np.concatenate([[0], tokens])[offsets // 4]
            # The space in front of the first word is not part of the text.
            starts = ends[:-1][np.diff(ends) > 0]
            keep = np.ones(len(letters), bool)
            keep[starts] = ~pieces.spaced[ids[np.searchsorted(tokens, starts, "right")]]
            ends = np.concatenate([[0], np.cumsum(keep)])[ends]
            texts = pa.Array.from_buffers(pa.binary(), batch.num_rows, [
                None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(letters[keep])])
            try:
                texts = texts.cast(pa.string())
            except pa.ArrowInvalid:  # ids that cut a character in two
                texts = pa.array([t.as_py().decode("utf-8", "each_byte") for t in texts], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])
    return decode


def encode(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with n_tokens and ids of the column text, begin and end ids included, by that model file.

    Columns of these names that ``docs`` already has are replaced.
    """
    docs = docs.drop("n_tokens", "ids")
    schema = docs.select("*", F.lit(0).cast("long").alias("n_tokens"), F.lit(b"").alias("ids")).schema
    return docs.mapInArrow(_encode(path), schema)


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with the text of its column ids as decoded.

    Bytes that form no character become a replacement character each.
    """
    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(_decode(path), encoded.select("*", F.lit("").alias("decoded")).schema)


def model_path() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def piece_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document."""
    path = model_path()
    ids = encode(read(spark, data_dir, "documents").select("doc_id", "text"), path).drop("text")
    return decode(ids, path).select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                                    F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
