"""SentencePiece encoding against the library, and token alignment against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest

from tillbook.llm import alignment, bpe, pieces

ODD = [None, "", " ", "  ", "▁", "a ▁ b", "it's  \t 12,5\n\n", "<|endoftext|> <s> </s> <0x0A>", "\0x", "中文字符 日本語" * 40,
       "😀👍🏽 é　ü", " " * 3000 + "x", "x" * 3000, "ab" * 900, "one two", "one two"]


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(4)
    letters = ["a", "b", "th", "er", "in", " ", "  ", "é", "ß", "-", "==", "1", "\n", "　", "▁"]
    weights = [4] * 14 + [0.05]
    mixed = ["".join(pick.choices(letters, weights, k=pick.randint(1, 90))) for _ in range(400)]
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(ODD + mixed)],
                                 "doc_id long, text string, ids string, links string")


@pytest.fixture(scope="module")
def library():
    return pieces.model(pieces.model_path()).library


def test_pieces_equal_the_library(docs, library):
    path = pieces.model_path()
    encoded = pieces.encode(docs, path)
    assert encoded.columns == ["doc_id", "text", "links", "n_tokens", "ids"]
    for r in pieces.decode(encoded, path).collect():
        ids = library.encode(r.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids)


def test_any_ids_decode(spark, library):
    pick = random.Random(5)
    kinds = [lambda: 0, lambda: 3 + pick.randrange(256), lambda: 259, lambda: pick.randrange(3, library.vocab_size())]
    rows = [[pick.choice(kinds)() for _ in range(pick.randint(0, 9))] for _ in range(300)]
    table = spark.createDataFrame([(bytearray(np.array(r, "<u4").tobytes()),) for r in rows], "ids binary")
    for r in pieces.decode(table, pieces.model_path()).collect():
        assert r.decoded == library.decode(np.frombuffer(r.ids, "<u4").tolist())


def groups(text: str | None, byte_level, library) -> list[tuple[list[int], list[int]]]:
    """Groups of ids between the offsets where tokens of both tokenizers end."""
    letters = {v: bytes([b]) for v, b in bpe._letters().items()}
    first = byte_level.encode(" " + (text or ""), add_special_tokens=False).ids
    second = library.encode(text or "")
    sides = [(first, [b"".join(letters[c] for c in byte_level.id_to_token(i)) for i in first]),
             (second, [bytes([int(p[1:-1], 16)]) if library.is_byte(i) else p.replace("▁", " ").encode()
                       for i in second for p in [library.id_to_piece(i)]])]
    if not text or any(b"".join(raw) != (" " + text).encode() for _, raw in sides):
        return []
    ends = [np.cumsum([len(r) for r in raw]).tolist() for _, raw in sides]
    common = sorted(set(ends[0]) & set(ends[1]))
    found = [([], []) for _ in common]
    for side, (ids, _) in enumerate(sides):
        for i, end in zip(ids, ends[side], strict=True):
            found[bisect_left(common, end)][side].append(i)
    return found


def test_alignment_equals_brute_force(docs, library):
    from tokenizers import Tokenizer

    byte_level = Tokenizer.from_file(bpe.tokenizer_path())
    byte_level.encode_special_tokens = True
    found = {r.doc_id: groups(r.text, byte_level, library) for r in docs.collect()}
    links = {i: [(a, b) for g in gs for a in g[0] for b in g[1]] for i, gs in found.items()}
    held = Counter(pair for ls in links.values() for pair in set(ls))
    most: dict[int, int] = {}
    for (a, _), n in held.items():
        most[a] = max(most.get(a, 0), n)
    out = alignment.score(alignment.align(docs, bpe.tokenizer_path(), pieces.model_path()))
    assert out.columns == ["doc_id", "text", "ids", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    rows = out.collect()
    assert sorted(r.doc_id for r in rows) == sorted(found)
    for r in rows:
        gs, ls = found[r.doc_id], links[r.doc_id]
        assert r.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in gs)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(a) for a, _ in gs), sum(len(b) for _, b in gs), len(gs), len(ls))
        assert (r.n_best, r.count_sum) == (sum(held[p] == most[p[0]] for p in ls), sum(held[p] for p in ls))


def test_rare_pairs_are_scored_by_a_shuffle(docs, monkeypatch):
    """Where no pair counts as frequent, all are joined by key, with the same result."""
    aligned = alignment.align(docs, bpe.tokenizer_path(), pieces.model_path()).select("doc_id", "links")
    wanted = sorted(alignment.score(aligned).collect())
    monkeypatch.setattr(alignment, "FREQUENT", 1)
    assert sorted(alignment.score(aligned).collect()) == wanted


def test_empty_tables(docs):
    none = docs.limit(0)
    path = pieces.model_path()
    assert pieces.decode(pieces.encode(none, path), path).count() == 0
    assert alignment.score(alignment.align(none, bpe.tokenizer_path(), path)).count() == 0
