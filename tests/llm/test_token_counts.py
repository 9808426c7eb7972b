"""Token counts against a plain dynamic programme over each pre-token."""

from __future__ import annotations

import re

import numpy as np

from tillbook.llm import token_counts
from tillbook.llm.token_counts import count_tokens

SCORES = {b"a": -3.0, b"b": -3.5, b"ab": -4.0, b" a": -4.0, b"abab": -9.0, b" ": -2.0, b"\n": -2.0,
          b"ba": -5.0, "é".encode(): -4.0, b"12": -3.0, "漢".encode(): -4.0, "字漢".encode(): -6.0, b"-" * 70: -9.0}


def best_split(word: bytes) -> int:
    ways = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        options = [(ways[end - 1][0] - min(SCORES.values()), ways[end - 1][1] + 1)]
        options += [(ways[b][0] - SCORES[word[b:end]], ways[b][1] + 1) for b in range(end) if word[b:end] in SCORES]
        ways.append(min(options))
    return ways[-1][1]


def split(text: str) -> list[bytes]:
    found = re.findall(rb" ?[A-Za-z\x80-\xff]+| ?[0-9]+| ?[^\sA-Za-z0-9\x80-\xff]+|\s+?(?= ?[^\s])(?! [^\s]\Z)|\s+",
                       (text or "").encode())
    runs: list[bytes] = []
    for part in found:  # white space before a word is one run, without the word's own space
        if runs and part.isspace() and runs[-1].isspace():
            runs[-1] += part
        else:
            runs.append(part)
    return runs


def test_counts_equal_a_plain_programme(spark):
    texts = ["abab ab", " a  b", "ab\n\n ab ", "", None, "éé12 123", "ab" * 100, "   ", "a ", "--a!", "abab ab", "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in count_tokens(docs, SCORES).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = split(text)
        assert rows[i].n_pre_tokens == len(words), (text, words)
        assert rows[i].n_tokens == sum(map(best_split, words)), text


def test_long_runs_are_scored_whole(spark, monkeypatch):
    texts = ["漢字" * 40, "b" + "ab" * 100, "-" * 150, " " * 200 + "ab", "ab" * 32 + "é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in count_tokens(docs, SCORES).collect():
        words = split(texts[r.doc_id])
        assert (r.n_pre_tokens, r.n_tokens) == (len(words), sum(map(best_split, words))), texts[r.doc_id]
    # Steps far shorter than the run, and than the longest piece, change nothing.
    monkeypatch.setattr(token_counts, "STEP", 7)
    pieces = token_counts.Pieces(SCORES)
    for run in (t.encode() for t in texts[:3]):
        sums = token_counts.prefix_sums(np.frombuffer(run, np.uint8))
        assert token_counts.count_in_long(sums, 0, len(run), pieces) == best_split(run)


def test_no_rows_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, n_tokens string")
    assert count_tokens(docs, SCORES).count() == 0
