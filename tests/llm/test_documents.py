"""Document operators against brute force, on small rows with odd ones among them.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillbook.llm import bpe, decontaminate, language, minhash, suffixes, tables

SCHEMA = "doc_id long, text string, lang string, ids string, spans string"
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdeéñ", k=pick.randint(2, 7))) for _ in range(n)]


def texts() -> list[str | None]:
    base, passage = prose(1, 120), prose(2, 60)
    near = [*base[:50], "changed", *base[51:]]
    return [None, "", " \n ", "!!!", "one two", "one two", " ".join(base), " ".join(base).upper().lower(), " ".join(near),
            " ".join(prose(3, 40) + passage + prose(4, 40)), " ".join(prose(5, 40) + passage + prose(6, 40)),
            " ".join(prose(7, 3000)), "İstanbul ΑΣ.Β <|endoftext|> it's  \t 12,5 " * 5, "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "clash", "clash") for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[9], (None, "no id here at all", None, None, None)], SCHEMA)


def shingle_set(text: str | None) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(CAPITALS))
    return frozenset(tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))) if found else frozenset()


def test_near_duplicates(docs):
    rows = [(r.doc_id, shingle_set(r.text)) for r in docs.collect()]
    group = {i: {i} for i, _ in rows}
    for (a, x), (b, y) in combinations(rows, 2):
        if x and y and 100 * len(x & y) >= 75 * len(x | y):
            joined = group[a] | group[b]
            group.update(dict.fromkeys(joined, joined))
    found = minhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    sizes = dict(rows)
    for r in found:
        assert r.n_shingles == len(sizes[r.doc_id])
        assert r.component_id == (min(group[r.doc_id]) if r.doc_id is not None else None)
    left = minhash.keep_one(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == [0, 1, 2, 3, 4, 6, 9, 10, 11, 12, 13]


def test_whole_texts_are_shuffled_once_to_keep_one(spark, docs, capsys):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        minhash.keep_one(docs).explain("formatted")
    finally:
        spark.conf.set(limit, before)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert sum("text#" in columns or "first#" in columns for columns in shuffled) == 1


def minhash_keyed(docs):
    return decontaminate.keyed(docs.select("text"))


def test_contamination_equals_a_scan(spark, docs):
    items = spark.createDataFrame([("a", " ".join(prose(2, 15))), ("b", "ONE, two"), ("c", None), ("d", "..."),
                                   ("b", "ONE, two"), ("e", "αΣ β")], "item_id string, text string")

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(CAPITALS))
    windows = {(i, tuple(w[k:k + 10])) for i, t in items.collect() if (w := split(t)) for k in range(max(1, len(w) - 9))}
    found = {r.text_key: r for r in decontaminate.contamination(minhash_keyed(docs), items).collect()}
    for r in decontaminate.keyed(docs).collect():
        w, hit, named = split(r.text), set(), set()
        for item, window in windows:
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    named.add(item)
        got = found.get(r.text_key)
        assert (got.n_hit, got.item_ids) == (len(hit), sorted(named)) if hit else got is None
    assert decontaminate.keep_clean(docs, items).columns == docs.columns
    assert decontaminate.near_matches(docs, items).where("item_id = 'a'").count() > 0


def test_tokens_equal_the_library_and_decode(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER)
    library = Tokenizer.from_file(path)
    out = bpe.decode(bpe.encode(docs, path), path).collect()
    assert len(out) == docs.count()
    for r in out:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_languages_and_mixtures(spark):
    words = {"aa": "the of and with", "bb": "der und nicht ein", "cc": "los que para como"}
    pick = random.Random(3)
    rows = [(k, " ".join(pick.choices(words[lang].split(), k=80)), lang) for k, lang in enumerate([*words] * 20)]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = rows[0][1] + " " + rows[1][1][:150]
    asked = spark.createDataFrame([(0, rows[2][1], "x"), (1, None, "x"), (2, "12 ?!", "x"), (3, mixed, "x"), (4, "", "x")],
                                  "doc_id long, text string, score string")
    found = {r.doc_id: r for r in language.predict(asked, model).collect()}
    assert [found[i].lang_pred for i in range(5)] == ["cc", "und", "und", "aa", "und"]
    assert found[0].score == 1 and 0.5 < found[3].score < 0.9
    nothing = language.learn(asked.select("text", "score").withColumnRenamed("score", "lang").limit(0))
    assert {r.lang_pred for r in language.predict(asked, nothing).collect()} == {"und"}


def test_a_prediction_depends_on_its_own_text_alone(spark):
    rows = [(k, t, lang) for k in range(20) for t, lang in (("ab", "aa"), ("d", "bb"), ("xyz", "cc"))]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = ["d", "ab", "xyz", "x", "b", "ab ab d"]

    def found(order):
        table = spark.createDataFrame([(t,) for t in order], "text string").coalesce(1)
        return {r.text: (r.lang_pred, r.score) for r in language.predict(table, model).collect()}
    alone = {t: found([t])[t] for t in texts}
    assert found(texts) == found(texts[::-1]) == alone


def test_rare_languages_are_learned(spark):
    rows = [(k, "the of and with", "aa") for k in range(4000)] + [(9000 + k, "der und nicht ein", "bb") for k in range(8)]
    langs, _ = language.learn_from_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), rows=40)
    assert langs == ["aa", "bb"]


def test_texts_without_any_label_stay(docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = language.keep_known(unlabelled)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted([*range(4, 14), 9])
    assert kept.where("doc_id IS NULL").count() == 1


def test_repeated_bytes_go(docs):
    rows = docs.collect()
    seen: dict[bytes, int] = {}
    for r in rows:
        raw = (r.text or "").encode()
        for k in range(len(raw) - 199):
            seen[raw[k:k + 200]] = seen.get(raw[k:k + 200], 0) + 1

    def left(text):
        raw, covered = (text or "").encode(), set()
        for k in range(len(raw) - 199):
            if seen[raw[k:k + 200]] > 1:
                covered.update(range(k, k + 200))
        return hashlib.sha1(bytes(b for i, b in enumerate(raw) if i not in covered)).hexdigest()
    got = sorted((str(r.doc_id), hashlib.sha1(r.kept).hexdigest()) for r in suffixes.remove_repeats(docs).collect())
    assert got == sorted((str(r.doc_id), left(r.text)) for r in rows)


def test_bands_with_the_same_sets_are_compared_once(spark):
    rows = [(1, 10), (1, 11), (2, 10), (2, 11), (3, 10), (3, 12), (4, 10), (4, 11), (4, 12)]
    kept = minhash._distinct_bands(spark.createDataFrame(rows, "band long, set_id long")).collect()
    assert sorted(map(tuple, kept)) == [row for row in rows if row[0] != 2]


def test_sets_that_are_all_alike_get_fewer_links_than_sets(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 16)
    alike = [(k, [*range(90), 1000 + k]) for k in range(60)]
    apart = [(k, [*range(60), *range(1000 * k, 1000 * k + 31)]) for k in range(60, 70)]
    sets = spark.createDataFrame(alike + apart, "set_id long, shingles array<long>")
    members = sets.select(F.lit(1).alias("band"), "set_id", F.size("shingles").alias("n"), F.col("set_id").alias("component"))
    blocks = minhash._block_pairs(members, sets)
    links = blocks.mapInArrow(minhash._linked(75), "a long, b long")
    assert links.count() < 70 * 70 / 16
    found = {r.node: r.component for r in minhash.components(links).collect()}
    assert found == dict.fromkeys(range(60), 0)


def test_arrow_batches_are_bounded_by_bytes(spark):
    """Long texts must not come in batches that hold thousands of them."""
    texts = tables.stored(spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text")), "texts")
    sizes = texts.coalesce(1).mapInArrow(
        lambda batches: (pa.record_batch([pa.array([batch.nbytes])], ["size"]) for batch in batches), "size long")
    assert sizes.agg(F.max("size")).first()[0] < 2 * tables.BATCH_BYTES


def test_strings_round_frequent_runs_are_found(docs, monkeypatch):
    kept = [sorted((str(r.doc_id), r.kept) for r in suffixes.remove_repeats(docs).collect())]
    monkeypatch.setattr(suffixes, "FREQUENT", 1)
    kept.append(sorted((str(r.doc_id), r.kept) for r in suffixes.remove_repeats(docs).collect()))
    assert kept[0] == kept[1]


def test_finding_repeats_stores_less_than_the_texts(spark, tmp_path, monkeypatch):
    # Made-up texts: each shares its middle with nine others.
    draw = random.Random(5)
    shared = ["".join(draw.choices("abcdefgh ", k=2000)) for _ in range(10)]
    texts = ["".join(draw.choices("abcdefgh ", k=500)) + shared[k % 10] + str(k) for k in range(100)]
    monkeypatch.setattr(tables, "new_run_dir", lambda _, job: str(tmp_path / job / str(draw.random())))
    rows = suffixes.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(len(r.kept) <= 503 for r in rows)
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < sum(map(len, texts))
