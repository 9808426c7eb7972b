"""Language identification that allows for texts in several languages.

Every language has likelihoods of hashed byte trigrams, learned from labelled
rows.  A text is cut into stretches of 64 bytes; expectation-maximisation
estimates the share of each language in the text from the stretches'
likelihoods.  Languages are then taken out one by one, the smallest share
first, as long as the likelihood, less a penalty per language, rises.

Null texts and texts without a letter get ``und`` and score 0, as do all texts
when no labelled row exists.  Equal shares go to the first language by name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.tables import read
from tillbook.llm.words import buffer, slices

BUCKETS = 1 << 16
STRETCH = 64
STEPS = 8
# About so many labelled rows, chosen by a hash of their id, are enough to learn from.
TRAINING_ROWS = 20_000

# ASCII letters in lower case; digits, signs and white space all count as one gap.
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = 32
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bucket of the trigram that starts at each byte; gaps follow the end of a text."""
    folded = np.concatenate([_FOLD[data], np.full(2, 32, np.uint32)])
    second, third = folded[1:-1].copy(), folded[2:].copy()
    last = offsets[1:][np.diff(offsets) > 0] - 1
    second[last] = third[last] = 32
    third[last[last > 0] - 1] = 32
    packed = folded[:-2] | second << np.uint32(8) | third << np.uint32(16)
    return packed * np.uint32(0x9E3779B1) >> np.uint32(16)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for piece in slices(batches, "text"):
        data, offsets = buffer(piece.column("text"))
        grams = _trigrams(data, offsets)
        for lang, b, e in zip(piece.column("lang").to_pylist(), offsets[:-1], offsets[1:], strict=True):
            counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            counts[lang] += np.bincount(grams[b:e], minlength=BUCKETS)
    for lang, found in counts.items():
        at = np.flatnonzero(found)
        yield pa.record_batch([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(found[at])],
                              ["lang", "bucket", "n"])


def learn(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in order of name and the log-likelihood of each bucket in each of them.

    The driver gets one number per bucket and language, however many rows
    there are.
    """
    sums = (labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
            .mapInArrow(_count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(sums["lang"].unique())
    counts = np.full((BUCKETS, len(langs)), 0.5)
    counts[sums["bucket"].to_numpy(int), np.searchsorted(langs, sums["lang"].to_numpy(str))] += sums["n"].to_numpy(float)
    return langs, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def _shares(like: np.ndarray, starts: np.ndarray, owner: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the languages in each text after some steps, and the texts' log-likelihoods."""
    sizes = np.diff(np.append(starts, len(like)))[:, None]
    for _ in range(STEPS):
        joint = like * share[owner]
        total = np.maximum(joint.sum(axis=1, keepdims=True), 1e-300)
        share = np.add.reduceat(joint / total, starts) / sizes
    total = np.maximum((like * share[owner]).sum(axis=1), 1e-300)
    return share, np.add.reduceat(np.log(total), starts)


def mixture(scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Shares of the languages in texts whose stretches have these log-likelihoods."""
    owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(scores))))
    like = np.exp((scores - scores.max(axis=1, keepdims=True)).astype(np.float64))
    langs = scores.shape[1]
    share, best = _shares(like, starts, owner, np.full((len(starts), langs), 1 / langs))
    penalty = 0.5 * np.log(np.bincount(owner) + 1) + 1
    for _ in range(langs - 1):
        smaller = share.copy()
        smaller[np.arange(len(share)), np.where(share > 0, share, 2).argmin(axis=1)] = 0
        left = smaller.sum(axis=1, keepdims=True)
        smaller = np.divide(smaller, left, out=share.copy(), where=left > 0)
        smaller, now = _shares(like, starts, owner, smaller)
        better = (now + penalty > best) & (left[:, 0] > 0)
        if not better.any():
            break
        share[better], best[better] = smaller[better], now[better]
    return share


def _predict(langs: list[str], table: np.ndarray):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*langs, "und"], dtype=object)
        for piece in slices(batches, "text"):
            data, offsets = buffer(piece.column("text"))
            known = np.flatnonzero(np.diff(offsets) * piece.column("_lettered").to_numpy(zero_copy_only=False))
            best, score = np.full(piece.num_rows, len(langs)), np.zeros(piece.num_rows)
            if len(known) and langs:
                begins = [np.arange(offsets[d], offsets[d + 1], STRETCH) for d in known]
                firsts = np.concatenate([[0], np.cumsum([len(b) for b in begins])[:-1]])
                # Texts without a letter lie between; their bytes end a stretch but belong to none.
                marks = np.unique(np.concatenate([*begins, offsets[:-1][np.diff(offsets) > 0]]))
                sums = np.add.reduceat(table[_trigrams(data, offsets)], marks)
                share = mixture(sums[np.searchsorted(marks, np.concatenate(begins))], firsts)
                best[known], score[known] = share.argmax(axis=1), share.max(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*piece.columns, pa.array(names[best], pa.string()), pa.array(np.minimum(score, 1.0))],
                [*piece.schema.names, "lang_pred", "score"])
    return predict


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``docs`` with lang_pred, the language with the largest share of text, and that share as score."""
    docs = docs.drop("lang_pred", "score").withColumn(
        "_lettered", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.mapInArrow(_predict(*model), schema).drop("_lettered")


def held_out():
    """Whether a row is kept from learning: one id in four, by checksum; rows without id are not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_from_documents(docs: DataFrame, rows: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """The model of about ``rows`` labelled documents outside the held-out part, as many of each language as there are.

    Each language may take an equal part of ``rows``, so a rare one keeps all of its documents.
    The broadcast sizes are one number per language, far less than the model itself holds.
    """
    usable = docs.where(~held_out() & F.col("doc_id").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    sizes = usable.groupBy("lang").agg(F.count("*").alias("size"))
    part = F.lit(rows) / F.greatest(F.lit(1), sizes.agg(F.count("*")).scalar())
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part / F.col("size") * 1_000_000
    return learn(usable.join(F.broadcast(sizes), "lang").where(chosen))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned outside the held-out part."""
    docs = read(spark, data_dir, "documents")
    out = predict(docs.select("doc_id", "text"), learn_from_documents(docs))
    return out.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def keep_known(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose language can't be told.

    Where no labels name a language, every text with a letter stays.
    """
    model = learn_from_documents(docs)
    if not model[0]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return predict(docs, model).where("lang_pred <> 'und'").select(*docs.columns)
