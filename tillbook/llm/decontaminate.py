"""Finding benchmark text in training documents with a positional inverted index.

The index keeps the positions of terms in the training texts.  For each phrase
of the benchmark the lists of its rarest terms are shifted by their place in
the phrase and intersected; what is left is confirmed word for word.  A phrase
with a term that no document has is dropped before any list is read.  Terms are
words in capitals, which Spark maps fast and letter by letter, so equal words
always have equal terms.

Words are runs of ASCII letters and digits and of all characters beyond ASCII;
ASCII capitals are lower-cased.  Null texts have no words.  Documents with equal
texts share their postings and get equal results.  Benchmark rows that repeat an
item count once; rows without item_id mark words but name no item.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.tables import read, stored

GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GAPS_IN_CAPITALS = r"[\x00-\x2F\x3A-\x40\x5B-\x7F]+"
WINDOW = 10
RAREST = 2


def words(text: str) -> Column:
    """The words of a text column, in order."""
    return F.array_remove(F.split(F.translate(F.col(text), ascii_uppercase, ascii_lowercase), GAPS), "")


def terms(text: str) -> Column:
    """The terms of a text column, one for each word."""
    return F.array_remove(F.split(F.upper(text), GAPS_IN_CAPITALS), "")


def phrases(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item_id, phrase, size, words): every run of ``window`` words; shorter items are one phrase."""
    found = items.select("item_id", words("text").alias("w")).where(F.size("w") > 0)
    last = F.greatest(F.size("w") - window + 1, F.lit(1))
    runs = found.select("item_id", "w", F.explode(F.sequence(F.lit(1), last)).alias("at")) \
        .select("item_id", F.slice("w", F.col("at"), window).alias("words"))
    return runs.select("item_id", F.xxhash64("words").alias("phrase"), F.size("words").alias("size"),
                       "words").distinct()


def phrase_words(found: DataFrame) -> DataFrame:
    """(phrase, size, offset, word, term) of a table of phrases."""
    return found.dropDuplicates(["phrase"]) \
        .select("phrase", "size", F.posexplode("words").alias("offset", "word")) \
        .withColumn("term", F.upper("word"))


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with text_key, by which equal texts are one."""
    return docs.withColumn("text_key", F.xxhash64("text"))


def postings(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(term, text_key, pos) of the terms in ``wanted`` in all texts."""
    return (docs.select("text_key", F.posexplode(terms("text")).alias("pos", "term"))
            .join(stored(wanted.select("term").distinct(), "terms"), "term", "left_semi"))


def rarest_terms(docs: DataFrame, parts: DataFrame, keep: int = RAREST) -> DataFrame:
    """The ``keep`` rarest terms of each phrase that can occur, from its ``phrase_words``.

    How often a term occurs is counted over all documents.  ``bit`` marks a term
    among those of its phrase, and ``wanted`` has the bits of all of them.
    """
    vocabulary = stored(parts.select("term").distinct(), "terms")
    counts = docs.select(F.explode(terms("text")).alias("term")).join(vocabulary, "term", "left_semi") \
        .groupBy("term").count()
    known = parts.join(stored(counts, "terms"), "term")
    per_phrase = Window.partitionBy("phrase")
    return (known.withColumn("known", F.count("*").over(per_phrase))
            .withColumn("rank", F.row_number().over(per_phrase.orderBy("count", "offset")))
            .where((F.col("known") == F.col("size")) & (F.col("rank") <= keep))
            .select("phrase", "size", "offset", "term", F.expr("shiftleft(1, rank - 1)").alias("bit"),
                    F.expr(f"shiftleft(1, least(size, {keep})) - 1").alias("wanted")))


def occurrences(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(text_key, phrase, size, start) wherever a phrase stands word for word.

    ``docs`` has text_key and text, ``found`` is a table of phrases.
    """
    parts = stored(phrase_words(found), "phrases")
    rare = stored(rarest_terms(docs, parts), "phrases")
    index = stored(postings(docs, rare), "postings")
    starts = (index.join(rare, "term").where("pos >= offset")
              .groupBy("text_key", "phrase", "size", "wanted", (F.col("pos") - F.col("offset")).alias("start"))
              .agg(F.bit_or("bit").alias("n")).where("n = wanted")
              .select("text_key", "phrase", "size", "start"))
    starts = stored(starts, "phrases")
    texts = docs.join(stored(starts.select("text_key").distinct(), "phrases"), "text_key", "left_semi") \
        .dropDuplicates(["text_key"])
    tokens = texts.select("text_key", F.posexplode(words("text")).alias("pos", "word"))
    expected = starts.join(parts.drop("size", "term"), "phrase") \
        .withColumn("pos", F.col("start") + F.col("offset"))
    return (expected.join(tokens, ["text_key", "pos", "word"])
            .groupBy("text_key", "phrase", "size", "start").count()
            .where("count = size").drop("count"))


def near_matches(docs: DataFrame, items: DataFrame, within: int = 2 * WINDOW) -> DataFrame:
    """(item_id, text_key, near) where the rarest terms of a phrase stand together in any order.

    All of them lie in a stretch of at most ``within`` words, which begins at
    most half of that after the word numbered ``near``.
    """
    docs, found = keyed(docs.select("text")), stored(phrases(items), "phrases")
    rare = stored(rarest_terms(docs, stored(phrase_words(found), "phrases")), "phrases")
    step = within // 2
    first = F.greatest(F.floor(F.col("pos") / step) - 1, F.lit(0))
    index = postings(docs, rare).select(
        "term", "text_key", F.explode(F.sequence(first, F.floor(F.col("pos") / step))).alias("part"))
    together = index.join(rare, "term").groupBy("text_key", "phrase", "part", "wanted") \
        .agg(F.bit_or("bit").alias("n")).where("n = wanted")
    return together.join(found, "phrase").select("item_id", "text_key", (F.col("part") * step).alias("near")).distinct()


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(text_key, n_hit, item_ids) of the texts that hold a phrase of the benchmark."""
    found = stored(phrases(items), "phrases")
    at = stored(occurrences(docs, found), "phrases")
    words_hit = at.select("text_key", F.explode(F.expr("sequence(start, start + size - 1)")).alias("pos")) \
        .distinct().groupBy("text_key").agg(F.count("*").alias("n_hit"))
    named = at.select("text_key", "phrase").distinct() \
        .join(found.select("phrase", F.col("item_id").cast("string").alias("item")), "phrase") \
        .groupBy("text_key").agg(F.sort_array(F.collect_set("item")).alias("item_ids"))
    return words_hit.join(named, "text_key")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in a benchmark phrase, and how many items it shows."""
    docs = keyed(read(spark, data_dir, "documents").select("doc_id", "text"))
    hits = stored(contamination(docs, read(spark, data_dir, "benchmark")), "contamination")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    items = F.coalesce("item_ids", F.array().cast("array<string>"))
    counted = docs.select("doc_id", "text_key", F.coalesce(F.size(terms("text")), F.lit(0)).alias("n"))
    return counted.join(hits, "text_key", "left").select(
        "doc_id", F.greatest("n", F.lit(0)).cast("long").alias("n_words"), n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def keep_clean(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a phrase of the benchmark."""
    marked = docs.withColumn("_text_key", F.xxhash64("text"))
    hits = contamination(keyed(docs.select("text")), items).select(F.col("text_key").alias("_text_key"))
    return marked.join(stored(hits, "contamination"), "_text_key", "left_anti").select(*docs.columns)
