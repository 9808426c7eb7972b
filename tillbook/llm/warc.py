"""Writing pages to WARC archives and reading them back in parallel.

Archives are read in splits, so a task can't know whether the magic line it sees
starts a record or stands inside a payload.  Every sighting becomes a candidate
whose header names its successor's place.  Pointer jumping from the start of
each file then marks the candidates that the chain of records reaches; all
others were payload, which is put together again.

Records with equal payloads of at least REVISIT_BYTES are stored once: the row
with the largest page_id holds the payload, the others are revisits of it.  Rows
that tie for it all hold it; rows without id are revisits if another row has
one.  A null html is an empty payload; a null url leaves its header line out.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.tables import read, stored
from tillbook.session import new_run_dir

MAGIC = "WARC/1.1\r\n"
REVISIT_BYTES = 1000
# A record ends with two line breaks: one of the record, one of the text writer.
END = "\r\n"


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing for a null; line breaks in the value become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def _page(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per row of ``pages`` (page_id, url, html) to archives in the folder ``path``."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")) \
        .withColumns({"digest": F.sha1("html"), "bytes": F.octet_length("html")})
    shared = rows.where(F.col("bytes") >= REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(stored(shared, "warc"), "digest", "left") \
        .withColumn("revisit", F.coalesce(~F.col("page_id").eqNullSafe(F.col("holder")) & F.col("holder").isNotNull(), F.lit(False)))
    payload = F.when(F.col("revisit"), "").otherwise(F.col("html"))
    header = F.concat(
        F.lit(MAGIC), F.when(F.col("revisit"), "WARC-Type: revisit\r\n").otherwise("WARC-Type: response\r\n"),
        _line("WARC-Record-ID", F.coalesce(_page(F.col("page_id")), F.lit("<urn:page:>"))), F.lit(f"WARC-Date: {date}\r\n"),
        _line("WARC-Target-URI", F.col("url")), F.lit("WARC-Payload-Digest: sha1:"), "digest", F.lit("\r\n"),
        F.when(F.col("revisit"), _line("WARC-Refers-To", _page(F.col("holder")))).otherwise(""),
        F.lit("Content-Type: text/html\r\nContent-Length: "), F.octet_length(payload).cast("string"), F.lit("\r\n\r\n"))
    rows.select(F.concat(header, payload, F.lit(END)).alias("value")).write.option("lineSep", END).text(path)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """What stands between magic lines and its digest, by file, split and place in the split.

    Split and place hold for one scan only: the next may cut the files elsewhere.
    """
    found = spark.read.option("lineSep", MAGIC).text(path)
    return found.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                        F.monotonically_increasing_id().alias("place"), F.unhex(F.sha1("value")).alias("key"), "value")


def _header(name: str) -> Column:
    head = F.substring_index("value", "\r\n\r\n", 1)
    return F.nullif(F.regexp_extract(head, rf"(?i)(?:^|\r\n){name}: *([^\r\n]*)", 1), F.lit(""))


def reachable(candidates: DataFrame) -> DataFrame:
    """The candidates (file, start, next) that the chain from the first start of each file reaches."""
    firsts = candidates.groupBy("file").agg(F.min("start").alias("start"))
    marked = stored(firsts, "warc")
    jumps = candidates.select("file", "start", "next")
    known = 0
    while True:
        # Marks spread over all jumps, then every jump doubles its length.
        ahead = marked.join(jumps, ["file", "start"]).select("file", F.col("next").alias("start"))
        marked = stored(marked.union(ahead).distinct(), "warc")
        n = marked.count()
        if n == known:
            return candidates.join(marked, ["file", "start"], "left_semi")
        known = n
        further = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("beyond"))
        jumps = stored(jumps.join(further, ["file", "next"]).select("file", "start", F.col("beyond").alias("next")), "warc")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, record_type, url, refers_to, payload_digest, payload) of the records in ``path``.

    A revisit has an empty payload and the digest of the one it refers to.
    """
    in_file = Window.partitionBy("file").orderBy("split", "place")
    length = F.octet_length("value") + len(MAGIC)
    # The piece before a file's first magic line is empty and has no magic line of its own.
    head = F.octet_length(F.substring_index("value", "\r\n\r\n", 1)) + len(MAGIC) + 4
    places = stored(_segments(spark, path).select(
        "file", "split", "place", "key", length.alias("length"),
        (head + _header("Content-Length").try_cast("long") + 4).alias("size")), "warc")
    starts = places.withColumn("start", F.sum("length").over(in_file) - F.col("length"))
    starts = stored(starts.withColumn("next", F.col("start") + F.col("size")), "warc")
    real = reachable(starts.where("size IS NOT NULL").select("file", "start", "next")).select(
        "file", "start", F.lit(True).alias("real"))
    # A piece belongs to the last real record that starts at or before it.
    owner = F.last(F.when(F.col("real"), F.col("start")), ignorenulls=True).over(in_file)
    owned = stored(starts.join(real, ["file", "start"], "left").withColumn("record", owner)
                   .select("file", "start", "key", "record")
                   .withColumn("parts", F.count("*").over(Window.partitionBy("file", "record"))), "warc")
    return _joined(_segments(spark, path).select("key", "value"), owned)


def _joined(pieces: DataFrame, owned: DataFrame) -> DataFrame:
    """Records from their pieces, with the magic lines between them put back.

    ``owned`` tells the record of each piece and the number of its parts.  Pieces
    that aren't a record by themselves are found by digest, along with any whole
    record of the same bytes.  They are few, so other records needn't be shuffled.
    """
    keys = stored(owned.where("record IS NULL OR parts > 1").select("key").distinct(), "warc")
    whole = pieces.join(keys, "key", "left_anti").select("value")
    values = pieces.join(keys, "key", "left_semi").dropDuplicates(["key"])
    parts = owned.where("record IS NOT NULL").join(keys, "key", "left_semi")
    split = parts.join(values, "key").groupBy("file", "record").agg(
        F.sort_array(F.collect_list(F.struct("start", "value"))).alias("found")) \
        .select(F.array_join(F.col("found.value"), MAGIC).alias("value"))
    head = F.octet_length(F.substring_index("value", "\r\n\r\n", 1))
    body = F.substring(F.col("value").cast("binary"), head + 5, _header("Content-Length").cast("int"))
    return whole.union(split).select(
        _header("WARC-Record-ID").alias("record_id"), _header("WARC-Type").alias("record_type"),
        _header("WARC-Target-URI").alias("url"), _header("WARC-Refers-To").alias("refers_to"),
        F.substring_index(_header("WARC-Payload-Digest"), ":", -1).alias("payload_digest"), body.alias("payload"))


def _page_id(record: str) -> Column:
    return F.regexp_extract(record, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, read them back and tell where each payload is kept."""
    path = new_run_dir(spark, "archives")
    write(read(spark, data_dir, "pages"), path)
    records = read_archives(spark, path).select(
        _page_id("record_id").alias("page_id"), "record_type", _page_id("refers_to").alias("refers_to"),
        F.when(F.col("record_type") == "response", F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("bytes"))
    records = stored(records, "archives")
    held = records.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("bytes").alias("held"))
    needed = records.where("record_type = 'revisit'").select("payload_digest").distinct()
    return records.join(stored(held.join(needed, "payload_digest"), "archives"), "payload_digest", "left").select(
        "page_id", F.when(F.col("record_type") == "revisit", F.col("held")).otherwise(F.col("bytes")).alias("payload_bytes"),
        "payload_digest", "record_type", "refers_to")
