"""Filtering pages by a list of hosts and paths.

A list entry names a host with all its subdomains and the beginning of a path.
For each url the entries that could fit it are written in canonical form; a
blocked Bloom filter of the list lets few others through, and an exact join
with the list removes those.  Of several entries that fit, the longest wins.

A null url and one without ``://`` have an empty host and path.  Urls that no
entry fits get the default verdict.  Repeated pages stay repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import bloom
from tillbook.llm.tables import read, stored

# Host, path and verdict of the shop crawl's rules.
CRAWL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
               ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _key(host: str, path: str) -> Column:
    return F.xxhash64(F.col(host), F.col(path))


def judge(pages: DataFrame, listed: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict of the column url.

    ``listed`` has the columns host, path and verdict; where it repeats an
    entry, ``block`` counts.  The driver gets the distinct shapes of entries
    (labels in the host, length of the path), not the entries.
    """
    listed = stored(listed.groupBy(F.lower("host").alias("on_host"), F.col("path").alias("on_path"))
                    .agg(F.max("verdict").alias("verdict")), "urls")
    shapes = listed.select(F.size(F.split("on_host", r"\.")).alias("labels"),
                           F.length("on_path").alias("length")).distinct().collect()
    pages = pages.drop("host", "path", "rule", "verdict") \
        .withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    if not shapes:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    members = pages.sparkSession.sparkContext.broadcast(bloom.build(listed.select(_key("on_host", "on_path"))))

    @F.pandas_udf("boolean")
    def possible(keys: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for k in keys:
            yield pd.Series(bloom.might_hold(members.value, k.to_numpy()))

    fitting = F.array(*[F.struct(F.substring_index("host", ".", -s.labels).alias("on_host"),
                                 F.substring("path", 1, s.length).alias("on_path")) for s in shapes])
    hits = (pages.where("host <> '' OR path <> ''").select("host", "path").distinct()
            .select("host", "path", F.inline(fitting)).where(possible(_key("on_host", "on_path"))))
    size = F.length("on_host") + F.length("on_path")
    best = hits.join(listed, ["on_host", "on_path"]).groupBy("host", "path").agg(
        F.max(F.struct(size.alias("size"), F.length("on_host").alias("host_size"),
                       F.concat("on_host", "on_path").alias("rule"), "verdict")).alias("best"))
    return pages.join(best, ["host", "path"], "left").select(
        *pages.columns, F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every crawled page."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge(read(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")
