"""Archives, url lists and vectors on small rows with odd ones among them.  All rows are made up."""

from __future__ import annotations

from tillbook.llm import urls, vectors, warc

RECORD = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def test_archives_round_trip_with_records_inside_payloads(spark, tmp_path):
    html = ["é" * 700, "é" * 700, RECORD, RECORD * 3 + "end", "", None, "x" * 999, "x" * 999, "WARC/1.1\r\n", "a\r\n\r\nb"]
    rows = [(i, None if i == 3 else f"http://a.b/{i}\r\nX: y", h, "clash") for i, h in enumerate(html)]
    pages = spark.createDataFrame([*rows, (None, "u", "é" * 700, "")], "page_id long, url string, html string, digest string")
    warc.write(pages, f"{tmp_path}/archives")
    found = warc.read_archives(spark, f"{tmp_path}/archives").collect()
    assert len(found) == len(html) + 1
    by_id = {r.record_id: r for r in found}
    for i, h in enumerate(html):
        r = by_id[f"<urn:page:{i}>"]
        assert r.record_type == ("revisit" if i == 0 else "response")
        assert bytes(r.payload).decode() == ("" if i == 0 else h or "")
    assert by_id["<urn:page:0>"].refers_to == by_id["<urn:page:>"].refers_to == "<urn:page:1>"
    warc.write(pages.limit(0), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0


def test_archives_may_be_split_anew_between_scans(spark, tmp_path):
    html = [RECORD * 40, RECORD, "x" * 900 + RECORD, "", "WARC/1.1\r\n" * 3] * 8
    pages = spark.createDataFrame([(i, "u", f"{h}{i}" if h else h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write(pages.coalesce(2), f"{tmp_path}/archives")
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, "3000")
        records = warc.read_archives(spark, f"{tmp_path}/archives")
    finally:
        spark.conf.set(size, before)
    found = {r.record_id: bytes(r.payload).decode() for r in records.collect()}
    assert found == {f"<urn:page:{i}>": f"{h}{i}" if h else h for i, h in enumerate(html)}
    assert records.count() == len(html)


def test_longest_entry_wins(spark):
    listed = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en", "allow"), ("a.net", "/en", "block"),
                                    ("b.net", "/x/", "allow")], "host string, path string, verdict string")
    asked = ["http://q.A.net/en/1?x", "http://b.net/x/y", "http://b.net", "http://xb.net/x/", "no url", None, "://", "ftp://é.org/#/"]
    pages = spark.createDataFrame([(u, "clash") for u in asked], "url string, rule string")
    got = {r.url: (r.rule, r.verdict) for r in urls.judge(pages, listed).collect()}
    assert [got[u] for u in asked] == [("a.net/en", "block"), ("b.net/x/", "allow"), (None, "allow"), ("net/", "block"),
                                       *[(None, "allow")] * 4]
    assert urls.judge(pages, listed.limit(0), "block").where("verdict = 'block'").count() == len(asked)


def test_vector_links(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [5.0, 0.1], 1), (3, [1.0, 0.0], 1), (4, [1.0, 0.0], 2), (5, [0.0, 0.0], 1), (6, None, 1),
            (7, [1.0, None], 1), (8, [float("nan"), 1.0], 1), (9, [1.0, 0.0], None), (10, [0.9, 0.36], 1), (11, [1.0, 0.0, 0.0], 1),
            (None, [-1.0, 0.0], 1), (12, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_vectors(table).collect()}
    assert len(got) == len(rows)
    assert got[1] == (2, 1, True) and got[2] == (3, 1, False) and got[3] == (2, 1, False) and got[10] == (1, 1, False)
    assert all(got[i] == (0, i, True) for i in (4, 5, 6, 7, 8, 9, 11, 12))
    assert vectors.near_vectors(table.limit(0)).count() == 0
