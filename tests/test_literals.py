"""Small literal cases of links, logs, reports, extraction and audits."""

import datetime as dt
import hashlib
import os

from pyspark.sql import functions as F

from formscout.operators import audit, fetch, recovery, search
from formscout.operators.extract import extract_texts
from formscout.operators.links import raw_hrefs
from formscout.plans import crawl
from formscout.schemas import RESPONSES, SEARCH_RESPONSES, UNIT_SNAPSHOTS
from formscout.sources.state import latest_snapshot


def _rows(spark, schema, *rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _hrefs(spark, html):
    page = spark.createDataFrame([("http://a.test/", bytearray(html.encode()))], "url string, body binary")
    return [r["href"] for r in raw_hrefs(page).collect()]


def test_links_are_read_as_browsers_do(spark):
    assert _hrefs(spark, '<script>var s="<!--";</script><a href="/x.pdf">x</a>') == ["/x.pdf"]
    assert _hrefs(spark, '<!-- <script> --><a href="/x.pdf">x</a>') == ["/x.pdf"]
    assert _hrefs(spark, '<a title="a > b" href="/y.pdf">') == ["/y.pdf"]
    assert _hrefs(spark, '<a title="see href=old" href="/new.pdf">') == ["/new.pdf"]
    assert _hrefs(spark, '<a href="?a=1&amp;b=&#50;&#x33;&amp;lt;">') == ["?a=1&b=23&lt;"]
    assert _hrefs(spark, "<area class=x href = '/z'><a\nHREF=/w>") == ["/z", "/w"]


def test_links_of_large_broken_pages_end(spark):
    for piece in ("<a ", "<a x", '<a x="', "<a x=1 ", "<!--<script>", "<a href"):
        assert _hrefs(spark, '<a href="/first">' + piece * (1_000_000 // len(piece)))[0] == "/first"


def test_extraction_moves_no_bodies_and_starts_no_job(spark):
    bodies = spark.createDataFrame([(bytearray(b"one\ftwo"),), (bytearray(b"one\ftwo"),), (bytearray(b"\xff"),), (None,)], "body binary")
    spark.sparkContext.setJobGroup("building", "building")
    texts = extract_texts(bodies)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    spark.sparkContext.setJobGroup("running", "running")
    plan = texts._jdf.queryExecution().executedPlan().toString()
    assert all("body" not in line for line in plan.splitlines() if "Exchange" in line)
    found = {r["file_hash"]: r for r in texts.collect()}
    assert found[hashlib.md5(b"one\ftwo").hexdigest()]["pages"] == ["one", "two"] and len(found) == 3
    assert found[hashlib.md5(b"\xff").hexdigest()]["error"]


def test_hanging_documents_leave_the_others_readable(spark):
    # Made up for the test: documents that hang the decoder, end its process or are fine.
    def decode(data, max_pages):
        if data.startswith(b"hang"):
            while True:
                pass
        if data.startswith(b"crash"):
            os._exit(1)
        return [data.decode()]

    bodies = [b"good 0", *(b"hang %d" % i for i in range(5)), b"crash", b"good 1", b"good 2"]
    docs = spark.createDataFrame([(bytearray(b),) for b in bodies], "body binary").coalesce(1)
    found = {r["file_hash"]: (r["pages"], r["error"]) for r in extract_texts(docs, decode, timeout=0.5).collect()}
    for body in bodies:
        expected = {b"good": ([body.decode()], None), b"hang": (None, "timeout"), b"cras": (None, "the decoder broke down")}[body[:4]]
        assert found[hashlib.md5(body).hexdigest()] == expected


def test_a_unit_on_two_domains_without_forms_has_two_rows(spark):
    attributed = spark.createDataFrame([("http://a.test/1", "u", "a.test"), ("http://a.test/2", "u", "a.test"), ("http://b.test/", "u", "b.test"),
                                        ("http://c.test/f", "u", "c.test")], "url string, unit_id string, domain string")
    hits = spark.createDataFrame([("http://c.test/f", "f.pdf")], "url string, filename string")
    report = sorted((r["domain"], r["filename"]) for r in recovery.recovery_report(attributed, hits).collect())
    assert report == [("a.test", recovery.NOT_FOUND), ("b.test", recovery.NOT_FOUND), ("c.test", "f.pdf")]


def test_searches_without_items_count_as_empty(spark):
    calls = _rows(spark, SEARCH_RESPONSES, {"unit_id": "1", "payload": '{"items": []}', "searched_at": dt.datetime(2021, 1, 5)})
    row = search.search_call_summary(calls).first()
    assert (row["n_empty"], row["n_with_links"], row["n_rank1_links"]) == (1, 0, 0)


def test_late_rows_ignore_the_sessions_clock_changes(spark):
    log = spark.createDataFrame([("u", "h", "2021-03-14_0230", dt.datetime(2021, 3, 14, 2, 40)),
                                 ("v", "h", "2021-03-14_0230", dt.datetime(2021, 3, 14, 2, 20))],
                                "url string, host string, run_id string, logged_at timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [(r["url"], r["lag_seconds"]) for r in audit.late_log_rows(log).collect()] == [("v", 600)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_error_total_is_there_without_errors(spark):
    assert [tuple(r) for r in fetch.error_stats(_rows(spark, RESPONSES)).collect()] == [(None, 0)]


def test_unit_history_steps(spark):
    def at(day, url, scraped, count):
        return {"unit_id": "1", "snapshot_at": dt.datetime(2021, 1, day), "start_url": url, "is_scraped": scraped,
                "page_count": count, "document_count": count, "match_count": count}
    rows = [at(1, "a", None, None), at(2, "a", True, 3), at(3, "a", True, 4), at(4, "b", False, 0), at(5, "a", False, 0)]
    found = audit.unit_history(_rows(spark, UNIT_SNAPSHOTS, *rows)).orderBy("step").select("start_url", "change", "n_snapshots", "page_count")
    assert [tuple(r) for r in found.collect()] == [("a", "first", 1, None), ("a", "outcome", 2, 4), ("b", "override", 1, 0), ("a", "url", 1, 0)]
    assert found.filter(F.col("change") == "first").count() == 1


def test_missing_pages_are_listed_in_a_table_too(spark, tmp_path, sf0001):
    per_host = crawl.not_found_stats(spark, sf0001, str(tmp_path)).collect()
    rows = latest_snapshot(spark, str(tmp_path / crawl.NOT_FOUND_URLS), "host string, url string, n_responses bigint")
    listed = sorted((r["host"], r["url"]) for r in rows.collect())
    assert listed == sorted((r["host"], url) for r in per_host for url in r["urls"].split(", "))
    assert rows.agg(F.sum("n_responses")).first()[0] == sum(r["n_not_found"] for r in per_host) > 0
