"""Queries without SQL: approximate cardinalities and text extraction."""

import os

import pytest
from pyspark.sql import functions as F

from formscout.operators.extract import extract_texts, form_feed_pages
from formscout.operators.links import header
from formscout.plans import audit
from formscout.sources.tables import Tables
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_run_cardinalities_within_five_percent(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    t = Tables(spark, data_dir)
    approx = {r["run_id"]: r for r in audit.approx_run_cardinalities(spark, data_dir).collect()}
    exact = {r["run_id"]: r for r in t.crawl_log.groupBy("run_id").agg(
        F.count_distinct("host").alias("hosts"), F.count_distinct("url").alias("urls")).collect()}
    contents = {r["run_id"]: r["c"] for r in t.download_log.groupBy("run_id").agg(
        F.count_distinct("file_hash").alias("c")).collect()}
    assert set(approx) == set(exact)
    close = 0
    for run, e in exact.items():
        a = approx[run]
        pairs = [(a["hosts"], e["hosts"]), (a["urls"], e["urls"]), (a["contents"], contents.get(run, 0))]
        close += all(abs(x - y) <= 0.05 * max(y, 1) for x, y in pairs)
    assert close >= 0.95 * len(exact)


def test_form_feed_decoder():
    body = "%PDF-1.5\nfirst\fsecond\fthird\ffourth\n%%EOF".encode()
    assert form_feed_pages(body, 3) == ["first", "second", "third"]
    with pytest.raises(ValueError):
        form_feed_pages(b"%PDF-1.5\n\xff\xfe broken", 3)  # made-up corrupt bytes for the test


def test_extraction_agrees_with_recorded_texts(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    t = Tables(spark, data_dir)
    docs = t.responses.filter((F.col("status") == 200)
                              & F.lower(header("content-type")).contains("pdf")).select("body")
    ours = extract_texts(docs).withColumnRenamed("pages", "ours").withColumnRenamed("error", "our_error")
    joined = ours.join(t.texts, "file_hash", "inner").collect()
    assert joined
    readable = [r for r in joined if r["pages"] is not None]
    same = sum(r["ours"] is not None and list(r["ours"]) == list(r["pages"])[:3] for r in readable)
    assert same >= 0.95 * len(readable)
    broken = [r for r in joined if r["pages"] is None and r["error"] != "timeout"]
    assert all(r["ours"] is None and r["our_error"] for r in broken)
