"""Streams over logs that arrive in pieces, late, twice or under a new checkpoint."""

import os

import pytest
from formscout.schemas import CRAWL_LOG, DOWNLOAD_LOG, UNITS
from formscout.streaming.downloads import emitted_downloads, start_new_downloads_stream


def _pages(spark, urls, run_id="2021-03-01_0900"):
    return spark.createDataFrame([(None, u, "a.test", "text/html", run_id, None) for u in urls], CRAWL_LOG).coalesce(1)


def _units(spark):
    row = {f.name: None for f in UNITS.fields} | {"unit_id": "1", "start_url": "http://a.test/"}
    return spark.createDataFrame([tuple(row[f.name] for f in UNITS.fields)], UNITS)


def test_batch_replayed_after_its_commit_emits_nothing_and_keeps_the_state(spark, tmp_path):
    base = str(tmp_path)

    def deliver(run_id, *urls):
        rows = [(u, "full/x.pdf", h, "downloaded", "a.test", run_id) for u in urls for h in ("h2", None, "h1")]
        spark.createDataFrame(rows, DOWNLOAD_LOG).coalesce(1).write.parquet(f"{base}/in/{run_id}")

    def stream():
        start_new_downloads_stream(spark, f"{base}/in", f"{base}/out", f"{base}/checkpoint").awaitTermination()
        return sorted(map(tuple, emitted_downloads(spark, f"{base}/out").collect()))

    deliver("r1", "u1", None)
    first = [("u1", "r1", None, "a.test")]
    assert stream() == first
    # As after a crash between this library's commit and Spark's.
    for name in ("0", ".0.crc"):
        os.remove(f"{base}/checkpoint/commits/{name}")
    assert stream() == first
    deliver("r2", "u1", "u2")
    assert stream() == [*first, ("u2", "r2", None, "a.test")]


def test_new_checkpoint_over_earlier_output_emits_only_new_urls(spark, tmp_path):
    base = str(tmp_path)

    def deliver(url, run_id):
        rows = [(url, "full/x.pdf", "h", "downloaded", "a.test", run_id)]
        spark.createDataFrame(rows, DOWNLOAD_LOG).coalesce(1).write.mode("append").parquet(f"{base}/in/{run_id}")

    def stream(checkpoint):
        start_new_downloads_stream(spark, f"{base}/in", f"{base}/out", f"{base}/{checkpoint}").awaitTermination()
        return sorted(r["url"] for r in emitted_downloads(spark, f"{base}/out").collect())

    deliver("u1", "r1")
    assert stream("first") == ["u1"]
    deliver("u2", "r2")
    assert stream("second") == ["u1", "u2"]
