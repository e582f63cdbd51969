"""Jobs over captured web responses: links, redirects, page records and the crawl."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formscout.operators import crawl as CR
from formscout.operators import fetch as FE
from formscout.operators import links as LK
from formscout.operators.skew import LOOKUP_LIMIT
from formscout.session import work_dir
from formscout.sources import logs as LG
from formscout.sources.state import load_table, save_snapshot, save_table
from formscout.sources.tables import Tables

NOT_FOUND_URLS = "not_found_urls"


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return LK.extract_links(Tables(spark, data_dir).responses)


def filter_link_types(spark: SparkSession, data_dir: str, denied=LK.DENIED_EXTENSIONS) -> DataFrame:
    return LK.filter_link_types(LK.extract_links(Tables(spark, data_dir).responses), denied)


def distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return LK.distinct_links(LK.extract_links(Tables(spark, data_dir).responses)).select(
        "src_url", "link_key", "url")


def links_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    links = LK.extract_links(t.responses).checkpoint(eager=True)
    return LK.links_in_scope(links, LK.seed_hosts(t.unit_state)).select("src_url", "url")


def robots_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    urls = t.responses.filter(F.col("attempt") == 1).select("url").distinct()
    return LK.robots_allowed(urls, t.rules)


def pdf_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return LK.pdf_links(Tables(spark, data_dir).responses)


def resolve_redirects(spark: SparkSession, data_dir: str, max_hops: int = 5) -> DataFrame:
    return FE.resolve_redirects(Tables(spark, data_dir).responses, max_hops).select(
        "url", "final_url", "final_status", "hops", "error")


def redirect_report(spark: SparkSession, data_dir: str, max_hops: int = 5) -> DataFrame:
    return FE.redirect_report(FE.resolve_redirects(Tables(spark, data_dir).responses, max_hops))


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.page_records(FE.resolve_redirects(Tables(spark, data_dir).responses))


def flatten_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.flatten_files(FE.page_records(FE.resolve_redirects(Tables(spark, data_dir).responses)))


def failed_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.failed_urls(Tables(spark, data_dir).responses)


def not_found_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Missing pages per host, with their URLs in one cell.

    The rows behind it are written as ``not_found_urls`` under ``out_dir``, to work through
    hosts that miss more pages than anyone reads in a cell.
    """
    out_dir = out_dir or work_dir(spark, "not_found")
    urls = FE.not_found_urls(Tables(spark, data_dir).responses)
    path = save_snapshot(urls, f"{out_dir}/{NOT_FOUND_URLS}")
    return FE.not_found_stats(load_table(spark, path, urls.schema))


def error_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.error_stats(Tables(spark, data_dir).responses)


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.retry_outcomes(Tables(spark, data_dir).responses)


def register_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return FE.register_downloads(FE.document_hashes(t.responses), t.download_log)


def run_id_of(run_time: dt.datetime) -> str:
    """Run ids are the run's start time as 'yyyy-MM-dd_HHmm'."""
    return run_time.strftime("%Y-%m-%d_%H%M")


def crawl_and_log(spark: SparkSession, units: DataFrame, responses: DataFrame, rules: DataFrame,
                  earlier_downloads: DataFrame, out_dir: str, run_id: str, max_depth: int = 2
                  ) -> tuple[DataFrame, DataFrame]:
    """Crawl from the unscraped units' start URLs and write the run's logs.

    Writes the crawl table, the page log (pages with a 200 response and a content
    type, as a crawler logs them: final URL, pre-redirect host), the document log
    (each document registered once across runs against ``earlier_downloads``, with a row
    for every host that led to it, so that each host's units get credit) and the failure
    log of URLs that could not be processed. Returns the crawl table and the (url, file_hash)
    of the documents found.
    """
    crawled = CR.crawl(CR.crawl_seeds(units), responses, rules, max_depth)
    path = save_table(crawled, f"{out_dir}/crawl/{run_id}", "error")
    crawled = spark.read.parquet(path)

    ok = crawled.filter((F.col("status") == 200) & F.col("content_type").isNotNull()
                        & F.col("error").isNull())
    pages = ok.select("referring_url", F.col("final_url").alias("url"), "host", "content_type")
    doc_rows = (ok.filter(F.col("is_document")).select(F.col("final_url").alias("url"), "host").distinct()
                .checkpoint(eager=True))
    if doc_rows.count() <= LOOKUP_LIMIT:
        # Only the bodies of documents found are hashed.
        responses = responses.join(F.broadcast(doc_rows.select("url")), "url", "left_semi")
    hashes = (FE.document_hashes(responses).select("url", "file_hash").join(doc_rows, "url", "left_semi")
              .checkpoint(eager=True))
    registered = FE.register_downloads(hashes, earlier_downloads)
    documents = registered.join(doc_rows, "url", "inner")
    failures = crawled.filter(F.col("error").isNotNull() | F.col("status").isNull()
                              | ~F.col("status").between(200, 399)
                              | ((F.col("status") == 200) & F.col("content_type").isNull())).select("url")
    LG.write_run_logs(pages, documents, failures, f"{out_dir}/logs", run_id)
    return crawled, hashes


def crawl_sites(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                run_time: dt.datetime | None = None, max_depth: int = 2) -> DataFrame:
    """Breadth-first crawl of every unscraped unit's site to ``max_depth``, logged as a run."""
    out_dir = out_dir or work_dir(spark, "crawl")
    t = Tables(spark, data_dir)
    run_id = run_id_of(run_time or dt.datetime.now())
    crawled, _ = crawl_and_log(spark, t.unit_state, t.responses, t.rules, t.download_log,
                               out_dir, run_id, max_depth)
    return crawled.select(*CR.CRAWL_COLUMNS)


def log_crawl_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        run_time: dt.datetime | None = None, max_depth: int = 2) -> DataFrame:
    """Crawl, write the run's logs, and read its document log back: one row for each host
    that led to a document, so that every unit gets credit for a shared file."""
    out_dir = out_dir or work_dir(spark, "crawl_documents")
    t = Tables(spark, data_dir)
    run_id = run_id_of(run_time or dt.datetime.now())
    crawl_and_log(spark, t.unit_state, t.responses, t.rules, t.download_log, out_dir, run_id, max_depth)
    return LG.read_download_log_csv(spark, LG.log_paths(f"{out_dir}/logs", LG.DOCUMENT_LOG, [run_id])).select(
        "url", "host", "relative_path", "file_hash", "download_status")


def crawl_depth_profile(spark: SparkSession, data_dir: str, max_depth: int = 2) -> DataFrame:
    t = Tables(spark, data_dir)
    crawled = CR.crawl(CR.crawl_seeds(t.unit_state), t.responses, t.rules, max_depth)
    return CR.crawl_depth_profile(crawled)


def write_run_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   run_time: dt.datetime | None = None) -> DataFrame:
    """Crawl, write the run's headerless logs, and read the page log back."""
    out_dir = out_dir or work_dir(spark, "run_logs")
    t = Tables(spark, data_dir)
    run_id = run_id_of(run_time or dt.datetime.now())
    crawl_and_log(spark, t.unit_state, t.responses, t.rules, t.download_log, out_dir, run_id)
    return LG.read_crawl_log_csv(spark, LG.log_paths(f"{out_dir}/logs", LG.PAGE_LOG, [run_id]))
