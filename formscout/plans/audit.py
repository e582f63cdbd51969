"""Audit and monitoring jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from formscout.operators import attribute as AT
from formscout.operators import audit as A
from formscout.operators import classify as C
from formscout.operators import crawl as CR
from formscout.operators import fetch as FE
from formscout.operators import paths as P
from formscout.operators import recovery as R
from formscout.operators import search as S
from formscout.operators.units import unit_hosts
from formscout.session import work_dir
from formscout.sources.reports import read_report, write_report
from formscout.sources.state import save_snapshot
from formscout.sources.tables import Tables


def leftover_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.leftover_units(Tables(spark, data_dir).unit_state)


def leftover_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.leftover_summary(A.leftover_units(Tables(spark, data_dir).unit_state))


def search_crawl_log(spark: SparkSession, data_dir: str, pattern: str = "edportal") -> DataFrame:
    return A.search_crawl_log(Tables(spark, data_dir).crawl_log, pattern)


def start_url_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.start_url_cardinality(Tables(spark, data_dir).unit_state)


def shared_url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.shared_url_counts(Tables(spark, data_dir).unit_state)


def top_shared_urls(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    return A.top_shared_urls(A.shared_url_counts(Tables(spark, data_dir).unit_state), k)


def next_crawl_batch(spark: SparkSession, data_dir: str, n: int | str | None = 30) -> DataFrame:
    n = None if n in (None, "all") else int(n)
    return A.next_crawl_batch(Tables(spark, data_dir).unit_state, n)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.run_summary(t.crawl_log, t.download_log, R.failure_urls(t.failure_log))


def late_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.late_log_rows(Tables(spark, data_dir).crawl_log)


def approx_run_cardinalities(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.approx_run_cardinalities(t.crawl_log, t.download_log, rsd)


def unit_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each unit stands: pages, documents, matches and failed URLs, and stage."""
    t = Tables(spark, data_dir)
    units = t.unit_state
    pages = AT.pages_per_unit(t.crawl_log, units)
    documents = AT.documents_per_unit(t.download_log, units)
    host_level, _ = C.host_verdicts(t.download_log, t.texts, unit_hosts(units))
    matches = C.matches_per_unit_from_hosts(host_level, units)
    failures = R.with_registered_domain(R.distinct_failures(R.failure_urls(t.failure_log)).select("url"),
                                        t.suffixes)
    failed = R.failures_per_unit(failures, t.unit_domains)
    return A.unit_status_report(units, pages, documents, matches, failed)


def unit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start URLs and scrape outcomes of every unit over the snapshots of the unit table."""
    return A.unit_history(Tables(spark, data_dir).unit_snapshots)


def document_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored paths with their runs and distinct contents, flagging forms that changed."""
    return A.document_versions(Tables(spark, data_dir).download_log)


def state_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Progress of the pipeline per state, from the unit status lines."""
    return A.state_progress(unit_status_report(spark, data_dir), Tables(spark, data_dir).unit_state)


def write_unit_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      run_time: dt.datetime | None = None) -> DataFrame:
    """Write the unit table as a headed, time-stamped CSV report and read it back."""
    out_dir = out_dir or work_dir(spark, "reports")
    units = Tables(spark, data_dir).unit_state
    path = write_report(units, out_dir, "units", run_time)
    return read_report(spark, path, units.schema)


def explain_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each unit left over gave no results, and whether other search results remain to be tried."""
    t = Tables(spark, data_dir)
    resolved = FE.resolve_redirects(t.responses).checkpoint(eager=True)
    onward = CR.leading_on(A.leftover_units(t.unit_state), resolved, t.responses, t.rules)
    return A.explain_leftovers(t.unit_state, resolved, onward, AT.pages_per_unit(t.crawl_log, t.unit_state),
                               S.rank_search_results(t.search_responses))


def trace_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored documents that each unit's own start page led to, by the crawl log's referrers.

    Units on a shared portal thus get credit for their own documents only. The documents that
    no unit's start page led to are written as ``untraced_documents`` under ``out_dir``.
    """
    out_dir = out_dir or work_dir(spark, "trace")
    t = Tables(spark, data_dir)
    traced = P.trace_documents(t.unit_state, FE.resolve_redirects(t.responses), AT.unwrap_crawl_log(t.crawl_log),
                               t.download_log, C.classify_documents(t.texts)).checkpoint(eager=True)
    save_snapshot(t.download_log.select("url").distinct().join(traced, "url", "left_anti"), f"{out_dir}/untraced_documents")
    return traced
