"""Jobs that recover forms from URLs that failed during crawls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formscout.functions.text import TITLE_WITH_SUFFIX
from formscout.operators import audit as A
from formscout.operators import classify as C
from formscout.operators import recovery as R
from formscout.operators.units import unit_hosts
from formscout.plans.classify import matches_per_unit
from formscout.session import work_dir
from formscout.sources.reports import read_report, write_report
from formscout.sources.tables import Tables

RECOVERED_COLUMNS = ["unit_id", "page", "file_url", "filename", "domain"]


def read_failure_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.failure_urls(Tables(spark, data_dir).failure_log)


def distinct_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.distinct_failures(R.failure_urls(Tables(spark, data_dir).failure_log))


def _failure_domains(t: Tables) -> DataFrame:
    failures = R.distinct_failures(R.failure_urls(t.failure_log)).select("url")
    return R.with_registered_domain(failures, t.suffixes)


def with_registered_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return _failure_domains(Tables(spark, data_dir)).select("url", "domain", "subdomain")


def attribute_failures(spark: SparkSession, data_dir: str, skip=()) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.attribute_failures(_failure_domains(t), t.unit_domains, skip)


def domain_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.domain_overlap(_failure_domains(t), t.unit_domains)


def with_download_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.retried_downloads(Tables(spark, data_dir).responses)


def classify_recovered(spark: SparkSession, data_dir: str, term: str = TITLE_WITH_SUFFIX) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.classify_recovered(t.responses, t.texts, term)


def recovery_hits(t: Tables, term: str = TITLE_WITH_SUFFIX) -> DataFrame:
    """(url, filename) of the retried URLs that lead to a form."""
    judged = R.classify_recovered(t.responses, t.texts, term).filter(F.col("is_hit")).select("url")
    return judged.join(R.retried_downloads(t.responses), "url", "inner").checkpoint(eager=True)


def recovery_table(t: Tables, skip=(), term: str = TITLE_WITH_SUFFIX, every_hit: bool = True) -> DataFrame:
    """The recovery report. Without ``every_hit`` it names one form for each domain, which is
    enough to tell the units with a form from the others."""
    hits = recovery_hits(t, term)
    # Only the failed URLs that decide the report are given to units. They are few, so that
    # giving them anew to each part of the report costs less than storing the attributed rows.
    telling = R.reported_failures(_failure_domains(t), hits, every_hit).checkpoint(eager=True)
    return R.recovery_report(R.attribute_failures(telling, t.unit_domains, skip), hits).select(*RECOVERED_COLUMNS)


def recover_failures(spark: SparkSession, data_dir: str, skip=(), out_dir: str | None = None,
                     run_time: dt.datetime | None = None) -> DataFrame:
    """Report recovered forms, or their absence, per unit; writes the report CSV."""
    out_dir = out_dir or work_dir(spark, "recovery")
    report = recovery_table(Tables(spark, data_dir), skip)
    path = write_report(report, out_dir, "recovered", run_time, style="run")
    schema = ", ".join(f"{c} string" for c in RECOVERED_COLUMNS)
    return read_report(spark, path, schema)


def newly_recovered(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.newly_recovered(recovery_table(t, every_hit=False), t.known_forms)


def still_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.still_missing(recovery_table(t, every_hit=False), A.leftover_units(t.unit_state))


def compare_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """This year's forms, crawled or recovered, against those of earlier collections."""
    t = Tables(spark, data_dir)
    crawled = matches_per_unit(spark, data_dir).filter("n_matches > 0")
    return R.compare_years(t.unit_state, crawled, recovery_table(t, every_hit=False), t.known_forms)


def catalog_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All forms of the year, crawled or recovered, with the period each one covers."""
    t = Tables(spark, data_dir)
    forms = C.classify_documents(t.texts).filter("is_match").select("file_hash")
    crawled = t.download_log.select("host", "url", "file_hash").distinct().join(forms, "file_hash")
    retried = t.responses.filter(F.col("attempt") == 2).select("url", F.md5("body").alias("file_hash")).distinct()
    recovered = _failure_domains(t).join(recovery_hits(t).select("url"), "url").select("url", "domain").join(retried, "url")
    units = R.unit_sites(unit_hosts(t.unit_state), t.unit_domains).checkpoint(eager=True)
    return R.catalog_forms(units, crawled.checkpoint(eager=True), recovered.checkpoint(eager=True), t.texts)
