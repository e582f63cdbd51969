"""Recovering forms from URLs that failed during crawls.

Failed URLs are read from the per-run failure logs, given to units by registered
domain (public-suffix table), retried (the captured second attempt), judged by a
stricter rule, and reported per unit, with a not-found row for every unit whose
domain gave no hit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formscout.functions.names import download_name, strip_white
from formscout.functions.text import TITLE_WITH_SUFFIX, coverage_period
from formscout.functions.urls import hostname_of, suffix_candidates
from formscout.operators.classify import with_term_flag
from formscout.operators.fetch import document_hashes
from formscout.operators.links import header
from formscout.operators.ranking import number_within
from formscout.operators.skew import fan_out_join, lookup_join

NOT_FOUND = "SBC not found via crawling"
NO_PAGE = "no page"
# A suffix table larger than this is joined without broadcasting.
SUFFIX_BROADCAST_LIMIT = 100_000


def failure_urls(failure_log: DataFrame) -> DataFrame:
    """Failure-log lines that are URLs, trimmed; repeats kept, commas kept whole.

    Empty lines, headers, 'None' and broken URLs are dropped: a kept line starts with
    http:// or https:// (any case) followed by a non-empty host.
    """
    trimmed = failure_log.select(strip_white("line").alias("url"), "run_id")
    return trimmed.filter(F.col("url").rlike(r"(?i)^https?://[^/?#\s]"))


def distinct_failures(failure_urls_df: DataFrame) -> DataFrame:
    """One row per distinct failed URL, with the number of runs it failed in."""
    return failure_urls_df.groupBy("url").agg(F.count_distinct("run_id").alias("n_runs"))


def _suffix_side(suffixes: DataFrame) -> DataFrame:
    side = suffixes.select(F.lower("suffix").alias("suffix")).distinct()
    if suffixes.count() <= SUFFIX_BROADCAST_LIMIT:
        side = F.broadcast(side)
    return side


def host_domains(hosts: DataFrame, suffixes: DataFrame, host_col: str = "host") -> DataFrame:
    """Registered domain and subdomain of each distinct host.

    The longest suffix ``s`` with host ending in '.' + s wins; the domain is the
    label before it plus '.' + s, and the subdomain the labels before that ('' if
    none). Without a matching suffix the domain is the host itself.
    """
    distinct = hosts.select(host_col).distinct()
    cands = distinct.select(host_col, F.posexplode(suffix_candidates(F.col(host_col))).alias("pos", "suffix"))
    cands = cands.filter(F.col("pos") >= 1)
    matched = cands.join(_suffix_side(suffixes), "suffix", "inner")
    best = matched.groupBy(host_col).agg(F.min("pos").alias("pos"))
    labels = F.split(F.col(host_col), r"\.")
    out = distinct.join(best, host_col, "left")
    dom_start = F.col("pos")
    domain = F.when(F.col("pos").isNull(), F.col(host_col)).otherwise(
        F.array_join(F.slice(labels, dom_start, F.size(labels) - dom_start + 1), "."))
    sub = F.when(F.col("pos").isNull() | (F.col("pos") <= 1), F.lit("")).otherwise(
        F.array_join(F.slice(labels, 1, F.col("pos") - 1), "."))
    return out.select(host_col, domain.alias("domain"), sub.alias("subdomain"))


def with_registered_domain(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add ``domain`` and ``subdomain`` to each URL, computed once per distinct host."""
    tagged = urls.withColumn("__host", hostname_of("url"))
    domains = host_domains(tagged.select(F.col("__host").alias("host")), suffixes)
    return tagged.join(domains.withColumnRenamed("host", "__host"), "__host", "left").drop("__host")


def attribute_failures(failures: DataFrame, unit_domains: DataFrame, skip=()) -> DataFrame:
    """Distinct (url, unit_id, domain) for units registered on the URL's domain; ``skip``
    domains give nothing."""
    ud = registered_units(unit_domains)
    f = failures.select("url", "domain").distinct()
    skip = [s.lower() for s in skip]
    if skip:
        f = f.filter(~F.col("domain").isin(skip))
        ud = ud.filter(~F.col("domain").isin(skip))
    return fan_out_join(f, ud, "domain").select("url", "unit_id", "domain")


def registered_units(unit_domains: DataFrame) -> DataFrame:
    """Distinct (unit_id, domain), domains in lower case."""
    return unit_domains.select("unit_id", F.lower("domain").alias("domain")).distinct()


def failures_per_unit(failures: DataFrame, unit_domains: DataFrame) -> DataFrame:
    """Distinct failed URLs per unit with any, counted once per domain: a URL has one domain."""
    per_domain = failures.groupBy("domain").agg(F.count_distinct("url").alias("n"))
    return registered_units(unit_domains).join(per_domain, "domain").groupBy("unit_id").agg(
        F.sum("n").alias("n_failed_urls"))


def reported_failures(failures: DataFrame, hits: DataFrame, every_hit: bool = True) -> DataFrame:
    """The failed URLs (url, domain) that decide the recovery report: all hits, and one URL
    for each domain without any. Without ``every_hit``, one URL for each domain, a hit if it
    has one; that tells which units have a form.
    """
    flagged = failures.select("url", "domain").join(
        hits.select("url").distinct().withColumn("is_hit", F.lit(True)), "url", "left")
    hit = F.coalesce("is_hit", F.lit(False))
    one_each = flagged.groupBy("domain").agg(F.max_by("url", F.struct(hit, "url")).alias("url"), F.bool_or(hit).alias("has_hit"))
    if not every_hit:
        return one_each.select("url", "domain")
    return flagged.filter(hit).select("url", "domain").union(one_each.filter(~F.col("has_hit")).select("url", "domain"))


def domain_overlap(failure_domains: DataFrame, unit_domains: DataFrame) -> DataFrame:
    """Registered domains on both sides, only on the roster, and only among failures."""
    f = failure_domains.select("domain").distinct().withColumn("in_f", F.lit(True))
    r = unit_domains.select(F.lower("domain").alias("domain")).distinct().withColumn("in_r", F.lit(True))
    both = f.join(r, "domain", "full")
    return both.agg(
        F.count_if(F.col("in_f") & F.col("in_r")).alias("n_both"),
        F.count_if(F.col("in_r") & F.col("in_f").isNull()).alias("n_roster_only"),
        F.count_if(F.col("in_f") & F.col("in_r").isNull()).alias("n_failures_only"))


def retried_downloads(responses: DataFrame) -> DataFrame:
    """Second-attempt 200 responses with their download file name."""
    retried = responses.filter((F.col("attempt") == 2) & (F.col("status") == 200))
    return retried.select(
        "url", download_name(header("content-disposition"), F.col("url")).alias("filename")
    ).dropDuplicates(["url"])


def classify_recovered(responses: DataFrame, texts: DataFrame, term: str = TITLE_WITH_SUFFIX) -> DataFrame:
    """Retried URLs judged by the stricter rule: content type contains
    'application/pdf' (case-sensitive) and a page contains ``term`` (case-sensitive).
    A missing text row or header gives false."""
    retried = responses.filter((F.col("attempt") == 2) & (F.col("status") == 200)).select(
        "url", header("content-type").alias("content_type"), F.md5("body").alias("file_hash")
    ).dropDuplicates(["url"])
    flags = with_term_flag(texts, term, True)
    judged = retried.join(flags, "file_hash", "left")
    hit = (F.coalesce(F.col("content_type").contains("application/pdf"), F.lit(False))
           & F.coalesce(F.col("has_term"), F.lit(False)))
    return judged.select("url", hit.alias("is_hit"))


def recovery_report(attributed: DataFrame, hits: DataFrame) -> DataFrame:
    """One distinct row per owning unit and hit, plus a not-found row per unit on a
    domain without any hit.

    ``attributed`` holds distinct (url, unit_id, domain); ``hits`` holds (url, filename) of
    the retried URLs that passed. A unit with several hitless domains gets a not-found
    row for each.
    """
    found = lookup_join(attributed, hits.distinct(), "url").select(
        "unit_id", F.lit(NO_PAGE).alias("page"), F.col("url").alias("file_url"), "filename", "domain")
    hit_domains = found.select("domain", F.lit(True).alias("has_hit")).distinct().checkpoint(eager=True)
    missing = (lookup_join(attributed, hit_domains, "domain", "left").filter(F.col("has_hit").isNull())
               .select("unit_id", "domain").distinct()
               .select("unit_id", F.lit(NO_PAGE).alias("page"), F.lit(NOT_FOUND).alias("file_url"),
                       F.lit(NOT_FOUND).alias("filename"), "domain"))
    return found.unionByName(missing)


def newly_recovered(report: DataFrame, known_forms: DataFrame) -> DataFrame:
    """Units with a recovered form and none in the earlier collection, numbered from 1."""
    units = report.filter(F.col("file_url") != NOT_FOUND).select("unit_id").distinct()
    new = units.join(known_forms.select("unit_id").distinct(), "unit_id", "left_anti")
    return number_within(new, [], ["unit_id"], out="position", start=1).select("position", "unit_id")


def compare_years(units: DataFrame, crawled: DataFrame, report: DataFrame, known_forms: DataFrame) -> DataFrame:
    """Which units kept, gained or lost their form since earlier collections.

    ``crawled`` holds the unit_ids with a crawled match, ``report`` is the recovery report.
    The four tables meet in one aggregation by unit.
    """
    columns = {"is_listed": "boolean", "from_crawl": "boolean", "from_recovery": "boolean", "form_year": "int"}

    def facts(df: DataFrame, name: str, value) -> DataFrame:
        return df.select("unit_id", *[(value if c == name else F.lit(None)).cast(t).alias(c) for c, t in columns.items()])

    rows = (facts(units, "is_listed", F.lit(True)).union(facts(crawled, "from_crawl", F.lit(True)))
            .union(facts(report.filter(F.col("file_url") != NOT_FOUND), "from_recovery", F.lit(True)))
            .union(facts(known_forms, "form_year", F.col("form_year"))))
    flags = [F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in list(columns)[:3]]
    now, earlier = F.col("from_crawl") | F.col("from_recovery"), F.col("last_form_year").isNotNull()
    change = F.when(now & earlier, "kept").when(now, "gained").when(earlier, "lost").otherwise("none")
    return rows.groupBy("unit_id").agg(*flags, F.max("form_year").alias("last_form_year")).withColumn("change", change)


def unit_sites(hosts: DataFrame, unit_domains: DataFrame) -> DataFrame:
    """(unit_id, site, hosts, domains): units with the same hosts and domains share a site."""
    none = F.lit(None).cast("string")
    keys = hosts.select("unit_id", "host", none.alias("domain")).union(
        registered_units(unit_domains).select("unit_id", none, "domain"))
    sites = keys.groupBy("unit_id").agg(F.array_sort(F.collect_set("host")).alias("hosts"),
                                        F.array_sort(F.collect_set("domain")).alias("domains"))
    return sites.withColumn("site", F.sha2(F.to_json(F.struct("hosts", "domains")), 256))


def catalog_forms(units: DataFrame, crawled: DataFrame, recovered: DataFrame, texts: DataFrame) -> DataFrame:
    """Every form of the year once per unit, with its sources, URLs and coverage period.

    ``crawled`` (host, url, file_hash) are the forms in the crawl's log, ``recovered``
    (domain, url, file_hash) those of the recovery, and ``units`` comes from ``unit_sites``.
    All units of a site have the same forms, so these are put together once per site and
    given to its units at the end. A URL that both sources have counts once.
    """
    sites = units.select("site", "hosts", "domains").dropDuplicates(["site"])

    def of_sites(forms: DataFrame, key: str, from_crawl: bool) -> DataFrame:
        return fan_out_join(forms, sites.select("site", F.explode(f"{key}s").alias(key)), key).select(
            "site", "file_hash", "url", F.lit(from_crawl).alias("from_crawl"), F.lit(not from_crawl).alias("from_recovery"))

    forms = of_sites(crawled, "host", True).union(of_sites(recovered, "domain", False)).groupBy("site", "file_hash").agg(
        F.min("url").alias("url"), F.count_distinct("url").alias("n_urls"),
        F.bool_or("from_crawl").alias("from_crawl"), F.bool_or("from_recovery").alias("from_recovery"))
    first, last = coverage_period("pages")
    periods = texts.select("file_hash", first.alias("first_day"), last.alias("last_day")).filter("first_day IS NOT NULL")
    # Read twice, to be spread and to be given to the units.
    dated = forms.join(periods, "file_hash", "left").checkpoint(eager=True)
    return fan_out_join(dated, units.select("unit_id", "site"), "site").select(
        "unit_id", "file_hash", "url", "n_urls", "from_crawl", "from_recovery", "first_day", "last_day")


def still_missing(report: DataFrame, leftover: DataFrame) -> DataFrame:
    """Unscraped units whose recovery also found nothing."""
    nf = report.filter(F.col("file_url") == NOT_FOUND).select("unit_id").distinct()
    return leftover.select("unit_id").distinct().join(nf, "unit_id", "inner")


__all__ = [
    "failure_urls", "distinct_failures", "host_domains", "with_registered_domain",
    "attribute_failures", "registered_units", "failures_per_unit", "reported_failures", "unit_sites", "domain_overlap", "retried_downloads", "classify_recovered",
    "recovery_report", "newly_recovered", "compare_years", "catalog_forms", "still_missing", "document_hashes",
]
