"""Audits and monitoring: leftovers, shared start URLs, run summaries, unit status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formscout.operators.attribute import unwrap_crawl_log


def leftover_units(units: DataFrame) -> DataFrame:
    """Units with ``is_scraped`` false (null excluded); ``pdf_start`` when the start
    URL ends in '.pdf' (case-sensitive)."""
    return units.filter(F.col("is_scraped") == F.lit(False)).select(
        "unit_id", "name", "start_url",
        F.coalesce(F.col("start_url").endswith(".pdf"), F.lit(False)).alias("pdf_start"))


def leftover_summary(leftover: DataFrame) -> DataFrame:
    return leftover.agg(F.count(F.lit(1)).alias("n_leftover"),
                        F.count_if("pdf_start").alias("n_pdf_start"))


def search_crawl_log(crawl_log: DataFrame, pattern: str = "edportal") -> DataFrame:
    """Logged pages whose host matches a regular expression (case-sensitive)."""
    return unwrap_crawl_log(crawl_log).filter(F.col("host").rlike(pattern)).select(
        "url", "host", "content_type", "run_id")


def _matching_units(units: DataFrame) -> DataFrame:
    return units.filter(F.col("match_count") > 0)


def start_url_cardinality(units: DataFrame) -> DataFrame:
    """Units with a match, their distinct start URLs (null counts as one value), and
    the difference."""
    m = _matching_units(units)
    out = m.agg(F.count(F.lit(1)).alias("n_units"),
                (F.count_distinct("start_url")
                 + F.when(F.count_if(F.col("start_url").isNull()) > 0, 1).otherwise(0)).alias("n_start_urls"))
    return out.select("n_units", F.col("n_start_urls").cast("bigint"),
                      (F.col("n_units") - F.col("n_start_urls")).cast("bigint").alias("n_shared"))


def shared_url_counts(units: DataFrame) -> DataFrame:
    """For each unit with a match, the matching units (non-null source_id) on its
    start URL; null for a null URL. An aggregate joined back, so a start URL shared
    by very many units is counted by partial aggregation, not in one window task."""
    m = _matching_units(units)
    per_url = m.filter(F.col("start_url").isNotNull()).groupBy("start_url").agg(
        F.count("source_id").alias("n_sharing"))
    return m.select("unit_id", "start_url").join(per_url, "start_url", "left").select(
        "unit_id", "start_url", F.col("n_sharing").cast("bigint"))


def top_shared_urls(shared: DataFrame, k: int = 50) -> DataFrame:
    """The first ``k`` of ``shared_url_counts`` by count, then URL (both descending,
    nulls last), then unit; numbered from 1."""
    order = [F.col("n_sharing").desc_nulls_last(), F.col("start_url").desc_nulls_last(),
             F.col("unit_id").asc_nulls_last()]
    top = shared.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "unit_id", "start_url", "n_sharing")


def next_crawl_batch(units: DataFrame, n: int | None = 30) -> DataFrame:
    """Units with a start URL and ``is_scraped`` false, by unit_id; the first ``n``
    (all when ``n`` is None)."""
    todo = units.filter(F.col("start_url").isNotNull() & (F.col("is_scraped") == F.lit(False))).select(
        "unit_id", "start_url").orderBy("unit_id")
    return todo if n is None else todo.limit(n)


def run_summary(crawl_log: DataFrame, download_log: DataFrame, failures: DataFrame) -> DataFrame:
    """Per run: pages logged, distinct hosts, documents downloaded or up to date, and
    failure lines. Each log is reduced by run first; the three small results join."""
    pages = crawl_log.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_pages"),
                                            F.count_distinct("host").alias("n_hosts"))
    docs = download_log.groupBy("run_id").agg(
        F.count_if(F.col("download_status") == "downloaded").alias("n_downloaded"),
        F.count_if(F.col("download_status") == "uptodate").alias("n_uptodate"))
    fails = failures.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_failures"))
    out = pages.join(docs, "run_id", "full").join(fails, "run_id", "full")
    zero = F.lit(0).cast("bigint")
    return out.select("run_id", *[F.coalesce(F.col(c), zero).cast("bigint").alias(c) for c in
                                  ["n_pages", "n_hosts", "n_downloaded", "n_uptodate", "n_failures"]])


def run_start(run_id_col: str = "run_id"):
    """Start of a run: its id read as 'yyyy-MM-dd_HHmm' local time."""
    # Rewritten as an ISO time and cast, so that no session time zone's clock change shifts it.
    iso = F.regexp_replace(run_id_col, r"^(\d{4}-\d{2}-\d{2})_(\d{2})(\d{2})$", "$1 $2:$3:00")
    return iso.try_cast("timestamp_ntz")


def late_log_rows(crawl_log: DataFrame) -> DataFrame:
    """Crawl-log rows timed before the start of their run, with the lag in seconds."""
    start = run_start()
    late = crawl_log.withColumn("__start", start).filter(F.col("logged_at") < F.col("__start"))
    lag = F.expr("timestampdiff(SECOND, logged_at, __start)").cast("bigint")
    return late.select("url", "host", "run_id", "logged_at", lag.alias("lag_seconds"))


def approx_run_cardinalities(crawl_log: DataFrame, download_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per crawl run, HyperLogLog estimates of distinct hosts, URLs and contents.

    Fixed-size sketches merge map-side, so the cost stays flat however large a run is.
    """
    pages = crawl_log.groupBy("run_id").agg(
        F.approx_count_distinct("host", rsd).alias("hosts"),
        F.approx_count_distinct("url", rsd).alias("urls"))
    docs = download_log.groupBy("run_id").agg(F.approx_count_distinct("file_hash", rsd).alias("contents"))
    return pages.join(docs, "run_id", "left").select(
        "run_id", F.col("hosts").cast("bigint"), F.col("urls").cast("bigint"),
        F.coalesce(F.col("contents"), F.lit(0)).cast("bigint").alias("contents"))


def unit_status_report(units: DataFrame, pages: DataFrame, documents: DataFrame,
                       matches: DataFrame, failed: DataFrame) -> DataFrame:
    """One status line per unit: counts of pages, documents, matches and failed URLs,
    and the stage it has reached."""
    out = (units.select("unit_id", "start_url")
           .join(pages.select("unit_id", "n_pages"), "unit_id", "left")
           .join(documents.select("unit_id", "n_documents"), "unit_id", "left")
           .join(matches.select("unit_id", "n_matches"), "unit_id", "left")
           .join(failed.select("unit_id", "n_failed_urls"), "unit_id", "left"))
    zero = F.lit(0).cast("bigint")
    cols = {c: F.coalesce(F.col(c), zero).cast("bigint") for c in
            ["n_pages", "n_documents", "n_matches", "n_failed_urls"]}
    stage = (F.when(F.col("start_url").isNull(), F.lit("no_url"))
             .when(cols["n_pages"] == 0, F.lit("not_crawled"))
             .when(cols["n_documents"] == 0, F.lit("no_documents"))
             .when(cols["n_matches"] == 0, F.lit("no_match"))
             .otherwise(F.lit("matched")))
    return out.select("unit_id", F.col("start_url").isNotNull().alias("has_start_url"),
                      *[v.alias(k) for k, v in cols.items()], stage.alias("stage"))


def state_progress(status: DataFrame, units: DataFrame) -> DataFrame:
    """Per state: units, and how many have a start URL, were crawled, have documents
    and have a match (from the unit status lines)."""
    states = units.groupBy("unit_id").agg(F.min("state").alias("state"))
    s = status.join(states, "unit_id", "left")
    return s.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_units"),
        F.count_if("has_start_url").alias("n_with_start_url"),
        F.count_if(F.col("n_pages") > 0).alias("n_crawled"),
        F.count_if(F.col("n_documents") > 0).alias("n_with_documents"),
        F.count_if(F.col("n_matches") > 0).alias("n_matched"),
    )


def document_versions(download_log: DataFrame) -> DataFrame:
    """Per stored path: its URL, the runs that logged it, the distinct contents stored
    under it, the first and last run, and whether the content changed.

    A download counts as up to date when its URL was stored before, whatever its
    content; a path with several contents is a form that changed between crawls and
    was kept in an old version. One aggregation keyed by path (partial aggregation
    before the shuffle); the log's rows never meet another table.
    """
    logged = download_log.filter(F.col("relative_path").isNotNull())
    return logged.groupBy("relative_path").agg(
        F.min("url").alias("url"),
        F.count_distinct("run_id").alias("n_runs"),
        F.count_distinct("file_hash").alias("n_versions"),
        F.min("run_id").alias("first_run"),
        F.max("run_id").alias("last_run"),
    ).withColumn("changed", F.col("n_versions") > 1)


def unit_history(snapshots: DataFrame) -> DataFrame:
    """Per unit, its steps: stretches of snapshots with one start URL and scrape outcome.

    ``change`` tells how a step began: 'first', 'outcome' (the URL stayed), 'override' (a
    new URL with the scrape flag and all counts reset at once) or 'url'.
    """
    counts = ["page_count", "document_count", "match_count"]
    by_time = Window.partitionBy("unit_id").orderBy("snapshot_at")
    reset = F.coalesce((F.col("is_scraped") == F.lit(False)) & (F.greatest(*counts) == 0) & (F.least(*counts) == 0)
                       & F.col("page_count").isNotNull() & F.col("document_count").isNotNull()
                       & F.col("match_count").isNotNull(), F.lit(False))
    marked = snapshots.withColumn("reset", reset).withColumn(
        "before", F.lag(F.struct("start_url", "is_scraped", "reset")).over(by_time))
    same_url = F.col("start_url").eqNullSafe(F.col("before.start_url"))
    starts = F.col("before").isNull() | ~same_url | ~F.col("is_scraped").eqNullSafe(F.col("before.is_scraped"))
    change = (F.when(F.col("before").isNull(), "first").when(same_url, "outcome")
              .when(F.col("reset") & ~F.col("before.reset"), "override").otherwise("url"))
    steps = marked.withColumn("change", F.when(starts, change)).withColumn(
        "step", F.sum(F.col("change").isNotNull().cast("int")).over(by_time).cast("int"))
    last = F.max_by(F.struct(*counts), "snapshot_at")
    return (steps.groupBy("unit_id", "step").agg(
        F.max("start_url").alias("start_url"), F.max("is_scraped").alias("is_scraped"), F.max("change").alias("change"),
        F.min("snapshot_at").alias("first_at"), F.max("snapshot_at").alias("last_at"),
        F.count(F.lit(1)).alias("n_snapshots"), last.alias("last"))
        .select("unit_id", "step", "start_url", "is_scraped", "change", "first_at", "last_at", "n_snapshots",
                *[F.col(f"last.{c}").alias(c) for c in counts]))


def explain_leftovers(units: DataFrame, resolved: DataFrame, leading_on: DataFrame, page_counts: DataFrame,
                      candidates: DataFrame) -> DataFrame:
    """Why each unit not yet scraped gave no results, and how many other links its searches found.

    ``resolved`` holds the final response of every captured URL, ``leading_on`` the start URLs
    that a crawl gets beyond, ``page_counts`` (unit_id, n_pages) the logged pages. A unit with
    logged pages was crawled although the unit table does not show it.
    """
    left = units.filter(F.col("is_scraped") == F.lit(False)).select("unit_id", "start_url")
    final = resolved.select(F.col("url").alias("start_url"), "final_status", "content_type", "error", F.lit(True).alias("captured"))
    others = (candidates.join(left, "unit_id").filter(~candidates["start_url"].eqNullSafe(left["start_url"]))
              .groupBy("unit_id").agg(F.count_distinct(candidates["start_url"]).alias("n_alternatives")))
    kind = F.coalesce(F.lower("content_type"), F.lit(""))
    reason = (F.when(F.col("start_url").isNull(), "no_url").when(F.col("captured").isNull(), "not_captured")
              .when(F.col("error").isNotNull(), "redirect").when(F.col("final_status").isNull(), "network_error")
              .when(F.col("final_status") != 200, "http_error").when(kind.contains("pdf"), "document")
              .when(~kind.contains("text/html"), "other_type").when(F.col("leads_on").isNull(), "no_links").otherwise("works"))
    return (left.join(final, "start_url", "left").join(leading_on.withColumn("leads_on", F.lit(True)), "start_url", "left")
            .join(page_counts, "unit_id", "left").join(others, "unit_id", "left")
            .select("unit_id", "start_url", reason.alias("reason"), F.col("final_status").cast("int").alias("status"),
                    F.coalesce("n_pages", F.lit(0)).cast("bigint").alias("n_logged"),
                    F.coalesce("n_alternatives", F.lit(0)).cast("bigint").alias("n_alternatives")))
