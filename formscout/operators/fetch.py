"""Captured fetches: redirects, page records, failures and download registration.

Everything here works on a narrow projection of the responses (URL, status, a few
headers); only ``register_downloads`` and ``document_hashes`` touch bodies, and they
reduce each body to its digest in the scan, before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formscout.functions.urls import REDIRECT_STATUSES, host_of, resolve_url, url_path
from formscout.operators.links import header


def response_meta(responses: DataFrame, attempt: int = 1) -> DataFrame:
    """(url, status, content_type, location, error_class) of one attempt, one row per URL."""
    return (responses.filter(F.col("attempt") == attempt)
            .select("url", "status", header("content-type").alias("content_type"),
                    header("location").alias("location"), "error_class")
            .dropDuplicates(["url"]))


def resolve_redirects(responses: DataFrame, max_hops: int = 5) -> DataFrame:
    """Follow captured redirect chains from every first-attempt response.

    Returns (url, final_url, final_status, hops, error, content_type, error_class),
    the last two of the final response. A location without a response, a repeated
    URL or running out of hops gives a null final status and the error 'missing',
    'loop' or 'too_many_redirects'. Only redirecting chains are iterated, one join
    per hop against the responses of redirect targets only, and the loop stops as
    soon as no chain is pending.
    """
    # The narrow, de-duplicated metadata is read by every hop: materialise it once.
    meta = response_meta(responses).checkpoint(eager=True)
    is_redirect = F.col("status").isin(*REDIRECT_STATUSES) & F.col("location").isNotNull()
    start = meta.select(
        "url", F.col("url").alias("cur"), "status", "content_type", "location", "error_class",
        F.lit(0).alias("hops"), F.array(F.col("url")).alias("seen"),
        F.lit(None).cast("string").alias("error"))
    done = start.filter(~F.coalesce(is_redirect, F.lit(False)))
    chains = start.filter(F.coalesce(is_redirect, F.lit(False)))
    lookup = None
    for _ in range(max_hops):
        if chains.isEmpty():
            break
        if lookup is None:
            # Every hop looks up a redirect target, and every target is the resolved
            # location of some redirecting response: narrow the metadata to those once,
            # so that the hops join tables bounded by the redirects instead of
            # re-shuffling every URL.
            targets = meta.filter(F.coalesce(is_redirect, F.lit(False))).select(
                resolve_url(F.col("url"), F.col("location")).alias("url"))
            lookup = meta.join(targets, "url", "left_semi").select(
                F.col("url").alias("next"), F.col("status").alias("n_status"),
                F.col("content_type").alias("n_ct"), F.col("location").alias("n_loc"),
                F.col("error_class").alias("n_err"), F.lit(True).alias("n_hit")).checkpoint(eager=True)
        step = chains.withColumn("next", resolve_url(F.col("cur"), F.col("location")))
        step = step.join(lookup, "next", "left")
        looped = F.array_contains(F.col("seen"), F.col("next"))
        missing = F.col("n_hit").isNull()
        step = step.withColumn("error", F.when(looped, F.lit("loop")).when(missing, F.lit("missing")))
        moved = step.select(
            "url",
            F.col("next").alias("cur"),
            F.when(F.col("error").isNull(), F.col("n_status")).alias("status"),
            F.when(F.col("error").isNull(), F.col("n_ct")).alias("content_type"),
            F.when(F.col("error").isNull(), F.col("n_loc")).alias("location"),
            F.when(F.col("error").isNull(), F.col("n_err")).alias("error_class"),
            (F.col("hops") + F.when(F.col("error").isNull(), 1).otherwise(0)).alias("hops"),
            F.concat(F.col("seen"), F.array(F.col("next"))).alias("seen"),
            "error",
        ).checkpoint(eager=True)
        still = F.col("error").isNull() & F.coalesce(is_redirect, F.lit(False))
        done = done.unionByName(moved.filter(~still))
        chains = moved.filter(still)
    done = done.unionByName(chains.withColumn("error", F.lit("too_many_redirects")))
    return done.select(
        "url", F.col("cur").alias("final_url"),
        F.when(F.col("error").isNull(), F.col("status")).alias("final_status"),
        F.col("hops").cast("int").alias("hops"), "error",
        F.when(F.col("error").isNull(), F.col("content_type")).alias("content_type"),
        F.when(F.col("error").isNull(), F.col("error_class")).alias("error_class"))


def page_records(resolved: DataFrame) -> DataFrame:
    """Records of successfully fetched pages, as a crawl logs them.

    A chain ending in a 200 response with a content type gives url = final URL and
    host = the start URL's own host (before redirects). When a final URL is reached
    both directly and through redirects, the redirected record wins, then the
    smallest start URL. ``file_urls`` lists the page itself when its type is PDF.
    """
    ok = resolved.filter((F.col("error").isNull()) & (F.col("final_status") == 200)
                         & F.col("content_type").isNotNull())
    rec = ok.select(
        F.col("final_url").alias("url"), host_of("url").alias("host"),
        F.lower("content_type").alias("content_type"), "hops", F.col("url").alias("start"))
    best = F.min_by(F.struct("host", "content_type"),
                    F.struct((F.col("hops") == 0).alias("direct"), F.col("start")))
    one = rec.groupBy("url").agg(best.alias("r")).select("url", "r.host", "r.content_type")
    return one.select(
        "url", "host", "content_type",
        F.when(F.col("content_type").contains("pdf"), F.array(F.col("url")))
        .otherwise(F.array().cast("array<string>")).alias("file_urls"),
        F.lit(None).cast("string").alias("referring_url"))


def flatten_files(records: DataFrame) -> DataFrame:
    """One row per stored file of each page record, carrying the page's host."""
    return records.select(F.col("url").alias("page_url"), "host",
                          F.explode("file_urls").alias("file_url")).select("page_url", "file_url", "host")


def failed_urls(responses: DataFrame) -> DataFrame:
    """First-attempt URLs whose response cannot be processed: no status, a status
    outside 200..399, or a 200 without content type."""
    meta = response_meta(responses)
    bad = (F.col("status").isNull() | ~F.col("status").between(200, 399)
           | ((F.col("status") == 200) & F.col("content_type").isNull()))
    return meta.filter(bad).select("url", "status", "error_class")


def not_found_urls(responses: DataFrame) -> DataFrame:
    """The URLs that gave a 404 at the first attempt: host, url and how many responses did."""
    missing = response_meta(responses).filter(F.col("status") == 404)
    return missing.groupBy(host_of("url").alias("host"), "url").agg(F.count(F.lit(1)).alias("n_responses"))


def not_found_stats(urls: DataFrame) -> DataFrame:
    """Per host of ``not_found_urls``, the number of responses and the URLs, sorted and
    joined with ', '."""
    return urls.groupBy("host").agg(
        F.sum("n_responses").alias("n_not_found"), F.array_join(F.array_sort(F.collect_list("url")), ", ").alias("urls"))


def error_stats(responses: DataFrame) -> DataFrame:
    """Fetch errors of the first attempt per error class, plus a null-class total row."""
    errs = responses.filter((F.col("attempt") == 1) & F.col("error_class").isNotNull())
    total = errs.agg(F.count(F.lit(1)).alias("n_errors")).select(F.lit(None).cast("string").alias("error_class"), "n_errors")
    return errs.groupBy("error_class").agg(F.count(F.lit(1)).alias("n_errors")).union(total)


def retry_outcomes(responses: DataFrame) -> DataFrame:
    """Each URL with a retry: first and retry statuses and the retry's outcome."""
    first = response_meta(responses, 1).select("url", F.col("status").alias("first_status"))
    retry = response_meta(responses, 2).select("url", F.col("status").alias("retry_status"), "content_type")
    outcome = (F.when((F.col("retry_status") == 200)
                      & F.coalesce(F.lower("content_type").contains("pdf"), F.lit(False)), F.lit("document"))
               .when(F.col("retry_status") == 200, F.lit("ok"))
               .when(F.col("retry_status") == 404, F.lit("not_found"))
               .when(F.col("retry_status").isNull(), F.lit("error"))
               .otherwise(F.lit("other")))
    return retry.join(first, "url", "left").select("url", "first_status", "retry_status", outcome.alias("outcome"))


def document_hashes(responses: DataFrame, attempt: int = 1) -> DataFrame:
    """(url, content_type, file_hash) of 200 responses whose type contains 'pdf'.

    The MD5 is computed in the scan, so bodies are never shuffled.
    """
    ct = header("content-type")
    return (responses.filter((F.col("attempt") == attempt) & (F.col("status") == 200)
                             & F.coalesce(F.lower(ct).contains("pdf"), F.lit(False)))
            .select("url", ct.alias("content_type"), F.md5("body").alias("file_hash"))
            .dropDuplicates(["url"]))


def storage_path(url_col: str = "url"):
    """Stored file name: 'full/' + SHA-1 of the URL + the URL path's extension."""
    last = F.substring_index(url_path(url_col), "/", -1)
    ext = F.when(last.rlike(r"\.[^.]+$"), F.regexp_extract(last, r"(\.[^.]+)$", 1)).otherwise(F.lit(""))
    return F.concat(F.lit("full/"), F.sha1(F.col(url_col)), ext)


def register_downloads(documents: DataFrame, download_log: DataFrame) -> DataFrame:
    """Register each document URL once: storage path, content hash, and status
    'uptodate' when an earlier run already stored the URL, else 'downloaded'."""
    earlier = download_log.select("url").distinct().withColumn("__seen", F.lit(True))
    return documents.join(earlier, "url", "left").select(
        "url", storage_path("url").alias("relative_path"), "file_hash",
        F.when(F.col("__seen"), F.lit("uptodate")).otherwise(F.lit("downloaded")).alias("download_status"))


def redirect_report(resolved: DataFrame) -> DataFrame:
    """Per host (of the first URL, case kept): URLs that redirect, chains ending at a
    document, broken chains (missing target, loop, too many hops) and the longest
    chain, to see where sites moved their files."""
    chains = resolved.filter((F.col("hops") > 0) | F.col("error").isNotNull())
    is_doc = (F.col("final_status") == 200) & F.coalesce(F.lower("content_type").contains("pdf"), F.lit(False))
    return chains.groupBy(host_of("url").alias("host")).agg(
        F.count(F.lit(1)).alias("n_redirects"),
        F.count_if(is_doc).alias("n_to_documents"),
        F.count_if(F.col("error").isNotNull()).alias("n_broken"),
        F.max("hops").alias("max_hops"))
