"""The link graph of captured HTML pages, and the filters a crawl applies to links.

Links are pulled from page bodies with regular expressions in the JVM (comments and
script elements removed first, unclosed markup tolerated) and resolved with
``resolve_url``. Extraction is a narrow map over the responses: bodies do not enter a
shuffle (except that an input scanned by fewer tasks than there are cores is first
spread round-robin), and everything downstream works on the small (src_url, url)
edge table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formscout.functions.urls import (
    DENIED_EXTENSIONS, drop_fragment, hostname_of, is_http, keep_link_type, link_key,
    resolve_url, suffix_candidates, url_path_query,
)
from formscout.operators.partitioning import spread
from formscout.operators.skew import lookup_join

# Comments and script elements, whichever starts first: either may hold the other's marks.
_UNSEEN_RE = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script\s*>|\z)"
# The attributes before the first href, each taken whole so that quoted '>' and 'href=' do
# not count; possessive and without '<' in names, so no part of a page is read over and over.
_HREF_RE = (r"""(?:[\s/]++(?!href[\s=])[^\s=<>/]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+))?+)*+"""
            r"""[\s/]++href\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)""")
_ANCHOR_RE = r"(?i)<(?:a|area)(?=[\s/])" + _HREF_RE
_A_ONLY_RE = r"(?i)<a(?=[\s/])" + _HREF_RE
# Character references by name that occur in URLs; '&amp;' comes last, so nothing is decoded twice.
_NAMED_REFERENCES = {"quot": '"', "apos": "'", "lt": "<", "gt": ">", "nbsp": "\u00a0", "amp": "&"}
_NUMERIC_REFERENCE_RE = r"&#(?:[0-9]{1,7}|[xX][0-9a-fA-F]{1,6});"


def header(name: str):
    """A response header by lower-case name; null when absent."""
    return F.try_element_at(F.col("headers"), F.lit(name))


def html_pages(responses: DataFrame) -> DataFrame:
    """First-attempt 200 responses whose content type contains 'text/html' (any case)."""
    return responses.filter(
        (F.col("attempt") == 1) & (F.col("status") == 200)
        & F.coalesce(F.lower(header("content-type")).contains("text/html"), F.lit(False)))


def _visible_markup(body_col: str = "body"):
    html = F.col(body_col).cast("string")
    return F.regexp_replace(html, _UNSEEN_RE, " ")


def _character(reference):
    """The character of a numeric reference such as '&#38;' or '&#x26;'."""
    digits = F.regexp_extract(reference, "([0-9a-fA-F]+);", 1)
    code = F.when(F.lower(reference).startswith("&#x"), F.conv(digits, 16, 16)).otherwise(F.conv(digits, 10, 16))
    return F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32")


def decode_references(value):
    """Character references of an attribute value as the characters they stand for."""
    numeric = F.array_distinct(F.regexp_extract_all(value, F.lit(_NUMERIC_REFERENCE_RE), F.lit(0)))
    text = F.aggregate(numeric, value, lambda done, ref: F.replace(done, ref, _character(ref)))
    for name, character in _NAMED_REFERENCES.items():
        text = F.replace(text, F.lit(f"&{name};"), F.lit(character))
    return F.when(value.contains("&"), text).otherwise(value)


def _unquote(values):
    return F.transform(values, lambda v: F.when(v.rlike(r"""^(".*"|'.*')$""") & (F.length(v) >= 2),
                                                 v.substr(F.lit(2), F.length(v) - 2)).otherwise(v))


def raw_hrefs(pages: DataFrame, anchors_only: bool = False) -> DataFrame:
    """(src_url, href): every href of a/area tags outside comments and scripts, unresolved."""
    pattern = _A_ONLY_RE if anchors_only else _ANCHOR_RE
    hrefs = _unquote(F.regexp_extract_all(_visible_markup(), F.lit(pattern), 1))
    found = spread(pages).select(F.col("url").alias("src_url"), F.explode(hrefs).alias("href"))
    return found.select("src_url", decode_references(F.col("href")).alias("href"))


def extract_links(responses: DataFrame) -> DataFrame:
    """Edge table (src_url, url) of all captured HTML pages.

    One row per anchor occurrence; hrefs are resolved against the page URL (RFC 3986)
    and only http(s) results are kept. Query and fragment are kept.
    """
    return resolved_links(raw_hrefs(html_pages(responses)))


def resolved_links(hrefs: DataFrame) -> DataFrame:
    """(src_url, url) of the ``hrefs`` (src_url, href) that lead to http(s) URLs."""
    return hrefs.select("src_url", resolve_url(F.col("src_url"), F.col("href")).alias("url")).filter(is_http("url"))


def filter_link_types(links: DataFrame, denied=DENIED_EXTENSIONS) -> DataFrame:
    """Drop links whose extension (last path segment, lower-cased) is denied; PDF stays."""
    return links.filter(keep_link_type("url", denied))


def distinct_links(links: DataFrame) -> DataFrame:
    """One row per (src_url, link_key), with the smallest original URL of the group."""
    return links.withColumn("link_key", link_key("url")).groupBy("src_url", "link_key").agg(
        F.min("url").alias("url"))


def seed_hosts(units: DataFrame) -> DataFrame:
    """Distinct lower-cased host names (port removed) of non-null start URLs."""
    return (units.filter(F.col("start_url").isNotNull())
            .select(hostname_of("start_url").alias("seed_host"))
            .filter(F.col("seed_host") != "").distinct())


def in_scope_hosts(hosts: DataFrame, seeds: DataFrame, host_col: str = "link_host") -> DataFrame:
    """Hosts equal to a seed host or a subdomain of one.

    Works on distinct hosts, not on links: each host's label suffixes are exploded
    and equi-joined to the seeds, so no pair of link and seed is ever formed.
    """
    distinct = hosts.select(host_col).distinct()
    exploded = distinct.select(host_col, F.explode(suffix_candidates(F.col(host_col))).alias("seed_host"))
    return exploded.join(seeds, "seed_host", "left_semi").select(host_col).distinct()


def links_in_scope(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Links whose lower-cased host is a seed host or ends with '.' + a seed host.

    ``links`` is read twice (its distinct hosts, then the rows): pass a materialised
    table when it is expensive to compute.
    """
    tagged = links.withColumn("link_host", hostname_of("url"))
    scope = in_scope_hosts(tagged, seeds)
    return tagged.join(scope, "link_host", "left_semi").drop("link_host")


def _host_rules(rules: DataFrame) -> DataFrame:
    """One row per host: its prefixes with their verdicts, and the prefix lengths, longest first.
    Of rules for one prefix, an allowing one counts."""
    one = (rules.filter(F.col("path_prefix").isNotNull())
           .groupBy(F.lower("host").alias("rhost"), F.col("path_prefix").alias("prefix")).agg(F.bool_or("allow").alias("allow")))
    return one.groupBy("rhost").agg(
        F.map_from_entries(F.collect_list(F.struct("prefix", "allow"))).alias("verdicts"),
        F.sort_array(F.collect_set(F.length("prefix")), asc=False).alias("lengths"))


def with_robots_verdict(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` with ``allowed``: do the rules of the URL's host let it be fetched?

    The longest prefix of path plus query that a rule names decides, and no rule allows. A
    bare host is fetched as '/'. A host's rules are one map, in which the URL's prefixes are
    looked up by length, so each URL meets one row however many rules there are.
    """
    asked = url_path_query("url")
    asked = F.when(asked.startswith("/"), asked).otherwise(F.concat(F.lit("/"), asked))
    verdicts = F.transform("lengths", lambda n: F.try_element_at("verdicts", F.substring(F.col("pq"), F.lit(1), n)))
    return (lookup_join(urls.withColumns({"rhost": hostname_of("url"), "pq": asked}), _host_rules(rules), "rhost", "left")
            .withColumn("allowed", F.coalesce(F.get(F.filter(verdicts, lambda v: v.isNotNull()), 0), F.lit(True)))
            .select(*[F.col(c) for c in urls.columns], "allowed"))


def robots_allowed(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows of ``urls`` whose URL the robots rules allow."""
    return with_robots_verdict(urls, rules).filter("allowed").drop("allowed")


def pdf_links(responses: DataFrame) -> DataFrame:
    """Raw a-tag hrefs ending in '.pdf' (case-sensitive), with the last path segment."""
    hrefs = raw_hrefs(html_pages(responses), anchors_only=True)
    return hrefs.filter(F.col("href").endswith(".pdf")).select(
        F.col("src_url").alias("page_url"), "href",
        F.substring_index("href", "/", -1).alias("file_name"))


def crawl_links(edges: DataFrame) -> DataFrame:
    """Links as a crawler requests them: fragment dropped."""
    return edges.select("src_url", drop_fragment("url").alias("url"))
