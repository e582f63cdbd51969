"""Readable file names for exported and recovered documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_white(value: Column | str) -> Column:
    """Remove surrounding white space of any kind (tabs and Unicode spaces too)."""
    return F.regexp_replace(_c(value), r"(?U)^\s+|\s+$", "")


def rstrip_white(value: Column | str) -> Column:
    """Remove trailing white space of any kind; Spark's rtrim only removes spaces."""
    return F.regexp_replace(_c(value), r"(?U)\s+$", "")


def numbered_name(stripped: Column | str, index: Column | str) -> Column:
    """The file name of a document without a URL: its unit's stripped name and its number."""
    return F.concat(_c(stripped), F.lit("_SBC_"), _c(index).cast("string"), F.lit(".pdf"))


def clean_name(url: Column | str, name: Column | str, index: Column | str) -> Column:
    """A readable ``.pdf`` file name for a matching document.

    1. Take the text after the last '/' of the URL, even inside the query.
    2. Remove a non-empty query ('?' onward), and '.ashx' (any case) just before it.
    3. If the extension is 'pdf' in any case, keep the name; with no '.', append '.pdf'.
    4. Otherwise drop the extension and every other '.', then append '.pdf'.
    5. A null or empty URL gives ``strip(name) + '_SBC_' + index + '.pdf'``.
    """
    u = _c(url)
    s = F.substring_index(u, "/", -1)
    has_query = s.rlike(r"(?s)\?.")
    s = F.when(has_query, F.regexp_replace(s, r"(?is)(\.ashx)?\?.*$", "")).otherwise(s)
    ext = F.substring_index(s, ".", -1)
    from_url = (
        F.when(~s.contains("."), F.concat(s, F.lit(".pdf")))
        .when(F.lower(ext) == "pdf", s)
        .otherwise(F.concat(
            F.regexp_replace(F.regexp_replace(s, r"(?s)\.[^.]*$", ""), r"\.", ""),
            F.lit(".pdf")))
    )
    return F.when(u.isNull() | (u == ""), numbered_name(strip_white(name), index)).otherwise(from_url)


def download_name(content_disposition: Column | str, url: Column | str) -> Column:
    """File name of a retried download.

    With a Content-Disposition holding 'filename=': the text after the first
    'filename=', one pair of surrounding double quotes removed, then the part after
    the last '/'. Otherwise the URL's last segment, query included.
    """
    cd = _c(content_disposition)
    raw = F.regexp_extract(cd, r"(?s)filename=(.*)$", 1)
    unquoted = F.when(raw.rlike(r'(?s)^".*"$') & (F.length(raw) >= 2),
                      raw.substr(F.lit(2), F.length(raw) - 2)).otherwise(raw)
    from_header = F.substring_index(unquoted, "/", -1)
    from_url = F.substring_index(_c(url), "/", -1)
    return F.when(F.coalesce(cd.contains("filename="), F.lit(False)), from_header).otherwise(from_url)
