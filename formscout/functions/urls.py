"""URL column expressions.

All of these are native Spark expressions (regular expressions, string and array
functions), so they run inside generated code and never leave the JVM.
``resolve_url`` implements reference resolution of RFC 3986 section 5.2, including
the removal of dot segments.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The network location: text after '//' (optionally preceded by a scheme) up to the
# next '/', '?' or '#'. Unlike parse_url it keeps case and port and accepts spaces
# and underscores.
NETLOC_RE = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)"
SCHEME_RE = r"^([A-Za-z][A-Za-z0-9+.\-]*):"

# File extensions a crawl does not follow; PDF is always followed.
DENIED_EXTENSIONS = (
    "png", "jpg", "jpeg", "gif", "svg", "ico", "css", "js", "zip", "gz",
    "mp3", "mp4", "doc", "docx", "xls", "xlsx", "ppt", "pptx", "exe",
)

REDIRECT_STATUSES = (301, 302, 303, 307, 308)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def host_of(url: Column | str) -> Column:
    """Network location as written (case, port and 'www.' kept); '' if none or null."""
    return F.coalesce(F.regexp_extract(_c(url), NETLOC_RE, 1), F.lit(""))


def hostname_of(url: Column | str) -> Column:
    """Lower-cased host name without user info or port; '' if none."""
    netloc = host_of(url)
    no_user = F.regexp_replace(netloc, r"^.*@", "")
    return F.lower(F.regexp_replace(no_user, r":[0-9]*$", ""))


def unwrap_bytes(value: Column | str) -> Column:
    """Turn a logged byte literal ``b'X'`` into ``X``; other values are unchanged."""
    v = _c(value)
    return F.when(v.rlike(r"(?s)^b'.*'$") & (F.length(v) >= 3),
                  v.substr(F.lit(3), F.length(v) - 3)).otherwise(v)


def after_netloc(url: Column | str) -> Column:
    """Everything after the network location (path, query and fragment)."""
    u = _c(url)
    return F.when(u.rlike(NETLOC_RE), F.regexp_replace(u, NETLOC_RE, "")).otherwise(u)


def url_path(url: Column | str) -> Column:
    """Path of a URL: after the network location, before '?' or '#'."""
    return F.regexp_extract(after_netloc(url), r"^([^?#]*)", 1)


def url_path_query(url: Column | str) -> Column:
    """Path plus query (with its '?'), fragment excluded."""
    return F.regexp_extract(after_netloc(url), r"^([^#]*)", 1)


def drop_fragment(url: Column | str) -> Column:
    return F.regexp_replace(_c(url), r"(?s)#.*$", "")


def path_extension(url: Column | str) -> Column:
    """Lower-cased text after the last '.' of the last path segment; '' if none."""
    last = F.substring_index(url_path(url), "/", -1)
    return F.when(last.contains("."), F.lower(F.substring_index(last, ".", -1))).otherwise(F.lit(""))


def is_http(url: Column | str) -> Column:
    return F.coalesce(_c(url).rlike(r"(?i)^https?://"), F.lit(False))


def keep_link_type(url: Column | str, denied=DENIED_EXTENSIONS) -> Column:
    """True unless the link's extension is denied; 'pdf' is always kept."""
    denied = [d.lower() for d in denied if d.lower() != "pdf"]
    ext = path_extension(url)
    return ~ext.isin(denied) if denied else F.lit(True)


def suffix_candidates(host: Column | str) -> Column:
    """The host itself and every proper suffix after a '.', longest first."""
    h = _c(host)
    parts = F.split(h, r"\.")
    n = F.size(parts)
    return F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                       lambda i: F.array_join(F.slice(parts, i, n - i + 1), "."))


def _remove_dot_segments(path: Column) -> Column:
    """RFC 3986 5.2.4 for a path that starts with '/'; other paths are returned as is."""
    segs = F.split(path, "/")
    stack = F.aggregate(
        F.slice(segs, 2, F.greatest(F.size(segs) - 1, F.lit(0))),
        F.array().cast("array<string>"),
        lambda acc, s: F.when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .when(s == ".", acc)
        .otherwise(F.concat(acc, F.array(s))),
    )
    last = F.element_at(segs, -1)
    stack = F.when(last.isin(".", ".."), F.concat(stack, F.array(F.lit("")))).otherwise(stack)
    resolved = F.concat(F.lit("/"), F.array_join(stack, "/"))
    needs = path.startswith("/") & path.rlike(r"(^|/)\.\.?(/|$)")
    return F.when(needs, resolved).otherwise(path)


class _Parts:
    """Components of a URI reference (RFC 3986 appendix B), with 'defined' flags."""

    def __init__(self, u: Column):
        self.has_scheme = u.rlike(SCHEME_RE)
        self.scheme = F.regexp_extract(u, SCHEME_RE, 1)
        rest = F.when(self.has_scheme, F.regexp_replace(u, SCHEME_RE, "")).otherwise(u)
        self.has_auth = rest.startswith("//")
        self.auth = F.regexp_extract(rest, r"^//([^/?#]*)", 1)
        tail = F.when(self.has_auth, F.regexp_replace(rest, r"^//[^/?#]*", "")).otherwise(rest)
        self.path = F.regexp_extract(tail, r"^([^?#]*)", 1)
        self.has_query = tail.rlike(r"^[^#]*\?")
        self.query = F.regexp_extract(tail, r"^[^?#]*\?([^#]*)", 1)
        self.has_frag = tail.contains("#")
        self.frag = F.regexp_extract(tail, r"(?s)^[^#]*#(.*)$", 1)


def resolve_url(base: Column | str, ref: Column | str) -> Column:
    """Resolve reference ``ref`` against absolute ``base`` (RFC 3986 section 5.2).

    Surrounding white space of ``ref`` is ignored; the scheme is lower-cased, the
    host keeps its case, query and fragment are kept.
    """
    r = _Parts(F.regexp_replace(_c(ref), r"(?U)^\s+|\s+$", ""))
    b = _Parts(_c(base))

    merged = F.when(b.has_auth & (b.path == ""), F.concat(F.lit("/"), r.path)).otherwise(
        F.concat(F.regexp_extract(b.path, r"^(.*/)", 1), r.path))

    scheme = F.lower(F.when(r.has_scheme, r.scheme).otherwise(b.scheme))
    has_auth = F.when(r.has_scheme, r.has_auth).otherwise(r.has_auth | b.has_auth)
    auth = F.when(r.has_scheme | r.has_auth, r.auth).otherwise(b.auth)
    path = (F.when(r.has_scheme | r.has_auth, _remove_dot_segments(r.path))
            .when(r.path == "", b.path)
            .when(r.path.startswith("/"), _remove_dot_segments(r.path))
            .otherwise(_remove_dot_segments(merged)))
    use_base_query = ~r.has_scheme & ~r.has_auth & (r.path == "") & ~r.has_query
    has_query = F.when(use_base_query, b.has_query).otherwise(r.has_query)
    query = F.when(use_base_query, b.query).otherwise(r.query)

    return F.concat(
        scheme, F.lit(":"),
        F.when(has_auth, F.concat(F.lit("//"), auth)).otherwise(F.lit("")),
        path,
        F.when(has_query, F.concat(F.lit("?"), query)).otherwise(F.lit("")),
        F.when(r.has_frag, F.concat(F.lit("#"), r.frag)).otherwise(F.lit("")),
    )


def link_key(url: Column | str) -> Column:
    """Canonical key: fragment dropped, query arguments sorted by (name, value),
    scheme and host lower-cased."""
    p = _Parts(_c(url))
    args = F.transform(
        F.split(p.query, "&"),
        lambda a: F.struct(
            F.substring_index(a, "=", 1).alias("n"),
            F.when(a.contains("="), F.regexp_replace(a, r"^[^=]*=", "")).otherwise(F.lit("")).alias("v"),
            a.alias("a"),
        ),
    )
    sorted_query = F.array_join(F.transform(F.array_sort(args), lambda s: s["a"]), "&")
    return F.concat(
        F.lower(p.scheme), F.when(p.has_scheme, F.lit(":")).otherwise(F.lit("")),
        F.when(p.has_auth, F.concat(F.lit("//"), F.lower(p.auth))).otherwise(F.lit("")),
        p.path,
        F.when(p.has_query, F.concat(F.lit("?"), sorted_query)).otherwise(F.lit("")),
    )
