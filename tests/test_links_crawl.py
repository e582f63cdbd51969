"""Link extraction and the crawl, checked against plain Python over collected rows."""

import os
from collections import Counter
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

import pytest
from pyspark.sql import functions as F

from formscout.functions.urls import DENIED_EXTENSIONS
from formscout.operators import links as LK
from formscout.sources.tables import Tables
from tests.conftest import data_root


class _Anchors(HTMLParser):
    def __init__(self, tags):
        super().__init__(convert_charrefs=True)
        self.tags, self.hrefs = tags, []

    def handle_starttag(self, tag, attrs):
        if tag in self.tags:
            for name, value in attrs:
                if name == "href" and value is not None:
                    self.hrefs.append(value)
                    break


def hrefs_of(body: bytes, tags=("a", "area")) -> list[str]:
    parser = _Anchors(tags)
    parser.feed(body.decode("utf-8", errors="replace"))
    parser.close()
    return parser.hrefs


def html_rows(spark, data_dir):
    pages = LK.html_pages(Tables(spark, data_dir).responses).select("url", "body").collect()
    return [(r["url"], bytes(r["body"] or b"")) for r in pages]


def brute_links(rows):
    out = []
    for url, body in rows:
        for href in hrefs_of(body):
            target = urljoin(url, href.strip())
            if target.lower().startswith(("http://", "https://")):
                out.append((url, target))
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_extract_links_matches_html_parser(spark, folder):
    got = Counter(tuple(r) for r in LK.extract_links(Tables(spark, folder).responses).collect())
    want = Counter(brute_links(html_rows(spark, folder)))
    assert got == want


def test_pdf_links_are_raw_a_hrefs(spark, folder):
    got = Counter((r["page_url"], r["href"]) for r in LK.pdf_links(Tables(spark, folder).responses).collect())
    want = Counter((url, h) for url, body in html_rows(spark, folder)
                   for h in hrefs_of(body, ("a",)) if h.endswith(".pdf"))
    assert got == want


def _host(url):
    return (urlsplit(url).hostname or "").lower()


def _ext(url):
    last = urlsplit(url).path.rsplit("/", 1)[-1]
    return last.rsplit(".", 1)[-1].lower() if "." in last else ""


def brute_crawl(spark, data_dir, max_depth=2):
    """Breadth-first search written directly from the crawl rules."""
    t = Tables(spark, data_dir)
    meta = {}
    for r in t.responses.filter(F.col("attempt") == 1).select("url", "status", "headers", "body", "error_class").collect():
        if r["url"] in meta:
            continue
        h = r["headers"] or {}
        meta[r["url"]] = (r["status"], h.get("content-type"), h.get("location"), r["error_class"], r["body"])
    rules = {}
    for r in t.rules.collect():
        rules.setdefault(r["host"].lower(), []).append((r["path_prefix"], r["allow"]))
    seeds = sorted({r["start_url"] for r in t.unit_state.collect()
                    if r["start_url"] is not None and r["is_scraped"] is not True})
    scope = {_host(s) for s in seeds} - {""}

    def resolve(url):
        seen, cur, hops = [url], url, 0
        if cur not in meta:
            return None
        while True:
            status, ct, loc, err, body = meta[cur]
            if status in (301, 302, 303, 307, 308) and loc is not None:
                if hops == 5:
                    return None
                nxt = urljoin(cur, loc)
                if nxt in seen or nxt not in meta:
                    return None
                seen.append(nxt)
                cur, hops = nxt, hops + 1
                continue
            return cur, status, ct, body

    def allowed(url):
        parts = urlsplit(url)
        pq = url.split("#", 1)[0]
        pq = pq[pq.find(parts.netloc) + len(parts.netloc):]
        best = None
        for prefix, allow in rules.get(_host(url), []):
            if pq.startswith(prefix):
                key = (len(prefix), allow)
                best = key if best is None or key > best else best
        return True if best is None else best[1]

    def in_scope(url):
        h = _host(url)
        return any(h == s or h.endswith("." + s) for s in scope)

    denied = {d for d in DENIED_EXTENSIONS if d != "pdf"}
    reached = {s: 0 for s in seeds}
    referrer = {s: None for s in seeds}
    frontier = list(seeds)
    for depth in range(max_depth):
        found = {}
        for url in frontier:
            fin = resolve(url)
            if not fin or fin[1] != 200 or "text/html" not in (fin[2] or "").lower():
                continue
            page = fin[0]
            for href in hrefs_of(bytes(fin[3] or b"")):
                link = urljoin(page, href.strip()).split("#", 1)[0]
                if not link.lower().startswith(("http://", "https://")):
                    continue
                if _ext(link) in denied or not in_scope(link) or not allowed(link) or link in reached:
                    continue
                if link not in found or page < found[link]:
                    found[link] = page
        for link, ref in found.items():
            reached[link], referrer[link] = depth + 1, ref
        frontier = list(found)
    return {u: (d, referrer[u]) for u, d in reached.items()}


def _brute_key(url):
    """Fragment dropped, query arguments sorted by (name, value), scheme and host lower-cased."""
    base = url.split("#", 1)[0]
    scheme, rest = base.split(":", 1)
    netloc_path = rest[2:] if rest.startswith("//") else rest
    auth, _, tail = netloc_path.partition("/") if "/" in netloc_path.split("?", 1)[0] else (netloc_path.split("?", 1)[0], "", "")
    path_query = base[len(scheme) + 3 + len(auth):]
    path, q, query = path_query.partition("?")
    key = f"{scheme.lower()}://{auth.lower()}{path}"
    if q:
        args = query.split("&")
        args.sort(key=lambda a: (a.split("=", 1)[0], a.split("=", 1)[1] if "=" in a else "", a))
        key += "?" + "&".join(args)
    return key


def test_link_filters_and_keys_match_python(spark, folder):
    t = Tables(spark, folder)
    links = brute_links(html_rows(spark, folder))
    denied = {d for d in DENIED_EXTENSIONS if d != "pdf"}
    typed = Counter(l for l in links if _ext(l[1]) not in denied)
    got = Counter(tuple(r) for r in LK.filter_link_types(LK.extract_links(t.responses)).collect())
    assert got == typed

    seeds = {_host(r["start_url"]) for r in t.unit_state.collect() if r["start_url"]} - {""}
    scoped = Counter(l for l in links if any(_host(l[1]) == s or _host(l[1]).endswith("." + s) for s in seeds))
    edges = LK.extract_links(t.responses).checkpoint(eager=True)
    got = Counter(tuple(r) for r in LK.links_in_scope(edges, LK.seed_hosts(t.unit_state)).collect())
    assert got == scoped

    groups = {}
    for src, url in links:
        k = (src, _brute_key(url))
        groups[k] = min(groups.get(k, url), url)
    got = {(r["src_url"], r["link_key"]): r["url"] for r in LK.distinct_links(edges).collect()}
    assert got == groups


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_page_records_follow_redirect_chains(spark, name):
    from formscout.operators import fetch as FE

    data_dir = os.path.join(data_root(), name)
    t = Tables(spark, data_dir)
    meta = {}
    for r in t.responses.filter(F.col("attempt") == 1).select("url", "status", "headers").collect():
        h = r["headers"] or {}
        meta.setdefault(r["url"], (r["status"], h.get("content-type"), h.get("location")))
    best = {}
    for start in meta:
        cur, seen, ok = start, [start], True
        while ok:
            status, ct, loc = meta[cur]
            if status in (301, 302, 303, 307, 308) and loc is not None:
                nxt = urljoin(cur, loc)
                if len(seen) == 6 or nxt in seen or nxt not in meta:
                    ok = False
                    break
                seen.append(nxt)
                cur = nxt
                continue
            break
        status, ct, _ = meta[cur]
        if not ok or status != 200 or ct is None:
            continue
        host = urlsplit(start).netloc if "//" in start else ""
        rank = (len(seen) == 1, start)
        if cur not in best or rank < best[cur][0]:
            best[cur] = (rank, host, ct.lower())
    want = {u: (h, c, [u] if "pdf" in c else []) for u, (_, h, c) in best.items()}
    got = {r["url"]: (r["host"], r["content_type"], list(r["file_urls"]))
           for r in FE.page_records(FE.resolve_redirects(t.responses)).collect()}
    assert got == want
