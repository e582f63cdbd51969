"""Hand-written cases for the column expressions and the smaller operators."""

import datetime as dt
from urllib.parse import urljoin

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formscout.functions.names import clean_name, download_name
from formscout.functions.text import phrase_match, term_flag
from formscout.functions.urls import host_of, keep_link_type, link_key, resolve_url, unwrap_bytes
from formscout.operators import recovery as R
from formscout.operators import search as S
from formscout.operators import units as U
from formscout.operators.links import with_robots_verdict
from formscout.schemas import ROSTER, UNITS


def one_col(spark, values, col="v"):
    return spark.createDataFrame([(v,) for v in values], f"{col} string")


def column(df, expr):
    return [r[0] for r in df.select(expr).collect()]


CLEAN_NAMES = [
    ("x/plan.pdf", "plan.pdf"),
    ("Plan.PDF?v=1", "Plan.PDF"),
    ("plan.v2.pdf", "plan.v2.pdf"),
    ("get.ashx?id=7", "get.pdf"),
    ("view.aspx?id=7", "view.pdf"),
    ("a.b.aspx", "ab.pdf"),
    ("a.b.ashx?id=7", "a.pdf"),
    ("View/123", "123.pdf"),
    ("dl?path=/x/b.pdf", "b.pdf"),
    ("plan.pdf#page=2", "plan.pdf"),
    ("my%20plan.pdf", "my%20plan.pdf"),
    ("docs/", ".pdf"),
]


def test_clean_names(spark):
    rows = [("https://a.test/" + u, "X", 0) for u, _ in CLEAN_NAMES] + [(None, "ELM CITY ", 0), ("", " ELM\t", 3)]
    df = spark.createDataFrame(rows, "url string, name string, idx int")
    got = column(df, clean_name("url", "name", "idx"))
    assert got == [n for _, n in CLEAN_NAMES] + ["ELM CITY_SBC_0.pdf", "ELM_SBC_3.pdf"]


def test_download_names(spark):
    rows = [('attachment; filename="a/b.pdf"', "https://a.test/x"),
            (None, "https://a.test/get?id=1"),
            ("attachment", "https://a.test/y/z.pdf"),
            ("inline; filename=Plan 3.pdf", "https://a.test/q")]
    df = spark.createDataFrame(rows, "cd string, url string")
    assert column(df, download_name("cd", "url")) == ["b.pdf", "get?id=1", "z.pdf", "Plan 3.pdf"]


def test_host_keeps_case_port_and_odd_characters(spark):
    df = one_col(spark, ["HTTPS://WWW.A.TEST:8080/x", "a.test/x", None, "http://my_site.test/a b", "//b.test?q"])
    assert column(df, host_of("v")) == ["WWW.A.TEST:8080", "", "", "my_site.test", "b.test"]


def test_unwrap_byte_literals(spark):
    df = one_col(spark, ["b'text/html'", "text/html", None, "b'", "b''"])
    assert column(df, unwrap_bytes("v")) == ["text/html", "text/html", None, "b'", ""]


RESOLVE_CASES = [
    "g", "./g", "g/", "/g", "//g", "?y", "g?y", "#s", "g#s", "g?y#s", ";x", "g;x", "",
    ".", "./", "..", "../", "../g", "../..", "../../", "../../g", "/./g", "/../g", "g.",
    ".g", "g..", "..g", "./../g", "./g/.", "g/./h", "g/../h", "  /padded  ",
    "https://other.test/x/../y", "mailto:someone@a.test", "p%C3%A9/résumé.pdf",
]


def test_resolve_matches_rfc_examples(spark):
    base = "http://a/b/c/d;p?q"
    df = spark.createDataFrame([(base, r) for r in RESOLVE_CASES], "b string, r string")
    got = column(df, resolve_url(F.col("b"), F.col("r")))
    expected = [urljoin(base, r.strip()) for r in RESOLVE_CASES]
    # urljoin leaves dot segments in a reference with a scheme; RFC 3986 5.2.2 removes them.
    expected[RESOLVE_CASES.index("https://other.test/x/../y")] = "https://other.test/y"
    assert got == expected


def _rfc_remove_dots(path: str) -> str:
    """RFC 3986 section 5.2.4, step by step: the expected values of the property test."""
    inp, out = path, ""
    while inp:
        if inp.startswith("../"):
            inp = inp[3:]
        elif inp.startswith("./"):
            inp = inp[2:]
        elif inp.startswith("/./"):
            inp = inp[2:]
        elif inp == "/.":
            inp = "/"
        elif inp.startswith("/../"):
            inp = inp[3:]
            out = out[: out.rfind("/")] if "/" in out else ""
        elif inp == "/..":
            inp = "/"
            out = out[: out.rfind("/")] if "/" in out else ""
        elif inp in (".", ".."):
            inp = ""
        else:
            start = 1 if inp.startswith("/") else 0
            nxt = inp.find("/", start)
            seg = inp if nxt == -1 else inp[:nxt]
            out += seg
            inp = "" if nxt == -1 else inp[nxt:]
    return out


segment = st.sampled_from(["a", "b", "c", ".", "..", ""])


paths = st.tuples(st.lists(segment, min_size=0, max_size=4), st.lists(segment, min_size=1, max_size=5))


@settings(max_examples=5, deadline=None)
@given(cases=st.lists(paths, min_size=30, max_size=60))
def test_resolve_removes_dot_segments_like_rfc(spark, cases):
    rows, expected = [], []
    for base, ref in cases:
        base_url = "http://h.test/" + "/".join(base)
        ref_path = "/".join(ref)
        if ref_path.startswith("/") or ref_path == "":
            continue
        base_dir = base_url[len("http://h.test"):]
        merged = base_dir[: base_dir.rfind("/") + 1] + ref_path
        rows.append((base_url, ref_path))
        expected.append("http://h.test" + _rfc_remove_dots(merged))
    if not rows:
        return
    df = spark.createDataFrame(rows, "b string, r string")
    assert column(df, resolve_url(F.col("b"), F.col("r"))) == expected


def test_link_types_and_keys(spark):
    urls = ["https://a.test/logo.PNG", "https://a.test/x.pdf", "https://a.test/p?img=a.png",
            "https://a.test/dir.js/page", "https://a.test/style.css#x"]
    df = one_col(spark, urls)
    assert column(df, keep_link_type("v")) == [False, True, True, True, False]
    keys = one_col(spark, ["HTTP://A.Test/p?b=2&a=1#frag", "http://a.test/p?a=1&b=2", "http://a.test/P"])
    got = column(keys, link_key("v"))
    assert got[0] == got[1] == "http://a.test/p?a=1&b=2"
    assert got[2] == "http://a.test/P"


def test_load_units_rules(spark):
    roster = spark.createDataFrame([
        ("007", "01", "ELM CITY  ", None, "TX"),
        ("007", "01", "ELM CITY  ", None, "TX"),      # an exact repeat counts once
        ("008", None, "NO PLANT", "X", "TX"),         # no key: rejected
        ("009", "00", "B\t ", "ZED ", None),
        ("009", "00", "A", "ZED", "tx "),             # same key, differs: smallest kept
    ], ROSTER)
    units = {r["unit_id"]: r for r in U.load_units(roster).collect()}
    assert set(units) == {"00701", "00900"}
    assert units["00701"]["name"] == "ELM CITY "
    assert units["00701"]["name2"] == "" and units["00701"]["state"] == "TX"
    assert units["00900"]["name1"] == "A" and units["00900"]["state"] == "tx "
    assert units["00701"]["is_searched"] is False and units["00701"]["page_count"] is None
    assert [r["unit_id"] for r in U.conflicting_keys(roster).collect()] == ["00900"]
    assert U.rejected_roster_rows(roster).count() == 1


def test_phrase_match_cases(spark):
    title = "Summary of Benefits and Coverage"
    rows = [
        (["x", "y", title.upper()],),                       # page 3, upper case
        (["a", "b", "c", title],),                          # page 4
        (["Summary of Benefits\nand Coverage"],),           # broken by a line break
        (["Summary of Benefits", "and Coverage"],),         # across pages
        ([title + " Glossary of Health Coverage and Medical Terms"],),
        ([None, title],),
    ]
    df = spark.createDataFrame(rows, "pages array<string>")
    assert column(df, phrase_match("pages")) == [True, False, False, False, True, True]
    excluded = phrase_match("pages", exclude="Glossary of Health Coverage and Medical Terms")
    assert column(df, excluded) == [True, False, False, False, False, True]
    assert column(df, phrase_match("pages", max_pages=4)) == [True, True, False, False, True, True]


def test_term_flag_never_null(spark):
    df = spark.createDataFrame([(None,), ([None],), (["Summary of Benefits and Coverage (SBC)"],),
                                (["summary of benefits and coverage (sbc)"],)], "pages array<string>")
    assert column(df, term_flag("pages")) == [False, False, True, False]
    assert column(df, term_flag("pages", case_sensitive=False)) == [False, False, True, True]


def test_registered_domain_longest_suffix(spark):
    urls = spark.createDataFrame([("https://user@HR.A.K12.test:8080/x",), ("http://b.test/",),
                                  ("http://k12.test/",), ("http://plain/",)], "url string")
    suffixes = spark.createDataFrame([("test",), ("k12.test",)], "suffix string")
    got = {r["url"]: (r["domain"], r["subdomain"]) for r in R.with_registered_domain(urls, suffixes).collect()}
    assert got["https://user@HR.A.K12.test:8080/x"] == ("a.k12.test", "hr")
    assert got["http://b.test/"] == ("b.test", "")
    assert got["http://k12.test/"] == ("k12.test", "")
    assert got["http://plain/"] == ("plain", "")


def test_robots_longest_prefix_and_allow_ties(spark):
    urls = one_col(spark, ["http://a.test/admin/x", "http://a.test/admin/public/y",
                           "http://a.test/search?q=1", "http://b.test/admin", "http://A.TEST/tie",
                           "http://c.test", "http://c.test?q", "http://c.test/open"], "url")
    rules = spark.createDataFrame([
        ("a.test", "/admin", False), ("a.test", "/admin/public", True), ("a.test", "/", True),
        ("a.test", "/search", False), ("a.test", "/tie", False), ("a.test", "/tie", True),
        ("c.test", "/", False), ("c.test", "/open", True),
    ], "host string, path_prefix string, allow boolean")
    got = {r["url"]: r["allowed"] for r in with_robots_verdict(urls, rules).collect()}
    assert got == {"http://a.test/admin/x": False, "http://a.test/admin/public/y": True,
                   "http://a.test/search?q=1": False, "http://b.test/admin": True, "http://A.TEST/tie": True,
                   "http://c.test": False, "http://c.test?q": False, "http://c.test/open": True}


def _units(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(f.name for f in UNITS.fields)
        base.update(r)
        full.append(tuple(base[f.name] for f in UNITS.fields))
    return spark.createDataFrame(full, UNITS)


def test_search_ranks_and_first_url(spark):
    t0, t1 = dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1)
    calls = spark.createDataFrame([
        ("u1", '{"items":[{"link":"https://a.test/"},{"link":"https://b.test/"},{"link":"https://c.test/"}]}', None, t0),
        ("u2", '{"kind":"x"}', None, t0),
        ("u3", None, "quota", t0),
        ("u4", '{"items":[{"link":"https://old.test/"}]}', None, t0),
        ("u4", '{"items":[{"link":"https://n\\u00e9w.test/"}]}', None, t1),
    ], "unit_id string, payload string, error string, searched_at timestamp_ntz")
    ranked = S.rank_search_results(calls)
    assert sorted((r["unit_id"], r["rank"]) for r in ranked.collect()) == [
        ("u1", 1), ("u1", 2), ("u1", 3), ("u4", 1), ("u4", 1)]
    units = _units(spark, [
        {"unit_id": "u1", "name": "A ", "is_searched": False},
        {"unit_id": "u4", "name": "D ", "is_searched": False},
        {"unit_id": "u9", "name": "kept", "start_url": "https://kept.test/", "is_searched": True},
    ])
    got = {r["unit_id"]: r for r in S.assign_first_url(units, ranked).collect()}
    assert got["u1"]["start_url"] == "https://a.test/" and got["u1"]["is_searched"]
    assert got["u4"]["start_url"] == "https://néw.test/" and got["u4"]["searched_at"] == t1
    assert got["u9"]["start_url"] == "https://kept.test/"
    assert len(got) == 3


def test_next_url_only_for_failed_scrapes(spark):
    t0 = dt.datetime(2021, 1, 1)
    ranked = spark.createDataFrame([("u1", t0, 2, "https://two.test/", None, True),
                                    ("u2", t0, 2, "https://x.test/", None, True)],
                                   "unit_id string, searched_at timestamp_ntz, rank int, start_url string, name string, is_searched boolean")
    units = _units(spark, [
        {"unit_id": "u1", "start_url": "https://one.test/", "is_scraped": False},
        {"unit_id": "u2", "start_url": "https://s.test/", "is_scraped": True},
        {"unit_id": "u3", "start_url": "https://t.test/", "is_scraped": False},
    ])
    got = {r["unit_id"]: r["start_url"] for r in S.assign_next_url(units, ranked).collect()}
    assert got == {"u1": "https://two.test/", "u2": "https://s.test/", "u3": "https://t.test/"}


def test_recovery_report_not_found_rows(spark):
    attributed = spark.createDataFrame([
        ("http://a.test/x", "u1", "a.test"), ("http://a.test/x", "u2", "a.test"),
        ("http://b.test/f.pdf", "u3", "b.test"), ("http://b.test/g", "u3", "b.test"),
    ], "url string, unit_id string, domain string")
    hits = spark.createDataFrame([("http://b.test/f.pdf", "f.pdf")], "url string, filename string")
    rows = sorted(tuple(r) for r in R.recovery_report(attributed, hits).collect())
    assert rows == [
        ("u1", "no page", R.NOT_FOUND, R.NOT_FOUND, "a.test"),
        ("u2", "no page", R.NOT_FOUND, R.NOT_FOUND, "a.test"),
        ("u3", "no page", "http://b.test/f.pdf", "f.pdf", "b.test"),
    ]


def test_constraint_violations(spark):
    units = _units(spark, [{"unit_id": "a", "name": "x"}, {"unit_id": "a", "name": None},
                           {"unit_id": None, "name": "y"}, {"unit_id": None, "name": "z"},
                           {"unit_id": "b", "name": "ok"}])
    got = sorted((r["rule"], r["unit_id"] or "", r["n_rows"]) for r in U.constraint_violations(units).collect())
    assert got == [("duplicate_unit_id", "a", 2), ("null_name", "a", 1), ("null_unit_id", "", 2)]


@pytest.mark.parametrize("parts", [4, 1])
def test_search_strings_keep_double_space(spark, parts):
    units = _units(spark, [{"unit_id": "u", "name": "ELM CITY ", "state": "TX"}]).repartition(parts)
    got = U.search_strings(units).collect()[0]["query"]
    assert got.startswith("ELM CITY  TX employee health insurance -site:wikipedia.org")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(spark, how):
    from formscout.operators.skew import salted_join

    # "hot" holds most rows of the large side; one key is null, one has no partner.
    big = spark.createDataFrame([("hot", i) for i in range(400)] + [("cold", 1), ("cold", 1), (None, 2), ("lonely", 3)],
                                "k string, v int")
    small = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("cold", "c"), (None, "n")], "k string, w string")
    got = sorted(map(tuple, salted_join(big, small, "k", how, rows_per_task=50).collect()), key=repr)
    want = sorted(map(tuple, big.join(small, "k", how).collect()), key=repr)
    assert got == want


def test_document_versions_flag_changed_contents(spark):
    from formscout.operators.audit import document_versions

    log = spark.createDataFrame([
        ("http://a.test/f.pdf", "full/1.pdf", "h1", "downloaded", "a.test", "2021-01-01_0000"),
        ("http://a.test/f.pdf", "full/1.pdf", "h2", "uptodate", "a.test", "2021-02-01_0000"),
        ("http://a.test/f.pdf", "full/1.pdf", "h2", "uptodate", "a.test", "2021-02-01_0000"),
        ("http://b.test/g.pdf", "full/2.pdf", "h3", "downloaded", "b.test", "2021-01-01_0000"),
        ("http://b.test/g.pdf", "full/2.pdf", None, "uptodate", "b.test", "2021-03-01_0000"),
        ("http://c.test/h.pdf", None, "h4", "downloaded", "c.test", "2021-01-01_0000"),
    ], "url string, relative_path string, file_hash string, download_status string, host string, run_id string")
    got = {r["relative_path"]: (r["n_runs"], r["n_versions"], r["first_run"], r["last_run"], r["changed"])
           for r in document_versions(log).collect()}
    assert got == {
        "full/1.pdf": (2, 2, "2021-01-01_0000", "2021-02-01_0000", True),
        "full/2.pdf": (2, 1, "2021-01-01_0000", "2021-03-01_0000", False),
    }
